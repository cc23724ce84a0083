"""Reference queries in plain DuckDB SQL, used by the tests to verify the Spark jobs' results.

Each query is stored in the ``sql`` directory next to its job and reads the extract's tables by name.
A ``${name}`` placeholder includes another query as a subquery.
"""

import re
from pathlib import Path


def load_sql(name: str) -> str:
    """Load the query ``name`` and expand its subquery placeholders."""
    paths = list(Path(__file__).parent.glob(f"*/sql/{name}.sql"))
    if len(paths) != 1:
        raise LookupError(f"expected one statement called {name}, found {len(paths)}")
    return expand_sql(paths[0].read_text(encoding="utf-8"))


def expand_sql(sql: str) -> str:
    """Replace every ``${name}`` in ``sql`` with the named query in parentheses."""
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_sql(match[1])})", sql)
