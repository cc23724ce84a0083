"""Small synthetic corpora and shared helpers for the tests."""

import hashlib
import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = """
    row size start end kept rank group rest fingerprint component_id spans ids score target taken weight words
    variant kind votes hash share draw layout paths formatted copies file block _slice _lookup_doc_id
""".split()


def random_text(seed: int, num_words: int, vocab_size: int = 300) -> str:
    """Generate random space-separated words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def edge_case_documents() -> list[tuple]:
    """Return ``(doc_id, text)`` rows with nulls, blank and very long texts, rare characters, duplicate rows and ids."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\v\f"),
        (9004, "Ünï\u00a0côdé\u2028 \x00 \x1c\x85 😀 İß e\u0301"),
        (9005, random_text(9005, 60_000)),
        (9006, "x" * 200_000),
        *[(9007, random_text(9007, 30))] * 3,
        (9007, random_text(9008, 30)),
        (None, random_text(9009, 30)),
        (None, None),
        (-(2**63), "one"),
        (2**63 - 1, " two  words\n"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a DataFrame with ``doc_id``, ``text``, any ``extra_schema`` columns and ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(
        make_df(
            spark,
            f"doc_id long, text string{extra_schema and ', '}{extra_schema}",
            rows,
        )
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def smallest_id(ids: Iterable[int | None]) -> int | None:
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)
