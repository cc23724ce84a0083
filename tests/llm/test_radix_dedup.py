import re
from collections import defaultdict

from firmlake.llm.queries import exact_copies
from firmlake.llm.radix_dedup import find_exact_duplicates
from firmlake.plain_sql import load_sql
from tests.llm.corpora import documents, edge_case_documents, sha256, smallest_id
from tests.support import assert_matches_sql, sort_rows, collect_sorted_rows


def reference_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return sort_rows(
        (
            doc_id,
            smallest_id(ids),
            len(ids),
            index == ids.index(smallest_id(ids)),
            sha256(text),
        )
        for text, ids in groups.items()
        for index, doc_id in enumerate(ids)
    )


def test_edge_cases_and_radix_digit_boundaries_match_reference(spark):
    boundary_texts = [
        "x" * length + suffix
        for length in (3, 4, 5, 259, 260, 261, 199_999)
        for suffix in ("", "x", "é", "\x00")
    ]
    whitespace_texts = [
        "a b",
        "a\tb",
        "a \r\n b",
        " a b",
        "a b ",
        "a b\n\n",
        "a\u00a0b",
        "A b",
    ]
    # Two groups that share a minimum id and a suffix must not be merged.
    shared_id_rows = [
        (1, "AAAA end"),
        (1, "BBBB end"),
        (2, "AAAA end"),
        (3, "BBBB end"),
        (None, "BBBB end"),
    ]
    rows = [
        *enumerate(boundary_texts + whitespace_texts, 10),
        *shared_id_rows,
        *edge_case_documents(),
    ]
    result = find_exact_duplicates(
        documents(spark, rows), first_digit_bytes=4, digit_growth=64
    )
    assert collect_sorted_rows(result) == reference_duplicate_groups(rows)


def test_sample_corpus_matches_reference_sql(spark, medium_dir, medium_db):
    assert_matches_sql(
        exact_copies(spark, medium_dir), medium_db, load_sql("exact_copies")
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
