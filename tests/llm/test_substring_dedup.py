import random
from itertools import groupby

import pytest

from firmlake.llm import substring_dedup
from firmlake.llm.queries import repeated_passages
from firmlake.llm.substring_dedup import remove_repeated_passages
from firmlake.plain_sql import load_sql
from tests.llm.corpora import documents, edge_case_documents, random_text, split_words
from tests.support import assert_matches_sql, sort_rows, collect_sorted_rows


def reference_substring_dedup(rows: list[tuple], window: int) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        words, duplicate_positions = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                duplicate_positions.update(range(start, start + window))
            seen.add(ngram)
        runs = [
            list(run)
            for removed, run in groupby(
                range(len(words)), duplicate_positions.__contains__
            )
            if removed
        ]
        deduped_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in duplicate_positions
        )
        results[doc_id, text] = (
            doc_id,
            len(words),
            len(duplicate_positions),
            [(run[0], run[-1] + 1) for run in runs],
            deduped_text,
        )
    return sort_rows(results[row] for row in rows)


def make_overlapping_documents(count: int) -> list[tuple]:
    """Build documents from overlapping passages of a few source texts, plus some with internal repetition."""
    rng = random.Random(0)
    sources = [random_text(seed, 120).split() for seed in range(4)]

    def sample_passage() -> str:
        start = rng.randrange(100)
        return " ".join(rng.choice(sources)[start : start + rng.randrange(5, 45)])

    texts = [
        "\n".join(sample_passage() for _ in range(rng.randrange(5)))
        for _ in range(count)
    ]
    texts += [
        "a " * 20,
        "b " * 21,
        "c d " * 400,
        random_text(5, 19),
        random_text(5, 19),
        random_text(6, 400, 2),
        random_text(7, 300) * 2,
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))


@pytest.mark.parametrize(
    "division",
    [{}, {"shard_words": 200, "broadcast_bytes": 0}],
    ids=["broadcast", "lanes"],
)
def test_edge_cases_match_brute_force_regardless_of_sharding(spark, division):
    rows = [
        *make_overlapping_documents(150),
        *edge_case_documents(),
        (9100, random_text(9009, 25)),
        (9101, random_text(9005, 3000)),
    ]
    assert collect_sorted_rows(
        remove_repeated_passages(documents(spark, rows), **division)
    ) == reference_substring_dedup(rows, 20)


def test_hash_collisions_do_not_affect_result(spark, monkeypatch):
    original_ngram_hashes = substring_dedup._ngram_hashes
    monkeypatch.setattr(
        substring_dedup,
        "_ngram_hashes",
        lambda *args: original_ngram_hashes(*args) >> 55,
    )
    rows = [(doc_id, random_text(doc_id, 40, 3)) for doc_id in range(12)]
    deduped = remove_repeated_passages(
        documents(spark, rows), window_words=5, anchor_words=3
    )
    assert collect_sorted_rows(deduped) == reference_substring_dedup(rows, 5)


def test_sample_corpus_matches_reference_sql(spark, small_dir, small_db):
    assert_matches_sql(
        repeated_passages(spark, small_dir), small_db, load_sql("repeated_passages")
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, random_text(1, 50))]], ids=["empty", "unique"]
)
def test_removes_nothing_without_duplicates(spark, rows):
    assert collect_sorted_rows(
        remove_repeated_passages(documents(spark, rows))
    ) == reference_substring_dedup(rows, 20)
