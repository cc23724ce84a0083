import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from firmlake.llm.queries import near_copies
from firmlake.llm.simhash import (
    find_near_duplicates,
    group_fingerprints,
    segment_counts,
)
from tests.llm.corpora import (
    documents,
    edge_case_documents,
    random_text,
    smallest_id,
    split_words,
)
from tests.support import make_df, sort_rows, collect_sorted_rows


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_simhash(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_simhash_groups(
    fingerprints: list[tuple], max_distance: int = 3
) -> list[tuple]:
    bits = np.array([fingerprint for _, fingerprint in fingerprints], np.uint64)
    adjacency, labels = np.bitwise_count(
        bits[:, None] ^ bits
    ) <= max_distance, np.arange(len(bits))
    while (
        (new_labels := np.where(adjacency, labels, len(bits)).min(axis=1)) < labels
    ).any():
        labels = new_labels
    component_ids = {
        label: smallest_id(
            fingerprints[row][0] for row in np.flatnonzero(labels == label)
        )
        for label in set(labels)
    }
    return sort_rows(
        (doc_id, to_signed_int64(bits), component_ids[label])
        for (doc_id, bits), label in zip(fingerprints, labels, strict=True)
    )


def test_edge_cases_and_near_duplicates_match_brute_force(spark):
    edited = [random_text(1, 900) + f" edit{i}" for i in range(8)]
    texts = [
        *edited,
        random_text(2, 50),
        random_text(2, 50).upper(),
        "É",
        "é",
        "a b",
        "a b c d",
        random_text(9009, 30),
    ]
    rows = [*enumerate(texts), *edge_case_documents()]
    expected = reference_simhash_groups(
        [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    )
    assert collect_sorted_rows(find_near_duplicates(documents(spark, rows))) == expected


@pytest.mark.parametrize("distance, cell_limit", [(3, 2048), (3, 64), (0, 1)])
def test_transitive_chains_and_skewed_cells_match_brute_force(
    spark, distance, cell_limit
):
    rng = random.Random(0)

    def flip_bits(bits: int, count: int) -> int:
        return bits ^ sum(1 << bit for bit in rng.sample(range(64), count))

    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for _ in range(400):
        chain.append(flip_bits(chain[-1], rng.choice([2, 3, 3, 3, 4])))
    cluster = [flip_bits(centre, rng.randrange(3, 8)) for _ in range(500)]
    fingerprints = list(
        enumerate(
            [
                *chain,
                *cluster,
                *(flip_bits(bits, 3) for bits in cluster),
                *[centre] * 300,
                0,
                2**64 - 1,
            ]
        )
    )
    fingerprints_df = make_df(
        spark,
        "doc_id long, fingerprint long",
        [(doc_id, to_signed_int64(bits)) for doc_id, bits in fingerprints],
    )
    assert collect_sorted_rows(
        group_fingerprints(fingerprints_df, distance, cell_limit)
    ) == reference_simhash_groups(fingerprints, distance)


def test_manhattan_distance_is_lower_bound_on_hamming_distance(spark):
    left = F.xxhash64("id")
    right = F.xxhash64("id").bitwiseXOR(F.col("id"))
    for level in (0, 1, 31, 32):
        manhattan = F.bit_count(
            segment_counts(left, level).bitwiseXOR(segment_counts(right, level))
        )
        assert spark.range(5000).filter(manhattan > F.bit_count("id")).isEmpty()


def test_sample_corpus_matches_brute_force(spark, medium_dir, medium_db):
    texts = medium_db.execute("SELECT doc_id, text FROM documents").fetchall()
    expected = reference_simhash_groups(
        [(doc_id, reference_simhash(text)) for doc_id, text in texts]
    )
    assert collect_sorted_rows(near_copies(spark, medium_dir)) == [
        (i, f"{bits % 2**64:016x}", component_id) for i, bits, component_id in expected
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
