import numpy as np
import pytest
from pyspark.sql import functions as F

from firmlake.llm import vector_search
from firmlake.llm.queries import nearest_embeddings
from firmlake.llm.vector_search import (
    approximate,
    refine_top_k,
    compute_score_bounds,
    find_top_inner_products,
)
from firmlake.plain_sql import load_sql
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_matches_sql, make_df, sort_rows, collect_sorted_rows


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "vec_id long, vector array<long>", rows)
    )


def brute_force_search(rows: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    def drop_nulls(records: list[tuple]) -> list[tuple]:
        return [row for row in records if None not in row and None not in row[1]]

    def score(left: list[int], right: list[int]) -> int:
        return min(max(sum(x * y for x, y in zip(left, right)), -(2**63)), 2**63 - 1)

    results = []
    for query_id, query in drop_nulls(queries):
        ranked = sorted(
            (-score(query, vector), vec_id)
            for vec_id, vector in drop_nulls(rows)
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sort_rows(results)


@pytest.mark.parametrize("k, cells", [(5, 4), (1000, 32)])
def test_ties_and_edge_cases_match_brute_force_across_files_and_blocks(spark, k, cells):
    random_rows = list(
        enumerate(np.random.default_rng(0).integers(-200, 200, (300, 6)).tolist())
    )
    duplicates = [(vec_id, [150] * 6) for vec_id in range(300, 450)]
    edge_cases = [
        (500, None),
        (501, [1, None]),
        (502, []),
        (503, [0] * 6),
        (None, [999] * 6),
        (504, [7]),
        (504, [7]),
    ]
    edge_cases += [
        (505, [1] * 9),
        (506, [2**62, -(2**62)]),
        (507, [-(2**63), 2**63 - 1]),
        (508, [2**53 + 1]),
    ]
    rows = random_rows + duplicates + edge_cases
    queries = rows[:450:20] + edge_cases
    result = find_top_inner_products(
        make_vectors_df(spark, rows),
        make_vectors_df(spark, queries),
        k,
        cells,
        1200,
        120,
    )
    assert collect_sorted_rows(result) == brute_force_search(rows, queries, k)


def test_score_bounds_hold_and_prune_most_vectors(monkeypatch):
    vectors = np.floor(np.random.default_rng(1).normal(0, 8, (5000, 64))).astype(
        np.int64
    )
    index_file = {
        "ids": np.arange(5000),
        "vectors": vectors,
        **approximate(vectors, 32),
    }
    read_counts = []
    monkeypatch.setattr(
        vector_search,
        "_exact_scores",
        lambda batch, query: read_counts.append(len(batch)) or batch @ query,
    )
    for query, (lower, upper) in zip(
        vectors[:10], compute_score_bounds(index_file, vectors[:10]), strict=True
    ):
        assert (lower <= vectors @ query).all() and (vectors @ query <= upper).all()
        assert (
            list(refine_top_k(index_file, query, -1, lower, upper, 20)[1])
            == sorted(vectors @ query)[:-21:-1]
        )
    assert sum(read_counts) < 0.05 * 10 * len(vectors)


def test_only_finite_vectors_are_converted_to_integers(spark):
    embeddings = [
        [0.5, -0.001],
        [float("nan")],
        [float("-inf")],
        [1.0, None],
        None,
        [],
        [3e38],
    ]
    df = make_df(spark, "vec_id long, embedding array<float>", enumerate(embeddings))
    converted = collect_sorted_rows(
        df.select("vec_id", vector_search.to_integer_vector(F.col("embedding"), 64))
    )
    assert [vector for _, vector in converted] == [
        [32, -1],
        None,
        None,
        None,
        None,
        [],
        [2**63 - 1],
    ]


def test_sample_embeddings_match_reference_sql(spark, small_dir, small_db):
    assert_matches_sql(
        nearest_embeddings(spark, small_dir), small_db, load_sql("nearest_embeddings")
    )


@pytest.mark.parametrize(
    "rows, queries", [([], []), ([(1, [1])], []), ([(1, [1])], [(1, [1])])]
)
def test_returns_no_rows_without_queries_or_candidates(spark, rows, queries):
    assert find_top_inner_products(
        make_vectors_df(spark, rows), make_vectors_df(spark, queries), 3
    ).isEmpty()
