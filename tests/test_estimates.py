"""Tests that compare approximate aggregations and samples with exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from functools import partial

import pytest
from pyspark.sql import functions as F

from firmlake.analytics import estimates
from firmlake.sources.tables import GOLD, read_lake_table
from tests.support import open_duckdb, run_query, collect_sorted_rows


@pytest.fixture(params=["odd_dir", "medium_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_companies_uses_compact_persisted_sketches(spark, folder, lake):
    exact_sql = """SELECT uf, cod_cnaes[1:2] AS division, count(*), count(DISTINCT cnpj)
        FROM ${active_establishments} GROUP BY CUBE (uf, division)"""
    expected = {row[:2]: row[2:] for row in run_query(open_duckdb(folder), exact_sql)}
    result_df = estimates.approx_distinct_companies(spark, folder, lake.root)
    actual = {row[:2]: row[2:] for row in result_df.collect()}
    assert actual.keys() == expected.keys()
    for group, (establishment_count, company_count) in expected.items():
        assert actual[group] == (
            establishment_count,
            pytest.approx(company_count, rel=0.05, abs=2),
        )
    assert all(lake.root in file for file in result_df.inputFiles())
    assert (
        read_lake_table(spark, lake, GOLD, "company_sketches")
        .filter("length(sketch) > 17000")
        .isEmpty()
    )


def test_approx_capital_quantiles_are_observed_values_within_rank_tolerance(
    spark, folder
):
    exact_sql = """SELECT porte_empresa, list(capital_social ORDER BY capital_social)
        FROM ${valid_companies} WHERE capital_social IS NOT NULL GROUP BY 1"""
    capitals_by_size = dict(run_query(open_duckdb(folder), exact_sql))
    actual = estimates.approx_capital_quantiles(spark, folder).collect()
    assert {row[:2] for row in actual} == {
        (size, p) for size in capitals_by_size for p in estimates.PERCENTILES
    }
    for size, percentile, company_count, capital in actual:
        values = capitals_by_size[size]
        min_rank = bisect_left(values, capital) + 1
        max_rank = bisect_right(values, capital)
        tolerance = 0.005 * len(values) + 1
        assert company_count == len(values)
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= len(values) * percentile / 100
            <= max_rank + tolerance
        )


def test_approx_frequent_emails_includes_all_frequent_and_excludes_rare(spark, folder):
    exact_sql = "SELECT lower(trim(email, ' ')), count(*) FROM estabelecimentos WHERE contains(email, '@') GROUP BY 1"
    counts = dict(run_query(open_duckdb(folder), exact_sql))
    total = sum(counts.values())
    actual = {
        row.email: row
        for row in estimates.approx_frequent_emails(spark, folder).collect()
    }
    assert (
        set()
        < {email for email, count in counts.items() if count > 0.002 * total}
        <= actual.keys()
    )
    for email, row in actual.items():
        assert counts[email] >= 0.001 * total
        assert (row.estimated_rows, row.total_rows) == (
            pytest.approx(counts[email], abs=0.001 * total),
            total,
        )


def test_finds_frequent_values_when_cardinality_exceeds_counter_capacity(spark):
    value = F.expr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 33 = 1 THEN 'warm' ELSE string(id) END"
    )
    result_df = estimates.find_frequent_values(
        spark.range(99_000, numPartitions=5), value, min_share=0.02
    )
    approx_count = partial(pytest.approx, abs=0.01 * 99_000)
    assert collect_sorted_rows(result_df) == [
        ("hot", approx_count(33_000), 99_000),
        ("warm", approx_count(3_000), 99_000),
    ]
    assert estimates.find_frequent_values(
        spark.range(0), value, min_share=0.02
    ).isEmpty()


def test_audit_sample_draws_one_percent_per_stratum(spark, folder):
    exact_sql = "SELECT DISTINCT upper(uf), st_cadastral, cnpj, cnpj_ordem FROM ${valid_establishments}"
    population = set(run_query(open_duckdb(folder), exact_sql))
    stratum_sizes = Counter(row[:2] for row in population)
    sample = estimates.stratified_audit_sample(spark, folder).collect()
    sample_sizes = Counter(row[:2] for row in sample)
    assert len({row[:4] for row in sample} & population) == len(sample)
    assert sample_sizes == {
        stratum: math.ceil(size / 100) for stratum, size in stratum_sizes.items()
    }
    assert all(
        row[4:]
        == (stratum_sizes[row[:2]], stratum_sizes[row[:2]] / sample_sizes[row[:2]])
        for row in sample
    )
