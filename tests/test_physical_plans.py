"""Test physical plan properties that determine scalability but do not show up in results on small data."""

import re

import pytest
from pyspark.sql import functions as F

from firmlake.changes.history import versions
from firmlake.changes.snapshots import compare_extracts
from firmlake.jobs import JOBS
from firmlake.operators.relate import attach_names, count_by, lookup_join, rebalance_by
from firmlake.plans import directories
from firmlake.plans.marts import BY_MUNICIPALITY, MARTS, build_marts
from firmlake.plans.recipes import CHECKED_COLUMNS
from firmlake.register import ACTIVITIES, ESTABLISHMENTS, MUNICIPALITIES, RECORD_TABLES
from firmlake.session import temporary_settings
from firmlake.sources.scratch import materialize
from tests.support import get_query_plan

NUM_ROWS = 120_000


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with a third of its rows on one key, with thresholds lowered so Spark treats it as large."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    }
    with temporary_settings(spark, settings):
        yield spark.range(NUM_ROWS, numPartitions=16).selectExpr(
            "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
        )


def largest_task_share(df):
    partition_stats = (
        df.groupBy(F.spark_partition_id())
        .agg(F.count("*").alias("rows"), F.max("value"))
        .collect()
    )
    assert sum(partition.rows for partition in partition_stats) == NUM_ROWS
    return max(partition.rows for partition in partition_stats) / NUM_ROWS


def test_lookup_join_splits_hot_key_unlike_plain_join(skewed):
    key_counts_df = count_by(skewed, ["key"], "size")
    assert largest_task_share(skewed.join(key_counts_df, "key")) >= 1 / 3
    assert largest_task_share(lookup_join(skewed, key_counts_df, ["key"])) < 0.1


def test_rebalance_splits_skewed_group(skewed):
    assert largest_task_share(rebalance_by(skewed, ["key"])) < 0.1


def make_status_events(df):
    """Build synthetic events one minute apart, each starting a new version of the establishment ``key``."""
    return df.selectExpr(
        "string(key) AS cnpj",
        "string(key % 2) AS cnpj_ordem",
        "timestampadd(MINUTE, id, TIMESTAMP_NTZ '2024-01-01') AS changed_at",
        "id AS update_id",
        "struct(id) AS state",
    )


def test_versioning_short_change_logs_uses_one_shuffle(spark):
    history_df = versions(
        materialize(
            make_status_events(spark.range(1000).selectExpr("id", "id % 100 AS key"))
        )
    )
    assert len(history_df.collect()) == 1000
    final_plan = get_query_plan(history_df, "simple").partition("Initial Plan")[0]
    assert final_plan.count("Exchange hashpartitioning") == 1


def test_versioning_splits_long_change_log_across_tasks(spark, skewed):
    events_df = make_status_events(
        spark.range(NUM_ROWS, numPartitions=16).selectExpr(
            "id", "if(id % 3 = 0, 0, id) AS key"
        )
    )
    assert (
        largest_task_share(versions(events_df).withColumnRenamed("version_no", "value"))
        < 0.1
    )


def test_compare_extracts_shuffles_serialized_rows_once_after_partial_aggregation(
    spark, odd_dir
):
    plan = get_query_plan(compare_extracts(spark, odd_dir, odd_dir), "simple")
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index(
        "partial_min"
    )
    assert "struct(" not in plan


def test_document_export_scans_each_table_once_and_aggregates_after_join(
    spark, odd_extract, lake, monkeypatch
):
    monkeypatch.setattr(directories, "write_json_lines", lambda df, path: df)
    documents_df = directories.company_documents_export(
        spark, odd_extract.folder, lake.root
    )
    landed_files = {
        file for spec in RECORD_TABLES for file in odd_extract.landed(spec).inputFiles()
    }
    plan = get_query_plan(documents_df, "simple")
    assert set(documents_df.inputFiles()) == landed_files and plan.count(
        "FileScan"
    ) == len(RECORD_TABLES)
    assert plan.count("Join") == 1 and plan.rindex("collect_list") < plan.index("Join")


def test_report_uses_column_pruning_and_predicate_pushdown(odd_extract):
    plan = get_query_plan(
        count_by(odd_extract.active_establishments(), ["uf"], "total")
    )
    assert set(
        re.findall(r"(\w+):string", re.search("ReadSchema: .*", plan)[0])
    ) == set(CHECKED_COLUMNS)
    assert "EqualTo(st_cadastral,02)" in re.search("PushedFilters: .*", plan)[0]
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1


def test_mart_aggregates_before_lookup_join(odd_extract):
    lookups = {MUNICIPALITIES: odd_extract.landed(MUNICIPALITIES)}
    plan = get_query_plan(
        build_marts(odd_extract.establishments(), lookups, [BY_MUNICIPALITY])[
            BY_MUNICIPALITY
        ],
        "simple",
    )
    assert (
        plan.index("Join") < plan.index("HashAggregate") < plan.index("partial_count")
    )


def test_multiple_marts_share_one_scan(odd_extract):
    lookups = {spec: odd_extract.names(spec) for spec in (MUNICIPALITIES, ACTIVITIES)}
    for mart_df in build_marts(odd_extract.establishments(), lookups, MARTS).values():
        assert not any(ESTABLISHMENTS.name in file for file in mart_df.inputFiles())


def test_lookup_table_is_broadcast_only_below_threshold(spark, odd_extract):
    def get_join_plan():
        facts_df = odd_extract.landed(ESTABLISHMENTS)
        lookup_df = odd_extract.names(MUNICIPALITIES)
        return get_query_plan(
            attach_names(facts_df, lookup_df, "cod_municipio", "municipio")
        )

    assert "BroadcastHashJoin" in get_join_plan()
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        assert "Broadcast" not in get_join_plan()


def test_company_deduplication_partially_aggregates_before_shuffle(odd_extract):
    plan = get_query_plan(odd_extract.companies(), "simple")
    assert plan.index("Exchange") < plan.index("partial_min")
    assert "Window" not in plan


@pytest.mark.parametrize(
    "job",
    [
        "dashboard_cube",
        "competitors_at_opening",
        "company_footprint",
        "orphan_codes",
        "month_end_active_counts",
    ],
)
def test_reports_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, odd_dir, job
):
    plan = get_query_plan(JOBS[job](spark, odd_dir))
    assert not re.search(
        "Python|InPandas|InArrow|CartesianProduct|NestedLoopJoin|SinglePartition", plan
    )
