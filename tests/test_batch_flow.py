"""Tests for the batch pipeline from delivery through bronze, silver and gold, including failure, resume and refresh."""

import logging
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from firmlake.plans import exports, gold, silver
from firmlake.plans.full_run import ALL_TABLES, refresh_marts, run_all
from firmlake.plans.marts import BY_MUNICIPALITY, BY_STATE, MARTS
from firmlake.register import (
    LOOKUP_TABLES,
    COMPANIES,
    ESTABLISHMENTS,
    MUNICIPALITIES,
    PARTNERS,
    REASONS,
)
from firmlake.sources.tables import GOLD, SILVER, read_lake_table
from tests.support import (
    assert_same_rows,
    company,
    list_data_files,
    establishment,
    person_partner_row,
    get_query_plan,
    run_query,
    collect_sorted_rows,
    silver_companies,
    write_delivery_file,
    write_extract,
    write_rows,
)


@pytest.fixture
def delivery(tmp_path):
    folder = tmp_path / "delivery"
    lookup_rows = [
        {"code": "0001", "name": "SÃO JOÃO"},
        {"code": "0111301", "name": "açúcar"},
    ]
    records_by_dataset = dict.fromkeys(LOOKUP_TABLES, lookup_rows)
    records_by_dataset[COMPANIES] = [company(), company()]
    records_by_dataset[PARTNERS] = [
        person_partner_row("00000001", "ANA LIMA", "***123456**")
    ]
    records_by_dataset[ESTABLISHMENTS] = [
        *[establishment()] * 2,
        establishment(uf="sp"),
        establishment(uf="RJ", cod_municipio="9999"),
        establishment(st_cadastral="2"),
    ]
    for spec, records in records_by_dataset.items():
        write_delivery_file(folder / f"K0.{spec.suffix}", records)
    return folder


def list_stored_files(lake):
    return {table: list_data_files(lake.path(*table)) for table in ALL_TABLES}


def test_resume_after_failure_rebuilds_only_incomplete_tables(
    spark, delivery, lake, monkeypatch, caplog
):
    def fail_after_partial_write(bronze_df):
        write_rows(
            Path(lake.path(SILVER, ESTABLISHMENTS.name, "part-0.parquet")),
            bronze_df.schema,
            [establishment()],
        )
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setitem(
            silver.SILVER_TRANSFORMS, ESTABLISHMENTS, fail_after_partial_write
        )
        run_all(spark, str(delivery), lake.root)
    assert not Path(lake.path(GOLD)).exists()

    files_before = list_stored_files(lake)
    with caplog.at_level(logging.INFO, "firmlake"):
        run_all(spark, str(delivery), lake.root, resume=True)
    files_after = list_stored_files(lake)
    rebuilt_tables = {
        table for table in ALL_TABLES if files_before[table] != files_after[table]
    }
    assert rebuilt_tables == {
        (SILVER, ESTABLISHMENTS.name),
        *((GOLD, mart.name) for mart in MARTS),
    }
    assert {
        "bronze/estabelecimentos has 5 rows",
        "silver/estabelecimentos has 4 rows",
    } <= set(caplog.messages)
    assert [
        collect_sorted_rows(read_lake_table(spark, lake, GOLD, mart.name))
        for mart in MARTS
    ] == [
        [(2, "Ativa", "0001", 3), (2, "Ativa", "9999", 1)],
        [("2010-01", "0001", "SÃO JOÃO", 3)],
        [("0111301", "0001", "acecar", 3), ("0111301", "9999", "acecar", 1)],
        [("RJ", 1), ("SP", 2), ("sp", 1)],
        [("SP", "0001", "SÃO JOÃO", 2), ("sp", "0001", "SÃO JOÃO", 1)],
    ]

    run_all(spark, str(delivery), lake.root, resume=True)
    assert list_stored_files(lake) == files_after


@pytest.mark.parametrize("resume", [False, True])
def test_new_delivery_overwrites_all_previous_data(spark, delivery, lake, resume):
    refresh_marts(spark, str(delivery), lake.root, [BY_STATE])
    old_files = list_data_files(lake.root)
    write_delivery_file(
        delivery / f"K0.{ESTABLISHMENTS.suffix}", [establishment(uf="AC")]
    )
    refresh_marts(spark, str(delivery), lake.root, [BY_STATE], resume)
    assert collect_sorted_rows(read_lake_table(spark, lake, GOLD, BY_STATE.name)) == [
        ("AC", 1)
    ]
    assert not any(file.exists() for file in old_files)


def test_gold_jobs_rebuild_silver_only_when_stale(spark, tmp_path, lake):
    extract = write_extract(
        spark, tmp_path / "extract", {ESTABLISHMENTS: [establishment()]}
    )
    gold.gold_count_by_state(spark, extract.folder, lake.root)
    silver_files = list_data_files(lake.path(SILVER))
    assert (
        tuple(read_lake_table(spark, lake, SILVER, ESTABLISHMENTS.name).columns)
        == ESTABLISHMENTS.columns
    )

    gold.gold_status_by_municipality(spark, extract.folder, lake.root)
    assert list_data_files(lake.path(SILVER)) == silver_files
    write_extract(
        spark, tmp_path / "extract", {ESTABLISHMENTS: [establishment(uf="AC")]}
    )
    assert collect_sorted_rows(
        gold.gold_count_by_state(spark, extract.folder, lake.root)
    ) == [("AC", 1)]


def test_incomplete_delivery_writes_nothing(spark, tmp_path, lake):
    write_delivery_file(tmp_path / f"K0.{ESTABLISHMENTS.suffix}", [establishment()])
    with pytest.raises(FileNotFoundError, match=MUNICIPALITIES.name):
        refresh_marts(spark, str(tmp_path), lake.root, [BY_MUNICIPALITY])
    assert not Path(lake.root).exists()


def test_bronze_table_with_wrong_column_count_is_rejected(spark, tmp_path):
    write_rows(tmp_path / f"{REASONS.name}.parquet", COMPANIES.schema, [company()])
    with pytest.raises(ValueError, match="expected 2 columns"):
        silver.silver_reasons(spark, str(tmp_path))


def test_companies_are_deduplicated_before_validation(spark):
    bronze_rows = [
        company("1", razao_social=None),
        company("1"),
        company("2", razao_social=" "),
        company("2"),
    ]
    assert collect_sorted_rows(
        silver_companies(spark, bronze_rows).select("cnpj", "razao_social")
    ) == [("2", " ")]


def test_each_mart_is_one_sorted_file_and_silver_files_are_sorted_by_state(
    spark, odd_dir, lake
):
    gold.gold_publish_all_marts(spark, odd_dir, lake.root)
    for mart in MARTS:
        (file,) = list_data_files(lake.path(GOLD, mart.name))
        table = pq.read_table(file)
        sort_values = table[mart.sorted_by].to_pylist()
        assert tuple(table.column_names) == mart.columns
        assert sort_values == sorted(sort_values, reverse=True)
    for file in list_data_files(lake.path(SILVER, ESTABLISHMENTS.name)):
        states = pq.read_table(file)["uf"].to_pylist()
        assert states == sorted(states)


def test_sorted_export_is_globally_ordered_across_files(spark, odd_dir, lake):
    row_count = exports.sorted_mart_export(spark, odd_dir, lake.root, files=3).count()
    positions_by_file = [
        pq.read_table(file)["row_position"].to_pylist()
        for file in list_data_files(lake.root)
    ]
    assert len(positions_by_file) == 3
    assert sum(positions_by_file, []) == list(range(1, row_count + 1))


def test_write_partitions_by_state_and_limits_rows_per_file(
    spark, medium_dir, medium_db, lake
):
    report = exports.state_partitioned_write(spark, medium_dir, lake.root).collect()
    expected_sql = "SELECT upper(uf), count(*), count(DISTINCT cod_municipio) FROM ${valid_establishments} GROUP BY 1"
    assert_same_rows([row[:3] for row in report], run_query(medium_db, expected_sql))

    max_rows_per_file = max(1000, sum(row.row_count for row in report) / 10)
    for row in report:
        partition_dir = lake.path(SILVER, ESTABLISHMENTS.name, f"state={row.uf}")
        row_counts = [
            pq.read_metadata(file).num_rows for file in list_data_files(partition_dir)
        ]
        assert (len(row_counts), max(row_counts), sum(row_counts)) == (
            row.file_count,
            row.largest_file_rows,
            row.row_count,
        )
        assert max(row_counts) <= max_rows_per_file
    assert max(row.file_count for row in report) > 1
    single_state_df = read_lake_table(spark, lake, SILVER, ESTABLISHMENTS.name).filter(
        "state = 'SP'"
    )
    assert "PartitionFilters: [isnotnull(state" in get_query_plan(single_state_df)
