"""Test that the data quality jobs write the expected output and detect bad data."""

import pytest

from firmlake.plans.extract import Extract
from firmlake.plans.gold import gold_publish_all_marts, write_mart
from firmlake.plans.marts import BY_STATE
from firmlake.quality import deliveries, quarantine
from firmlake.quality.drift import measure_drift
from firmlake.quality.profiles import audit_inferred_types, profile_columns
from firmlake.quality.reconciliation import MartReconciliationError, reconcile
from firmlake.quality.repairs import split_merged_fields
from firmlake.quality.salvage import repair_rejected_rows
from firmlake.register import COMPANIES, ESTABLISHMENTS, RECORD_TABLES
from firmlake.sources.tables import BRONZE, QUARANTINE, SILVER, read_lake_table
from tests.support import establishment, make_df, run_query, collect_sorted_rows


def test_quarantine_and_silver_counts_sum_to_landed_establishments(
    spark, odd_dir, odd_extract, lake
):
    quarantine.establishment_quarantine(spark, odd_dir, lake.root)
    quarantined_df, valid_df = (
        read_lake_table(spark, lake, layer, ESTABLISHMENTS.name)
        for layer in (QUARANTINE, SILVER)
    )
    assert quarantined_df.columns == [*ESTABLISHMENTS.columns, "reasons"]
    assert (
        quarantined_df.count() + valid_df.count()
        == odd_extract.landed(ESTABLISHMENTS).count()
    )


def test_quarantine_and_silver_counts_sum_to_landed_companies(
    spark, odd_dir, odd_extract, lake
):
    quarantine.company_quarantine(spark, odd_dir, lake.root)
    quarantined_df = read_lake_table(spark, lake, QUARANTINE, COMPANIES.name)
    assert set(COMPANIES.columns) < set(quarantined_df.columns)
    assert (
        quarantined_df.count() + odd_extract.companies().count()
        == odd_extract.landed(COMPANIES).count()
    )


def test_every_checked_line_is_either_landed_or_quarantined(
    spark, odd_dir, odd_db, lake
):
    malformed_count = deliveries.malformed_line_quarantine(
        spark, odd_dir, lake.root
    ).count()
    bronze_tables = {
        spec: read_lake_table(spark, lake, BRONZE, spec.name) for spec in RECORD_TABLES
    }
    line_counts = dict(
        run_query(
            odd_db, "SELECT dataset, count(*) FROM ${delivered_fields} GROUP BY 1"
        )
    )
    assert all(tuple(df.columns) == spec.columns for spec, df in bronze_tables.items())
    assert malformed_count + sum(df.count() for df in bronze_tables.values()) == sum(
        line_counts[spec.name] for spec in RECORD_TABLES
    )


def test_reconciliation_raises_on_mart_total_mismatch(spark, small_dir, lake):
    gold_publish_all_marts(spark, small_dir, lake.root)
    write_mart(make_df(spark, "uf string, Total bigint", [("SP", 1)]), lake, BY_STATE)
    with pytest.raises(MartReconciliationError, match=BY_STATE.name):
        reconcile(Extract(spark, small_dir), lake)


def test_empty_columns_are_profiled(spark):
    empty_df = make_df(spark, "a string", [])
    assert collect_sorted_rows(profile_columns(empty_df)) == [
        ("a", 0, 0, 0, None, None, 0)
    ]
    assert collect_sorted_rows(audit_inferred_types({"t": empty_df})) == [
        ("t", "a", 0, 0, 0, "string", False)
    ]


def test_only_first_merged_field_is_split(spark):
    # Synthetic malformed rows.
    malformed_rows = [
        ('1";"2";"x', '3";"4', None),
        ("1", '";"', None),
        ('1";"2', "3", "full"),
        ('1"', ';"2', None),
    ]
    repaired_df = split_merged_fields(
        make_df(spark, "a string, b string, c string", malformed_rows)
    )
    assert collect_sorted_rows(repaired_df) == [
        ("1", None, None),
        ("1", '2";"x', '3";"4'),
    ]


def test_repair_normalizes_formats_and_imputes_only_unambiguous_values(
    spark, either_ansi_mode
):
    valid_rows = [
        establishment(cep="01001000"),
        establishment(cep="20040002", cod_municipio="0002", uf="RJ"),
        establishment(cep="20040003", cod_municipio="0003", uf="RJ"),
    ]
    rejected_rows = [
        establishment("spelling", st_cadastral="2", uf=" sp", dt_inicio="2005-01-03"),
        establishment("no place", cep="01001999", cod_municipio=None, uf="XX"),
        establishment("shared postcode", cep="20040009", cod_municipio=None),
        establishment("abroad", uf="EX"),
        establishment("no such day", dt_inicio="2019-02-29"),
    ]
    repaired_df = repair_rejected_rows(
        make_df(spark, ESTABLISHMENTS.schema, valid_rows + rejected_rows)
    )
    assert collect_sorted_rows(
        repaired_df.select(
            "cnpj", "st_cadastral", "uf", "cod_municipio", "dt_inicio", "reasons"
        )
    ) == [
        ("no place", "02", "SP", "0001", "20100104", "no_municipality,bad_state"),
        (
            "spelling",
            "02",
            "sp",
            "0001",
            "20050103",
            "bad_status,bad_state,bad_start_date",
        ),
    ]


def test_drift_is_detected_when_delivery_is_missing_a_state(spark):
    old_rows = [
        establishment(uf=uf, st_cadastral=status)
        for uf in ("SP", "RJ")
        for status in ("02", "08")
    ] * 50
    new_rows = [row for row in old_rows if row["uf"] == "SP"]
    report_df = measure_drift(
        *(make_df(spark, ESTABLISHMENTS.schema, rows) for rows in (old_rows, new_rows))
    )
    drifted_df = report_df.filter("verdict != 'stable'").select(
        "trait", "old_rows", "new_rows", "vanished_values", "verdict"
    )
    assert collect_sorted_rows(drifted_df) == [("state", 200, 100, 1, "different")]
