"""Test reports on small synthetic datasets against hand-computed results."""

from datetime import date
from math import comb

import pytest
from pyspark.sql import functions as F

from firmlake.analytics.lifecycle import shift_share
from firmlake.changes.movements import (
    arrival_delays,
    build_before_after_states,
    count_moves,
    count_transitions,
)
from firmlake.network.succession import find_successors
from firmlake.operators import itemsets
from firmlake.operators.itemsets import deduplicate_baskets, find_frequent_itemsets
from firmlake.plans import silver, steps
from firmlake.plans.star import star_schema_export
from firmlake.quality import contradictions
from firmlake.quality.deliveries import delivery_manifest, malformed_line_quarantine
from firmlake.quality.drift import delivery_drift
from firmlake.register import COMPANIES, ESTABLISHMENTS, MUNICIPALITIES, PARTNERS
from firmlake.sources.archive import LINE_SCHEMA, LOOKUP_LINES_TABLE, RECORD_LINES_TABLE
from firmlake.sources.scratch import materialize, release_materialized
from tests.support import (
    assert_same_rows,
    company,
    list_data_files,
    encode_delivery_line,
    establishment,
    make_df,
    person_partner_row,
    get_query_plan,
    collect_sorted_rows,
    silver_establishments,
    update,
    make_updates_df,
    write_extract,
)


def closed_establishment(cnpj: str, closure_date: str, **overrides) -> dict:
    return establishment(
        cnpj, st_cadastral="08", dt_st_cadastral=closure_date, **overrides
    )


def opened_establishment(cnpj: str, opening_date: str, **overrides) -> dict:
    return establishment(
        cnpj, dt_inicio=opening_date, dt_st_cadastral=opening_date, **overrides
    )


@pytest.fixture
def extract_dir(spark, tmp_path):
    establishments = [
        establishment("a"),
        establishment("a"),
        establishment("b"),
        closed_establishment("b", "20200101", cod_municipio="0009"),
    ]
    municipalities = [
        {"cod_municipio": "0001", "descricao": name}
        for name in ("VILA NOVA", "VILA", "VILA")
    ]
    return write_extract(
        spark,
        tmp_path / "extract",
        {ESTABLISHMENTS: establishments, MUNICIPALITIES: municipalities},
    ).folder


def test_successor_opens_within_max_gap_in_same_activity(spark):
    establishments = [
        closed_establishment("old", "20200101"),
        closed_establishment("older", "20190601"),
        opened_establishment("same day", "20200101"),
    ]
    establishments += [
        opened_establishment("new", "20200131"),
        opened_establishment("late", "20200201"),
        opened_establishment("elsewhere", "20200110", uf="BA"),
    ]
    partners_df = make_df(
        spark,
        PARTNERS.schema,
        [
            person_partner_row(row["cnpj"], "ANA LIMA", "***123456**")
            for row in establishments
        ],
    )
    successors_df = find_successors(
        partners_df, silver_establishments(spark, establishments), max_gap_days=30
    )
    assert collect_sorted_rows(
        successors_df.select("cnpj", "previous_cnpj", "gap_days")
    ) == [("new", "old", 30)]


def test_shift_share_decomposes_growth_into_three_effects(spark):
    # Division 01 doubles from 2 to 4 and division 02 halves from 2 to 1, so national growth is 25%.
    establishments = [
        establishment(),
        establishment(uf="BA"),
        opened_establishment("1", "20200101"),
        opened_establishment("2", "20200101"),
    ]
    establishments += [
        establishment(uf="BA", cod_cnaes="0200000"),
        closed_establishment("3", "20200101", uf="BA", cod_cnaes="0200000"),
    ]
    effects_df = shift_share(
        silver_establishments(spark, establishments),
        date(2018, 12, 31),
        date(2023, 12, 31),
    )
    assert_same_rows(
        collect_sorted_rows(effects_df),
        [("SP", 1, 3, 0.25, 0.75, 1.0), ("BA", 3, 2, 0.75, -0.75, -1.0)],
    )


def test_transitions_and_moves_use_latest_valid_update(spark):
    updates = [
        update(1, "2024-02-01", cnpj="a", st_cadastral="08", cod_municipio="0002"),
        update(2, "2024-01-01", cnpj="a", st_cadastral="03", cod_municipio="0003"),
        update(3, "2024-01-01", "D", cnpj="b"),
        update(4, "2024-01-01", cnpj="c", st_cadastral="08", uf="EX"),
        update(5, "2024-01-01", "I", cnpj="e", cod_municipio="0002"),
    ]
    states_df = build_before_after_states(
        silver_establishments(spark, map(establishment, "abcdd")),
        make_updates_df(spark, updates),
    )
    assert collect_sorted_rows(count_transitions(states_df)) == [
        ("Ativa", "Ativa", 2, 0.5),
        ("Ativa", "Ausente", 1, 0.25),
        ("Ativa", "Baixada", 1, 0.25),
        ("Ausente", "Ativa", 1, 1.0),
    ]
    municipalities_df = make_df(spark, MUNICIPALITIES.schema, [("0001", "VILA")])
    assert collect_sorted_rows(count_moves(states_df, municipalities_df)) == [
        ("0001", 0, 1, -1, "VILA"),
        ("0002", 1, 0, 1, None),
    ]


def test_arrival_delay_thresholds_are_inclusive(spark):
    arrival_times = [
        "2024-01-01T01:00",
        "2024-01-01T01:00:01",
        "2024-01-08",
        "2024-02-10",
    ]
    updates = [
        update(update_id, "2024-01-01", received_at=arrival_time)
        for update_id, arrival_time in enumerate(arrival_times)
    ]
    delays_df = arrival_delays(make_updates_df(spark, [*updates, updates[0]]))
    assert collect_sorted_rows(delays_df) == [
        ("2024-01", "U", 4, 0.25, 0.5, 0.75, 0.75, 40)
    ]


def test_impossible_dates_are_flagged(spark):
    establishments = [
        establishment("a"),
        opened_establishment(
            "a", "20090101", cnpj_ordem="0002", identificador_mtz_fil="2"
        ),
    ]
    establishments += [
        opened_establishment("b", "20240101"),
        closed_establishment("c", "20100103"),
        opened_establishment("d", "20231231"),
    ]
    findings_df = contradictions.find_impossible_dates(
        silver_establishments(spark, establishments), date(2023, 12, 31)
    )
    assert collect_sorted_rows(
        findings_df.select("cnpj", "cnpj_ordem", "findings")
    ) == [
        ("a", "0002", "branch_before_head_office"),
        ("b", "0001", "opened_in_future,status_in_future"),
        ("c", "0001", "status_before_opening"),
    ]


def test_exact_duplicates_are_not_conflicts(spark, extract_dir):
    code_conflicts_df = contradictions.code_list_conflicts(spark, extract_dir)
    assert collect_sorted_rows(code_conflicts_df) == [
        ("municipios", "0001", 2, "VILA", "VILA NOVA", 3)
    ]
    row_conflicts_df = contradictions.conflicting_establishment_rows(spark, extract_dir)
    assert collect_sorted_rows(row_conflicts_df) == [
        ("b", "0001", 2, "st_cadastral,dt_st_cadastral,cod_municipio")
    ]


def test_star_schema_keeps_unmatched_codes(spark, extract_dir):
    star_df = star_schema_export(spark, extract_dir)
    dimension_columns = ["place_key", "municipio", "activity_key", "atividade"]
    result_df = star_df.select(
        *dimension_columns, "status", "opening_year", "establishments"
    )
    assert collect_sorted_rows(result_df) == [
        (1, "VILA", 1, None, "Ativa", 2010, 3),
        (2, None, 1, None, "Baixada", 2010, 1),
    ]


def test_headerless_tables_get_column_names_by_position(spark, tmp_path):
    for spec, row in ((COMPANIES, company()), (ESTABLISHMENTS, establishment())):
        headerless_df = make_df(spark, spec.schema, [row]).toDF(
            *(f"_c{index}" for index in range(len(row)))
        )
        headerless_df.write.parquet(str(tmp_path / spec.name))
    assert (
        steps.companies_named_by_position(spark, str(tmp_path)).first().asDict()
        == company()
    )
    assert silver.silver_companies(spark, str(tmp_path)).first().capital_social == 1000
    assert silver.silver_establishments(spark, str(tmp_path)).first().dt_inicio == date(
        2010, 1, 4
    )


def test_quality_checks_match_for_raw_files_and_archive(spark, tmp_path, extract_dir):
    files = {
        "a b+ç.ESTABELE": [
            encode_delivery_line(establishment(nome="AÇAÍ")),
            b"",
            b'"cut',
        ],
        "old/1.ESTABELE": [b"x"],
    }
    for name, lines in files.items():
        (path := tmp_path / "the files" / name).parent.mkdir(parents=True)
        path.write_bytes(b"".join(line + b"\r\n" for line in lines))
    rows = [
        (line_number, name, line)
        for name, lines in files.items()
        for line_number, line in enumerate(lines, 1)
    ]
    for table, lines in ((RECORD_LINES_TABLE, rows), (LOOKUP_LINES_TABLE, [])):
        make_df(spark, LINE_SCHEMA, lines).write.parquet(
            str(tmp_path / "archive" / f"{table}.parquet")
        )

    for check, extra_args in (
        (delivery_manifest, []),
        (malformed_line_quarantine, []),
        (delivery_drift, [extract_dir]),
    ):
        file_results, archive_results = (
            collect_sorted_rows(check(spark, str(tmp_path / name), *extra_args))
            for name in ("the files", "archive")
        )
        assert file_results
        assert_same_rows(file_results, archive_results)


def test_large_baskets_are_repartitioned_before_candidate_expansion(spark, monkeypatch):
    candidate_dfs = []
    original_frequent = itemsets._frequent
    monkeypatch.setattr(
        itemsets,
        "_frequent",
        lambda df, *args: candidate_dfs.append(df) or original_frequent(df, *args),
    )
    baskets_df = spark.range(3, numPartitions=1).selectExpr(
        "array_append(sequence(1L, 20L), 100 + id) AS codes"
    )
    itemsets_by_size = find_frequent_itemsets(
        deduplicate_baskets(baskets_df, F.col("codes"))[0], min_baskets=3, max_size=4
    )
    assert [df.count() for df in itemsets_by_size.values()] == [
        comb(20, size) for size in itemsets_by_size
    ]
    assert get_query_plan(itemsets_by_size[4]).count("REPARTITION_BY_NUM") == 2
    assert (
        max(
            row_count
            for _, row_count in collect_sorted_rows(
                candidate_dfs[-1].groupBy(F.spark_partition_id()).count()
            )
        )
        < comb(20, 4) / 4
    )


def test_release_materialized_deletes_only_scratch_tables(spark, extract_dir):
    source_df = spark.read.parquet(f"{extract_dir}/{MUNICIPALITIES.name}.parquet")
    materialized_df = materialize(source_df)
    scratch_dir = (
        materialized_df.inputFiles()[0].removeprefix("file://").rsplit("/", 1)[0]
    )
    assert list_data_files(scratch_dir)
    release_materialized(source_df, materialized_df, materialized_df)
    assert source_df.count() == 3 and not list_data_files(scratch_dir)
