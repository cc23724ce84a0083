"""Tests for late, replayed and interrupted update batches."""

from datetime import datetime
from itertools import combinations, product
from pathlib import Path

import pytest

from firmlake.changes.history import StatusHistory, versions
from firmlake.changes.mart_refresh import StatusMart
from firmlake.changes.snapshots import compare_snapshots
from firmlake.changes.upsert import MergedEstablishments
from firmlake.plans.exports import state_partitioned_write
from firmlake.plans.gold import gold_count_by_state, ensure_silver_tables
from firmlake.plans.marts import BY_STATE
from firmlake.register import ESTABLISHMENTS
from firmlake.sources.partitions import PartitionedTable
from firmlake.sources.tables import SILVER, STATE, read_lake_table
from tests.support import (
    list_data_files,
    establishment,
    make_df,
    collect_sorted_rows,
    stopping_before,
    update,
    make_updates_df,
    write_extract,
)

NEWER_UPDATES = [
    update(11, "2024-02-01", cnpj="moves", cod_municipio="0002"),
    update(12, "2024-02-01", "D", cnpj="leaves", uf=None),
    update(13, "2024-02-01", "I", cnpj="opens"),
    update(14, "2024-02-01", cnpj="opens", st_cadastral="08"),
    update(15, "2024-03-01", cnpj="stays", uf="EX"),
]
OLDER_UPDATES = [
    update(1, "2024-01-01", cnpj="moves", cod_municipio="0003"),
    update(2, "2024-01-01", cnpj="leaves"),
]


@pytest.fixture
def extract(spark, tmp_path):
    rows = [establishment(cnpj) for cnpj in ("moves", "moves", "stays", "stays")]
    rows.append(establishment("leaves", cod_municipio="0009"))
    return write_extract(spark, tmp_path / "extract", {ESTABLISHMENTS: rows})


def test_late_and_replayed_batches_do_not_revert_merged_changes(spark, extract, lake):
    for batch_id, batch in [(1, NEWER_UPDATES), (2, OLDER_UPDATES), (1, NEWER_UPDATES)]:
        table = MergedEstablishments(extract, lake)
        table.merge(make_updates_df(spark, batch), batch_id)
    published_df = table.publish()
    assert published_df.columns == [*ESTABLISHMENTS.columns, "update_id"]
    assert collect_sorted_rows(
        published_df.select("cnpj", "st_cadastral", "cod_municipio", "update_id")
    ) == [
        ("moves", 2, "0002", 11),
        ("opens", 8, "0001", 14),
        *[("stays", 2, "0001", None)] * 2,
    ]
    assert collect_sorted_rows(
        table.quarantine.read().select("update_id", "reasons")
    ) == [(15, "bad_state")]


def test_status_mart_recovers_from_crash_between_writes(spark, extract, lake):
    mart = StatusMart(extract, lake)
    assert collect_sorted_rows(mart.start()) == [
        (2, "Ativa", "0001", 4, 0),
        (2, "Ativa", "0009", 1, 0),
    ]
    with stopping_before("totals"):
        mart.apply(make_updates_df(spark, NEWER_UPDATES))

    mart = StatusMart(extract, lake)
    mart.start()
    expected = [
        (2, "Ativa", "0001", 2, -2),
        (2, "Ativa", "0002", 1, 1),
        (8, "Baixada", "0001", 1, 1),
    ]
    for batch in (NEWER_UPDATES, OLDER_UPDATES):
        assert (
            collect_sorted_rows(mart.apply(make_updates_df(spark, batch))) == expected
        )


def test_late_updates_correct_stored_history(spark, lake):
    def apply_updates(*updates):
        history = StatusHistory(spark, lake)
        history.apply(make_updates_df(spark, updates))
        parquet_df = spark.read.parquet(lake.path(SILVER, "status_history"))
        assert collect_sorted_rows(parquet_df.drop("bucket")) == collect_sorted_rows(
            history.rows()
        )
        return collect_sorted_rows(
            history.rows().select(
                "cnpj", "version_no", "st_cadastral", "valid_from", "valid_to"
            )
        )

    january, february, march = (datetime(2024, month, 1) for month in (1, 2, 3))
    first_batch = [
        update(1, "2024-01-01", cnpj="a"),
        update(3, "2024-03-01", cnpj="a"),
        update(4, "2024-01-01", cnpj="b"),
    ]
    assert apply_updates(*first_batch) == [
        ("a", 1, "02", january, None),
        ("b", 1, "02", january, None),
    ]

    with stopping_before(SILVER):
        apply_updates(update(2, "2024-02-01", cnpj="a", st_cadastral="03"))
    assert apply_updates(update(5, "2024-01-01", "D", cnpj="b")) == [
        ("a", 1, "02", january, february),
        ("a", 2, "03", february, march),
        ("a", 3, "02", march, None),
    ]


@pytest.mark.parametrize(
    "longest_whole_log", [0, 3, 100], ids=["by hour", "mixed", "whole"]
)
def test_edge_case_logs_yield_same_versions_with_or_without_hourly_partitioning(
    spark, longest_whole_log
):
    # Synthetic events are 25 minutes apart, so state changes occur both at the start of an hour and within one.
    times = [datetime(2024, 1, 1, *divmod(25 * step, 60)) for step in range(7)]
    active, closed, null_status = ({"status": status} for status in ("02", "08", None))
    rows = [
        *[
            ("a", "1", times[step], step, state)
            for step, state in enumerate(
                [None, active, active, active, None, null_status]
            )
        ],
        *[("a", "1", times[6], 8, closed)] * 2,
        ("a", "1", times[6], 7, active),
        ("a", "1", None, 9, active),
        ("b", "1", None, 10, active),
        ("b", "1", times[0], None, closed),
        ("b", "1", times[0], 11, active),
        ("only removed", "1", times[0], 12, None),
        *[
            (None, None, times[step], 13, state)
            for step, state in [(0, active), (0, closed), (1, closed), (3, active)]
        ],
    ]
    schema = "cnpj string, cnpj_ordem string, changed_at timestamp_ntz, update_id long, state struct<status string>"
    assert collect_sorted_rows(
        versions(make_df(spark, schema, rows), longest_whole_log)
    ) == [
        (None, None, 1, "08", times[0], times[3], False),
        (None, None, 2, "02", times[3], None, True),
        ("a", "1", 1, "02", times[1], times[4], False),
        ("a", "1", 2, None, times[5], times[6], False),
        ("a", "1", 3, "08", times[6], None, True),
        ("b", "1", 1, "02", times[0], None, True),
    ]
    assert versions(make_df(spark, schema, []), longest_whole_log).isEmpty()


def test_snapshot_diff_reports_changes_by_key_and_column(spark):
    old = [
        ("same", "x", None),
        ("same", "y", None),
        ("gone", "x", "x"),
        ("edited", None, "x"),
        ("blank", None, None),
    ]
    new = [
        ("same", "x", None),
        ("come", None, None),
        ("edited", "", "y"),
        ("blank", None, None),
    ]
    snapshots = (
        make_df(spark, "key string, b string, a string", rows) for rows in (old, new)
    )
    assert collect_sorted_rows(compare_snapshots(*snapshots, keys=["key"])) == [
        ("come", "added", None),
        ("edited", "changed", "b,a"),
        ("gone", "removed", None),
    ]


def test_snapshot_diff_uses_smallest_row_per_key_regardless_of_special_characters(
    spark,
):
    # Synthetic strings in ascending order, including the special characters used in row serialization.
    texts = [
        None,
        "",
        "\x00",
        "\x00!",
        "\x00,",
        "\x000",
        "\x01",
        ",",
        "a",
        "a\x00",
        "a ",
        "é",
    ]
    pairs = dict(enumerate(combinations(product(texts, repeat=2), 2)))
    old = [
        (key, *row)
        for key, (smaller, larger) in pairs.items()
        for row in (larger, smaller, larger)
    ]
    new = [(key, *larger) for key, (_, larger) in pairs.items()]
    snapshots = (
        make_df(spark, "key int, a string, b string", rows) for rows in (old, new)
    )
    assert collect_sorted_rows(compare_snapshots(*snapshots, keys=["key"])) == [
        (
            key,
            "changed",
            ",".join(
                name
                for name, old_value, new_value in zip("ab", *rows, strict=True)
                if old_value != new_value
            ),
        )
        for key, rows in pairs.items()
    ]


def test_snapshot_diff_handles_empty_input_null_keys_and_invalid_utf8(spark):
    # Synthetic bytes that are not valid UTF-8.
    old_df, new_df = (
        spark.sql(f"SELECT string(null) AS key, string(X'{hex_byte}') AS a, 'x' AS b")
        for hex_byte in ("E7", "E9")
    )
    assert collect_sorted_rows(compare_snapshots(old_df, new_df, ["key"])) == [
        (None, "changed", "a")
    ]
    assert collect_sorted_rows(compare_snapshots(old_df, new_df.limit(0), ["key"])) == [
        (None, "removed", None)
    ]
    assert compare_snapshots(old_df.limit(0), new_df.limit(0), ["key"]).isEmpty()


def test_snapshot_diff_deduplicates_using_native_type_ordering(spark):
    old = [(1, 10, "x"), (1, 9, "x"), (2, 1, "x")]
    new = [(1, 9, "x"), (2, 2, "x")]
    snapshots = (
        make_df(spark, "key int, a int, b string", rows) for rows in (old, new)
    )
    assert collect_sorted_rows(compare_snapshots(*snapshots, keys=["key"])) == [
        (2, "changed", "a")
    ]


def test_batches_in_same_month_are_both_merged_and_replay_writes_nothing(
    spark, extract, lake
):
    table = MergedEstablishments(extract, lake)
    for batch in (NEWER_UPDATES[1:2], NEWER_UPDATES[2:3]):
        table.merge(make_updates_df(spark, batch), 202402)
    files_before = list_data_files(lake.root)
    table.merge(make_updates_df(spark, NEWER_UPDATES[1:3]), 202402)
    assert list_data_files(lake.root) == files_before
    assert {row.cnpj for row in table.publish().collect()} == {
        "moves",
        "opens",
        "stays",
    }
    assert spark.read.parquet(*map(str, list_data_files(lake.path(STATE)))).count() == 2


def test_gold_reads_upserted_and_partitioned_silver_until_extract_changes(
    spark, extract, lake
):
    def publish_state_counts():
        return collect_sorted_rows(
            gold_count_by_state(spark, extract.folder, lake.root)
        )

    table = MergedEstablishments(extract, lake)
    table.merge(make_updates_df(spark, NEWER_UPDATES), 202402)
    table.publish()
    assert publish_state_counts() == [("SP", 4)]

    state_partitioned_write(spark, extract.folder, lake.root)
    assert publish_state_counts() == [("SP", 5)]
    assert list_data_files(lake.path(SILVER, ESTABLISHMENTS.name, "state=SP"))

    write_extract(
        spark, Path(extract.folder), {ESTABLISHMENTS: [establishment(uf="BA")]}
    )
    assert publish_state_counts() == [("BA", 1)]


def test_temporary_lake_has_all_silver_columns(spark, extract):
    layout = ensure_silver_tables(extract, None, [BY_STATE])
    assert read_lake_table(spark, layout, SILVER, ESTABLISHMENTS.name).columns == list(
        ESTABLISHMENTS.columns
    )


@pytest.mark.parametrize("job", ["mart", "history"])
def test_single_key_batches_read_one_bucket_of_constant_size(
    spark, extract, lake, monkeypatch, job
):
    table = StatusMart(extract, lake) if job == "mart" else StatusHistory(spark, lake)
    if job == "mart":
        table.start()
    table.apply(
        make_updates_df(
            spark, [update(i, "2024-01-01", cnpj=str(i)) for i in range(80)]
        )
    )

    original_read = PartitionedTable.read
    read_stats = set()

    def read_spy(*args):
        df = original_read(*args)
        read_stats.add(
            (len({Path(file).parent for file in df.inputFiles()}), df.count())
        )
        return df

    monkeypatch.setattr(PartitionedTable, "read", read_spy)
    for i in range(20):
        # The history must retain every new event, so replay an existing one to keep its bucket from growing.
        table.apply(
            make_updates_df(
                spark, [update(100 + i if job == "mart" else 7, "2024-01-01", cnpj="7")]
            )
        )
    ((partition_count, row_count),) = read_stats
    assert partition_count == 1 and row_count < 30
