"""Test streaming jobs, including recovery after a failure in the middle of a micro-batch."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from firmlake.changes.updates import UPDATE_SCHEMA, UPDATES
from firmlake.register import ESTABLISHMENTS, MUNICIPALITIES
from firmlake.session import SHUFFLE_PARTITIONS, temporary_settings
from firmlake.sources.tables import GOLD, STATE, read_lake_table
from firmlake.streaming import replay
from firmlake.streaming.arriving_files import ArrivingFiles
from firmlake.streaming.clean_updates import CleanUpdates
from firmlake.streaming.daily_counts import DailyStatusCounts
from firmlake.streaming.live_counts import LiveMunicipalityCounts
from firmlake.streaming.quick_closures import (
    QuickClosures,
    build_candidate_pairs,
    quick_closures,
)
from firmlake.streaming.sessions import FilingSessions
from tests.support import (
    establishment,
    collect_sorted_rows,
    stopping_before,
    update,
    make_updates_df,
    write_delivery_file,
    write_extract,
    write_rows,
)


@pytest.fixture
def extract(spark, tmp_path):
    tables = {
        ESTABLISHMENTS: [
            establishment("a"),
            establishment("a"),
            establishment("b", cod_municipio="0002"),
        ],
        MUNICIPALITIES: [{"cod_municipio": "0001", "descricao": "UM"}],
    }
    return write_extract(spark, tmp_path / "extract", tables)


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "inbox"


@pytest.fixture
def feed(extract, inbox, lake):
    """Return a helper that writes any updates to an inbox file and runs a new job instance on all available input."""

    def run_job(job_class, *updates):
        if updates:
            write_rows(
                inbox / f"{len(list(inbox.glob('*')))}.parquet", UPDATE_SCHEMA, updates
            )
        job = job_class(extract, lake)
        job.catch_up(str(inbox), state_partitions=2)
        return job

    return run_job


def test_each_file_is_ingested_exactly_once(feed, inbox):
    write_delivery_file(inbox / "1.ESTABELE", [establishment(), establishment(uf="EX")])
    write_delivery_file(inbox / "1.ESTABELE.bak", [establishment()])
    assert collect_sorted_rows(feed(ArrivingFiles).result()) == [
        ("SP", "0001", "UM", 1)
    ]

    write_delivery_file(
        inbox / "2.ESTABELE", [establishment(), establishment(cod_municipio="0002")]
    )
    with stopping_before(GOLD):
        feed(ArrivingFiles)
    job = feed(ArrivingFiles)
    assert collect_sorted_rows(job.result()) == [("SP", "0001", "UM", 2)]
    assert (job.bronze.read().count(), job.silver.read().count()) == (4, 3)


def test_each_update_is_cleaned_exactly_once_despite_late_duplicates(feed):
    first_update = update(1, "2024-01-01")
    feed(CleanUpdates, first_update, update(2, "2024-06-30", "D", uf=None))
    with stopping_before("quarantine"):
        feed(
            CleanUpdates,
            first_update,
            update(3, "2023-01-01", uf="EX"),
            update(4, "2023-01-01", cod_municipio="9"),
        )
    assert collect_sorted_rows(
        feed(CleanUpdates).result().select("update_id", "outcome", "municipio")
    ) == [
        (1, "accepted", "UM"),
        (2, "removal", None),
        (3, "rejected", None),
        (4, "accepted", None),
    ]


def test_late_update_is_counted_by_event_date(spark, feed, lake):
    on_time_update = update(1, "2024-01-01", "I", received_at="2024-01-02")
    feed(DailyStatusCounts, on_time_update, update(2, "2024-06-30"))
    with stopping_before(GOLD):
        feed(
            DailyStatusCounts,
            on_time_update,
            update(3, "2024-01-01T23:59", received_at="2024-07-01", uf="sp"),
        )
    result_df = feed(DailyStatusCounts).result()
    gold_df = spark.read.parquet(lake.path(GOLD, DailyStatusCounts.name))
    assert collect_sorted_rows(
        gold_df.select(result_df.columns)
    ) == collect_sorted_rows(result_df)
    assert collect_sorted_rows(result_df) == [
        (date(2024, 1, 1), "SP", "Ativa", 2, 1, 1),
        (date(2024, 6, 30), "SP", "Ativa", 1, 0, 0),
    ]


def test_state_store_settings_apply_to_stream_without_changing_session(
    spark, feed, lake
):
    original_settings = spark.conf.getAll
    feed(DailyStatusCounts, update(1, "2024-01-01"))
    state_store_dir = Path(
        lake.path(STATE, DailyStatusCounts.name, "checkpoint", "state", "0")
    )
    assert sorted(
        changelog.parent.name for changelog in state_store_dir.glob("*/1.changelog")
    ) == ["0", "1"]
    assert spark.conf.getAll == original_settings


def test_live_counts_publish_decreases_and_ignore_stale_updates(spark, feed, lake):
    def read_published_counts():
        return collect_sorted_rows(
            read_lake_table(spark, lake, GOLD, LiveMunicipalityCounts.name)
        )

    feed(LiveMunicipalityCounts, update(5, "2024-02-01", cnpj="b"))
    assert read_published_counts() == [("0001", 2, 1, 1), ("0002", 0, 0, -1)]
    with stopping_before(GOLD):
        feed(
            LiveMunicipalityCounts,
            update(4, "2024-01-01", "D", cnpj="b"),
            update(6, "2024-03-01", "D", cnpj="a"),
        )
    assert collect_sorted_rows(feed(LiveMunicipalityCounts).result()) == [
        ("0001", 1, 1)
    ]
    assert read_published_counts()[0] == ("0001", 1, 1, -1)


def test_late_update_merges_two_sessions(spark, feed, lake):
    first_update = update(1, "2024-01-01T10:00")
    assert (
        feed(FilingSessions, first_update, update(2, "2024-01-01T11:00", "D"))
        .result()
        .count()
        == 2
    )
    with stopping_before(GOLD):
        feed(
            FilingSessions,
            first_update,
            update(3, "2024-01-01T10:30", cnpj_ordem="0002"),
        )
    merged_session = (
        "00000001",
        datetime(2024, 1, 1, 10),
        datetime(2024, 1, 1, 11),
        3,
        2,
        1,
    )
    assert collect_sorted_rows(feed(FilingSessions).result()) == [merged_session]
    assert collect_sorted_rows(
        spark.read.parquet(lake.path(GOLD, FilingSessions.name)).drop("bucket")
    ) == [merged_session]


def test_quick_closure_is_detected_when_events_arrive_out_of_order(feed):
    closure_times = {
        2: "2024-01-31",
        3: "2024-01-31T00:00:01",
        4: "2023-12-31T23:59:59",
        5: "2024-01-01",
    }
    closures = [
        update(update_id, event_time, st_cadastral="08")
        for update_id, event_time in closure_times.items()
    ]
    assert feed(QuickClosures, *closures).result().isEmpty()
    opening = update(1, "2024-01-01", "I")
    alerts_df = feed(QuickClosures, opening, opening, closures[0]).result()
    assert collect_sorted_rows(alerts_df.select("opening_id", "closure_id")) == [
        (1, 2),
        (1, 5),
    ]


def test_hot_establishment_key_is_joined_by_time_bucket(spark):
    days = [str(date(2020, 1, 1) + timedelta(days=10 * index)) for index in range(150)]
    openings = [update(index, day, "I") for index, day in enumerate(days)]
    closures = [
        update(1000 + index, day, st_cadastral="08") for index, day in enumerate(days)
    ]
    updates_df = make_updates_df(spark, openings + closures)
    expected = [
        (opening_index, 1000 + closure_index)
        for opening_index in range(150)
        for closure_index in range(opening_index, min(opening_index + 4, 150))
    ]
    assert (
        sorted(
            collect_sorted_rows(
                quick_closures(updates_df).select("opening_id", "closure_id")
            )
        )
        == expected
    )

    pairs_per_join_key = [
        pair_count
        for *_, pair_count in collect_sorted_rows(
            build_candidate_pairs(updates_df).groupBy("slot", "salt").count()
        )
    ]
    assert (
        sum(pairs_per_join_key) < 2 * len(expected)
        and max(pairs_per_join_key) < len(expected) / 20
    )


def test_replay_of_many_files_uses_one_state_partition_per_core(
    spark, tmp_path, monkeypatch
):
    num_cores = spark.sparkContext.defaultParallelism
    company_ids = range(10 * num_cores)
    openings = [
        update(2 * company_id, "2024-01-01", "I", cnpj=str(company_id))
        for company_id in company_ids
    ]
    closures = [
        update(
            2 * company_id + 1, "2024-01-20", cnpj=str(company_id), st_cadastral="08"
        )
        for company_id in company_ids
    ]
    write_rows(
        tmp_path / "extract" / f"{UPDATES}.parquet", UPDATE_SCHEMA, openings + closures
    )
    monkeypatch.setattr(replay, "SMALLEST_FILE_BYTES", 1)
    monkeypatch.setattr(replay, "scratch_folder", lambda _: str(tmp_path))
    with temporary_settings(spark, {SHUFFLE_PARTITIONS: str(2 * num_cores)}):
        alerts_df = replay.replay_updates(
            QuickClosures, spark, str(tmp_path / "extract")
        )
    assert sorted(
        collect_sorted_rows(alerts_df.select("opening_id", "closure_id"))
    ) == [(2 * n, 2 * n + 1) for n in company_ids]
    state_store_dir = (
        tmp_path / STATE / QuickClosures.name / "checkpoint" / "state" / "0"
    )
    assert len(list(state_store_dir.glob("[0-9]*"))) == num_cores
