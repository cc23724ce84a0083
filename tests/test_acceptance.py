"""Tests for delivery validation before bronze ingestion. All deliveries and their malformed lines are synthetic."""

from pathlib import Path

import pytest

from firmlake.cli import main
from firmlake.plans import acceptance
from firmlake.plans.acceptance import accept_delivery, get_validation_dir
from firmlake.register import CATALOGUE, LOOKUP_TABLES
from firmlake.session import temporary_settings
from firmlake.sources.archive import read_archive, restore_delivery, write_archive
from firmlake.sources.files import Files
from firmlake.sources.tables import BRONZE, Layout
from tests.support import (
    company,
    list_data_files,
    establishment,
    person_partner_row,
    collect_sorted_rows,
    write_delivery_file,
)


@pytest.fixture
def delivery(tmp_path):
    """Write a delivery just within both thresholds: of 20 establishment lines, one is truncated and two are orphans."""
    folder = tmp_path / "delivery"
    for spec in LOOKUP_TABLES:
        lookup_rows = [
            {"code": code, "name": "AÇÚCAR"} for code in ("0111301", "0001", "2062")
        ]
        write_delivery_file(folder / f"a.{spec.suffix}", lookup_rows)
    write_delivery_file(folder / "a.EMPRECSV", [company()])
    write_delivery_file(
        folder / "a.SOCIOCSV", [person_partner_row("00000001", "ANA", None)]
    )
    orphan_rows = [
        establishment("00000009", cod_cnaes="9999999"),
        establishment(cod_municipio="1"),
    ]
    write_delivery_file(
        folder / "a.ESTABELE",
        [*[establishment()] * 16, establishment(cod_cnaes=None), *orphan_rows],
    )
    (folder / "b.ESTABELE").write_bytes(b'\n"00000008";"00\n')
    (folder / "notice.txt").write_bytes(b"read me\n")
    return folder


def read_validation_results(
    spark, delivery: Path | str, lake: Layout
) -> dict[str, list[tuple]]:
    folder = get_validation_dir(spark, str(delivery), lake)
    return {
        name: collect_sorted_rows(spark.read.parquet(f"{folder}/{name}"))
        for name in ("manifest", "faulty_lines", "report")
    }


def test_delivery_at_thresholds_is_fully_ingested_and_archive_validates_identically(
    spark, delivery, lake, tmp_path
):
    report = {
        name: tuple(metrics)
        for name, *metrics in accept_delivery(spark, str(delivery), lake.root).collect()
    }
    assert report.pop("estabelecimentos") == (2, 20, 1, 2, True, True, 20)
    assert report.pop("empresas") == report.pop("socios") == (1, 1, 0, 0, True, True, 1)
    assert report == {spec.name: (1, 3, 0, 0, True, True, 3) for spec in LOOKUP_TABLES}
    results = read_validation_results(spark, delivery, lake)
    assert [line[1:] for line in results["faulty_lines"]] == [
        ("b.ESTABELE", "unclosed_quote", 2, '"00000008";"00')
    ]
    assert ("notice.txt", None, 1, 0, 7, 7) in results["manifest"]

    archive_dir = get_validation_dir(spark, str(delivery), lake)
    other_lake = Layout(str(tmp_path / "other"))
    accept_delivery(spark, archive_dir, other_lake.root)
    assert read_validation_results(spark, archive_dir, other_lake) == results


def test_rejected_delivery_is_recorded_and_preserves_bronze_and_previous_archive(
    spark, delivery, lake
):
    main(["accept", str(delivery), lake.root])
    bronze_files = list_data_files(lake.path(BRONZE))
    first_archive_dir = get_validation_dir(spark, str(delivery), lake)
    archived_rows = collect_sorted_rows(read_archive(spark, first_archive_dir))
    (delivery / "a.EMPRECSV").write_bytes(b'"00000001";"TOO SHORT"\n')
    with pytest.raises(SystemExit, match="because of estabelecimentos, socios;"):
        main(["accept", str(delivery), lake.root, "--max-malformed", "1"])
    assert bronze_files and list_data_files(lake.path(BRONZE)) == bronze_files
    assert collect_sorted_rows(read_archive(spark, first_archive_dir)) == archived_rows
    results = read_validation_results(spark, delivery, lake)
    assert ("estabelecimentos", 2, 20, 1, 19, False, False, 0) in results["report"]
    assert [line[2] for line in results["faulty_lines"]] == [
        "too_few_fields",
        "unclosed_quote",
    ]


def test_empty_delivery_is_rejected_with_one_report_row_per_dataset(
    spark, tmp_path, lake
):
    (tmp_path / "empty").mkdir()
    report = collect_sorted_rows(
        accept_delivery(spark, str(tmp_path / "empty"), lake.root)
    )
    assert report == sorted(
        (spec.name, 0, 0, 0, 0, False, False, 0) for spec in CATALOGUE
    )
    assert not Path(lake.path(BRONZE)).exists()


def test_file_added_during_validation_aborts_ingestion(
    spark, delivery, lake, monkeypatch
):
    def archive_then_add_file(*args):
        lines_df = write_archive(*args)
        (delivery / "late.ESTABELE").write_bytes(b"unchecked\n")
        return lines_df

    monkeypatch.setattr(acceptance, "write_archive", archive_then_add_file)
    with pytest.raises(RuntimeError, match="changed while it was checked"):
        accept_delivery(spark, str(delivery), lake.root)
    assert not Path(lake.path(BRONZE)).exists()


def test_archive_preserves_files_bytes_and_line_order_across_partitions(
    spark, tmp_path
):
    files = {
        ".notes/a b+c": [b"\x00\xff"],
        "_stray": [b"hidden", b""],
        "a.ESTABELE": [b"\xe7 %d" % (i * 7919 % 3001) for i in range(3000)],
        "old/a.ESTABELE": [b"", b"same", b"same"],
    }
    for name, lines in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(b"".join(line + b"\n" for line in lines))
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "2000",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2000",
    }
    with temporary_settings(spark, small_partition_conf):
        archive_df = write_archive(
            spark, str(tmp_path / "in"), str(tmp_path / "archive")
        )
        restored_files = Files(spark).walk(
            restore_delivery(archive_df, whole_files=True)
        )
    expected = [(name, line) for name, lines in files.items() for line in lines]
    assert collect_sorted_rows(archive_df) == [
        (line_id, *line) for line_id, line in enumerate(expected, 1)
    ]
    assert len(restored_files) == len(files)
