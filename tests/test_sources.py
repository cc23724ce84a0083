"""Test reading deliveries and writing tables. All file contents, including malformed lines, are synthetic."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from firmlake.register import MUNICIPALITIES, REASONS, DatasetSpec
from firmlake.session import run_concurrently, temporary_settings
from firmlake.sources.archive import (
    LINE_SCHEMA,
    parse_archived_records,
    restore_delivery,
)
from firmlake.sources.batches import SUCCESS_MARKER_OPTION, BatchTable
from firmlake.sources.delivery import read_delimited
from firmlake.sources.scratch import materialize, shared_folder
from firmlake.sources.tables import (
    SILVER,
    read_lake_table,
    get_row_counts,
    write_sorted_files,
    write_stage,
    write_table,
)
from tests.support import list_data_files, make_df, sort_rows, collect_sorted_rows

TRIPLES = DatasetSpec("TRI", "triples", ("a", "b", "c"))

PARSED_LINES = {
    b'"02";"0001";" x "': ("02", "0001", " x "),
    b'"1";"RUA X\\";"10"': ("1", "RUA X\\", "10"),
    b'"2";"RUA ""Y""";"a;b"': ("2", 'RUA "Y"', "a;b"),
    b'"";;"a"': (None, None, "a"),
    b'"3";"S\xc3O JO\xc3O";"\xe7"': ("3", "SÃO JOÃO", "ç"),
    b"4;bare": ("4", "bare", None),
    b'"5";"b";"c";"surplus"': ("5", "b", "c"),
    b'"6";"cut;short': ("6", "cut;short", None),
    b'"7";"': ("7", None, None),
    b'"8";"b";"c"\r': ("8", "b", "c"),
    b"#9": ("#9", None, None),
    b" ": (" ", None, None),
}


def test_lines_are_parsed_as_string_fields(spark, tmp_path, either_ansi_mode):
    (tmp_path / "all.TRI").write_bytes(b"\n\n".join(PARSED_LINES))
    assert collect_sorted_rows(
        read_delimited(spark, str(tmp_path), TRIPLES)
    ) == sort_rows(PARSED_LINES.values())


def test_only_files_with_exact_suffix_are_read(spark, tmp_path):
    (tmp_path / "old").mkdir()
    for name in (
        "a.TRI",
        "b [2].TRI",
        "c.tri",
        "d.TRI.bak",
        "e.XTRI",
        "TRI",
        "old/f.TRI",
    ):
        (tmp_path / name).write_text(name)
    assert collect_sorted_rows(
        read_delimited(spark, str(tmp_path), TRIPLES).select("a")
    ) == [("a.TRI",), ("b [2].TRI",)]


def test_missing_and_hidden_files_raise(spark, tmp_path):
    (tmp_path / "_first.TRI").write_text("1")
    with pytest.raises(FileNotFoundError, match=REASONS.name):
        read_delimited(spark, str(tmp_path), REASONS)
    with pytest.raises(FileNotFoundError, match="no delivery"):
        read_delimited(spark, str(tmp_path / "elsewhere"), TRIPLES)
    with pytest.raises(ValueError, match="_first.TRI"):
        read_delimited(spark, str(tmp_path), TRIPLES)


def make_archive_df(spark, files):
    lines = [(name, line) for name, content in files.items() for line in content]
    return make_df(
        spark,
        LINE_SCHEMA,
        [(line_number, *line) for line_number, line in enumerate(lines)][::-1],
    )


def test_archive_is_restored_byte_for_byte(spark):
    files = {
        "a.TRI": [*PARSED_LINES, b"", bytes(range(128, 256))],
        "old/b.TRI": [b"1"],
        "LEIAME" * 30: [b""],
    }
    restored_dir = Path(
        restore_delivery(make_archive_df(spark, files)).removeprefix("file:")
    )
    assert {
        name: (restored_dir / name).read_bytes().split(b"\n")[:-1] for name in files
    } == files


def test_restore_delivery_prevents_path_traversal(spark):
    restored_dir = Path(
        restore_delivery(
            make_archive_df(spark, {"../out.TRI": [b"1"], "/abs.TRI": [b"2"]})
        ).removeprefix("file:")
    )
    assert sorted(path.name for path in restored_dir.rglob("*.TRI")) == [
        "abs.TRI",
        "out.TRI",
    ]


def test_large_archived_file_is_restored_as_part_files_with_same_rows(spark):
    archive_df = make_archive_df(
        spark, {"big.MUNCSV": [b'"%d";"TOWN %d"' % (n, n * n) for n in range(3000)]}
    ).repartition(4)
    with temporary_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k"}
    ):
        restored_dir = restore_delivery(archive_df)
    landed_df = read_delimited(spark, restored_dir, MUNICIPALITIES)
    assert len(landed_df.inputFiles()) > 1
    assert collect_sorted_rows(landed_df) == collect_sorted_rows(
        parse_archived_records(archive_df, MUNICIPALITIES)
    )
    assert landed_df.count() == 3000


def test_table_overwrite_removes_stale_partitions(spark, tmp_path):
    path = str(tmp_path / "table [1]")
    with temporary_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        write_table(
            make_df(spark, "n int, uf string", [(1, "SP"), (2, "RJ")]),
            path,
            partition_by="uf",
        )
        stored_df = write_table(
            make_df(spark, "n int, uf string", [(3, "SP")]), path, partition_by="uf"
        )
    assert collect_sorted_rows(stored_df) == [(3, "SP")]


def test_write_cannot_overwrite_its_own_input(spark, lake):
    stored_df = write_stage(spark.range(3), lake, SILVER, "my table")
    for path in (lake.path(SILVER, "my table"), f"file:{lake.root}/gold/../silver/"):
        with pytest.raises(ValueError, match="refusing to overwrite"):
            write_table(stored_df.filter("id > 0"), path)
    write_stage(stored_df, lake, SILVER, "my")
    write_stage(stored_df, lake, SILVER, "my")
    assert read_lake_table(spark, lake, SILVER, "my table").count() == 3


@pytest.mark.parametrize("files", [1, 5])
def test_sorted_files_are_globally_ordered(spark, tmp_path, files):
    path = str(tmp_path / "sorted")
    write_sorted_files(spark.range(200_000).repartition(8), path, [F.desc("id")], files)
    ids_per_file = [
        pq.read_table(file)["id"].to_pylist() for file in list_data_files(path)
    ]
    assert len(ids_per_file) == files
    assert sum(ids_per_file, []) == list(reversed(range(200_000)))


def test_empty_table_has_zero_row_count(spark, lake):
    for name, size in {"some": 3, "none": 0}.items():
        write_stage(spark.range(size), lake, SILVER, name)
    counts_df = get_row_counts(spark, lake, [(SILVER, "some"), (SILVER, "none")])
    assert collect_sorted_rows(counts_df) == [(SILVER, "none", 0), (SILVER, "some", 3)]


def test_batch_writes_are_idempotent_and_uncommitted_batches_are_ignored(
    spark, tmp_path
):
    table = BatchTable(spark, str(tmp_path))
    table.append(spark.range(1))
    table.write(spark.range(5, 6), 1)
    table.write(spark.range(5, 6), 1)
    spark.range(9).write.option(SUCCESS_MARKER_OPTION, False).parquet(
        str(tmp_path / "batch=2")
    )
    assert collect_sorted_rows(BatchTable(spark, str(tmp_path)).read()) == [
        (0, 0),
        (5, 1),
    ]
    table.append(spark.range(7, 8))
    assert collect_sorted_rows(table.read([2])) == [(7, 2)]


def test_batch_table_rejects_existing_unbatched_table(spark, lake):
    write_stage(spark.range(3), lake, SILVER, "whole")
    with pytest.raises(ValueError, match="written whole"):
        BatchTable(spark, lake.path(SILVER, "whole"))


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    shared_dir = shared_folder(spark).removeprefix("file:")
    assert shared_dir in spark.sparkContext.getCheckpointDir()
    assert all(shared_dir in file for file in materialize(spark.range(3)).inputFiles())


def test_cluster_requires_configured_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=cluster_context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=cluster_context, conf={}))


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(2).count, spark.range(1).count]) == [
        2,
        1,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])
