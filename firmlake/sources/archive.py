"""Archive deliveries as tables of ``(line_id, file_name, raw_bytes)`` and restore them as files."""

import re
from collections import defaultdict
from collections.abc import Sequence
from urllib.parse import quote, unquote, unquote_plus, urlsplit

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmlake.operators.ranking import with_running_total_by_slices
from firmlake.register import DatasetSpec
from firmlake.sources.delivery import (
    dataset_for_file,
    decode_line,
    line_bytes,
    parse_lines,
)
from firmlake.sources.files import Files, escape_glob, join_path
from firmlake.sources.scratch import materialize, release_materialized, scratch_folder
from firmlake.sources.tables import write_table

RECORD_LINES_TABLE = "delivery_lines"
LOOKUP_LINES_TABLE = "delivery_list_lines"
LINE_SCHEMA = "line_id bigint, file_name string, raw_bytes binary"
# Paths that Spark skips as metadata files or incomplete uploads.
HIDDEN_PATH_PATTERN = r"(^|/)[._]|\._COPYING_(/|$)"


def is_archive(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains an archived delivery rather than raw files."""
    return Files(spark).exists(_table_path(folder, RECORD_LINES_TABLE))


def read_archive(
    spark: SparkSession,
    folder: str,
    tables: Sequence[str] = (RECORD_LINES_TABLE, LOOKUP_LINES_TABLE),
) -> DataFrame:
    """Read archived lines from the given tables in ``folder``. A separate table for lookup lines is optional."""
    fs = Files(spark)
    tables_to_read = [
        table
        for table in tables
        if table != LOOKUP_LINES_TABLE or fs.exists(_table_path(folder, table))
    ]
    paths = [
        escape_glob(_table_path(folder, table))
        for table in tables_to_read or [RECORD_LINES_TABLE]
    ]
    return spark.read.schema(LINE_SCHEMA).parquet(*paths)


def write_archive(
    spark: SparkSession, delivery_dir: str, archive_dir: str
) -> DataFrame:
    """Archive a delivery's lines from ``read_file_lines`` in ``archive_dir`` and return the stored table.

    ``line_id`` is sequential from 1 across files in name order. It is derived from the line count of each file split,
    so only one row per split is sorted rather than every line.
    """
    lines_df = materialize(
        read_file_lines(spark, delivery_dir).withColumn(
            "order", F.monotonically_increasing_id()
        )
    )
    splits_df = lines_df.groupBy("file_name", "split").agg(
        F.count("*").alias("lines"), F.max("order").alias("last")
    )
    offset = F.sum("lines").over(Window.orderBy("file_name", "split")) - F.col("last")
    offsets_df = materialize(
        splits_df.select("file_name", "split", offset.alias("shift"))
    )
    numbered_df = lines_df.join(offsets_df, ["file_name", "split"]).withColumn(
        "line_id", F.col("order") + F.col("shift")
    )
    stored_df = write_table(
        numbered_df.select("line_id", "file_name", "raw_bytes"),
        _table_path(archive_dir, RECORD_LINES_TABLE),
    )
    release_materialized(lines_df, offsets_df)
    return stored_df


def read_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read lines in ``folder`` as ``(file_name, raw_bytes, split)``; ``split`` increases within a file.

    Line endings (LF or CRLF) and byte order marks are stripped, and compressed files are decompressed.
    Spark skips hidden files (names starting with ``_`` or ``.``), so these are read from renamed copies.
    """
    fs = Files(spark)
    lines_df = _read_visible_file_lines(spark, folder)
    hidden_files = [
        entry.name
        for entry in fs.walk(folder)
        if entry.size and re.search(HIDDEN_PATH_PATTERN, entry.name)
    ]
    if not hidden_files:
        return lines_df
    staging_dir = scratch_folder(spark)
    for index, name in enumerate(hidden_files):
        fs.copy(join_path(folder, name), join_path(staging_dir, str(index)))
    hidden_df = _read_visible_file_lines(spark, staging_dir).withColumn(
        "file_name", F.lit(hidden_files)[F.col("file_name").cast("int")]
    )
    return lines_df.filter(~F.col("file_name").rlike(HIDDEN_PATH_PATTERN)).union(
        hidden_df
    )


def read_delivery_lines(
    spark: SparkSession,
    folder: str,
    tables: Sequence[str] = (RECORD_LINES_TABLE, LOOKUP_LINES_TABLE),
    numbered: bool = False,
) -> DataFrame:
    """Read a delivery as ``(file_name, raw_bytes)`` from either an archive or raw files in ``folder``.

    ``numbered`` adds ``line_id``. For raw files this is the line number within each file, which requires a shuffle.
    """
    if is_archive(spark, folder):
        return read_archive(spark, folder, tables).drop(
            *([] if numbered else ["line_id"])
        )
    lines_df = read_file_lines(spark, folder)
    if not numbered:
        return lines_df.drop("split")
    ordered_df = lines_df.withColumns(
        {"order": F.monotonically_increasing_id(), "one": F.lit(1)}
    )
    numbered_df = with_running_total_by_slices(
        ordered_df, ["file_name"], F.col("split"), ["order"], "one"
    )
    return numbered_df.selectExpr("running AS line_id", "file_name", "raw_bytes")


def parse_archived_records(lines_df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Parse a dataset into its bronze schema directly from the output of ``read_delivery_lines``."""
    dataset_lines_df = lines_df.filter(
        dataset_for_file("file_name", [spec]).isNotNull() & (F.length("raw_bytes") > 0)
    )
    return parse_lines(dataset_lines_df, decode_line("raw_bytes"), spec)


def restore_delivery(lines_df: DataFrame, whole_files: bool = False) -> str:
    """Restore archived lines, bytes unchanged, as delivery files in a new scratch folder; return its path.

    A file too large for one task is written as numbered part files (``00000.<name>``, ``00001.<name>``, ...),
    which are ingested exactly like the original. With ``whole_files``, one task writes each file regardless of size.
    """
    spark = lines_df.sparkSession
    fs = Files(spark)
    scratch_dir = scratch_folder(spark)
    staging_dir = join_path(scratch_dir, "written")
    delivery_dir = join_path(scratch_dir, "delivery")
    keyed_df = lines_df.withColumn("file", F.url_encode("file_name"))
    (
        (
            keyed_df.repartition("file")
            if whole_files
            else keyed_df.hint("rebalance", "file")
        )
        .sortWithinPartitions("file", "line_id")
        .select("file", F.col("raw_bytes").cast("string"))
        .write.partitionBy("file")
        .text(staging_dir, compression="none")
    )

    parts_by_file = defaultdict(list)
    for path in fs.glob(staging_dir, "file=*/part-*"):
        encoded_name = unquote(path.split("/")[-2].removeprefix("file="))
        parts_by_file[unquote_plus(encoded_name)].append(path)
    fs.make_folder(delivery_dir)
    for name, paths in parts_by_file.items():
        *parent_dirs, basename = (
            _escape_path_segment(segment) for segment in name.split("/")
        )
        for index, path in enumerate(paths):
            fs.move(
                path,
                join_path(
                    delivery_dir,
                    *parent_dirs,
                    f"{index:05d}.{basename}" if paths[1:] else basename,
                ),
            )
    return delivery_dir


def _table_path(folder: str, table: str) -> str:
    return join_path(folder, f"{table}.parquet")


def _read_visible_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    text_df = spark.read.text(
        escape_glob(folder), lineSep="\n", recursiveFileLookup=True
    )
    depth = urlsplit(Files(spark).uri(folder)).path.rstrip("/").count("/")
    relative_path = F.regexp_replace(
        "_metadata.file_path", f"^[^/]*(?://[^/]*)?(?:/[^/]+){{{depth}}}/", ""
    )
    return text_df.select(
        F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B"))).alias(
            "file_name"
        ),
        line_bytes().alias("raw_bytes"),
        F.col("_metadata.file_block_start").alias("split"),
    )


def _escape_path_segment(segment: str) -> str:
    """Escape an untrusted path segment to prevent path traversal and keep Spark from treating it as hidden."""
    escaped = quote(segment, safe="")
    return f"%{escaped}" if escaped[:1] in ("", ".", "_") else escaped
