"""The lake's storage layout, and helpers to read, overwrite and count its Parquet tables."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firmlake.operators.relate import count_by, values_to_df
from firmlake.sources.files import Files, escape_glob, join_path
from firmlake.sources.scratch import scratch_folder

log = logging.getLogger(__name__)

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"
DELIVERIES = "deliveries"
QUARANTINE = "quarantine"
STATE = "state"


@dataclass(frozen=True)
class Layout:
    """Maps tables to ``<root>/<layer>/<name>``. The root can be any path or URI that Spark supports.

    Besides the three data layers, ``deliveries`` holds archives and their validation results, ``quarantine`` holds
    rejected rows, and ``state`` holds the state that incremental jobs persist between runs.
    """

    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Layout":
        """Return the layout at ``root``. If it is None, use a temporary lake that is deleted on application exit."""
        return cls(scratch_folder(spark) if root is None else root)

    def path(self, layer: str, *parts: str) -> str:
        """Return the path of a layer, or of a table within it."""
        return join_path(self.root, layer, *parts)


def read_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet table. Passing ``schema`` avoids a schema inference job."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(escape_glob(path))


def read_lake_table(
    spark: SparkSession, layout: Layout, layer: str, name: str
) -> DataFrame:
    """Read a lake table by layer and name."""
    return read_table(spark, layout.path(layer, name))


def write_table(
    df: DataFrame,
    path: str,
    *,
    partition_by: str | None = None,
    max_rows_per_file: int | None = None,
) -> DataFrame:
    """Overwrite the table at ``path``, including all existing partitions, and read it back."""
    ensure_not_overwriting_input(df, path)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if max_rows_per_file:
        writer = writer.option("maxRecordsPerFile", max_rows_per_file)
    writer.parquet(path, partitionBy=partition_by)
    return read_table(df.sparkSession, path, df.schema)


def write_stage(df: DataFrame, layout: Layout, layer: str, name: str) -> DataFrame:
    """Overwrite a lake table and read it back."""
    return write_table(df, layout.path(layer, name))


def write_sorted_files(
    df: DataFrame, path: str, sort_cols: Sequence[Column | str], files: int
) -> DataFrame:
    """Overwrite a table with ``files`` files, globally sorted by ``sort_cols`` when read in file name order."""
    if files < 1:
        raise ValueError(f"a table needs at least one file, not {files}")
    return write_table(
        df.repartitionByRange(files, *sort_cols).sortWithinPartitions(*sort_cols), path
    )


def write_single_file(
    df: DataFrame, path: str, sort_cols: Sequence[Column | str]
) -> DataFrame:
    """Overwrite a table with one sorted file. A single task writes it, so use this only for bounded aggregates."""
    return write_sorted_files(df, path, sort_cols, files=1)


def write_json_lines(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with UTF-8 JSON Lines files, keeping null fields, and read them back."""
    ensure_not_overwriting_input(df, path)
    df.write.json(path, mode="overwrite", encoding="UTF-8", ignoreNullFields=False)
    return df.sparkSession.read.json(escape_glob(path), df.schema, mode="FAILFAST")


def ensure_not_overwriting_input(df: DataFrame, path: str) -> None:
    """Raise if ``df`` reads from ``path``, because an overwrite would delete the input before Spark reads it."""
    files = Files(df.sparkSession)
    target = _normalize_uri(files.uri(path))
    if files.exists(path) and any(
        _normalize_uri(file).startswith(target) for file in df.inputFiles()
    ):
        raise ValueError(f"refusing to overwrite {path}, which the same step reads")


def _normalize_uri(uri: str) -> str:
    parts = urlsplit(uri)
    return f"{parts.scheme}://{parts.netloc}{unquote(parts.path).rstrip('/')}/"


def log_row_count(stored: DataFrame, name: str) -> None:
    """Log the row count of a stored table.

    An unfiltered count uses the Parquet footers without reading any column. An ``Observation`` would avoid
    even that, but it double-counts rows after executor loss, and in Spark 4.1 it leaves the session
    unable to apply MLlib classifiers.
    """
    log.info("%s has %d rows", name, stored.count())


def count_stored_rows(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Return ``(table, row_count)`` for the Parquet table at each named path, reading only the file footers."""
    scans = [
        read_table(spark, path, StructType()).select(F.lit(name).alias("table"))
        for name, path in paths.items()
    ]
    counts = count_by(reduce(DataFrame.union, scans), ["table"], "row_count")
    return (
        values_to_df(spark, "table", list(paths))
        .join(counts, "table", "left")
        .fillna(0)
    )


def get_row_counts(
    spark: SparkSession, layout: Layout, tables: Iterable[tuple[str, str]]
) -> DataFrame:
    """Return ``(layer, dataset, row_count)`` for the given ``(layer, name)`` lake tables."""
    counts = count_stored_rows(
        spark, {f"{layer}/{name}": layout.path(layer, name) for layer, name in tables}
    )
    parts = F.split("table", "/")
    return counts.select(
        parts[0].alias("layer"), parts[1].alias("dataset"), "row_count"
    )
