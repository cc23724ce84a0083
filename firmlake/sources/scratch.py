"""Working tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A working table outlives any executor, cuts the lineage of iterative jobs, and tells the planner its true
size, so that a join broadcasts it only when it really is small.
"""

import re
import tempfile
from contextlib import AbstractContextManager
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.session import temporary_settings
from firmlake.sources.files import Files, TempFolder, escape_glob, join_path

_FOLDERS: WeakKeyDictionary[DataFrame, TempFolder] = WeakKeyDictionary()


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder accessible to all executors. It is deleted on application exit."""
    return Files(spark).make_transient_folder(shared_folder(spark)).path


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. If unset, fall back to a temporary folder in local mode only."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="firmlake-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to a temporary Parquet table and return a DataFrame that reads it back."""
    spark = df.sparkSession
    folder = Files(spark).make_transient_folder(shared_folder(spark))
    path = join_path(folder.path, "table")
    df.write.parquet(path, partitionBy=partition_by)
    materialized = spark.read.schema(df.schema).parquet(escape_glob(path))
    _FOLDERS[materialized] = folder
    return materialized


def release_materialized(*dfs: DataFrame) -> None:
    """Delete temporary tables that are no longer needed. DataFrames not returned by ``materialize`` are ignored."""
    for df in dfs:
        if folder := _FOLDERS.pop(df, None):
            folder.remove()


def prompt_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes shuffle files when a query ends, not at a later garbage collection."""
    return temporary_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def materialize_with_metric(
    df: DataFrame, metric: Column
) -> tuple[DataFrame, int | float | None]:
    """Materialize ``df`` and return it with the value of the aggregate expression ``metric``."""
    materialized = materialize(df)
    return materialized, materialized.agg(metric).first()[0]


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with its row count."""
    return materialize_with_metric(df, F.count("*"))
