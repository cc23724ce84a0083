"""Bronze layer: the delivered files as Parquet, one table per dataset, with all columns kept as strings."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from firmlake.register import CATALOGUE, DatasetSpec
from firmlake.session import run_for_each
from firmlake.sources.archive import read_archive, restore_delivery
from firmlake.sources.delivery import find_files, read_files
from firmlake.sources.receipts import CommitMarker, fingerprint_files
from firmlake.sources.tables import (
    BRONZE,
    Layout,
    log_row_count,
    read_lake_table,
    write_stage,
)


def ingest_to_bronze(
    spark: SparkSession,
    delivery_dir: str,
    layout: Layout,
    specs: Sequence[DatasetSpec] = CATALOGUE,
    resume: bool = False,
) -> dict[DatasetSpec, DataFrame]:
    """Overwrite bronze tables from a delivery, each in one pass without a shuffle, and return the stored tables.

    Nothing is written if any dataset has no files. With ``resume``, tables that an earlier run committed
    from the same files are not rewritten.
    """
    files_by_spec = find_files(spark, delivery_dir, specs)

    def ingest_dataset(spec: DatasetSpec) -> DataFrame:
        commit_marker = CommitMarker(
            spark, layout, BRONZE, spec.name, [fingerprint_files(files_by_spec[spec])]
        )
        if resume and commit_marker.holds():
            return read_lake_table(spark, layout, BRONZE, spec.name)
        table = write_stage(
            read_files(spark, delivery_dir, files_by_spec[spec], spec),
            layout,
            BRONZE,
            spec.name,
        )
        commit_marker.issue()
        log_row_count(table, f"the delivery of {spec.name}")
        return table

    return run_for_each(spark, ingest_dataset, specs)


def ingest_files_to_bronze(
    spark: SparkSession, archive_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest an archived delivery into the nine bronze tables.

    Returns every stored row as ``dataset, c0, c1, ...``, padded with nulls to match the widest dataset.
    """
    delivery_dir = restore_delivery(read_archive(spark, archive_dir))
    tables = ingest_to_bronze(spark, delivery_dir, Layout.at(spark, root))
    max_columns = max(len(spec.columns) for spec in tables)

    def select_by_position(spec: DatasetSpec) -> DataFrame:
        exprs = spec.columns + ("string(NULL)",) * (max_columns - len(spec.columns))
        fields = (f"{expr} AS c{i}" for i, expr in enumerate(exprs))
        return tables[spec].selectExpr(f"'{spec.name}' AS dataset", *fields)

    return reduce(DataFrame.union, map(select_by_position, tables))
