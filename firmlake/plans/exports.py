"""Alternative physical layouts for silver and gold tables: partitioned by state, or globally sorted across files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.operators.ranking import with_position
from firmlake.operators.relate import count_by, descending, rebalance_by
from firmlake.plans.extract import Extract
from firmlake.plans.marts import BY_ACTIVITY
from firmlake.plans.recipes import conform_establishments
from firmlake.plans.silver import get_silver_commit_marker
from firmlake.register import ACTIVITIES, ESTABLISHMENTS
from firmlake.sources.tables import (
    GOLD,
    SILVER,
    Layout,
    write_sorted_files,
    write_table,
)

MIN_ROWS_PER_FILE_LIMIT = 1_000
MAX_ROWS_PER_FILE_LIMIT = 5_000_000


def write_by_state(
    establishments: DataFrame, path: str, max_rows_per_file: int | None = None
) -> DataFrame:
    """Overwrite an establishments table, partitioned by state (e.g. ``state=SP``), and return the stored rows.

    ``uf`` is unchanged; filter on the added uppercase ``state`` column for partition pruning. If ``max_rows_per_file``
    is omitted, the rows are counted first and it defaults to a tenth of the total, clamped to the module's limits.
    """
    if max_rows_per_file is None:
        max_rows_per_file = min(
            max(establishments.count() // 10, MIN_ROWS_PER_FILE_LIMIT),
            MAX_ROWS_PER_FILE_LIMIT,
        )
    rebalanced = rebalance_by(
        establishments.withColumn("state", F.upper("uf")), ["state"]
    )
    return write_table(
        rebalanced, path, partition_by="state", max_rows_per_file=max_rows_per_file
    )


def describe_state_partitions(table: DataFrame) -> DataFrame:
    """Return row, municipality and file statistics for each partition of a table returned by ``write_by_state``."""
    rows = table.select(
        F.col("state").alias("uf"),
        F.col("_metadata.file_name").alias("file"),
        "cod_municipio",
    )
    grouped = rows.groupingSets(
        [["uf", "file"], ["uf", "cod_municipio"]], "uf", "file", "cod_municipio"
    )
    rows_per_file = F.when(F.col("file").isNotNull(), F.col("count"))
    return (
        grouped.count()
        .groupBy("uf")
        .agg(
            F.sum(rows_per_file).alias("row_count"),
            F.count("cod_municipio").alias("municipalities"),
            F.count("file").alias("file_count"),
            F.max(rows_per_file).alias("largest_file_rows"),
        )
    )


def state_partitioned_write(
    spark: SparkSession, extract_dir: str, root: str | None = None
) -> DataFrame:
    """Publish silver establishments partitioned by state, and return statistics for each partition."""
    extract = Extract(spark, extract_dir)
    layout = Layout.at(spark, root)
    valid_establishments = conform_establishments(extract.landed(ESTABLISHMENTS))
    table = write_by_state(
        valid_establishments, layout.path(SILVER, ESTABLISHMENTS.name)
    )
    # An empty table has no partitions and therefore no schema, so the marts could not read it.
    if not table.isEmpty():
        get_silver_commit_marker(extract, layout, ESTABLISHMENTS).issue()
    return describe_state_partitions(table)


def sorted_mart_export(
    spark: SparkSession, extract_dir: str, root: str | None = None, files: int = 4
) -> DataFrame:
    """Publish activity-by-municipality counts as ``files`` globally sorted files with row numbers, largest first."""
    extract = Extract(spark, extract_dir)
    counts = count_by(extract.establishments(), BY_ACTIVITY.keys, "total")
    matched = counts.join(extract.names(ACTIVITIES), "cod_cnaes", "left_semi")
    ranked = with_position(
        matched, descending("total", BY_ACTIVITY.keys), "row_position"
    )
    path = Layout.at(spark, root).path(GOLD, "activity_ranking")
    return write_sorted_files(ranked, path, ["row_position"], files)
