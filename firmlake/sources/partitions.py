"""Plain Parquet tables where each batch reads and overwrites only the affected partitions."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.operators.relate import rebalance_by
from firmlake.session import shuffle_partitions
from firmlake.sources.files import Files, escape_glob, join_path


class PartitionedTable:
    """A table partitioned by the numeric or date column ``partition_col``.

    Spark stages the new partitions and swaps them in when the job commits, so new rows can be derived from
    existing ones, and a job that fails before the commit leaves the table unchanged.

    By default, rows are rebalanced across tasks by size. Set ``small_folders`` when partition sizes are known to be
    bounded: whole partitions are then distributed across tasks, because opening files dominates the write time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_col: str,
        small_folders: bool = False,
    ) -> None:
        self._spark = spark
        self._path = path
        self._column = partition_col
        self._small_folders = small_folders

    def touched_by(self, df: DataFrame) -> set:
        """Collect the distinct partition values in ``df``. The result is bounded by the number of partitions."""
        return {value for (value,) in df.select(self._column).distinct().collect()}

    def read(self, partitions: Collection, template_df: DataFrame) -> DataFrame:
        """Read the given partitions with the schema of ``template_df``, without listing any other partition."""
        folders = [
            escape_glob(folder)
            for folder in filter(
                Files(self._spark).exists, map(self._folder, partitions)
            )
        ]
        if not folders:
            return template_df.limit(0)
        reader = self._spark.read.schema(template_df.schema).option(
            "basePath", self._path
        )
        return reader.parquet(*folders).select(*template_df.columns)

    def replace(self, df: DataFrame, partitions: Collection = ()) -> None:
        """Overwrite the partitions present in ``df``, and truncate any of ``partitions`` that receive no rows."""
        files = Files(self._spark)

        def list_part_files(partition: object) -> list[str]:
            return files.glob(self._folder(partition), "part-*")

        files_before = {
            partition: list_part_files(partition) for partition in partitions
        }
        writer = (
            self._share_out(df)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.parquet(self._path, partitionBy=self._column)
        for partition in partitions:
            if list_part_files(partition) == files_before[partition]:
                df.drop(self._column).limit(0).write.parquet(
                    self._folder(partition), mode="overwrite"
                )

    def _share_out(self, df: DataFrame) -> DataFrame:
        if self._small_folders:
            return df.repartition(shuffle_partitions(self._spark), self._column)
        return rebalance_by(df, [self._column])

    def _folder(self, partition: object) -> str:
        return join_path(self._path, f"{self._column}={partition}")


def with_bucket(df: DataFrame, keys: Sequence[str], state_path: str) -> DataFrame:
    """Add a ``bucket`` column by hashing ``keys``. The bucket count is the first run's shuffle partition count."""
    files = Files(df.sparkSession)
    count_path = join_path(state_path, "buckets")
    if not files.read_line(count_path):
        files.write_line(count_path, str(shuffle_partitions(df.sparkSession)))
    return df.withColumn(
        "bucket",
        F.pmod(F.xxhash64(*keys), F.lit(int(files.read_line(count_path)))).cast("int"),
    )
