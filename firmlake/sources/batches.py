"""Incremental Parquet tables with one partition per batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from firmlake.sources.files import Files, escape_glob, join_path
from firmlake.sources.tables import read_table

SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class BatchTable:
    """A table partitioned as ``batch=<number>``, for restartable jobs.

    A batch is committed only once Spark's ``_SUCCESS`` marker exists, so partial writes are never read.
    Rewriting a batch overwrites its partition, so retries are idempotent.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        if Files(spark).exists(join_path(path, "_SUCCESS")):
            raise ValueError(
                f"{path} holds a table that was written whole, whose rows batches would hide"
            )
        self._spark = spark
        self._path = path
        self._schema: StructType | None = None

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        markers = Files(self._spark).glob(self._path, "batch=*/_SUCCESS")
        return sorted(
            int(marker.split("/")[-2].removeprefix("batch=")) for marker in markers
        )

    def last_batch(self) -> int:
        """Return the latest committed batch ID, or -1 if there is none."""
        return max(self.batches(), default=-1)

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Overwrite the given batch with ``rows`` and return the stored data."""
        folder = self._folder(batch_id)
        rows.write.mode("overwrite").option(SUCCESS_MARKER_OPTION, True).parquet(folder)
        self._schema = StructType([*rows.schema, StructField("batch", LongType())])
        return read_table(self._spark, folder, rows.schema)

    def append(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as the next batch."""
        return self.write(rows, self.last_batch() + 1)

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default, with the batch ID in column ``batch``."""
        folders = [
            escape_glob(self._folder(batch_id))
            for batch_id in (self.batches() if batch_ids is None else batch_ids)
        ]
        if not folders:
            raise FileNotFoundError(f"{self._path} has no finished batch yet")
        reader = self._spark.read.option("basePath", self._path)
        return (reader.schema(self._schema) if self._schema else reader).parquet(
            *folders
        )

    def _folder(self, batch_id: int) -> str:
        return join_path(self._path, f"batch={batch_id}")
