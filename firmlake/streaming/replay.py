"""Replay historical input through a streaming job to inspect its output on known data.

The input is staged as files and moved into the input folder of a new job in a temporary lake. The job stops after
its first micro-batch and processes the rest after a restart, so a replay also exercises checkpoint recovery.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from firmlake.changes.updates import UPDATES, read_updates
from firmlake.plans.extract import Extract
from firmlake.register import DatasetSpec
from firmlake.session import shuffle_partitions
from firmlake.sources.archive import RECORD_LINES_TABLE, read_archive, restore_delivery
from firmlake.sources.delivery import dataset_for_file, find_files
from firmlake.sources.files import Files, join_path
from firmlake.sources.scratch import scratch_folder
from firmlake.sources.tables import Layout
from firmlake.streaming.job import StreamJob

NUM_BATCHES = 3
SMALLEST_FILE_BYTES = 2**20


def replay_updates(
    job_class: type[StreamJob], spark: SparkSession, extract_dir: str
) -> DataFrame:
    """Replay the update log that follows an extract, split into files by arrival time, and return the job's result."""
    extract = Extract(spark, extract_dir)
    files = Files(spark)
    bytes_per_batch = files.size(extract.path(UPDATES)) / NUM_BATCHES
    file_count = NUM_BATCHES * min(
        math.ceil(bytes_per_batch / SMALLEST_FILE_BYTES), shuffle_partitions(spark)
    )
    staging_dir = join_path(scratch_folder(spark), "updates")
    read_updates(extract).repartitionByRange(
        file_count, "received_at", "update_id"
    ).write.parquet(staging_dir)
    return _replay(job_class, extract, files.glob(staging_dir, "part-*"))


def replay_delivery(
    job_class: type[StreamJob], spark: SparkSession, folder: str, spec: DatasetSpec
) -> DataFrame:
    """Replay one dataset's files from the delivery archived in ``folder`` and return the job's result."""
    lines = read_archive(spark, folder, [RECORD_LINES_TABLE])
    staging_dir = restore_delivery(
        lines.filter(dataset_for_file("file_name", [spec]).isNotNull())
    )
    paths = [
        join_path(staging_dir, file.name)
        for file in find_files(spark, staging_dir, [spec])[spec]
    ]
    return _replay(job_class, Extract(spark, folder), paths)


def _replay(
    job_class: type[StreamJob], extract: Extract, staged_paths: Sequence[str]
) -> DataFrame:
    spark = extract.spark
    files = Files(spark)
    layout = Layout(scratch_folder(spark))
    job = job_class(extract, layout)
    input_dir = layout.path("inbox")
    files_per_batch = math.ceil(len(staged_paths) / NUM_BATCHES)
    # Every task reports a metric for every state store, so metric overhead is quadratic in the partition count.
    # State is kept on disk, and using more stores than cores would only make tasks queue.
    state_partitions = min(
        len(staged_paths),
        shuffle_partitions(spark),
        spark.sparkContext.defaultParallelism,
    )
    for run_paths in (staged_paths[:files_per_batch], staged_paths[files_per_batch:]):
        for path in run_paths:
            files.move(path, join_path(input_dir, path.rsplit("/", 1)[1]))
        job.catch_up(input_dir, files_per_batch, state_partitions)
    return job.result()
