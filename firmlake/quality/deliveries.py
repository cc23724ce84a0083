"""Pre-ingestion checks on a delivery: which files it contains and which lines are malformed."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions.conditions import first_matching_name
from firmlake.register import RECORD_TABLES, DatasetSpec
from firmlake.session import run_concurrently
from firmlake.sources.archive import RECORD_LINES_TABLE, read_delivery_lines
from firmlake.sources.delivery import (
    dataset_for_file,
    decode_line,
    has_unclosed_quote,
    parse_lines,
)
from firmlake.sources.scratch import materialize
from firmlake.sources.tables import BRONZE, QUARANTINE, Layout, write_stage

MALFORMED_LINE_COLUMNS = ("line_id", "file_name", "reason", "field_count", "line_text")


def describe_files(lines_df: DataFrame) -> DataFrame:
    """Return one row per source file, with its target dataset (null if ignored) and line and byte counts."""
    line_length = F.length("raw_bytes").cast("long")
    stats_df = lines_df.groupBy("file_name").agg(
        F.count("*").alias("line_count"),
        F.count_if(line_length == 0).alias("empty_lines"),
        F.sum(line_length).alias("byte_count"),
        F.max(line_length).alias("longest_line"),
    )
    return stats_df.select(
        "file_name",
        dataset_for_file("file_name").alias("dataset"),
        *stats_df.columns[1:]
    )


def delivery_manifest(spark: SparkSession, delivery_dir: str) -> DataFrame:
    """List every file in a delivery or its archive, showing which ones ingestion would ignore."""
    return describe_files(read_delivery_lines(spark, delivery_dir))


def validate_lines(
    lines_df: DataFrame, specs: Sequence[DatasetSpec] = RECORD_TABLES
) -> DataFrame:
    """Decode the non-empty lines of the datasets' files and add a rejection ``reason``, null for valid lines."""
    decoded_df = lines_df.filter(F.length("raw_bytes") > 0).select(
        "line_id",
        "file_name",
        dataset_for_file("file_name", specs).alias("dataset"),
        decode_line("raw_bytes").alias("line_text"),
    )
    delimiters = F.regexp_replace("line_text", '"[^"]*"?|[^";]+', "")
    counted_df = decoded_df.filter(F.col("dataset").isNotNull()).withColumn(
        "field_count", F.length(delimiters) + 1
    )
    expected_count = F.coalesce(
        *(F.when(F.col("dataset") == spec.name, len(spec.columns)) for spec in specs)
    )
    violations = {
        "unclosed_quote": has_unclosed_quote(F.col("line_text")),
        "too_few_fields": F.col("field_count") < expected_count,
        "too_many_fields": F.col("field_count") > expected_count,
    }
    return counted_df.withColumn("reason", first_matching_name(violations))


def ingest_with_quarantine(lines_df: DataFrame, layout: Layout) -> DataFrame:
    """Route valid lines to their bronze tables and malformed lines to quarantine; return the quarantined lines.

    The lines are validated once and materialized with one partition per destination, which the four writes read.
    """
    destination = F.when(F.col("reason").isNull(), F.col("dataset")).otherwise(
        QUARANTINE
    )
    routed_df = materialize(
        validate_lines(lines_df).withColumn("destination", destination), "destination"
    )

    def ingest_valid_lines(spec: DatasetSpec) -> DataFrame:
        valid_df = routed_df.filter(F.col("destination") == spec.name)
        return write_stage(
            parse_lines(valid_df, F.col("line_text"), spec), layout, BRONZE, spec.name
        )

    def quarantine_malformed_lines() -> DataFrame:
        malformed_df = routed_df.filter(F.col("destination") == QUARANTINE)
        return write_stage(
            malformed_df.select(*MALFORMED_LINE_COLUMNS), layout, QUARANTINE, "lines"
        )

    jobs = [
        quarantine_malformed_lines,
        *(partial(ingest_valid_lines, spec) for spec in RECORD_TABLES),
    ]
    return run_concurrently(lines_df.sparkSession, jobs)[0]


def malformed_line_quarantine(
    spark: SparkSession, delivery_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest the record files, quarantining lines that permissive parsing would silently pad or truncate."""
    return ingest_with_quarantine(
        read_delivery_lines(spark, delivery_dir, [RECORD_LINES_TABLE], numbered=True),
        Layout.at(spark, root),
    )
