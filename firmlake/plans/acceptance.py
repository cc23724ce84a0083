"""Pre-ingestion validation: a delivery is archived, validated, and loaded into bronze only if all its datasets pass.

Every delivery, accepted or rejected, gets a directory in the lake's ``deliveries`` layer with these tables:

- ``delivery_lines.parquet``, the archive, which makes the directory a valid input for any job that takes a delivery;
- ``manifest``, one row per file;
- ``faulty_lines``, the malformed lines with their failure reasons;
- ``report``, one row per dataset. It is written last, so a directory without it indicates an incomplete run.
"""

import logging
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.operators.relate import count_by, values_to_df, lookup_join
from firmlake.plans.bronze import ingest_to_bronze
from firmlake.quality.deliveries import (
    MALFORMED_LINE_COLUMNS,
    validate_lines,
    describe_files,
)
from firmlake.register import (
    ACTIVITIES,
    CATALOGUE,
    COMPANIES,
    ESTABLISHMENTS,
    LEGAL_NATURES,
    MUNICIPALITIES,
    PARTNERS,
)
from firmlake.session import run_concurrently
from firmlake.sources.archive import (
    is_archive,
    read_archive,
    restore_delivery,
    write_archive,
)
from firmlake.sources.delivery import parse_line_fields
from firmlake.sources.files import Files, join_path
from firmlake.sources.receipts import fingerprint_files
from firmlake.sources.scratch import (
    materialize,
    materialize_with_metric,
    release_materialized,
)
from firmlake.sources.tables import (
    BRONZE,
    DELIVERIES,
    Layout,
    count_stored_rows,
    write_table,
)

log = logging.getLogger(__name__)

MAX_MALFORMED = 0.05
MAX_UNMATCHED = 0.10

# Maps each parent dataset to the datasets that reference it. Foreign key columns have the same name as the parent key.
REFERENCING_DATASETS = {
    ACTIVITIES: (ESTABLISHMENTS,),
    MUNICIPALITIES: (ESTABLISHMENTS,),
    LEGAL_NATURES: (COMPANIES,),
    COMPANIES: (ESTABLISHMENTS, PARTNERS),
}


def accept_delivery(
    spark: SparkSession,
    delivery_dir: str,
    root: str | None = None,
    max_malformed: float = MAX_MALFORMED,
    max_unmatched: float = MAX_UNMATCHED,
) -> DataFrame:
    """Archive and validate a directory of delivered files, and overwrite bronze only if all nine datasets pass.

    A dataset passes if it is non-empty, the fraction of lines with the wrong field count or an unclosed quote is at
    most ``max_malformed``, and the fraction with a foreign key that matches no valid line is at most ``max_unmatched``.
    An accepted delivery is ingested in full, with malformed lines padded or truncated. A rejected one leaves bronze
    unchanged. ``delivery_dir`` may also be an archive.

    Returns the stored report: ``dataset, file_count, line_count, malformed_lines, unmatched_lines, passed, accepted,
    landed_rows``. Counts exclude empty lines and zero-byte files, and include duplicate lines.
    """
    if not (0 <= max_malformed <= 1 and 0 <= max_unmatched <= 1):
        raise ValueError(
            f"the tolerated shares must lie between 0 and 1, not {max_malformed} and {max_unmatched}"
        )
    layout = Layout.at(spark, root)
    output_dir = get_validation_dir(spark, delivery_dir, layout)
    is_archived = is_archive(spark, delivery_dir)
    lines = (
        read_archive(spark, delivery_dir)
        if is_archived
        else write_archive(spark, delivery_dir, output_dir)
    )

    write_manifest = partial(
        write_table, describe_files(lines), join_path(output_dir, "manifest")
    )
    manifest, summaries = run_concurrently(
        spark, [write_manifest, partial(materialize, summarize_lines(lines), "dataset")]
    )
    write_table(
        summaries.filter("reason IS NOT NULL").select(*MALFORMED_LINE_COLUMNS),
        join_path(output_dir, "faulty_lines"),
    )
    validated = validate_datasets(manifest, summaries, max_malformed, max_unmatched)
    results, accepted = materialize_with_metric(validated, F.bool_and("passed"))

    report = results.withColumn("accepted", F.lit(accepted))
    if accepted:
        if get_validation_dir(spark, delivery_dir, layout) != output_dir:
            raise RuntimeError(
                f"{delivery_dir} changed while it was checked; nothing was landed"
            )
        bronze_tables = ingest_to_bronze(
            spark, restore_delivery(lines) if is_archived else delivery_dir, layout
        )
        row_counts = count_stored_rows(
            spark, {spec.name: layout.path(BRONZE, spec.name) for spec in bronze_tables}
        )
        report = report.join(row_counts.toDF("dataset", "landed_rows"), "dataset")
    else:
        report = report.withColumn("landed_rows", F.lit(0).cast("long"))
    stored_report = write_table(report, join_path(output_dir, "report"))
    release_materialized(summaries, results)
    log.info(
        "%s was %s; the findings are in %s",
        delivery_dir,
        "accepted" if accepted else "refused",
        output_dir,
    )
    return stored_report


def get_validation_dir(spark: SparkSession, delivery_dir: str, layout: Layout) -> str:
    """Return the directory for a delivery's archive and results, named by file fingerprint to avoid collisions."""
    files = Files(spark)
    if not files.exists(delivery_dir):
        raise FileNotFoundError(f"there is no delivery at {delivery_dir}")
    return layout.path(DELIVERIES, fingerprint_files(files.walk(delivery_dir)))


def summarize_lines(lines: DataFrame) -> DataFrame:
    """Project the lines of all datasets to the columns needed for validation, in a single pass.

    A malformed line keeps its text. A valid line keeps its ``key``, if other datasets reference it, and its foreign
    keys, each in a column named after the parent dataset.
    """
    is_valid = F.col("reason").isNull()
    related_specs = [
        spec
        for spec in CATALOGUE
        if spec in REFERENCING_DATASETS
        or any(spec in children for children in REFERENCING_DATASETS.values())
    ]
    records = {
        spec.name: F.when(
            is_valid & (F.col("dataset") == spec.name),
            parse_line_fields(F.col("line_text"), spec),
        )
        for spec in related_specs
    }
    foreign_keys = (
        F.coalesce(*(F.col(spec.name)[parent.key] for spec in children)).alias(
            parent.name
        )
        for parent, children in REFERENCING_DATASETS.items()
    )
    key = F.coalesce(
        *(F.col(parent.name)[parent.key] for parent in REFERENCING_DATASETS)
    ).alias("key")
    error_cols = (
        F.when(~is_valid, F.col(name)).alias(name) for name in MALFORMED_LINE_COLUMNS
    )
    return (
        validate_lines(lines, CATALOGUE)
        .withColumns(records)
        .select("dataset", *error_cols, key, *foreign_keys)
    )


def validate_datasets(
    manifest: DataFrame,
    summaries: DataFrame,
    max_malformed: float,
    max_unmatched: float,
) -> DataFrame:
    """Return one row per dataset with its file count, its total, malformed and unmatched lines, and ``passed``."""
    joined, unmatched_conditions = summaries, []
    for parent in REFERENCING_DATASETS:
        parent_keys = (
            summaries.filter(
                (F.col("dataset") == parent.name) & F.col("key").isNotNull()
            )
            .select("key")
            .distinct()
        )
        key_lookup = parent_keys.toDF(parent.name).withColumn(
            f"in_{parent.name}", F.lit(True)
        )
        joined = lookup_join(joined, key_lookup, [parent.name], "left")
        unmatched_conditions.append(
            F.col(parent.name).isNotNull() & F.col(f"in_{parent.name}").isNull()
        )
    line_counts = joined.groupBy("dataset").agg(
        F.count("*").alias("line_count"),
        F.count("reason").alias("malformed_lines"),
        F.count_if(reduce(or_, unmatched_conditions)).alias("unmatched_lines"),
    )
    datasets = values_to_df(
        summaries.sparkSession, "dataset", [spec.name for spec in CATALOGUE]
    )
    file_counts = count_by(manifest, ["dataset"], "file_count")
    metrics = (
        datasets.join(file_counts, "dataset", "left")
        .join(line_counts, "dataset", "left")
        .fillna(0)
    )
    malformed_rate, unmatched_rate = (
        F.try_divide(name, "line_count")
        for name in ("malformed_lines", "unmatched_lines")
    )
    passed = (
        (F.col("line_count") > 0)
        & (malformed_rate <= max_malformed)
        & (unmatched_rate <= max_unmatched)
    )
    return metrics.withColumn("passed", passed)
