"""Silver layer: validate, cast and store each bronze table.

The job functions read the extract in ``extract_dir``, overwrite their table in the lake at ``root`` (a scratch
lake if omitted) and return the stored rows.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.operators.relate import rebalance_by
from firmlake.operators.rows import deduplicate_by_key
from firmlake.plans import recipes
from firmlake.plans.extract import Extract
from firmlake.register import (
    ACTIVITIES,
    COMPANIES,
    COUNTRIES,
    ESTABLISHMENT_KEY,
    ESTABLISHMENTS,
    MUNICIPALITIES,
    PARTNERS,
    QUALIFICATIONS,
    REASONS,
    DatasetSpec,
)
from firmlake.session import run_for_each, run_concurrently
from firmlake.sources.receipts import CommitMarker
from firmlake.sources.tables import (
    SILVER,
    Layout,
    count_stored_rows,
    log_row_count,
    read_lake_table,
    write_stage,
)


def _conform_and_rebalance_establishments(landed: DataFrame) -> DataFrame:
    return rebalance_by(recipes.conform_establishments(landed), ["uf"])


SILVER_TRANSFORMS: dict[DatasetSpec, Callable[[DataFrame], DataFrame]] = {
    ESTABLISHMENTS: _conform_and_rebalance_establishments,
    COMPANIES: recipes.conform_companies,
    ACTIVITIES: recipes.conform_activities,
    REASONS: recipes.conform_code_list,
    MUNICIPALITIES: recipes.conform_code_list,
    COUNTRIES: recipes.conform_code_list,
    QUALIFICATIONS: recipes.conform_code_list,
}
SILVER_TABLES = tuple(SILVER_TRANSFORMS)


def get_silver_commit_marker(
    extract: Extract, layout: Layout, spec: DatasetSpec
) -> CommitMarker:
    """Return the commit marker that every writer of a silver table uses to record the table's source extract."""
    return CommitMarker(
        extract.spark, layout, SILVER, spec.name, [extract.version(spec)]
    )


def refine_dataset(
    extract: Extract, layout: Layout, spec: DatasetSpec, resume: bool = False
) -> DataFrame:
    """Rebuild one silver table from its bronze table, log the input row count and return the stored rows.

    With ``resume``, a table that a previous run completed from the same bronze table is not rebuilt.
    """
    spark = extract.spark
    marker = get_silver_commit_marker(extract, layout, spec)
    if resume and marker.holds():
        return read_lake_table(spark, layout, SILVER, spec.name)
    bronze_df = extract.landed(spec)
    write_job = partial(
        write_stage, SILVER_TRANSFORMS[spec](bronze_df), layout, SILVER, spec.name
    )
    silver_df, _ = run_concurrently(
        spark, [write_job, partial(log_row_count, bronze_df, f"bronze/{spec.name}")]
    )
    marker.issue()
    return silver_df


def build_silver_tables(
    extract: Extract,
    layout: Layout,
    specs: Sequence[DatasetSpec] = SILVER_TABLES,
    resume: bool = False,
) -> dict[DatasetSpec, DataFrame]:
    """Run ``refine_dataset`` for several tables concurrently."""
    return run_for_each(
        extract.spark, partial(refine_dataset, extract, layout, resume=resume), specs
    )


def silver_establishments(
    spark: SparkSession, extract_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the valid establishments, typed and rebalanced by state, as the silver fact table."""
    return refine_dataset(
        Extract(spark, extract_dir), Layout.at(spark, root), ESTABLISHMENTS
    )


def silver_companies(
    spark: SparkSession, extract_dir: str, root: str | None = None
) -> DataFrame:
    """Publish one valid row per company, with numeric capital."""
    return refine_dataset(
        Extract(spark, extract_dir), Layout.at(spark, root), COMPANIES
    )


def silver_activities(
    spark: SparkSession, extract_dir: str, root: str | None = None
) -> DataFrame:
    """Publish one row per economic activity, with ``PUBLISHED_LETTER_MAP`` applied to its name."""
    return refine_dataset(
        Extract(spark, extract_dir), Layout.at(spark, root), ACTIVITIES
    )


def silver_municipalities(
    spark: SparkSession, extract_dir: str, root: str | None = None
) -> DataFrame:
    """Publish one row per municipality code."""
    return refine_dataset(
        Extract(spark, extract_dir), Layout.at(spark, root), MUNICIPALITIES
    )


def silver_reasons(
    spark: SparkSession, extract_dir: str, root: str | None = None
) -> DataFrame:
    """Publish one row per registration status reason."""
    return refine_dataset(Extract(spark, extract_dir), Layout.at(spark, root), REASONS)


def silver_countries(
    spark: SparkSession, extract_dir: str, root: str | None = None
) -> DataFrame:
    """Publish one row per country code."""
    return refine_dataset(
        Extract(spark, extract_dir), Layout.at(spark, root), COUNTRIES
    )


def silver_qualifications(
    spark: SparkSession, extract_dir: str, root: str | None = None
) -> DataFrame:
    """Publish one row per partner role."""
    return refine_dataset(
        Extract(spark, extract_dir), Layout.at(spark, root), QUALIFICATIONS
    )


def silver_partners(
    spark: SparkSession, extract_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the distinct partner rows, with the parsed entry date and the role name."""
    extract = Extract(spark, extract_dir)
    partners_df = recipes.conform_partners(
        extract.landed(PARTNERS), extract.names(QUALIFICATIONS)
    )
    return write_stage(partners_df, Layout.at(spark, root), SILVER, PARTNERS.name)


def get_latest_valid_rows(landed: DataFrame) -> DataFrame:
    """Return each establishment's latest valid row by status date, with its count of valid rows.

    Ties go to the row whose raw values sort first, so deduplication runs before the columns are cast.
    """
    valid_df = landed.filter(recipes.is_valid_establishment())
    latest_first = -F.col("dt_st_cadastral").try_cast("int")
    latest_df = deduplicate_by_key(
        valid_df, ESTABLISHMENT_KEY, [latest_first], count_as="source_rows"
    )
    return recipes.type_establishments(latest_df)


def latest_row_per_establishment(
    spark: SparkSession, extract_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the latest row per establishment, for consumers that cannot handle the duplicates in silver."""
    latest_df = get_latest_valid_rows(
        Extract(spark, extract_dir).landed(ESTABLISHMENTS)
    )
    silver_df = write_stage(
        latest_df, Layout.at(spark, root), SILVER, "latest_establishments"
    )
    status_cols = ("st_cadastral", "dt_st_cadastral", "dt_inicio")
    return silver_df.select(
        *ESTABLISHMENT_KEY,
        "nome",
        *status_cols,
        "cod_cnaes",
        "uf",
        "cod_municipio",
        "email",
        "source_rows",
    )


def layer_row_counts(
    spark: SparkSession, extract_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the seven silver tables and report how many rows each job read, wrote and dropped."""
    extract = Extract(spark, extract_dir)
    layout = Layout.at(spark, root)
    table_names = [spec.name for spec in build_silver_tables(extract, layout)]
    bronze_counts_df = count_stored_rows(
        spark, {name: extract.path(name) for name in table_names}
    )
    silver_counts_df = count_stored_rows(
        spark, {name: layout.path(SILVER, name) for name in table_names}
    )
    counts_df = bronze_counts_df.toDF("dataset", "bronze_rows").join(
        silver_counts_df.toDF("dataset", "silver_rows"), "dataset"
    )
    return counts_df.withColumn(
        "dropped_rows", F.col("bronze_rows") - F.col("silver_rows")
    )
