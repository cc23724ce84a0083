"""Gold layer: write each mart as a single sorted file that a dashboard can import.

One file is enough because a mart grows with the number of codes, not the number of establishments. The job
functions ensure that silver is up to date, then build the mart from it and return the stored rows.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.plans.extract import Extract
from firmlake.plans.marts import (
    BY_ACTIVITY,
    BY_MUNICIPALITY,
    BY_OPENING_MONTH,
    BY_STATE,
    BY_STATUS,
    MARTS,
    Mart,
    build_marts,
)
from firmlake.plans.silver import build_silver_tables
from firmlake.register import ESTABLISHMENTS, DatasetSpec
from firmlake.session import run_for_each, run_concurrently
from firmlake.sources.files import Files
from firmlake.sources.receipts import CommitMarker
from firmlake.sources.tables import (
    GOLD,
    SILVER,
    Layout,
    log_row_count,
    read_lake_table,
    write_single_file,
)


def get_silver_inputs(marts: Sequence[Mart]) -> list[DatasetSpec]:
    """Return the specs of the silver tables that the marts depend on."""
    return [
        ESTABLISHMENTS,
        *dict.fromkeys(mart.code_list for mart in marts if mart.code_list),
    ]


def write_mart(df: DataFrame, layout: Layout, mart: Mart) -> DataFrame:
    """Overwrite a mart with a single sorted file and return the stored rows."""
    return write_single_file(df, layout.path(GOLD, mart.name), mart.order)


def publish(
    spark: SparkSession,
    layout: Layout,
    marts: Sequence[Mart] = MARTS,
    resume: bool = False,
) -> dict[Mart, DataFrame]:
    """Rebuild the given marts from the lake's silver tables and return the stored rows of each.

    With ``resume``, marts that a previous run completed from the same silver tables are not rebuilt.
    """
    versions = {
        spec: Files(spark).version(layout.path(SILVER, spec.name))
        for spec in get_silver_inputs(marts)
    }
    markers = {
        mart: CommitMarker(
            spark,
            layout,
            GOLD,
            mart.name,
            [versions[spec] for spec in get_silver_inputs([mart])],
        )
        for mart in marts
    }
    reused = {
        mart: read_lake_table(spark, layout, GOLD, mart.name)
        for mart in marts
        if resume and markers[mart].holds()
    }
    pending = [mart for mart in marts if mart not in reused]
    written = _replace_marts(spark, layout, pending) if pending else {}
    for mart in pending:
        markers[mart].issue()
    return reused | written


def _replace_marts(
    spark: SparkSession, layout: Layout, marts: Sequence[Mart]
) -> dict[Mart, DataFrame]:
    """Build the marts in a single scan and write them, logging the silver row counts concurrently."""
    silver_dfs = run_for_each(
        spark,
        lambda spec: read_lake_table(spark, layout, SILVER, spec.name),
        get_silver_inputs(marts),
    )
    mart_dfs = build_marts(silver_dfs[ESTABLISHMENTS], silver_dfs, marts)
    write_job = partial(
        run_for_each,
        spark,
        lambda mart: write_mart(mart_dfs[mart], layout, mart),
        marts,
    )
    count_jobs = [
        partial(log_row_count, df, f"silver/{spec.name}")
        for spec, df in silver_dfs.items()
    ]
    return run_concurrently(spark, [write_job, *count_jobs])[0]


def ensure_silver_tables(
    extract: Extract, root: str | None, marts: Sequence[Mart]
) -> Layout:
    """Build the marts' silver inputs that are missing or come from another extract, and return the lake layout.

    A table built from this extract is not rebuilt, even if it has since been upserted or partitioned by state.
    """
    layout = Layout.at(extract.spark, root)
    build_silver_tables(extract, layout, get_silver_inputs(marts), resume=True)
    return layout


def _publish_single_mart(
    spark: SparkSession, extract_dir: str, root: str | None, mart: Mart
) -> DataFrame:
    return publish(
        spark, ensure_silver_tables(Extract(spark, extract_dir), root, [mart]), [mart]
    )[mart]


def gold_status_by_municipality(
    spark: SparkSession, extract_dir: str, root: str | None = None
) -> DataFrame:
    """Publish establishment counts by registration status and municipality."""
    return _publish_single_mart(spark, extract_dir, root, BY_STATUS)


def gold_openings_by_month(
    spark: SparkSession, extract_dir: str, root: str | None = None
) -> DataFrame:
    """Publish establishment counts by opening month and municipality, excluding unmatched municipality codes."""
    return _publish_single_mart(spark, extract_dir, root, BY_OPENING_MONTH)


def gold_activities_by_municipality(
    spark: SparkSession, extract_dir: str, root: str | None = None
) -> DataFrame:
    """Publish establishment counts by main activity and municipality, excluding unmatched activity codes."""
    return _publish_single_mart(spark, extract_dir, root, BY_ACTIVITY)


def gold_count_by_state(
    spark: SparkSession, extract_dir: str, root: str | None = None
) -> DataFrame:
    """Publish establishment counts by state, without normalizing the case of the state code."""
    return _publish_single_mart(spark, extract_dir, root, BY_STATE)


def gold_count_by_municipality(
    spark: SparkSession, extract_dir: str, root: str | None = None
) -> DataFrame:
    """Publish establishment counts by state and municipality, excluding unmatched municipality codes."""
    return _publish_single_mart(spark, extract_dir, root, BY_MUNICIPALITY)


def gold_publish_all_marts(
    spark: SparkSession, extract_dir: str, root: str | None = None
) -> DataFrame:
    """Publish all five marts in one run.

    Returns the union of their stored rows in a common schema: ``mart, code, cod_municipio, label, total``.
    """
    mart_dfs = publish(
        spark, ensure_silver_tables(Extract(spark, extract_dir), root, MARTS)
    )
    null_string = F.lit(None).cast("string")

    def to_common_schema(mart: Mart) -> DataFrame:
        return mart_dfs[mart].select(
            F.lit(mart.name).alias("mart"),
            F.col(mart.keys[0]).cast("string").alias("code"),
            (
                F.col("cod_municipio") if "cod_municipio" in mart.keys else null_string
            ).alias("cod_municipio"),
            (F.col(mart.label) if mart.label else null_string).alias("label"),
            F.col(mart.total).alias("total"),
        )

    return reduce(DataFrame.union, map(to_common_schema, MARTS))
