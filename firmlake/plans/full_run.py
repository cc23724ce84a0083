"""End-to-end batch pipeline: source files to bronze, silver and gold."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from firmlake.plans.bronze import ingest_to_bronze
from firmlake.plans.extract import Extract
from firmlake.plans.gold import publish, get_silver_inputs
from firmlake.plans.marts import BY_MUNICIPALITY, MARTS, Mart
from firmlake.plans.silver import SILVER_TABLES, build_silver_tables
from firmlake.register import CATALOGUE
from firmlake.sources.archive import read_archive, restore_delivery
from firmlake.sources.tables import BRONZE, GOLD, SILVER, Layout, read_lake_table

ALL_TABLES = (
    *((BRONZE, spec.name) for spec in CATALOGUE),
    *((SILVER, spec.name) for spec in SILVER_TABLES),
    *((GOLD, mart.name) for mart in MARTS),
)


def run_all(
    spark: SparkSession, delivery_dir: str, root: str, resume: bool = False
) -> None:
    """Rebuild the nine bronze tables, seven silver tables and five marts under ``root`` from a delivery.

    Tables within a layer are written concurrently, and a failure stops the run before the next layer starts.
    With ``resume``, tables that a previous run completed from the same input are skipped.
    """
    layout = Layout(root)
    ingest_to_bronze(spark, delivery_dir, layout, resume=resume)
    build_silver_tables(Extract(spark, layout.path(BRONZE)), layout, resume=resume)
    publish(spark, layout, resume=resume)


def refresh_marts(
    spark: SparkSession,
    delivery_dir: str,
    root: str,
    marts: Sequence[Mart],
    resume: bool = False,
) -> None:
    """Rebuild only the given marts and their upstream bronze and silver tables from a new delivery."""
    layout = Layout(root)
    specs = get_silver_inputs(marts)
    ingest_to_bronze(spark, delivery_dir, layout, specs, resume)
    build_silver_tables(Extract(spark, layout.path(BRONZE)), layout, specs, resume)
    publish(spark, layout, marts, resume)


def files_to_gold_full_run(
    spark: SparkSession, archive_dir: str, root: str | None = None
) -> DataFrame:
    """Run the full pipeline on an archived delivery and return the stored counts per municipality."""
    layout = Layout.at(spark, root)
    run_all(spark, restore_delivery(read_archive(spark, archive_dir)), layout.root)
    return read_lake_table(spark, layout, GOLD, BY_MUNICIPALITY.name)
