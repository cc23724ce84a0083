"""A star schema for dashboard tools: a fact table of counts with place and activity dimensions.

The five marts are fixed aggregations and drop codes missing from the lookup tables. The star schema can be
sliced by place, activity, status and opening year at once, and it keeps unmatched codes as dimension members
with a null name, so its counts always sum to the number of valid establishments.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions.establishments import division, region, status_label
from firmlake.operators.ranking import with_position
from firmlake.operators.relate import attach_names, count_by, lookup_join
from firmlake.plans.extract import Extract
from firmlake.register import ACTIVITIES, MUNICIPALITIES
from firmlake.session import run_concurrently
from firmlake.sources.scratch import materialize
from firmlake.sources.tables import GOLD, Layout, write_stage

PLACE = ("uf", "cod_municipio")
ACTIVITY = ("cod_cnaes",)


class StarSchema(NamedTuple):
    """The stored fact and dimension tables. Surrogate keys are reassigned in code order on every export."""

    facts: DataFrame
    places: DataFrame
    activities: DataFrame

    def joined(self) -> DataFrame:
        """Join the fact table to both dimensions, giving the denormalized view that a dashboard uses."""
        return self.facts.join(self.places, "place_key").join(
            self.activities, "activity_key"
        )


def publish_star_schema(extract: Extract, layout: Layout) -> StarSchema:
    """Rebuild the fact table and both dimensions in a single scan of the establishments."""
    grain = [
        *PLACE,
        *ACTIVITY,
        status_label().alias("status"),
        F.year("dt_inicio").alias("opening_year"),
    ]
    counts_df = materialize(count_by(extract.establishments(), grain, "establishments"))

    def write_place_dimension() -> DataFrame:
        members_df = with_position(
            counts_df.select(*PLACE).distinct(), PLACE, "place_key"
        )
        dim_df = attach_names(
            members_df,
            extract.names(MUNICIPALITIES),
            "cod_municipio",
            "municipio",
            how="left",
        )
        return write_stage(
            dim_df.withColumn("region", region()), layout, GOLD, "dim_place"
        )

    def write_activity_dimension() -> DataFrame:
        members_df = with_position(
            counts_df.select(*ACTIVITY).distinct(), ACTIVITY, "activity_key"
        )
        dim_df = attach_names(
            members_df, extract.names(ACTIVITIES), "cod_cnaes", "atividade", how="left"
        )
        return write_stage(
            dim_df.withColumn("division", division()), layout, GOLD, "dim_activity"
        )

    places_df, activities_df = run_concurrently(
        extract.spark, [write_place_dimension, write_activity_dimension]
    )
    joined_df = lookup_join(
        lookup_join(counts_df, places_df, PLACE), activities_df, ACTIVITY
    )
    facts_df = joined_df.select(
        "place_key", "activity_key", "status", "opening_year", "establishments"
    )
    return StarSchema(
        write_stage(facts_df, layout, GOLD, "fact_establishments"),
        places_df,
        activities_df,
    )


def star_schema_export(
    spark: SparkSession, extract_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the establishment counts as a star schema and return the facts joined to their dimensions."""
    return publish_star_schema(
        Extract(spark, extract_dir), Layout.at(spark, root)
    ).joined()
