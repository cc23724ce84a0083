"""Phoenix company detection: a business closes, often leaving debts, and its partner resumes under a new CNPJ."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmlake.functions.establishments import division, end_date, is_active
from firmlake.network.links import PERSON_KEY, filter_person_partners
from firmlake.operators.relate import lookup_join
from firmlake.plans.extract import Extract
from firmlake.register import PARTNERS
from firmlake.sources.scratch import materialize

SUCCESSION_KEYS = (*PERSON_KEY, "division", "uf")


def get_company_lifespans(establishments: DataFrame) -> DataFrame:
    """Return each company's first ``opened`` date, division and state, and its ``ended`` date if fully inactive."""
    first_opening = F.min(
        F.struct(F.col("dt_inicio").alias("opened"), division(), "uf")
    )
    closure_date = F.when(~F.bool_or(is_active()), F.max(end_date()))
    lifespans = establishments.groupBy("cnpj").agg(
        first_opening.alias("first"), closure_date.alias("ended")
    )
    return lifespans.select("cnpj", "first.*", "ended")


def find_successors(
    partners: DataFrame, establishments: DataFrame, max_gap_days: int
) -> DataFrame:
    """Find companies opened 1 to ``max_gap_days`` days after one with the same partner, division and state closed.

    Returns one row per new company and partner, with the most recently closed predecessor; ties go to the highest
    CNPJ. To avoid a self-join on each person's companies, the latest closure is forward-filled over a timeline
    with one row per event date, and each opening is joined to it by date.
    """
    holdings = filter_person_partners(partners).select(*PERSON_KEY, "cnpj").distinct()
    partner_companies = materialize(
        lookup_join(holdings, get_company_lifespans(establishments), ["cnpj"])
    )
    openings = partner_companies.select(
        *SUCCESSION_KEYS, "cnpj", F.col("opened").alias("day")
    )
    closures = partner_companies.filter(F.col("ended").isNotNull()).select(
        *SUCCESSION_KEYS,
        F.date_add("ended", 1).alias("day"),
        F.struct("ended", "cnpj").alias("ending"),
    )
    events = closures.unionByName(openings.drop("cnpj"), allowMissingColumns=True)
    latest_closure = F.max(F.max("ending")).over(
        Window.partitionBy(*SUCCESSION_KEYS).orderBy("day")
    )
    timeline = events.groupBy(*SUCCESSION_KEYS, "day").agg(
        latest_closure.alias("previous")
    )

    gap_days = F.datediff("day", "previous.ended")
    return lookup_join(
        openings, timeline.filter(gap_days <= max_gap_days), [*SUCCESSION_KEYS, "day"]
    ).select(
        "cnpj",
        *SUCCESSION_KEYS,
        F.col("day").alias("opened"),
        F.col("previous.cnpj").alias("previous_cnpj"),
        gap_days.alias("gap_days"),
    )


def phoenix_companies(
    spark: SparkSession, extract_dir: str, max_gap_days: int = 365
) -> DataFrame:
    """Find companies that resumed a partner's line of business within ``max_gap_days`` of an earlier one closing."""
    extract = Extract(spark, extract_dir)
    return find_successors(
        extract.landed(PARTNERS), extract.establishments(), max_gap_days
    )
