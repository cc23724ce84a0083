"""Forecast monthly establishment openings per state one year ahead.

The forecast is the product of the state's level, national growth and national seasonality. State-level monthly
counts are too noisy to estimate growth or seasonality, so both are estimated from data pooled across states.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.operators.relate import count_by
from firmlake.plans.extract import Extract
from firmlake.sources.scratch import materialize

# Exponential decay factors: the weight of each year relative to the following year.
LEVEL_MEMORY, PATTERN_MEMORY = 0.7, 0.85

# Pseudo-count added to the growth factor's numerator and denominator to shrink it towards 1 when history is sparse.
PRIOR_OPENINGS = 20


def forecast_openings(establishments: DataFrame, year: int) -> DataFrame:
    """Forecast openings per state and month of ``year`` from earlier years, with actual and prior-year counts."""
    years_ago = (year - F.year("dt_inicio")).alias("years_ago")
    counts = materialize(
        count_by(
            establishments,
            ["uf", years_ago, F.month("dt_inicio").alias("month")],
            "openings",
        )
    )
    history = counts.filter("years_ago > 0")

    levels = history.groupBy("uf").agg(
        F.sum(_discounted_openings(LEVEL_MEMORY)).alias("level")
    )
    state_months = levels.withColumn(
        "month", F.explode(F.sequence(F.lit(1), F.lit(12)))
    )
    weighted_total = history.agg(F.sum(_discounted_openings(PATTERN_MEMORY))).scalar()
    seasonality = history.groupBy("month").agg(
        (F.sum(_discounted_openings(PATTERN_MEMORY)) / weighted_total).alias("season")
    )
    actuals = counts.groupBy("uf", "month").agg(
        F.sum(F.when(F.col("years_ago") == 0, F.col("openings"))).alias("actual"),
        F.sum(F.when(F.col("years_ago") == 1, F.col("openings"))).alias("last_year"),
    )
    joined = (
        state_months.join(seasonality, "month", "left")
        .join(actuals, ["uf", "month"], "left")
        .fillna(0)
    )
    return joined.select(
        "uf",
        F.format_string(f"{year:04d}-%02d", "month").alias("ano_mes"),
        "actual",
        "last_year",
        (F.col("level") / _level_per_opening(history) * F.col("season")).alias(
            "forecast"
        ),
    )


def _discounted_openings(decay: float) -> Column:
    return F.col("openings") * F.pow(F.lit(decay), "years_ago")


def _level_per_opening(history: DataFrame) -> Column:
    """Return the discounted historical total implied by one opening in the forecast year, given national growth.

    Growth is estimated year over year, across all pairs of consecutive years in the history.
    """
    history_with_span = history.withColumn(
        "span", history.agg(F.max("years_ago")).scalar()
    )
    later_total = F.sum(
        F.when(F.col("years_ago") < F.col("span"), _discounted_openings(PATTERN_MEMORY))
    )
    earlier_total = F.sum(
        F.when(
            F.col("years_ago") > 1,
            _discounted_openings(PATTERN_MEMORY) / PATTERN_MEMORY,
        )
    )
    ratio = (
        LEVEL_MEMORY
        * (F.zeroifnull(earlier_total) + PRIOR_OPENINGS)
        / (F.zeroifnull(later_total) + PRIOR_OPENINGS)
    )
    geometric_sum = F.try_divide(ratio * (1 - F.pow(ratio, F.max("span"))), 1 - ratio)
    return history_with_span.agg(F.coalesce(geometric_sum, F.max("span"))).scalar()


def openings_forecast(
    spark: SparkSession, extract_dir: str, year: int = 2023
) -> DataFrame:
    """Return an out-of-sample forecast of each state's monthly openings in ``year``, alongside the actuals."""
    return forecast_openings(Extract(spark, extract_dir).establishments(), year)
