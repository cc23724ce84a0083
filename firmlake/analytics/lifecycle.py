"""Reports on establishment openings, endings and survival over time.

All windows run over daily or monthly counts, so their size is bounded by the date range, not the size of the register.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmlake.functions.conditions import is_false_or_null
from firmlake.functions.dates import month_from_number, month_label, month_number
from firmlake.functions.establishments import division, end_date, is_closed
from firmlake.operators.ranking import histogram_median
from firmlake.operators.relate import attach_names, count_by, lookup_join
from firmlake.plans.extract import Extract
from firmlake.register import ESTABLISHMENT_KEY, REASONS
from firmlake.sources.scratch import materialize

MARKET_KEY = ("cod_municipio", "cod_cnaes")


def _build_lifecycle_events(
    establishments: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per opening or ending event, with the key columns, ``day`` and an ``opens`` flag."""
    opening = F.struct(F.col("dt_inicio").alias("day"), F.lit(True).alias("opens"))
    ending = F.struct(end_date().alias("day"), F.lit(False).alias("opens"))
    return establishments.select(*keys, F.inline(F.array(opening, ending))).filter(
        F.col("day").isNotNull()
    )


def _count_events(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    is_opening = F.col("opens")
    return events.groupBy(*keys).agg(
        F.count_if(is_opening).alias("openings"),
        F.count_if(~is_opening).alias("endings"),
    )


def monthly_stock(establishments: DataFrame) -> DataFrame:
    """Compute monthly openings, endings and stock per state, filling gaps between its first and last event."""
    events = _build_lifecycle_events(establishments, ["uf"]).withColumn(
        "event_month", month_number("day")
    )
    event_month = F.col("event_month")
    month = F.col("month")
    gap_end_month = (
        F.lead(event_month).over(Window.partitionBy("uf").orderBy(event_month)) - 1
    )
    month_ranges = _count_events(events, ["uf", "event_month"]).withColumn(
        "until", F.coalesce(gap_end_month, event_month)
    )
    monthly_counts = month_ranges.withColumn(
        "month", F.explode(F.sequence(event_month, "until"))
    ).withColumns(
        {
            name: F.when(month == event_month, F.col(name)).otherwise(0)
            for name in ("openings", "endings")
        }
    )
    state_window = Window.partitionBy("uf").orderBy(month)
    return monthly_counts.select(
        "uf",
        month_label(month_from_number(month)).alias("ano_mes"),
        "openings",
        "endings",
        F.sum(F.col("openings") - F.col("endings")).over(state_window).alias("stock"),
        (F.try_divide("openings", F.lag("openings", 12).over(state_window)) - 1).alias(
            "openings_change"
        ),
    )


def monthly_stock_by_state(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Track each state's monthly stock of establishments, with the year-on-year change in openings."""
    return monthly_stock(Extract(spark, extract_dir).establishments())


def shift_share(establishments: DataFrame, start: date, end: date) -> DataFrame:
    """Decompose the change in each state's stock between two dates into three additive shift-share effects.

    ``national_effect`` is the change expected at the national growth rate, ``mix_effect`` is the change due to the
    state's divisions growing faster or slower than that rate nationwide, and ``local_effect`` is the residual.
    """

    def count_active_on(day: date) -> Column:
        return F.count_if(
            (F.col("dt_inicio") <= day) & is_false_or_null(end_date() <= day)
        )

    stocks = establishments.groupBy("uf", division()).agg(
        count_active_on(start).alias("before"), count_active_on(end).alias("after")
    )
    stocks = materialize(stocks)
    stock_before = F.sum("before")
    stock_after = F.sum("after")
    growth_rate = F.coalesce(
        F.try_divide(stock_after - stock_before, stock_before), F.lit(0.0)
    )
    division_rates = (
        stocks.groupBy("division")
        .agg(growth_rate.alias("pace"))
        .withColumn("national", stocks.agg(growth_rate).scalar())
    )
    change_at_national_rate, change_at_division_rate = (
        F.sum(F.col("before") * F.col(rate_column))
        for rate_column in ("national", "pace")
    )
    by_state = lookup_join(stocks, division_rates, ["division"]).groupBy("uf")
    return by_state.agg(
        stock_before.alias("stock_before"),
        stock_after.alias("stock_after"),
        change_at_national_rate.alias("national_effect"),
        (change_at_division_rate - change_at_national_rate).alias("mix_effect"),
        (stock_after - stock_before - change_at_division_rate).alias("local_effect"),
    )


def state_growth_shift_share(
    spark: SparkSession,
    extract_dir: str,
    start: date = date(2018, 12, 31),
    end: date = date(2023, 12, 31),
) -> DataFrame:
    """Attribute each state's growth to national, activity mix and local effects."""
    return shift_share(Extract(spark, extract_dir).establishments(), start, end)


def survival_curves(
    establishments: DataFrame, extract_year: int, horizon: int = 10
) -> DataFrame:
    """Compute the survival rate at each anniversary up to ``extract_year``, per division and opening year."""
    start, end = F.col("dt_inicio"), F.col("end")
    lifespans = establishments.select(
        division(), F.year(start).alias("start_year"), start, end_date().alias("end")
    )
    survivor_counts = [
        F.count_if(end.isNull() | (end > F.add_months(start, 12 * years)))
        for years in range(1, horizon + 1)
    ]
    cohorts = lifespans.groupBy("division", "start_year").agg(
        F.count("*").alias("opened"), F.array(*survivor_counts).alias("curve")
    )
    curve_points = cohorts.select(
        "*", F.posexplode("curve").alias("place", "survivors")
    ).select(
        "division",
        "start_year",
        (F.col("place") + 1).alias("years_after"),
        "opened",
        "survivors",
        (F.col("survivors") / F.col("opened")).alias("survival_rate"),
    )
    return curve_points.filter(
        F.col("start_year") + F.col("years_after") <= extract_year
    )


def cohort_survival(
    spark: SparkSession, extract_dir: str, extract_year: int = 2023
) -> DataFrame:
    """Report one- to ten-year survival rates for each annual cohort of new establishments."""
    return survival_curves(Extract(spark, extract_dir).establishments(), extract_year)


def closure_reasons(establishments: DataFrame, reason_names: DataFrame) -> DataFrame:
    """Count closures per year and reason, with their share of the annual total and exact median age at closure."""
    keys = ["closure_year", "cod_motivo"]
    closures = establishments.filter(is_closed()).select(
        F.year("dt_st_cadastral").alias("closure_year"),
        "cod_motivo",
        F.greatest(F.datediff("dt_st_cadastral", "dt_inicio"), F.lit(0)).alias("age"),
    )
    group_window = Window.partitionBy(*keys)
    age_histogram = count_by(closures, [*keys, "age"], "rows").withColumns(
        {
            "running": F.sum("rows").over(group_window.orderBy("age")),
            "overall": F.sum("rows").over(group_window),
        }
    )
    summary = age_histogram.groupBy(*keys).agg(
        F.sum("rows").alias("closures"),
        histogram_median("age", "rows").alias("median_age_days"),
    )
    year_share = F.col("closures") / F.sum("closures").over(
        Window.partitionBy("closure_year")
    )
    with_names = attach_names(summary, reason_names, "cod_motivo", "motivo", how="left")
    return with_names.select(
        *keys, "motivo", "closures", year_share.alias("year_share"), "median_age_days"
    )


def closure_reasons_by_year(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Report closure reasons and the median age of closed establishments by year."""
    extract = Extract(spark, extract_dir)
    return closure_reasons(extract.establishments(), extract.names(REASONS))


def count_competitors(establishments: DataFrame) -> DataFrame:
    """Count other companies' rows in each establishment's market at its opening, and entrants in the next year.

    Avoids a pairwise self-join by subtracting the company's own running counts from those of the whole
    market on that date.
    """
    market_day_key = [*MARKET_KEY, "day"]
    company_day_key = [*MARKET_KEY, "cnpj", "day"]
    company_events = _count_events(
        _build_lifecycle_events(establishments, [*MARKET_KEY, "cnpj"]), company_day_key
    )
    market_events = company_events.groupBy(*market_day_key).agg(
        *(F.sum(name).alias(name) for name in ("openings", "endings"))
    )

    company_counts = _count_at_opening_dates(
        company_events, [*MARKET_KEY, "cnpj"], "own"
    )
    market_counts = _count_at_opening_dates(market_events, MARKET_KEY, "all")
    competitor_counts = lookup_join(
        company_counts, market_counts, market_day_key
    ).select(
        *MARKET_KEY,
        "cnpj",
        F.col("day").alias("dt_inicio"),
        (F.col("all.operating") - F.col("own.operating")).alias("competitors"),
        (F.col("all.entering") - F.col("own.entering")).alias("entrants_next_year"),
    )
    openings = establishments.select(*ESTABLISHMENT_KEY, *MARKET_KEY, "dt_inicio")
    return lookup_join(openings, competitor_counts, [*MARKET_KEY, "cnpj", "dt_inicio"])


def _count_at_opening_dates(
    events: DataFrame, keys: Sequence[str], output_column: str
) -> DataFrame:
    """Count operating establishments per group and opening date, and those that open in the next 365 days."""
    group_window = Window.partitionBy(*keys).orderBy("day_number")
    openings_to_date = F.sum("openings").over(group_window)
    openings_through_next_year = F.sum("openings").over(
        group_window.rangeBetween(Window.unboundedPreceding, 365)
    )
    counts = F.struct(
        (openings_to_date - F.sum("endings").over(group_window)).alias("operating"),
        (openings_through_next_year - openings_to_date).alias("entering"),
    )
    with_day_number = events.withColumn("day_number", F.unix_date("day"))
    return (
        with_day_number.withColumn(output_column, counts)
        .filter(F.col("openings") > 0)
        .select(*keys, "day", output_column)
    )


def competitors_at_opening(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Count each establishment's local competitors on its opening date, and new entrants within the next year."""
    return count_competitors(Extract(spark, extract_dir).establishments())
