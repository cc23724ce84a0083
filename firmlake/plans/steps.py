"""Previews of individual cleaning and publishing steps on a bronze extract.

The silver jobs apply all of their steps at once. Each function here shows the output of one step in isolation,
which helps with debugging when a new extract loses more rows than expected.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions.conditions import all_of
from firmlake.operators import columns, relate, rows
from firmlake.plans.extract import Extract
from firmlake.plans.recipes import (
    DATE_COLUMNS,
    PUBLISHED_LETTER_MAP,
    conform_code_list,
    establishment_rules,
)
from firmlake.register import (
    ACTIVITIES,
    CLOSED_LABEL,
    COMPANIES,
    ESTABLISHMENT_KEY,
    ESTABLISHMENTS,
    MUNICIPALITIES,
    STATUS_LABELS,
)


def _read_establishment_columns(
    spark: SparkSession, extract_dir: str, *column_names: str
) -> DataFrame:
    return (
        Extract(spark, extract_dir)
        .landed(ESTABLISHMENTS)
        .select(*ESTABLISHMENT_KEY, *column_names)
    )


def _filter_by_rules(bronze_df: DataFrame, *rule_names: str) -> DataFrame:
    """Keep the rows that pass the named silver validation rules."""
    rules = establishment_rules()
    return bronze_df.filter(all_of(rules[rule_name] for rule_name in rule_names))


def companies_named_by_position(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return the bronze companies with column names assigned by position."""
    return Extract(spark, extract_dir).landed(COMPANIES)


def chosen_company_rows(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return the deduplicated companies before validation, each with its source row count."""
    bronze_df = Extract(spark, extract_dir).landed(COMPANIES)
    return rows.deduplicate_by_key(bronze_df, ["cnpj"], count_as="source_rows")


def companies_with_a_name(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return the bronze company rows that have a legal name."""
    bronze_df = Extract(spark, extract_dir).landed(COMPANIES)
    return rows.drop_missing_values(
        bronze_df.select("cnpj", "razao_social"), ["razao_social"]
    )


def capital_as_read(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return each raw share capital alongside its parsed numeric value."""
    bronze_df = Extract(spark, extract_dir).landed(COMPANIES)
    capital_df = bronze_df.select(
        "cnpj", F.col("capital_social").alias("delivered"), "capital_social"
    )
    return columns.parse_decimal(capital_df, "capital_social")


def establishments_with_required_values(
    spark: SparkSession, extract_dir: str
) -> DataFrame:
    """Return the bronze establishments that have an opening date, a main activity and a municipality."""
    required_cols = ("dt_inicio", "cod_cnaes", "cod_municipio")
    return rows.drop_missing_values(
        _read_establishment_columns(spark, extract_dir, *required_cols), required_cols
    )


def establishments_with_two_digit_status(
    spark: SparkSession, extract_dir: str
) -> DataFrame:
    """Return the bronze establishments with a two-digit status code."""
    return _filter_by_rules(
        _read_establishment_columns(spark, extract_dir, "st_cadastral"), "bad_status"
    )


def establishments_in_a_state(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return the bronze establishments whose ``uf`` is one of the 27 state codes (case-insensitive)."""
    return _filter_by_rules(
        _read_establishment_columns(spark, extract_dir, "uf"), "bad_state"
    )


def dates_as_read(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Parse the three date columns of the bronze establishments; invalid dates become null."""
    return columns.parse_compact_date(
        _read_establishment_columns(spark, extract_dir, *DATE_COLUMNS), DATE_COLUMNS
    )


def establishments_with_plausible_dates(
    spark: SparkSession, extract_dir: str
) -> DataFrame:
    """Return the bronze establishments whose opening and status dates are both in 1900 or later."""
    bronze_df = _read_establishment_columns(spark, extract_dir, *DATE_COLUMNS)
    return columns.parse_compact_date(
        _filter_by_rules(bronze_df, "bad_start_date", "bad_status_date"), DATE_COLUMNS
    )


def opening_months(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Derive the opening month of each bronze establishment."""
    dates_df = dates_as_read(spark, extract_dir).select(*ESTABLISHMENT_KEY, "dt_inicio")
    return columns.with_year_month(dates_df, "dt_inicio", "ano_mes")


def statuses_as_read(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return each raw status alongside its integer code."""
    bronze_df = _read_establishment_columns(spark, extract_dir, "st_cadastral")
    return columns.to_int_code(bronze_df, "st_cadastral", as_name="status")


def statuses_as_labelled(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return each raw status alongside its integer code and the label used in the marts."""
    statuses_df = statuses_as_read(spark, extract_dir)
    return columns.label_codes(
        statuses_df, "status", STATUS_LABELS, CLOSED_LABEL, "label"
    )


def _with_establishment_counts(activities_df: DataFrame, extract: Extract) -> DataFrame:
    counts_df = relate.count_by(
        extract.landed(ESTABLISHMENTS), ["cod_cnaes"], "establishments"
    )
    return activities_df.join(counts_df, "cod_cnaes", "left").fillna(
        0, "establishments"
    )


def activity_names_as_published(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return each raw activity name alongside its spelling in silver and its establishment count."""
    extract = Extract(spark, extract_dir)
    names_df = extract.landed(ACTIVITIES).withColumn("published", F.col("descricao"))
    return _with_establishment_counts(
        columns.map_characters(names_df, "published", *PUBLISHED_LETTER_MAP), extract
    )


def activity_names_folded(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return the activity lookup with accents stripped correctly, and each activity's establishment count."""
    extract = Extract(spark, extract_dir)
    return _with_establishment_counts(
        conform_code_list(extract.landed(ACTIVITIES), fold=True), extract
    )


def establishments_with_municipality_name(
    spark: SparkSession, extract_dir: str
) -> DataFrame:
    """Join the bronze establishments to their municipality names, dropping unmatched rows."""
    bronze_df = _read_establishment_columns(spark, extract_dir, "cod_municipio")
    municipalities_df = Extract(spark, extract_dir).names(MUNICIPALITIES)
    return relate.attach_names(
        bronze_df, municipalities_df, "cod_municipio", "municipio"
    )


def landed_states_by_frequency(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Count the rows per raw ``uf`` value, valid or not, most frequent first."""
    counts_df = relate.count_by(
        _read_establishment_columns(spark, extract_dir, "uf"), ["uf"], "total"
    )
    return relate.sort_descending(counts_df, "total", ["uf"])
