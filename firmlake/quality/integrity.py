"""Identifier validation and referential integrity checks for the register tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions.conditions import is_false_or_null, first_matching_name
from firmlake.functions.identifiers import check_digits, establishment_number
from firmlake.functions.text import is_digits
from firmlake.operators.relate import count_by, lookup_join, mode_per_group
from firmlake.plans.extract import Extract
from firmlake.register import (
    ACTIVITIES,
    CATALOGUE,
    COMPANIES,
    COUNTRIES,
    ESTABLISHMENT_KEY,
    ESTABLISHMENTS,
    HEAD_OFFICE,
    LEGAL_NATURES,
    MUNICIPALITIES,
    PARTNERS,
    QUALIFICATIONS,
    REASONS,
    DatasetSpec,
)
from firmlake.sources.scratch import materialize

# Source table -> {foreign key column: referenced table}.
FOREIGN_KEYS = {
    ESTABLISHMENTS: {
        "cnpj": COMPANIES,
        "cod_cnaes": ACTIVITIES,
        "cod_municipio": MUNICIPALITIES,
        "cod_motivo": REASONS,
        "cod_pais": COUNTRIES,
    },
    COMPANIES: {
        "cod_natureza_juridica": LEGAL_NATURES,
        "cod_qualificacao": QUALIFICATIONS,
    },
    PARTNERS: {
        "cnpj": COMPANIES,
        "cod_qualificacao": QUALIFICATIONS,
        "cod_pais": COUNTRIES,
    },
}


def extract_foreign_key_values(tables: Mapping[DatasetSpec, DataFrame]) -> DataFrame:
    """Return ``(dataset, column_name, target, code)`` for every non-null foreign key, scanning each table once."""

    def unpivot_foreign_keys(spec: DatasetSpec) -> DataFrame:
        fk_structs = [
            F.expr(
                f"struct('{column}' AS column_name, '{target.name}' AS target, {column} AS code)"
            )
            for column, target in FOREIGN_KEYS[spec].items()
        ]
        return tables[spec].select(
            F.lit(spec.name).alias("dataset"), F.inline(F.array(*fk_structs))
        )

    return reduce(DataFrame.union, map(unpivot_foreign_keys, FOREIGN_KEYS)).filter(
        F.col("code").isNotNull()
    )


def find_orphans(tables: Mapping[DatasetSpec, DataFrame]) -> DataFrame:
    """Return foreign key values missing from their referenced table, aggregating before a single anti-join."""

    def select_target_keys(spec: DatasetSpec) -> DataFrame:
        return tables[spec].select(
            F.lit(spec.name).alias("target"), F.col(spec.key).alias("code")
        )

    targets = dict.fromkeys(
        target for columns in FOREIGN_KEYS.values() for target in columns.values()
    )
    target_keys_df = reduce(
        DataFrame.union, map(select_target_keys, targets)
    ).distinct()
    fk_df = extract_foreign_key_values(tables)
    orphans_df = count_by(fk_df, fk_df.columns, "row_count").join(
        target_keys_df, ["target", "code"], "left_anti"
    )
    return orphans_df.select("dataset", "column_name", "code", "row_count")


def orphan_codes(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Find orphaned codes and company numbers, which inner joins would silently drop."""
    return find_orphans(Extract(spark, extract_dir).landed_tables(CATALOGUE))


def find_invalid_cnpjs(bronze_df: DataFrame) -> DataFrame:
    """Return establishment numbers that fail check digit validation. Only invalid rows are shuffled."""
    actual = F.col("cnpj_verificador")
    expected = F.col("expected")
    # Without the explode, Spark would inline the number into the filter and parse it again for every digit.
    parsed_df = bronze_df.withColumn(
        "number", F.explode(F.array(establishment_number(*ESTABLISHMENT_KEY)))
    )
    invalid_df = parsed_df.filter(is_false_or_null(actual == check_digits("number")))
    counts_df = count_by(
        invalid_df, [*ESTABLISHMENT_KEY, actual, "number"], "row_count"
    )
    reason = F.when(
        expected.isNull() | is_false_or_null(is_digits(actual, 2)), "bad_format"
    ).otherwise("wrong_digits")
    report_df = counts_df.withColumn("expected", check_digits("number"))
    return report_df.select(
        *ESTABLISHMENT_KEY, actual, expected, reason.alias("reason"), "row_count"
    )


def check_digit_failures(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Find establishment numbers that are malformed or whose two check digits are wrong."""
    return find_invalid_cnpjs(Extract(spark, extract_dir).landed(ESTABLISHMENTS))


def audit_head_offices(
    establishments_df: DataFrame, companies_df: DataFrame
) -> DataFrame:
    """Return the first failed check for each company that is unregistered or does not have exactly one head office."""
    is_head_office = F.col("identificador_mtz_fil") == HEAD_OFFICE
    deduplicated_df = establishments_df.groupBy(*ESTABLISHMENT_KEY).agg(
        F.bool_or(is_head_office).alias("is_head")
    )
    counts_df = deduplicated_df.groupBy("cnpj").agg(
        F.count("*").alias("establishments"),
        F.count_if("is_head").alias("head_offices"),
    )
    registered_df = (
        companies_df.select("cnpj").distinct().withColumn("registered", F.lit(True))
    )
    joined_df = registered_df.join(counts_df, "cnpj", "full").fillna(0).fillna(False)
    findings = {
        "not_registered": ~F.col("registered"),
        "no_establishment": F.col("establishments") == 0,
        "no_head_office": F.col("head_offices") == 0,
        "several_head_offices": F.col("head_offices") > 1,
    }
    return joined_df.withColumn("finding", first_matching_name(findings)).filter(
        F.col("finding").isNotNull()
    )


def head_office_audit(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Find companies without exactly one head office, without establishments, or not registered at all."""
    extract = Extract(spark, extract_dir)
    return audit_head_offices(extract.landed(ESTABLISHMENTS), extract.landed(COMPANIES))


def find_state_conflicts(establishments_df: DataFrame) -> DataFrame:
    """Return establishments whose state differs from the most frequent state in their municipality.

    The state lookup is materialized first so that Spark knows it is small enough to broadcast and avoids
    shuffling the establishments.
    """
    mode_df = materialize(
        mode_per_group(
            establishments_df, ["cod_municipio"], "uf", "usual_uf", "usual_share"
        )
    )
    locations_df = establishments_df.select(*ESTABLISHMENT_KEY, "cod_municipio", "uf")
    return lookup_join(locations_df, mode_df, ["cod_municipio"]).filter(
        F.col("uf") != F.col("usual_uf")
    )


def municipality_state_conflicts(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Find establishments whose incorrect state splits a municipality across several states in the marts."""
    return find_state_conflicts(Extract(spark, extract_dir).establishments())
