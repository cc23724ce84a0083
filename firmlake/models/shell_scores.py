"""Risk scores for ranking potential shell companies for audit.

The register has no labels to train on, so the score is a weighted sum of explainable signals, each in [0, 1].
Each signal on its own is common among legitimate companies; a combination of them indicates risk.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions.conditions import all_matching_names
from firmlake.functions.establishments import (
    email_address,
    end_date,
    is_active,
    street_address,
)
from firmlake.models.common import log_capital
from firmlake.network.links import PERSON_KEY, filter_person_partners
from firmlake.operators.relate import count_by, lookup_join
from firmlake.plans.extract import Extract
from firmlake.register import COMPANY_PARTNER, FOREIGN_PARTNER, PARTNERS, PERSON_PARTNER
from firmlake.sources.scratch import materialize

WEIGHTS = {
    "unusual_capital": 0.15,
    "crowded_address": 0.20,
    "shared_contact": 0.15,
    "short_life": 0.20,
    "serial_partner": 0.15,
    "opaque_control": 0.15,
}

# Age bands typical of nominee owners: up to 20 and over 80 years old.
NOMINEE_AGE_BANDS = ("1", "2", "9")


def score_companies(
    companies: DataFrame, establishments: DataFrame, partners: DataFrame
) -> DataFrame:
    """Return each company's signals, weighted ``score`` and ``reasons`` (the names of signals of at least 0.5)."""
    signals = _compute_capital_signal(companies)
    for signal_df in (
        _compute_sharing_signals(establishments, partners),
        _compute_lifespan_signal(establishments),
        _compute_control_signal(partners),
    ):
        signals = signals.join(signal_df, "cnpj", "left")
    return signals.fillna(0.0).select(
        "cnpj",
        "razao_social",
        F.round(sum(F.col(name) * weight for name, weight in WEIGHTS.items()), 6).alias(
            "score"
        ),
        all_matching_names({name: F.col(name) >= 0.5 for name in WEIGHTS}).alias(
            "reasons"
        ),
        *WEIGHTS,
    )


def _linear_ramp(value: Column, low_risk: float, high_risk: float) -> Column:
    """Scale ``value`` linearly from 0 at ``low_risk`` to 1 at ``high_risk``, clamped to [0, 1]. Null maps to 0."""
    return F.least(
        F.greatest((value - low_risk) / (high_risk - low_risk), F.lit(0.0)), F.lit(1.0)
    )


def _compute_capital_signal(companies: DataFrame) -> DataFrame:
    """Score capital outliers among companies of the same legal nature and size. Zero scores 0.5, negative scores 1."""
    peer_group_cols = ["cod_natureza_juridica", "porte_empresa"]
    capital_df = materialize(
        companies.select(
            "cnpj", "razao_social", *peer_group_cols, "capital_social", log_capital()
        )
    )
    peer_stats = capital_df.groupBy(*peer_group_cols).agg(
        F.avg("log_capital").alias("mean"), F.stddev("log_capital").alias("spread")
    )
    abs_z_score = F.abs(F.col("log_capital") - F.col("mean")) / F.greatest(
        "spread", F.lit(0.5)
    )
    capital = F.col("capital_social")
    signal = (
        F.when(capital < 0, 1.0)
        .when(capital == 0, 0.5)
        .otherwise(_linear_ramp(abs_z_score, 2, 4))
    )
    return lookup_join(capital_df, materialize(peer_stats), peer_group_cols).select(
        "cnpj", "razao_social", signal.alias("unusual_capital")
    )


def _compute_sharing_signals(
    establishments: DataFrame, partners: DataFrame
) -> DataFrame:
    """Score shared addresses, contacts and partners on a log scale, from 0 at 2 companies to 1 at 50."""

    def build_attribute(signal: str, value: Column) -> Column:
        return F.struct(F.lit(signal).alias("signal"), value.alias("value"))

    establishment_attributes = F.array(
        build_attribute("crowded_address", street_address().cast("string")),
        build_attribute("shared_contact", email_address()),
        build_attribute("shared_contact", F.concat("ddd1", "telefone1")),
        build_attribute("shared_contact", F.concat("ddd2", "telefone2")),
    )
    partner_attributes = F.array(
        build_attribute("serial_partner", F.concat(*PERSON_KEY))
    )
    attributes = materialize(
        establishments.select("cnpj", F.inline(establishment_attributes))
        .union(
            filter_person_partners(partners).select(
                "cnpj", F.inline(partner_attributes)
            )
        )
        .filter(F.trim("value") != "")
        .withColumn("value", F.xxhash64("value"))
        .distinct()
    )
    shared_attributes = materialize(
        count_by(attributes, ["signal", "value"], "companies").filter("companies > 2")
    )
    strength = _linear_ramp(F.log("companies"), math.log(2), math.log(50))
    per_company = lookup_join(
        attributes, shared_attributes, ["signal", "value"]
    ).groupBy("cnpj")
    signal_names = ("crowded_address", "shared_contact", "serial_partner")
    return per_company.agg(
        *(
            F.max(F.when(F.col("signal") == name, strength)).alias(name)
            for name in signal_names
        )
    )


def _compute_lifespan_signal(establishments: DataFrame) -> DataFrame:
    """Score the lifespan of companies with no active establishments, from 1 at six months to 0 at two years."""
    lifespan_days = F.when(
        ~F.bool_or(is_active()), F.datediff(F.max(end_date()), F.min("dt_inicio"))
    )
    return establishments.groupBy("cnpj").agg(
        _linear_ramp(lifespan_days, 730, 180).alias("short_life")
    )


def _compute_control_signal(partners: DataFrame) -> DataFrame:
    """Score opaque ownership: 1 if self-owned, 0.7 if every partner is a company, foreign or in a nominee age band."""
    partner_type = F.col("identificador_socio")
    is_self_owned = (partner_type == COMPANY_PARTNER) & (
        F.substring("cnpj_cpf_socio", 1, 8) == F.col("cnpj")
    )
    is_possible_nominee = (partner_type == PERSON_PARTNER) & F.col("faixa_etaria").isin(
        *NOMINEE_AGE_BANDS
    )
    is_opaque_partner = (
        partner_type.isin(COMPANY_PARTNER, FOREIGN_PARTNER) | is_possible_nominee
    ).eqNullSafe(True)
    signal = F.when(F.bool_or(is_self_owned), 1.0).when(
        F.bool_and(is_opaque_partner), 0.7
    )
    return partners.groupBy("cnpj").agg(signal.alias("opaque_control"))


def shell_company_scores(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Score every company for shell company risk. A high score warrants review but is not conclusive."""
    extract = Extract(spark, extract_dir)
    return score_companies(
        extract.companies(), extract.establishments(), extract.landed(PARTNERS)
    )
