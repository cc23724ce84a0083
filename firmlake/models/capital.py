"""Estimate a company's share capital using ridge regression on log capital."""

import logging

from pyspark.ml import Pipeline
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions.establishments import division
from firmlake.models.common import (
    MAX_ITERATIONS,
    build_feature_hasher,
    is_test,
    log_capital,
    warn_if_not_converged,
    materialize_examples,
)
from firmlake.operators.rows import deduplicate_by_key
from firmlake.plans.extract import Extract
from firmlake.register import ESTABLISHMENT_KEY, ESTABLISHMENTS

log = logging.getLogger(__name__)


def estimate_capital(
    companies: DataFrame, landed_establishments: DataFrame
) -> DataFrame:
    """Return each company's ``log_capital`` and a prediction from its legal nature, size, role and establishments."""
    establishments = landed_establishments.select(
        *ESTABLISHMENT_KEY, division(), F.upper("uf").alias("uf")
    )
    first_establishments = deduplicate_by_key(
        establishments, ["cnpj"], count_as="sites"
    )
    features = {
        "nature": F.col("cod_natureza_juridica"),
        "size": F.col("porte_empresa"),
        "nature_and_size": F.concat_ws("/", "cod_natureza_juridica", "porte_empresa"),
        "role": F.col("cod_qualificacao"),
        "division": F.col("division"),
        "uf": F.col("uf"),
        "log_sites": F.log1p("sites"),
    }
    features_df = companies.join(first_establishments, "cnpj", "left").select(
        "cnpj",
        is_test(),
        log_capital(),
        *(feature.alias(name) for name, feature in features.items())
    )
    examples, train_df, train_count = materialize_examples(features_df, "log_capital")
    if not train_count:
        return examples.selectExpr(
            "cnpj", "is_test", "log_capital", "0D AS predicted_log_capital"
        )
    regression = LinearRegression(
        labelCol="log_capital",
        solver="l-bfgs",
        regParam=0.05,
        maxIter=MAX_ITERATIONS,
        tol=1e-4,
    )
    model = Pipeline(stages=[build_feature_hasher(list(features)), regression]).fit(
        train_df
    )
    warn_if_not_converged(
        "the capital estimate", model.stages[-1].summary.totalIterations
    )
    return model.transform(examples).selectExpr(
        "cnpj", "is_test", "log_capital", "prediction AS predicted_log_capital"
    )


def compute_test_rmse(predictions: DataFrame) -> float | None:
    """Return the RMSE of log capital on labelled test rows, or None if there are none."""
    error = F.col("predicted_log_capital") - F.col("log_capital")
    return predictions.filter("is_test").agg(F.sqrt(F.avg(error * error))).first()[0]


def capital_estimate_model(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Estimate each company's capital for imputing zero or unparseable values, and log the test RMSE."""
    extract = Extract(spark, extract_dir)
    predictions = estimate_capital(extract.companies(), extract.landed(ESTABLISHMENTS))
    log.info(
        "capital estimate: root mean squared error on the test companies is %s",
        compute_test_rmse(predictions),
    )
    return predictions
