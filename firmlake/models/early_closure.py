"""Predict the risk that a new establishment closes within five years using logistic regression."""

import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions.establishments import division, is_active
from firmlake.models.common import (
    MAX_ITERATIONS,
    build_feature_hasher,
    is_test,
    log_capital,
    warn_if_not_converged,
    materialize_examples,
)
from firmlake.operators.relate import lookup_join
from firmlake.plans.extract import Extract
from firmlake.register import ESTABLISHMENT_KEY

log = logging.getLogger(__name__)

EARLY_YEARS, EARLY_DAYS = 5, 1_826


def score_early_closure(
    establishments: DataFrame, companies: DataFrame, extract_year: int
) -> DataFrame:
    """Train on establishments with a full five-year observation window and predict the ``risk`` of each.

    The status and status date define the label, so they are excluded from the features.
    """
    eligible_establishments = establishments.filter(
        F.year("dt_inicio") <= extract_year - EARLY_YEARS
    )
    features = {
        "division": division(),
        "uf": F.col("uf"),
        "role": F.col("identificador_mtz_fil"),
        "nature": F.col("cod_natureza_juridica"),
        "size": F.col("porte_empresa"),
        "capital_band": F.floor(log_capital()).cast("string"),
        "decade": F.floor(F.year("dt_inicio") / 10).cast("string"),
    }
    closed_early = ~is_active() & (
        F.datediff("dt_st_cadastral", "dt_inicio") < EARLY_DAYS
    )
    features_df = lookup_join(
        eligible_establishments, companies, ["cnpj"], "left"
    ).select(
        *ESTABLISHMENT_KEY,
        is_test(),
        closed_early.cast("double").alias("closed_early"),
        *(feature.alias(name) for name, feature in features.items()),
    )
    examples, train_df, train_count = materialize_examples(features_df, "closed_early")
    output_cols = [*ESTABLISHMENT_KEY, "is_test", F.col("closed_early").cast("boolean")]
    if not train_count:
        return examples.select(*output_cols, F.lit(0.5).alias("risk"))
    regression = LogisticRegression(
        labelCol="closed_early",
        family="binomial",
        regParam=0.03,
        maxIter=MAX_ITERATIONS,
        tol=1e-4,
    )
    model = Pipeline(stages=[build_feature_hasher(list(features)), regression]).fit(
        train_df
    )
    warn_if_not_converged(
        "the early closure model", model.stages[-1].summary.totalIterations
    )
    return model.transform(examples).select(
        *output_cols, vector_to_array(F.col("probability"))[1].alias("risk")
    )


def compute_test_auc(predictions: DataFrame) -> float:
    """Return the ROC AUC on the test set, or NaN if it is empty."""
    test_df = predictions.filter("is_test").select(
        "risk", F.col("closed_early").cast("double")
    )
    if test_df.isEmpty():
        return float("nan")
    return BinaryClassificationEvaluator(
        rawPredictionCol="risk", labelCol="closed_early"
    ).evaluate(test_df)


def early_closure_model(
    spark: SparkSession, extract_dir: str, extract_year: int = 2023
) -> DataFrame:
    """Score the risk of early closure and log the test ROC AUC."""
    extract = Extract(spark, extract_dir)
    predictions = score_early_closure(
        extract.establishments(), extract.companies(), extract_year
    )
    log.info(
        "early closure: area under the ROC curve on the test rows is %.3f",
        compute_test_auc(predictions),
    )
    return predictions
