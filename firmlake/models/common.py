"""Train/test split and feature encoding shared by the models."""

import logging
from collections.abc import Sequence

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.sources.scratch import materialize_with_metric

log = logging.getLogger(__name__)

HASHED_FEATURES = 2**14
MAX_ITERATIONS = 100


def is_test() -> Column:
    """Flag rows in the test set. The split is by company, so no company appears in both train and test."""
    return F.substring("cnpj", -1, 1).isin("0", "5").alias("is_test")


def materialize_examples(
    examples: DataFrame, label_col: str
) -> tuple[DataFrame, DataFrame, int]:
    """Materialize the examples and return the full dataset, the labelled training set and its row count."""
    is_train = ~F.col("is_test") & F.col(label_col).isNotNull()
    materialized, train_count = materialize_with_metric(examples, F.count_if(is_train))
    if not train_count:
        log.warning(
            "there is no row to learn %s from, so every prediction is the same",
            label_col,
        )
    return materialized, materialized.filter(is_train), train_count


def warn_if_not_converged(model_name: str, iterations: int) -> None:
    """Log a warning if training stopped at ``MAX_ITERATIONS`` instead of converging."""
    if iterations >= MAX_ITERATIONS:
        log.warning("%s had not converged after %d iterations", model_name, iterations)


def build_feature_hasher(columns: Sequence[str]) -> FeatureHasher:
    """Build a hasher that encodes categorical (string) and numeric columns into a fixed-size vector.

    Feature hashing needs no extra pass to collect categories, and handles unseen categories and nulls.
    """
    return FeatureHasher(
        inputCols=list(columns), outputCol="features", numFeatures=HASHED_FEATURES
    )


def log_capital() -> Column:
    """Return the natural logarithm of the share capital, or null if the capital is not positive."""
    return F.when(F.col("capital_social") > 0, F.log("capital_social")).alias(
        "log_capital"
    )
