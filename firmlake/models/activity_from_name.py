"""Predict an establishment's activity division from its trade name tokens using naive Bayes."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions.establishments import division
from firmlake.functions.text import is_digits, strip_accents
from firmlake.models.common import is_test, materialize_examples
from firmlake.operators.relate import count_by, lookup_join
from firmlake.plans.extract import Extract
from firmlake.register import ESTABLISHMENT_KEY, ESTABLISHMENTS
from firmlake.sources.scratch import materialize

log = logging.getLogger(__name__)

# Pseudo-count for smoothing towards the class priors, so rare tokens such as brand names carry little weight.
SMOOTHING_NAMES = 10


def tokenize_name(name_col: str) -> Column:
    """Return a name's distinct tokens, sorted, lowercased and stripped of accents."""
    tokens = F.regexp_extract_all(
        strip_accents(F.lower(name_col)), F.lit(r"[\p{L}\p{N}]+"), 0
    )
    return F.sort_array(F.array_distinct(tokens))


def predict_divisions(landed_establishments: DataFrame) -> DataFrame:
    """Return each named establishment with its recorded ``division`` (null if malformed) and predicted division.

    Names with no known tokens fall back to the majority class, or to an empty string if there is no training data.
    """
    label = F.when(is_digits("cod_cnaes", 7), division()).alias("division")
    named_establishments = landed_establishments.filter(F.trim("nome") != "").select(
        *ESTABLISHMENT_KEY, "nome", is_test(), label
    )
    examples, train_df, _ = materialize_examples(
        named_establishments.withColumn("words", tokenize_name("nome")), "division"
    )
    # Safe to collect: division codes have two digits, so there are at most 100 rows.
    count_rows = count_by(train_df, ["division"], "names").collect()
    class_counts = dict(
        sorted(count_rows, key=lambda row: (-row.names, row.division))
    ) or {"": 1}
    predictions = materialize(
        _find_most_likely_divisions(examples, train_df, class_counts)
    )
    predicted_division = F.lit(list(class_counts))[F.coalesce("best", F.lit(0))].alias(
        "predicted_division"
    )
    return lookup_join(examples, predictions, ["words"], "left").select(
        *named_establishments.columns, predicted_division
    )


def _find_most_likely_divisions(
    examples: DataFrame, train_df: DataFrame, class_counts: dict[str, int]
) -> DataFrame:
    """Return the most likely division's index in ``class_counts`` for each ``words`` array with a known token.

    The model is a DataFrame with one row per token and is applied with a join, so vocabulary size is not limited.
    """
    divisions = F.lit(list(class_counts))
    priors = F.lit(
        [count / sum(class_counts.values()) for count in class_counts.values()]
    )
    counts = count_by(
        train_df.select(F.explode("words").alias("word"), "division"),
        ["word", "division"],
        "names",
    )
    counts_by_division = F.map_from_entries(
        F.collect_list(F.struct("division", "names"))
    )
    token_counts = counts.groupBy("word").agg(counts_by_division.alias("names"))

    def log_lift(code: Column, prior: Column) -> Column:
        return F.coalesce(
            F.log1p(F.col("names")[code] / (SMOOTHING_NAMES * prior)), F.lit(0.0)
        )

    model = materialize(
        token_counts.select(
            "word", F.zip_with(divisions, priors, log_lift).alias("lifts")
        )
    )
    token_lifts = lookup_join(
        examples.select("words").distinct().withColumn("word", F.explode("words")),
        model,
        ["word"],
    )
    scores = F.aggregate(
        F.sort_array(F.collect_list(F.struct("word", "lifts"))),
        F.transform(priors, lambda prior: F.log(prior)),
        lambda acc, token: F.zip_with(
            acc, token["lifts"], lambda total, lift: total + lift
        ),
    )
    scored = token_lifts.groupBy("words").agg(scores.alias("scores"))
    return scored.selectExpr(
        "words", "int(array_position(scores, array_max(scores))) - 1 AS best"
    )


def compute_test_accuracy(predictions: DataFrame) -> float | None:
    """Return the accuracy on labelled test rows, or None if there are none."""
    is_correct = (F.col("division") == F.col("predicted_division")).cast("double")
    return predictions.filter("is_test").agg(F.avg(is_correct)).first()[0]


def activity_from_name_model(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Predict divisions from trade names for imputing missing or malformed codes, and log the test accuracy."""
    predictions = predict_divisions(Extract(spark, extract_dir).landed(ESTABLISHMENTS))
    log.info(
        "activity from name: accuracy on the test rows is %s",
        compute_test_accuracy(predictions),
    )
    return predictions
