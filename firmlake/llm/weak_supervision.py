"""Learning from noisy labelers without ground truth (Raykar et al., 2010), using only DataFrame operations.

Each candidate has ``votes``, a map from labeler to +1 or -1 with abstentions omitted, and ``traits``, an array of
feature names. Each labeler has an unknown reliability (accuracy), and a logistic classifier scores the features.
Expectation-maximisation (EM) alternates between estimating each candidate's probability of being positive and
fitting the parameters to those probabilities. The classifier resolves cases where labelers abstain or disagree.

Candidates are pre-aggregated into counts per combination of votes and features. Iterations read only this table,
whose size is bounded by the possible combinations, and only per-parameter totals are collected to the driver.
"""

import json
import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.operators.relate import count_by
from firmlake.sources.scratch import materialize, release_materialized

log = logging.getLogger(__name__)

# The prior for each labeler is equivalent to 80% accuracy over ten votes.
PRIOR_RELIABILITY, PRIOR_VOTES = 0.8, 10
# Clamp reliability so that a labeler can be uninformative, but never worse than chance or perfectly accurate.
LEAST_RELIABILITY, MOST_RELIABILITY = 0.5, 0.99
# L2 penalty per candidate with a feature. It scales with the data, so features cannot dominate votes on large inputs.
SHRINKAGE = 0.15
TOLERANCE = 0.02
MAX_ITERATIONS = 100


@dataclass(frozen=True)
class LabelModel:
    """Model parameters: labeler ``reliabilities`` and the classifier's feature ``weights``."""

    reliabilities: Mapping[str, float] = field(default_factory=dict)
    weights: Mapping[str, float] = field(default_factory=dict)

    def probability(self) -> Column:
        """Return the posterior probability that a candidate is positive, given its votes and features."""
        labeler_weights = _constant_map(
            {
                name: _logit(reliability)
                for name, reliability in self.reliabilities.items()
            }
        )
        prior_weight = F.lit(_logit(PRIOR_RELIABILITY))
        weighted_votes = F.transform_values(
            "votes",
            lambda name, vote: vote * F.coalesce(labeler_weights[name], prior_weight),
        )
        return _sigmoid_of_sum(
            F.concat(F.map_values(weighted_votes), self._trait_weights())
        )

    def probability_without_votes(self) -> Column:
        """Return the classifier's predicted probability from the features alone."""
        return _sigmoid_of_sum(self._trait_weights())

    def _trait_weights(self) -> Column:
        weights = _constant_map(self.weights)
        return F.transform("traits", lambda name: F.coalesce(weights[name], F.lit(0.0)))


def fit_label_model(candidates: DataFrame) -> LabelModel:
    """Fit the model by EM until all log-odds changes are below ``TOLERANCE``. Empty input returns the prior model."""
    combinations = materialize(
        count_by(
            candidates, [F.map_entries("votes").alias("votes"), "traits"], "candidates"
        )
    )
    counts_df = combinations.coalesce(1).withColumn(
        "votes", F.map_from_entries("votes")
    )
    model = LabelModel()
    for _ in range(MAX_ITERATIONS):
        model, max_delta = _run_em_step(model, counts_df)
        if max_delta < TOLERANCE:
            break
    else:
        log.warning(
            "the label model still moved by %.3f after %d iterations",
            max_delta,
            MAX_ITERATIONS,
        )
    release_materialized(combinations)
    return model


def _run_em_step(model: LabelModel, counts_df: DataFrame) -> tuple[LabelModel, float]:
    """Run one EM iteration and return the updated model and the largest absolute change in log odds.

    Each reliability is set to the expected fraction of correct votes. Each weight takes a gradient step divided by
    an upper bound on the curvature, which prevents overshooting.
    """
    scored_df = counts_df.withColumns(
        {"real": model.probability(), "guess": model.probability_without_votes()}
    )
    stats_expr = """inline(concat(
        transform(map_entries(votes), vote -> named_struct(
            'labeler', true, 'name', vote.key, 'gain', if(vote.value > 0, real, 1 - real), 'scale', 1d)),
        transform(traits, trait -> named_struct(
            'labeler', false, 'name', trait, 'gain', real - guess, 'scale', size(traits) / 4d))))"""
    sums = (F.expr(f"sum(candidates * {term})") for term in ("1", "gain", "scale"))
    totals = (
        scored_df.selectExpr("candidates", stats_expr)
        .groupBy("labeler", "name")
        .agg(*sums)
        .collect()
    )

    reliabilities, weights, deltas = {}, {}, [0.0]
    for is_labeler, name, count, gain, curvature in totals:
        if is_labeler:
            accuracy = (gain + PRIOR_VOTES * PRIOR_RELIABILITY) / (count + PRIOR_VOTES)
            reliabilities[name] = min(
                max(accuracy, LEAST_RELIABILITY), MOST_RELIABILITY
            )
            deltas.append(
                _logit(reliabilities[name])
                - _logit(model.reliabilities.get(name, PRIOR_RELIABILITY))
            )
        else:
            weight = model.weights.get(name, 0.0)
            penalty = SHRINKAGE * (count + PRIOR_VOTES)
            deltas.append((gain - penalty * weight) / (curvature + penalty))
            weights[name] = weight + deltas[-1]
    return LabelModel(reliabilities, weights), max(map(abs, deltas))


def _constant_map(values: Mapping[str, float]) -> Column:
    return F.from_json(F.lit(json.dumps(values)), "map<string, double>")


def _sigmoid_of_sum(terms: Column) -> Column:
    return 1 / (
        1 + F.exp(-F.aggregate(terms, F.lit(0.0), lambda total, term: total + term))
    )


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))
