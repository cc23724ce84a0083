"""PageRank."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.operators.relate import count_by, lookup_join
from firmlake.sources.batches import BatchTable
from firmlake.sources.scratch import materialize, scratch_folder


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Return ``(node, score)`` after exactly ``iterations`` PageRank steps over distinct ``(source, target)`` edges.

    Scores start uniform and sum to 1. The score of dangling nodes is redistributed over all nodes.

    Each iteration propagates scores along the edges and adds the same teleport term to every node. The update
    is linear, so the result is a weighted sum of frontiers, where frontier k is one unit of mass per node
    propagated for k steps. Unlike the full score table, a frontier contains only the nodes at the end of a
    path of length k, so it shrinks quickly in a mostly tree-like graph.
    """
    spark = edges.sparkSession
    edges = edges.toDF("source", "target")
    edges_with_degree = materialize(
        lookup_join(edges, count_by(edges, ["source"], "targets"), ["source"])
    )
    nodes = edges.selectExpr("explode(array(source, target)) AS node").distinct()
    incoming_mass = (F.sum(F.col("amount") / F.col("targets")) * damping).alias(
        "amount"
    )

    frontiers = BatchTable(spark, scratch_folder(spark))
    frontier = frontiers.write(nodes.withColumn("amount", F.lit(1.0)), 0)
    for step in range(1, iterations + 1):
        contributions = lookup_join(
            edges_with_degree, frontier.toDF("source", "amount"), ["source"]
        )
        frontier = frontiers.write(
            contributions.groupBy(F.col("target").alias("node")).agg(incoming_mass),
            step,
        )

    all_frontiers = frontiers.read()
    masses = dict(all_frontiers.groupBy("batch").sum("amount").take(iterations + 1))
    teleport_terms = _compute_teleport_terms(
        [masses.get(step, 0.0) for step in range(iterations + 1)], iterations
    )
    weight = F.lit(teleport_terms[::-1])[F.col("batch")]
    return all_frontiers.groupBy("node").agg(
        F.sum(F.col("amount") * weight).alias("score")
    )


def _compute_teleport_terms(masses: Sequence[float], iterations: int) -> list[float]:
    """Return the initial per-node score and each iteration's uniform teleport term, so that scores sum to 1."""
    node_count, *step_masses = masses
    terms: list[float] = []
    for _ in range(iterations + 1):
        propagated_mass = sum(
            mass * term
            for mass, term in zip(step_masses, reversed(terms), strict=False)
        )
        terms.append((1 - propagated_mass) / max(node_count, 1))
    return terms
