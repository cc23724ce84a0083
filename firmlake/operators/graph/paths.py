"""Multi-source shortest paths."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.operators.pairs import fan_out_join
from firmlake.operators.relate import lookup_join
from firmlake.sources.batches import BatchTable
from firmlake.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metric,
    release_materialized,
    scratch_folder,
)

# Number of iterations after which a search prunes settled nodes and builds shortcuts over the remaining chains.
PASSES_PER_PHASE = 12


def roots_above(edges: DataFrame) -> DataFrame:
    """Return ``(node, root, depth)`` for every root ancestor of a node, where depth is the shortest path length.

    ``edges`` are distinct ``(parent, child)`` pairs without self-loops; cycles are allowed. Most nodes have a single
    parent and inherit the roots of their anchor: the nearest ancestor with zero or multiple parents.
    Chains are compressed by pointer jumping, so only the much smaller graph of anchors is searched.
    """
    edges = materialize(edges.toDF("parent", "node"))
    parent_stats = materialize(
        edges.groupBy("node").agg(
            F.min("parent").alias("parent"), F.count("*").alias("parents")
        )
    )
    chains = _jump_to_anchors(parent_stats.filter("parents = 1"))

    fan_in_edges = lookup_join(
        edges, parent_stats.filter("parents > 1").select("node"), ["node"], "left_semi"
    )
    shortcuts = lookup_join(
        fan_in_edges, chains.withColumnRenamed("node", "parent"), ["parent"], "left"
    ).selectExpr(
        "node", "coalesce(anchor, parent) AS anchor", "coalesce(steps, 0) + 1 AS steps"
    )
    roots = (
        edges.selectExpr("parent AS node")
        .distinct()
        .join(parent_stats, "node", "left_anti")
    )
    anchor_paths = _shortest_paths(roots, materialize(shortcuts))

    inherited_paths = fan_out_join(
        chains, anchor_paths.withColumnRenamed("node", "anchor"), "anchor"
    )
    all_paths = anchor_paths.filter("depth > 0").union(
        inherited_paths.selectExpr("node", "root", "depth + steps")
    )
    return all_paths.withColumn("depth", F.col("depth").cast("int"))


def _jump_to_anchors(single_parent_nodes: DataFrame) -> DataFrame:
    """Return ``(node, anchor, steps)`` using pointer jumping, which doubles the distance covered each iteration.

    Each iteration resolves at least one node of every unfinished finite chain. Once the number of moved pointers
    stops changing, those nodes must be on or downstream of a cycle with no root ancestor, and are dropped.
    """
    pointers = single_parent_nodes.selectExpr("node", "parent AS anchor", "1L AS steps")
    prev_moved_count = None
    while True:
        next_pointers = pointers.selectExpr(
            "node AS anchor", "anchor AS beyond", "steps AS further"
        )
        advanced = lookup_join(pointers, next_pointers, ["anchor"], "left").selectExpr(
            "node",
            "coalesce(beyond, anchor) AS anchor",
            "steps + coalesce(further, 0) AS steps",
            "beyond IS NOT NULL AS moved",
        )
        superseded, (pointers, moved_count) = pointers, materialize_with_metric(
            advanced, F.count_if("moved")
        )
        release_materialized(superseded)
        if moved_count in (0, prev_moved_count):
            return pointers.filter("NOT moved").drop("moved")
        prev_moved_count = moved_count


class _MinCostTable:
    """Append-only table of the minimum cost per key. Each iteration writes only the rows it improves."""

    def __init__(
        self, initial_df: DataFrame, keys: Sequence[str], cost_cols: Sequence[str]
    ) -> None:
        self._keys, self._costs = keys, cost_cols
        self._passes = BatchTable(
            initial_df.sparkSession, scratch_folder(initial_df.sparkSession)
        )
        self.improved = self._passes.append(initial_df.toDF(*keys, *cost_cols))

    def offer(self, candidates: DataFrame) -> None:
        """Compare candidates with the stored costs for their keys only, and record better ones as ``improved``."""
        best_candidates = materialize(
            self._least(candidates.toDF(*self._keys, *self._costs))
        )
        existing = lookup_join(
            self._passes.read().drop("batch"),
            best_candidates.select(*self._keys),
            self._keys,
            "left_semi",
        )
        self._note_improvements(existing, best_candidates)
        release_materialized(best_candidates)

    def offer_next_level(self, candidates: DataFrame) -> None:
        """Like ``offer``, but for an undirected breadth-first search, which can only revisit its last two levels."""
        last_levels = self._passes.read(self._passes.batches()[-2:]).drop("batch")
        self._note_improvements(last_levels, candidates.toDF(*self._keys, *self._costs))

    def rows(self) -> DataFrame:
        """Return the minimum-cost row for each key."""
        return self._least(self._passes.read())

    def _note_improvements(self, existing: DataFrame, candidates: DataFrame) -> None:
        combined = existing.withColumn("fresh", F.lit(False)).union(
            candidates.withColumn("fresh", F.lit(True))
        )
        self.improved = self._passes.append(
            self._least(combined, "fresh").filter("fresh").drop("fresh")
        )

    def _least(self, df: DataFrame, *tiebreakers: str) -> DataFrame:
        min_cost = F.min(F.struct(*self._costs, *tiebreakers)).alias("least")
        return df.groupBy(*self._keys).agg(min_cost).select(*self._keys, "least.*")


def _shortest_paths(roots: DataFrame, shortcuts: DataFrame) -> DataFrame:
    """Relax the weighted ``shortcuts`` from all roots at once until no path gets shorter."""
    paths = _MinCostTable(
        roots.selectExpr("node", "node AS root", "0L"), ["node", "root"], ["depth"]
    )
    while not paths.improved.isEmpty():
        extended_paths = fan_out_join(
            shortcuts, paths.improved.withColumnRenamed("node", "anchor"), "anchor"
        )
        paths.offer(extended_paths.selectExpr("node", "root", "depth + steps"))
    return materialize(paths.rows())


def find_nearest_source(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``(node, hops, source)`` for the distinct ``sources`` and all reachable nodes; the lowest source wins ties.

    ``memberships`` are ``(circle, node)`` rows, where a circle is a hyperedge whose nodes are all one hop apart.
    The search expands from nodes to hyperedges and back to nodes, so members are never joined pairwise. Both
    frontiers are materialized, so once they are small they are broadcast and the memberships are not shuffled.

    A search that exceeds ``PASSES_PER_PHASE`` iterations is following long chains. It prunes nodes whose distance is
    final and from then on also uses ``_build_chain_shortcuts`` to cross each chain in O(log n) iterations.
    """
    memberships = materialize(memberships.toDF("circle", "node"))
    shortcuts = None
    iteration = 0
    nearest = _MinCostTable(
        sources.toDF("node").selectExpr("node", "0", "node AS source"),
        ["node"],
        ["hops", "source"],
    )
    while not nearest.improved.isEmpty():
        if iteration and iteration % PASSES_PER_PHASE == 0:
            settled = nearest.rows().filter(F.col("hops") < iteration).select("node")
            superseded = memberships
            memberships = materialize(
                lookup_join(memberships, settled, ["node"], "left_anti")
            )
            release_materialized(superseded)
            shortcuts = _build_chain_shortcuts(memberships)
        grouped_frontier = lookup_join(memberships, nearest.improved, ["node"]).groupBy(
            "circle"
        )
        hyperedges = materialize(
            grouped_frontier.agg(F.min(F.struct("hops", "source")).alias("via"))
        )
        candidates = lookup_join(memberships, hyperedges, ["circle"]).selectExpr(
            "node", "via.hops + 1", "via.source"
        )
        if shortcuts is None:
            nearest.offer_next_level(candidates)
        else:
            shortcut_candidates = lookup_join(
                shortcuts, nearest.improved, ["node"]
            ).selectExpr("end", "hops + steps", "source")
            nearest.offer(candidates.union(shortcut_candidates))
        release_materialized(hyperedges)
        iteration += 1
    return nearest.rows()


def _build_chain_shortcuts(memberships: DataFrame) -> DataFrame:
    """Build shortcuts of 1, 2, 4, ... ``steps`` from ``node`` to ``end`` along chains of two-node hyperedges.

    Pointer jumping doubles a path whenever it ends at a node of degree two. Each path tracks its second node
    (``first``) and its penultimate node (``last``) to prevent backtracking.
    """
    hyperedges = (
        memberships.groupBy("circle")
        .agg(F.min("node"), F.max("node"), F.count("*"))
        .toDF("circle", "a", "b", "n")
    )
    arcs = (
        hyperedges.filter("n = 2 AND a != b")
        .selectExpr("stack(2, a, b, b, a) AS (node, end)")
        .distinct()
    )
    nodes = arcs.groupBy("node").agg((F.count("*") == 2).alias("passable"))
    one_hop_paths = lookup_join(arcs, nodes, ["node"]).selectExpr(
        "*", "end AS first", "node AS last", "1 AS steps"
    )
    level, path_count = materialize_with_count(one_hop_paths)
    levels = [level]
    # With fewer paths left than the doubled length, further doubling could only loop around a cycle.
    while path_count >= 2 ** len(levels):
        extensions = level.filter("passable").selectExpr(
            "node AS end", "first AS next", "end AS far", "last AS before_far"
        )
        doubled = lookup_join(level, extensions, ["end"]).filter("next != last")
        level, path_count = materialize_with_count(
            doubled.selectExpr(
                "node", "far", "passable", "first", "before_far", "2 * steps"
            ).toDF(*level.columns)
        )
        levels.append(level)
    return reduce(DataFrame.union, levels)
