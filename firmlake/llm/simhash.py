"""Near-duplicate detection by SimHash (Charikar, 2002), with a grid range-join over segment bit counts.

Each fingerprint is split into 32 two-bit segments and embedded as a point whose coordinates are their bit counts.
The Manhattan distance between two points never exceeds the Hamming distance between their fingerprints. Dimensions
are partitioned across d + 1 grids with unit cells, so points within distance d share a cell in at least one grid.
Within a cell, candidate pairs are pruned by Manhattan distance and verified by Hamming distance.

Fingerprints are deduplicated first. Oversized cells are re-embedded with different segments and recursively split
until all cells fit the size limit, without losing edges. Tasks emit a spanning forest instead of all matching pairs.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from firmlake.llm.arrays import (
    enumerate_lists,
    join_words,
    map_texts,
    split_words,
    utf8_bytes,
)
from firmlake.operators.graph.components import label_connected_components
from firmlake.operators.relate import lookup_join
from firmlake.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metric,
)

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
SEGMENTS = 32
EVEN_BITS = 0x5555555555555555
CELL_LIMIT = 2048
POINTS_PER_GROUP = 50_000
BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_limit: int = CELL_LIMIT,
) -> DataFrame:
    """Cluster near-duplicate documents and return ``doc_id, fingerprint, component_id``.

    Documents are connected if their fingerprints differ by at most ``max_distance`` bits. ``component_id`` is the
    smallest id in the connected component, and is null only if all of its ids are null.

    Null or blank text has fingerprint 0 and is matched normally. Duplicate rows are preserved. Empty input returns
    no rows.
    """
    return group_fingerprints(
        materialize(compute_fingerprints(docs, shingle_words)), max_distance, cell_limit
    )


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id, fingerprint``, setting each bit that is set in over half of a text's XXH64 shingle hashes.

    ASCII letters are lowercased and every occurrence of a shingle counts. A text shorter than ``shingle_words`` is
    treated as one shingle.
    """
    return map_texts(
        docs.select("doc_id", "text"),
        partial(_compute_simhash, width=shingle_words),
        "fingerprint long",
    )


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    cell_limit: int = CELL_LIMIT,
) -> DataFrame:
    """Add ``component_id`` to materialized ``doc_id, fingerprint`` rows."""
    if max_distance < 0 or cell_limit < 4**max_distance:
        raise ValueError(
            "cell_limit must be at least 4 ** max_distance, or crowded cells might never split"
        )
    distinct, count = materialize_with_count(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges = _find_spanning_edges(
        distinct.select("fingerprint"), count, max_distance, cell_limit
    )
    labeled = materialize(
        label_connected_components(edges)
        .toDF("fingerprint", "label")
        .join(distinct, "fingerprint")
    )
    min_ids = labeled.groupBy("label").agg(F.min("first_id").alias("smallest_id"))
    with_min_ids = distinct.join(
        lookup_join(labeled.drop("first_id"), min_ids, ["label"]), "fingerprint", "left"
    )
    components = with_min_ids.select(
        "fingerprint", F.coalesce("smallest_id", "first_id").alias("component_id")
    )
    return lookup_join(fingerprints, components, ["fingerprint"])


def segment_counts(fingerprint: Column, level: int) -> Column:
    """Return the packed segment bit counts, pairing each even bit with an odd bit determined by ``level``.

    Counts are unary-encoded as 00, 01 or 11, so the Manhattan distance is the number of differing bits.
    """
    shift = (2 * level + 1) % 64
    rotated = F.shiftrightunsigned(fingerprint, shift).bitwiseOR(
        F.shiftleft(fingerprint, 64 - shift)
    )
    even = fingerprint.bitwiseAND(EVEN_BITS)
    odd = rotated.bitwiseAND(EVEN_BITS)
    return even.bitwiseOR(odd).bitwiseOR(F.shiftleft(even.bitwiseAND(odd), 1))


def _find_spanning_edges(
    distinct: DataFrame, count: int, max_distance: int, cell_limit: int
) -> DataFrame:
    """Return a subset of the edges among ``count`` distinct fingerprints that preserves the connected components."""
    num_grids = max_distance + 1
    fingerprint = F.col("fingerprint")
    forests = []
    masks = [
        sum(3 << 2 * segment for segment in range(grid, SEGMENTS, num_grids))
        for grid in range(num_grids)
    ]
    signed_masks = F.lit(np.array(masks, np.uint64).view(np.int64).tolist())
    pending = distinct.withColumns({"cell": F.lit(0), "grids": signed_masks})
    while count or not forests:
        level = len(forests)
        point = segment_counts(fingerprint, level).alias("point")
        bucketed = pending.select(
            "fingerprint",
            "cell",
            point,
            F.explode(F.array_distinct("grids")).alias("grid"),
        )
        bucketed = bucketed.withColumn(
            "cell", F.xxhash64("cell", "grid", F.col("point").bitwiseAND(F.col("grid")))
        )
        oversized, remaining = materialize_with_metric(
            _plan_oversized_cell_splits(bucketed, level + 1, num_grids, cell_limit),
            F.sum("points"),
        )

        within_limit = (
            lookup_join(bucketed, oversized.select("cell"), ["cell"], "left_anti")
            if remaining
            else bucketed
        )
        group = F.pmod("cell", F.lit(count * num_grids // POINTS_PER_GROUP + 1)).alias(
            "group"
        )
        grouped = within_limit.select("cell", "point", "fingerprint", group).groupBy(
            "group"
        )
        forests.append(
            grouped.applyInArrow(
                lambda cells: _link_within_cells(cells, max_distance),
                "source long, target long",
            )
        )
        pending = lookup_join(
            bucketed.select("fingerprint", "cell"), oversized, ["cell"]
        )
        count = remaining
        if count:
            pending = materialize(pending)
    return reduce(DataFrame.union, forests)


def _plan_oversized_cell_splits(
    bucketed: DataFrame, next_level: int, num_grids: int, cell_limit: int
) -> DataFrame:
    """Return ``cell, points, grids`` for each oversized cell.

    ``grids`` holds bit masks that partition the dimensions of the next embedding that vary within the cell.
    """
    point = segment_counts(F.col("fingerprint"), next_level)
    varying_bits = F.bit_or(point).bitwiseXOR(F.bit_and(point))
    cell_stats = bucketed.groupBy("cell").agg(
        F.count("*").alias("points"), varying_bits.alias("varying")
    )
    segments = (
        f"transform(sequence(0, {SEGMENTS - 1}), segment -> shiftleft(3L, 2 * segment))"
    )
    grid_segments = f"filter(filter({segments}, bits -> bits & varying != 0), (bits, place) -> place % {num_grids} = grid)"
    masks = f"transform(sequence(0, {num_grids - 1}), grid -> aggregate({grid_segments}, 0L, (mask, bits) -> mask | bits))"
    return cell_stats.filter(F.col("points") > cell_limit).selectExpr(
        "cell", "points", f"{masks} AS grids"
    )


def _link_within_cells(table: pa.Table, max_distance: int) -> pa.Table:
    """Range-join the points in each cell and return an edge from each non-root fingerprint to its union-find root."""
    table = table.sort_by("cell")
    cells, points, fingerprints = (
        table[name].to_numpy().view(np.uint64)
        for name in ("cell", "point", "fingerprint")
    )
    rows = np.arange(len(cells))
    remaining_in_cell = (
        np.searchsorted(cells.view(np.int64), cells.view(np.int64), "right") - rows - 1
    )
    roots, active = rows.copy(), rows
    for offset in range(1, remaining_in_cell.max() + 1):
        active = active[remaining_in_cell[active] >= offset]
        matches = active[
            np.bitwise_count(points[active] ^ points[active + offset]) <= max_distance
        ]
        matches = matches[
            np.bitwise_count(fingerprints[matches] ^ fingerprints[matches + offset])
            <= max_distance
        ]
        while len(matches := matches[roots[matches] != roots[matches + offset]]):
            endpoint_roots = roots[matches], roots[matches + offset]
            np.minimum.at(
                roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots)
            )
            while (roots != (grandparents := roots[roots])).any():
                roots = grandparents
    non_roots = rows[roots != rows]
    return pa.table(
        {
            "source": table["fingerprint"].take(non_roots),
            "target": table["fingerprint"].take(roots[non_roots]),
        }
    )


def _compute_simhash(texts: pa.Array, width: int) -> list[np.ndarray]:
    words, offsets = split_words(pc.ascii_lower(texts))
    buffer = utf8_bytes(join_words(words, [0, len(words)]))[0].tobytes()
    word_starts = utf8_bytes(words)[1] + np.arange(len(words) + 1)
    word_counts = np.diff(offsets)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    text_index, position = enumerate_lists(shingle_counts)
    first_word = offsets[text_index] + position
    starts = word_starts[first_word]
    ends = word_starts[np.minimum(first_word + width, offsets[1:][text_index])] - 1
    spans = zip(starts.tolist(), ends.tolist(), strict=True)
    hashes = np.array(
        [xxh64_intdigest(buffer[start:end], HASH_SEED) for start, end in spans], "<u8"
    )

    # Build a histogram per byte position to avoid unpacking 64 bits per shingle.
    hash_bytes = hashes.view(np.uint8).reshape(-1, 8).T
    histograms = (
        np.bincount(text_index * 256 + byte, minlength=len(texts) * 256)
        for byte in hash_bytes
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ BITS_OF_BYTE for histogram in histograms]
    )
    return [
        np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    ]
