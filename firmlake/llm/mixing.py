"""Mixing sources to target weights with a low-discrepancy schedule.

Each source's documents are reshuffled every epoch and packed into blocks with a fixed word count. The unit interval
is divided among the sources in proportion to their block counts. Slot i of the mix goes to the source whose interval
contains the i-th van der Corput point, and a source's r-th slot gets its r-th block. Any contiguous range of slots
therefore matches the source proportions, up to a logarithmic error.

Only document sizes are shuffled, not texts. Ranks and running totals are computed in slices, so no single task
sorts an entire source.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlake.llm.arrays import map_texts, split_words
from firmlake.operators.ranking import with_running_total_by_slices
from firmlake.operators.relate import lookup_join
from firmlake.session import shuffle_partitions
from firmlake.sources.scratch import materialize, materialize_with_metric

BLOCK_WORDS = 2048
MAX_EPOCHS = 3
# Points are matched to sources by a binned range join, using their leading bits as the join key.
BIN_BITS = 10


class Mix(NamedTuple):
    """Document-level and block-level views of a mix.

    ``documents`` has a row per input row: ``doc_id, size, source_size, target, taken, source``, with sizes in words.
    ``pieces`` lists each block's contents: ``slot, offset, source, doc_id, epoch, first_word, words``. Slots increase
    in reading order but are not consecutive. Only a source's last block may be partially filled.
    """

    documents: DataFrame
    pieces: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    total_words: int | None = None,
    max_epochs: int = MAX_EPOCHS,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> Mix:
    """Mix ``docs`` according to ``(source, weight)`` rows, targeting ``total_words`` (by default the corpus size).

    Each source contributes its target rounded to whole words, so at most one of its documents is truncated, and no
    document is read more than ``max_epochs`` times. Null is treated as its own source, and sources without a positive
    weight contribute nothing. Null and blank texts have size 0. Each row counts separately, even if its id is null or
    duplicated. Results are deterministic for a given ``seed``, and empty input returns an empty mix.
    """
    doc_sizes = materialize(
        count_words(docs).withColumn("row", F.monotonically_increasing_id())
    )
    targets = compute_source_targets(doc_sizes, weights, total_words, max_epochs)
    quotas, num_blocks = materialize_with_metric(
        _with_block_quotas(targets, block_words), F.sum("blocks")
    )
    docs_with_quotas = lookup_join(doc_sizes, quotas, ["source"])
    pieces = lookup_join(
        _pack_into_blocks(docs_with_quotas, block_words, seed),
        _assign_block_slots(quotas, num_blocks or 0),
        ["source", "block"],
    )
    words_taken = pieces.groupBy("row").agg(F.sum("words").alias("taken"))
    documents = docs_with_quotas.join(words_taken, "row", "left").fillna(0, "taken")
    return Mix(
        documents.select("doc_id", "size", "source_size", "target", "taken", "source"),
        pieces.select(
            "slot", "offset", "source", "doc_id", "epoch", "first_word", "words"
        ),
    )


def count_words(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, source, size``, where ``size`` is the document's word count."""

    def count_batch(texts: pa.Array) -> list[np.ndarray]:
        return [np.diff(split_words(texts)[1])]

    return map_texts(docs.select("doc_id", "source", "text"), count_batch, "size long")


def compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, total_words: int | None, max_epochs: int
) -> DataFrame:
    """Return ``source, source_size, target``: words allocated by weight, redistributing any excess over capacity.

    Uses water-filling: sources saturate in order of capacity per unit weight. Each prefix of sources, if assumed
    saturated, implies a number of words per unit weight for the rest, and the largest such rate is the correct one.
    The unpartitioned windows process only one row per source.
    """
    positive_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = lookup_join(
        source_sizes, positive_weights, ["source"], "left"
    ).withColumn("capacity", F.col("source_size") * max_epochs)

    global_window = Window.partitionBy()
    saturation_window = Window.orderBy(
        F.asc_nulls_last(F.col("capacity") / F.col("weight")), "source"
    )
    word_budget = (
        F.sum("source_size").over(global_window)
        if total_words is None
        else F.lit(total_words)
    )
    remaining_words = (
        word_budget - F.sum("capacity").over(saturation_window) + F.col("capacity")
    )
    remaining_weight = (
        F.sum("weight").over(global_window)
        - F.sum("weight").over(saturation_window)
        + F.col("weight")
    )
    candidate_rates = sources.withColumn(
        "per_weight", F.try_divide(remaining_words, remaining_weight)
    )
    allocation = F.coalesce(
        F.max("per_weight").over(global_window) * F.col("weight"), F.lit(0.0)
    )
    return candidate_rates.select(
        "source", "source_size", F.least(allocation, "capacity").alias("target")
    )


def van_der_corput(index: Column, bits: int) -> Column:
    """Reverse the bits of an index below ``2**bits`` to get its van der Corput point, scaled by ``2**bits``."""
    return F.conv(F.reverse(F.lpad(F.bin(index), bits, "0")), 2, 10).cast("long")


def _with_block_quotas(targets: DataFrame, block_words: int) -> DataFrame:
    """Add each source's word ``quota``, its number of ``blocks`` and the cumulative block count ``before`` it."""
    quota = F.round("target").cast("long")
    quotas = targets.withColumns(
        {"quota": quota, "blocks": F.ceil(quota / block_words)}
    )
    return quotas.withColumn(
        "before", F.sum("blocks").over(Window.orderBy("source")) - F.col("blocks")
    )


def _assign_block_slots(quotas: DataFrame, num_blocks: int) -> DataFrame:
    """Return ``slot, source, block``, where ``block`` is the slot's rank within its source.

    The first ``2**bits`` scaled points are a permutation of ``range(2**bits)``. Each source is assigned one point per
    block and the rest are unused, so every source gets exactly as many slots as it has blocks.
    """
    spark = quotas.sparkSession
    bits = max(num_blocks - 1, 1).bit_length()
    shift = max(bits - BIN_BITS, 0)
    points = spark.range(1 << bits).select(
        F.col("id").alias("slot"), van_der_corput(F.col("id"), bits).alias("point")
    )
    first_point = F.col("before")
    last_point = F.col("before") + F.col("blocks") - 1
    bins = F.explode(
        F.sequence(F.shiftright(first_point, shift), F.shiftright(last_point, shift))
    )
    binned = points.withColumn("bin", F.shiftright("point", shift))
    candidates = binned.join(quotas.filter("blocks > 0").withColumn("bin", bins), "bin")
    slots = candidates.filter(F.col("point").between(first_point, last_point)).select(
        "slot", "source", F.lit(1).alias("one")
    )
    slice_id = F.shiftright(F.col("slot") * shuffle_partitions(spark), bits)
    ranked = with_running_total_by_slices(slots, ["source"], slice_id, ["slot"], "one")
    return ranked.selectExpr("slot", "source", "running - 1 AS block")


def _pack_into_blocks(
    docs_with_quotas: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Pack each source's shuffled documents into blocks up to its quota; return one row per document-block overlap."""
    epochs = F.explode(
        F.sequence(
            F.lit(0), F.ceil(F.col("quota") / F.col("source_size")).cast("int") - 1
        )
    )
    doc_epochs = docs_with_quotas.filter("size > 0 AND quota > 0").withColumn(
        "epoch", epochs
    )
    shuffled = doc_epochs.withColumn(
        "draw", F.xxhash64(F.lit(seed), "epoch", "doc_id", "size")
    )
    slice_bits = shuffle_partitions(docs_with_quotas.sparkSession).bit_length()
    slice_id = F.shiftleft("epoch", slice_bits) + F.shiftright("draw", 64 - slice_bits)
    running_totals = with_running_total_by_slices(
        shuffled, ["source"], slice_id, ["draw", "doc_id", "size", "row"], "size"
    )
    word_ranges = running_totals.selectExpr(
        "*", "running - size AS start", "least(running, quota) AS stop"
    )
    block_ids = F.expr(
        f"sequence(start DIV {block_words}, (stop - 1) DIV {block_words})"
    )
    doc_blocks = word_ranges.filter("start < stop").withColumn(
        "block", F.explode(block_ids)
    )
    block_start = F.col("block") * block_words
    start = F.greatest("start", block_start)
    stop = F.least("stop", block_start + block_words)
    return doc_blocks.withColumns(
        {
            "offset": start - block_start,
            "first_word": start - F.col("start"),
            "words": stop - start,
        }
    )
