"""Quality selection by importance resampling (Xie et al., 2023).

Fits one generative model, a distribution over hashed unigrams and bigrams, on target text and one on raw text. A
document's importance weight is the ratio of its target probability to its raw probability. Adding Gumbel noise to
the log weights and taking the top k gives a weighted sample of k documents without replacement.

Texts are scanned but never shuffled, and each model stores one value per hash bucket regardless of corpus size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.llm.arrays import (
    HASH_MULTIPLIER,
    hash_spans,
    split_batches,
    map_texts,
    mix_bits,
    utf8_bytes,
)
from firmlake.operators.ranking import with_position
from firmlake.sources.scratch import materialize_with_count, release_materialized

BUCKETS = 10_000
# Character class per byte: 0 for whitespace, 1 for alphanumeric and non-ASCII bytes, 2 for punctuation.
BYTE_KINDS = bytes(
    0 if byte in b" \t\n\v\f\r" else 1 if byte > 127 or chr(byte).isalnum() else 2
    for byte in range(256)
)
REPEAT_MARKER = np.uint64(1 << 63)


def importance_resample(
    docs: DataFrame,
    target: DataFrame,
    keep_fraction: float,
    num_buckets: int = BUCKETS,
    seed: int = 0,
) -> DataFrame:
    """Sample ``keep_fraction`` of ``docs`` to approximate the ``text`` distribution of ``target``.

    Returns ``doc_id, log_weight, rank, kept``. A null or blank text has a null weight, ranks last and is never kept.
    With an empty target all weights are equal and the sample is uniform. The noise depends only on ``seed`` and
    ``doc_id`` (even if null), so results are deterministic. Ties go to the smaller id, and duplicate rows get
    adjacent ranks.
    """
    if not 0 <= keep_fraction <= 1:
        raise ValueError(f"keep_share must lie between 0 and 1, not {keep_fraction}")
    log_ratios = compute_log_ratios(
        count_ngrams(target, num_buckets), count_ngrams(docs, num_buckets)
    )
    weighted, row_count = materialize_with_count(compute_log_weights(docs, log_ratios))
    sampling_order = F.desc_nulls_last(
        F.col("log_weight") + gumbel_noise(F.xxhash64(F.lit(seed), "doc_id"))
    )
    ranked = with_position(
        weighted, [sampling_order, F.asc_nulls_last("doc_id")], "rank"
    )
    release_materialized(weighted)
    return ranked.withColumn(
        "kept",
        (F.col("rank") <= round(keep_fraction * row_count))
        & F.col("log_weight").isNotNull(),
    )


def count_ngrams(docs: DataFrame, num_buckets: int = BUCKETS) -> np.ndarray:
    """Count unigrams and bigrams per hash bucket across all texts. Each task emits one partial histogram."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histogram = np.zeros(num_buckets, np.int64)
        for batch in split_batches(batches):
            histogram += np.bincount(
                _hash_ngrams_to_buckets(batch["text"], num_buckets)[0].ravel(),
                minlength=num_buckets,
            )
        nonzero_buckets = np.flatnonzero(histogram)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "ngrams": histogram[nonzero_buckets]}
        )

    totals = (
        docs.select("text")
        .mapInArrow(count_partition, "bucket long, ngrams long")
        .groupBy("bucket")
        .sum("ngrams")
        .toArrow()
    )
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), num_buckets)


def compute_log_ratios(target_counts: np.ndarray, raw_counts: np.ndarray) -> np.ndarray:
    """Return the log ratio of target probability to raw probability for each bucket.

    The target model is smoothed towards the raw one, so buckets with little evidence from a small target are neutral.
    """
    raw_probs = (raw_counts + 1) / (raw_counts + 1).sum()
    smoothed_target = target_counts + raw_probs * len(raw_probs)
    return np.log(smoothed_target / smoothed_target.sum() / raw_probs)


def compute_log_weights(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Return ``doc_id, log_weight``: the sum of ``log_ratios`` over a text's n-grams, or null if it has none."""

    def sum_log_ratios(texts: pa.Array) -> list[pa.Array]:
        ngram_buckets, offsets = _hash_ngrams_to_buckets(texts, len(log_ratios))
        token_counts = np.diff(offsets)
        log_weights = np.bincount(
            np.repeat(np.arange(len(texts)), token_counts),
            log_ratios[ngram_buckets].sum(axis=0),
            len(texts),
        )
        return [pa.array(log_weights, pa.float64(), mask=token_counts == 0)]

    return map_texts(docs.select("doc_id", "text"), sum_log_ratios, "log_weight double")


def gumbel_noise(random_bits: Column) -> Column:
    """Convert 64 random bits to a standard Gumbel variate."""
    uniform = (F.shiftrightunsigned(random_bits, 12) + 0.5) / 2.0**52
    return -F.log(-F.log(uniform))


def _hash_ngrams_to_buckets(
    texts: pa.Array, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of the unigram and bigram ending at each token, and each text's token offset.

    A token is a run of alphanumeric characters or of punctuation. A token equal to the previous one is replaced by
    ``REPEAT_MARKER``. Otherwise each stuffed keyword would hash to different buckets, where ordinary text would
    dilute the keyword-stuffing signal.
    """
    data, byte_offsets = utf8_bytes(texts)
    byte_kinds = np.frombuffer(data.tobytes().translate(BYTE_KINDS), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_kinds[1:] != byte_kinds[:-1]
    is_boundary[byte_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_runs = np.flatnonzero(byte_kinds[boundaries[:-1]] > 0)
    starts = boundaries[token_runs]
    token_hashes = hash_spans(data, starts, boundaries[token_runs + 1])
    token_offsets = np.searchsorted(starts, byte_offsets)

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.insert(values, 0, 0)
        shifted[token_offsets] = 0
        return shifted[:-1]

    token_hashes[token_hashes == lag(token_hashes)] = REPEAT_MARKER
    ngram_hashes = np.stack(
        [token_hashes, mix_bits(lag(token_hashes) * HASH_MULTIPLIER + token_hashes)]
    )
    return (((ngram_hashes >> 32) * num_buckets) >> 32).view(np.int64), token_offsets
