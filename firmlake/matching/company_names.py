"""Find companies with identical or near-duplicate legal names.

Similarity is the Jaccard index of the names' trigram sets. Names are deduplicated, then bucketed with MinHash
LSH, which is the only step that can produce false negatives. Two exact filters prune dissimilar pairs within
each bucket. The remaining candidate pairs are verified and joined back to companies.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmlake.functions.text import normalise_text
from firmlake.operators.buckets import ENTRIES_PER_SHARD, find_shared_buckets
from firmlake.operators.pairs import fan_out_join
from firmlake.operators.relate import count_by, lookup_join
from firmlake.plans.extract import Extract
from firmlake.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metric,
    release_materialized,
)

THRESHOLD = 0.8

# Two names exactly at the threshold share a band with probability 1 - (1 - 0.8**7)**24, about 99.6%.
BANDS, HASHES_PER_BAND = 24, 7

# Up to this many names, comparing bitmaps pairwise is cheaper than splitting the bucket.
MAX_BUCKET_SIZE = 500

# Compact representation that is shuffled instead of the full name.
SIGNATURE_COLUMNS = ("id", "grams", "bits")
PAIR_COLUMNS = ("id_a", "id_b", "grams_a", "grams_b")


def trigrams(name: Column | str) -> Column:
    """Return the distinct character trigrams of a name."""
    return F.array_distinct(F.regexp_extract_all(name, F.lit("(?s)(?=(...))."), 1))


def signature(name_col: str) -> Column:
    """Compute a name's trigram count, trigram bitmap and LSH bucket for each band.

    The name must have at least three characters. Each trigram flips one of 64 bits, so the Hamming distance
    between two bitmaps is a lower bound on the number of differing trigrams.
    """

    # Defined locally so it is serialized by value and executors do not need this package installed.
    @F.pandas_udf("grams int, bits bigint, buckets array<bigint>")
    def compute_signatures(names: pd.Series) -> pd.DataFrame:
        def hash64(values: np.ndarray) -> np.ndarray:
            for _ in range(2):
                values = (values ^ (values >> np.uint64(31))) * np.uint64(
                    0x9E3779B97F4A7C15
                )
            return values ^ (values >> np.uint64(31))

        lengths = names.str.len().to_numpy()
        codepoints = np.frombuffer(
            "".join(names).encode("utf-32-le"), np.uint32
        ).astype(np.uint64)
        packed = (
            codepoints << np.uint64(42)
            | np.roll(codepoints, -1) << np.uint64(21)
            | np.roll(codepoints, -2)
        )
        gram_rows = pd.DataFrame(
            {"row": np.repeat(np.arange(len(names)), lengths), "gram": hash64(packed)}
        )
        gram_rows = gram_rows[
            gram_rows.index + 2 < np.repeat(np.cumsum(lengths), lengths)
        ].drop_duplicates()
        gram_hashes = gram_rows["gram"].to_numpy()
        offsets = gram_rows["row"].searchsorted(np.arange(len(names)))

        bitmaps = np.bitwise_xor.reduceat(
            np.uint64(1) << (gram_hashes & np.uint64(63)), offsets
        ).view(np.int64)

        multipliers = hash64(
            np.arange(1, BANDS * HASHES_PER_BAND + 1, dtype=np.uint64)
        ) | np.uint64(1)
        band_hashes = np.zeros((BANDS, len(names)), np.uint64)
        for hash_index, multiplier in enumerate(multipliers):
            band = hash_index // HASHES_PER_BAND
            band_hashes[band] = hash64(
                band_hashes[band]
                ^ np.minimum.reduceat(gram_hashes * multiplier, offsets)
            )
        buckets = list(np.ascontiguousarray(band_hashes.T).view(np.int64))
        return pd.DataFrame(
            {
                "grams": np.bincount(gram_rows["row"]),
                "bits": bitmaps,
                "buckets": buckets,
            }
        )

    return compute_signatures(name_col)


def find_similar_names(
    names: DataFrame, crowded_bucket: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return ``(name_a, name_b, similarity)`` for pairs that meet the threshold, given distinct ``name`` values."""
    names_with_ids, name_count = materialize_with_count(
        names.select(F.monotonically_increasing_id().alias("id"), "name")
    )
    pairs = _find_candidate_pairs(names_with_ids, name_count, crowded_bucket)
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs, names_with_ids.toDF(f"id_{side}", side), [f"id_{side}"]
        )
    intersection_size = F.size(F.array_intersect(trigrams("a"), trigrams("b")))
    scored_pairs = pairs.select(
        F.least("a", "b").alias("name_a"),
        F.greatest("a", "b").alias("name_b"),
        (
            intersection_size
            / (F.col("grams_a") + F.col("grams_b") - intersection_size)
        ).alias("similarity"),
    )
    return scored_pairs.where(F.col("similarity") >= THRESHOLD)


def _find_candidate_pairs(
    names: DataFrame, name_count: int, crowded_bucket: int
) -> DataFrame:
    """Return the pairs of name IDs that share an LSH bucket and pass the exact filters.

    Small buckets are paired directly. Oversized buckets are first split by rare trigrams, and sub-buckets that
    are still oversized go through a fan-out join to spread the skew across tasks.
    """
    signatures = names.select("id", signature("name").alias("signature")).selectExpr(
        "id", "signature.*", "true AS leads"
    )
    bucket_pairs = _pair_small_buckets(signatures, name_count * BANDS, crowded_bucket)
    if bucket_pairs.where("crowded").isEmpty():
        return bucket_pairs.select(*PAIR_COLUMNS).distinct()
    sub_bucket_pairs = _pair_split_buckets(
        bucket_pairs.where("crowded"), names, crowded_bucket
    )
    skewed_a = sub_bucket_pairs.where("crowded").selectExpr(
        "bucket", *(f"{column}_a" for column in SIGNATURE_COLUMNS), "leads"
    )
    skewed_b = skewed_a.selectExpr(
        "bucket", *(f"{column}_a AS {column}_b" for column in SIGNATURE_COLUMNS)
    )
    skewed_pairs = fan_out_join(
        skewed_a.where("leads"), skewed_b, "bucket", MAX_BUCKET_SIZE
    ).where(_may_be_similar())
    small_bucket_pairs = bucket_pairs.union(sub_bucket_pairs).where("NOT crowded")
    candidates = materialize(
        small_bucket_pairs.select(*PAIR_COLUMNS)
        .union(skewed_pairs.select(*PAIR_COLUMNS))
        .distinct()
    )
    release_materialized(bucket_pairs, sub_bucket_pairs)
    return candidates


def _pair_small_buckets(
    signatures: DataFrame, entry_count: int, crowded_bucket: int
) -> DataFrame:
    """Return candidate pairs for small buckets, and one row per name, flagged ``crowded``, for oversized buckets.

    Only a name with ``leads`` set can be the shorter side of a pair.
    """
    pairs = find_shared_buckets(signatures, entry_count, crowded_bucket)
    for side in ("a", "b"):
        pairs = pairs.withColumn(side, F.explode("members"))
    pairs = pairs.withColumns(
        {
            f"{column}_{side}": F.col(side)[column]
            for side in ("a", "b")
            for column in SIGNATURE_COLUMNS
        }
    )
    is_oversized = F.col("crowded")
    can_be_shorter = F.col("a.leads")
    candidates = pairs.where(
        is_oversized | can_be_shorter & _may_be_similar()
    ).withColumn("id_b", F.when(~is_oversized, F.col("id_b")))
    return materialize(
        candidates.select("bucket", "crowded", *PAIR_COLUMNS, "bits_a", can_be_shorter)
    )


def _pair_split_buckets(
    oversized_buckets: DataFrame, names: DataFrame, crowded_bucket: int
) -> DataFrame:
    """Split oversized buckets by each name's rarest trigrams and apply ``_pair_small_buckets`` to the sub-buckets."""
    signature_cols = [
        F.col(f"{column}_a").alias(column) for column in SIGNATURE_COLUMNS
    ]
    memberships = oversized_buckets.groupBy(*signature_cols).agg(
        F.collect_set("bucket").alias("buckets")
    )
    members, trigram_count = materialize_with_metric(
        memberships.join(names, "id"), F.sum("grams")
    )
    entry_count = oversized_buckets.agg(
        F.sum(F.floor(F.col("grams_a") * (1 - THRESHOLD)) + 1)
    ).first()[0]
    num_partitions = max(
        trigram_count // ENTRIES_PER_SHARD + 1,
        names.sparkSession.sparkContext.defaultParallelism,
    )
    sub_buckets = F.transform(
        "buckets", lambda bucket: F.xxhash64(bucket, "gram")
    ).alias("buckets")
    signatures = _with_rarest_trigrams(members, num_partitions).select(
        *SIGNATURE_COLUMNS, sub_buckets, "leads"
    )
    pairs = _pair_small_buckets(signatures, entry_count, crowded_bucket)
    release_materialized(members)
    return pairs


def _with_rarest_trigrams(names: DataFrame, num_partitions: int) -> DataFrame:
    """Explode names into prefix trigrams (``gram``) that can split buckets without losing a true match.

    This is prefix filtering (Xiao et al., 2008): with trigrams sorted by ascending frequency, two similar names
    must share a trigram in their prefixes, or too few would remain to meet the threshold. ``leads`` marks the
    tighter prefix that applies to the shorter name of a pair.
    """
    trigram = F.explode(trigrams("name")).alias("gram")
    frequencies = materialize(count_by(names.select(trigram), ["gram"], "uses"))
    # Repartition before exploding so the window does not shuffle one row per trigram.
    with_frequencies = lookup_join(
        names.repartition(num_partitions, "id").select("*", trigram),
        frequencies,
        ["gram"],
    )
    rank = F.row_number().over(Window.partitionBy("id").orderBy("uses", "gram"))
    size, remaining = F.col("grams"), F.col("left")
    prefixes = with_frequencies.withColumn("left", size - rank + 1).where(
        (remaining / size >= THRESHOLD) & (F.col("uses") > 1)
    )
    return prefixes.withColumn("leads", remaining / (2 * size - remaining) >= THRESHOLD)


def _may_be_similar() -> Column:
    """Check that ``a`` is the shorter name and the Jaccard upper bound from sizes and bitmaps meets the threshold."""
    min_distance = F.expr("greatest(bit_count(bits_a ^ bits_b), grams_b - grams_a)")
    total_size = F.expr("grams_a + grams_b")
    is_ordered = F.expr("grams_a < grams_b OR grams_a = grams_b AND id_a < id_b")
    return is_ordered & (
        (total_size - min_distance) / (total_size + min_distance) >= THRESHOLD
    )


def find_similar_companies(companies: DataFrame) -> DataFrame:
    """Return ``(cnpj_a, cnpj_b, similarity)`` for all exact name matches and nearly all fuzzy matches."""
    normalised = companies.select(normalise_text("razao_social").alias("name"), "cnpj")
    eligible_companies = materialize(normalised.where(F.length("name") >= 3))
    name_counts = count_by(eligible_companies, ["name"], "companies")
    pairs = find_similar_names(name_counts.select("name")).union(
        name_counts.where("companies > 1").select("name", "name", F.lit(1.0))
    )
    pairs = materialize(pairs)
    matched_names = pairs.selectExpr("stack(2, name_a, name_b) AS name").distinct()
    matched_companies = materialize(
        lookup_join(eligible_companies, matched_names, ["name"], "left_semi")
    )
    release_materialized(eligible_companies)
    for side in ("a", "b"):
        pairs = fan_out_join(
            pairs, matched_companies.toDF(f"name_{side}", side), f"name_{side}"
        )
    unique_pairs = pairs.where("name_a != name_b OR a < b")
    return unique_pairs.selectExpr(
        "least(a, b) AS cnpj_a", "greatest(a, b) AS cnpj_b", "similarity"
    )


def similar_company_names(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Find pairs of companies with identical or near-duplicate names across the whole register."""
    return find_similar_companies(Extract(spark, extract_dir).companies())
