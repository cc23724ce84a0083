"""Exact stratified sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmlake.operators.relate import count_by, lookup_join
from firmlake.sources.scratch import materialize


def sample_each_stratum(
    members: DataFrame,
    strata: Sequence[str],
    one_in_n: int,
    seed: int,
    bucket_bits: int = 12,
) -> DataFrame:
    """Sample exactly ``1 / one_in_n`` of each stratum's distinct rows, rounded up.

    Adds ``stratum_size`` and ``weight``. The rows with the lowest seeded hashes are selected, so the sample
    does not depend on input order. To avoid sorting a whole stratum, rows are bucketed by their leading hash bits.
    The bucket sizes determine each bucket's quota, and only the partially sampled bucket is ranked.
    """
    row_hash = F.xxhash64(F.lit(seed), *members.columns)
    hashed = materialize(members.distinct()).withColumns(
        {"_ticket": row_hash, "_bucket": F.shiftright(row_hash, 64 - bucket_bits)}
    )
    bucket_keys = [*strata, "_bucket"]
    window = Window.partitionBy(*strata)
    row_count, quota = F.col("_rows"), F.col("_quota")
    stratum_size = F.sum(row_count).over(window)
    sample_size = F.ceil(stratum_size / one_in_n)
    offset = F.sum(row_count).over(window.orderBy("_bucket")) - row_count
    quotas = count_by(hashed, bucket_keys, "_rows").withColumns(
        {
            "stratum_size": stratum_size,
            "weight": stratum_size / sample_size,
            "_quota": sample_size - offset,
        }
    )
    candidates = lookup_join(hashed, materialize(quotas.filter(quota > 0)), bucket_keys)
    # Fully sampled buckets need no ranking, so each of their rows gets its own window partition.
    rank_window = Window.partitionBy(
        *bucket_keys, F.when(quota >= row_count, F.col("_ticket"))
    )
    rank = F.row_number().over(rank_window.orderBy("_ticket", *members.columns))
    sample = candidates.withColumn("_place", rank).filter(F.col("_place") <= quota)
    return sample.select(*members.columns, "stratum_size", "weight")
