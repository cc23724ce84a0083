"""A salted many-to-many join that balances both its input and its output across partitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.operators.relate import count_by, lookup_join
from firmlake.session import shuffle_partitions
from firmlake.sources.scratch import materialize


def fan_out_join(
    left: DataFrame, right: DataFrame, key: str, chunk_rows: int = 500
) -> DataFrame:
    """Inner-join on a non-null ``key`` that may be skewed on both sides.

    Adaptive query execution detects skew by input size, so it misses a key whose few thousand rows fan out to
    millions. For such hot keys, the right side is salted into chunks of about ``chunk_rows`` rows and the left
    side is replicated to every chunk, so no match is lost. ``right`` is read twice and should be materialized.
    """
    hot_key_counts = count_by(right, [key], "_rows").filter(F.col("_rows") > chunk_rows)
    hot_keys = materialize(
        hot_key_counts.select(key, F.ceil(F.col("_rows") / chunk_rows).alias("_chunks"))
    )
    if hot_keys.isEmpty():
        return lookup_join(left, right, [key])

    num_chunks = F.coalesce("_chunks", F.lit(1))
    salted = lookup_join(right, hot_keys, [key], "left").withColumn(
        "_chunk", F.pmod(F.xxhash64(*right.columns), num_chunks)
    )
    replicated = (
        lookup_join(left, hot_keys, [key], "left")
        .repartition(shuffle_partitions(left.sparkSession), *left.columns)
        .withColumn("_chunk", F.explode(F.sequence(F.lit(0), num_chunks - 1)))
    )
    return lookup_join(
        replicated.drop("_chunks"),
        salted.drop("_chunks").hint("merge"),
        [key, "_chunk"],
    ).drop("_chunk")
