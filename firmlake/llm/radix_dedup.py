"""Exact deduplication by most-significant-digit radix partitioning.

All documents start in one group. Each level splits every group by the next bytes of text (the radix digit). A
document is resolved once its group is a singleton or has no bytes left, so equality is decided by comparing bytes,
never digests.

The digit width grows at each level, so long duplicates need only a few levels. Only unresolved documents and their
remaining bytes pass to the next level. Groups are counted with partial aggregation, and adaptive query execution can
split the join when it is skewed, so no task has to hold an entire group.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.operators.relate import lookup_join
from firmlake.sources.scratch import (
    materialize,
    prompt_shuffle_cleanup,
    release_materialized,
)

FIRST_DIGIT_BYTES = 128
DIGIT_GROWTH = 32
MAX_DIGIT_BYTES = 1 << 20

# Matches any run of ASCII whitespace except a single space, which needs no replacement.
WHITESPACE_RUN_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]++|(?<!\x20))"


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with a single space, treating null as an empty string."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITESPACE_RUN_PATTERN, " ")


def find_exact_duplicates(
    docs: DataFrame,
    first_digit_bytes: int = FIRST_DIGIT_BYTES,
    digit_growth: int = DIGIT_GROWTH,
) -> DataFrame:
    """Group documents whose texts are identical after ``collapse_whitespace``, and keep the smallest id per group.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``; the digest is informational and not used for matching.
    Null and empty texts are equal. Exactly one row per group is kept, even among fully duplicated rows. Null ids sort
    last, and rows with the same id but different texts are treated separately. Empty input returns no rows.
    """
    texts = docs.select(
        "doc_id", collapse_whitespace(F.col("text")).cast("binary").alias("rest")
    )
    unresolved = texts.selectExpr(
        "*", "sha2(rest, 256) AS text_sha256", "0L AS group", "bigint(NULL) AS row"
    )
    resolved_dfs, width = [], first_digit_bytes
    with prompt_shuffle_cleanup(docs.sparkSession):
        while not resolved_dfs or not unresolved.isEmpty():
            level_df = _split_groups(unresolved, width)
            resolved_dfs.append(level_df.filter("group IS NULL"))
            unresolved = level_df.filter("group IS NOT NULL").select(
                *unresolved.columns
            )
            width = min(width * digit_growth, MAX_DIGIT_BYTES)
    return reduce(DataFrame.union, resolved_dfs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def _split_groups(unresolved: DataFrame, width: int) -> DataFrame:
    """Split groups by the next ``width`` bytes and materialize the result. Resolved rows get a null ``group``.

    Group and row ids are assigned during materialization, which makes them stable. Only row ids distinguish fully
    duplicated rows, so a group of duplicates is not resolved until its rows have them.
    """
    digits = unresolved.withColumns(
        {
            "digit": F.substring("rest", 1, width),
            "rest": F.substr("rest", F.lit(width + 1)),
        }
    )
    canonical_row = F.min(
        F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row")
    )
    group_stats = digits.groupBy("group", "digit").agg(
        F.count("*").alias("members"), canonical_row.alias("keeper")
    )
    candidate_groups = materialize(
        group_stats.filter("members > 1").withColumn(
            "subgroup", F.monotonically_increasing_id()
        )
    )

    is_singleton = F.isnull("subgroup")
    is_unresolved = ~is_singleton & ((F.length("digit") == width) | F.isnull("row"))
    level_df = materialize(
        lookup_join(digits, candidate_groups, ["group", "digit"], "left").select(
            "doc_id",
            "text_sha256",
            F.when(is_singleton, F.col("doc_id"))
            .otherwise(F.col("keeper.doc_id"))
            .alias("keep_id"),
            F.coalesce("members", F.lit(1)).alias("group_size"),
            (is_singleton | (F.col("row") == F.col("keeper.row"))).alias("kept"),
            F.when(is_unresolved, F.col("subgroup")).alias("group"),
            F.when(is_unresolved, F.col("rest")).alias("rest"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    release_materialized(candidate_groups)
    return level_df
