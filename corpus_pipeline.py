"""Turn raw documents into token ids: quality filtering, exact and near deduplication, source mixing, tokenization.

Each stage takes ``(spark, docs, corpus_dir)`` and processes the full output of the previous stage. All stages except
the last preserve the input columns, including extra columns with any name.

Rows with the same id, text, language and source are duplicates of one document; all other rows are distinct
documents, even if their ids are equal or null. The quality filter keeps or drops duplicate rows together, both
deduplication stages keep one, and the other stages process each row separately. Null texts are treated as empty,
and empty texts are dropped by quality filtering and source mixing. Deduplication keeps the smallest id (nulls
last). Texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.llm.importance import importance_resample
from firmlake.llm.mixing import mix_sources
from firmlake.llm.queries import (
    assign_cyclic_weights,
    encode_with_digests,
    sample_labelled_target,
    read_corpus_table,
)
from firmlake.llm.radix_dedup import find_exact_duplicates
from firmlake.llm.simhash import find_near_duplicates
from firmlake.operators.relate import lookup_join
from firmlake.sources.scratch import (
    materialize,
    prompt_shuffle_cleanup,
    release_materialized,
)


def select_by_quality(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Select documents by importance resampling, using those labelled as good as the target distribution."""
    target, share = sample_labelled_target(
        docs, read_corpus_table(spark, corpus_dir, "labels")
    )
    keyed_docs = _with_doc_id(docs)
    return _filter_by_doc_ids(
        keyed_docs, importance_resample(keyed_docs, target, share).filter("kept")
    )


def drop_exact_copies(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Deduplicate documents by text, ignoring differences in whitespace."""
    keyed_docs = _with_doc_id(docs)
    return _filter_and_deduplicate(
        keyed_docs, find_exact_duplicates(keyed_docs).filter("kept")
    )


def drop_near_copies(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Keep one row per connected component of SimHash near-duplicates."""
    keyed_docs = _with_doc_id(docs)
    return _filter_and_deduplicate(
        keyed_docs, find_near_duplicates(keyed_docs).filter("doc_id = component_id")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Resample documents to match the source weights. A partial document is kept if at least half is sampled."""
    keyed_docs = _with_doc_id(docs)
    sampled_docs = mix_sources(
        keyed_docs, assign_cyclic_weights(docs)
    ).documents.filter("taken > 0")
    copy_counts = sampled_docs.groupBy("doc_id").agg(
        F.sum(F.round(F.col("taken") / F.col("size"))).cast("int").alias("copies")
    )
    selected_docs = (
        keyed_docs.select("doc_id", "row")
        .dropDuplicates(["doc_id"])
        .join(copy_counts, "doc_id")
    )
    return selected_docs.select(
        "row", F.explode(F.array_repeat(F.lit(0), "copies"))
    ).select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Return each row's token ``ids`` and token count, with digests of the ids and the decoded text."""
    return encode_with_digests(docs)


STAGES = [
    ("quality_classifier", select_by_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("mix_sources", mix_to_weights),
    ("bpe_encode_decode", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in ``sf_dir``, materializing each result in the shared scratch directory."""
    docs = read_corpus_table(spark, sf_dir)
    with prompt_shuffle_cleanup(spark):
        for _, stage in STAGES:
            docs, previous_docs = materialize(stage(spark, docs, sf_dir)), docs
            release_materialized(previous_docs)
    return docs


def _with_doc_id(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and the original ``row``, with a non-null, unambiguous composite ``doc_id``."""
    content_hash = F.xxhash64(
        *(
            F.xxhash64(name)
            for name in ("text", "lang", "source")
            if name in docs.columns
        )
    )
    key = F.struct(
        F.isnull("doc_id").alias("unnamed"), "doc_id", content_hash.alias("content")
    )
    # Materialized results have nullable fields. Cast now, as an implicit cast in the join would reshuffle the texts.
    nullable_key_type = docs.select(key).schema[0].dataType.toNullable()
    return docs.select(
        key.cast(nullable_key_type).alias("doc_id"),
        "text",
        "source",
        F.struct("*").alias("row"),
    )


def _filter_by_doc_ids(keyed_docs: DataFrame, selected_docs: DataFrame) -> DataFrame:
    return lookup_join(
        keyed_docs, selected_docs.select("doc_id"), ["doc_id"], "left_semi"
    ).select("row.*")


def _filter_and_deduplicate(
    keyed_docs: DataFrame, selected_docs: DataFrame
) -> DataFrame:
    """Keep one row per selected id. Map-side deduplication precedes the only text shuffle, which the join reuses."""
    unique_docs = keyed_docs.select("doc_id", "row").dropDuplicates(["doc_id"])
    return unique_docs.join(
        selected_docs.select("doc_id").distinct(), "doc_id", "left_semi"
    ).select("row.*")
