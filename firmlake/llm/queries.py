"""Queries that apply the operators to a corpus directory and return results small enough to audit.

The directory contains the tables ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality)
and ``embeddings`` (vec_id, embedding). Texts and token ids are reported as SHA-256 digests.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmlake.llm.bpe import Vocabulary, encode_texts
from firmlake.llm.chat_layouts import parse_turns
from firmlake.llm.chat_template import ChatTemplate, format_chats, parse_chats
from firmlake.llm.importance import importance_resample
from firmlake.llm.language import fit_language_model, identify_languages
from firmlake.llm.mixing import mix_sources
from firmlake.llm.personal_data import find_personal_data
from firmlake.llm.personal_data_rules import BASE_PATTERNS
from firmlake.llm.radix_dedup import find_exact_duplicates
from firmlake.llm.simhash import find_near_duplicates
from firmlake.llm.substring_dedup import remove_repeated_passages
from firmlake.llm.vector_search import to_integer_vector, find_top_inner_products
from firmlake.sources.files import join_path
from firmlake.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
MAX_TARGET_DOCUMENTS = 100_000


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, name: str = "documents"
) -> DataFrame:
    """Read one table from a corpus directory."""
    return read_table(spark, join_path(corpus_dir, f"{name}.parquet"))


def sample_labelled_target(
    docs: DataFrame, labels: DataFrame, limit: int = MAX_TARGET_DOCUMENTS
) -> tuple[DataFrame, float]:
    """Return the resampling target (documents with ``quality`` 1) and the keep fraction (their share of all labels).

    At most ``limit`` ids are sampled by hash to bound the broadcast size. Null labels are ignored, and the fraction
    is 1 if there are no labels.
    """
    is_high_quality = F.col("quality") == 1
    keep_fraction = labels.agg(
        F.coalesce(F.avg(is_high_quality.cast("int")), F.lit(1.0))
    ).first()[0]
    target_ids = (
        labels.filter(is_high_quality)
        .select("doc_id")
        .distinct()
        .orderBy(F.xxhash64("doc_id"))
        .limit(limit)
    )
    return (
        docs.select("doc_id", "text").join(
            F.broadcast(target_ids), "doc_id", "left_semi"
        ),
        keep_fraction,
    )


def quality_selection(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's similarity to those labelled high quality, and flag whether resampling keeps it."""
    docs = read_corpus_table(spark, corpus_dir)
    return importance_resample(
        docs,
        *sample_labelled_target(docs, read_corpus_table(spark, corpus_dir, "labels")),
    )


def assign_cyclic_weights(docs: DataFrame) -> DataFrame:
    """Return ``source, weight``, cycling through weights 1, 2, 3 over the sources in code point order, nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return docs.select("source").distinct().withColumn("weight", source_index % 3 + 1)


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report how many words each document contributes to a corpus-sized mix weighted by ``assign_cyclic_weights``."""
    docs = read_corpus_table(spark, corpus_dir)
    return mix_sources(docs, assign_cyclic_weights(docs)).documents


def exact_copies(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Map each document to the canonical one among its exact duplicates, after collapsing whitespace."""
    return find_exact_duplicates(read_corpus_table(spark, corpus_dir))


def encode_with_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return ``doc_id, n_tokens, ids_sha256, decoded_sha256, ids``; ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    vocabulary = Vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return encode_texts(docs, vocabulary, with_decoded=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def token_digests(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report its token count and digests of the token ids and decoded text."""
    return encode_with_digests(
        read_corpus_table(spark, corpus_dir), tokenizer_dir
    ).drop("ids")


def nearest_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the top 20 inner products for every 20th embedding, with components rounded down to multiples of 1/64."""
    vector = to_integer_vector(F.col("embedding"), 64).alias("vector")
    vectors = read_corpus_table(spark, corpus_dir, "embeddings").select(
        "vec_id", vector
    )
    return find_top_inner_products(
        vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )


def personal_data_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """List each document's personal data as ``kind:start:end``, with counts and a digest of the base spans."""

    def format_spans(spans_col: str) -> Column:
        return F.expr(
            f"array_join(transform({spans_col}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
        )

    detected = find_personal_data(read_corpus_table(spark, corpus_dir))
    return detected.withColumn(
        "base", F.filter("spans", lambda span: span["base"])
    ).select(
        "doc_id",
        *(
            F.expr(
                f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in BASE_PATTERNS
        ),
        F.sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove repeat occurrences of passages of 20 or more words, and summarise each document's remaining text."""
    cleaned = remove_repeated_passages(read_corpus_table(spark, corpus_dir))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def near_copies(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id among its near-duplicates."""
    grouped = find_near_duplicates(read_corpus_table(spark, corpus_dir))
    return grouped.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def compute_chat_digests(records: DataFrame) -> DataFrame:
    """Format JSON chat records of any supported layout, parse the output back and report digests of the result."""
    template = ChatTemplate()
    round_tripped = parse_chats(format_chats(parse_turns(records), template), template)
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return round_tripped.select(
        "conv_id",
        F.array_size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def language_predictions(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Train on three quarters of the documents and predict the language of all; ``held_out`` marks the test split."""
    docs = read_corpus_table(spark, corpus_dir)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )
