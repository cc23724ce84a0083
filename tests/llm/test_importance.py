import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from firmlake.llm.importance import (
    count_ngrams,
    gumbel_noise,
    importance_resample,
    compute_log_weights,
)
from firmlake.llm.queries import sample_labelled_target, read_corpus_table
from tests.llm.corpora import documents, edge_case_documents, random_text, split_words
from tests.support import sort_rows, collect_sorted_rows


def test_held_out_selection_agrees_with_quality_labels(spark, medium_dir):
    docs = read_corpus_table(spark, medium_dir)
    labels = read_corpus_table(spark, medium_dir, "labels")
    selected = importance_resample(
        docs, *sample_labelled_target(docs, labels.filter("doc_id % 3 != 0"))
    )
    held_out = selected.join(labels.filter("doc_id % 3 = 0"), "doc_id")
    retention_rates = dict(
        held_out.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] > 0.95
    assert retention_rates[0] < 0.2


def test_ranks_edge_cases_and_rejects_repetitive_or_empty_texts(spark):
    target_rows = [(doc_id, random_text(doc_id, 200)) for doc_id in range(40)]
    rows = [
        *target_rows,
        (100, "w1 " * 200),
        (101, "w2 " * 100 + "w3 " * 100),
        *edge_case_documents(),
    ]
    docs = documents(spark, rows)
    selected = importance_resample(docs, documents(spark, target_rows), 0.75).collect()
    assert sort_rows((row.doc_id,) for row in selected) == sort_rows(
        row[:1] for row in rows
    )
    assert sorted(row.rank for row in selected) == list(range(1, len(rows) + 1))
    assert sum(row.kept for row in selected) == round(0.75 * len(rows))
    assert not {row.doc_id for row in selected if row.kept} & {
        100,
        101,
        9001,
        9002,
        9003,
    }
    assert sum(row.log_weight is None for row in selected) == sum(
        not split_words(text) for _, text in rows
    )
    assert collect_sorted_rows(
        importance_resample(docs.repartition(3), documents(spark, target_rows), 0.75)
    ) == sort_rows(selected)


def test_every_token_counts_as_a_unigram_and_a_bigram(spark):
    texts = ["Hello, wörld!! x", "", "a-b", random_text(1, 100_000)]
    token_counts = [len(re.findall(r"\w+|[^\w\s]+", text)) for text in texts]
    docs = documents(spark, enumerate(texts))
    assert count_ngrams(docs, 64).sum() == 2 * sum(token_counts)
    assert [
        weight
        for _, weight in collect_sorted_rows(
            compute_log_weights(docs, np.full(64, 0.5))
        )
    ] == [count or None for count in token_counts]


def test_gumbel_sampling_is_proportional_to_weights(spark):
    higher_weight_selected = math.log(3) + gumbel_noise(
        F.xxhash64("id")
    ) > gumbel_noise(F.xxhash64("id", F.lit(1)))
    assert spark.range(40_000).agg(F.avg(higher_weight_selected.cast("int"))).first()[
        0
    ] == pytest.approx(0.75, abs=0.01)


def test_handles_empty_corpus_or_target(spark):
    empty_df = documents(spark, [])
    docs = documents(spark, [(1, "a b"), (2, "c"), (3, None)])
    assert importance_resample(empty_df, docs, 0.5).isEmpty()
    uniform = importance_resample(docs, empty_df, 1).select(
        "doc_id", F.round("log_weight", 9), "kept"
    )
    assert collect_sorted_rows(uniform) == [
        (1, 0, True),
        (2, 0, True),
        (3, None, False),
    ]
