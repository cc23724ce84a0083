import re
from collections import Counter

import pytest

import corpus_pipeline
from firmlake.llm.queries import read_corpus_table
from firmlake.session import temporary_settings
from tests.llm.corpora import documents, edge_case_documents, random_text, split_words
from tests.llm.test_mixing import reference_targets
from tests.llm.test_simhash import reference_simhash_groups, reference_simhash
from tests.support import sort_rows, get_query_plan, collect_sorted_rows

DUPLICATE_DOCS = [
    (1, random_text(1, 2000)),
    (2, random_text(1, 2000).replace(" ", "\n")),
    (3, random_text(1, 2000).upper()),
]
ROWS = [*DUPLICATE_DOCS, *edge_case_documents()]


def make_corpus_df(spark, rows):
    return documents(
        spark,
        [(*row, None, None, None) for row in rows],
        "lang string, source string, n_chars long",
    )


def count_retained_documents(
    spark, stage, corpus_dir: str, rows: list[tuple]
) -> Counter:
    docs = make_corpus_df(spark, rows)
    result = stage(spark, docs, corpus_dir)
    assert result.dtypes == docs.dtypes
    return Counter(collect_sorted_rows(result.select("doc_id", "text")))


def test_each_stage_processes_previous_stage_output(
    spark, small_dir, small_db, monkeypatch
):
    inputs = []

    def capture_input(stage):
        return lambda spark, docs, corpus_dir: inputs.append(docs.collect()) or stage(
            spark, docs, corpus_dir
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    encoded = corpus_pipeline.run(spark, small_dir).collect()
    raw, selected, exact_deduped, near_deduped, mixed = inputs
    assert (
        set(raw) > set(selected) > set(exact_deduped) >= set(near_deduped) >= set(mixed)
    )

    labels = dict(small_db.execute("SELECT doc_id, quality FROM labels").fetchall())
    label_counts = Counter(labels.values())
    retained_counts = Counter(labels.get(row.doc_id) for row in selected)
    assert (
        retained_counts[1] > 0.95 * label_counts[1]
        and retained_counts[0] < 0.5 * label_counts[0]
    )
    assert sorted(exact_deduped) == sorted(
        {tuple(split_words(row.text)): row for row in sorted(selected)[::-1]}.values()
    )
    groups = reference_simhash_groups(
        [(row.doc_id, reference_simhash(row.text)) for row in exact_deduped]
    )
    assert sorted(row.doc_id for row in near_deduped) == sorted(
        {component_id for *_, component_id in groups}
    )
    for source, target in reference_targets(
        [(row.doc_id, row.text, row.source) for row in near_deduped]
    ).items():
        max_words = max(
            len(split_words(row.text)) for row in near_deduped if row.source == source
        )
        assert (
            abs(
                sum(len(split_words(row.text)) for row in mixed if row.source == source)
                - target
            )
            <= max_words / 2 + 1
        )
    assert max(Counter(mixed).values()) in (2, 3)
    assert sorted(row.doc_id for row in encoded) == sorted(row.doc_id for row in mixed)
    assert all(row.n_tokens == len(row.ids) > 0 for row in encoded)


def test_quality_selection_drops_empty_texts_and_keeps_duplicates(spark, small_dir):
    retained = count_retained_documents(
        spark, corpus_pipeline.select_by_quality, small_dir, ROWS
    )
    assert retained == Counter(row for row in ROWS if split_words(row[1]))


def test_exact_dedup_keeps_one_row_per_group(spark, small_dir):
    retained = count_retained_documents(
        spark, corpus_pipeline.drop_exact_copies, small_dir, ROWS
    )
    assert retained == Counter(
        set(ROWS) - {DUPLICATE_DOCS[1], (9002, ""), (None, None)}
    )


def test_near_dedup_keeps_one_row_per_group(spark, small_dir):
    retained = count_retained_documents(
        spark, corpus_pipeline.drop_near_copies, small_dir, ROWS
    )
    assert retained == Counter(
        {row for row in ROWS if split_words(row[1])} - set(DUPLICATE_DOCS[1:])
        | {(9001, None)}
    )


def test_mixing_single_source_preserves_non_empty_documents(spark, small_dir):
    retained = count_retained_documents(
        spark, corpus_pipeline.mix_to_weights, small_dir, ROWS
    )
    assert retained == Counter(row for row in ROWS if split_words(row[1]))


def test_encodes_all_edge_case_rows(spark, small_dir):
    encoded = corpus_pipeline.encode_tokens(
        spark, make_corpus_df(spark, ROWS).coalesce(2), small_dir
    )
    assert collect_sorted_rows(
        encoded.selectExpr("doc_id", "n_tokens > 0")
    ) == sort_rows((i, bool(split_words(t))) for i, t in ROWS)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_shuffles_text_once(spark, small_dir, name, stage):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_query_plan(
            stage(spark, read_corpus_table(spark, small_dir), small_dir)
        )
    # In the query plan, the row struct appears as ``row#12``, whereas a row number appears as ``row#12L``.
    assert (
        len(re.findall(r"\) Exchange\nInput .*\b(?:row|first|text)#\d+\b", plan)) == 1
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, small_dir, name, stage):
    assert stage(spark, make_corpus_df(spark, []), small_dir).isEmpty()
