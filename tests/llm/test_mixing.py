from collections import Counter, defaultdict

import pytest

from firmlake.llm.mixing import mix_sources
from firmlake.llm.queries import assign_cyclic_weights, source_mix
from tests.llm.corpora import documents, edge_case_documents, random_text, split_words
from tests.support import make_df, sort_rows, collect_sorted_rows

ROWS = [
    *(
        (doc_id, random_text(doc_id, 20 + doc_id), "large" if doc_id % 4 else "Zürich")
        for doc_id in range(200)
    ),
    (300, "tiny source", "é"),
    (301, None, "empty"),
    *((*row, None) for row in edge_case_documents()),
]


def reference_targets(rows: list[tuple]) -> dict:
    """Compute per-source word targets for cyclic weights 1, 2, 3, redistributing the excess from capped sources."""
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    weights = {
        source: index % 3 + 1
        for index, source in enumerate(sorted(sizes, key=lambda s: (s is None, s)))
    }
    capped = {}
    while True:
        per_weight = (sizes.total() - sum(capped.values())) / sum(
            weights[s] for s in weights.keys() - capped.keys()
        )
        targets = {
            source: capped.get(source, per_weight * weight)
            for source, weight in weights.items()
        }
        if not (
            over_cap := {
                source: 3 * sizes[source]
                for source in sizes
                if targets[source] > 3 * sizes[source]
            }
        ):
            return targets
        capped |= over_cap


def assert_meets_targets(mixed: list, rows: list[tuple]) -> None:
    assert sort_rows((row.doc_id, row.size) for row in mixed) == sort_rows(
        (i, len(split_words(t))) for i, t, _ in rows
    )
    assert all(0 <= row.taken <= 3 * row.size for row in mixed)
    for source, target in reference_targets(rows).items():
        source_rows = [row for row in mixed if row.source == source]
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5
        assert sum(bool(row.size and row.taken % row.size) for row in source_rows) <= 1


@pytest.fixture(scope="module")
def mix(spark):
    docs = documents(spark, ROWS, "source string")
    return mix_sources(docs, assign_cyclic_weights(docs), block_words=32)


def test_edge_cases_meet_targets_regardless_of_partitioning(spark, mix):
    mixed = mix.documents.collect()
    assert_meets_targets(mixed, ROWS)
    docs = documents(spark, ROWS[::-1], "source string").repartition(3)
    assert collect_sorted_rows(
        mix_sources(docs, assign_cyclic_weights(docs)).documents
    ) == sort_rows(mixed)


def test_blocks_are_full_and_every_schedule_prefix_is_balanced(mix):
    blocks = defaultdict(list)
    for piece in sorted(mix.pieces.collect()):
        assert piece.offset == sum(previous.words for previous in blocks[piece.slot])
        blocks[piece.slot].append(piece)
    assert all(len({piece.source for piece in block}) == 1 for block in blocks.values())
    totals = Counter(block[0].source for block in blocks.values())
    seen = Counter()
    for block in blocks.values():
        seen[source := block[0].source] += 1
        assert (
            sum(piece.words for piece in block) == 32 or seen[source] == totals[source]
        )
        assert all(
            abs(seen[name] - seen.total() * total / len(blocks)) < 5
            for name, total in totals.items()
        )


def test_sample_corpus_meets_targets(spark, small_dir, small_db):
    rows = small_db.execute("SELECT doc_id, text, source FROM documents").fetchall()
    assert_meets_targets(source_mix(spark, small_dir).collect(), rows)


def test_budget_above_total_capacity_fills_only_weighted_sources(spark):
    docs = documents(
        spark,
        [(1, "a b", "x"), (2, "c", "y"), (3, "d", "z"), (4, "e", None)],
        "source string",
    )
    weights = make_df(
        spark,
        "source string, weight double",
        [("x", 1.0), ("y", 0.0), (None, 9.0), ("absent", 1.0)],
    )
    mixed = mix_sources(docs, weights, total_words=100).documents
    assert collect_sorted_rows(mixed.select("doc_id", "taken")) == [
        (1, 6),
        (2, 0),
        (3, 0),
        (4, 3),
    ]


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [], "source string")
    assert mix_sources(docs, assign_cyclic_weights(docs)).documents.isEmpty()
