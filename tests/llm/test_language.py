import random
import zlib

import numpy as np
import pytest

from firmlake.llm.language import RIDGE, fit_language_model, identify_languages
from firmlake.llm.queries import language_predictions
from tests.llm.corpora import documents, edge_case_documents
from tests.support import sort_rows, collect_sorted_rows

# Syllables for three synthetic test languages.
SYLLABLES = {
    "ka": ["ka", "ri", "to", "n"],
    "zu": ["zu", "ör", "ri", "sch"],
    "жа": ["жа", "ло", "ми"],
}


def random_language_text(lang: str, seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4)))
        for _ in range(num_words)
    )


def reference_kernel(left: list[str], right: list[str]) -> np.ndarray:
    def ngrams(text: str) -> set[str]:
        return {
            f" {text} "[start : start + size]
            for size in range(1, 5)
            for start in range(len(text) + 3 - size)
        }

    return np.array(
        [
            [len(a & b) / (len(a) * len(b)) ** 0.5 for b in map(ngrams, right)]
            for a in map(ngrams, left)
        ]
    )


def test_predicts_language_of_held_out_documents(spark, medium_dir, medium_db):
    languages = dict(medium_db.execute("SELECT doc_id, lang FROM documents").fetchall())
    predicted = language_predictions(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in predicted) == sorted(languages)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        and 0 <= row.score <= 1
        for row in predicted
    )
    assert (
        np.mean(
            [
                row.lang_pred == languages[row.doc_id]
                for row in predicted
                if row.held_out
            ]
        )
        > 0.98
    )


def test_scores_match_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    train_rows = [
        (0, random_language_text(lang, seed, 4), lang)
        for lang in SYLLABLES
        for seed in range(4)
    ]
    train_texts = [text for _, text, _ in train_rows]
    test_texts = [random_language_text(lang, 99, 5) for lang in SYLLABLES]
    one_hot = np.array(
        [[lang == label for label in SYLLABLES] for *_, lang in train_rows], float
    )
    exact_scores = reference_kernel(test_texts, train_texts) @ np.linalg.solve(
        reference_kernel(train_texts, train_texts) + RIDGE * np.eye(12), one_hot
    )
    model = fit_language_model(documents(spark, train_rows, "lang string"))
    _, predicted_langs, scores = zip(
        *collect_sorted_rows(
            identify_languages(documents(spark, enumerate(test_texts)), model)
        ),
        strict=True,
    )
    assert predicted_langs == tuple(SYLLABLES)
    assert scores == pytest.approx(exact_scores.max(axis=1).clip(0, 1), abs=0.02)


def test_trains_on_edge_cases_and_classifies_long_text_without_truncation(spark):
    train_rows = [
        (seed, random_language_text(lang, seed, 30), lang)
        for lang in SYLLABLES
        for seed in range(60)
    ]
    train_rows += [
        *train_rows[:1] * 500,
        (1, None, "none"),
        (2, "123", "none"),
        *((*row, None) for row in edge_case_documents()),
    ]
    model = fit_language_model(
        documents(spark, train_rows, "lang string"),
        passages_per_language=20,
        landmarks=12,
    )
    assert model.languages == list(SYLLABLES)

    rows = [
        (
            1,
            random_language_text("ka", 0, 3000)
            + " "
            + random_language_text("жа", 0, 30_000),
        ),
        (2, "12 + 3 😀"),
        *edge_case_documents(),
    ]
    predicted = identify_languages(documents(spark, rows), model).collect()
    assert {row.lang_pred for row in predicted if row.doc_id == 1} == {"жа"}
    expected_undetermined = [
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in rows
    ]
    assert sort_rows(
        (row.doc_id, row[1:] == ("und", 0)) for row in predicted
    ) == sort_rows(expected_undetermined)


def test_language_is_undetermined_without_training_data(spark):
    empty_df = documents(spark, [], "lang string")
    model = fit_language_model(empty_df)
    assert collect_sorted_rows(
        identify_languages(documents(spark, [(1, "text")]), model)
    ) == [(1, "und", 0)]
    assert identify_languages(empty_df, model).isEmpty()
