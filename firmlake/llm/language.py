"""Language identification with a string kernel and kernel ridge regression (Ionescu, Popescu and Cahill, 2014).

The kernel counts the character n-grams, up to a maximum length, that two passages share, normalised to 1 for
identical passages. The Nyström method (Williams and Seeger, 2001) represents a passage by its kernel values against
a few landmarks, and a one-vs-rest ridge regression is fitted for each language.

N-gram presence is less informative in longer texts, so long texts are split into passages and scored by the
length-weighted mean. Fitting uses a bounded sample. Prediction is a single scan with a fixed-size model.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmlake.llm.arrays import map_texts
from firmlake.sources.scratch import (
    materialize,
    materialize_with_count,
    release_materialized,
)

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
NGRAM_BITS = 16
PASSAGE_CHARS = 8192
PASSAGES_PER_BATCH = 64
PASSAGES_PER_TASK = 1000
PASSAGES_PER_LANGUAGE = 2000
LANDMARKS = 256
RIDGE = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """The regressions in primal form. The kernel is linear in n-gram presence, so ``weights`` has a row per n-gram."""

    languages: list[str]
    weights: np.ndarray


def fit_language_model(
    labelled: DataFrame,
    passages_per_language: int = PASSAGES_PER_LANGUAGE,
    landmarks: int = LANDMARKS,
    ridge: float = RIDGE,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, using at most ``passages_per_language`` distinct passages per language.

    Sampling depends only on the texts. Rows with a null language or no letters are skipped; if no rows remain, the
    model has no languages. There must be at least as many ``landmarks`` as languages.
    """
    valid_docs = labelled.select("lang", "text").filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    sample, sample_size = materialize_with_count(
        _sample_passages(valid_docs, passages_per_language)
    )
    landmark_rows = sample.orderBy("draw", "lang").take(landmarks + 1)
    if any(row.draw == 1 for row in landmark_rows[landmarks:]):
        raise ValueError(f"there are more languages than the {landmarks} landmarks")
    languages = sorted({row.lang for row in landmark_rows})
    landmark_texts = [row.text for row in landmark_rows[:landmarks]]
    weights = np.zeros((1 << NGRAM_BITS, len(languages)), np.float32)
    if languages:
        moments = _compute_kernel_moments(
            sample.repartition(sample_size // PASSAGES_PER_TASK + 1),
            landmark_texts,
            languages,
        )
        ngrams, basis = _build_landmark_basis(landmark_texts)
        eigenvalues, eigenvectors = np.linalg.eigh((basis @ basis.T).astype(np.float64))
        above_cutoff = eigenvalues > 1e-5 * eigenvalues[-1]
        whitening = eigenvectors[:, above_cutoff] / np.sqrt(eigenvalues[above_cutoff])
        gram = whitening.T @ moments[:, : len(landmark_texts)] @ whitening
        cross_moment = whitening.T @ moments[:, len(landmark_texts) :]
        coefficients = whitening @ np.linalg.solve(
            gram + ridge * np.eye(len(gram)), cross_moment
        )
        weights[ngrams] = basis.T @ coefficients.astype(np.float32)
    release_materialized(sample)
    return LanguageModel(languages, weights)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id, lang_pred, score``: the highest-scoring language and its score clipped to [0, 1].

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the model has no languages.
    Ties go to the language that sorts first. Null and duplicate ids pass through, and empty input returns no rows.
    """

    def predict(texts: pa.Array) -> list[pa.Array]:
        valid_texts = [
            text if model.languages and any(map(str.isalpha, text)) else ""
            for text in texts.to_pylist()
        ]
        passage_starts = [
            (row, start)
            for row, text in enumerate(valid_texts)
            for start in range(0, len(text), PASSAGE_CHARS)
        ]
        scores = np.zeros((len(valid_texts), len(model.languages) + 1))
        scores[:, -1] = [
            -np.inf if text else np.finfo(float).tiny for text in valid_texts
        ]
        for batch in _batched(passage_starts):
            rows, passages = [row for row, _ in batch], [
                valid_texts[row][offset : offset + PASSAGE_CHARS]
                for row, offset in batch
            ]
            length_weights = np.array(
                [
                    len(passage) / len(valid_texts[row])
                    for row, passage in zip(rows, passages, strict=True)
                ]
            )
            presence, norms = build_ngram_presence_matrix(passages)
            np.add.at(
                scores[:, :-1],
                rows,
                presence.astype(np.float32)
                @ model.weights
                * (length_weights / norms)[:, None],
            )
        predictions = pa.array([*model.languages, UNDETERMINED]).take(
            scores.argmax(axis=1)
        )
        return [predictions, scores.max(axis=1).clip(0, 1).round(4)]

    return map_texts(
        docs.select("doc_id", "text"), predict, "lang_pred string, score double"
    )


def build_ngram_presence_matrix(
    passages: Sequence[str],
) -> tuple[np.ndarray, np.ndarray]:
    """Return a boolean matrix of hashed, lowercased n-grams with one row per passage, and each row's L2 norm."""
    presence = np.zeros((len(passages), 1 << NGRAM_BITS), bool)
    for row, passage in zip(presence, passages, strict=True):
        code_points = np.frombuffer(
            f" {passage.lower()} ".encode("utf-32-le"), np.uint32
        )
        hashes = np.ones(len(code_points) + 1, np.uint32)
        for offset in range(min(MAX_NGRAM_LENGTH, len(code_points))):
            hashes = (hashes[:-1] + code_points[offset:]) * np.uint32(0x9E3779B1)
            row[(hashes >> (32 - NGRAM_BITS)).astype(np.intp)] = True
    return presence, np.sqrt([np.count_nonzero(row) for row in presence])


def _build_landmark_basis(landmarks: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams present in any landmark, and the landmarks' normalised presence matrix over them."""
    presence, norms = build_ngram_presence_matrix(landmarks)
    ngrams = np.flatnonzero(presence.any(axis=0))
    return ngrams, presence.take(ngrams, axis=1) / norms.astype(np.float32)[:, None]


def _compute_kernel_moments(
    sample: DataFrame, landmarks: Sequence[str], languages: Sequence[str]
) -> np.ndarray:
    """Return ``[K'K, K'Y]``, where K is the passage-by-landmark kernel matrix and Y holds one-hot language labels."""
    shape = (len(landmarks), len(landmarks) + len(languages))

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        (ngrams, basis), moments = _build_landmark_basis(landmarks), np.zeros(shape)
        for batch in batches:
            for chunk in _batched(batch):
                presence, norms = build_ngram_presence_matrix(chunk["text"].to_pylist())
                kernel = (
                    presence.take(ngrams, axis=1).astype(np.float32)
                    @ basis.T
                    / norms[:, None]
                )
                one_hot = [
                    [label == language for language in languages]
                    for label in chunk["lang"].to_pylist()
                ]
                moments += kernel.T @ np.hstack([kernel, one_hot])
        yield pa.record_batch(
            {"entry": np.arange(moments.size), "value": moments.ravel()}
        )

    sums = (
        sample.mapInArrow(accumulate_moments, "entry long, value double")
        .groupBy("entry")
        .sum("value")
        .toArrow()
    )
    return sums.sort_by("entry")[1].to_numpy().reshape(shape)


def _sample_passages(docs: DataFrame, max_per_language: int) -> DataFrame:
    """Return ``lang, text, draw``: up to ``max_per_language`` distinct passages per language, ranked in random order.

    Texts are downsampled by hash before the shuffle, so a dominant language costs no more than a rare one.
    """
    hashed = docs.withColumn("hash", F.xxhash64("text"))
    distinct_count = F.greatest(F.approx_count_distinct("hash"), F.lit(1))
    fractions = materialize(
        hashed.groupBy("lang").agg(
            (1.25 * max_per_language / distinct_count).alias("share")
        )
    )
    downsampled = hashed.join(fractions, "lang").filter(
        F.shiftrightunsigned("hash", 11) / 2.0**53 < F.col("share")
    )
    passages = F.explode(
        F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PASSAGE_CHARS}}}+"), 0)
    )
    sample_rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.xxhash64(F.lit(1), "text"), "text")
    )
    ranked = (
        downsampled.select("lang", passages.alias("text"))
        .distinct()
        .withColumn("draw", sample_rank)
    )
    return ranked.filter(F.col("draw") <= max_per_language)


def _batched(rows: Sequence) -> Iterator[Sequence]:
    return (
        rows[start : start + PASSAGES_PER_BATCH]
        for start in range(0, len(rows), PASSAGES_PER_BATCH)
    )
