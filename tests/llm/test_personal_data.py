import random
import re

import pytest
from pyspark.sql import DataFrameWriter

from firmlake.llm.personal_data import find_personal_data
from firmlake.llm.queries import personal_data_spans
from firmlake.llm.weak_supervision import fit_label_model
from tests.llm.corpora import documents, edge_case_documents, sha256
from tests.support import make_df, sort_rows, get_query_plan

# All names, numbers, addresses and credentials in this module are synthetic test data.
PII_CASES = {
    "Dear Maria Silva, thank you.": ("person", "Maria Silva"),
    "It was signed by Dr. Quorl Vexby today.": ("person", "Quorl Vexby"),
    "Please call (212) 555-0142 at noon.": ("local_phone", "(212) 555-0142"),
    "Ring +1 (212) 555-0142 at noon.": ("phone", "+1 (212) 555-0142"),
    "SSN: 219-09-9999": ("national_id", "219-09-9999"),
    "Pay to GB82 WEST 1234 5698 7654 32 soon.": (
        "bank_account",
        "GB82 WEST 1234 5698 7654 32",
    ),
    "😀 password=n0t4r34lp4ssw0rd": ("secret", "n0t4r34lp4ssw0rd"),
    "Write to nobody [at] example [dot] org": (
        "spelled_email",
        "nobody [at] example [dot] org",
    ),
}
NON_PII_TEXTS = [
    "Licensed under the Apache License, Version 2.0.",
    "The United States lie north of the Rio Grande.",
    "Pay to GB00 WEST 1234 5698 7654 32 soon.",
    "See the file chapter1_introduction and order 000-00-0000.",
    "Buy Buy Buy Buy",
]


def base_spans(text: str) -> list[tuple]:
    def get_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def luhn_checksum(value: str) -> int:
        return (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(get_digits(value)[::-1])
            )
            % 10
        )

    rules = {
        "email": (
            (
                r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
                if "@" in text
                else "@"
            ),
            bool,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}" if "." in text else r"\.",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 16 <= len(get_digits(value)) <= 19
            and not luhn_checksum(value),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(get_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    parts = [*"@. -+_()é😀\n019", "a@b.c", "x_y", "255", "256", "0001", "1.2.3.4"]
    parts += ["4111 1111 1111 1111", "+49 30 1234567"]
    fuzzed_texts = [
        "".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(1500)
    ]
    long_runs = [
        "7" * 200_000,
        "1 " * 100_000,
        "+1" + " " * 100_000,
        "a@b" + ".c" * 50_000,
        "é 1.2.3.4 " * 3000,
    ]
    rows = [
        *enumerate(fuzzed_texts + long_runs),
        *edge_case_documents(),
        (None, "a@b.c_d@e.f"),
        (7, "1.1.1.1"),
        (7, "1.1.1.1"),
    ]
    result = find_personal_data(documents(spark, rows)).collect()
    actual = [
        (row.doc_id, [span[:3] for span in row.spans if span.base]) for row in result
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, base_spans(text or "")) for doc_id, text in rows
    )


def test_labelers_flag_only_pii_and_use_no_python_udfs(spark, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str, **options) -> None:
        plans.append(get_query_plan(writer._df))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    texts = [*PII_CASES, *NON_PII_TEXTS, "x" * 300_000 + " @"]
    result = find_personal_data(documents(spark, enumerate(texts)))
    spans = {
        texts[i]: [(s.kind, texts[i][s.start : s.end]) for s in spans]
        for i, spans in result.collect()
        if spans
    }
    assert spans == {text: [span] for text, span in PII_CASES.items()}
    assert plans and not re.search(
        "Python|Pandas|Arrow", "".join([*plans, get_query_plan(result)])
    )


def test_label_model_recovers_reliabilities_and_outperforms_majority_vote(spark):
    rng = random.Random(0)
    reliabilities = {"a": 0.95, "b": 0.85, "c": 0.6, "d": 0.55, "e": 0.55}
    rows = []
    for label in rng.choices([1, -1], k=6000):
        votes = {
            name: label if rng.random() < accuracy else -label
            for name, accuracy in reliabilities.items()
        }
        observed_votes = {
            name: vote for name, vote in votes.items() if rng.random() < 0.7
        }
        rows.append(
            (
                label,
                observed_votes,
                ["round" if (label > 0) == (rng.random() < 0.9) else "square"],
            )
        )
    candidates = make_df(
        spark, "truth int, votes map<string, int>, traits array<string>", rows
    )
    model = fit_label_model(candidates)
    assert model.reliabilities == pytest.approx(reliabilities, abs=0.05)
    assert model.weights["round"] > 0.5 and model.weights["square"] < -0.5
    num_correct = candidates.where(
        (model.probability() > 0.5) == (candidates.truth > 0)
    ).count()
    assert num_correct > 1.1 * sum(
        (sum(votes.values()) > 0) == (label > 0) for label, votes, _ in rows
    )


def test_sample_corpus_yields_only_base_spans_and_secrets(spark, medium_dir, medium_db):
    texts = dict(medium_db.execute("SELECT doc_id, text FROM documents").fetchall())
    result = personal_data_spans(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in result) == sorted(texts)
    for doc_id, *counts, digest, spans in result:
        expected_spans = base_spans(texts[doc_id])
        serialized = ",".join("{}:{}:{}".format(*span) for span in expected_spans)
        assert counts == [
            sum(span[0] == kind for span in expected_spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert digest == sha256(serialized) and spans.startswith(serialized)
        secrets = re.findall('AKIA|password=|token = "', texts[doc_id])
        assert re.findall("[a-z_]+", spans.removeprefix(serialized)) == [
            "secret"
        ] * len(secrets)


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(documents(spark, [])).isEmpty()
