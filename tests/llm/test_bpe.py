import json
import random
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from firmlake.llm import bpe
from firmlake.llm.bpe import MergeRules, Vocabulary, decode_ids, encode_texts
from firmlake.llm.queries import TOKENIZER_FILE, token_digests
from tests.llm.corpora import documents, edge_case_documents, sha256
from tests.support import make_df, sort_rows, collect_sorted_rows

LOSSLESS_FILE = "byte_bpe_50k.json"


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, LOSSLESS_FILE])
def either_path(tokenizer_path, request):
    return str(Path(tokenizer_path).with_name(request.param))


@pytest.fixture(scope="module")
def vocabulary(either_path):
    return Vocabulary(either_path)


@pytest.fixture(scope="module")
def by_library(either_path):
    return load_reference_codec(either_path)


def load_reference_codec(path: str):
    tokenizer = Tokenizer.from_file(path)

    def encode_and_decode(text: str | None) -> tuple[list[int], str]:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        return ids, tokenizer.decode(ids, skip_special_tokens=False)

    return encode_and_decode


def reference_bpe_merge(symbols: list[str], merges: list[tuple[str, str]]) -> list[str]:
    while candidates := [
        (merges.index(pair), i)
        for i, pair in enumerate(zip(symbols, symbols[1:]))
        if pair in merges
    ]:
        i = min(candidates)[1]
        symbols = [*symbols[:i], symbols[i] + symbols[i + 1], *symbols[i + 2 :]]
    return symbols


def test_random_merges_with_ties_and_unreachable_tokens_match_reference():
    rng = random.Random(0)
    for _ in range(200):
        tokens, merges = ["a", "b"], []
        for _ in range(25):
            if (
                "".join(pair := (rng.choice(tokens[:12]), rng.choice(tokens[:6])))
                not in tokens
            ):
                merges.append(pair)
                tokens.append("".join(pair))
        rules = MergeRules("ab", merges)
        for _ in range(20):
            word = rng.choices("aab", k=rng.randrange(1, 25))
            assert [
                rules.tokens[token] for token in rules.encode(word)
            ] == reference_bpe_merge(word, merges)


def test_random_unicode_encoding_matches_reference_with_small_cache(
    vocabulary, by_library, monkeypatch
):
    monkeypatch.setattr(bpe, "MEMO_ENTRIES", 50)
    rng = random.Random(1)
    common = [*" \t\n\u00a0\u0301aeΣİ1.'", "'s", "'LL"]
    common += ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "</w>", "ing"]
    rare = [
        chr(rng.choice([rng.randrange(0x3000), rng.randrange(0xE000, 0x20000)]))
        for _ in range(2000)
    ]
    texts = [
        "".join(rng.choices(common * 200 + rare, k=rng.randrange(30)))
        for _ in range(2000)
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == [
        by_library(text)[0] for text in texts
    ]


def test_edge_case_encoding_and_decoding_match_reference(spark, vocabulary, by_library):
    rows = edge_case_documents()
    encoded = encode_texts(
        documents(spark, rows).coalesce(2), vocabulary, with_decoded=True
    )
    assert collect_sorted_rows(encoded) == sort_rows(
        (doc_id, *by_library(text)) for doc_id, text in rows
    )
    assert encode_texts(documents(spark, []), vocabulary).isEmpty()


def test_decoding_skips_null_and_unknown_ids(spark, vocabulary, by_library):
    ids, decoded = by_library("A cat<|endoftext|>")
    ids_df = make_df(
        spark,
        "doc_id long, ids array<int>",
        [(1, [None, -1, *ids, 10**6]), (2, None), (3, [])],
    )
    assert collect_sorted_rows(decode_ids(ids_df, vocabulary)) == [
        (1, decoded),
        (2, ""),
        (3, ""),
    ]


def test_sample_corpus_digests_match_reference(
    spark, small_dir, small_db, tokenizer_path
):
    reference_codec = load_reference_codec(tokenizer_path)
    texts = small_db.execute("SELECT doc_id, text FROM documents").fetchall()
    encoded = [(doc_id, *reference_codec(text)) for doc_id, text in texts]
    expected = [
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(text))
        for doc_id, ids, text in encoded
    ]
    assert collect_sorted_rows(token_digests(spark, small_dir)) == sort_rows(expected)


def test_lossless_vocabulary_round_trips_text(spark, tokenizer_path):
    lossless = Vocabulary(str(Path(tokenizer_path).with_name(LOSSLESS_FILE)))
    rows = list(
        enumerate(
            [
                "",
                " Two  spaces\t\n \u00a0 é ",
                "a  <|endoftext|> 😀",
                "".join(map(chr, range(256))),
            ]
        )
    )
    assert (
        collect_sorted_rows(
            decode_ids(
                encode_texts(documents(spark, rows).coalesce(1), lossless), lossless
            )
        )
        == rows
    )

    truncated_ids = lossless.encode(pa.array(["a😀"])).to_pylist()[0][:-1]
    ids_df = make_df(spark, "doc_id long, ids array<int>", [(1, truncated_ids)])
    assert collect_sorted_rows(decode_ids(ids_df, lossless)) == [(1, "a\ufffd")]


@pytest.mark.parametrize(
    "part, option, value",
    [("model", "dropout", 0.1), ("pre_tokenizer", "use_regex", False)],
)
def test_rejects_unsupported_tokenizer_config(
    tokenizer_path, tmp_path, part, option, value
):
    config = json.loads(Path(tokenizer_path).with_name(LOSSLESS_FILE).read_bytes())
    config[part][option] = value
    (tmp_path / "changed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="only plain byte-level BPE"):
        Vocabulary(str(tmp_path / "changed.json"))
