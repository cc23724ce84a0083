"""Byte-pair encoding (BPE) using dynamic programming over prefixes.

A token sequence is the BPE encoding of its text if and only if every adjacent pair re-encodes to itself in
isolation. Each prefix of a word therefore has exactly one valid last token: the one that ends at that position and is
compatible with the last token of the preceding prefix. A suffix automaton over the vocabulary finds the candidates at
each position, and the last tokens serve as back-pointers for recovering the ids. Runtime is linear in word length.

Encoding is a single scan with no shuffle. Arrow splits the texts and assembles the ids; Python only encodes the
distinct words in each batch that miss the worker's cache. The broadcast vocabulary is independent of the data.
"""

import json
import pickle
import re
from array import array
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise
from pathlib import Path
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from firmlake.llm.arrays import (
    extend_schema,
    join_words,
    map_texts,
    sizes_to_offsets,
    split_words,
    utf8_bytes,
)
from firmlake.llm.suffix_automaton import SuffixAutomaton

CHUNK_BYTES = 1 << 20
# Maximum number of entries in each of a worker's three caches.
MEMO_ENTRIES = 340_000

# Byte-level vocabularies map visible Latin-1 bytes to themselves and all other bytes to code points from 256 up.
REMAPPED_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
CODE_POINT_TO_BYTE = dict(enumerate(REMAPPED_BYTES, 256))
# Preserved whitespace attaches to the next word, so a space after non-whitespace is always a word boundary.
BEFORE_SPACE = re.compile(r"(?<=\S)(?= )")


class MergeRules:
    """BPE merge rules, each producing a new token. A token's rank is its index in creation order."""

    def __init__(
        self, alphabet: Sequence[str], merges: Sequence[Sequence[str]]
    ) -> None:
        self.tokens = [*alphabet, *map("".join, merges)]
        ranks = {token: rank for rank, token in enumerate(self.tokens)}
        self._parts = [None] * len(alphabet) + [
            (ranks[left], ranks[right]) for left, right in merges
        ]
        self._merged = {pair: rank for rank, pair in enumerate(self._parts) if pair}
        if len(ranks) < len(self.tokens) or any(
            max(pair) >= rank for pair, rank in self._merged.items()
        ):
            raise ValueError("every merge must make a new token of two earlier ones")

        # Skip unreachable tokens: an earlier merge across their two parts means they can never be emitted.
        token_symbols = {rank: [symbol] for rank, symbol in enumerate(alphabet)}
        for (left, right), rank in self._merged.items():
            if (
                left in token_symbols
                and right in token_symbols
                and self.compatible(left, right, rank)
            ):
                token_symbols[rank] = token_symbols[left] + token_symbols[right]
        self._automaton = SuffixAutomaton()
        for symbols in token_symbols.values():
            self._automaton.add(symbols)
        self._endings = self._tokens_by_state(token_symbols)
        self._verdicts: dict[int, bool] = {}

    def _tokens_by_state(
        self, token_symbols: Mapping[int, Sequence[str]]
    ) -> list[tuple[tuple[int, int], ...]]:
        """Return ``(token, length)`` for tokens that are suffixes of each state's longest substring, longest first."""
        automaton = self._automaton
        suffix_tokens = [()] * len(automaton.links)
        for rank, symbols in token_symbols.items():
            *_, (state, length) = automaton.walk(symbols)
            suffix_tokens[state] = ((rank, length),)
        for state in sorted(
            range(1, len(suffix_tokens)), key=automaton.lengths.__getitem__
        ):
            suffix_tokens[state] += suffix_tokens[automaton.links[state]]
        return suffix_tokens

    def compatible(self, left: int, right: int, rank_limit: int) -> bool:
        """Return whether two adjacent tokens form with no merge ranked below ``rank_limit`` crossing their boundary.

        Undoes their merges in reverse order. No pair spanning the boundary may take priority over the merge that
        consumed one of its two tokens. Ties between equal ranks go to the leftmost merge.
        """
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            pair = self._parts[left if left > right else right]
            if pair is None:
                return True
            if left > right:
                rank_limit, left = left, pair[1]
            else:
                rank_limit, right = right + 1, pair[0]
        return False

    def encode(self, symbols: Sequence[str]) -> list[int]:
        """Encode a word as token ranks. All of its symbols must be in the alphabet."""
        suffix_tokens = self._endings
        cache = self._verdicts
        size = len(self.tokens)
        last_tokens = []
        for position, (state, match_length) in enumerate(self._automaton.walk(symbols)):
            for candidate in suffix_tokens[state]:
                token, length = candidate
                if length > match_length:
                    continue
                if length > position:
                    break
                previous = last_tokens[position - length][0]
                is_compatible = cache.get(previous * size + token)
                if is_compatible is None:
                    is_compatible = _cache_value(
                        cache,
                        previous * size + token,
                        self.compatible(previous, token, size),
                    )
                if is_compatible:
                    break
            last_tokens.append(candidate)

        tokens, end = [], len(last_tokens)
        while end:
            token, length = last_tokens[end - 1]
            tokens.append(token)
            end -= length
        return tokens[::-1]


class Vocabulary:
    """A byte-level BPE ``tokenizer.json`` that either preserves whitespace or drops it and uses an end-of-word suffix.

    Words are split with the file's normaliser and pre-tokeniser, so even rare characters are classified as in the
    ``tokenizers`` library. The library's BPE model is not used. Special tokens in the input keep their ids.
    """

    def __init__(self, path: str) -> None:
        config_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(config_json)
        tokenizer = Tokenizer.from_str(config_json)
        model = config["model"]
        preserves_whitespace = _preserves_whitespace(config)
        if not (
            _is_plain_bpe(config)
            and (preserves_whitespace or _marks_word_ends(config, tokenizer))
        ):
            raise ValueError(
                "only plain byte-level BPE that keeps white space or marks word ends is supported"
            )
        self._split = _split_before_spaces if preserves_whitespace else split_words
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._word_end = model["end_of_word_suffix"] or ""
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._around_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        alphabet = [
            token
            for token in model["vocab"]
            if len(token.removesuffix(self._word_end)) == 1
        ]
        self._rules = MergeRules(alphabet, merges)
        self._ids = [model["vocab"][token] for token in self._rules.tokens]
        id_to_token = {
            token_id: token
            for token, token_id in (model["vocab"] | self._special).items()
        }
        if preserves_whitespace:
            id_to_token = {
                token_id: self._bytes_of(token)
                for token_id, token in id_to_token.items()
            }
        self.tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )
        self._by_chunk: dict[str, bytes] = {}
        self._by_word: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        chunks, offsets = self._split(texts)
        dict_encoded = chunks.dictionary_encode()
        get_cached = self._by_chunk.get
        distinct = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        packed = pa.array(
            [get_cached(chunk) or self._encode_chunk(chunk) for chunk in distinct],
            pa.large_binary(),
        )
        data, byte_offsets = utf8_bytes(packed.take(dict_encoded.indices))
        return pa.ListArray.from_arrays(
            pa.array(byte_offsets[offsets] // 4, pa.int32()), data.view(np.int32)
        )

    def _encode_chunk(self, chunk: str) -> bytes:
        """Encode a chunk of text as packed 4-byte token ids. The chunk must start and end on word boundaries."""
        if chunk.isascii() and chunk.isalpha() and chunk.islower():
            return self._by_word.get(chunk) or self._encode_word(chunk)
        packed = []
        for part in self._around_special.split(chunk):
            if part in self._special:
                packed.append(array("i", [self._special[part]]).tobytes())
            else:
                normalized = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized):
                    packed.append(self._by_word.get(word) or self._encode_word(word))
        return _cache_value(self._by_chunk, chunk, b"".join(packed))

    def _encode_word(self, word: str) -> bytes:
        tokens = self._rules.encode([*word[:-1], word[-1] + self._word_end])
        return _cache_value(
            self._by_word,
            word,
            array("i", [self._ids[token] for token in tokens]).tobytes(),
        )

    def _bytes_of(self, token: str) -> bytes:
        return (
            token.encode()
            if token in self._special
            else token.translate(CODE_POINT_TO_BYTE).encode("latin-1")
        )


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, with_decoded: bool = False
) -> DataFrame:
    """Tokenise each full text into ``doc_id, ids``; ``with_decoded`` adds the ``decode_ids`` output in the same pass.

    Null, empty and blank texts produce no token ids. Rows are encoded independently, so null and duplicate
    ``doc_id`` values pass through. Empty input returns no rows.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        _PickleByValue(vocabulary)
    )

    def encode(texts: pa.Array) -> list[pa.Array]:
        ids = broadcast_vocab.value.encode(texts)
        return (
            [ids, _decode(ids, broadcast_vocab.value.tokens)] if with_decoded else [ids]
        )

    output_ddl = "ids array<int>, decoded string" if with_decoded else "ids array<int>"
    return map_texts(docs.select("doc_id", "text"), encode, output_ddl, CHUNK_BYTES)


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode token ids into ``doc_id, decoded``.

    The result is the original text if the vocabulary preserves whitespace, and space-separated tokens otherwise.
    Null and unknown ids are skipped, and a null list is treated as empty. Incomplete UTF-8 sequences become U+FFFD.
    """
    tokens = vocabulary.tokens
    schema = extend_schema(encoded.select("doc_id"), "decoded string")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                [batch["doc_id"], _decode(batch["ids"], tokens)], names=schema.names
            )

    valid_ids = F.filter("ids", lambda token_id: token_id.between(0, len(tokens) - 1))
    return encoded.select("doc_id", valid_ids.alias("ids")).mapInArrow(decode, schema)


def _decode(ids: pa.ListArray, id_to_token: pa.Array) -> pa.Array:
    tokens, offsets = id_to_token.take(ids.flatten()), sizes_to_offsets(
        ids.value_lengths().fill_null(0).to_numpy()
    )
    if tokens.null_count:
        offsets = sizes_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
            offsets
        ]
    if id_to_token.type == pa.string():
        return join_words(tokens.drop_null(), offsets)
    data, bounds = utf8_bytes(tokens.drop_null())
    return pa.array(
        [
            str(data[start:end], "utf-8", "replace")
            for start, end in pairwise(bounds[offsets])
        ],
        pa.string(),
    )


def _split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    chunk_lists = pa.array(
        [BEFORE_SPACE.split(text or "") for text in texts.to_pylist()],
        pa.list_(pa.string()),
    )
    return chunk_lists.values, chunk_lists.offsets.to_numpy()


def _cache_value(cache: dict, key: str | int, value: bytes | bool) -> bytes | bool:
    """Store ``value`` in a size-bounded cache and return it. Unusually long string keys are not cached.

    Frequent words tend to appear first, so a full cache evicts the newest quarter of its entries.
    """
    if len(cache) >= MEMO_ENTRIES:
        for _ in range(MEMO_ENTRIES // 4):
            cache.popitem()
    if isinstance(key, int) or len(key) <= 40:
        cache[key] = value
    return value


def _is_plain_bpe(config: dict) -> bool:
    unsupported = [
        config["model"].get(option)
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    for token in config["added_tokens"]:
        unsupported += [
            token["normalized"],
            token["single_word"],
            re.search(r"\s", token["content"]),
        ]
    return config["model"]["type"] == "BPE" and not any(unsupported)


def _preserves_whitespace(config: dict) -> bool:
    splitter = config["pre_tokenizer"] or {}
    decoder = config["decoder"] or {}
    transforms = [
        config["normalizer"],
        splitter.get("add_prefix_space"),
        config["model"].get("end_of_word_suffix"),
    ]
    transforms += [
        token["lstrip"] or token["rstrip"] for token in config["added_tokens"]
    ]
    is_byte_level = splitter.get("type") == decoder.get("type") == "ByteLevel"
    return is_byte_level and splitter.get("use_regex", True) and not any(transforms)


def _marks_word_ends(config: dict, tokenizer: Tokenizer) -> bool:
    normalizer = tokenizer.normalizer
    splitter = tokenizer.pre_tokenizer
    words = (
        normalizer
        and splitter
        and splitter.pre_tokenize_str(
            normalizer.normalize_str(f"{ascii_lowercase} \t\né")
        )
    )
    drops_whitespace = [word for word, _ in words or []] == [ascii_lowercase, "Ã©"]
    return (
        drops_whitespace
        and bool(config["model"]["end_of_word_suffix"])
        and not config["decoder"]
    )


class _PickleByValue:
    """Wrapper that serialises an object and its class with cloudpickle, since broadcasts use standard pickle."""

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)
