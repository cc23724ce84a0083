"""Exact substring deduplication using suffix automata over a sharded reference corpus.

A window of words is a duplicate if the same sequence starts at an earlier position. Passages containing first
occurrences form the reference corpus, which is split into bounded-size shards with one suffix automaton each. Later
passages are matched against the automata, and maximal spans whose match length reaches the window size are removed.

Matching every document against every shard would be quadratic, so windows are routed by an anchor (minimizer): the
word n-gram with the smallest hash, which identical windows share. The earliest section containing an anchor is its
owner. The owner's windows with that anchor go into the reference, and all others are matched against that shard
only. Windows whose anchor occurs once are unique and are skipped. Unmatched windows may still duplicate each other,
so they are reprocessed with the whole window as the anchor until none remain. Hashes are used only for routing; the
automata compare the actual words.
"""

import pickle
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial, reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from firmlake.llm.arrays import (
    HASH_MULTIPLIER,
    enumerate_lists,
    extend_schema,
    hash_spans,
    split_batches,
    join_words,
    sizes_to_offsets,
    mix_bits,
    split_words,
    utf8_bytes,
)
from firmlake.llm.suffix_automaton import SuffixAutomaton
from firmlake.operators.relate import lookup_join
from firmlake.sources.scratch import (
    materialize,
    materialize_with_metric,
    prompt_shuffle_cleanup,
    release_materialized,
)

WINDOW_WORDS = 20
ANCHOR_WORDS = 8
# An automaton takes about 350 bytes per word in memory, and 15 when serialized and compressed.
SHARD_WORDS = 100_000
BROADCAST_BYTES = 16 << 20
SHARDS_PER_TASK = 4
# Approximate words matched per task, as a multiple of the shard size. Hot shards are replicated across more tasks.
LANE_SHARDS = 10

# A passage is a document span beginning at word offset ``start``. ``variant`` distinguishes texts that share an id.
DOCUMENT_KEY = ["doc_id", "variant"]
PASSAGE_KEY = [*DOCUMENT_KEY, "start"]


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    anchor_words: int = ANCHOR_WORDS,
    shard_words: int = SHARD_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Remove words covered by a window that also starts earlier in the same document or in one with a smaller id.

    Returns ``doc_id, n_words, n_removed, spans, text``, where ``spans`` holds the maximal removed spans as ``start``
    and ``end`` word offsets and ``text`` holds the remaining words joined by spaces. Only ``window_words`` affects
    the result; the other parameters control how the work is distributed.

    Null text has no words. Rows with the same id and text count as one document, but each produces an output row.
    Different texts with the same id are separate documents in an arbitrary but deterministic order, and null ids
    sort last. Empty input returns no rows.
    """
    keyed_docs = docs.select("doc_id", F.xxhash64("text").alias("variant"), "text")
    passages = keyed_docs.withColumn("start", F.lit(0))
    span_dfs = []
    with prompt_shuffle_cleanup(docs.sparkSession):
        while not span_dfs or not passages.isEmpty():
            anchor_size = window_words if span_dfs else min(anchor_words, window_words)
            runs = _find_shared_runs(
                _find_anchored_runs(
                    passages,
                    window_words,
                    anchor_size,
                    max(shard_words // 2, 1),
                    len(span_dfs),
                )
            )
            excerpts = materialize(_extract_excerpts(passages, runs, window_words))
            release_materialized(runs)
            match_results = _match_excerpts(
                excerpts, window_words, shard_words, broadcast_bytes
            )
            release_materialized(excerpts)
            span_dfs.append(match_results.filter("text IS NULL"))
            passages = match_results.filter("text IS NOT NULL").drop("end")

    spans = (
        reduce(DataFrame.union, span_dfs)
        .groupBy(DOCUMENT_KEY)
        .agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    )
    extra_fields = "n_words long, n_removed long, spans array<struct<start: long, end: long>>, text string"
    return lookup_join(keyed_docs, spans, DOCUMENT_KEY, "left").mapInArrow(
        _remove_spans, extend_schema(docs.select("doc_id"), extra_fields)
    )


def _find_anchored_runs(
    passages: DataFrame, window: int, anchor_words: int, section_words: int, seed: int
) -> DataFrame:
    """Return one row per run of consecutive windows, ``first`` to ``last``, sharing an ``anchor`` and ``section``.

    ``sightings`` is 2 if the anchor recurs within the run, in which case its windows may duplicate each other.
    """
    extra_fields = "first int, last int, section int, sightings int, anchor long"
    schema = extend_schema(passages.select(PASSAGE_KEY), extra_fields)

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words, offsets = split_words(batch["text"])
            row, position = enumerate_lists(
                np.maximum(np.diff(offsets) - window + 1, 0)
            )
            if not len(row):
                continue
            hashes = _ngram_hashes(words, anchor_words, seed)
            anchor_pos = offsets[row] + position
            anchor_pos += sliding_window_view(hashes, window - anchor_words + 1).argmin(
                axis=1
            )[anchor_pos]
            anchors = hashes[anchor_pos]
            sections = (batch["start"].to_numpy()[row] + position) // section_words
            run_starts, run_ends = _find_run_bounds(row, anchors, sections)
            run_columns = np.int32(
                [
                    position[run_starts],
                    position[run_ends],
                    sections[run_starts],
                    1 + (anchor_pos[run_starts] != anchor_pos[run_ends]),
                ]
            )
            keys = batch.select(PASSAGE_KEY).take(row[run_starts]).columns
            yield pa.record_batch(
                [*keys, *run_columns, anchors[run_starts].view(np.int64)],
                names=schema.names,
            )

    return passages.mapInArrow(find_runs, schema)


def _find_shared_runs(all_runs: DataFrame) -> DataFrame:
    """Materialize each passage's ``runs`` whose anchor occurs more than once.

    Each run is tagged with the anchor's ``owner``, and ``own`` flags runs in the owning section. Every step is
    materialized so that one large shuffle's files are cleaned up before the next shuffle starts.
    """
    runs = materialize(all_runs)
    section = F.struct(F.isnull("doc_id").alias("unnamed"), *DOCUMENT_KEY, "section")
    anchors = runs.groupBy("anchor").agg(
        F.min(section).alias("earliest"), F.sum("sightings").alias("total")
    )
    repeated_anchors = materialize(anchors.filter("total > 1"))
    run = F.struct(
        "first",
        "last",
        F.xxhash64("earliest").alias("owner"),
        (F.col("earliest") == section).alias("own"),
    )
    shared_runs = lookup_join(runs, repeated_anchors, ["anchor"])
    runs_by_passage = materialize(
        shared_runs.groupBy(PASSAGE_KEY).agg(
            F.sort_array(F.collect_set(run)).alias("runs")
        )
    )
    release_materialized(runs, repeated_anchors)
    return runs_by_passage


def _extract_excerpts(
    passages: DataFrame, runs_by_passage: DataFrame, window: int
) -> DataFrame:
    """Extract the text of the runs from ``_find_shared_runs``, merging adjacent runs with the same owner."""
    schema = extend_schema(
        passages.select(DOCUMENT_KEY),
        "start int, words long, owner long, own boolean, text string",
    )

    def extract_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words, offsets = split_words(batch["text"])
            row, _ = enumerate_lists(batch["runs"].value_lengths().to_numpy())
            first, last, owner, is_owner = map(
                np.asarray, batch["runs"].flatten().flatten()
            )
            adjacency_key = first - sizes_to_offsets(last - first + 1)[:-1]
            first_runs, last_runs = _find_run_bounds(
                row, owner, is_owner, adjacency_key
            )
            row, first, sizes = (
                row[first_runs],
                first[first_runs],
                (last[last_runs] - first[first_runs] + window).astype(np.int64),
            )
            excerpt_index, position = enumerate_lists(sizes)
            texts = join_words(
                words.take((offsets[row] + first)[excerpt_index] + position),
                sizes_to_offsets(sizes),
            )
            excerpt_columns = [
                batch["start"].to_numpy()[row] + first,
                sizes,
                owner[first_runs],
                is_owner[first_runs],
                texts,
            ]
            yield pa.record_batch(
                [*batch.select(DOCUMENT_KEY).take(row).columns, *excerpt_columns],
                names=schema.names,
            )

    return lookup_join(passages, runs_by_passage, PASSAGE_KEY).mapInArrow(
        extract_from_batches, schema
    )


def _match_excerpts(
    excerpts: DataFrame, window: int, shard_words: int, broadcast_bytes: int
) -> DataFrame:
    """Materialize the match results for non-reference excerpts, plus the duplicate spans within each shard."""
    num_shards = (
        excerpts.filter("own").agg(F.sum("words")).first()[0] or 0
    ) // shard_words + 1
    sharded = excerpts.withColumn("shard", F.pmod("owner", F.lit(num_shards)))
    automata, total_bytes = materialize_with_metric(
        _build_automata(sharded, num_shards, window), F.sum("bytes")
    )
    if (total_bytes or 0) <= broadcast_bytes:
        probe_results = _match_by_broadcast(sharded, automata, window)
    else:
        probe_results = _match_by_lane(
            sharded, automata, window, shard_words * LANE_SHARDS
        )
    match_results = materialize(
        probe_results.unionByName(
            automata.select(F.inline("repeats")), allowMissingColumns=True
        )
    )
    release_materialized(automata)
    return match_results


def _build_automata(excerpts: DataFrame, num_shards: int, window: int) -> DataFrame:
    """Return ``shard, automaton, bytes, repeats``: each shard's serialized automaton and internal duplicate spans."""
    span_schema = extend_schema(excerpts.select(DOCUMENT_KEY), "start int, end int")
    schema = StructType.fromDDL("shard long, automaton binary, bytes long").add(
        "repeats", ArrayType(span_schema)
    )

    def build_automaton(reference: pa.Table) -> pa.Table:
        automaton, reference = SuffixAutomaton(), reference.sort_by("start")
        match_lengths = [automaton.add(words) for words in _iter_word_lists(reference)]
        match_results = _verdicts(reference, match_lengths, window)
        repeats = (
            match_results.filter(match_results["text"].is_null())
            .drop_columns("text")
            .to_struct_array()
        )
        serialized = zlib.compress(pickle.dumps(vars(automaton)), 1)
        repeats_column = pa.ListArray.from_arrays([0, len(repeats)], repeats)
        return pa.table(
            [reference["shard"][:1], [serialized], [len(serialized)], repeats_column],
            names=schema.names,
        )

    reference = excerpts.filter("own").select("shard", *PASSAGE_KEY, "text").distinct()
    return (
        reference.repartition(num_shards // SHARDS_PER_TASK + 1, "shard")
        .groupBy("shard")
        .applyInArrow(build_automaton, schema)
    )


def _match_by_broadcast(
    excerpts: DataFrame, automata: DataFrame, window: int
) -> DataFrame:
    """Match non-reference excerpts against broadcast automata. The caller must check the automata's total size."""
    serialized = {
        shard: bytes(automaton)
        for shard, automaton in automata.select("shard", "automaton").collect()
    }
    broadcast_automata = excerpts.sparkSession.sparkContext.broadcast(serialized)

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load_automaton = lru_cache(1)(
            lambda shard: _deserialize_automaton(broadcast_automata.value[shard])
        )
        for batch in batches:
            for shard in batch["shard"].unique().to_pylist():
                yield _match_with_automaton(
                    batch.filter(pc.equal(batch["shard"], shard)),
                    load_automaton(shard),
                    window,
                )

    return (
        excerpts.filter("NOT own")
        .sortWithinPartitions("shard")
        .mapInArrow(match_batches, _match_result_schema(excerpts))
    )


def _match_by_lane(
    excerpts: DataFrame, automata: DataFrame, window: int, lane_words: int
) -> DataFrame:
    """Match non-reference excerpts with a salted cogroup, which scales to a reference of any size.

    Each shard's excerpts are salted into buckets (lanes), and its automaton is replicated only to those lanes. This
    handles skew by spreading frequently repeated passages over many tasks, so no single machine is a bottleneck.
    """
    probes = excerpts.filter("NOT own")
    lane_counts = materialize(
        probes.groupBy("shard").agg(F.ceil(F.sum("words") / lane_words).alias("lanes"))
    )
    salted = lookup_join(probes.dropDuplicates(PASSAGE_KEY), lane_counts, ["shard"])
    salted = salted.select(
        "shard",
        F.pmod(F.xxhash64(*PASSAGE_KEY), "lanes").alias("lane"),
        *PASSAGE_KEY,
        "text",
    )
    lane_ids = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)).alias("lane")
    replicas = lookup_join(automata, lane_counts, ["shard"]).select(
        "shard", lane_ids, "automaton"
    )

    def match_lane(lane_excerpts: pa.Table, replica: pa.Table) -> pa.Table:
        return pa.table(
            _match_with_automaton(
                lane_excerpts,
                _deserialize_automaton(replica["automaton"][0].as_py()),
                window,
            )
        )

    cogrouped = salted.groupBy("shard", "lane").cogroup(
        replicas.groupBy("shard", "lane")
    )
    return cogrouped.applyInArrow(match_lane, _match_result_schema(excerpts))


def _match_result_schema(excerpts: DataFrame) -> StructType:
    return extend_schema(
        excerpts.select(DOCUMENT_KEY), "start int, end int, text string"
    )


def _match_with_automaton(
    excerpts: pa.Table | pa.RecordBatch, automaton: SuffixAutomaton, window: int
) -> pa.RecordBatch:
    match_lengths = (
        [length for _, length in automaton.walk(words)]
        for words in _iter_word_lists(excerpts)
    )
    return _verdicts(excerpts, match_lengths, window)


def _verdicts(
    excerpts: pa.Table | pa.RecordBatch, match_lengths: Iterable[list[int]], window: int
) -> pa.RecordBatch:
    """Return the word span of each maximal run of matched or unmatched windows. ``text`` is null for matched runs."""
    rows, starts, ends, texts = [], [], [], []
    excerpt_matches = zip(
        excerpts["start"].to_pylist(),
        _iter_word_lists(excerpts),
        match_lengths,
        strict=True,
    )
    for row, (start, words, lengths) in enumerate(excerpt_matches):
        run_start = 0
        for is_match, run in groupby(
            lengths[window - 1 :], partial(int.__le__, window)
        ):
            run_stop = run_start + len(list(run))
            rows.append(row)
            starts.append(start + run_start)
            ends.append(start + run_stop + window - 1)
            texts.append(
                None
                if is_match
                else b" ".join(words[run_start : run_stop + window - 1])
            )
            run_start = run_stop
    keys = [
        key.combine_chunks()
        for key in pa.table(excerpts).select(DOCUMENT_KEY).take(np.int64(rows)).columns
    ]
    columns = [
        *keys,
        np.int32(starts),
        np.int32(ends),
        pa.array(texts, pa.binary()).view(pa.string()),
    ]
    return pa.record_batch(columns, names=[*PASSAGE_KEY, "end", "text"])


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the words covered by each text's ``spans``, which may overlap."""
    for batch in split_batches(batches):
        words, offsets = split_words(batch["text"])
        row, _ = enumerate_lists(batch["spans"].value_lengths().fill_null(0).to_numpy())
        start_counts, end_counts = (
            np.bincount(offsets[row] + endpoints.to_numpy(), minlength=len(words) + 1)
            for endpoints in batch["spans"].flatten().flatten()
        )
        is_covered = np.cumsum(start_counts - end_counts)[:-1] > 0
        removed = np.flatnonzero(is_covered)
        removed_offsets = np.searchsorted(removed, offsets)
        row, position = enumerate_lists(np.diff(removed_offsets))
        word_positions = removed - offsets[row]
        run_starts, run_ends = _find_run_bounds(row, removed - position)
        merged_spans = pa.StructArray.from_arrays(
            [word_positions[run_starts], word_positions[run_ends] + 1], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(offsets),
                "n_removed": np.diff(removed_offsets),
                "spans": pa.ListArray.from_arrays(
                    np.int32(np.searchsorted(run_starts, removed_offsets)), merged_spans
                ),
                "text": join_words(
                    words.filter(~is_covered), offsets - removed_offsets
                ),
            }
        )


def _ngram_hashes(words: pa.Array, size: int, seed: int) -> np.ndarray:
    data, offsets = utf8_bytes(words)
    hashes = mix_bits(hash_spans(data, offsets[:-1], offsets[1:], seed))
    return mix_bits(
        reduce(
            lambda acc, word_hash: acc * HASH_MULTIPLIER + word_hash,
            sliding_window_view(hashes, size).T,
        )
    )


def _find_run_bounds(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index (inclusive) of each maximal run in which all columns are constant."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = reduce(
        np.logical_or, [column[1:] != column[:-1] for column in columns]
    )
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], boundaries[1:] - 1


def _iter_word_lists(excerpts: pa.Table | pa.RecordBatch) -> Iterator[list[bytes]]:
    return (
        text.split(b" ")
        for text in excerpts["text"].cast(pa.large_binary()).to_pylist()
    )


def _deserialize_automaton(serialized: bytes) -> SuffixAutomaton:
    automaton = SuffixAutomaton()
    vars(automaton).update(pickle.loads(zlib.decompress(serialized)))
    return automaton
