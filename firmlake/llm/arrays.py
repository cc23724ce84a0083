"""Array helpers for the work inside tasks, which see texts in pieces of bounded size.

A list of lists is a flat array with ``offsets``: list i is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 18
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def extend_schema(df: DataFrame, added: str) -> StructType:
    """The columns of ``df`` followed by those of the DDL string ``added``."""
    return StructType([*df.schema, *StructType.fromDDL(added)]).toNullable()


def map_texts(
    df: DataFrame,
    kernel: Callable[[pa.Array], Sequence],
    added: str,
    piece_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Replace ``text`` by the ``added`` columns, which ``kernel`` computes from an array of texts without nulls."""
    schema = extend_schema(df.drop("text"), added)

    def map_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in split_batches(batches, piece_bytes):
            computed = kernel(piece["text"].fill_null(""))
            yield pa.record_batch(
                [*piece.drop_columns("text").columns, *computed], names=schema.names
            )

    return df.mapInArrow(map_pieces, schema)


def split_batches(
    batches: Iterable[pa.RecordBatch], piece_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that, apart from its last row, a piece has less than ``piece_bytes`` of ``text``."""
    for batch in batches:
        starts = utf8_bytes(batch["text"])[1][:-1]
        cuts = np.flatnonzero(np.diff(starts // piece_bytes)) + 1
        for start, end in pairwise([0, *cuts, len(batch)]):
            yield batch.slice(start, end - start)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and their offsets."""
    wide = texts.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(wide) + 1, wide.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts and their offsets. A null text has none."""
    trimmed = pc.ascii_trim_whitespace(texts)
    lists = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return lists.values, lists.offsets.to_numpy().astype(np.int64)


def join_words(words: pa.Array, offsets: Sequence[int]) -> pa.Array:
    """One text per list of words, with single spaces."""
    return pc.binary_join(
        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), words),
        pa.scalar(" ", words.type),
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """The offsets of lists with the given sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def enumerate_lists(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of lists with the given sizes, the number of its list and its place there."""
    lists = np.repeat(np.arange(len(sizes)), sizes)
    return lists, np.arange(len(lists)) - sizes_to_offsets(sizes)[lists]


def mix_bits(values: np.ndarray) -> np.ndarray:
    """A one-to-one map of unsigned 64-bit numbers that spreads every bit over the whole number."""
    values = (values ^ (values >> 32)) * HASH_MULTIPLIER
    return (values ^ (values >> 29)) * HASH_MULTIPLIER


def hash_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """A 64-bit hash of each ``data[start:end]``, taken eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight_bytes_at = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lanes = (ends - starts + 7) >> 3
    span, lane = enumerate_lists(lanes)
    at = starts[span] + (lane << 3)
    left = (ends[span] - at).view(np.uint64)
    own_bytes = eight_bytes_at[at] << ((8 - np.minimum(left, 8)) << 3)
    sums = np.zeros(len(at) + 1, np.uint64)
    np.cumsum(
        mix_bits(own_bytes + (left + np.uint64(seed << 32)) * HASH_MULTIPLIER),
        out=sums[1:],
    )
    return np.diff(sums[sizes_to_offsets(lanes)])
