"""Grouping of narrow rows by hash bucket, where each row belongs to many buckets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

# Number of bucket entries a task sorts at once (about 150 MB of arrays).
ENTRIES_PER_SHARD = 1_000_000


def find_shared_buckets(
    df: DataFrame, expected_entries: int, crowded_bucket: int
) -> DataFrame:
    """Return ``(bucket, crowded, members)`` for each hash that appears in the ``buckets`` array of multiple rows.

    A member is a struct of a row's other columns, which must be non-null integers or booleans. A bucket with more
    than ``crowded_bucket`` members is flagged ``crowded`` and emitted as one row per member for further splitting.

    Shuffling one row per entry would mostly transfer padding. Instead, buckets are hash-partitioned into shards,
    whose count depends on ``expected_entries``, and each Arrow batch sends one packed payload per shard. A bucket ID
    combines its shard with 32 bits of its hash, so collisions may merge buckets but never split one.
    """
    num_shards = max(
        expected_entries // ENTRIES_PER_SHARD + 1,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    member_schema = df.drop("buckets").schema
    dtypes = {"bigint": "i8", "int": "i4", "boolean": "?"}
    fields = member_schema.names
    entry_dtype = np.dtype(
        [
            ("hash", "u4"),
            *(
                (field.name, dtypes[field.dataType.simpleString()])
                for field in member_schema
            ),
        ]
    )

    # Nested so they are pickled by value and run on executors that do not have this package installed.
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch["buckets"].flatten().to_numpy()
            buckets = (hashes >> 32) % num_shards << 32 | hashes & 0xFFFFFFFF
            order = np.argsort(buckets)
            buckets, row_idx = (
                buckets[order],
                batch["buckets"].value_parent_indices().to_numpy()[order],
            )
            packed = np.rec.fromarrays(
                [buckets, *(np.asarray(batch[name])[row_idx] for name in fields)],
                dtype=entry_dtype,
            )

            # Limit skew: lane 0 gets enough entries to detect a crowded bucket; the rest are salted by partition ID.
            is_overflow = np.zeros(len(buckets), bool)
            limit = crowded_bucket + 1
            is_overflow[limit:] = buckets[limit:] == buckets[:-limit]
            for lane, mask in (
                (0, ~is_overflow),
                (TaskContext.get().partitionId() + 1, is_overflow),
            ):
                if mask.any():
                    shard_ids, starts = np.unique(
                        buckets[mask] >> 32, return_index=True
                    )
                    entry_bytes = (
                        np.asarray(packed)
                        .view(np.uint8)
                        .reshape(-1, entry_dtype.itemsize)[mask]
                    )
                    # Transpose into byte planes so the near-constant high bytes compress well.
                    payloads = [
                        part.T.tobytes() for part in np.split(entry_bytes, starts[1:])
                    ]
                    yield pa.record_batch(
                        {
                            "shard": shard_ids,
                            "lane": np.full_like(shard_ids, lane),
                            "parcel": payloads,
                        }
                    )

    def unpack(payloads: pa.Table) -> pa.Table:
        planes = [
            np.frombuffer(part, np.uint8).reshape(entry_dtype.itemsize, -1)
            for part in payloads["parcel"].to_pylist()
        ]
        packed = np.frombuffer(np.hstack(planes).T.tobytes(), entry_dtype)
        order = np.argsort(packed["hash"])
        _, starts, sizes = np.unique(
            packed["hash"][order], return_index=True, return_counts=True
        )
        is_crowded = np.repeat(
            (sizes > crowded_bucket) | (payloads["lane"][0].as_py() != 0), sizes
        )
        is_row_start = is_crowded.copy()
        keep_mask = is_crowded | np.repeat(sizes > 1, sizes)
        is_row_start[starts] = True
        order, offsets = order[keep_mask], np.flatnonzero(is_row_start[keep_mask])
        members = pa.StructArray.from_arrays(
            [packed[name][order] for name in fields], fields
        )
        return pa.table(
            {
                "bucket": payloads["shard"][0].as_py() << 32
                | packed["hash"][order[offsets]].astype(np.int64),
                "crowded": is_crowded[keep_mask][offsets],
                "members": pa.ListArray.from_arrays(
                    np.append(offsets, len(order)).astype(np.int32), members
                ),
            }
        )

    shuffled = df.mapInArrow(
        pack, "shard bigint, lane bigint, parcel binary"
    ).repartition(num_shards, "shard", "lane")
    schema = (
        f"bucket bigint, crowded boolean, members array<{member_schema.simpleString()}>"
    )
    return shuffled.groupBy("shard", "lane").applyInArrow(unpack, schema)
