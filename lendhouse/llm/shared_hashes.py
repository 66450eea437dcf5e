"""Count each row's hashes that occur more than once in the dataset, without exploding to a Spark row per hash."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendhouse.llm.workers import find_run_starts, ship_library, iter_text_chunks
from lendhouse.session import get_shuffle_partitions

HASHES_PER_BUCKET = 500_000

_CHUNK_BYTES = 1 << 22

# Maps a chunk of binary values to one array of unsigned 64-bit hashes per value.
Hasher = Callable[[pa.Array], list[np.ndarray]]


def count_shared_hashes(
    rows: DataFrame, hashes_of: Hasher, total_hashes: int
) -> DataFrame:
    """Return `shared`, an upper bound on the number of duplicated hashes, for each bigint `owner` that has any.

    Hashes of the binary `text` column are truncated to 32 bits and shuffled as arrays into fixed-size buckets.
    Truncation and rows with the same owner can cause overcounting, but never undercounting.
    """
    ship_library(rows.sparkSession)
    buckets = max(math.ceil(total_hashes / HASHES_PER_BUCKET), 1)
    partition_hashes = partial(_partition_hashes, hashes_of=hashes_of, buckets=buckets)
    # Sort so that task retries partition deterministically: some buckets may have read the first attempt's output.
    sorted_df = rows.select("owner", "text").sortWithinPartitions("owner", "text")
    bucketed_df = sorted_df.mapInArrow(
        partition_hashes, "bucket int, hashes array<int>, owners array<bigint>"
    )
    # Buckets are equally sized, so round-robin assignment balances tasks better than hash partitioning.
    partitioned_df = bucketed_df.repartitionById(
        min(buckets, get_shuffle_partitions(rows.sparkSession)), "bucket"
    )
    owners_df = partitioned_df.groupBy("bucket").applyInArrow(
        _find_shared_hash_owners, "owner bigint"
    )
    return owners_df.groupBy("owner").agg(F.count("*").alias("shared"))


def _partition_hashes(
    batches: Iterable[pa.RecordBatch], hashes_of: Hasher, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Assign hashes to buckets, salting frequent hashes to avoid skew.

    At most three occurrences of a hash per chunk are left unsalted. The rest are known duplicates that only need
    counting, so they go to arbitrary buckets in pairs. Even a hash present in every row is distributed evenly.
    """
    for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
        row_hashes = hashes_of(chunk["text"])
        hashes = np.concatenate(row_hashes)
        owners = np.repeat(chunk["owner"].to_numpy(), list(map(len, row_hashes)))
        order = np.argsort(hashes)
        starts = find_run_starts(hashes[order])
        counts = np.diff(starts, append=len(order))
        run_start = np.repeat(starts, counts)
        last_pair_idx = np.repeat(np.maximum(counts // 2 - 1, 0), counts)
        pair_idx = np.minimum((np.arange(len(order)) - run_start) // 2, last_pair_idx)
        bucket = (hashes >> 32).view(np.int64)
        bucket[order] += np.where(
            pair_idx > 0,
            pair_idx + owners[order[run_start + 2 * pair_idx]] % buckets,
            0,
        )
        bucket %= buckets

        order = np.argsort(bucket.astype(np.min_scalar_type(buckets)), kind="stable")
        starts = find_run_starts(bucket[order])
        offsets = pa.array(np.append(starts, len(order)), pa.int32())
        yield pa.record_batch(
            {
                "bucket": bucket[order[starts]].astype(np.int32),
                "hashes": pa.ListArray.from_arrays(
                    offsets, hashes[order].astype(np.int32)
                ),
                "owners": pa.ListArray.from_arrays(offsets, owners[order]),
            }
        )


def _find_shared_hash_owners(bucket: pa.Table) -> pa.Table:
    hashes, owners = (
        pc.list_flatten(bucket[name]).to_numpy() for name in ("hashes", "owners")
    )
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    return pa.table({"owner": owners[counts[inverse] > 1]})
