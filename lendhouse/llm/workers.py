"""Utilities for running NumPy code on executors, over text chunks that fit in a Python worker's memory."""

from __future__ import annotations

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from lendhouse.sources.files import Folder
from lendhouse.sources.scratch import get_shared_folder

# Vectorized code uses tens of bytes per byte of text, and is fastest when that working set fits in the CPU cache.
CHUNK_BYTES = 1 << 19

_LIBRARY_ARCHIVE_NAME = "lendhouse-library.zip"
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute this library so executors can import it without installing it. Repeated calls are no-ops."""
    with _ship_lock:
        if any(
            path.endswith(_LIBRARY_ARCHIVE_NAME)
            for path in spark.sparkContext.listFiles
        ):
            return
        package_dir = Path(__file__).parents[1]
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        folder = Folder(spark, get_shared_folder(spark))
        name = f"lendhouse-code-{uuid.uuid4().hex}"
        folder.create_bytes(
            f"{name}/{_LIBRARY_ARCHIVE_NAME}", buffer.getvalue(), via=f"{name}/draft"
        )
        folder.remove_on_exit(name)
        spark.sparkContext.addPyFile(folder.child(f"{name}/{_LIBRARY_ARCHIVE_NAME}"))


def apply_chunked_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array | list],
    result_ddl: str,
    values: Column,
    limit: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` to chunks of the non-null `values`. It must return one result of type `result_ddl` per value."""
    ship_library(spark)
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in chunk_ranges(_value_lengths(batch), limit):
                results = func(batch[row_slice])
                yield (
                    results.cast(arrow_type)
                    if isinstance(results, pa.Array)
                    else pa.array(results, arrow_type)
                )

    return F.arrow_udf(process_batches, result_type)(values)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks of about `limit` bytes of `text`, which must be non-null."""
    for batch in batches:
        for row_slice in chunk_ranges(_value_lengths(batch["text"]), limit):
            yield batch[row_slice]


def chunk_ranges(sizes: np.ndarray, limit: int = CHUNK_BYTES) -> list[slice]:
    """Return row slices whose total size, excluding each slice's last row, is at most `limit`."""
    starts = find_run_starts((np.cumsum(sizes) - sizes) // limit).tolist()
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(sizes)])]


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the first index and every index where any of the equal-length `keys` changes value."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_start)


def concatenate_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the len(texts) + 1 offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def eight_byte_words(text: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset from 0 through len(text), zero-padded past the end."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    return np.ndarray(len(text) + 1, "<u8", padded, strides=(1,))


def concatenate_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum of each sliding window of `width` values in O(log `width`) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _value_lengths(values: pa.Array) -> np.ndarray:
    """Return the length of each string (in bytes) or list. Structs are measured by their first field."""
    if pa.types.is_struct(values.type):
        return _value_lengths(values.field(0))
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_func(values).to_numpy().astype(np.int64)
