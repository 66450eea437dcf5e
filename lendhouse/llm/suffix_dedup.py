"""Exact substring deduplication: use suffix arrays to remove every long byte string repeated in a corpus.

A window is a `min_bytes`-byte substring of a document. Comparing all pairs of shards would take
quadratic time, so the corpus is sharded by content instead:

1. A window's anchor is its minimizer: the lowest hash among its substrings of a third of its length.
   Equal windows therefore have equal anchors. A piece is a span of a document whose windows share one
   anchor. Pieces whose anchor occurs only once cannot contain a duplicate and are filtered out.
2. The remaining pieces are partitioned into shards by anchor. Frequent anchors are salted across as
   many shards as needed.
3. In each shard's suffix array, equal windows are adjacent and share a prefix of `min_bytes` bytes.
4. The shards of a salted anchor emit their distinct windows in suffix order, and these sorted runs
   are merged by binary search.

Hashes only determine where bytes are compared, so collisions affect run time but never the result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendhouse.llm.frames import (
    ROW_KEY,
    salted_join_by_counts,
    row_key,
    settle,
    with_struct_fields,
    join_on_row_key,
)
from lendhouse.llm.suffix_array import (
    SortedRun,
    build_lcp_array,
    merge_runs,
    build_suffix_array,
)
from lendhouse.llm.workers import (
    apply_chunked_udf,
    chunk_ranges,
    concatenate_texts,
    eight_byte_words,
    concatenate_ranges,
    find_run_starts,
    splitmix64,
    ship_library,
    sliding_minima,
    iter_text_chunks,
)

SHARD_BYTES = 1 << 18
MAX_MIN_BYTES = 4096

# Only highly repetitive text has longer spans with a single anchor. These are split into multiple pieces.
_WINDOWS_PER_PIECE = 2048

_PIECES_SCHEMA = "doc_id bigint, text_hash bigint, start int, windows int, anchor bigint, sightings int"
_FINDINGS_SCHEMA = "doc_id bigint, text_hash bigint, start int, end int, bucket bigint, strings binary, origins binary"
_RESULT_SCHEMA = "struct<n_bytes: bigint, n_removed: bigint, removed: array<struct<start: bigint, end: bigint>>, kept: binary>"

# Column indices of the arrays that hold window locations within a task.
_HAS_ID, _DOC_ID, _TEXT_HASH, _START, _IS_SINGLE = range(5)


def remove_repeated_strings(
    docs: DataFrame, min_bytes: int = 200, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every substring of at least `min_bytes` UTF-8 bytes that occurs more than once in the corpus.

    Adds `n_bytes`, `n_removed`, `removed` (the merged spans, as end-exclusive byte offsets) and `kept`
    (the remaining bytes, which may include partial characters). All occurrences are removed, including
    overlapping ones and those within one document. Matches never cross document boundaries.
    `shard_bytes` only affects memory usage.

    Null text is treated as empty, and text shorter than `min_bytes` is unchanged. Every row is a document
    regardless of its id, so rows with null ids are included and identical rows are duplicates of each other.
    """
    if not (8 <= min_bytes <= MAX_MIN_BYTES and 0 < shard_bytes <= 4 * SHARD_BYTES):
        raise ValueError(
            f"min_bytes must be 8 to {MAX_MIN_BYTES}, and shard_bytes 1 to {4 * SHARD_BYTES}"
        )
    content = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    spans = _find_repeated_spans(
        docs.select(*row_key(), content.alias("text")), min_bytes, shard_bytes
    )
    doc_spans_df = spans.groupBy(*ROW_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("removed")
    )
    udf_input = F.struct(content.alias("text"), "removed")
    return with_struct_fields(
        join_on_row_key(docs, doc_spans_df, "removed"),
        apply_chunked_udf(docs.sparkSession, _remove_spans, _RESULT_SCHEMA, udf_input),
    )


def _find_repeated_spans(texts: DataFrame, width: int, shard_bytes: int) -> DataFrame:
    """Return possibly overlapping spans that cover exactly the duplicate windows."""
    ship_library(texts.sparkSession)
    shards = _select_candidate_pieces(texts, width, shard_bytes).repartition(
        "anchor", "part"
    )
    search = partial(_search_shards, width=width, shard_bytes=shard_bytes)
    findings = settle(
        shards.sortWithinPartitions("anchor").mapInArrow(search, _FINDINGS_SCHEMA)
    )
    runs = (
        findings.filter("bucket IS NOT NULL")
        .select("bucket", "strings", "origins")
        .repartition("bucket")
    )
    cross_shard_df = runs.sortWithinPartitions("bucket").mapInArrow(
        partial(_merge_buckets, width=width), _FINDINGS_SCHEMA
    )
    return (
        findings.filter("bucket IS NULL")
        .union(cross_shard_df)
        .select(*ROW_KEY, "start", "end")
    )


def _select_candidate_pieces(
    texts: DataFrame, width: int, shard_bytes: int
) -> DataFrame:
    """Return the pieces whose anchor occurs more than once, with their bytes, salt `part` and salt count `parts`."""
    pieces = texts.mapInArrow(partial(_split_into_pieces, width=width), _PIECES_SCHEMA)
    anchor_counts_df = (
        pieces.groupBy("anchor")
        .agg(F.sum("sightings").alias("seen"))
        .filter("seen > 1")
    )
    doc_pieces_df = (
        salted_join_by_counts(
            pieces.drop("sightings"), settle(anchor_counts_df), "anchor", "seen"
        )
        .withColumn("parts", F.ceil(F.col("seen") * 2 * width / shard_bytes))
        .groupBy(*ROW_KEY)
        .agg(
            F.collect_set(F.struct("start", "windows", "anchor", "parts")).alias(
                "pieces"
            )
        )
    )
    exploded_df = join_on_row_key(texts, settle(doc_pieces_df), "pieces").select(
        *ROW_KEY, "text", F.inline("pieces")
    )
    return exploded_df.select(
        *ROW_KEY,
        "start",
        "anchor",
        "parts",
        F.pmod(F.xxhash64(*ROW_KEY, "start"), "parts").alias("part"),
        F.substring("text", F.col("start") + 1, F.col("windows") + (width - 1)).alias(
            "text"
        ),
    )


def _split_into_pieces(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Split texts into pieces by anchor. `sightings` exceeds 1 if a piece may contain duplicates within itself.

    A piece has at most `2 * width * sightings` bytes, so summing `sightings` also bounds the bytes per anchor.
    """
    for chunk in iter_text_chunks(batches, limit=1 << 16):
        content, offsets = concatenate_texts(chunk["text"])
        if len(content) < width:
            continue
        anchors, last_hashes = _compute_window_anchors(content, width)
        stops = np.maximum(offsets[1:] - width + 1, offsets[:-1])
        bounds = np.unique(np.concatenate([find_run_starts(anchors), offsets, stops]))
        n_splits = (np.diff(bounds) - 1) // _WINDOWS_PER_PIECE
        bounds = np.union1d(
            bounds,
            np.repeat(bounds[:-1], n_splits)
            + _WINDOWS_PER_PIECE * concatenate_ranges(np.ones_like(n_splits), n_splits),
        )
        doc_idx = offsets.searchsorted(bounds[:-1], "right") - 1
        is_within_doc = bounds[:-1] < stops[doc_idx]
        starts = bounds[:-1][is_within_doc]
        ends = bounds[1:][is_within_doc]
        doc_idx = doc_idx[is_within_doc]
        # Two windows of a piece can only be equal if the anchor hash re-enters the sliding window between them.
        anchor_entries = np.flatnonzero(last_hashes == anchors)
        has_repeated_anchor = anchor_entries.searchsorted(
            ends
        ) > anchor_entries.searchsorted(starts, "right")
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_idx),
                "text_hash": chunk["text_hash"].take(doc_idx),
                "start": (starts - offsets[doc_idx]).astype(np.int32),
                "windows": (ends - starts).astype(np.int32),
                "anchor": anchors[starts].view(np.int64),
                "sightings": (
                    1 + has_repeated_anchor + (ends - starts) // width
                ).astype(np.int32),
            }
        )


def _compute_window_anchors(
    content: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's minimum substring hash (its anchor) and the hash of its last substring."""
    hashes = eight_byte_words(content)[: len(content) - 7].copy()
    ngram_bytes = 8
    while 2 * ngram_bytes <= width // 3:
        mixed = hashes[:-ngram_bytes] * np.uint64(0x9E3779B97F4A7C15)
        hashes = (mixed ^ (mixed >> 29)) + hashes[ngram_bytes:]
        ngram_bytes = 2 * ngram_bytes
    hashes = splitmix64(hashes)
    return (
        sliding_minima(hashes, width - ngram_bytes + 1),
        hashes[width - ngram_bytes :],
    )


def _search_shards(
    batches: Iterable[pa.RecordBatch], width: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Group anchor-sorted pieces into shards and search each one. Only salted anchors may span multiple shards."""
    pending = []
    for batch in batches:
        pieces = pa.concat_batches([*pending, batch])
        is_salted = pieces["parts"].to_numpy() > 1
        group_starts = find_run_starts(
            pieces["anchor"].to_numpy(), np.cumsum(is_salted)
        )
        group_bytes = np.add.reduceat(
            pc.binary_length(pieces["text"]).to_numpy().astype(np.int64), group_starts
        )
        shard_starts = [
            group_starts[shard.start]
            for shard in chunk_ranges(group_bytes, shard_bytes)
        ]
        for start, end in zip(shard_starts, shard_starts[1:]):
            yield from _search_shard(pieces[start:end], width)
        pending = [pieces[shard_starts[-1] :]]
    for pieces in pending:
        yield from _search_shard(pieces, width)


def _search_shard(pieces: pa.RecordBatch, width: int) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate spans within a shard, followed by the sorted runs for its salted anchors."""
    encoded = pieces["text"].dictionary_encode()
    content, offsets = concatenate_texts(encoded.dictionary)
    piece_text_ids = encoded.indices.to_numpy()
    _, first_piece, text_counts = np.unique(
        piece_text_ids, return_index=True, return_counts=True
    )

    order = build_suffix_array(content)
    window_ids = np.cumsum(build_lcp_array(content, order, width) < width)
    text_ids = np.repeat(np.arange(len(text_counts)), np.diff(offsets))[order]
    is_window = order + width <= offsets[text_ids + 1]
    order = order[is_window]
    text_ids = text_ids[is_window]
    window_ids = window_ids[is_window]
    is_duplicate = np.bincount(window_ids, text_counts[text_ids])[window_ids] > 1

    duplicate_mask = np.zeros(len(content) + 1, bool)
    duplicate_mask[order[is_duplicate] + 1] = True
    starts, stops = (
        np.flatnonzero(duplicate_mask[1:] != duplicate_mask[:-1]).reshape(-1, 2).T
    )
    first_span = starts.searchsorted(offsets)
    spans_per_piece = np.diff(first_span)[piece_text_ids]
    span_idx = concatenate_ranges(first_span[piece_text_ids], spans_per_piece)
    piece_idx = np.repeat(np.arange(len(pieces)), spans_per_piece)
    locations = _places(
        pieces, piece_idx, starts[span_idx] - offsets[piece_text_ids[piece_idx]]
    )
    yield _build_span_batch(locations, (stops - starts)[span_idx] + width - 1)

    distinct = find_run_starts(window_ids)
    distinct = distinct[pieces["parts"].to_numpy()[first_piece[text_ids[distinct]]] > 1]
    if len(distinct):
        piece_idx = first_piece[text_ids[distinct]]
        positions = order[distinct]
        locations = _places(pieces, piece_idx, positions - offsets[text_ids[distinct]])
        locations[:, _IS_SINGLE] = ~is_duplicate[distinct]
        yield from _build_run_batches(
            content,
            positions,
            locations,
            pieces.select(["anchor", "parts"]).take(piece_idx),
            width,
        )


def _build_run_batches(
    content: np.ndarray,
    positions: np.ndarray,
    locations: np.ndarray,
    pieces: pa.RecordBatch,
    width: int,
) -> Iterator[pa.RecordBatch]:
    """Hash-partition the suffix-ordered windows at `positions` into sorted runs, with `parts` buckets per anchor."""
    words = eight_byte_words(content)
    digest = np.zeros(len(positions), np.uint64)
    for offset in (*range(0, width - 8, 8), width - 8):
        digest = splitmix64(digest + words[positions + offset])
    bucket = (
        pieces["anchor"].to_numpy()
        + (digest >> 1).view(np.int64) % pieces["parts"].to_numpy()
    )
    bucket_order = np.argsort(bucket, kind="stable")
    windows = sliding_window_view(content, width)
    runs = np.split(bucket_order, find_run_starts(bucket[bucket_order])[1:])
    for batch_slice in chunk_ranges(np.array([len(run) * width for run in runs])):
        yield _build_findings_batch(
            bucket=pa.array([bucket[run[0]] for run in runs[batch_slice]]),
            strings=pa.array(
                [windows[positions[run]].tobytes() for run in runs[batch_slice]]
            ),
            origins=pa.array([locations[run].tobytes() for run in runs[batch_slice]]),
        )


def _merge_buckets(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Incrementally merge and deduplicate each bucket's runs, similar sizes first, and yield the duplicate spans."""
    rows = (row for batch in batches for row in zip(*batch.columns))
    for _, runs in groupby(rows, lambda row: row[0].as_py()):
        stack, duplicates = [], []
        for _, strings, origins in runs:
            locations = np.frombuffer(origins.as_py(), np.int64).reshape(
                -1, _IS_SINGLE + 1
            )
            stack.append(
                SortedRun(
                    np.frombuffer(strings.as_py(), f"S{width}"),
                    locations[:, _IS_SINGLE] == 1,
                    locations,
                )
            )
            while len(stack) > 1 and len(stack[-2].strings) <= 2 * len(
                stack[-1].strings
            ):
                duplicates.append(_merge_last_two_runs(stack))
        while len(stack) > 1:
            duplicates.append(_merge_last_two_runs(stack))
        if duplicates:
            yield _build_span_batch(np.concatenate(duplicates), width)


def _merge_last_two_runs(stack: list[SortedRun]) -> np.ndarray:
    merged, duplicate_origins = merge_runs(*stack[-2:])
    stack[-2:] = [merged]
    return duplicate_origins


def _places(
    pieces: pa.RecordBatch, piece_idx: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Convert offsets within the given pieces to document locations."""
    locations = np.zeros((len(piece_idx), _IS_SINGLE + 1), np.int64)
    locations[:, _HAS_ID] = (
        pieces["doc_id"].is_valid().to_numpy(zero_copy_only=False)[piece_idx]
    )
    locations[:, _DOC_ID] = pieces["doc_id"].fill_null(0).to_numpy()[piece_idx]
    locations[:, _TEXT_HASH] = pieces["text_hash"].to_numpy()[piece_idx]
    locations[:, _START] = pieces["start"].to_numpy()[piece_idx] + offsets
    return locations


def _build_span_batch(
    locations: np.ndarray, lengths: np.ndarray | int
) -> pa.RecordBatch:
    return _build_findings_batch(
        doc_id=pa.array(locations[:, _DOC_ID], mask=locations[:, _HAS_ID] == 0),
        text_hash=pa.array(locations[:, _TEXT_HASH]),
        start=pa.array(locations[:, _START], pa.int32()),
        end=pa.array(locations[:, _START] + lengths, pa.int32()),
    )


def _build_findings_batch(**columns: pa.Array) -> pa.RecordBatch:
    """Build a _FINDINGS_SCHEMA batch of either spans or sorted runs, filling the missing columns with nulls."""
    types = {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
    }
    types |= {"bucket": pa.int64(), "strings": pa.binary(), "origins": pa.binary()}
    n_rows = len(next(iter(columns.values())))
    return pa.record_batch(
        {
            name: columns.get(name, pa.nulls(n_rows, dtype))
            for name, dtype in types.items()
        }
    )


def _remove_spans(chunk: pa.StructArray) -> list[dict]:
    """Merge each text's overlapping or adjacent spans and remove the bytes they cover."""
    results = []
    for text, spans in zip(
        chunk.field("text").to_pylist(), chunk.field("removed").to_pylist()
    ):
        merged = []
        for start, end in sorted((span["start"], span["end"]) for span in spans or ()):
            if merged and start <= merged[-1][1]:
                merged[-1] = (merged[-1][0], max(merged[-1][1], end))
            else:
                merged.append((start, end))
        bounds = [0, *(offset for span in merged for offset in span), len(text)]
        deduped = b"".join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
        results.append(
            {
                "n_bytes": len(text),
                "n_removed": len(text) - len(deduped),
                "removed": merged,
                "kept": deduped,
            }
        )
    return results
