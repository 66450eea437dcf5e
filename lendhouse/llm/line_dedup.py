"""Deduplicate lines or paragraphs across a corpus, keeping the first occurrence of each.

Comparing whole lines misses a duplicate passage embedded in an otherwise unique line. Texts are therefore
also split into overlapping word spans at content-defined boundaries, and those spans are hashed, ranked
and removed in the same way as lines.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Iterator
from enum import Enum
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendhouse.llm.frames import (
    ROW_KEY,
    salted_join_by_counts,
    row_key,
    settle,
    sanitized_text,
    with_struct_fields,
    join_on_row_key,
)
from lendhouse.llm.words import find_words, hash_shingles
from lendhouse.llm.workers import (
    apply_chunked_udf,
    concatenate_ranges,
    find_run_starts,
    ship_library,
    sliding_minima,
    iter_text_chunks,
)

_UNITS_SCHEMA = "text_hash bigint, doc_id bigint, priority bigint, start int, end int, digest binary"
_RESULT_SCHEMA = """struct<
    n_spans: bigint, n_removed_chars: bigint, kept_text: string,
    removed: array<struct<start: int, end: int, first_doc_id: bigint, first_start: int>>
>"""


class DedupUnit(Enum):
    """The unit of deduplication. Each value is a regex for the trailing delimiter, which is removed with the unit."""

    LINE = r"\n"
    PARAGRAPH = r"\n(?:[^\S\n]*+\n)++"


def remove_repeated_units(
    docs: DataFrame,
    unit: DedupUnit = DedupUnit.LINE,
    min_chars: int = 30,
    passage_words: int | None = 50,
    priority: Column | None = None,
) -> DataFrame:
    """Remove every unit that has an earlier occurrence, in the same document or any other.

    Units are compared by a 128-bit digest of their `normalize`d form. Units shorter than `min_chars`
    normalized characters are skipped because they match by chance. A duplicate passage of `passage_words`
    words is detected at any position, ignoring spacing and ASCII case. Fewer than half that many words may
    remain at either end, and passages only half that long are never removed. Pass None to disable passage
    detection. Occurrences are ranked by the integer `priority`, if given, then by `doc_id` (both ascending,
    nulls last), and then by offset.

    Adds `kept_text`, `n_spans`, `n_removed_chars` and `removed`. Each span in `removed` has a `start` and an
    exclusive `end` as character offsets into the original text, and a `first_doc_id` and `first_start` that
    locate the retained copy of its beginning. Overlapping units are merged into one span. Null text is
    treated as empty. Different texts with the same id are ranked by text hash. Duplicate rows count as one
    document and all get the same result.
    """
    if min_chars < 1 or (passage_words is not None and passage_words < 4):
        raise ValueError("min_chars must be at least 1, and passage_words at least 4")
    ship_library(docs.sparkSession)
    priority_col = (
        (F.lit(0) if priority is None else priority).cast("long").alias("priority")
    )
    compute_digests = partial(
        _digest_units, unit=unit, min_chars=min_chars, passage_words=passage_words
    )
    units = settle(
        docs.select(
            *row_key(), priority_col, sanitized_text().alias("text")
        ).mapInArrow(compute_digests, _UNITS_SCHEMA)
    )

    nulls_last_keys = [
        F.isnull("priority").alias("unranked"),
        "priority",
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
    ]
    sort_key = F.struct(*nulls_last_keys, "text_hash", "start", "end")
    duplicate_groups = (
        units.groupBy("digest")
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("seen"))
        .filter("seen > 1")
    )
    span_key = (*ROW_KEY, "start", "end")
    first_occurrences = settle(
        duplicate_groups.select(
            "digest",
            "seen",
            *(F.col("first")[name].alias(f"first_{name}") for name in span_key),
        )
    )
    duplicates = salted_join_by_counts(
        units.select(F.hash(*span_key).alias("salt"), *span_key, "digest"),
        first_occurrences,
        "digest",
        "seen",
    ).filter(
        "NOT (doc_id <=> first_doc_id AND text_hash = first_text_hash AND start < first_end)"
    )
    spans = F.collect_set(
        F.struct("start", "end", "first_doc_id", "first_start")
    ).alias("removed")
    docs_with_spans = join_on_row_key(
        docs, settle(duplicates.groupBy(*ROW_KEY).agg(spans)), "removed"
    )
    dedup_result = apply_chunked_udf(
        docs.sparkSession,
        _remove_spans,
        _RESULT_SCHEMA,
        F.struct(sanitized_text().alias("text"), "removed"),
    )
    return with_struct_fields(docs_with_spans, dedup_result)


def normalize(unit: str) -> str:
    """Apply Unicode NFKC normalization and case folding, and collapse whitespace to single spaces."""
    return " ".join(unicodedata.normalize("NFKC", unit).casefold().split())


def _digest_units(
    batches: Iterable[pa.RecordBatch],
    unit: DedupUnit,
    min_chars: int,
    passage_words: int | None,
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        fingerprints = list(_digest_whole_units(chunk["text"], unit, min_chars))
        if passage_words:
            fingerprints += _winnow_passages(chunk["text"], passage_words)
        if fingerprints:
            row_indices, starts, ends, digests = zip(*fingerprints)
            doc_metadata = chunk.select(["text_hash", "doc_id", "priority"]).take(
                list(row_indices)
            )
            spans = {
                "start": pa.array(starts, pa.int32()),
                "end": pa.array(ends, pa.int32()),
            }
            yield pa.record_batch(
                {
                    **dict(zip(doc_metadata.column_names, doc_metadata.columns)),
                    **spans,
                    "digest": list(digests),
                }
            )


def _digest_whole_units(
    texts: pa.Array, unit: DedupUnit, min_chars: int
) -> Iterator[tuple[int, int, int, bytes]]:
    """Yield (row index, start, end, digest) for each unit with at least `min_chars` normalized characters."""
    delimiter = re.compile(unit.value)
    for row_index, text in enumerate(texts.to_pylist()):
        for start, end in pairwise(
            [0, *(match.end() for match in delimiter.finditer(text)), len(text)]
        ):
            if len(normalized := normalize(text[start:end])) >= min_chars:
                yield row_index, start, end, xxhash.xxh3_128_digest(normalized.encode())


def _winnow_passages(
    texts: pa.Array, passage_words: int
) -> Iterator[tuple[int, int, int, bytes]]:
    """Return (row index, start, end, digest) for spans covering just over half of each `passage_words` window.

    Each span starts at the minimum hash in the first half of its window (Schleimer et al., "Winnowing", 2003).
    Identical windows therefore select identical spans, and adjacent windows usually select the same one.
    """
    words = find_words(texts)
    span_length = passage_words // 2 + 1
    window_starts = concatenate_ranges(
        words.bounds[:-1], np.maximum(np.diff(words.bounds) - passage_words + 1, 0)
    )
    shingle_hashes = hash_shingles(words.hashes, 3)
    hashes_with_positions = shingle_hashes << 32 | np.arange(
        len(shingle_hashes), dtype=np.uint64
    )
    window_minima = sliding_minima(
        hashes_with_positions, passage_words - span_length + 1
    )[window_starts]
    first_words = window_minima[find_run_starts(window_minima)].astype(np.uint32)
    row_indices = words.bounds.searchsorted(first_words, "right") - 1
    byte_offsets = np.stack(
        [
            words.origins[row_indices],
            words.starts[first_words],
            words.ends[first_words + span_length - 1],
        ]
    )
    text_starts, starts, ends = byte_offsets - np.flatnonzero(
        words.content & 0xC0 == 0x80
    ).searchsorted(byte_offsets)
    digests = (
        xxhash.xxh3_128_digest(words.hashes[first_word : first_word + span_length])
        for first_word in first_words.tolist()
    )
    return zip(
        row_indices.tolist(),
        (starts - text_starts).tolist(),
        (ends - text_starts).tolist(),
        digests,
    )


def _remove_spans(chunk: pa.StructArray) -> list[tuple]:
    """Merge each text's overlapping spans and remove them from the text."""
    results = []
    for text, spans in zip(
        chunk.field("text").to_pylist(), chunk.field("removed").to_pylist()
    ):
        merged_spans = []
        for span in sorted(
            spans or (),
            key=lambda span: (span["start"], -span["end"], span["first_start"]),
        ):
            if merged_spans and span["start"] < merged_spans[-1]["end"]:
                merged_spans[-1]["end"] = max(merged_spans[-1]["end"], span["end"])
            else:
                merged_spans.append(span)
        boundaries = [
            0,
            *(span[key] for span in merged_spans for key in ("start", "end")),
            len(text),
        ]
        kept_text = "".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        results.append(
            (len(merged_spans), len(text) - len(kept_text), kept_text, merged_spans)
        )
    return results
