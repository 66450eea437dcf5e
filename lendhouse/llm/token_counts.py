"""Token counts for each field or section of a document.

Encoding sections separately would miscount, because a token can cross a section boundary. Instead, the
whole document is encoded once, each token is mapped back to its character span, and the token spans are
joined to the section spans. The section counts therefore sum to the document's token count.
"""

from __future__ import annotations

from collections.abc import Iterator
from enum import Enum

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendhouse.llm.bpe import CHUNK_BYTES, Tokenizer
from lendhouse.llm.frames import sanitized_text, with_struct_fields
from lendhouse.llm.workers import apply_chunked_udf, concatenate_ranges, find_run_starts

_COUNTS_SCHEMA = """struct<
    n_tokens: bigint, n_crossing: bigint, sections: array<struct<start: bigint, end: bigint, n_tokens: bigint>>
>"""


class BoundaryPolicy(Enum):
    """Policy for assigning a token that spans multiple sections."""

    FIRST = "the one with its first character"
    LAST = "the one with its last character"
    LARGEST_OVERLAP = (
        "the one with most of its characters, and of several such the first"
    )


def paragraphs() -> Column:
    """Split `text` into one section per line, keeping trailing line breaks."""
    return F.regexp_extract_all(sanitized_text(), F.lit(r"[^\n]+\n*|\n+"), 0)


def sentences() -> Column:
    """Split `text` into one section per sentence or line, keeping trailing whitespace."""
    return F.filter(
        F.split(sanitized_text(), r"(?<=[.!?] |\n)(?=\S)"),
        lambda section: section != "",
    )


def fields(*columns: str, separator: str = "\n") -> Column:
    """Build one section per column, appending `separator` to each non-null column except the last."""
    *leading, last = (F.col(column).cast("string") for column in columns)
    return F.array(*(F.concat(field, F.lit(separator)) for field in leading), last)


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    sections: Column,
    policy: BoundaryPolicy = BoundaryPolicy.LARGEST_OVERLAP,
) -> DataFrame:
    """Count the tokens in the document formed by concatenating the string array `sections`.

    Adds `n_tokens`, `n_crossing` (tokens that cross a section boundary) and `sections`, which holds each
    section's `start` and exclusive `end` character offsets and its `n_tokens`. A token containing only some
    bytes of a character is treated as covering it. Null and empty sections have zero tokens, and a null array
    has no sections. Each row is counted independently and in full, so duplicates and null ids have no effect.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def count_chunk(chunk: pa.StructArray) -> list[dict]:
        spans = iter_token_offsets(broadcast_tokenizer.value, chunk.field("text"))
        lengths = chunk.field("lengths").to_pylist()
        return [
            _assign_tokens_to_sections(starts, ends, sizes, policy)
            for (starts, ends), sizes in zip(spans, lengths)
        ]

    def build_document(parts: Column) -> Column:
        return F.struct(
            F.array_join(parts, "").alias("text"),
            F.transform(parts, F.char_length).alias("lengths"),
        )

    sections_or_empty = F.coalesce(sections, F.array().cast("array<string>"))
    parts = F.transform(
        sections_or_empty, lambda part: F.make_valid_utf8(F.coalesce(part, F.lit("")))
    )
    # Bind the sections to a lambda argument so the text is split only once for both uses.
    document = F.transform(F.array(parts), build_document)[0]
    return with_struct_fields(
        docs,
        apply_chunked_udf(
            docs.sparkSession, count_chunk, _COUNTS_SCHEMA, document, CHUNK_BYTES
        ),
    )


def iter_token_offsets(
    tokenizer: Tokenizer, texts: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the start and end character offsets of the tokens in each text."""
    for text, token_ids in zip(texts, tokenizer.encode(texts)):
        byte_lengths = tokenizer.token_bytes[token_ids.values.to_numpy()]
        byte_ends = np.cumsum(byte_lengths)
        cumulative_chars = np.cumsum(
            np.frombuffer(text.as_buffer(), np.uint8) & 0xC0 != 0x80, dtype=np.int32
        )
        yield cumulative_chars[byte_ends - byte_lengths] - 1, cumulative_chars[
            byte_ends - 1
        ]


def _assign_tokens_to_sections(
    starts: np.ndarray, ends: np.ndarray, lengths: list[int], policy: BoundaryPolicy
) -> dict:
    bounds = np.cumsum([0, *lengths])
    first_section = bounds[1:].searchsorted(starts, "right")
    last_section = bounds[1:].searchsorted(ends, "left")
    crossing_tokens = np.flatnonzero(first_section != last_section)
    assignments = last_section if policy is BoundaryPolicy.LAST else first_section
    if policy is BoundaryPolicy.LARGEST_OVERLAP and len(crossing_tokens):
        num_spanned = last_section[crossing_tokens] - first_section[crossing_tokens] + 1
        token = np.repeat(crossing_tokens, num_spanned)
        section = concatenate_ranges(first_section[crossing_tokens], num_spanned)
        overlap = np.minimum(ends[token], bounds[section + 1]) - np.maximum(
            starts[token], bounds[section]
        )
        assignments[crossing_tokens] = section[
            np.lexsort((-overlap, token))[find_run_starts(token)]
        ]
    counts = np.bincount(assignments, minlength=len(lengths)).tolist()
    offsets = bounds.tolist()
    return {
        "n_tokens": len(starts),
        "n_crossing": len(crossing_tokens),
        "sections": list(zip(offsets, offsets[1:], counts)),
    }
