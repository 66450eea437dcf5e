"""PII detection and redaction using regex patterns, plus a tagger for entities that the patterns miss."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendhouse.llm.frames import sanitized_text
from lendhouse.llm.pii_patterns import Span, find_pattern_spans
from lendhouse.llm.pii_tagger import TRIGGER, Tagger
from lendhouse.llm.workers import apply_chunked_udf


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add `pii_spans`: the `kind` and character offsets (`start`, exclusive `end`) of each PII match in the full text.

    Includes every `find_pattern_spans` match, even where different kinds overlap. Tagger entities are added with
    their own kinds unless a pattern match fully contains them. Spans are sorted by start, with pattern matches
    first on ties. Null or empty text has no spans. Rows are scanned independently, so duplicate rows and null
    ids do not affect the result.
    """
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)
    return_type = "array<struct<kind: string, start: int, end: int>>"
    spans = apply_chunked_udf(
        docs.sparkSession,
        lambda texts: _find_spans_in_texts(texts, broadcast_tagger.value),
        return_type,
        sanitized_text(),
    )
    return docs.withColumn("pii_spans", spans)


def redact_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each span that `find_personal_data` detects in `text` with a placeholder for its kind, such as [EMAIL].

    Overlapping spans are merged into one placeholder that uses the first span's kind. Null text and text with
    no matches are left unchanged.
    """
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)

    def redact(texts: pa.Array) -> list[str | None]:
        spans_by_text = _find_spans_in_texts(texts, broadcast_tagger.value)
        return [
            _mask_spans(text.as_py(), spans) if spans else None
            for text, spans in zip(texts, spans_by_text)
        ]

    return docs.withColumn(
        "text",
        F.coalesce(
            apply_chunked_udf(docs.sparkSession, redact, "string", sanitized_text()),
            "text",
        ),
    )


def _find_spans_in_texts(texts: pa.Array, tagger: Tagger) -> list[list[Span]]:
    has_trigger = pc.match_substring_regex(texts, TRIGGER).to_pylist()
    return [
        _find_all_spans(text.as_py(), tagger) if is_candidate else []
        for text, is_candidate in zip(texts, has_trigger)
    ]


def _find_all_spans(text: str, tagger: Tagger) -> list[Span]:
    pattern_spans = find_pattern_spans(text)
    starts = [span.start for span in pattern_spans]
    max_ends = [0, *accumulate((span.end for span in pattern_spans), max)]
    tagger_spans = [
        span
        for span in tagger.spans(text)
        if span.end > max_ends[bisect_right(starts, span.start)]
    ]
    return sorted(pattern_spans + tagger_spans, key=lambda span: span.start)


def _mask_spans(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
