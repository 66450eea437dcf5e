"""Byte-level BPE encoding and decoding using a published table of merge ranks."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendhouse.llm.frames import sanitized_text, with_struct_fields
from lendhouse.llm.merge_tree import MergeForest, merge_piece
from lendhouse.llm.workers import apply_chunked_udf

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern for the default vocabulary: contractions, letters, digits, symbols and whitespace.
# Whether recently added characters count as letters depends on the `regex` package's Unicode version.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Pieces are deduplicated within a chunk, so larger chunks need fewer merges per byte.
CHUNK_BYTES = 1 << 22

# Batch size limits: smaller batches are faster to merge piece by piece, and larger ones exceed the CPU cache.
_MIN_FOREST_SIZE = 16
_LEAVES_PER_FOREST = 1 << 17


class Tokenizer:
    """A BPE tokenizer whose token IDs are also merge ranks. It has a fixed size, so it can be broadcast."""

    def __init__(
        self, ranks: Mapping[bytes, int], split_pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )
        self._splitter = regex.compile(split_pattern)
        self._ranks = dict(ranks)
        self._forest = MergeForest(ranks)
        self.token_bytes = pc.binary_length(self._tokens).fill_null(0).to_numpy()

    @classmethod
    def from_file(
        cls, path: str | None = None, split_pattern: str = SPLIT_PATTERN
    ) -> Tokenizer:
        """Load a file with one base64 token and rank per line. Defaults to DEFAULT_RANKS_FILE in $TOKENIZER_DIR."""
        ranks_file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
        )
        entries = (
            line.split()
            for line in ranks_file.read_bytes().splitlines()
            if line.strip()
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries},
            split_pattern,
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token IDs. No string is treated as a special token."""
        text_pieces = [
            pa.array(self._splitter.findall(text, concurrent=False), pa.binary())
            for text in texts.to_pylist()
        ]
        pieces = (
            pa.chunked_array(text_pieces, pa.binary())
            .combine_chunks()
            .dictionary_encode()
        )
        ids = self._ids_of(pieces.dictionary).take(pieces.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.cumsum([0, *map(len, text_pieces)])), ids.values
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to bytes, or to null if it contains a null or unknown ID."""
        ids = id_lists.flatten()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens))),
            ids,
            None,
        )
        offsets = pc.subtract(id_lists.offsets, id_lists.offsets[0])
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._tokens.take(valid_ids)), b""
        )

    def _ids_of(self, pieces: pa.Array) -> pa.ListArray:
        """Return token IDs per piece, looking up exact vocabulary matches and merging the rest by tree height."""
        vocab_ids = pc.index_in(pieces, self._tokens)
        heights = np.frexp(
            pc.if_else(vocab_ids.is_null(), pc.binary_length(pieces), 0).to_numpy()
        )[1]
        matched_ids = vocab_ids.drop_null()
        id_batches = [
            pa.ListArray.from_arrays(
                np.arange(len(matched_ids) + 1, dtype=np.int32), matched_ids
            )
        ]
        for height in np.unique(heights[heights > 0]).tolist():
            id_batches.extend(self._merged(pieces.filter(heights == height), height))
        return pa.concat_arrays(id_batches).take(
            np.argsort(np.argsort(heights, kind="stable"))
        )

    def _merged(self, pieces: pa.Array, height: int) -> Iterator[pa.ListArray]:
        batch_size = max(_LEAVES_PER_FOREST >> height, 1)
        for batch in (
            pieces[start : start + batch_size]
            for start in range(0, len(pieces), batch_size)
        ):
            if len(batch) >= _MIN_FOREST_SIZE:
                yield self._forest.merge(batch, height)
            else:
                yield pa.array(
                    [merge_piece(piece, self._ranks) for piece in batch.to_pylist()],
                    pa.list_(pa.int32()),
                )


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize each document without truncation, adding `token_ids` and `n_tokens` columns.

    Rows are encoded independently without a shuffle, so duplicate rows and null IDs do not affect the result.
    Null or empty text produces no tokens. There is no limit on text or word length.
    """
    spark = docs.sparkSession
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer)
    token_ids = apply_chunked_udf(
        spark,
        lambda texts: tokenizer_bc.value.encode(texts),
        "array<int>",
        sanitized_text(),
        CHUNK_BYTES,
    )
    return docs.withColumn("token_ids", token_ids).withColumn(
        "n_tokens", F.size("token_ids").cast("long")
    )


def decode(
    spark: SparkSession, tokenizer: Tokenizer, token_ids: Column | str
) -> Column:
    """Decode each list of token IDs to bytes, which may end with an incomplete UTF-8 sequence.

    A null list is treated as empty. A list containing a null or unknown ID decodes to null.
    """
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer)
    ids_or_empty = F.coalesce(token_ids, F.array().cast("array<int>"))
    return apply_chunked_udf(
        spark,
        lambda id_lists: tokenizer_bc.value.decode(id_lists),
        "binary",
        ids_or_empty,
    )


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode and decode each document in the same Python worker to validate a vocabulary against a corpus.

    Adds `n_tokens`, `packed_ids` (the IDs as little-endian unsigned 32-bit integers) and the `decoded` bytes.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        id_lists = tokenizer_bc.value.encode(texts)
        columns = {
            "n_tokens": id_lists.value_lengths(),
            "packed_ids": [
                ids.values.to_numpy().astype("<u4").tobytes() for ids in id_lists
            ],
            "decoded": tokenizer_bc.value.decode(id_lists),
        }
        return pa.record_batch(columns).to_struct_array()

    return_type = "struct<n_tokens: bigint, packed_ids: binary, decoded: binary>"
    return with_struct_fields(
        docs,
        apply_chunked_udf(
            docs.sparkSession,
            encode_and_decode,
            return_type,
            sanitized_text(),
            CHUNK_BYTES,
        ),
    )
