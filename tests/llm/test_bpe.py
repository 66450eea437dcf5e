import hashlib
import struct
import sys
import unicodedata
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendhouse.llm import bpe, queries
from lendhouse.llm.frames import read_table
from lendhouse.llm.merge_tree import MergeForest, merge_piece
from tests.llm.corpus import EDGE_CASE_TEXTS, by_id, documents, words
from tests.support.frames import create_df, collect_sorted_rows

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}
PIECES = st.text("ab", min_size=1, max_size=31).map(str.encode)


def naive_bpe_merge(piece, ranks):
    parts = [bytes([byte]) for byte in piece]
    while pairs := [
        (ranks[a + b], index)
        for index, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        index = min(pairs)[1]
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return [ranks[part] for part in parts]


@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.lists(PIECES, min_size=1),
)
def test_merge_trees_match_naive_bpe_merge(tokens, pieces):
    ranks = SINGLE_BYTES | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    expected = [naive_bpe_merge(piece, ranks) for piece in pieces]
    assert [merge_piece(piece, ranks) for piece in pieces] == expected
    assert MergeForest(ranks).merge(pa.array(pieces), height=5).to_pylist() == expected


@settings(deadline=None)
@given(
    st.text(
        st.characters(exclude_categories=("Cs", "Cn")) | st.sampled_from(" \n\t's1a")
    )
)
def test_token_ids_match_tiktoken(tokenizer, library_encoding, text):
    assert tokenizer.encode(pa.array([text])).to_pylist() == [
        library_encoding.encode_ordinary(text)
    ]


def test_pretokenization_matches_tiktoken_for_all_assigned_characters(
    tokenizer, library_encoding
):
    characters = (
        c
        for c in map(chr, range(sys.maxunicode + 1))
        if unicodedata.category(c) not in ("Cs", "Co", "Cn")
    )
    text = "".join(f"{character}'s" for character in characters)
    assert tokenizer.encode(pa.array([text])).to_pylist() == [
        library_encoding.encode_ordinary(text)
    ]


def test_edge_case_and_long_texts_round_trip(spark, tokenizer, library_encoding):
    long_word = "".join(words(Random(1), 8000))
    texts = [*EDGE_CASE_TEXTS, "<|endoftext|> isn't special", long_word, "same", "same"]
    encoded_df = bpe.encode(documents(spark, texts), tokenizer)
    rows = by_id(
        encoded_df.withColumn("decoded", bpe.decode(spark, tokenizer, "token_ids"))
    )
    assert [row["token_ids"] for row in rows] == [
        library_encoding.encode_ordinary(text or "") for text in texts
    ]
    assert [row["decoded"] for row in rows] == [(text or "").encode() for text in texts]
    assert all(row["n_tokens"] == len(row["token_ids"]) for row in rows)


def test_decode_returns_null_for_unknown_ids_and_empty_bytes_for_null_array(
    spark, tokenizer
):
    token_ids_df = create_df(
        spark,
        "n int, ids array<int>",
        enumerate([None, [], [64, 65], [64, None], [-1], [10**6]]),
    )
    decoded_df = token_ids_df.select("n", bpe.decode(spark, tokenizer, "ids"))
    assert [content for _, content in collect_sorted_rows(decoded_df)] == [
        b"",
        b"",
        b"ab",
        None,
        None,
        None,
    ]


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Tokenizer({b"a": 0})


def test_round_trip_query_hashes_token_ids_and_text(spark, tiny_dir, library_encoding):
    docs = by_id(read_table(spark, tiny_dir, "documents"))
    for doc, row in zip(
        docs, by_id(queries.bpe_round_trip(spark, tiny_dir)), strict=True
    ):
        ids = library_encoding.encode_ordinary(doc["text"])
        packed = struct.pack(f"<{len(ids)}I", *ids)
        digests = [
            hashlib.sha256(raw).hexdigest() for raw in (packed, doc["text"].encode())
        ]
        assert list(row.values()) == [doc["doc_id"], len(ids), *digests]
