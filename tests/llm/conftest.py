import base64
import os
from pathlib import Path

import pytest
import tiktoken

from lendhouse.llm.bpe import DEFAULT_RANKS_FILE, SPLIT_PATTERN, Tokenizer


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file()


@pytest.fixture(scope="session")
def library_encoding():
    """Return a reference tiktoken encoding with the same vocabulary as `tokenizer`."""
    lines = (
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
