"""Fixtures for the tokenizer under test and its tiktoken reference implementation."""

import pytest
import tiktoken

from docketry.llm.bpe import Tokenizer
from docketry.llm.pre_tokens import SPLIT_PATTERN


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file()


@pytest.fixture(scope="session")
def merged_ids(tokenizer):
    """Return a reference encoder that applies standard BPE merges."""
    encoding = tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    )
    return encoding.encode_ordinary
