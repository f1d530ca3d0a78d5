"""Fixtures for the corpus operator tests."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ringback.llm.tokens import DEFAULT_TOKENIZER, EOS_TOKEN_ID, Encoder


@pytest.fixture(scope="session")
def encoder(spark: SparkSession) -> Encoder:
    return Encoder(spark)


@pytest.fixture(scope="session")
def plain_ids() -> Callable[[str | None], list[int]]:
    """Return a reference encoder that calls the tokenizer directly and appends the EOS token ID."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        EOS_TOKEN_ID,
    ]
