"""Small tables for the corpus operators; all texts and secrets in these tests are made up."""

from __future__ import annotations

import os

import pytest

DOCUMENTS = "doc_id long, text string, source string, size string, bands int"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Nulls, empty and long texts, ties, repeated rows and columns named like the operators' own."""
    long = " ".join(f"word{i % 977}x{i % 13}" for i in range(30_000))
    texts = [
        (1, "The quick brown fox jumps over the lazy dog near the river bank\nshared line of some length"),
        (2, "the QUICK brown fox jumps over the lazy dog near the river bank\n  Shared line of some length\t"),
        (3, None),
        (4, ""),
        (5, " \n\t "),
        (6, long),
        (7, long + " end"),
        (8, "one two"),
        (9, "One two"),
        (10, "Ünïcode ▁ 中文 \x00 😀 text\n\nwith blank lines\n"),
        (10, "Ünïcode ▁ 中文 \x00 😀 text\n\nwith blank lines\n"),
        (11, "another text under one id"),
        (11, "a different text under the same id"),
        (None, "one two"),
        (None, None),
    ]
    sources = ["b", None, "a", "b"]
    return spark.createDataFrame([(i, t, sources[n % 4], "big", n) for n, (i, t) in enumerate(texts)], DOCUMENTS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
