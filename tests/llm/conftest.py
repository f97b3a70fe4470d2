"""Fixtures of the text operators' tests: vocabulary files and a table of odd rows."""

from __future__ import annotations

import os

import pytest

# Made up for the tests: rows that real corpora hold now and then.
ODD = [
    (1, None), (2, ""), (3, " "), (4, "\n\n"), (5, "one"), (6, "one"), (7, "Ünïcode  ▁ \t 門 🎉 é \x1c x"),
    (8, "a b c d e f g " * 700), (8, "a b c d e f g " * 700), (9, "x" * 9000), (10, "<|endoftext|> it's I'm"),
    (None, "no id"), (12, "Straße straße STRASSE"), (13, "0.5 km 17 m/s"),
]


@pytest.fixture(scope="session")
def tokenizers() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.fail("set TOKENIZER_DIR to the folder holding the vocabulary files")
    return folder


@pytest.fixture(scope="session")
def odd(spark):
    """Odd rows with further columns whose names the operators use themselves."""
    rows = [(i, t, "src", 0.5, 7, "x") for i, t in ODD]
    return spark.createDataFrame(
        rows, "doc_id long, text string, source string, score double, shard int, label string").repartition(3)
