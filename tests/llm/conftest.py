"""Texts for the corpus operators: a table's own, and odd ones made up for the tests."""

from __future__ import annotations

import os

import pytest

PROSE = "the quick brown fox jumps over the lazy dog while seven grey cats sleep under an old wooden bridge near the river"

# Made up: null, empty, blank, short, repeated, non-Latin, and text that looks like control strings.
ODD_TEXTS = [
    None,
    "",
    " \t\n",
    "word",
    "Word",
    "one two three four",
    PROSE,
    PROSE,
    PROSE.upper(),
    PROSE + " again",
    "a b " + PROSE + " and then something else entirely follows here",
    " ".join(["same"] * 400),
    "漢字 かな 😀  non breaking <|endoftext|> ### </turn> \\### tail\\",
    "1234 5678 !!! ???",
    " ".join(f"w{i}" for i in range(30_000)),
    "café naïve coöperate Σίσυφος Ёлка",
]


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts under ids of which one is null, with extra columns named like operators' own."""
    rows = [(None if i == 6 else 10 * i, text, "x", None if i % 3 else f"s{i % 4}", 1, "y") for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, source string, n long, size string").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")


@pytest.fixture(scope="session")
def documents(spark, data_dir):
    """Real-sized texts with copies, near copies and shared passages, some of them null."""
    return spark.read.parquet(os.path.join(data_dir, "odd", "documents.parquet")).repartition(5)


@pytest.fixture(scope="session")
def document_texts(documents) -> dict[int, str | None]:
    return {r.doc_id: r.text for r in documents.select("doc_id", "text").collect()}
