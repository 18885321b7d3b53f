"""Odd rows that every corpus operator must take: nulls, empty and long texts, repeated rows, clashing columns."""

from __future__ import annotations

import os

import pytest

# Made-up texts; the values that look private are invented.
LONG = " ".join(f"word{i % 977} other{i}" for i in range(6000))
PROSE = " ".join(f"term{i}" for i in range(60))
TEXTS = [PROSE, PROSE + " end", None, "", "  \n\t ", "one two", LONG, "Grüße, 世界! a b  c\n\n x", PROSE.upper(), "call +1 (377) 555-7713 now"]
CLASHES = ["id", "n", "leaf", "row", "words", "piece", "length", "rank", "bucket", "label"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(i, text, None if i % 3 else "s", "en") for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, source string, lang string")
    return docs.selectExpr("*", *[f"'x' AS {name}" for name in CLASHES])


@pytest.fixture(scope="session")
def ranks():
    from airlens.llm.bpe import read_ranks

    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
