"""Small made-up documents for the corpus operators, odd ones included."""

from __future__ import annotations

import random

import pytest


def prose(seed: int, words: int, vocabulary: int = 400) -> str:
    """Made-up sentences that differ by seed."""
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}é" if draw.random() < 0.2 else f"word{draw.randrange(vocabulary)}" for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None]]:
    """(doc_id, text): copies, near copies, shared lines and passages, nulls and repeated rows."""
    base, other = prose(1, 120), prose(2, 90)
    shared = prose(3, 20)
    return [
        (1, base),
        (2, base),
        (3, base.replace("word7", "word8")),
        (4, f"{other}\n  A shared LINE of text \n{shared}"),
        (5, f"a shared line of text\n{prose(4, 60)} {shared} {prose(5, 30)}"),
        (6, f"A shared line of text\t\nA shared line of text\nshort\n\nshort\n{prose(6, 55)}"),
        (7, ""),
        (8, None),
        (8, None),
        (9, "one two"),
        (9, "one two"),
        (9, shared),
        (None, shared),
        (None, f"a shared line of text\n{base}"),
        (10, " \n\t "),
        (11, " ".join(["again"] * 3000)),
        (12, f"Überall  zwei   Leerzeichen \n und <|endoftext|> {prose(7, 40)}"),
    ]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as a table whose other columns bear names that operators use themselves."""
    rows = [(doc_id, text, "xx", doc_id, "a") for doc_id, text in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, high long, part string")


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)
