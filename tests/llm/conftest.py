"""One local Spark session for the tests of the corpus operators."""

from __future__ import annotations

import tempfile

import pytest

from salesmart.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "corpus-tests", {"spark.sql.shuffle.partitions": "4"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and session.sparkContext.getCheckpointDir() is None:
        folder = tempfile.mkdtemp(prefix="corpus-checkpoints-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Made-up texts: nulls, blanks, ties, copies, near copies, a long one."""
    words = [f"w{i * 7919 % 997}" for i in range(400)]
    body = " ".join(words)
    return [None, "", " \t\n", "one", "One two", body, body, body + " more", "x " + " ".join(words[50:120]),
            "a a a a a a a a a a a a a a a a a a a a a a", "line one\nline one\nother\n", " ".join(words * 20),
            "é ñ ß | ## done.", "\x1cnot\x1ca\x0bbreak\x0c"]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with ids out of order, a repeated row, a row without id, and clashing extra columns."""
    rows = [(100 - i, t, f"s{i % 3}" if i % 4 else None, i, "x") for i, t in enumerate(texts)]
    rows += [rows[5], (None, texts[5], "s1", 1, "y")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, block int, bits string")


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
