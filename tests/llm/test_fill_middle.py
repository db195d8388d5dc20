"""Cuts, forms and the way back, against a plain version in Python."""

from __future__ import annotations

import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from voyage.llm import fill_middle


def plain(key: int | None, text: str | None) -> tuple:
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    if h4 % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


@given(st.text(max_size=300) | st.text("aé漢🙂", max_size=2000))
@settings(max_examples=200, deadline=None)
def test_index_finds_every_character(text):
    index = fill_middle.RankIndex(np.frombuffer(text.encode(), np.uint8))
    offsets = np.cumsum([0, *(len(c.encode()) for c in text)])
    assert index.offsets(np.arange(len(text) + 1)).tolist() == offsets.tolist()
    assert index.ranks(offsets).tolist() == list(range(len(text) + 1))


def test_straight_text_takes_one_segment_for_each_block():
    data = np.frombuffer(b"abc " * 1_000_000, np.uint8)
    index = fill_middle.RankIndex(data)
    assert len(index.first) == -(-len(data) // fill_middle.BLOCK_BYTES) and not index.residual.any()


#: Made-up texts, some of which hold markers, parts of markers or nothing.
TEXTS = [None, "", "x", "two words", "has <S> inside", "<P", "<S<M<P" * 3, "M>S>P>" * 5, "Ünï漢字🙂\n\x00 " * 40, "a" * 5000 + "漢" * 5000]


def test_rows_equal_a_plain_version(spark):
    texts = {i: TEXTS[i % len(TEXTS)] for i in range(200)}
    rows = [*texts.items(), (7, TEXTS[7]), (None, "no key")]
    docs = spark.createDataFrame([(*r, "own", None) for r in rows], "doc_id long, text string, cut string, output string")
    found = fill_middle.reordered(docs, "doc_id", "found").withColumn("back", fill_middle.restored(F.col("found.output"), F.col("found.form"))).collect()
    assert len(found) == len(rows) and {r["found"]["form"] for r in found} == {"plain", "psm", "spm"}
    for row in found:
        assert tuple(row["found"]) == plain(row["doc_id"], row["text"])
        assert row["back"] == (row["text"] or "") and row["cut"] == "own"


def test_documents(spark, sf0001):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    for row in fill_middle.cut_documents(spark, sf0001).collect():
        *head, output = plain(row["doc_id"], texts[row["doc_id"]])
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (output, texts[row["doc_id"]] or "")]
        assert list(row) == [row["doc_id"], *head, *digests]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert fill_middle.reordered(docs, "doc_id", "found").collect() == []
