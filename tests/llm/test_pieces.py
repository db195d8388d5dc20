"""Encoding, decoding and counting against the sentencepiece library."""

from __future__ import annotations

import hashlib
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from voyage.llm import pieces, token_counts
from voyage.llm.vocabulary import model_bytes, vocabulary

MODEL = model_bytes()
#: Made-up texts with repeated characters, odd spaces, characters outside the vocabulary, control characters.
ODD = ["", " ", "  a  b ", "\n\n\t x", "aaaa" * 300, "=" * 999, "ab" * 500, "é漢字🙂\x00�▁▁ ▁", "<s> </s> <unk> <0x0A>", "Über-straße 12.5%!!", "x" + " " * 200]


def library_ids(text):
    return vocabulary(MODEL).library.encode(text)


def ours(text):
    own = pieces.codec(MODEL)
    return [int(i) for s in own.segments([text])[0] for i in own.written[s].split(",")]


@given(st.text(max_size=80) | st.text("abt he=.\n▁é1", max_size=200))
@settings(max_examples=400, deadline=None)
def test_ids_text_and_count_of_any_text(text):
    ids = library_ids(text)
    assert ours(text) == ids
    assert pieces.codec(MODEL).decode(ids)[1:] == vocabulary(MODEL).library.decode(ids)
    assert token_counts.ranks(MODEL).of_texts([text]) == [len(ids)]


@pytest.mark.parametrize("text", ODD)
def test_odd_texts(text):
    assert ours(text) == library_ids(text)
    assert token_counts.ranks(MODEL).of_texts([text]) == [len(library_ids(text))]


def test_columns_on_rows_with_nulls_and_clashing_names(spark):
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate([*ODD, None, ODD[2]])], "doc_id long, text string, token_ids string")
    rows = pieces.with_token_ids(docs, MODEL)
    assert rows.columns == ["doc_id", "text", "token_ids", "token_ids_"]
    for row in pieces.decoded(rows, MODEL, "token_ids_", "again").collect():
        ids = library_ids(row["text"] or "")
        assert row["token_ids_"] == ids and row["again"] == vocabulary(MODEL).library.decode(ids) and row["token_ids"] == "own"
    for row in pieces.digests(docs, MODEL, "found").collect():
        ids = library_ids(row["text"] or "")
        written = ",".join(map(str, ids))
        decoded = vocabulary(MODEL).library.decode(ids)
        assert row["found"].asDict() == {"n_tokens": len(ids), "ids_sha256": hashlib.sha256(written.encode()).hexdigest(), "decoded_sha256": hashlib.sha256(decoded.encode()).hexdigest()}
    for row in token_counts.token_counts(docs, MODEL, "found").collect():
        assert row["found"].asDict() == {"n_bytes": len((row["text"] or "").encode()), "n_tokens": len(library_ids(row["text"] or ""))}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pieces.with_token_ids(docs, MODEL).count() == 0
    assert token_counts.token_counts(docs, MODEL, "found").count() == 0


def test_long_run_without_a_cut_is_counted_in_near_linear_time():
    """100,000 characters that no cut divides."""
    text = "漢字かな交じり文を書く" * 9_000
    begun = time.monotonic()
    assert token_counts.ranks(MODEL).of_texts([text]) == [len(library_ids(text))]
    assert time.monotonic() - begun < 15


def test_short_and_long_segments_merge_alike(monkeypatch):
    scores = {"ab": -1.0, "bc": -1.0, "abc": -2.0, "aa": -3.0, "aab": -4.0, "cab": -0.5}
    texts = ["", "a", "abc", "aabc", "aaaa", "bcab", "xabcabaaabcy", "cabcab"]
    short = [pieces.merged(t, scores) for t in texts]
    monkeypatch.setattr(pieces, "SHORT", -1)
    assert short == [pieces.merged(t, scores) for t in texts]
