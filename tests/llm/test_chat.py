"""The chat template: exact round trips, loss flags and turn order, on made-up conversations."""

from __future__ import annotations

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from voyage.llm.chat import Template, formatted, read_back

TEMPLATE = Template()
PIECES = st.sampled_from(["\\", "</turn>", "### User: ", "### Assistant: ", "### Role: ", "#", "\n", "a", " ", "</", "é"])
TEXTS = st.lists(PIECES, max_size=12).map("".join)


@given(st.lists(st.tuples(st.sampled_from(["system", "user", "assistant", "tool", "", "</turn>\\"]), TEXTS), max_size=5))
def test_reads_back_to_the_same_turns(turns):
    output = "".join(text for role, body in turns for text, _ in TEMPLATE.segments(role, body))
    assert list(TEMPLATE.turns(output)) == turns


def test_long_runs_of_backslashes():
    text = "\\" * 300_000 + "x" + "\\" * 300_000
    assert TEMPLATE.unescape(TEMPLATE.escape(text)) == text


@pytest.mark.parametrize(
    ("roles", "in_order"),
    [("ua", True), ("sua", True), ("uaua", True), ("u", False), ("a", False), ("uu", False), ("sa", False), ("uas", False), ("ua?ua", False)],
)
def test_turn_order(spark, roles, in_order):
    names = {"u": "user", "a": "assistant", "s": "system", "?": "tool"}
    df = spark.createDataFrame([(1, i, names[r], "x") for i, r in enumerate(roles)], "conv_id long, turn long, role string, text string")
    assert [r["in_order"] for r in read_back(formatted(df)).collect()] == [in_order]


def test_digests(spark):
    """Null texts and roles, repeated rows, a null conversation, long texts, another column."""
    rows = [
        (c, t, role, text, "more")
        for c in (1, 2, None, 9)
        for t, role, text in [(0, "user", "a</turn>\\"), (1, "assistant", None), (2, None, "é" * 50_000), (3, "assistant", "### User: x"), (3, "assistant", "### User: x")]
    ]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, state string").repartition(7)
    found = {r["conv_id"]: r for r in read_back(formatted(df)).collect()}
    assert found.keys() == {1, 2, None, 9}
    own = [(role or "", text or "") for c, _, role, text, _ in rows if c == 1]
    loss = "".join(text for role, text in own if role == "assistant")
    for r in found.values():
        assert r["n_turns"] == 5
        assert r["turns_sha256"] == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert (r["loss_chars"], r["loss_sha256"]) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_empty_table(spark):
    assert read_back(formatted(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))).collect() == []
