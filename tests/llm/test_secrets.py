"""Credentials by pattern and by learned format. All credentials here are made up for the tests."""

from __future__ import annotations

import random
import re
import string
import time

import pyarrow as pa

from voyage.llm import secrets


def expected(text):
    """Pattern spans by the rules as they are stated, without any shortcut."""
    rules = [
        (r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", "assign", 2, 12),
        (r"AKIA[A-Z0-9]+", "access", 0, 18),
        (r"[0-9a-f]+", "hex", 0, 16),
    ]
    spans = [(m.start(), k, kind, m.end()) for k, (p, kind, group, least) in enumerate(rules) for m in re.finditer(p, text) if len(m[group]) >= least]
    return [(kind, b, e) for b, _, kind, e in sorted(spans)]


def made_up(rng, size=12):
    parts = ["password", "API_KEY", "apikey", "Secret", "toKen", "ſecret", "toKen", ": ", "=", ' "', "'", " ", "\n", "AKIA", "é", "\0", "word ", "x" * 12]
    draw = [lambda: rng.choice(parts), lambda: "".join(rng.choices("0123456789abcdef", k=rng.randrange(10, 40))), lambda: "".join(rng.choices(string.ascii_uppercase + string.digits, k=rng.randrange(10, 20)))]
    return "".join(rng.choice([*draw, draw[0], draw[0]])() for _ in range(size))


def test_patterns_equal_the_plain_rules(spark):
    """Null, empty and long texts, and repeated rows, with a clashing column name."""
    rng = random.Random(3)
    texts = [made_up(rng) for _ in range(1500)] + [None, "", "", "lorem " * 50_000 + "password=abcdefghijkl", made_up(rng, 5000)]
    df = spark.createDataFrame(list(enumerate(texts)), "found long, text string")
    formats = secrets.learned(df)
    for r in secrets.with_secrets(df, formats, "spans_", keep=["found"]).collect():
        spans = [tuple(s) for s in r["spans_"]["spans"]]
        assert [s for s in spans if s[0] != "format"] == expected(texts[r["found"]] or "")


def test_learned_format_finds_credentials_without_a_keyword(spark):
    """Held-out strings like the assigned ones are found; dates and numbered names are left alone."""
    rng = random.Random(4)

    def key():
        return "".join(rng.choices(string.ascii_letters + string.digits, k=32))

    def name():
        return f"{rng.choice(['report', 'invoice', 'meeting'])}-{rng.randrange(2000, 2030)}-{rng.randrange(10, 13)}-{rng.randrange(10, 29)}"

    df = spark.createDataFrame([(f"token={key()} see {name()}",) for _ in range(400)], "text string")
    formats = secrets.learned(df)
    assert sum(formats.suspicious(key()) for _ in range(200)) >= 190
    assert sum(formats.suspicious(name()) for _ in range(200)) <= 2
    value = key()
    assert formats.suspicious(value)
    lone = spark.createDataFrame([(f"see {value} and {name()}", 1), (None, 2), ("plain", 3)], "text string, spans int")
    rows = secrets.with_secrets(lone, formats, "found").orderBy("spans").collect()
    assert [[tuple(s) for s in r["found"]["spans"]] for r in rows] == [[("format", 4, 4 + len(value))], [], []]


def test_learned_format_finds_credentials_of_letters_only(spark):
    """Random letters without a keyword are found; ordinary long words are left alone."""
    rng = random.Random(6)
    words = [a + b for a in ["inter", "counter", "trans", "over", "under"] for b in ["nationalisation", "productiveness", "formation", "representation", "classification"]]

    def key(signs):
        return "".join(rng.choices(signs, k=16))

    rows = [(f"token={key(string.ascii_letters + string.digits)} {rng.choice(words)} {rng.choice(words).title()}",) for _ in range(400)]
    formats = secrets.learned(spark.createDataFrame(rows, "text string"))
    lone = [key(string.ascii_letters) for _ in range(100)]
    texts = spark.createDataFrame([(f"see {value} and {rng.choice(words)}",) for value in lone], "text string")
    spans = [[tuple(s) for s in r["found"]["spans"]] for r in secrets.with_secrets(texts, formats, "found").collect()]
    assert sum(s == [("format", 4, 20)] for s in spans) >= 95


def test_redacted(spark):
    df = spark.createDataFrame([("a password=abcdefghijkl b",), (None,), ("é",), ("",)], "text string")
    assert [r["text"] for r in secrets.redacted(df).collect()] == ["a [secret] b", None, "é", ""]
    assert secrets.redacted(df.limit(0)).collect() == []


def test_long_text_with_many_secrets_equals_the_plain_rules():
    """20,000 made-up hashes in one text: each candidate is compared with the pattern spans in one look."""
    rng = random.Random(8)
    text = " ".join("".join(rng.choices("0123456789abcdef", k=32)) + " " + "".join(rng.choices(string.ascii_letters, k=14)) for _ in range(20_000))
    begun = time.monotonic()
    spans = secrets.candidates(pa.array([text]))[0]
    assert time.monotonic() - begun < 10
    assert [("hex", b, e) for b, k, e, _ in spans if k == 2] == expected(text)
    assert sum(k == 3 for _, k, _, _ in spans) == 20_000


def test_long_strings_are_learned_too(spark):
    """A made-up token of 3,000 characters is in the sample; one beyond the sample's size is passed over."""
    rng = random.Random(9)
    rows = [(f"token={''.join(rng.choices(string.ascii_letters, k=n))} counterproductiveness",) for n in (3000, 40, 60_000)]
    df = spark.createDataFrame(rows, "text string")
    assert secrets.learned(df, characters=10_000).secret.states[0].visits >= 2
    assert secrets.learned(df, characters=100).secret.states[0].visits >= 1
