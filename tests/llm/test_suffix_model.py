"""The suffix-tree model: counts against a plain count, probabilities that sum to one, a better score."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from voyage import config
from voyage.llm import suffix_model


def tokens(text):
    return [*re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def made_up(n, seed):
    """Each word mostly settles the next one."""
    rng = random.Random(seed)
    texts = []
    for _ in range(n):
        at, words = rng.randrange(40), []
        for _ in range(rng.randrange(30)):
            words.append(f"W{at}" if rng.random() < 0.95 else f"rare{rng.randrange(500)}")
            at = (at * 7 + 3) % 40 if rng.random() < 0.9 else rng.randrange(40)
        texts.append(" ".join(words))
    return texts


def scores(spark, training, texts):
    tree = suffix_model.trained(spark.createDataFrame([(t,) for t in training], "text string"), depth=5)
    df = spark.createDataFrame(list(enumerate(texts)), "n long, text string")
    return {r[0]: r for r in suffix_model.with_scores(df, tree, ["n"]).collect()}


@pytest.mark.parametrize("share", [suffix_model.SHARE, 1 / 50])
def test_base_equals_plain_counts(spark, monkeypatch, share):
    """The second case leaves most tokens to the table, in buckets of a few tokens each."""
    monkeypatch.setattr(suffix_model, "SHARE", share)
    monkeypatch.setattr(suffix_model, "BUCKET_RUNS", 50)
    training = [*made_up(300, 1), None, "", ""]
    texts = [*made_up(60, 2), None, "", "unseen words only", "w1 " * 20_000]
    counts = Counter(t for text in training for t in tokens(text))
    n, whole = sum(counts.values()), sum(counts.values()) + len(counts) + 1
    found = scores(spark, training, texts)
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        own, r = tokens(text), found[i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(t in counts for t in own), n)
        assert math.isclose(r["base_score"], sum(math.log10((counts[t] + 1) / whole) for t in own), rel_tol=1e-9)


def test_held_out_texts_are_likelier_than_by_counts(spark):
    found = scores(spark, made_up(600, 3), made_up(100, 4)).values()
    assert sum(r["score"] for r in found) > 0.8 * sum(r["base_score"] for r in found)


def plain_model(training, longest=5):
    """The probability of a token after a context, and all states, from plain counts."""
    after = {}
    for text in training:
        own = tokens(text)
        for i, t in enumerate(own):
            for k in range(min(i, longest) + 1):
                after.setdefault(tuple(own[i - k : i]), Counter())[t] += 1
    n, states = after[()].total(), set()

    def chance(t, context):
        if not context:
            return (after[()][t] + 1) / (n + len(after[()]) + 1)
        above = chance(t, context[1:])
        if context not in states:
            return above
        own = after[context]
        rest = suffix_model.WEIGHT + sum(m for m in own.values() if m == 1)
        return ((own[t] if own[t] > 1 else 0) + rest * above) / (own.total() + suffix_model.WEIGHT)

    for length in range(1, longest + 1):
        before = len(states)
        for context in [c for c in after if len(c) == length and after[c].total() >= suffix_model.LEAST]:
            states.add(context)
            again = [t for t, m in after[context].items() if m > 1]
            gain = sum(m * math.log(chance(t, context) / chance(t, context[1:])) for t, m in after[context].items())
            if gain <= len(again) or not again:
                states.remove(context)
        if len(states) == before:
            break
    return chance, states, [*after[()], "unseen"]


#: Made up so that only the word five places back tells what comes next.
LOOP = "x1 y y y y p x2 y y y y q x3 y y y y r " * 3


def many_contexts(n, seed):
    """Two words settle the next one, for thousands of pairs of words."""
    rng = random.Random(seed)
    return [f"a{a} b{b} c{(a * 7 + b * 3) % 800}" for a, b in ((rng.randrange(50), rng.randrange(50)) for _ in range(n))]


@pytest.mark.parametrize("share", [suffix_model.SHARE, 1 / 50])
def test_scores_equal_a_plain_model(spark, monkeypatch, share):
    """More than 2,048 contexts of two words are states, and every word is told from all others."""
    monkeypatch.setattr(suffix_model, "SHARE", share)
    training = [*made_up(300, 5), *many_contexts(120_000, 6), *[LOOP] * 40]
    chance, states, vocabulary = plain_model(training)
    assert sum(len(s) == 2 for s in states) > 2048
    for context in sorted(states, key=repr)[::100]:
        assert math.isclose(sum(chance(t, context) for t in vocabulary), 1, rel_tol=1e-9)
    assert max(map(len, states)) > 3
    texts = [*made_up(60, 7), *many_contexts(200, 8), LOOP, "a1 b1 unseen c10", "", None]
    found = scores(spark, training, texts)
    for i, text in enumerate(texts):
        own = tokens(text)
        plain = sum(math.log10(chance(t, tuple(own[max(0, k - 5) : k]))) for k, t in enumerate(own))
        assert math.isclose(found[i]["score"], plain, rel_tol=1e-9)


def test_tables_of_passing_use_are_removed(spark, monkeypatch):
    """Only the weights of each length are left once a tree is trained."""
    made = []
    fresh = config.fresh_dir
    monkeypatch.setattr(config, "fresh_dir", lambda *job: made.append(fresh(*job)) or made[-1])
    tree = suffix_model.trained(spark.createDataFrame([(t,) for t in made_up(300, 9)], "text string"))
    left = [path for path in made if Path(path).exists()]
    assert len(made) > 2 * len(left)
    assert sorted({str(Path(urlparse(f).path).parent) for f in tree.weights.inputFiles()}) == sorted(left)


def test_places_of_keys():
    """Some keys share all their first bits."""
    rng = np.random.default_rng(1)
    keys = np.unique(np.concatenate([rng.integers(0, 1 << 63, 5000, np.uint64), np.arange(40, dtype=np.uint64)]))
    rng.shuffle(keys)
    asked = np.concatenate([keys[::3], rng.integers(0, 1 << 63, 500, np.uint64), np.arange(30, 60, dtype=np.uint64)])
    found, place = suffix_model.Places(keys).find(asked)
    assert found.tolist() == np.flatnonzero(np.isin(asked, keys)).tolist()
    assert (keys[place] == asked[found]).all()
    assert len(suffix_model.Places(keys[:0]).find(asked)[0]) == 0


def test_without_training_texts(spark):
    found = scores(spark, [], ["a b", None])
    assert [(found[i]["n_tokens"], found[i]["n_known"], found[i]["base_score"]) for i in (0, 1)] == [(3, 0, 0.0), (1, 0, 0.0)]
