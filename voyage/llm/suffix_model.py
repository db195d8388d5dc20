"""A language model with contexts of variable length, and the score of every text under it.

Tokens are lower-cased words and an end after each text. The model is a probabilistic suffix tree:
a context of earlier words becomes a state if what follows it differs enough from what follows its
own shorter suffix, and the longest suffix that is a state gives the next token's distribution.

All tokens of the training texts count, as contexts and as successors, so the tree grows with the
corpus. Contexts get longer until a length yields no state, or up to a chosen number of words: copied
passages would go on giving states for as long as they are. The tree is a distributed table. What followed a
context only once is no evidence of a habit: such tokens leave their share to the context's suffix,
so only what was seen twice is stored. A state mixes its counts with its suffix's distribution, so the
log probability of a token is a sum: one weight for the token, and one for each longer run of
tokens that ends there. A text's score adds up the weights of all its runs. Every task knows the
most frequent runs; the others are joined with the table.

Null and empty texts consist of their end alone. Repeated rows are scored each. Without training
texts, every token is unknown and has probability 1. Columns besides the key and the text aren't read.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from voyage.config import PassingTables
from voyage.llm.ngram_join import key_bits
from voyage.llm.texts import BASE, SPACED, give_back, mix, slices, text_bytes, totals, words
from voyage.sources.tables import read_table

END = np.uint64(0x656E64)
#: Runs with at least this share of all tokens are known to every task; there can't be more than 524,288 of a length.
SHARE = 1 / 524_288
#: Contexts seen so often may become states.
LEAST = 30
#: A state's suffix counts like so many tokens in its distribution.
WEIGHT = 2.0
HELD_BACK = 2_000_000  # distinct counts that a task gathers before it hands them on
#: Bits of the maps that keep most runs without a weight from being shuffled.
MAP_BITS = 1 << 27


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all tokens, with an end behind each text's words, and where each text begins."""
    _, _, hashes, first = words(*text_bytes(column), SPACED)
    n = np.diff(first)
    out = np.full(len(hashes) + len(n), END)
    out[np.arange(len(hashes)) + np.repeat(np.arange(len(n)), n)] = hashes
    return out, first + np.arange(len(n) + 1)


def token_runs(column: pa.Array, longest: int) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """For each length from 1, the keys of all runs of tokens and where they end, and where each text begins.

    Runs never cross texts. The key of a run comes from those of the two runs that are one token shorter.
    """
    keys, first = tokens(column)
    place = np.arange(len(keys)) - np.repeat(first[:-1], np.diff(first))
    out = [(keys, np.arange(len(keys)))]
    for k in range(1, longest):
        keys = np.concatenate([keys[:1], key_of(keys[:-1], keys[1:])])
        at = np.flatnonzero(place >= k)
        out.append((keys[at], at))
    return out, first


def marked(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the bit of each key is set."""
    at = keys & np.uint64(len(bits) * 8 - 1)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def bits_of(keys: DataFrame, shift: int = 0) -> np.ndarray:
    """A bitmap for ``marked`` with the bits of column ``key``, without its lowest ``shift`` bits."""
    return key_bits(keys, F.pmod(F.shiftrightunsigned("key", shift), F.lit(MAP_BITS)) + 1, MAP_BITS)


class Places:
    """Where keys stand in an array of different ones.

    Keys are hashes, so their first bits lead to the few that may be equal; a binary search takes ten times as long.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        size = len(keys).bit_length() + 1
        self.shift = np.uint64(64 - size)
        self.first = np.searchsorted(self.keys >> self.shift, np.arange((1 << size) + 1, dtype=np.uint64)).astype(np.int32)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``keys`` are in the array, in ascending order, and the place of each."""
        slot = (keys >> self.shift).astype(np.int64)
        at, end = self.first[slot], self.first[slot + 1]
        left = np.flatnonzero(at < end)
        at, end, own = at[left], end[left], keys[left]
        place = np.full(len(keys), -1, np.int32)
        while len(left):
            here = self.keys[at] == own
            place[left[here]] = at[here]
            more = np.flatnonzero(~here & (at + 1 < end))
            left, at, end, own = left[more], at[more] + 1, end[more], own[more]
        found = np.flatnonzero(place >= 0)
        return found, self.order[place[found]]


def seen_twice(docs: DataFrame, columns: Callable[[pa.Array], np.ndarray], text: str) -> np.ndarray:
    """A bitmap for ``marked`` with the bits that come up twice or more among the keys that ``columns`` returns.

    Tasks pass on the low 16 bits of each place, cut by the others; ``n`` is 2 for places seen again.
    """

    def run(batches):
        seen = np.zeros(MAP_BITS, np.uint8)
        for part in slices(batches, text):
            at = np.sort(columns(part.column(text)) & np.uint64(MAP_BITS - 1))
            again = np.append(False, at[1:] == at[:-1])[: len(at)]
            seen[at[~again]] += 1
            seen[at[again]] = 2
            np.minimum(seen, 2, out=seen)
        for part, own in enumerate(seen.reshape(-1, 1 << 16)):
            for n in (1, 2):
                places = np.flatnonzero(own == n).astype(np.uint16)
                if len(places):
                    yield pa.RecordBatch.from_pydict({"part": [part], "n": [n], "places": [places.tobytes()]})
        give_back()

    def united(batches):
        now, counts = None, np.zeros(1 << 16, np.int64)

        def bits():
            return pa.RecordBatch.from_pydict({"part": [now], "bits": [np.packbits(counts > 1, bitorder="little").tobytes()]})

        for batch in batches:
            for row in batch.to_pylist():
                if row["part"] != now:
                    if now is not None:
                        yield bits()
                    now, counts = row["part"], np.zeros(1 << 16, np.int64)
                counts[np.frombuffer(row["places"], np.uint16)] += row["n"]
        if now is not None:
            yield bits()

    found = docs.select(text).mapInArrow(run, "part long, n long, places binary")
    out = np.zeros((MAP_BITS >> 16, 1 << 13), np.uint8)
    for row in found.repartition("part").sortWithinPartitions("part").mapInArrow(united, "part long, bits binary").collect():
        out[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return out.ravel()


def dealt(keys: np.ndarray, buckets: int, *columns: np.ndarray) -> list[pa.Array]:
    """The numbers of the buckets that ``keys`` fall into, and for each bucket the bytes of its values in ``columns``."""
    bucket = ((keys >> np.uint64(24)) % np.uint64(buckets)).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket, kind="stable")
    found, first = np.unique(bucket[order], return_index=True)
    ends = np.append(first, len(order))

    def packed(values: np.ndarray) -> pa.Array:
        at = pa.py_buffer((ends * values.itemsize).astype(np.int32))
        return pa.Array.from_buffers(pa.binary(), len(found), [None, at, pa.py_buffer(values[order])])

    return [pa.array(found.astype(np.int32)), *map(packed, columns)]


def values_of(column: pa.Array, row: int, kind: type) -> np.ndarray:
    """The values whose bytes ``dealt`` put into a row."""
    return np.frombuffer(column[row].as_buffer(), kind)


def summed(docs: DataFrame, names: list[str], columns: Callable[[pa.Array], list[np.ndarray]], text: str, least: int = 1) -> DataFrame:
    """How often each row of what ``columns`` returns for a slice of texts comes up, as ``n`` beside ``names`` and ``key``.

    Rows that come up less than ``least`` times are left out. Every task adds up its own rows before they are
    shuffled, many in one value: a row of its own for each would cost more than the counting.
    """
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fields = list(dict.fromkeys([*names, "n", "key"]))

    def counted(parts: list[list[np.ndarray]]) -> list[np.ndarray]:
        *rows, n = (np.concatenate(column) for column in zip(*parts, strict=True))
        keys = key_of(*rows)
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
        return [*(column[order[first]] for column in rows), np.add.reduceat(n[order], first) if len(n) else n]

    def run(batches):
        def batch():
            return pa.RecordBatch.from_arrays(dealt(key_of(*held[:-1]), buckets, *held), names=["bucket", *names, "n"])

        held = [*(np.zeros(0, np.uint64) for _ in names), np.zeros(0, np.int64)]
        waiting, size = [], 0
        for part in slices(batches, text):
            new = columns(part.column(text))
            waiting.append([*new, np.ones(len(new[0]), np.int64)])
            size += len(new[0])
            if size > HELD_BACK:
                held, waiting, size = counted([held, *waiting]), [], 0
                if len(held[-1]) > HELD_BACK:
                    yield batch()
                    held = [c[:0] for c in held]
        held = counted([held, *waiting])
        yield batch()
        give_back()

    def united(batches):
        def sums():
            *rows, n = counted(parts)
            some = n >= least
            found = dict(zip([*names, "n"], (c[some] for c in (*rows, n)), strict=True))
            found["key"] = key_of(*(found[name] for name in names))
            return pa.RecordBatch.from_arrays([pa.array(found[name].view(np.int64)) for name in fields], names=fields)

        now, parts = None, []
        for batch in batches:
            for i, bucket in enumerate(batch.column(0).to_pylist()):
                if bucket != now and parts:
                    yield sums()
                    parts = []
                now = bucket
                parts.append([*(values_of(batch.column(name), i, np.uint64) for name in names), values_of(batch.column("n"), i, np.int64)])
        if parts:
            yield sums()
        give_back()

    found = docs.select(text).mapInArrow(run, ", ".join(["bucket int", *(f"{name} binary" for name in [*names, "n"])]))
    return found.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(united, ", ".join(f"{name} long" for name in fields))


def repeated(docs: DataFrame, length: int, contexts: np.ndarray, text: str = "text") -> DataFrame:
    """The runs of ``length`` tokens seen twice or more whose context is marked in ``contexts``.

    Returns their ``key`` and count ``n``, and the keys of the run without its last token,
    ``context``, and without its first, ``tail``.
    """

    def columns(column: pa.Array) -> list[np.ndarray]:
        found, _ = token_runs(column, length - 1)
        keys, at = found[-1]
        shorter = np.zeros(len(found[0][0]), np.uint64)
        shorter[at] = keys
        whole = np.zeros(len(shorter) + 1, bool)
        whole[at] = True
        # A run is two of the shorter ones, one token apart, within a text; an end closes a text.
        some = at[whole[at + 1] & (found[0][0][at] != END)]
        some = some[marked(contexts, shorter[some])]
        return [shorter[some], shorter[some + 1]]

    def sifted(column: pa.Array) -> list[np.ndarray]:
        context, tail = columns(column)
        again = marked(twice, key_of(context, tail))
        return [context[again], tail[again]]

    # Most pairs of words occur once. Their bits, a fraction of the size, tell which ones may occur again.
    if length == 2:
        twice = seen_twice(docs, lambda column: key_of(*columns(column)), text)
    return summed(docs, ["context", "tail"], sifted if length == 2 else columns, text, least=2)


def key_of(context: np.ndarray, tail: np.ndarray | None = None) -> np.ndarray:
    """The key of a run from those of the two runs that are one token shorter."""
    return context if tail is None else mix(context * np.uint64(BASE) + tail)


@dataclass
class SuffixTree:
    """``weights`` has a row for each run of tokens that changes a score: its ``key`` and count ``n``, whether
    it is a single token (``known``), and what it adds to the log10 probabilities by counts alone (``base``)
    and of the tree (``model``). ``n`` and ``distinct`` count the training tokens.
    """

    weights: DataFrame
    n: int
    distinct: int
    depth: int

    @property
    def whole(self) -> int:
        return self.n + self.distinct + 1

    def sums(self) -> dict[str, Column]:
        """What a row of ``weights`` adds to a text: known tokens, log10 probabilities by counts alone and of the tree."""
        base = F.col("known") * F.log10((F.col("n") + 1) / F.lit(float(self.whole)))
        return {"known": F.col("known"), "base": base, "model": base + F.col("more")}


def trained(docs: DataFrame, text: str = "text", depth: int = 3) -> SuffixTree:
    """The tree of contexts of up to ``depth`` words that ``docs`` give.

    A state gives a token seen n times after it, n > 1, the probability (n + r * p) / (total + WEIGHT);
    p is the token's probability after the suffix, and r is WEIGHT and the tokens seen once. All others
    get r * p / (total + WEIGHT). A context becomes a state if that makes what follows it likelier than
    its suffix does, by more than one nat for each different successor seen twice.
    """
    tables = PassingTables("suffix_model")
    # ``chance``: the run's last token after the others; ``value``: the run's weight.
    level = counts = tables.stored(summed(docs, ["key"], lambda column: [tokens(column)[0]], text))
    n, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    chance = F.log((F.col("n") + 1) / F.lit(float(n + distinct + 1)))
    single = counts.select("key", "n", chance.alias("chance"), F.lit(0.0).alias("value"))
    weights, length = [], 1

    def weigh(runs: DataFrame, value: Column, known: bool) -> None:
        """Store the weights of the runs of one length. Of longer ones, only those that change a score count."""
        more = (value / F.lit(math.log(10))).alias("more")
        found = runs.select("key", "n", F.lit(int(known)).alias("known"), more)
        weights.append(tables.stored(found if known else found.where("more != 0")))

    while n and length <= depth:
        length += 1
        shorter = single if length == 2 else level
        often = shorter.where(F.col("n") >= LEAST)
        found = repeated(docs, length, bits_of(often), text)
        above = shorter.where("n > 1").select(F.col("key").alias("tail"), F.col("chance").alias("above"))
        rows = tables.stored(found.join(above, "tail").select("key", "context", "n", "above"))
        # Each time a context occurs, some token follows: an end is never a context.
        totals_of = often.select(F.col("key").alias("context"), F.col("n").alias("total"))
        rest = rows.groupBy("context").agg(F.sum("n").alias("again")).join(totals_of, "context")
        rest = rest.select("context", "total", (F.col("total") - F.col("again") + WEIGHT).alias("rest"))
        left = F.log(F.col("rest") / (F.col("total") + WEIGHT))
        gain = F.log1p(F.col("n") / (F.col("rest") * F.exp("above")))
        fits = rows.join(rest, "context").groupBy("context").agg(
            F.first("rest").alias("rest"), F.first(left).alias("left"), (F.sum(F.col("n") * gain) + F.first("total") * F.first(left)).alias("fit"), F.count("*").alias("successors")
        )
        states = tables.stored(fits.where("fit > successors").select("context", "rest", "left"))
        # What a state leaves to its suffix counts for every token after it, so it is part of the context's own weight.
        more = shorter.join(states.select(F.col("context").alias("key"), "left"), "key", "left")
        weigh(more, F.col("value") + F.coalesce("left", F.lit(0.0)), length == 2)
        tables.remove(level)
        if states.isEmpty():
            length -= 1  # runs of this length add nothing
            tables.remove(rows, states)
            break
        value = F.coalesce(gain, F.lit(0.0))
        level = tables.stored(rows.join(states, "context", "left").select(
            "key", "n", (F.col("above") + F.coalesce("left", F.lit(0.0)) + value).alias("chance"), value.alias("value")
        ))
        tables.remove(rows, states)
    else:
        # The longest runs; without any contexts, these are the tokens themselves.
        weigh(single if length == 1 else level, F.col("value"), length == 1)
        tables.remove(level)
    return SuffixTree(reduce(DataFrame.union, weights), n, distinct, length - 1)


#: What tasks ask of the table and what it holds, dealt out by run into buckets: the rare runs of a slice of texts
#: (``keys``) with the text of each (``texts``), or stored runs with their sums.
ASKED = (
    T.StructType().add("bucket", "integer").add("slice", "long").add("keys", "binary")
    .add("texts", "binary").add("base", "binary").add("model", "binary")
)
#: Stored runs that a bucket holds, about; a task looks up one bucket at a time.
BUCKET_RUNS = 1 << 19


def with_scores(docs: DataFrame, tree: SuffixTree, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of each row with its token counts and log10 probabilities.

    ``base_score`` takes each token by its count alone, ``score`` is the model's.
    """
    often = F.col("n") >= tree.n * SHARE
    sums = tree.sums()
    names = list(sums)
    frequent = tree.weights.where(often).select("key", *(c.alias(name) for name, c in sums.items())).toPandas()
    known_runs = Places(frequent["key"].to_numpy(np.int64).view(np.uint64))
    values = {name: frequent[name].to_numpy(float) for name in sums}
    others = tree.weights.where(~often)
    # Two maps of different bits of the keys: few runs without a weight are in both.
    bits, more_bits, longest = bits_of(others), bits_of(others, 32), tree.depth + 1
    buckets = math.ceil(others.count() / BUCKET_RUNS) or 1

    def ask(batches):
        """Each slice of texts, with what the task knows of every text and a request to each bucket."""
        task = TaskContext.get().partitionId() << 32
        for number, part in enumerate(slices(batches, text)):
            lengths, first = token_runs(part.column(text), longest)
            own, rare = {name: np.zeros(len(first) - 1) for name in names}, []
            for keys, at in lengths:
                begin = np.searchsorted(at, first)
                here, place = known_runs.find(keys)
                begin_here = np.searchsorted(here, begin)
                for name in names:
                    own[name] += totals(values[name][place], begin_here)
                some = marked(bits, keys)
                some[here] = False
                some = np.flatnonzero(some)
                some = some[marked(more_bits, keys[some] >> np.uint64(32))]
                rare.append((keys[some], np.repeat(np.arange(len(begin) - 1, dtype=np.int16), np.diff(np.searchsorted(some, begin)))))
            kept = pa.StructArray.from_arrays([part.column(c) for c in keep], names=keep)
            known = pa.StructArray.from_arrays([kept, pa.array(np.diff(first)), *(pa.array(own[name]) for name in names)], names=["kept", "n_tokens", *names])
            keys, texts = (np.concatenate(c) for c in zip(*rare, strict=True))
            bucket, keys, texts = dealt(keys, buckets, keys, texts)
            n = len(bucket)
            # The first row has no request. It goes where its slice's number says.
            yield pa.RecordBatch.from_arrays(
                [
                    pa.concat_arrays([pa.array([(task + number) % buckets], pa.int32()), bucket]),
                    pa.array(np.full(n + 1, task + number)),
                    pa.concat_arrays([pa.nulls(1, keys.type), keys]),
                    pa.concat_arrays([pa.nulls(1, texts.type), texts]),
                    *[pa.nulls(n + 1, pa.binary())] * 2,
                    pa.concat_arrays([pa.ListArray.from_arrays(pa.array([0, len(known)], pa.int32()), known), pa.nulls(n, pa.list_(known.type))]),
                ],
                names=[*ASKED.names, "own"],
            )
        give_back()

    def shelve(batches):
        """The stored runs of a task by bucket."""
        held, size = [], 0

        def batch():
            keys, base, model = (np.concatenate(c) for c in zip(*held, strict=True))
            bucket, keys, base, model = dealt(keys.view(np.uint64), buckets, keys, base, model)
            return pa.RecordBatch.from_arrays(
                [bucket, pa.array(np.full(len(bucket), -1)), keys, pa.nulls(len(bucket), pa.binary()), base, model],
                names=ASKED.names,
            )

        for part in batches:
            held.append([part.column(c).to_numpy() for c in ("key", "base", "model")])
            size += part.num_rows
            if size > HELD_BACK:
                yield batch()
                held, size = [], 0
        if held:
            yield batch()

    own = T.StructType([T.StructField("kept", T.StructType([docs.schema[c] for c in keep])), T.StructField("n_tokens", T.LongType())])
    for name in names:
        own.add(name, "double")
    answers = T.StructType().add("slice", "long").add("own", T.ArrayType(own)).add("texts", "binary")
    for name in names:
        answers.add(name, "binary")
    kind = pa.list_(to_arrow_type(own))

    def answer(batches):
        """What each bucket adds to the texts of each slice. A bucket's stored runs come before the requests."""
        now, shelf, table = None, [], None
        for part in batches:
            whole = [part.column(c) for c in part.schema.names]
            for i, (bucket, number) in enumerate(zip(whole[0].to_pylist(), whole[1].to_pylist(), strict=True)):
                if bucket != now:
                    now, shelf, table = bucket, [], None
                keys, texts, base, model, known = whole[2:]
                if number < 0:
                    shelf.append([values_of(keys, i, np.uint64), values_of(base, i, float), values_of(model, i, float)])
                    continue
                if known[i].is_valid:
                    found = [known.slice(i, 1), *[pa.nulls(1, pa.binary())] * (1 + len(names))]
                else:
                    if table is None:
                        table = [np.concatenate(c) for c in zip(*shelf, strict=True)] if shelf else [np.zeros(0, np.uint64), np.zeros(0), np.zeros(0)]
                        table[0], shelf = Places(table[0]), []
                    here, place = table[0].find(values_of(keys, i, np.uint64))
                    of = values_of(texts, i, np.int16)[here]
                    some = np.flatnonzero(np.bincount(of)).astype(np.int16)
                    base, model = table[1][place], table[2][place]
                    # Only single tokens count by themselves, and their logarithm is never 0.
                    more = (np.bincount(of, v)[some] for v in (base != 0, base, model))
                    found = [pa.nulls(1, kind), *(pa.array([c.tobytes()], pa.binary()) for c in (some, *more))]
                yield pa.RecordBatch.from_arrays([pa.array([number]), *found], names=answers.names)
        give_back()

    def united(batches):
        """The texts of each slice with the sums of all answers."""
        now, known, more = None, None, []

        def whole():
            sums = [known.field(name).to_numpy().copy() for name in names]
            for texts, *values in more:
                for total, value in zip(sums, values, strict=True):
                    total[texts] += value
            return pa.RecordBatch.from_arrays([known.field("kept"), known.field("n_tokens"), *map(pa.array, sums)], names=own.names)

        for part in batches:
            for i, number in enumerate(part.column("slice").to_pylist()):
                if number != now:
                    if known is not None:
                        yield whole()
                    now, known, more = number, None, []
                if part.column("own")[i].is_valid:
                    known = part.column("own").slice(i, 1).flatten()
                else:
                    more.append([values_of(part.column("texts"), i, np.int16), *(values_of(part.column(name), i, float) for name in names)])
        if known is not None:
            yield whole()
        give_back()

    asked = docs.select(*dict.fromkeys([*keep, text])).mapInArrow(ask, T.StructType([*ASKED, T.StructField("own", T.ArrayType(own))]))
    shelved = others.select("key", sums["base"].alias("base"), sums["model"].alias("model")).mapInArrow(shelve, ASKED)
    both = asked.unionByName(shelved, allowMissingColumns=True)
    found = both.repartition("bucket").sortWithinPartitions("bucket", "slice").mapInArrow(answer, answers)
    found = found.repartition("slice").sortWithinPartitions("slice").mapInArrow(united, own)
    known, base, model = map(F.col, names)
    unknown = (F.col("n_tokens") - known) * F.lit(math.log10(tree.whole))
    return found.select(
        "kept.*",
        "n_tokens",
        known.cast("long").alias("n_known"),
        F.lit(tree.n).cast("long").alias("train_tokens"),
        (base - unknown).alias("base_score"),
        (model - unknown).alias("score"),
    )


def held_out(key: str) -> Column:
    """Whether a row is kept from training: one in seven, by the checksum of its key."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 7 == 2, F.lit(False))


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of each row of ``documents`` under counts alone and under the suffix tree."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", held_out("doc_id").alias("held_out"))
    return with_scores(docs, trained(docs.where(~F.col("held_out"))), ["doc_id", "held_out"])
