"""Documents whose sets of word shingles are nearly equal.

Shingles are hashed into groups. Two sets within the threshold differ in so few shingles that at
least one group of theirs is equal, so sets that share a whole group form blocks, and links are looked
for inside blocks. Equal sets count as one from the start. The larger the groups, the seldomer unlike
texts with a passage in common share one, which would join more and more of a growing table into one block.
Large sets are therefore cut into fewer groups than they may differ in shingles: chance leaves some of them
equal, with a probability of failure below ``MISSED`` for each pair.

One case is left out: where sets may differ in FEW shingles or more, groups that both leave empty form no
block. A pair whose equal groups are all empty is not compared. That takes a pair right at the threshold; by
an estimate, not a measurement, it is a few in a million of those at a similarity of 0.8, fewer at 0.9.

Sets of different size classes form blocks of their own, which keeps
blocks from growing together.

Inside a block, the numbers of shingles by group are a point for each set. The points stand in an
R-tree; the overlap of two nodes is bounded by the summed minima of their coordinates, and of the
pairs that remain, those not yet connected are verified on the sets themselves. Large blocks are
dealt out in slices, each pair of slices to a task, so that no block has to fit into one.

Texts without words, null ones too, have no shingles and link with nothing. A text with fewer words
than a shingle counts as one. Repeated rows are copies of each other. Shingles are known by 52 bits
of a hash; two different ones in a pair of documents are taken for one with a chance of about n**2 / 2**52.
"""

from __future__ import annotations

import bisect
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voyage.config import stored
from voyage.llm.components import components
from voyage.llm.texts import SLICE_BYTES, SPACED, free_name, give_back, mix, slices, text_bytes, totals, words
from voyage.sources.tables import read_table

HASH_BITS = 52
#: Below so many differing shingles, two sets may agree in nothing but groups that both leave empty.
FEW = 12
#: The most that the chance may be to share no group, for two sets that differ in as many shingles as allowed.
MISSED = 1e-9
POINT_GROUPS = 32
#: Shingles of a block that one slice holds.
SLICE_SHINGLES = 1_000_000
FILTER_BITS = 1 << 24


class Sets:
    """The distinct shingles of a slice of texts: ``hashes`` by text, ``n`` and a number for each set."""

    def __init__(self, column: pa.Array, length: int) -> None:
        _, _, hashes, first = words(*text_bytes(column), SPACED)
        size = np.diff(first)
        text = np.repeat(np.arange(len(size)), size)
        left = first[1:][text] - np.arange(len(hashes))  # words from here to the text's end
        joined = hashes.copy()
        for k in range(1, length):
            more = np.zeros(len(hashes), np.uint64)
            more[: len(hashes) - k] = hashes[k:]
            joined = np.where(left > k, mix(joined + more * np.uint64(2 * k + 1) + np.uint64(k)), joined)
        begins = (left >= length) | ((size < length)[text] & (left == size[text]))
        shift = np.uint64(HASH_BITS)
        keys = np.unique((text[begins].astype(np.uint64) << shift) | (joined[begins] >> np.uint64(64 - HASH_BITS)))
        self.text = (keys >> shift).astype(np.int64)
        self.hashes = keys & np.uint64((1 << HASH_BITS) - 1)
        self.first = np.searchsorted(self.text, np.arange(len(size) + 1))
        self.n = np.diff(self.first)
        self.nodes = mix(totals(mix(self.hashes), self.first) + self.n.astype(np.uint64)).view(np.int64)


class Classes:
    """Size classes, and how many groups the sets of each are cut into."""

    def __init__(self, percent: int) -> None:
        self.percent = percent
        bounds = [1]
        while bounds[-1] < 1 << 40:
            bounds.append(max(bounds[-1] + 1, bounds[-1] * 5 // 4))
        self.bounds = np.array(bounds)
        #: The most shingles in which two linked sets differ, the larger one being of the class.
        self.apart = 2 * (self.bounds[1:] - 1) * (100 - percent) // (100 + percent)
        self.groups, self.least = np.array([self._groups(int(apart)) for apart in self.apart]).T

    def _groups(self, apart: int) -> tuple[int, int]:
        """How many groups sets are cut into that may be ``apart`` shingles different, and how many shingles a group needs to count.

        With one group more than differing shingles, one is sure to be equal (though it may be empty). Fewer and
        fuller ones will do if chance leaves each of them equal often enough.
        """
        common = 0.8 * apart * self.percent / max(100 - self.percent, 1)  # at least, for the smallest sets of the class

        def enough(groups: int, least: int) -> bool:
            mean = common / groups
            full = 1 - math.exp(-mean) * sum(mean**k / math.factorial(k) for k in range(least))
            return groups * math.log1p(-full * math.exp(apart * math.log1p(-1 / groups))) <= math.log(MISSED)

        if apart < FEW:
            return apart + 1, 0
        for least in (3, 2, 1):
            groups = bisect.bisect_left(range(apart + 1), True, lo=2, key=lambda n: enough(n, least))
            if groups <= apart:
                return groups, least
        return apart + 1, 1

    def of(self, n: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, n, side="right") - 1

    def span(self, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The class of each set, and that of the largest sets that it may link with."""
        return self.of(n), self.of(n * 100 // self.percent)

    def seats(self, nodes: np.ndarray, kind: np.ndarray) -> np.ndarray:
        """A number for each set as a member of a class."""
        return mix(nodes.view(np.uint64) + mix(kind.astype(np.uint64))).view(np.int64)

    def keys(self, sets: Sets, new: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """A key for each group of each set that is ``new``, and the set's seat in the class.

        A set is cut as its own class asks, and as the classes of all larger sets do that it may link with.
        """
        low, high = self.span(sets.n)
        for step in range(int((high - low).max(initial=0)) + 1):
            kind = low + step
            chosen = np.flatnonzero(new & (sets.n > 0) & (kind <= high) & (self.apart[kind] > 0))
            if not len(chosen):
                continue
            groups = self.groups[kind[chosen]]
            base = np.zeros(len(sets.n), np.int64)
            base[chosen] = np.cumsum(groups) - groups
            count = np.zeros(len(sets.n), np.int64)
            count[chosen] = groups
            some = count[sets.text] > 0
            text, hashes = sets.text[some], sets.hashes[some]
            group = base[text] + (mix(hashes) % count[text].astype(np.uint64)).astype(np.int64)
            sums = np.zeros(groups.sum(), np.uint64)
            np.add.at(sums, group, mix(hashes + np.uint64(1)))
            of = np.repeat(chosen, groups)
            place = np.arange(len(sums)) - base[of]
            keys = mix(sums + mix(kind[of].astype(np.uint64) * np.uint64(1 << 32) + place.astype(np.uint64)))
            told = np.bincount(group, minlength=len(sums)) >= self.least[kind[of]]
            yield keys[told].view(np.int64), self.seats(sets.nodes, kind)[of[told]]


class Tree:
    """An R-tree over points, packed in the order of their sizes; each node spans up to ``fan`` others."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray, fan: int = 16) -> None:
        self.fan = fan
        self.high, self.least, self.most = [points], [sizes], [sizes]
        while len(self.high[-1]) > 1:
            cut = np.arange(0, len(self.high[-1]), fan)
            self.high.append(np.maximum.reduceat(self.high[-1], cut))
            self.least.append(np.minimum.reduceat(self.least[-1], cut))
            self.most.append(np.maximum.reduceat(self.most[-1], cut))

    def pairs(self, percent: int, chunk: int = 8_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of points whose overlap may reach the threshold.

        At most ``chunk`` pairs of nodes are opened at a time; each gives up to ``fan`` squared new ones.
        """
        waiting = [(len(self.high) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        while waiting:
            level, a, b = waiting.pop()
            if len(a) > chunk:
                waiting += [(level, a[chunk:], b[chunk:])]
                a, b = a[:chunk], b[:chunk]
            overlap = np.minimum(self.high[level][a], self.high[level][b]).sum(axis=1)
            least = self.least[level][a] + self.least[level][b]
            near = (100 + percent) * overlap >= percent * least
            near &= 100 * self.most[level][a] >= percent * self.least[level][b]
            a, b = a[near], b[near]
            if level == 0:
                other = a < b
                yield a[other], b[other]
            elif len(a):
                n, below = self.fan, len(self.high[level - 1])
                i = (a[:, None] * n + np.repeat(np.arange(n), n)).ravel()
                j = (b[:, None] * n + np.tile(np.arange(n), n)).ravel()
                some = (i <= j) & (j < below)
                waiting.append((level - 1, i[some], j[some]))


def joined(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set (sorted hashes, by ascending size), the first set that links lead to."""
    sizes = np.array([len(s) for s in sets])
    root = np.arange(len(sets))
    everything = np.concatenate(sets)
    first = np.concatenate([[0], np.cumsum(sizes)])

    def connect(i: int, others: np.ndarray) -> None:
        same = np.unique(np.append(root[others], root[i]))
        root[np.isin(root, same)] = same[0]

    def alike(i: int, others: np.ndarray) -> np.ndarray:
        """Which of the others overlap with set ``i`` in enough shingles."""
        if len(others) == len(sets):
            values, at = everything, first
        else:
            values, at = np.concatenate([sets[j] for j in others]), np.concatenate([[0], np.cumsum(sizes[others])])
        place = np.minimum(np.searchsorted(sets[i], values), len(sets[i]) - 1)
        both = totals(sets[i][place] == values, at)
        return 100 * both >= percent * (sizes[i] + sizes[others] - both)

    # A few sets against all others connect most of a block of near copies at once.
    every = np.arange(len(sets))
    for _ in range(len(sets).bit_length()):
        values, counts = np.unique(root, return_counts=True)
        if len(values) == 1:
            return root
        hub = int(values[counts == 1][0]) if (counts == 1).any() else int(values[0])
        hub = int(np.flatnonzero(root == hub)[len(np.flatnonzero(root == hub)) // 2])
        connect(hub, every[alike(hub, every)])
    groups = (everything >> np.uint64(HASH_BITS - 5)).astype(np.int64) + np.repeat(every, sizes) * POINT_GROUPS
    points = np.bincount(groups, minlength=len(sets) * POINT_GROUPS).reshape(-1, POINT_GROUPS)
    for a, b in Tree(points, sizes).pairs(percent):
        open_ = root[a] != root[b]
        a, b = a[open_], b[open_]
        order = np.argsort(a, kind="stable")
        a, b = a[order], b[order]
        for i, others in zip(*(lambda u, at: (u, np.split(b, at[1:])))(*np.unique(a, return_index=True)), strict=False):
            others = others[root[others] != root[i]]
            if len(others):
                connect(i, others[alike(i, others)])
    return root


def similar(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 3, percent: int = 90, limit: int = SLICE_BYTES) -> DataFrame:
    """One row for each of ``docs``: ``key``, ``n_shingles`` and ``component_id``.

    Texts link if their sets of ``length``-word shingles have a Jaccard similarity of ``percent`` / 100 or
    more. ``component_id`` is the smallest key that links lead to; a text that links with none has its own.
    A task cuts ``limit`` text bytes into shingles at a time.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    classes = Classes(percent)

    def sized(batches):
        for part in slices(batches, "text", limit):
            sets = Sets(part.column("text"), length)
            node = pa.array(sets.nodes, mask=sets.n == 0)
            low, high = classes.span(sets.n)
            ends = np.concatenate([[0], np.cumsum(high - low + 1)])
            of = np.repeat(np.arange(len(low)), high - low + 1)
            seats = classes.seats(sets.nodes[of], np.arange(len(of)) - ends[of] + low[of])
            seats = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(seats))
            yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(sets.n), node, seats], names=["key", "n", "node", "seats"])
        give_back()

    def keyed(batches):
        seen = np.zeros(0, np.int64)
        for part in slices(batches, "text", limit):
            sets = Sets(part.column("text"), length)
            new = np.zeros(len(sets.n), bool)
            new[np.unique(sets.nodes, return_index=True)[1]] = True
            new &= ~np.isin(sets.nodes, seen)
            seen = np.concatenate([seen, sets.nodes[new]])
            for keys, seats in classes.keys(sets, new):
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(seats)], names=["key", "seat"])
        give_back()

    kind = docs.schema[key].dataType.simpleString()
    sizes = stored(rows.mapInArrow(sized, f"key {kind}, n long, node long, seats array<long>"), "similar_texts")
    least = F.min("seat").over(Window.partitionBy("key"))
    shared = rows.select("text").mapInArrow(keyed, "key long, seat long").select("seat", least.alias("least")).where("seat > least")
    blocks = components(shared.select(F.col("seat").alias("a"), F.col("least").alias("b"))).withColumnRenamed("node", "seat")

    known = sizes.where("node is not null")
    nodes = known.groupBy("node").agg(F.min("key").alias("key"))
    seated = known.select("node", "n", F.explode("seats").alias("seat")).distinct()
    members = stored(blocks.join(seated, "seat").join(nodes, "node").select("node", "root", "key", "n"), "similar_texts")
    links = block_links(rows, members, length, percent, limit)
    found = components(links)

    ids = nodes.join(found, "node", "left").select("node", "key", F.coalesce("root", "node").alias("root"))
    least_ids = ids.groupBy("root").agg(F.min("key").alias("component_id"))
    ids = ids.join(least_ids, "root").select("node", "component_id")
    return sizes.join(ids, "node", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "key").alias("component_id")
    )


def key_bits(keys: DataFrame, at: Column | None = None, size: int = FILTER_BITS) -> np.ndarray:
    """A bitmap of ``size`` bits with one set for each value of column ``key``: bit ``at``, by default that of its hash."""
    maps = keys.select((bit_of("key") if at is None else at).alias("at")).groupBy(F.bitmap_bucket_number("at").alias("bucket"))
    bits = np.zeros(size // 8, np.uint8)
    for row in maps.agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits")).collect():
        part = np.frombuffer(row["bits"], np.uint8)
        bits[(row["bucket"] - 1) * 4096 :][: len(part)] = part
    return bits


def bit_of(key: str) -> Column:
    """The bit of a key, numbered from 1 as Spark's bitmaps are."""
    return F.pmod(F.xxhash64(key), F.lit(FILTER_BITS)) + 1


def by_bit(rows: DataFrame, key: str, bits: np.ndarray, value: bool) -> DataFrame:
    """The rows whose key has its bit set, or those that have not. Nothing is shuffled."""
    at = free_name(rows, "bit")

    def run(batches):
        for batch in batches:
            place = batch.column(at).to_numpy() - 1
            found = (bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == value
            batch = batch.filter(pa.array(found))
            yield pa.RecordBatch.from_arrays(batch.columns[:-1], names=batch.schema.names[:-1])

    return rows.withColumn(at, bit_of(key)).mapInArrow(run, rows.schema)


def block_links(rows: DataFrame, members: DataFrame, length: int, percent: int, limit: int) -> DataFrame:
    """Links ``a``, ``b`` that connect the sets of each block as far as they are similar.

    Only texts that stand for a set in a block are read again. A bitmap of fixed size tells most
    others apart before anything is shuffled.
    """
    texts = by_bit(rows, "key", key_bits(members), True)
    parts = members.groupBy("root").agg(F.ceil(F.sum("n") / SLICE_SHINGLES).cast("int").alias("parts"))
    own = F.pmod(F.hash("node"), F.col("parts"))
    others = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda j: F.struct(F.least(own, j).alias("i"), F.greatest(own, j).alias("j")))
    dealt = members.join(parts, "root").select("node", "key", "root", F.explode(others).alias("part"))
    dealt = texts.join(dealt, "key").select("root", "part.i", "part.j", "node", "text")
    order = ["root", "i", "j"]

    def link(batches):
        now, nodes, hashes = None, [], []

        def done():
            if len(nodes) < 2:
                return
            ids, at = np.unique(np.array(nodes), return_index=True)
            at = at[np.argsort([len(hashes[k]) for k in at], kind="stable")]
            ids = np.array(nodes)[at]
            root = joined([hashes[k] for k in at], percent)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids[root])], names=["a", "b"])

        for part in slices(batches, "text", limit):
            sets = Sets(part.column("text"), length)
            places = zip(*(part.column(c).to_pylist() for c in order), strict=True)
            own = sets.nodes == part.column("node").to_numpy()  # else another text of the same key
            for k, place in enumerate(places):
                if place != now:
                    yield from done()
                    now, nodes, hashes = place, [], []
                if own[k]:
                    nodes.append(sets.nodes[k])
                    hashes.append(sets.hashes[sets.first[k] : sets.first[k + 1]].copy())
        yield from done()
        give_back()

    return dealt.repartition(*order).sortWithinPartitions(*order).mapInArrow(link, "a long, b long")


def join_documents(spark: SparkSession, root: str) -> DataFrame:
    """Number of 3-word shingles and component of each row of ``documents``, at a similarity of 0.9."""
    return similar(read_table(spark, root, "documents"))


def first_of_each(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row left of each component, the one with the smallest ``doc_id``.

    A ``doc_id`` may repeat or be null, so rows are known by it and their text together; null comes
    last. Rows that agree in both are copies, of which any one stays. Texts without words all stay.
    """
    key = free_name(docs, "key")
    marked = docs.withColumn(key, F.struct(F.isnull("doc_id").alias("unnamed"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text")))
    groups = similar(marked, key, length=length, percent=percent, limit=SLICE_BYTES // 4).where("n_shingles > 0")
    first = F.col(key) == F.col("component_id")
    found = stored(groups.groupBy(key, first.alias("first")).agg(F.count("*").alias("n")).where("not first or n > 1"), "similar_texts")

    def split(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        bits = key_bits(rows.select(F.col(key).alias("key")))
        return by_bit(marked, key, bits, True), by_bit(marked, key, bits, False)

    # Only rows whose bit is set can be among those found; the others needn't be shuffled.
    unsure, others = split(found)
    repeated = found.where("first").select(key)
    copies, _ = split(repeated)
    kept = others.union(unsure.join(found.select(key), key, "left_anti").select(marked.columns))
    return kept.union(copies.join(repeated, key, "left_semi").dropDuplicates([key]).select(marked.columns)).drop(key)
