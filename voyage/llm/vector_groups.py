"""Vectors of equal label within a cosine threshold: exact links through cover trees.

Vectors are scaled to length one, where a cosine threshold is a distance. Each label's vectors are
dealt into cells around pivots; a vector also visits every cell where a partner can live by the
triangle inequality, and crowded cells are dealt out in slices, each pair of slices to a task. In a
task, a cover tree holds nested levels with halving radii. Two trees are walked together: pairs of
nodes that are too far apart for their covering radii are left out, pairs that lie within the
threshold as a whole are linked as a whole, and the rest is opened further, down to single vectors.

Vectors that are null, zero or hold null or non-finite components, and those without a label, link
with nothing. Repeated rows are vectors of their own and link with each other; equal vectors are
compared with others only once.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from voyage.config import materialize
from voyage.llm.components import components
from voyage.sources.tables import read_table

#: Vectors that a cell or slice should hold, and the most pivots, which every task gets.
SLICE_ROWS = 8192
PIVOTS = 2048
BATCH = 128  # points among which new centres are chosen at once
SLACK = 1e-9


def unit(column: pa.Array) -> list[np.ndarray | None]:
    """Each vector in double precision and of length one; None if it has no direction."""
    out = []
    for value in column:
        x = None if value.as_py() is None else value.values.to_numpy(zero_copy_only=False).astype(float)
        if x is not None and len(x) and np.isfinite(x).all() and x.any():
            x = x / np.abs(x).max()
            out.append(x / np.sqrt(x @ x))
        else:
            out.append(None)
    return out


class CoverTree:
    """Nodes of nested levels: each has a centre, the radius that covers its points, and parts of half the radius."""

    def __init__(self, points: np.ndarray) -> None:
        self.points = points
        self.centre, self.radius, self.members, self.parts = [], [], [], []
        self.add(0, np.arange(len(points)))
        waiting = [(0, 2.0)]
        while waiting:
            node, reach = waiting.pop()
            if self.radius[node] == 0:
                continue
            left, parts = self.members[node], []
            left = np.concatenate([[self.centre[node]], left[left != self.centre[node]]])
            while len(left):
                centres = self.apart(left[:BATCH], reach / 2)
                near = self.distances(left, centres, reach) <= reach / 2
                first, some = near.argmax(axis=1), near.any(axis=1)
                order = np.argsort(first[some], kind="stable")
                groups = np.split(left[some][order], np.searchsorted(first[some][order], np.arange(1, len(centres))))
                parts += [self.add(c, members) for c, members in zip(centres, groups, strict=True)]
                left = left[~some]
            self.parts[node] = np.array(parts)
            waiting += [(part, reach / 2) for part in parts]
        self.centre, self.radius = np.array(self.centre), np.array(self.radius)

    def distances(self, a: np.ndarray, b: np.ndarray, reach: float) -> np.ndarray:
        """Distances between points; by differences where products would be too coarse."""
        if reach > 1e-3:
            return np.sqrt(np.maximum(2 - 2 * self.points[a] @ self.points[b].T, 0))
        return np.column_stack([np.sqrt(((self.points[a] - self.points[k]) ** 2).sum(axis=1)) for k in b])

    def apart(self, some: np.ndarray, reach: float) -> np.ndarray:
        """The first of ``some`` points, and in turn each that no earlier one covers."""
        near = self.distances(some, some, reach) <= reach
        covered, chosen = np.zeros(len(some), bool), []
        for k in range(len(some)):
            if not covered[k]:
                chosen.append(k)
                covered |= near[k]
        return some[chosen]

    def add(self, centre: int, members: np.ndarray) -> int:
        radius = np.sqrt(((self.points[members] - self.points[centre]) ** 2).sum(axis=1).max()) if len(members) > 1 else 0
        self.centre.append(centre)
        self.radius.append(float(radius))
        self.members.append(members)
        self.parts.append(None)
        return len(self.centre) - 1

    def opened(self, node: int) -> np.ndarray:
        """The parts of a node, or the node itself if its points are all equal."""
        return np.array([node]) if self.parts[node] is None else self.parts[node]


def linked(a: CoverTree, b: CoverTree, cosine: float, rows: int = 1024):
    """All links between the points of two trees, as pairs of member arrays that link as a whole."""
    reach = np.sqrt(2 - 2 * cosine)
    waiting = [(0, 0)]
    while waiting:
        x, y = waiting.pop()
        ys = b.opened(y)
        for xs in np.array_split(a.opened(x), len(a.opened(x)) // rows + 1):
            cosines = a.points[a.centre[xs]] @ b.points[b.centre[ys]].T
            apart = np.sqrt(np.maximum(2 - 2 * cosines, 0))
            wide = a.radius[xs][:, None] + b.radius[ys][None]
            single = wide == 0
            whole = np.where(single, cosines >= cosine, apart + wide <= reach - SLACK)
            for i in np.flatnonzero(whole.any(axis=1)):
                yield a.members[xs[i]], np.concatenate([b.members[y] for y in ys[whole[i]]])
            for i, j in np.argwhere(~whole & ~single & (apart - wide <= reach + SLACK)):
                waiting.append((int(xs[i]), int(ys[j])))


def near_groups(vectors: DataFrame, cosine: float = 0.98, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """One row for each vector: ``key``, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other vectors of the same label with a cosine of at least ``cosine``,
    ``component_id`` is the smallest key that links lead to, and ``kept`` tells whether it is the row's own.
    """
    codes = [F.xxhash64(vector).alias("code"), F.xxhash64(F.lit(1), vector).alias("code2")]
    rows = vectors.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(label).alias("label"), F.col(vector).alias("vector"), *codes)
    rows = materialize(rows)
    reach = float(np.sqrt(2 - 2 * cosine))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = rows.where(F.col("label").isNotNull() & finite)

    # Equal vectors of a label, known by 128 bits of hashes, go on as one row that counts for all of them.
    same = ["label", "code", "code2"]
    copies = materialize(usable.groupBy(*same).agg(F.min("row").alias("first"), F.count("*").alias("copies")))
    usable = usable.join(copies.select(F.col("first").alias("row"), "copies"), "row")

    # A label gets a pivot for every SLICE_ROWS vectors, as far as the fixed number of pivots goes.
    sizes = usable.groupBy("label").agg(F.count("*").alias("n")).where(F.col("n") > SLICE_ROWS)
    drawn = usable.join(sizes, "label").where(F.pmod(F.xxhash64("row"), F.lit(SLICE_ROWS)) == 0)
    pivots = defaultdict(list)
    for r in drawn.orderBy(F.xxhash64("row", F.lit(1))).limit(PIVOTS).select("label", "vector").collect():
        pivots[r["label"]] += [x for x in unit(pa.array([r["vector"]], pa.list_(pa.float64()))) if x is not None]
    pivots = {k: np.array(v) for k, v in pivots.items() if v}

    def placed(batches):
        """Each vector once in the cell of its nearest pivot, and as a guest in earlier cells within reach."""
        for batch in batches:
            out = []
            for r, name, n, x in zip(*(batch.column(c).to_pylist() for c in ("row", "label", "copies")), unit(batch.column("vector")), strict=True):
                if x is None:
                    continue
                apart = np.sqrt(((pivots[name] - x) ** 2).sum(axis=1)) if name in pivots else np.zeros(1)
                home = int(apart.argmin())
                guest = np.flatnonzero(apart[:home] <= apart[home] + 2 * reach + SLACK)
                out += [(r, name, n, cell, cell == home, x) for cell in [home, *guest.tolist()]]
            columns = list(zip(*out, strict=True)) or [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=["row", "label", "copies", "cell", "home", "vector"])

    kind = rows.schema["label"].dataType
    kinds = [pa.int64(), to_arrow_type(kind), pa.int64(), pa.int32(), pa.bool_(), pa.list_(pa.float64())]
    cells = usable.select("row", "label", "copies", "vector").mapInArrow(placed, f"row long, label {kind.simpleString()}, copies long, cell int, home boolean, vector array<double>")
    cells = materialize(cells)
    parts = cells.groupBy("label", "cell").agg(F.ceil(F.count("*") / (2 * SLICE_ROWS)).cast("int").alias("parts"))
    own = F.pmod(F.hash("row"), F.col("parts"))
    others = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda j: F.struct(F.least(own, j).alias("i"), F.greatest(own, j).alias("j")))
    dealt = cells.join(parts, ["label", "cell"]).select("label", "cell", "row", "copies", "home", "vector", own.alias("own"), F.explode(others).alias("part"))
    order = ["label", "cell", "i", "j"]
    dealt = dealt.select("label", "cell", "part.i", "part.j", "own", "home", "row", "copies", "vector").repartition(*order).sortWithinPartitions(*order)

    def link(batches):
        now, held = None, []

        def done():
            if len(held) > 1 or (held and held[0][4] > 1):
                ids, n, root = counted(held, now[2] == now[3], cosine)
                yield pa.RecordBatch.from_arrays([pa.array(ids[n > 0]), pa.array(n[n > 0]), pa.array(ids[root][n > 0])], names=["row", "n", "root"])

        for batch in batches:
            places = zip(*(batch.column(c).to_pylist() for c in order), strict=True)
            rest = zip(*(batch.column(c).to_pylist() for c in ("row", "home", "own", "copies")), batch.column("vector"), strict=True)
            for place, (r, home, part, n, x) in zip(places, rest, strict=True):
                if place != now:
                    yield from done()
                    now, held = place, []
                held.append((r, home, part == place[2], x.values.to_numpy(), n))
        yield from done()

    links = materialize(dealt.mapInArrow(link, "row long, n long, root long"))
    found = components(links.select(F.col("row").alias("a"), F.col("root").alias("b")))
    firsts = rows.select("key", "row", *same).join(copies, same, "left").select("key", F.coalesce("first", "row").alias("row"))
    result = firsts.join(links.groupBy("row").agg(F.sum("n").alias("n")), "row", "left")
    result = result.join(found.withColumnRenamed("node", "row"), "row", "left").withColumn("root", F.coalesce("root", "row"))
    least = result.groupBy("root").agg(F.min("key").alias("least"))
    return result.join(least, "root").select(
        F.col("key").alias(key), F.coalesce("n", F.lit(0)).alias("n_links"), F.col("least").alias("component_id"), (F.col("key") == F.col("least")).alias("kept")
    )


def counted(held: list[tuple], same: bool, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row ids of a task's vectors, how many links each has there, and the first row that they lead to.

    Each of ``held`` has its row id, whether it is at home, whether it is of the first slice, the vector and
    for how many equal ones it stands.
    Links count here if one of the two vectors at least is at home, and, with two slices, if they are
    of different ones.
    """
    ids = np.array([h[0] for h in held])
    home, early = np.array([h[1] for h in held]), np.array([h[2] for h in held])
    points = np.array([h[3] for h in held])
    copies = np.array([h[4] for h in held])
    n, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
    groups = [np.flatnonzero(g) for g in ((home, ~home) if same else (home & early, ~home & early, home & ~early, ~home & ~early))]
    sides = [(0, 0), (0, 1)] if same else [(0, 2), (0, 3), (1, 2)]
    trees = [CoverTree(points[g]) if len(g) else None for g in groups]
    for p, q in sides:
        if trees[p] is None or trees[q] is None:
            continue
        for x, y in linked(trees[p], trees[q], cosine):
            x, y = groups[p][x], groups[q][y]
            n[x] += copies[y].sum()
            if p != q:
                n[y] += copies[x].sum()
            first = root[x[0]]
            if (root[x] != first).any() or (root[y] != first).any():
                together = np.unique(np.concatenate([root[x], root[y]]))
                root[np.isin(root, together)] = together[0]
        if p == q:
            n[groups[p]] -= 1  # each vector has met itself
    return ids, n, root


def group_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links, component and whether to keep it for each row of ``embeddings``, at a cosine of 0.98."""
    return near_groups(read_table(spark, root, "embeddings"))
