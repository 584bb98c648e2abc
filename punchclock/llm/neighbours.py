"""Approximate nearest neighbours by a forest of random-projection trees.

The trees are fitted on a bounded sample, and then every vector is placed in one leaf per
tree. A query searches all trees through one priority queue: the branch whose splitting
planes lie nearest comes next, whichever tree it is in, until the leaves reached hold enough
vectors. All vectors in these leaves are ranked by their exact distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punchclock.llm.texts import checkpointed

# Vectors of one leaf compared in one task; fuller leaves are split among several.
GROUP_ROWS = 20_000
# Pairs of query and vector compared at once.
BLOCK_PAIRS = 200_000
# Relative error allowed for distances from a matrix product; exact ones follow for what remains.
ROUNDING = 1e-9


@dataclass
class Forest:
    """All nodes of all trees. A child below zero is leaf number ``-1 - child``."""

    roots: list[int]
    planes: np.ndarray
    offsets: np.ndarray
    children: np.ndarray
    leaves: int

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """Leaf of each vector in each tree."""
        out = np.empty((len(vectors), len(self.roots)), np.int64)
        for tree, root in enumerate(self.roots):
            node = np.full(len(vectors), root)
            while len(inner := np.flatnonzero(node >= 0)):
                at = node[inner]
                side = np.einsum("ij,ij->i", vectors[inner], self.planes[at]) > self.offsets[at]
                node[inner] = self.children[at, side.astype(np.int64)]
            out[:, tree] = -1 - node
        return out

    def search(self, vector: np.ndarray, held: np.ndarray, wanted: int) -> list[int]:
        """Leaves in order of nearness, until they hold ``wanted`` vectors; ``held`` counts those."""
        margins = (self.planes @ vector - self.offsets).tolist()
        queue = [(0.0, root) for root in self.roots]
        found, total = [], 0
        while queue and total < wanted:
            distance, node = heappop(queue)
            while node >= 0:
                margin = margins[node]
                near, far = self.children[node, int(margin > 0)], self.children[node, int(margin <= 0)]
                heappush(queue, (distance + margin * margin, int(far)))
                node = int(near)
            found.append(-1 - node)
            total += int(held[-1 - node])
        return found


def fit_forest(sample: np.ndarray, trees: int, leaf_size: int, seed: int = 3) -> Forest:
    """Split the sample by planes half-way between two random members, down to ``leaf_size``."""
    rng = np.random.default_rng(seed)
    planes, offsets, children = [], [], []
    leaves = 0

    def grow(members: np.ndarray) -> int:
        nonlocal leaves
        for _ in range(5 if len(members) > leaf_size else 0):
            a, b = sample[rng.choice(members, 2, replace=False)]
            length = np.linalg.norm(a - b)
            if not length:
                continue
            plane = (a - b) / length
            values = sample[members] @ plane
            offset = float(np.median(values))
            above = values > offset
            if not 0 < above.sum() < len(members):
                continue
            node = len(planes)
            planes.append(plane)
            offsets.append(offset)
            children.append([0, 0])
            children[node] = [grow(members[~above]), grow(members[above])]
            return node
        leaves += 1
        return -leaves

    roots = [grow(np.arange(len(sample))) for _ in range(trees)]
    width = sample.shape[1]
    return Forest(roots, np.array(planes).reshape(-1, width), np.array(offsets), np.array(children, np.int64).reshape(-1, 2), leaves)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(((a - b) ** 2).sum(axis=-1))


def _nearest_pairs(asked: np.ndarray, radius: np.ndarray, known: np.ndarray, items: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Rows of ``asked``, the ``k`` nearest items of each within its radius, and exact distances."""
    norms = (known**2).sum(axis=1)
    found = []
    step = max(1, BLOCK_PAIRS // len(known))
    for start in range(0, len(asked), step):
        some = asked[start : start + step]
        sizes = (some**2).sum(axis=1)[:, None] + norms
        squares = sizes - 2 * some @ known.T
        limit = radius[start : start + step] ** 2 * (1 + ROUNDING)
        if len(known) > k:
            limit = np.minimum(limit, np.partition(squares + ROUNDING * sizes, k - 1, axis=1)[:, k - 1])
        query, member = np.nonzero(~(squares - ROUNDING * sizes > limit[:, None]))
        score = _distances(known[member], some[query])
        order = np.lexsort((items[member], score, query))
        query = query[order]
        best = np.arange(len(query)) - np.searchsorted(query, query) < k
        found.append((query[best] + start, items[member[order][best]], score[order][best]))
    return tuple(np.concatenate(column) for column in zip(*found))


def _distinct_vectors(vectors: DataFrame, id_col: str, vector_col: str, kept_ids: int) -> tuple[DataFrame, DataFrame]:
    """Usable rows (id, vector), and each different vector once with its smallest ids."""
    value = F.col(f"`{vector_col}`").cast("array<double>")
    rows = vectors.select(F.col(f"`{id_col}`").cast("long").alias("id"), value.alias("vector")).filter(
        F.col("id").isNotNull()
        & F.col("vector").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0)
    )
    same = Window.partitionBy("hash", "vector").orderBy("id")
    first = rows.withColumn("hash", F.xxhash64("vector")).withColumn("n", F.row_number().over(same)).filter(F.col("n") <= kept_ids)
    classes = first.groupBy("hash", "vector").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    return rows, classes.select(F.col("ids")[0].alias("item"), "vector", "ids")


def nearest_neighbours(
    vectors: DataFrame,
    is_query: str,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    trees: int = 4,
    leaf_size: int = 100,
    sample_size: int = 10_000,
    search_share: float = 1.0,
) -> DataFrame:
    """The ``k`` nearest other vectors of every query, by Euclidean distance.

    ``is_query`` is a condition on ``id``. Returns (query_id, rank, vec_id, score), ties to
    the smaller id; fewer than ``k`` rows where there are fewer candidates. Null, zero,
    non-finite vectors, vectors with null parts or of an unusual length, and rows without an
    id take no part. Equal vectors are searched once and count with all their ids.

    ``sample_size`` bounds the vectors that shape the trees; all are indexed. A query looks
    at leaves until their entries over all trees reach ``search_share`` times the number of
    vectors. The default suits vectors without clusters; clustered ones need far less.
    """
    rows, classes = _distinct_vectors(vectors, id_col, vector_col, k + 1)
    classes = checkpointed(classes)
    width = classes.agg(F.mode(F.size("vector"), deterministic=True)).first()[0]
    schema = "query_id long, rank int, vec_id long, score double"
    if width is None:
        return vectors.sparkSession.createDataFrame([], schema)
    classes, rows = (d.filter(F.size("vector") == width) for d in (classes, rows))
    sample = classes.orderBy(F.xxhash64("item"), "item").limit(sample_size).select("vector").toArrow()
    sample = _matrix(sample.column("vector").combine_chunks(), width)
    forest = fit_forest(sample, trees, leaf_size)
    sample_leaves = forest.place(sample)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = forest.place(_matrix(batch.column("vector"), width))
            at = pa.array(np.arange(0, leaves.size + 1, leaves.shape[1], dtype=np.int32))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(at, leaves.ravel())], names=["item", "vector", "leaves"])

    placed = classes.select("item", "vector").mapInArrow(place, "item long, vector array<double>, leaves array<long>")
    entries = placed.select("item", "vector", F.explode("leaves").alias("leaf"))
    held = np.zeros(forest.leaves, np.int64)
    for leaf, count in entries.groupBy("leaf").count().collect():  # one row per leaf of the bounded forest
        held[leaf] = count
    parts = -(-held // GROUP_ROWS)
    wanted = int(search_share * held.sum() / trees)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query, vector in zip(batch.column("id").to_pylist(), _matrix(batch.column("vector"), width)):
                found = np.array(forest.search(vector, held, wanted))
                # So many vectors of the sample lie in these leaves that none further away can be wanted.
                reached = np.isin(np.arange(forest.leaves), found)[sample_leaves].any(axis=1)
                near = _distances(sample[reached], vector)
                radius = np.partition(near, k)[k] if len(near) > k else np.inf
                leaf = np.repeat(found, parts[found])
                part = np.concatenate([np.arange(n) for n in parts[found]])
                at = pa.array(np.arange(0, (len(leaf) + 1) * width, width, dtype=np.int32))
                same = pa.ListArray.from_arrays(at, np.tile(vector, len(leaf)))
                columns = [pa.array(leaf), pa.array(part), pa.array(np.full(len(leaf), query)), pa.array(np.full(len(leaf), radius)), same]
                yield pa.RecordBatch.from_arrays(columns, names=["leaf", "part", "id", "radius", "vector"])

    def rank(queries: pa.Table, members: pa.Table) -> pa.Table:
        names = ["query_id", "item", "score"]
        if not queries.num_rows or not members.num_rows:
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64())], names=names)
        asked, known = (_matrix(t.column("vector").combine_chunks(), width) for t in (queries, members))
        row, item, score = _nearest_pairs(asked, queries.column("radius").to_numpy(), known, members.column("item").to_numpy(), k + 1)
        return pa.table([queries.column("id").to_numpy()[row], item, score], names=names)

    split = F.element_at(F.array(*[F.lit(int(p)) for p in parts]), (F.col("leaf") + 1).cast("int"))
    members = entries.withColumn("part", F.pmod(F.xxhash64("item"), split).cast("long"))
    visits = rows.filter(is_query).mapInArrow(visit, "leaf long, part long, id long, radius double, vector array<double>")
    ranked = visits.groupBy("leaf", "part").cogroup(members.groupBy("leaf", "part")).applyInArrow(rank, "query_id long, item long, score double")
    nearest = Window.partitionBy("query_id").orderBy("score", "item")
    ranked = ranked.groupBy("query_id", "item").agg(F.min("score").alias("score"))
    best = ranked.withColumn("n", F.row_number().over(nearest)).filter(F.col("n") <= k + 1)
    found = best.join(classes.select("item", "ids"), "item").select("query_id", "score", F.explode("ids").alias("vec_id"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    found = found.filter("vec_id <> query_id").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return found.select("query_id", "rank", "vec_id", "score")
