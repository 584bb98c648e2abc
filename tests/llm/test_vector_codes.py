"""Vector codes against plain integer arithmetic over all entries."""

import hashlib
import math
import os
from collections import defaultdict

import numpy as np
import pytest

from punchclock.llm import queries, vector_codes


def plain_codes(rows, parts=8, entries=16, rounds=6):
    """(vec_id, code, error, label error, digest of the codebooks) of every usable row."""
    kept = [(i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: r[:2])
    size = len(kept[0][1]) // parts
    cut = np.array([r[1] for r in kept]).reshape(len(kept), parts, size)
    books = [cut[:entries, p].copy() for p in range(parts)]
    for turn in range(rounds + 1):
        distances = [((cut[:, p, None] - books[p]) ** 2).sum(2) for p in range(parts)]
        index = [d.argmin(1) for d in distances]
        for p in range(parts if turn < rounds else 0):
            for e in set(index[p].tolist()):
                books[p][e] = cut[index[p] == e, p].sum(0) // (index[p] == e).sum()
    errors = sum(d.min(1) for d in distances).tolist()
    by_label = defaultdict(int)
    for (_, _, label), error in zip(kept, errors):
        by_label[label] += error
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel().tolist()).encode()).hexdigest()
    codes = ["".join(f"{i[r]:02x}" for i in index) for r in range(len(kept))]
    return sorted((r[0], c, e, by_label[r[2]], digest) for r, c, e in zip(kept, codes, errors))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_query_equals_plain_codes(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = [tuple(r) for r in spark.read.parquet(f"{path}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    got = queries.compressed_embeddings(spark, path).select("vec_id", "code", "error", "label_error", "codebooks_sha256")
    assert sorted(map(tuple, got.collect())) == plain_codes(rows)


def test_odd_vectors_and_ties(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.0] * 8, None), (2, [1.0] * 8, None), (2, [1.0] * 8, 3), (3, [0.5] * 8, 3), (4, None, 3), (5, [], 3)]
    rows += [(6, [nan] + [0.0] * 7, 3), (7, [0.0] * 7 + [inf], None), (8, [None] + [0.0] * 7, 3), (9, [-0.9, 9.0] * 4, 3)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").selectExpr("*", "'clash' as code")
    books = vector_codes.train_codebooks(vectors, parts=4, entries=2, rounds=3)
    codes = vector_codes.encode_vectors(vectors, books)
    got = [(r.vec_id, r.code.hex(), r.error, r.label_error, vector_codes.codebooks_digest(books)) for r in vector_codes.add_label_error(codes).collect()]
    assert sorted(got) == plain_codes(rows, 4, 2, 3)
    for row in vector_codes.decode_vectors(codes, books).collect():
        numbers = np.concatenate([books[p, b] for p, b in enumerate(row.code)])
        assert row.decoded == (numbers / 4096).tolist()


def test_cells_never_hide_the_nearest_entry(monkeypatch):
    rng = np.random.default_rng(1)
    monkeypatch.setattr(vector_codes, "MOST_CELLS", 50)
    for spread in (3, 700, 50_000):
        entries, parts = (rng.integers(-spread, spread, (n, 4)) for n in (19, 3000))
        finder = vector_codes.NearestEntries(entries)
        for batch in (parts[:1000], parts[1000:], parts[:500]):
            distances = ((batch[:, None] - entries) ** 2).sum(2)
            index, best = finder.find(batch)
            assert (index == distances.argmin(1)).all() and (best == distances.min(1)).all()


def test_empty_table(spark):
    empty = spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<float>, label int")
    books = vector_codes.train_codebooks(empty)
    assert vector_codes.encode_vectors(empty, books).collect() == []
    assert vector_codes.encode_vectors(empty.limit(0), books).collect() == []
