"""Nearest neighbours against brute force: recall, exact scores, ties and odd vectors."""

import math
import os

import numpy as np

from punchclock.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, rank string"


def brute(vectors: dict, query: int, k: int) -> list[tuple[int, float]]:
    scored = sorted((float(np.sqrt(((v - vectors[query]) ** 2).sum())), i) for i, v in vectors.items() if i != query)
    return [(i, s) for s, i in scored[:k]]


def test_recall_and_scores_on_embeddings(spark, sf0001):
    table = spark.read.parquet(os.path.join(os.path.dirname(sf0001), "sf0.1", "embeddings.parquet"))
    vectors = {r.vec_id: np.array(r.embedding, np.float64) for r in table.collect()}
    got: dict[int, list] = {}
    for r in nearest_neighbours(table, "id % 100 = 0").orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(got[r.query_id])
        assert math.isclose(r.score, np.linalg.norm(vectors[r.query_id] - vectors[r.vec_id]), rel_tol=1e-12)
    assert sorted(got) == [i for i in sorted(vectors) if i % 100 == 0]
    hits = [len({i for i, _ in brute(vectors, q, 10)} & {i for i, _ in found}) for q, found in got.items()]
    assert sum(hits) >= 0.9 * 10 * len(got)


def test_copies_ties_and_unusable_vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [1.0, 2.0], "x") for i in range(500, 0, -1)] + [(600 + i, rng.normal(size=2).tolist(), "x") for i in range(300)]
    odd = [(1000, None, None), (1001, [0.0, 0.0], None), (1002, [float("nan"), 1.0], None), (1003, [None, 1.0], None)]
    odd += [(1004, [float("inf"), 1.0], None), (1005, [1.0], None), (None, [1.0, 2.0], None)]
    found = nearest_neighbours(spark.createDataFrame(rows + odd, SCHEMA), "id % 100 = 0", search_share=4.0).orderBy("query_id", "rank").collect()
    vectors = {i: np.array(v, np.float32).astype(float) for i, v, _ in rows}
    for query in {r.query_id for r in found}:
        assert [r.vec_id for r in found if r.query_id == query] == [i for i, _ in brute(vectors, query, 10)]
    assert {r.query_id for r in found} == {i for i in vectors if i % 100 == 0}


def test_few_candidates_and_empty_table(spark):
    few = spark.createDataFrame([(100, [1.0, 0.0], None), (2, [0.0, 1.0], None), (3, [1.0, 1.0], None)], SCHEMA)
    assert [(r.rank, r.vec_id) for r in nearest_neighbours(few, "id % 100 = 0").orderBy("rank").collect()] == [(1, 3), (2, 2)]
    assert nearest_neighbours(spark.createDataFrame([], SCHEMA), "id % 100 = 0").collect() == []
