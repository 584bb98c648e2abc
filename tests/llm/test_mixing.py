"""Source mixing against targets found by repeated sharing, and its promises on odd rows."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from punchclock.llm.mixing import key_bucket, mix_documents, plan_mix

SCHEMA = "doc_id long, text string, source string, size string"


def shared_targets(sizes: dict, weights=(5, 2, 1), share=1.5, most=2) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, full, left = {}, set(), share * sum(sizes.values())
    while True:
        rest = [s for s in order if s not in full]
        part = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        over = [s for s in rest if part[s] > most * sizes[s]]
        if not over:
            return target | part
        for s in over:
            full.add(s)
            target[s] = most * sizes[s]
            left -= target[s]


@pytest.fixture(scope="module")
def corpus():
    rows, key = [], 0
    for source, count, words in (("a", 400, 20), ("Z", 30, 100), ("é", 90, 7), (None, 50, 30), ("one", 1, 9), ("b", 900, 10), ("none", 3, 0)):
        for i in range(count):
            rows.append((key, " ".join(["word"] * (words + i % 5 if words else 0)), source, "clash"))
            key += 1
    return rows + [(key, None, "a", None), (None, "no id", "b", None), (7, "", "none", None)]


def test_targets_and_taken_words(spark, corpus):
    docs = spark.createDataFrame(corpus, SCHEMA)
    got = plan_mix(docs).collect()
    assert len(got) == len(corpus)
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in got:
        assert r.size == len((r.text or "").split()) and r.taken == r.copies * r.size <= 2 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        targets[r.source] = r.target
    assert all(r.source_size == sizes[r.source] for r in got)
    expected = shared_targets(sizes)
    assert targets == {s: pytest.approx(t) for s, t in expected.items()}
    for source, words in taken.items():
        assert abs(words - expected[source]) <= (5 if source != "one" else 9)
    whole = {r.source for r in got if r.source_size and r.target >= r.source_size}
    assert all(r.copies >= 1 for r in got if r.source in whole)
    assert sorted(map(str, got)) == sorted(map(str, plan_mix(docs.repartition(5)).collect()))


def test_better_documents_are_taken_more_often(spark):
    rows = [(i, "right " * 20 if i % 2 else "x " * 20, s, None) for s in ("a", "b") for i in range(2000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    plan = plan_mix(docs, weights=(1, 9), share=0.6).filter("source = 'a'")
    taken = {r.good: r.n for r in plan.groupBy((F.col("doc_id") % 2 == 1).alias("good")).agg(F.sum("copies").alias("n")).collect()}
    assert taken[True] > 1.3 * taken[False] > 0


@pytest.mark.parametrize("weight", [1.0, 0.1, 0.001])
def test_no_bucket_of_keys_holds_much_of_a_source(spark, weight):
    rows = spark.range(200_000).select((-F.log((F.col("id") + 0.5) / 200_000) / weight).alias("key"))
    buckets = rows.groupBy(key_bucket(F.col("key")).alias("bucket")).agg(F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high"))
    found = buckets.orderBy("bucket").collect()
    assert max(r.n for r in found) < 20
    assert all(a.high < b.low for a, b in zip(found, found[1:]))


def test_mix_repeats_whole_documents(spark, corpus):
    docs = spark.createDataFrame(corpus, SCHEMA)
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    planned = plan_mix(docs).agg(F.sum("copies")).first()[0]
    assert mixed.count() == planned and set(mixed.select("text").distinct().collect()) <= set(docs.select("text").distinct().collect())


def test_empty_and_wordless_tables(spark):
    assert plan_mix(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = plan_mix(spark.createDataFrame([(1, " ", "a", None), (2, None, None, None)], SCHEMA)).collect()
    assert [(r.size, r.target, r.taken) for r in rows] == [(0, 0, 0)] * 2
