"""Toxicity and quality classifiers: held-out accuracy and odd rows. All texts are made up."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from punchclock.llm.quality import add_quality, co_train, train_quality
from punchclock.llm.toxicity import FactorizationMachine, add_toxicity, train_toxicity


def accuracy(rows, score, label):
    return sum((r[score] >= 0.5) == bool(r[label]) for r in rows) / len(rows)


def test_factorization_machine_learns_what_no_sum_of_weights_can():
    rng = np.random.default_rng(2)
    present = rng.random((800, 4)) < 0.5
    label = (present[:, 0] == present[:, 1]).astype(float)
    doc, term = np.nonzero(present)
    model = FactorizationMachine(np.arange(4), 0.0, np.zeros(4), rng.normal(scale=0.1, size=(4, 4)))
    model.fit(doc, term, label, steps=600)
    assert ((model.predict(doc, term, 800) >= 0.5) == label).mean() > 0.95


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("aeinrst") for _ in range(rng.randint(3, 7)))
    rows = []
    for i in range(600):
        words = [word() for _ in range(60)]
        toxic, good = i % 5 == 0, i % 3 != 0
        if toxic:
            words[rng.randrange(60)] = "grobbul" + rng.choice(["", "s", "ish", "ated"])
        if not good:
            words = [w + "%%%" for w in words]
        rows.append((i, " ".join(words), "xx", f"s{i % 3}", int(toxic), int(good), "clash"))
    return rows


SCHEMA = "doc_id long, text string, lang string, source string, toxic int, quality int, score string"
ODD = [(None, None, None, None, None, None, None), (-1, "", "", "", None, None, None), (-2, "word " * 50_000, None, "s1", None, None, None)]


def test_toxicity_of_held_out_texts(spark, texts):
    docs = spark.createDataFrame(texts + ODD, SCHEMA)
    model = train_toxicity(docs.filter("doc_id % 4 <> 0"))
    scored = add_toxicity(docs, model)
    assert scored.columns == ["doc_id", "text", "lang", "source", "toxic", "quality", "score"]
    rows = scored.collect()
    assert len(rows) == len(texts) + len(ODD) and all(0 <= r.score <= 1 for r in rows)
    assert accuracy([r for r in rows if r.toxic is not None and r.doc_id % 4 == 0], "score", "toxic") > 0.95


def test_toxicity_without_usable_labels(spark, texts):
    docs = spark.createDataFrame(texts[:9], SCHEMA)
    scores = {r.score for r in add_toxicity(docs, train_toxicity(docs.filter("toxic = 0"))).collect()}
    assert len(scores) == 1 and scores.pop() < 0.5
    assert {r.score for r in add_toxicity(docs, train_toxicity(docs.limit(0))).collect()} == {0.5}


def test_quality_of_held_out_texts(spark, texts):
    docs = spark.createDataFrame(texts + ODD, SCHEMA)
    labels = docs.filter("doc_id % 4 = 1").select("doc_id", "quality")
    rows = add_quality(docs, train_quality(docs, labels)).collect()
    assert len(rows) == len(texts) + len(ODD)
    assert accuracy([r for r in rows if r.quality is not None and r.doc_id % 4 != 1], "quality_score", "quality") > 0.95
    assert [r.quality_score for r in rows if r.doc_id in (None, -1)] == [0.0, 0.0]


def test_quality_without_labels_keeps_texts(spark, texts):
    docs = spark.createDataFrame(texts[:5] + ODD, SCHEMA)
    model = train_quality(docs, docs.filter(F.lit(False)))
    assert model is None
    assert sorted(r.quality_score for r in add_quality(docs, model).collect()) == [0.0] * 2 + [1.0] * 6


@pytest.mark.parametrize("bad, most", [(1, 10_000), (3, 10_000), (6, 40)])
def test_few_bad_labels_among_many_good_ones_still_teach(spark, texts, bad, most):
    docs = spark.createDataFrame(texts, SCHEMA)
    labels = docs.filter(f"quality = 1 or doc_id < {3 * bad}").select("doc_id", "quality")
    model = train_quality(docs, labels, max_labelled=most)
    assert model is not None
    assert accuracy(add_quality(docs, model).collect(), "quality_score", "quality") > 0.95


def test_views_teach_each_other():
    rng = np.random.default_rng(6)
    truth = rng.integers(0, 2, 2000)
    views = [truth[:, None] + rng.normal(scale=s, size=(2000, 3)) for s in (0.6, 0.8)]
    label = np.where(np.arange(2000) < 60, truth, -1)
    model = co_train(*views, label)
    assert ((model.score(*views) >= 0.5) == truth)[60:].mean() > 0.93
