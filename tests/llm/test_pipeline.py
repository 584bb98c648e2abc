"""The corpus pipeline end to end, and the jobs over whole tables."""

import os

import corpus_pipeline
from punchclock.llm import queries
from tests.llm.test_mixing import shared_targets


def test_stages_keep_columns_and_decisions_take_effect(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    before, columns = docs.count(), docs.columns
    kept = [before]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).persist()
        assert docs.columns == columns
        kept.append(docs.count())
    assert kept[0] > kept[1] > kept[2] == kept[3] != kept[4]
    tokens = corpus_pipeline.encode_tokens(spark, docs, sf001)
    assert tokens.count() == kept[4] and tokens.filter("not exact").count() == 0


def test_pipeline_on_odd_tables(spark, odd):
    tokens = corpus_pipeline.run(spark, odd)
    assert tokens.count() > 0 and tokens.filter("not exact").count() == 0


def test_mix_on_odd_tables_meets_targets(spark, odd):
    rows = queries.source_mix(spark, odd).collect()
    sizes, taken = {}, {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
    for source, target in shared_targets(sizes).items():
        assert abs(taken[source] - target) <= 0.03 * target + 5


def test_classifiers_on_held_out_labels(spark, sf001):
    labels = spark.read.parquet(os.path.join(os.path.dirname(sf001), "sf0.1", "labels.parquet"))
    folder = os.path.join(os.path.dirname(sf001), "sf0.1")
    toxic = queries.toxicity_scores(spark, folder).filter("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r.toxic for r in toxic) > 0.95 * len(toxic)
    good = queries.quality_scores(spark, folder).filter("held_out").join(labels, "doc_id").collect()
    assert sum(r.kept == bool(r.quality) for r in good) > 0.97 * len(good)
