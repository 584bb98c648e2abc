"""The salted lookup join equals a plain left join, whatever share a hot key holds."""

from __future__ import annotations

from pyspark.sql import functions as F

from punchclock.operators import joins
from punchclock.operators.joins import hot_keys, lookup_left_join, salted_left_join


def test_salted_join_equals_plain_join(spark):
    # A third of the rows carry key 1, the rest spread over 500 keys; some keys have no match.
    big = spark.range(30_000).select(
        F.col("id"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 500 + 2).cast("long").alias("k"),
    )
    lookup = spark.range(0, 400).select(F.col("id").alias("k"), (F.col("id") * 10).alias("v"))
    got = salted_left_join(big, lookup, "k", big.select("k"), row_id="id")
    want = big.join(lookup, "k", "left")
    assert got.count() == big.count()
    assert sorted(got.select("id", "k", "v").collect()) == sorted(want.select("id", "k", "v").collect())


def test_hot_keys_are_bounded(spark):
    keys = spark.range(10_000).select((F.col("id") % 7).alias("k"))
    spread = 5
    hot = hot_keys(keys, "k", spread).collect()
    assert len(hot) < spread
    assert {r["k"] for r in hot} == set()  # each key holds 1/7 of rows, below 1/5
    skewed = keys.withColumn("k", F.when(F.col("k") < 3, F.lit(0)).otherwise(F.col("k")))
    assert {r["k"] for r in hot_keys(skewed, "k", spread).collect()} == {0}


def test_lookup_join_takes_both_paths(spark, monkeypatch):
    big = spark.range(5_000).select(F.col("id"), (F.col("id") % 50).alias("k"))
    lookup = spark.range(0, 40).select(F.col("id").alias("k"), F.lit(True).alias("flag"))
    want = sorted(big.join(lookup, "k", "left").collect())
    assert sorted(lookup_left_join(big, lookup, "k", big.select("k"), "id").collect()) == want
    monkeypatch.setattr(joins, "BROADCAST_LOOKUP_ROWS", 10)
    salted = lookup_left_join(big, lookup, "k", big.select("k"), "id")
    assert "_salt" in salted._jdf.queryExecution().analyzed().toString()
    assert sorted(salted.collect()) == want
