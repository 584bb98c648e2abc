"""Mix the sources of a corpus to target weights, by weighted sampling without replacement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from punchclock.llm.texts import checkpointed

WORD = r"[^\x20\x09-\x0D]+"
# Buckets of sampling keys for each factor e between keys.
BUCKETS = 1 << 13
# Beyond so many sources, their table is joined by shuffle instead of being broadcast.
MAX_BROADCAST_SOURCES = 100_000


def typical_word_weight(text: Column, size: Column) -> Column:
    """Quality weight from 0.1 to 1: highest where words are about five characters long."""
    mean = F.length(text) / F.greatest(size, F.lit(1)) - 1
    return F.greatest(1 / (1 + F.abs(mean - 5) / 5), F.lit(0.1))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, max_epochs: float) -> DataFrame:
    """Target size per source: (source, source_size, target).

    Sources in code-point order, null last, take ``weights`` in turn and divide ``share``
    times the total size. A target stops at ``max_epochs`` times its source's size; what is
    over goes to the others by weight. In order of the level at which sources fill up, a
    source is full if it could not hold its part of what the earlier ones left.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place + 1).cast("int"))
    table = totals.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(max_epochs))
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * float(share) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    table = table.withColumn("level", left / F.sum("weight").over(onward))
    open_level = F.when(F.col("most") > F.col("weight") * F.col("level"), F.col("level"))
    table = table.withColumn("first_open", F.first(open_level, ignorenulls=True).over(filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    target = F.least("most", F.coalesce(F.col("weight") * F.col("first_open"), F.col("most")))
    return table.select("source", "source_size", target.alias("target"))


def key_bucket(key: Column) -> Column:
    """Bucket of an exponential key, in the order of keys.

    Buckets have equal widths of the key's logarithm. An exponential key falls into any one
    with a probability of at most 1 / (e * BUCKETS), whatever weight it was divided by.
    """
    return F.floor(F.log(F.greatest(key, F.lit(1e-300))) * BUCKETS)


def _with_sources(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Join one row per source; ``sources`` is broadcast only if it is small."""
    named = sources.withColumnRenamed("source", "_name")
    if sources.count() <= MAX_BROADCAST_SOURCES:
        named = F.broadcast(named)
    return rows.join(named, rows["source"].eqNullSafe(named["_name"])).drop("_name")


def _add_copies(rows: DataFrame, weights: tuple[float, ...], share: float, max_epochs: float) -> DataFrame:
    """Add source_size, target and copies to rows with source, size and exponential key."""
    sizes = checkpointed(rows.select("source", "size", "key"))
    targets = checkpointed(source_targets(sizes, weights, share, max_epochs))
    size, target = F.col("source_size"), F.col("target")
    epochs = F.when(size > 0, F.floor(target / size)).otherwise(0).cast("int")
    budgets = targets.withColumn("epochs", epochs).withColumn("budget", target - F.col("epochs") * size)

    # Running sums over key order: first over buckets of keys, then inside the one bucket of
    # each source where the budget runs out. No task sees a whole source.
    bucket = key_bucket(F.col("key"))
    steps = sizes.withColumn("bucket", bucket).groupBy("source", "bucket").agg(F.sum("size").alias("held"))
    so_far = Window.partitionBy("source").orderBy("bucket")
    steps = _with_sources(steps.withColumn("end", F.sum("held").over(so_far)), budgets.select("source", "budget"))
    crossed = (
        steps.filter("end > budget")
        .groupBy("source")
        .agg(F.min("bucket").alias("cross"), F.min(F.struct("bucket", "held", "end")).alias("at"))
        .select("source", "cross", (F.col("at.end") - F.col("at.held")).alias("before"))
    )
    inside = _with_sources(sizes, crossed).filter(bucket == F.col("cross"))
    inside = inside.withColumn("end", F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("key")))
    taken = (
        _with_sources(inside, budgets.select("source", "budget"))
        .groupBy("source")
        .agg(
            F.min("cross").alias("cross"),
            F.max(F.when(F.col("end") <= F.col("budget"), F.col("key"))).alias("last"),
            (F.first("budget") - F.coalesce(F.max(F.when(F.col("end") <= F.col("budget"), F.col("end"))), F.first("before"))).alias("gap"),
        )
    )
    taken = checkpointed(taken)
    chosen = (bucket < F.col("cross")) | F.coalesce((bucket == F.col("cross")) & (F.col("key") <= F.col("last")), F.lit(False))
    # One more document per source closes most of what is left of its budget.
    miss = F.abs(F.col("size") - F.col("gap"))
    filler = (
        _with_sources(sizes, taken)
        .filter(~chosen & (miss < F.col("gap")))
        .groupBy("source")
        .agg(F.min(F.struct(miss.alias("miss"), "key")).alias("best"))
        .select(F.col("source").alias("_filled"), F.col("best.key").alias("filler"))
    )
    plan = budgets.join(taken.withColumnRenamed("source", "_taken"), F.col("source").eqNullSafe(F.col("_taken")), "left")
    plan = checkpointed(plan.join(filler, F.col("source").eqNullSafe(F.col("_filled")), "left").drop("_taken", "_filled", "budget"))
    extra = F.col("cross").isNotNull() & (chosen | F.coalesce(F.col("key") == F.col("filler"), F.lit(False)))
    return _with_sources(rows, plan).withColumn("copies", F.col("epochs") + extra.cast("int"))


def plan_mix(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    max_epochs: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weight: Column | None = None,
    seed: int = 17,
) -> DataFrame:
    """Decide how often the mix takes each document.

    Returns the rows of ``docs`` with ``size`` (words), ``source_size``, ``target`` (see
    :func:`source_targets`), ``copies`` and ``taken`` (words taken, repeats counted); columns
    of these names are replaced. A source is taken whole as often as its target holds it.
    For the rest, every document draws an exponential key divided by its quality ``weight``
    (default: :func:`typical_word_weight`), and the smallest keys are taken up to the target.
    Keys are hashes of id, text and seed, so reruns agree and equal rows are taken together.
    Null and empty texts have size 0. An empty table gives no rows.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    size = F.regexp_count(text, F.lit(WORD)).cast("long")
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(f"`{id_col}`"), text), 11) + 0.5) / float(1 << 53)
    added = ["size", "source_size", "target", "copies", "taken"]
    kept = [F.col(f"`{c}`").alias(f"in_{i}") for i, c in enumerate(docs.columns)]
    rows = docs.select(*kept, F.col(f"`{source_col}`").alias("source"), text.alias("text"), size.alias("size"), uniform.alias("uniform"))
    rows = rows.withColumn("key", -F.log("uniform") / (typical_word_weight(F.col("text"), F.col("size")) if weight is None else weight))
    planned = _add_copies(rows.drop("text", "uniform"), weights, share, max_epochs)
    planned = planned.withColumn("taken", F.col("copies") * F.col("size"))
    return planned.select(*[F.col(f"in_{i}").alias(c) for i, c in enumerate(docs.columns) if c not in added], *added)


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as :func:`plan_mix` takes it, columns unchanged."""
    numbered = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), *[F.col(f"`{c}`") for c in docs.columns])
    planned = plan_mix(numbered, **options).filter("copies > 0")
    return planned.select("_row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).select("_row.*")
