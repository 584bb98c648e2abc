"""Prefix trie of conversations: which beginnings they share, and how much that saves.

A node stands for a distinct sequence of first turns. The turns of a conversation stand side by
side in columns, and one SQL ``ROLLUP`` over these columns aggregates all prefixes together;
``grouping_id`` tells how many turns a prefix has. Conversations longer than the columns continue
in further blocks of rows. A block is keyed by the node before it, that is by a fingerprint of
all earlier turns, so that one query aggregates the blocks of every depth at once.

A node belongs to the smallest conversation that passes through it. Along a conversation, the
nodes that belong to others come first and its own ones follow. Each distinct node is thus
counted once, with its owner, and sums over subtrees become sums over conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from punchclock.llm.texts import checkpointed
from punchclock.operators.joins import lookup_left_join
from punchclock.operators.numbering import number_rows

WORDS = r"[^\x20\x09-\x0D]+"
# Turns side by side in a row, and rows of a conversation whose fingerprints one window chains.
WIDTH = 8
BLOCKS_PER_WINDOW = 4096
TURNS = [f"t{i}" for i in range(1, WIDTH + 1)]

ROLLUP = f"""
SELECT block, before_a, before_b, {", ".join(TURNS)}, grouping_id() AS left_out,
       min(conv_id) AS conv_id, count(*) AS n_convs, first(words_before) AS words_before,
       max(length) AS deepest, sum(shared) AS shared, sum(leaf) AS n_leaves
FROM {{slots}}
GROUP BY block, before_a, before_b, ROLLUP({", ".join(TURNS)})
"""


class PrefixTrie(NamedTuple):
    """``nodes``: one row per node. ``ends``: the node where each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def _mark(position: Column, turn: Column, which: str) -> Column:
    """Fingerprint of a turn at its position; those of all turns of a prefix are XOR-ed."""
    return F.xxhash64(position.cast("long"), turn) if which == "a" else F.xxhash64(turn, position.cast("long"))


def _numbered_turns(turns: DataFrame, order_col: str) -> DataFrame:
    """Turns as (conv_id, position from 0, turn: digest and words), without their texts."""
    role, text = F.coalesce(F.col("role"), F.lit("")), F.coalesce(F.col("text"), F.lit(""))
    content = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    words = F.size(F.split(text, WORDS)) - 1
    rows = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col(f"`{order_col}`").alias("at"), role.alias("role"),
        F.struct(F.unhex(F.substring(content, 1, 32)).alias("digest"), words.alias("words")).alias("turn"),
    )
    # Numbering all rows in one order, by ranges, spares a task from holding a long conversation.
    rows = number_rows(rows, ["conv_id", "at", "role", "turn"], "number")
    firsts = rows.groupBy("conv_id").agg(F.min("number").alias("first"))
    placed = lookup_left_join(rows, firsts, "conv_id", rows.select("conv_id"), "number")
    return placed.select("conv_id", (F.col("number") - F.col("first")).alias("position"), "turn")


def _slots(turns: DataFrame) -> DataFrame:
    """Blocks of WIDTH turns side by side, each with the fingerprint and words of what is before it."""
    inside = F.col("position") % WIDTH
    sides = [F.max(F.when(inside == i, F.col("turn"))).alias(name) for i, name in enumerate(TURNS)]
    digest = F.col("turn.digest")
    blocks = turns.groupBy("conv_id", F.floor(F.col("position") / WIDTH).alias("block")).agg(
        *sides, F.sum("turn.words").alias("words"), *[F.bit_xor(_mark(F.col("position"), digest, w)).alias(w) for w in "ab"]
    )
    blocks = checkpointed(blocks.withColumn("span", F.floor(F.col("block") / BLOCKS_PER_WINDOW)))

    def so_far(order: Window) -> list[Column]:
        earlier = order.rowsBetween(Window.unboundedPreceding, -1)
        sums = {"a": F.bit_xor("a"), "b": F.bit_xor("b"), "words": F.sum("words")}
        return [F.coalesce(total.over(earlier), F.lit(0).cast("long")).alias(f"{name}_before") for name, total in sums.items()]

    spans = blocks.groupBy("conv_id", "span").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.sum("words").alias("words"))
    spans = spans.select("conv_id", "span", *so_far(Window.partitionBy("conv_id").orderBy("span"))).filter("span > 0")
    spans = spans.select("conv_id", "span", *[F.col(f"{c}_before").alias(f"{c}_carried") for c in ("a", "b", "words")])
    chained = blocks.select("*", *so_far(Window.partitionBy("conv_id", "span").orderBy("block")))
    chained = chained.join(spans, ["conv_id", "span"], "left")

    def before(name: str) -> Column:
        return F.coalesce(F.col(f"{name}_carried"), F.lit(0).cast("long"))

    return chained.select(
        "conv_id", "block", *TURNS, "a", "b", "words",
        F.col("a_before").bitwiseXOR(before("a")).alias("before_a"),
        F.col("b_before").bitwiseXOR(before("b")).alias("before_b"),
        (F.col("words_before") + before("words")).alias("words_before"),
    )


def _rolled_up(slots: DataFrame) -> DataFrame:
    """All nodes with the aggregates of ROLLUP, their depth, fingerprints and last turn."""
    groups = slots.sparkSession.sql(ROLLUP, slots=slots)
    taken = F.lit(WIDTH) - F.length(F.regexp_replace(F.bin("left_out"), "0", ""))
    groups = groups.withColumn("taken", taken).withColumn("last", F.get(F.array(*TURNS), F.col("taken") - 1))
    # Turn columns beyond a conversation's end are null, and a block's empty prefix is the node before it.
    nodes = groups.filter("last is not null or (taken = 0 and block = 0)")
    start = F.col("block") * WIDTH
    keys = []
    for which in "ab":
        key = F.col(f"before_{which}")
        for i, name in enumerate(TURNS):
            mark = F.when(F.col(name).isNotNull(), _mark(start + i, F.col(f"{name}.digest"), which))
            key = key.bitwiseXOR(F.coalesce(mark, F.lit(0).cast("long")))
        keys.append(key.alias(which))
    words = sum((F.coalesce(F.col(f"{name}.words"), F.lit(0)) for name in TURNS), F.col("words_before"))
    last_words = F.coalesce("last.words", F.lit(0))
    depth = start + F.col("taken")
    return nodes.select(
        "conv_id", depth.alias("depth"), F.struct(depth.alias("depth"), *keys).alias("node"),
        F.col("last.digest").alias("digest"), last_words.alias("last_words"), (words - last_words).alias("words_before"),
        "n_convs", "deepest", "shared", "n_leaves",
    )


def build_trie(turns: DataFrame, order_col: str = "turn", conversations: DataFrame | None = None) -> PrefixTrie:
    """Build the trie of conversations given as rows of conv_id, an order column, role and text.

    Turns follow the order column, null first, then role and content. Null roles and texts count
    as empty ones. Rows without a conv_id take no part; other columns are ignored.
    ``conversations`` may name further conv_ids, which then have no turns.

    ``nodes``: conv_id (the smallest member) and depth, which identify a node; parent_conv_id;
    n_convs; n_children; n_leaves (childless nodes in its subtree, itself included) and
    saved_tokens (words that needn't be repeated below the node's parent: those of each node
    in the subtree, once for every member but one). The root has depth 0 and is there if any
    conversation is. ``ends``: conv_id, node_conv_id and depth, one row per conversation.
    """
    slots = _slots(_numbered_turns(turns, order_col))
    last = F.max(F.struct("block", *TURNS)).alias("last")
    ends = slots.groupBy("conv_id").agg(
        F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.sum("words").alias("words"), last
    )
    held = sum((F.col(f"last.{name}").isNotNull().cast("long") for name in TURNS), F.col("last.block") * WIDTH)
    ends = ends.select("conv_id", held.alias("length"), "a", "b", "words")
    if conversations is not None:
        named = conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
        ends = named.join(ends, "conv_id", "full").fillna(0)
    ends = checkpointed(ends)

    # A conversation without turns still stands at the root, in an empty first block.
    empty = ends.filter("length = 0").select("conv_id", *[F.lit(0).cast("long").alias(c) for c in ("block", "before_a", "before_b", "words_before")])
    slots = checkpointed(slots.drop("a", "b", "words").unionByName(empty, allowMissingColumns=True))

    def with_values(values: DataFrame) -> DataFrame:
        return lookup_left_join(slots, values, "conv_id", slots.select("conv_id"), "block")

    zero = F.lit(0).cast("long")
    found = _rolled_up(with_values(ends.select("conv_id", "length", zero.alias("shared"), zero.alias("leaf"))))
    owners = found.groupBy("conv_id").agg(
        F.min("depth").alias("first_own"), F.sum("last_words").alias("own_words"),
        F.max((F.col("deepest") == F.col("depth")).cast("long")).alias("leaf"),
    )
    owners = checkpointed(
        ends.join(owners, "conv_id", "left").select(
            "conv_id", "length", "first_own", (F.col("words") - F.coalesce("own_words", zero)).alias("shared"), F.coalesce("leaf", zero).alias("leaf")
        )
    )
    nodes = _rolled_up(with_values(owners.drop("first_own")))
    own = owners.select("conv_id", "first_own", F.col("shared").alias("own_shared"), F.col("length").alias("own_length"))
    nodes = checkpointed(lookup_left_join(nodes, own, "conv_id", nodes.select("conv_id"), "depth"))

    # The parent of a conversation's first own node belongs to another conversation.
    parent = F.struct((F.col("depth") - 1).alias("depth"), *[F.col(f"node.{w}").bitwiseXOR(_mark(F.col("depth") - 1, F.col("digest"), w)).alias(w) for w in "ab"])
    branches = nodes.filter("depth > 0 and depth = first_own").select("conv_id", "depth", parent.alias("node"))
    forks = nodes.filter("n_convs > 1").select("node", F.col("conv_id").alias("fork_conv_id"))
    branches = checkpointed(lookup_left_join(branches, forks, "node", branches.select("node"), "conv_id"))
    children = branches.groupBy(F.col("fork_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count(F.lit(1)).alias("branches"))
    joined = nodes.join(branches.select("conv_id", "depth", "fork_conv_id"), ["conv_id", "depth"], "left")
    joined = joined.join(children, ["conv_id", "depth"], "left")
    result = joined.select(
        "conv_id",
        "depth",
        F.when(F.col("depth") > 0, F.coalesce("fork_conv_id", "conv_id")).alias("parent_conv_id"),
        "n_convs",
        (F.coalesce("branches", zero) + (F.col("own_length") > F.col("depth")).cast("long")).alias("n_children"),
        "n_leaves",
        (F.col("shared") - F.col("own_shared") - (F.col("n_convs") - 1) * F.col("words_before")).alias("saved_tokens"),
    )

    ended = ends.select("conv_id", F.struct(F.col("length").alias("depth"), "a", "b").alias("node"))
    places = nodes.select("node", F.col("conv_id").alias("node_conv_id"))
    ended = lookup_left_join(ended, places, "node", ended.select("node"), "conv_id")
    return PrefixTrie(result, ended.select("conv_id", "node_conv_id", F.col("node.depth").alias("depth")))


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the conversations that end at each node: (conv_id, depth, ends_sha256).

    The digest is that of their ids in ascending order, joined by commas. Ids are first joined
    in runs of at most 4096, so that a node where very many conversations end leaves few rows.
    """
    run = F.floor(F.col("conv_id") / 4096)
    runs = ends.groupBy("node_conv_id", "depth", run.alias("run")).agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
    runs = runs.select("node_conv_id", "depth", "run", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for conv_id, depth, ids in zip(*(batch.column(c).to_pylist() for c in ("node_conv_id", "depth", "ids"))):
                if node == (conv_id, depth):
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (conv_id, depth), hashlib.sha256(ids.encode())
            yield _digest_rows(done)
        if node:
            yield _digest_rows([(*node, state.hexdigest())])

    ordered = runs.repartition("node_conv_id", "depth").sortWithinPartitions("node_conv_id", "depth", "run")
    return ordered.mapInArrow(digest, "conv_id long, depth long, ends_sha256 string")


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ([], [], [])
    types = (pa.int64(), pa.int64(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["conv_id", "depth", "ends_sha256"])
