"""Prefix trie of conversations: a z-fast trie, built with joins.

A conversation is a path of turns, and two conversations share the nodes of their common beginning. The
trie is kept compacted, as nodes that each span the depths (low, high] of one conversation. A node is
stored under its handle: the hash of the path down to the two-fattest depth in (low, high], the one
divisible by the highest power of two. A fat binary search over the handles finds where a conversation
leaves the trie, in about as many joins as its length has binary digits.

Conversations are inserted in batches. In each, all that aren't in the trie yet are located at once, and
the longest one of those that leave at the same point with the same next turn is inserted. The others have
moved down by a turn at least when they are located again. As long conversations go first, few batches do.

At the end, the nodes are expanded to one for each depth, and the conversations are counted along them. A
path is known by two 64-bit hashes of its turns, so texts are read once and never compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridforce.session import stage_table

#: What identifies a path: its length and its hashes.
PATH = ["depth", "a", "b"]

#: Probes of the search between two written tables.
PROBES = 4

_TWO_FATTEST = "{high} - {high} % shiftleft(1L, length(bin({low} ^ {high})) - 1)"


def two_fattest(low: str, high: str) -> F.Column:
    """The number in (low, high] that the highest power of two divides."""
    return F.expr(_TWO_FATTEST.format(low=low, high=high))


def conversation_paths(turns: DataFrame) -> DataFrame:
    """conv_id, PATH of every turn, its size in code points, and whether it is the conversation's last."""
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    turns = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", text("role"), text("text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    sofar = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = turns.select("conv_id", "turn", "role", "text", F.row_number().over(order).cast("long").alias("depth"), F.lead("conv_id").over(order).isNull().alias("last"))
    # The depth is part of what is hashed, so that the order of turns counts.
    return placed.select("conv_id", "depth", F.bit_xor(F.xxhash64("depth", "role", "text")).over(sofar).alias("a"),
                         F.bit_xor(F.xxhash64("text", "role", "depth")).over(sofar).alias("b"), F.length("text").cast("long").alias("size"), "last")


def compacted(chains: DataFrame, branches: DataFrame, paths: DataFrame) -> DataFrame:
    """Nodes of the trie: handle as PATH, chain and high.

    `chains` has the inserted conversations with the depths (low, high] that are theirs alone at first;
    `branches` says at which depths (`high`) of a `chain` others leave it.
    """
    ends = chains.select("chain", "high").union(branches.select("chain", "high")).distinct()
    above = F.lag("high").over(Window.partitionBy("chain").orderBy("high"))
    nodes = ends.join(chains.select("chain", F.col("low").alias("first")), "chain").select("chain", "high", F.coalesce(above, "first").alias("low"))
    nodes = nodes.withColumn("depth", two_fattest("low", "high"))
    return nodes.join(paths.select(F.col("conv_id").alias("chain"), *PATH), ["chain", "depth"]).select(*PATH, "chain", "high")


def expanded(chains: DataFrame, paths: DataFrame) -> DataFrame:
    """One row for each depth of each chain: PATH and chain."""
    steps = paths.select(F.col("conv_id").alias("chain"), *PATH).join(chains, "chain")
    return steps.where("depth > low and depth <= high").select(*PATH, "chain")


def located(searching: DataFrame, nodes: DataFrame, steps: DataFrame, paths: DataFrame, longest: int) -> DataFrame:
    """Where conversations leave the trie: conv_id, length, chain and at (the depth; chain is null at the root).

    `searching` has conv_id and length, which is at most `longest`; `nodes` and `steps` are those of the trie.
    """
    handles = nodes.select(*PATH, F.col("chain").alias("found"), F.col("high").alias("end"))
    zero = F.lit(0).cast("long")
    state = searching.select("conv_id", "length", zero.alias("low"), F.col("length").alias("high"), zero.alias("reach"), F.lit(None).cast("long").alias("chain"))
    # The two-fattest depth of what is left gets less fat with every probe, which bounds their number.
    for k in range(1, longest.bit_length() + 1):
        probe = state.withColumn("depth", F.when(F.col("low") < F.col("high"), two_fattest("low", "high")).otherwise(0))
        # Finished searches look for a path that no node has, each for its own.
        probe = probe.join(paths.select("conv_id", *PATH), ["conv_id", "depth"], "left").withColumn("a", F.coalesce("a", "conv_id"))
        met, hit, missed = probe.join(handles, PATH, "left"), F.col("found").isNotNull(), F.col("found").isNull() & (F.col("depth") > 0)
        state = met.select(
            "conv_id", "length", F.when(hit, F.col("end")).otherwise(F.col("low")).alias("low"), F.when(missed, F.col("depth") - 1).otherwise(F.col("high")).alias("high"),
            F.when(hit, F.col("depth")).otherwise(F.col("reach")).alias("reach"), F.coalesce("found", "chain").alias("chain"))
        if k % PROBES == 0:
            state = stage_table(state, "search")
    # The last node found, or the one below it, holds the exit; the turns after the handle tell where.
    state = stage_table(state, "search")
    ahead = paths.select("conv_id", *PATH).join(state.select("conv_id", "reach"), "conv_id").where("depth > reach")
    deepest = ahead.join(steps.withColumnRenamed("chain", "beside"), PATH).groupBy("conv_id").agg(F.max(F.struct("depth", "beside")).alias("exit"))
    return state.join(deepest, "conv_id", "left").select(
        "conv_id", "length", F.coalesce("exit.beside", "chain").alias("chain"), F.coalesce("exit.depth", "reach").alias("at"))


def build(paths: DataFrame) -> DataFrame:
    """PATH of every node of the trie, from the paths of all conversations, with the chain it lies on."""
    exits = paths.where("last").select("conv_id", F.col("depth").alias("length"), F.lit(None).cast("long").alias("chain"), F.lit(0).cast("long").alias("at"))
    longest = exits.agg(F.max("length")).head()[0]
    chains = branches = steps = None
    while longest:
        following = exits.withColumn("depth", F.col("at") + 1).join(paths.select("conv_id", *PATH), ["conv_id", "depth"])
        first = following.groupBy(*PATH).agg(F.max(F.struct("length", (-F.col("conv_id")).alias("order"), "conv_id", "chain", "at")).alias("x")).select("x.*")
        first = stage_table(first.select(F.col("conv_id").alias("chain"), F.col("at").alias("low"), F.col("length").alias("high"), F.col("chain").alias("beside")), "batch")
        added, left = first.select("chain", "low", "high"), first.where("beside is not null").select(F.col("beside").alias("chain"), F.col("low").alias("high"))
        new = stage_table(expanded(added, paths), "steps")
        chains, branches, steps = (added, left, new) if steps is None else (chains.union(added), branches.union(left), steps.union(new))
        searching = stage_table(exits.select("conv_id", "length").join(added.select(F.col("chain").alias("conv_id")), "conv_id", "left_anti"), "searching")
        longest = searching.agg(F.max("length")).head()[0]
        if longest:
            nodes = stage_table(compacted(chains, branches, paths), "nodes")
            exits = stage_table(located(searching, nodes, steps, paths, longest).where("at < length"), "exits")
            longest = exits.agg(F.max("length")).head()[0]
    return steps if steps is not None else paths.select(*PATH, F.col("conv_id").alias("chain"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined conv_ids of each path, from rows sorted by path and conv_id."""
    current, digest = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*(pa.array([x], pa.int64()) for x in current), pa.array([digest.hexdigest()])], [*PATH, "ends_sha256"])

    for batch in batches:
        if not batch.num_rows:
            continue
        keys, ids = np.stack([batch.column(k).to_numpy() for k in range(3)], axis=1), batch.column(3).to_pylist()
        starts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(ids)]
        for i, j in zip(starts[:-1], starts[1:], strict=True):
            if (key := tuple(keys[i].tolist())) == current:
                digest.update(b",")
            else:
                if current:
                    yield row()
                current, digest = key, hashlib.sha256()
            digest.update(",".join(map(str, ids[i:j])).encode())
    if current:
        yield row()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations, from the textless root on.

    `turns` needs conv_id, turn, role and text; further columns are ignored. Turns are ordered by `turn`, null
    first, equal ones by role and text; null roles and texts are empty, and turns without conv_id belong to no
    conversation. `conversations` may name, by conv_id, conversations that have no turns. Returns conv_id (the
    smallest of those that begin so), depth, parent_conv_id (the parent's conv_id), n_convs, n_children, n_leaves
    (childless nodes below and here), saved_tokens (code points that needn't be stored again, below and here) and
    ends_sha256 (of the comma-joined conv_ids of those that end here). Without conversations there are no nodes.
    """
    paths = stage_table(conversation_paths(turns), "paths")
    nodes = build(paths)
    counts = paths.groupBy(*PATH).agg(F.min("conv_id").alias("first"), F.count("*").alias("n"), F.count_if("last").alias("ended"))
    counts = nodes.select(*PATH).join(counts, PATH)
    # A node's figures are told by its smallest conversation. Summed from the end of a conversation upwards,
    # they reach every node above, each once.
    up = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    own, number = F.col("conv_id") == F.col("first"), lambda c: F.when(c, 1).otherwise(0).cast("long")
    told = paths.join(counts, PATH).select(
        "conv_id", *PATH, "first", "last", own.alias("own"), number(own & (F.col("ended") == F.col("n"))).alias("leaf"),
        F.when(own, (F.col("n") - 1) * F.col("size")).otherwise(0).alias("saved"))
    told = told.select(
        "conv_id", *PATH, "own", "last", F.lead("first").over(up).alias("parent"), F.coalesce(F.lag(number(F.col("own"))).over(up), F.lit(0)).alias("child"),
        F.sum("leaf").over(up).alias("leaves"), F.sum("saved").over(up).alias("saved"))
    told = stage_table(told, "told")
    everyone = told.select("conv_id") if conversations is None else told.select("conv_id").union(
        conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    least = everyone.agg(F.min("conv_id")).head()[0]
    figures = told.groupBy(*PATH).agg(
        F.min("conv_id").alias("conv_id"), F.max(F.when(F.col("own"), F.coalesce("parent", F.lit(least)))).alias("parent_conv_id"), F.count("*").alias("n_convs"),
        F.sum("child").alias("n_children"), F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))

    zero = F.lit(0).cast("long")
    turnless = everyone.distinct().join(told.where("depth = 1").select("conv_id"), "conv_id", "left_anti")
    top = told.where("depth = 1").agg(F.count("*").alias("n"), F.sum(number(F.col("own"))).alias("n_children"), F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved"))
    root = top.join(turnless.agg(F.count("*").alias("more"))).select(
        *(zero.alias(c) for c in PATH), F.lit(least).cast("long").alias("conv_id"), F.lit(None).cast("long").alias("parent_conv_id"), (F.col("n") + F.col("more")).alias("n_convs"),
        F.coalesce("n_children", zero).alias("n_children"), F.coalesce("n_leaves", F.lit(1)).cast("long").alias("n_leaves"), F.coalesce("saved", zero).alias("saved_tokens"))
    ends = told.where("last").select(*PATH, "conv_id").union(turnless.select(*(zero.alias(c) for c in PATH), "conv_id"))
    ends = ends.repartition(*PATH).sortWithinPartitions(*PATH, "conv_id").mapInArrow(_digests, "depth long, a long, b long, ends_sha256 string")
    return figures.union(root.where("n_convs > 0")).join(ends, PATH, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
