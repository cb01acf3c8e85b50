"""Mixing sources to target weights by a multivariate-hypergeometric splitting tree.

Every source gives as many blocks of about BLOCK_WORDS words as its target holds. A tree splits these
quotas among the output shards: at every node the blocks of one half are drawn without replacement from
those of the node, so all shards get equally many blocks, with each source's share varying only as a fair
draw would. A source is a sequence of its documents in hashed order. Its shards own disjoint stretches of
it, as long as their quotas, and each takes from its own stretch what its quota asks for. A source whose
target is larger than its size is first read whole as often as it fits, and only the rest is drawn so.
Inside a shard, documents are shuffled by another hashed order.

Only one row for each source and its quotas for each shard pass through the driver.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridforce.session import stage_table

BLOCK_WORDS = 20_000
SHARDS = 16
MOST_PASSES = 3
WEIGHTS = (1, 2, 3)
SEED = 11
#: Documents that one window sorts, on average, when positions in a source are added up.
SLICE_DOCUMENTS = 50_000


def word_count(text: Column) -> Column:
    """Words between ASCII white space, 0 for null."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target words of each source.

    `sizes` has one row for each `source`, with `source_size`. Sources in code-point order, null last,
    weigh 1, 2, 3, 1, 2, ... and share the sum of all sizes by weight; none gets more than MOST_PASSES
    times its size, and what that leaves over is shared again by weight. Filled from the source with the
    least room for its weight on, this needs one pass.
    """
    ranked = sizes.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("rank") % len(WEIGHTS) + 1).cast("int"))
    ranked = ranked.withColumn("weight", weight).withColumn("most", MOST_PASSES * F.col("source_size"))
    order = Window.orderBy(F.col("most") / F.col("weight"), "rank")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everywhere = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    room = F.sum("source_size").over(everywhere) - F.coalesce(F.sum("most").over(before), F.lit(0))
    level = ranked.withColumn("level", room / F.sum("weight").over(after))
    # Sources in this order fill up until the level fits; from there on, all sources have that level.
    fits = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = level.withColumn("level", F.first(fits, ignorenulls=True).over(whole))
    return level.select("source", "source_size", F.least(F.col("most").cast("double"), F.coalesce(F.col("level") * F.col("weight"), F.lit(0.0))).alias("target"))


def split_quotas(quotas: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Blocks that each source (row) gives to each shard (column)."""
    if shards == 1:
        return quotas[:, None]
    left, total = shards // 2, int(quotas.sum())
    drawn = np.random.default_rng([seed, shards, total]).multivariate_hypergeometric(quotas, total * left // shards, method="marginals")
    return np.hstack([split_quotas(drawn, left, 2 * seed), split_quotas(quotas - drawn, shards - left, 2 * seed + 1)])


def mixture(docs: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Which documents go to which output shard, and in which order.

    `docs` needs `doc_id`, `text` and `source`; further columns are ignored. Returns one row for every
    time a document is taken: doc_id, size (its words), source, shard, place (sort by it inside a shard).
    A document is taken as a whole, at most MOST_PASSES times; texts without words are never taken. The
    words taken of a source differ from its target by less than its largest document. Rows that repeat a
    doc_id are documents of their own. The same rows and seed give the same mixture.
    """
    sized = _sized(docs)
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    return _drawn(sized, targets, shards, seed)


def _sized(docs: DataFrame) -> DataFrame:
    """Stored, so that the texts are read once."""
    return stage_table(docs.select("doc_id", F.col("source").cast("string"), word_count(F.col("text")).alias("size")), "sizes")


def _drawn(sized: DataFrame, targets: DataFrame, shards: int, seed: int) -> DataFrame:
    rows = targets.orderBy(F.col("source").asc_nulls_last()).collect()
    blocks = np.array([math.ceil(x["target"] / BLOCK_WORDS) for x in rows], dtype=np.int64)
    upto = split_quotas(blocks, shards, seed).cumsum(axis=1)
    # A source's stretches end at these shares of its sequence.
    plan = sized.sparkSession.createDataFrame(
        [(x["source"], int(x["source_size"]), float(x["target"]), (own / max(n, 1)).tolist(), int(np.searchsorted(own, n)))
         for x, n, own in zip(rows, blocks.tolist(), upto, strict=True)],
        "of string, source_size long, target double, ends array<double>, last int")
    plan = plan.withColumn("passes", F.floor(F.col("target") / F.greatest("source_size", F.lit(1)) + 1e-9))
    plan = plan.withColumn("rest", F.greatest(F.col("target") - F.col("passes") * F.col("source_size"), F.lit(0.0)))

    placed = _placed(sized, seed)
    placed = placed.join(plan, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    middle = F.col("begin") + F.col("size") / 2
    shard_at = lambda share: F.least(F.size(F.filter("ends", lambda end: end <= share)), F.col("last"))
    common = ["doc_id", "size", "source", "draw"]

    read = placed.where("passes > 0").withColumn("pass", F.explode(F.sequence(F.lit(0).cast("long"), F.col("passes") - 1)))
    read = read.select(*common, "pass", shard_at((middle / F.col("source_size") + F.col("pass")) / F.col("passes")).alias("shard"))

    drawn = placed.where("rest > 0").withColumn("shard", shard_at(middle / F.col("source_size")))
    start = F.when(F.col("shard") > 0, F.element_at("ends", F.greatest("shard", F.lit(1)))).otherwise(0.0)
    length = F.element_at("ends", F.col("shard") + 1) - start
    drawn = drawn.withColumns({"into": middle - start * F.col("source_size"), "wanted": length * F.col("rest")})
    drawn = stage_table(drawn.select(*common, F.col("passes").alias("pass"), "shard", "last", "rest", "into", "wanted"), "stretches")
    # The last stretch makes up for documents that the others took a little beyond or short of their quota.
    others = drawn.where("shard < last and into < wanted").groupBy(F.col("source").alias("of")).agg(F.sum("size").alias("others"))
    drawn = drawn.join(others, F.col("source").eqNullSafe(F.col("of")), "left")
    enough = F.when(F.col("shard") < F.col("last"), F.col("wanted")).otherwise(F.col("rest") - F.coalesce("others", F.lit(0)))
    taken = read.unionByName(drawn.where(F.col("into") < enough).select(*common, "pass", "shard"))
    return taken.select("doc_id", "size", "source", "shard", F.xxhash64(F.lit(seed), "draw", "pass").alias("place"))


def _placed(sized: DataFrame, seed: int) -> DataFrame:
    """Documents with words and the words before each in its source's hashed order: doc_id, source, size, draw, begin."""
    slices = 1 + sized.count() // SLICE_DOCUMENTS
    draw = F.xxhash64(F.lit(seed), "doc_id")
    dealt = sized.where("size > 0").withColumns({"draw": draw, "slice": F.floor(F.shiftrightunsigned(draw, 32) * slices / (1 << 32))})
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("source", "slice").agg(F.sum("size").alias("n")).select(
        F.col("source").alias("of"), F.col("slice").alias("at"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("source", "slice").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    begun = dealt.withColumn("begin", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    return begun.join(offsets, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("at"))).select(
        "doc_id", "source", "size", "draw", (F.col("begin") + F.col("offset")).alias("begin"))


def mixture_report(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, size, source_size, target (its source's) and taken (words the mixture takes)."""
    sized = _sized(docs)
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))).withColumnRenamed("source", "of")
    taken = _drawn(sized, targets.withColumnRenamed("of", "source"), SHARDS, SEED).groupBy("doc_id").agg(F.sum("size").alias("taken"))
    return sized.join(targets, F.col("source").eqNullSafe(F.col("of"))).join(taken, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
