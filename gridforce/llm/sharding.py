"""Sharding by balanced label propagation.

Documents that belong together are linked through their group. Shards start out even. In every round
each document asks for the shard where most of its group is, and every shard accepts as many as the
documents that don't ask to leave it have left room for. Links cut by shard borders become fewer while
the shards nearly keep their sizes. At the end, rows without links move from fuller to emptier shards
until the counts differ by one at most.

Everything is counted by (group, shard), so a group may hold any part of all documents; one that is
larger than a shard spreads over as few as it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridforce.session import stage_table

SHARDS = 8
ROUNDS = 4


def ranked(df: DataFrame, by: list[str | Column], rank: str) -> DataFrame:
    """Number all rows from 0 in the order of `by`, with a distributed sort.

    Rows are stored in sorted partitions; a row's number is its place in its partition plus the rows of
    the partitions before it. Only one count for each partition meets in one place.
    """
    ordered = df.repartitionByRange(*by).sortWithinPartitions(*by)
    ordered = stage_table(ordered.withColumn("_at", F.monotonically_increasing_id()), "ranked")
    part = F.shiftright("_at", 33)
    counts = ordered.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    local = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return ordered.join(counts, part == F.col("_part")).withColumn(rank, F.col("_before") + local).drop("_at", "_part", "_before")


def _homes(state: DataFrame, room: int) -> DataFrame:
    """Where each group wants to be: its fullest shards, as many as its members fill."""
    there = state.where("linked").groupBy("group", "shard").agg(F.count("*").alias("here"))
    popular = Window.partitionBy("group").orderBy(F.desc("here"), F.xxhash64("group", "shard"))
    wanted = F.ceil(F.sum("here").over(Window.partitionBy("group")) / room)
    homes = there.withColumns({"k": F.row_number().over(popular), "wanted": wanted}).where("k <= wanted")
    return homes.groupBy("group").agg(F.array_sort(F.collect_list("shard")).alias("homes"))


def _level(state: DataFrame, shards: int) -> DataFrame:
    """Make the counts of the shards equal but for one row, moving rows without links first; add gapless slots."""
    state = ranked(state, ["shard", F.col("linked").cast("int").desc(), "group", "doc_id"], "rank")
    found = {x["shard"]: x["count"] for x in state.groupBy("shard").count().collect()}
    counts = [found.get(k, 0) for k in range(shards)]
    total = sum(counts)
    quotas = [(total + shards - 1 - k) // shards for k in range(shards)]
    rows, first, spare, gap = [], 0, 0, 0
    for k, (n, quota) in enumerate(zip(counts, quotas, strict=True)):
        rows.append((k, first, quota, spare, gap, max(0, quota - n), n))
        first, spare, gap = first + n, spare + max(0, n - quota), gap + max(0, quota - n)
    spark = state.sparkSession
    plan = F.broadcast(spark.createDataFrame(rows, "shard int, first long, quota long, spare long, gap long, missing long, own long"))
    placed = state.join(plan.select("shard", "first", "quota", "spare"), "shard").withColumn("slot", F.col("rank") - F.col("first"))
    placed = placed.withColumn("surplus", F.when(F.col("slot") >= F.col("quota"), F.col("spare") + F.col("slot") - F.col("quota")))
    target = plan.where("missing > 0").select(F.col("shard").alias("other"), "gap", "missing", "own")
    moved = placed.join(target, (F.col("surplus") >= F.col("gap")) & (F.col("surplus") < F.col("gap") + F.col("missing")), "left")
    return moved.select("doc_id", "group", F.coalesce("other", "shard").alias("shard"),
                        F.coalesce(F.col("own") + F.col("surplus") - F.col("gap"), "slot").alias("slot"))


def propagate(members: DataFrame, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """Assign shards to the rows of `members`, which are linked if they have the same `group`.

    `members` has `doc_id` and `group`; further columns are ignored, a null group has no links, and rows
    that repeat a doc_id count as rows of their own. Returns doc_id, group, shard (from 0) and slot (from
    0 without gaps in each shard). The row counts of any two shards differ by one at most.
    """
    members = members.select("doc_id", "group")
    sizes = members.where("group is not null").groupBy("group").agg(F.count("*").alias("n")).where("n > 1")
    members = members.join(sizes, "group", "left").withColumn("linked", F.col("n").isNotNull()).drop("n")
    state = ranked(members, [F.xxhash64("doc_id"), "doc_id"], "rank")
    state = stage_table(state.select("doc_id", "group", "linked", (F.col("rank") % shards).cast("int").alias("shard")), "shards")
    room = -(-state.count() // shards)
    for k in range(rounds if room else 0):
        asking = state.join(_homes(state, room), "group", "left")
        away = F.col("linked") & ~F.array_contains("homes", F.col("shard"))
        pick = F.element_at("homes", (F.pmod(F.xxhash64("doc_id"), F.size("homes")) + 1).cast("int"))
        asking = asking.withColumn("wish", F.when(away, pick)).drop("homes")
        staying = {x["shard"]: x["count"] for x in asking.where("wish is null").groupBy("shard").count().collect()}
        coming = {x["wish"]: x["count"] for x in asking.where("wish is not null").groupBy("wish").count().collect()}
        accepted = F.array(*(F.lit(max(0.0, min(1.0, (room - staying.get(j, 0)) / coming.get(j, 1)))) for j in range(shards)))
        chance = F.pmod(F.xxhash64("group", F.lit(k)), F.lit(1 << 20)) / (1 << 20)
        moves = F.col("wish").isNotNull() & (chance < F.element_at(accepted, F.col("wish") + 1))
        state = stage_table(asking.withColumn("shard", F.when(moves, F.col("wish")).otherwise(F.col("shard"))).drop("wish"), "shards")
    return _level(state, shards)


def shard_report(docs: DataFrame) -> DataFrame:
    """Shards of documents in which equal texts belong together; null texts count as empty.

    Returns doc_id, size (UTF-8 bytes plus 1), text_crc32, law (`rows`: counts at most one apart), shard,
    slot and grown_shard (null, as that law says nothing of one more shard). `docs` needs unique doc_ids.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    facts = stage_table(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                                    F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("group")), "facts")
    return facts.drop("group").join(propagate(facts), "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
