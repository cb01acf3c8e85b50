"""Near-duplicate documents: a multi-index Hamming join of b-bit MinHash signatures.

A document's signature has 16-bit slots, each from the least hash of its word shingles under one
permutation; two documents agree in a slot with a probability that is the Jaccard similarity of
their shingle sets. The signature is cut into chunks. If two signatures differ in at most
CHUNKS * (ERRORS + 1) - 1 slots, then by the pigeonhole principle some chunk differs in at most
ERRORS slots. Every way to leave out ERRORS slots of a chunk gives one join key, so all such pairs
share a key. At a similarity of 0.75 a pair is missed with a probability of about 1e-5, and far
less above it.

Documents with equal shingle sets are one vertex from the start. Colliding vertices are compared in
three steps that never list the pairs of a large group:

1. with the first vertex of their bucket;
2. in large buckets that still hold several components, with the member nearest to the bucket's most
   usual signature, which finds the original among its variants;
3. in buckets that still do, with each member of another component at a signature distance that
   linked texts can have. Full buckets are cut into parts, of which every two meet in a task of their
   own; beyond MOST_PARTS parts, a bucket is first split by keys from the second half of the signature.
   The variants of one original are often nearly similar to each other, which a short signature can't
   tell from similar. The members of these buckets get a much longer sketch, so that few pairs remain
   to be confirmed.

Every candidate is confirmed on the full shingle sets before it counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridforce.llm.components import components
from gridforce.llm.words import Words, mix, pieces, shingle_sets
from gridforce.session import stage_table

CHUNKS, CHUNK_SLOTS, ERRORS = 5, 5, 2
HALF = CHUNKS * CHUNK_SLOTS
SLOTS = 2 * HALF
#: Differing slots of SLOTS that a pair may have: at a similarity of 0.75 more occur once in 100,000.
FARTHEST = 26
#: Slots of a sketch, and how many of them a pair may differ in: again, more occur once in 100,000.
SKETCH_SLOTS, FARTHEST_SKETCH = 1024, 314
#: Members from which a bucket is first searched from its centre.
MANY_MEMBERS = 50
#: Members that are compared in one task; fuller buckets are cut into parts of half as many.
FULL_BUCKET = 2000
#: Parts of a bucket at most: each member goes to as many tasks.
MOST_PARTS = 10
SIMILAR_PERCENT = 75

#: Slots of a chunk that its join keys keep.
_KEPT = list(combinations(range(CHUNK_SLOTS), CHUNK_SLOTS - ERRORS))
#: For each set of agreeing slots of a chunk, as bits, the keys that two texts share.
_SHARED = np.array([sum(1 << k for k, kept in enumerate(_KEPT) if all(agreeing >> slot & 1 for slot in kept))
                    for agreeing in range(1 << CHUNK_SLOTS)], dtype=np.int64)

_rng = np.random.default_rng(7)
_FACTORS = _rng.integers(1, 1 << 63, SLOTS, dtype=np.uint64) | np.uint64(1)
_SKETCH_FACTORS = _rng.integers(1, 1 << 63, SKETCH_SLOTS, dtype=np.uint64) | np.uint64(1)
_KEY_FACTORS = _rng.integers(1, 1 << 63, CHUNK_SLOTS, dtype=np.uint64) | np.uint64(1)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, at = batch.column(0), 0
        for piece in pieces(batch.column(1)):
            values, bounds = shingle_sets(Words(piece))
            sizes = np.diff(bounds)
            slots = np.zeros((len(piece), SLOTS), dtype=np.uint16)
            sums = np.zeros((2, len(piece)), dtype=np.int64)
            filled = np.flatnonzero(sizes)
            if len(filled):
                heads = bounds[:-1][filled]
                for k in range(SLOTS):
                    slots[filled, k] = mix(np.minimum.reduceat(values * _FACTORS[k], heads)).astype(np.uint16)
                for k in range(2):
                    sums[k, filled] = np.add.reduceat(mix(values + _FACTORS[k]), heads).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [ids.slice(at, len(piece)), pa.array(sizes, pa.int64()), pa.array(sums[0]), pa.array(sums[1]),
                 pa.array([row.tobytes() for row in slots], pa.binary())],
                ["doc_id", "n_shingles", "set_a", "set_b", "signature"])
            at += len(piece)


def signatures(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, two sums that identify the shingle set, and the signature of every document."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _signatures, "doc_id long, n_shingles long, set_a long, set_b long, signature binary")


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """An 8-bit min-hash for each of SKETCH_SLOTS permutations; every text has words."""
    for batch in batches:
        for piece in pieces(batch.column(1)):
            values, bounds = shingle_sets(Words(piece))
            sketch = np.empty((len(piece), SKETCH_SLOTS), dtype=np.uint8)
            for k, factor in enumerate(_SKETCH_FACTORS):
                sketch[:, k] = mix(np.minimum.reduceat(values * factor, bounds[:-1])).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(piece.first_row, len(piece)), pa.array([row.tobytes() for row in sketch], pa.binary())], ["id", "sketch"])


def _slots(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint16).reshape(-1, SLOTS)


def _keys(half: int):
    """Join keys of each vertex from one half of its signature, salted with its `bucket`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch.column(0)
            salt = batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)
            slots = _slots(batch.column(2))[:, half * HALF : (half + 1) * HALF].astype(np.uint64)
            for chunk in range(CHUNKS):
                for number, kept in enumerate(_KEPT):
                    key = salt + np.uint64(chunk * 1000 + number + 1)
                    for k in kept:
                        key = mix(key + (slots[:, chunk * CHUNK_SLOTS + k] + np.uint64(1)) * _KEY_FACTORS[k])
                    place = pa.array(np.full(len(key), chunk * len(_KEPT) + number))
                    yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), ids, place], ["bucket", "id", "number"])

    return run


def _whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by bucket so that no bucket lies in two of them."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        buckets = batch.column("bucket").to_numpy()
        last = int(np.searchsorted(buckets, buckets[-1]))
        if last or (held and held[-1].column("bucket")[-1].as_py() != buckets[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def _pairs(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])


def _with_centre(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of each bucket's central member with members of other components."""
    for table in _whole_buckets(batches):
        ids, groups, slots = table["id"].to_numpy(), table["component"].to_numpy(), _slots(table["signature"])
        edges = np.flatnonzero(np.diff(table["bucket"].to_numpy(), prepend=0, append=0))
        for i, j in zip([0, *edges[1:-1]], [*edges[1:-1], len(ids)], strict=True):
            own = slots[i:j]
            usual = np.array([np.bincount(column).argmax() for column in own.T], dtype=np.uint16)
            centre = i + int((own != usual).sum(axis=1).argmin())
            near = i + np.flatnonzero((groups[i:j] != groups[centre]) & ((own != slots[centre]).sum(axis=1) <= FARTHEST))
            yield _pairs(np.full(len(near), ids[centre]), ids[near])


def _first_bucket(alike: np.ndarray, open_in: np.ndarray) -> np.ndarray:
    """Number of the first bucket, as a bit, in which each pair meets; `alike` tells the agreeing slots."""
    agreeing = alike[:, :HALF].reshape(-1, CHUNKS, CHUNK_SLOTS) @ (1 << np.arange(CHUNK_SLOTS))
    shared = (_SHARED[agreeing] << (len(_KEPT) * np.arange(CHUNKS))).sum(axis=1) & open_in
    return shared & -shared


def _across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All near pairs of each bucket whose members belong to different components.

    A pair that meets in several buckets is told by the first. Buckets from second keys (number -1) tell all theirs.
    Where two parts of a bucket meet, members of one part (the same `part`, not -1) aren't compared again."""
    for table in _whole_buckets(batches):
        ids, groups, slots = table["id"].to_numpy(), table["component"].to_numpy(), _slots(table["signature"])
        sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), dtype=np.uint8).reshape(-1, SKETCH_SLOTS)
        buckets, number, open_in, part = (table[c].to_numpy() for c in ("bucket", "number", "open_in", "part"))
        at, step = np.arange(len(ids)), 1
        while len(at := at[at + step < len(ids)]) and len(at := at[buckets[at] == buckets[at + step]]):
            a = at[(groups[at] != groups[at + step]) & ((part[at] < 0) | (part[at] != part[at + step]))]
            alike = slots[a] == slots[a + step]
            first = _first_bucket(alike, open_in[a] & open_in[a + step]) == 1 << np.maximum(number[a], 0)
            a = a[(alike.sum(axis=1) >= SLOTS - FARTHEST) & (first | (number[a] < 0))]
            a = a[np.count_nonzero(sketches[a] != sketches[a + step], axis=1) <= FARTHEST_SKETCH]
            if len(a):
                yield _pairs(ids[a], ids[a + step])
            step += 1


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def sets(column: pa.Array) -> Iterator[np.ndarray]:
        for piece in pieces(column):
            values, bounds = shingle_sets(Words(piece))
            yield from (values[i:j] for i, j in zip(bounds[:-1], bounds[1:], strict=True))

    for batch in batches:
        alike = []
        for x, y in zip(sets(batch.column("text_a")), sets(batch.column("text_b")), strict=True):
            both = np.sort(np.concatenate([x, y]))
            common = int((both[1:] == both[:-1]).sum())
            alike.append(common > 0 and 100 * common >= SIMILAR_PERCENT * (len(both) - common))
        yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))


def _tasks(place: Column) -> Column:
    """The tasks (bucket, number, part) in which a member meets the others of its bucket: one, or one for each part of a full bucket."""
    task = lambda bucket, part: F.struct(bucket.alias("bucket"), place["number"].alias("number"), part.cast("int").alias("part"))
    parts = F.ceil(place["members"] / (FULL_BUCKET // 2))
    own = F.pmod(F.xxhash64("id"), parts)
    with_part = lambda other: task(F.xxhash64(place["bucket"], F.least(own, other), F.greatest(own, other)), F.when(own == other, -1).otherwise(own))
    return F.when(place["members"] > FULL_BUCKET, F.transform(F.sequence(F.lit(0).cast("long"), parts - 1), with_part)).otherwise(
        F.array(task(place["bucket"], F.lit(-1))))


def confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough; `texts` has doc_id and text."""
    for end in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("doc_id").alias(end), F.col("text").alias(f"text_{end}")), end)
    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(_similar, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents that are linked, directly or through others, by a similarity of 0.75 or more.

    `docs` needs unique `doc_id` and `text`; further columns are ignored. Returns one row per document:
    doc_id, n_shingles, component_id (the smallest doc_id of its group) and kept (whether it is that
    document). Null and empty texts, and texts of white space only, have no shingles and are linked
    with nothing.
    """
    signed = stage_table(signatures(docs), "signatures")
    same_set = ["n_shingles", "set_a", "set_b"]
    vertices = signed.where("n_shingles > 0").groupBy(*same_set).agg(
        F.min(F.struct("doc_id", "signature")).alias("first")).select(*same_set, "first.*")
    vertices = stage_table(vertices.withColumnRenamed("doc_id", "id"), "vertices")

    keyed = vertices.select("id", F.lit(0).cast("long").alias("bucket"), "signature").mapInArrow(_keys(0), "bucket long, id long, number long")
    shared = keyed.groupBy("bucket").agg(F.min("id").alias("head"), F.max("id").alias("tail")).where("head < tail")
    buckets = stage_table(keyed.join(shared.select("bucket", "head"), "bucket"), "buckets")

    involved = buckets.select(F.col("id").alias("doc_id")).distinct()
    texts = stage_table(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(involved, "doc_id"), "texts")
    star = buckets.where("id <> head").select(F.col("head").alias("a"), F.col("id").alias("b")).distinct()
    links = stage_table(confirmed(star, texts), "confirmed")

    def open_members(least: int) -> DataFrame:
        """Members of buckets of more than `least` that still hold several components."""
        group = components(links)
        member = buckets.select("bucket", "id", "number").join(group, "id", "left").withColumn("component", F.coalesce("component", "id"))
        still = member.groupBy("bucket").agg(
            F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("members"))
        still = still.where((F.col("low") < F.col("high")) & (F.col("members") > least)).select("bucket", "members")
        return stage_table(member.join(still, "bucket"), "open")

    def by_vertex(members: DataFrame) -> DataFrame:
        """One row for each vertex with its signature and all its `places`, so that what is long is joined once for each."""
        places = F.collect_list(F.struct("bucket", "number", "members")).alias("places")
        return members.groupBy("id", "component").agg(places).join(vertices.select("id", "signature"), "id")

    def candidates(rows: DataFrame, compare) -> DataFrame:
        return rows.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(compare, "a long, b long").distinct()

    many = open_members(MANY_MEMBERS)
    if not many.isEmpty():
        rows = by_vertex(many).select("id", "component", "signature", F.inline("places"))
        links = stage_table(links.union(confirmed(candidates(rows, _with_centre), texts)), "confirmed")
    left = open_members(0)
    full = left.where(F.col("members") > MOST_PARTS * FULL_BUCKET // 2)
    if not full.isEmpty():
        split = full.select("id", "bucket", "component").join(vertices.select("id", "signature"), "id")
        split = split.select("id", "bucket", "signature").mapInArrow(_keys(1), "bucket long, id long, number long")
        split = split.join(left.select("id", "component").distinct(), "id").withColumns({"number": F.lit(-1).cast("long"), "members": F.lit(0).cast("long")})
        left = left.where(F.col("members") <= MOST_PARTS * FULL_BUCKET // 2).unionByName(split)
    left = by_vertex(left)
    wanted = texts.join(left.select(F.col("id").alias("doc_id")), "doc_id").select("doc_id", "text")
    left = left.join(stage_table(wanted.mapInArrow(_sketches, "id long, sketch binary"), "sketches"), "id")
    # The buckets, as bits, in which a member meets others directly.
    bit = lambda x: F.when(x["number"] < 0, F.lit(0).cast("long")).otherwise(F.call_function("shiftleft", F.lit(1).cast("long"), x["number"].cast("int")))
    open_in = F.aggregate("places", F.lit(0).cast("long"), lambda bits, x: bits.bitwiseOR(bit(x)))
    rows = left.select("id", "component", "signature", "sketch", open_in.alias("open_in"), F.inline(F.flatten(F.transform("places", _tasks))))
    links = stage_table(links.union(confirmed(candidates(rows, _across), texts)), "confirmed")

    group = components(links).withColumnRenamed("component", "component_id")
    classes = vertices.select(*same_set, "id").join(group, "id", "left").select(
        *same_set, F.coalesce("component_id", "id").alias("component_id"))
    grouped = signed.select("doc_id", *same_set).join(classes, same_set, "left")
    component = F.coalesce("component_id", "doc_id")
    return grouped.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
