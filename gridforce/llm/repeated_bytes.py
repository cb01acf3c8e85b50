"""Removing long repeated byte strings with a blockwise suffix sort.

Two strings of LENGTH bytes are compared over all texts without ever holding all suffixes:

1. Suffix buckets. Each string of LENGTH bytes has an anchor, the place in it whose ANCHOR bytes have the
   least hash. Equal strings have equal anchors, so suffixes are only compared inside the bucket of their
   anchor. Neighbouring strings mostly share their anchor and travel as one segment of text. A bucket with
   one segment in it has nothing to find and is dropped before any text moves, and equal segments are one
   from then on, with the number of their copies.
2. Sorting. A task sorts one block of buckets at a time. Suffixes are compared by their first PERIOD
   bytes; long ties are resolved by ranks of the block's cover sample, the positions that lie in a
   difference cover modulo PERIOD. For any two positions some shift below PERIOD leads both into the
   sample, so one look at the ranks replaces up to DEPTH bytes. The ranks themselves come from doubling.
   Memory is bounded by the block.

Suffixes that tie over all LENGTH bytes are repeats; the bytes they cover are removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridforce.llm.words import Piece, byte_sums, mix, pieces
from gridforce.session import stage_table

LENGTH = 400
ANCHOR = 100
PERIOD = 31
COVER = (0, 1, 3, 8, 12, 18)
#: Bytes that the ranks of the cover sample tell apart: PERIOD, doubled three times.
DEPTH = 8 * PERIOD
#: Bytes of segments that are sorted together, unless one bucket has more.
BLOCK_BYTES = 2 << 20

_in_cover = np.zeros(PERIOD, dtype=bool)
_in_cover[list(COVER)] = True
#: For two positions modulo PERIOD, the first shift that leads both into the cover.
_SHIFT = np.array([[next(k for k in range(PERIOD) if _in_cover[(i + k) % PERIOD] and _in_cover[(j + k) % PERIOD])
                    for j in range(PERIOD)] for i in range(PERIOD)])

def _segments(piece: Piece) -> tuple[np.ndarray, ...]:
    """Text, first start, number of starts, anchor hash and own hash of each segment of a piece."""
    starts = len(piece.data) - LENGTH + 1
    if starts <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    total, down = byte_sums(piece.data)
    hashes = mix((total[ANCHOR:] - total[:-ANCHOR]) * down[: len(piece.data) - ANCHOR + 1])
    # The leftmost least hash of every window, by its upper 30 bits; the place is in the lower ones.
    place = np.uint64((1 << 34) - 1)
    least, width, window = (hashes & ~place) | np.arange(len(hashes), dtype=np.uint64), 1, LENGTH - ANCHOR + 1
    while width < window:
        step = min(width, window - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    anchor = (least & place).astype(np.int64)
    text = np.repeat(np.arange(len(piece)), np.diff(piece.offsets))[:starts]
    valid = np.arange(starts) + LENGTH <= piece.offsets[text + 1]
    changes = np.ones(starts, dtype=bool)
    changes[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | (valid[1:] != valid[:-1])
    first = np.flatnonzero(changes)
    count = np.diff(np.append(first, starts))
    first, count = first[valid[first]], count[valid[first]]
    own = mix((total[first + count + LENGTH - 1] - total[first]) * down[first])
    return text[first], first - piece.offsets[text[first]], count, hashes[anchor[first]].view(np.int64), own.view(np.int64)


def _all_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch.column(1)):
            text, first, count, anchor, own = _segments(piece)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(piece.first_row + text)), pa.array(first), pa.array(count), pa.array(anchor), pa.array(own)],
                ["doc_id", "first", "count", "anchor", "segment"])


def _dense(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1].astype(np.uint64)


class Block:
    """Segments laid end to end, with the ranks of their cover sample."""

    def __init__(self, data: np.ndarray):
        padded = np.concatenate([data, np.zeros(LENGTH + DEPTH, np.uint8)]).astype(np.uint64)
        n = len(padded) - 7
        self.words = np.zeros(n, dtype=np.uint64)
        for k in range(8):
            self.words |= padded[k : k + n] << np.uint64(56 - 8 * k)
        sample = np.flatnonzero(_in_cover[np.arange(len(data)) % PERIOD])
        rank = _dense(self.words[sample])
        for shift in (8, 16, PERIOD - 8):
            rank = _dense(rank << np.uint64(32) | _dense(self.words[sample + shift]))
        self.ranks = np.zeros(len(data) + DEPTH, dtype=np.uint64)
        depth = PERIOD
        while depth < DEPTH:
            self.ranks[sample] = rank + np.uint64(1)
            rank = _dense((rank + np.uint64(1)) << np.uint64(32) | self.ranks[sample + depth])
            depth *= 2
        self.ranks[sample] = rank

    def compare(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """-1, 0 or 1 as the LENGTH bytes from each position in `a` sort before, with or after those from `b`."""
        out = np.zeros(len(a), dtype=np.int64)
        left = np.arange(len(a))

        def look(values: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
            nonlocal left
            x, y = values[i], values[j]
            out[left] = (x > y).astype(np.int64) - (x < y)
            left = left[x == y]

        for shift in (0, 8, 16, PERIOD - 8):
            look(self.words, a[left] + shift, b[left] + shift)
        for least in (0, LENGTH - DEPTH - PERIOD + 1):
            i, j = a[left] + least, b[left] + least
            shift = _SHIFT[i % PERIOD, j % PERIOD]
            look(self.ranks, i + shift, j + shift)
        for shift in range(LENGTH - 32, LENGTH, 8):
            look(self.words, a[left] + shift, b[left] + shift)
        return out

    def tied(self, starts: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        """Which suffixes have LENGTH bytes in common with another of their bucket, by a three-way quicksort."""
        found = np.zeros(len(starts), dtype=bool)
        order = np.lexsort((self.words[starts], buckets))
        first = self.words[starts[order]]
        group = np.cumsum(np.concatenate(([0], (buckets[order[1:]] != buckets[order[:-1]]) | (first[1:] != first[:-1])))) if len(order) else order
        while len(order):
            edges = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1], [True])))
            sizes = np.diff(edges)
            several = np.repeat(sizes > 1, sizes)
            pivot = np.repeat(order[edges[:-1] + sizes // 2], sizes)[several]
            order, group = order[several], group[several]
            side = self.compare(starts[order], starts[pivot])
            equal = side == 0
            found[order[equal & (order != pivot)]] = True
            found[pivot[equal & (order != pivot)]] = True
            group = 2 * group + (side > 0)
            order, group = order[~equal], group[~equal]
            by = np.argsort(group, kind="stable")
            order, group = order[by], _dense(group[by]).astype(np.int64)
        return found


def _ties(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of repeated starts of each segment; rows come sorted by anchor."""
    held: list[dict] = []
    size = 0

    def sort() -> pa.RecordBatch:
        lengths = np.array([len(x["bytes"]) for x in held])
        counts, bases = lengths - LENGTH + 1, np.cumsum(lengths) - lengths
        owner = np.repeat(np.arange(len(held)), counts)
        starts = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + bases[owner]
        buckets = np.array([x["anchor"] for x in held])[owner]
        tied = Block(np.frombuffer(b"".join(x["bytes"] for x in held), np.uint8)).tied(starts, buckets)
        edge = np.concatenate(([True], owner[1:] != owner[:-1], [True]))
        before, after = np.concatenate(([False], tied[:-1])), np.concatenate((tied[1:], [False]))
        begins, ends = np.flatnonzero(tied & (~before | edge[:-1])), np.flatnonzero(tied & (~after | edge[1:]))
        spans: list[list] = [[] for _ in held]
        for k, a, b in zip(owner[begins], starts[begins], starts[ends], strict=True):
            spans[k].append({"start": int(a - bases[k]), "end": int(b - bases[k] + LENGTH)})
        rows = [(x["anchor"], x["segment"], own) for x, own in zip(held, spans, strict=True) if own]
        columns = zip(*rows, strict=True) if rows else ([], [], [])
        kinds = (pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
        return pa.RecordBatch.from_arrays([pa.array(list(x), kind) for x, kind in zip(columns, kinds, strict=True)], ["anchor", "segment", "spans"])

    for batch in batches:
        for row in batch.to_pylist():
            if size > BLOCK_BYTES and row["anchor"] != held[-1]["anchor"]:
                yield sort()
                held, size = [], 0
            held.append(row)
            size += len(row["bytes"])
    if held:
        yield sort()


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text, cuts in zip(batch.column("bytes"), batch.column("cuts"), strict=True):
            if cuts.is_valid and len(cuts):
                raw, cuts = text.as_py(), cuts.as_py()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x[k] for x in cuts], pa.int64()) for k in ("anchor", "segment")]
                    + [pa.array([raw[x["first"] : x["first"] + x["count"] + LENGTH - 1] for x in cuts], pa.binary())],
                    ["anchor", "segment", "bytes"])


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("bytes").to_pylist(), batch.column("spans").to_pylist(), strict=True):
            merged: list[list[int]] = []
            for a, b in sorted((x["start"], x["end"]) for x in spans):
                if merged and a <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], b)
                else:
                    merged.append([a, b])
            edges = [0, *(x for span in merged for x in span), len(text)]
            kept = hashlib.sha256(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))).hexdigest()
            rows.append((sum(b - a for a, b in merged), kept, [{"start": a, "end": b} for a, b in merged]))
        columns = zip(*rows, strict=True) if rows else ([], [], [])
        kinds = (pa.int64(), pa.string(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(list(x), kind) for x, kind in zip(columns, kinds, strict=True))],
                                         ["doc_id", "n_removed", "kept_sha256", "spans"])


def repeated_bytes(docs: DataFrame) -> DataFrame:
    """Bytes of each text that belong to a string of LENGTH bytes which also starts anywhere else.

    `docs` needs unique `doc_id` and `text`; further columns are ignored, and equal rows count as copies.
    Texts are taken as UTF-8, null as empty, and no string crosses texts. All strings are judged on the
    input. Returns doc_id, n_bytes, n_removed, n_spans, kept_sha256 (of the bytes left) and spans (merged,
    as byte offsets).
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    schema = "doc_id long, first long, count long, anchor long, segment long"
    found = stage_table(docs.select("doc_id", F.encode("text", "UTF-8")).mapInArrow(_all_segments, schema), "segments")
    repeated = found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    found = stage_table(found.join(repeated, "anchor"), "repeated")

    same = ["anchor", "segment"]
    classes = found.groupBy(*same).agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "first", "count")).alias("x"))
    several = classes.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    cuts = classes.join(several, "anchor").groupBy("x.doc_id").agg(F.collect_list(F.struct(*same, "x.first", "x.count")).alias("cuts"))
    affected = found.select("doc_id").distinct().join(cuts, "doc_id", "left")
    texts = stage_table(docs.join(affected, "doc_id").select("doc_id", F.encode("text", "UTF-8").alias("bytes"), "cuts"), "texts")

    segments = texts.select("bytes", "cuts").mapInArrow(_cut, "anchor long, segment long, bytes binary")
    span = "array<struct<start:long,end:long>>"
    ties = segments.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_ties, f"anchor long, segment long, spans {span}")
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), (F.col("x.count") + LENGTH - 1).alias("end")))
    copied = classes.where("copies > 1").select(*same, whole.alias("spans"))
    hits = found.join(ties.join(copied, same, "left_anti").union(copied), same)
    hits = hits.select("doc_id", F.transform("spans", lambda x: F.struct((x["start"] + F.col("first")).alias("start"), (x["end"] + F.col("first")).alias("end"))).alias("spans"))
    hits = hits.groupBy("doc_id").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    removed = texts.select("doc_id", "bytes").join(hits, "doc_id").mapInArrow(
        _removed, f"doc_id long, n_removed long, kept_sha256 string, spans {span}")
    facts = docs.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("whole"))
    return facts.join(removed, "doc_id", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce(F.size("spans"), F.lit(0)).cast("long").alias("n_spans"), F.coalesce("kept_sha256", "whole").alias("kept_sha256"),
        F.coalesce("spans", F.array().cast(span)).alias("spans"))
