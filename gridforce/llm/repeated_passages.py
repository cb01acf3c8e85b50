"""Passages that several documents share, by MinHash banding of paragraphs.

Passages are pasted anywhere, so paragraphs can't follow line breaks. A paragraph begins at every word
whose hash is the least among the NEAR words around it: whatever surrounds a passage, all but its edges are
cut the same way. Paragraphs of more than LONGEST words are cut on from their beginning. Paragraphs with equal
shingle sets are one vertex, and vertices are linked if their shingle sets have a Jaccard similarity of 0.75.

All links are found, however many paragraphs hold a shingle, and without comparing them in pairs:

1. Sets of up to LONGEST words lose at most one shingle to a similar set (up to three shingles, none). So two similar
   sets share one of their two least hashes (the least). Each is a band, and vertices that are alone in theirs are done.
   Those of a single paragraph share nothing, so most paragraphs leave here and are never moved again.
2. The others name every set that they can have in common with a similar one: their own, and it without one shingle. Of
   all vertices that name a set, the smallest is similar to each that is similar to any, so links with it join them all.

The first paragraph of a cluster is kept; the others are removed where they are part of a run of at least
PASSAGE_WORDS words, so that stock phrases stay. An edited word changes the paragraph around it, so a run goes
on after a gap of up to GAP_WORDS words if another document has both sides at about the same distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridforce.llm.components import components
from gridforce.llm.words import SHINGLE_WORDS, Words, mix, pieces, sequence_hashes
from gridforce.session import stage_table

NEAR = 5
#: Words of a paragraph at most, and of each piece that a longer one is cut into, but the last.
LONGEST, PIECE_WORDS = 11, 7
SIMILAR_PERCENT = 75
PASSAGE_WORDS = 25
GAP_WORDS = 30
#: Words by which the two sides of a gap may lie nearer or farther in the other document.
GAP_SHIFT = 3

_NONE = np.iinfo(np.uint64).max


class Paragraphs:
    """Paragraphs of all texts of a piece: text, first word, end and shingle bounds."""

    def __init__(self, words: Words):
        n = len(words)
        hashes = np.concatenate([np.full(NEAR, np.iinfo(np.uint64).max), mix(words.hashes), np.full(NEAR, np.iinfo(np.uint64).max)])
        around = np.lib.stride_tricks.sliding_window_view(hashes, 2 * NEAR + 1)[:n] if n else hashes[:0, None]
        begins = around[:, :NEAR].min(axis=1, initial=np.iinfo(np.uint64).max) > hashes[NEAR : NEAR + n]
        begins &= around[:, NEAR:].min(axis=1, initial=np.iinfo(np.uint64).max) == hashes[NEAR : NEAR + n]
        begins[words.bounds[:-1][np.diff(words.bounds) > 0]] = True
        first = np.flatnonzero(begins)
        length = np.diff(first, append=n)
        cuts = np.where(length > LONGEST, (length - LONGEST - 1) // PIECE_WORDS + 2, 1)
        nth = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
        self.first = np.repeat(first, cuts) + PIECE_WORDS * nth
        self.text = np.searchsorted(words.bounds, self.first, "right") - 1
        self.end = np.append(self.first[1:], n)
        # Only paragraphs of at least one shingle can be compared.
        whole = self.end - self.first >= SHINGLE_WORDS
        self.first, self.end, self.text = self.first[whole], self.end[whole], self.text[whole]


def _sets(values: np.ndarray, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each paragraph in ascending order, filled up with _NONE, and their number."""
    at = first[:, None] + np.arange(LONGEST - SHINGLE_WORDS + 1)
    inside = at <= (end - SHINGLE_WORDS)[:, None]
    sets = np.sort(np.where(inside, mix(values)[np.where(inside, at, 0)], _NONE), axis=1)
    sets[:, 1:][sets[:, 1:] == sets[:, :-1]] = _NONE
    sets.sort(axis=1)
    return sets, (sets != _NONE).sum(axis=1)


def _names(sets: np.ndarray) -> np.ndarray:
    """A number for each set of shingles: the sum of their hashes, of which one shingle's can be taken away."""
    return np.where(sets != _NONE, mix(sets), np.uint64(0)).sum(axis=1, dtype=np.uint64)


def _may_lose_one(size: np.ndarray) -> np.ndarray:
    """Whether sets of this size can be similar to a set that lacks one of their shingles."""
    return 100 * (size - 1) >= SIMILAR_PERCENT * size


def _units(keyed: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column(1)):
                words = Words(piece)
                own = Paragraphs(words)
                if not len(own.first):
                    continue
                sets, size = _sets(sequence_hashes(words.hashes, SHINGLE_WORDS), own.first, own.end)
                vertex = _names(sets)
                if not keyed:
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(piece.first_row + own.text)), pa.array((own.first - words.bounds[own.text]).astype(np.int32)),
                         pa.array((own.end - own.first).astype(np.int32)), pa.array(vertex.view(np.int64))], ["doc_id", "first", "n", "vertex"])
                    continue
                _, one, times = np.unique(vertex, return_index=True, return_counts=True)
                two = one[_may_lose_one(size[one])]
                # Two rows tell of a vertex that it has several paragraphs.
                for k, rows in enumerate((np.concatenate([one, one[times > 1]]), two)):
                    yield pa.RecordBatch.from_arrays([pa.array(sets[rows, k].view(np.int64)), pa.array(vertex[rows].view(np.int64))], ["key", "vertex"])

    return run


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, pa.RecordBatch]]:
    """Batches sorted by key, each with the row of its key's first member for every row, and the rows these are numbers of."""
    head = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy()
        new = np.concatenate(([head is None or keys[0] != head.column(0)[0].as_py()], keys[1:] != keys[:-1]))
        heads = batch.take(pa.array(np.flatnonzero(new)))
        known = pa.Table.from_batches([batch.slice(0, 1) if head is None else head, heads]).combine_chunks().to_batches()[0]
        which = np.cumsum(new)
        yield batch, which, known
        head = known.slice(int(which[-1]), 1)


def _in_company(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vertices that share a key with another one (`compared`) or have several paragraphs, from rows sorted by key and vertex."""
    last = None
    for batch, which, heads in _groups(batches):
        keys, vertices, first = batch.column(0).to_numpy(), batch.column(1).to_numpy(), heads.column(1).to_numpy()[which]
        again = np.concatenate(([last == (keys[0], vertices[0])], (keys[1:] == keys[:-1]) & (vertices[1:] == vertices[:-1])))
        last = keys[-1], vertices[-1]
        differ = vertices != first
        compared = np.unique(np.concatenate([vertices[differ], first[differ]]))
        repeated = np.setdiff1d(vertices[again], compared)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([compared, repeated])), pa.array(np.arange(len(compared) + len(repeated)) < len(compared))],
                                         ["vertex", "compared"])


def _common_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every set that the chosen paragraphs of each text can have in common with a similar one: its name as the key,
    the paragraph's number of shingles, the set's, and the vertex."""
    for batch in batches:
        for piece in pieces(batch.column(0)):
            words = Words(piece)
            chosen = batch.column(1).slice(piece.first_row, len(piece))
            own = chosen.flatten()
            first = np.repeat(words.bounds[:-1], chosen.value_lengths().to_numpy()) + own.field("first").to_numpy()
            sets, size = _sets(sequence_hashes(words.hashes, SHINGLE_WORDS), first, first + own.field("n").to_numpy())
            vertex = own.field("vertex").to_numpy()
            names = vertex.view(np.uint64)
            for k in range(-1, sets.shape[1]):
                rows = np.arange(len(size)) if k < 0 else np.flatnonzero((k < size) & _may_lose_one(size))
                key = names[rows] if k < 0 else names[rows] - mix(sets[rows, k])
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(size[rows].astype(np.int8)),
                                                  pa.array((size[rows] - (k >= 0)).astype(np.int8)), pa.array(vertex[rows])], ["key", "size", "common", "vertex"])


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of the smallest vertex of each common set with all others that are similar to it, from rows sorted by key and size."""
    for batch, which, heads in _groups(batches):
        size, common = (batch.column(k).to_numpy().astype(np.int64) for k in (1, 2))
        a, b = heads.column(3).to_numpy()[which], batch.column(3).to_numpy()
        similar = (a != b) & (100 * common >= SIMILAR_PERCENT * (size + heads.column(1).to_numpy()[which] - common))
        yield pa.RecordBatch.from_arrays([pa.array(a[similar]), pa.array(b[similar])], ["a", "b"])


_PASSAGES = "doc_id long, n_shared long, n_removed long, passages array<struct<first:long,end:long,removed:boolean>>, with_doc_ids array<long>"


def _continues(before: dict, x: dict) -> bool:
    """Whether x belongs to the run that ends with the paragraph `before`."""
    if before["end"] == x["first"]:
        return True
    if x["first"] - before["end"] > GAP_WORDS:
        return False
    distance = x["first"] - before["first"]
    return any(a["doc_id"] == b["doc_id"] and abs(b["first"] - a["first"] - distance) <= GAP_SHIFT
               for a in before["others"] for b in x["others"])


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join neighbouring paragraphs to runs and leave out short runs, which are stock phrases."""
    for batch in batches:
        rows = []
        for doc_id, paragraphs in zip(*(batch.column(k).to_pylist() for k in (0, 1)), strict=True):
            runs: list[list[dict]] = []
            for x in paragraphs:
                if runs and _continues(runs[-1][-1], x):
                    runs[-1].append(x)
                else:
                    runs.append([x])
            found = [x for run in runs if run[-1]["end"] - run[0]["first"] >= PASSAGE_WORDS for x in run]
            if found:
                words = [x["end"] - x["first"] for x in found]
                removed = sum(n for n, x in zip(words, found, strict=True) if x["removed"])
                spans = [{"first": x["first"], "end": x["end"], "removed": x["removed"]} for x in found]
                rows.append((doc_id, sum(words), removed, spans, sorted({x["with"] for x in found})))
        columns = zip(*rows, strict=True) if rows else [[]] * 5
        span = pa.struct([("first", pa.int64()), ("end", pa.int64()), ("removed", pa.bool_())])
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.list_(span), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(list(x), kind) for x, kind in zip(columns, kinds, strict=True)],
                                         ["doc_id", "n_shared", "n_removed", "passages", "with_doc_ids"])


def paragraphs_in_company(docs: DataFrame) -> DataFrame:
    """The paragraphs that can share anything, and whether their vertex has to be `compared` with others."""
    keyed = docs.mapInArrow(_units(True), "key long, vertex long").repartition("key").sortWithinPartitions("key", "vertex")
    met = keyed.mapInArrow(_in_company, "vertex long, compared boolean").groupBy("vertex").agg(F.max("compared").alias("compared"))
    return paragraphs_of(docs).join(met, "vertex")


def similar_paragraphs(docs: DataFrame, units: DataFrame) -> DataFrame:
    """Links (a, b) that connect all vertices whose shingle sets are similar, and no others; `units` are paragraphs of `docs`."""
    chosen = units.groupBy("vertex").agg(F.min(F.struct("doc_id", "first", "n")).alias("x"))
    chosen = chosen.groupBy("x.doc_id").agg(F.collect_list(F.struct("vertex", "x.first", "x.n")).alias("chosen"))
    named = docs.join(chosen, "doc_id").select("text", "chosen").mapInArrow(_common_sets, "key long, size byte, common byte, vertex long")
    return named.repartition("key").sortWithinPartitions("key", "size").mapInArrow(_links, "a long, b long")


def paragraphs_of(docs: DataFrame) -> DataFrame:
    """doc_id, first word, number of words and vertex of every paragraph."""
    return docs.mapInArrow(_units(False), "doc_id long, first int, n int, vertex long")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Documents that share passages with other documents.

    `docs` needs unique `doc_id` and `text`; further columns are ignored. Returns a row for each document
    with a shared passage: doc_id, n_shared and n_removed (words), passages (first word, end, whether it is
    removed) and with_doc_ids (the first document of each cluster). Null, empty and very short texts share
    nothing.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    units = stage_table(paragraphs_in_company(docs), "paragraphs")
    cluster = components(similar_paragraphs(docs, units.where("compared"))).withColumnRenamed("id", "vertex")

    placed = units.join(cluster, "vertex", "left").withColumn("cluster", F.coalesce("component", "vertex"))
    place = F.struct("doc_id", "first")
    shared = placed.groupBy("cluster").agg(F.min(place).alias("kept"), F.max(place).alias("last")).where("kept.doc_id < last.doc_id")
    others = F.filter(F.array("kept", "last"), lambda other: other != place)
    shared = placed.join(shared, "cluster").select("doc_id", F.struct("first", (F.col("first") + F.col("n")).alias("end"),
                                                   (place != F.col("kept")).alias("removed"), F.col("kept.doc_id").alias("with"), others.alias("others")).alias("x"))
    shared = shared.groupBy("doc_id").agg(F.sort_array(F.collect_list("x")).alias("paragraphs"))
    return shared.mapInArrow(_passages, _PASSAGES)
