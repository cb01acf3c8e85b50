"""Ranked lexical search with bit-sliced Bloom signatures.

Each document has a Bloom filter of its terms. A term that occurs tf times is entered once for every
LEVELS value up to tf, so the filter answers "at least so often?" and errs only upwards. The filters of
documents of similar size are laid side by side and stored by bit: row b holds bit b of every document of
the block. ANDing the rows of a term gives all documents that may hold it, in one operation.

The weighted sum of a query's term rows bounds every document's score from above. A block's documents are
scored exactly in the order of their bounds, and those whose bound can't reach the tenth best score seen
by the task are never scored. As the tenth best of all documents is at least as high, no document of the
result is lost.

Texts are read once. A block keeps the counts of query terms for exact scores and the document lengths;
only counts for each query term and each task's ten best documents of a query ever leave it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridforce.llm.decontamination import HashSet
from gridforce.llm.words import NOT_ALPHANUMERIC, Words, mix, pieces
from gridforce.session import stage_table

BEST = 10
#: A Bloom filter tells apart these least numbers of occurrences.
LEVELS = (1, 2, 4, 8, 16, 32)
#: Bits of a filter for each entry, at least; each entry sets two.
BITS_PER_ENTRY = 8
LEAST_BITS = 256
#: Bits of one block: many short documents or few long ones.
BLOCK_BITS = 1 << 24
#: Term bounds held in memory at once.
BOUNDS = 1 << 21
#: Bytes of item text that are searched for together, on average.
QUERY_BYTES = 1 << 20

#: Stands for a missing doc_id.
NO_ID = -(1 << 63)

_INDEX = "bits long, ids binary, lengths binary, slices binary, owners binary, terms binary, counts binary"
_SALTS = mix(np.arange(1, len(LEVELS) + 1, dtype=np.uint64))


class Queries:
    """Terms of a group of items: `terms[bounds[k]:bounds[k + 1]]` are those of item k, as places in `vocabulary`."""

    def __init__(self, items: list[tuple[object, str]]):
        self.ids, own, sizes = [], [], [0]
        for piece in pieces(pa.array([text for _, text in items], pa.string())):
            words = Words(piece, NOT_ALPHANUMERIC)
            for k, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:], strict=True)):
                if b > a:
                    self.ids.append(items[piece.first_row + k][0])
                    own.append(words.hashes[a:b])
                    sizes.append(b - a)
        hashes = np.concatenate(own) if own else np.zeros(0, np.uint64)
        self.vocabulary, self.terms = np.unique(hashes, return_inverse=True)
        self.bounds = np.cumsum(sizes)
        self.weights = np.zeros(len(self.vocabulary), dtype=np.int64)
        self.documents = self.length = 0

    def weigh(self, documents: int, length: int, holding: dict[int, int]) -> None:
        """Set the terms' weights from the numbers of documents that hold them."""
        self.documents, self.length = documents, length
        for k in range(len(self.vocabulary)):
            self.weights[k] = math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(k, 0) + 1)))

    def damping(self, lengths: np.ndarray) -> np.ndarray:
        """What a document's length adds to the divisor of its term scores."""
        return 8 * (100 - 75 + (75 * lengths * self.documents) // max(1, self.length))


def _bit_places(hashes: np.ndarray, level: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    spread = mix(hashes ^ _SALTS[level])
    return (spread & np.uint64(bits - 1)).astype(np.int64), ((spread >> np.uint64(32)) & np.uint64(bits - 1)).astype(np.int64)


class _Block:
    """Documents with filters of the same size, collected until the block is full."""

    def __init__(self, bits: int):
        self.bits, self.room = bits, max(8, BLOCK_BITS // bits)
        self.ids: list[int] = []
        self.lengths: list[int] = []
        self.rows = np.zeros((bits, -(-self.room // 8)), dtype=np.uint8)
        self.places: list[np.ndarray] = []
        self.counts: list[np.ndarray] = []

    def add(self, doc_id: int, length: int, terms: np.ndarray, counts: np.ndarray, places: np.ndarray, seen: np.ndarray) -> bool:
        at = len(self.ids)
        for level, least in enumerate(LEVELS):
            entered = terms[counts >= least]
            if not len(entered):
                break
            for place in _bit_places(entered, level, self.bits):
                self.rows[place, at // 8] |= np.uint8(1 << at % 8)
        self.ids.append(doc_id)
        self.lengths.append(length)
        self.places.append(places)
        self.counts.append(seen)
        return len(self.ids) == self.room

    def batch(self) -> pa.RecordBatch:
        used = -(-len(self.ids) // 8)
        owners = np.repeat(np.arange(len(self.ids)), [len(x) for x in self.places])
        columns = [np.array(self.ids, np.int64), np.array(self.lengths, np.int64), self.rows[:, :used], owners.astype(np.int32),
                   np.concatenate(self.places).astype(np.int32), np.concatenate(self.counts).astype(np.int64)]
        return pa.RecordBatch.from_arrays(
            [pa.array([self.bits], pa.int64()), *(pa.array([x.tobytes()], pa.binary()) for x in columns)],
            ["bits", "ids", "lengths", "slices", "owners", "terms", "counts"])


def _indexed(queries) -> object:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, blocks = HashSet(queries.value.vocabulary), {}
        for batch in batches:
            for piece in pieces(batch.column(1)):
                words = Words(piece, NOT_ALPHANUMERIC)
                ids = batch.column(0).slice(piece.first_row, len(piece)).to_pylist()
                for doc_id, a, b in zip(ids, words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
                    if a == b:
                        continue
                    terms, counts = np.unique(words.hashes[a:b], return_counts=True)
                    entries = sum(int((counts >= least).sum()) for least in LEVELS)
                    bits = max(LEAST_BITS, 1 << (BITS_PER_ENTRY * entries - 1).bit_length())
                    at, place, _ = vocabulary.find(terms)
                    if bits not in blocks:
                        blocks[bits] = _Block(bits)
                    if blocks[bits].add(doc_id, b - a, terms, counts, place, counts[at]):
                        yield blocks.pop(bits).batch()
        for block in blocks.values():
            yield block.batch()

    return run


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents that hold each query term; documents as term -1, their lengths as -2."""
    for batch in batches:
        for row in batch.to_pylist():
            lengths = np.frombuffer(row["lengths"], np.int64)
            holding = np.bincount(np.frombuffer(row["terms"], np.int32)) if row["terms"] else np.zeros(0, np.int64)
            terms = np.flatnonzero(holding)
            yield pa.RecordBatch.from_arrays(
                [pa.array([-1, -2, *terms.tolist()], pa.int64()), pa.array([len(lengths), int(lengths.sum()), *holding[terms].tolist()], pa.int64())],
                ["term", "n"])


def _bounds(queries: Queries, slices: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The most that each document (column) can score for each item (row), from the filters alone."""
    bits, damping = len(slices), queries.damping(lengths)
    most = np.zeros((len(queries.vocabulary), len(lengths)), dtype=np.int64)
    holds = None
    for level in range(len(LEVELS)):
        one, two = _bit_places(queries.vocabulary, level, bits)
        here = slices[one] & slices[two]
        holds = here if holds is None else holds & here
        if not holds.any():
            break
        # A term not found at the next level occurs at most once less than that level asks for.
        often = LEVELS[level + 1] - 1 if level + 1 < len(LEVELS) else lengths
        value = (1_000_000_000 * often) // (1000 * often + damping)
        found = np.unpackbits(holds, axis=1, count=len(lengths), bitorder="little").astype(bool)
        np.copyto(most, value[None, :], where=found)
    most *= queries.weights[:, None]
    return np.add.reduceat(most[queries.terms], queries.bounds[:-1], axis=0)


class _Best:
    """The best documents seen so far for each item."""

    def __init__(self, queries: Queries):
        self.queries, self.found = queries, [[] for _ in queries.ids]
        self.often = np.zeros(len(queries.vocabulary), dtype=np.int64)

    def least(self, k: int) -> int:
        """The score that a further document needs."""
        return -self.found[k][-1][0] if len(self.found[k]) == BEST else 1

    def take(self, block: dict) -> None:
        q = self.queries
        ids, lengths = np.frombuffer(block["ids"], np.int64), np.frombuffer(block["lengths"], np.int64)
        slices = np.frombuffer(block["slices"], np.uint8).reshape(block["bits"], -1)
        owners, terms, counts = (np.frombuffer(block[c], t) for c, t in (("owners", np.int32), ("terms", np.int32), ("counts", np.int64)))
        first = np.searchsorted(owners, np.arange(len(ids) + 1))
        values = q.weights[terms] * ((1_000_000_000 * counts) // (1000 * counts + q.damping(lengths)[owners]))
        step = 8 * max(1, BOUNDS // len(q.vocabulary) // 8)
        for at in range(0, len(ids), step):
            some = slice(at, at + step)
            bounds = _bounds(q, slices[:, at // 8 : (at + step) // 8], lengths[some])
            bounds[:, ids[some] == NO_ID] = 0
            for k in np.flatnonzero(bounds.max(axis=1) >= [self.least(k) for k in range(len(q.ids))]).tolist():
                own = q.terms[q.bounds[k] : q.bounds[k + 1]]
                np.add.at(self.often, own, 1)
                left = np.flatnonzero(bounds[k] >= self.least(k))
                # Exact scores for a few documents at a time, as each raises what the next must reach.
                for group in np.array_split(left[np.argsort(-bounds[k][left], kind="stable")], -(-len(left) // 32)):
                    if bounds[k][group[0]] < self.least(k):
                        break
                    scores = [int((self.often[terms[a:b]] * values[a:b]).sum()) for a, b in zip(first[at + group], first[at + group + 1], strict=True)]
                    better = [(-score, doc) for score, doc in zip(scores, ids[at + group].tolist(), strict=True) if score >= self.least(k)]
                    self.found[k] = sorted([*self.found[k], *better])[:BEST]
                self.often[own] = 0


def _best(queries) -> object:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(queries.value)
        for batch in batches:
            for at in range(batch.num_rows if best.found else 0):
                best.take(batch.slice(at, 1).to_pylist()[0])
        rows = [(k, doc, -score) for k, own in enumerate(best.found) for score, doc in own]
        yield pa.RecordBatch.from_arrays([pa.array([x[j] for x in rows], pa.int64()) for j in range(3)], ["query", "doc_id", "score"])

    return run


def search(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The BEST documents for each item, by summed term scores.

    `docs` needs `doc_id` and `text`, `items` needs `item_id` and `text`; further columns are ignored. Terms
    are runs of ASCII letters, digits and non-ASCII characters, lower-cased from A to Z. Rare terms weigh
    more, and a term counts for less in long documents and the more often it has been counted. Returns
    item_id, rank (from 1), doc_id and score, equal scores by ascending doc_id. Documents that share no
    weighted term with an item aren't listed for it; null and empty texts hold no term. Items equal in id
    and text are one item, and documents without an id can't be found, though they count as documents.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col("text").cast("string"))
    items = items.select("item_id", F.col("text").cast("string")).where("text is not null").distinct()
    groups = 1 + (items.agg(F.sum(F.octet_length("text"))).head()[0] or 0) // QUERY_BYTES
    found = None
    for k in range(groups):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == k)
        queries = Queries([tuple(row) for row in own.collect()])
        index = stage_table(docs.mapInArrow(_indexed(spark.sparkContext.broadcast(queries)), _INDEX), "signatures")
        totals = index.select("lengths", "terms").mapInArrow(_totals, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
        counts = {row["term"]: row["n"] for row in totals.collect()}
        queries.weigh(counts.pop(-1, 0), counts.pop(-2, 0), counts)
        names = spark.createDataFrame(list(enumerate(queries.ids)), f"query long, item_id {items.schema['item_id'].dataType.simpleString()}")
        part = index.mapInArrow(_best(spark.sparkContext.broadcast(queries)), "query long, doc_id long, score long").where(F.col("doc_id") != NO_ID)
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        part = part.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= BEST)
        part = part.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
        found = part if found is None else found.union(part)
    return found

