"""Benchmark passages in training documents: a prefix-filtered set join over item-sized windows.

Every run of WINDOW consecutive words of a benchmark item is a window; an item with fewer words is one
window. As a document must hold all words of a window in order, it must hold the window's rarest word.
That word alone is the window's prefix: document words are matched with prefix words, the word's place
in the window gives where the window would begin, windows that would cross the text's start or end are
dropped, and the rest is compared word by word. Rarity is counted over all documents, so that frequent
words are prefixes only of windows that have nothing rarer.

The documents are never shuffled. Items travel to them in blocks of bounded size, with one scan for the
word counts and one for the matches of each block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridforce.llm.words import NOT_ALPHANUMERIC, Words, pieces

WINDOW = 10
#: Bytes of item text in one block, on average.
BLOCK_BYTES = 16 << 20

_FOUND = "doc_id long, text_key long, n_words long, spans array<struct<start:long,end:long>>, items array<string>"


class HashSet:
    """Where 64-bit hashes occur in a sorted array; a bit table skips most that don't."""

    def __init__(self, values: np.ndarray):
        self.values, self.mask = values, np.uint64((1 << 22) - 1)
        self.bits = np.zeros(1 << 22, dtype=bool)
        self.bits[values & self.mask] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Positions in `hashes` that occur, and the range of `values` equal to each."""
        at = np.flatnonzero(self.bits[hashes & self.mask])
        low, high = (np.searchsorted(self.values, hashes[at], side) for side in ("left", "right"))
        hit = high > low
        return at[hit], low[hit], high[hit]


class Windows:
    """Windows of a block of items, ordered by their rarest word."""

    def __init__(self, items: list[tuple[str, str]]):
        ids, rows, lengths = [], [], []
        for piece in pieces(pa.array([text for _, text in items], pa.string())):
            words = Words(piece, NOT_ALPHANUMERIC)
            for k in range(len(piece)):
                own = words.hashes[words.bounds[k] : words.bounds[k + 1]]
                for at in range(max(1, len(own) - WINDOW + 1) if len(own) else 0):
                    window = own[at : at + WINDOW]
                    ids.append(items[piece.first_row + k][0])
                    rows.append(np.pad(window, (0, WINDOW - len(window))))
                    lengths.append(len(window))
        self.words = np.array(rows, dtype=np.uint64).reshape(-1, WINDOW)
        self.lengths, self.ids = np.array(lengths, dtype=np.int64), np.array(ids, dtype=object)
        self.inside = np.arange(WINDOW) < self.lengths[:, None]
        self.vocabulary = np.unique(self.words[self.inside])

    def order(self, counts: np.ndarray) -> None:
        """Choose each window's rarest word by the counts of `vocabulary`."""
        seen = np.where(self.inside, counts[np.minimum(np.searchsorted(self.vocabulary, self.words), len(counts) - 1)], np.iinfo(np.int64).max)
        self.place = seen.argmin(axis=1)
        prefix = self.words[np.arange(len(self.place)), self.place]
        by = np.argsort(prefix, kind="stable")
        self.words, self.lengths, self.ids, self.place = self.words[by], self.lengths[by], self.ids[by], self.place[by]
        self.prefixes = HashSet(prefix[by])

    def matches(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, first word and window of every occurrence in a piece."""
        at, low, high = self.prefixes.find(words.hashes)
        n = high - low
        window = np.repeat(low - np.concatenate(([0], np.cumsum(n)[:-1])), n) + np.arange(n.sum()) if len(at) else at
        at = np.repeat(at, n)
        text = np.searchsorted(words.bounds, at, "right") - 1
        start = at - self.place[window]
        fits = (start >= words.bounds[text]) & (start + self.lengths[window] <= words.bounds[text + 1])
        text, start, window = text[fits], start[fits], window[fits]
        for k in range(WINDOW):
            same = (k >= self.lengths[window]) | (words.hashes[np.minimum(start + k, len(words) - 1)] == self.words[window, k])
            text, start, window = text[same], start[same], window[same]
        return text, start, window


def _word_counts(block) -> object:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = HashSet(block.value.vocabulary)
        counts = np.zeros(len(vocabulary.values), dtype=np.int64)
        for batch in batches:
            for piece in pieces(batch.column(0)):
                _, low, _ = vocabulary.find(Words(piece, NOT_ALPHANUMERIC).hashes)
                counts += np.bincount(low, minlength=len(counts))
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(counts[seen], pa.int64())], ["word", "n"])

    return run


def _found(block) -> object:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = block.value
        for batch in batches:
            for piece in pieces(batch.column(2)):
                words = Words(piece, NOT_ALPHANUMERIC)
                spans: list[list] = [[] for _ in range(len(piece))]
                items: list[set] = [set() for _ in range(len(piece))]
                text, start, window = windows.matches(words)
                change = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(change, start, 1)
                np.add.at(change, start + windows.lengths[window], -1)
                # A text's first word starts a new span even if the text before it ends in a hit.
                hit = np.concatenate(([False], np.cumsum(change)[:-1] > 0, [False]))
                first = np.zeros(len(words) + 1, dtype=bool)
                first[words.bounds] = True
                begins = np.flatnonzero(hit[1:] & (~hit[:-1] | first))
                ends = np.flatnonzero(hit[:-1] & (~hit[1:] | first))
                for k, a, b in zip(np.searchsorted(words.bounds, begins, "right") - 1, begins, ends, strict=True):
                    spans[k].append({"start": int(a - words.bounds[k]), "end": int(b - words.bounds[k])})
                for k, w in zip(text, window, strict=True):
                    items[k].add(windows.ids[w])
                at = piece.first_row
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(piece)), batch.column(1).slice(at, len(piece)),
                     pa.array(np.diff(words.bounds), pa.int64()),
                     pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                     pa.array([sorted(x) for x in items], pa.list_(pa.string()))],
                    ["doc_id", "text_key", "n_words", "spans", "items"])

    return run


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Words of each document that lie in a window of a benchmark item.

    `docs` needs `doc_id` and `text`, `benchmark` needs `item_id` and `text`; further columns are ignored.
    Words are runs of ASCII letters, digits and non-ASCII characters, lower-cased from A to Z. Returns
    doc_id, n_words, n_hit, spans (merged, as word positions) and items (ids as text, sorted). Documents
    without words have zeros; items without words or id match nothing. Rows equal in doc_id and text
    give one row.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), F.col("text").cast("string"))
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).dropna().distinct()
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).head()[0] or 0) // BLOCK_BYTES
    found = None
    for k in range(blocks):
        windows = Windows([tuple(row) for row in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()])
        counts = np.zeros(max(1, len(windows.vocabulary)), dtype=np.int64)
        if len(windows.vocabulary):
            seen = docs.select("text").mapInArrow(_word_counts(spark.sparkContext.broadcast(windows)), "word long, n long")
            for word, n in seen.groupBy("word").agg(F.sum("n")).collect():
                counts[word] = n
        windows.order(counts)
        part = docs.mapInArrow(_found(spark.sparkContext.broadcast(windows)), _FOUND)
        found = part if found is None else found.union(part)
    merged = found.groupBy("doc_id", "text_key").agg(
        F.first("n_words").alias("n_words"), F.sort_array(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    hit = F.aggregate(
        "spans", F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("reach")),
        lambda s, x: F.struct((s["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(x["start"], s["reach"]))).alias("n"),
                              F.greatest(s["reach"], x["end"]).alias("reach")),
        lambda s: s["n"])
    return merged.select("doc_id", "n_words", hit.alias("n_hit"), "spans", "items")


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`contamination` with the items as a count and a digest of their comma-joined ids."""
    return contamination(docs, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans")
