"""Scoring documents with a log-bilinear neural language model.

The model predicts the next symbol from the one before it: their vectors, learnt with noise-contrastive
estimation, are multiplied through a matrix, and a matrix product over all symbols normalises every
prediction. The most frequent words are symbols of their own; the others share symbols by their last two
bytes and are told apart inside one by their counts. So every word, known or not, has a probability, and
the probabilities of all words after any context add up to one.

What the model learns from is counted over all training documents: how often each word occurs, and each
pair of neighbouring symbols. The gradient over all pairs follows from these counts, whatever the size of
the corpus. Words frequent enough to be few (at most FREQUENT of them can be) are sent to the executors
for scoring; the others meet their counts in a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridforce.llm.words import Piece, Words, pieces
from gridforce.session import stage_table

OWN_SYMBOLS = 768
CLASSES = 256
SYMBOLS = OWN_SYMBOLS + CLASSES
#: A word is frequent if it makes up one in so many tokens, so there are no more such words than that.
FREQUENT = 1 << 21
ADDED = 0.1
DIMENSIONS = 32
STEPS = 150
NOISE = 10
END = np.uint64(0x9E3779B97F4A7C15)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in ten, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 10 == 0, F.lit(False))


class Tokens:
    """Lower-cased words of a piece with an end after each text: hashes, classes and bounds of the texts."""

    def __init__(self, piece: Piece):
        words = Words(piece)
        at = words.bounds[1:]
        last = words.data[words.ends - 1].astype(np.int64)
        before = np.where(words.ends - words.starts > 1, words.data[words.ends - 2], 0)
        self.hashes = np.insert(words.hashes, at, END)
        self.classes = np.insert((last * 37 + before) % CLASSES, at, 0)
        self.bounds = words.bounds + np.arange(len(piece) + 1)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, classes = [], []
        for piece in pieces(batch.column(0)):
            tokens = Tokens(piece)
            hashes.append(tokens.hashes)
            classes.append(tokens.classes.astype(np.uint8))
        if hashes:
            words, first, n = np.unique(np.concatenate(hashes), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(words.view(np.int64)), pa.array(np.concatenate(classes)[first].astype(np.int32)), pa.array(n.astype(np.int64))],
                ["word", "class", "n"])


class Frequent:
    """Counts of the frequent words and the symbol of each; others have the symbol of their class."""

    def __init__(self, words: np.ndarray, counts: np.ndarray):
        order = np.argsort(words)
        self.words, self.counts = words[order], counts[order]
        self.symbols = np.full(len(words), -1)
        top = [k for k in np.lexsort((self.words, -self.counts)) if self.words[k] != END][: OWN_SYMBOLS - 1]
        self.symbols[top] = np.arange(1, len(top) + 1)
        self.symbols[self.words == END] = 0
        self.own_symbols = self.words[self.symbols >= 0]

    def find(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Count, -1 for rare words, and symbol of every token."""
        at = np.minimum(np.searchsorted(self.words, tokens.hashes), len(self.words) - 1)
        there = self.words[at] == tokens.hashes
        own = np.where(there, self.symbols[at], -1)
        return np.where(there, self.counts[at], -1), np.where(own >= 0, own, OWN_SYMBOLS + tokens.classes)


def _contexts(symbols: np.ndarray) -> np.ndarray:
    """The symbol before each; a text begins after an end, which is symbol 0."""
    return np.concatenate(([0], symbols[:-1]))


def _pair_counts(frequent):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS * SYMBOLS, dtype=np.int64)
        for batch in batches:
            for piece in pieces(batch.column(0)):
                _, symbols = frequent.value.find(Tokens(piece))
                np.add.at(total, _contexts(symbols) * SYMBOLS + symbols, 1)
        rows = total.reshape(SYMBOLS, SYMBOLS)
        seen = np.flatnonzero(rows.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array([rows[k].tobytes() for k in seen], pa.binary())], ["context", "counts"])

    return run


def _added_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for context, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            total[context] = total.get(context, 0) + np.frombuffer(counts, dtype=np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array([x.tobytes() for x in total.values()], pa.binary())], ["context", "counts"])


def train(pairs: np.ndarray, steps: int = STEPS, seed: int = 0) -> np.ndarray:
    """Log10 probability of every symbol (column) after every context (row), from the counts of the pairs.

    The noise of the contrastive objective is drawn from the symbols' shares. As its expectation over all
    pairs is a sum over the count matrix, no sampling is needed.
    """
    rng = np.random.default_rng(seed)
    n = len(pairs)
    share = (pairs.sum(axis=0) + ADDED) / (pairs.sum() + ADDED * n)
    weight = pairs / max(1, pairs.sum())
    noise = NOISE * weight.sum(axis=1)[:, None] * share
    values = [rng.normal(0, 0.1, (n, DIMENSIONS)), rng.normal(0, 0.1, (n, DIMENSIONS)), np.eye(DIMENSIONS), np.log(share)]
    moments = [(np.zeros_like(x), np.zeros_like(x)) for x in values]
    scores = lambda context, word, through, bias: context @ through @ word.T + bias
    for step in range(1, steps + 1):
        context, word, through, bias = values
        data = 1 / (1 + np.exp(-(scores(*values) - np.log(NOISE * share))))
        slope = weight * (1 - data) - noise * data
        slopes = [slope @ word @ through.T, slope.T @ context @ through, context.T @ slope @ word, slope.sum(axis=0)]
        for x, g, (m, v) in zip(values, slopes, moments, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            x += 0.05 * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-10)
    logits = scores(*values)
    logits -= logits.max(axis=1, keepdims=True)
    return (logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))) / np.log(10)


def _scored(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, table, class_weight = model.value
        for batch in batches:
            for piece in pieces(batch.column(1)):
                tokens = Tokens(piece)
                counts, symbols = frequent.find(tokens)
                rare, inside = counts < 0, symbols >= OWN_SYMBOLS
                logs = np.where(rare, 0.0, np.log10(np.maximum(counts, 0) + ADDED))
                scores = table[_contexts(symbols), symbols] + np.where(inside, logs - class_weight[np.maximum(symbols - OWN_SYMBOLS, 0)], 0.0)
                heads = tokens.bounds[:-1]
                upto = np.concatenate(([0], np.cumsum(rare)))[tokens.bounds]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(piece.first_row, len(piece)), pa.array(np.diff(tokens.bounds)),
                     pa.array(np.add.reduceat(counts > 0, heads, dtype=np.int64)), pa.array(np.add.reduceat(logs, heads)),
                     pa.array(np.add.reduceat(scores, heads)),
                     pa.ListArray.from_arrays(pa.array(upto.astype(np.int32)), pa.array(tokens.hashes[rare].view(np.int64)))],
                    ["row", "n_tokens", "n_known", "logs", "scores", "rare"])

    return run


def scores(docs: DataFrame) -> DataFrame:
    """Score every document with a model learnt from nine tenths of them.

    `docs` needs `doc_id` and `text`; further columns are ignored. Returns doc_id, held_out, n_tokens (words
    and one end), n_known (tokens seen in training), train_tokens, base_score (log10 probability under the
    smoothed token shares) and score (under the model). Null and empty texts have only their end. Rows that
    repeat a doc_id are scored by themselves. Without any training document, all words are unknown.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"), held_out(F.col("doc_id")).alias("held_out"))
    training = docs.where(~F.col("held_out")).select("text")
    words = training.mapInArrow(_word_counts, "word long, class int, n long").groupBy("word").agg(
        F.min("class").alias("class"), F.sum("n").alias("n"))
    words = stage_table(words, "words")
    known, total = words.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).head()
    often = words.where(F.col("n") * FREQUENT >= total).select("word", "n").toPandas()
    if not len(often):
        often.loc[0] = [int(END.view(np.int64)), 0]
    frequent = Frequent(often["word"].to_numpy(np.int64).view(np.uint64), often["n"].to_numpy(np.int64))

    pairs = np.zeros((SYMBOLS, SYMBOLS))
    counted = training.mapInArrow(_pair_counts(spark.sparkContext.broadcast(frequent)), "context int, counts binary")
    for context, counts in counted.repartition("context").mapInArrow(_added_up, "context int, counts binary").collect():
        pairs[context] = np.frombuffer(counts, dtype=np.int64)

    # Of each class: the tokens and distinct words that have no symbol of their own, and one unseen word.
    weight = np.full(CLASSES, ADDED)
    for group, n, distinct in words.groupBy("class").agg(F.sum("n"), F.count("*")).collect():
        weight[group] += n + ADDED * distinct
    own = spark.createDataFrame([(int(x),) for x in frequent.own_symbols.view(np.int64)], "word long")
    for group, n, distinct in words.join(F.broadcast(own), "word").groupBy("class").agg(F.sum("n"), F.count("*")).collect():
        weight[group] -= n + ADDED * distinct
    model = spark.sparkContext.broadcast((frequent, train(pairs).astype(np.float32), np.log10(weight)))

    numbered = docs.select(F.struct("doc_id", "held_out").alias("row"), "text")
    row = numbered.schema["row"].dataType.simpleString()
    scored = stage_table(numbered.mapInArrow(
        _scored(model), f"row {row}, n_tokens long, n_known long, logs double, scores double, rare array<long>")
        .withColumn("at", F.monotonically_increasing_id()), "scored")
    rare = scored.select("at", F.explode("rare").alias("word")).join(words.select("word", "n"), "word", "left")
    rare = rare.groupBy("at").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + ADDED)).alias("more"), F.count("n").alias("known"))
    more = F.coalesce("more", F.lit(0.0))
    everything = float(np.log10(total + ADDED * (known + 1)))
    return scored.drop("rare").join(rare, "at", "left").select(
        "row.doc_id", "row.held_out", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + more - F.col("n_tokens") * everything).alias("base_score"), (F.col("scores") + more).alias("score"))
