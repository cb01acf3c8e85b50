"""License scan, ranked search and prefix trie against brute force on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from gridforce.llm.lexical_search import search
from gridforce.llm.license_scan import NOTICES, PHRASES, license_report, license_spans
from gridforce.llm.prefix_trie import prefix_trie

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS = "doc_id long, text string, hash long, label string, row string, rank int"


def _words(text):
    return WORD.findall((text or "").translate(LOWER))


def _docs(spark, texts):
    return spark.createDataFrame([(k, text, 1, "clash", "clash", 2) for k, text in enumerate(texts)], DOCS).repartition(3)


def _prose(r, n):
    return " ".join(r.choice(["the", "of", "stone", "river", "É2", "Apache", "license", "by", "cc", f"w{r.randrange(300)}"]) for _ in range(n))


def test_license_phrases_equal_all_places(spark):
    r = Random(3)
    texts = [None, "", " . ", "MIT", "mit license", "MIT-License, mit LICENSE", "Licensed under CC BY-NC 4.0. cc.by", "the gnu general public", "GNU General\nPublic License",
             "ℳit license", "Apache K license", *(_prose(r, 200) for _ in range(30)), _prose(r, 30_000)]
    found = {x["doc_id"]: x for x in license_report(_docs(spark, texts)).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        words, places = _words(text), []
        for phrase, label in PHRASES.items():
            own = phrase.split()
            places += [(i, label) for i in range(len(words)) if words[i : i + len(own)] == own]
        x, starts = found[k], [i for i, _ in places]
        expected = len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))
        assert (x["n_words"], x["n_base"], x["first_word"], x["last_word"], x["base_labels"]) == expected
        assert x["labels"] == x["base_labels"] and x["score"] == (1.0 if places else 0.0)


def test_license_notices_are_found_when_edited_and_not_in_part(spark):
    r = Random(4)
    notice = NOTICES["mit"].split()
    edited = [*notice[:20], "really", "and", *notice[20:]]
    texts = [" ".join([_prose(r, 50), *own, _prose(r, 20)]) for own in (notice, edited, notice[:15], [])]
    found = {x["doc_id"]: x for x in license_spans(_docs(spark, texts)).collect()}
    spans = [[x for x in found[k]["spans"] if not x["phrase"]] for k in range(4)]
    assert [[(x["label"], x["start"]) for x in own] for own in spans] == [[("mit", 50)], [("mit", 50)], [], []]
    assert spans[0][0]["share"] == 1.0 and 0.75 <= spans[1][0]["share"] < 1.0
    assert spans[1][0]["end"] - spans[0][0]["end"] == 2


def test_repeated_rows_stay_apart_in_license_report(spark):
    docs = spark.createDataFrame([(1, "mit license"), (1, "mit license"), (None, "mit license")], "doc_id long, text string")
    assert [x["n_base"] for x in license_report(docs).collect()] == [1, 1, 1]


def _ranked(texts, items):
    counts = {k: Counter(_words(text)) for k, text in enumerate(texts) if _words(text)}
    n, length = len(counts), sum(sum(x.values()) for x in counts.values())
    holding, out = Counter(w for x in counts.values() for w in x), []
    for item, text in items:
        scores = []
        for k, own in counts.items():
            damping = 8 * (100 - 75 + (75 * sum(own.values()) * n) // length)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[w] + 1))) * (10**9 * own[w] // (1000 * own[w] + damping)) for w in _words(text))
            scores += [(-score, k)] if score > 0 else []
        out += [(item, rank + 1, k, -score) for rank, (score, k) in enumerate(sorted(scores)[:10])]
    return sorted(out)


def test_search_equals_scoring_every_document(spark):
    r = Random(5)
    texts = [None, "", "...", "stone", "stone", "stone", "stone stone", *(_prose(r, r.randint(1, 60)) for _ in range(400)), "river " * 500, _prose(r, 20_000)]
    items = [(1, "stone"), (2, None), (3, ""), (4, "no-such-word"), (5, _prose(r, 12)), (6, "river river w5"), (7, _prose(r, 300))]
    table = spark.createDataFrame([(*x, 9) for x in [*items, items[0]]], "item_id long, text string, doc_id long")
    found = search(_docs(spark, texts), table)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == _ranked(texts, [x for x in items if x[1]])


def test_search_of_documents_without_id(spark):
    docs = spark.createDataFrame([(None, "stone stone"), (1, "stone"), (2, "river")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "stone")], "item_id string, text string")
    assert [(x["item_id"], x["rank"], x["doc_id"]) for x in search(docs, items).collect()] == [("a", 1, 1)]


TURNS = "conv_id long, turn long, role string, text string, depth long, chain string"


def _nodes(turns, more=()):
    own = defaultdict(list, {c: [] for c in more})
    for c, turn, role, text, *_ in turns:
        if c is not None:
            own[c].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [x[2:] for x in sorted(v)] for c, v in own.items()}
    members, children = defaultdict(list), defaultdict(list)
    for c, path in own.items():
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[x] for x in children[node]) if children[node] else 1
        saved[node] = (len(members[node]) - 1) * (len(node[-1][1]) if node else 0) + sum(saved[x] for x in children[node])
        ends = ",".join(map(str, sorted(c for c in members[node] if len(own[c]) == len(node))))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(members[node]), len(node), parent, len(members[node]), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=lambda x: x[:2])


@pytest.mark.parametrize("seed", [1, 2])
def test_trie_equals_counting_prefixes(spark, seed):
    # Made-up chat turns: few texts, so that conversations share beginnings of every length.
    r, turns = Random(seed), []
    for c in range(150):
        turns += [(c, k, r.choice(["user", None]), r.choice(["a", "bé", "", None]) if r.random() < 0.6 else "a", 1, "x") for k in range(r.randint(1, 9))]
    long = [(900 + c, k, "user", "a" if k < 40 * c else f"own {c}", 1, "x") for c in range(3) for k in range(100)]
    odd = [(500, None, "user", "a", 1, "x"), (500, None, "user", "a", 1, "x"), (501, 7, "z", "b", 1, "x"), (501, 7, "y", "c", 1, "x"), (None, 1, "user", "a", 1, "x")]
    turns += long + odd
    more = spark.createDataFrame([(0,), (700,), (None,)], "conv_id long")
    found = prefix_trie(spark.createDataFrame(turns, TURNS).repartition(4), more)
    assert sorted(map(tuple, found.collect()), key=lambda x: x[:2]) == _nodes(turns, [700])


def test_empty_tables(spark):
    docs, turns = _docs(spark, ["stone"]), spark.createDataFrame([(1, 1, "user", "a", 1, "x")], TURNS)
    items, none = spark.createDataFrame([(1, "stone")], "item_id long, text string"), F.lit(False)
    assert search(docs.where(none), items).count() == search(docs, items.where(none)).count() == license_report(docs.where(none)).count() == 0
    assert prefix_trie(turns.where(none)).count() == 0
