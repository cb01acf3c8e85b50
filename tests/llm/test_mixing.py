"""Targets against a plain sharing loop, and the splitting tree's part in what is taken."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from gridforce.llm import mixing


@pytest.fixture(scope="module")
def docs(spark):
    # Made-up documents of 1 to 40 words in sources of very different size, one of them without a name.
    rows = [(k, "w " * (1 + k * 7 % 40), [None, "a", "b", "b", "b", "c", "d", "d"][k % 8] if k % 64 else "e") for k in range(1, 800)]
    return spark.createDataFrame([*rows, (800, None, "a"), (801, " ", "nothing")], "doc_id long, text string, source string").cache()


def shared(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Targets by sharing again and again what sources at their limit leave over."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: k % 3 + 1 for k, s in enumerate(order)}
    full: set = set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in order if s not in full)
        target = {s: 3.0 * sizes[s] if s in full else left * weight[s] / open_weight for s in order}
        above = {s for s in order if target[s] > 3 * sizes[s] + 1e-9}
        if not above:
            return target
        full |= above


def test_targets_equal_repeated_sharing(docs):
    found = mixing.mixture_report(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    sizes, targets, taken = defaultdict(int), {}, Counter()
    for x in found:
        sizes[x["source"]] += x["size"]
        targets[x["source"]] = x["target"]
        taken[x["source"]] += x["taken"]
    assert targets == pytest.approx(shared(sizes))
    assert all(abs(taken[s] - t) <= 40 for s, t in targets.items())


def test_the_tree_decides_what_is_taken(docs, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_WORDS", 100)
    by_tree = mixing.mixture(docs, shards=4).collect()
    words = Counter()
    for x in by_tree:
        words[x["shard"]] += x["size"]
    assert set(words) == {0, 1, 2, 3} and max(words.values()) < 1.2 * min(words.values())

    def all_in_one(quotas, shards, seed):
        return np.hstack([quotas[:, None], np.zeros((len(quotas), shards - 1), dtype=np.int64)])

    monkeypatch.setattr(mixing, "split_quotas", all_in_one)
    in_one = mixing.mixture(docs, shards=4).collect()
    assert {x["shard"] for x in in_one} == {0}
    assert Counter(x["doc_id"] for x in by_tree) != Counter(x["doc_id"] for x in in_one)


def test_places_mix_the_sources_of_a_shard(docs):
    found = mixing.mixture(docs, shards=1).orderBy("place").collect()
    source = {x["doc_id"]: x["source"] for x in docs.collect()}
    assert all(x["source"] == source[x["doc_id"]] for x in found)
    assert len({x["source"] for x in found[:50]}) >= 4
