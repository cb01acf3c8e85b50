"""Corpus operators against brute force on small rows that the tests make up, odd ones included."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridforce.llm import near_duplicates as near_duplicates_module
from gridforce.llm.components import components
from gridforce.llm.decontamination import contamination_report
from gridforce.llm.html_text import TreeModel, labelled_pages, main_text, parse
from gridforce.llm.jobs import tokenizer_definition
from gridforce.llm.language_model import scores
from gridforce.llm.mixing import mixture_report, split_quotas
from gridforce.llm.near_duplicates import near_duplicates
from gridforce.llm.quality import quality_report
from gridforce.llm.repeated_bytes import repeated_bytes
from gridforce.llm.repeated_passages import paragraphs_in_company, paragraphs_of, repeated_passages, similar_paragraphs
from gridforce.llm.sharding import shard_report
from gridforce.llm.token_files import token_report

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, source string, key long, n_words string"


def _rows():
    r = Random(4)
    prose = lambda n: " ".join("".join(r.choice("abcdeé") for _ in range(r.randint(2, 8))) for _ in range(n))
    base, passage = prose(120), prose(60)
    edited = base.split()
    edited[60] = "changed"
    texts = [None, "", "  \n\t ", "one", "One two THREE", "one two three", base, base, base.upper().replace("É", "é"), " ".join(edited),
             prose(40) + " " + passage + " " + prose(30), prose(20) + " " + passage, "a" * 900, prose(3000), prose(25), "the same line\n" * 12, "x\x00y 'quoted' 12ab. ÷"]
    return [(k, text, ["en", None, "xx"][k % 3], ["s1", "s2", None][k % 3], 1, "clash") for k, text in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return _rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _by_id(df):
    return {x["doc_id"]: x for x in df.collect()}


def _words(text):
    return WORD.findall((text or "").translate(LOWER))


def test_components_follow_long_chains_and_ignore_loops(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 99), (7, 7), (100, 99)], "a long, b long")
    assert {x["id"]: x["component"] for x in components(links).collect()} == {**{k: 0 for k in range(41)}, 99: 99, 100: 99}


def test_near_duplicates_equal_all_pairs(docs, rows):
    sets = {}
    for k, text, *_ in rows:
        w = _words(text)
        sets[k] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = _by_id(near_duplicates(docs))
    assert {k: (x["n_shingles"], x["component_id"], x["kept"]) for k, x in found.items()} == {k: (len(sets[k]), group[k], group[k] == k) for k in sets}


def test_near_duplicates_meet_through_a_text_that_is_not_the_first_of_its_group(spark):
    r, rows, group = Random(8), [], {}
    for first in range(0, 240, 40):
        original = [f"w{r.randrange(10**6)}" for _ in range(200)]
        for k in range(first, first + 39):
            # Five changed words: similar to the original (0.77), not to the other variants (0.59).
            own = list(original)
            start = r.randrange(5, 45)
            for at in range(start, start + 150, 37):
                own[at] = f"changed{k}"
            rows.append((k, " ".join(own)))
        rows.append((first + 39, " ".join(original)))
        group |= {k: first for k in range(first, first + 40)}
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {x["doc_id"]: x["component_id"] for x in found.collect()} == group


def test_members_of_a_full_bucket_meet_once_and_in_few_tasks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates_module, "FULL_BUCKET", 10)
    place = F.struct(F.lit(5).cast("long").alias("bucket"), F.lit(3).cast("long").alias("number"), F.lit(23).cast("long").alias("members"))
    rows = spark.range(23).select("id", F.inline(near_duplicates_module._tasks(place))).collect()
    assert len(rows) == 23 * 5
    met = Counter((a.id, b.id) for a in rows for b in rows if a.id < b.id and a.bucket == b.bucket and (a.part < 0 or a.part != b.part))
    assert met == {(a, b): 1 for a in range(23) for b in range(a + 1, 23)}


def test_near_duplicates_meet_in_full_buckets(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates_module, "FULL_BUCKET", 10)
    monkeypatch.setattr(near_duplicates_module, "MANY_MEMBERS", 10**9)
    test_near_duplicates_meet_through_a_text_that_is_not_the_first_of_its_group(spark)


def test_repeated_bytes_equal_all_strings(docs, rows):
    texts = {k: (text or "").encode() for k, text, *_ in rows}
    seen = Counter(text[i : i + 400] for text in texts.values() for i in range(len(text) - 399))
    found = _by_id(repeated_bytes(docs))
    assert len(found) == len(texts)
    for k, text in texts.items():
        gone = np.zeros(len(text) + 1, dtype=bool)
        for i in range(len(text) - 399):
            if seen[text[i : i + 400]] > 1:
                gone[i : i + 400] = True
        kept = bytes(b for b, g in zip(text, gone, strict=False) if not g)
        runs = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        x = found[k]
        assert (x["n_bytes"], x["n_removed"], x["n_spans"], x["kept_sha256"]) == (len(text), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest())


def test_pasted_passages_are_found(docs):
    found = _by_id(repeated_passages(docs))
    assert {10, 11} <= set(found) and not {0, 1, 2, 3, 13, 14} & set(found)


def test_passages_with_a_changed_word_are_found_and_distant_phrases_are_not(spark):
    r, rows = Random(5), []
    prose = lambda n: [f"w{r.randrange(10**6)}" for _ in range(n)]
    for k in range(0, 200, 2):
        passage = prose(60)
        edited = [*passage[:30], "changed", *passage[31:]]
        rows += [(k + j, " ".join(prose(40) + own + prose(40))) for j, own in enumerate((passage, edited))]
    for k in range(200, 300, 2):
        one, two = prose(18), prose(18)
        rows += [(k + j, " ".join(prose(20) + one + prose(8 + 10 * j) + two + prose(20))) for j in range(2)]
    found = set(_by_id(repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))))
    assert len([k for k in found if k < 200]) >= 180 and not [k for k in found if k >= 200]


def test_paragraphs_under_frequent_shingles_are_linked_like_all_pairs(spark):
    r = Random(6)
    # Made-up texts that begin paragraphs with a few stock phrases and go on with words of their own.
    stock = [[f"s{k}.{i}" for i in range(12)] for k in range(3)]
    texts = [" ".join(w for _ in range(3) for w in [*r.choice(stock)[r.randrange(3):r.randrange(6, 13)], *(f"w{r.randrange(4)}" for _ in range(r.randrange(6)))])
             for _ in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    units = paragraphs_of(docs).collect()
    sets = {}
    for x in units:
        words = texts[x["doc_id"]].split()[x["first"] : x["first"] + x["n"]]
        sets[x["vertex"]] = frozenset(tuple(words[k : k + 5]) for k in range(len(words) - 4))
    assert len(set(sets.values())) == len(sets) > 200
    pairs = [(a, b) for a, b in combinations(sets, 2) if 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])]
    found = similar_paragraphs(docs, paragraphs_of(docs))
    assert {frozenset(x) for x in found.collect()} <= set(map(frozenset, pairs))
    assert set(components(found).collect()) == set(components(spark.createDataFrame(pairs, "a long, b long")).collect())
    # Paragraphs that can't share anything leave first; the others are linked as before.
    company = paragraphs_in_company(docs)
    assert set(components(similar_paragraphs(docs, company.where("compared"))).collect()) == set(components(found).collect())


def test_only_paragraphs_that_can_share_something_are_kept(spark):
    r = Random(9)
    text = lambda n: " ".join(f"w{r.randrange(10**9)}" for _ in range(n))
    passage = text(60)
    docs = spark.createDataFrame([(k, text(300)) for k in range(20)] + [(k, f"{text(50)} {passage} {text(50)}") for k in (20, 21)], "doc_id long, text string").repartition(5)
    every, kept = paragraphs_of(docs).collect(), paragraphs_in_company(docs).collect()
    often = {v for v, n in Counter(x["vertex"] for x in every).items() if n > 1}
    assert often and often <= {x["vertex"] for x in kept}
    assert {x["doc_id"] for x in kept} == {20, 21} and len(kept) < len(every) / 10


def test_contamination_equals_all_windows(spark, docs, rows):
    items = [(1, " ".join(rows[13][1].split()[50:75]), "x"), (2, "ONE, two; three", "x"), (2, "ONE, two; three", "x"), (10, "", "x"), (11, None, "x"), (3, "no such words", "x")]
    found = _by_id(contamination_report(docs, spark.createDataFrame(items, "item_id long, text string, doc_id string")))
    assert (found[13]["n_hit"], found[13]["n_items"]) == (25, 1)
    assert all(found[k]["n_hit"] == 3 and found[k]["items_sha256"] == hashlib.sha256(b"2").hexdigest() for k in (4, 5))
    assert not any(x["contaminated"] for k, x in found.items() if k not in (4, 5, 13)) and found[0]["n_words"] == 0


def test_mixture_meets_targets(docs, rows):
    found = _by_id(mixture_report(docs))
    assert {k: x["size"] for k, x in found.items()} == {k: len(WORD.findall(text or "")) for k, text, *_ in rows}
    for source in ("s1", "s2", None):
        own = [found[k] for k, *x in rows if x[2] == source]
        assert abs(sum(x["taken"] for x in own) - own[0]["target"]) <= max(x["size"] for x in own)
    assert all(x["taken"] <= 3 * x["size"] for x in found.values())
    assert found == _by_id(mixture_report(docs.repartition(5)))


def test_split_quotas_share_every_block_out():
    quotas = np.array([7, 0, 100, 13])
    split = split_quotas(quotas, 8, 3)
    assert (split.sum(axis=1) == quotas).all() and np.ptp(split.sum(axis=0)) <= 3


def test_scores_count_exactly_and_use_context(docs, rows):
    tokens = {k: [*_words(text), None] for k, text, *_ in rows}
    counts = Counter(w for k, own in tokens.items() if zlib.crc32(str(k).encode()) % 10 for w in own)
    total = sum(counts.values())
    for k, x in _by_id(scores(docs)).items():
        base = sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens[k])
        assert (x["n_tokens"], x["n_known"], x["train_tokens"]) == (len(tokens[k]), sum(counts[w] > 0 for w in tokens[k]), total)
        assert x["base_score"] == pytest.approx(base) and x["score"] < 0


def test_quality_counts(docs, rows):
    found = _by_id(quality_report(docs))
    for k, text, *_ in rows:
        words = WORD.findall(text or "")
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        twice = {j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        x = found[k]
        assert (x["n_words"], x["word_chars"], x["n_dup_lines"], x["n_repeat_words"]) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(twice))
        assert x["base_failed"] == (len(words) < 10 or 100 * len(twice) > 20 * len(words)) and (x["kept"] is False or not x["base_failed"])


def test_shards_are_even_and_keep_equal_texts_together(docs, rows):
    found = _by_id(shard_report(docs))
    sizes = Counter(x["shard"] for x in found.values())
    assert max(sizes.values()) - min(sizes.values()) <= 1 and found[6]["shard"] == found[7]["shard"]
    assert all(sorted(x["slot"] for x in found.values() if x["shard"] == k) == list(range(n)) for k, n in sizes.items())
    assert all(x["text_crc32"] == zlib.crc32((rows[k][1] or "").encode()) for k, x in found.items())


def test_token_files_round_trip(docs, rows):
    from tokenizers import Tokenizer

    tokenizer, start = Tokenizer.from_str(tokenizer_definition()), 0
    found = _by_id(token_report(docs, tokenizer_definition()))
    for k, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert tuple(found[k])[:4] == (k, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_main_text_of_pages_made_up_in_other_words(spark):
    model = TreeModel(labelled_pages())
    right = [(node.label or 0) == (p > 0.5) for page in labelled_pages(100, seed=77) for nodes in [parse(page)]
             for node, p in zip(nodes, model.marginals(nodes), strict=True) if node.tag == "#text"]
    assert np.mean(right) > 0.98
    page = ("<html><head><title>t</title></head><body><nav><a href=x>Home</a></nav><article><h1>A &amp; B</h1><p>One<br>two  <b>three</b>"
            "<p>Four</p><script>'</p>'</script><div class=ad>Buy</div></article><div class='comments'><p>Nice one</p></div><footer>c</footer>")
    found = main_text(spark.createDataFrame([(1, page, "u"), (2, None, "u"), (3, "", "u")], "page_id long, html string, text string")).collect()
    assert [(x["page_id"], x["text"]) for x in found] == [(1, "A & B\n\nOne two three\n\nFour"), (2, ""), (3, "")]


@pytest.mark.parametrize("operator", [near_duplicates, repeated_bytes, repeated_passages, mixture_report, scores, quality_report, shard_report])
def test_empty_tables_give_empty_results(docs, operator):
    assert operator(docs.where(F.lit(False))).count() == 0
