"""Quality rules that compare a document's histograms with references for its language.

Two histograms are compared by their Jensen-Shannon divergence, which lies between 0 and 1: the shares
of character classes, and the shares of the language's most common words among all words. Prose in the
language stays near both references; lists of names, shouting and text strewn with signs don't. Short
documents have noisy histograms, so each comparison asks for a least number of words.

Only built-in functions are used, so the texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters of each class; all others (lower-case letters, letters of other scripts) form the last.
CLASSES = {"upper": "A-Z", "digit": "0-9", "space": r"\x20\x09-\x0D", "stop": r".,;:!?'\"()\-", "sign": r"#*$%&|<>=+/\\\[\]{}~^@_`"}
#: Shares of CLASSES and of all others in prose.
PROSE = (0.03, 0.01, 0.16, 0.03, 0.002, 0.768)

#: Common words of each language with their shares in running text.
COMMON_WORDS = {
    "en": {"the": 0.055, "of": 0.03, "and": 0.027, "to": 0.025, "in": 0.02, "a": 0.02, "is": 0.011, "that": 0.01, "it": 0.009, "for": 0.009, "on": 0.007, "was": 0.007},
    "de": {"der": 0.03, "die": 0.03, "und": 0.026, "in": 0.017, "den": 0.011, "von": 0.01, "zu": 0.01, "das": 0.01, "mit": 0.009, "ist": 0.009, "des": 0.008, "nicht": 0.007},
    "fr": {"de": 0.045, "la": 0.028, "le": 0.022, "et": 0.02, "les": 0.019, "des": 0.017, "en": 0.014, "un": 0.011, "du": 0.011, "que": 0.01, "une": 0.01, "est": 0.009},
    "es": {"de": 0.05, "la": 0.035, "que": 0.026, "el": 0.026, "en": 0.024, "y": 0.024, "a": 0.018, "los": 0.015, "se": 0.011, "del": 0.011, "las": 0.01, "un": 0.009},
}

CLASS_WORDS, MOST_CLASS_DIVERGENCE = 50, 0.035
COMMON_LEAST_WORDS, MOST_COMMON_DIVERGENCE = 80, 0.1
LEAST_WORDS = 10
MOST_REPEAT_PERCENT = 20
WINDOW = 5

_WORD = r"[^\x20\x09-\x0D]"
_BLANKS = r"[\x20\x09-\x0D]+"


def _long(x: int) -> Column:
    return F.lit(x).cast("long")


def divergence(p: Column, q: Column) -> Column:
    """Jensen-Shannon divergence in bits of two arrays of shares."""
    part = lambda x, y: F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)
    return F.aggregate(F.zip_with(p, q, lambda x, y: part(x, y) + part(y, x)), F.lit(0.0), lambda s, x: s + x) / 2


def _shares(counts: list[Column], total: Column) -> Column:
    """Shares of the counts, and of what is left, in `total`."""
    rest = total - sum(counts[1:], counts[0])
    return F.array(*(x / total for x in [*counts, rest]))


def _repeats(df: DataFrame) -> DataFrame:
    """Add n_repeat_words: words in windows of WINDOW words that occur at least twice in the text."""
    # Each step is a projection of its own, so that its arrays are made once.
    # Hashes of 1, 2, 4 and at last 5 words, each from two shorter ones side by side; the last WINDOW - 1 aren't whole.
    both = lambda x, y, shift: F.zip_with(x, F.slice(y, shift + 1, F.greatest(F.size(y), F.lit(1))), lambda a, b: F.xxhash64(a, b))
    df = df.withColumn("_one", F.transform("_words", lambda w: F.xxhash64(w)))
    df = df.withColumn("_two", both("_one", "_one", 1))
    df = df.withColumn("_four", both("_two", "_two", 2))
    df = df.withColumn("_windows", F.slice(both("_four", "_one", 4), F.lit(1), F.greatest(F.size("_one") - (WINDOW - 1), F.lit(0))))
    some = F.size(F.array_distinct("_windows")) < F.size("_windows")
    by_hash = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    df = df.withColumn("_sorted", F.when(some, by_hash))
    same = lambda x, i: F.coalesce(F.get("_sorted", i)["h"] == x["h"], F.lit(False))
    found = F.filter("_sorted", lambda x, i: same(x, i - 1) | same(x, i + 1))
    df = df.withColumn("_places", F.sort_array(F.transform(found, lambda x: x["i"])))
    covered = F.aggregate(
        "_places", F.struct(_long(0).alias("n"), F.lit(0).alias("reach")),
        lambda s, i: F.struct((s["n"] + i + WINDOW - F.greatest(i, s["reach"])).cast("long").alias("n"), (i + WINDOW).alias("reach")),
        lambda s: s["n"])
    return df.withColumn("n_repeat_words", F.coalesce(covered, _long(0))).drop("_one", "_two", "_four", "_windows", "_sorted", "_places")


def measured(docs: DataFrame) -> DataFrame:
    """All columns of `docs`, the figures the rules look at, base_failed and kept.

    `docs` needs `text` and `lang`; a column with the name of an added one is replaced. A null text has no
    words. Documents with fewer than LEAST_WORDS words, or with more than MOST_REPEAT_PERCENT percent of
    their words in repeated windows, fail the base rules. Of the others, those too far from a reference
    aren't kept. Languages without common words in COMMON_WORDS are held against the character classes only.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    df = docs.withColumn("_words", F.array_remove(F.split(text, _BLANKS), ""))
    left = lambda characters: F.length(F.regexp_replace(text, f"[^{characters}]+", ""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(_WORD))
    df = df.withColumns({
        "n_words": F.size("_words").cast("long"),
        "n_symbols": left("#*$%&|<>").cast("long"),
        "_lines": lines,
        "_length": F.length(text),
        **{f"_{name}": left(characters) for name, characters in CLASSES.items()},
    })
    df = df.withColumns({
        "word_chars": (F.col("_length") - F.col("_space")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "class_divergence": F.when(F.col("n_words") >= CLASS_WORDS, divergence(
            _shares([F.col(f"_{name}") for name in CLASSES], F.col("_length")), F.array(*map(F.lit, PROSE)))),
        "_common": _common_words(),
    })
    df = _repeats(df)
    df = df.withColumn("word_divergence", _word_divergence())
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEAT_PERCENT * F.col("n_words"))
    far = (F.coalesce("class_divergence", F.lit(0.0)) > MOST_CLASS_DIVERGENCE) | (F.coalesce("word_divergence", F.lit(0.0)) > MOST_COMMON_DIVERGENCE)
    df = df.withColumns({"base_failed": failed, "kept": ~failed & ~far})
    return df.drop("_words", "_lines", "_length", "_common", *(f"_{name}" for name in CLASSES))


def _by_language(value) -> Column:
    """value(words and shares of the language), null for languages without a reference."""
    out = F.lit(None)
    for language, words in COMMON_WORDS.items():
        out = F.when(F.col("lang") == language, value(words)).otherwise(out)
    return out


def _common_words() -> Column:
    """The document's words that are common in its language, without capitals and stops."""
    bare = lambda w: F.lower(F.rtrim(w, F.lit(".,;:!?")))

    def found(words: dict[str, float]) -> Column:
        written = [form + stop for word in words for form in (word, word.capitalize()) for stop in ("", *".,;:!?")]
        return F.transform(F.filter("_words", lambda w: w.isin(written)), bare)

    return _by_language(found)


def _word_divergence() -> Column:
    def value(words: dict[str, float]) -> Column:
        counts = [F.size("_common") - F.size(F.array_remove("_common", word)) for word in words]
        return divergence(_shares(counts, F.col("n_words")), F.array(*map(F.lit, [*words.values(), 1 - sum(words.values())])))

    return F.when(F.col("n_words") >= COMMON_LEAST_WORDS, _by_language(value))


def quality_report(docs: DataFrame) -> DataFrame:
    """doc_id, the counts, base_failed, kept and both divergences of every document."""
    return measured(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                                 "class_divergence", "word_divergence")
