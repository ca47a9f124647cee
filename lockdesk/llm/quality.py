"""Quality rules for web text: one table of thresholds, compiled into one projection."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = ("the", "of", "and", "to", "in", "is", "that", "it", "for", "with",
              "de", "la", "le", "et", "les", "des", "un", "une", "en", "est",
              "der", "die", "das", "und", "ist", "ein", "von", "zu", "mit", "nicht",
              "el", "los", "las", "que", "y", "se", "del", "por", "con", "para")

# Each ratio with the least and the greatest value of a text that is kept (None: no bound).
THRESHOLDS = {
    "mean_word_length": (2.0, 20.0),
    "symbol_ratio": (None, 0.1),
    "stop_word_ratio": (0.02, None),
    "dup_line_ratio": (None, 0.5),
}

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 5


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` names it in nested functions."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words inside any window of five that stands in the text twice or more."""
    def covered(keys: Column) -> Column:
        def among(order: Column) -> Column:
            key, same = (lambda i: F.get(order, i)["key"]), (lambda a, b: F.coalesce(a == b, F.lit(False)))
            starts = F.array_sort(F.transform(
                F.filter(order, lambda x, i: same(x["key"], key(i - 1)) | same(x["key"], key(i + 1))),
                lambda x: x["at"]))
            return let(starts, lambda s: F.aggregate(
                F.transform(s, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(s, i + 1) - x, F.lit(WINDOW)))),
                F.lit(0).cast("long"), lambda total, n: total + n))

        return F.when(F.size(F.array_distinct(keys)) == F.size(keys), F.lit(0).cast("long")).otherwise(
            let(F.array_sort(F.transform(keys, lambda k, i: F.struct(k.alias("key"), i.alias("at")))), among))

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW), lambda i: F.xxhash64(
        *[F.get(words, i + k) for k in range(WINDOW)]))
    return F.when(F.size(words) <= WINDOW, F.lit(0).cast("long")).otherwise(let(windows, covered))


def measure(docs: DataFrame) -> DataFrame:
    """(doc_id, counts) of every whole text; a null text has none of anything.

    Windows of words are compared by 64-bit hashes, lines by their text.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    from_words = let(F.filter(F.split(text, SPACE), lambda w: w != ""), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.size(F.filter(w, lambda x: F.lower(x).isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
        _repeated_words(w).alias("n_repeat_words")))
    return docs.select(
        "doc_id", from_words.alias("w"),
        F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n"),
                                      (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("dup"))).alias("l"),
    ).select("doc_id", "w.n_words", "word_chars", "n_symbols", F.col("l.dup").alias("n_dup_lines"), "w.n_repeat_words",
             "w.n_stop_words", F.col("l.n").alias("n_lines"))


def judge(docs: DataFrame, thresholds: dict = THRESHOLDS, min_words: int = 10, max_repeat_percent: int = 20) -> DataFrame:
    """The counts of every text with ``base_failed`` (too short, or too repetitive) and ``kept``."""
    per_word = lambda c: F.try_divide(F.col(c), F.col("n_words"))
    ratios = {"mean_word_length": per_word("word_chars"),
              "symbol_ratio": F.try_divide(F.col("n_symbols"), F.col("word_chars")),
              "stop_word_ratio": per_word("n_stop_words"),
              "dup_line_ratio": F.try_divide(F.col("n_dup_lines"), F.col("n_lines"))}
    bounds = [test for name, (low, high) in thresholds.items() for test in (
        [ratios[name] >= low] * (low is not None) + [ratios[name] <= high] * (high is not None))]
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    passed = F.coalesce(reduce(lambda a, b: a & b, bounds, F.lit(True)), F.lit(False))
    return measure(docs).select("*", failed.alias("base_failed"), (~failed & passed).alias("kept"))
