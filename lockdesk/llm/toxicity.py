"""Toxicity by a linear classifier on character n-grams, scaled by naive Bayes log-count ratios.

A feature counts the distinct words of a text that hold an n-gram.  The classifier is fitted on
features multiplied by the log ratio of their smoothed means in toxic and other texts, so n-grams
that say nothing start near zero.  As the score is linear, each word has a score of its own.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .sizes import bounded_sample
from .words import WordMemo, text_blocks

SIZES = (3, 4, 5)
BUCKETS = 2 ** 20
# ASCII apart from letters and digits separates words.
SEPARATED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def distinct_words(text: str) -> set[bytes]:
    return set(text.lower().encode().translate(SEPARATED).split())


def ngrams(word: bytes) -> list[int]:
    """Hashed n-grams of a word with its bounds, each once."""
    word = b"^" + word + b"$"
    return list({zlib.crc32(word[i:i + n]) % BUCKETS for n in SIZES for i in range(max(len(word) - n + 1, 0))})


class WordScores:
    """Score of each word: the summed weights of its n-grams."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights

    def __call__(self, words: list[bytes]) -> list[float]:
        return [float(self.weights[ngrams(w)].sum()) for w in words]


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = 3_000, steps: int = 150, smoothing: float = 1.0,
        ridge: float = 1e-2, sample_chars: int = 20_000) -> tuple[np.ndarray, float]:
    """(weights of the n-grams, bias) from (doc_id, text) and (doc_id, label 0 or 1).

    Learns from at most ``sample_rows`` rows, half of them toxic if there are as many; a hash of the
    id picks them.  Of a longer text it learns ``sample_chars`` characters from a place that another hash picks.  The bias is set for the share of toxic rows
    among all that are labelled.  Without a row of either kind the weights are zero, so that every text
    scores alike.
    """
    usable = labels.where("doc_id is not null and label in (0, 1)").select("doc_id", "label")
    among = {r.label: r["count"] for r in usable.groupBy("label").count().collect()}
    picked = [bounded_sample(usable.where(F.col("label") == label), "doc_id", sample_rows // 2) for label in (0, 1)]
    start = F.pmod(F.xxhash64(F.lit(5), "doc_id"), F.greatest(F.length("text") - sample_chars, F.lit(0)) + 1).cast("int") + 1
    rows = (docs.where("length(text) > 0").join(F.broadcast(picked[0].union(picked[1])), "doc_id")
            .select(F.substring("text", start, F.lit(sample_chars)).alias("text"), "label").collect())
    y = np.array([r.label for r in rows], dtype=np.float64)
    if not 0 < y.sum() < len(y):
        return np.zeros(BUCKETS, np.float32), float(y.mean() * 20 - 10) if len(y) else -10.0
    # Two sparse 0/1 matrices: texts by words, and words by n-grams.
    number: dict[bytes, int] = {}
    texts = [np.array([number.setdefault(w, len(number)) for w in sorted(distinct_words(r.text))], np.int64) for r in rows]
    grams = [np.array(ngrams(w), np.int64) for w in number]
    text_of, word_in = np.repeat(np.arange(len(texts)), [len(t) for t in texts]), np.concatenate(texts)
    word_of, gram_in = np.repeat(np.arange(len(grams)), [len(g) for g in grams]), np.concatenate(grams)

    def spread(per_text: np.ndarray) -> np.ndarray:
        per_word = np.bincount(word_in, per_text[text_of], len(grams))
        return np.bincount(gram_in, per_word[word_of], BUCKETS)

    def gather(per_gram: np.ndarray) -> np.ndarray:
        per_word = np.bincount(word_of, per_gram[gram_in], len(grams))
        return np.bincount(text_of, per_word[word_in], len(texts))

    toxic, other = spread(y) + smoothing, spread(1 - y) + smoothing
    ratio = np.where(toxic + other > 2 * smoothing + 1, np.log(toxic / y.sum()) - np.log(other / (1 - y).sum()), 0)
    share = np.where(y == 1, 0.5 / y.sum(), 0.5 / (1 - y).sum())  # both kinds count alike
    weight, bias = np.zeros(BUCKETS), 0.0
    mean, square = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    for step in range(1, steps + 1):  # Adam
        error = share * (1 / (1 + np.exp(-np.clip(gather(weight * ratio) + bias, -30, 30))) - y)
        slope = np.append(spread(error) * ratio + ridge * weight, error.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        move = 0.02 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        weight, bias = weight - move[:-1], bias - move[-1]
    return (weight * ratio).astype(np.float32), float(bias + np.log(among[1] / among[0]))


def score(docs: DataFrame, model: tuple[np.ndarray, float], name: str = "toxicity") -> DataFrame:
    """All columns of ``docs`` and the toxicity of every whole text, from 0 to 1, in column ``name``.

    A null text scores as an empty one.  A column of that name is replaced.
    """
    weights, bias = model
    memo = docs.sparkSession.sparkContext.broadcast(WordMemo(WordScores(weights)))

    @F.pandas_udf("double")
    def toxicity(texts: pd.Series) -> pd.Series:
        known, out = memo.value, []
        for part in text_blocks([pd.DataFrame({"text": texts})]):
            words = [distinct_words(t) for t in part["text"]]
            known.learn(set().union(*words))
            out += [sum(map(known.__getitem__, sorted(own))) for own in words]
        return pd.Series(1 / (1 + np.exp(-np.clip(np.array(out, dtype=np.float64) + bias, -30, 30))))

    return docs.withColumn(name, toxicity("text"))
