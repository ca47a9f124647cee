"""Language identification by cross-parsing: how many known phrases does a language need for a text?

For each language a suffix automaton holds a bounded sample of labelled text.  A word is cut
greedily into the longest phrases that occur in the sample; phrases don't cross words.  The phrases
of a text, times the bits that name one phrase of the sample, per character, estimate its cross
entropy.  The language with the least wins.
"""

from __future__ import annotations

from collections import Counter
from functools import cached_property
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .words import WordMemo, text_blocks

UNKNOWN = "und"


def suffix_automaton(text: str) -> list[dict[str, int]]:
    """Moves by character from each state; the paths from state 0 spell exactly the substrings of ``text``."""
    moves, link, length, last = [{}], [-1], [0], 0
    for char in text:
        new = len(moves)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and char not in moves[at]:
            moves[at][char] = new
            at = link[at]
        if at >= 0:
            to = moves[at][char]
            if length[to] != length[at] + 1:  # the longest way into it is longer: split off the shorter ones
                copy = len(moves)
                moves.append(dict(moves[to]))
                link.append(link[to])
                length.append(length[at] + 1)
                while at >= 0 and moves[at].get(char) == to:
                    moves[at][char] = copy
                    at = link[at]
                link[to] = copy
                to = copy
            link[new] = to
        last = new
    return moves


def phrases(moves: list[dict[str, int]], word: str) -> int:
    """Greedy longest matches that cover ``word``; a character that the sample lacks is a phrase of its own."""
    count, state = 0, 0
    for char in word:
        to = moves[state].get(char)
        if to is None:
            count += state != 0
            to = moves[0].get(char, 0)
            count += to == 0
        state = to
    return count + (state != 0)


class PhraseCounter:
    """Phrases of each word by language; digits say nothing of it and are left out.

    It travels as plain text; each worker builds the automata once.
    """

    def __init__(self, samples: dict[str, str]):
        self.samples = samples

    @cached_property
    def automata(self) -> list[list[dict[str, int]]]:
        return [suffix_automaton(self.samples[name]) for name in sorted(self.samples)]

    def __getstate__(self):
        return {"samples": self.samples}

    def __call__(self, words: list[str]) -> list[tuple[int, ...]]:
        none = (0,) * len(self.samples)
        letters = ("".join([c for c in w if not c.isdigit()]) for w in words)
        return [tuple([phrases(moves, f" {w} ") for moves in self.automata]) if w else none for w in letters]


def sample_texts(labelled: DataFrame, sample_docs: int = 200, sample_chars: int = 60_000) -> dict[str, str]:
    """Up to ``sample_chars`` characters of whole words for each language of (doc_id, text, lang).

    They come from at most ``sample_docs`` documents a language, which a hash of the id picks, and begin
    at a place in the text that another hash picks.
    """
    usable = labelled.where("lang is not null and doc_id is not null and length(text) > 0")
    first = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    picked = usable.select("doc_id", "lang", first.alias("n")).where(F.col("n") <= sample_docs).collect()
    if not picked:
        return {}
    share = {lang: max(sample_chars // n, 300) for lang, n in Counter(r.lang for r in picked).items()}
    chars = F.create_map(*map(F.lit, chain.from_iterable(share.items())))[F.col("lang")]
    spare = F.greatest(F.length("text") - chars, F.lit(0))
    start = F.pmod(F.xxhash64(F.lit(5), "doc_id"), spare + 1).cast("int") + 1
    parts = {r.doc_id: r for r in usable.where(F.col("doc_id").isin([r.doc_id for r in picked])).select(
        "doc_id", "lang", F.substring("text", start, chars).alias("text"), (spare > 0).alias("cut")).collect()}
    words: dict[str, list[str]] = {}
    for part in (parts[r.doc_id] for r in picked):
        own = part.text.lower().split()
        words.setdefault(part.lang, []).extend(part.cut and own[1:-1] or own)
    return {lang: f" {' '.join(own)[:sample_chars]} " for lang, own in words.items()}


def identify(docs: DataFrame, samples: dict[str, str]) -> DataFrame:
    """(doc_id, lang_pred, score) of every whole text.

    ``und`` with score 0 if the text is null or has no letter, or nothing was learned.  The score is
    the share of phrases that the best language saves against the second; of equals, the first name wins.
    """
    names = sorted(samples)
    memo = docs.sparkSession.sparkContext.broadcast(WordMemo(PhraseCounter(samples)))
    bits = np.log2([len(samples[n]) for n in names])

    def predict(text: str, known: WordMemo) -> tuple[str, float]:
        if not names or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        words = text.lower().split()
        cost = np.fromiter(chain.from_iterable(map(known.__getitem__, words)), np.int64).reshape(-1, len(names)).sum(0) * bits
        order = np.argsort(cost, kind="stable")
        second = cost[order[min(1, len(order) - 1)]]
        return names[order[0]], float(1 - cost[order[0]] / second) if second else 0.0

    def compute(frames):
        known = memo.value
        for part in text_blocks(frames):
            known.learn(set().union(*(t.lower().split() for t in part["text"])))
            found = [predict(t, known) for t in part["text"]]
            yield pd.DataFrame({"doc_id": part["doc_id"], "lang_pred": [x[0] for x in found], "score": [x[1] for x in found]})

    return docs.select("doc_id", "text").mapInPandas(
        compute, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")
