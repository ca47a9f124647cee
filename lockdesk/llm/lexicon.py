"""Byte-pair encoding with a transducer lexicon of the corpus's frequent words.

The frequent words with their ids are compiled into a minimal acyclic automaton whose arcs carry
numbers: the sum along a word is the word's place in the list of ids, and words share prefixes and
suffixes.  It is one array in a file that tasks map into memory.  Words that it lacks are merged
by the tokenizer's own ranks, so the result doesn't depend on what the lexicon holds.
"""

from __future__ import annotations

import io
import json
import re
from functools import cached_property

import numpy as np
import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..plans.common import materialize
from .merging import Merger, byte_letters, cut_ids
from .words import WordMemo, ship_file, text_blocks

# How byte-level tokenizers split text before they merge.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# A single space between two characters that aren't white space always starts a new token.
CLEAN_SPACE = re.compile(r"(?<=\S) (?=\S)")
CROWDED = re.compile(r" \s")


class BytePairs:
    """Ids by exact merging, from a tokenizer file; it travels as the file's path."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer_file = tokenizer_file

    def __getstate__(self):
        return {"tokenizer_file": self.tokenizer_file}

    def _file(self) -> dict:
        with open(self.tokenizer_file, encoding="utf-8") as f:
            return json.load(f)

    @cached_property
    def merger(self) -> Merger:
        return Merger(self._file()["model"])

    @cached_property
    def special(self) -> dict[str, int]:
        return {t["content"]: t["id"] for t in self._file()["added_tokens"]}

    @cached_property
    def cut(self) -> re.Pattern:
        return re.compile("(" + "|".join(map(re.escape, self.special)) + ")" if self.special else "(?!)")

    @cached_property
    def written(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What each id decodes to: all bytes in a row, and where each id's begin and how many they are."""
        byte, tokens = {c: b for b, c in enumerate(byte_letters())}, {}
        for token, i in self._file()["model"]["vocab"].items():
            tokens[i] = bytes(map(byte.__getitem__, token)) if token not in self.special else b""
        tokens |= {i: token.encode() for token, i in self.special.items()}
        every = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        size = np.fromiter(map(len, every), np.int64)
        return np.frombuffer(b"".join(every), np.uint8), np.cumsum(size) - size, size

    def decode(self, ids: np.ndarray) -> str:
        data, begin, size = self.written
        own = size[ids]
        shift = begin[ids] - (np.cumsum(own) - own)
        return data[np.repeat(shift, own) + np.arange(own.sum())].tobytes().decode(errors="replace")

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian 32-bit numbers."""
        tokens: list[str] = []
        counts, special = [], {}
        for text in texts:
            before = len(tokens)
            for part in self.cut.split(text) if "<" in text else [text]:
                if part in self.special:
                    special[len(tokens)] = np.array([self.special[part]], "<u4").tobytes()
                tokens += [part] if part in self.special else SPLIT.findall(part)
            counts.append(len(tokens) - before)
        merged = self.merger.merge([t.encode() for t in tokens])
        for at, ids in special.items():
            merged[at] = ids
        out, at = [], 0
        for n in counts:
            out.append(merged[at] if n == 1 else b"".join(merged[at:at + n]))
            at += n
        return out

    def after_space(self, words: list[str]) -> list[bytes]:
        """The ids of each word with a space before it; those of letters and punctuation are merged in bulk."""
        plain, ids, count = self.merger.merge_spaced(words)
        bulk, rest = iter(cut_ids(ids, count)), iter(self([" " + w for w, p in zip(words, plain) if not p]))
        return [next(bulk) if p else next(rest) for p in plain.tolist()]


def split_words(text: str) -> list[str]:
    """Pieces that are encoded by themselves; each but the first has a space before it, which is left out here."""
    return CLEAN_SPACE.split(text) if CROWDED.search(text) else text.split(" ")


def compile_lexicon(entries: dict[bytes, np.ndarray]) -> np.ndarray:
    """The transducer of ``entries`` as one array of numbers.

    Layout: number of arcs, of states and of words; the arcs' keys (state * 256 + byte, sorted), targets
    and numbers; whether each state ends a word; where each word's ids start, and one end more; the ids.
    """
    words = sorted(entries)
    known: dict[tuple, int] = {}
    states: list[tuple[bool, tuple[tuple[int, int], ...]]] = []
    size: list[int] = []  # words that can follow from each state

    def freeze(node: list) -> int:
        shape = (node[0], tuple(node[1]))
        if shape not in known:
            known[shape] = len(states)
            states.append(shape)
            size.append(node[0] + sum(size[to] for _, to in node[1]))
        return known[shape]

    path: list[list] = [[False, []]]  # open states along the last word: (ends a word, arcs so far)
    last = b""
    for word in words:
        common = next((i for i, (a, b) in enumerate(zip(word, last)) if a != b), min(len(word), len(last)))
        while len(path) > common + 1:
            path[-2][1].append((last[len(path) - 2], freeze(path.pop())))
        path += [[False, []] for _ in word[common:]]
        path[-1][0], last = True, word
    while len(path) > 1:
        path[-2][1].append((last[len(path) - 2], freeze(path.pop())))
    root = freeze(path[0])

    keys, targets, numbers = [], [], []
    for at, (ends, arcs) in enumerate(states):
        before = int(ends)
        for byte, to in arcs:
            keys.append((0 if at == root else at + 1) * 256 + byte)
            targets.append(to + 1)
            numbers.append(before)
            before += size[to]
    order = np.argsort(np.array(keys, dtype=np.int64))
    final = np.zeros(len(states) + 1, np.int64)
    final[1:] = [ends for ends, _ in states]
    final[0] = states[root][0]
    ids = [entries[w] for w in words]
    return np.concatenate([
        [len(keys), len(final), len(words)], np.array(keys, np.int64)[order], np.array(targets, np.int64)[order],
        np.array(numbers, np.int64)[order], final, np.cumsum([0, *map(len, ids)]), *ids]).astype(np.int64)


class Lexicon:
    """Looks words up in a compiled transducer, many at a time."""

    def __init__(self, table: np.ndarray):
        table = np.asarray(table)  # a file's map is slow to cut into pieces
        arcs, states, words = (int(x) for x in table[:3])
        cuts = np.cumsum([3, arcs, arcs, arcs, states, words + 1])
        self.keys, self.targets, self.numbers, self.final, self.starts, self.ids = np.split(table, cuts)[1:]

    def find(self, words: list[bytes]) -> list[np.ndarray | None]:
        """The ids of each word, None where it lacks the word."""
        if not len(self.keys):
            return [None] * len(words)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        text = np.frombuffer(b"".join(words) + b"\0", np.uint8)
        begin = np.cumsum(lengths) - lengths
        state, place = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        active, step = np.flatnonzero(lengths > 0), 0
        while len(active):
            key = state[active] * 256 + text[begin[active] + step]
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            found = self.keys[arc] == key
            state[active] = np.where(found, self.targets[arc], -1)
            place[active] += self.numbers[arc]
            step += 1
            active = active[found & (lengths[active] > step)]
        known = (state >= 0) & (self.final[state] == 1) & (lengths > 0)
        begin = self.starts[place[known]]
        count = self.starts[place[known] + 1] - begin
        ends = np.cumsum(count)
        ids = self.ids[np.repeat(begin - (ends - count), count) + np.arange(count.sum())].astype("<u4")
        found = (ids[a:b] for a, b in zip((ends - count).tolist(), ends.tolist()))
        return [next(found) if k else None for k in known.tolist()]


class WordIds:
    """Ids of words that follow a space: from the lexicon's file, else by merging."""

    def __init__(self, pairs: BytePairs, lexicon_file: str):
        self.pairs, self.lexicon_file = pairs, lexicon_file

    def __getstate__(self):
        return {"pairs": self.pairs, "lexicon_file": self.lexicon_file}

    @cached_property
    def lexicon(self) -> Lexicon:
        return Lexicon(np.load(SparkFiles.get(self.lexicon_file), mmap_mode="r"))

    def __call__(self, words: list[str]) -> list[bytes]:
        found = self.lexicon.find([w.encode() for w in words])
        merged = iter(self.pairs.after_space([w for w, ids in zip(words, found) if ids is None]))
        return [next(merged) if ids is None else ids.tobytes() for ids in found]


def frequent_words(docs: DataFrame, most: int) -> list[str]:
    """About the ``most`` most frequent words, of up to 40 characters, of all documents; each is there more than once.

    How many words there are of each frequency tells how frequent a word must be, so no task ranks the words.  Of
    the last frequency, a hash picks about as many as still fit.
    """
    words = docs.select(F.explode(F.split("text", " ")).alias("word")).where("length(word) between 1 and 40")
    counts = materialize(words.groupBy("word").count().where("count > 1"))
    # One row per frequency, of which even a large corpus has few.
    sizes = counts.groupBy("count").agg(F.count(F.lit(1)).alias("n"))
    more = F.sum("n").over(Window.orderBy(F.desc("count"))) - F.col("n")
    fits = sizes.withColumn("room", F.lit(most) - more).where("room > 0")
    chosen = counts.join(F.broadcast(fits), "count").where(F.pmod(F.xxhash64("word"), F.col("n")) < F.col("room"))
    return [r.word for r in chosen.select("word").collect()]


def build_lexicon(docs: DataFrame, tokenizer_file: str, most: int = 150_000) -> str:
    """Compile the frequent words of ``docs``; returns the name of the file that executors fetch."""
    pairs, out = BytePairs(tokenizer_file), io.BytesIO()
    words = frequent_words(docs, most)
    ids = pairs.after_space(words)
    np.save(out, compile_lexicon({w.encode(): np.frombuffer(x, "<u4") for w, x in zip(words, ids)}))
    return ship_file(docs.sparkSession, "lexicon.npy", out.getvalue())


def encode(docs: DataFrame, tokenizer_file: str, lexicon_file: str) -> DataFrame:
    """(doc_id, ids array<int>) of every whole text, as the tokenizer itself gives without special tokens
    around it; a null text counts as empty and has no ids."""
    memo = docs.sparkSession.sparkContext.broadcast(WordMemo(WordIds(BytePairs(tokenizer_file), lexicon_file)))

    def compute(frames):
        known = memo.value
        pairs = known.resolve.pairs
        for part in text_blocks(frames):
            words = [split_words(t) for t in part["text"]]
            known.learn(set().union(*(w[1:] for w in words)))
            first = pairs([own[0] for own in words])
            yield pd.DataFrame({"doc_id": part["doc_id"], "ids": [np.frombuffer(
                ids + b"".join(map(known.__getitem__, own[1:])), "<i4") for ids, own in zip(first, words)]})

    return docs.select("doc_id", "text").mapInPandas(
        compute, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """All columns of ``encoded`` and ``text``, the text of ``ids`` with special tokens as they are written."""
    shared = encoded.sparkSession.sparkContext.broadcast(BytePairs(tokenizer_file))

    @F.pandas_udf("string")
    def text(ids: pd.Series) -> pd.Series:
        return pd.Series([None if x is None else shared.value.decode(x) for x in ids], dtype=object)

    return encoded.withColumn("text", text("ids"))
