"""Alignment of two tokenizers on the same texts, and how often their ids end together.

Each distinct text is tokenized and aligned once, however many documents have it.  Where tokens of both end at
the same byte, the last one of each is a linked pair.  Pairs are counted over all documents, a text as often as
it stands there, and each document gets measures of its own links by these counts.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterable
from functools import cached_property
from itertools import chain, compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.store import Store, fresh_root
from .merging import Merger, byte_letters, byte_lengths
from .words import WordMemo, text_blocks

# Neither tokenizer has a token that goes on across a single space between two characters that aren't white space.
CLEAN_SPACE = re.compile(r"(?<=\S) (?=\S)")
CROWDED = re.compile(r" \s")
LONG_WORD = 64  # longer ones are rarely met again, and aren't kept


class TokenPairs:
    """Aligns words, each with a space before it, between a byte-level vocabulary and one of sentence pieces."""

    def __init__(self, byte_file: str, piece_file: str):
        self.byte_file, self.piece_file = byte_file, piece_file

    def __reduce__(self):
        return TokenPairs, (self.byte_file, self.piece_file)

    @cached_property
    def byte_level(self):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        found = Tokenizer.from_file(self.byte_file)
        found.encode_special_tokens = True  # their strings are ordinary text here
        found.no_truncation()
        found.no_padding()
        return found

    @cached_property
    def merger(self) -> Merger:
        with open(self.byte_file, encoding="utf-8") as f:
            return Merger(json.load(f)["model"])

    @cached_property
    def pieces(self):
        from sentencepiece import SentencePieceProcessor
        return SentencePieceProcessor(model_file=self.piece_file)

    @cached_property
    def written(self) -> tuple[list[bytes], list[bytes]]:
        """The bytes of each id, in both vocabularies."""
        byte, first = {c: b for b, c in enumerate(byte_letters())}, []
        for i in range(self.byte_level.get_vocab_size()):
            token = self.byte_level.id_to_token(i) or ""
            first.append(bytes(byte[c] for c in token) if all(c in byte for c in token) else token.encode())
        second = []
        for i in range(self.pieces.get_piece_size()):
            piece = self.pieces.id_to_piece(i)
            second.append(bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode())
        return first, second

    @cached_property
    def link_type(self) -> np.dtype:
        """A link is written as one number: the first id times the size of the second vocabulary, plus the second id."""
        return np.min_scalar_type(len(self.written[0]) * len(self.written[1]))

    def __call__(self, words: list[str]) -> list[tuple[int, int, bytes, bytes] | None]:
        """(tokens of the first, tokens of the second, groups, links) of each word; None if a tokenizer alters its text.

        Letters and punctuation are merged in bulk, and the tokenizer itself gets all else.
        """
        plain, ids, count = self.merger.merge_spaced(words)
        second = flat(self.pieces.encode(words, num_threads=1))  # which puts a space before each by itself
        kept = self.spells(words, *second)
        both = plain & kept
        aligned = self.align_ids(chosen(ids, count, kept[plain]), chosen(*second, both))
        found = dict(zip(np.flatnonzero(both).tolist(), aligned))

        rest = np.flatnonzero(kept & ~plain)
        spaced = [" " + words[k] for k in rest.tolist()]
        first = [x.ids for x in self.byte_level.encode_batch_fast(spaced, add_special_tokens=False)]
        same = np.array([b"".join([self.written[0][i] for i in a]) == w.encode() for w, a in zip(spaced, first)], bool)
        aligned = self.align_ids(flat(compress(first, same)), chosen(*second, np.isin(np.arange(len(words)), rest[same])))
        found |= zip(rest[same].tolist(), aligned)
        return [found.get(k) for k in range(len(words))]

    def spells(self, words: list[str], ids: np.ndarray, count: np.ndarray) -> np.ndarray:
        """Do the ids of the second vocabulary spell each word as it is, with a space before it?"""
        text = np.frombuffer("".join([" " + w for w in words]).encode(), np.uint8)
        length = byte_lengths(words) + 1
        size = self.sizes[1][ids]
        total = np.append(0, np.cumsum(size))
        ends = np.cumsum(count)
        same = total[ends] - total[ends - count] == length
        ids, size = ids[np.repeat(same, count)], size[np.repeat(same, count)]
        shift = (np.cumsum(self.sizes[1]) - self.sizes[1])[ids] - (np.cumsum(size) - size)
        spelled = np.frombuffer(b"".join(self.written[1]), np.uint8)[np.repeat(shift, size) + np.arange(size.sum())]
        wrong = np.flatnonzero(spelled != text[np.repeat(same, length)])
        same[np.flatnonzero(same)[np.searchsorted(np.cumsum(length[same]), wrong, "right")]] = False
        return same

    @cached_property
    def digits(self) -> tuple[np.ndarray, np.ndarray]:
        """Every id of either vocabulary in decimal digits, eight bytes each, and how many digits it has."""
        shown = np.arange(max(map(len, self.written))).astype("S8")
        return shown.view(np.uint8).reshape(-1, 8), np.char.str_len(shown)

    @cached_property
    def sizes(self) -> list[np.ndarray]:
        """For both vocabularies, each id's number of bytes."""
        return [np.fromiter(map(len, tokens), np.int64) for tokens in self.written]

    def align(self, first: list[list[int]], second: list[list[int]]) -> list[tuple[int, int, bytes, bytes]]:
        """The alignment of many words at once, whose tokens of either vocabulary spell the same bytes."""
        return self.align_ids(flat(first), flat(second))

    def align_ids(self, *both: tuple[np.ndarray, np.ndarray]) -> list[tuple[int, int, bytes, bytes]]:
        """``align`` for all words' ids in a row and how many each word has, in both vocabularies."""
        ids, count = zip(*both)
        if not len(ids[0]):
            return []
        ends = [np.cumsum(size[own]) for own, size in zip(ids, self.sizes)]
        there = np.zeros(ends[0][-1] + 1, np.int8)  # how many vocabularies have a token that ends at this byte
        for x in ends:
            there[x] += 1
        upto = np.cumsum(there == 2)  # groups that end at or before this byte
        closes = [there[x] == 2 for x in ends]
        links = (ids[0][closes[0]] * len(self.written[1]) + ids[1][closes[1]]).astype(self.link_type).tobytes()

        # A group's tokens of the first vocabulary are written before those of the second.
        last = [np.flatnonzero(x) for x in closes]
        before = np.append(0, last[1][:-1] + 1), last[0] + 1
        order = np.empty(len(ids[0]) + len(ids[1]), np.int64)
        mark = np.full(len(order), ord(","), np.uint8)
        for own, end, closing, other, sign in zip(ids, ends, closes, before, "|;"):
            at = np.arange(len(own)) + other[upto[end] - closing]
            order[at] = own
            mark[at[closing]] = ord(sign)
        digits, size = self.digits
        size = size[order]
        written = np.zeros((len(order), 9), np.uint8)
        written[:, :8] = digits[order]
        written[np.arange(len(order)), size] = mark
        text = written[written > 0].tobytes()
        stop = np.append(0, np.cumsum(size + 1))[np.cumsum(count[0] + count[1])].tolist()
        linked = (upto[ends[0][np.cumsum(count[0]) - 1]] * self.link_type.itemsize).tolist()
        return [(a, b, text[i:j], links[k:m]) for a, b, i, j, k, m in zip(
            *(x.tolist() for x in count), [0, *stop], stop, [0, *linked], linked)]


def flat(words: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All words' ids in a row, and how many each word has."""
    words = list(words)
    return np.fromiter(chain.from_iterable(words), np.int64), np.fromiter(map(len, words), np.int64, len(words))


def chosen(ids: np.ndarray, count: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``flat`` of some of the words."""
    return ids[np.repeat(which, count)], count[which]


def split_words(text: str) -> list[str]:
    """Parts of a text that both tokenizers treat by themselves, without the space before each."""
    return CLEAN_SPACE.split(text) if text[:1] == " " or text[-1:] == " " or CROWDED.search(text) else text.split(" ")


def align_texts(texts: DataFrame, pairs: TokenPairs) -> DataFrame:
    """(text_key, copies, n_a, n_b, groups_sha256, links binary) of each text that both tokenizers keep as it is."""
    memo = texts.sparkSession.sparkContext.broadcast(WordMemo(pairs, limit=400_000))

    def compute(frames):
        known = memo.value
        for part in text_blocks(frames):
            rows, split = [], [split_words(t) for t in part["text"]]
            words = set().union(*split)
            long = {w for w in words if len(w) > LONG_WORD}
            known.learn(words - long)
            for key, copies, words in zip(part["text_key"], part["copies"], split):
                if long.isdisjoint(words):
                    found = list(map(known.__getitem__, words))
                else:
                    found = [known.resolve([w])[0] if w in long else known[w] for w in words]
                if None not in found:
                    n_a, n_b, groups, links = zip(*found)
                    rows.append((key, copies, sum(n_a), sum(n_b), hashlib.sha256(b"".join(groups)[:-1]).hexdigest(),
                                 b"".join(links)))
            yield pd.DataFrame(rows, columns=["text_key", "copies", "n_a", "n_b", "groups_sha256", "links"])

    return texts.mapInPandas(compute, "text_key binary, copies long, n_a long, n_b long, groups_sha256 string, links binary")


def count_links(aligned: DataFrame, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """The different links, in order, and how often each stands in all documents.

    The shorter of two linked tokens is the end of the longer one.  There are thus no more links than tokens
    have ends, about a million for usual vocabularies, whatever the number of texts.
    """
    def merge(links: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        different, at = np.unique(links, return_inverse=True)
        total = np.zeros(len(different), np.int64)
        np.add.at(total, at, n)
        return different, total

    def compute(frames):
        known = np.zeros(0, kind), np.zeros(0, np.int64)
        for frame in frames:
            block = frame["links"].str.len().cumsum() // 4_000_000
            for _, part in frame.groupby(block.to_numpy()):
                links = np.frombuffer(b"".join(part["links"]), kind)
                n = np.repeat(part["copies"].to_numpy(), part["links"].str.len() // kind.itemsize)
                known = merge(*map(np.concatenate, zip(known, merge(links, n))))
        yield pd.DataFrame({"link": known[0].astype(np.int64), "n": known[1]})

    counts = aligned.select("copies", "links").mapInPandas(compute, "link long, n long")
    found = counts.groupBy("link").agg(F.sum("n").alias("n")).toPandas().sort_values("link")
    return found["link"].to_numpy(kind), found["n"].to_numpy(np.int64)


def measure_links(aligned: DataFrame, pairs: TokenPairs) -> DataFrame:
    """``aligned`` with n_links, n_best and count_sum in place of the links."""
    links, n = count_links(aligned, pairs.link_type)
    second = links % len(pairs.written[1])
    most = np.zeros(len(pairs.written[1]), np.int64)
    np.maximum.at(most, second, n)
    shared = aligned.sparkSession.sparkContext.broadcast((links, n, n == most[second]))

    @F.pandas_udf("n_links long, n_best long, count_sum long")
    def measured(own: pd.Series) -> pd.DataFrame:
        known, count, best = shared.value
        at = [np.searchsorted(known, np.frombuffer(x, known.dtype)) for x in own]
        return pd.DataFrame([(len(x), int(best[x].sum()), int(count[x].sum())) for x in at],
                            columns=["n_links", "n_best", "count_sum"])

    return aligned.withColumn("m", measured("links")).select(
        "text_key", "copies", "n_a", "n_b", F.col("m.n_links").alias("n_groups"), "m.*", "groups_sha256")


def join_copies(rows: DataFrame, texts: DataFrame, key: str, often: int = 10_000) -> DataFrame:
    """``rows`` left-joined to ``texts``, which has one row a key and in ``copies`` how many rows have that key.

    Keys of over ``often`` rows, or of over a thousandth of all if that is more, are at most a thousand.  They
    are broadcast, so no task gets all rows of such a key; the others are shuffled.
    """
    often = max(often, (texts.agg(F.sum("copies")).first()[0] or 0) // 1000)
    hot = texts.where(F.col("copies") > often)
    marked = rows.join(F.broadcast(hot.select(key, F.lit(True).alias("hot"))), key, "left")
    return (marked.where("hot").drop("hot").join(F.broadcast(hot), key)
            .unionByName(marked.where("hot is null").drop("hot").join(texts.where(F.col("copies") <= often), key, "left")))


def align_tokenizers(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) of each document.

    Both tokenizers get a space before the text.  Groups are cut where tokens of both end at the same byte, and
    the last tokens of a group are linked.  ``n_best`` counts the links that are, over all documents, the most
    frequent of their second id; ``count_sum`` adds up how often each link stands there.  The digest is of the
    groups' ids, ``a1,a2|b1;a3|b2``.  A text that is null or empty, or that a tokenizer alters, has zeros and an
    empty digest.  Repeated rows each get a row.
    """
    pairs = TokenPairs(byte_file, piece_file)
    key = F.unhex(F.sha2("text", 256)).alias("text_key")
    texts = docs.where("text <> ''").groupBy("text").agg(F.count(F.lit(1)).alias("copies")).select(key, "text", "copies")
    aligned = Store(docs.sparkSession, fresh_root(docs.sparkSession, "alignment")).stage("texts", align_texts(texts, pairs), [])
    found = join_copies(docs.select("doc_id", key), measure_links(aligned, pairs), "text_key")
    counts = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return found.select("doc_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts],
                        F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
