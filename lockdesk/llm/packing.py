"""Packing tokenized documents into training sequences of a fixed length.

Documents go, longest first, where the sum of squares over the numbers of open sequences per
remaining gap becomes smallest: that keeps gaps of many sizes at hand for the documents to come.
"""

from __future__ import annotations

import json
import os
import zlib
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.common import materialize
from .merging import PLAIN, Merger
from .words import WordMemo, text_blocks


BLOCK_CHARS = 4_000_000  # the more text at once, the fewer words are looked up again


class WordTokens:
    """Ids of white-space separated words, for a tokenizer that lower-cases, treats each word by itself and
    drops white space.  Words of Latin letters are merged together, any other goes through the library.
    """

    def __init__(self, path: str):
        self.path = path

    def __getstate__(self):
        return {"path": self.path}

    @cached_property
    def tokenizer(self):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        found = Tokenizer.from_file(self.path)
        found.no_truncation()
        found.no_padding()
        return found

    @cached_property
    def merger(self) -> Merger:
        with open(self.path, encoding="utf-8") as f:
            return Merger(json.load(f)["model"])

    def by_library(self, words: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [np.array(x.ids, dtype="<u4").tobytes() for x in found]

    def __call__(self, words: list[bytes]) -> list[bytes]:
        texts = pa.array(words, pa.string())
        letters, marks = split_plain(texts)
        others = iter(self.by_library(texts.filter(letters.is_null()).to_pylist()))
        merged = iter(self.merger.merge(as_list(letters.drop_null())))
        ends = pc.unique(marks.drop_null()).to_pylist()
        ends = dict(zip([e.encode() for e in ends], self.by_library(ends)))
        return [next(others) if m is None else next(merged) + ends[m] for m in as_list(marks)]


def split_plain(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Letters in lower case and the punctuation after them, or nulls where a word has anything else."""
    found = pc.extract_regex(words, f"^{PLAIN.pattern}$")
    return pc.utf8_lower(pc.struct_field(found, "letters")), pc.struct_field(found, "marks")


def as_list(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()


def runs(values: np.ndarray, lengths: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs numbered ``at``, joined, and how long each is; ``values`` has a run of each of the ``lengths``."""
    n = lengths[at]
    shift = (np.cumsum(lengths) - lengths)[at] - (np.cumsum(n) - n)
    return values[np.repeat(shift, n) + np.arange(n.sum())], n


def word_memo(tokenizer_file: str) -> WordMemo:
    return WordMemo(WordTokens(tokenizer_file), limit=400_000)


def text_ids(texts: pd.Series, known: WordMemo, end_id: int) -> list[np.ndarray]:
    """The ids of each text, with ``end_id`` after them.

    ``known`` is what ``word_memo`` returns.  It is asked once for each different word, and for letters and the
    punctuation after them apart, as both come back in many words.
    """
    words = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
    coded = words.flatten().dictionary_encode()
    letters, marks = split_plain(coded.dictionary)
    parts = pa.concat_arrays([pc.coalesce(letters, coded.dictionary), marks.fill_null("")]).dictionary_encode()
    names = as_list(parts.dictionary)
    known.learn(names)
    found = list(map(known.__getitem__, names))
    ids, n = np.frombuffer(b"".join(found), "<u4"), np.fromiter(map(len, found), np.int64, len(found)) // 4
    ids, n = runs(ids, n, parts.indices.to_numpy().reshape(2, -1).T.ravel())  # of each different word
    ids, n = runs(ids, n.reshape(-1, 2).sum(axis=1), coded.indices.to_numpy())  # of each word in its place
    ends = np.append(0, np.cumsum(n))[words.offsets.to_numpy()[1:]]
    ids, ends = np.insert(ids, ends, end_id), ends + np.arange(1, len(ends) + 1)
    return [ids[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int, keep_ids: bool = False) -> DataFrame:
    """The documents' tokens, each document ended by ``end_id`` and cut only where it exceeds ``capacity``."""
    memo = docs.sparkSession.sparkContext.broadcast(word_memo(tokenizer_file))

    def compute(frames):
        for part in text_blocks(frames, BLOCK_CHARS):
            rows = []
            for doc, ids in zip(part["doc_id"], text_ids(part["text"], memo.value, end_id)):
                for piece, at in enumerate(range(0, len(ids), capacity)):
                    cut = ids[at:at + capacity]
                    rows.append((doc, piece, at, len(cut), zlib.crc32(cut)) + ((cut.astype("i4"),) if keep_ids else ()))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids)

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        compute, f"doc_id {doc_type}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids)


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each length, taken in the given order; a sequence is opened only if none has room.

    Of equal sums, the smallest gap is taken.
    """
    open_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    counts = np.zeros(capacity + 1, dtype=np.int64)  # of open sequences by gap; a full one isn't open
    sequence, offset, opened = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for i, size in enumerate(lengths.tolist()):
        room = np.flatnonzero(counts[size:])  # what remains of each gap that holds the document
        if len(room):
            change = np.where(room > 0, 2 * counts[room] + 2, 1) - 2 * counts[room + size]
            gap = int(room[np.argmin(change)]) + size
            at = open_by_gap[gap].pop()
            counts[gap] -= 1
        else:
            gap, at, opened = capacity, opened, opened + 1
        sequence[i], offset[i] = at, capacity - gap
        if gap > size:
            open_by_gap[gap - size].append(at)
            counts[gap - size] += 1
    return sequence, offset


def pack(docs: DataFrame, tokenizer_file: str, end_id: int = 1, capacity: int = 4096, keep_ids: bool = False,
         group_pieces: int = 50_000) -> DataFrame:
    """Each piece of each document with its ``sequence_id`` and ``offset`` there.

    Pieces are dealt at random into groups of about ``group_pieces``, which are packed side by side;
    a group leaves at most a few sequences unfilled, of ten thousand.  A null text counts as empty
    and has its end token only.  Repeated rows are packed as rows of their own.
    """
    pieces = materialize(token_pieces(docs, tokenizer_file, end_id, capacity, keep_ids)
                         .withColumn("row", F.monotonically_increasing_id()))
    groups = -(-pieces.count() // group_pieces) or 1

    def fill(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["length", "row"], ascending=[False, True], ignore_index=True)
        sequence, offset = place(frame["length"].to_numpy(), capacity)
        return frame.assign(sequence_id=frame["part"] * 2 ** 32 + sequence, offset=offset).drop(columns=["part", "length"])

    dealt = pieces.select("row", "length", F.pmod(F.xxhash64("row"), F.lit(groups)).alias("part"))
    places = dealt.groupBy("part").applyInPandas(fill, "row long, sequence_id long, offset long")
    return pieces.join(places, "row").drop("row")
