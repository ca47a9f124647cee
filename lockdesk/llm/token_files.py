"""Token ids in compressed files that can be decoded in parallel.

A folder of token files holds ``pages`` (Parquet, in order of doc_id), ``shards`` (how many tokens come before
each file) and ``frequencies`` (the coding table that all pages share).  A page has whole documents.  Its tokens
are cut into blocks, and each block is coded by itself with a range asymmetric numeral system: many states take
turns, one token each, so that they can be worked on together.  A page lists where its blocks begin and the
CRC-32 of their ids, so any block can be decoded without the ones before it.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.store import fresh_root, remove_folder
from .packing import BLOCK_CHARS, text_ids, word_memo
from .words import text_blocks

BITS = 20  # frequencies add up to 2**20, so there can be a million different ids
LANES = 1024
LOWEST = 2 ** 31  # a state stays at or above this, and below its square times two
BLOCK = 2 ** 18  # tokens; only longer documents need several blocks
# Writers hold a row group in memory, and readers share a file out by row groups.
ROW_GROUP = {"parquet.block.size": 2 ** 24}


class Ranges:
    """The coder for one table of frequencies, in which every id that occurs has a share of at least one."""

    def __init__(self, frequency: np.ndarray):
        self.frequency = frequency.astype(np.uint64)
        self.start = np.cumsum(self.frequency) - self.frequency
        self.holder = np.repeat(np.arange(len(frequency), dtype=np.uint32), frequency)  # the id at each place

    def encode(self, ids: np.ndarray) -> bytes:
        """Number of tokens and of states, the states, then the 32-bit words that they gave off."""
        lanes = max(1, min(LANES, len(ids) // 64))
        state, words = np.full(lanes, LOWEST, np.uint64), []
        for at in range((len(ids) - 1) // lanes * lanes, -1, -lanes):
            own = ids[at:at + lanes]
            share, x = self.frequency[own], state[:len(own)]
            full = x >= share << np.uint64(63 - BITS)
            words.append(x[full].astype("<u4"))  # the low half
            x = np.where(full, x >> np.uint64(32), x)
            times = x // share
            state[:len(own)] = (times << np.uint64(BITS)) + x - times * share + self.start[own]
        return b"".join([np.array([len(ids), lanes], "<u4").tobytes(), state.astype("<u8").tobytes(),
                         *(w.tobytes() for w in reversed(words))])

    def decode(self, data: memoryview) -> np.ndarray:
        n, lanes = np.frombuffer(data, "<u4", 2).tolist()
        state = np.frombuffer(data, "<u8", lanes, 8).astype(np.uint64)
        words, read = np.frombuffer(data, "<u4", offset=8 + 8 * lanes).astype(np.uint64), 0
        ids = np.empty(n, np.uint32)
        for at in range(0, n, lanes):
            x = state[:n - at]
            place = x & np.uint64(2 ** BITS - 1)
            own = ids[at:at + lanes] = self.holder[place]
            x = self.frequency[own] * (x >> np.uint64(BITS)) + place - self.start[own]
            low = np.flatnonzero(x < LOWEST)
            x[low] = x[low] << np.uint64(32) | words[read:read + len(low)]
            read += len(low)
            state[:n - at] = x
        return ids


def shares(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to a sum of 2**20, with at least one for each id that occurs."""
    there = (counts > 0).astype(np.int64)
    if not there.any():
        return there
    if there.sum() > 2 ** BITS:
        raise ValueError(f"more than {2 ** BITS} different ids")
    room, total = int(2 ** BITS - there.sum()), sum(counts.tolist())
    out = there + np.array([c * room // total for c in counts.tolist()], np.int64)
    out[counts.argmax()] += 2 ** BITS - out.sum()
    return out


def token_ids(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """(doc_id, ids binary) of every whole text, with ``end_id`` after it; a null text has only that."""
    memo = docs.sparkSession.sparkContext.broadcast(word_memo(tokenizer_file))

    def compute(frames):
        part = ids = None
        for part in text_blocks(frames, BLOCK_CHARS):
            ids = text_ids(part["text"], memo.value, end_id)
            yield pd.DataFrame({"doc_id": part["doc_id"], "ids": list(map(packed, ids))})
        del part, ids
        pa.default_memory_pool().release_unused()  # the worker outlives this task, and the next ones need room

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(compute, f"doc_id {doc_type}, ids binary")


def packed(ids: np.ndarray) -> bytes:
    """Ids in two bytes each where all fit, else in four, with a last byte that tells which."""
    small = ids.max(initial=0) < 2 ** 16
    return ids.astype("<u2").tobytes() + b"2" if small else ids.astype("<u4").tobytes() + b"4"


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"<u{data[-1:].decode()}", offset=0, count=len(data) // int(data[-1:])).astype(np.uint32)


def count_ids(tokens: DataFrame) -> np.ndarray:
    """How often each id occurs, by id.  Each task sums up its own, and no more ids come back than there are."""
    def compute(frames):
        total = np.zeros(0, np.int64)
        for frame in frames:
            for at in range(0, len(frame), 1000):  # a count per document would take longer than its tokens
                own = np.bincount(np.concatenate([unpacked(data) for data in frame["ids"][at:at + 1000]]))
                if len(own) > len(total):
                    total = np.pad(total, (0, len(own) - len(total)))
                total[:len(own)] += own
        at = np.flatnonzero(total)
        yield pd.DataFrame({"id": at, "n": total[at]})

    found = tokens.select("ids").mapInPandas(compute, "id long, n long").groupBy("id").agg(F.sum("n")).collect()
    counts = np.zeros(max((i for i, _ in found), default=-1) + 1, np.int64)
    for i, n in found:
        counts[i] = n
    return counts


def pages_of(tokens: DataFrame, coder: Ranges, page_tokens: int) -> DataFrame:
    """The documents of each partition, in their order, as pages of at least ``page_tokens`` (the last may have less)."""
    shared = tokens.sparkSession.sparkContext.broadcast(coder)
    doc_type = tokens.schema["doc_id"].dataType.simpleString()

    def page(docs: list, ids: list, first: int) -> pd.DataFrame:
        joined = np.concatenate(ids)
        blocks = [joined[at:at + BLOCK] for at in range(0, len(joined), BLOCK)]
        coded = [shared.value.encode(b) for b in blocks]
        return pd.DataFrame([{
            "shard": TaskContext.get().partitionId(), "first_token": first, "n_tokens": len(joined), "doc_ids": docs,
            "lengths": list(map(len, ids)), "checkpoints": np.cumsum([0, *map(len, coded[:-1])]),
            "checksums": [zlib.crc32(b.tobytes()) for b in blocks], "data": b"".join(coded)}])

    def compute(frames):
        docs, ids, held, first = [], [], 0, 0
        for frame in frames:
            for doc, data in zip(frame["doc_id"].astype(object), frame["ids"]):
                docs.append(None if pd.isna(doc) else doc)
                ids.append(unpacked(data))
                held += len(ids[-1])
                if held >= page_tokens:
                    yield page(docs, ids, first)
                    docs, ids, held, first = [], [], 0, first + held
        if docs:
            yield page(docs, ids, first)

    return tokens.mapInPandas(compute, (
        f"shard int, first_token long, n_tokens long, doc_ids array<{doc_type}>, lengths array<long>, "
        "checkpoints array<long>, checksums array<long>, data binary"))


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 2, shard_tokens: int = 2 ** 24,
                 page_tokens: int = 2 ** 17) -> None:
    """Write the tokens of every whole text to the folder ``path``, in ascending order of doc_id.

    Rows that share a doc_id stand side by side, and those without one come first.  Each file has about
    ``shard_tokens``, which one task sorts; raise it for large tables where executors have over 3 GB.  The text
    is tokenized once; the ids wait in the shared folder until they are counted.
    """
    spark = docs.sparkSession
    waiting = fresh_root(spark, "token-ids")
    tokens = token_ids(docs, tokenizer_file, end_id)
    tokens.write.options(**ROW_GROUP).parquet(waiting)
    tokens = spark.read.schema(tokens.schema).parquet(waiting)
    counts = count_ids(tokens)
    frequency = shares(counts)
    shards = int(-(-counts.sum() // shard_tokens)) or 1
    ordered = tokens.repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id", "ids")
    pages_of(ordered, Ranges(frequency), page_tokens).write.options(**ROW_GROUP).parquet(
        os.path.join(path, "pages"))
    remove_folder(spark, waiting)

    # One row per file: the window is small.
    sizes = read_part(spark, path, "pages").groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")
    sizes.select("shard", before.alias("tokens_before")).write.parquet(os.path.join(path, "shards"))
    at = np.flatnonzero(frequency)
    rows = pd.DataFrame({"id": at, "frequency": frequency[at]})
    spark.createDataFrame(rows, "id long, frequency long").coalesce(1).write.parquet(os.path.join(path, "frequencies"))


def read_part(spark: SparkSession, path: str, part: str) -> DataFrame:
    return spark.read.parquet(os.path.join(path, part))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) from a folder that ``write_tokens`` made.

    ``start`` is the number of tokens of all documents before; ``ids`` are little-endian unsigned 32-bit numbers.
    A block whose ids don't have their checksum raises an error.
    """
    table = read_part(spark, path, "frequencies").collect()
    frequency = np.zeros(max((r.id for r in table), default=-1) + 1, np.int64)
    for r in table:
        frequency[r.id] = r.frequency
    shared = spark.sparkContext.broadcast(Ranges(frequency))
    pages = read_part(spark, path, "pages").join(F.broadcast(read_part(spark, path, "shards")), "shard")
    pages = pages.withColumn("first_token", F.col("first_token") + F.col("tokens_before"))

    def blocks(page) -> list[np.ndarray]:
        data, ends, out = memoryview(page.data), [*page.checkpoints[1:], len(page.data)], []
        for begin, end, checksum in zip(page.checkpoints, ends, page.checksums):
            out.append(shared.value.decode(data[begin:end]))
            if zlib.crc32(out[-1].tobytes()) != checksum:
                raise ValueError(f"damaged block in shard {page.shard}, page at token {page.first_token}")
        return out

    def compute(frames):
        for frame in frames:
            for page in frame.itertuples():
                ids = np.concatenate(blocks(page)).astype("<u4").tobytes()
                ends = np.cumsum(page.lengths)
                begin = ends - page.lengths
                yield pd.DataFrame({"doc_id": pd.Series(page.doc_ids, dtype=object), "start": page.first_token + begin,
                                    "ids": [ids[4 * a:4 * b] for a, b in zip(begin.tolist(), ends.tolist())]})

    doc_type = pages.schema["doc_ids"].dataType.elementType.simpleString()
    return pages.mapInPandas(compute, f"doc_id {doc_type}, start long, ids binary")
