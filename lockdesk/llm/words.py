"""Helpers for work on the words of many texts inside Python tasks."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import SparkSession

from ..sources.store import fresh_root


class WordMemo(dict):
    """What ``resolve`` returns for each word, kept between the blocks of a Python worker.

    Natural text repeats its words, so a value is computed once per worker and not once per
    occurrence.  ``resolve`` gets a list of new words and returns a list of values.  Whenever half of
    ``limit`` words are known, those not met since the last such time are dropped: frequent words stay, memory
    is bounded, and no result changes.  A worker outlives its job, so whichever memo learns empties the one that
    learned before it.
    """

    _last: WordMemo | None = None

    def __init__(self, resolve: Callable[[list], Iterable], limit: int = 200_000):
        super().__init__()
        self.resolve, self.limit, self.earlier = resolve, limit, {}

    def learn(self, words: set) -> None:
        if WordMemo._last is not self:
            if WordMemo._last is not None:
                WordMemo._last.clear()
                WordMemo._last.earlier = {}
            WordMemo._last = self
        new = [w for w in words if w not in self]
        if len(self) + len(new) > self.limit // 2:
            self.earlier = dict(self)
            self.clear()
            new = list(words)
        earlier = self.earlier
        self.update([(w, earlier[w]) for w in new if w in earlier])
        new = [w for w in new if w not in earlier]
        self.update(zip(new, self.resolve(new)))

    def __reduce__(self):
        return WordMemo, (self.resolve, self.limit)


def text_blocks(frames: Iterator[pd.DataFrame], chars: int = 1_000_000) -> Iterator[pd.DataFrame]:
    """The rows of ``frames`` with null texts as empty ones, in blocks of about ``chars`` characters."""
    for frame in frames:
        frame = frame.assign(text=frame["text"].fillna("").astype(object))
        block = frame["text"].str.len().cumsum() // chars
        for _, part in frame.groupby(block.to_numpy(), sort=True):
            yield part.reset_index(drop=True)


def ship_file(spark: SparkSession, name: str, data: bytes) -> str:
    """Put ``data`` in the shared folder and let every executor fetch it; returns the file's name.

    ``SparkFiles.get(name)`` is its path inside a task.  An executor that starts later fetches it too.
    """
    name = f"{uuid.uuid4().hex[:12]}-{name}"
    target = f"{fresh_root(spark, 'files')}/{name}"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    out.write(bytearray(data))
    out.close()
    spark.sparkContext.addFile(target)
    return name
