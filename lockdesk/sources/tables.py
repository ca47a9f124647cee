"""Reading the raw feeds from a base directory (one Parquet dataset per feed)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .schemas import FEEDS, schema


def feed_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_feed(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A raw feed with its declared schema.  Column pruning and filters reach the scan."""
    return spark.read.schema(schema(name)).parquet(feed_path(base, name))


class Feeds:
    """Lazy access to every feed under one base directory: ``Feeds(spark, base).rate_locks``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.base = spark, base
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in FEEDS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_feed(self.spark, self.base, name)
        return self._cache[name]


def feed_glob(base: str, name: str) -> str:
    """A path pattern the file stream source can watch, whether the feed is one file or a folder."""
    return os.path.join(base, f"{name}.parquet*")


def stream_feed(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw feed as a stream with its declared schema (never inferred)."""
    r = spark.readStream.schema(schema(name))
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(feed_glob(base, name))


def load_csv_tape(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """A flat CSV tape with a header, its columns found by name and cast to ``schema`` (DDL), else inferred.

    Quoted text comes back as it was, with line breaks, doubled quotes and outer spaces; an empty field is null
    and a quoted empty one is empty text.  As text may hold line breaks, a file is read by one task: deliver
    large tapes as several files.
    """
    rows = spark.read.options(header=True, inferSchema=schema is None, multiLine=True, quote='"', escape='"', nullValue="\0", emptyValue="",
                              ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
    if schema is None:
        return rows
    return rows.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)])
