"""From raw documents to packed training sequences, as five stages.

Each stage takes all rows that the one before kept and is written as Parquet, so a lost executor
costs part of one stage.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockdesk.llm import boilerplate, jobs, packing, secret_scan, simhash, toxicity
from lockdesk.llm.sizes import join_small
from lockdesk.sources.store import fresh_root, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the classifier doesn't reject."""
    return toxicity.score(docs, jobs.toxicity_model(spark, base), "_score").where("_score < 0.5").select(*docs.columns)


def drop_site_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without their source's boilerplate lines."""
    return counted(boilerplate.drop_boilerplate(docs, count=None))


def keep_one_copy(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The first row of each group of near duplicates, also where rows share an id or lack one."""
    # Written once: read again, files can be split in another way and the numbers name other rows.
    rows = materialize(docs.withColumn("_row", F.monotonically_increasing_id()))
    groups = simhash.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), shingle=3, radius=2)
    copies = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_row"), F.lit(True).alias("_copy"))
    return join_small(rows, copies, "_row", most=1_000_000).where("_copy is null").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents with a mark in place of each secret."""
    return counted(secret_scan.redact(docs, jobs.tokenizer(jobs.BYTE_RANKS)))


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The place of every document's tokens in sequences of 4096."""
    return packing.pack(docs, jobs.tokenizer(jobs.WORD_TOKENIZER))


def counted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` brought up to date."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_site_lines),
    ("near_dedup", keep_one_copy),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply the stages to the documents under ``base``; each is written to the shared folder and read again."""
    root = fresh_root(spark, "corpus")
    docs = jobs.table(spark, base, "documents")
    for name, stage in STAGES:
        out = stage(spark, docs, base)
        out.write.parquet(os.path.join(root, name))
        docs = spark.read.schema(out.schema).parquet(os.path.join(root, name))
    return docs
