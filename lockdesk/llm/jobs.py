"""The corpus operators with production parameters, over the tables in a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.store import fresh_root, materialize
from . import (alignment, boilerplate, centroids, forest, hosts, language, lexicon, packing, quality, secret_scan, simhash,
               token_files, toxicity)

BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"

# Hosts and paths whose verdict is settled.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(base, f"{name}.parquet"))


def tokenizer(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def in_fold(folds: int, fold: int):
    """Is the row in this fold of its id's checksum?  Rows without an id are in none."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The ten nearest others of each vector whose id is divisible by 100."""
    return forest.nearest(table(spark, base, "embeddings"), "vec_id % 100 = 0")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labels."""
    docs = table(spark, base, "documents").select("doc_id", "text", "lang")
    samples = language.sample_texts(docs.where(~in_fold(3, 1)))
    return language.identify(docs, samples).select("doc_id", in_fold(3, 1).alias("held_out"), "lang_pred", "score")


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Spans of secrets in every document, with a digest of those of known shapes."""
    found = secret_scan.scan(table(spark, base, "documents").select("doc_id", "text"), tokenizer(BYTE_RANKS))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(written(known), 256).alias("base_sha256"),
                        written(F.col("secrets")).alias("spans"), count("random"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality.judge(table(spark, base, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether each page's url is allowed, by rule or by its host's share of toxic and low-quality documents."""
    bad = (F.col("toxic") == 1) | (F.col("quality") == 0)
    labels = table(spark, base, "labels").groupBy("doc_id").agg(F.max(bad).alias("bad"))
    return hosts.judge(table(spark, base, "pages").select("page_id", "url"), URL_RULES, labels)


def documents_without_boilerplate(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the lines that its source repeats on over a hundredth of its documents."""
    return boilerplate.drop_boilerplate(table(spark, base, "documents").select("doc_id", "source", "text"))


def toxicity_model(spark: SparkSession, base: str):
    """The classifier of the labelled documents, without a held-out fifth."""
    labels = table(spark, base, "labels").select("doc_id", F.col("toxic").alias("label")).where(~in_fold(5, 0))
    return toxicity.fit(table(spark, base, "documents").select("doc_id", "text"), labels)


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """How likely each document is toxic."""
    docs = toxicity.score(table(spark, base, "documents").select("doc_id", "text"), toxicity_model(spark, base))
    return docs.select("doc_id", in_fold(5, 0).alias("held_out"), F.col("toxicity").alias("score"),
                       (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's tokens, placed in training sequences of 4096."""
    return packing.pack(table(spark, base, "documents"), tokenizer(WORD_TOKENIZER))


def encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Digests of every document's ids and of the text that they decode to."""
    docs, file = table(spark, base, "documents").select("doc_id", "text"), tokenizer(BYTE_TOKENIZER)
    decoded = lexicon.decode(lexicon.encode(docs, file, lexicon.build_lexicon(docs, file)), file)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """The group of near duplicates that each document is in: shingles of 3 words, 2 bits."""
    return simhash.near_duplicates(table(spark, base, "documents"), shingle=3, radius=2)


def clustered_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Each vector's cluster and squared distance, with the sums over clusters and a digest of the centroid."""
    assigned, means = centroids.cluster_vectors(table(spark, base, "embeddings"))
    assigned = materialize(assigned)
    inertia = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("own"))
    total = F.coalesce(F.sum("own").over(Window.partitionBy()), F.lit(0))  # one row per cluster
    sums = inertia.select("cluster", F.expr("try_cast(own as long)").alias("cluster_inertia"), total.alias("total"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256")
    known = sums.join(means.select("cluster", digest), "cluster").withColumn("inertia", F.expr("try_cast(total as long)"))
    return assigned.join(F.broadcast(known), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def aligned_documents(spark: SparkSession, base: str) -> DataFrame:
    """Where the tokens of a byte-level and a sentence-piece vocabulary meet in each document, and how usual that is."""
    docs = table(spark, base, "documents").select("doc_id", "text")
    return alignment.align_tokenizers(docs, tokenizer(BYTE_TOKENIZER), tokenizer(PIECE_TOKENIZER))


def stored_documents(spark: SparkSession, base: str) -> DataFrame:
    """Place, size and checksum of every document's tokens, as read back from compressed token files."""
    path = fresh_root(spark, "tokens")
    token_files.write_tokens(table(spark, base, "documents").select("doc_id", "text"), path, tokenizer(WORD_TOKENIZER))
    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
