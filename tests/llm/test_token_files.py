"""Token files: every document's ids come back, from its place in the order of ids."""

import os

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lockdesk.llm import token_files
from lockdesk.sources.store import fresh_root

TEXTS = ["the cat sat on the mat", "", None, "  \n ", "naïve café — 東京 😀 <|endoftext|>", "word " * 3000, "a" * 5000, "the cat sat on the mat"]


@pytest.fixture(scope="module")
def tokenizer(vocabularies):
    return os.path.join(vocabularies, "word_bpe_49k.json")


def expected(tokenizer, rows):
    library, start = Tokenizer.from_file(tokenizer), 0
    for doc, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        yield doc, start, ids
        start += len(ids)


@pytest.mark.parametrize("shard_tokens, page_tokens", [(2 ** 25, 2 ** 20), (1500, 40)])
def test_documents_come_back_in_order(spark, tokenizer, shard_tokens, page_tokens):
    rows = [(7 * i - 20, TEXTS[i % len(TEXTS)]) for i in range(60)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows[::-1]], "doc_id long, text string, ids string").repartition(5)
    path = fresh_root(spark, "test")
    token_files.write_tokens(docs, path, tokenizer, shard_tokens=shard_tokens, page_tokens=page_tokens)
    found = sorted((r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in token_files.read_tokens(spark, path).collect())
    assert found == list(expected(tokenizer, rows))


def test_repeated_ids_and_no_rows(spark, tokenizer):
    docs = spark.createDataFrame([(1, "one"), (1, "one"), (1, "two words"), (None, "none")], "doc_id long, text string")
    for rows, starts in ((docs, 4), (docs.limit(0), 0)):
        path = fresh_root(spark, "test")
        token_files.write_tokens(rows, path, tokenizer)
        assert len({r.start for r in token_files.read_tokens(spark, path).collect()}) == starts


def test_damage_is_noticed(spark, tokenizer):
    path, bad = fresh_root(spark, "test"), fresh_root(spark, "test")
    token_files.write_tokens(spark.createDataFrame([(1, "some words to store")], "doc_id long, text string"), path, tokenizer)
    for part in ("shards", "frequencies"):
        token_files.read_part(spark, path, part).write.parquet(f"{bad}/{part}")
    pages = token_files.read_part(spark, path, "pages")
    pages.withColumn("checksums", F.transform("checksums", lambda c: c + 1)).write.parquet(f"{bad}/pages")
    with pytest.raises(PythonException, match="damaged block"):
        token_files.read_tokens(spark, bad).collect()


@pytest.mark.parametrize("n", [1, 63, 64, 1000, 65_537, 200_000])
def test_any_ids_survive_coding(n):
    draw = np.random.default_rng(n)
    ids = np.minimum(draw.zipf(1.3, n), 40_000).astype(np.uint32)
    counts = np.bincount(ids) + np.bincount([5], minlength=len(np.bincount(ids)))[:len(np.bincount(ids))]
    coder = token_files.Ranges(token_files.shares(counts))
    data = coder.encode(ids)
    assert (coder.decode(memoryview(data)) == ids).all()
    if n == 200_000:  # close to the entropy
        p = counts[counts > 0] / counts.sum()
        assert len(data) * 8 / n < 1.06 * -(p * np.log2(p)).sum()


def test_one_id_alone():
    coder = token_files.Ranges(token_files.shares(np.array([0, 0, 9])))
    assert coder.decode(memoryview(coder.encode(np.full(9, 2, np.uint32)))).tolist() == [2] * 9
