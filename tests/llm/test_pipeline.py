"""The stages one after another, on made-up documents."""

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages(spark, tmp_path):
    own = lambda i: " ".join(f"w{i}{chr(97 + k % 26)}{k}" for k in range(60))
    rows = [(i, f"menu line\n{own(i)}", "en", "site", 1) for i in range(40)]
    rows += [(50, f"menu line\n{own(3).upper()}", "en", "site", 1), (51, None, None, None, None), (51, "", None, None, None), rows[5], rows[5]]
    rows += [(60 + i, f"you vile wretch, vile wretch {i}", "en", "other", 1) for i in range(20)]
    # The token is made up for this test.
    rows += [(90, f"token = q7Zx9LpV2mK4 {own(90)}", "en", "site", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    base = str(tmp_path)
    docs.write.parquet(f"{base}/documents.parquet")
    labels = [(i, 1, 0) for i in range(40)] + [(60 + i, 1, 1) for i in range(20)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")

    seen = {}
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, base).write.parquet(os.path.join(base, name))
        docs = spark.read.parquet(os.path.join(base, name))
        seen[name] = docs
        if name != "packing":
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert {r.doc_id for r in seen["toxicity"].collect()} == {*range(40), 50, 51, 90}
    assert seen["line_dedup"].where("text like 'menu line%'").count() == 0
    assert sorted(r.doc_id for r in seen["near_dedup"].collect()) in (
        sorted([*range(40), 51, 90]), sorted([*(i for i in range(40) if i != 3), 50, 51, 90]))
    assert seen["secrets"].where(F.col("doc_id") == 90).first().text.startswith("[SECRET] w90a0")
    assert seen["packing"].select("doc_id").distinct().count() == 42
    assert corpus_pipeline.run(spark, base).count() == seen["packing"].count()


def test_one_copy_stays_when_files_are_split_anew(spark, tmp_path):
    text = lambda i: " ".join(f"w{i}{chr(97 + k % 26)}{k}" for k in range(60))
    rows = [(i, text(i % 20)) for i in range(40)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(8).write.parquet(f"{tmp_path}/documents.parquet")
    kept = corpus_pipeline.keep_one_copy(spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    try:
        assert sorted(r.text for r in kept.collect()) == sorted(map(text, range(20)))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
