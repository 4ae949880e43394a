"""The corpus pipeline stage by stage, on generated documents plus a few made-up rows."""

import os

import corpus_pipeline
from chartpulse.llm.contamination import contaminated_documents
from chartpulse.llm.near import near_duplicates


def test_stages_take_effect(spark, odd_dir, tmp_path):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    # Made-up rows: no letters, null columns, and a row repeated whole.
    odd = spark.createDataFrame([(10**9, "12 34 !!", "en", "s", 8), (None, None, None, None, None), (10**9 + 1, "...", None, None, 3)], docs.schema)
    docs = docs.union(odd).union(docs.limit(3))
    columns = docs.columns
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        before = docs
        stage(spark, docs, odd_dir).write.parquet(str(tmp_path / f"{k}"))
        docs = spark.read.parquet(str(tmp_path / f"{k}"))
        if name != "packing":
            assert docs.columns == columns and 0 < docs.count() <= before.count()
        if name == "language":
            assert docs.where("doc_id >= 1000000000 or text is null").count() == 0
            assert docs.count() > 0.9 * before.count()
        if name == "near duplicates":
            left = near_duplicates(docs)
            assert left.where("not kept").count() == 0 and docs.count() == docs.distinct().count()
        if name == "benchmark":
            items = spark.read.parquet(os.path.join(odd_dir, "benchmark.parquet"))
            assert contaminated_documents(before, items).count() > 0
            assert contaminated_documents(docs, items).count() == 0
    assert docs.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0
