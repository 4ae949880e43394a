"""Training-corpus preparation: from raw documents to packed token sequences.

Each stage takes the documents that the stage before kept, and its result is
written before the next one starts, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chartpulse.llm.contamination import contaminated_documents
from chartpulse.llm.language import UNKNOWN, fit_language_model, predict_language
from chartpulse.llm.lines import remove_repeated_lines
from chartpulse.llm.near import near_duplicates
from chartpulse.llm.packing import default_tokenizer, pack_documents
from chartpulse.session import run_folder

LEAST_LANGUAGE_SCORE = 0.4


def _with_row(docs: DataFrame) -> DataFrame:
    """Add ``row``: the doc_id and a hash of the whole row, which tells rows apart where ids are null or repeated."""
    return docs.withColumn("row", F.struct("doc_id", F.xxhash64(*docs.columns).alias("hash")))


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents in a language the corpus states somewhere; texts without letters or without a clear language go."""
    model = fit_language_model(docs)
    whole = docs.select(F.struct(*docs.columns).alias("doc_id"), "text")
    found = predict_language(whole, *model)
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select("doc_id.*")


def first_line_runs(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut later copies of repeated line runs out of the texts; documents that consist of nothing else go."""
    others = [c for c in docs.columns if c != "text"]
    cut = remove_repeated_lines(docs.select(F.struct(*others).alias("doc_id"), "text"))
    left = cut.where((F.col("lines_removed") == 0) | F.col("text").rlike(r"\S")).select("doc_id.*", "text")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id."""
    rows = _with_row(docs)
    kept = near_duplicates(rows, id_col="row").where("kept").select("doc_id.hash")
    first = F.row_number().over(Window.partitionBy("hash").orderBy("doc_id"))  # rows repeated whole
    return rows.withColumn("hash", F.col("row.hash")).join(kept, "hash", "left_semi").withColumn("copy", first) \
        .where("copy = 1").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that hold no benchmark item."""
    rows = _with_row(docs)
    leaks = contaminated_documents(rows, spark.read.parquet(f"{data_dir}/benchmark.parquet"), id_col="row").select("doc_id.hash")
    return rows.withColumn("hash", F.col("row.hash")).join(leaks, "hash", "left_anti").select(docs.columns)


def token_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("language", known_language),
    ("repeated lines", first_line_runs),
    ("near duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("packing", token_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/stage-{k}")
        docs = spark.read.parquet(f"{folder}/stage-{k}")
    return docs
