"""From raw documents to token ids: the steps that prepare a training corpus.

Each stage takes the documents that the one before it kept, and all but the last return
the columns of documents.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm import credentials, decontamination, language_id, near_duplicates, segmentation
from spendlens.llm.words import rewritten, with_column
from spendlens.session import saved


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Name the language of every document by its text. Documents without any letter go."""
    model = language_id.fit(docs.where(~language_id.held_out()))

    def name(part: pa.RecordBatch) -> pa.RecordBatch:
        names, _, _ = language_id.identify(model, part.column("text"))
        return with_column(part, "lang", names).filter(pa.array([x != language_id.UNDETERMINED for x in names]))

    return rewritten(docs, name)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the least doc_id of each group of near-duplicates.

    Different texts under one doc_id are documents of their own, and so are rows without a doc_id, which come last.
    """
    key, rows = "doc_id", docs
    if not docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        key = "row_key"
        rows = saved(docs.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text")).withColumn(key, F.monotonically_increasing_id()), "documents")
    found = near_duplicates.classes(rows, key)
    gone = saved(found.where(F.col(key) != F.col("class_id")).select(key), "duplicates")
    return rows.join(gone, key, "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold a benchmark question go, each judged by its text alone, whatever its doc_id."""
    texts = docs.select(F.md5("text").alias("text_key"), "text").where("text is not null")
    found = decontamination.contaminated(texts, spark.read.parquet(f"{root}/benchmark.parquet"), "text_key")
    leaks = saved(found.select("text_key").distinct(), "leaks")
    return docs.join(leaks, F.md5(docs["text"]) == leaks["text_key"], "left_anti")


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace every secret in the texts. All documents stay."""
    masked = rewritten(docs, lambda part: with_column(part, "text", map(credentials.masked, part.column("text").to_pylist())))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_pieces(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Two sampled segmentations of every text, as piece ids."""
    return segmentation.encode(docs, segmentation.load())


STAGES = [
    ("language", identify_language),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents. Each result is written to the shared folder before the next stage reads it."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, root), "stage")
    return STAGES[-1][1](spark, docs, root)
