"""Prepare a text corpus for training: from raw documents to packed sequences.

Every stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame that is
written as Parquet and read back as the next stage's ``docs``, so a stage that fails
can start again from its predecessor's output. All stages but the last return the
columns of the documents they keep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.llm.decontaminate import drop_contaminated
from tablewright.llm.documents import read_documents
from tablewright.llm.exact_dedup import drop_exact_duplicates
from tablewright.llm.near_dedup import drop_near_duplicates
from tablewright.llm.packing import pack_documents
from tablewright.llm.quality import drop_low_quality, fit_quality
from tablewright.llm.tokenizing import default_tokenizer
from tablewright.session import work_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; it learns from all labels."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return drop_low_quality(docs, fit_quality(read_documents(spark, tables_dir), labels))


def keep_distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each distinct text."""
    return drop_exact_duplicates(docs)


def keep_dissimilar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the token ids of what is left in sequences of 2,048."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact deduplication", keep_distinct),
    ("near-duplicate removal", keep_dissimilar),
    ("benchmark decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the documents in ``tables_dir`` through all stages."""
    docs = read_documents(spark, tables_dir)
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
