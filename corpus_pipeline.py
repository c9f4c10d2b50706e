"""From raw documents to packed training sequences, in stages that each write a table for the next.

Every stage takes (spark, docs, tables folder). All but the last return the columns of
``documents``; the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epistrata.llm import decontamination, language, near_duplicates, packing, quality
from epistrata.llm.components import written
from epistrata.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove documents without letters or in no language that the labelled ones are in."""
    return language.keep_identified(docs, language.fit_languages(docs))


def classify_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove documents that the quality classifier rejects."""
    return quality.keep_good(docs, quality.fit_quality(docs, read_table(spark, tables_dir, "labels")))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of benchmark items; remove documents that are mostly such passages."""
    clean = decontamination.remove_items(docs, read_table(spark, tables_dir, "benchmark"))
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into sequences of at most 2048 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("language identification", identify_language),
    ("quality classifier", classify_quality),
    ("near-duplicate removal", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared scratch folder and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
