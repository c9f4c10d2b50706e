"""The language-model data jobs over one folder of tables: each takes (spark, tables folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_scratch_path
from ..sources.tables import read_table
from . import (class_model, decontamination, hard_negatives, language, main_text, near_duplicates, near_vectors, packing,
               phrases, quality, token_files, warc)
from .components import written
from .texts import fold


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into training sequences of at most 2048 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"))


def token_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document written to token files and read back: its place, length and checksum."""
    folder = new_scratch_path(spark, "token-files")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), folder)
    return token_files.read_token_files(spark, folder)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two of three folds of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = fold("doc_id", 3) == 1
    model = language.fit_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"),
                        language.predict_language(spark, docs["text"], model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document lies inside passages of ten or more words of benchmark items."""
    docs = read_table(spark, tables_dir, "documents")
    found = docs.select("doc_id", decontamination.find_items(docs["text"], read_table(spark, tables_dir, "benchmark"))
                        .alias("found"))
    hit = decontamination.span_words(F.col("found"))
    return found.select("doc_id", "found.n_words", hit.alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
                        (hit > 0).alias("contaminated"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, learned from four of five folds of the labelled ones."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = fold("doc_id", 5) == 0
    model = quality.fit_quality(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"),
                         quality.score_quality(spark, docs["text"], model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near copies: five-word shingle sets with 85 % in common."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"), threshold_percent=85)


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log10 probability of every document, learned from nine of ten folds."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = fold("doc_id", 10) == 0
    scored = class_model.score_texts(docs, *class_model.fit_classes(docs.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to WARC archives and assembled again from their records."""
    folder = new_scratch_path(spark, "warc")
    warc.write_archives(read_table(spark, tables_dir, "pages"), folder)
    records = written(warc.read_records(spark, folder), "records")                  # read and unzipped once
    captures = written(warc.assemble_captures(records)
                       .select("record_id", "type", "refers_to", "payload_bytes", "payload_digest",
                               F.col("fields")["page-id"].cast("long").alias("page_id")), "captures")
    # A response stands for itself, so that no row joins on a null.
    stored = captures.where("type = 'response'").select(F.col("record_id").alias("stored"), F.col("page_id").alias("original")).distinct()
    return (captures.join(stored, F.coalesce("refers_to", "record_id") == F.col("stored"), "left")
            .select("page_id", "payload_bytes", "payload_digest", F.col("type").alias("record_type"),
                    F.when(F.col("type") == "revisit", F.col("original")).alias("refers_to")))


def duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's links: other embeddings with a cosine of at least 0.9."""
    return near_vectors.near_vectors(read_table(spark, tables_dir, "embeddings"), threshold=0.9)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_text(read_table(spark, tables_dir, "pages"))


def hard_negative_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every 50th embedding, with every 7th moved to the next of the ten labels."""
    vectors = read_table(spark, tables_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(vectors, F.col("vec_id") % 50 == 0, label_col=label)


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language of the documents."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"))
