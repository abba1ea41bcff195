"""Turn raw documents into training tokens, one stage after another.

Each stage reads the table that the stage before it wrote, works on all of it, and keeps the
columns of documents; the last one returns token ids.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marktspur.llm import decontamination, near_duplicates, piece_codec, site_lines, toxicity
from marktspur.llm.tables import read_table, stored

TOXIC = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is 0.7 or more; null and empty texts stay."""
    model = toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(toxicity.toxicity_score(model, docs) < TOXIC)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the lines that a source repeats on much of its pages; every document stays."""
    cleaned = site_lines.drop_boilerplate_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates: the first text by id.

    Documents without text are copies of one another.  Repeated rows with the id and text that
    stay are reduced to one.
    """
    classes = near_duplicates.near_duplicate_classes(docs)
    keep = stored(classes.groupBy("class_id").agg(F.min(F.struct("doc_id", "text_key")).alias("first"))
                  .select("first.*"), "kept-documents")
    same_text = F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == keep["text_key"]
    return docs.join(keep, docs["doc_id"].eqNullSafe(keep["doc_id"]) & same_text, "left_semi").dropDuplicates(["doc_id", "text"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The SentencePiece ids of each document."""
    to_ids, _ = piece_codec.piece_functions(spark, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return docs.select("doc_id", "lang", "source", to_ids("text").alias("ids")).withColumn("n_tokens", F.size("ids"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
