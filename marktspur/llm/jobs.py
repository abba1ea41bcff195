"""The operators applied to the text tables of a folder, one job of (spark, location) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marktspur.llm import (byte_pairs, decontamination, near_duplicates, neighbours, piece_codec, quality, site_lines,
                           token_store, toxicity, url_templates, warc)
from marktspur.llm.tables import read_table, stored
from marktspur.session import scratch_path

URL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
             ("net/es/", "block"), ("net/fr/", "block")]


def line_dedup(spark: SparkSession, location: str) -> DataFrame:
    """All documents with the lines cut that their source repeats on more than 1 % of its pages."""
    docs = read_table(spark, location, "documents").select("doc_id", "source", "text")
    return site_lines.drop_boilerplate_lines(docs, dropped="dropped_lines")


def page_archives(spark: SparkSession, location: str) -> DataFrame:
    """Every page written to WARC archives and read back: one row per page, as the archives tell it."""
    folder = scratch_path(spark, "warc")
    warc.write_archives(warc.plan_records(read_table(spark, location, "pages")), folder)
    page = lambda field: F.regexp_extract(field, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return (warc.read_archives(spark, folder, with_payload=False).filter("problem IS NULL")
            .select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                    page("refers_to").alias("refers_to")))


def url_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Every page address allowed or blocked, by the fixed rules or by its learned path template.

    The number in an address names the document that the page shows.  Pages whose document is
    labelled toxic or of low quality are the bad examples.
    """
    pages = read_table(spark, location, "pages").select("page_id", "url")
    bad = read_table(spark, location, "labels").groupBy("doc_id").agg(
        F.max(((F.col("toxic") == 1) | (F.col("quality") == 0)).cast("int")).alias("bad"))
    _, path = url_templates.host_and_path(F.col("url"))
    number = F.regexp_extract(path, r"/(\d+)", 1).try_cast("long")
    labels = pages.select("url", number.alias("doc_id")).join(bad, "doc_id").select("url", "bad")
    return url_templates.judge_urls(pages, labels, URL_RULES)


def piece_round_trip(spark: SparkSession, location: str, model: str = "piece_bpe_32k.model") -> DataFrame:
    """Every document encoded to SentencePiece ids and decoded again, with digests of both."""
    docs = read_table(spark, location, "documents")
    trip = piece_codec.round_trip(docs["text"], spark, os.path.join(os.environ["TOKENIZER_DIR"], model))
    return (docs.select("doc_id", trip.alias("trip"))
            .select("doc_id", F.size("trip.ids").cast("long").alias("n_tokens"),
                    piece_codec.ids_digest(F.col("trip.ids")).alias("ids_sha256"), F.sha2("trip.text", 256).alias("decoded_sha256")))


def byte_pair_round_trip(spark: SparkSession, location: str, ranks: str = "byte_bpe_50k.tiktoken") -> DataFrame:
    """Every document encoded to byte-pair ids and decoded again, with digests of both."""
    codec = byte_pairs.codec_for(spark, os.path.join(os.environ["TOKENIZER_DIR"], ranks))
    docs = read_table(spark, location, "documents").select("doc_id", "text")
    return (byte_pairs.encode_texts(docs, codec, decoded="decoded")
            .select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                    F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")))


def token_files(spark: SparkSession, location: str, tokenizer: str = "byte_bpe_50k.json") -> DataFrame:
    """Every document's ids written to ORC files in doc_id order, then read back: place, length, checksum."""
    folder = scratch_path(spark, "tokens")
    token_store.write_token_store(read_table(spark, location, "documents"),
                                  os.path.join(os.environ["TOKENIZER_DIR"], tokenizer), folder)
    return token_store.read_token_store(spark, folder).select(
        "doc_id", "start", "n_tokens", token_store.ids_crc32(F.col("ids")).alias("ids_crc32"))


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Every document's toxicity; a third of the ids, by checksum, is kept out of training."""
    docs = read_table(spark, location, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.fit_toxicity(docs, read_table(spark, location, "labels").filter(~held_out))
    return (docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                        toxicity.toxicity_score(model, docs).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """Every document's quality; a fifth of the ids, by checksum, is kept out of training."""
    docs, labels = read_table(spark, location, "documents"), read_table(spark, location, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality.fit_quality(docs.filter(~held_out), labels.filter(~held_out).filter("quality = 1"))
    return (docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                        quality.quality_score(model, docs).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def near_duplicate_documents(spark: SparkSession, location: str) -> DataFrame:
    """Every document with its class of near duplicates: the smallest doc_id in it, and the class's size."""
    rows = stored(near_duplicates.near_duplicate_classes(read_table(spark, location, "documents")), "classes")
    named = rows.groupBy("class_id").agg(F.min("doc_id").alias("first_doc_id"), F.count("*").alias("class_size"))
    return rows.join(named, "class_id").select("doc_id", F.col("first_doc_id").alias("class_id"), "class_size")


def benchmark_leaks(spark: SparkSession, location: str) -> DataFrame:
    """The documents that contain a benchmark passage, one row for each of its items found."""
    return decontamination.contaminated(read_table(spark, location, "documents"), read_table(spark, location, "benchmark"))


def vector_search(spark: SparkSession, location: str) -> DataFrame:
    """The five nearest other vectors of every vector whose id is divisible by 50."""
    return neighbours.nearest_vectors(read_table(spark, location, "embeddings"), F.col("vec_id") % 50 == 0)
