"""Queries over a data folder: each applies one operator of this package to a whole table.

They take a session and the folder that holds documents.parquet, pages.parquet and the
other tables, and return the operator's full result with digests in place of long texts.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm import bpe, decontamination, exact_duplicates, html_text, language_model, licenses, near_duplicates, quality, toxicity, urls, warc
from tripyard.sources.tables import read_table
from tripyard.workspace import new_work_dir

TOKENIZER = "word_bpe_49k.json"


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", html_text.extract_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def document_language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more every document resembles those labelled good than all documents; a quarter of the labels is held out."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return language_model.score_documents(docs, labels.where((F.col("quality") == 1) & ~held_out)).withColumn("held_out", held_out)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.license_scan(read_table(spark, data_dir, "documents"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the one of equal text that stays (the largest doc_id) and the size of its group."""
    return exact_duplicates.exact_duplicate_groups(read_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its group of near copies by pairs of adjacent words, and whether it stays."""
    like = near_duplicates.Likeness(shingle_words=2, percent=80)
    return near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"), like)


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host and path with the rule that fits it best and the verdict."""
    return urls.judge_urls(read_table(spark, data_dir, "pages"), spark.createDataFrame(urls.RULES, "rule string, verdict string"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to a web archive and read back: its payload's size and digest, and whether it repeats another's.

    The archive stays in a new folder below the session's checkpoint folder.
    """
    folder = new_work_dir(spark, "warc")
    archive = warc.write_archive(read_table(spark, data_dir, "pages"), folder)
    found = warc.captures(warc.read_archive(spark, folder, archive).drop("payload")).select(
        "capture_id",
        F.regexp_extract("metadata.content", r"page: (-?\d+)", 1).cast("long").alias("page_id"),
        "response.record_type",
        F.coalesce("response.refers_to", "capture_id").alias("source_id"),
        "response.payload_bytes",
        "response.payload_digest",
    )
    found = found.checkpoint()
    sources = found.where("record_type = 'response'").select(
        F.col("capture_id").alias("source_id"), F.col("page_id").alias("source_page"), "payload_bytes", "payload_digest"
    )
    return found.drop("payload_bytes", "payload_digest").join(sources, "source_id", "left").select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("source_page")).alias("refers_to"),
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many of its words stand in benchmark passages, and of which items."""
    found = decontamination.contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated"
    )


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labelled ones is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(docs, F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the labelled ones is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality.fit_quality(docs, read_table(spark, data_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: the number of tokens and digests of ids and decoded text.

    `tokenizer_dir` is the folder of tokenizer files, by default that of the environment variable TOKENIZER_DIR.
    """
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    return bpe.encode_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"), file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
