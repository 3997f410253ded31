"""From raw documents to token ids: filter, de-duplicate, decontaminate and encode a training corpus.

Each stage takes a session, the documents that the stage before it left, and the folder with
the other tables (labels, benchmark), and returns a DataFrame. Between stages the documents
are written as Parquet, so a stage reads what was kept once and never repeats earlier work.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm import bpe, decontamination, exact_duplicates, near_duplicates, toxicity
from tripyard.sources.tables import read_table
from tripyard.workspace import new_work_dir

TOXIC = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity, learned from all labels, is below the limit. Null and empty texts stay."""
    model = toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    return docs.where(toxicity.toxicity(docs, F.col("text"), model) < TOXIC)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every distinct text."""
    return exact_duplicates.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group that shares 80 % of its runs of five words. Documents without an id stay."""
    groups = near_duplicates.near_duplicate_groups(docs)
    return docs.join(groups.where("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any passage of ten words that also stands in a benchmark item."""
    hits = decontamination.benchmark_hits(docs, read_table(spark, data_dir, "benchmark"))
    hits = hits.select(F.col("doc_id").alias("hit_id")).distinct()
    return docs.join(hits, docs["doc_id"].eqNullSafe(hits["hit_id"]), "left_anti")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id, lang and source with the token ids of the text, their number, and the text that they decode to."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.encode_texts(docs.select("doc_id", "lang", "source", "text"), file).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("bpe", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; what each leaves is kept below the session's checkpoint folder."""
    docs, folder = read_table(spark, data_dir, "documents"), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
