"""Publishes result tables only from uploads that pass a quality gate, so that a bad correction changes nothing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.operators.quality import with_quarantine_reasons
from tripyard.plans.jobs import run_all_results


def judge_uploads(trips: DataFrame, most_invalid: float = 0.01) -> DataFrame:
    """Per source file: its newest upload, the newest that passes the gate, and how many newer ones are held back.

    An upload passes if at most the share `most_invalid` of its rows, repeats included, is invalid.
    Without a passing upload, published_upload_id is null and all uploads are held back.
    """
    uploads = with_quarantine_reasons(trips).groupBy("source_file", "upload_id").agg(
        F.struct(F.max("ingested_at").alias("landed"), F.col("upload_id").alias("id")).alias("age"),
        F.count("*").alias("rows"),
        (F.count_if(F.size("reasons") > 0) / F.count("*")).alias("invalid"),
    )
    best = F.max(F.when(F.col("invalid") <= most_invalid, F.struct("age", "rows"))).alias("best")
    files = uploads.groupBy("source_file").agg(F.max(F.struct("age", "invalid")).alias("newest"), best)
    newer = uploads.join(files, "source_file").where("best is null or age > best.age").groupBy("source_file").agg(F.count("*").alias("held"))
    return files.join(newer, "source_file", "left").select(
        "source_file",
        F.col("newest.age.id").alias("newest_upload_id"),
        F.col("newest.invalid").alias("newest_invalid_share"),
        F.col("best.age.id").alias("published_upload_id"),
        F.coalesce("best.rows", F.lit(0)).cast("long").alias("published_rows"),
        F.coalesce("held", F.lit(0)).cast("long").alias("held_back_uploads"),
    )


def publish_passing_uploads(trips: DataFrame, root: str, most_invalid: float = 0.01) -> DataFrame:
    """Replace all nine result tables under `root` from the passing uploads; returns the judgement of each file.

    Rows of uploads newer than the published one are stored in `root`/held_back.
    """
    spark = trips.sparkSession
    judge_uploads(trips, most_invalid).write.mode("overwrite").parquet(f"{root}/gate")
    judged = spark.read.parquet(f"{root}/gate")
    published = judged.select("source_file", F.col("published_upload_id").alias("upload_id")).where("upload_id is not null")
    run_all_results(trips.join(published, ["source_file", "upload_id"], "left_semi"), root)
    age = F.struct(F.max("ingested_at"), "upload_id").alias("age")
    uploads = trips.groupBy("source_file", "upload_id").agg(age)
    kept = uploads.join(published, ["source_file", "upload_id"]).select("source_file", F.col("age").alias("kept"))
    held = uploads.join(kept, "source_file", "left").where("kept is null or age > kept").select("source_file", "upload_id")
    trips.join(held, ["source_file", "upload_id"], "left_semi").write.mode("overwrite").parquet(f"{root}/held_back")
    return judged
