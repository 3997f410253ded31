"""Groups of documents with identical texts, and the one of each group that stays.

Heavy-hitter split: a Misra-Gries summary (`approx_top_k`) names the digests that may be
frequent. Their exact sizes and winners are counted and broadcast, so rows of huge groups
are settled where they lie. Only the remaining digests, whose groups are small, are shuffled.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.workspace import use_checkpoints


def text_digest(text: str = "text"):
    """SHA-256 of a text in UTF-8, in lower-case hex; null counts as empty."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256)


def exact_duplicate_groups(docs: DataFrame, frequent: int = 1000, tracked: int = 10000) -> DataFrame:
    """Per row of `docs` (doc_id, text): doc_id, keep_id, group_size, kept and text_sha256.

    Of equal texts the row with the largest doc_id stays; rows without a doc_id come last,
    and of rows that tie, one stays. `frequent` bounds the broadcast table; `tracked` is the
    number of digests the summary holds. Every digest that more than about 1/`frequent` of
    all rows share is found by it. Other columns of `docs` are ignored.
    """
    use_checkpoints(docs.sparkSession)
    rows = docs.select("doc_id", text_digest().alias("text_sha256"), F.monotonically_increasing_id().alias("row")).checkpoint()
    order = F.struct(F.col("doc_id").isNotNull().alias("known"), "doc_id", "row")

    summary = rows.agg(F.expr(f"approx_top_k(text_sha256, {int(frequent)}, {int(tracked)})").alias("top"))
    suspects = summary.select(F.explode("top.item").alias("text_sha256"))
    winners = (
        rows.join(F.broadcast(suspects), "text_sha256")
        .groupBy("text_sha256")
        .agg(F.max(order).alias("winner"), F.count("*").alias("group_size"))
        .checkpoint()
    )
    settled = rows.join(F.broadcast(winners), "text_sha256")
    group = Window.partitionBy("text_sha256")
    rest = rows.join(F.broadcast(winners.select("text_sha256")), "text_sha256", "left_anti").select(
        "text_sha256", "doc_id", "row", F.max(order).over(group).alias("winner"), F.count("*").over(group).alias("group_size")
    )
    return settled.select(rest.columns).union(rest).select(
        "doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("winner.row")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """`docs` with one row of each distinct text, chosen as in `exact_duplicate_groups`; all columns stay."""
    groups = exact_duplicate_groups(docs).select("doc_id", "text_sha256", "kept").checkpoint()
    per_id = groups.groupBy("doc_id", "text_sha256").agg(F.max("kept").alias("kept"), F.count("*").alias("copies"))
    lost = per_id.where("not kept").select(F.col("doc_id").alias("lost_id"), F.col("text_sha256").alias("lost_sha256"))
    same = docs["doc_id"].eqNullSafe(lost["lost_id"]) & (text_digest() == lost["lost_sha256"])
    left = docs.join(lost, same, "left_anti")
    if per_id.where("kept and copies > 1").isEmpty():
        return left
    digest = max(docs.columns, key=len) + "_sha256"
    return left.withColumn(digest, text_digest()).dropDuplicates(["doc_id", digest]).drop(digest)
