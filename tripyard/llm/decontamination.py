"""Benchmark passages inside training texts.

Every benchmark item is a set of windows of consecutive words. A broadcast hash table holds
the shorter n-grams of these windows with the window they belong to. Texts are scanned at a
stride chosen so that every place where a window can stand is met by exactly one of its
n-grams; each hit is then verified word by word. All of it is SQL functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.workspace import use_checkpoints

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text, A-Z in lower case: runs of digits, letters and characters beyond ASCII. Null has none."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), CAPITALS, SMALL), F.lit(WORD), 0)


def benchmark_windows(benchmark: DataFrame, length: int) -> DataFrame:
    """Distinct windows of `length` words with the items they come from; an item of fewer words, but not none, is one window."""
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1)))
    each = items.select("item_id", "words", F.explode(starts).alias("at")).select("item_id", F.slice("words", F.col("at"), length).alias("window"))
    return each.groupBy("window").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, length: int = 10, block: int = 200_000) -> DataFrame:
    """Every place in `docs` (doc_id, text) where a benchmark window stands: doc_id, start (from 1), n_words and items.

    `block` bounds the entries of the broadcast table: a larger benchmark is worked through
    in several blocks, each with a scan of its own.
    """
    use_checkpoints(docs.sparkSession)
    windows = benchmark_windows(benchmark, length).withColumn("n", F.size("window")).checkpoint()
    gram = (F.col("n") + 1).cast("int") / 2
    grams = windows.withColumn("gram", gram.cast("int")).select(
        "window", "items", "n", "gram", F.explode(F.sequence(F.lit(0), F.col("n") - F.col("gram"))).alias("skip")
    )
    keyed = grams.withColumn("key", F.xxhash64("n", F.slice("window", F.col("skip") + 1, F.col("gram"))))
    sizes = sorted((r["n"], r["entries"]) for r in keyed.groupBy("n").agg(F.count("*").alias("entries")).collect())
    texts = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    found = None
    for n, entries in sizes:
        width = (n + 1) // 2
        blocks = -(-entries // block)
        for k in range(blocks):
            table = keyed.where((F.col("n") == n) & (F.pmod("key", F.lit(blocks)) == k)).select("key", "skip", "window", "items")
            long_enough = texts.where(F.size("words") >= n)
            stride = F.sequence(F.lit(1), F.size("words") - width + 1, F.lit(n - width + 1))
            scan = long_enough.select("doc_id", "words", F.explode(stride).alias("at"))
            scan = scan.withColumn("key", F.xxhash64(F.lit(n), F.slice("words", F.col("at"), width)))
            start = F.col("at") - F.col("skip")
            hits = (
                scan.join(F.broadcast(table), "key")
                .where((start >= 1) & (F.slice("words", F.greatest(start, F.lit(1)), n) == F.col("window")))
                .select("doc_id", start.alias("start"), F.lit(n).alias("n_words"), "items")
            )
            found = hits if found is None else found.union(hits)
    if found is None:
        return texts.where("false").select("doc_id", F.lit(0).alias("start"), F.lit(0).alias("n_words"), F.array(F.lit("")).alias("items"))
    return found


def contamination(docs: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """Per row of `docs` (doc_id, text): n_words, n_hit, n_items, items and contaminated.

    n_hit counts the words inside any occurrence of a benchmark window, `items` lists the
    item_ids with such windows as sorted strings; items without an id mark words but are not
    listed. Rows that share a doc_id share their hits. Texts without words and an empty
    benchmark give no hits. Other columns are ignored.
    """
    hits = benchmark_hits(docs, benchmark, length)
    spans = hits.groupBy("doc_id").agg(
        F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("n_words")).alias("stop")))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    step = lambda done, span: F.struct(
        (done["n"] + F.greatest(span["stop"] - F.greatest(span["start"], done["stop"]), F.lit(0))).alias("n"),
        F.greatest(done["stop"], span["stop"]).alias("stop"),
    )
    covered = F.aggregate("spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("stop")), step, lambda done: done["n"])
    marked = spans.select(F.col("doc_id").alias("hit_id"), covered.cast("long").alias("n_hit"), "items")
    counted = docs.select("doc_id", F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    return counted.join(marked, counted["doc_id"].eqNullSafe(marked["hit_id"]), "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.size(F.coalesce("items", F.array().cast("array<string>"))).cast("long").alias("n_items"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
    )
