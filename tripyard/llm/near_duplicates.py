"""Near-duplicate groups of documents by the Jaccard similarity of their word shingles.

Min-max hashing: every permutation of the shingles yields two signature values, the
smallest and the largest, so a signature needs half as many hash evaluations. Bands of
signature values put similar documents into common buckets. Links are confirmed on the
full shingle sets, in two passes that never list all pairs of a group:

1. In each bucket, every document is compared with the one that shares most buckets
   with others (in a family of edited copies, usually the original).
2. Documents of a bucket that are still in different groups are compared with each other,
   unless sketches of their sets prove that they differ too much.

Documents with equal shingle sets are one document for all of this.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.components import connected_components
from tripyard.llm.word_hashes import WHITE_SPACE, hash_runs, hash_words, mix, slices, text_bytes
from tripyard.workspace import use_checkpoints

SKETCH_WORDS = 16


@dataclass(frozen=True)
class Likeness:
    """What counts as near: shared shingles of `shingle_words` words, `percent` of the union or more.

    `bands` buckets of `rows` signature values each: two documents at 80 % miss every
    one of 32 buckets of 6 values with a probability of 0.00006, less if more alike.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    rows: int = 6


def _shingles(texts: pa.Array, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For slices of the texts: the first text's index, all distinct shingle hashes, and where each text's begin."""
    data, offsets = text_bytes(texts)
    for i, j in slices(offsets):
        part = data[offsets[i] : offsets[j]]
        words, first_words, _ = hash_words(part, offsets[i : j + 1] - offsets[i], WHITE_SPACE)
        runs, first_runs = hash_runs(words, first_words, length)
        owner = np.repeat(np.arange(j - i), np.diff(first_runs))
        order = np.lexsort((runs, owner))
        runs, owner = runs[order], owner[order]
        fresh = np.ones(len(runs), bool)
        fresh[1:] = (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])
        yield i, runs[fresh], np.searchsorted(owner[fresh], np.arange(j - i + 1))


def _min_max(shingles: np.ndarray, firsts: np.ndarray, permutations: int) -> np.ndarray:
    """Per document the smallest and the largest of its shingles under each permutation."""
    out = np.empty((len(firsts), 2 * permutations), np.uint32)
    for k in range(permutations):
        factor, shift = mix(np.array([2 * k + 1, 2 * k + 2], np.uint64))
        ranks = ((shingles * (factor | np.uint64(1)) + shift) >> np.uint64(32)).astype(np.uint32)
        out[:, 2 * k] = np.minimum.reduceat(ranks, firsts)
        out[:, 2 * k + 1] = np.maximum.reduceat(ranks, firsts)
    return out


def _lists(values: np.ndarray) -> pa.Array:
    n, width = values.shape
    return pa.ListArray.from_arrays(np.arange(0, n * width + 1, width, dtype=np.int32), values.reshape(-1))


def signatures(docs: DataFrame, like: Likeness) -> DataFrame:
    """Per document: n_shingles, two hashes that identify its shingle set, a sketch, and its bucket keys.

    The sketch is an array of 1,024 bits of which every shingle flips one.
    """
    permutations = -(-like.bands * like.rows // 2)

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, shingles, firsts in _shingles(batch.column(1), like.shingle_words):
                sizes = np.diff(firsts)
                full = np.flatnonzero(sizes)
                n = len(sizes)
                sums = np.zeros((2, n), np.uint64)
                sketch = np.zeros((n, SKETCH_WORDS), np.uint64)
                buckets = np.zeros((n, like.bands), np.int64)
                if len(full):
                    values = _min_max(shingles, firsts[full], permutations)
                    sums[0, full] = np.add.reduceat(mix(shingles), firsts[full])
                    sums[1, full] = np.add.reduceat(mix(~shingles), firsts[full])
                    place = np.repeat(np.arange(n), sizes) * SKETCH_WORDS + (shingles >> np.uint64(60)).astype(np.int64)
                    np.bitwise_xor.at(sketch.reshape(-1), place, np.uint64(1) << (shingles >> np.uint64(54) & np.uint64(63)))
                    keys = np.zeros((len(full), like.bands), np.uint64) + np.arange(like.bands, dtype=np.uint64)
                    for k in range(like.rows):
                        keys = mix(keys + values[:, k : like.bands * like.rows : like.rows])
                    buckets[full] = keys.view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(i, n),
                        pa.array(sizes.astype(np.int64)),
                        pa.array(sums[0].view(np.int64)),
                        pa.array(sums[1].view(np.int64)),
                        _lists(sketch.view(np.int64)),
                        _lists(buckets),
                    ],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "sketch", "buckets"],
                )

    schema = "doc_id long, n_shingles long, set_a long, set_b long, sketch array<long>, buckets array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(signed, schema)


def shingle_sets(docs: DataFrame, like: Likeness) -> DataFrame:
    """doc_id and `shingles`, the distinct shingle hashes of the whole text."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, shingles, firsts in _shingles(batch.column(1), like.shingle_words):
                lists = pa.ListArray.from_arrays(firsts.astype(np.int32), shingles.view(np.int64))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, len(lists)), lists], names=["doc_id", "shingles"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(listed, "doc_id long, shingles array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame, like: Likeness) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are alike enough."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    both = pairs.join(left, "a").join(right, "b").withColumn("common", F.size(F.array_intersect("of_a", "of_b")))
    union = F.size("of_a") + F.size("of_b") - F.col("common")
    return both.where(100 * F.col("common") >= like.percent * union).select("a", "b")


def _plausible(like: Likeness) -> Column:
    """False only where columns x and y (n_shingles, sketch) are of documents that can't be alike enough.

    Two sketches differ in at most as many bits as shingles are in one set alone, and their
    similarity limits that number.
    """
    differing = sum(F.bit_count(F.col("x.sketch")[k].bitwiseXOR(F.col("y.sketch")[k])) for k in range(SKETCH_WORDS))
    one, other = F.col("x.n_shingles"), F.col("y.n_shingles")
    return (
        (100 * one >= like.percent * other)
        & (100 * other >= like.percent * one)
        & ((100 + like.percent) * differing <= (100 - like.percent) * (one + other))
    )


def near_duplicate_groups(docs: DataFrame, like: Likeness = Likeness()) -> DataFrame:
    """Per row of `docs` (doc_id, text): n_shingles, component_id and kept.

    component_id is the smallest doc_id that links reach; the document that bears it is
    kept. Words are runs of anything but ASCII white space, with A-Z in lower case. A text
    of fewer words than a shingle is one shingle; a null text or one without words has none,
    and is linked with nothing. Other columns are ignored. Rows that repeat a doc_id count
    as one document. A row without a doc_id is a document of its own, with a null
    component_id, and kept.
    """
    use_checkpoints(docs.sparkSession)
    signed = signatures(docs, like).checkpoint()
    filled = signed.where("n_shingles > 0 and doc_id is not null")
    firsts = filled.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first_id"))
    single = filled.join(firsts.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id", "left_semi")

    keys = single.select("doc_id", F.explode("buckets").alias("bucket"))
    shared = keys.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = keys.join(shared, "bucket").checkpoint()
    mates = members.groupBy("doc_id").agg(F.sum("n").alias("mates"))
    known = single.select("doc_id", "n_shingles", "sketch").join(mates, "doc_id").checkpoint()
    members = members.select("bucket", "doc_id").join(known.select("doc_id", "mates"), "doc_id").checkpoint()
    sets = shingle_sets(docs.join(known.select("doc_id"), "doc_id", "left_semi"), like).dropDuplicates(["doc_id"]).checkpoint()

    centres = members.groupBy("bucket").agg(F.max_by("doc_id", F.struct("mates", F.negative("doc_id"))).alias("centre"))
    spokes = members.join(centres, "bucket").where("doc_id != centre").select(F.col("doc_id").alias("a"), F.col("centre").alias("b"))
    links = _confirmed(spokes.distinct(), sets, like)
    groups = connected_components(links)

    placed = members.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")
    )
    apart = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    placed = placed.join(apart.select("bucket"), "bucket", "left_semi").join(known.select("doc_id", "n_shingles", "sketch"), "doc_id").checkpoint()
    across = placed.alias("x").join(
        placed.alias("y"),
        (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.component") < F.col("y.component")) & _plausible(like),
    )
    pairs = across.select(
        F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"), F.col("x.component").alias("one"), F.col("y.component").alias("other")
    ).distinct().checkpoint()
    late = _confirmed(pairs.select("a", "b"), sets, like).join(pairs, ["a", "b"]).select(F.col("one").alias("a"), F.col("other").alias("b"))
    merged = connected_components(late.distinct())

    final = (
        firsts.join(groups, F.col("first_id") == F.col("id"), "left")
        .select("set_a", "set_b", F.coalesce("component", "first_id").alias("component"))
        .join(merged.select(F.col("id").alias("component"), F.col("component").alias("merged")), "component", "left")
        .select("set_a", "set_b", F.coalesce("merged", "component").alias("component_id"))
    )
    return (
        signed.select("doc_id", "n_shingles", "set_a", "set_b")
        .join(final, ["set_a", "set_b"], "left")
        .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
