"""Pickup hotspot clusters by iterated nearest-centre assignment (Lloyd's algorithm).

Trips are first reduced to distinct exact points with their trip counts
(a partial aggregate, so a stand repeated millions of times becomes one
weighted point). Each round is one pass over those points: every task takes
its points in Arrow batches, assigns each to the centre with the least squared
degree distance (ties to the lower id) with NumPy, and emits at most k rows of
partial sums; weighted means of the summed rows give the new centres. Only the
k centres travel to the tasks and back. The points are persisted for the
rounds and released after.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions.distance import all_finite

# Tasks receive this module's functions by value, so Python workers need not
# have the package installed or on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def weighted_points(trips: DataFrame) -> DataFrame:
    """Distinct usable pickup points with their trip counts: (x, y, w)."""
    t = trips.where(all_finite("pickup_longitude", "pickup_latitude"))
    t = t.where(~((F.col("pickup_longitude") == 0) & (F.col("pickup_latitude") == 0)))
    return t.groupBy(F.col("pickup_longitude").alias("x"), F.col("pickup_latitude").alias("y")).agg(
        F.count("*").alias("w")
    )


_ROUND_SCHEMA = "c int, n double, sx double, sy double, changed long"


def _partition_round(batches, centres, previous):
    """Per-partition sums of one Lloyd round, computed with NumPy over Arrow batches.

    Emits one row per cluster touched in the partition: weight, weighted
    coordinate sums, and how many points changed cluster since the previous
    centres (ties go to the lower id, as argmin picks the first minimum).
    """
    cx = np.array([c[0] for c in centres])
    cy = np.array([c[1] for c in centres])
    px = np.array([c[0] for c in previous]) if previous is not None else None
    py = np.array([c[1] for c in previous]) if previous is not None else None
    k = len(centres)
    n, sx, sy, changed = np.zeros(k), np.zeros(k), np.zeros(k), np.zeros(k, dtype=np.int64)
    for pdf in batches:
        if pdf.empty:
            continue
        x, y, w = pdf["x"].to_numpy(), pdf["y"].to_numpy(), pdf["w"].to_numpy().astype(float)
        c = ((x[:, None] - cx[None, :]) ** 2 + (y[:, None] - cy[None, :]) ** 2).argmin(axis=1)
        n += np.bincount(c, weights=w, minlength=k)
        sx += np.bincount(c, weights=x * w, minlength=k)
        sy += np.bincount(c, weights=y * w, minlength=k)
        if px is not None:
            p = ((x[:, None] - px[None, :]) ** 2 + (y[:, None] - py[None, :]) ** 2).argmin(axis=1)
            changed += np.bincount(c, weights=(c != p), minlength=k).astype(np.int64)
    touched = n > 0
    yield pd.DataFrame(
        {
            "c": (np.arange(k) + 1)[touched].astype("int32"),
            "n": n[touched],
            "sx": sx[touched],
            "sy": sy[touched],
            "changed": changed[touched],
        }
    )


def _round_stats(points: DataFrame, centres, previous) -> dict:
    """One pass over the points: per-cluster weight and weighted sums, and points that changed cluster.

    Each task reduces its points to at most k rows; the final sum over clusters
    is a tiny aggregate.
    """
    part = points.mapInPandas(lambda it: _partition_round(it, centres, previous), _ROUND_SCHEMA)
    rows = part.groupBy("c").agg(F.sum("n").alias("n"), F.sum("sx").alias("sx"), F.sum("sy").alias("sy"), F.sum("changed").alias("changed")).collect()
    stats = {"changed": sum(r["changed"] for r in rows)}
    for i in range(len(centres)):
        stats[f"n{i}"] = stats[f"sx{i}"] = stats[f"sy{i}"] = None
    for r in rows:
        i = r["c"] - 1
        stats[f"n{i}"], stats[f"sx{i}"], stats[f"sy{i}"] = int(round(r["n"])), r["sx"], r["sy"]
    return stats


def pickup_hotspot_clusters(trips: DataFrame, k: int = 20, max_rounds: int = 50) -> DataFrame:
    """k clusters of pickup points seeded with the k busiest exact points."""
    spark = trips.sparkSession
    points = weighted_points(trips).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        seeds = points.orderBy(F.col("w").desc(), F.col("x").asc(), F.col("y").asc()).limit(k).collect()
        centres = [(r["x"], r["y"]) for r in seeds]
        if not centres:
            return spark.createDataFrame(
                [], "cluster_id int, center_longitude double, center_latitude double, trips bigint"
            )
        previous = None
        counts = {}
        for _ in range(max_rounds):
            stats = _round_stats(points, centres, previous)
            counts = {i + 1: stats[f"n{i}"] or 0 for i in range(len(centres))}
            moved = [
                (stats[f"sx{i}"] / stats[f"n{i}"], stats[f"sy{i}"] / stats[f"n{i}"]) if stats[f"n{i}"] else centres[i]
                for i in range(len(centres))
            ]
            if previous is not None and stats["changed"] == 0:
                break
            previous, centres = centres, moved
        rows = [(i + 1, float(cx), float(cy), int(counts.get(i + 1, 0))) for i, (cx, cy) in enumerate(centres)]
        return spark.createDataFrame(
            rows, "cluster_id int, center_longitude double, center_latitude double, trips bigint"
        )
    finally:
        points.unpersist()
