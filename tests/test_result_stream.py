"""Result tables kept current over a stream, against the batch job over the same rows."""

from datetime import datetime, timedelta

from helpers import bag
from tripyard.operators.versions import current_trips
from tripyard.plans.jobs import aggregation_tables
from tripyard.schema import TRIP_SCHEMA
from tripyard.streaming import results


def upload(name, upload_id, points, at=datetime(2025, 3, 1, 8)):
    """An upload of made-up trips, given as (longitude, number of trips)."""
    landed = datetime(2025, 4, 1) + timedelta(hours=upload_id)
    return [
        (f"{name}{k}", 1 + (lon == 9.0), at + timedelta(hours=upload_id % 3), None, 1, lon, 40.1, -73.9, None, "N", 60 * upload_id, name, upload_id, landed)
        for lon, n in points
        for k in range(n)
    ]


def test_every_batch_equals_a_batch_run_so_far(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(results, "TOP_POINTS", 3)
    arrivals = [
        upload("a", 1, [(1.0, 5), (2.0, 4), (3.0, 3), (4.0, 2)]) + upload("b", 2, [(1.0, 1), (5.0, 2)]),
        # A correction takes a's trips back, so that a point returns to the top; half of it comes later.
        upload("a", 7, [(4.0, 1)]) + upload("c", 3, [(None, 2), (float("nan"), 2)]),
        upload("a", 7, [(2.0, 2)]) + upload("a", 4, [(8.0, 50)]),
        upload("b", 9, [(9.0, 3)]),
    ]
    landing, out, checkpoint = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for rows in arrivals:
        spark.createDataFrame(rows, TRIP_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(TRIP_SCHEMA).parquet(landing)
        results.stream_result_tables(stream, out, checkpoint, buckets=4).awaitTermination()
        expected = aggregation_tables(current_trips(spark.read.schema(TRIP_SCHEMA).parquet(landing)))
        for name, table in expected.items():
            got = spark.read.parquet(f"{out}/aggregations/{name}").select(table.columns)
            assert bag(got.collect()) == bag(table.limit(3).collect() if name.startswith("top") else table.collect()), name
