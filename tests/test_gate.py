"""The quality gate on made-up uploads."""

from datetime import datetime, timedelta

from tripyard.plans.gate import publish_passing_uploads
from tripyard.schema import TRIP_SCHEMA

AT = datetime(2025, 3, 1, 8)


def upload(name, upload_id, good, bad):
    end, landed = AT + timedelta(seconds=600), AT + timedelta(days=upload_id)
    return [
        (f"{name}{k}", 1, AT, end, 1, -74.0, 40.7, -73.9, 40.8, "N", 600 if k < good else -5, name, upload_id, landed) for k in range(good + bad)
    ]


def test_bad_corrections_are_held_back(spark, tmp_path):
    uploads = [("a", 1, 4, 0), ("a", 2, 3, 2), ("a", 3, 1, 1), ("b", 4, 0, 2), ("c", 5, 1, 1), ("c", 6, 3, 1)]
    trips = spark.createDataFrame([row for u in uploads for row in upload(*u)], TRIP_SCHEMA)
    judged = publish_passing_uploads(trips, str(tmp_path), 0.25)
    assert sorted(map(tuple, judged.collect())) == [("a", 3, 0.5, 1, 4, 2), ("b", 4, 1.0, None, 0, 1), ("c", 6, 0.25, 6, 4, 0)]
    assert spark.read.parquet(f"{tmp_path}/aggregations/daily_stats").first()["total_trips"] == 8
    held = spark.read.parquet(f"{tmp_path}/held_back").select("upload_id").distinct().collect()
    assert sorted(r[0] for r in held) == [2, 3, 4]
