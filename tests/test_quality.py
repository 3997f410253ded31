"""Quality checks and the quarantine split on small made-up trips (not real data)."""

import datetime as dt

from tripyard.operators import quality
from tripyard.schema import TRIP_SCHEMA

AT = dt.datetime(2025, 3, 2, tzinfo=dt.timezone.utc)
P = dt.datetime(2025, 3, 1, 8, 0)


def trip(tid, vendor=1, pickup=P, dropoff=P + dt.timedelta(seconds=600), lon=-74.0, lat=40.7, duration=600):
    return (tid, vendor, pickup, dropoff, 1, lon, lat, -73.9, 40.8, "N", duration, "f.csv", 1, AT)


def test_quality_counts_and_quarantine(spark, tmp_path):
    rows = [
        trip("ok"),
        trip("ok"),  # an exact repeat
        trip("novendor", vendor=None),
        trip("notime", pickup=None),
        trip("nan", lon=float("nan")),
        trip("zero", duration=0, dropoff=P),
        trip("neg", duration=-5, dropoff=P),
        trip("mismatch", duration=100),
        trip("nodur", duration=None),
        trip("still", lon=-73.9, lat=40.8),
    ]
    df = spark.createDataFrame(rows, TRIP_SCHEMA)
    report = {r.check: (r.failing_rows, r.total_rows) for r in quality.trip_quality_report(df).collect()}
    assert report == {
        "missing_vendor": (1, 10),
        "missing_pickup_time": (1, 10),
        "missing_coordinate": (1, 10),
        "zero_distance": (1, 10),
        "missing_duration": (1, 10),
        "zero_duration": (1, 10),
        "negative_duration": (1, 10),
        "duration_mismatch": (2, 10),
        "repeated_row": (1, 10),
    }
    upload = quality.trip_quality_by_file(df).collect()
    assert [(r.total_rows, r.repeated_row, r.rows_with_issue, r.is_current) for r in upload] == [(10, 1, 9, True)]
    bad = quality.quarantine_invalid_trips(df, str(tmp_path / "clean"), str(tmp_path / "bad"))
    reasons = {r.trip_id: r.reasons for r in bad.collect()}
    assert reasons == {
        "novendor": ["missing_vendor"],
        "notime": ["missing_pickup_time"],
        "nan": ["missing_coordinate"],
        "zero": ["bad_duration"],
        "neg": ["bad_duration"],
        "nodur": ["bad_duration"],
    }
    clean = spark.read.parquet(str(tmp_path / "clean"))
    assert clean.count() + bad.count() == df.count()
    assert clean.columns == df.columns
