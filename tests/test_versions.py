"""Upload-version semantics on small made-up trips (not real data)."""

import datetime as dt

import pytest

from helpers import bag
from tripyard.operators import versions
from tripyard.schema import TRIP_SCHEMA

T1 = dt.datetime(2025, 3, 1, 10, 0, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2025, 3, 2, 10, 0, tzinfo=dt.timezone.utc)
P = dt.datetime(2025, 3, 1, 8, 0)
NAN = float("nan")


def trip(tid, file, upload, at, duration=600, lon=-74.0, vendor=1):
    return (tid, vendor, P, None, 1, lon, 40.7, -73.9, 40.8, "N", duration, file, upload, at)


@pytest.fixture(scope="module")
def trips(spark):
    rows = [
        # File a: upload 1 (3 rows, one repeated) replaced by upload 2 (1 row), same file.
        trip("x1", "a.csv", 1, T1),
        trip("x1", "a.csv", 1, T1),
        trip("x2", "a.csv", 1, T1),
        trip("x1", "a.csv", 2, T2, duration=700),
        # File b: two uploads with the same ingest time; the greater upload_id wins.
        trip("y1", "b.csv", 3, T1),
        trip("y1", "b.csv", 4, T1, lon=NAN),
        trip("y1", "b.csv", 4, T1, lon=NAN),
        # File c carries x2 again in a newer upload; it wins for that trip id.
        trip("x2", "c.csv", 5, T2, vendor=None),
    ]
    return spark.createDataFrame(rows, TRIP_SCHEMA)


def test_current_trips_take_newest_upload_per_file(trips):
    got = versions.current_trips(trips).select("source_file", "upload_id").collect()
    assert sorted((r[0], r[1]) for r in got) == [("a.csv", 2), ("b.csv", 4), ("b.csv", 4), ("c.csv", 5)]


def test_distinct_trips_collapse_nan_copies(trips):
    got = versions.distinct_trips(trips).collect()
    assert len(got) == 3


def test_upsert_takes_newest_upload_per_trip_across_files(trips):
    got = {(r.trip_id, r.upload_id) for r in versions.trip_upsert_by_id(trips).collect()}
    assert got == {("x1", 2), ("x2", 5), ("y1", 4)}


def test_duplicate_delivery_report(trips):
    got = {r.source_file: tuple(r)[1:] for r in versions.duplicate_delivery_report(trips).collect()}
    assert got["a.csv"] == (2, 4, 3, 1, 2, 1)
    assert got["b.csv"] == (2, 3, 2, 1, 4, 2)


def test_conflicting_versions_name_changed_columns(trips):
    got = {r.trip_id: (r.versions, r.uploads, r.changed_columns) for r in versions.conflicting_trip_versions(trips).collect()}
    assert got["x1"] == (2, 2, ["trip_duration"])
    assert got["x2"] == (2, 2, ["vendor_id"])
    assert got["y1"] == (2, 2, ["pickup_longitude"])


def test_current_trips_keep_every_file(trips):
    files_in = {r[0] for r in trips.select("source_file").distinct().collect()}
    files_out = {r[0] for r in versions.current_trips(trips).select("source_file").distinct().collect()}
    assert files_in == files_out
    assert bag(versions.distinct_trips(versions.distinct_trips(trips)).collect()) == bag(
        versions.distinct_trips(trips).collect()
    )
