"""Results do not depend on the session's time zone, on how a table is stored, or on one odd file."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripyard.functions.time import elapsed_seconds, hour_start
from tripyard.operators.forecast import hourly_demand_forecast
from tripyard.plans import reports, streams
from tripyard.sources.raw_csv import parse_trip_lines
from tripyard.sources.tables import read_trips

HEADER = (
    "id,vendor_id,pickup_datetime,dropoff_datetime,passenger_count,pickup_longitude,pickup_latitude,"
    "dropoff_longitude,dropoff_latitude,store_and_fwd_flag,trip_duration"
)


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_wall_clock_times_ignore_the_session_zone(new_york):
    row = new_york.sql("SELECT timestamp_ntz'2025-03-09 01:50:00.5' AS a, timestamp_ntz'2025-03-09 02:30:00' AS b")
    got = row.select(elapsed_seconds("a", "b").alias("s"), hour_start("b").alias("h")).first()
    assert (got.s, got.h) == (2399.5, dt.datetime(2025, 3, 9, 2))


def test_streams_read_a_table_stored_as_a_folder(spark, data_root, tmp_path):
    read_trips(spark, f"{data_root}/sf0.001").repartition(3).write.parquet(f"{tmp_path}/taxi_trips.parquet")
    want = {tuple(r)[:2] for r in reports.daily_stats(spark, str(tmp_path)).collect()}
    assert want and {tuple(r)[:2] for r in streams.streaming_daily_stats(spark, str(tmp_path)).collect()} == want


def test_repeated_extra_header_names_do_not_stop_other_files(spark):
    """Both files are made up for the test; the first header ends in two nameless columns."""
    at = dt.datetime(2025, 1, 2)
    line = "t{},1,2025-01-01 10:00:00,2025-01-01 10:10:00,1,-73.9,40.7,-73.8,40.8,N,600"
    rows = [("raw/a.csv", 1, at, 1, HEADER + ",,"), ("raw/a.csv", 1, at, 2, line.format(1) + ",x,y")]
    rows += [("raw/b.csv", 2, at, 1, HEADER), ("raw/b.csv", 2, at, 2, line.format(2))]
    lines = spark.createDataFrame(rows, "object_key string, upload_id long, uploaded_at timestamp, line_no int, line string")
    got = {r.upload_id: r.extra_columns for r in parse_trip_lines(lines, keep_extra=True).collect()}
    assert got == {1: '{"":"x","#13":"y"}', 2: None}


@pytest.mark.parametrize("stray", [[], ["2031-05-05 10:00:00"]])
def test_a_short_history_forecasts_its_own_level(spark, stray):
    """Two weeks of ten pickups an hour, made up for the test, and perhaps one far-off date."""
    hours = spark.range(14 * 24 * 10).select(
        (F.lit("2025-01-01").cast("timestamp_ntz") + F.make_dt_interval(hours=F.floor(F.col("id") / 10).cast("int"))).alias("pickup_datetime")
    )
    for day in stray:
        hours = hours.union(spark.range(1).select(F.lit(day).cast("timestamp_ntz")))
    got = hourly_demand_forecast(hours).agg(F.sum("predicted_trips"), F.min("forecast_hour")).first()
    assert got[0] == pytest.approx(7 * 240) and got[1] == dt.datetime(2025, 1, 15)
