"""Batch jobs: processed-zone round trips, per-file replacement, result tables, catalog."""

import datetime as dt
import os

from pyspark.sql import functions as F

from helpers import bag
from tripyard.operators import versions
from tripyard.plans import batch_jobs, jobs
from tripyard.sources import raw_csv
from tripyard.sources.tables import read_csv_lines, read_trips


def test_reprocess_query_equals_enrichment(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    a = batch_jobs.reprocess_corrected_file(spark, data_dir).drop("upload_id")
    b = batch_jobs.distance_enrichment_job(spark, data_dir)
    assert bag(a.collect()) == bag(b.collect())


def test_missing_required_column_raises_before_writing(spark, data_root, tmp_path):
    import pytest

    trips = read_trips(spark, os.path.join(data_root, "sf0.001")).drop("trip_duration")
    with pytest.raises(ValueError):
        jobs.run_aggregations(trips, str(tmp_path))
    assert not os.path.exists(tmp_path / "aggregations")


def test_result_catalog_registers_and_replaces(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    first = {r.table_name: (r.column_count, r.row_count) for r in batch_jobs.result_catalog(spark, data_dir, "cat_test").collect()}
    again = {r.table_name: (r.column_count, r.row_count) for r in batch_jobs.result_catalog(spark, data_dir, "cat_test").collect()}
    assert first == again
    assert {name: columns for name, (columns, _) in first.items()} == {
        "daily_stats": 4,
        "hourly_stats": 5,
        "top_pickup_locations": 3,
        "top_dropoff_locations": 3,
        "busiest_hours": 2,
        "slow_trips": 4,
        "high_ratio_routes": 17,
        "by_passenger_count": 4,
        "vendor_performance": 5,
    }
    assert spark.sql("SELECT count(*) FROM cat_test.daily_stats").first()[0] == first["daily_stats"][1]


def test_sql_over_results_saves_headed_csv(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    answer = batch_jobs.sql_over_results(spark, data_dir)
    trips = versions.current_trips(read_trips(spark, data_dir))
    by_hour = trips.groupBy(F.hour("pickup_datetime").alias("hour")).agg(F.count("*").alias("n"), F.count_if(F.col("vendor_id") == 1).alias("one"))
    number = lambda value: int(value) if value is not None else None
    got = {number(r.pickup_hour): (int(r.all_trips), number(r.vendor1_trips) or 0) for r in answer.collect()}
    assert got == {r.hour: (r.n, r.one) for r in by_hour.collect()}
    header = spark.read.text(answer.inputFiles()[0]).first()[0]
    assert header.replace('"', "").split(",") == ["pickup_hour", "all_trips", "vendor1_trips", "vendor1_share"]


def test_end_to_end_refresh_row_counts(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    counts = {r.table_name: r.row_count for r in batch_jobs.end_to_end_refresh(spark, data_dir).collect()}
    trips = jobs.as_trips(batch_jobs.distance_enrichment_job(spark, data_dir)).drop("haversine_distance", "manhattan_distance")
    expected = {**jobs.aggregation_tables(trips), **jobs.analysis_tables(trips)}
    assert counts == {name: table.count() for name, table in expected.items()}


def test_inferred_scan_reads_every_current_file(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    df = batch_jobs.csv_scan_inferred(spark, data_dir)
    lines = read_csv_lines(spark, data_dir)
    cur = raw_csv.current_raw_uploads(lines)
    data_lines = (
        lines.join(cur, ["object_key", "upload_id"], "left_semi")
        .dropDuplicates(["upload_id", "line_no"])
        .where((F.col("line_no") > 1) & (F.trim(F.regexp_replace("line", "\r$", "")) != ""))
        .count()
    )
    assert df.count() == data_lines
