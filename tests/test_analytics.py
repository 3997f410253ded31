"""Approximate aggregates within their error bounds; clustering and model against brute force and baseline."""

import math
import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tripyard.functions.distance import all_finite
from tripyard.functions.time import pickup_date, pickup_hour
from tripyard.operators import approx, clustering, forecast, model, versions
from tripyard.sources.tables import read_trips


@pytest.fixture(scope="module")
def trips(spark, data_root):
    return read_trips(spark, os.path.join(data_root, "sf0.01"))


def test_distinct_points_daily_within_bounds(trips):
    t = trips.where(F.col("pickup_datetime").isNotNull() & all_finite("pickup_longitude", "pickup_latitude"))
    exact = {
        r.d: (r.n, r.k)
        for r in t.groupBy(pickup_date().alias("d"))
        .agg(F.count("*").alias("n"), F.count_distinct("pickup_longitude", "pickup_latitude").alias("k"))
        .collect()
    }
    got = {r.pickup_date: (r.trips, r.distinct_points) for r in approx.approx_distinct_pickup_points_daily(trips).collect()}
    assert set(got) == set(exact)
    for d, (n, k) in exact.items():
        assert got[d][0] == n
        est = got[d][1]
        assert est == k if k < 100 else abs(est - k) <= 0.05 * k


def test_distinct_trip_ids_within_two_percent(trips):
    r = approx.approx_distinct_trips(trips).first()
    assert r.total_rows == trips.count()
    exact = trips.select("trip_id").distinct().count()
    assert abs(r.distinct_trip_ids - exact) <= 0.02 * exact


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    if n < 100:
        target = next(v for v in values if sum(1 for x in values if x <= v) >= q * n)
        return got == target
    lo = sum(1 for x in values if x < got)
    hi = sum(1 for x in values if x <= got)
    return lo <= q * n + 0.01 * n and hi >= q * n - 0.01 * n


def test_duration_quantiles_within_rank_error(trips):
    rows = trips.where(F.col("pickup_datetime").isNotNull() & F.col("trip_duration").isNotNull()).select(
        pickup_hour().alias("h"), "trip_duration"
    ).collect()
    by_hour = {}
    for r in rows:
        by_hour.setdefault(r.h, []).append(r.trip_duration)
    for r in approx.approx_duration_quantiles_by_hour(trips).collect():
        vals = by_hour[r.pickup_hour]
        assert r.trips == len(vals)
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert _rank_ok(vals, q, v), (r.pickup_hour, q, v)


def test_heavy_hitters_within_bounds(trips):
    t = trips.where(all_finite("pickup_longitude", "pickup_latitude"))
    n = t.count()
    exact = {(r[0] + 0.0, r[1] + 0.0): r[2] for r in t.groupBy("pickup_longitude", "pickup_latitude").count().collect()}
    got = {(r[0] + 0.0, r[1] + 0.0): r[2] for r in approx.approx_top_pickup_locations(trips).collect()}
    for p, c in exact.items():
        if c >= 0.002 * n:
            assert p in got
    for p, c in got.items():
        assert exact[p] >= 0.0005 * n
        assert abs(c - exact[p]) <= 0.0005 * n


def test_speed_percentiles_within_rank_error(trips):
    from tripyard.operators.outliers import trip_speed

    speeds = {}
    for r in trip_speed(trips).where(F.col("speed_kmh").isNotNull()).collect():
        speeds.setdefault(r.vendor_id, []).append(r.speed_kmh)
    for r in approx.approx_speed_percentiles_by_vendor(trips).collect():
        vals = speeds[r.vendor_id]
        assert r.trips == len(vals)
        assert _rank_ok(vals, 0.5, r.p50_kmh) and _rank_ok(vals, 0.9, r.p90_kmh)


def _lloyd(points, weights, k=20, rounds=50):
    order = sorted(range(len(points)), key=lambda i: (-weights[i], points[i][0], points[i][1]))[:k]
    centres = points[order].copy()
    prev = None
    for _ in range(rounds):
        d = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        assign = d.argmin(axis=1)
        new = centres.copy()
        for c in range(len(centres)):
            m = assign == c
            if m.any():
                new[c] = (points[m] * weights[m, None]).sum(axis=0) / weights[m].sum()
        if prev is not None and (assign == prev).all():
            break
        prev, centres = assign, new
    counts = np.bincount(assign, weights=weights, minlength=len(centres))
    return centres, counts


def test_clusters_match_brute_force(spark, data_root):
    path = os.path.join(data_root, "sf0.001", "taxi_trips.parquet")
    trips = read_trips(spark, os.path.join(data_root, "sf0.001"))
    got = sorted(clustering.pickup_hotspot_clusters(trips).collect())
    t = pq.read_table(path).to_pandas()
    t = t[np.isfinite(t.pickup_longitude) & np.isfinite(t.pickup_latitude)]
    t = t[~((t.pickup_longitude == 0) & (t.pickup_latitude == 0))]
    g = t.groupby(["pickup_longitude", "pickup_latitude"]).size().reset_index()
    centres, counts = _lloyd(g[["pickup_longitude", "pickup_latitude"]].to_numpy(), g[0].to_numpy().astype(float))
    assert len(got) == len(centres)
    for r, c, n in zip(got, centres, counts):
        assert r.center_longitude == pytest.approx(c[0], abs=1e-9)
        assert r.center_latitude == pytest.approx(c[1], abs=1e-9)
        assert r.trips == int(n)


def test_duration_model_beats_hour_median_baseline(spark, data_root, tmp_path):
    import datetime as dt

    trips = versions.current_trips(read_trips(spark, os.path.join(data_root, "sf0.01")))
    preds = model.trip_duration_model(trips, str(tmp_path / "model"))
    train, test = model.split_by_date(trips, dt.date(2025, 6, 1))
    assert preds.count() == test.count()
    assert preds.where(F.col("predicted_duration").isNull() | (F.col("predicted_duration") <= 0)).count() == 0
    medians = train.groupBy(pickup_hour().alias("h")).agg(F.percentile("trip_duration", 0.5).alias("m"))
    base = test.withColumn("h", pickup_hour()).join(medians, "h", "left").select(
        "trip_id", "upload_id", F.coalesce("m", F.lit(600.0)).alias("predicted_duration")
    )
    actual = test.select("trip_id", "upload_id", "trip_duration").distinct()
    ours = model.rmsle(preds.distinct(), actual)
    baseline = model.rmsle(base.distinct(), actual)
    assert ours <= 0.8 * baseline, (ours, baseline)
    assert os.path.isdir(tmp_path / "model")


def test_forecast_covers_next_week(spark, data_root):
    trips = read_trips(spark, os.path.join(data_root, "sf0.01"))
    f = forecast.hourly_demand_forecast(trips).collect()
    assert len(f) == 7 * 24
    assert all(r.predicted_trips >= 0 and not math.isnan(r.predicted_trips) for r in f)
    last = trips.agg(F.max("pickup_datetime")).first()[0]
    assert min(r.forecast_hour for r in f).date() > last.date()


def test_forecast_backtest_beats_flat_mean(spark, data_root):
    """Forecast the week after a cut-off from earlier trips; compare with what happened."""
    import datetime as dt

    from tripyard.functions.time import hour_start

    trips = versions.current_trips(read_trips(spark, os.path.join(data_root, "sf0.1")))
    cut = dt.datetime(2025, 6, 1)
    history = trips.where(F.col("pickup_datetime") < F.lit(cut).cast("timestamp_ntz"))
    fc = {r.forecast_hour: r.predicted_trips for r in forecast.hourly_demand_forecast(history).collect()}
    start = min(fc)
    end = start + dt.timedelta(days=7)
    actual_rows = (
        trips.where(
            (F.col("pickup_datetime") >= F.lit(start).cast("timestamp_ntz"))
            & (F.col("pickup_datetime") < F.lit(end).cast("timestamp_ntz"))
        )
        .groupBy(hour_start().alias("h"))
        .count()
        .collect()
    )
    actual = {r.h: r["count"] for r in actual_rows}
    hours = sorted(fc)
    # A flat forecast from the same history: its mean hourly volume.
    flat = sum(fc.values()) / len(hours)
    ours = sum(abs(fc[h] - actual.get(h, 0)) for h in hours) / len(hours)
    naive = sum(abs(flat - actual.get(h, 0)) for h in hours) / len(hours)
    assert ours < naive, (ours, naive)


def test_forecast_matches_brute_force_formula(spark, data_root):
    import datetime as dt

    import pandas as pd

    trips = read_trips(spark, os.path.join(data_root, "sf0.01"))
    got = {r.forecast_hour: r.predicted_trips for r in forecast.hourly_demand_forecast(trips, 7, 8).collect()}
    pdf = pq.read_table(os.path.join(data_root, "sf0.01", "taxi_trips.parquet"), columns=["pickup_datetime"]).to_pandas()
    ts = pd.to_datetime(pdf.pickup_datetime.dropna())
    end = pd.Timestamp(ts.max().date()) + pd.Timedelta(days=1)
    window = ts[(ts >= end - pd.Timedelta(weeks=8)) & (ts < end)]
    per_hour = window.dt.hour.value_counts() / (7 * 8)
    for h in range(7 * 24):
        at = (end + pd.Timedelta(hours=h)).to_pydatetime()
        assert got[at] == pytest.approx(per_hour.get(at.hour, 0.0), rel=1e-12)
    assert min(got) == end.to_pydatetime() and isinstance(min(got), dt.datetime)


def test_training_trips_of_one_file_are_spread_over_even_parts(spark):
    parts = model.in_even_parts(spark.range(5000).coalesce(1), rows=100).groupBy(F.spark_partition_id()).count().collect()
    assert len(parts) >= 50 and max(r["count"] for r in parts) <= 200
