"""Fleet utilisation and slow trips against plain loops over the same rows."""

import statistics
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tripyard.functions.distance import all_finite
from tripyard.operators.utilisation import slow_for_route, trips_under_way_by_hour
from tripyard.operators.versions import distinct_trips
from tripyard.plans import reports
from tripyard.sources.tables import read_trips

HOUR = timedelta(hours=1)


@pytest.fixture(scope="module")
def trips(spark, data_root):
    return read_trips(spark, f"{data_root}/sf0.001")


def test_trips_under_way(trips):
    changes, length = defaultdict(Counter), Counter()
    for r in distinct_trips(trips).collect():
        begin, end = r.pickup_datetime, r.dropoff_datetime
        if begin and end and timedelta(0) < end - begin <= 24 * HOUR:
            hour = begin.replace(minute=0, second=0, microsecond=0)
            while hour < end:
                start, stop = max(begin, hour), min(end, hour + HOUR)
                changes[hour][start] += 1
                changes[hour][stop] -= 1
                length[hour] += (stop - start) / HOUR
                hour += HOUR
    want = {}
    for hour, moments in changes.items():
        now = most = 0
        for at in sorted(moments):
            now += moments[at]
            most = max(most, now)
        want[hour] = (most, pytest.approx(length[hour]))
    assert {r.hour_start: (r.peak_trips, r.mean_trips) for r in trips_under_way_by_hour(trips).collect()} == want


def test_slow_for_route(trips, spark, data_root):
    ends = ["pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]
    rows = distinct_trips(trips).where(all_finite(*ends)).where("trip_duration > 0").selectExpr("*", *[f"floor({c} * 100) as c{k}" for k, c in enumerate(ends)]).collect()
    routes = defaultdict(list)
    for r in rows:
        routes[r.c0, r.c1, r.c2, r.c3].append(r.trip_duration)
    least = 3
    want = Counter()
    for r in rows:
        times = routes[r.c0, r.c1, r.c2, r.c3]
        if len(times) >= least and r.trip_duration > 2 * statistics.median(times):
            want[r.trip_id, r.trip_duration, len(times), statistics.median(times)] += 1
    got = Counter((r.trip_id, r.trip_duration, r.route_trips, r.typical_seconds) for r in slow_for_route(trips, least_trips=least).collect())
    assert got == want
    assert reports.slow_for_route(spark, f"{data_root}/sf0.001").columns[-1] == "times_typical"
