"""Shared rides, revisions of daily figures and unusual hours against plain loops. Trips are made up unless read from a table."""

import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

from helpers import bag
from tripyard.operators.reports import daily_stats
from tripyard.operators.revisions import daily_stats_revisions
from tripyard.operators.shared_rides import shared_ride_potential, spread_over_areas
from tripyard.operators.unusual_hours import unusual_hours
from tripyard.operators.versions import current_trips, distinct_trips
from tripyard.schema import TRIP_SCHEMA
from tripyard.sources.tables import read_trips

LANDED = datetime(2025, 7, 1)


def km(lat1, lon1, lat2, lon2):
    a = math.sin(math.radians(lat2 - lat1) / 2) ** 2
    a += math.cos(math.radians(lat1)) * math.cos(math.radians(lat2)) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(a, 1)))


def made_up_trip(trip_id, at, points=(-74.0, 40.7, -73.9, 40.8)):
    return (trip_id, 1, at, None, 1, *points, "N", 600, "raw/a.csv", 1, LANDED)


def test_shared_rides_equal_comparing_all_pairs(spark):
    rng = random.Random(1)
    stands = [(-74.0, 40.7), (-73.99, 40.705), (179.999, 10.0), (-179.999, 10.0), (20.0, 89.99), (-160.0, 89.99)]

    def near(lon, lat):
        spread = 0.012 if lat < 80 else 0.004
        return lon + rng.uniform(-spread, spread), lat + rng.uniform(-spread, spread)

    rows = []
    for k in range(700):
        at = datetime(2025, 3, 1, 23, 40) + timedelta(seconds=rng.randrange(2400))
        rows.append(made_up_trip(f"t{k % 600}", at, (*near(*rng.choice(stands)), *near(*rng.choice(stands)))))
    rows += [made_up_trip(f"hot{k}", datetime(2025, 3, 3, 8, k % 3), (-74.0, 40.7, -73.9, 40.8)) for k in range(200)]
    rows += [made_up_trip("alone", datetime(2025, 3, 3, 9)), made_up_trip("alone", datetime(2025, 3, 3, 9, 1))]
    rows += [made_up_trip("x", None), made_up_trip("y", datetime(2025, 3, 5), (float("nan"), 1.0, 1.0, 1.0))]
    usable = [r for r in rows if r[2] and not any(map(math.isnan, r[5:9]))]

    def could_share(a, b):
        return (
            a[0] != b[0] and abs(a[2] - b[2]) <= timedelta(minutes=5)
            and km(a[6], a[5], b[6], b[5]) <= 1 and km(a[8], a[7], b[8], b[7]) <= 1
        )

    trips, shared = Counter(), Counter()
    for a in usable:
        trips[a[2].date()] += 1
        shared[a[2].date()] += any(could_share(a, b) for b in usable)
    assert 0 < shared[date(2025, 3, 1)] < trips[date(2025, 3, 1)]
    got = shared_ride_potential(spark.createDataFrame(rows + rows[:5], TRIP_SCHEMA)).collect()
    assert bag(got) == bag([(d, n, shared[d], shared[d] / n) for d, n in trips.items()])


def test_few_copies_of_trips_are_shuffled_to_find_partners(spark):
    at = "id * 7000000 at, -74 + id % 97 / 400 pickup_longitude, 40.6 + id % 89 / 400 pickup_latitude"
    points = spark.range(20_000).selectExpr("string(id) trip_id", *at.split(", "))
    spread = spread_over_areas(points, 300_000_000, 1.0)
    assert spread.where("home").count() == 20_000
    assert spread.count() < 2 * 20_000


def test_revisions_equal_recomputing_every_day(spark, data_root):
    trips = read_trips(spark, f"{data_root}/sf0.001")
    columns = ["source_file", "upload_id", "ingested_at", "vendor_id", "pickup_datetime", "trip_duration"]
    rows = trips.select(columns).collect()
    days = sorted({r.ingested_at.date() for r in rows})
    expected, before = {}, {}
    for day in days:
        landed = [r for r in rows if r.ingested_at.date() <= day]
        newest = defaultdict(tuple)
        for r in landed:
            newest[r.source_file] = max(newest[r.source_file], (r.ingested_at, r.upload_id))
        state = defaultdict(list)
        for r in landed:
            if r.vendor_id == 1 and r.upload_id == newest[r.source_file][1]:
                state[r.pickup_datetime and r.pickup_datetime.date()].append(r)
        for at in state.keys() | before.keys():
            old, new = before.get(at, []), state.get(at, [])
            if Counter(old) != Counter(new):
                known = [r.trip_duration for r in new if r.trip_duration is not None]
                expected[day, at] = (len(new), statistics.fmean(known) if known else None, len(old))
        before = state
    got = daily_stats_revisions(trips).collect()
    assert bag([(r[0], r[1], r[2], r[3], r[5]) for r in got]) == bag([(*k, *v) for k, v in expected.items()])
    assert any(r.previous_trips for r in got)
    newest = {r.pickup_date: r for r in sorted(got, key=lambda r: r.published_date)}
    assert bag([r[1:5] for r in newest.values() if r.total_trips]) == bag(daily_stats(current_trips(trips)).collect())


def test_unusual_hours_equal_a_plain_loop(spark, data_root):
    trips = read_trips(spark, f"{data_root}/sf0.001")
    hour, week = timedelta(hours=1), timedelta(weeks=1)
    begin, end = datetime(2025, 1, 1), datetime(2025, 7, 1)
    pickups = dict.fromkeys((begin + k * hour for k in range((end - begin) // hour)), 0)
    for r in distinct_trips(trips).select("pickup_datetime").collect():
        at = r[0] and r[0].replace(minute=0, second=0, microsecond=0)
        if at in pickups:
            pickups[at] += 1
    usual = {h: statistics.median([pickups[h + k * week] for k in range(-4, 5) if k and h + k * week in pickups]) for h in pickups}
    spread = {t: max(1, statistics.median([abs(n - usual[h]) for h, n in pickups.items() if h.hour == t])) for t in range(24)}
    expected = [(h, n, usual[h], spread[h.hour]) for h, n in pickups.items() if abs(n - usual[h]) > 2 * spread[h.hour]]
    assert expected
    assert bag(unusual_hours(trips, times=2).collect()) == bag([(h, n, float(u), float(s)) for h, n, u, s in expected])


def test_only_a_surge_in_a_steady_history_is_unusual(spark):
    start = datetime(2025, 1, 6)
    rows = [made_up_trip(f"{w}-{h}-{k}", start + timedelta(weeks=w, hours=h)) for w in range(6) for h in (8, 30) for k in range(3)]
    period = (start.date(), date(2025, 2, 16))
    assert unusual_hours(spark.createDataFrame(rows, TRIP_SCHEMA), period).collect() == []
    surge = [made_up_trip(f"more{k}", datetime(2025, 1, 20, 8, 30)) for k in range(6)]
    assert [tuple(r) for r in unusual_hours(spark.createDataFrame(rows + surge, TRIP_SCHEMA), period).collect()] == [(datetime(2025, 1, 20, 8), 9, 3.0, 1.0)]
