"""How many trips could have shared a vehicle: a similarity join in space and time that lists no pairs.

Trips are shuffled once, by time slot and wide pickup area, with copies for those areas and slots that
they can reach; few trips stand so near an edge. Each task then looks for partners within its areas.
Of trips in one small cell, the first and the last are tried first, so at a busy stand nothing
more is compared. The rest are looked up in cells around both ends and in a window of time.
Places are points on a sphere in three coordinates, so cells are alike at every latitude.
"""

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.functions.distance import EARTH_RADIUS_KM, all_finite
from tripyard.functions.time import MICROS_PER_DAY, wall_micros
from tripyard.operators.versions import distinct_trips
from tripyard.schema import COORDINATE_COLUMNS

# Areas and slots are this many times as wide as the limits: wider ones mean fewer copies of a trip, but more trips at once.
AREA, SLOT = 32, 6
ROWS_AT_ONCE = 100_000
PAIRS_AT_ONCE = 1_000_000
MIX = np.random.default_rng(1).integers(1, 1 << 62, 7) * 2 + 1


def _on_sphere(end: str) -> list[Column]:
    lat, lon = F.radians(f"{end}_latitude"), F.radians(f"{end}_longitude")
    return [place * EARTH_RADIUS_KM for place in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by their first column, many at a time, without splitting those of one value."""
    held, last = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        groups = batch.column(0).to_numpy()
        cut = int(np.searchsorted(groups, groups[-1]))
        if sum(b.num_rows for b in held) + cut >= ROWS_AT_ONCE and (cut or groups[-1] != last):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held, batch = [], batch.slice(cut)
        held.append(batch)
        last = groups[-1]
    if held:
        yield pa.Table.from_batches(held)


class _Trips:
    """Trips of some areas as arrays, and the limits for a partner."""

    def __init__(self, rows: pa.Table, wait: int, km: float, chord: float):
        self.area, self.at = rows["area"].to_numpy(), rows["at"].to_numpy()
        self.trip = rows["trip_id"].combine_chunks().dictionary_encode().indices.to_numpy()
        self.ends = [tuple(np.radians(rows[f"{end}_{c}"].to_numpy()) for c in ("latitude", "longitude")) for end in ("pickup", "dropoff")]
        self.places = [EARTH_RADIUS_KM * p for a, b in self.ends for p in (np.cos(a) * np.cos(b), np.cos(a) * np.sin(b), np.sin(a))]
        self.wait, self.km, self.chord = wait, km, chord

    def could_share(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """For pairs of row numbers, whether both trips are within all limits of each other."""
        near = (self.trip[one] != self.trip[other]) & (np.abs(self.at[one] - self.at[other]) <= self.wait)
        for lat, lon in self.ends:
            a, b = one[near], other[near]
            half = np.sin((lat[b] - lat[a]) / 2) ** 2 + np.cos(lat[a]) * np.cos(lat[b]) * np.sin((lon[b] - lon[a]) / 2) ** 2
            near[near] = 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.clip(half, 0, 1))) <= self.km
        return near

    def cells(self, width: float, shift: float = 0) -> list[np.ndarray]:
        return [np.floor((p + shift) / width).astype(np.int64) for p in self.places]

    def in_small_cells(self) -> np.ndarray:
        """Whether a trip could share with the first or the last trip_id of its cell, whose diagonals lie within the limits."""
        parts = [self.at // max(self.wait, 1), *self.cells(0.999 * self.chord / math.sqrt(3))]
        cell = self.area + sum(p * m for p, m in zip(parts, MIX, strict=True))
        order = np.lexsort((self.trip, cell))
        starts = np.flatnonzero(np.r_[True, np.diff(cell[order]) != 0])
        sizes = np.diff(np.r_[starts, len(order)])
        found = np.zeros(len(order), bool)
        for witness in (starts, starts + sizes - 1):
            found[order] |= self.could_share(order, np.repeat(order[witness], sizes))
        return found

    def with_partner(self, asked: np.ndarray) -> np.ndarray:
        """Whether each trip could share with any other; the answer is complete for those `asked` for."""
        found, width, mix = self.in_small_cells(), 3 * self.chord, MIX[1:]
        names, cell = np.unique(self.area + sum(p * m for p, m in zip(self.cells(width), mix, strict=True)), return_inverse=True)
        times, time = np.unique(self.at, return_inverse=True)
        after = len(times) + 1
        order = np.lexsort((time, cell))
        key = (cell * after + time)[order]
        since, until = np.searchsorted(times, self.at - self.wait), np.searchsorted(times, self.at + self.wait, "right")
        low, high = self.cells(width, -self.chord), self.cells(width, self.chord)
        first = self.area + sum(p * m for p, m in zip(low, mix, strict=True))
        for steps in product((0, 1), repeat=len(low)):
            open_ = asked & ~found
            for step, a, b in zip(steps, low, high, strict=True):
                if step:
                    open_ &= a != b
            rows = np.flatnonzero(open_)
            name = first[rows] + np.dot(mix, steps)
            place = np.minimum(np.searchsorted(names, name), len(names) - 1)
            rows, place = rows[names[place] == name], place[names[place] == name]
            begin = np.searchsorted(key, place * after + since[rows])
            many = np.searchsorted(key, place * after + until[rows]) - begin
            chunk = np.cumsum(many) // PAIRS_AT_ONCE
            for k in np.unique(chunk[many > 0]):
                one, start, n = (x[chunk == k] for x in (rows, begin, many))
                others = np.arange(n.sum()) + np.repeat(start - np.cumsum(n) + n, n)
                one = np.repeat(one, n)
                found[one[self.could_share(one, order[others])]] = True
        return found


def spread_over_areas(points: DataFrame, wait: int, chord: float) -> DataFrame:
    """Each trip with its area and slot (`home`), and copies for the others that its limits reach into."""
    sides = [("at", F.col("at"), wait, max(SLOT * wait, 1))]
    sides += [(axis, place, chord, AREA * chord) for axis, place in zip("xyz", _on_sphere("pickup"), strict=True)]
    home, columns = F.lit(True), points.columns
    for name, place, reach, width in sides:
        own, low, high = (F.floor((place + step) / width).cast("long") for step in (0, -reach, reach))
        points = points.withColumn(f"in_{name}", F.explode(F.sequence(low, high)))
        home &= F.col(f"in_{name}") == own
    return points.select(F.xxhash64(*[f"in_{name}" for name, *_ in sides]).alias("area"), home.alias("home"), *columns)


def shared_ride_potential(trips: DataFrame, minutes: float = 5, km: float = 1.0) -> DataFrame:
    """Per pickup date: trips, those that could share a vehicle with another trip, and their share.

    Two of the distinct trips could share if their trip_id differs, their pickups are at most `minutes`
    apart, and both their pickup and their dropoff points at most `km`. Trips without a pickup time or
    with a coordinate that is missing or not finite are left out.
    """
    usable = distinct_trips(trips).where(F.col("pickup_datetime").isNotNull() & all_finite(*COORDINATE_COLUMNS))
    chord = 2 * EARTH_RADIUS_KM * math.sin(min(km / (2 * EARTH_RADIUS_KM), math.pi / 2)) * (1 + 1e-6) + 1e-6
    wait = int(minutes * 60_000_000)
    points = usable.select("trip_id", wall_micros("pickup_datetime").alias("at"), *COORDINATE_COLUMNS)
    points = spread_over_areas(points, wait, chord)
    # Rows that are alike here are counted where they meet, without a further shuffle.
    points = points.repartition("area").groupBy(points.columns).agg(F.count("*").alias("n")).sortWithinPartitions("area")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_groups(batches):
            home, n = rows["home"].to_numpy(), rows["n"].to_numpy()
            shared = n * _Trips(rows, wait, km, chord).with_partner(home)
            days, day = np.unique(rows["at"].to_numpy()[home] // MICROS_PER_DAY, return_inverse=True)
            sums = [np.bincount(day, x[home], len(days)).astype(np.int64) for x in (n, shared)]
            dates = pa.array(days.astype(np.int32)).cast(pa.date32())
            yield pa.RecordBatch.from_arrays([dates, *map(pa.array, sums)], names=["pickup_date", "trips", "shareable_trips"])

    return (
        points.mapInArrow(counted, "pickup_date date, trips long, shareable_trips long")
        .groupBy("pickup_date")
        .agg(F.sum("trips").alias("trips"), F.sum("shareable_trips").alias("shareable_trips"))
        .withColumn("shareable_share", F.col("shareable_trips") / F.col("trips"))
    )
