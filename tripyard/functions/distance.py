"""Great-circle and street-grid distances as native Column expressions.

Both take latitude first, as the SQL functions do, and are NULL when any of the
four coordinates is NULL, NaN or infinite. They compile into whole-stage code,
so enrichment runs inside the scan's pipeline with no Python in the loop.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in km used for the great-circle distance.
EARTH_RADIUS_KM = 6371.0
# Street-grid scale factors: km per degree of latitude and of longitude.
KM_PER_DEGREE_LAT = 111.0
KM_PER_DEGREE_LON = 85.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c) -> Column:
    """True when `c` is a non-NULL, non-NaN, finite double."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def all_finite(*cols) -> Column:
    cond = None
    for c in cols:
        cond = is_finite(c) if cond is None else cond & is_finite(c)
    return cond


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km; the haversine term is clamped to [0, 1]."""
    lat1, lon1, lat2, lon2 = map(_col, (lat1, lon1, lat2, lon2))
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(
        F.sin(dlon / 2), 2
    )
    a = F.when(a > 1, F.lit(1.0)).when(a < 0, F.lit(0.0)).otherwise(a)
    dist = F.lit(2.0 * radius_km) * F.asin(F.sqrt(a))
    return F.when(all_finite(lat1, lon1, lat2, lon2), dist).cast("double")


def manhattan_km(
    lat1,
    lon1,
    lat2,
    lon2,
    lat_km: float = KM_PER_DEGREE_LAT,
    lon_km: float = KM_PER_DEGREE_LON,
) -> Column:
    """Grid distance in km: |dlat| * 111 + |dlon| * 85, in degrees, no wrap at 180."""
    lat1, lon1, lat2, lon2 = map(_col, (lat1, lon1, lat2, lon2))
    dist = F.abs(lat2 - lat1) * F.lit(lat_km) + F.abs(lon2 - lon1) * F.lit(lon_km)
    return F.when(all_finite(lat1, lon1, lat2, lon2), dist).cast("double")


def trip_haversine() -> Column:
    """haversine_km over a trip's pickup and dropoff columns."""
    return haversine_km("pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude")


def trip_manhattan() -> Column:
    """manhattan_km over a trip's pickup and dropoff columns."""
    return manhattan_km("pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude")


def grid_cell(c, cells_per_degree: int = 100) -> Column:
    """Index of the 1/cells_per_degree-degree cell holding coordinate `c`."""
    return F.floor(_col(c) * F.lit(float(cells_per_degree))).cast("bigint")
