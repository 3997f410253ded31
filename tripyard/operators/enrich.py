"""Distance enrichment and the vendor filter."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions.distance import trip_haversine, trip_manhattan
from tripyard.schema import COORDINATE_COLUMNS, require_columns


def enrich_distances(trips: DataFrame) -> DataFrame:
    """Append haversine_distance, then manhattan_distance, in km; drops no row.

    Existing distance columns are replaced, so applying it twice is harmless.
    """
    require_columns(trips, COORDINATE_COLUMNS, "trips")
    base = trips.drop("haversine_distance", "manhattan_distance")
    return base.withColumns({"haversine_distance": trip_haversine(), "manhattan_distance": trip_manhattan()})


def with_distances(trips: DataFrame) -> DataFrame:
    """Trips with both distance columns, computing them only when absent."""
    if "haversine_distance" in trips.columns and "manhattan_distance" in trips.columns:
        return trips
    return enrich_distances(trips)


def for_vendor(trips: DataFrame, vendor_id: int | None = 1) -> DataFrame:
    """Rows whose vendor_id equals `vendor_id`; None keeps all vendors.

    An integer column is compared directly so the predicate reaches the Parquet
    scan. Text ids (an inferred CSV read) are read as decimals truncated toward
    zero, so '1', '1.0' and '1.9' all count as vendor 1.
    """
    if vendor_id is None:
        return trips
    col = F.col("vendor_id")
    dtype = dict(trips.dtypes)["vendor_id"]
    if dtype in ("string",):
        col = F.trim(col).try_cast("double").try_cast("int")
    return trips.where(col == F.lit(vendor_id))
