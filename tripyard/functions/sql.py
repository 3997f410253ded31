"""SQL-callable distance functions.

`register_functions` defines `haversine_distance_udf` and
`manhattan_distance_udf`, each `(lat1, lon1, lat2, lon2)` returning DOUBLE km,
as SQL temporary functions whose bodies are plain SQL expressions. Catalyst
inlines them, so a query calling them keeps whole-stage code generation and
has no Python evaluation node.
"""

from tripyard.functions.distance import EARTH_RADIUS_KM, KM_PER_DEGREE_LAT, KM_PER_DEGREE_LON


def _finite(*names):
    return " AND ".join(f"({n} IS NOT NULL AND NOT isnan({n}) AND abs({n}) != double('inf'))" for n in names)


def haversine_sql(lat1="lat1", lon1="lon1", lat2="lat2", lon2="lon2") -> str:
    a = (
        f"pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
        f"* pow(sin(radians({lon2} - {lon1}) / 2), 2)"
    )
    clamped = f"CASE WHEN ({a}) > 1 THEN 1D WHEN ({a}) < 0 THEN 0D ELSE ({a}) END"
    return (
        f"CASE WHEN {_finite(lat1, lon1, lat2, lon2)} "
        f"THEN {2 * EARTH_RADIUS_KM!r}D * asin(sqrt({clamped})) END"
    )


def manhattan_sql(lat1="lat1", lon1="lon1", lat2="lat2", lon2="lon2") -> str:
    return (
        f"CASE WHEN {_finite(lat1, lon1, lat2, lon2)} "
        f"THEN abs({lat2} - {lat1}) * {KM_PER_DEGREE_LAT!r}D + abs({lon2} - {lon1}) * {KM_PER_DEGREE_LON!r}D END"
    )


def register_functions(spark, replace: bool = True) -> None:
    """Make the two distance functions callable from SQL in this session."""
    verb = "CREATE OR REPLACE TEMPORARY FUNCTION" if replace else "CREATE TEMPORARY FUNCTION"
    args = "lat1 DOUBLE, lon1 DOUBLE, lat2 DOUBLE, lon2 DOUBLE"
    spark.sql(f"{verb} haversine_distance_udf({args}) RETURNS DOUBLE RETURN {haversine_sql()}")
    spark.sql(f"{verb} manhattan_distance_udf({args}) RETURNS DOUBLE RETURN {manhattan_sql()}")
