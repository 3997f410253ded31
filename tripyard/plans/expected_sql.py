"""SQL statements that state what each deterministic report returns.

They run unchanged in DuckDB over the landed tables registered as views under
their own names (taxi_trips, trip_csv_lines, upload_events) and serve as an
independent statement of each report: tests compare the DataFrame plans with
them. They are plain set-based definitions, not the plans the library runs.
"""

# Coordinates are finite numbers when neither NULL, NaN nor infinite.
_FINITE = (
    "isfinite(pickup_latitude) AND isfinite(pickup_longitude) "
    "AND isfinite(dropoff_latitude) AND isfinite(dropoff_longitude)"
)

_HAV_A = (
    "pow(sin(radians(dropoff_latitude - pickup_latitude) / 2), 2) "
    "+ cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude)) "
    "* pow(sin(radians(dropoff_longitude - pickup_longitude) / 2), 2)"
)

# Every trip column plus both distances; the base of the reports below.
ENRICHED_TRIPS = f"""
SELECT *,
  CASE WHEN {_FINITE} THEN 2 * 6371e0 * asin(sqrt(LEAST(GREATEST({_HAV_A}, 0e0), 1e0))) END AS haversine_distance,
  CASE WHEN {_FINITE} THEN abs(dropoff_latitude - pickup_latitude) * 111e0
                          + abs(dropoff_longitude - pickup_longitude) * 85e0 END AS manhattan_distance
FROM taxi_trips
"""

_WITH = f"WITH e AS ({ENRICHED_TRIPS})\n"

_CURRENT = """
cur AS (
  SELECT source_file, arg_max(upload_id, (ingested_at, upload_id)) AS upload_id
  FROM (SELECT DISTINCT source_file, upload_id, ingested_at FROM taxi_trips) GROUP BY source_file
)
"""

ENRICH_DISTANCES = _WITH + "SELECT * FROM e"

VENDOR_FILTER = "SELECT * FROM taxi_trips WHERE vendor_id = 1"

DAILY_STATS = _WITH + """
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS total_trips,
       avg(trip_duration) AS average_trip_duration_seconds, sum(haversine_distance) AS total_distance_km
FROM e WHERE vendor_id = 1 GROUP BY 1
"""

CURRENT_DAILY_STATS = _WITH + "," + _CURRENT + """
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS total_trips,
       avg(trip_duration) AS average_trip_duration_seconds, sum(haversine_distance) AS total_distance_km
FROM e JOIN cur USING (source_file, upload_id) WHERE vendor_id = 1 GROUP BY 1
"""

HOURLY_STATS = _WITH + """
SELECT CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS trip_count,
       avg(trip_duration) AS avg_duration_seconds, avg(haversine_distance) AS avg_distance_km,
       avg(manhattan_distance) AS avg_manhattan_distance_km
FROM e WHERE vendor_id = 1 GROUP BY 1 ORDER BY 1 ASC NULLS FIRST
"""

TOP_PICKUP_LOCATIONS = """
SELECT pickup_longitude, pickup_latitude, count(*) AS pickup_count
FROM taxi_trips WHERE vendor_id = 1 GROUP BY 1, 2
ORDER BY 3 DESC, 1 ASC NULLS LAST, 2 ASC NULLS LAST LIMIT 100
"""

TOP_DROPOFF_LOCATIONS = """
SELECT dropoff_longitude, dropoff_latitude, count(*) AS dropoff_count
FROM taxi_trips WHERE vendor_id = 1 GROUP BY 1, 2
ORDER BY 3 DESC, 1 ASC NULLS LAST, 2 ASC NULLS LAST LIMIT 100
"""

BUSIEST_HOURS = """
SELECT CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS count
FROM taxi_trips GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST
"""

TRIP_PACE = _WITH + """
SELECT trip_duration, haversine_distance, manhattan_distance, trip_duration / haversine_distance AS seconds_per_km
FROM e WHERE haversine_distance > 0
"""

SLOW_TRIPS = _WITH + """
SELECT trip_duration, haversine_distance, manhattan_distance, trip_duration / haversine_distance AS seconds_per_km
FROM e WHERE haversine_distance > 0 AND trip_duration / haversine_distance > 300
"""

ROUTE_RATIO = _WITH + """
SELECT *, manhattan_distance / haversine_distance AS manhattan_haversine_ratio
FROM e WHERE haversine_distance > 1
"""

HIGH_RATIO_ROUTES = _WITH + """
SELECT *, manhattan_distance / haversine_distance AS manhattan_haversine_ratio
FROM e WHERE haversine_distance > 1 AND manhattan_distance / haversine_distance > 2
"""

BY_PASSENGER_COUNT = _WITH + """
SELECT passenger_count, count(*) AS trip_count, avg(trip_duration) AS avg_duration,
       avg(haversine_distance) AS avg_distance
FROM e GROUP BY 1 ORDER BY 1 ASC NULLS FIRST
"""

VENDOR_PERFORMANCE = _WITH + """
SELECT vendor_id, count(*) AS trip_count, avg(trip_duration) AS avg_duration,
       avg(haversine_distance) AS avg_distance,
       avg(haversine_distance / NULLIF(trip_duration, 0) * 3600) AS avg_speed_kmh
FROM e GROUP BY 1
"""

RUN_COUNTS = _WITH + """
SELECT count(*) AS total_trips, count(*) FILTER (WHERE vendor_id = 1) AS vendor_trips,
       count(*) FILTER (WHERE haversine_distance > 0 AND trip_duration / haversine_distance > 300) AS slow_trips,
       count(*) FILTER (WHERE haversine_distance > 1 AND manhattan_distance / haversine_distance > 2)
         AS high_ratio_trips
FROM e
"""

SLOWEST_TRIPS = _WITH + """
SELECT trip_duration, haversine_distance, manhattan_distance, seconds_per_km FROM (
  SELECT trip_duration, haversine_distance, manhattan_distance, trip_duration / haversine_distance AS seconds_per_km
  FROM e WHERE haversine_distance > 0 AND trip_duration / haversine_distance > 300)
ORDER BY round(seconds_per_km, 6) DESC, trip_duration ASC NULLS LAST, haversine_distance ASC NULLS LAST,
         manhattan_distance ASC NULLS LAST
LIMIT 10
"""

HIGHEST_RATIO_ROUTES = _WITH + """
SELECT * FROM (SELECT *, manhattan_distance / haversine_distance AS manhattan_haversine_ratio
               FROM e WHERE haversine_distance > 1 AND manhattan_distance / haversine_distance > 2)
ORDER BY round(manhattan_haversine_ratio, 6) DESC, trip_id ASC NULLS LAST, vendor_id ASC NULLS LAST,
         pickup_datetime ASC NULLS LAST, dropoff_datetime ASC NULLS LAST, passenger_count ASC NULLS LAST,
         pickup_longitude ASC NULLS LAST, pickup_latitude ASC NULLS LAST, dropoff_longitude ASC NULLS LAST,
         dropoff_latitude ASC NULLS LAST, store_and_fwd_flag ASC NULLS LAST, trip_duration ASC NULLS LAST,
         source_file ASC NULLS LAST, upload_id ASC NULLS LAST, ingested_at ASC NULLS LAST,
         haversine_distance ASC NULLS LAST, manhattan_distance ASC NULLS LAST
LIMIT 10
"""

SQL_DISTANCE_FUNCTIONS = _WITH + """
SELECT trip_id, upload_id, haversine_distance AS haversine_km, manhattan_distance AS manhattan_km FROM e
"""

CURRENT_TRIPS = "WITH " + _CURRENT + """
SELECT t.* FROM taxi_trips t JOIN cur USING (source_file, upload_id)
"""

DISTINCT_TRIPS = "WITH " + _CURRENT + """
SELECT DISTINCT t.* FROM taxi_trips t JOIN cur USING (source_file, upload_id)
"""

TRIP_UPSERT_BY_ID = """
WITH newest AS (
  SELECT trip_id, arg_max(upload_id, (ingested_at, upload_id)) AS upload_id
  FROM (SELECT DISTINCT trip_id, upload_id, ingested_at FROM taxi_trips) GROUP BY trip_id
)
SELECT DISTINCT t.* FROM taxi_trips t JOIN newest USING (trip_id, upload_id)
"""

DUPLICATE_DELIVERY_REPORT = """
WITH per_upload AS (
  SELECT source_file, upload_id, max(ingested_at) AS ingested_at, count(*) AS n FROM taxi_trips GROUP BY 1, 2
), d AS (
  SELECT source_file, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM taxi_trips) GROUP BY 1
)
SELECT p.source_file, count(*) AS uploads, sum(n)::BIGINT AS total_rows, any_value(d.distinct_rows) AS distinct_rows,
       (sum(n) - any_value(d.distinct_rows))::BIGINT AS repeated_rows,
       arg_max(upload_id, (ingested_at, upload_id)) AS current_upload_id,
       arg_max(n, (ingested_at, upload_id)) AS current_rows
FROM per_upload p JOIN d USING (source_file) GROUP BY p.source_file
"""

TRIP_QUALITY_REPORT = _WITH + """
, r AS (SELECT count(*) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM taxi_trips)) AS distinct_rows,
  count(*) FILTER (WHERE vendor_id IS NULL) AS missing_vendor,
  count(*) FILTER (WHERE pickup_datetime IS NULL) AS missing_pickup_time,
  count(*) FILTER (WHERE haversine_distance IS NULL) AS missing_coordinate,
  count(*) FILTER (WHERE haversine_distance = 0) AS zero_distance,
  count(*) FILTER (WHERE trip_duration IS NULL) AS missing_duration,
  count(*) FILTER (WHERE trip_duration = 0) AS zero_duration,
  count(*) FILTER (WHERE trip_duration < 0) AS negative_duration,
  count(*) FILTER (WHERE abs(date_diff('microsecond', pickup_datetime, dropoff_datetime) / 1e6 - trip_duration) > 1)
    AS duration_mismatch
  FROM e)
SELECT 'missing_vendor' AS "check", missing_vendor AS failing_rows, total_rows FROM r
UNION ALL SELECT 'missing_pickup_time', missing_pickup_time, total_rows FROM r
UNION ALL SELECT 'missing_coordinate', missing_coordinate, total_rows FROM r
UNION ALL SELECT 'zero_distance', zero_distance, total_rows FROM r
UNION ALL SELECT 'missing_duration', missing_duration, total_rows FROM r
UNION ALL SELECT 'zero_duration', zero_duration, total_rows FROM r
UNION ALL SELECT 'negative_duration', negative_duration, total_rows FROM r
UNION ALL SELECT 'duration_mismatch', duration_mismatch, total_rows FROM r
UNION ALL SELECT 'repeated_row', total_rows - distinct_rows, total_rows FROM r
"""

DURATION_CONSISTENCY_CHECK = """
SELECT trip_id, source_file, upload_id, trip_duration, elapsed_seconds,
       elapsed_seconds - trip_duration AS difference_seconds
FROM (SELECT *, date_diff('microsecond', pickup_datetime, dropoff_datetime) / 1e6 AS elapsed_seconds FROM taxi_trips)
WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL AND trip_duration IS NOT NULL
  AND abs(elapsed_seconds - trip_duration) > 1
"""

LATE_ARRIVAL_REPORT = """
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
       count(*) FILTER (WHERE lag_days > 2) AS late_trips, CAST(max(lag_days) AS INTEGER) AS max_lag_days,
       count(DISTINCT upload_id) AS uploads
FROM (SELECT *, date_diff('day', CAST(pickup_datetime AS DATE), CAST(timezone('UTC', ingested_at) AS DATE)) AS lag_days
      FROM taxi_trips WHERE pickup_datetime IS NOT NULL)
GROUP BY 1
"""

DAILY_STATS_BY_VENDOR = _WITH + """
SELECT vendor_id, CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS total_trips,
       avg(trip_duration) AS average_trip_duration_seconds, sum(haversine_distance) AS total_distance_km
FROM e GROUP BY 1, 2
"""

WEEKDAY_HOUR_PROFILE = _WITH + """
SELECT CAST(isodow(pickup_datetime) AS INTEGER) AS day_of_week, CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
       count(*) AS trips, avg(trip_duration) AS avg_duration_seconds, avg(haversine_distance) AS avg_distance_km
FROM e WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2
"""

DAILY_TRIPS_MOVING_AVERAGE = """
WITH d AS (SELECT CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips
           FROM taxi_trips WHERE pickup_datetime IS NOT NULL GROUP BY 1)
SELECT a.pickup_date, a.trips,
       (SELECT sum(b.trips) FROM d b WHERE b.pickup_date BETWEEN a.pickup_date - 6 AND a.pickup_date) / 7e0
         AS trips_7day_avg,
       a.trips - coalesce((SELECT b.trips FROM d b WHERE b.pickup_date = a.pickup_date - 1), 0)
         AS change_vs_prior_day
FROM d a
"""

BUSIEST_HOUR_PER_DAY = """
WITH h AS (SELECT CAST(pickup_datetime AS DATE) AS pickup_date, CAST(hour(pickup_datetime) AS INTEGER) AS hr,
                  count(*) AS n FROM taxi_trips WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2)
SELECT pickup_date, arg_max(hr, (n, -hr)) AS busiest_hour, max(n) AS hour_trips, sum(n)::BIGINT AS day_trips,
       max(n) / sum(n) AS hour_share
FROM h GROUP BY 1
"""

TOP_ROUTES = """
SELECT pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude, count(*) AS trips,
       avg(trip_duration) AS avg_duration_seconds
FROM taxi_trips WHERE """ + _FINITE + """
GROUP BY 1, 2, 3, 4 ORDER BY 5 DESC, 1, 2, 3, 4 LIMIT 100
"""

TOP_PICKUP_AREAS = """
SELECT CAST(floor(pickup_longitude * 100) AS BIGINT) AS cell_x, CAST(floor(pickup_latitude * 100) AS BIGINT) AS cell_y,
       count(*) AS trips
FROM taxi_trips WHERE isfinite(pickup_longitude) AND isfinite(pickup_latitude)
GROUP BY 1, 2 ORDER BY 3 DESC, 1, 2 LIMIT 100
"""

ORIGIN_DESTINATION_CELLS = _WITH + """
SELECT CAST(floor(pickup_longitude * 100) AS BIGINT) AS pickup_cell_x,
       CAST(floor(pickup_latitude * 100) AS BIGINT) AS pickup_cell_y,
       CAST(floor(dropoff_longitude * 100) AS BIGINT) AS dropoff_cell_x,
       CAST(floor(dropoff_latitude * 100) AS BIGINT) AS dropoff_cell_y,
       count(*) AS trips, avg(trip_duration) AS avg_duration_seconds, avg(haversine_distance) AS avg_distance_km
FROM e WHERE """ + _FINITE + """
GROUP BY 1, 2, 3, 4
"""

HOTSPOTS_BY_HOUR = """
SELECT pickup_hour, CAST(rank AS INTEGER) AS rank, pickup_longitude, pickup_latitude, trips FROM (
  SELECT *, row_number() OVER (PARTITION BY pickup_hour ORDER BY trips DESC, pickup_longitude, pickup_latitude) AS rank
  FROM (SELECT CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour, pickup_longitude, pickup_latitude,
               count(*) AS trips
        FROM taxi_trips
        WHERE pickup_datetime IS NOT NULL AND isfinite(pickup_longitude) AND isfinite(pickup_latitude)
        GROUP BY 1, 2, 3))
WHERE rank <= 10
"""

TRIP_SPEED = _WITH + """
SELECT trip_id, upload_id, vendor_id, haversine_distance / NULLIF(trip_duration, 0) * 3600 AS speed_kmh FROM e
"""

DISTANCE_DISTRIBUTION = _WITH + """
SELECT CAST(LEAST(floor(haversine_distance), 100) AS INTEGER) AS bin_km, count(*) AS trips,
       avg(trip_duration) AS avg_duration_seconds,
       count(*) / (SELECT count(*) FROM e WHERE haversine_distance IS NOT NULL) AS share
FROM e WHERE haversine_distance IS NOT NULL GROUP BY 1
"""

DURATION_DISTRIBUTION = _WITH + """
SELECT CAST(LEAST(floor(trip_duration / 60), 180) AS INTEGER) AS bin_minute, count(*) AS trips,
       avg(haversine_distance) AS avg_distance_km
FROM e WHERE trip_duration >= 0 GROUP BY 1
"""

SLOW_TRIP_SHARE_BY_HOUR = _WITH + """
SELECT CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS moving_trips,
       count(*) FILTER (WHERE trip_duration / haversine_distance > 300) AS slow_trips,
       count(*) FILTER (WHERE trip_duration / haversine_distance > 300) / count(*) AS slow_share
FROM e WHERE pickup_datetime IS NOT NULL AND haversine_distance > 0 GROUP BY 1
"""

VENDOR_DAILY_SPEED = _WITH + """
SELECT vendor_id, CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
       avg(haversine_distance / NULLIF(trip_duration, 0) * 3600) AS avg_speed_kmh,
       avg(trip_duration) AS avg_duration_seconds
FROM e GROUP BY 1, 2
"""

VENDOR_HOURLY_STATS = _WITH + """
SELECT vendor_id, CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS trip_count,
       avg(trip_duration) AS avg_duration_seconds, avg(haversine_distance) AS avg_distance_km,
       avg(manhattan_distance) AS avg_manhattan_distance_km
FROM e GROUP BY 1, 2
"""

PASSENGER_VENDOR_MATRIX = """
SELECT vendor_id, passenger_count, count(*) AS trips, avg(trip_duration) AS avg_duration_seconds
FROM taxi_trips GROUP BY 1, 2
"""

VENDOR_DAILY_SHARE = """
SELECT CAST(pickup_datetime AS DATE) AS pickup_date,
       count(*) FILTER (WHERE vendor_id = 1) AS vendor1_trips,
       count(*) FILTER (WHERE vendor_id = 2) AS vendor2_trips,
       count(*) FILTER (WHERE vendor_id IS NULL OR vendor_id NOT IN (1, 2)) AS other_trips,
       count(*) FILTER (WHERE vendor_id = 1) / count(*) AS vendor1_share
FROM taxi_trips WHERE pickup_datetime IS NOT NULL GROUP BY 1
"""

CONFLICTING_TRIP_VERSIONS = """
WITH v AS (SELECT DISTINCT trip_id, vendor_id, pickup_datetime, dropoff_datetime, passenger_count, pickup_longitude,
                  pickup_latitude, dropoff_longitude, dropoff_latitude, store_and_fwd_flag, trip_duration
           FROM taxi_trips),
c AS (SELECT trip_id, count(*) AS versions,
        list_filter([
          CASE WHEN count(DISTINCT vendor_id) + max(CASE WHEN vendor_id IS NULL THEN 1 ELSE 0 END) > 1 THEN 'vendor_id' END,
          CASE WHEN count(DISTINCT pickup_datetime) + max(CASE WHEN pickup_datetime IS NULL THEN 1 ELSE 0 END) > 1 THEN 'pickup_datetime' END,
          CASE WHEN count(DISTINCT dropoff_datetime) + max(CASE WHEN dropoff_datetime IS NULL THEN 1 ELSE 0 END) > 1 THEN 'dropoff_datetime' END,
          CASE WHEN count(DISTINCT passenger_count) + max(CASE WHEN passenger_count IS NULL THEN 1 ELSE 0 END) > 1 THEN 'passenger_count' END,
          CASE WHEN count(DISTINCT pickup_longitude) + max(CASE WHEN pickup_longitude IS NULL THEN 1 ELSE 0 END) > 1 THEN 'pickup_longitude' END,
          CASE WHEN count(DISTINCT pickup_latitude) + max(CASE WHEN pickup_latitude IS NULL THEN 1 ELSE 0 END) > 1 THEN 'pickup_latitude' END,
          CASE WHEN count(DISTINCT dropoff_longitude) + max(CASE WHEN dropoff_longitude IS NULL THEN 1 ELSE 0 END) > 1 THEN 'dropoff_longitude' END,
          CASE WHEN count(DISTINCT dropoff_latitude) + max(CASE WHEN dropoff_latitude IS NULL THEN 1 ELSE 0 END) > 1 THEN 'dropoff_latitude' END,
          CASE WHEN count(DISTINCT store_and_fwd_flag) + max(CASE WHEN store_and_fwd_flag IS NULL THEN 1 ELSE 0 END) > 1 THEN 'store_and_fwd_flag' END,
          CASE WHEN count(DISTINCT trip_duration) + max(CASE WHEN trip_duration IS NULL THEN 1 ELSE 0 END) > 1 THEN 'trip_duration' END
        ], lambda x: x IS NOT NULL) AS changed_columns
      FROM v GROUP BY trip_id HAVING count(*) >= 2),
u AS (SELECT trip_id, count(DISTINCT upload_id) AS uploads FROM taxi_trips GROUP BY trip_id)
SELECT c.trip_id, c.versions, u.uploads, c.changed_columns FROM c JOIN u USING (trip_id)
"""

DEDUP_NOTIFICATIONS = "SELECT DISTINCT * FROM upload_events"

UPLOAD_INVENTORY = """
WITH e AS (SELECT DISTINCT * FROM upload_events WHERE starts_with(object_key, 'raw/') AND suffix(object_key, '.csv')),
c AS (SELECT object_key, arg_max(upload_id, (event_time, upload_id)) AS current_upload_id,
             max(event_time) AS created_at, arg_max(size_bytes, (event_time, upload_id)) AS size_bytes,
             count(DISTINCT upload_id) AS upload_count
      FROM e WHERE detail_type = 'Object Created' GROUP BY object_key),
l AS (SELECT object_key, upload_id, arg_max(storage_class, (event_time, event_id)) AS storage_class
      FROM e GROUP BY 1, 2)
SELECT c.object_key, c.current_upload_id, c.created_at, c.size_bytes, c.upload_count, l.storage_class
FROM c LEFT JOIN l ON l.object_key = c.object_key AND l.upload_id = c.current_upload_id
"""

QUARANTINE_INVALID_TRIPS = f"""
SELECT * EXCLUDE (haversine_distance, manhattan_distance) FROM (
  SELECT * EXCLUDE (r), list_filter(r, lambda x: x IS NOT NULL) AS reasons FROM (
    SELECT *, [CASE WHEN trip_duration IS NULL OR trip_duration <= 0 THEN 'bad_duration' END,
               CASE WHEN haversine_distance IS NULL THEN 'missing_coordinate' END,
               CASE WHEN pickup_datetime IS NULL THEN 'missing_pickup_time' END,
               CASE WHEN vendor_id IS NULL THEN 'missing_vendor' END] AS r
    FROM ({ENRICHED_TRIPS})))
WHERE len(reasons) > 0
"""

TRIP_QUALITY_BY_FILE = _WITH + """
, f AS (SELECT *, date_diff('microsecond', pickup_datetime, dropoff_datetime) / 1e6 AS elapsed FROM e),
cur AS (SELECT source_file, arg_max(upload_id, (ingested_at, upload_id)) AS upload_id
        FROM (SELECT DISTINCT source_file, upload_id, ingested_at FROM taxi_trips) GROUP BY source_file),
d AS (SELECT source_file, upload_id, count(*) AS distinct_rows,
        count(*) FILTER (WHERE NOT coalesce(vendor_id IS NULL OR pickup_datetime IS NULL OR haversine_distance IS NULL
                         OR haversine_distance = 0 OR trip_duration IS NULL OR trip_duration <= 0
                         OR abs(elapsed - trip_duration) > 1, false)) AS distinct_good_rows
      FROM (SELECT DISTINCT * FROM f) GROUP BY 1, 2)
SELECT f.source_file, f.upload_id, max(ingested_at) AS ingested_at, any_value(cur.upload_id IS NOT NULL) AS is_current,
  count(*) AS total_rows,
  count(*) FILTER (WHERE vendor_id IS NULL) AS missing_vendor,
  count(*) FILTER (WHERE pickup_datetime IS NULL) AS missing_pickup_time,
  count(*) FILTER (WHERE haversine_distance IS NULL) AS missing_coordinate,
  count(*) FILTER (WHERE haversine_distance = 0) AS zero_distance,
  count(*) FILTER (WHERE trip_duration IS NULL) AS missing_duration,
  count(*) FILTER (WHERE trip_duration = 0) AS zero_duration,
  count(*) FILTER (WHERE trip_duration < 0) AS negative_duration,
  count(*) FILTER (WHERE abs(elapsed - trip_duration) > 1) AS duration_mismatch,
  count(*) - any_value(d.distinct_rows) AS repeated_row,
  count(*) - any_value(d.distinct_good_rows) AS rows_with_issue
FROM f LEFT JOIN cur ON cur.source_file = f.source_file AND cur.upload_id = f.upload_id
JOIN d ON d.source_file = f.source_file AND d.upload_id = f.upload_id
GROUP BY f.source_file, f.upload_id
"""

# Report name -> SQL text.
EXPECTED_SQL = {
    "enrich_distances": ENRICH_DISTANCES,
    "vendor_filter": VENDOR_FILTER,
    "daily_stats": DAILY_STATS,
    "current_daily_stats": CURRENT_DAILY_STATS,
    "hourly_stats": HOURLY_STATS,
    "top_pickup_locations": TOP_PICKUP_LOCATIONS,
    "top_dropoff_locations": TOP_DROPOFF_LOCATIONS,
    "busiest_hours": BUSIEST_HOURS,
    "trip_pace": TRIP_PACE,
    "slow_trips": SLOW_TRIPS,
    "route_ratio": ROUTE_RATIO,
    "high_ratio_routes": HIGH_RATIO_ROUTES,
    "by_passenger_count": BY_PASSENGER_COUNT,
    "vendor_performance": VENDOR_PERFORMANCE,
    "run_counts": RUN_COUNTS,
    "slowest_trips": SLOWEST_TRIPS,
    "highest_ratio_routes": HIGHEST_RATIO_ROUTES,
    "sql_distance_functions": SQL_DISTANCE_FUNCTIONS,
    "current_trips": CURRENT_TRIPS,
    "distinct_trips": DISTINCT_TRIPS,
    "trip_upsert_by_id": TRIP_UPSERT_BY_ID,
    "duplicate_delivery_report": DUPLICATE_DELIVERY_REPORT,
    "trip_quality_report": TRIP_QUALITY_REPORT,
    "duration_consistency_check": DURATION_CONSISTENCY_CHECK,
    "late_arrival_report": LATE_ARRIVAL_REPORT,
    "daily_stats_by_vendor": DAILY_STATS_BY_VENDOR,
    "weekday_hour_profile": WEEKDAY_HOUR_PROFILE,
    "daily_trips_moving_average": DAILY_TRIPS_MOVING_AVERAGE,
    "busiest_hour_per_day": BUSIEST_HOUR_PER_DAY,
    "top_routes": TOP_ROUTES,
    "top_pickup_areas": TOP_PICKUP_AREAS,
    "origin_destination_cells": ORIGIN_DESTINATION_CELLS,
    "hotspots_by_hour": HOTSPOTS_BY_HOUR,
    "trip_speed": TRIP_SPEED,
    "distance_distribution": DISTANCE_DISTRIBUTION,
    "duration_distribution": DURATION_DISTRIBUTION,
    "slow_trip_share_by_hour": SLOW_TRIP_SHARE_BY_HOUR,
    "vendor_daily_speed": VENDOR_DAILY_SPEED,
    "vendor_hourly_stats": VENDOR_HOURLY_STATS,
    "passenger_vendor_matrix": PASSENGER_VENDOR_MATRIX,
    "vendor_daily_share": VENDOR_DAILY_SHARE,
    "conflicting_trip_versions": CONFLICTING_TRIP_VERSIONS,
    "dedup_notifications": DEDUP_NOTIFICATIONS,
    "upload_inventory": UPLOAD_INVENTORY,
    "quarantine_invalid_trips": QUARANTINE_INVALID_TRIPS,
    "trip_quality_by_file": TRIP_QUALITY_BY_FILE,
}

# Streaming reports, once drained, equal their batch definitions.
STREAMING_SLOW_TRIPS = _WITH + """
SELECT trip_id, upload_id, trip_duration, haversine_distance, manhattan_distance,
       trip_duration / haversine_distance AS seconds_per_km
FROM e WHERE haversine_distance > 0 AND trip_duration / haversine_distance > 300
"""

STREAMING_HOURLY_WINDOWS = """
SELECT date_trunc('hour', pickup_datetime) AS window_start, count(*) AS trips,
       avg(trip_duration) AS avg_duration_seconds, count(*) FILTER (WHERE vendor_id = 1) AS vendor1_trips
FROM taxi_trips WHERE pickup_datetime IS NOT NULL GROUP BY 1
"""

STREAMING_TRIP_DEDUP = "SELECT DISTINCT * FROM taxi_trips"

EXPECTED_SQL.update(
    {
        "streaming_daily_stats": DAILY_STATS,
        "streaming_hourly_windows": STREAMING_HOURLY_WINDOWS,
        "streaming_slow_trips": STREAMING_SLOW_TRIPS,
        "streaming_vendor_performance": VENDOR_PERFORMANCE,
        "streaming_trip_dedup": STREAMING_TRIP_DEDUP,
        "streaming_current_trips": CURRENT_TRIPS,
        "streaming_upload_inventory": UPLOAD_INVENTORY,
        "streaming_top_pickup_locations": TOP_PICKUP_LOCATIONS,
    }
)

OVERDUE_UPLOADS = """
WITH parts AS (
  SELECT source_file, upload_id, ingested_at AS landed, NULL AS notified, ingested_at AS seen FROM taxi_trips
  UNION ALL SELECT object_key, upload_id, uploaded_at, NULL, uploaded_at FROM trip_csv_lines
  UNION ALL SELECT object_key, upload_id, NULL, CASE WHEN detail_type = 'Object Created' THEN received_at END, received_at FROM upload_events
), uploads AS (
  SELECT source_file, upload_id, min(landed) AS landed_at, min(notified) AS notified_at, (SELECT max(seen) FROM parts) AS latest
  FROM parts WHERE starts_with(source_file, 'raw/') AND suffix(source_file, '.csv') GROUP BY ALL
)
SELECT source_file, upload_id, landed_at, notified_at,
       CASE WHEN landed_at IS NULL OR landed_at > notified_at THEN 'data' ELSE 'notification' END AS late_part
FROM uploads
WHERE (landed_at IS NOT NULL OR notified_at IS NOT NULL)
  AND greatest(coalesce(landed_at, latest), coalesce(notified_at, latest))
    > least(coalesce(landed_at, latest), coalesce(notified_at, latest)) + INTERVAL 60 MINUTE
"""

EXPECTED_SQL["overdue_uploads"] = OVERDUE_UPLOADS
