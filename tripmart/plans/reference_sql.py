"""Reference SQL for DuckDB, stating what the jobs return over the same input tables.

Each constant is one complete query over the views ``trip_rows``,
``trip_archives`` and ``refresh_runs``.  They follow the pipeline's model
definitions in plain SQL (windows, joins, unions) rather than the Spark
formulation, so comparing the two checks the Spark jobs independently.
Floating-point report columns are rounded as the jobs round them.
"""

from __future__ import annotations

DECIMALS = 6


def _trim(col: str) -> str:
    # Leading and trailing Unicode white space removed, then '' as NULL.
    return rf"NULLIF(regexp_replace({col}, '^[\s\p{{Z}}\x{{85}}]+|[\s\p{{Z}}\x{{85}}]+$', '', 'g'), '')"


def _finite(col: str) -> str:
    return f"CASE WHEN isnan({col}) OR isinf({col}) THEN NULL WHEN {col} = 0 THEN 0.0 ELSE {col} END"


def _part(text: str) -> str:
    return f"coalesce('v' || strlen({text}) || ':' || {text}, 'n')"


def _key(*texts: str) -> str:
    return "md5(" + " || ".join(_part(t) for t in texts) + ")"


TRIP_KEY = _key(
    "ride_id",
    "CAST(epoch_us(started_at) AS VARCHAR)",
    "CAST(epoch_us(ended_at) AS VARCHAR)",
    "start_station_id",
    "end_station_id",
)


def _location_key(latitude: str, longitude: str) -> str:
    key = _key(f"CAST({latitude} AS VARCHAR)", f"CAST({longitude} AS VARCHAR)")
    return f"CASE WHEN {latitude} IS NOT NULL AND {longitude} IS NOT NULL THEN {key} END"


LOCATION_KEY = _location_key("latitude", "longitude")


def _label(end: str, kind: str) -> str:
    return (
        f"CASE WHEN rideable_type = 'electric_bike' AND {end}_station_id IS NULL THEN 'dockless_{kind}' "
        f"WHEN {end}_station_id IS NULL THEN 'missing_station_unknown' ELSE 'station_{kind}' END"
    )


def _haversine(lat1: str, lng1: str, lat2: str, lng2: str) -> str:
    h = (
        f"pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
        f"* pow(sin((radians({lng2}) - radians({lng1})) / 2), 2)"
    )
    return (
        f"CASE WHEN {lat1} IS NULL OR {lng1} IS NULL OR {lat2} IS NULL OR {lng2} IS NULL THEN NULL "
        f"ELSE 2 * 6371008.8 * asin(sqrt(least({h}, 1.0))) END"
    )


# CTE bodies over a raw relation named by ``{raw}``; suffix ``{s}`` names the layer.
_MODEL_CTES = """
staged{s} AS (
  SELECT {keep}ride_id, rideable_type,
         make_timestamp(started_at // 1000) AS started_at,
         make_timestamp(ended_at // 1000) AS ended_at,
         {ssid} AS start_station_id, {ssname} AS start_station_name,
         {slat} AS start_station_latitude, {slng} AS start_station_longitude,
         {esid} AS end_station_id, {esname} AS end_station_name,
         {elat} AS end_station_latitude, {elng} AS end_station_longitude,
         member_casual
  FROM {raw}
),
ranked{s} AS (
  SELECT *, row_number() OVER (
           PARTITION BY {part}ride_id, start_station_id, end_station_id
           ORDER BY ended_at NULLS FIRST, started_at NULLS FIRST, rideable_type NULLS FIRST,
                    start_station_name NULLS FIRST, start_station_latitude NULLS FIRST,
                    start_station_longitude NULLS FIRST, end_station_name NULLS FIRST,
                    end_station_latitude NULLS FIRST, end_station_longitude NULLS FIRST,
                    member_casual NULLS FIRST) AS rn
  FROM staged{s}
),
intermediate{s} AS (
  SELECT {keep}{trip_key} AS trip_id, ride_id, rideable_type, started_at, ended_at,
         start_station_id, start_station_name, start_station_latitude, start_station_longitude,
         end_station_id, end_station_name, end_station_latitude, end_station_longitude,
         {pickup} AS pickup_type, {dropoff} AS dropoff_type, member_casual
  FROM ranked{s} WHERE rn = 1
),
station_endpoints{s} AS (
  SELECT {keep}start_station_id AS station_id, {trim_sname} AS station_name, started_at
  FROM intermediate{s} WHERE start_station_id IS NOT NULL
  UNION ALL
  SELECT {keep}end_station_id, {trim_ename}, started_at
  FROM intermediate{s} WHERE end_station_id IS NOT NULL
),
dim_stations{s} AS (
  SELECT {keep}station_id, station_name FROM (
    SELECT *, row_number() OVER (PARTITION BY {part}station_id ORDER BY station_name NULLS FIRST) AS rn
    FROM station_endpoints{s}) WHERE rn = 1
),
coordinates{s} AS (
  SELECT {keep}start_station_latitude AS latitude, start_station_longitude AS longitude FROM intermediate{s}
  WHERE start_station_latitude IS NOT NULL AND start_station_longitude IS NOT NULL
  UNION ALL
  SELECT {keep}end_station_latitude, end_station_longitude FROM intermediate{s}
  WHERE end_station_latitude IS NOT NULL AND end_station_longitude IS NOT NULL
),
dim_location{s} AS (
  SELECT DISTINCT {keep}{location_key} AS location_id, latitude, longitude FROM coordinates{s}
),
fct_trips{s} AS (
  SELECT {keep}trip_id, ride_id, {start_key} AS start_location_id, {end_key} AS end_location_id,
         start_station_id, end_station_id, rideable_type, started_at, ended_at,
         (epoch_us(ended_at) - epoch_us(started_at)) // 60000000 AS trip_duration_minutes,
         {distance} AS trip_distance_meters, pickup_type, dropoff_type, member_casual
  FROM intermediate{s}
)"""


def model_ctes(raw: str = "trip_rows", suffix: str = "", by: str | None = None) -> str:
    """The model layers as CTEs over ``raw``; with ``by`` every layer is computed per value of ``by``."""
    keep = f"{by}, " if by else ""
    part = f"{by}, " if by else ""

    return _MODEL_CTES.format(
        s=suffix,
        raw=raw,
        keep=keep,
        part=part,
        ssid=_trim("start_station_id"),
        ssname=_trim("start_station_name"),
        esid=_trim("end_station_id"),
        esname=_trim("end_station_name"),
        slat=_finite("start_lat"),
        slng=_finite("start_lng"),
        elat=_finite("end_lat"),
        elng=_finite("end_lng"),
        trip_key=TRIP_KEY,
        pickup=_label("start", "pickup"),
        dropoff=_label("end", "dropoff"),
        trim_sname=_trim("start_station_name"),
        trim_ename=_trim("end_station_name"),
        location_key=LOCATION_KEY,
        start_key=_location_key("start_station_latitude", "start_station_longitude"),
        end_key=_location_key("end_station_latitude", "end_station_longitude"),
        distance=_haversine("start_station_latitude", "start_station_longitude", "end_station_latitude", "end_station_longitude"),
    )


MODELS = "WITH " + model_ctes()
FACT_SELECT_LIST = (
    "trip_id, ride_id, start_location_id, end_location_id, start_station_id, end_station_id, "
    "rideable_type, started_at, ended_at, trip_duration_minutes, "
    f"round(trip_distance_meters, {DECIMALS}) AS trip_distance_meters, pickup_type, dropoff_type, member_casual"
)

STAGE_TRIPS_SQL = MODELS + """
SELECT ride_id, rideable_type, started_at, ended_at, start_station_id, start_station_name,
       start_station_latitude, start_station_longitude, end_station_id, end_station_name,
       end_station_latitude, end_station_longitude, member_casual
FROM staged"""

INTERMEDIATE_TRIPS_SQL = MODELS + "\nSELECT * FROM intermediate"

DEDUP_REMOVED_ROWS_SQL = MODELS + """
SELECT ride_id, rideable_type, started_at, ended_at, start_station_id, start_station_name,
       start_station_latitude, start_station_longitude, end_station_id, end_station_name,
       end_station_latitude, end_station_longitude, member_casual,
       first_value(ended_at) OVER (PARTITION BY ride_id, start_station_id, end_station_id ORDER BY rn) AS kept_ended_at_w,
       rn
FROM ranked"""
DEDUP_REMOVED_ROWS_SQL = (
    "SELECT * EXCLUDE (kept_ended_at_w, rn), kept_ended_at_w AS kept_ended_at FROM ("
    + DEDUP_REMOVED_ROWS_SQL
    + ") WHERE rn > 1"
)

DIM_STATIONS_SQL = MODELS + "\nSELECT station_id, station_name FROM dim_stations"
DIM_LOCATION_SQL = MODELS + "\nSELECT location_id, latitude, longitude FROM dim_location"
FCT_TRIPS_SQL = MODELS + f"\nSELECT {FACT_SELECT_LIST} FROM fct_trips"
FACT_BY_MONTH_SQL = (
    MODELS + f"\nSELECT {FACT_SELECT_LIST}, CAST(strftime(started_at, '%Y%m') AS INTEGER) AS started_month FROM fct_trips"
)
FACT_JULY_2025_SQL = (
    MODELS
    + f"\nSELECT {FACT_SELECT_LIST} FROM fct_trips"
    + "\nWHERE started_at >= TIMESTAMP '2025-07-01 00:00:00' AND started_at < TIMESTAMP '2025-08-01 00:00:00'"
)

STATION_NAME_VARIANTS_SQL = MODELS + """
SELECT station_id, station_name, count(*) AS endpoint_count,
       min(started_at) AS first_seen, max(started_at) AS last_seen
FROM station_endpoints GROUP BY station_id, station_name"""

STATION_RENAME_TIMELINE_SQL = MODELS + """
, per_name AS (
  SELECT station_id, CAST(strftime(started_at, '%Y%m') AS INTEGER) AS started_month, station_name, count(*) AS uses
  FROM station_endpoints GROUP BY ALL
), months AS (
  SELECT station_id, started_month,
         arg_min(station_name, (-uses, station_name)) FILTER (WHERE station_name IS NOT NULL) AS station_name,
         count(station_name) AS name_count, CAST(sum(uses) AS BIGINT) AS endpoint_count
  FROM per_name GROUP BY station_id, started_month
)
, timeline AS (
  SELECT *, last_value(station_name IGNORE NULLS) OVER (
           PARTITION BY station_id ORDER BY started_month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
         ) AS previous_name
  FROM months
)
SELECT *, coalesce(station_name <> previous_name, false) AS renamed FROM timeline"""

# Profiling over raw rows ----------------------------------------------------

_BLANK_ENDPOINTS = """
WITH ends AS (
  SELECT 'start' AS endpoint, start_station_id AS sid, start_lat AS latitude, start_lng AS longitude,
         rideable_type, member_casual FROM trip_rows
  UNION ALL
  SELECT 'end', end_station_id, end_lat, end_lng, rideable_type, member_casual FROM trip_rows
), blanks AS (SELECT * FROM ends WHERE sid = '')
"""

BLANK_STATION_COUNTS_SQL = """
SELECT CAST(count_if(start_station_id = '') AS BIGINT) AS blank_start_ids,
       CAST(count_if(end_station_id = '') AS BIGINT) AS blank_end_ids
FROM trip_rows"""

BLANKS_BY_BIKE_TYPE_SQL = _BLANK_ENDPOINTS + """
SELECT endpoint, rideable_type, count(rideable_type) AS blank_count FROM blanks GROUP BY ALL"""

BLANKS_BY_RIDER_SQL = _BLANK_ENDPOINTS + """
SELECT endpoint, member_casual, count(member_casual) AS blank_count FROM blanks GROUP BY ALL"""

BLANKS_BY_RIDER_AND_BIKE_SQL = _BLANK_ENDPOINTS + """
SELECT endpoint, member_casual, rideable_type, count(member_casual) AS blank_count FROM blanks GROUP BY ALL"""

BLANK_HOTSPOTS_SQL = _BLANK_ENDPOINTS + """
SELECT endpoint, latitude, longitude, count(*) AS blank_count FROM blanks GROUP BY ALL
ORDER BY blank_count DESC, endpoint NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST"""

BLANK_SHARES_SQL = _BLANK_ENDPOINTS + f"""
SELECT endpoint, member_casual, rideable_type, count(*) AS blank_count,
       round(count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY endpoint), {DECIMALS}) AS share_pct
FROM blanks GROUP BY endpoint, member_casual, rideable_type"""

BLANK_ENDS_BY_ORIGIN_SQL = """
SELECT start_station_id, count(start_station_id) AS blank_end_count
FROM trip_rows WHERE end_station_id = '' GROUP BY start_station_id
ORDER BY blank_end_count DESC, start_station_id NULLS FIRST"""

BLANK_ENDS_BY_ORIGIN_AND_BIKE_SQL = """
SELECT start_station_id, rideable_type, count(start_station_id) AS blank_end_count
FROM trip_rows WHERE end_station_id = '' GROUP BY start_station_id, rideable_type
ORDER BY blank_end_count DESC, start_station_id NULLS FIRST, rideable_type NULLS FIRST"""

BLANK_OVERLAP_SHARE_SQL = f"""
SELECT rideable_type, count(*) AS blank_end_count,
       CAST(count_if(start_station_id = '') AS BIGINT) AS both_blank_count,
       round(count_if(start_station_id = '') * 100.0 / count(*), {DECIMALS}) AS share_pct
FROM trip_rows WHERE end_station_id = '' GROUP BY rideable_type"""

POPULATED_ID_COUNTS_SQL = """
SELECT count(ride_id) AS ride_ids,
       CAST(count_if(start_station_id <> '') AS BIGINT) AS start_ids,
       CAST(count_if(end_station_id <> '') AS BIGINT) AS end_ids
FROM trip_rows"""

_ID_VALUES = """
WITH ids AS (
  SELECT 'ride_id' AS column_name, ride_id AS value FROM trip_rows
  UNION ALL SELECT 'start_station_id', start_station_id FROM trip_rows
  UNION ALL SELECT 'end_station_id', end_station_id FROM trip_rows
)"""

ID_LENGTH_PROFILE_SQL = _ID_VALUES + """
SELECT column_name, CAST(length(value) AS INTEGER) AS id_length, count(*) AS value_count
FROM ids WHERE value IS NOT NULL AND value <> '' GROUP BY ALL"""

ID_LENGTH_VIOLATIONS_SQL = _ID_VALUES + """
SELECT column_name, value, count(*) AS occurrences FROM ids
WHERE value <> '' AND length(value) <> CASE column_name WHEN 'ride_id' THEN 16 ELSE 8 END
GROUP BY ALL"""

LOAD_MONTH_COUNTS_SQL = """
WITH d AS (SELECT load_month, count(*) AS n FROM (SELECT DISTINCT * FROM trip_rows) GROUP BY load_month)
SELECT t.load_month, count(*) AS row_count, count(DISTINCT t.ride_id) AS ride_ids,
       count(*) - any_value(d.n) AS repeated_rows
FROM trip_rows t JOIN d ON t.load_month = d.load_month GROUP BY t.load_month"""

LATE_ARRIVAL_PROFILE_SQL = """
SELECT load_month, CAST(strftime(make_timestamp(started_at // 1000), '%Y%m') AS INTEGER) AS start_month,
       count(*) AS row_count
FROM trip_rows GROUP BY ALL"""

SOURCE_FRESHNESS_SQL = """
SELECT m AS max_started_at,
       CASE WHEN m IS NULL THEN 'error'
            WHEN TIMESTAMP '2025-12-15 00:00:00' - m > INTERVAL 90 DAY THEN 'error'
            WHEN TIMESTAMP '2025-12-15 00:00:00' - m > INTERVAL 60 DAY THEN 'warn'
            ELSE 'pass' END AS status
FROM (SELECT make_timestamp(max(started_at) // 1000) AS m FROM trip_rows)"""

STREAM_BLANK_STATION_COUNTS_SQL = """
SELECT load_month, count(*) AS row_count,
       CAST(count_if(start_station_id = '') AS BIGINT) AS blank_start_ids,
       CAST(count_if(end_station_id = '') AS BIGINT) AS blank_end_ids
FROM trip_rows GROUP BY load_month"""

# Reports ---------------------------------------------------------------------

MEMBERSHIP_REPORT_SQL = MODELS + f"""
SELECT member_casual, round(avg(trip_duration_minutes), {DECIMALS}) AS avg_trip_duration_minutes,
       round(avg(trip_distance_meters), {DECIMALS}) AS avg_trip_distance_meters
FROM fct_trips GROUP BY member_casual"""

PICKUP_MAP_REPORT_SQL = MODELS + """
SELECT l.latitude, l.longitude, f.pickup_type, count(*) AS trip_count
FROM fct_trips f JOIN dim_location l ON f.start_location_id = l.location_id GROUP BY ALL"""

DROPOFF_MAP_REPORT_SQL = MODELS + """
SELECT l.latitude, l.longitude, f.dropoff_type, count(*) AS trip_count
FROM fct_trips f JOIN dim_location l ON f.end_location_id = l.location_id GROUP BY ALL"""

PICKUP_MAP_JULY_2025_SQL = MODELS + """
SELECT l.latitude, l.longitude, f.pickup_type, count(*) AS trip_count
FROM fct_trips f JOIN dim_location l ON f.start_location_id = l.location_id
WHERE f.started_at >= TIMESTAMP '2025-07-01 00:00:00' AND f.started_at < TIMESTAMP '2025-08-01 00:00:00'
GROUP BY ALL"""

MEMBERSHIP_REPORT_BY_MONTH_SQL = MODELS + f"""
SELECT CAST(strftime(started_at, '%Y%m') AS INTEGER) AS started_month, member_casual, count(*) AS trip_count,
       round(avg(trip_duration_minutes), {DECIMALS}) AS avg_trip_duration_minutes,
       round(avg(trip_distance_meters), {DECIMALS}) AS avg_trip_distance_meters
FROM fct_trips GROUP BY ALL"""

ENDPOINT_TYPE_MIX_SQL = MODELS + f"""
SELECT started_month, rideable_type, pickup_type, dropoff_type,
       count(*) AS trip_count,
       round(count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY started_month), {DECIMALS}) AS share_pct
FROM (SELECT *, CAST(strftime(started_at, '%Y%m') AS INTEGER) AS started_month FROM fct_trips)
GROUP BY started_month, rideable_type, pickup_type, dropoff_type"""

# Checks ------------------------------------------------------------------------

NOT_NULL_VIOLATIONS_SQL = MODELS + """
SELECT 'raw' AS model, 'ride_id' AS column_name, CAST(count_if(ride_id IS NULL) AS BIGINT) AS failures FROM trip_rows
UNION ALL SELECT 'raw', 'started_at', count_if(started_at IS NULL) FROM trip_rows
UNION ALL SELECT 'raw', 'ended_at', count_if(ended_at IS NULL) FROM trip_rows
UNION ALL SELECT 'staged', 'ride_id', count_if(ride_id IS NULL) FROM staged
UNION ALL SELECT 'staged', 'started_at', count_if(started_at IS NULL) FROM staged
UNION ALL SELECT 'staged', 'ended_at', count_if(ended_at IS NULL) FROM staged
UNION ALL SELECT 'intermediate', 'trip_id', count_if(trip_id IS NULL) FROM intermediate
UNION ALL SELECT 'intermediate', 'ride_id', count_if(ride_id IS NULL) FROM intermediate
UNION ALL SELECT 'dim_stations', 'station_id', count_if(station_id IS NULL) FROM dim_stations
UNION ALL SELECT 'dim_location', 'location_id', count_if(location_id IS NULL) FROM dim_location
UNION ALL SELECT 'dim_location', 'latitude', count_if(latitude IS NULL) FROM dim_location
UNION ALL SELECT 'dim_location', 'longitude', count_if(longitude IS NULL) FROM dim_location
UNION ALL SELECT 'fct_trips', 'trip_id', count_if(trip_id IS NULL) FROM fct_trips
UNION ALL SELECT 'fct_trips', 'ride_id', count_if(ride_id IS NULL) FROM fct_trips
UNION ALL SELECT 'fct_trips', 'started_at', count_if(started_at IS NULL) FROM fct_trips
UNION ALL SELECT 'fct_trips', 'ended_at', count_if(ended_at IS NULL) FROM fct_trips"""


def _unique(model: str, rel: str, col: str) -> str:
    return (
        f"SELECT '{model}' AS model, '{col}' AS column_name, CAST({col} AS VARCHAR) AS value, count(*) AS occurrences "
        f"FROM {rel} WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1"
    )


_UNIQUE_PARTS = [
    ("raw", "trip_rows", "ride_id"),
    ("staged", "staged", "ride_id"),
    ("intermediate", "intermediate", "trip_id"),
    ("dim_stations", "dim_stations", "station_id"),
    ("dim_location", "dim_location", "location_id"),
    ("fct_trips", "fct_trips", "trip_id"),
]
UNIQUE_VIOLATIONS_SQL = MODELS + "\n" + "\nUNION ALL\n".join(_unique(*p) for p in _UNIQUE_PARTS)

_ACCEPTED = {
    "rideable_type": "('classic_bike', 'electric_bike')",
    "member_casual": "('member', 'casual')",
    "pickup_type": "('dockless_pickup', 'missing_station_unknown', 'station_pickup')",
    "dropoff_type": "('dockless_dropoff', 'missing_station_unknown', 'station_dropoff')",
}
_ACCEPTED_PARTS = [
    ("staged", "rideable_type"),
    ("staged", "member_casual"),
    ("intermediate", "rideable_type"),
    ("intermediate", "pickup_type"),
    ("intermediate", "dropoff_type"),
    ("intermediate", "member_casual"),
    ("fct_trips", "rideable_type"),
    ("fct_trips", "pickup_type"),
    ("fct_trips", "dropoff_type"),
    ("fct_trips", "member_casual"),
]


def _accepted(model: str, col: str) -> str:
    return (
        f"SELECT '{model}' AS model, '{col}' AS column_name, {col} AS value, count(*) AS occurrences "
        f"FROM {model} WHERE {col} NOT IN {_ACCEPTED[col]} GROUP BY {col}"
    )


ACCEPTED_VALUES_VIOLATIONS_SQL = MODELS + "\n" + "\nUNION ALL\n".join(_accepted(*p) for p in _ACCEPTED_PARTS)

NON_NEGATIVE_VIOLATIONS_SQL = MODELS + f"""
SELECT ride_id, started_at, ended_at, start_station_id, end_station_id,
       'trip_duration_minutes' AS measure, CAST(trip_duration_minutes AS DOUBLE) AS value
FROM fct_trips WHERE trip_duration_minutes < 0
UNION ALL
SELECT ride_id, started_at, ended_at, start_station_id, end_station_id,
       'trip_distance_meters', round(trip_distance_meters, {DECIMALS})
FROM fct_trips WHERE trip_distance_meters < 0"""


def _relationships(model: str, fact: str, stations: str, locations: str) -> str:
    parts = []
    for col, parent, field in (
        ("start_location_id", locations, "location_id"),
        ("end_location_id", locations, "location_id"),
        ("start_station_id", stations, "station_id"),
        ("end_station_id", stations, "station_id"),
    ):
        parts.append(
            f"SELECT '{model}' AS model, '{col}' AS column_name, {col} AS value, count(*) AS occurrences "
            f"FROM {fact} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {field} FROM {parent}) GROUP BY {col}"
        )
    return "\nUNION ALL\n".join(parts)


_SUMMARY = """
, not_null AS ({not_null}),
unique_v AS ({unique}),
accepted_v AS ({accepted}),
rel_v AS ({relationships}),
summary AS (
  SELECT model, column_name, 'not_null' AS "check", failures FROM not_null
  UNION ALL SELECT p.model, p.column_name, 'unique', count(u.value)
    FROM (VALUES {unique_checks}) p(model, column_name)
    LEFT JOIN unique_v u ON u.model = p.model AND u.column_name = p.column_name GROUP BY ALL
  UNION ALL SELECT p.model, p.column_name, 'accepted_values', count(a.value)
    FROM (VALUES {accepted_checks}) p(model, column_name)
    LEFT JOIN accepted_v a ON a.model = p.model AND a.column_name = p.column_name GROUP BY ALL
  UNION ALL SELECT p.model, p.column_name, 'relationships', CAST(coalesce(sum(r.occurrences), 0) AS BIGINT)
    FROM (VALUES ('fct_trips', 'start_location_id'), ('fct_trips', 'end_location_id'),
                 ('fct_trips', 'start_station_id'), ('fct_trips', 'end_station_id')) p(model, column_name)
    LEFT JOIN rel_v r ON r.column_name = p.column_name GROUP BY ALL
)
SELECT model, column_name, "check", CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures > 0 THEN 'fail' ELSE 'pass' END AS status
FROM summary"""


def _strip_models(sql: str) -> str:
    return sql[len(MODELS):]


RUN_QUALITY_SUITE_SQL = MODELS + _SUMMARY.format(
    not_null=_strip_models(NOT_NULL_VIOLATIONS_SQL),
    unique=_strip_models(UNIQUE_VIOLATIONS_SQL),
    accepted=_strip_models(ACCEPTED_VALUES_VIOLATIONS_SQL),
    relationships=_relationships("fct_trips", "fct_trips", "dim_stations", "dim_location"),
    unique_checks=", ".join(f"('{m}', '{c}')" for m, _, c in _UNIQUE_PARTS),
    accepted_checks=", ".join(f"('{m}', '{c}')" for m, c in _ACCEPTED_PARTS),
)

# Incremental refresh -------------------------------------------------------------
#
# Run k loads month k and computes the models over raw rows with load_month <= k.
# The stored fact only grows, so the mark before run k is the running maximum
# of the computed facts' starts over earlier runs; rows at or after it (less
# the look-back) are upserted, and each trip keeps the version of its last
# writing run.  Stored dimensions hold every key any run computed, each with
# the row of the last run that computed it.


def _incremental(lookback_days: int) -> str:
    cte = model_ctes("runs_raw", "_k", by="k")
    return f"""
WITH runs AS (SELECT DISTINCT load_month AS k FROM trip_rows),
runs_raw AS (SELECT r.k, t.* FROM runs r JOIN trip_rows t ON t.load_month <= r.k),
{cte},
computed_max AS (SELECT k, max(started_at) AS m FROM fct_trips_k GROUP BY k),
marks AS (
  SELECT r.k, coalesce(max(c.m) OVER (ORDER BY r.k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                       TIMESTAMP '1900-01-01 00:00:00') AS mark,
         row_number() OVER (ORDER BY r.k) AS run_no
  FROM runs r LEFT JOIN computed_max c ON c.k = r.k
),
written AS (
  SELECT f.* FROM fct_trips_k f JOIN marks m ON f.k = m.k
  WHERE m.run_no = 1 OR f.started_at >= m.mark - INTERVAL {lookback_days} DAY
),
incremental_fact AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY k DESC) AS rn FROM written) WHERE rn = 1
),
stored_stations AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY k DESC) AS rn FROM dim_stations_k) WHERE rn = 1
),
stored_locations AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY k DESC) AS rn FROM dim_location_k) WHERE rn = 1
)"""


INCREMENTAL_MODELS = _incremental(0)
REFRESH_MARTS_INCREMENTAL_SQL = INCREMENTAL_MODELS + f"\nSELECT {FACT_SELECT_LIST} FROM incremental_fact"
REFRESH_WITH_LOOKBACK_SQL = _incremental(2) + f"\nSELECT {FACT_SELECT_LIST} FROM incremental_fact"
STATION_DIMENSION_AFTER_REFRESH_SQL = INCREMENTAL_MODELS + "\nSELECT station_id, station_name FROM stored_stations"
INCREMENTAL_MEMBERSHIP_REPORT_SQL = INCREMENTAL_MODELS + f"""
SELECT member_casual, round(avg(trip_duration_minutes), {DECIMALS}) AS avg_trip_duration_minutes,
       round(avg(trip_distance_meters), {DECIMALS}) AS avg_trip_distance_meters
FROM incremental_fact GROUP BY member_casual"""

FACT_SCHEMA_GROWTH_SQL = INCREMENTAL_MODELS + f"""
SELECT {FACT_SELECT_LIST},
       CASE WHEN k > 202506 THEN (epoch_us(ended_at) - epoch_us(started_at)) // 1000000 END AS trip_duration_seconds
FROM incremental_fact"""

_FULL_IN_INCREMENTAL = model_ctes("trip_rows", "")

RELATIONSHIP_VIOLATIONS_SQL = (
    INCREMENTAL_MODELS
    + ",\n"
    + _FULL_IN_INCREMENTAL
    + "\n"
    + _relationships("fct_trips_full", "fct_trips", "dim_stations", "dim_location")
    + "\nUNION ALL\n"
    + _relationships("fct_trips_incremental", "incremental_fact", "stored_stations", "stored_locations")
)

_KEY_MATCH = " AND ".join(
    f"a.{c} IS NOT DISTINCT FROM b.{c}"
    for c in ("ride_id", "started_at", "ended_at", "start_station_id", "end_station_id")
)

INCREMENTAL_VS_FULL_GAP_SQL = (
    INCREMENTAL_MODELS
    + ",\n"
    + _FULL_IN_INCREMENTAL
    + f""",
gaps AS (
  SELECT 'missing_incremental' AS side, a.ride_id, a.started_at, a.ended_at, a.start_station_id, a.end_station_id
  FROM fct_trips a WHERE NOT EXISTS (SELECT 1 FROM incremental_fact b WHERE {_KEY_MATCH})
  UNION ALL
  SELECT 'extra_incremental', a.ride_id, a.started_at, a.ended_at, a.start_station_id, a.end_station_id
  FROM incremental_fact a WHERE NOT EXISTS (SELECT 1 FROM fct_trips b WHERE {_KEY_MATCH})
),
first_load AS (
  SELECT load_month, ride_id, make_timestamp(started_at // 1000) AS started_at,
         make_timestamp(ended_at // 1000) AS ended_at,
         {_trim("start_station_id")} AS start_station_id, {_trim("end_station_id")} AS end_station_id
  FROM trip_rows
)
SELECT a.side, a.ride_id, a.started_at, a.ended_at, a.start_station_id, a.end_station_id,
       (SELECT min(b.load_month) FROM first_load b WHERE {_KEY_MATCH}) AS load_month
FROM gaps a"""
)

# Operations reports ---------------------------------------------------------------

STATION_DAILY_FLOW_SQL = MODELS + """
, ends AS (
  SELECT start_station_id AS station_id, CAST(started_at AS DATE) AS trip_date, 1 AS pickup FROM fct_trips
  WHERE start_station_id IS NOT NULL
  UNION ALL
  SELECT end_station_id, CAST(ended_at AS DATE), 0 FROM fct_trips WHERE end_station_id IS NOT NULL
)
SELECT station_id, trip_date, CAST(sum(pickup) AS BIGINT) AS pickups, CAST(sum(1 - pickup) AS BIGINT) AS dropoffs,
       CAST(sum(1 - pickup) - sum(pickup) AS BIGINT) AS net_flow
FROM ends GROUP BY station_id, trip_date"""

HOURLY_DEMAND_PROFILE_SQL = MODELS + f"""
SELECT CAST(dayofweek(started_at) + 1 AS INTEGER) AS weekday, CAST(hour(started_at) AS INTEGER) AS start_hour,
       member_casual, count(*) AS trip_count,
       round(avg(trip_duration_minutes), {DECIMALS}) AS avg_trip_duration_minutes
FROM fct_trips GROUP BY ALL"""


STATION_PAIR_FLOWS_SQL = MODELS + """
, pairs AS (
  SELECT start_station_id, end_station_id, count(*) AS trip_count, median(trip_duration_minutes) AS median_duration_minutes
  FROM fct_trips WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL GROUP BY ALL
)
SELECT p.start_station_id, p.end_station_id, p.trip_count, coalesce(b.trip_count, 0) AS return_count, p.median_duration_minutes
FROM pairs p LEFT JOIN pairs b ON b.start_station_id = p.end_station_id AND b.end_station_id = p.start_station_id"""

PEAK_BIKES_IN_USE_SQL = MODELS + """
, trips AS (SELECT rideable_type, started_at, ended_at FROM fct_trips WHERE ended_at > started_at),
changes AS (
  SELECT rideable_type, started_at AS moment, 1 AS change FROM trips
  UNION ALL SELECT rideable_type, ended_at, -1 FROM trips
  UNION ALL SELECT DISTINCT rideable_type, date_trunc('day', started_at), 0 FROM trips
),
balances AS (SELECT rideable_type, moment, sum(change) OVER (PARTITION BY rideable_type ORDER BY moment) AS under_way FROM changes)
SELECT CAST(moment AS DATE) AS day, rideable_type, CAST(max(under_way) AS BIGINT) AS peak_trips,
       arg_min(moment, (-under_way, moment)) AS peak_at
FROM balances b
WHERE EXISTS (SELECT 1 FROM trips t WHERE t.rideable_type IS NOT DISTINCT FROM b.rideable_type AND CAST(t.started_at AS DATE) = CAST(b.moment AS DATE))
GROUP BY CAST(moment AS DATE), rideable_type"""

STATION_OVERNIGHT_STOCK_SQL = MODELS + """
, changes AS (
  SELECT start_station_id AS station_id, started_at AS moment, -1 AS change FROM fct_trips
  UNION ALL SELECT end_station_id, ended_at, 1 FROM fct_trips
),
balances AS (
  SELECT station_id, CAST(moment AS DATE) AS day, sum(change) OVER (PARTITION BY station_id, CAST(moment AS DATE) ORDER BY moment) AS balance
  FROM changes WHERE station_id IS NOT NULL AND moment IS NOT NULL
)
SELECT station_id, day, CAST(greatest(-min(balance), 0) AS BIGINT) AS bikes_needed, CAST(greatest(max(balance), 0) AS BIGINT) AS docks_needed
FROM balances GROUP BY station_id, day"""


NEW_MONTH_STATION_CHECK_SQL = (
    MODELS
    + ", earlier AS (SELECT * FROM trip_rows WHERE load_month <= 202508), "
    + model_ctes("earlier", "_known")
    + """,
ends AS (
  SELECT unnest(['start_station_id', 'end_station_id']) AS column_name, unnest([start_station_id, end_station_id]) AS value
  FROM intermediate WHERE started_at >= TIMESTAMP '2025-09-01 00:00:00'
)
SELECT column_name, value, count(*) AS occurrences FROM ends
WHERE value IS NOT NULL AND value NOT IN (SELECT station_id FROM dim_stations_known) GROUP BY ALL"""
)
