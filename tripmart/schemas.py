"""Schemas of every table the pipeline reads or writes, in output column order."""

from pyspark.sql import types as T

# The 13 columns of a delivered trip row, in the order of the monthly extracts.
TRIP_TEXT_COLUMNS = [
    "ride_id",
    "rideable_type",
    "started_at",
    "ended_at",
    "start_station_name",
    "start_station_id",
    "end_station_name",
    "end_station_id",
    "start_lat",
    "start_lng",
    "end_lat",
    "end_lng",
    "member_casual",
]

RAW_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("ride_id", T.StringType()),
        T.StructField("rideable_type", T.StringType()),
        T.StructField("started_at", T.LongType()),
        T.StructField("ended_at", T.LongType()),
        T.StructField("start_station_name", T.StringType()),
        T.StructField("start_station_id", T.StringType()),
        T.StructField("end_station_name", T.StringType()),
        T.StructField("end_station_id", T.StringType()),
        T.StructField("start_lat", T.DoubleType()),
        T.StructField("start_lng", T.DoubleType()),
        T.StructField("end_lat", T.DoubleType()),
        T.StructField("end_lng", T.DoubleType()),
        T.StructField("member_casual", T.StringType()),
    ]
)

# The raw table adds the month of the load that delivered the row.
RAW_SCHEMA = T.StructType(RAW_TRIP_SCHEMA.fields + [T.StructField("load_month", T.IntegerType())])
RAW_COLUMNS = RAW_SCHEMA.fieldNames()

TEXT_ROW_SCHEMA = T.StructType(
    [T.StructField("path", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in TRIP_TEXT_COLUMNS]
)

STAGED_COLUMNS = [
    "ride_id",
    "rideable_type",
    "started_at",
    "ended_at",
    "start_station_id",
    "start_station_name",
    "start_station_latitude",
    "start_station_longitude",
    "end_station_id",
    "end_station_name",
    "end_station_latitude",
    "end_station_longitude",
    "member_casual",
]

INTERMEDIATE_COLUMNS = (
    ["trip_id"] + STAGED_COLUMNS[:12] + ["pickup_type", "dropoff_type", "member_casual"]
)

# Natural key of a deduplicated trip: one kept row per ride and station pair.
TRIP_GROUP_KEY = ["ride_id", "start_station_id", "end_station_id"]

DIM_STATIONS_COLUMNS = ["station_id", "station_name"]
DIM_LOCATION_COLUMNS = ["location_id", "latitude", "longitude"]

FACT_COLUMNS = [
    "trip_id",
    "ride_id",
    "start_location_id",
    "end_location_id",
    "start_station_id",
    "end_station_id",
    "rideable_type",
    "started_at",
    "ended_at",
    "trip_duration_minutes",
    "trip_distance_meters",
    "pickup_type",
    "dropoff_type",
    "member_casual",
]

# Columns that identify one fact row in comparisons between builds.
FACT_MATCH_KEY = ["ride_id", "started_at", "ended_at", "start_station_id", "end_station_id"]

# Declared value domains of the categorical columns.
ACCEPTED_RIDEABLE_TYPES = ["classic_bike", "electric_bike"]
ACCEPTED_MEMBER_CASUAL = ["member", "casual"]
ACCEPTED_PICKUP_TYPES = ["dockless_pickup", "missing_station_unknown", "station_pickup"]
ACCEPTED_DROPOFF_TYPES = ["dockless_dropoff", "missing_station_unknown", "station_dropoff"]
