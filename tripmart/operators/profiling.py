"""Missing-value and load profiling on raw trip rows, before any cleaning.

A station id is *blank* when it is exactly ``''``: no trimming, so NULL, a
space or a tab is not blank.  Every operator here is a filter plus a grouped
aggregate with map-side combining; the per-endpoint ones turn each raw row
into at most two endpoint rows in a single scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions import id_length, month_key, nanos_to_timestamp
from tripmart.schemas import RAW_COLUMNS

ENDPOINTS = ("start", "end")


def filter_blank(raw: DataFrame, col: str, blank: bool = True) -> DataFrame:
    """Rows whose untrimmed ``col`` is (or, with ``blank=False``, is not) exactly ``''``; NULL matches neither."""
    return raw.where(F.col(col) == "") if blank else raw.where(F.col(col) != "")


def blank_endpoints(raw: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """One row per blank station id at either end: ``endpoint``, the end's raw coordinates and ``carry``.

    A row with both ids blank gives two endpoint rows.  The filter on the two
    ids is applied before the rows are split, so it reaches the Parquet scan.
    """
    carry = carry or []

    def end(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("endpoint"),
            (F.col(f"{name}_station_id") == "").alias("_blank"),
            F.col(f"{name}_lat").alias("latitude"),
            F.col(f"{name}_lng").alias("longitude"),
            *[F.col(c) for c in carry],
        )

    either = (F.col("start_station_id") == "") | (F.col("end_station_id") == "")
    return (
        raw.where(either)
        .select(F.inline(F.array(*[end(e) for e in ENDPOINTS])))
        .where(F.col("_blank"))
        .drop("_blank")
    )


def order_by_count(counts: DataFrame, count_col: str, keys: list[str]) -> DataFrame:
    """Largest count first; ties broken by the keys ascending, NULL first."""
    return counts.orderBy(F.desc(count_col), *[F.asc_nulls_first(k) for k in keys])


def blank_station_counts(raw: DataFrame) -> DataFrame:
    """Rows with a blank start station id and rows with a blank end station id."""
    return raw.agg(
        F.count_if(F.col("start_station_id") == "").alias("blank_start_ids"),
        F.count_if(F.col("end_station_id") == "").alias("blank_end_ids"),
    )


def blanks_by(raw: DataFrame, keys: list[str], counted: str | None = None) -> DataFrame:
    """Blank ids per endpoint and ``keys``; ``blank_count`` counts rows where ``counted`` is not NULL.

    With ``counted=None`` every row counts.
    """
    measure = F.count(F.col(counted)) if counted else F.count(F.lit(1))
    return (
        blank_endpoints(raw, keys)
        .groupBy("endpoint", *keys)
        .agg(measure.alias("blank_count"))
    )


def blanks_by_bike_type(raw: DataFrame) -> DataFrame:
    """Blank ids per bike type at each end; the NULL bike type reports 0."""
    return blanks_by(raw, ["rideable_type"], "rideable_type")


def blanks_by_rider(raw: DataFrame) -> DataFrame:
    """Blank ids per rider category at each end; the NULL category reports 0."""
    return blanks_by(raw, ["member_casual"], "member_casual")


def blanks_by_rider_and_bike(raw: DataFrame) -> DataFrame:
    """Blank ids per rider category and bike type at each end, counting known categories."""
    return blanks_by(raw, ["member_casual", "rideable_type"], "member_casual")


def blank_ends_by_origin(raw: DataFrame, by_bike_type: bool = False) -> DataFrame:
    """Blank end ids per raw start station id (and bike type), largest first.

    ``''`` and NULL start ids are groups; the NULL group counts 0.
    """
    keys = ["start_station_id"] + (["rideable_type"] if by_bike_type else [])
    counts = (
        filter_blank(raw, "end_station_id")
        .groupBy(*keys)
        .agg(F.count("start_station_id").alias("blank_end_count"))
    )
    return order_by_count(counts, "blank_end_count", keys)


def blank_hotspots(raw: DataFrame) -> DataFrame:
    """Blank ids per endpoint and exact raw coordinate, largest first; NULL and NaN are groups."""
    counts = blank_endpoints(raw).groupBy("endpoint", "latitude", "longitude").agg(
        F.count(F.lit(1)).alias("blank_count")
    )
    return order_by_count(counts, "blank_count", ["endpoint", "latitude", "longitude"])


def populated_id_counts(raw: DataFrame) -> DataFrame:
    """Rows with a ride id, and rows with a non-blank station id at each end."""
    return raw.agg(
        F.count("ride_id").alias("ride_ids"),
        F.count_if(F.col("start_station_id") != "").alias("start_ids"),
        F.count_if(F.col("end_station_id") != "").alias("end_ids"),
    )


def id_length_profile(raw: DataFrame) -> DataFrame:
    """Rows per identifier column and length, over values neither NULL nor ``''``."""
    return (
        _id_values(raw)
        .groupBy("column_name", id_length("value").alias("id_length"))
        .agg(F.count(F.lit(1)).alias("value_count"))
    )


def _id_values(raw: DataFrame) -> DataFrame:
    ids = ["ride_id", "start_station_id", "end_station_id"]
    return raw.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in ids]))
    ).where(F.col("value").isNotNull() & (F.col("value") != ""))


def with_share(counts: DataFrame, count_col: str, within: list[str], name: str = "share_pct") -> DataFrame:
    """Add each row's percentage of ``count_col`` within ``within``.

    The window runs over already aggregated rows, whose number is bounded by
    the distinct groups, never over raw rows.
    """
    total = F.sum(count_col).over(Window.partitionBy(*within))
    return counts.withColumn(name, F.try_divide(F.col(count_col) * F.lit(100.0), total))


def blank_shares(raw: DataFrame) -> DataFrame:
    """Each rider category and bike type's percentage of the blank ids at each end."""
    counts = blanks_by(raw, ["member_casual", "rideable_type"])
    return with_share(counts, "blank_count", ["endpoint"])


def blank_overlap_share(raw: DataFrame) -> DataFrame:
    """Per bike type: trips with a blank end id, how many also have a blank start id, and the share."""
    return (
        filter_blank(raw, "end_station_id")
        .groupBy("rideable_type")
        .agg(
            F.count(F.lit(1)).alias("blank_end_count"),
            F.count_if(F.col("start_station_id") == "").alias("both_blank_count"),
        )
        .withColumn(
            "share_pct",
            F.try_divide(F.col("both_blank_count") * F.lit(100.0), F.col("blank_end_count")),
        )
    )


def load_month_counts(raw: DataFrame) -> DataFrame:
    """Per load month: rows, distinct ride ids, and rows repeating an earlier identical row.

    Identical rows are collapsed by a first aggregate (NULL equal to NULL,
    NaN equal to NaN), which also bounds the input of the distinct ride count.
    """
    rows = raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_ride = rows.groupBy("load_month", "ride_id").agg(
        F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_distinct_rows")
    )
    return per_ride.groupBy("load_month").agg(
        F.sum("_n").cast("long").alias("row_count"),
        F.count("ride_id").alias("ride_ids"),
        (F.sum("_n") - F.sum("_distinct_rows")).cast("long").alias("repeated_rows"),
    )


def late_arrival_profile(raw: DataFrame) -> DataFrame:
    """Rows per load month and trip start month (UTC)."""
    return raw.groupBy(
        "load_month", month_key(nanos_to_timestamp("started_at")).alias("start_month")
    ).agg(F.count(F.lit(1)).alias("row_count"))


def source_freshness(raw: DataFrame, as_of: str, warn_days: int = 60, error_days: int = 90) -> DataFrame:
    """Grade the age of the newest trip start against the warn and error limits.

    A limit must be exceeded, not just reached.  An empty table is an error.
    """
    newest = raw.agg(nanos_to_timestamp(F.max("started_at")).alias("max_started_at"))
    age = F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros(F.col("max_started_at"))
    day = 86_400_000_000
    return newest.select(
        "max_started_at",
        F.when(F.col("max_started_at").isNull(), "error")
        .when(age > F.lit(error_days * day), "error")
        .when(age > F.lit(warn_days * day), "warn")
        .otherwise("pass")
        .alias("status"),
    )
