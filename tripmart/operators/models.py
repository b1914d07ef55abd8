"""The trip models: staged, intermediate (deduplicated and labelled), both dimensions and the fact.

All operators are pure ``DataFrame -> DataFrame`` functions.  Anything that
picks one row per group is written as a grouped ``min`` over a struct instead
of a window, so that a hot key (a downtown station, NULL ids, or a large group
of repeated rows) is combined map-side before the shuffle rather than sorted
inside one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions import (
    as_text,
    blank_to_null,
    distance_meters,
    duration_minutes,
    endpoint_type,
    nanos_to_timestamp,
    safe_double,
    surrogate_key,
    timestamp_key_text,
)
from tripmart.schemas import (
    DIM_STATIONS_COLUMNS,
    FACT_COLUMNS,
    INTERMEDIATE_COLUMNS,
    STAGED_COLUMNS,
    TRIP_GROUP_KEY,
)
from tripmart.session import cut_lineage

# Size of the filters that mark keys, such as those of repeated trips, a power of two: 8 MB of bits.
REPEAT_BITS = 1 << 26


def stage_trips(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Type and clean every raw row; no row is dropped.

    Times go from epoch nanoseconds to microsecond timestamps, station ids and
    names are trimmed with blanks as NULL, coordinates become finite doubles
    under station-prefixed names.  Ride id, bike type and rider category are
    kept exactly as delivered.  Raw columns named in ``carry`` follow unchanged.
    """
    return raw.select(
        as_text("ride_id").alias("ride_id"),
        as_text("rideable_type").alias("rideable_type"),
        nanos_to_timestamp("started_at").alias("started_at"),
        nanos_to_timestamp("ended_at").alias("ended_at"),
        blank_to_null("start_station_id").alias("start_station_id"),
        blank_to_null("start_station_name").alias("start_station_name"),
        safe_double("start_lat").alias("start_station_latitude"),
        safe_double("start_lng").alias("start_station_longitude"),
        blank_to_null("end_station_id").alias("end_station_id"),
        blank_to_null("end_station_name").alias("end_station_name"),
        safe_double("end_lat").alias("end_station_latitude"),
        safe_double("end_lng").alias("end_station_longitude"),
        as_text("member_casual").alias("member_casual"),
        *carry,
    )


def trip_key(
    ride_id: Column | str = "ride_id",
    started_at: Column | str = "started_at",
    ended_at: Column | str = "ended_at",
    start_station_id: Column | str = "start_station_id",
    end_station_id: Column | str = "end_station_id",
) -> Column:
    """``trip_id``: a hash of the ride id, both times and both station ids."""
    return surrogate_key(
        ride_id,
        timestamp_key_text(started_at),
        timestamp_key_text(ended_at),
        start_station_id,
        end_station_id,
    )


def location_key(latitude: Column | str = "latitude", longitude: Column | str = "longitude") -> Column:
    """``location_id``: a hash of an exact coordinate pair."""
    lat = F.col(latitude) if isinstance(latitude, str) else latitude
    lng = F.col(longitude) if isinstance(longitude, str) else longitude
    return surrogate_key(lat.cast("string"), lng.cast("string"))


def enrich_trips(staged: DataFrame) -> DataFrame:
    """Add ``trip_id`` and the pickup and drop-off labels, in intermediate column order."""
    extra = {
        "trip_id": trip_key(),
        "pickup_type": endpoint_type("rideable_type", "start_station_id", "pickup"),
        "dropoff_type": endpoint_type("rideable_type", "end_station_id", "dropoff"),
    }
    return staged.select(*[extra[c].alias(c) if c in extra else F.col(c) for c in INTERMEDIATE_COLUMNS])


def keep_first(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per ``keys`` group (NULL equal to NULL): the smallest by ``order``, NULL first.

    Remaining columns break ties in their order, so the choice is deterministic.
    Written as ``min(struct)``, a grouped aggregate with map-side combining.
    """
    rest = [c for c in df.columns if c not in order]
    ranked = F.struct(*[F.col(c) for c in order + rest])
    return df.groupBy(*keys).agg(F.min(ranked).alias("_kept")).select(
        *[F.col(f"_kept.{c}").alias(c) for c in df.columns]
    )


def _filter_of(hashes: DataFrame) -> DataFrame:
    """The bits that the column ``_hash`` sets in a filter of ``REPEAT_BITS`` bits, in words of 64."""
    marked = hashes.select(F.col("_hash").bitwiseAND(F.lit(REPEAT_BITS - 1)).alias("_place")).select(
        F.shiftright("_place", 6).alias("_word"),
        F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("_place") % 64).cast("int")).alias("_bit"),
    )
    return marked.groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))


def repeat_filter(df: DataFrame, keys: list[str]) -> DataFrame:
    """A filter that marks the ``keys`` groups with more than one row; only a 64-bit hash of each row's keys is shuffled."""
    return _filter_of(df.groupBy(F.xxhash64(*keys).alias("_hash")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1"))


def key_filter(df: DataFrame, keys: list[str]) -> DataFrame:
    """A filter that marks the ``keys`` of all rows."""
    return _filter_of(df.select(F.xxhash64(*keys).alias("_hash")))


def one_sided_filter(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """A filter that marks the ``keys`` found in only one of two tables; NULL equals NULL.

    Only two 64-bit hashes of each row's keys are shuffled.  The second covers which keys are NULL, as a hash skips those.
    """

    def hashes(rows: DataFrame, side: int) -> DataFrame:
        check = F.xxhash64(*[F.col(k).isNull() for k in keys], *keys)
        return rows.select(F.xxhash64(*keys).alias("_hash"), check.alias("_check"), F.lit(side).alias("_side"))

    sides = hashes(left, 1).union(hashes(right, 2)).groupBy("_hash", "_check").agg(F.bit_or("_side").alias("_sides"))
    return _filter_of(sides.where("_sides < 3"))


def with_matches_marked(df: DataFrame, keys: list[str], name: str, words: DataFrame) -> DataFrame:
    """Add ``name``: true for every row whose ``keys`` the filter marks, and for few others.

    The filter is broadcast, so no row is moved; a false match costs work but loses nothing.
    """
    place = F.xxhash64(*keys).bitwiseAND(F.lit(REPEAT_BITS - 1))
    placed = df.withColumns({"_place": place, "_word": F.shiftright(place, 6)}).join(F.broadcast(words), "_word", "left")
    found = F.getbit(F.coalesce("_bits", F.lit(0).cast("long")), (F.col("_place") % 64).cast("int")) == 1
    return placed.select(*df.columns, found.alias(name))


def keep_matches(df: DataFrame, keys: list[str], words: DataFrame) -> DataFrame:
    """The rows whose ``keys`` the filter marks, and few others."""
    return with_matches_marked(df, keys, "_matches", words).where("_matches").drop("_matches")


def with_repeats_marked(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Add ``name``: true for every row that shares its ``keys`` group with another row, and for few others."""
    return with_matches_marked(df, keys, name, repeat_filter(df, keys))


def dedup_trips(trips: DataFrame, repeats: DataFrame | None = None) -> DataFrame:
    """Keep the earliest ``ended_at`` per ride and station pair; ties go to the earliest start.

    A trip delivered once has nothing to be compared with and stays where it is read; only the others are shuffled.
    ``repeats`` is the trips' ``repeat_filter``, if it was made before.
    """
    repeats = repeat_filter(trips, TRIP_GROUP_KEY) if repeats is None else repeats
    marked = with_matches_marked(trips, TRIP_GROUP_KEY, "_repeated", repeats)
    once, repeated = (marked.where(F.col("_repeated") == flag).drop("_repeated") for flag in (False, True))
    return once.unionByName(keep_first(repeated, TRIP_GROUP_KEY, ["ended_at", "started_at"]))


def distinct_trips(staged: DataFrame) -> DataFrame:
    """``dedup_trips`` for rows that are read several times: repeats are looked for now, and only once."""
    return dedup_trips(staged, cut_lineage(repeat_filter(staged, TRIP_GROUP_KEY)))


def intermediate_trips(staged: DataFrame) -> DataFrame:
    """The intermediate model: staged rows labelled, keyed and deduplicated."""
    return enrich_trips(dedup_trips(staged))


def dedup_removed_rows(staged: DataFrame) -> DataFrame:
    """Staged rows that deduplication discards, with the ``ended_at`` of the row kept instead.

    Identical rows are first counted (a map-side combined aggregate), the kept
    row of each group is joined on the null-safe group key, and each distinct
    row is emitted as many times as it was discarded: all its copies, or all
    but one when it is the kept row.
    """
    counted = staged.groupBy(*STAGED_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    kept = keep_first(staged, TRIP_GROUP_KEY, ["ended_at", "started_at"])
    kept_struct = kept.select(
        *[F.col(k).alias(f"_k_{k}") for k in TRIP_GROUP_KEY],
        F.struct(*[F.col(c) for c in STAGED_COLUMNS]).alias("_kept"),
    )
    cond = [counted[k].eqNullSafe(kept_struct[f"_k_{k}"]) for k in TRIP_GROUP_KEY]
    joined = counted.join(kept_struct, cond, "inner")
    is_kept = F.lit(True)
    for c in STAGED_COLUMNS:
        is_kept = is_kept & F.col(c).eqNullSafe(F.col(f"_kept.{c}"))
    removed = F.col("_copies") - F.when(is_kept, 1).otherwise(0)
    return (
        joined.where(removed > 0)
        .select(
            *STAGED_COLUMNS,
            F.col("_kept.ended_at").alias("kept_ended_at"),
            F.explode(F.array_repeat(F.lit(0), removed.cast("int"))).alias("_copy"),
        )
        .drop("_copy")
    )


def station_endpoints(trips: DataFrame, with_started_at: bool = False) -> DataFrame:
    """Both ends of every trip as (station_id, station_name) rows, station id present.

    One scan produces both ends; names are trimmed again with blanks as NULL.
    """
    extra = ["started_at"] if with_started_at else []

    def end(prefix: str) -> Column:
        return F.struct(
            F.col(f"{prefix}_station_id").alias("station_id"),
            blank_to_null(f"{prefix}_station_name").alias("station_name"),
            *[F.col(c) for c in extra],
        )

    return filter_complete(trips.select(F.inline(F.array(end("start"), end("end")))), ["station_id"])


def canonical_station_name(endpoints: DataFrame) -> DataFrame:
    """One name per station id: the first in ascending order with NULL first.

    NULL if any endpoint of the id has no name, else the smallest name by code
    point; computed as a combinable aggregate, not a window.
    """
    return endpoints.groupBy("station_id").agg(
        F.when(F.max(F.col("station_name").isNull()), F.lit(None).cast("string"))
        .otherwise(F.min("station_name"))
        .alias("station_name")
    )


def dim_stations(trips: DataFrame) -> DataFrame:
    """The station dimension: one row per station id seen at either end of a trip."""
    return canonical_station_name(station_endpoints(trips)).select(*DIM_STATIONS_COLUMNS)


def coordinate_endpoints(trips: DataFrame) -> DataFrame:
    """Both ends of every trip as (latitude, longitude) rows where both are present."""

    def end(prefix: str) -> Column:
        return F.struct(
            F.col(f"{prefix}_station_latitude").alias("latitude"),
            F.col(f"{prefix}_station_longitude").alias("longitude"),
        )

    return filter_complete(trips.select(F.inline(F.array(end("start"), end("end")))), ["latitude", "longitude"])


def distinct_endpoints(trips: DataFrame) -> DataFrame:
    """What both dimensions are made of, from one pass over the trips, each once.

    Rows hold either ``station_id`` and ``station_name`` or, with no station id, ``latitude`` and ``longitude``.
    """
    text, number = F.lit(None).cast("string"), F.lit(None).cast("double")
    parts = []
    for end in ("start", "end"):
        name = blank_to_null(f"{end}_station_name")
        parts.append((F.col(f"{end}_station_id"), name, number, number))
        parts.append((text, text, F.col(f"{end}_station_latitude"), F.col(f"{end}_station_longitude")))
    columns = ("station_id", "station_name", "latitude", "longitude")
    rows = trips.select(F.inline(F.array(*[F.struct(*[value.alias(c) for value, c in zip(part, columns)]) for part in parts])))
    return rows.where("station_id is not null or (latitude is not null and longitude is not null)").distinct()


def dim_location(trips: DataFrame) -> DataFrame:
    """The location dimension: one keyed row per exact coordinate pair seen at either end.

    Pairs are made distinct first and hashed afterwards, once per pair.
    """
    return coordinate_endpoints(trips).distinct().select(
        location_key().alias("location_id"), "latitude", "longitude"
    )


def join_stations(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Replace both station ids by the dimension's, NULL where the id is not in it.

    The dimension is reduced to its key and joined twice; Spark broadcasts it
    when its measured size is small and shuffles otherwise.
    """
    ids = stations.select("station_id")
    out = trips
    for end in ("start", "end"):
        s = ids.select(F.col("station_id").alias(f"_{end}_sid"))
        out = out.join(s, out[f"{end}_station_id"] == s[f"_{end}_sid"], "left")
        out = out.withColumn(f"{end}_station_id", F.col(f"_{end}_sid")).drop(f"_{end}_sid")
    return out


def with_own_locations(trips: DataFrame) -> DataFrame:
    """Attach both location ids and coordinates as a dimension made of these trips has them, with no join."""
    out = trips
    for end in ("start", "end"):
        lat, lng = F.col(f"{end}_station_latitude"), F.col(f"{end}_station_longitude")
        key = F.when(lat.isNotNull() & lng.isNotNull(), location_key(lat, lng))
        out = out.withColumns({f"{end}_location_id": key, f"_{end}_lat": lat, f"_{end}_lng": lng})
    return out


def unlike_locations(trips: DataFrame, locations: DataFrame) -> DataFrame:
    """A filter that marks the coordinate pairs of trips which ``locations`` does not hold once, under the pair's own key."""
    pair = ["latitude", "longitude"]
    seen = coordinate_endpoints(trips).distinct().select(*pair, F.lit(0).alias("_stored"), F.lit(0).alias("_own"))
    own = F.col("location_id").eqNullSafe(location_key()).cast("int")
    stored = locations.select(*pair, F.lit(1).alias("_stored"), own.alias("_own"))
    counts = seen.union(stored).groupBy(*pair).agg(F.sum("_stored").alias("_stored"), F.sum("_own").alias("_own"))
    return _filter_of(counts.where("_stored != 1 or _own != 1").select(F.xxhash64(*pair).alias("_hash")))


def join_locations(trips: DataFrame, locations: DataFrame) -> DataFrame:
    """Attach both location ids and the dimension's coordinates by exact pair (left joins).

    Distinct pairs are compared with the dimension first.  Trips at points that it holds under their own keys get these
    where they are; only the others are shuffled to be joined.
    """
    unlike, marked = unlike_locations(trips, locations), trips
    for end in ("start", "end"):
        marked = with_matches_marked(marked, [f"{end}_station_latitude", f"{end}_station_longitude"], f"_{end}_unlike", unlike)
    flags = ["_start_unlike", "_end_unlike"]
    found = with_own_locations(marked.where("not (_start_unlike or _end_unlike)").drop(*flags))
    return found.unionByName(_look_up_locations(marked.where("_start_unlike or _end_unlike").drop(*flags), locations))


def _look_up_locations(trips: DataFrame, locations: DataFrame) -> DataFrame:
    out = trips
    for end in ("start", "end"):
        loc = locations.select(
            F.col("location_id").alias(f"{end}_location_id"),
            F.col("latitude").alias(f"_{end}_lat"),
            F.col("longitude").alias(f"_{end}_lng"),
        )
        cond = [
            out[f"{end}_station_latitude"] == loc[f"_{end}_lat"],
            out[f"{end}_station_longitude"] == loc[f"_{end}_lng"],
        ]
        out = out.join(loc, cond, "left")
    return out


def fct_trips(
    trips: DataFrame,
    stations: DataFrame | None = None,
    locations: DataFrame | None = None,
) -> DataFrame:
    """The trip fact: one row per deduplicated trip with keys, duration, distance and labels.

    With explicit ``stations`` and ``locations`` the keys come from left joins
    to them, so an id or pair missing from a dimension gives NULL.  Without
    them the dimensions are the ones derived from ``trips`` itself, which hold
    every station id and every complete coordinate pair of these trips by
    construction; the joins are then the identity and the keys are computed
    in place, with no shuffle.
    """
    if stations is None and locations is None:
        with_keys = with_own_locations(trips)
    else:
        if stations is None or locations is None:
            raise ValueError("give both dimensions or neither")
        with_keys = join_locations(join_stations(trips, stations), locations)
    both = F.col("start_location_id").isNotNull() & F.col("end_location_id").isNotNull()
    measures = {
        "trip_duration_minutes": duration_minutes("started_at", "ended_at").cast("long"),
        "trip_distance_meters": F.when(
            both, distance_meters("_start_lat", "_start_lng", "_end_lat", "_end_lng", strict=False)
        ),
    }
    return with_keys.select(*[measures[c].alias(c) if c in measures else F.col(c) for c in FACT_COLUMNS])


def filter_complete(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows where every one of ``cols`` is present."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


__all__ = [
    "canonical_station_name",
    "coordinate_endpoints",
    "dedup_removed_rows",
    "dedup_trips",
    "dim_location",
    "dim_stations",
    "distinct_endpoints",
    "distinct_trips",
    "enrich_trips",
    "fct_trips",
    "filter_complete",
    "intermediate_trips",
    "join_locations",
    "join_stations",
    "keep_first",
    "keep_matches",
    "key_filter",
    "location_key",
    "one_sided_filter",
    "repeat_filter",
    "stage_trips",
    "station_endpoints",
    "trip_key",
    "with_matches_marked",
    "with_repeats_marked",
]
