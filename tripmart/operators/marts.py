"""Stored marts on plain Parquet: upserts, the month-partitioned fact and the monthly refresh.

Layout of a warehouse folder::

    <warehouse>/dim_stations/            station dimension, keyed by station_id
    <warehouse>/dim_location/            location dimension, keyed by location_id
    <warehouse>/fct_trips/started_month=YYYYMM/
                                         trip fact, one partition per start month,
                                         rows sorted by rider category and bike type

Merges never delete.  Rows with new keys are appended, and rows that are
stored already with the same values are left alone.  Only when a stored row gets
other values is something rewritten: a dimension in full, stored as a copy beside
its folder first, from which the next run goes on if the write is stopped midway;
of the fact, the start months present in the new rows, with dynamic partition
overwrite.  One writer at a time is assumed; after a crash during a
commit of the fact, rebuild from raw with ``full=True``.

``<warehouse>/refreshed/`` notes which raw months the dimensions were made of, so
that the next refresh need not store their locations again.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tripmart.functions import month_key
from tripmart.operators.models import (
    canonical_station_name,
    dedup_trips,
    distinct_endpoints,
    enrich_trips,
    fct_trips,
    key_filter,
    location_key,
    repeat_filter,
    stage_trips,
    with_matches_marked,
)
from tripmart.operators.profiling import with_share
from tripmart.schemas import FACT_COLUMNS, TRIP_GROUP_KEY
from tripmart.session import cut_lineage, persist_evenly

PARTITION_COLUMN = "started_month"
CLUSTER_BY = ["member_casual", "rideable_type"]
STATION_NAMES = ["start_station_name", "end_station_name"]
EPOCH_MARK = "1900-01-01 00:00:00"
# Compression of the stored marts: their keys are hashes in hex digits, which Zstandard halves and Snappy cannot shorten.
CODEC = "zstd"
# So many stored rows are sent to the new rows they are compared with; more are shuffled, and the new rows too.
MOST_BROADCAST_ROWS = 100_000
# Names of the data files in a table folder.
DATA_FILES = "*.parquet"
# Spark's condition for a folder that does not exist; any other error must not pass for "no table yet".
NO_PATH = "PATH_NOT_FOUND"
# Size of the filter for trip groups with new rows: bits for each new row, and at most this many (128 MB).
FILTER_BITS_PER_ROW, MOST_FILTER_BITS = 16, 1 << 30
DIMENSION_WRITE = "started_at long, finished boolean, copy string"
REFRESHED_MONTH = "load_month int, digest string"


def to_micros(time: dt.datetime) -> int:
    """A UTC time without zone as epoch microseconds.

    Marks pass between Spark and Python in this form only: a timestamp would
    pass through the driver's local clock, which repeats an hour every autumn.
    """
    return (time - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)


def from_micros(micros: int | None) -> dt.datetime | None:
    return None if micros is None else dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)


def read_stored(spark: SparkSession, path: str, merge_schema: bool = False) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is none yet.

    ``merge_schema`` reads every file footer to union the schemas; it is needed
    only for tables whose columns grow, such as the fact.
    """
    try:
        return spark.read.option("mergeSchema", str(merge_schema).lower()).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != NO_PATH:
            raise
        return None


def has_bad_keys(source: DataFrame, keys: list[str]) -> bool:
    """Whether any key is NULL or repeated.

    Only hashes of the keys are shuffled; the keys themselves are compared only if a hash is met twice.
    """
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()

    def bad(by: list[Column]) -> bool:
        groups = source.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"), F.max(any_null).alias("_null"))
        return groups.where("_n > 1 or _null").limit(1).count() > 0

    return bad([F.xxhash64(*keys).alias("_hash")]) and bad([F.col(k) for k in keys])


def validate_keys(source: DataFrame, keys: list[str]) -> None:
    """Raise if any key is NULL or repeated; merges on such keys would silently keep both."""
    if has_bad_keys(source, keys):
        raise ValueError(f"source rows have NULL or repeated keys {keys}; nothing was written")


def merge_upsert(target: DataFrame | None, source: DataFrame, keys: list[str]) -> DataFrame:
    """Replace matched rows, insert new ones, delete nothing.

    Columns only in the source are added (NULL on untouched target rows);
    columns only in the target are kept, carried onto replaced rows from the
    row they replace.  The target's column order comes first.
    """
    if target is None:
        return source
    target_only = [c for c in target.columns if c not in source.columns]
    if target_only:
        source = source.join(target.select(*keys, *target_only), keys, "left")
    kept = target.join(source.select(*keys), keys, "left_anti")
    merged = kept.unionByName(source, allowMissingColumns=True)
    order = target.columns + [c for c in source.columns if c not in target.columns]
    return merged.select(*order)


def unstored_rows(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of ``source`` that ``target`` does not hold with the same values; ``_replaces`` tells if it holds their key.

    Both tables have the same columns.  Stored rows are dropped where they are read unless a filter of the source's keys
    may hold them, and source rows stay where they are unless a filter of the keys of those stored rows may hold them.  So only
    rows that are stored already are shuffled, however many are stored or new.
    """
    stored = cut_lineage(key_matches(target, source, keys).select(*[F.col(c).alias(f"_old_{c}") for c in target.columns]))
    known = key_filter(stored.select(*[F.col(f"_old_{k}").alias(k) for k in keys]), keys)
    if stored.count() <= MOST_BROADCAST_ROWS:
        stored = F.broadcast(stored)
    same = F.lit(True)
    for c in source.columns:
        same = same & F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    found = F.col(f"_old_{keys[0]}").isNotNull()
    marked = with_matches_marked(source, keys, "_known", known)
    new, maybe = (marked.where(F.col("_known") == flag).drop("_known") for flag in (False, True))
    joined = maybe.join(stored, [maybe[k] == stored[f"_old_{k}"] for k in keys], "left")
    changed = joined.where(~(found & same)).select(*source.columns, found.alias("_replaces"))
    return new.withColumn("_replaces", F.lit(False)).unionByName(changed)


def last_write(spark: SparkSession, path: str) -> Row | None:
    """The newest note on a rewrite of the dimension at ``path``."""
    writes = read_stored(spark, f"{path}_writes")
    return writes and writes.agg(F.max(F.struct("started_at", "finished", "copy")).alias("last")).first().last


def read_dimension(spark: SparkSession, path: str) -> DataFrame | None:
    """The dimension at ``path``, or None; after a rewrite that stopped midway, the copy it was made from."""
    last = last_write(spark, path)
    if last and not last.finished:
        return spark.read.parquet(last.copy) if last.copy else None
    return read_stored(spark, path)


def write_dimension(spark: SparkSession, source: DataFrame, path: str, keys: list[str], full: bool = False) -> None:
    """Upsert a dimension by ``keys`` into the table at ``path`` (replace it when ``full``).

    A NULL or repeated key raises before the target is touched.  If every stored row keeps its values, the
    rows with new keys are appended.  Otherwise the table is rewritten.  Overwriting deletes the old rows before the new
    ones are there, so the merged table is stored as a copy beside ``path`` first; the copy is noted before
    and released after: a write that stops in between loses nothing.
    """
    validate_keys(source, keys)
    last, stored = last_write(spark, path), read_dimension(spark, path)
    if stored is not None and not full and (last is None or last.finished) and stored.columns == source.columns:
        rows = persist_evenly(unstored_rows(stored, source, keys))
        try:
            found = rows.agg(F.count(F.lit(1)).alias("n"), F.max("_replaces").alias("replaces")).first()
            if not found.replaces:
                if found.n:
                    rows.drop("_replaces").write.mode("append").option("compression", CODEC).parquet(path)
                return
        finally:
            rows.unpersist()
    merged, copy, started = merge_upsert(None if full else stored, source, keys), None, time.time_ns()
    if stored is not None:
        copy = f"{path}_copies/{uuid.uuid4().hex}"
        merged.write.option("compression", CODEC).parquet(copy)
        merged = spark.read.parquet(copy)

    def note(finished: bool) -> None:
        spark.createDataFrame([(started, finished, copy)], DIMENSION_WRITE).coalesce(1).write.mode("append").parquet(f"{path}_writes")

    note(False)
    merged.write.mode("overwrite").option("compression", CODEC).parquet(path)
    note(True)


def with_started_month(fact: DataFrame) -> DataFrame:
    return fact.withColumn(PARTITION_COLUMN, month_key("started_at"))


def write_partitioned(
    df: DataFrame,
    path: str,
    cluster_by: list[str] | None = None,
    mode: str = "overwrite",
    dynamic: bool = False,
    spread: bool = True,
) -> None:
    """Write trips by start month, rows within each file sorted by ``cluster_by``.

    ``rebalance`` lets adaptive execution split a large month into several
    files; the sort starts with the partition column, so the writer needs no
    second sort.  With ``dynamic`` only the months present are replaced.
    Without ``spread`` the rows are written by the tasks that hold them, for rows
    that lie together by month already.
    """
    cluster_by = CLUSTER_BY if cluster_by is None else cluster_by
    if PARTITION_COLUMN not in df.columns:
        df = with_started_month(df)
    out = (df.hint("rebalance", PARTITION_COLUMN) if spread else df).sortWithinPartitions(PARTITION_COLUMN, *cluster_by)
    writer = out.write.mode(mode).option("compression", CODEC).partitionBy(PARTITION_COLUMN)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def months_between(first: int, last: int) -> list[int]:
    """Every ``YYYYMM`` from ``first`` to ``last`` inclusive."""
    out, y, m = [], first // 100, first % 100
    while y * 100 + m <= last:
        out.append(y * 100 + m)
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def read_months(spark: SparkSession, path: str, months: list[int]) -> DataFrame | None:
    """The stored fact's partitions of ``months`` only, or None if none of them exists.

    Only these months' folders are listed and only their file footers are
    read to merge schemas, however many months the table holds.
    """
    if not months:
        return None
    glob = f"{path}/{PARTITION_COLUMN}={{{','.join(str(m) for m in sorted(set(months)))}}}"
    try:
        return spark.read.option("basePath", path).option("mergeSchema", "true").parquet(glob)
    except AnalysisException as error:
        if error.getCondition() != NO_PATH:
            raise
        return None


def month_range(start: str, end: str) -> tuple[int, int]:
    """First and last ``YYYYMM`` touched by the half-open time range ``[start, end)``."""
    s = dt.datetime.fromisoformat(start)
    e = dt.datetime.fromisoformat(end) - dt.timedelta(microseconds=1)
    return s.year * 100 + s.month, e.year * 100 + e.month


def scan_time_range(spark: SparkSession, path: str, start: str, end: str) -> DataFrame:
    """Fact rows with ``start <= started_at < end`` (UTC), reading only the months the range overlaps.

    The month predicate prunes partitions; the time predicate is pushed to the
    Parquet reader, where sorted files and row-group statistics skip the rest.
    """
    first, last = month_range(start, end)
    fact = read_months(spark, path, months_between(first, last))
    if fact is None:
        fact = spark.read.parquet(path).where(F.lit(False))
    return (
        fact.where(F.col(PARTITION_COLUMN).between(first, last))
        .where(
            (F.col("started_at") >= F.lit(start).cast("timestamp"))
            & (F.col("started_at") < F.lit(end).cast("timestamp"))
        )
        .drop(PARTITION_COLUMN)
    )


def partition_profile(spark: SparkSession, path: str) -> DataFrame:
    """Rows, data files and bytes per stored month, with each month's share of the table's bytes.

    A query filtering on one month reads only that month's files, so the
    share is the part of the table such a query scans; it shows what the
    month partitioning saves and whether months are evenly sized.  Sizes come
    from the file listing (no file content is read) and row counts from the
    Parquet files, reading no data column.  Both sides are reduced to one row
    per month before they are joined.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", DATA_FILES)
        .load(path)
        .groupBy(PARTITION_COLUMN)
        .agg(F.count(F.lit(1)).alias("file_count"), F.sum("length").alias("total_bytes"))
    )
    rows = (
        spark.read.option("pathGlobFilter", DATA_FILES)
        .parquet(path)
        .groupBy(PARTITION_COLUMN)
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    profile = rows.join(files, PARTITION_COLUMN, "full").select(
        PARTITION_COLUMN,
        F.coalesce("row_count", F.lit(0)).alias("row_count"),
        F.coalesce("file_count", F.lit(0)).alias("file_count"),
        F.coalesce("total_bytes", F.lit(0)).alias("total_bytes"),
    )
    return with_share(profile, "total_bytes", [], name="share_of_table_bytes_pct")


def high_water_mark(target: DataFrame, col: str = "started_at") -> Column:
    """Latest stored ``col``, or 1900-01-01 when the table is empty (an aggregate column)."""
    return F.coalesce(F.max(col), F.lit(EPOCH_MARK).cast("timestamp"))


def filter_incremental(source: DataFrame, mark: dt.datetime, col: str = "started_at", lookback_days: int = 0) -> DataFrame:
    """Rows at or after the mark, less a look-back of whole days."""
    since = mark - dt.timedelta(days=lookback_days or 0)
    return source.where(F.col(col) >= F.timestamp_micros(F.lit(to_micros(since))))


def key_matches(rows: DataFrame, wanted: DataFrame, keys: list[str]) -> DataFrame:
    """All of ``rows`` whose ``keys`` occur in ``wanted``, and few others.

    The wanted keys are marked in a Bloom filter of bounded size,
    made of one bitmap for each 32,768 bits, which is broadcast.  So most rows are dropped where they are read,
    before anything is shuffled; a false match costs work but changes no result.
    """
    bits = min(MOST_FILTER_BITS, 1 << (FILTER_BITS_PER_ROW * wanted.count()).bit_length())
    place = F.pmod(F.xxhash64(*keys), F.lit(bits))
    bucket, position = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    bitmaps = wanted.groupBy(bucket.alias("_bucket")).agg(F.bitmap_construct_agg(position).alias("_bitmap"))
    byte = F.conv(F.hex(F.expr("substring(_bitmap, cast(_position div 8 as int) + 1, 1)")), 16, 10).cast("long")
    placed = rows.withColumns({"_bucket": bucket, "_position": position}).join(F.broadcast(bitmaps), "_bucket")
    return placed.where(F.getbit(byte, (F.col("_position") % 8).cast("int")) == 1).select(*rows.columns)


def touched_groups(staged: DataFrame, mark: dt.datetime, lookback_days: int = 0) -> DataFrame:
    """All staged rows of the trip groups that have a row at or after the mark, and few others.

    Only such a group can give a trip that starts there.
    """
    return key_matches(staged, filter_incremental(staged, mark, lookback_days=lookback_days), TRIP_GROUP_KEY)


def profile_fact_source(source: DataFrame) -> tuple[list[int], dt.datetime | None]:
    """Check new fact rows and return their start months and their latest start.

    Raises, before anything is written, if a ``trip_id`` is NULL or repeated.
    """
    if has_bad_keys(source, ["trip_id"]):
        raise ValueError("fact rows have NULL or repeated trip_id; nothing was written")
    per_month = source.groupBy(month_key("started_at").alias("_month")).agg(F.max(F.unix_micros("started_at")).alias("_newest")).collect()
    newest = [r["_newest"] for r in per_month if r["_newest"] is not None]
    return [r["_month"] for r in per_month], (from_micros(max(newest)) if newest else None)


def upsert_fact(spark: SparkSession, source: DataFrame, path: str, spread: bool = True) -> dt.datetime | None:
    """Upsert fact rows by ``trip_id`` into their start-month partitions; return their latest start.

    Only the months present in ``source`` are read.  Rows with new trips are appended to them; months in which a stored
    row gets other values, or all of them if ``source`` lacks a stored column, are merged and rewritten.  A column that is
    new counts as NULL in the stored rows.  A rewritten month is read while its new files are staged, and replaced after that.
    """
    months, newest = profile_fact_source(source)
    if not months:
        return None
    target, new = read_months(spark, path, months), with_started_month(source)
    if target is None:
        write_partitioned(new, path, mode="append", spread=spread)
        return newest
    if not set(target.columns) <= set(new.columns):
        write_partitioned(merge_upsert(target, new, ["trip_id"]), path, dynamic=True)
        return newest
    target = target.withColumns({f.name: F.lit(None).cast(f.dataType) for f in new.schema if f.name not in target.columns})
    rows = cached = persist_evenly(unstored_rows(target.select(*new.columns), new, ["trip_id"]))
    try:
        month, found = F.col(PARTITION_COLUMN), rows.groupBy(PARTITION_COLUMN).agg(F.count_if("_replaces").alias("replaced")).collect()
        rewritten = [r[PARTITION_COLUMN] for r in found if r.replaced]
        listed = month.isin([m for m in rewritten if m is not None]) | (month.isNull() & F.lit(None in rewritten))
        changed = F.coalesce(listed, F.lit(False))
        added, replacing = (rows.where(F.col("_replaces") == flag).drop("_replaces") for flag in (False, True))
        rows = rows.drop("_replaces")
        if rewritten:
            # Only the rows that replace others are compared with the month's stored rows, which stay where they are read if those are few.
            if sum(r.replaced for r in found) <= MOST_BROADCAST_ROWS:
                replacing = F.broadcast(replacing)
            merged = merge_upsert(target.where(changed), replacing, ["trip_id"]).unionByName(added.where(changed))
            write_partitioned(merged, path, dynamic=True, spread=spread)
        if len(rewritten) < len(found):
            write_partitioned(rows.where(~changed), path, mode="append", spread=spread)
    finally:
        cached.unpersist()
    return newest


def mark_path(fact_path: str) -> str:
    return f"{fact_path}_mark"


def write_mark(spark: SparkSession, fact_path: str, mark: dt.datetime | None) -> None:
    """Store the fact's high-water mark as a one-row table beside it."""
    micros = None if mark is None else to_micros(mark)
    row = spark.createDataFrame([(micros,)], "mark long").select(F.timestamp_micros("mark").alias("mark"))
    row.coalesce(1).write.mode("overwrite").parquet(mark_path(fact_path))


def stored_mark(spark: SparkSession, fact_path: str) -> dt.datetime | None:
    """The stored fact's latest ``started_at``: 1900-01-01 when it holds no rows, None when there is no fact.

    Read from the one-row mark table kept beside the fact, so a refresh does
    not scan the stored fact to find it; a fact stored without that table is
    scanned once.
    """
    mark = read_stored(spark, mark_path(fact_path))
    if mark is not None:
        value = mark.select(F.unix_micros("mark")).first()[0]
        return from_micros(value) or dt.datetime.fromisoformat(EPOCH_MARK)
    fact = read_stored(spark, fact_path, merge_schema=True)
    return None if fact is None else from_micros(fact.agg(F.unix_micros(high_water_mark(fact))).first()[0])


def month_digests(raw: DataFrame) -> dict[int | None, str]:
    """A digest of each load month's rows that does not depend on their order; one row a month leaves the tasks."""
    values = [part for c in raw.columns for part in (F.col(c), F.col(c).isNull())]
    sums = []
    for seed in (1, 2):
        h = F.xxhash64(F.lit(seed), *values)
        sums += [F.sum(F.shiftright(h, 32)), F.sum(h.bitwiseAND(F.lit((1 << 32) - 1)))]
    digest = F.concat_ws(" ", F.count(F.lit(1)), *sums)
    return {r.load_month: r.digest for r in raw.groupBy("load_month").agg(digest.alias("digest")).collect()}


def note_refreshed(spark: SparkSession, warehouse: str, digests: Mapping[int | None, str]) -> None:
    """Note the raw months that the stored dimensions were made of."""
    rows = list(digests.items())
    spark.createDataFrame(rows, REFRESHED_MONTH).coalesce(1).write.mode("overwrite").parquet(f"{warehouse}/refreshed")


def refreshed_months(spark: SparkSession, warehouse: str) -> dict[int | None, str]:
    """The digests noted by the last refresh; none if there was none or its note is incomplete."""
    try:
        return dict(spark.read.schema(REFRESHED_MONTH).parquet(f"{warehouse}/refreshed").collect())
    except AnalysisException as error:
        if error.getCondition() != NO_PATH:
            raise
        return {}


@dataclass(frozen=True)
class RefreshResult:
    """What one refresh run did to the fact; counts are None unless requested."""

    mark: dt.datetime | None
    facts_written: int | None = None
    facts_skipped: int | None = None
    facts_after: int | None = None


def write_dimensions(
    spark: SparkSession, raw: DataFrame, warehouse: str, digests: Mapping[int | None, str], full: bool, repeats: DataFrame | None = None
) -> None:
    """Upsert both dimensions from all raw rows, whose months have these ``digests`` and whose trips this ``repeat_filter``."""
    stations_path, locations_path = f"{warehouse}/dim_stations", f"{warehouse}/dim_location"
    before = {} if full or read_dimension(spark, locations_path) is None else refreshed_months(spark, warehouse)
    trips = dedup_trips(stage_trips(raw, carry=("load_month",)), repeats)
    if before and None not in digests and before.items() <= digests.items():
        added = F.col("load_month").isin([m for m in digests if m not in before])
        coordinates = [c for c in trips.columns if c.endswith(("_latitude", "_longitude"))]
        trips = trips.withColumns({c: F.when(added, F.col(c)) for c in coordinates})
    ends = cut_lineage(distinct_endpoints(trips))
    stations = canonical_station_name(ends.where("station_id is not null"))
    locations = ends.where("station_id is null").select(location_key().alias("location_id"), "latitude", "longitude")
    write_dimension(spark, stations, stations_path, ["station_id"], full=full)
    write_dimension(spark, locations, locations_path, ["location_id"], full=full)
    if digests:
        note_refreshed(spark, warehouse, digests)


def refresh_marts(
    spark: SparkSession,
    raw: DataFrame,
    warehouse: str,
    full: bool = False,
    lookback_days: int | None = 0,
    fact_columns: Mapping[str, Column] | None = None,
    with_counts: bool = False,
) -> RefreshResult:
    """One monthly refresh of both dimensions and the fact from all raw rows loaded so far.

    The dimensions are made of the deduplicated trips of all raw rows and upserted.  Where raw months were only added
    since the last refresh, every older trip's coordinates are stored already, so only those of the added
    months are.  Of the fact, only rows starting at or after the stored high-water
    mark (less ``lookback_days``) are upserted; a trip delivered after a later-starting trip was stored is lost unless the
    look-back reaches it.  ``full`` rebuilds all three tables and discards what
    was stored.  ``fact_columns`` adds computed columns to the fact, appended to
    the stored schema.  ``with_counts`` also counts the fact
    rows written, skipped and stored, at the cost of extra passes.
    """
    fact_path = f"{warehouse}/fct_trips"
    mark = None if full else stored_mark(spark, fact_path)
    digests = month_digests(raw)
    # The dimensions and the fact are made of the same deduplicated trips, so repeats are looked for once.
    repeats = cut_lineage(repeat_filter(stage_trips(raw), TRIP_GROUP_KEY))
    write_dimensions(spark, raw, warehouse, digests, full, repeats)
    trips = dedup_trips(stage_trips(raw), repeats)
    recent = trips if mark is None else filter_incremental(trips, mark, lookback_days=lookback_days or 0)
    # Trips are brought together by month before they get their keys, which are longer than all they are made of,
    # and without the station names, which only the dimension holds.
    recent = persist_evenly(with_started_month(recent.drop(*STATION_NAMES)).hint("rebalance", PARTITION_COLUMN))
    unnamed = recent.withColumns({name: F.lit(None).cast("string") for name in STATION_NAMES})
    source = fct_trips(enrich_trips(unnamed)).withColumns(dict(fact_columns or {}))
    try:
        if mark is None:
            _, newest = profile_fact_source(source)
            write_partitioned(source, fact_path, spread=False)
        else:
            newest = upsert_fact(spark, source, fact_path, spread=False)
        marks = [m for m in (mark, newest) if m is not None]
        write_mark(spark, fact_path, max(marks) if marks else None)
        if not with_counts:
            return RefreshResult(mark)
        computed, written = trips.count(), recent.count()
        after = spark.read.option("mergeSchema", "true").parquet(fact_path).count()
        return RefreshResult(mark, written, computed - written, after)
    finally:
        recent.unpersist()


def read_fact(spark: SparkSession, warehouse: str, extra_columns: list[str] | None = None) -> DataFrame:
    """The stored fact in its column order, without the partition column."""
    fact = spark.read.option("mergeSchema", "true").parquet(f"{warehouse}/fct_trips")
    extra = extra_columns or [c for c in fact.columns if c not in FACT_COLUMNS and c != PARTITION_COLUMN]
    return fact.select(*FACT_COLUMNS, *extra)
