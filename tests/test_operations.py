"""Fleet and station reports, and the fact repair, on small made-up trips."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tripmart.operators.balances import peak_bikes_in_use, station_overnight_stock
from tripmart.operators.marts import stored_mark, write_partitioned
from tripmart.operators.repair import repair_fact

START = dt.datetime(2025, 4, 29)
TRIPS = "trip_id string, start_station_id string, end_station_id string, rideable_type string, member_casual string, started_at timestamp, ended_at timestamp, trip_duration_minutes long"


def trips(seed, count=400):
    """Trips on few distinct moments, so that many start or end together; most use one station and one bike type."""
    chance = random.Random(seed)
    rows = []
    for i in range(count):
        started = START + dt.timedelta(minutes=20 * chance.randrange(4 * 72))
        ended = chance.choice([None, started, *[started + dt.timedelta(minutes=20 * chance.randrange(-3, 120)) for _ in range(8)]])
        minutes = None if ended is None else int((ended - started).total_seconds() // 60)
        ends = [chance.choice(["hot", "hot", "hot", "a", "b", None]) for _ in range(2)]
        rows.append((str(i), *ends, chance.choice(["classic", "classic", "electric", None]), "member", started, ended, minutes))
    return rows


@pytest.mark.parametrize("seed", range(3))
def test_peaks_match_counting_at_every_moment(spark, seed):
    rows = trips(seed)
    rides = [(r[3], r[5], r[6]) for r in rows if r[6] and r[6] > r[5]]
    expected = []
    for day, kind in {(start.date(), kind) for kind, start, _ in rides}:
        midnight = dt.datetime.combine(day, dt.time())
        moments = [midnight] + [start for k, start, _ in rides if k == kind and start.date() == day]
        under_way = {m: sum(k == kind and start <= m < end for k, start, end in rides) for m in moments}
        best = min(moments, key=lambda m: (-under_way[m], m))
        expected.append((day, kind, under_way[best], best))
    assert_same_rows(peak_bikes_in_use(spark.createDataFrame(rows, TRIPS)).collect(), expected)


@pytest.mark.parametrize("seed", range(3))
def test_overnight_stock_matches_replaying_each_day(spark, seed):
    rows = trips(seed)
    days = {}
    for _, start_id, end_id, _, _, started, ended, _ in rows:
        for station, moment, change in ((start_id, started, -1), (end_id, ended, 1)):
            if station and moment:
                days.setdefault((station, moment.date()), Counter())[moment] += change
    expected = []
    for (station, day), changes in days.items():
        balance = [0]
        for moment in sorted(changes):
            balance.append(balance[-1] + changes[moment])
        expected.append((station, day, -min(balance), max(balance)))
    assert_same_rows(station_overnight_stock(spark.createDataFrame(rows, TRIPS)).collect(), expected)


def test_repair_rewrites_only_months_that_differ(spark, tmp_path):
    path = tmp_path / "fact"
    expected = spark.createDataFrame(
        [("a", dt.datetime(2025, 4, 1), 1), ("b", dt.datetime(2025, 5, 1), None), ("c", dt.datetime(2025, 6, 1), 3), ("n", None, 4)],
        "trip_id string, started_at timestamp, v int",
    ).withColumns({"member_casual": F.lit("member"), "rideable_type": F.lit("classic_bike")})
    april = expected.where("trip_id = 'a'")
    # May has another value, June lacks a row, July and the trips without a start hold ones too many.
    extra = april.withColumn("started_at", F.lit("2025-07-01").cast("timestamp"))
    stored = april.union(expected.where("trip_id = 'b'").fillna(2, ["v"])).union(extra).union(extra.withColumn("started_at", F.lit(None).cast("timestamp")))
    write_partitioned(stored, str(path))
    untouched = {f: f.read_bytes() for f in path.glob("started_month=202504/*.parquet")}
    assert sorted(repair_fact(spark, expected, str(path)), key=str) == [202505, 202506, 202507, None]
    assert_same_rows(spark.read.parquet(str(path)).select(expected.columns).collect(), expected.collect())
    assert {f: f.read_bytes() for f in path.glob("started_month=202504/*.parquet")} == untouched
    assert stored_mark(spark, str(path)) == dt.datetime(2025, 6, 1)
    assert repair_fact(spark, expected, str(path)) == []
    none = expected.where("trip_id <> 'n'")
    assert repair_fact(spark, none, str(path)) == [None]
    assert repair_fact(spark, none, str(path)) == []


def test_repair_builds_the_facts_of_the_trips_it_is_given(spark, tmp_path):
    path = str(tmp_path / "fact")
    trips = spark.createDataFrame([("a", dt.datetime(2025, 4, 1)), ("b", dt.datetime(2025, 5, 1)), ("n", None)], "trip_id string, started_at timestamp")

    def build(rows):
        return rows.select(F.upper("trip_id").alias("trip_id"), "started_at", F.lit("member").alias("member_casual"), F.lit("classic_bike").alias("rideable_type"))

    write_partitioned(build(trips.where("trip_id = 'a'")), path)
    assert sorted(repair_fact(spark, trips, path, build), key=str) == [202505, None]
    assert_same_rows(spark.read.parquet(path).drop("started_month").select(build(trips).columns).collect(), build(trips).collect())
    assert repair_fact(spark, trips, path, build) == []


def test_repair_notices_repeated_rows_and_swapped_nulls(spark, tmp_path):
    schema = "trip_id string, member_casual string, rideable_type string, started_at timestamp"
    when = dt.datetime(2025, 4, 1)
    expected = spark.createDataFrame([("a", "x", None, when), ("a", "x", None, when)], schema)
    for wrong in ([("a", None, "x", when)] * 2, [("a", "x", None, when)], [("a", "x", None, when)] * 3):
        path = str(tmp_path / f"fact{len(wrong)}{wrong[0][1]}")
        write_partitioned(spark.createDataFrame(wrong, schema), path)
        assert repair_fact(spark, expected, path) == [202504]
        assert repair_fact(spark, expected, path) == []
