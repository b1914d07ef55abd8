"""Hot keys: a group or station holding a third of all rows gives the brute-force answer.

The rows are made up for the test.  One ride and station pair is delivered
1000 times, 500 rows carry no ride or station id (one NULL-keyed group), and
1500 distinct rides start at one station under several spellings and end at
a station one of whose rows has a blank name.
"""

import datetime as dt
import random

import pytest

from tripmart.operators import models as m
from tripmart.schemas import RAW_SCHEMA

EPOCH = dt.datetime(1970, 1, 1)
BASE = dt.datetime(2025, 7, 1, 8)


def nanos(t: dt.datetime) -> int:
    return int((t - EPOCH).total_seconds()) * 1_000_000_000


def trip(ride, start, end, start_id, start_name, end_id, end_name):
    return (ride, "classic_bike", nanos(start), nanos(end), start_name, start_id, end_name, end_id,
            41.88, -87.63, 41.89, -87.62, "member", 202507)


def hot_rows():
    rnd = random.Random(11)
    rows = []
    for _ in range(998):
        start = BASE + dt.timedelta(seconds=rnd.randrange(3600, 7200))
        rows.append(trip("HOTRIDE000000001", start, start + dt.timedelta(seconds=rnd.randrange(60, 3600)),
                         "S1", "Main St", "S2", "Elm St"))
    # Two copies share the earliest end; the earlier start breaks the tie.
    earliest_end = BASE + dt.timedelta(minutes=30)
    rows.append(trip("HOTRIDE000000001", BASE + dt.timedelta(minutes=5), earliest_end, "S1", "Main St", "S2", "Elm St"))
    rows.append(trip("HOTRIDE000000001", BASE, earliest_end, "S1", "Main St", "S2", "Elm St"))
    for i in range(500):
        start = BASE + dt.timedelta(seconds=i)
        rows.append(trip(None, start, start + dt.timedelta(minutes=10), None, None, None, None))
    spellings = [" Clark & Lake", "Clark & Lake", "Clark and Lake", "Clark & Lake "]
    for i in range(1500):
        start = BASE + dt.timedelta(minutes=i)
        end_name = "  " if i == 777 else "Wells St"
        row = trip(f"RIDE{i:012d}", start, start + dt.timedelta(minutes=12),
                   "HOTST", rnd.choice(spellings), "WELLS", end_name)
        rows.append(row)
        if i % 5 == 0:
            rows.append(row)
    return rows


def brute_force_kept(rows):
    groups = {}
    for r in rows:
        key = (r[0], r[5], r[7])
        if key not in groups or (r[3], r[2]) < (groups[key][3], groups[key][2]):
            groups[key] = r
    return groups


def clean(name):
    name = None if name is None else name.strip()
    return name or None


def brute_force_names(kept):
    names = {}
    for r in kept.values():
        for sid, name in ((r[5], r[4]), (r[7], r[6])):
            if sid is not None:
                names.setdefault(sid, []).append(clean(name))
    return {sid: (None if None in ns else min(ns)) for sid, ns in names.items()}


@pytest.fixture(scope="module")
def rows():
    return hot_rows()


@pytest.fixture(scope="module")
def trips(spark, rows):
    return m.intermediate_trips(m.stage_trips(spark.createDataFrame(rows, RAW_SCHEMA))).cache()


def test_hot_group_keeps_the_earliest_end(rows, trips):
    expected = {
        k: (dt.datetime.fromtimestamp(r[2] // 10**9, dt.timezone.utc).replace(tzinfo=None),
            dt.datetime.fromtimestamp(r[3] // 10**9, dt.timezone.utc).replace(tzinfo=None))
        for k, r in brute_force_kept(rows).items()
    }
    got = {
        (r.ride_id, r.start_station_id, r.end_station_id): (r.started_at, r.ended_at)
        for r in trips.select("ride_id", "start_station_id", "end_station_id", "started_at", "ended_at").collect()
    }
    assert got == expected
    assert got[("HOTRIDE000000001", "S1", "S2")] == (BASE, BASE + dt.timedelta(minutes=30))
    assert (None, None, None) in got


def test_hot_station_gets_the_brute_force_name(rows, trips):
    expected = brute_force_names(brute_force_kept(rows))
    got = {r.station_id: r.station_name for r in m.dim_stations(trips).collect()}
    assert got == expected
    assert got["HOTST"] == "Clark & Lake"
    assert got["WELLS"] is None


def test_removed_rows_and_fact_account_for_every_row(rows, trips):
    staged = m.stage_trips(trips.sparkSession.createDataFrame(rows, RAW_SCHEMA))
    kept = len(brute_force_kept(rows))
    assert m.dedup_removed_rows(staged).count() == len(rows) - kept
    fact = m.fct_trips(trips)
    assert fact.count() == kept
    assert fact.select("trip_id").distinct().count() == kept
