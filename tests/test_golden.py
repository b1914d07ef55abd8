import pytest
from pyspark.sql import functions as F
from tripmart.operators import models as m
from tripmart.operators.profiling import blank_station_counts
from tripmart.sources.raw import load_month


def facts_by_key(fact):
    out = {}
    for r in fact.collect():
        key = (r.ride_id[-2:], r.start_station_id, r.end_station_id)
        assert key not in out
        dist = None if r.trip_distance_meters is None else round(r.trip_distance_meters, 2)
        out[key] = (r.trip_duration_minutes, dist, r.pickup_type, r.dropoff_type)
    return out


def test_only_repeated_trips_are_marked_for_comparison(spark):
    # Ride i has one row, rides below ten have another from the same unnamed station.
    rides = spark.range(5000).union(spark.range(10)).select(F.col("id").cast("string").alias("ride_id"), F.lit(None).cast("string").alias("station"))
    marked = m.with_repeats_marked(rides, ["ride_id", "station"], "repeated").where("repeated").groupBy("ride_id").count().collect()
    found = {r.ride_id: r["count"] for r in marked}
    assert {str(i): 2 for i in range(10)}.items() <= found.items() and len(found) < 100


def test_keys_of_only_one_table_are_marked(spark):
    both = [(str(i), "x") for i in range(1000)]
    left = spark.createDataFrame([("a", None), (None, "a"), ("new", "x"), *both], "k string, l string")
    right = spark.createDataFrame([("a", None), ("old", "x"), *both], "k string, l string")

    def marked(df, words):
        return {tuple(r) for r in m.keep_matches(df, ["k", "l"], words).collect()}

    single = m.one_sided_filter(left, right, ["k", "l"])
    assert {(None, "a"), ("new", "x")} <= marked(left, single) and len(marked(left, single)) < 10
    assert ("old", "x") in marked(right, single)


def test_only_trips_at_points_unlike_the_stored_ones_are_joined(spark, monkeypatch):
    points = "start_station_latitude double, start_station_longitude double, end_station_latitude double, end_station_longitude double"
    trips = spark.createDataFrame([("known", 1.0, 1.0, 2.0, 2.0), ("none", None, 1.0, 1.0, 1.0), ("missing", 1.0, 1.0, 3.0, 3.0), ("renamed", 4.0, 4.0, 1.0, 1.0)], f"ride_id string, {points}")
    pairs = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0)], "latitude double, longitude double")
    stored = pairs.select(m.location_key().alias("location_id"), "*").union(spark.createDataFrame([("other", 4.0, 4.0)], "i string, a double, b double"))
    keys = {r.latitude: r.location_id for r in stored.collect()}
    looked_up, joined = m._look_up_locations, []

    def look_up(rows, locations):
        joined.extend(r.ride_id for r in rows.collect())
        return looked_up(rows, locations)

    monkeypatch.setattr(m, "_look_up_locations", look_up)
    got = {r.ride_id: (r.start_location_id, r.end_location_id, r._end_lat) for r in m.join_locations(trips, stored).collect()}
    assert got == {
        "known": (keys[1.0], keys[2.0], 2.0), "none": (None, keys[1.0], 1.0), "missing": (keys[1.0], None, None), "renamed": ("other", keys[1.0], 1.0),
    }
    assert sorted(joined) == ["missing", "renamed"]
