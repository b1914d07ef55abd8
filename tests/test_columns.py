import datetime as dt

import pytest

from tripmart.functions import (
    blank_to_null,
    distance_meters,
    duration_minutes,
    endpoint_type,
    nanos_to_timestamp,
    parse_time_text_to_nanos,
    safe_double,
    surrogate_key,
)


def one(spark, expr, schema, row):
    return spark.createDataFrame([row], schema).select(expr.alias("v")).first()[0]


def test_blank_to_null_removes_unicode_edge_space(spark):
    df = spark.createDataFrame([("\t a b ",), ("   ",), ("",), (None,)], "s string")
    got = [r[0] for r in df.select(blank_to_null("s")).collect()]
    assert got == ["a b", None, None, None]


def test_safe_double(spark):
    df = spark.createDataFrame([(" 41.9 ",), ("",), ("NaN",), ("n/a",), ("-0.0",), ("Infinity",)], "s string")
    got = [r[0] for r in df.select(safe_double("s")).collect()]
    assert got[:2] == [41.9, None]
    assert got[2] is None and got[3] is None and got[5] is None
    assert str(got[4]) == "0.0"


def test_nanos_to_timestamp_truncates_to_microseconds(spark):
    v = one(spark, nanos_to_timestamp("n"), "n long", (1743501600120000999,))
    assert v == dt.datetime(2025, 4, 1, 10, 0, 0, 120000)


@pytest.mark.parametrize(
    "text,nanos",
    [
        ("2025-04-01 10:00:00.120", 1743501600120000000),
        ("2025-04-01 10:00:00", 1743501600000000000),
        ("2025-04-01 10:00:00.123456789", 1743501600123456789),
        ("2025-02-30 10:00:00", None),
        ("n/a", None),
        ("", None),
    ],
)
def test_parse_time_text(spark, text, nanos):
    assert one(spark, parse_time_text_to_nanos("t"), "t string", (text,)) == nanos


def test_surrogate_key_separates_null_and_positions(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("a-", "b"), ("a", "-b"), ("", None)], "x string, y string")
    keys = [r[0] for r in df.select(surrogate_key("x", "y")).collect()]
    assert len(set(keys)) == 5


def test_endpoint_type_labels(spark):
    rows = [("electric_bike", None), ("classic_bike", None), (None, None), ("electric_bike", "S1")]
    df = spark.createDataFrame(rows, "b string, s string")
    got = [r[0] for r in df.select(endpoint_type("b", "s", "pickup")).collect()]
    assert got == ["dockless_pickup", "missing_station_unknown", "missing_station_unknown", "station_pickup"]


def test_duration_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        df = spark.createDataFrame(
            [(dt.datetime(2025, 3, 9, 7, 50, tzinfo=dt.timezone.utc), dt.datetime(2025, 3, 9, 8, 10, tzinfo=dt.timezone.utc))],
            "a timestamp, b timestamp",
        )
        assert df.select(duration_minutes("a", "b")).first()[0] == 20
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_duration_truncates_toward_zero(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2025, 4, 5, 12, 1, 30), dt.datetime(2025, 4, 5, 12, 0, 0))], "a timestamp, b timestamp"
    )
    assert df.select(duration_minutes("a", "b")).first()[0] == -1


def test_distance(spark):
    schema = "a double, b double, c double, d double"
    half = one(spark, distance_meters("a", "b", "c", "d"), schema, (0.0, 0.0, 0.0, 180.0))
    assert half == pytest.approx(20015114.44, abs=0.01)
    assert one(spark, distance_meters("a", "b", "c", "d"), schema, (None, 0.0, 0.0, 1.0)) is None
    with pytest.raises(Exception):
        one(spark, distance_meters("a", "b", "c", "d"), schema, (91.0, 0.0, 0.0, 1.0))


def test_distance_is_symmetric(spark):
    schema = "a double, b double, c double, d double"
    df = spark.createDataFrame([(41.88, -87.63, 41.9, -87.65)], schema)
    ab = df.select(distance_meters("a", "b", "c", "d")).first()[0]
    ba = df.select(distance_meters("c", "d", "a", "b")).first()[0]
    assert ab == pytest.approx(ba, rel=1e-12)
