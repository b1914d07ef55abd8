"""Reloaded months in the stream, and inferred extract types, on small made-up rows."""

import itertools

from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tripmart.operators.models import fct_trips, intermediate_trips, stage_trips
from tripmart.schemas import RAW_SCHEMA
from tripmart.sources.types import infer_types
from tripmart.streaming.loads import current_loads, land_load, read_fact_of_loads, start_loads_to_fact


def raw(spark, rides, month):
    """Raw rows from (ride id, minute of the end)."""
    rows = [(r, "classic_bike", 0, end * 60 * 10**9, "A", "a", "B", "b", 1.0, 2.0, 3.0, 4.0, "member", month) for r, end in rides]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_a_reload_takes_back_what_it_no_longer_holds(spark, tmp_path):
    table, store, checkpoint = (str(tmp_path / name) for name in ("loads", "store", "checkpoint"))

    def stream():
        start_loads_to_fact(spark, table, store, checkpoint, max_files_per_trigger=1).awaitTermination()

    def check(*loads):
        rows = [raw(spark, *load) for load in loads]
        union = rows[0]
        for more in rows[1:]:
            union = union.union(more)
        expected = fct_trips(intermediate_trips(stage_trips(union)))
        assert_same_rows(read_fact_of_loads(spark, table, store).collect(), expected.collect())

    april = ([("x", 30), ("x", 40), ("only april", 5), ("x", 30)], 202504)
    may = ([("x", 10), ("gone", 7), ("corrected", 9)] * 3, 202505)
    land_load(raw(spark, *april).repartition(3), table, 202504)
    land_load(raw(spark, *may).repartition(3), table, 202505)
    stream()
    check(april, may)
    # The winning row of x and a whole ride are missing from the new load, and an end time is corrected.
    again = ([("corrected", 8), ("x", 35)], 202505)
    land_load(raw(spark, *again).repartition(2), table, 202505)
    check(april, may)  # not streamed yet
    stream()
    check(april, again)
    stream()
    check(april, again)
    assert len(current_loads(spark, table, store)) == 2
    # A load that was stopped before it was announced, and an empty one, replace nothing.
    raw(spark, [("partial", 1)], 202504).drop("load_month").write.parquet(f"{table}/load_month=202504/load_id=stopped")
    assert land_load(raw(spark, [], 202504), table, 202504) is None
    stream()
    check(april, again)
    # Half of a load's rows have been streamed: the month keeps its earlier load.
    new = land_load(raw(spark, [("new", 1), ("new", 2)], 202504).repartition(1), table, 202504)
    half = spark.read.parquet(f"{table}_announced").where(F.col("load_id") == new).withColumn("row_count", F.lit(4).cast("long"))
    rest = spark.read.parquet(f"{table}_announced").where(F.col("load_id") != new)
    assert half.union(rest).count() == 4
    half.union(rest).write.parquet(f"{tmp_path}/other_announced")
    stream()
    assert new in current_loads(spark, table, store) and new not in current_loads(spark, f"{tmp_path}/other", store)


VALUES = {
    "long": ["1", "-20", "+3", "007", "9223372036854775807", ""],
    "double": ["1.5", "9223372036854775808", "-2e9", ".5", "3", ""],
    "timestamp": ["2025-02-28 23:59:59", "1999-12-31 00:00:00.123456789", ""],
}
TEXTS = ["n/a", " 1", "1 ", "1\n", "NaN", "2025-02-30 00:00:00", "2025-02-28", "2025-02-28 24:01:00", "1_000", "0x1F", "-", "١"]


def test_types_fit_every_value_in_any_order(spark):
    files = {f"{name}{i}": (list(order), name) for name, values in VALUES.items() for i, order in enumerate(itertools.permutations(values, 3)) if any(order)}
    files = {path: (values, name) for path, (values, name) in files.items() if name != "double" or set(values) - {"3", ""}}
    files |= {f"text{i}": (["5", text, ""], "string") for i, text in enumerate(TEXTS)}
    files |= {"mixed": (["5", "2025-02-28 00:00:00"], "string"), "empty": (["", None], "string")}
    rows = spark.createDataFrame([(path, v, "1") for path, (values, _) in files.items() for v in values], "path string, a string, b string").repartition(5)
    got = infer_types(rows, ["a", "b"]).collect()
    assert {r.path: r.inferred_type for r in got if r.column_name == "a"} == {path: name for path, (_, name) in files.items()}
    assert {r.inferred_type for r in got if r.column_name == "b"} == {"long"} and len(got) == 2 * len(files)
