import datetime as dt
import time

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tripmart.operators.marts import (
    filter_incremental,
    from_micros,
    merge_upsert,
    month_range,
    partition_profile,
    read_dimension,
    read_fact,
    read_stored,
    refresh_marts,
    scan_time_range,
    touched_groups,
    unstored_rows,
    upsert_fact,
    write_dimension,
    write_partitioned,
)
from tripmart.schemas import RAW_SCHEMA
from tripmart.sources.raw import load_month, replace_partitions, scan_raw, write_raw_table


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_merge_replaces_inserts_and_never_deletes(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    source = spark.createDataFrame([("b", 20, "x"), ("c", 30, "y")], "k string, v int, extra string")
    merged = merge_upsert(target, source, ["k"])
    assert merged.columns == ["k", "v", "extra"]
    assert rows(merged, "k", "v", "extra") == [("a", 1, None), ("b", 20, "x"), ("c", 30, "y")]


def test_merge_keeps_target_only_columns_on_replaced_rows(spark):
    target = spark.createDataFrame([("a", 1, "old"), ("b", 2, "kept")], "k string, v int, note string")
    source = spark.createDataFrame([("b", 20)], "k string, v int")
    assert rows(merge_upsert(target, source, ["k"]), "k", "v", "note") == [("a", 1, "old"), ("b", 20, "kept")]


@pytest.mark.parametrize("bad", [[("a", 1), ("a", 2)], [(None, 1)]])
def test_dimension_rejects_bad_keys_and_leaves_target(spark, tmp_path, bad):
    path = str(tmp_path / "dim")
    write_dimension(spark, spark.createDataFrame([("z", 9)], "k string, v int"), path, ["k"])
    with pytest.raises(ValueError):
        write_dimension(spark, spark.createDataFrame(bad, "k string, v int"), path, ["k"])
    assert rows(spark.read.parquet(path), "k", "v") == [("z", 9)]


def test_dimension_upsert_over_its_own_folder(spark, tmp_path):
    path = str(tmp_path / "dim")
    write_dimension(spark, spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int"), path, ["k"])
    write_dimension(spark, spark.createDataFrame([("b", 3), ("c", 4)], "k string, v int"), path, ["k"])
    assert rows(spark.read.parquet(path), "k", "v") == [("a", 1), ("b", 3), ("c", 4)]


def test_new_dimension_rows_are_added_without_rewriting_the_stored_ones(spark, tmp_path):
    path = str(tmp_path / "dim")
    write_dimension(spark, spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int"), path, ["k"])
    files = {f.name for f in (tmp_path / "dim").glob("*.parquet")}
    write_dimension(spark, spark.createDataFrame([("b", 2), ("c", None)], "k string, v int"), path, ["k"])
    assert files < {f.name for f in (tmp_path / "dim").glob("*.parquet")}
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == [("a", 1), ("b", 2), ("c", None)]


def test_dimension_write_stopped_midway_loses_nothing(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "dim")
    write_dimension(spark, spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int"), path, ["k"])
    parquet = DataFrameWriter.parquet

    def stop(writer, target, *args, **kwargs):
        # What an overwrite does first: the old rows go.  Then the machine stops.
        if target == path:
            parquet(writer, target, *args, **kwargs)
            for file in (tmp_path / "dim").iterdir():
                file.unlink()
            raise RuntimeError("stopped")
        return parquet(writer, target, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", stop)
    with pytest.raises(RuntimeError):
        write_dimension(spark, spark.createDataFrame([("b", 3)], "k string, v int"), path, ["k"])
    monkeypatch.undo()
    assert rows(read_dimension(spark, path), "k", "v") == [("a", 1), ("b", 3)]
    write_dimension(spark, spark.createDataFrame([("c", 4)], "k string, v int"), path, ["k"])
    assert rows(read_dimension(spark, path), "k", "v") == rows(spark.read.parquet(path), "k", "v") == [("a", 1), ("b", 3), ("c", 4)]


def test_only_groups_with_new_rows_are_computed_again(spark):
    # Ride i starts at second i; the last ten rides and ride 5 have a row at or after the mark.
    data = [(str(i % 7000), None, "s", i) for i in range(7000)] + [("5", None, "s", 9000), ("5", "s", "s", 1)]
    staged = spark.createDataFrame(data, "ride_id string, start_station_id string, end_station_id string, s long")
    staged = staged.select("*", F.timestamp_seconds("s").alias("started_at"))
    kept = {(r.ride_id, r.start_station_id, r.s) for r in touched_groups(staged, from_micros(6990 * 10**6)).collect()}
    assert kept >= {(str(i), None, i) for i in range(6990, 7000)} | {("5", None, 5), ("5", None, 9000)}
    assert len(kept) < 1500
    assert touched_groups(staged, from_micros(10**12)).count() == 0


def fact_rows(spark, data):
    schema = "trip_id string, started_at timestamp, member_casual string, rideable_type string, v int"
    return spark.createDataFrame(data, schema)


def test_fact_upsert_rewrites_only_touched_months_and_grows_schema(spark, tmp_path):
    path = str(tmp_path / "fact")
    t = dt.datetime
    write_partitioned(
        fact_rows(spark, [("a", t(2025, 4, 1), "member", "classic_bike", 1), ("b", t(2025, 5, 1), "casual", "classic_bike", 2)]),
        path,
    )
    april_files = sorted(p.name for p in (tmp_path / "fact" / "started_month=202504").glob("*.parquet"))
    new = fact_rows(spark, [("b", t(2025, 5, 1), "casual", "classic_bike", 20), ("c", t(2025, 5, 2), "member", "electric_bike", 3)])
    upsert_fact(spark, new.withColumn("extra", F.lit(7)), path)
    stored = read_stored(spark, path, merge_schema=True)
    assert rows(stored, "trip_id", "v", "extra", "started_month") == [
        ("a", 1, None, 202504),
        ("b", 20, 7, 202505),
        ("c", 3, 7, 202505),
    ]
    assert sorted(p.name for p in (tmp_path / "fact" / "started_month=202504").glob("*.parquet")) == april_files


def test_new_trips_are_added_to_a_month_without_rewriting_it(spark, tmp_path):
    path, month = str(tmp_path / "fact"), tmp_path / "fact" / "started_month=202504"
    first, second = dt.datetime(2025, 4, 1), dt.datetime(2025, 4, 2)
    upsert_fact(spark, fact_rows(spark, [("a", first, "member", "classic_bike", 1), ("b", second, None, "classic_bike", 2)]), path)
    files = {f.name for f in month.glob("*.parquet")}
    upsert_fact(spark, fact_rows(spark, [("b", second, None, "classic_bike", 2), ("c", second, "casual", "classic_bike", 3)]), path)
    assert files < {f.name for f in month.glob("*.parquet")}
    upsert_fact(spark, fact_rows(spark, [("a", first, "member", "classic_bike", None)]), path)
    assert sorted(map(tuple, spark.read.parquet(path).select("trip_id", "v").collect())) == [("a", None), ("b", 2), ("c", 3)]


def test_a_changed_trip_is_the_only_one_compared_with_its_stored_month(spark, tmp_path, monkeypatch):
    path, day, compared = str(tmp_path / "fact"), dt.datetime(2025, 4, 1), []
    upsert_fact(spark, fact_rows(spark, [(k, day, "member", "classic_bike", 1) for k in "ab"]), path)

    def noted(target, source, keys):
        compared.extend(rows(source, *keys))
        return merge_upsert(target, source, keys)

    monkeypatch.setattr("tripmart.operators.marts.merge_upsert", noted)
    upsert_fact(spark, fact_rows(spark, [(k, day, "member", "classic_bike", 2) for k in "acde"]), path)
    assert compared == [("a",)]
    assert rows(read_stored(spark, path), "trip_id", "v") == [("a", 2), ("b", 1), ("c", 2), ("d", 2), ("e", 2)]


def test_a_new_column_does_not_rewrite_a_month_that_only_gets_new_trips(spark, tmp_path):
    path, month = str(tmp_path / "fact"), tmp_path / "fact" / "started_month=202504"
    upsert_fact(spark, fact_rows(spark, [("a", dt.datetime(2025, 4, 1), "member", "classic_bike", 1)]), path)
    files = {f.name for f in month.glob("*.parquet")}
    new = fact_rows(spark, [("b", dt.datetime(2025, 4, 2), "casual", "classic_bike", 2)]).withColumn("extra", F.lit(7))
    upsert_fact(spark, new, path)
    assert files < {f.name for f in month.glob("*.parquet")}
    assert rows(read_stored(spark, path, merge_schema=True), "trip_id", "extra") == [("a", None), ("b", 7)]


def test_a_refresh_looks_for_repeated_trips_once(spark, tmp_path, monkeypatch):
    def again(*args):
        raise AssertionError("repeats were looked for again")

    monkeypatch.setattr("tripmart.operators.models.repeat_filter", again)
    refresh_marts(spark, raw(spark, ["a", "a", "b"], 202504), str(tmp_path))
    assert rows(read_fact(spark, str(tmp_path)), "ride_id") == [("a",), ("b",)]


def test_a_refresh_moves_trips_without_their_station_names(spark, tmp_path, monkeypatch):
    moved = []
    monkeypatch.setattr("tripmart.operators.marts.persist_evenly", lambda df: moved.append(df.columns) or df.persist())
    refresh_marts(spark, raw(spark, ["a", "b"], 202504), str(tmp_path))
    trips = [columns for columns in moved if "ride_id" in columns]
    assert trips and not any("station_name" in c for columns in trips for c in columns)


def test_a_refresh_spreads_the_trips_of_one_month_over_several_tasks(spark, tmp_path):
    name = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "16k")
    try:
        refresh_marts(spark, raw(spark, [f"{i * 7919:016d}" for i in range(20_000)], 202504).repartition(8), str(tmp_path))
    finally:
        spark.conf.set(name, before)
    assert len(list((tmp_path / "fct_trips").glob("*/*.parquet"))) > 1
    assert read_fact(spark, str(tmp_path)).count() == 20_000


def test_only_rows_that_are_stored_already_are_shuffled_to_be_compared(spark, monkeypatch):
    monkeypatch.setattr("tripmart.operators.marts.MOST_BROADCAST_ROWS", -1)
    source = spark.range(300, numPartitions=3).select(F.col("id").cast("string").alias("k"), F.spark_partition_id().alias("v"))
    stored = spark.createDataFrame([("0", 0), ("1", 9), ("x", 1)], source.schema)
    found = unstored_rows(stored, source, ["k"]).withColumn("task", F.spark_partition_id()).collect()
    assert {r.k for r in found} == {str(i) for i in range(1, 300)}
    assert [r.k for r in found if r._replaces] == ["1"]
    assert sum(r.task != r.v for r in found) < 10


def test_partitioned_files_are_sorted_by_cluster_columns(spark, tmp_path):
    path = str(tmp_path / "fact")
    t = dt.datetime(2025, 4, 1)
    data = [(str(i), t, mc, rt, i) for i, (mc, rt) in enumerate(
        [("member", "electric_bike"), ("casual", "electric_bike"), ("member", "classic_bike"), ("casual", "classic_bike")] * 5
    )]
    write_partitioned(fact_rows(spark, data).coalesce(1), path)
    import pyarrow.parquet as pq

    for f in (tmp_path / "fact" / "started_month=202504").glob("*.parquet"):
        tbl = pq.read_table(f).to_pydict()
        keys = list(zip(tbl["member_casual"], tbl["rideable_type"]))
        assert keys == sorted(keys)


def test_time_range_scan_prunes_months(spark, tmp_path, capsys):
    path = str(tmp_path / "fact")
    data = [(str(m), dt.datetime(2025, m, 15), "member", "classic_bike", m) for m in range(4, 10)]
    data.append(("edge", dt.datetime(2025, 8, 1), "member", "classic_bike", 0))
    write_partitioned(fact_rows(spark, data), path)
    # An unreadable file in another month: the scan fails if it opens that month.
    (tmp_path / "fact" / "started_month=202509" / "broken.parquet").write_bytes(b"not parquet")
    df = scan_time_range(spark, path, "2025-07-01 00:00:00", "2025-08-01 00:00:00")
    assert rows(df, "trip_id") == [("7",)]
    df.explain()
    plan = capsys.readouterr().out
    assert "PartitionFilters" in plan and "started_month" in plan and "202507" in plan
    assert "PushedFilters" in plan and "started_at" in plan
    assert month_range("2025-07-01 00:00:00", "2025-08-01 00:00:00") == (202507, 202507)


def raw(spark, ids, month):
    blank = [None] * 12
    return spark.createDataFrame([(i, *blank, month) for i in ids], RAW_SCHEMA)


def test_month_load_is_idempotent_and_leaves_other_months(spark, tmp_path):
    table = str(tmp_path / "raw")
    write_raw_table(raw(spark, ["a", "b"], 202504).unionByName(raw(spark, ["c"], 202505)), table)
    for _ in range(2):
        load_month(raw(spark, ["d", "e", "f"], 202505), table, 202505)
    assert rows(scan_raw(spark, table), "load_month", "ride_id") == [
        (202504, "a"), (202504, "b"), (202505, "d"), (202505, "e"), (202505, "f"),
    ]
    load_month(raw(spark, ["g"], 202505), table, 202505)
    assert rows(scan_raw(spark, table).where("load_month = 202505"), "ride_id") == [("g",)]


def test_replace_partitions_keeps_months_without_rows(spark, tmp_path):
    table = str(tmp_path / "raw")
    write_raw_table(raw(spark, ["a"], 202504).unionByName(raw(spark, ["b"], 202505)), table)
    replace_partitions(raw(spark, ["c", "d"], 202505).unionByName(raw(spark, ["e"], 202506)), table)
    assert rows(scan_raw(spark, table), "load_month", "ride_id") == [
        (202504, "a"), (202505, "c"), (202505, "d"), (202506, "e"),
    ]


def test_stopped_write_is_ignored_and_replaced(spark, tmp_path):
    table = str(tmp_path / "raw")
    write_raw_table(raw(spark, ["a"], 202512), table)
    # What an interrupted write leaves behind: uncommitted files in hidden folders.
    raw(spark, ["partial"], 202512).drop("load_month").write.parquet(f"{table}/.spark-staging-x/load_month=202512")
    raw(spark, ["partial"], 202512).drop("load_month").write.parquet(f"{table}/load_month=202512/_temporary/0")
    assert rows(scan_raw(spark, table), "ride_id") == [("a",)]
    load_month(raw(spark, ["b"], 202512), table, 202512)
    assert rows(scan_raw(spark, table), "ride_id") == [("b",)]


def test_partition_profile_matches_the_folder(spark, tmp_path):
    path = tmp_path / "fact"
    t = dt.datetime
    data = [(f"t{i}", t(2025, 4 + i % 3, 1 + i % 28), "member", "classic_bike", i) for i in range(30)]
    write_partitioned(fact_rows(spark, data), str(path))
    # A non-data file in a month folder is not counted.
    (path / "started_month=202504" / "notes.txt").write_text("not data")
    got = {r.started_month: r for r in partition_profile(spark, str(path)).collect()}
    expected_rows = {202504: 10, 202505: 10, 202506: 10}
    sizes = {m: [f.stat().st_size for f in (path / f"started_month={m}").glob("*.parquet")] for m in expected_rows}
    total = sum(sum(v) for v in sizes.values())
    assert sorted(got) == sorted(expected_rows)
    for month, n in expected_rows.items():
        assert got[month].row_count == n
        assert got[month].file_count == len(sizes[month])
        assert got[month].total_bytes == sum(sizes[month])
        assert got[month].share_of_table_bytes_pct == pytest.approx(100.0 * sum(sizes[month]) / total)


def test_look_back_follows_utc_when_the_driver_repeats_an_hour(spark, monkeypatch):
    monkeypatch.setenv("TZ", "America/Chicago")
    time.tzset()
    try:
        # 06:30 UTC is the second 01:30 in Chicago on the night the clocks go back.
        times = ["2025-11-02 05:45:00", "2025-11-02 06:15:00", "2025-11-02 06:30:00"]
        rows = spark.createDataFrame([(t,) for t in times], "t string").select(F.expr("cast(t as timestamp)").alias("started_at"))
        kept = filter_incremental(rows, dt.datetime(2025, 11, 2, 6, 15)).select(F.date_format("started_at", "HH:mm")).collect()
        assert sorted(r[0] for r in kept) == ["06:15", "06:30"]
    finally:
        monkeypatch.undo()
        time.tzset()
