"""Physical plan shapes the jobs rely on at scale.

Each test reads Spark's plan for an operator and checks the property that
keeps it fast on large inputs: combining before a shuffle, no window where a
hot key would land in one task, no join where none is needed, column pruning
at the scan, and no Python evaluation in the model layers.
"""

import pytest

from tests.conftest import data_dir
from tripmart.operators import models as m
from tripmart.operators import profiling as p
from tripmart.sources.raw import scan_raw

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInArrow", "MapInPandas")


@pytest.fixture(scope="module")
def raw(spark):
    return scan_raw(spark, f"{data_dir('sf0.001')}/trip_rows.parquet")


@pytest.fixture(scope="module")
def trips(raw):
    return m.intermediate_trips(m.stage_trips(raw))


def physical_plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_dedup_combines_before_its_shuffle(trips, capsys):
    plan = physical_plan(trips, capsys)
    exchange = plan.index("Exchange hashpartitioning(ride_id")
    # Children print below their parents: the partial aggregate feeds the exchange.
    assert plan.index("partial_min(struct(ended_at", exchange) > exchange
    assert "Window" not in plan


def test_canonical_names_combine_without_a_window(trips, capsys):
    plan = physical_plan(m.dim_stations(trips), capsys)
    exchange = plan.index("Exchange hashpartitioning(station_id")
    assert plan.index("partial_min(station_name", exchange) > exchange
    assert "Window" not in plan


def test_profiling_scan_reads_only_the_columns_it_uses(raw, capsys):
    plan = physical_plan(p.blank_station_counts(raw), capsys)
    assert "ReadSchema: struct<start_station_id:string,end_station_id:string>" in plan


def test_model_layers_stay_in_the_jvm(trips, capsys):
    for df in (trips, m.dim_stations(trips), m.dim_location(trips), m.fct_trips(trips)):
        plan = physical_plan(df, capsys)
        assert not any(node in plan for node in PYTHON_NODES)
