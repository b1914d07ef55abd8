"""The trip fact kept current from a stream of month loads, where a later load of a month replaces the earlier one.

A load is written under ``<table>/load_month=YYYYMM/load_id=…`` and then announced with its number of rows.  The stream
reduces each load to its best row per ride and station pair.  Rows of different loads are never merged, so when a load is
replaced its rows can be left out, and the next best row of each group, which another month's load holds, takes their place.

A load counts once all of its rows have been streamed; until then the month keeps its earlier load.  So readers never see
half a month, however the loads are cut into micro-batches and whenever the stream is stopped.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripmart.operators.marts import read_stored
from tripmart.operators.models import dedup_trips, enrich_trips, fct_trips, stage_trips
from tripmart.schemas import RAW_SCHEMA, RAW_TRIP_SCHEMA, STAGED_COLUMNS, TRIP_GROUP_KEY

LOAD = ["load_month", "load_id"]
LOAD_SCHEMA = T.StructType([*RAW_SCHEMA.fields, T.StructField("load_id", T.StringType())])
ANNOUNCEMENT = "load_month int, load_id string, announced_at long, row_count long"


def land_load(rows: DataFrame, table: str, month: int) -> str | None:
    """Add a load of ``month`` to the streamed table and return its id; a load without rows replaces nothing.

    A load that was stopped before its announcement never counts, and can be landed again under a new id.
    """
    spark, load_id = rows.sparkSession, uuid.uuid4().hex
    folder = f"{table}/load_month={int(month)}/load_id={load_id}"
    rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_TRIP_SCHEMA.fields]).write.parquet(folder)
    count = spark.read.schema(RAW_TRIP_SCHEMA).parquet(folder).count()
    if not count:
        return None
    announcement = spark.createDataFrame([(int(month), load_id, time.time_ns(), count)], ANNOUNCEMENT)
    announcement.coalesce(1).write.mode("append").parquet(f"{table}_announced")
    return load_id


def start_loads_to_fact(
    spark: SparkSession,
    table: str,
    store: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream landed loads into ``store``, one folder per load and micro-batch.

    A micro-batch that is replayed after a stop replaces its own folders, so nothing is doubled.
    """
    reader = spark.readStream.schema(LOAD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    staged = stage_trips(reader.parquet(table), carry=tuple(LOAD))

    def write(batch: DataFrame, batch_id: int) -> None:
        ranked = F.struct("ended_at", "started_at", *[c for c in STAGED_COLUMNS if c not in ("ended_at", "started_at")])
        best = batch.groupBy(*LOAD, *TRIP_GROUP_KEY).agg(F.min(ranked).alias("best"), F.count(F.lit(1)).alias("row_count"))
        out = best.select(*[F.col(f"best.{c}").alias(c) for c in STAGED_COLUMNS], "row_count", *LOAD, F.lit(batch_id).alias("batch_id"))
        writer = out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*LOAD, "batch_id").parquet(store)

    writer = staged.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_loads(spark: SparkSession, table: str, store: str) -> list[str]:
    """Ids of the loads that count: per month, the last announced one of those streamed in full.  One id a month."""
    announced, streamed = read_stored(spark, f"{table}_announced"), read_stored(spark, store)
    if announced is None or streamed is None:
        return []
    seen = streamed.groupBy("load_id").agg(F.sum("row_count").alias("seen"))
    whole = announced.join(seen, "load_id").where("seen = row_count")
    newest = Window.partitionBy("load_month").orderBy(F.desc("announced_at"), "load_id")
    return [r.load_id for r in whole.withColumn("age", F.row_number().over(newest)).where("age = 1").select("load_id").collect()]


def read_fact_of_loads(spark: SparkSession, table: str, store: str) -> DataFrame:
    """The trip fact over the loads that count.  Folders of replaced loads are pruned, not read."""
    loads = current_loads(spark, table, store)
    if not loads:
        raise ValueError(f"no load has been streamed into {store} in full yet")
    best = spark.read.parquet(store).where(F.col("load_id").isin(loads)).select(*STAGED_COLUMNS)
    return fct_trips(enrich_trips(dedup_trips(best)))
