"""Session settings and working folders shared by the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session to UTC and to the settings the jobs rely on.

    Trip times are stored in UTC; month keys and time parsing read the session
    zone.  Parquet timestamps are written as INT64 microseconds so that
    row-group statistics on ``started_at`` are usable for skipping.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``.  Only when the session names none (a
    local run or a test) is a fresh local folder created and registered.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        folder = tempfile.mkdtemp(prefix="tripmart-")
        spark.conf.set("spark.checkpoint.dir", folder)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, name: str) -> str:
    """A folder name under the shared folder that no other run uses."""
    return f"{shared_folder(spark)}/tripmart/{name}-{uuid.uuid4().hex[:12]}"


def persist_evenly(df: DataFrame) -> DataFrame:
    """Cache ``df``, letting adaptive execution split and join its last partitions by size.

    By default Spark keeps the partitioning of a cached plan, so rows rebalanced by a column with few values, such as a
    month, would all lie in one task for each value.
    """
    conf, name = df.sparkSession.conf, "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    before = conf.get(name)
    conf.set(name, "true")
    try:
        return df.persist()
    finally:
        conf.set(name, before)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage.

    The rows are cached while the checkpoint is written, so they are computed
    once rather than once for the count and again for the files.
    """
    shared_folder(df.sparkSession)
    cached = persist_evenly(df)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
