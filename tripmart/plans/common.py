"""Shared helpers of the named jobs: reading the input tables and presenting results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.models import intermediate_trips, stage_trips
from tripmart.session import new_work_folder, use_utc
from tripmart.sources.raw import scan_raw

# Decimal places kept in floating-point report columns (distances, means, shares).
REPORT_DECIMALS = 6


def prepare(spark: SparkSession) -> None:
    """Session settings every job relies on (UTC times, microsecond Parquet timestamps)."""
    use_utc(spark)


def input_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table of a data folder, stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw trip table of a data folder, with the declared raw schema."""
    prepare(spark)
    return scan_raw(spark, f"{data_dir}/trip_rows.parquet")


def staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_trips(trip_rows(spark, data_dir))


def intermediate(spark: SparkSession, data_dir: str) -> DataFrame:
    return intermediate_trips(staged(spark, data_dir))


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's stored tables, under the session's shared folder."""
    prepare(spark)
    return new_work_folder(spark, name)


def rounded(df: DataFrame, *cols: str, decimals: int = REPORT_DECIMALS) -> DataFrame:
    """Round floating-point report columns for presentation."""
    return df.select(*[F.round(F.col(c), decimals).alias(c) if c in cols else F.col(c) for c in df.columns])
