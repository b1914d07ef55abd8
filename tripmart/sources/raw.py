"""The raw trip table: one Parquet partition per load month, replaced whole on each load.

The partition is the month of the load run, never derived from a trip column,
so a month-crossing or late trip stays in the month that delivered it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.schemas import RAW_COLUMNS, RAW_SCHEMA, RAW_TRIP_SCHEMA


def scan_raw(spark: SparkSession, path: str) -> DataFrame:
    """Scan raw or landed trip Parquet with the times declared as epoch-nanosecond longs.

    Declaring the schema avoids inference drift between files and lets a
    filter on ``load_month`` prune partitions.
    """
    return spark.read.schema(RAW_SCHEMA).parquet(path)


def as_raw(df: DataFrame) -> DataFrame:
    """Select and cast to the raw column order and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields])


def write_raw_table(df: DataFrame, path: str) -> None:
    """Write a whole raw table, one partition per load month."""
    as_raw(df).write.mode("overwrite").partitionBy("load_month").parquet(path)


def load_month(df: DataFrame, table: str, month: int) -> None:
    """Replace partition ``month`` of the raw table with ``df`` and leave the others.

    The partition folder itself is overwritten, so a rerun, or a rerun after a
    stopped write, leaves exactly one copy of the month.  Rows of ``df`` are
    taken as the month's rows whatever their own ``load_month``.
    """
    rows = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_TRIP_SCHEMA.fields])
    rows.write.mode("overwrite").parquet(f"{table}/load_month={int(month)}")


def replace_partitions(df: DataFrame, table: str) -> None:
    """Replace exactly the load months present in ``df`` in one job; other months are untouched.

    A month without rows in ``df`` keeps its stored partition.  ``rebalance``
    groups rows by month for the writer but lets adaptive execution split a
    large month over several tasks and files.
    """
    (
        as_raw(df)
        .hint("rebalance", "load_month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("load_month")
        .parquet(table)
    )


def month_rows(raw: DataFrame, months: list[int]) -> DataFrame:
    """The raw rows of the given load months, in raw column order."""
    return raw.where(F.col("load_month").isin([int(m) for m in months])).select(*RAW_COLUMNS)
