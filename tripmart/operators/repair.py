"""Repair of the incrementally loaded fact: find the start months that differ from a full build and rewrite only those.

An incremental refresh writes trips that start at or after its high-water mark.  Trips delivered later than that are
lost, and versions that a later delivery superseded stay behind.  Comparing both facts row by row would
shuffle them whole; here each month is reduced to a digest that does not depend on row order, and only one row a
month leaves the tasks.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions import month_key
from tripmart.operators.marts import PARTITION_COLUMN, from_micros, read_stored, with_started_month, write_mark, write_partitioned

log = logging.getLogger(__name__)

# Two independent 64-bit hashes of a row; their sums over a month tell sets of rows apart, repeats included.
SEEDS = (1, 2)
# Folder name of the partition of trips without a start time.
NO_MONTH = "__HIVE_DEFAULT_PARTITION__"


def row_hashes(columns: list[str]) -> list[Column]:
    """Hashes of a whole row, as decimals so that sums cannot overflow.  NULLs are marked, as a hash skips them."""
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in columns])
    return [F.xxhash64(F.lit(seed), nulls, *columns).cast("decimal(20,0)") for seed in SEEDS]


def differing_months(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Per start month: ``differs``, the ``expected`` rows and their ``newest`` start in epoch microseconds.

    Expected rows count +1 and stored ones -1, so all sums of a month are zero if both hold the same rows.  Every
    column of ``expected`` is compared; columns that only the stored table has are not.
    """
    columns = expected.columns

    def signed(rows: DataFrame, sign: int) -> DataFrame:
        newest = F.unix_micros("started_at") if sign > 0 else F.lit(None).cast("long")
        parts = [(h * sign).alias(f"h{i}") for i, h in enumerate(row_hashes(columns))]
        return rows.select(month_key("started_at").alias(PARTITION_COLUMN), F.lit(sign).alias("n"), *parts, newest.alias("newest"))

    sums = [F.sum(c) != 0 for c in ("n", *(f"h{i}" for i in range(len(SEEDS))))]
    return signed(expected, 1).union(signed(stored, -1)).groupBy(PARTITION_COLUMN).agg(
        (sums[0] | sums[1] | sums[2]).alias("differs"), F.count_if(F.col("n") > 0).alias("expected"), F.max("newest").alias("newest")
    )


def repair_fact(
    spark: SparkSession, trips: DataFrame, path: str, build: Callable[[DataFrame], DataFrame] = lambda trips: trips
) -> list[int]:
    """Make the stored fact at ``path`` equal the rows that ``build`` makes of ``trips``, one of each; return the months rewritten.

    Only the start months that differ are rewritten.  Their trips are brought together by month before ``build`` adds
    keys, which are longer than all they are made of.

    The months are logged, and the other months' files are not touched.  A month that should hold no rows is left
    with an empty file.  The trips are computed twice, once for the digests and once, for the differing
    months, to write them; storing it in between would cost as much as the full rebuild that is to be avoided.
    Stopped midway, the repair can simply run again: months that were written no longer differ.
    """
    expected, stored = build(trips), read_stored(spark, path, merge_schema=True)
    if stored is None:
        raise ValueError(f"no fact is stored at {path}")
    months = differing_months(expected, stored.select(*expected.columns)).collect()
    wrong = [row[PARTITION_COLUMN] for row in months if row.differs]
    if wrong:
        log.warning("start months rewritten: %s", wrong)
        month = F.col(PARTITION_COLUMN)
        listed = month.isin([m for m in wrong if m is not None]) | (month.isNull() & F.lit(None in wrong))
        together = with_started_month(trips).where(listed).hint("rebalance", PARTITION_COLUMN)
        write_partitioned(build(together), path, dynamic=True, spread=False)
        for row in months:
            if row.differs and not row.expected:
                name = NO_MONTH if row[PARTITION_COLUMN] is None else row[PARTITION_COLUMN]
                expected.limit(0).write.mode("overwrite").parquet(f"{path}/{PARTITION_COLUMN}={name}")
    newest = [row.newest for row in months if row.newest is not None]
    write_mark(spark, path, from_micros(max(newest)) if newest else None)
    return wrong
