"""Column types of landed extracts, inferred from every value, so that drift between deliveries shows before a load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.schemas import TRIP_TEXT_COLUMNS

# What a single value can be, as one bit each; the bits of a column's values are joined with OR, in any order.
LONG, DOUBLE, TIMESTAMP, TEXT = 1, 2, 4, 8

WHOLE = r"\A[+-]?[0-9]+\z"
DECIMAL = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"


def value_type(value: Column) -> Column:
    """The narrowest type of one text value as a bit; an empty or null value has none."""
    return (
        F.when(F.coalesce(value, F.lit("")) == "", F.lit(0))
        .when(value.rlike(WHOLE) & value.try_cast("long").isNotNull(), F.lit(LONG))
        .when(value.rlike(DECIMAL), F.lit(DOUBLE))
        .when(value.rlike(TIME) & F.try_to_timestamp(F.left(value, F.lit(19)), F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull(), F.lit(TIMESTAMP))
        .otherwise(F.lit(TEXT))
    )


def infer_types(rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per ``path`` and column, the first of ``long``, ``double`` and ``timestamp`` that fits every non-empty value, else ``string``.

    Each task joins what it has seen into 13 small numbers a file, so even one huge extract is spread over tasks.
    A column without any value is ``string``.  Values are taken as they are, without trimming.
    """
    columns = columns or TRIP_TEXT_COLUMNS
    seen = rows.groupBy("path").agg(*[F.bit_or(value_type(F.col(c))).alias(c) for c in columns])
    types = F.col("types")
    name = F.when(types == LONG, "long").when(types.isin(DOUBLE, LONG | DOUBLE), "double").when(types == TIMESTAMP, "timestamp").otherwise("string")
    return seen.unpivot("path", columns, "column_name", "types").select("path", "column_name", name.alias("inferred_type"))
