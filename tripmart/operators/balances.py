"""Running balances over trip events: bikes on the road at once, and what a station needs overnight.

A running total needs its events in time order, but a busy bike type or station would then be sorted in one task.  So
time is cut into chunks.  Each chunk is summed up on its own: its net change and the lowest and highest balance inside it,
counted from its beginning.  What earlier chunks add up to is then carried in, over one row a chunk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Length of a chunk; it divides the day, so no chunk holds two dates.
CHUNK_MINUTES = 15


def chunk_balances(events: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys`` and chunk of time: ``before``, ``low``, ``high`` and ``high_at``.

    Events are rows of ``keys``, ``at`` (timestamp) and ``change``; NULL keys form groups of their own.  ``before`` is the
    balance the chunk begins with; ``low`` and ``high`` are the lowest and highest balances after an event of the chunk,
    without ``before``; ``high_at`` is the earliest moment of ``high``.  Events at one instant count together.
    """
    chunk = F.floor(F.unix_seconds("at") / (60 * CHUNK_MINUTES)).alias("chunk")
    # Ordering by time alone gives rows of one instant the same total, that after all of them.
    inside = Window.partitionBy(*keys, "chunk").orderBy("at")
    running = events.select(*keys, "at", "change", chunk).withColumn("balance", F.sum("change").over(inside))
    chunks = running.groupBy(*keys, "chunk").agg(
        F.sum("change").alias("net"),
        F.min("balance").alias("low"),
        F.max("balance").alias("high"),
        F.min(F.struct((-F.col("balance")).alias("order"), "at"))["at"].alias("high_at"),
    )
    earlier = Window.partitionBy(*keys).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    return chunks.withColumn("before", F.coalesce(F.sum("net").over(earlier), F.lit(0)))


def peak_bikes_in_use(fact: DataFrame) -> DataFrame:
    """Per UTC date and bike type, the most trips under way at one moment and the earliest moment with that many.

    A trip is under way from its start up to, but not including, its end.  Trips that do not end after they start,
    or lack a time, are left out.  Dates on which no trip of a type starts are not listed.
    """
    trips = fact.where(F.col("ended_at") > F.col("started_at"))
    day = F.date_trunc("day", "started_at")

    begins = F.struct(F.col("started_at").alias("at"), F.lit(1).alias("change"))
    ends = F.struct(F.col("ended_at").alias("at"), F.lit(-1).alias("change"))
    events = trips.select("rideable_type", F.inline(F.array(begins, ends)))
    # The date's first moment counts too, with the trips that go on from the day before.
    midnights = trips.select("rideable_type", day.alias("at")).distinct()
    balances = chunk_balances(events.union(midnights.withColumn("change", F.lit(0))), ["rideable_type"])
    peak = F.max(F.struct((F.col("before") + F.col("high")).alias("trips"), (-F.unix_micros("high_at")).alias("order")))
    days = balances.groupBy("rideable_type", F.to_date("high_at").alias("day")).agg(peak.alias("peak"))
    wanted = midnights.select(F.col("rideable_type").alias("_type"), F.to_date("at").alias("_day"))
    listed = days.join(wanted, (F.col("day") == F.col("_day")) & F.col("rideable_type").eqNullSafe(F.col("_type")), "left_semi")
    return listed.select("day", "rideable_type", F.col("peak.trips").alias("peak_trips"), F.timestamp_micros(-F.col("peak.order")).alias("peak_at"))


def station_overnight_stock(fact: DataFrame) -> DataFrame:
    """Per station and UTC date, the bikes and the free docks it must have at midnight to get through the day.

    A trip takes a bike from its first station when it starts and brings one to its last when it ends; each event counts
    on its own date, and one without a station or time is left out.
    """
    taken = F.struct(F.col("start_station_id").alias("station_id"), F.col("started_at").alias("at"), F.lit(-1).alias("change"))
    brought = F.struct(F.col("end_station_id").alias("station_id"), F.col("ended_at").alias("at"), F.lit(1).alias("change"))
    events = fact.select(F.inline(F.array(taken, brought))).where("station_id is not null and at is not null")
    balances = chunk_balances(events.withColumn("day", F.to_date("at")), ["station_id", "day"])
    return balances.groupBy("station_id", "day").agg(
        F.greatest(F.max(-F.col("before") - F.col("low")), F.lit(0)).cast("long").alias("bikes_needed"),
        F.greatest(F.max(F.col("before") + F.col("high")), F.lit(0)).cast("long").alias("docks_needed"),
    )
