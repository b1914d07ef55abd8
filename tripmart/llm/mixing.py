"""A mix of sources by weight, with whole copies of documents chosen by pivotal rounding.

Each source gets a share of the mix by its weight, but never more than ``MOST_COPIES`` times its own size; what it cannot
give is shared out among the others by weight.  A document is then wanted a fractional number
of times.  The whole part is taken as it is.  The fractions are settled in pairs: mass in words moves at random from one
document to the other until one of them is wanted or not, so the words taken stay what they were.  Blocks of
documents settle by themselves and pass on the one that is left over, level by level, until a source has one left;
that one goes to the nearer side, so a source misses its target by half a document at most.

Every random draw comes from the doc_id, so reruns agree.  A null or empty text has size 0 and is never taken; a null
source is a source of its own, the last in order.  Repeated rows are drawn together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.components import store
from tripmart.llm.expressions import let
from tripmart.llm.quality_rules import text_of, words_of
from tripmart.plans.common import input_table

WEIGHTS = (3, 1, 2)  # by the order of the sources, repeating
MIX_SHARE = 1.5
MOST_COPIES = 2
BLOCK = 200  # documents that one fold settles, on average
DRAW_BITS = 52
UNIT = "struct<size:bigint,draw:bigint,doc_id:bigint,chance:double>"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = MIX_SHARE) -> DataFrame:
    """``source``, its ``source_size``, documents and ``target`` in words, from rows of ``source`` and ``size``.

    Sources in the order of how soon they reach their limit; the first that its share of the rest does
    not exhaust sets the words per unit of weight for all.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    limits = totals.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(MOST_COPIES))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    mix = F.sum("source_size").over(everything) * share
    per_weight = (mix - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    levels = limits.withColumn("level", per_weight)
    enough = F.max(F.when(F.col("limit") >= F.col("level") * F.col("weight"), F.col("level"))).over(everything)
    target = F.least("limit", F.coalesce(enough * F.col("weight"), "limit"))
    return levels.select("source", "source_size", "documents", target.alias("target"))


def settle(units: Column, seed: int) -> Column:
    """Settle a block's fractions in pairs: the ``taken`` flags of all but one, and that one as ``rest``.

    Large documents come first, so that what is left over tends to be small.
    """
    decided = lambda unit, taken: F.array(F.struct(unit["doc_id"].alias("doc_id"), taken.alias("taken")))
    with_chance = lambda unit, chance: F.struct(unit["size"].alias("size"), unit["draw"].alias("draw"), unit["doc_id"].alias("doc_id"), chance.alias("chance"))

    def pair(state: Column, new: Column) -> Column:
        old = state["rest"]
        a, b, p, q = old["size"], new["size"], old["chance"], new["chance"]
        up, down = F.least(a * (1 - p), b * q), F.least(a * p, b * (1 - q))

        def moved(move: Column) -> Column:
            rises = new["draw"].bitwiseXOR(F.xxhash64(old["doc_id"], F.lit(seed))).bitwiseAND((1 << DRAW_BITS) - 1) / float(1 << DRAW_BITS) * (
                move["up"] + move["down"]
            ) < move["down"]
            gain = F.when(rises, move["up"]).otherwise(-move["down"])
            old_done = F.when(rises, move["up"] >= a * (1 - p)).otherwise(move["down"] >= a * p)
            done = F.when(old_done, F.when(rises, decided(old, F.lit(1))).otherwise(decided(old, F.lit(0)))).otherwise(
                F.when(rises, decided(new, F.lit(0))).otherwise(decided(new, F.lit(1)))
            )
            rest = F.when(old_done, with_chance(new, q - gain / b)).otherwise(with_chance(old, p + gain / a))
            return F.struct(rest.alias("rest"), F.concat(state["done"], done).alias("done"))

        return let(F.struct(up.alias("up"), down.alias("down")), moved)

    nothing = F.array().cast("array<struct<doc_id:bigint,taken:int>>")
    start = F.struct(units[0].cast(UNIT).alias("rest"), nothing.alias("done"))
    return F.aggregate(F.slice(units, 2, F.greatest(F.size(units) - 1, F.lit(0))), start, pair)


def settled_copies(wanted: DataFrame) -> DataFrame:
    """``doc_id`` and ``taken`` (0 or 1) for rows of ``source``, ``doc_id``, ``size`` and ``chance`` between 0 and 1."""
    draw = F.xxhash64("doc_id", F.lit(0))
    counts = wanted.groupBy("source").agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0] or 0
    unit = F.struct((-F.col("size")).alias("order"), draw.alias("draw"), "doc_id", "chance")
    left = wanted.select("source", unit.alias("unit"))
    parts, seed = [], 0
    while True:
        seed += 1
        counts = -(-counts // BLOCK)
        block = F.pmod(F.xxhash64("unit.doc_id", F.lit(seed)), F.lit(max(counts, 1)))
        units = F.transform(
            F.sort_array("units"),
            lambda u: F.struct((-u["order"]).alias("size"), u["draw"].alias("draw"), u["doc_id"].alias("doc_id"), u["chance"].alias("chance")),
        )
        folded = left.groupBy("source", block.alias("block")).agg(F.collect_list("unit").alias("units"))
        level = store(folded.select("source", let(units, lambda u: settle(u, seed)).alias("state")), "mix")
        parts.append(level.select(F.explode("state.done").alias("d")).select("d.*"))
        rest = F.col("state.rest")
        if counts <= 1:
            parts.append(level.select(rest["doc_id"].alias("doc_id"), (rest["chance"] >= 0.5).cast("int").alias("taken")))
            break
        left = level.select(
            "source",
            F.struct((-rest["size"]).alias("order"), F.xxhash64(rest["doc_id"], F.lit(seed)).alias("draw"), rest["doc_id"].alias("doc_id"), rest["chance"].alias("chance")).alias("unit"),
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out


def mix(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``size``, ``source_size``, ``target``, ``copies`` and the words ``taken``."""
    sizes = store(docs.select("doc_id", "source", F.size(words_of(text_of(F.col("text")))).cast("long").alias("size")), "sizes")
    targets = source_targets(sizes).withColumnRenamed("source", "from")
    wanted = sizes.join(targets, F.col("source").eqNullSafe(F.col("from"))).select(
        "doc_id", "source", "size", "source_size", "target", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)).alias("copies")
    )
    chance = F.col("copies") - F.floor("copies")
    fractions = wanted.where((F.col("size") > 0) & (chance > 0)).select("source", "doc_id", "size", chance.alias("chance"))
    extra = settled_copies(fractions.dropDuplicates(["doc_id"]))
    copies = F.when(F.col("size") > 0, F.floor("copies") + F.coalesce("taken", F.lit(0))).otherwise(0).cast("long")
    return wanted.join(extra, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )


def repeat_by_mix(docs: DataFrame) -> DataFrame:
    """The documents of the mix, each row as often as it is taken, with unchanged columns."""
    taken = mix(docs).where("copies > 0").dropDuplicates(["doc_id"]).select("doc_id", F.array_repeat(F.lit(0), F.col("copies").cast("int")).alias("each"))
    packed = docs.select("doc_id", F.struct("*").alias("row")).join(taken, "doc_id")
    return packed.select("row", F.explode("each")).select("row.*")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    return mix(input_table(spark, data_dir, "documents")).drop("copies")
