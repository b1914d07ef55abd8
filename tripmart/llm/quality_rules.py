"""Rules that reject poor documents: too short, repetitive, or mostly boilerplate of their host.

A line is boilerplate where many different documents of one host carry it.  Such lines are taken out, and a
document that keeps too little without them is rejected.  Lines are compared without case and outer spaces.

A null or empty text has no words and fails; a null host is a host of its own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.expressions import let
from tripmart.plans.common import input_table

SPACES = " \t\n\v\f\r"
BETWEEN_WORDS = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
# A line is boilerplate from this many documents of a host on, however large the host is.
LINE_DOCUMENTS = 10
# A document is depleted when less than this share of its bytes is left.
LEAST_LEFT = 0.3


def text_of(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def words_of(text: Column) -> Column:
    """The runs of characters between ASCII white space."""
    bare = F.btrim(text, F.lit(SPACES))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, BETWEEN_WORDS))


def length_without(text: Column, characters: str) -> Column:
    return F.char_length(reduce(lambda t, c: F.replace(t, F.lit(c)), characters, text)).cast("long")


def repeated_window_words(words: Column, window: int = WINDOW) -> Column:
    """How many words lie in a window of words that the text has twice or more.

    Windows are compared by 64-bit hashes.  Only a text with two equal windows sorts them.
    """
    if window % 2:
        raise ValueError("a window must have an even number of words")
    pairs = let(words, lambda w: F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1))))

    def windows(p: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(p) - window)
        hashed = F.transform(starts, lambda i: F.xxhash64(*[p[i + k] for k in range(0, window, 2)]))
        return F.when(F.size(p) >= window, hashed)

    def repeated_starts(ordered: Column) -> Column:
        """Where windows begin that equal a neighbour, from hashes and starts in order."""
        same = lambda x, other: F.coalesce(x["hash"] == other["hash"], F.lit(False))
        twice = F.filter(ordered, lambda x, j: same(x, F.get(ordered, j - 1)) | same(x, F.get(ordered, j + 1)))
        return F.sort_array(F.transform(twice, lambda x: x["start"]))

    def covered(found: Column) -> Column:
        numbered = F.transform(found, lambda h, i: F.struct(h.alias("hash"), i.alias("start")))
        step = lambda s, at: F.struct(
            (s["words"] + at + window - F.greatest(at, s["end"])).alias("words"), (at + window).alias("end")
        )
        nothing = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
        return F.aggregate(let(F.sort_array(numbered), repeated_starts), nothing, step, lambda s: s["words"])

    return let(
        let(pairs, windows), lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(F.lit(0))
    )


def text_measures(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the measures of each whole text that the rules use."""
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    split = docs.select("doc_id", text_of(text).alias("text")).withColumn("words", words_of(text))
    return split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        length_without(text, SPACES).alias("word_chars"),
        (F.char_length(text) - length_without(text, SYMBOLS)).alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.octet_length(text).cast("long").alias("n_bytes"),
    )


def normalised(line: Column) -> Column:
    """A line's hash without case and outer spaces; null for a line without words."""
    return let(F.lower(F.btrim(line, F.lit(SPACES))), lambda bare: F.when(bare != "", F.xxhash64(bare)))


def common_lines(docs: DataFrame, host: str = "source") -> DataFrame:
    """``host`` and ``line`` (its hash) of the lines that count as boilerplate there."""
    hashes = F.array_distinct(F.array_compact(F.transform(F.split(text_of(F.col("text")), "\n"), normalised)))
    lines = docs.select(F.col(host).alias("host"), F.explode(hashes).alias("line"))
    counts = lines.groupBy("host", "line").agg(F.count(F.lit(1)).alias("documents"))
    return counts.where(F.col("documents") >= LINE_DOCUMENTS).select("host", "line")


def boilerplate_lines(docs: DataFrame, host: str = "source") -> DataFrame:
    """``doc_id``, ``position`` (from 0) and ``n_bytes`` of every boilerplate line in the documents."""
    lines = docs.select("doc_id", F.col(host).alias("host"), F.posexplode(F.split(text_of(F.col("text")), "\n")).alias("position", "text"))
    hashed = lines.select("doc_id", "host", "position", normalised(F.col("text")).alias("line"), F.octet_length("text").alias("n_bytes"))
    common = common_lines(docs, host)
    same = (hashed["line"] == common["line"]) & hashed["host"].eqNullSafe(common["host"])
    return hashed.join(common, same, "left_semi").select("doc_id", "position", "n_bytes").distinct()


def without_boilerplate(docs: DataFrame, host: str = "source") -> DataFrame:
    """The documents with their boilerplate lines taken out of ``text``, all other columns unchanged."""
    gone = boilerplate_lines(docs, host).groupBy("doc_id").agg(F.collect_set("position").alias("gone"))
    packed = docs.select("doc_id", F.struct("*").alias("row")).join(gone, "doc_id", "left")
    lines = F.filter(F.split("row.text", "\n"), lambda _, i: ~F.array_contains("gone", i))
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(F.array_join(lines, "\n"))
    return packed.select(*[text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])


def judge(docs: DataFrame, host: str = "source") -> DataFrame:
    """The measures of each document, its ``bytes_left`` without boilerplate, ``base_failed`` and ``kept``."""
    removed = boilerplate_lines(docs, host).groupBy("doc_id").agg(F.sum("n_bytes").alias("removed"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return (
        text_measures(docs)
        .join(removed, "doc_id", "left")
        .withColumn("bytes_left", F.col("n_bytes") - F.coalesce("removed", F.lit(0)))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("bytes_left") >= LEAST_LEFT * F.col("n_bytes")))
        .drop("removed")
    )


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the measures behind each verdict."""
    return judge(input_table(spark, data_dir, "documents"))
