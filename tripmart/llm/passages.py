"""Passages that repeat anywhere in a corpus, cut out of its texts.

Every string of ``LENGTH`` bytes that starts at two places or more is repeated, and every byte it covers goes.

To find these strings without one index of everything, each is assigned to an anchor: of the shorter strings inside
it, the one with the smallest hash.  Equal strings have equal anchors, at the same place.  Neighbouring strings with
one anchor form a piece of text, and only pieces whose anchor occurs again are looked at.  Equal pieces repeat
as a whole.  Different pieces with one anchor are put side by side into a suffix array, where equal strings are
neighbours; there the anchor, which they all share, is a single symbol.

An anchor with very many different pieces is lengthened: strings that hold much text before it get a longer anchor to
the left, the others one to the right.  Each piece is cut in two for that, and what is still common is cut again.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.components import store
from tripmart.llm.suffix_array import suffix_array
from tripmart.llm.word_hashes import SpanHashes, joined_bytes, runs, slices
from tripmart.plans.common import input_table

LENGTH = 200
ANCHOR = 100
# Bytes of text that go into one suffix array; pieces of one anchor always share one.
ARRAY_BYTES = 1 << 16
# Different pieces of one anchor that a suffix array may hold; an anchor with more is lengthened.
MOST_PIECES = 500
# Ranges of places for the anchor in a string; pieces must agree around it for one of them to be compared.
RANGES = 10
PIECES = "doc_id long, start int, strings int, shift int, anchor long, content long"
RUNS = "array<struct<first:int,last:int>>"
REPEATS = f"anchor long, content long, runs {RUNS}"


def anchored_pieces(data: np.ndarray, starts: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Text number, first string, number of strings, bytes before the anchor, anchor hash and content hash of each piece."""
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    hashes = SpanHashes(data)
    places = np.arange(len(data) - anchor + 1)
    lowest = hashes.of(places, places + anchor)
    reach, span = 1, length - anchor + 1
    while reach < span:  # the smallest of `span` neighbours and where it is, by doubling; ties go to the left
        step = min(reach, span - reach)
        right = lowest[step:] < lowest[:-step]
        lowest = np.where(right, lowest[step:], lowest[:-step])
        places = np.where(right, places[step:], places[:-step])
        reach += step
    begin = np.arange(len(places))
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[begin]
    inside = np.flatnonzero(begin + length < starts[text + 1])
    place, text = places[inside], text[inside]
    first = np.flatnonzero(np.diff(place, prepend=-1) | np.diff(text, prepend=-1))
    count = np.diff(np.append(first, len(inside)))
    begin, text, shift = inside[first], text[first], place[first] - inside[first]
    content = hashes.of(begin, begin + count + length - 1)
    return text, begin - starts[text], count, shift, lowest[begin].view(np.int64), content.view(np.int64)


def find_pieces(docs: DataFrame, length: int, anchor: int) -> DataFrame:
    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, ids = batch["text"].tolist(), batch["doc_id"].to_numpy()
            for a, b in slices(texts):
                text, start, strings, shift, key, content = anchored_pieces(*joined_bytes(texts[a:b]), length, anchor)
                yield pd.DataFrame(
                    {"doc_id": ids[a:b][text], "start": start, "strings": strings, "shift": shift, "anchor": key, "content": content}
                )

    return docs.select("doc_id", "text").mapInPandas(pieces, PIECES)


def narrowed(pieces: list[tuple[int, int, int, bytes]], length: int) -> list[tuple[int, int] | None]:
    """The first and last string of each piece that can also be in another one; both as ``repeated_strings`` takes them.

    Equal strings have the anchor at the same place.  All strings that have it in one range of places hold some bytes
    before and behind it, and pieces that repeat a string there agree on these.
    """
    around = []
    for anchor, before, wide, piece in pieces:
        least, behind, step = before - len(piece) + length, before + length - wide + 1, -(-wide // RANGES)
        around.append(
            [
                (anchor, low, piece[before - low : before], piece[behind : behind + max(wide - low - step, 0)])
                for low in range(0, wide, step)
                if low <= before and low + step > least
            ]
        )
    times = Counter(chain.from_iterable(around))
    spans: list[tuple[int, int] | None] = []
    for (_, before, wide, piece), own in zip(pieces, around):
        lows = [a[1] for a in own if times[a] > 1]
        first = lambda: max(0, before - lows[-1] - -(-wide // RANGES) + 1)
        spans.append((first(), min(before - lows[0], len(piece) - length)) if lows else None)
    return spans


def repeated_strings(pieces: list[tuple[int, int, int, bytes]], length: int) -> list[list[dict[str, int]]]:
    """For each different piece, the runs of its strings that start elsewhere too, found in one suffix array.

    A piece comes as its anchor, the bytes before that, the symbols of one of its strings, and its text.
    """
    if not pieces:
        return []
    text: list[int] = []
    ends = [0]
    symbols: dict[int, int] = {}
    widths, counts = [], []
    for anchor, before, wide, piece in pieces:
        text += piece[:before]
        text.append(symbols.setdefault(anchor, 256 + len(symbols)))
        text += piece[before + length - wide + 1 :]
        ends.append(len(text))
        widths.append(wide)
        counts.append(len(piece) - length + 1)
    starts, size = np.array(ends[:-1]), np.diff(ends)
    owner = np.repeat(np.arange(len(pieces)), size)
    offset = np.arange(len(text)) - starts[owner]
    order = np.array(suffix_array(text))
    order = order[offset[order] < np.array(counts)[owner[order]]]
    width = np.array(widths)[owner[order]]
    padded = np.array(text + [-1] * max(widths), np.int32)
    same = np.ones(len(order) - 1, bool)
    for k in range(max(widths)):
        same &= (padded[order[1:] + k] == padded[order[:-1] + k]) | (k >= width[1:])
    repeated = np.zeros(len(text) + 1, bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    return [
        [{"first": int(a), "last": int(b) - 1} for a, b in zip(*runs(repeated[start : start + count]))]
        for start, count in zip(starts, counts)
    ]


def by_suffix_array(pieces: DataFrame, length: int) -> DataFrame:
    """REPEATS of different pieces, many anchors to an array."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple[int, int, int, int, bytes]] = []

        def result() -> pd.DataFrame:
            spans = narrowed([(k, *piece) for k, _, *piece in held], length)
            likely = [(*row, *span) for row, span in zip(held, spans) if span]
            found = repeated_strings([(k, before - a, wide, piece[a : b + length]) for k, _, before, wide, piece, a, b in likely], length)
            rows = [(k, c, [{"first": r["first"] + a, "last": r["last"] + a} for r in own]) for (k, c, *_, a, _), own in zip(likely, found) if own]
            return pd.DataFrame(rows, columns=["anchor", "content", "runs"])

        size = 0
        for batch in batches:
            for row in batch.itertuples(index=False, name=None):
                if size > ARRAY_BYTES and row[0] != held[-1][0]:
                    yield result()
                    held, size = [], 0
                held.append(row)
                size += len(row[-1])
        if held:
            yield result()

    rows = pieces.select("anchor", "content", (F.col("shift") - F.col("low")).alias("before"), (F.col("high") - F.col("low") + 1).alias("wide"), "piece")
    return rows.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(search, REPEATS)


def whole_pieces(pieces: DataFrame, strings: Column) -> DataFrame:
    """REPEATS that cover all strings of the pieces."""
    return pieces.select("anchor", "content", F.array(F.struct(F.lit(0).alias("first"), (strings - 1).alias("last"))).cast(RUNS).alias("runs"))


def with_longer_anchors(pieces: DataFrame, length: int) -> DataFrame:
    """Each piece cut in two by the bytes that its strings hold before the anchor.

    ``low`` and ``high`` bound these bytes.  What all such strings share is the new anchor.  ``whole_anchor``,
    ``whole_content`` and ``skipped`` say which piece a part is from, and how many of its strings come before.
    """
    middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
    halves = F.array(
        F.struct(F.col("low").alias("low"), middle.alias("high")), F.struct((middle + 1).alias("low"), F.col("high").alias("high"))
    )
    strings = F.octet_length("piece") - length + 1
    parts = pieces.select("anchor", "content", "piece", "shift", strings.alias("strings"), F.explode(halves).alias("half"))
    most, least = F.least("shift", "half.high"), F.greatest(F.col("shift") - F.col("strings") + 1, "half.low")
    shared = F.substring("piece", F.col("shift") - F.col("half.low") + 1, length - F.col("half.high") + F.col("half.low"))
    part = F.substring("piece", F.col("shift") - most + 1, most - least + length)
    return parts.where(least <= most).select(
        F.col("anchor").alias("whole_anchor"),
        F.col("content").alias("whole_content"),
        (F.col("shift") - most).alias("skipped"),
        F.xxhash64("anchor", "half.low", shared).alias("anchor"),
        F.xxhash64(part).alias("content"),
        part.alias("piece"),
        most.alias("shift"),
        "half.low",
        "half.high",
    )


def repeats_among(pieces: DataFrame, length: int) -> DataFrame:
    """REPEATS of different pieces, of which ``different`` share an anchor."""
    pieces = pieces.where("different > 1")
    found = by_suffix_array(pieces.where(F.col("different") <= MOST_PIECES), length)
    common = pieces.where(F.col("different") > MOST_PIECES)
    if common.isEmpty():
        return found
    parts = store(with_longer_anchors(common, length), "pieces")
    contents = parts.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("times"), *[F.first(c).alias(c) for c in ("piece", "shift", "low", "high")]
    )
    number = contents.groupBy("anchor").agg(F.count(F.lit(1)).alias("different"))
    contents = store(contents.join(number, "anchor"), "pieces")
    whole = whole_pieces(contents.where("times > 1"), F.octet_length("piece") - length + 1)
    partly = repeats_among(contents, length).join(whole, ["anchor", "content"], "left_anti")
    moved = F.transform("runs", lambda r: F.struct((r["first"] + F.col("skipped")).alias("first"), (r["last"] + F.col("skipped")).alias("last")))
    inside = parts.drop("piece").join(whole.union(partly), ["anchor", "content"]).select("whole_anchor", "whole_content", moved.alias("runs"))
    return found.union(inside.groupBy("whole_anchor", "whole_content").agg(F.flatten(F.collect_list("runs"))))


def repeated_spans(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR) -> DataFrame:
    """``doc_id`` and ``spans``: start and end, in bytes, of runs that repeated strings cover; they may overlap."""
    pieces = store(find_pieces(docs, length, anchor), "pieces")
    again = pieces.groupBy("anchor").count().where("count > 1").select("anchor")
    pieces = store(pieces.join(again, "anchor"), "pieces")
    contents = pieces.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("times"), F.min(F.struct("doc_id", "start", "strings", "shift")).alias("place")
    )
    # Where every piece recurs as a whole, nothing is left to compare.
    varied = contents.groupBy("anchor").agg(F.count(F.lit(1)).alias("different"), F.min("times").alias("fewest"))
    varied = varied.where("different > 1 and fewest = 1").select("anchor", "different")
    unsure = contents.join(varied, "anchor").select("anchor", "content", "different", "place.*")
    wanted = unsure.groupBy("doc_id").agg(
        F.collect_list(F.struct("anchor", "content", "different", "start", "strings", "shift")).alias("pieces")
    )
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("data")).join(wanted, "doc_id").select("data", F.explode("pieces").alias("p"))
    cut = F.substring("data", F.col("p.start") + 1, F.col("p.strings") + length - 1).alias("piece")
    bounds = F.lit(0).alias("low"), F.lit(length - anchor).alias("high")
    compared = store(
        texts.select("p.anchor", "p.content", "p.different", "p.shift", *bounds, cut).dropDuplicates(["anchor", "content"]), "pieces"
    )
    whole = whole_pieces(contents.where("times > 1"), F.col("place.strings"))
    partly = repeats_among(compared, length).join(whole, ["anchor", "content"], "left_anti")
    spans = pieces.join(whole.union(partly), ["anchor", "content"]).select("doc_id", "start", F.explode("runs").alias("run")).select(
        "doc_id", F.struct((F.col("start") + F.col("run.first")).alias("start"), (F.col("start") + F.col("run.last") + length).alias("end")).alias("span")
    )
    return spans.groupBy("doc_id").agg(F.collect_list("span").alias("spans"))


def cut_text(text: str | None, spans: list | None) -> tuple[int, int, int, bytes]:
    """Length, bytes removed, runs removed and what is left of a text."""
    data = (text or "").encode()
    kept, at, removed, runs_removed, end = [], 0, 0, 0, -1
    for start, stop in sorted((s["start"], s["end"]) for s in (spans if spans is not None else [])):
        if start > end:
            kept.append(data[at:start])
            runs_removed += 1
            at = start
        if stop > at:
            removed += stop - at
            at = stop
        end = max(end, stop)
    return len(data), removed, runs_removed, b"".join([*kept, data[at:]])


def cut_repeats(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes that are left.

    A null or empty text has no bytes.  A repeated row repeats its whole text, so texts of ``length`` bytes or more go in both.
    """

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([cut_text(t, s) for t, s in zip(texts, spans)], columns=["n_bytes", "n_removed", "n_spans", "kept"])

    joined = docs.select("doc_id", "text").join(repeated_spans(docs, length, anchor), "doc_id", "left")
    return joined.select("doc_id", cut("text", "spans").alias("cut")).select("doc_id", "cut.*")


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages that occur elsewhere too, as sizes and a digest."""
    cut = cut_repeats(input_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
