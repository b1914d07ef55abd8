"""Stretches of a text that repeat a few words over and over, found and collapsed to one copy.

A run is a stretch of words with a smallest period that cannot be extended without breaking the period.  Every
run holds the same Lyndon word several times side by side, under one of the two orders of the words (one is the other
turned around).  The first phase of suffix sorting by grouping gives the longest Lyndon word at each position
directly: a group's members all start with the same one.  Where it repeats, comparing the words one
period apart to the left and to the right yields the whole run.

A null or empty text has no runs.  Texts are handled one by one, at any length.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.word_hashes import BASE, runs as stretches

# A run holds at least COPIES copies of its period and at least SHORTEST words.
COPIES, SHORTEST = 4, 6
# Any GRAM neighbouring words inside such a run occur again in it.
GRAM = 4
FOUND = "runs array<struct<start:long,length:long,period:long>>, n_words long, collapsed string"


def lyndon_lengths(symbols: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each position; an end sorts before any symbol.

    Positions are grouped by the Lyndon word known so far, and groups are taken from the highest down.  The nearest
    earlier position of a lower group goes on with this group's word, once for each member that points to it,
    and so moves to a group of its own just above its old one.
    """
    members: list[list[int]] = []
    size: list[int] = []
    group = [0] * (len(symbols) + 1)  # positions count from 1; 0 means "none before"
    by_symbol: dict[int, list[int]] = {}
    for i, symbol in enumerate(symbols, 1):
        by_symbol.setdefault(symbol, []).append(i)
    for symbol in sorted(by_symbol):
        for i in by_symbol[symbol]:
            group[i] = len(members)
        members.append(by_symbol[symbol])
        size.append(1)
    below = list(range(-1, len(members) - 1))
    above = list(range(1, len(members) + 1))
    before = [0] * len(group)
    done = bytearray(len(group))
    lengths = [0] * len(group)
    top = len(members) - 1
    while top >= 0:
        own = [i for i in members[top] if group[i] == top]
        for i in own:
            done[i] = 1
            lengths[i] = size[top]
        follows: dict[int, int] = {}
        for i in own:
            j = i - 1
            while done[j]:
                j = before[j]
            before[i] = j
            if j:
                follows[j] = follows.get(j, 0) + 1
        moves: dict[tuple[int, int], list[int]] = {}
        for j, times in follows.items():
            moves.setdefault((group[j], times), []).append(j)
        for old, times in sorted(moves, reverse=True):  # more copies first: each goes right above the old group
            new, higher = len(members), above[old]
            members.append(moves[old, times])
            size.append(size[old] + times * size[top])
            below.append(old)
            above.append(higher)
            above[old], below[higher] = new, new
            for j in members[new]:
                group[j] = new
        top = below[top]
    return lengths[1:]


def agreement(left: np.ndarray, right: np.ndarray) -> int:
    """How many leading elements of two arrays are equal, read in growing steps."""
    at, step, end = 0, 16, min(len(left), len(right))
    while at < end:
        differ = np.flatnonzero(left[at : min(at + step, end)] != right[at : min(at + step, end)])
        if len(differ):
            return at + int(differ[0])
        at, step = at + step, 2 * step
    return end


def extended_roots(words: np.ndarray, roots: np.ndarray) -> set[tuple[int, int, int]]:
    """Start, length and period of the runs whose Lyndon word is among ``roots``, the longest at each position."""
    places = np.arange(len(words))
    repeats = np.ones(len(words), bool)
    for copy in range(1, COPIES - 1):  # a run starts inside a copy, so one copy fewer is whole
        ahead = places + copy * roots
        repeats &= (ahead < len(words)) & (roots[np.minimum(ahead, len(words) - 1)] == roots)
    found, reached = set(), {}
    for at in np.flatnonzero(repeats).tolist():
        period = int(roots[at])
        if at + period <= reached.get(period, 0):  # another copy in a run that is known
            continue
        after = agreement(words[at:], words[at + period :])
        before = agreement(words[:at][::-1], words[: at + period][::-1])
        reached[period] = at + after + period
        if before + after + period >= max(SHORTEST, COPIES * period):
            found.add((at - before, before + after + period, period))
    return found


def recurring(words: np.ndarray) -> np.ndarray:
    """Which words lie in GRAM neighbouring ones that occur again; no other word can be part of a run."""
    member = np.zeros(len(words), bool)
    if len(words) >= SHORTEST:
        grams = np.zeros(len(words) - GRAM + 1, np.uint64)
        for i in range(GRAM):
            grams = grams * BASE + words[i : i + len(grams)].astype(np.uint64)
        _, which, times = np.unique(grams, return_inverse=True, return_counts=True)
        for i in range(GRAM):
            member[i : i + len(grams)] |= times[which] > 1
    return member


def find_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, by start and then period."""
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    found = []
    for start, end in zip(*stretches(recurring(ids))):
        if end - start >= SHORTEST:
            part = ids[start:end]
            both = (np.array(lyndon_lengths(order.tolist())) for order in (part, -part))
            found += [(int(start) + at, length, period) for at, length, period in set().union(*(extended_roots(part, r) for r in both))]
    return sorted(found, key=lambda run: (run[0], run[2]))


def periodic_runs(text: Column) -> Column:
    """The runs of a text's words, the number of its words, and the text with each run cut to its first period.

    Words are what stands between ASCII white space; the collapsed text has one space between words.
    """

    @F.pandas_udf(FOUND)
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for value in texts:
            words = (value or "").encode().split()
            found = find_runs(words)
            for start, length, period in reversed(found):
                words[start + period : start + length] = [None] * (length - period)
            collapsed = b" ".join(w for w in words if w is not None).decode()
            rows.append(([{"start": s, "length": n, "period": p} for s, n, p in found], len(words), collapsed))
        return pd.DataFrame(rows, columns=["runs", "n_words", "collapsed"])

    return find(text)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: its most repetitive run, and digests of all its runs and of its collapsed text."""
    found = docs.select("doc_id", periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    ranked = F.transform(
        "runs", lambda r: F.struct((r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("s"), (-r["period"]).alias("p"), r.alias("run"))
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = F.col("best")
    return found.withColumn("best", F.array_max(ranked)["run"]).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        best["start"].alias("start"),
        best["length"].alias("length"),
        best["period"].alias("period"),
        F.floor(best["length"] * 1000 / best["period"]).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
