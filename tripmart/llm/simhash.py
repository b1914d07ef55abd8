"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has a bit set where over half of a text's word shingles have it set in their
64-bit hash.  Documents whose fingerprints differ in a few bits are linked, and linked
documents form a group.

To find links without comparing all pairs, a fingerprint is cut into ``radius`` + 2 blocks: two that differ in
at most ``radius`` bits agree on two blocks at least.  Each choice of two blocks deals the distinct
fingerprints into shards, and each shard becomes a BK-tree.  Exact copies share a fingerprint and so count once.

A null or empty text has fingerprint 0, and is linked like any other.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.components import connected_components, store
from tripmart.plans.common import input_table

SHINGLE_WORDS = 4
MAX_BITS = 4
BITS = 64
# The hash's seed.
SEED = 42


def text_fingerprint(text: str | None, words_per_shingle: int) -> int:
    """The fingerprint as a signed 64-bit number; A-Z counts as a-z, and words end at ASCII white space."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    digests = [
        xxhash.xxh64_digest(joined[a : b - 1], SEED)
        for a, b in zip(starts, ends[min(words_per_shingle, len(words)) - 1 :])
    ]
    bits = np.unpackbits(np.frombuffer(b"".join(digests), np.uint8)).reshape(-1, BITS)
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(digests)
    return int(np.packbits(majority).view(">i8")[0])


def fingerprint(text: Column, words_per_shingle: int = SHINGLE_WORDS) -> Column:
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, words_per_shingle) for t in texts], dtype="int64")

    return fingerprints(text)


class BKTree:
    """Distinct fingerprints; a child hangs under its parent by their number of differing bits."""

    def __init__(self, values: list[int]):
        values = self.values = [v % (1 << BITS) for v in values]  # signed numbers would count bits wrongly
        self.children: list[dict[int, int]] = [{} for _ in values]
        self.parents = [-1] * len(values)
        self.left = [1] * len(values)  # values of the subtree that no search has taken yet
        for new in range(1, len(values)):
            at = 0
            while True:
                self.left[at] += 1
                child = self.children[at].setdefault((values[at] ^ values[new]).bit_count(), new)
                if child == new:
                    self.parents[new] = at
                    break
                at = child

    def take(self, at: int) -> None:
        while at >= 0:
            self.left[at] -= 1
            at = self.parents[at]

    def take_within(self, value: int, radius: int, taken: list[bool]) -> list[int]:
        """Take out all values at most ``radius`` bits away, along the edges that can lead to one."""
        value %= 1 << BITS
        found, stack = [], [0]
        while stack:
            at = stack.pop()
            if not self.left[at]:
                continue
            distance = (self.values[at] ^ value).bit_count()
            if distance <= radius and not taken[at]:
                taken[at] = True
                found.append(at)
            for edge, child in self.children[at].items():
                if distance - radius <= edge <= distance + radius:
                    stack.append(child)
        for at in found:
            self.take(at)
        return found


def shard_links(nodes: list[int], values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that join exactly those nodes of a shard that steps of at most ``radius`` bits join."""
    tree, taken, links = BKTree(values), [False] * len(values), []
    for start in range(len(values)):
        if taken[start]:
            continue
        taken[start] = True
        tree.take(start)
        reached = [start]
        while reached:
            for at in tree.take_within(values[reached.pop()], radius, taken):
                links.append((nodes[start], nodes[at]))
                reached.append(at)
    return links


def block_masks(radius: int) -> list[int]:
    """A signed 64-bit mask for each choice of two of ``radius`` + 2 blocks."""
    edges = [round(i * BITS / (radius + 2)) for i in range(radius + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    signed = lambda x: x - (1 << BITS) if x >> (BITS - 1) else x
    return [signed(a | b) for a, b in combinations(blocks, 2)]


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed) and ``component_id``, the smallest doc_id of the document's group.

    One row for each row of ``docs``; its other columns are not read.
    """
    prints = store(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")), "fingerprints")
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def links(shards: pd.Series) -> pd.Series:
        return pd.Series(
            [
                [{"a": a, "b": b} for a, b in shard_links([m["node"] for m in s], [m["fingerprint"] for m in s], max_bits)]
                for s in shards
            ]
        )

    keys = F.array(*[F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(block_masks(max_bits))])
    shards = (
        nodes.select("node", "fingerprint", F.explode(keys).alias("shard"))
        .groupBy("shard")
        .agg(F.collect_list(F.struct("node", "fingerprint")).alias("members"))
        .where(F.size("members") > 1)
    )
    groups = connected_components(shards.select(F.explode(links("members")).alias("link")).select("link.*"))
    labels = nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The document of smallest doc_id of each near-duplicate group, whole; a repeated row stays once."""
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    first = groups.where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group, to choose which copies a corpus keeps."""
    groups = near_duplicate_groups(input_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), BITS // 4, "0"))
