"""Exact nearest vectors by integer inner product, from an impact-ordered index.

Components become small integers.  A block of vectors is indexed by postings: for each absolute value and
dimension, the vectors that have it there.  A search reads the postings in the order of falling value,
for all its queries at once, and adds up scores.  What is still unread can change a score only within a bound that
falls with every value; reading stops when that bound proves that few vectors can still be among
the best, and only those are scored in full.

Queries and vectors meet in a grid of blocks, so no task holds all of either, and each query's best
of all blocks are merged.  Vectors that are null or hold null or non-finite components take no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.plans.common import input_table

SCALE = 64
BEST = 20
QUERY_EVERY = 20
# Vectors and queries in a block of the grid, on average; the sizes bound a task's memory.
VECTOR_BLOCK = 16384
QUERY_BLOCK = 2048
# Queries that one pass over the postings serves.
TOGETHER = 256
# Share of a block that may remain possible when reading stops.
FEW = 0.02
# Postings are kept up to this absolute value, and read while partial scores are exact in single precision.
# Beyond either, every vector of the block is scored in full.
LARGEST_VALUE = 512
LARGEST_PARTIAL = 2**22
RESULT = "query_id long, vec_id long, score long"


class ImpactIndex:
    """Postings of one block: ``levels`` holds, for each absolute value from high to low, (dimension, sign, rows)."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        sizes = np.abs(vectors)
        self.levels: list[tuple[int, list[tuple[int, int, np.ndarray]]]] = []
        self.unread = []  # the length of each vector's part below a level
        squares = vectors.astype(np.float64) ** 2
        self.longest = np.sqrt(squares.sum(axis=1).max(initial=0))
        if sizes.max(initial=0) > LARGEST_VALUE:
            return
        order = np.argsort(-sizes, axis=0, kind="stable")
        ranked = np.take_along_axis(vectors, order, axis=0)
        for value in range(int(sizes.max(initial=0)), 0, -1):
            postings = []
            for d in range(vectors.shape[1]):
                a, b = np.searchsorted(-np.abs(ranked[:, d]), [-value, -value + 1])
                for sign in (1, -1):
                    rows = order[a:b, d][ranked[a:b, d] == sign * value]
                    if len(rows):
                        postings.append((d, sign, rows))
            self.levels.append((value, postings))
            self.unread.append(np.sqrt(np.where(sizes < value, squares, 0).sum(axis=1)))

    def search(self, queries: np.ndarray, best: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, rows that surely hold its ``best`` highest scores with all ties, and their scores."""
        count = len(self.vectors)
        scores = np.zeros((count, len(queries)), np.float32)
        lengths = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))
        largest = self.longest * lengths.max(initial=0)
        # Scores that may not fit 64 bits are worked out with integers of any size.
        exact = np.int64 if largest < 2**63 else object
        columns = queries.T.astype(np.float32)
        possible = np.ones(scores.shape, bool)
        for (value, postings), unread in zip(self.levels if largest < LARGEST_PARTIAL else [], self.unread):
            for dimension, sign, rows in postings:
                scores[rows] += columns[dimension] * np.float32(sign * value)
            if count > best and value in PROOF_VALUES:
                slack = np.outer(unread, lengths).astype(np.float32) + 1
                floor = np.partition(scores - slack, count - best, axis=0)[count - best]
                possible = scores + slack >= floor
                if possible.mean() <= FEW:
                    break
        for i, query in enumerate(queries):
            rows = np.flatnonzero(possible[:, i])
            yield rows, self.vectors[rows].astype(exact) @ query.astype(exact)


# Levels after which the bound is worked out; before them it proves nothing yet.
PROOF_VALUES = frozenset((12, 8, 6, 5, 4, 3, 2))


def as_integers(vector: Column, scale: int = SCALE) -> Column:
    """``floor(scale * x)`` of each component, or null for a vector that takes no part."""
    x = F.transform(vector, lambda v: v.cast("double"))
    usable = vector.isNotNull() & F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)) & ~F.isnan(v))
    return F.when(usable, F.transform(x, lambda v: F.floor(v * scale).cast("long")))


def best_of_block(key: tuple, queries: pd.DataFrame, vectors: pd.DataFrame, best: int) -> pd.DataFrame:
    """The best vectors of one block for each query, its own row left out."""
    found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")]
    if len(queries) and len(vectors):
        ids = vectors["vec_id"].to_numpy()
        index = ImpactIndex(np.stack(vectors["v"]).astype(np.int64))
        for at in range(0, len(queries), TOGETHER):
            some = queries.iloc[at : at + TOGETHER]
            results = index.search(np.stack(some["v"]).astype(np.int64), best + 1)
            for query_id, (rows, scores) in zip(some["vec_id"], results):
                other = ids[rows] != query_id
                own, scores = ids[rows][other], scores[other].astype(np.int64)  # an error if a score does not fit
                top = np.lexsort((own, -scores))[:best]
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": own[top], "score": scores[top]}))
    return pd.concat(found, ignore_index=True)


def search(queries: DataFrame, vectors: DataFrame, best: int = BEST) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of each query's ``best`` vectors; ties go to the smaller id.

    Both inputs have ``vec_id`` and a column ``v`` of integers, all of one length.
    """
    blocks = lambda rows, size: max(1, -(-rows.count() // size))
    across, down = blocks(vectors, VECTOR_BLOCK), blocks(queries, QUERY_BLOCK)
    own = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.select("vec_id", "v", own(down, 1).alias("down"), every(across).alias("across"))
    right = vectors.select("vec_id", "v", own(across, 2).alias("across"), every(down).alias("down"))
    cells = left.groupBy("down", "across").cogroup(right.groupBy("down", "across"))
    found = cells.applyInPandas(lambda key, q, v: best_of_block(key, q, v, best), RESULT)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= best)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most similar embeddings to every twentieth one, to judge what an approximate index misses."""
    table = input_table(spark, data_dir, "embeddings")
    vectors = table.select("vec_id", as_integers(F.col("embedding")).alias("v")).where("v is not null")
    return search(vectors.where(F.col("vec_id") % QUERY_EVERY == 0), vectors)
