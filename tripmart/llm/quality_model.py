"""Quality scores by a generalised additive model with pairwise interactions.

Each feature of a text is cut into bins and has a lookup table with a value for each bin; a few pairs of features
have a table with a value for each pair of bins.  Boosting learns them in turns: every round gives each table in
order a small step towards a shallow tree fitted to what the others leave unexplained.  A score is the sum of
the looked-up values, so any single score can be explained by reading the tables.

A null or empty text has all features 0 and is scored like any other.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.toxicity import held_out, labelled_sample
from tripmart.llm.word_hashes import SpanHashes, joined_bytes, runs, slices
from tripmart.plans.common import input_table

THRESHOLD = 0.7
SAMPLE_PER_CLASS = 3000
BINS = 32
PAIR_BINS = 8
PAIRS = 6
ROUNDS = 150
RATE = 0.1
# Most leaves of a boosted tree, fewest sample texts in a leaf, and the pull of a leaf's value to 0.
LEAVES, LEAF_ROWS, SHRINK = 4, 5, 5.0

SPACE = np.isin(np.arange(256), [*b" \t\n\v\f\r"])
UPPER = np.isin(np.arange(256), [*range(65, 91)])
DIGIT = np.isin(np.arange(256), [*b"0123456789"])
SYMBOL = np.isin(np.arange(256), [*b"#*$%&|<>{}[]=~^_\\@+"])
MARK = np.isin(np.arange(256), [*b"!?"])
STOP = np.isin(np.arange(256), [*b".,;:"])

FEATURES = (
    "log_words", "mean_word_bytes", "upper_share", "digit_share", "symbol_share", "mark_share", "stop_share",
    "distinct_words", "echoed_words", "repeated_lines", "words_a_line", "top_symbol_words",
)


def distinct_in_groups(groups: np.ndarray, hashes: np.ndarray, count: int) -> np.ndarray:
    """How many different hashes each group has."""
    order = np.lexsort((hashes, groups))
    g, h = groups[order], hashes[order]
    new = np.ones(len(g), bool)
    new[1:] = (g[1:] != g[:-1]) | (h[1:] != h[:-1])
    return np.bincount(g[new], minlength=count)


def features(texts: list[str | None]) -> np.ndarray:
    """A row of FEATURES for each whole text."""
    data, starts = joined_bytes(texts)
    n, sizes = len(texts), np.maximum(np.diff(starts) - 1, 1)
    share = lambda member: np.add.reduceat(member[data], starts[:-1]) / sizes
    begin, end = runs(~SPACE[data])
    line_begin, line_end = runs(data != ord("\n"))
    hashes = SpanHashes(data)
    words, lines = hashes.of(begin, end), hashes.of(line_begin, line_end)
    owner = np.searchsorted(starts, begin, side="right") - 1
    line_owner = np.searchsorted(starts, line_begin, side="right") - 1
    n_words, n_lines = np.bincount(owner, minlength=n), np.bincount(line_owner, minlength=n)
    per_word, per_line = np.maximum(n_words, 1), np.maximum(n_lines, 1)
    echoed = np.zeros(len(words), bool)
    echoed[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    marked = SYMBOL[data[end - 1]] | MARK[data[end - 1]] if len(end) else echoed
    columns = [
        np.log1p(n_words),
        np.bincount(owner, end - begin, n) / per_word,
        *map(share, (UPPER, DIGIT, SYMBOL, MARK, STOP)),
        distinct_in_groups(owner, words, n) / per_word,
        np.bincount(owner, echoed, n) / per_word,
        1 - distinct_in_groups(line_owner, lines, n) / per_line,
        np.log1p(n_words / per_line),
        np.bincount(owner, marked, n) / per_word,
    ]
    return np.stack(columns, axis=1)


def shallow_tree(slope: np.ndarray, weight: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The value of each bin by a tree of at most LEAVES runs of bins, cut where that gains most."""
    gain = lambda g, h: g * g / (h + SHRINK)
    g, h, c = (np.concatenate([[0], np.cumsum(x)]) for x in (slope, weight, rows))
    leaves = [(0, len(slope))]
    while len(leaves) < LEAVES:
        cuts = []
        for a, b in leaves:
            at = np.arange(a + 1, b)
            at = at[(c[at] - c[a] >= LEAF_ROWS) & (c[b] - c[at] >= LEAF_ROWS)]
            if len(at):
                won = gain(g[at] - g[a], h[at] - h[a]) + gain(g[b] - g[at], h[b] - h[at]) - gain(g[b] - g[a], h[b] - h[a])
                cuts.append((won.max(), at[won.argmax()], (a, b)))
        if not cuts or max(cuts)[0] <= 1e-9:
            break
        _, at, leaf = max(cuts)
        leaves.remove(leaf)
        leaves += [(leaf[0], at), (at, leaf[1])]
    values = np.zeros(len(slope))
    for a, b in leaves:
        values[a:b] = (g[b] - g[a]) / (h[b] - h[a] + SHRINK)
    return values


@dataclass
class AdditiveModel:
    """Bin edges and lookup tables; a pair's table has a row for each coarse bin of its first feature."""

    edges: list[np.ndarray]
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray
    base: float

    def bins(self, values: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, values[:, i], side="right") for i, e in enumerate(self.edges)], axis=1)

    def logits(self, bins: np.ndarray) -> np.ndarray:
        total = self.base + self.tables[np.arange(bins.shape[1]), bins].sum(axis=1)
        coarse = bins * PAIR_BINS // BINS
        for (i, j), table in zip(self.pairs, self.pair_tables):
            total += table[coarse[:, i], coarse[:, j]]
        return total

    def scores(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-self.logits(self.bins(features(texts)))))


def train(values: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Boost the tables on feature rows; without examples of both classes, the score is the class seen or 0.5."""
    n, width = values.shape
    edges = [np.unique(np.quantile(v, np.linspace(0, 1, BINS + 1)[1:-1])) if n else np.zeros(0) for v in values.T]
    prior = (labels.sum() + 0.5) / (n + 1)
    model = AdditiveModel(edges, np.zeros((width, BINS)), [], np.zeros((PAIRS, PAIR_BINS, PAIR_BINS)), float(np.log(prior / (1 - prior))))
    if len(set(labels.tolist())) < 2:
        return model
    bins = model.bins(values)
    coarse = bins * PAIR_BINS // BINS
    logits = np.full(n, model.base)

    def residual() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-logits))
        return labels - chance, chance * (1 - chance)

    for _ in range(ROUNDS):
        for f in range(width):
            slope, weight = residual()
            sums = [np.bincount(bins[:, f], x, BINS) for x in (slope, weight, np.ones(n))]
            step = RATE * shallow_tree(*sums)
            model.tables[f] += step
            logits += step[bins[:, f]]

    def cell_sums(i: int, j: int) -> tuple[np.ndarray, np.ndarray]:
        cell = coarse[:, i] * PAIR_BINS + coarse[:, j]
        return tuple(np.bincount(cell, x, PAIR_BINS**2).reshape(PAIR_BINS, PAIR_BINS) for x in residual())

    def explains(pair: tuple[int, int]) -> float:
        slope, weight = cell_sums(*pair)
        return float((slope**2 / (weight + SHRINK)).sum())

    model.pairs = sorted(((i, j) for i in range(width) for j in range(i)), key=explains, reverse=True)[:PAIRS]
    for _ in range(ROUNDS // 3):
        for k, (i, j) in enumerate(model.pairs):
            slope, weight = cell_sums(i, j)
            step = RATE * slope / (weight + SHRINK)
            model.pair_tables[k] += step
            logits += step[coarse[:, i], coarse[:, j]]
    return model


def fit(docs: DataFrame, labels: DataFrame, usable: Column | None = None, per_class: int = SAMPLE_PER_CLASS) -> AdditiveModel:
    """Train on a bounded sample of the documents whose ``quality`` label is known and ``usable``."""
    sample = labelled_sample(docs, labels, "quality", per_class, F.lit(True) if usable is None else usable).orderBy("doc_id").toPandas()
    texts = sample["text"].tolist()
    rows = [features(texts[a:b]) for a, b in slices(texts)]
    return train(np.concatenate([np.zeros((0, len(FEATURES))), *rows]), sample["label"].to_numpy(float))


def score(text: Column, model: AdditiveModel) -> Column:
    @F.pandas_udf("double")
    def scores(column: pd.Series) -> pd.Series:
        texts = column.tolist()
        return pd.Series(np.concatenate([np.zeros(0), *(model.scores(texts[a:b]) for a, b in slices(texts))]))

    return scores(text)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality, by a model that has never seen a quarter of them, on which it can be judged."""
    docs, away = input_table(spark, data_dir, "documents"), held_out(4, 2)
    model = fit(docs, input_table(spark, data_dir, "labels"), ~away)
    scored = docs.select("doc_id", away.alias("held_out"), score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
