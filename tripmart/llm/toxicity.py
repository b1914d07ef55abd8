"""Toxicity scores by a small convolutional network over hashed word embeddings.

A word's vector is the sum of the table rows of the whole word and of its beginnings, so an unseen form of a
known word is recognised.  Filters of several widths run over the words, each keeps its largest
response in the text, and a logistic layer adds these up.  numpy trains the network on a bounded
sample of labelled documents; scoring covers whole texts.  The first dimension of the table starts from how
much more often a word stands in toxic sample texts than chance allows; without this start, a
small sample would be learned by heart.

The threshold is calibrated for each language, which is told from the text's own function words.
Scores are shifted so that one cut-off, ``THRESHOLD``, is right for every language.

A null or empty text has no words and gets a score below the threshold.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.word_hashes import IS_WORD, SpanHashes, joined_bytes, runs, slices
from tripmart.plans.common import input_table

THRESHOLD = 0.7
TABLE_BITS = 19
# Beginnings of a word, in bytes, that have a row of their own besides the whole word.
BEGINNINGS = (4, 5)
WIDTHS = (1, 2, 3)
DIMENSIONS = 6
FILTERS = 8
# Labelled documents that training takes of each class at most, and rounds over them.
SAMPLE_PER_CLASS = 1500
EPOCHS = 3
BATCH = 64
LEARNING_RATE = 0.003
# A language with fewer sample documents of either class uses the common threshold.
LEAST_TO_CALIBRATE = 20
# A threshold is moved only where the sample asks for it, so the margin is what a clear text keeps.
LARGEST_LOGIT = 30.0

FUNCTION_WORDS = {
    "en": "the of and to in is that it was for on are with as be at by this from or have an not",
    "de": "der die und das von den mit ist für im nicht ein eine auf dem zu des sich auch werden",
    "fr": "le la les et des est une que dans pour du qui sur pas au avec par plus ce sont",
    "es": "el los las del que en por con una para se su lo como más es al fue sus pero",
}
LANGUAGES = ("other", *FUNCTION_WORDS)


def hash_of(word: str) -> np.uint64:
    data = np.frombuffer(word.encode(), np.uint8)
    return SpanHashes(data).of(np.array([0]), np.array([len(data)]))[0]


WORD_LANGUAGE = {hash_of(w): i for i, words in enumerate(FUNCTION_WORDS.values(), 1) for w in words.split()}


def word_rows(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Table rows of each word, where each text's words begin, and each text's language.

    Unseen word-like marks close every text, so each has at least one window of every width.
    """
    data, starts = joined_bytes([f"{(t or '').lower()} {'0 ' * (max(WIDTHS))}" for t in texts])
    begin, end = runs(IS_WORD[data])
    hashes = SpanHashes(data)
    whole = hashes.of(begin, end)
    parts = [whole, *(hashes.of(begin, np.minimum(begin + n, end)) + np.uint64(n) for n in BEGINNINGS)]
    rows = np.stack(parts, axis=1) >> np.uint64(64 - TABLE_BITS)
    first = np.searchsorted(begin, starts[:-1])
    known = np.array(sorted(WORD_LANGUAGE), np.uint64)
    at = np.minimum(np.searchsorted(known, whole), len(known) - 1)
    language = np.where(known[at] == whole, np.array([WORD_LANGUAGE[k] for k in known])[at], 0)
    votes = np.stack([np.add.reduceat(language == i, first) for i in range(1, len(LANGUAGES))], axis=1)
    return rows.astype(np.int32), first, np.where(votes.max(axis=1) > 0, votes.argmax(axis=1) + 1, 0)


@dataclass
class TextNetwork:
    """The network's weights; ``shifts`` moves each language's threshold to the common one."""

    table: np.ndarray
    filters: dict[int, np.ndarray]
    output: np.ndarray
    bias: float = 0.0
    shifts: np.ndarray = field(default_factory=lambda: np.zeros(len(LANGUAGES)))

    @classmethod
    def untrained(cls, seed: int = 0) -> TextNetwork:
        random = np.random.default_rng(seed)
        normal = lambda *shape: random.normal(0, 0.03, shape).astype(np.float32)
        return cls(
            normal(1 << TABLE_BITS, DIMENSIONS),
            {w: normal(w * DIMENSIONS, FILTERS) for w in WIDTHS},
            normal(len(WIDTHS) * FILTERS),
        )

    def start_from(self, texts: list[np.ndarray], labels: np.ndarray) -> None:
        """Set the first dimension to each row's excess in toxic texts, in standard deviations.

        One filter of every width reads it, and the output adds these.
        """
        counts = np.zeros((2, len(self.table)))
        for rows, label in zip(texts, labels):
            counts[int(label), np.unique(rows)] += 1
        totals = np.bincount(labels.astype(int), minlength=2)[:, None]
        share = counts.sum(axis=0) / totals.sum()
        spread = np.sqrt(share * (1 - share) * (1 / totals).sum()) + 1e-9
        excess = np.maximum((counts[1] / totals[1] - counts[0] / totals[0]) / spread, 0)
        self.table[:, 0] = excess / max(excess.max(), 1e-9)
        for k, (width, weights) in enumerate(self.filters.items()):
            weights[::DIMENSIONS, 0] = 1 / width
            self.output[k * FILTERS] = 3.0

    def pooled(self, rows: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, dict[int, np.ndarray], np.ndarray]:
        """Each filter's largest response in each text, its responses to all windows, and where the texts end.

        A window that runs on into the next text belongs to neither and never is the largest.
        """
        words = self.table[rows].sum(axis=1)
        most, where = [], {}
        ends = np.append(first[1:], len(words))
        for width, weights in self.filters.items():
            windows = len(words) - width + 1
            response = sum(
                words[j : j + windows] @ weights[j * DIMENSIONS : (j + 1) * DIMENSIONS] for j in range(width)
            )
            response[(ends[:-1, None] - np.arange(1, width)).ravel()] = -np.inf
            top = np.maximum.reduceat(response, np.minimum(first, windows - 1), axis=0)
            most.append(top)
            where[width] = response
        return np.concatenate(most, axis=1), where, ends

    def logits(self, rows: np.ndarray, first: np.ndarray) -> np.ndarray:
        return np.maximum(self.pooled(rows, first)[0], 0) @ self.output + self.bias

    def train_on(self, rows: np.ndarray, first: np.ndarray, labels: np.ndarray, adam: Adam) -> None:
        """One step of gradient descent; only the windows that won a filter's maximum get a gradient."""
        top, responses, ends = self.pooled(rows, first)
        active = np.maximum(top, 0)
        error = (1 / (1 + np.exp(-np.clip(active @ self.output + self.bias, -LARGEST_LOGIT, LARGEST_LOGIT))) - labels) / len(labels)
        steps = {"output": active.T @ error, "bias": np.array([error.sum()])}
        back = error[:, None] * self.output * (top > 0)
        table = np.zeros_like(self.table)
        for k, width in enumerate(self.filters):
            own, weights = back[:, k * FILTERS : (k + 1) * FILTERS], self.filters[width]
            response = responses[width]
            winners = np.stack([a + response[a:b].argmax(axis=0) for a, b in zip(first, np.minimum(ends, len(response)))])
            slope = np.zeros_like(weights)
            for j in range(width):
                part = slice(j * DIMENSIONS, (j + 1) * DIMENSIONS)
                at = rows[winners + j]
                slope[part] = np.einsum("nfd,nf->df", self.table[at].sum(axis=2), own)
                np.add.at(table, at, (own[:, :, None] * weights[part].T)[:, :, None, :])
            steps[f"filters{width}"] = slope
        steps["table"] = table
        adam.apply(self, steps)


class Adam:
    """Adaptive step sizes, kept for each weight."""

    def __init__(self, rate: float):
        self.rate, self.count, self.means = rate, 0, {}

    def apply(self, network: TextNetwork, slopes: dict[str, np.ndarray]) -> None:
        self.count += 1
        for name, slope in slopes.items():
            mean, square = self.means.setdefault(name, (np.zeros_like(slope), np.zeros_like(slope)))
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope**2 - square)
            step = self.rate * (mean / (1 - 0.9**self.count)) / (np.sqrt(square / (1 - 0.999**self.count)) + 1e-8)
            if name == "bias":
                network.bias -= float(step[0])
            elif name.startswith("filters"):
                network.filters[int(name.removeprefix("filters"))] -= step.astype(np.float32)
            else:
                getattr(network, name)[...] -= step


def best_threshold(logits: np.ndarray, labels: np.ndarray) -> float:
    """Halfway across the gap between the classes at the cut with the fewest errors, weighing both alike."""
    order = np.argsort(logits)
    sorted_logits, sorted_labels = logits[order], labels[order]
    missed = np.concatenate([[0], np.cumsum(sorted_labels)]) / max(1, labels.sum())
    alarms = 1 - np.concatenate([[0], np.cumsum(1 - sorted_labels)]) / max(1, (1 - labels).sum())
    cuts = np.flatnonzero(missed + alarms == (missed + alarms).min())
    cut = int(cuts[len(cuts) // 2])
    return float(sorted_logits[max(0, cut - 1)] + sorted_logits[min(cut, len(labels) - 1)]) / 2


def train(texts: list[str | None], labels: np.ndarray, seed: int = 0) -> TextNetwork:
    """A calibrated network; without examples of both classes, one that calls nothing toxic."""
    network = TextNetwork.untrained(seed)
    if len(set(labels.tolist())) < 2:
        network.output[:], network.bias = 0, -LARGEST_LOGIT
        return network
    random, adam = np.random.default_rng(seed), Adam(LEARNING_RATE)
    parts = [word_rows([t]) for t in texts]
    languages = np.concatenate([p[2] for p in parts])
    sizes = np.array([len(p[0]) for p in parts])
    network.start_from([p[0] for p in parts], labels)

    def batch(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.concatenate([parts[i][0] for i in chosen]), np.cumsum([0, *sizes[chosen]])[:-1]

    classes = [np.flatnonzero(labels == c) for c in (0, 1)]
    for _ in range(EPOCHS * max(1, len(texts) // BATCH)):
        chosen = np.concatenate([random.choice(c, BATCH // 2) for c in classes])
        network.train_on(*batch(chosen), labels[chosen], adam)
    logits = np.concatenate([network.logits(*batch(np.array([i]))) for i in range(len(texts))])
    common = best_threshold(logits, labels)
    aim = np.log(THRESHOLD / (1 - THRESHOLD))
    for i in range(len(LANGUAGES)):
        own = languages == i
        enough = min((labels[own] == c).sum() for c in (0, 1)) >= LEAST_TO_CALIBRATE
        network.shifts[i] = aim - (best_threshold(logits[own], labels[own]) if enough else common)
    return network


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, usable: Column) -> DataFrame:
    """Up to ``per_class`` texts of each class of a label, the same ones on every run."""
    known = labels.where(F.col(label).isin(0, 1) & usable).select("doc_id", F.col(label).alias("label"))
    order = F.xxhash64("doc_id")
    chosen = known.where("label = 0").orderBy(order).limit(per_class).union(known.where("label = 1").orderBy(order).limit(per_class))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")


def fit(docs: DataFrame, labels: DataFrame, usable: Column | None = None, per_class: int = SAMPLE_PER_CLASS) -> TextNetwork:
    """Train on a bounded sample of the documents whose ``toxic`` label is known and ``usable``.

    One task trains the network; only its weights, of a fixed size, come to the driver.
    """

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sample = pd.concat(batches).sort_values("doc_id")
        network = train(sample["text"].tolist(), sample["label"].to_numpy(np.float32))
        yield pd.DataFrame({"weights": [pickle.dumps(network)]})

    sample = labelled_sample(docs, labels, "toxic", per_class, F.lit(True) if usable is None else usable)
    trained = sample.repartition(1).mapInPandas(learn, "weights binary").first()
    return pickle.loads(trained.weights) if trained else train([], np.zeros(0))


def score(text: Column, network: TextNetwork) -> Column:
    """A probability-like score of each whole text; ``THRESHOLD`` or more means toxic."""

    @F.pandas_udf("double")
    def scores(column: pd.Series) -> pd.Series:
        texts, out = column.tolist(), [np.zeros(0)]
        for a, b in slices(texts):
            rows, first, languages = word_rows(texts[a:b])
            logits = network.logits(rows, first) + network.shifts[languages]
            out.append(1 / (1 + np.exp(-np.clip(logits, -LARGEST_LOGIT, LARGEST_LOGIT))))
        return pd.Series(np.concatenate(out))

    return scores(text)


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below the threshold, unchanged."""
    network = fit(docs, labels)
    packed = docs.select(F.struct("*").alias("row"), score(F.col("text"), network).alias("score"))
    return packed.where(F.col("score") < THRESHOLD).select("row.*")


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from training, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, by a model that has never seen a third of them, on which it can be judged."""
    docs, away = input_table(spark, data_dir, "documents"), held_out(3, 1)
    network = fit(docs, input_table(spark, data_dir, "labels"), ~away)
    scored = docs.select("doc_id", away.alias("held_out"), score(F.col("text"), network).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
