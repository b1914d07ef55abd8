"""Groups of spellings: which words of a corpus look like misspellings of a much commoner word.

Two words are near if one inserted, deleted or replaced letter turns one into the other.  Cut a word in half: one of the
halves is then the same in both.  So each word is looked up twice in an index of the vocabulary, matching one half
exactly and going on through the other half with one edit: from its end in an index of the words as they
are, and from its start in an index of the words turned around.

The vocabulary is dealt out by the half to be matched, so near words meet in one task, whatever its size.  Halves
with very many words are dealt into blocks, and each block of words is looked up in each block of the index.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.components import store
from tripmart.llm.word_index import WordIndex

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
SHORTEST, FEWEST = 6, 5  # letters and occurrences of a word that takes part
RATIO = 5  # how much commoner the word must be that another is taken for a form of
# Index entries and words of one task; a larger share is dealt into blocks.
TASK_WORDS = 100_000


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``: how often each run of letters stands in ``text``, with only A-Z lower-cased.

    A null text has no words.  Words are counted within each task before they are shuffled.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words: Counter[str] = Counter()
            for text in batch["text"]:
                words.update(LETTERS.findall((text or "").encode().lower().decode()))
            yield pd.DataFrame({"word": list(words), "n": list(words.values())})

    return docs.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def find_near(task: pd.DataFrame) -> pd.DataFrame:
    """Near pairs among one task's index entries and the words looked up in them."""
    entries = task[task["exact"].isna()].drop_duplicates("text").sort_values("text")  # str order is code-point order
    asked = task[task["exact"].notna()]
    words, near = WordIndex(entries["text"].tolist()).one_edit_away(asked["text"].tolist(), asked["exact"].to_numpy(np.int64))
    return pd.DataFrame(
        {
            "mirrored": asked["mirrored"].to_numpy()[words],
            "text": asked["text"].to_numpy()[words],
            "near": entries["text"].to_numpy()[near],
            "near_n": entries["n"].to_numpy()[near],
        }
    )


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Each ``word`` with every ``near`` word of the vocabulary and that one's count ``near_n``, once each."""
    tasks = max(1, -(-4 * vocabulary.count() // TASK_WORDS))
    as_is = F.struct(F.lit(False).alias("mirrored"), F.col("word").alias("text"))
    turned_round = F.struct(F.lit(True).alias("mirrored"), F.reverse("word").alias("text"))
    sides = vocabulary.select("n", F.explode(F.array(as_is, turned_round)).alias("s"))
    sides = sides.select("n", "s.*", F.char_length("s.text").alias("length"))

    def half(length: Column) -> Column:
        """Letters matched exactly: the second half of a word and, turned around, its first."""
        return F.floor((length + F.when(F.col("mirrored"), 0).otherwise(1)) / 2).cast("int")

    def share(letters: Column) -> Column:
        return F.pmod(F.xxhash64("mirrored", F.substring("text", -F.greatest(letters, F.lit(1)), letters)), F.lit(tasks))

    asked = sides.withColumn("exact", half(F.col("length"))).withColumn("share", share(F.col("exact")))
    # A near word can be shorter or longer by one, which may move the middle.
    halves = F.array_distinct(F.array(*[half(F.col("length") + change) for change in (-1, 0, 1)]))
    entries = sides.withColumn("share", F.explode(F.transform(halves, share))).withColumn("exact", F.lit(None).cast("int")).distinct()
    blocks = entries.groupBy("share").agg(F.ceil(F.count("text") / TASK_WORDS).alias("blocks")).where("blocks > 1")
    block, every = F.pmod(F.hash("text"), F.col("blocks")), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        sized = rows.join(blocks, "share", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)).cast("long"))
        return sized.withColumn(own, block.cast("long")).withColumn(other, every).select("share", "entry_block", "asked_block", "mirrored", "text", "n", "exact")

    together = dealt(entries, "entry_block", "asked_block").union(dealt(asked, "asked_block", "entry_block"))
    pairs = together.groupBy("share", "mirrored", "entry_block", "asked_block").applyInPandas(
        find_near, "mirrored boolean, text string, near string, near_n long"
    )

    def turned(word: str) -> Column:
        return F.when(F.col("mirrored"), F.reverse(word)).otherwise(F.col(word))

    return pairs.select(turned("text").alias("word"), turned("near").alias("near"), "near_n").distinct()


def follow(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word reached from it by ``form``; each form must be commoner than its word.

    Every pass doubles the steps taken, so few passes reach the end of any chain.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = store(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")
        roots = roots.select("word", "root")


def group_spellings(docs: DataFrame) -> DataFrame:
    """Every word of at least SHORTEST letters and FEWEST occurrences with the commoner word it is a form of.

    ``n_near`` counts its near words.  ``form`` is the commonest of them (ties: the first in code-point order), ``form_n``
    its count, both null unless it is RATIO times as common as the word.  ``root`` follows the forms to the last.
    """
    vocabulary = store(count_words(docs).where((F.char_length("word") >= SHORTEST) & (F.col("n") >= FEWEST)), "vocabulary")
    best = near_words(vocabulary).groupBy("word").agg(
        F.count("near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near", "near_n")).alias("best")
    )
    common = F.col("best.near_n") >= RATIO * F.col("n")
    judged = store(
        vocabulary.join(best, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(common, F.col("best.near")).alias("form"),
            F.when(common, F.col("best.near_n")).alias("form_n"),
        ),
        "spellings",
    )
    roots = follow(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
