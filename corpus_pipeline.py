"""From raw documents to a tokenised training mix, in stages that each read what the one before wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.llm.byte_pairs import encode, rank_file, read_ranks
from tripmart.llm.components import store
from tripmart.llm.mixing import repeat_by_mix
from tripmart.llm.secrets import redact
from tripmart.llm.simhash import keep_one_of_each_group
from tripmart.llm.toxicity import drop_toxic
from tripmart.plans.common import input_table


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a model trained on the labelled ones calls toxic."""
    return drop_toxic(docs, input_table(spark, data_dir, "labels"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace keys, tokens and passwords in the texts; every document stays."""
    return redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of the words."""
    return repeat_by_mix(docs)


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document of the mix, with its id and source."""
    return encode(docs.select("doc_id", "source", "text"), read_ranks(rank_file())).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("secrets", redact_secrets),
    ("mix", mix_sources),
    ("tokens", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to a data folder's documents; each result is stored before the next stage reads it."""
    docs = input_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
