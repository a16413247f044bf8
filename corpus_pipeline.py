"""From raw documents to token ids for training a language model.

Bad documents go first, then lines that repeat earlier ones, then all but one of
each group of near duplicates; the sources of what is left are mixed to their
target weights and every text is encoded. Each stage's result is written before
the next one starts, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.bpe import encoded, read_vocabulary
from tripmart.llm.columns import word_count
from tripmart.llm.line_dedup import drop_repeated_lines
from tripmart.llm.mixing import mix_sources
from tripmart.llm.near_duplicates import one_of_each_class
from tripmart.llm.quality import keep_good_documents
from tripmart.plans.warehouse import read_table
from tripmart.session import materialize


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, which learn from the ``labels`` table."""
    return keep_good_documents(docs, read_table(spark, sf_dir, "labels"))


def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that match earlier ones; those left without a word go."""
    left = drop_repeated_lines(docs).drop("lines").where(word_count() > 0)
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return one_of_each_class(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or thinned until their sources have their target weights."""
    return mix_sources(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, source, token_ids`` of every document in the mix."""
    return docs.select("doc_id", "source", encoded(docs["text"], read_vocabulary()).alias("token_ids"))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", new_lines),
    ("near duplicates", one_of_each_group),
    ("source mix", mixed_sources),
    ("encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
