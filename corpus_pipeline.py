"""Turn a folder of raw documents into token files for training a language model.

Low-quality texts go first, then near duplicates and documents with benchmark passages. What is
left is mixed to smoothed language weights and written as token files. Every stage takes
``(spark, docs, data_dir)`` and returns a DataFrame, which ``run`` writes before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pledgeflow.llm import decontamination, jobs, quality, simhash, token_files
from pledgeflow.llm.common import stored
from pledgeflow.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are likelier good than bad, judged by a model of the folder's quality labels."""
    model = quality.train(docs.select("doc_id", "text"), read_table(spark, data_dir, "labels").select("doc_id", "quality"))
    return docs.where(quality.score("text", spark, model) >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints are linked."""
    return simhash.drop_near_duplicates(docs, jobs.SHINGLE_WORDS)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share no passage with the folder's benchmark."""
    return decontamination.decontaminate(docs, read_table(spark, data_dir, "benchmark"))


def mix_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, those of smaller languages repeated until the token weights are met."""
    return jobs.language_mixture(docs).apply(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token files of the corpus; returns where each document stands in them."""
    return token_files.read_token_report(token_files.write_token_files(docs, jobs.tokenizer_file(), jobs.END_ID))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix_languages),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus_{name}")
    return docs
