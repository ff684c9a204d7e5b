"""The corpus operators applied to the tables of a data folder, with production parameters.

Every job takes ``(spark, data_dir)`` and returns one row per document (or per query and
neighbour).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeflow.llm import (
    decontamination,
    filter_audit,
    language_id,
    language_model,
    mixing,
    neighbours,
    quality,
    repeated_passages,
    secret_scan,
    sharding,
    simhash,
    token_files,
    whitening,
)
from pledgeflow.llm.common import stored
from pledgeflow.sources.tables import read_table

SHARDS = 40
#: Consecutive words that must repeat before a passage is removed.
PASSAGE_WORDS = 50
SHINGLE_WORDS = 3
#: Token that closes every document in the token files.
END_ID = 2


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and benchmark items hit in each document."""
    return decontamination.contamination_report(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def tokenizer_file() -> str:
    """The lower-case BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def write_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and report what is read back from them."""
    index = token_files.write_token_files(read_table(spark, data_dir, "documents"), tokenizer_file(), END_ID)
    return token_files.read_token_report(index)


def remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document keeps when passages of earlier documents are removed."""
    return repeated_passages.remove_repeated_passages(read_table(spark, data_dir, "documents"), PASSAGE_WORDS)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"), SHINGLE_WORDS)


def assign_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of each document."""
    return sharding.shard_documents(read_table(spark, data_dir, "documents"), SHARDS)


def _fold(folds: int) -> Column:
    """The documents' fold, by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def quality_model(spark: SparkSession, data_dir: str):
    """A quality model from the labels, without those of fold 1 of 3."""
    labels = read_table(spark, data_dir, "labels").where(_fold(3) != 1).select("doc_id", "quality")
    return quality.train(read_table(spark, data_dir, "documents").select("doc_id", "text"), labels)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document, and whether its label was held out of training."""
    score = quality.score("text", spark, quality_model(spark, data_dir))
    scored = read_table(spark, data_dir, "documents").select("doc_id", score.alias("score"))
    return scored.select("doc_id", F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from the labelled ones outside fold 2 of 4."""
    docs = read_table(spark, data_dir, "documents")
    found = language_id.identify(docs, language_id.train(docs.where(_fold(4) != 2)))
    return found.select("doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def language_mixture(docs: DataFrame) -> mixing.Mixture:
    """Rates that lift the smaller languages of a corpus, learned from its language labels."""
    return mixing.Mixture(mixing.train_domains(docs, "lang")).fit(docs)


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling rate of each document for a corpus with smoothed language weights."""
    return language_mixture(read_table(spark, data_dir, "documents")).rates()


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate secret in the documents with the verdict of a forest that learns from values assigned to credentials."""
    docs = read_table(spark, data_dir, "documents")
    candidates = stored(secret_scan.candidates(docs), "secret_scan")
    found = stored(secret_scan.features(candidates, secret_scan.dictionary(docs)), "secret_scan")
    return secret_scan.judge(found, secret_scan.train(secret_scan.without_doubtful_labels(found.withColumn("secret", secret_scan.labels()))))


def audit_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each language, in every order of the filters."""
    return filter_audit.audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def score_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of each document under a language model of those outside fold 2 of 7."""
    held_out = F.coalesce(_fold(7) == 2, F.lit(False))
    scored = language_model.score_texts(read_table(spark, data_dir, "documents"), ~held_out)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding on the 16 leading principal components, scaled to unit variance."""
    return whitening.whiten(read_table(spark, data_dir, "embeddings"), k=16)
