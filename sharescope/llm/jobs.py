"""The corpus operators applied to the tables of a folder.

Each function takes the session and the folder that holds the tables as Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import centroids, fingerprints, host_rules, language_model, minmax, mixing, pages, quality, secrets, shingle_join, site_lines, tokens


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests."""
    return tokens.token_digests(_documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mixing.mix_sources(_documents(spark, folder)).select("doc_id", "size", "source_size", "target", "taken")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts and whether it and its source pass the rules."""
    return host_rules.host_rules(_documents(spark, folder))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return fingerprints.exact_duplicates(_documents(spark, folder))


def cleaned_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that many sources share."""
    return site_lines.without_widespread_lines(_documents(spark, folder))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return pages.extract_pages(spark.read.parquet(f"{folder}/pages.parquet"))


def fold(parts: int, id_col: str = "doc_id") -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``parts``; null ids are in fold 0."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % parts, F.lit(0))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learnt from the labels outside fold 1 of 3."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scores = quality.score_quality(_documents(spark, folder), labels, fold(3) != 1)
    return scores.select("doc_id", (fold(3) == 1).alias("held_out"), "score", "predicted")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's component of texts that share nine tenths of their word triples."""
    return shingle_join.similar_documents(_documents(spark, folder))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log probability, learnt from the documents outside fold 2 of 7."""
    return language_model.score_texts(_documents(spark, folder), fold(7) == 2)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where credentials stand in every document."""
    return secrets.secret_report(_documents(spark, folder))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's cluster after ten rounds around eight centroids."""
    return centroids.cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of near duplicates stays."""
    return minmax.near_duplicates(_documents(spark, folder))
