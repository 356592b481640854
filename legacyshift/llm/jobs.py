"""The corpus operators as jobs over a folder of tables, with their production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legacyshift.llm.clustering import cluster_report
from legacyshift.llm.decontaminate import contamination_report
from legacyshift.llm.frames import fold
from legacyshift.llm.infill import infill_report
from legacyshift.llm.language_id import language_report, read_pieces
from legacyshift.llm.language_model import score_texts
from legacyshift.llm.licenses import license_report
from legacyshift.llm.near_copies import group_near_copies
from legacyshift.llm.page_text import page_report
from legacyshift.llm.quality import quality_report
from legacyshift.llm.repeated_text import repeats_report
from legacyshift.llm.source_mix import mix_report
from legacyshift.llm.toxicity import toxicity_report
from legacyshift.llm.vector_search import nearest


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def score_document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likelihood under a model learned from documents outside the held-out fold."""
    held_out = fold("doc_id", 5) == 1
    return score_texts(_read(spark, folder, "documents"), ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def report_repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document already stands in earlier ones."""
    return repeats_report(_read(spark, folder, "documents"))


def group_document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return group_near_copies(_read(spark, folder, "documents"))


def mix_document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all documents to target weights takes of each document."""
    return mix_report(_read(spark, folder, "documents"))


def score_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from labels outside the held-out fold."""
    return quality_report(_read(spark, folder, "documents"), _read(spark, folder, "labels"), fold("doc_id", 5) == 0)


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest(_read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def identify_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from documents outside the held-out fold."""
    return language_report(_read(spark, folder, "documents"), read_pieces(), fold("doc_id", 4) == 2)


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return page_report(_read(spark, folder, "pages"))


def report_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in the benchmark."""
    return contamination_report(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def scan_document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every license notice in the documents."""
    return license_report(_read(spark, folder, "documents"))


def score_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document, learned from labels outside the held-out fold."""
    return toxicity_report(_read(spark, folder, "documents"), _read(spark, folder, "labels"), fold("doc_id", 3) == 1)


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding around 40 centroids."""
    return cluster_report(_read(spark, folder, "embeddings"))


def rearrange_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is cut and rearranged for filling in its middle."""
    return infill_report(_read(spark, folder, "documents"))
