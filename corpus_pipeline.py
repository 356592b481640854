"""Clean a folder of documents for training a language model.

``run`` applies the stages of ``STAGES`` in order. Each works on all documents that the one before has
kept, which are written as Parquet below the session's checkpoint folder and read again. All stages but
the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legacyshift.llm.decontaminate import drop_contaminated
from legacyshift.llm.frames import free_name
from legacyshift.llm.language_id import UNKNOWN, predict_language, read_pieces
from legacyshift.llm.near_copies import drop_near_copies
from legacyshift.llm.repeated_text import without_repeats
from legacyshift.llm.source_mix import mixed_documents
from legacyshift.session import work_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a recognisable language: no text, or no letter in it."""
    lang, score = free_name(docs, "lang_pred"), free_name(docs, "lang_score")
    found = predict_language(docs, docs.select("doc_id", "text", "lang"), read_pieces(), lang_out=lang, score_out=score)
    return found.where(F.col(lang) != UNKNOWN).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document holds too, and count the characters left."""
    cut = without_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source's documents as often as its weight asks for; ``copy`` numbers a document's copies."""
    return mixed_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_copies", keep_one_of_each_group),
    ("repeated_text", cut_repeated_text),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mix", mix_to_target_weights),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages applied to the folder's documents."""
    docs, work = spark.read.parquet(f"{folder}/documents.parquet"), work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
