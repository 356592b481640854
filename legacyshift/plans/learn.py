"""Learn powertrain from free text where the VIN rules are silent.

A vehicle whose base VIN matches a VIN rule carries that rule's code as a trusted label. Its texts are the fuel
descriptions of all its records and what inspectors wrote about its drive. A naive Bayes model over the remarks,
words and word pairs of these texts is trained on labelled vehicles and predicts a code for the vehicles that no
rule covers. Labelled vehicles whose VIN ends in 0 or 5 are held out of training, so that each run can tell how
good its predictions are. The VIN itself is never an input of the model.
"""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legacyshift.functions.text import base_key, clean_text
from legacyshift.operators.ranking import distinct_records
from legacyshift.plans.profiling import vin_rule_match
from legacyshift.plans.sources import FleetSources
from legacyshift.session import checkpoint_root

log = logging.getLogger(__name__)

FEATURES = 1 << 18


def text_tokens(text: Column, source: str) -> Column:
    """What a text says, whatever its case and order: whole remarks, their words and pairs of words in a row.

    Remarks end at a semicolon. Tokens of different ``source`` differ.
    """
    remarks = F.transform(F.split(F.lower(F.coalesce(text, F.lit(""))), ";"),
                          lambda r: F.filter(F.split(r, r"[^\p{L}]+"), lambda w: w != ""))
    pairs = F.transform(remarks, lambda r: F.zip_with(
        r, F.slice(r, 2, F.greatest(F.size(r), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b)))
    every = F.concat(F.transform(remarks, lambda r: F.concat(F.lit("="), F.array_join(r, " "))),
                     F.flatten(remarks), F.flatten(pairs))
    return F.transform(F.filter(F.array_distinct(every), lambda t: t != "="), lambda t: F.concat(F.lit(f"{source}:"), t))


def vehicle_texts(sources: FleetSources, inspections: DataFrame) -> DataFrame:
    """``(vin, label, tokens)`` of every base VIN; the label is NULL where no rule matches."""
    records = distinct_records(sources.vehicle_src.select("isn", "vin", "fuel_desc"), "isn")
    said = records.select("vin", text_tokens(F.col("fuel_desc"), "fuel").alias("tokens")).unionByName(
        inspections.select("vin", text_tokens(F.col("drive_note"), "note").alias("tokens")))
    # distinct tokens are what a vehicle's texts say, however often they are repeated
    tokens = said.select(base_key(clean_text("vin")).alias("vin"), F.explode("tokens").alias("token")).groupBy("vin").agg(
        F.array_sort(F.collect_set("token")).alias("tokens"))
    labels = vin_rule_match(sources).select(F.col("base_vin").alias("vin"), F.col("powertrain_code").alias("label"))
    return labels.join(tokens, "vin", "left").withColumn("tokens", F.coalesce("tokens", F.array().cast("array<string>")))


def fit_text_model(train: DataFrame, smoothing: float = 0.1) -> PipelineModel:
    """Fit on rows with ``tokens`` and ``label``; the model maps tokens to ``predicted``.

    The label indexer is fitted on the training rows only and left out of the returned pipeline, so
    scoring needs no label column and keeps every row.
    """
    indexer = StringIndexer(inputCol="label", outputCol="label_index").fit(train)
    hashing = HashingTF(inputCol="tokens", outputCol="features", numFeatures=FEATURES)
    bayes = NaiveBayes(featuresCol="features", labelCol="label_index", smoothing=smoothing,
                       modelType="multinomial").fit(hashing.transform(indexer.transform(train)))
    return PipelineModel(stages=[hashing, bayes, IndexToString(
        inputCol="prediction", outputCol="predicted", labels=indexer.labels)])


def predict_powertrains(sources: FleetSources, inspections: DataFrame) -> DataFrame:
    """Predicted code of every vehicle that is unlabelled or held out: ``(vin, held_out, predicted, label)``.

    A vehicle without any text gets the commonest code. Fails where no vehicle has a label.
    """
    checkpoint_root(inspections.sparkSession)
    held_out = F.col("label").isNotNull() & F.right("vin", F.lit(1)).isin("0", "5")
    rows = vehicle_texts(sources, inspections).withColumn("held_out", held_out).checkpoint()
    train = rows.filter(F.col("label").isNotNull() & ~F.col("held_out"))
    if train.isEmpty():
        raise ValueError("no vehicle matches a VIN rule, so there is nothing to learn from")
    return fit_text_model(train).transform(rows.filter(F.col("label").isNull() | F.col("held_out"))).select(
        "vin", "held_out", "predicted", "label")


def accuracy(predictions: DataFrame) -> dict[str, float]:
    """Share of held-out vehicles predicted as labelled, beside that of always naming their commonest label."""
    counts = predictions.filter("held_out").groupBy("label").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("predicted") == F.col("label")).alias("right")).collect()
    total = sum(r["n"] for r in counts) or 1
    return {"model": sum(r["right"] for r in counts) / total, "commonest": max((r["n"] for r in counts), default=0) / total}


def learned_fuel_text_classifier(sources: FleetSources, inspections: DataFrame) -> DataFrame:
    """``(vin, held_out, predicted)`` of every vehicle that is unlabelled or held out; logs the accuracy."""
    predictions = predict_powertrains(sources, inspections).checkpoint()
    shares = accuracy(predictions)
    log.warning("held-out vehicles predicted right: %.3f; always the commonest code: %.3f",
                shares["model"], shares["commonest"])
    return predictions.select("vin", "held_out", "predicted")
