"""Score the quality of texts with a small convolutional network over their bytes.

A text's UTF-8 bytes are cut into chunks of ``CHUNK`` window positions, overlapping so that every run of
``WIDTH`` bytes lies in one chunk and the chunks cover the whole text. Each byte is embedded, differently
where the string it begins has just occurred in the chunk; learned filters slide over the chunk, each
filter keeps its largest response, and these give the chunk's vote. The mean vote of all chunks gives the
probability of label 1.

The network is trained in one task on at most ``SAMPLE_TEXTS`` labelled texts, picked by a hash of their
id. Null text counts as empty, and an empty text is one chunk of padding. Without labelled texts every
score is 0.5. Rows whose label or id is null teach nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from legacyshift.llm import textbytes as tb
from legacyshift.llm.frames import free_name

SAMPLE_TEXTS = 3_000
CHUNK, WIDTH, EMBED, FILTERS = 256, 6, 8, 16
PAD = 0
#: Bytes and repeated bytes, and how far back a repeated string may stand.
SYMBOLS, LAG = 512, 24


def chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of all chunks, a row each, and each chunk's text.

    A symbol is the byte, plus 256 where the same four bytes began at most ``LAG`` bytes before.
    """
    lengths = np.diff(offsets)
    count = np.maximum(1, -(-(lengths - WIDTH + 1) // CHUNK))
    owner = np.repeat(np.arange(len(lengths)), count)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    start = offsets[owner] + number * CHUNK
    at = start[:, None] + np.arange(CHUNK + WIDTH - 1)
    padded = np.append(data, np.uint8(PAD))
    rows = np.where(at < offsets[owner + 1][:, None], padded[np.minimum(at, len(data))], np.uint8(PAD))
    four = sum(rows[:, i: rows.shape[1] - 3 + i].astype(np.uint32) << np.uint32(8 * i) for i in range(4))
    again = np.zeros(rows.shape, bool)
    for lag in range(1, LAG + 1):
        again[:, lag:-3] |= four[:, lag:] == four[:, :-lag]
    return rows + np.where(again & (rows != PAD), np.uint16(256), np.uint16(0)), owner


class ByteNetwork:
    """The network's weights with scoring and training."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.weights = {
            "embed": rng.normal(0, 0.5, (SYMBOLS, EMBED)), "filters": rng.normal(0, 0.25, (WIDTH, EMBED, FILTERS)),
            "shift": np.zeros(FILTERS), "vote": rng.normal(0, 0.3, FILTERS), "bias": np.zeros(1)}
        self.weights = {k: w.astype(np.float32) for k, w in self.weights.items()}

    def respond(self, rows: np.ndarray, places: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """Largest response of each filter in each chunk and, if ``places`` are wanted, where it was."""
        w = self.weights
        table = np.einsum("be,wef->wbf", w["embed"], w["filters"])
        best = np.empty((len(rows), FILTERS), np.float32)
        where = np.empty((len(rows), FILTERS), np.int64)
        for i in range(0, len(rows), 64):
            part = rows[i: i + 64]
            out = table[0][part[:, :CHUNK]]
            for j in range(1, WIDTH):
                out += table[j][part[:, j: j + CHUNK]]
            if not places:
                best[i: i + 64] = out.max(1)
                continue
            where[i: i + 64] = out.argmax(1)
            best[i: i + 64] = np.take_along_axis(out, where[i: i + 64][:, None], 1)[:, 0]
        return best + w["shift"], where

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each text."""
        rows, owner = chunks(data, offsets)
        best, _ = self.respond(rows, places=False)
        votes = np.maximum(best, 0) @ self.weights["vote"]
        mean = np.bincount(owner, votes, len(offsets) - 1) / np.bincount(owner, minlength=len(offsets) - 1)
        return 1 / (1 + np.exp(-np.clip(mean + self.weights["bias"][0], -30, 30)))

    def gradients(self, texts: list[bytes], labels: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        data, offsets = tb.text_buffer(pa.array(texts, pa.binary()))
        rows, owner = chunks(data, offsets)
        best, where = self.respond(rows)
        active = np.maximum(best, 0)
        count = np.bincount(owner, minlength=len(texts))
        mean = np.bincount(owner, active @ w["vote"], len(texts)) / count + w["bias"][0]
        error = (1 / (1 + np.exp(-np.clip(mean, -30, 30))) - labels) / len(texts)
        each = (error / count)[owner].astype(np.float32)
        back = each[:, None] * w["vote"] * (best > 0)
        seen = rows[np.arange(len(rows))[:, None, None], where[:, :, None] + np.arange(WIDTH)]
        embed = np.zeros_like(w["embed"])
        flow = np.einsum("cf,wef->cfwe", back, w["filters"])
        for e in range(EMBED):
            embed[:, e] = np.bincount(seen.ravel(), flow[..., e].ravel(), SYMBOLS)
        return {"embed": embed, "filters": np.einsum("cf,cfwe->wef", back, w["embed"][seen]),
                "shift": back.sum(0), "vote": active.T @ each, "bias": error.sum(keepdims=True)}

    def fit(self, texts: list[bytes], labels: np.ndarray, steps: int = 500, batch: int = 32, rate: float = 0.01
            ) -> None:
        """Adam on batches drawn in random order; the rate falls to a tenth."""
        rng = np.random.default_rng(11)
        first = {k: np.zeros_like(w) for k, w in self.weights.items()}
        second = {k: np.zeros_like(w) for k, w in self.weights.items()}
        order = np.zeros(0, int)
        for t in range(1, steps + 1):
            if len(order) < min(batch, len(texts)):
                order = np.append(order, rng.permutation(len(texts)))
            now, order = order[:batch], order[batch:]
            for k, g in self.gradients([texts[i] for i in now], labels[now]).items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                step = (first[k] / (1 - 0.9 ** t)) / (np.sqrt(second[k] / (1 - 0.99 ** t)) + 1e-8)
                self.weights[k] = (self.weights[k] - rate * (1 - 0.9 * t / steps) * step).astype(np.float32)


def train(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", label: str = "quality",
          sample_texts: int = SAMPLE_TEXTS) -> ByteNetwork | None:
    """A network trained on labelled texts, or None where there are none."""
    picked = (labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull())
              .select(F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("_label"))
              .orderBy(F.xxhash64("_id"), "_id", "_label").limit(sample_texts))
    texts = docs.select(F.col(doc_id).alias("_id"), F.coalesce(F.encode(text, "UTF-8"), F.lit(b"")).alias("_text"))
    sample = texts.join(F.broadcast(picked), "_id").select("_id", "_label", "_text")

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["_id", "_label"], kind="stable")
        network = ByteNetwork()
        network.fit([bytes(x) for x in rows["_text"]], rows["_label"].to_numpy(float))
        return pd.DataFrame({"name": list(network.weights),
                             "value": [w.astype(np.float32).tobytes() for w in network.weights.values()]})

    rows = sample.groupBy().applyInPandas(learn, "name string, value binary").collect()
    if not rows:
        return None
    network = ByteNetwork()
    for name, value in rows:
        network.weights[name] = np.frombuffer(value, np.float32).reshape(network.weights[name].shape)
    return network


def score_quality(docs: DataFrame, network: ByteNetwork | None, text: str = "text", out: str = "score") -> DataFrame:
    """``docs`` with the probability of label 1 in column ``out``, replacing one of that name."""
    docs = docs.drop(out)
    at, names = docs.columns.index(text), [*docs.columns, out]
    sent = docs.sparkSession.sparkContext.broadcast(network)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = tb.text_buffer(batch.column(at))
            scores = np.full(batch.num_rows, 0.5)
            for i, j in tb.slices(offsets) if sent.value else ():
                scores[i:j] = sent.value.score(data[offsets[i]: offsets[j]], offsets[i: j + 1] - offsets[i])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=names)

    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, T.StructField(out, T.DoubleType())]))


def quality_report(docs: DataFrame, labels: DataFrame, held_out: Column, threshold: float = 0.3) -> DataFrame:
    """Every document's score and predicted label; labels of the held-out fold are not used."""
    fold = free_name(docs, "held_out")
    network = train(docs, labels.where(~held_out))
    return (score_quality(docs.select("doc_id", "text", held_out.alias(fold)), network)
            .select("doc_id", F.col(fold).alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted")))
