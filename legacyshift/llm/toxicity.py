"""Find toxic passages by their words and tell how likely each text is toxic.

Every word has a score: the log-odds that labelled texts give it, against those of a usual word. The prior
of a word's counts is the share of its stem, whose prior is the share of all words, so inflected forms that
training never saw count too, and rare words stay near 0. A score is lowered by ``SURE`` standard errors and
by ``STEP``, so ordinary words cost a little. One pass over the words of a text then finds every stretch
whose score can't be raised by making it longer or shorter.

How high such stretches reach by chance follows an extreme-value distribution: a text of n words that isn't
toxic is expected to hold K * n * exp(-L * s) of score s or more. L follows from the scores of the words in
clean texts and K from the best stretch of each. Passages expected less than once count as evidence, the
logarithm of that number, and a curve fitted to labelled texts turns a text's evidence into a probability.

Words are runs of ASCII letters and digits and of all characters outside ASCII, in lower case; a stem is the
first ``STEM`` characters. Counts are kept in ``SLOTS`` slots by hash, whatever the size of the vocabulary.
Training uses all labelled texts up to about ``SAMPLE_TEXTS``, beyond that as many picked by a hash of their
id. A word counts by the logarithm of its repeats in a text. Null text counts as empty, and rows that share
an id teach once each. Without labelled texts of both kinds every score is 0.5. Texts are worked on in pieces
that end between words, so memory doesn't grow with the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from legacyshift.llm import textbytes as tb
from legacyshift.session import checkpoint_root

SAMPLE_TEXTS = 200_000
SLOTS = 1 << 20
STEM = 5
#: Weight of a prior, in words.
PRIOR = 10.0
SURE, STEP = 3.0, 0.2
#: Counts are summed in whole thousandths, so that results don't depend on the order.
UNIT = 1000

PASSAGE = ["doc_id", "start", "end", "passage", "chance"]


def text_pieces(data: np.ndarray, offsets: np.ndarray, size: int = tb.SLICE_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Offsets of pieces of at most about ``size`` bytes that end between words, and the text of each."""
    if len(offsets) < 2 or np.diff(offsets).max() <= size:
        return offsets, np.arange(len(offsets) - 1)
    ends, owner = [0], []
    for text, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        while True:
            cut = start + size
            while cut < end and tb.ALNUM[data[cut]]:
                gap = np.flatnonzero(~tb.ALNUM[data[cut: min(cut + 4096, end)]])
                cut = cut + int(gap[0]) if len(gap) else min(cut + 4096, end)
            start = min(cut, end)
            ends.append(start)
            owner.append(text)
            if start == end:
                break
    return np.array(ends), np.array(owner)


class Words(NamedTuple):
    """Some words of a text column: the text of each, where it stands in characters, and its slots."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    whole: np.ndarray
    stem: np.ndarray


def words_of(column: pa.Array) -> Iterator[Words]:
    """The words of a text column in order, some pieces of text at a time."""
    data, offsets = tb.text_buffer(pc.utf8_lower(column))
    begin, chars = np.zeros(len(offsets) - 1, np.int64), 0
    offsets, owner = text_pieces(data, offsets)
    first = np.diff(owner, prepend=-1) > 0
    for i, j in tb.slices(offsets):
        part, edges = data[offsets[i]: offsets[j]], offsets[i: j + 1] - offsets[i]
        letters = np.flatnonzero((part & 0xC0) != 0x80)
        begin[owner[i:j][first[i:j]]] = chars + np.searchsorted(letters, edges[:-1][first[i:j]])
        starts, ends, before = tb.find_words(part, edges, tb.ALNUM)
        text, at = np.repeat(owner[i:j], np.diff(before)), np.searchsorted(letters, starts)
        stem_ends = np.minimum(ends, np.append(letters, len(part))[np.minimum(at + STEM, len(letters))])
        prefix = tb.prefix_hash(part)
        # the constant keeps a short word apart from its stem
        whole, stem = tb.range_hash(prefix, starts, ends), tb.range_hash(prefix, starts, stem_ends) + np.uint64(977)
        yield Words(text, chars + at - begin[text], chars + np.searchsorted(letters, ends) - begin[text],
                    (tb.mix(whole) % np.uint64(SLOTS)).astype(np.int64), (tb.mix(stem) % np.uint64(SLOTS)).astype(np.int64))
        chars += len(letters)


class Lexicon:
    """Word scores from the counts of each slot in toxic and in clean texts."""

    def __init__(self, toxic: np.ndarray, clean: np.ndarray, usual: float):
        self.toxic, self.every, self.usual = toxic.astype(np.float32), (toxic + clean).astype(np.float32), usual

    def score(self, words: Words) -> np.ndarray:
        stem = (self.toxic[words.stem] + PRIOR * self.usual) / (self.every[words.stem] + PRIOR)
        weight = self.every[words.whole] + PRIOR
        share = (self.toxic[words.whole] + PRIOR * stem) / weight
        odds = np.log(share / (1 - share)) - np.log(self.usual / (1 - self.usual))
        error = 1 / np.sqrt(weight * share * (1 - share))
        return np.sign(odds) * np.maximum(np.abs(odds) - SURE * error, 0) - STEP


def best_stretches(low: list[float], high: list[float]) -> list[tuple[int, int, float]]:
    """All maximal stretches of a row of scores: first and last positive score and the sum.

    ``low`` and ``high`` are the running sums before and after each positive score. A stretch can't be
    bettered by cutting or extending it, and none overlap. Each remembers the last stretch before it that
    begins lower, so the time is linear.
    """
    found: list[tuple[int, int, float, float, int]] = []
    for last, (left, right) in enumerate(zip(low, high)):
        first, lower = last, len(found) - 1
        while True:
            while lower >= 0 and found[lower][2] >= left:
                lower = found[lower][4]
            if lower < 0 or found[lower][3] >= right:
                found.append((first, last, left, right, lower))
                break
            first, _, left, _, link = found[lower]
            del found[lower:]
            lower = link
    return [(first, last, right - left) for first, last, left, right, _ in found]


class Stretch(NamedTuple):
    """A stretch of a text in characters, and the sum of its word scores."""

    start: int
    end: int
    score: float


def scan(column: pa.Array, lexicon: Lexicon) -> tuple[np.ndarray, list[list[Stretch]]]:
    """The number of words and the maximal stretches of each text."""
    counts, total, kept = np.zeros(len(column), np.int64), 0.0, []
    for words in words_of(column):
        scores = lexicon.score(words)
        after = total + np.cumsum(scores)
        total = after[-1] if len(after) else total
        counts += np.bincount(words.text, minlength=len(column))
        up = np.flatnonzero(scores > 0)
        kept.append((words.text[up], words.start[up], words.end[up], after[up] - scores[up], after[up]))
    found: list[list[Stretch]] = [[] for _ in range(len(column))]
    if kept:
        text, start, end, low, high = (np.concatenate(part) for part in zip(*kept))
        edges = np.flatnonzero(np.diff(text, prepend=-1, append=-1))
        for i, j in zip(edges[:-1], edges[1:]):
            found[text[i]] = [Stretch(int(start[i + a]), int(end[i + b]), score)
                              for a, b, score in best_stretches(low[i:j].tolist(), high[i:j].tolist())]
    return counts, found


class Detector(NamedTuple):
    """Word scores, the chance law of stretches (``rate`` and ``scale``), and the curve from evidence to probability."""

    lexicon: Lexicon
    rate: float
    scale: float
    slope: float = 1.0
    shift: float = 0.0

    def evidence(self, score: float, n_words: int) -> float:
        """Minus the logarithm of how many stretches of this score or more chance gives a clean text."""
        return self.rate * score - float(np.log(self.scale * n_words))

    def probability(self, stretches: list[Stretch], n_words: int) -> float:
        total = sum(max(0.0, self.evidence(s.score, n_words)) for s in stretches)
        return float(1 / (1 + np.exp(-(self.slope * np.log1p(total) + self.shift))))


def labelled_sample(docs: DataFrame, labels: DataFrame, text: str, doc_id: str, label: str, size: int) -> DataFrame:
    """(text, label) of all labelled documents, or of about ``size`` if there are more."""
    known = labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull()).select(
        F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label"))
    share = size / max(known.count(), size)
    picked = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    return docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(picked), "id").select(
        "text", "label")


def count_words(sample: DataFrame) -> Lexicon | None:
    """The word scores that labelled texts give, or None where texts of one kind are missing."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # the last slot holds all words
        sums = np.zeros((2, SLOTS + 1), np.int64)
        for batch in batches:
            labels = batch.column(1).to_numpy()
            for words in words_of(batch.column(0)):
                for slots in (words.whole, words.stem):
                    key, times = np.unique(words.text * SLOTS + slots, return_counts=True)
                    weight = np.rint(UNIT * np.log2(1 + times)).astype(np.int64)
                    np.add.at(sums, (labels[key // SLOTS], key % SLOTS), weight)
                    if slots is words.whole:
                        np.add.at(sums[:, SLOTS], labels[key // SLOTS], weight)
        used = np.flatnonzero(sums.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(s[used]) for s in sums)], names=["slot", "clean", "toxic"])

    table = sample.mapInArrow(count, "slot long, clean long, toxic long").groupBy("slot").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow()
    sums = np.zeros((2, SLOTS + 1))
    sums[:, table["slot"].to_numpy()] = np.stack([table["clean"].to_numpy(), table["toxic"].to_numpy()]) / UNIT
    clean, toxic = sums[:, SLOTS]
    return Lexicon(sums[1, :SLOTS], sums[0, :SLOTS], toxic / (clean + toxic)) if clean and toxic else None


def chance_rate(clean: DataFrame, lexicon: Lexicon) -> float:
    """The positive L for which exp(L * score) is 1 on average over the words of clean texts."""
    sent = clean.sparkSession.sparkContext.broadcast(lexicon)

    def levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column(0)):
                level, n = np.unique(np.rint(sent.value.score(words) * 100).astype(np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(level), pa.array(n)], names=["level", "n"])

    rows = clean.mapInArrow(levels, "level long, n long").groupBy("level").agg(F.sum("n")).collect()
    score, n = np.array([r[0] / 100 for r in rows]), np.array([r[1] for r in rows], float)
    if not (score > 0).any():
        return 1.0
    low, high = 0.0, 100.0
    for _ in range(60):
        rate = (low + high) / 2
        low, high = (low, rate) if (n * np.exp(np.minimum(rate * score, 600))).sum() > n.sum() else (rate, high)
    return max(low, 0.01)


def train(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", label: str = "toxic",
          sample_texts: int = SAMPLE_TEXTS) -> Detector | None:
    """A detector learned from labelled texts, or None where texts of one kind are missing."""
    checkpoint_root(docs.sparkSession)
    sample = labelled_sample(docs, labels, text, doc_id, label, sample_texts).checkpoint()
    lexicon = count_words(sample)
    if lexicon is None:
        return None
    rate = chance_rate(sample.where("label = 0"), lexicon)
    sent = docs.sparkSession.sparkContext.broadcast(lexicon)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, found = scan(batch.column(0), sent.value)
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array(n_words), pa.array([[s.score for s in f] for f in found], pa.list_(pa.float64()))],
                names=["label", "n_words", "scores"])

    texts = sample.mapInArrow(measure, "label int, n_words long, scores array<double>").where("n_words > 0").checkpoint()
    best = F.coalesce(F.array_max("scores"), F.lit(0.0))
    scale = texts.where("label = 0").agg(F.count("*") / F.sum(F.col("n_words") * F.exp(-rate * best))).first()[0]
    over = F.transform("scores", lambda s: F.greatest(F.lit(0.0), rate * s - F.log(scale * F.col("n_words"))))
    total = F.aggregate(over, F.lit(0.0), lambda a, b: a + b)
    points = texts.groupBy(F.round(F.log1p(total), 1).alias("x"), "label").count().collect()
    slope, shift = fit_curve(*(np.array([p[i] for p in points], float) for i in range(3)))
    return Detector(lexicon, rate, scale, slope, shift)


def fit_curve(x: np.ndarray, label: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve through ``n`` labels at each ``x``, held a little towards 0."""
    at, rows = np.zeros(2), np.stack([x, np.ones(len(x))])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(at @ rows, -30, 30)))
        slope = rows @ (n * (p - label)) + 0.1 * at
        at = at - np.linalg.solve((rows * n * p * (1 - p)) @ rows.T + 0.1 * np.eye(2), slope)
    return max(float(at[0]), 0.0), float(at[1])


def score_toxicity(docs: DataFrame, detector: Detector | None, text: str = "text", out: str = "score") -> DataFrame:
    """``docs`` with the probability that the text is toxic in column ``out``, replacing one of that name."""
    docs = docs.drop(out)
    at, names = docs.columns.index(text), [*docs.columns, out]
    sent = docs.sparkSession.sparkContext.broadcast(detector)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [0.5] * batch.num_rows
            if sent.value:
                scores = [sent.value.probability(*pair) for pair in zip(*scan(batch.column(at), sent.value.lexicon)[::-1])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=names)

    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, T.StructField(out, T.DoubleType())]))


def toxic_passages(docs: DataFrame, detector: Detector, text: str = "text", doc_id: str = "doc_id",
                   expected: float = 0.01) -> DataFrame:
    """Every passage that chance gives a clean text at most ``expected`` times: doc_id, start, end, passage, chance.

    ``start`` and ``end`` are characters of the text; ``chance`` is the expected number.
    """
    sent = docs.sparkSession.sparkContext.broadcast(detector)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i, s.start, s.end, float(np.exp(-sent.value.evidence(s.score, n))))
                    for i, (n, found) in enumerate(zip(*scan(batch.column(1), sent.value.lexicon))) for s in found]
            rows = [row for row in rows if row[3] <= expected]
            texts = {i: batch.column(1)[i].as_py() for i in {row[0] for row in rows}}
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array([row[0] for row in rows], pa.int64())),
                 pa.array([row[1] for row in rows], pa.int64()), pa.array([row[2] for row in rows], pa.int64()),
                 pa.array([texts[i][start:end] for i, start, end, _ in rows], pa.string()),
                 pa.array([row[3] for row in rows], pa.float64())], names=PASSAGE)

    key = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return key.mapInArrow(find, T.StructType([
        key.schema["doc_id"], T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
        T.StructField("passage", T.StringType()), T.StructField("chance", T.DoubleType())]))


def toxicity_report(docs: DataFrame, labels: DataFrame, held_out: Column, threshold: float = 0.7) -> DataFrame:
    """Every document's score and predicted label; labels of the held-out fold are not used."""
    detector = train(docs, labels.where(~held_out))
    return score_toxicity(docs.select("doc_id", "text", held_out.alias("held_out")), detector).select(
        "doc_id", "held_out", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
