"""Predict a text's language from the pieces its words can be cut into.

Each language has probabilities for the pieces of a fixed public vocabulary. A word's probability in a
language is the sum over all ways to cut it into pieces, computed left to right; a text's is the product
over its words. Words are lower-cased runs of letters; single bytes are pieces of every vocabulary, so
each word can be cut.

The probabilities are learned by expectation maximisation from a sample of labelled texts, at most
``SAMPLE_TEXTS`` for a language, picked by a hash of their id. Scoring reads every text as a whole; each
distinct word of a batch is scored once.

Texts that are null or have no letter get language ``und`` and score 0. Rows without a label teach
nothing; without any labelled text every language is ``und``.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from legacyshift.llm import textbytes as tb
from legacyshift.llm.memory import tidy_batches

SAMPLE_TEXTS = 1_000
LONGEST_PIECE = 8
ROUNDS = 4
UNKNOWN = "und"
LETTER = re.compile(r"[^\W\d_]")
NO_LETTERS = bytes(range(65)) + bytes(range(91, 97)) + bytes(range(123, 128))
LETTERS_ONLY = bytes.maketrans(NO_LETTERS, b" " * len(NO_LETTERS))


def read_pieces(folder: str | None = None, file: str = "piece_bpe_32k.model") -> list[bytes]:
    """Lower-case pieces of letters in a public SentencePiece vocabulary, and all single bytes.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], file))
    names = (model.id_to_piece(i).replace("▁", "").encode() for i in range(model.get_piece_size()))
    fit = {p for p in names if 1 < len(p) <= LONGEST_PIECE and p == p.lower() and not p.translate(None, NO_LETTERS) != p}
    return [bytes([i]) for i in range(256)] + sorted(fit)


class Pieces:
    """Finds the vocabulary's pieces in many words at once."""

    def __init__(self, pieces: list[bytes]):
        data, offsets = tb.text_buffer(pa.array(pieces, pa.binary()))
        hashes = tb.mix(tb.range_hash(tb.prefix_hash(data), offsets[:-1], offsets[1:]))
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.size = len(pieces)

    def find(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Word lengths, and the piece ending at each byte by length: rows are bytes, -1 is none."""
        data, offsets = tb.text_buffer(pa.array(words, pa.binary()))
        prefix, lengths = tb.prefix_hash(data), np.diff(offsets)
        place = np.arange(len(data)) - np.repeat(offsets[:-1], lengths)
        found = np.full((len(data), LONGEST_PIECE), -1, np.int32)
        for n in range(1, LONGEST_PIECE + 1):
            end = np.flatnonzero(place >= n - 1)
            h = tb.mix(tb.range_hash(prefix, end + 1 - n, end + 1))
            at = np.minimum(np.searchsorted(self.hashes, h), len(self.hashes) - 1)
            hit = self.hashes[at] == h
            found[end[hit], n - 1] = self.order[at[hit]]
        return lengths, found


def _by_length(lengths: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Groups of words of one length: the length, the words and their first bytes."""
    first = np.cumsum(lengths) - lengths
    order = np.argsort(lengths, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        if len(part) and lengths[part[0]]:
            yield int(lengths[part[0]]), part, first[part]


def word_scores(lengths: np.ndarray, found: np.ndarray, log_prob: np.ndarray) -> np.ndarray:
    """Log probability of each word in each language, summed over all its segmentations.

    ``log_prob`` has a row for each piece and a column for each language.
    """
    prob = np.exp(log_prob)
    prob = np.vstack([prob, np.zeros((1, prob.shape[1]))])
    out = np.zeros((len(lengths), log_prob.shape[1]))
    for length, words, first in _by_length(lengths):
        forward, scale = [np.ones((len(words), prob.shape[1]))], np.zeros((len(words), prob.shape[1]))
        for i in range(length):
            now = np.zeros_like(forward[0])
            for n in range(1, min(LONGEST_PIECE, i + 1) + 1):
                now += forward[-n] * prob[found[first + i, n - 1]]
            scale += np.log(now)
            forward = [f / now for f in forward[-LONGEST_PIECE + 1:]] + [np.ones_like(now)]
        out[words] = scale
    return out


def learn_pieces(pieces: Pieces, words: list[bytes], counts: np.ndarray) -> np.ndarray:
    """Log probabilities of the pieces for one language, by expectation maximisation."""
    lengths, found = pieces.find(words)
    found[found < 0] = pieces.size  # has no chance
    usable = np.bincount(found.ravel(), minlength=pieces.size + 1)[:-1] > 0
    per_byte = np.repeat(counts, lengths).astype(float)
    use = sum(np.bincount(found[:, n], per_byte * (n + 1), pieces.size + 1) for n in range(LONGEST_PIECE))
    for turn in range(ROUNDS + 1):
        use = use[:-1] + np.where(usable, 0.01, 0.001)
        prob = np.append(use / use.sum(), 0.0)
        if turn == ROUNDS:
            return np.log(prob[:-1])
        use = np.zeros(pieces.size + 1)
        for length, part, first in _by_length(lengths):
            # how likely the piece ending at each byte is of each length, if one ends there
            share = np.zeros((LONGEST_PIECE, length, len(part)))
            forward = [np.ones(len(part))]
            for i in range(length):
                for n in range(1, min(LONGEST_PIECE, i + 1) + 1):
                    share[n - 1, i] = forward[-n] * prob[found[first + i, n - 1]]
                now = share[:, i].sum(0)
                share[:, i] /= now
                forward = [f / now for f in forward[-LONGEST_PIECE + 1:]] + [np.ones_like(now)]
            # how often a piece ends at each byte, from the word's end back
            ends = np.zeros((length, len(part)))
            ends[-1] = counts[part]
            for i in range(length - 1, -1, -1):
                share[:, i] *= ends[i]
                for n in range(1, min(LONGEST_PIECE, i) + 1):
                    ends[i - n] += share[n - 1, i]
            place = first + np.arange(length)[:, None]
            for n in range(LONGEST_PIECE):
                use += np.bincount(found[place, n].ravel(), share[n].ravel(), pieces.size + 1)


def split_words(text: str | None) -> list[bytes]:
    return (text or "").lower().encode().translate(LETTERS_ONLY).split()


def train(labelled: DataFrame, pieces: list[bytes], text: str = "text", lang: str = "lang", doc_id: str = "doc_id",
          sample_texts: int = SAMPLE_TEXTS) -> tuple[list[str], np.ndarray]:
    """The languages and the pieces' log probabilities, a column for each language."""
    pick = Window.partitionBy(lang).orderBy(F.xxhash64(doc_id), doc_id)
    rows = (labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(lang, doc_id)
            .withColumn("_n", F.row_number().over(pick)).where(F.col("_n") <= sample_texts))
    sample = labelled.join(F.broadcast(rows.select(F.col(doc_id).alias("_id"), F.col(lang).alias("_lang"))),
                           (F.col(doc_id) == F.col("_id")) & (F.col(lang) == F.col("_lang"))).select("_lang", text)

    def learn(key: tuple[str], texts: pd.DataFrame) -> pd.DataFrame:
        counts: dict[bytes, int] = {}
        for value in texts.iloc[:, 1]:
            for word in split_words(value):
                counts[word] = counts.get(word, 0) + 1
        if not counts:
            return pd.DataFrame({"lang": [], "log_prob": []})
        learned = learn_pieces(Pieces(pieces), list(counts), np.array(list(counts.values()), float))
        return pd.DataFrame({"lang": [key[0]], "log_prob": [learned.astype(np.float32).tobytes()]})

    rows = sorted(sample.groupBy("_lang").applyInPandas(learn, "lang string, log_prob binary").collect())
    columns = [np.frombuffer(row[1], np.float32).astype(float) for row in rows]
    return [row[0] for row in rows], np.array(columns).T if rows else np.zeros((len(pieces), 0))


def predict_language(docs: DataFrame, labelled: DataFrame, pieces: list[bytes], text: str = "text",
                     lang_out: str = "lang_pred", score_out: str = "score", sample_texts: int = SAMPLE_TEXTS
                     ) -> DataFrame:
    """``docs`` with the likeliest language and its probability among the learned ones.

    ``labelled`` has columns doc_id, text and lang. Existing columns of the new names are replaced.
    """
    languages, log_prob = train(labelled, pieces, sample_texts=sample_texts)
    docs = docs.drop(lang_out, score_out)
    at, names = docs.columns.index(text), [*docs.columns, lang_out, score_out]
    model = docs.sparkSession.sparkContext.broadcast((pieces, languages, log_prob))
    schema = T.StructType([*docs.schema.fields, T.StructField(lang_out, T.StringType()),
                           T.StructField(score_out, T.DoubleType())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, langs, table = model.value
        finder = Pieces(vocabulary)
        for batch in batches:
            known: dict[bytes, int] = {}
            texts, lang, score = batch.column(at), [], []
            words, ends = [], []
            for value in texts:
                value = value.as_py()
                found = split_words(value) if langs and value and LETTER.search(value) else []
                words.append(np.array([known.setdefault(w, len(known)) for w in found], np.int64))
            if known:
                scores = np.vstack([word_scores(*finder.find(part), table) for part in _parts(list(known))])
            for each in words:
                if not len(each):
                    lang.append(UNKNOWN)
                    score.append(0.0)
                    continue
                total = scores[each].sum(0)
                odds = np.exp(total - total.max())
                lang.append(langs[int(total.argmax())])
                score.append(float(odds.max() / odds.sum()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lang, pa.string()),
                                              pa.array(score, pa.float64())], names=names)

    return docs.mapInArrow(tidy_batches(predict), schema)


def _parts(words: list[bytes], size: int = 20_000) -> Iterator[list[bytes]]:
    for i in range(0, len(words), size):
        yield words[i: i + size]


def language_report(docs: DataFrame, pieces: list[bytes], held_out: Column) -> DataFrame:
    """Every document's predicted language; documents in the held-out fold teach nothing."""
    labelled = docs.where(~held_out).select("doc_id", "text", "lang")
    return (predict_language(docs.select("doc_id", "text", held_out.alias("held_out")), labelled, pieces)
            .select("doc_id", "held_out", "lang_pred", "score"))
