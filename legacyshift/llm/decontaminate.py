"""Find and remove benchmark passages in training documents.

Both sides are lower-cased (A-Z only) and cut into words of ASCII letters, digits and characters outside
ASCII. Ten consecutive words of a benchmark item are a window; an item of fewer words is one window.
The windows' hashes are broadcast in slices of bounded size, the documents' word runs are looked up in
them, and every hit is confirmed on the words themselves. Documents never move between tasks.

Rows without text, or whose text has no word, have no hits. Items that are null or without a word match
nothing; items sharing an id count as one. Columns of the documents pass through unchanged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from legacyshift.llm import textbytes as tb
from legacyshift.llm.frames import free_name
from legacyshift.session import checkpoint_root

WINDOW_WORDS = 10
#: Words of benchmark items sent to the executors at once; more are scanned for in further passes.
SLICE_WORDS = 2_000_000

HITS = T.ArrayType(T.StructType([
    T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
    T.StructField("item", T.StringType())]))


class Windows:
    """The benchmark windows of one slice: their hashes by length, their items and their words."""

    def __init__(self, items: list[tuple[str, str]]):
        data, offsets = tb.text_buffer(pa.array([text for _, text in items], pa.string()))
        self.ids = [key for key, _ in items]
        self.data = tb.LOWER[data]
        self.starts, self.ends, first = tb.find_words(self.data, offsets, tb.ALNUM)
        words = tb.word_hashes(self.data, self.starts, self.ends)
        found: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}
        for item, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True)):
            if b > a:
                length = min(WINDOW_WORDS, int(b - a))
                at = np.arange(a, b - length + 1)
                found.setdefault(length, []).append(
                    (tb.run_hashes(words[a:b], length), at, np.full(len(at), item)))
        self.lengths = {}
        for length, parts in found.items():
            hashes, at, item = (np.concatenate(x) for x in zip(*parts, strict=True))
            order = np.argsort(hashes, kind="stable")
            self.lengths[length] = hashes[order], at[order], item[order]

    def words(self, at: int, length: int) -> list[bytes]:
        return [self.data[s:e].tobytes() for s, e in
                zip(self.starts[at: at + length], self.ends[at: at + length], strict=True)]

    def hits(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray
             ) -> Iterator[tuple[int, int, int]]:
        """(first word, word after the last, item) for each window found in these documents."""
        words = tb.word_hashes(data, starts, ends)
        for length, (hashes, at, item) in self.lengths.items():
            runs = tb.run_hashes(words, length)
            low = np.searchsorted(hashes, runs)
            near = np.flatnonzero(hashes[np.minimum(low, len(hashes) - 1)] == runs)
            doc = np.searchsorted(first, near, "right") - 1
            near = near[near + length <= first[doc + 1]]
            for w in near.tolist():
                k, mine = int(low[w]), None
                while k < len(hashes) and hashes[k] == runs[w]:
                    if mine is None:
                        mine = [data[s:e].tobytes() for s, e in
                                zip(starts[w: w + length], ends[w: w + length], strict=True)]
                    if self.words(int(at[k]), length) == mine:
                        yield w, w + length, int(item[k])
                    k += 1


def _scan(docs: DataFrame, text: str, out: str, windows: Windows) -> DataFrame:
    """Add the hits of one slice to those in column ``out``; positions are bytes of the text."""
    at = docs.columns.index(text)
    schema = T.StructType([f for f in docs.schema.fields if f.name not in (out, f"{out}_words")]
                          + [T.StructField(out, HITS), T.StructField(f"{out}_words", T.LongType())])
    schema = docs.schema if out in docs.columns else schema
    kept = [i for i, name in enumerate(docs.columns) if name not in (out, f"{out}_words")]
    old = docs.columns.index(out) if out in docs.columns else None
    sent = docs.sparkSession.sparkContext.broadcast(windows)
    hits_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("item", pa.string())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = sent.value
        for batch in batches:
            data, offsets = tb.text_buffer(batch.column(at))
            found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            count = np.zeros(batch.num_rows, np.int64)
            for i, j in tb.slices(offsets):
                base = offsets[i]
                part = tb.LOWER[data[base: offsets[j]]]
                starts, ends, first = tb.find_words(part, offsets[i: j + 1] - base, tb.ALNUM)
                count[i:j] = np.diff(first)
                for a, b, item in wanted.hits(part, starts, ends, first):
                    doc = int(np.searchsorted(first, a, "right")) - 1
                    begin = offsets[i + doc] - base
                    found[i + doc].append({"start": int(starts[a] - begin), "end": int(ends[b - 1] - begin),
                                           "item": wanted.ids[item]})
            if old is not None:
                found = [a + b for a, b in zip(batch.column(old).to_pylist(), found, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(k) for k in kept] + [pa.array(found, hits_type), pa.array(count)],
                names=schema.names)

    return docs.mapInArrow(scan, schema)


def benchmark_slices(benchmark: DataFrame, item_id: str, text: str, slice_words: int
                     ) -> Iterator[list[tuple[str, str]]]:
    """The items as (id, text) in lists of bounded size, read one partition at a time.

    Items without an id have the empty one.
    """
    rows = benchmark.where(F.col(text).isNotNull()).select(
        F.coalesce(F.col(item_id).cast("string"), F.lit("")), F.col(text)).toLocalIterator()
    part, size = [], 0
    for key, value in rows:
        part.append((key, value))
        size += len(value) // 2 + 1
        if size >= slice_words:
            yield part
            part, size = [], 0
    yield part


def find_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                       item_text: str = "text", out: str = "hits", slice_words: int = SLICE_WORDS) -> DataFrame:
    """``docs`` with the windows found in each text and the text's number of words.

    Column ``out`` lists (start, end, item): the bytes of the text's UTF-8 form that a window covers and
    the item it stems from. ``{out}_words`` counts words. Existing columns of these names are replaced.
    """
    docs = docs.drop(out, f"{out}_words")
    before = None
    for part in benchmark_slices(benchmark, item_id, item_text, slice_words):
        if before is not None:
            checkpoint_root(docs.sparkSession)
            docs = docs.checkpoint()
        docs = before = _scan(docs, text, out, Windows(part))
    return docs


def _spans(hits: list) -> list[tuple[int, int]]:
    """Overlapping hits joined to spans."""
    out: list[list[int]] = []
    for a, b in sorted((h["start"], h["end"]) for h in hits):
        if out and a <= out[-1][1]:
            out[-1][1] = max(out[-1][1], b)
        else:
            out.append([a, b])
    return [(a, b) for a, b in out]


def contamination_report(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text"
                         ) -> DataFrame:
    """Per document: its words, the words inside benchmark windows and the items these belong to."""
    found = find_contamination(docs.select(doc_id, text), benchmark, text)
    schema = T.StructType([
        T.StructField(doc_id, docs.schema[doc_id].dataType), T.StructField("n_words", T.LongType()),
        T.StructField("n_hit", T.LongType()), T.StructField("n_items", T.LongType()),
        T.StructField("items_sha256", T.StringType()), T.StructField("contaminated", T.BooleanType())])

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_hit, n_items, digest = [], [], []
            texts, hits = batch.column(1), batch.column(2).to_pylist()
            for i, each in enumerate(hits):
                words = 0
                if each:
                    data = np.frombuffer((texts[i].as_py() or "").encode(), np.uint8)
                    starts, _, _ = tb.find_words(data, np.array([0, len(data)]), tb.ALNUM)
                    words = sum(int(np.searchsorted(starts, b) - np.searchsorted(starts, a))
                                for a, b in _spans(each))
                items = sorted({h["item"] for h in each})
                n_hit.append(words)
                n_items.append(len(items))
                digest.append(hashlib.sha256(",".join(items).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(3), pa.array(n_hit, pa.int64()), pa.array(n_items, pa.int64()),
                 pa.array(digest, pa.string()), pa.array([x > 0 for x in n_hit], pa.bool_())],
                names=schema.names)

    return found.mapInArrow(report, schema)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the documents in which a benchmark window occurs."""
    hits = free_name(docs, "hits")
    while free_name(docs, f"{hits}_words") != f"{hits}_words":
        hits = free_name(docs, f"{hits}_")
    found = find_contamination(docs, benchmark, text, out=hits)
    return found.where(F.size(hits) == 0).select(*docs.columns)
