"""Group documents whose sets of word shingles are nearly equal.

A document's set holds the hashes of every five consecutive words, lower-cased (A-Z only); of fewer words
the whole text is one shingle. Two documents are linked when their sets have a Jaccard similarity of 0.75
or more, and linked documents form groups. One hash function does all the work:

1. The ``SKETCH`` smallest hashes of a set are its sketch. Linked sets share so many of them that even the
   rarest part of each sketch has one in common; only that part is written to inverted lists. Frequent
   passages thus link nothing by themselves.
2. Documents in one inverted list are compared by size and by a 128-bit digest of their sets. This leaves
   clusters that hold every linked pair. Sharing a passage with many others joins no documents by itself,
   however long the list.
3. Within a cluster the sketches of two documents together estimate their similarity, and pairs that may
   reach the limit are confirmed on the full sets. Clusters are compared in blocks of bounded size.

The bounds in these steps leave out a linked pair with a probability below one in a million. Equal sets
count once from the start, so copies cost nothing further.

Texts that are null or have no word are linked with nothing. Rows without an id are never linked and
always kept. Ids are meant to be unique; rows repeating one count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legacyshift.llm import textbytes as tb
from legacyshift.llm.components import components
from legacyshift.llm.frames import free_name
from legacyshift.llm.memory import tidy_batches
from legacyshift.session import checkpoint_root

SHINGLE_WORDS = 5
SKETCH = 128
#: Percent of the union that two linked sets share at least.
PERCENT = 75
LIMIT = PERCENT / 100
#: Standard deviations allowed to every estimate.
SURENESS = 5.0
#: A hash is frequent when one in so many documents has it in its sketch.
FREQUENT = 1_000
#: A frequent hash's inverted list is dealt into parts of so many documents; every two parts are compared.
LIST_ROWS = 1 << 14
#: Up to so many documents in clusters, their ids go to every task that reads texts, and other texts stay there.
SENT_IDS = 1_000_000
#: Documents of a cluster compared in one go.
BLOCK_ROWS = 1_500
HASH_BITS = 52


class Sets:
    """The shingle sets of some texts: sorted hashes one after the other, with offsets."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        values, bounds = [], [np.zeros(1, np.int64)]
        total = 0
        for start, end in tb.slices(offsets):
            for i in range(start, end, 4096):
                j = min(i + 4096, end)
                part, sizes = self._slice(data[offsets[i]: offsets[j]], offsets[i: j + 1] - offsets[i])
                values.append(part)
                bounds.append(total + np.cumsum(sizes))
                total += len(part)
        self.values = np.concatenate(values) if values else np.zeros(0, np.uint64)
        self.offsets = np.concatenate(bounds)
        self.sizes = np.diff(self.offsets)

    @staticmethod
    def _slice(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        data = tb.LOWER[data]
        starts, ends, first = tb.find_words(data, offsets, tb.NOT_SPACE)
        words, count = tb.word_hashes(data, starts, ends), np.diff(first)
        keys = []
        for length in range(1, SHINGLE_WORDS + 1):
            if length < SHINGLE_WORDS:
                docs = np.flatnonzero(count == length)
                at = first[docs]
            else:
                number = np.maximum(count - length + 1, 0)
                docs = np.repeat(np.arange(len(count)), number)
                at = np.arange(len(docs)) - np.repeat(np.cumsum(number) - number, number) + first[docs]
            if len(docs):
                shingles = tb.run_hashes(words, length)[at]
                keys.append(docs.astype(np.uint64) << np.uint64(HASH_BITS) | shingles >> np.uint64(64 - HASH_BITS))
        keys = np.sort(np.concatenate(keys)) if keys else np.zeros(0, np.uint64)
        keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
        sizes = np.bincount((keys >> np.uint64(HASH_BITS)).astype(np.int64), minlength=len(count))
        return keys & np.uint64((1 << HASH_BITS) - 1), sizes

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def prints(self) -> tuple[np.ndarray, np.ndarray]:
        """Two 64-bit hashes of each set."""
        out = []
        for salt in (0x51ED27, 0xA24BAED):
            total = np.zeros(len(self.values) + 1, np.uint64)
            np.cumsum(tb.mix(self.values ^ np.uint64(salt << 20)), out=total[1:])
            out.append((total[self.offsets[1:]] - total[self.offsets[:-1]]).view(np.int64))
        return out[0], out[1]

    def digests(self) -> np.ndarray:
        """128 bits for each set: one of the smallest hash in each of 128 classes."""
        bits = np.zeros(len(self.sizes) * 128, np.uint8)
        place = self.owners() * 128 + (self.values & np.uint64(127)).astype(np.int64)
        # of several values for one place the last is kept, here the smallest hash
        bits[place[::-1]] = ((self.values >> np.uint64(7)) & np.uint64(1)).astype(np.uint8)[::-1]
        return np.packbits(bits.reshape(-1, 128), axis=1).view(np.int64)

    def sketches(self) -> tuple[np.ndarray, np.ndarray]:
        """The sketches' values and the set of each."""
        owner = self.owners()
        few = np.arange(len(self.values)) - self.offsets[:-1][owner] < SKETCH
        return self.values[few], owner[few]

    def one(self, i: int) -> np.ndarray:
        return self.values[self.offsets[i]: self.offsets[i + 1]]


def _describe(docs: DataFrame) -> DataFrame:
    """Each document's set size and prints; the last of a batch also lists the batch's frequent hashes."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = Sets(*tb.text_buffer(batch.column(1)))
            a, b = sets.prints()
            values, count = np.unique(sets.sketches()[0], return_counts=True)
            often = count >= max(2, batch.num_rows / (2 * FREQUENT))
            frequent = [None] * (batch.num_rows - 1) + [
                [{"value": v, "n": n} for v, n in zip(values[often].tolist(), count[often].tolist(), strict=True)]]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sets.sizes), pa.array(a), pa.array(b),
                 pa.array(frequent, pa.list_(pa.struct([("value", pa.int64()), ("n", pa.int64())])))],
                names=["doc_id", "n_shingles", "print_a", "print_b", "frequent"])

    return docs.mapInArrow(tidy_batches(describe), "doc_id long, n_shingles long, print_a long, print_b long, "
                                     "frequent array<struct<value: long, n: long>>")


def rare_part(values: np.ndarray, owner: np.ndarray, sizes: np.ndarray, frequent: np.ndarray, often: np.ndarray
              ) -> tuple[np.ndarray, np.ndarray]:
    """The part of each sketch that must hold a value shared with any linked set, rarest values first."""
    rank = np.zeros(len(values), np.int64)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, values), len(frequent) - 1)
        rank = np.where(frequent[at] == values, often[at], 0)
    order = np.lexsort((values, rank, owner))
    values, owner = values[order], owner[order]
    length = np.minimum(sizes, SKETCH)
    shared = np.ceil(LIMIT * length - 1e-9)
    whole = sizes <= LIMIT * SKETCH  # then the partner's sketch is its whole set too
    shared = np.where(whole, shared, np.floor(LIMIT * length - SURENESS * np.sqrt(LIMIT * (1 - LIMIT) * length)))
    first = np.cumsum(length) - length
    keep = np.arange(len(values)) - first[owner] < (length - shared + 1)[owner]
    return values[keep], owner[keep]


def in_parts(values: np.ndarray, owner: np.ndarray, prints: np.ndarray, frequent: np.ndarray, often: np.ndarray
             ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entries dealt over the pairs of parts of their lists: any two of a list meet in one pair at least."""
    parts = np.ones(len(values), np.int64)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, values), len(frequent) - 1)
        parts = np.where(frequent[at] == values, -(-often[at] // LIST_ROWS), 1)
    own = (prints.view(np.uint64)[owner] % parts.astype(np.uint64)).astype(np.int64)
    row = np.repeat(np.arange(len(values)), parts)
    other = np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)
    return values[row], owner[row], np.minimum(own[row], other) * parts[row] + np.maximum(own[row], other)


def _lists(docs: DataFrame, frequent: np.ndarray, often: np.ndarray) -> DataFrame:
    """The inverted lists' entries; of equal sets in a batch only the smallest document's."""
    sent = docs.sparkSession.sparkContext.broadcast((frequent, often))

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.take(pa.compute.sort_indices(batch.column(0)))
            sets = Sets(*tb.text_buffer(batch.column(1)))
            a, b = sets.prints()
            _, first = np.unique(np.stack([a, b], 1), axis=0, return_index=True)
            once = np.zeros(len(a), bool)
            once[first] = True
            values, owner = rare_part(*sets.sketches(), sets.sizes, *sent.value)
            keep = once[owner]
            values, owner, part = in_parts(values[keep], owner[keep], a, *sent.value)
            digest = sets.digests()
            yield pa.RecordBatch.from_arrays(
                [pa.array(values.view(np.int64)), pa.array(part), batch.column(0).take(pa.array(owner)),
                 pa.array(sets.sizes[owner]), pa.array(a[owner]), pa.array(digest[owner, 0]), pa.array(digest[owner, 1])],
                names=["value", "part", "doc_id", "n", "print", "d0", "d1"])

    return docs.mapInArrow(tidy_batches(entries),
                           "value long, part long, doc_id long, n long, print long, d0 long, d1 long")


def whole_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Tables of whole groups, many in each, from batches sorted by their first ``keys`` columns."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([*rest, batch]).combine_chunks()
        columns = [table.column(k).to_numpy() for k in range(keys)]
        last = np.flatnonzero(np.any([c != c[-1] for c in columns], axis=0))
        cut = int(last[-1]) + 1 if len(last) else 0
        if cut:
            yield table.slice(0, cut)
        rest = table.slice(cut).combine_chunks().to_batches()
    if rest:
        yield pa.Table.from_batches(rest)


def _close(n: np.ndarray, digests: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Whether the sets i and j may be linked, by their sizes and digests."""
    small, large = np.minimum(n[i], n[j]), np.maximum(n[i], n[j])
    used = np.minimum(128, small / LIMIT)
    most = used * (1 - LIMIT) / 2 + SURENESS * np.sqrt(used * 0.11) + 1
    return (small >= LIMIT * large) & (np.bitwise_count(digests[i] ^ digests[j]).sum(-1) <= most)


def _cluster_links(entries: DataFrame) -> DataFrame:
    """Links (a, b) that join all documents which one inverted list shows to be close."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, 2):
            value, part, doc, n, mark, d0, d1 = (c.to_numpy() for c in table.columns)
            first = np.append(True, (value[1:] != value[:-1]) | (part[1:] != part[:-1]))
            new = first | np.append(True, mark[1:] != mark[:-1])
            first, doc, n, digests = first[new], doc[new], n[new], np.stack([d0[new], d1[new]], 1).view(np.uint64)
            edge = np.append(np.flatnonzero(first), len(doc))
            size = np.diff(edge)
            found = []
            two = edge[:-1][size == 2]
            two = two[_close(n, digests, two, two + 1)]
            found.append(np.stack([doc[two], doc[two + 1]], 1))
            for start, rows in zip(edge[:-1][size > 2].tolist(), size[size > 2].tolist(), strict=True):
                left = np.arange(start, start + rows)
                while len(left) > 1:  # take out one cluster after the other
                    hub, left, queue = left[0], left[1:], [left[0]]
                    while queue and len(left):
                        near = _close(n, digests, left, np.full(len(left), queue.pop()))
                        if near.any():
                            queue += left[near].tolist()
                            found.append(np.stack([np.full(near.sum(), doc[hub]), doc[left[near]]], 1))
                            left = left[~near]
            pairs = np.unique(np.sort(np.concatenate(found), axis=1), axis=0)
            if len(pairs):
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    return (entries.repartition("value", "part").sortWithinPartitions("value", "part", "print", "doc_id")
            .mapInArrow(tidy_batches(link), "a long, b long").distinct())


def confirmed(sets: Sets, left: np.ndarray, right: np.ndarray) -> Iterator[tuple[int, int]]:
    """Linked pairs of a set in ``left`` and one in ``right`` that join all sets linked between the two."""
    group = np.arange(len(sets.sizes))
    sketch = [sets.one(i)[:SKETCH] for i in range(len(sets.sizes))]
    table = np.full((len(right), SKETCH), np.uint64(2 ** 64 - 1))
    for row, j in enumerate(right):
        table[row, : len(sketch[j])] = sketch[j]
    flat = table.ravel()
    order = np.argsort(flat, kind="stable")
    values, rows = flat[order], order // SKETCH
    whole = np.where(sets.sizes <= SKETCH, np.uint64(2 ** 63), np.array([s[-1] if len(s) else 0 for s in sketch], np.uint64))
    for i in left:
        low, high = np.searchsorted(values, sketch[i]), np.searchsorted(values, sketch[i], "right")
        number = high - low
        at = np.repeat(low, number) + np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
        shared = np.bincount(rows[at], minlength=len(right))
        near = np.flatnonzero(shared * 3 >= min(len(sketch[i]), SKETCH) * LIMIT)
        near = near[right[near] != i]
        # both sketches are complete up to the smaller of their ends
        end = np.minimum(whole[right[near]], whole[i])
        union = (np.searchsorted(sketch[i], end, "right") + (table[near] <= end[:, None]).sum(1) - shared[near])
        about = shared[near] / np.maximum(union, 1)
        may = about >= LIMIT - SURENESS * np.sqrt(LIMIT * (1 - LIMIT) / np.maximum(union, 1))
        near = right[near[may][np.argsort(-about[may], kind="stable")]]
        while len(near := near[group[near] != group[i]]):
            j, near = near[0], near[1:]
            both = len(np.intersect1d(sets.one(i), sets.one(j), assume_unique=True))
            if 100 * both >= PERCENT * (sets.sizes[i] + sets.sizes[j] - both):
                group[group == group[j]] = group[i]
                yield int(i), int(j)


def _confirmed_links(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Links (a, b) confirmed on the full sets of the documents in ``clusters(node, component)``."""
    count = clusters.groupBy("component").agg(F.count("*").alias("n"))
    blocks = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    placed = (clusters.join(count, "component").withColumn("blocks", blocks)
              .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
              .select("component", "node", "own", "blocks"))
    texts = docs.select(F.col("doc_id").alias("node"), "text")
    if clusters.count() <= SENT_IDS:
        texts = texts.join(F.broadcast(clusters.select("node")), "node", "left_semi")
    texts = placed.join(texts, "node").dropDuplicates(["node"]).select(
        "component", "own", "node", "text", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    texts = texts.select("component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                         "own", "node", "text")

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, 3):
            component, low, high, own, node = (table.column(k).to_numpy() for k in range(5))
            text = table.column(5)
            new = (component[1:] != component[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])
            edge = [0, *(np.flatnonzero(new) + 1).tolist(), table.num_rows]
            pairs = []
            for start, end in zip(edge[:-1], edge[1:], strict=True):
                sets = Sets(*tb.text_buffer(text.slice(start, end - start)))
                mine = own[start:end]
                pairs += [(node[start + i], node[start + j]) for i, j in confirmed(
                    sets, np.flatnonzero(mine == low[start]), np.flatnonzero(mine == high[start]))]
            if pairs:
                a, b = np.array(pairs).T
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return (texts.repartition("component", "low", "high").sortWithinPartitions("component", "low", "high", "node")
            .mapInArrow(tidy_batches(confirm), "a long, b long"))


def group_near_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (the group's smallest doc_id) and whether it is that one."""
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    known = _describe(docs).checkpoint()
    with_words = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    rows = known.count()
    # at most FREQUENT * SKETCH values are that frequent
    frequent = sorted(known.select(F.explode("frequent").alias("f")).groupBy("f.value").agg(F.sum("f.n").alias("n"))
                      .where(F.col("n") >= max(2, rows / FREQUENT)).collect())
    entries = _lists(docs.where("doc_id IS NOT NULL"), np.array([r[0] for r in frequent], np.uint64),
                     np.array([r[1] for r in frequent], np.int64))
    clusters = components(_cluster_links(entries))
    groups = components(_confirmed_links(docs, clusters)).withColumnRenamed("node", "first")
    sets = known.where(with_words).groupBy("print_a", "print_b").agg(F.min("doc_id").alias("first"))
    sets = sets.join(groups, "first", "left").select(
        "print_a", "print_b", F.coalesce("component", "first").alias("component"))
    own = known.where(with_words).join(sets, ["print_a", "print_b"]).select("doc_id", "n_shingles", "component")
    rest = known.where(~with_words).select("doc_id", "n_shingles", F.col("doc_id").alias("component"))
    return own.unionAll(rest).select("doc_id", "n_shingles", F.col("component").alias("component_id"),
                                     F.col("doc_id").eqNullSafe(F.col("component")).alias("kept"))


def drop_near_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with one document of each group."""
    name = free_name(docs, "dropped")
    dropped = group_near_copies(docs, text, doc_id).where("NOT kept").select(F.col("doc_id").alias(name))
    return docs.join(dropped, F.col(doc_id) == F.col(name), "left_anti")
