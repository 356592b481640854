"""Remove text that already stands in an earlier document.

Texts are UTF-8 bytes. A byte is removed if a string of ``SPAN`` bytes covering it also starts in a document
with a smaller id. All strings are judged on the texts as given, and every one of them counts.

Sorting every suffix of a corpus would move each text fifty times over, so only suffixes that may repeat
are sorted:

1. Every string of ``SPAN`` bytes has an anchor, the ``ANCHOR``-byte string in it with the least hash.
   Equal strings have equal anchors. Neighbouring strings mostly share theirs and form one stretch of text.
   The anchors' hashes are compared across the corpus; those of one document alone are done with.
2. Stretches with a shared anchor meet in one task and are sorted as suffixes: a mergesort whose
   comparisons find the common extension of two suffixes by binary search over prefix polynomial hashes.
   Equal neighbours are confirmed byte by byte, and all but the earliest document's are covered.
3. What is left are stretches that differ at the edges of a repeated passage. Their strings of ``SPAN``
   bytes are sorted in the same way.

Texts travel in compressed packs of whole rows, which keep all columns. Within a pack equal stretches are
sent once, so a passage shared by many documents costs little. Null text stays null and covers nothing; rows
without an id come after all others; rows of one id don't cover each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from legacyshift.llm import textbytes as tb
from legacyshift.llm.frames import free_name
from legacyshift.llm.memory import tidy_batches, tidy_groups
from legacyshift.llm.near_copies import whole_groups
from legacyshift.session import checkpoint_root

SPAN, ANCHOR = 50, 24
#: Anchors in a string, and the most strings in one stretch.
PLACES = SPAN - ANCHOR + 1
PACK_BYTES = 8 << 20
#: Text whose anchors meet in one task.
BUCKET_BYTES = 48 << 20
#: Strings compared byte by byte in one go.
COMPARED = 20_000
LAST = np.iinfo(np.int64).max
STRETCH = np.dtype([("hash", "u8"), ("doc", "i8"), ("row", "i4"), ("at", "i4"), ("strings", "i4")])
SENT = ("doc", "row", "at", "strings")
#: Compression of texts on their way between tasks.
LEVEL = 5
RANGE = np.dtype([("row", "i4"), ("start", "i4"), ("end", "i4")])


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    n, done = len(values) - width + 1, 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[:n], values[width - done: width - done + n])


def stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(anchor hash, text, first byte in the text, number of strings) of each stretch with one anchor."""
    found = []
    for i, j in tb.slices(offsets):
        base = offsets[i]
        part, bounds = data[base: offsets[j]], offsets[i: j + 1] - base
        if len(part) < SPAN:
            continue
        prefix = tb.prefix_hash(part)
        hashes = (prefix[ANCHOR:] - prefix[:-ANCHOR]) * tb.powers(tb.BASE, len(part) - ANCHOR + 1)
        least = rolling_min(hashes, PLACES)
        count = np.maximum(np.diff(bounds) - SPAN + 1, 0)
        change = np.append(True, least[1:] != least[:-1])
        change[bounds[:-1][count > 0]] = True
        inside = np.zeros(len(least) + 1, np.int8)
        np.add.at(inside, bounds[:-1][count > 0], 1)
        np.add.at(inside, (bounds[:-1] + count)[count > 0], -1)
        valid = np.cumsum(inside[:-1]) > 0
        first = np.flatnonzero(change & valid)
        stop = np.append(np.flatnonzero(change | ~valid), len(least))
        strings = stop[np.searchsorted(stop, first, "right")] - first
        # repetitive text can have one anchor hash for long; it is cut into pieces
        pieces = -(-strings // PLACES)
        number = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        strings = np.minimum(np.repeat(strings, pieces) - number * PLACES, PLACES)
        first = np.repeat(first, pieces) + number * PLACES
        text = np.searchsorted(bounds, first, "right") - 1
        found.append((least[first], text + i, first - bounds[text], strings))
    if not found:
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(3))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def gather(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """``data[start:start + length]`` of every range, one after the other."""
    return data[np.arange(length.sum()) + np.repeat(start - np.cumsum(length) + length, length)]


def write_items(items: np.ndarray) -> bytes:
    """The stretches' places, field by field; hashes can be found again from the text."""
    return b"".join(items[field].tobytes() for field in SENT)


def read_items(body: bytes, data: np.ndarray) -> np.ndarray:
    """Stretches from their places and their text."""
    items, at = np.zeros(len(body) // sum(STRETCH[f].itemsize for f in SENT), STRETCH), 0
    for field in SENT:
        items[field] = np.frombuffer(body, STRETCH[field], len(items), at)
        at += len(items) * STRETCH[field].itemsize
    length = items["strings"].astype(np.int64) + SPAN - 1
    edge = np.append(0, np.cumsum(length))
    for i, j in tb.slices(edge):
        part = tb.prefix_hash(data[edge[i]: edge[j]])
        hashes = np.full(len(part) - 1, np.iinfo(np.uint64).max)
        hashes[: 1 - ANCHOR] = (part[ANCHOR:] - part[:-ANCHOR]) * tb.powers(tb.BASE, len(part) - ANCHOR)
        for back in range(1, ANCHOR):  # strings that run into the next stretch
            hashes[edge[i + 1: j + 1] - edge[i] - back] = np.iinfo(np.uint64).max
        items["hash"][i:j] = np.minimum.reduceat(hashes, edge[i:j] - edge[i])
    return items


class Suffixes:
    """Sorts suffixes of one buffer, each compared up to a length of its own."""

    def __init__(self, data: np.ndarray):
        self.data, self.prefix = data, tb.prefix_hash(data)
        self.power = tb.powers(tb.BASE, len(data) + 1)

    def same(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the strings at ``a`` and ``b`` have equal hashes."""
        return ((self.prefix[a + length] - self.prefix[a]) * self.power[a]
                == (self.prefix[b + length] - self.prefix[b]) * self.power[b])

    def compare(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """-1, 0 or 1 as the string at ``a`` sorts before, with or after that at ``b``."""
        out = np.zeros(len(a), np.int8)
        differ = np.flatnonzero(~self.same(a, b, length))
        a, b, length = a[differ], b[differ], length[differ]
        common = np.zeros(len(a), np.int64)
        step = 64
        while step:
            fits = common + step < length
            more = fits & self.same(a + common, b + common, np.where(fits, step, 0))
            common += np.where(more, step, 0)
            step //= 2
        out[differ] = np.where(self.data[a + common] < self.data[b + common], -1, 1)
        return out

    def classes(self, start: np.ndarray, length: np.ndarray, group: np.ndarray) -> np.ndarray:
        """A number for each suffix, the same for equal strings of one group.

        Suffixes of a group have one length. Runs of each group are merged two by two: a suffix moves to
        its place in its own run plus the number of smaller ones in the other, found by binary search.
        """
        order = np.argsort(group, kind="stable")
        start, length, group = start[order], length[order], group[order]
        edge = np.append(np.flatnonzero(np.append(True, group[1:] != group[:-1])), len(group)) if len(group) else np.zeros(1, int)
        size = np.diff(edge)
        base, total = np.repeat(edge[:-1], size), np.repeat(size, size)
        width = 1
        while len(size) and width < size.max():
            mine = np.flatnonzero(total > width)
            place = mine - base[mine]
            run = place // width
            low = np.minimum((run ^ 1) * width, total[mine])
            high = np.minimum(low + width, total[mine])
            first, right = low.copy(), run & 1
            for _ in range(width.bit_length()):
                open_ = np.flatnonzero(low < high)
                middle = (low[open_] + high[open_]) // 2
                me = mine[open_]
                sign = self.compare(start[base[me] + middle], start[me], length[me])
                before = sign < right[open_]
                low[open_] = np.where(before, middle + 1, low[open_])
                high[open_] = np.where(before, high[open_], middle)
            to = base[mine] + (run & ~1) * width + (place - run * width) + low - first
            for column in (start, order):
                column[to] = column[mine].copy()
            width *= 2
        new = np.append(True, group[1:] != group[:-1]) if len(group) else np.zeros(0, bool)
        next_ = np.flatnonzero(~new)
        equal = self.same(start[next_ - 1], start[next_], length[next_])
        new[next_[~equal]] = True
        near = next_[equal]
        # strings overlap, so together they are far longer than the buffer; some are compared at a time
        for i in range(0, len(near), COMPARED):
            some = near[i: i + COMPARED]
            wrong = np.flatnonzero(gather(self.data, start[some - 1], length[some]) != gather(self.data, start[some], length[some]))
            # a hash collision: these strings differ
            new[some[np.searchsorted(np.cumsum(length[some]), wrong, "right")]] = True
        out = np.empty(len(order), np.int64)
        out[order] = np.cumsum(new)
        return out


def first_of(classes: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """The smallest document in each member's class."""
    least = np.full(classes.max(initial=0) + 1, LAST)
    np.minimum.at(least, classes, doc)
    return least[classes]


def covered_strings(data: np.ndarray, items: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(stretch, first string, number of strings) that an earlier document holds too.

    ``data`` has the bytes of the stretches in ``items``, one after the other.
    """
    length = items["strings"].astype(np.int64) + SPAN - 1
    start = np.cumsum(length) - length
    order = np.argsort(items["hash"], kind="stable")
    hashes = items["hash"][order]
    edge = np.append(np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])), len(hashes))
    bounds = np.append(0, np.cumsum(length[order]))[edge]
    for i, j in tb.slices(bounds):
        me = order[edge[i]: edge[j]]
        size = length[me]
        suffixes = Suffixes(gather(data, start[me], size))
        at, doc = np.cumsum(size) - size, items["doc"][me]
        _, anchor = np.unique(items["hash"][me], return_inverse=True)
        whole = suffixes.classes(at, size, anchor * 128 + size)
        later = doc > first_of(whole, doc)
        yield me[later], np.zeros(later.sum(), np.int64), size[later] - SPAN + 1
        # one stretch of each class is left; its strings may stand in other stretches of the anchor
        left = np.flatnonzero(~later)
        kinds = np.unique(np.stack([anchor[left], whole[left]], 1), axis=0)[:, 0]
        left = left[np.bincount(kinds, minlength=anchor.max() + 1)[anchor[left]] > 1]
        count = size[left] - SPAN + 1
        owner = np.repeat(left, count)
        string = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        place = at[owner] + string
        value = (suffixes.prefix[place + SPAN] - suffixes.prefix[place]) * suffixes.power[place]
        _, number, times = np.unique(value, return_inverse=True, return_counts=True)
        twice = times[number] > 1
        owner, string, place = owner[twice], string[twice], place[twice]
        if len(owner):
            same = suffixes.classes(place, np.full(len(place), SPAN), anchor[owner])
            later = doc[owner] > first_of(same, doc[owner])
            yield me[owner[later]], string[later], np.ones(later.sum(), np.int64)


def join_ranges(ranges: np.ndarray) -> np.ndarray:
    """The ranges in order, those that overlap or touch made one."""
    ranges = ranges[np.lexsort((ranges["start"], ranges["row"]))]
    if not len(ranges):
        return ranges
    key = ranges["row"].astype(np.int64) << 32
    end = np.maximum.accumulate(key + ranges["end"])
    new = np.append(True, key[1:] + ranges["start"][1:] > end[:-1])
    out = ranges[new]
    out["end"] = end[np.append(np.flatnonzero(new)[1:], len(end)) - 1] & 0xFFFFFFFF
    return out


class Pack:
    """Some rows of the documents with their ids and texts."""

    def __init__(self, body: bytes, text: int, doc_id: int):
        self.batch = pa.ipc.open_stream(body).read_next_batch()
        self.data, self.offsets = tb.text_buffer(self.batch.column(text))
        self.ids = self.batch.column(doc_id).cast(pa.int64()).fill_null(LAST).to_numpy()

    @staticmethod
    def write(batch: pa.RecordBatch) -> bytes:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", LEVEL))) as out:
            out.write_batch(batch.take(pa.array(range(batch.num_rows))))
        return sink.getvalue().to_pybytes()


def _packs(docs: DataFrame, text: str) -> DataFrame:
    at = docs.columns.index(text)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, offsets = tb.text_buffer(batch.column(at))
            for i, j in tb.slices(offsets, PACK_BYTES):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(offsets[j] - offsets[i])]), pa.array([Pack.write(batch.slice(i, j - i))], pa.binary())],
                    names=["size", "body"])

    return docs.mapInArrow(tidy_batches(pack), "size long, body binary").select(
        F.monotonically_increasing_id().alias("pack"), "size", "body").checkpoint()


def _buckets(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes & np.uint64(0xFFFFFF)) % np.uint64(buckets)).astype(np.int64)


def _own_anchors(pack: Pack, buckets: int) -> tuple[tuple, np.ndarray, np.ndarray, np.ndarray]:
    """The pack's stretches, its distinct anchor hashes by bucket and value, and where each bucket begins."""
    found = stretches(pack.data, pack.offsets)
    hashes, inverse = np.unique(found[0], return_inverse=True)
    bucket = _buckets(hashes, buckets)
    order = np.argsort(bucket, kind="stable")
    number = np.empty(len(order), np.int64)
    number[order] = np.arange(len(order))
    return found, hashes[order], np.searchsorted(bucket[order], np.arange(buckets + 1)), number[inverse]


def _shared_anchors(packs: DataFrame, buckets: int, text: int, doc_id: int) -> DataFrame:
    """(pack, bucket, bits): which of a pack's anchor hashes stand in several documents."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, body in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                pack = Pack(body.as_py(), text, doc_id)
                found, hashes, edge, number = _own_anchors(pack, buckets)
                low, high = np.full(len(hashes), LAST), np.full(len(hashes), -LAST)
                np.minimum.at(low, number, pack.ids[found[1]])
                np.maximum.at(high, number, pack.ids[found[1]])
                top = hashes.view(np.uint8).reshape(-1, 8)[:, 3:]
                used = np.flatnonzero(np.diff(edge))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(used), pa.array(np.full(len(used), key)),
                     pa.array([top[edge[b]: edge[b + 1]].tobytes() for b in used], pa.binary()),
                     pa.array([np.packbits((low != high)[edge[b]: edge[b + 1]]).tobytes() for b in used], pa.binary())],
                    names=["bucket", "pack", "hashes", "many"])

    def compare(table: pa.Table) -> pa.Table:
        parts = []
        for value in table["hashes"]:
            raw = np.frombuffer(value.as_buffer(), np.uint8).reshape(-1, 5)
            wide = np.zeros((len(raw), 8), np.uint8)
            wide[:, :5] = raw
            parts.append(wide.view(np.uint64)[:, 0])
        size = [len(p) for p in parts]
        many = np.concatenate([np.unpackbits(np.frombuffer(m.as_buffer(), np.uint8), count=n)
                               for m, n in zip(table["many"], size, strict=True)])
        _, number, times = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
        shared = (times > 1) | (np.bincount(number, many) > 0)
        bits = np.split(shared[number], np.cumsum(size)[:-1])
        return pa.table({"pack": table["pack"], "bucket": table["bucket"],
                         "bits": pa.array([np.packbits(b).tobytes() for b in bits], pa.binary())})

    return (packs.select("pack", "body").mapInArrow(tidy_batches(send), "bucket long, pack long, hashes binary, many binary")
            .groupBy("bucket").applyInArrow(tidy_groups(compare), "pack long, bucket long, bits binary"))


def _by_pack(packs: DataFrame, more: DataFrame) -> DataFrame:
    """The rows (pack, bucket, body) of both, those of a pack together with its text first."""
    rows = packs.select("pack", F.lit(-1).cast("long").alias("bucket"), "body").unionAll(more)
    return rows.repartition("pack").sortWithinPartitions("pack", "bucket")


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[int], list[bytes]]]:
    """Each pack with the numbers and bodies of its rows."""
    for table in whole_groups(batches, 1):
        keys = table.column(0).to_numpy()
        edge = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for i, j in zip(edge[:-1], edge[1:], strict=True):
            yield int(keys[i]), table.column(1)[i:j].to_pylist(), [x.as_py() for x in table.column(2)[i:j]]


def _covered(packs: DataFrame, shared: DataFrame, buckets: int, text: int, doc_id: int) -> DataFrame:
    """(pack, bucket, ranges): the bytes to remove in each pack."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=LEVEL)
        for key, numbers, bodies in _groups(batches):
            pack = Pack(bodies[0], text, doc_id)
            (_, row, at, strings), hashes, edge, number = _own_anchors(pack, buckets)
            is_shared = np.zeros(len(hashes), bool)
            for b, bits in zip(numbers[1:], bodies[1:], strict=True):
                n = edge[b + 1] - edge[b]
                is_shared[edge[b]: edge[b + 1]] = np.unpackbits(np.frombuffer(bits, np.uint8), count=n)
            me = np.flatnonzero(is_shared[number])
            items = np.zeros(len(me), STRETCH)
            for name, value in (("hash", hashes[number[me]]), ("doc", pack.ids[row[me]]), ("row", row[me]),
                                ("at", at[me]), ("strings", strings[me])):
                items[name] = value
            start, length = pack.offsets[row[me]] + at[me], strings[me] + SPAN - 1
            # stretches that an earlier document of the pack holds too are settled here
            done = np.zeros(len(me), bool)
            prefix_order = np.argsort(items["hash"], kind="stable")
            for part in np.array_split(prefix_order, max(1, len(me) // COMPARED)):
                done[part] = _repeated_in_pack(pack.data, start[part], length[part], items[part])
            ranges = np.zeros(done.sum(), RANGE)
            ranges["row"], ranges["start"] = items["row"][done], items["at"][done]
            ranges["end"] = ranges["start"] + length[done]
            items, start, length = items[~done], start[~done], length[~done]
            bucket = _buckets(items["hash"], buckets)
            yield pa.RecordBatch.from_arrays(
                [pa.array([key % buckets]), pa.array([key]), pa.array([None], pa.binary()),
                 pa.array([join_ranges(ranges).tobytes()], pa.binary())], names=["bucket", "pack", "items", "body"])
            order = np.argsort(bucket, kind="stable")
            for mine in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
                if len(mine):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([int(bucket[mine[0]])]), pa.array([key]), pa.array([squeeze.compress(write_items(items[mine]))], pa.binary()),
                         pa.array([squeeze.compress(gather(pack.data, start[mine], length[mine]).tobytes())], pa.binary())],
                        names=["bucket", "pack", "items", "body"])

    def cover(table: pa.Table) -> pa.Table:
        out, items, texts, owner = [], [], [], []
        open_ = zstandard.ZstdDecompressor()
        for key, item, body in zip(table["pack"].to_pylist(), table["items"], table["body"], strict=True):
            if not item.is_valid:
                out.append((key, body.as_py()))
                continue
            texts.append(np.frombuffer(open_.decompress(body.as_buffer()), np.uint8))
            items.append(read_items(open_.decompress(item.as_buffer()), texts[-1]))
            owner.append(np.full(len(items[-1]), key))
        if items:
            items, owner, data = np.concatenate(items), np.concatenate(owner), np.concatenate(texts)
            texts.clear()
            found = list(covered_strings(data, items))
            who, first, count = (np.concatenate(x) for x in zip(*found, strict=True))
            ranges = np.zeros(len(who), RANGE)
            ranges["row"], ranges["start"] = items["row"][who], items["at"][who] + first
            ranges["end"] = ranges["start"] + count + SPAN - 1
            order = np.argsort(owner[who], kind="stable")
            for mine in np.split(order, np.flatnonzero(np.diff(owner[who][order])) + 1):
                if len(mine):
                    out.append((int(owner[who[mine[0]]]), join_ranges(ranges[mine]).tobytes()))
        return pa.table({"pack": pa.array([k for k, _ in out], pa.int64()),
                         "bucket": pa.array(np.zeros(len(out), np.int64)),
                         "body": pa.array([b for _, b in out], pa.binary())})

    return (_by_pack(packs, shared).mapInArrow(tidy_batches(send), "bucket long, pack long, items binary, body binary")
            .groupBy("bucket").applyInArrow(tidy_groups(cover), "pack long, bucket long, body binary"))


def _repeated_in_pack(data: np.ndarray, start: np.ndarray, length: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Whether each stretch stands in an earlier document among these; ``items`` are in order of their hash."""
    if not len(items):
        return np.zeros(0, bool)
    suffixes = Suffixes(gather(data, start, length))
    anchor = np.cumsum(np.append(True, items["hash"][1:] != items["hash"][:-1]))
    same = suffixes.classes(np.cumsum(length) - length, length, anchor * 128 + length)
    return items["doc"] > first_of(same, items["doc"])


def remove_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with the remaining bytes of each text, and the names of four further columns.

    The columns hold ``kept`` (binary, null for null text), ``n_bytes``, ``n_removed`` and ``n_spans``;
    their names differ from these where ``docs`` has such a column.
    """
    checkpoint_root(docs.sparkSession)
    names = {c: free_name(docs, c) for c in ("kept", "n_bytes", "n_removed", "n_spans")}
    at, own = docs.columns.index(text), docs.columns.index(doc_id)
    packs = _packs(docs, text)
    buckets = int(-(-(packs.agg(F.sum("size")).first()[0] or 1) // BUCKET_BYTES)) + 3
    ranges = _covered(packs, _shared_anchors(packs, buckets, at, own), buckets, at, own)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, bodies in _groups(batches):
            pack = Pack(bodies[0], at, own)
            gone = join_ranges(np.concatenate([np.frombuffer(b, RANGE) for b in bodies[1:]] or [np.zeros(0, RANGE)]))
            begin = pack.offsets[gone["row"]]
            change = np.zeros(len(pack.data) + 1, np.int8)
            np.add.at(change, begin + gone["start"], 1)
            np.add.at(change, begin + gone["end"], -1)
            stay = np.cumsum(change[:-1], dtype=np.int8) == 0
            left = pack.data[stay]
            size = np.diff(pack.offsets)
            removed = np.bincount(gone["row"], gone["end"] - gone["start"], len(size)).astype(np.int64)
            ends = np.append(0, np.cumsum(size - removed))
            kept = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(size), [None, pa.py_buffer(ends), pa.py_buffer(left)]).cast(pa.binary())
            kept = pa.compute.if_else(pack.batch.column(at).is_valid(), kept, pa.scalar(None, pa.binary()))
            yield pa.RecordBatch.from_arrays(
                [*pack.batch.columns, kept, pa.array(size), pa.array(removed),
                 pa.array(np.bincount(gone["row"], minlength=len(size)))],
                names=[*pack.batch.schema.names, *names.values()])

    schema = T.StructType([*docs.schema.fields, T.StructField(names["kept"], T.BinaryType()),
                           *(T.StructField(names[c], T.LongType()) for c in ("n_bytes", "n_removed", "n_spans"))])
    return _by_pack(packs, ranges).mapInArrow(tidy_batches(cut), schema), names


def repeats_report(docs: DataFrame) -> DataFrame:
    """Per document: its bytes, those removed, the runs they form, and a digest of the rest."""
    cut, _ = remove_repeats(docs.select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans",
                      F.sha2(F.coalesce("kept", F.lit(b"")), 256).alias("kept_sha256"))


def without_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with repeated text cut out; documents of which nothing is left are dropped.

    Characters that a cut splits go with it, and so do replacement characters in texts that are cut.
    """
    cut, names = remove_repeats(docs, text, doc_id)
    clean = F.replace(F.make_valid_utf8(F.col(names["kept"]).cast("string")), F.lit("\ufffd"), F.lit(""))
    return cut.where((F.col(names["n_removed"]) == 0) | (F.col(names["n_removed"]) < F.col(names["n_bytes"]))).select(
        *[F.when(F.col(names["n_removed"]) == 0, F.col(text)).otherwise(clean).alias(text) if c == text else F.col(c)
          for c in docs.columns])
