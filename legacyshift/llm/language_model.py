"""Score texts with a hidden Markov model of the corpus's words.

A text is a sequence of lower-cased words (A-Z only) between white space and one end mark. Hidden states
follow each other, and each emits words. Every word of the training texts has a chance of its own in each
state, so what is learned grows with the corpus. Words never seen in training are one event, with the share
of words seen once as its chance in every state.

Baum-Welch training starts on the driver from a sample of about ``START_TOKENS`` tokens, to tell the states
apart. There, words making up at least one in ``FREQUENT`` tokens are classes of their own, and all others
share ``ENDINGS`` classes by their last three bytes. Then, in each of ``ROUNDS`` passes, the expected counts of
every word in each state are added up over all training texts, and make the next model. In training, texts
are cut into sequences of ``SEQUENCE`` words. Scoring runs the scaled forward recursion over each whole text,
which gives its exact likelihood.

Words are known by a 64-bit hash. They are kept in packs of texts, each with its own vocabulary; corpus counts
are added up by hash and sent back to the packs, so no task or driver holds the vocabulary. Null text is an
empty one: just the end mark. Without training texts every word is unseen.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legacyshift.llm import textbytes as tb
from legacyshift.llm.repeated_text import _by_pack, _groups
from legacyshift.session import checkpoint_root

STATES, ROUNDS = 8, 3
FREQUENT, ENDINGS = 8_192, 2_048
CLASSES = FREQUENT + ENDINGS
SEQUENCE = 256
START_TOKENS, START_ROUNDS = 400_000, 30
#: Weight of the corpus's own class shares in every state.
SHARED = 0.05
PACK_BYTES = 12 << 20
BUCKET_BYTES = 96 << 20
END = np.uint64(1)


def dump(**arrays: np.ndarray) -> bytes:
    """Named arrays as compressed bytes."""
    out = io.BytesIO()
    np.savez(out, **arrays)
    return zstandard.ZstdCompressor(level=1).compress(out.getvalue())


def load(body: bytes) -> dict[str, np.ndarray]:
    with np.load(io.BytesIO(zstandard.ZstdDecompressor().decompress(body))) as arrays:
        return dict(arrays)


def encode(data: np.ndarray, offsets: np.ndarray, train: np.ndarray) -> dict[str, np.ndarray]:
    """The texts as numbers of words in a vocabulary of their own, most frequent first."""
    hashes, endings, sizes = [], [], []
    for i, j in tb.slices(offsets):
        part = tb.LOWER[data[offsets[i]: offsets[j]]]
        starts, ends, first = tb.find_words(part, offsets[i: j + 1] - offsets[i], tb.NOT_SPACE)
        prefix = tb.prefix_hash(part)
        after = first[1:]
        hashes.append(np.insert(np.maximum(tb.mix(tb.range_hash(prefix, starts, ends)), END + np.uint64(1)), after, END))
        tail = tb.mix(tb.range_hash(prefix, np.maximum(starts, ends - 3), ends)) % np.uint64(ENDINGS)
        endings.append(np.insert(tail.astype(np.uint16), after, np.uint16(0)))
        sizes.append(np.diff(first) + 1)
    hashes, endings, sizes = np.concatenate(hashes), np.concatenate(endings), np.concatenate(sizes)
    words, at, token, count = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    order = np.argsort(-count, kind="stable")
    place = np.empty(len(order), np.int32)
    place[order] = np.arange(len(order))
    token = place[token]
    seen = np.bincount(token[np.repeat(train, sizes)], minlength=len(words))
    return {"token": token, "size": sizes, "word": words[order], "ending": endings[at][order], "seen": seen.astype(np.int32),
            "train": train}


def word_classes(word: np.ndarray, ending: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Each word's class; ``frequent`` has the sorted hashes of words that are classes of their own."""
    out = FREQUENT + ending.astype(np.int32)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, word), len(frequent) - 1)
        out = np.where(frequent[at] == word, at.astype(np.int32), out)
    return out


class Model:
    """Start, transition and emission chances of the states."""

    def __init__(self, share: np.ndarray, seed: int = 9):
        rng = np.random.default_rng(seed)
        self.share = share
        # the first row starts a text, the second a sequence within one
        self.start = np.full((2, STATES), 1 / STATES)
        self.move = np.full((STATES, STATES), 0.1 / (STATES - 1)) + np.eye(STATES) * (0.9 - 0.1 / (STATES - 1))
        noise = rng.gamma(1.0, 1.0, (len(share), STATES)) * share[:, None]
        self.emit = self._mixed(noise)

    def _mixed(self, count: np.ndarray) -> np.ndarray:
        total = np.maximum(count.sum(0), 1e-12)
        return (1 - SHARED) * count / total + SHARED * self.share[:, None]

    def update(self, start: np.ndarray, move: np.ndarray, emit: np.ndarray) -> None:
        self.follow(start, move)
        self.emit = self._mixed(emit.astype(float))

    def follow(self, start: np.ndarray, move: np.ndarray) -> None:
        self.start = (start + 0.1) / (start + 0.1).sum(1, keepdims=True)
        self.move = (move + 0.1) / (move + 0.1).sum(1, keepdims=True)

    def expect(self, classes: np.ndarray, sizes: np.ndarray, counts: list[np.ndarray]) -> None:
        """Add the expected starts, moves and emissions of some texts to ``counts``."""
        pieces = -(-sizes // SEQUENCE)
        number = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        begin = np.repeat(np.cumsum(sizes) - sizes, pieces) + number * SEQUENCE
        length = np.minimum(np.repeat(sizes, pieces) - number * SEQUENCE, SEQUENCE)
        order = np.argsort(-length, kind="stable")
        for i in range(0, len(order), 1024):
            me = order[i: i + 1024]
            self._expect(classes, begin[me], length[me], (number[me] > 0).astype(int), counts)

    def _expect(self, classes: np.ndarray, begin: np.ndarray, length: np.ndarray, inner: np.ndarray,
                counts: list[np.ndarray]) -> None:
        emit, move = self.emit.astype(np.float32), self.move.astype(np.float32)
        steps = int(length[0])
        active = np.searchsorted(-length, -np.arange(steps), "left")
        seen, ahead, scale = [], [], []
        for t in range(steps):
            n = active[t]
            now = classes[begin[:n] + t]
            chance = emit[now]
            chance *= ahead[-1][:n] @ move if t else self.start[inner].astype(np.float32)
            total = chance.sum(1, keepdims=True)
            chance /= total
            seen.append(now)
            ahead.append(chance)
            scale.append(total)
        back = np.ones((len(begin), STATES), np.float32)
        moves = np.zeros((STATES, STATES), np.float32)
        for t in range(steps - 1, -1, -1):
            n = active[t]
            after = emit[seen[t]] * back[:n] / scale[t]
            ahead[t] *= back[:n]
            if t:
                moves += _before(ahead, t, n).T @ after
                back[:n] = after @ move.T
        np.add.at(counts[0], inner, ahead[0])
        counts[1] += moves * move
        now, belief = np.concatenate(seen), np.concatenate(ahead)
        for k in range(STATES):
            counts[2][:, k] += np.bincount(now, belief[:, k], len(emit))

    def log_likelihood(self, table: np.ndarray, token: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Log10 of each whole text's chance; ``table`` has each word's chance in every state."""
        order = np.argsort(-sizes, kind="stable")
        length = sizes[order]
        begin = (np.cumsum(sizes) - sizes)[order]
        active = np.searchsorted(-length, -np.arange(length[0] if len(length) else 0), "left")
        total = np.zeros(len(sizes))
        state = np.repeat(self.start[:1], len(sizes), 0)
        for t, n in enumerate(active.tolist()):
            state = state[:n] @ self.move if t else state
            state = state * table[token[begin[:n] + t]]
            scale = state.sum(1)
            state /= scale[:, None]
            total[:n] += np.log10(scale)
        out = np.empty(len(sizes))
        out[order] = total
        return out


def _before(ahead: list[np.ndarray], t: int, n: int) -> np.ndarray:
    return ahead[t - 1][:n]


def new_counts(classes: int) -> list[np.ndarray]:
    return [np.zeros((2, STATES)), np.zeros((STATES, STATES)), np.zeros((classes, STATES))]


def _packs(docs: DataFrame) -> DataFrame:
    """(pack, size, tokens, body) from rows of doc_id, text and whether the text is for training."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = tb.text_buffer(batch.column(1))
            ids = batch.column(0)
            train = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            for i, j in tb.slices(offsets, PACK_BYTES):
                texts = encode(data[offsets[i]: offsets[j]], offsets[i: j + 1] - offsets[i], train[i:j])
                own = ids.slice(i, j - i)
                body = dump(**texts, doc_id=own.fill_null(0).to_numpy(), no_id=own.is_null().to_numpy(zero_copy_only=False))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(offsets[j] - offsets[i])]), pa.array([int(texts["seen"].sum())]), pa.array([body], pa.binary())],
                    names=["size", "tokens", "body"])

    return docs.mapInArrow(pack, "size long, tokens long, body binary").select(
        F.monotonically_increasing_id().alias("pack"), "size", "tokens", "body").checkpoint()


def _count_words(packs: DataFrame, buckets: int, tokens: int) -> DataFrame:
    """(pack, bucket, body): corpus counts of each pack's words; for pack -1, figures of the bucket's words."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, body in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                texts = load(body.as_py())
                order, edge = _by_bucket(texts["word"], buckets)
                for b in np.flatnonzero(np.diff(edge)).tolist():
                    me = order[edge[b]: edge[b + 1]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([b]), pa.array([key]),
                         pa.array([dump(**{k: texts[k][me] for k in ("word", "ending", "seen")})], pa.binary())],
                        names=["bucket", "pack", "body"])

    def add(table: pa.Table) -> pa.Table:
        parts = [load(x.as_py()) for x in table["body"]]
        words, at, number = np.unique(np.concatenate([p["word"] for p in parts]), return_index=True, return_inverse=True)
        count = np.bincount(number, np.concatenate([p["seen"] for p in parts])).astype(np.int64)
        own = count * FREQUENT >= max(tokens, 1)
        ending = np.concatenate([p["ending"] for p in parts])[at]
        figures = dump(words=np.array([(count > 0).sum(), (count == 1).sum()]), frequent=words[own], often=count[own],
                       rest=np.bincount(ending[~own], count[~own], ENDINGS))
        back = np.split(count[number], np.cumsum([len(p["word"]) for p in parts])[:-1])
        return pa.table({"pack": pa.array([*table["pack"].to_pylist(), -1], pa.int64()),
                         "bucket": pa.array([*table["bucket"].to_pylist(), -1], pa.int64()),
                         "body": pa.array([*(dump(count=c) for c in back), figures], pa.binary())})

    return (packs.select("pack", "body").mapInArrow(send, "bucket long, pack long, body binary")
            .groupBy("bucket").applyInArrow(add, "pack long, bucket long, body binary").checkpoint())


def _by_bucket(words: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    bucket = (words % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    return order, np.searchsorted(bucket[order], np.arange(buckets + 1))


def _first_model(packs: DataFrame, frequent: np.ndarray, share: np.ndarray, tokens: int) -> Model:
    """A model trained on the driver on a bounded sample of the training texts, to begin with."""
    part = min(1.0, START_TOKENS / max(tokens, 1))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for body in batch.column(0):
                texts = load(body.as_py())
                chance = tb.mix(texts["doc_id"].astype(np.uint64) + np.uint64(99)) / 2.0 ** 64
                me = np.flatnonzero(texts["train"] & (chance < part))
                begin = np.cumsum(texts["size"]) - texts["size"]
                classes = word_classes(texts["word"], texts["ending"], frequent)
                for i in me.tolist():
                    own = classes[texts["token"][begin[i]: begin[i] + texts["size"][i]]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([int(texts["doc_id"][i])]), pa.array([own.astype(np.int32).tobytes()], pa.binary())],
                        names=["doc_id", "classes"])

    sample, size = [], 0
    for _, value in packs.select("body").mapInArrow(pick, "doc_id long, classes binary").toLocalIterator():
        own = np.frombuffer(value, np.int32)[: 2 * START_TOKENS - size]
        sample.append(own)
        size += len(own)
        if size >= 2 * START_TOKENS:
            break
    model = Model(share)
    for _ in range(START_ROUNDS if sample else 0):
        counts = new_counts(len(share))
        model.expect(np.concatenate(sample), np.array([len(x) for x in sample]), counts)
        model.update(*counts)
    return model


class Words:
    """Corpus figures of a pack's words, from the rows of all buckets."""

    def __init__(self, texts: dict[str, np.ndarray], numbers: list[int], bodies: list[bytes], buckets: int):
        self.order, self.edge = _by_bucket(texts["word"], buckets)
        self.texts = texts
        self.count = np.zeros(len(texts["word"]), np.int64)
        self.state = None
        for b, body in zip(numbers, bodies, strict=True):
            me, part = self.order[self.edge[b]: self.edge[b + 1]], load(body)
            self.count[me] = part["count"]
            if "state" in part:
                self.state = np.zeros((len(self.count), STATES), np.float32) if self.state is None else self.state
                self.state[me] = part["state"]

    def chances(self, model: Model, frequent: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Each word's chance in every state as a multiple of its share of the corpus; 1 for words never seen."""
        if self.state is None:
            classes = word_classes(self.texts["word"], self.texts["ending"], frequent)
            out = model.emit[classes] / np.maximum(model.share[classes], 1e-300)[:, None]
        else:
            out = (1 - SHARED) * self.state * weight + SHARED
        return np.where(self.count[:, None] > 0, out, 1.0)


def _train(packs: DataFrame, counts: DataFrame, buckets: int, frequent: np.ndarray, model: Model, weight: np.ndarray,
           tokens: int) -> tuple[DataFrame, np.ndarray]:
    """One Baum-Welch pass over all training texts.

    Returns rows like ``counts`` that also tell how often each word is in each state, and the states' weights:
    the corpus's tokens for each token expected in the state.
    """
    sent = packs.sparkSession.sparkContext.broadcast((frequent, model, weight))

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, now, scale = sent.value
        for key, numbers, bodies in _groups(batches):
            texts = load(bodies[0])
            words, train = Words(texts, numbers[1:], bodies[1:], buckets), texts["train"]
            pack = Model(now.share[:1])
            pack.start, pack.move, pack.emit = now.start, now.move, words.chances(now, own, scale)
            found = new_counts(len(words.count))
            if train.any():
                pack.expect(texts["token"][np.repeat(train, texts["size"])], texts["size"][train], found)
            state = (found[2] / np.maximum(texts["seen"], 1)[:, None]).astype(np.float16)
            first = {"start": found[0], "move": found[1]}
            for b in np.flatnonzero(np.diff(words.edge)).tolist():
                me = words.order[words.edge[b]: words.edge[b + 1]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([b]), pa.array([key]),
                     pa.array([dump(word=texts["word"][me], seen=texts["seen"][me], state=state[me], **first)], pa.binary())],
                    names=["bucket", "pack", "body"])
                first = {}

    def add(table: pa.Table) -> pa.Table:
        parts = [load(x.as_py()) for x in table["body"]]
        number = np.unique(np.concatenate([p["word"] for p in parts]), return_inverse=True)[1]
        seen = np.concatenate([p["seen"] for p in parts])
        count = np.bincount(number, seen).astype(np.int64)
        state = np.stack([np.bincount(number, np.concatenate([p["state"][:, k] for p in parts]) * seen.astype(float))
                          for k in range(STATES)], 1)
        start, move, _ = new_counts(0)
        figures = dump(start=sum((p["start"] for p in parts if "start" in p), start),
                       move=sum((p["move"] for p in parts if "move" in p), move), total=state.sum(0))
        share = (state / np.maximum(count, 1)[:, None]).astype(np.float16)
        back = np.split(number, np.cumsum([len(p["word"]) for p in parts])[:-1])
        return pa.table({"pack": pa.array([*table["pack"].to_pylist(), -1], pa.int64()),
                         "bucket": pa.array([*table["bucket"].to_pylist(), -1], pa.int64()),
                         "body": pa.array([*(dump(count=count[n], state=share[n]) for n in back), figures], pa.binary())})

    counts = (_by_pack(packs, counts.where("pack >= 0")).mapInArrow(expect, "bucket long, pack long, body binary")
              .groupBy("bucket").applyInArrow(add, "pack long, bucket long, body binary").checkpoint())
    start, move, _ = new_counts(0)
    total = np.zeros(STATES)
    for row in counts.where("pack = -1").select("body").toLocalIterator():
        part = load(row[0])
        start, move, total = start + part["start"], move + part["move"], total + part["total"]
    model.follow(start, move)
    return counts, tokens / np.maximum(total, 1e-12)


def score_texts(docs: DataFrame, train: Column, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per document: tokens, tokens known from training, training tokens, and two log10 chances.

    ``base_score`` counts each word on its own, ``score`` is the model's. ``train`` marks the rows to learn
    from; where it is null the row is only scored.
    """
    checkpoint_root(docs.sparkSession)
    packs = _packs(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"),
                               F.coalesce(train, F.lit(False)).alias("train")))
    size, tokens = packs.agg(F.sum("size"), F.sum("tokens")).first()
    tokens = tokens or 0
    buckets = int(-(-(size or 1) // BUCKET_BYTES)) + 2
    counts = _count_words(packs, buckets, tokens)
    known = once = 0
    frequent, often, rest = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], np.zeros(ENDINGS)
    for row in counts.where("pack = -1").select("body").toLocalIterator():
        part = load(row[0])
        known, once, rest = known + int(part["words"][0]), once + int(part["words"][1]), rest + part["rest"]
        frequent.append(part["frequent"])
        often.append(part["often"])
    frequent, often = np.concatenate(frequent), np.concatenate(often)
    order = np.argsort(frequent)
    frequent, total = frequent[order], np.zeros(CLASSES)
    total[: len(order)], total[FREQUENT:] = often[order], rest
    model = _first_model(packs, frequent, total / max(tokens, 1), tokens)
    weight = np.ones(STATES)
    for _ in range(ROUNDS if tokens else 0):
        counts, weight = _train(packs, counts, buckets, frequent, model, weight, tokens)
    unseen = (once + 0.5) / (tokens + 1)
    sent = docs.sparkSession.sparkContext.broadcast((frequent, model, weight))
    names = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, last, scale = sent.value
        for _, numbers, bodies in _groups(batches):
            texts = load(bodies[0])
            words = Words(texts, numbers[1:], bodies[1:], buckets)
            count, seen = words.count, words.count > 0
            table = words.chances(last, own, scale)
            part = np.where(seen, (1 - unseen) * count / max(tokens, 1), unseen)
            token, sizes = texts["token"], texts["size"]
            first = np.cumsum(sizes) - sizes
            base = np.log10((count + 0.5) / (tokens + 0.5 * (known + 1)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts["doc_id"], mask=texts["no_id"]), pa.array(sizes.astype(np.int64)),
                 pa.array(np.add.reduceat(seen[token].astype(np.int64), first)), pa.array(np.full(len(sizes), tokens)),
                 pa.array(np.add.reduceat(base[token], first)),
                 pa.array(last.log_likelihood(table, token, sizes) + np.add.reduceat(np.log10(part)[token], first))],
                names=names)

    return _by_pack(packs, counts.where("pack >= 0")).mapInArrow(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
