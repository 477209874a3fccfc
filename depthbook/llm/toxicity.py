"""Toxicity scores of whole texts from a small recurrent network.

A word enters as two learned vectors: one for the word itself and one averaged over its
character sequences, which lets the network see through endings and new compounds. A
gated recurrent layer reads a window of words in both directions, attention weighs its
states, and a logistic unit scores the window. Windows overlap by half and cover every
text from end to end; a text is as toxic as its worst window.

Only whole texts are labelled, so training looks for the windows that earn the label: in
each pass it takes every text's worst windows by the network so far. The first pass goes
by how much more often words and character sequences occur in toxic texts.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depthbook.llm.labelled import fold, labelled_sample
from depthbook.llm.words import once_per_worker, utf8_texts, word_runs

PER_CLASS = 1_200
THRESHOLD = 0.3
WORDS_IN_WINDOW, STRIDE = 32, 16
HIDDEN, WORD_SIZE, CHAR_SIZE = 8, 4, 8
WORD_BUCKETS, CHAR_BUCKETS = 1 << 14, 1 << 16
CHAR_LENGTHS = (3, 4, 5)
EPOCHS, BATCH, RATE = 4, 256, 0.01
#: Steps in each pass at least, so that a few labelled texts are enough to learn from.
LEAST_STEPS = 40
#: Texts in which a word must occur before its share of toxic ones counts by half.
DOUBT = 20
WORD_LIMIT = 300_000
#: Bytes of text whose words are looked up at once.
GROUP = 1 << 20


def char_buckets(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of each word and of its character sequences, word ends marked.

    Returns the word buckets, and one row (word number, bucket) for each sequence, ordered
    by word. Every word has a sequence at least.
    """
    data = np.frombuffer(b"".join(b"^%b$" % w for w in words), np.uint8).astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    owner, ends = np.repeat(np.arange(len(words)), sizes), np.cumsum(sizes)
    left = np.repeat(ends, sizes) - np.arange(len(data))
    factor, rows, rolling = np.uint64(0x100000001B3), [], np.zeros(len(data), np.uint64)
    for length in range(1, max(CHAR_LENGTHS) + 1):
        rolling = rolling[:len(data) - length + 1] * factor + data[length - 1:] + np.uint64(length)
        if length in CHAR_LENGTHS:
            fits = np.flatnonzero(left[:len(rolling)] >= length)
            mixed = (rolling[fits] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 16)
            rows.append(np.stack([owner[fits], mixed.astype(np.int64) % CHAR_BUCKETS]))
    places = np.arange(len(data), dtype=np.uint64) - np.repeat(ends - sizes, sizes).astype(np.uint64)
    weighed = (data + np.uint64(1)) * (places * np.uint64(0x9E3779B97F4A7C15) + np.uint64(0xD6E8FEB86659FD93))
    whole = np.add.reduceat((weighed ^ (weighed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9), ends - sizes)
    chars = np.concatenate(rows, axis=1)
    return (whole >> np.uint64(64 - 14)).astype(np.int64) % WORD_BUCKETS, chars[:, np.argsort(chars[0], kind="stable")]


def window_starts(n_words: int) -> np.ndarray:
    """First words of the overlapping windows that cover a text; one window at least."""
    return np.arange(0, max(n_words - STRIDE, 1), STRIDE)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Network:
    """Weights of the network, its scores and its gradients. All arrays are 32-bit floats.

    Word number 0 is the padding behind the end of a text; it changes no state.
    """

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        size = WORD_SIZE + CHAR_SIZE
        shapes = {"word": (WORD_BUCKETS, WORD_SIZE), "char": (CHAR_BUCKETS, CHAR_SIZE), "in": (2, size, 3 * HIDDEN),
                  "bias": (2, 3 * HIDDEN), "back": (2, HIDDEN, 3 * HIDDEN), "attend": (2 * HIDDEN,), "out": (2 * HIDDEN,), "base": (1,)}
        scale = {"word": 0.05, "char": 0.05, "bias": 0.0, "base": 0.0}
        self.w = {k: (rng.normal(size=s) * scale.get(k, 0.3)).astype(np.float32) for k, s in shapes.items()}
        self.cut, self.key = 0.0, uuid.uuid4().hex

    def word_vectors(self, buckets: np.ndarray, chars: np.ndarray) -> np.ndarray:
        starts = np.searchsorted(chars[0], np.arange(len(buckets)))
        sums = np.add.reduceat(self.w["char"][chars[1]], starts, axis=0)
        return np.concatenate([self.w["word"][buckets], sums / np.bincount(chars[0])[:, None]], axis=1, dtype=np.float32)

    def gate_inputs(self, words: list[bytes]) -> np.ndarray:
        """What each word adds to the gates of either direction."""
        vectors = self.word_vectors(*char_buckets(words))
        return np.stack([vectors @ self.w["in"][d] + self.w["bias"][d] for d in (0, 1)], axis=1)

    def _states(self, gates: np.ndarray, real: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States of both directions at each word. gates: step, window, direction, gate."""
        steps, n = gates.shape[:2]
        states = np.zeros((steps, n, 2 * HIDDEN), np.float32)
        for d in (0, 1):
            h, back = np.zeros((n, HIDDEN), np.float32), self.w["back"][d]
            for t in range(steps) if d == 0 else range(steps - 1, -1, -1):
                a = gates[t, :, d]
                both = sigmoid(a[:, :2 * HIDDEN] + h @ back[:, :2 * HIDDEN])
                update, reset = both[:, :HIDDEN] * real[t][:, None], both[:, HIDDEN:]
                new = np.tanh(a[:, 2 * HIDDEN:] + (reset * h) @ back[:, 2 * HIDDEN:])
                if keep is not None:
                    keep.append((d, t, h, both, reset, new))
                h = h + update * (new - h)
                states[t, :, d * HIDDEN:(d + 1) * HIDDEN] = h
        return states

    def _pooled(self, states: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        weight = np.exp(np.clip(states @ self.w["attend"], -20, 20)) * real
        weight /= weight.sum(axis=0) + 1e-9
        pooled = np.einsum("tn,tnh->nh", weight, states)
        return weight, pooled, pooled @ self.w["out"] + self.w["base"]

    def logits(self, gates: np.ndarray, real: np.ndarray) -> np.ndarray:
        return self._pooled(self._states(gates, real), real)[2]

    def gradients(self, vectors: np.ndarray, real: np.ndarray, toxic: np.ndarray) -> tuple[dict, np.ndarray]:
        """Gradients of the mean logistic loss by weight, and by word vector. vectors: step, window, size."""
        w, trace = self.w, []
        gates = np.einsum("tns,dsg->tndg", vectors, w["in"], optimize=True) + w["bias"]
        states = self._states(gates, real, trace)
        weight, pooled, logit = self._pooled(states, real)
        slope = ((sigmoid(logit) - toxic) / len(toxic)).astype(np.float32)
        by = {"out": slope @ pooled, "base": slope.sum(keepdims=True)}
        by_pooled = slope[:, None] * w["out"]
        by_weight = np.einsum("tnh,nh->tn", states, by_pooled)
        by_score = weight * (by_weight - (weight * by_weight).sum(axis=0))
        by["attend"] = np.einsum("tn,tnh->h", by_score, states)
        by_states = weight[:, :, None] * by_pooled + by_score[:, :, None] * w["attend"]
        by_gates, by["back"] = np.zeros_like(gates), np.zeros_like(w["back"])
        after = np.zeros((len(toxic), HIDDEN), np.float32)
        direction = 1
        for d, t, h, both, reset, new in reversed(trace):
            if d != direction:
                after, direction = np.zeros_like(after), d
            after = after + by_states[t, :, d * HIDDEN:(d + 1) * HIDDEN]
            mask, back = real[t][:, None], w["back"][d]
            update = both[:, :HIDDEN] * mask
            a_new = after * update * (1 - new * new)
            by_held = a_new @ back[:, 2 * HIDDEN:].T
            a_both = np.concatenate([after * (new - h) * mask, by_held * h], axis=1) * both * (1 - both)
            by_gates[t, :, d] = np.concatenate([a_both, a_new], axis=1)
            by["back"][d] += np.concatenate([h.T @ a_both, (reset * h).T @ a_new], axis=1)
            after = after * (1 - update) + by_held * reset + a_both @ back[:, :2 * HIDDEN].T
        by["bias"] = by_gates.sum(axis=(0, 1))
        by["in"] = np.einsum("tns,tndg->dsg", vectors, by_gates, optimize=True)
        return by, np.einsum("tndg,dsg->tns", by_gates, w["in"], optimize=True)


def windows_of(numbers: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of all windows of some texts (step, window), padded with 0, and the text of each."""
    starts = [window_starts(len(n)) for n in numbers]
    before = np.cumsum([0, *(len(n) for n in numbers)])
    text = np.repeat(np.arange(len(numbers)), [len(s) for s in starts])
    at = np.concatenate(starts) + np.arange(WORDS_IN_WINDOW)[:, None]
    inside = at < np.diff(before)[text]
    flat = np.concatenate([*numbers, np.zeros(1, np.int64)])
    return np.where(inside, flat[np.where(inside, at + before[text], len(flat) - 1)], 0), text


def train(texts: list[bytes], toxic: np.ndarray, seed: int = 7) -> Network:
    """Fit a network to labelled texts. A fifth of them isn't trained on but sets the cut."""
    net, rng = Network(seed), np.random.default_rng(seed)
    if not toxic.any() or toxic.all():
        net.w["out"][:], net.cut = 0, 10.0
        return net
    split = [[w for run in word_runs(t.lower()) for w in run] for t in texts]
    number = {w: i for i, w in enumerate(dict.fromkeys(w for words in split for w in words), 1)}
    buckets, chars = char_buckets([b"-", *number])
    numbers = [np.fromiter(map(number.__getitem__, words), np.int64, len(words)) for words in split]
    taught = np.arange(len(texts)) % 5 > 0
    n_chars = np.bincount(chars[0])
    first = np.searchsorted(chars[0], np.arange(len(buckets)))

    def sequences(words: np.ndarray) -> np.ndarray:
        """The rows of ``chars`` of some words, which are numbered anew."""
        times = n_chars[words]
        inside = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        return np.stack([np.repeat(np.arange(len(words)), times), chars[1][np.repeat(first[words], times) + inside]])

    seen = {"word": np.ones((2, WORD_BUCKETS)), "char": np.ones((2, CHAR_BUCKETS))}
    for i in np.flatnonzero(taught):
        own = np.unique(numbers[i])
        seen["word"][int(toxic[i]), np.unique(buckets[own])] += 1
        seen["char"][int(toxic[i]), np.unique(sequences(own)[1])] += 1
    for kind, times in seen.items():
        odds = np.log(times[1] / (1 + toxic[taught].sum())) - np.log(times[0] / (1 + (~toxic[taught]).sum()))
        net.w[kind][:, 0] = odds * (times.sum(axis=0) - 2) / (times.sum(axis=0) + DOUBT)
    windows, owner = windows_of(numbers)
    worth = net.word_vectors(buckets, chars)[:, [0, WORD_SIZE]].sum(axis=1)
    worth[0] = 0
    scores = np.sort(worth[windows], axis=0)[-2:].sum(axis=0)
    moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in net.w.items()}
    step = 0
    for _ in range(EPOCHS):
        order = np.lexsort((-scores, owner))
        place = np.arange(len(order)) - np.searchsorted(owner[order], owner[order])
        chosen = order[taught[owner[order]] & ((place == 0) | ~toxic[owner[order]] & ((place < 3) | (rng.random(len(order)) < 0.05)))]
        batches = max(1, len(chosen) // BATCH)
        for batch in [b for _ in range(-(-LEAST_STEPS // batches)) for b in np.array_split(rng.permutation(chosen), batches)]:
            step += 1
            ids = windows[:, batch]
            used, where = np.unique(ids, return_inverse=True)
            local = sequences(used)
            by, by_vectors = net.gradients(net.word_vectors(buckets[used], local)[where.reshape(ids.shape)],
                                           (ids > 0).astype(np.float32), toxic[owner[batch]].astype(np.float32))
            by_word = summed(where.ravel(), by_vectors.reshape(-1, by_vectors.shape[2]), len(used))
            by["word"] = summed(buckets[used], by_word[:, :WORD_SIZE], WORD_BUCKETS)
            by["char"] = summed(local[1], (by_word[:, WORD_SIZE:] / n_chars[used][:, None])[local[0]], CHAR_BUCKETS)
            for k, (mean, square) in moments.items():
                mean += 0.1 * (by[k] - mean)
                square += 0.01 * (by[k] ** 2 - square)
                net.w[k] -= (RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
        table = np.concatenate([net.gate_inputs(list(words)) for words in batched_list([b"-", *number], 50_000)])
        scores = np.concatenate([net.logits(table[windows[:, i:i + 2048]], (windows[:, i:i + 2048] > 0).astype(np.float32))
                                 for i in range(0, windows.shape[1], 2048)])
    worst = np.full(len(texts), -np.inf)
    np.maximum.at(worst, owner, scores)
    net.cut = cut_between(worst[~taught], toxic[~taught])
    return net


def summed(places: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """A table of ``size`` rows with the sums of the rows that belong to each place."""
    return np.stack([np.bincount(places, column, size) for column in rows.T], axis=1)


def batched_list(items: list, size: int) -> Iterator[list]:
    for i in range(0, len(items), size):
        yield items[i:i + size]


def cut_between(logits: np.ndarray, toxic: np.ndarray) -> float:
    """Logit midway between the worst clean texts and the mildest toxic ones, outliers aside."""
    if not toxic.any() or toxic.all():
        return 0.0
    return float(np.quantile(logits[~toxic], 0.995) + np.quantile(logits[toxic], 0.02)) / 2


class Scorer:
    """Scores texts with a network and remembers what each word adds to its gates."""

    def __init__(self, net: Network):
        self.net, self.number = net, {}
        self.table = np.zeros((1024, 2, 3 * HIDDEN), np.float32)

    def _numbers(self, runs: list[list[bytes]]) -> list[np.ndarray]:
        new = list({w for words in runs for w in words}.difference(self.number))
        if len(self.number) + len(new) > WORD_LIMIT:
            self.number.clear()
            new = list({w for words in runs for w in words})
        first = len(self.number) + 1
        if first + len(new) > len(self.table):
            self.table = np.concatenate([self.table, np.zeros((first + len(new), *self.table.shape[1:]), np.float32)])
        if new:
            self.number.update(zip(new, range(first, first + len(new))))
            self.table[first:first + len(new)] = self.net.gate_inputs(new)
        return [np.fromiter(map(self.number.__getitem__, words), np.int64, len(words)) for words in runs]

    def _worst(self, runs: list[list[bytes]]) -> np.ndarray:
        windows, owner = windows_of(self._numbers(runs))
        worst = np.full(len(runs), -np.inf)
        for i in range(0, windows.shape[1], 1024):
            part = windows[:, i:i + 1024]
            np.maximum.at(worst, owner[i:i + 1024], self.net.logits(self.table[part], (part > 0).astype(np.float32)))
        return worst

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Score of each text. Texts are read in runs of words, which share half a window."""
        worst, runs, owners, size = np.full(len(texts), -np.inf), [], [], 0
        for i, text in enumerate(texts):
            tail: list[bytes] = []
            for words in word_runs(text.lower(), GROUP) if text else [[]]:
                runs.append(tail + words)
                owners.append(i)
                tail, size = words[-STRIDE:], size + len(words) * 6
                if size >= GROUP:
                    np.maximum.at(worst, owners, self._worst(runs))
                    runs, owners, size = [], [], 0
        if runs:
            np.maximum.at(worst, owners, self._worst(runs))
        return sigmoid(np.clip(worst - self.net.cut + np.log(THRESHOLD / (1 - THRESHOLD)), -30, 30))


def fit(docs: DataFrame, labels: DataFrame, use: Column, per_class: int = PER_CLASS) -> Network:
    """Train on at most ``per_class`` documents of each label ``toxic`` (0 and 1) among the
    label rows that ``use`` selects. Without both labels every text scores near 0."""
    sample = labelled_sample(docs, labels, "toxic", use, per_class).orderBy(F.xxhash64("text"), "label").toPandas()
    return train([t.encode() for t in sample["text"]], sample["label"].to_numpy() == 1)


def toxicity(text: Column | str, net: Network) -> Column:
    """Toxicity of a text column, from 0 to 1. Null counts as an empty text."""
    shared = SparkSession.active().sparkContext.broadcast(net)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(once_per_worker(f"toxicity {shared.value.key}", lambda: Scorer(shared.value)).scores(utf8_texts(texts)))

    return score.asNondeterministic()(text)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every row of ``documents``, with a quarter of the labels held out."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    net = fit(docs, labels, fold("doc_id", 4) != 2)
    return docs.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), toxicity("text", net).alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))
