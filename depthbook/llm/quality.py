"""Quality scores learned from preferences between documents.

Every pair of a good and a poor document is a preference. Each document has a strength,
linear in its text features, and the chance that one beats the other is logistic in the
difference of their strengths (Bradley-Terry). The cut between good and poor is a quantile
of the strengths.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depthbook.llm.labelled import fold
from depthbook.llm.words import utf8_texts, word_runs
from depthbook.session import materialize

#: Strengths this close count as equal while learning, up to so many steps from zero.
STEP, PLACES = 0.05, 1_000
RIDGE, TURNS = 1e-3, 25
THRESHOLD = 0.3
#: Share of good documents below the cut, and of poor ones above it, before it is centred.
TAIL = 0.001
KINDS = [b"#*$%&|<>", b"!?", b".,;:", string.digits.encode(), string.ascii_uppercase.encode()]


def features_of(text: bytes) -> list[float]:
    """What a text looks like, whatever its language and subject."""
    n = repeats = 0
    distinct: set[bytes] = set()
    for words in word_runs(text):
        n += len(words)
        repeats += sum(map(bytes.__eq__, words, words[1:]))
        distinct.update(words)
    lines = text.split(b"\n")
    size, per_word = max(len(text), 1), max(n, 1)
    shares = [(len(text) - len(text.translate(None, kind))) / size for kind in KINDS]
    return [np.log1p(n), len(distinct) / per_word, repeats / per_word, min(size / per_word, 50.0) / 10,
            len(set(lines)) / len(lines), *(min(s, 0.3) * 10 for s in shares)]


def features(text: Column | str) -> Column:
    """Text features as ARRAY<DOUBLE>; null counts as an empty text."""

    @F.arrow_udf("array<double>")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([features_of(t) for t in utf8_texts(texts)], pa.list_(pa.float64()))

    return of.asNondeterministic()(text)


def _sums(batches: Iterator[pa.RecordBatch], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Number of documents, sums of features and of their products, per label and strength."""
    n = len(weights)
    totals: dict[tuple[int, int], np.ndarray] = {}
    for batch in batches:
        x = pc.list_flatten(batch["x"]).to_numpy(zero_copy_only=False).reshape(-1, n)
        places = np.clip(np.rint(x @ weights / STEP), -PLACES, PLACES).astype(int)
        groups, of = np.unique(np.column_stack([batch["label"].to_numpy(), places]), axis=0, return_inverse=True)
        for i, group in enumerate(groups):
            own = x[of.ravel() == i]
            found = np.concatenate([[len(own)], own.sum(axis=0), (own.T @ own).ravel()])
            totals[tuple(group)] = totals.get(tuple(group), 0) + found
    if totals:
        labels, places = zip(*totals)
        yield pa.record_batch({"label": pa.array(labels, pa.int32()), "place": pa.array(places, pa.int32()),
                               "sums": pa.array([t.tolist() for t in totals.values()], pa.list_(pa.float64()))})


def preference_sums(rows: DataFrame, weights: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For poor and for good documents: strengths, and per strength the number of documents and the sums."""
    n = len(weights)
    sums = (rows.mapInArrow(lambda batches: _sums(batches, weights), "label int, place int, sums array<double>")
            .groupBy("label", "place").agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(1 + n + n * n)]).alias("sums")).collect())
    found = []
    for label in (0, 1):
        own = sorted((r for r in sums if r.label == label), key=lambda r: r.place)
        s = np.array([r["sums"] for r in own], float).reshape(-1, 1 + n + n * n)
        found.append((np.array([r.place for r in own]) * STEP, s[:, 0], s[:, 1:n + 1], s[:, n + 1:].reshape(-1, n, n)))
    return found


def fit_preferences(rows: DataFrame) -> tuple[np.ndarray, float]:
    """Weights and cut of the strengths, from features ``x`` and ``label`` (0 and 1) of all documents.

    Each good document is preferred to each poor one. The logistic loss over all these pairs is
    minimized by Newton steps. A pair counts by the difference of its strengths, so documents of
    equal strength, to within ``STEP``, are summed up first, and no pair is ever listed. The cut
    lies midway between the low tail of the good documents' strengths and the high tail of the
    poor ones'. Without both labels, all weights are zero.
    """
    n = len(features_of(b""))
    w, spread = np.zeros(n), np.ones(n)
    for turn in range(TURNS):
        (low, n_low, x_low, xx_low), (high, n_high, x_high, xx_high) = preference_sums(rows, w / spread)
        if not len(low) or not len(high):
            return np.zeros(n), -1.0
        if turn == 0:
            count = n_low.sum() + n_high.sum()
            mean = (x_low.sum(axis=0) + x_high.sum(axis=0)) / count
            squares = (xx_low.sum(axis=0) + xx_high.sum(axis=0)).diagonal() / count
            spread = np.sqrt(np.maximum(squares - mean ** 2, 0)) + 1e-9
        pairs = n_low.sum() * n_high.sum()
        loses = 1 / (1 + np.exp(np.clip(high[:, None] - low, -30, 30)))
        bends = loses * (1 - loses)
        slope = ((loses @ n_low) @ x_high - (n_high @ loses) @ x_low) / spread / pairs - RIDGE * w
        crossed = x_high.T @ bends @ x_low
        bend = np.tensordot(bends @ n_low, xx_high, 1) + np.tensordot(n_high @ bends, xx_low, 1) - crossed - crossed.T
        change = np.linalg.solve(bend / np.outer(spread, spread) / pairs + RIDGE * np.eye(n), slope)
        w += change
        if np.abs(change).max() < 0.01:
            break
    w /= spread
    strength = sum((F.col("x")[i] * F.lit(float(v)) for i, v in enumerate(w)), F.lit(0.0))
    tails = rows.select(strength.alias("s"), "label").agg(*[
        F.percentile_approx(F.when(F.col("label") == label, F.col("s")), F.lit(tail), F.lit(100_000)).alias(name)
        for name, label, tail in (("good", 1, TAIL), ("poor", 0, 1 - TAIL))]).first()
    return w, (tails.good + tails.poor) / 2


def scored(docs: DataFrame, labels: DataFrame, use: Column) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every document.

    Learns from all documents with a label ``quality`` (0 or 1) among the label rows that ``use``
    selects. The cut is at ``THRESHOLD``. A null text counts as empty. Repeated rows
    are scored each, other columns are ignored, and without labels all scores are equal.
    """
    known = labels.where(use & F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int").alias("label"))
    # Only features move to the labels, not the texts.
    rows = docs.select("doc_id", features("text").alias("x")).join(known, "doc_id").select("x", "label")
    weights, cut = fit_preferences(materialize(rows, "text-features"))
    at_cut = np.log(THRESHOLD / (1 - THRESHOLD))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        strengths = np.array([features_of(t) for t in utf8_texts(texts)]).reshape(-1, len(weights)) @ weights
        return pa.array(1 / (1 + np.exp(-np.clip(strengths - cut + at_cut, -30, 30))))

    return docs.select("doc_id", score.asNondeterministic()("text").alias("score"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every row of ``documents``, with a fifth of the labels held out."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    return scored(docs, labels, fold("doc_id", 5) != 0).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
