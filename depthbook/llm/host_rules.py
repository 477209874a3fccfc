"""Quality rules for texts, and verdicts on the hosts that they come from.

Each text is measured and fails if it has too few words or repeats itself. Failures are
then counted by host. A host's failure rate is shrunk towards the rate of all hosts with a
beta prior fitted to the hosts, so that a host with few documents isn't condemned by one
of them. Documents of hosts whose shrunk rate is too high are rejected along with it.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depthbook.llm.words import hand_over_in_small_batches, utf8_texts, word_runs
from depthbook.session import materialize

LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
MOST_FAILING = 0.5
WINDOW = 5
SYMBOLS = b"#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(ids: np.ndarray, window: int = WINDOW) -> int:
    """Number of words inside windows of ``window`` words that occur more than once.

    ``ids`` numbers the distinct words from 0. Windows are compared exactly: each step ranks
    the sequences that are one word longer than before.
    """
    size = len(ids) - window + 1
    if size < 2:
        return 0
    ranks = ids
    for length in range(1, window):
        ranks, times = np.unique(ranks[:len(ids) - length] * (len(ids) + 1) + ids[length:],
                                 return_inverse=True, return_counts=True)[1:]
        if times.max() == 1:
            return 0
    twice = times[ranks] > 1
    inside = np.zeros(len(ids), bool)
    for shift in range(window):
        inside[shift:shift + size] |= twice
    return int(inside.sum())


def measures_of(text: bytes) -> tuple[int, ...]:
    """Words, their characters, symbols, repeated lines and words in repeated windows."""
    number = defaultdict(count().__next__)
    runs, in_words = [np.zeros(0, np.int64)], 0
    for words in word_runs(text):
        runs.append(np.fromiter(map(number.__getitem__, words), np.int64, len(words)))
        in_words += sum(map(len, words))
    ids = np.concatenate(runs)
    lines = text.split(b"\n") if b"\n" in text else []
    repeats = 0
    if len(set(lines)) < len(lines):
        worded = [line for line in lines if line.strip()]
        repeats = len(worded) - len(set(worded))
    return (len(ids), len(text.decode()) - len(text) + in_words, len(text) - len(text.translate(None, SYMBOLS)),
            repeats, repeated_words(ids))


def measures(text: Column | str) -> Column:
    """Struct of the measures of a text column; null counts as an empty text."""

    hand_over_in_small_batches()

    @F.arrow_udf(f"struct<{', '.join(f'{name}: bigint' for name in MEASURES)}>")
    def measured(texts: pa.Array) -> pa.Array:
        rows = np.array([measures_of(t) for t in utf8_texts(texts)], np.int64).reshape(-1, len(MEASURES))
        return pa.StructArray.from_arrays([pa.array(column) for column in rows.T], MEASURES)

    return measured.asNondeterministic()(text)


def host_rates(docs: DataFrame) -> DataFrame:
    """``host`` and ``failing``, its shrunk failure rate, from columns ``host`` and ``base_failed``.

    The beta prior has the hosts' mean rate, and a weight from how much their rates differ
    beyond what chance explains. Rows without a host count for none.
    """
    hosts = (docs.where("host IS NOT NULL").groupBy("host")
             .agg(F.count("*").alias("n"), F.count_if("base_failed").alias("failed"))
             .withColumn("rate", F.col("failed") / F.col("n")))
    spread = F.greatest(F.var_pop("rate") - F.avg("rate") * (1 - F.avg("rate")) * F.avg(1 / F.col("n")), F.lit(1e-6))
    prior = hosts.agg(F.avg("rate").alias("mean"), F.greatest(
        F.avg("rate") * (1 - F.avg("rate")) / spread - 1, F.lit(1.0)).alias("weight"))
    return hosts.crossJoin(F.broadcast(prior)).select(
        "host", ((F.col("failed") + F.col("mean") * F.col("weight")) / (F.col("n") + F.col("weight"))).alias("failing"))


def _judged(docs: DataFrame, carried: Column, text: str, host: str, most_failing: float) -> DataFrame:
    """``carried``, the measures, ``base_failed`` and ``kept`` of every row of ``docs``."""
    found = docs.select(carried, F.col(host).alias("host"), measures(text).alias("m"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    judged = materialize(found.select("*", "m.*").drop("m").withColumn("base_failed", failed), "text-measures")
    # Written, so that its size is known: Spark sends a small table to the texts instead of moving these by host.
    rejected = materialize(host_rates(judged).where(F.col("failing") > most_failing).select("host", F.lit(True).alias("host_failed")),
                           "rejected-hosts")
    kept = ~F.col("base_failed") & ~F.coalesce("host_failed", F.lit(False))
    return judged.join(rejected, "host", "left").withColumn("kept", kept).drop("host", "host_failed")


def judged_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source",
                     most_failing: float = MOST_FAILING) -> DataFrame:
    """Measures and verdict of every document.

    Returns ``doc_id``, the measures, ``base_failed`` (the text's own rules) and ``kept``,
    which is false too where the host's shrunk failure rate is over ``most_failing``. A null
    text counts as empty and fails; a null host has no verdict. Repeated rows are judged
    each. Other columns are ignored, and an empty table gives an empty result.
    """
    return _judged(docs, F.col(doc_id).alias("doc_id"), text, host, most_failing)


def good_documents(docs: DataFrame, text: str = "text", host: str = "source", most_failing: float = MOST_FAILING) -> DataFrame:
    """The rows of ``docs`` that are kept. Each is judged by itself, so ids may repeat or be null."""
    return _judged(docs, F.struct("*").alias("doc"), text, host, most_failing).where("kept").select("doc.*")


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures, rule failures and verdict of every row of ``documents``, by their source."""
    return judged_documents(spark.read.parquet(f"{folder}/documents.parquet"))
