"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column | str, folds: int) -> Column:
    """Fold of a document, from the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary") if isinstance(doc_id, str) else doc_id) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, use: Column, per_class: int,
                    most_chars: int = 20_000) -> DataFrame:
    """``text`` and ``label`` of at most ``per_class`` documents with each label (0 and 1).

    ``use`` says which rows of ``labels`` may be learned from. Documents are drawn by a hash
    of their id, so the sample is the same on every run. Longer texts than ``most_chars``
    are left out of the sample, which bounds what the driver collects.
    """
    usable = labels.where(use & F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
    drawn = [usable.where(F.col(label) == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for value in (0, 1)]
    chosen = drawn[0].unionAll(drawn[1]).select("doc_id", F.col(label).cast("int").alias("label"))
    # At most 2 * per_class rows, so the sample side is always small enough to broadcast.
    return (docs.select("doc_id", "text").where(F.length("text") <= most_chars)
            .join(F.broadcast(chosen), "doc_id").select("text", "label"))
