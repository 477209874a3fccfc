"""Near-duplicate groups of documents by SimHash fingerprints.

A fingerprint has a bit set where more than half of the text's word shingles have
that bit set in their 64-bit hash. Two texts are linked when their fingerprints
differ in at most ``max_distance`` bits, and documents that links connect form a group.

Candidates come from pigeonring filtering. The 64 bits are a ring of 8 segments. If
two fingerprints differ in at most ``d`` bits, then from some segment on every chain
of ``l`` consecutive segments differs in at most ``l * d / 8`` bits. So the first
segments of that chain are equal, and the following ones differ in one bit at most,
which leaves one half of them equal as well. The equal parts make a join key, and
every candidate pair is then checked chain by chain and by its full distance.
"""

from __future__ import annotations

import functools
import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depthbook.llm.components import connected_components
from depthbook.llm.words import utf8_texts, word_runs
from depthbook.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEGMENTS = 8
SEGMENT_BITS = 64 // SEGMENTS
SEED = 42


def fingerprint_of(text: bytes, shingle_words: int) -> int:
    """Signed 64-bit fingerprint of one text; 0 for a text without words."""
    ones, total, tail = np.zeros(64, np.int64), 0, []
    digest = xxhash.xxh64_digest

    def count(shingles: list[bytes]) -> None:
        nonlocal ones, total
        bits = np.unpackbits(np.frombuffer(b"".join(shingles), np.uint8)).reshape(-1, 64)
        ones, total = ones + bits.sum(axis=0, dtype=np.int64), total + len(shingles)

    for words in word_runs(text.lower()):
        words = tail + words
        if hashes := [digest(b" ".join(s), SEED) for s in zip(*(words[i:] for i in range(shingle_words)))]:
            count(hashes)
        tail = words[len(words) - shingle_words + 1:] if len(words) >= shingle_words else words
    if not total and tail:
        count([digest(b" ".join(tail), SEED)])
    return int(np.frombuffer(np.packbits(2 * ones > total).tobytes(), ">i8")[0])


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of a text column as BIGINT; null counts as an empty text."""

    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(t, shingle_words) for t in utf8_texts(texts)], pa.int64())

    return of.asNondeterministic()(text)


def _chain_budgets(max_distance: int) -> list[int]:
    """Most bits in which the first 1, 2, ... segments of a chain may differ."""
    return [length * max_distance // SEGMENTS for length in range(1, SEGMENTS + 1)]


def _top_bits(first: int, last: int) -> int:
    """Mask of the bits ``first`` to ``last`` (exclusive) counted from the top, as a signed long."""
    mask = sum(1 << (63 - bit) for bit in range(first, last))
    return mask - (1 << 64) if mask >> 63 else mask


def _key_masks(max_distance: int) -> list[int]:
    """The two join masks on a fingerprint that is turned so that its chain comes first:
    the segments without a difference, with either half of those with one at most."""
    budgets = _chain_budgets(max_distance)
    equal, near = budgets.count(0) * SEGMENT_BITS, sum(b <= 1 for b in budgets) * SEGMENT_BITS
    middle = (equal + near) // 2
    return [_top_bits(0, middle), _top_bits(0, equal) | _top_bits(middle, near)]


def _turned(print_: Column, segments: int) -> Column:
    bits = segments * SEGMENT_BITS
    return F.shiftleft(print_, bits).bitwiseOR(F.shiftrightunsigned(print_, 64 - bits)) if bits else print_


def similar_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links between distinct fingerprints at most ``max_distance`` (0 to 7) bits apart.

    ``prints`` has one BIGINT column, ``fingerprint``, without repeats. Returns ``node``
    and ``other``. Members of a small candidate bucket are compared in pairs. A bucket with
    more members than ``2 * masks`` is linked without pairs: its members are grouped by what is
    left when any ``max_distance`` of the free bits are blanked. Such a group has few members
    and all of them are near each other, so chains through them connect the same documents.
    """
    if not 0 <= max_distance < SEGMENTS:
        raise ValueError(f"max_distance must be from 0 to {SEGMENTS - 1}")
    spark = prints.sparkSession
    if not max_distance:
        return spark.createDataFrame([], "node bigint, other bigint")
    masks = _key_masks(max_distance)
    starts = F.explode(F.array(*[F.struct(
        F.lit(2 * start + half).alias("part"), _turned(F.col("fingerprint"), start).alias("turned"),
        _turned(F.col("fingerprint"), start).bitwiseAND(F.lit(mask)).alias("key"))
        for start in range(SEGMENTS) for half, mask in enumerate(masks)])).alias("k")
    keyed = prints.select("fingerprint", starts).select("fingerprint", "k.*")
    shared = keyed.groupBy("part", "key").agg(F.count("*").alias("members")).where("members > 1")
    members = materialize(keyed.join(shared, ["part", "key"]), "candidates")

    blanks = [(half, _blanked(free)) for half, mask in enumerate(masks)
              for free in itertools.combinations([b for b in range(64) if not mask >> (63 - b) & 1], max_distance)]
    most = 2 * len(blanks) // len(masks)
    small = members.where(F.col("members") <= most)
    left, right = (small.select("part", "key", F.col("fingerprint").alias(n), F.col("turned").alias(f"turned_{n}"))
                   for n in ("node", "other"))
    differing = F.col("turned_node").bitwiseXOR(F.col("turned_other"))
    within = [F.bit_count(differing.bitwiseAND(F.lit(_top_bits(0, length * SEGMENT_BITS)))) <= budget
              for length, budget in enumerate(_chain_budgets(max_distance), 1)]
    near = (left.join(right, ["part", "key"]).where(F.col("node") > F.col("other"))
            .where(functools.reduce(Column.__and__, within)).select("node", "other"))

    large = members.where(F.col("members") > most).withColumn("half", F.col("part") % 2)
    groups = (large.join(F.broadcast(spark.createDataFrame(blanks, "half int, blank bigint")), "half")
              .groupBy("part", "blank", F.col("turned").bitwiseAND(F.col("blank")).alias("rest"))
              .agg(F.collect_set("fingerprint").alias("near")))
    chained = groups.select(F.explode("near").alias("node"), F.col("near")[0].alias("other")).where("node != other")
    return near.unionAll(chained).distinct()


def _blanked(bits: tuple[int, ...]) -> int:
    """Mask that clears the given bits, counted from the top, as a signed long."""
    return -1 - sum(_top_bits(bit, bit + 1) for bit in bits)


def _first_ids(printed: DataFrame, max_distance: int) -> DataFrame:
    """``fingerprint`` and ``component_id``, the smallest ``doc_id`` of its group, from rows of ``doc_id`` and ``fingerprint``."""
    distinct = materialize(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint-ids")
    components = connected_components(similar_fingerprints(distinct.select("fingerprint"), max_distance))
    grouped = distinct.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return materialize(grouped.join(smallest, "component").select("fingerprint", "component_id"), "component-ids")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Returns ``doc_id``, ``fingerprint`` (BIGINT) and ``component_id``, the smallest id that
    links lead to, a document's own included. Links join documents with fingerprints at most
    ``max_distance`` bits apart. Null and blank texts have fingerprint 0 and are linked like
    any other. Ids may repeat; a null id stays null and never names a group. Other columns
    of ``docs`` are ignored. An empty table gives an empty result.
    """
    printed = materialize(docs.select(F.col(doc_id).alias("doc_id"),
                                      fingerprint(text, shingle_words).alias("fingerprint")), "fingerprints")
    return printed.join(_first_ids(printed, max_distance), "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                            shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row of ``docs`` for each group: the one with the smallest id.

    Null ids come last, and among rows that share the smallest id any one stays.
    """
    numbered = materialize(docs.select(F.struct("*").alias("doc"), fingerprint(text, shingle_words).alias("fingerprint"),
                                       F.monotonically_increasing_id().alias("row")), "fingerprinted-rows")
    key = F.struct(F.col("doc")[doc_id].isNull().alias("unnamed"), F.col("doc")[doc_id].alias("id"), "row")
    firsts = _first_ids(numbered.select(key.alias("doc_id"), "fingerprint"), max_distance)
    kept = firsts.select("component_id.row").distinct()
    return numbered.join(kept, "row", "left_semi").select("doc.*")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint in hexadecimal and near-duplicate group of every row of ``documents``."""
    groups = near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
