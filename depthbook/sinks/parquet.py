"""Parquet sinks for book and capture tables.

Tables are written partitioned by symbol and date (books also by interval and depth),
compressed with ZSTD, each file sorted by time. Rows are range-partitioned on the
partition columns plus time before the write, so one large symbol-day is split
over several tasks and files instead of landing on one task. Replayed books come in
such parts already and are written as they are. Re-writing replaces
only the partitions present in the new rows (dynamic partition overwrite).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from depthbook.session import short_shuffles

#: Sampled books are kept for good, so they are compressed as far as ZSTD goes. The setup for that
#: takes up to a second for each file, however small, which tables of raw messages can't afford.
SAMPLED_BOOKS_LEVEL = 19
DEFAULT_LEVEL = 3


def write_tasks(spark: SparkSession) -> int:
    """Tasks of the write shuffle. Each file has a fixed setup cost,
    so the count is fixed (adaptive execution would fold a small table into one task
    that writes every file in turn)."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _writer(df: DataFrame, partition_cols: list[str], mode: str, max_records: int | None, level: int):
    w = (df.write.mode(mode).partitionBy(*partition_cols)
         .option("compression", "zstd").option("parquet.compression.codec.zstd.level", str(level)))
    if level > DEFAULT_LEVEL:
        # A dictionary is one more page to set up for, and ZSTD finds repeated texts itself.
        w = w.option("parquet.enable.dictionary", "false")
    if mode == "overwrite":
        w = w.option("partitionOverwriteMode", "dynamic")
    if max_records:
        w = w.option("maxRecordsPerFile", int(max_records))
    return w


def _write(df: DataFrame, path: str, partition_cols: list[str], sort_cols: list[str], mode: str,
           max_records: int | None = None, level: int = DEFAULT_LEVEL, dealt: bool = False) -> int:
    """Write sorted rows; returns how many there were, counted by the tasks that wrote them."""
    if not dealt:
        df = df.repartitionByRange(write_tasks(df.sparkSession), *[F.col(c) for c in partition_cols + sort_cols[:1]])
    ordered = df.sortWithinPartitions(*partition_cols, *sort_cols)
    seen = Observation()
    with short_shuffles(df.sparkSession):
        _writer(ordered.observe(seen, F.count(F.lit(1)).alias("rows")), partition_cols, mode, max_records, level).parquet(path)
    # Spark drops the count from a plan that it finds to be empty.
    return seen.get.get("rows", 0)


def write_book(df: DataFrame, path: str, partition_cols: list[str], sort_cols: list[str],
               dealt: bool = False, mode: str = "overwrite", level: int | None = None) -> int:
    """Write rows partitioned by ``partition_cols``, each file sorted by ``sort_cols``; returns their number.

    Rows that are ``dealt`` to ``write_tasks`` partitions already are written from there. Any other
    rows are computed twice: once to find the ranges of the partitions, once to fill them.
    """
    if level is None:  # only books have an interval
        level = SAMPLED_BOOKS_LEVEL if "interval" in partition_cols else DEFAULT_LEVEL
    return _write(df, path, partition_cols, sort_cols, mode, level=level, dealt=dealt)


def partition_counts(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    return df.groupBy(*partition_cols).agg(F.count(F.lit(1)).alias("rows"))


def verify_counts(expected: DataFrame, found: DataFrame, keys: list[str]) -> DataFrame:
    """Per partition: expected rows vs rows read back; ``ok`` when equal."""
    e = expected.withColumnRenamed("rows", "expected")
    f = found.withColumnRenamed("rows", "found")
    j = e.join(f, keys, "full")
    return j.select(*keys, F.coalesce("expected", F.lit(0)).cast("bigint").alias("expected"),
                    F.coalesce("found", F.lit(0)).cast("bigint").alias("found"),
                    (F.coalesce("expected", F.lit(0)) == F.coalesce("found", F.lit(0))).alias("ok"))


def append_rows(df: DataFrame, path: str, partition_cols: list[str], sort_cols: list[str],
                max_records: int | None = None) -> int:
    """Append rows as new files and return their number; files already in the table are never rewritten.

    Rows are range-partitioned on the partition columns plus the first sort column,
    so each task writes a few large files and one hot partition still spreads over
    several tasks.
    """
    return _write(df, path, partition_cols, sort_cols, "append", max_records)
