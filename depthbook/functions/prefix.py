"""Running counts and row positions over very long ordered groups, without
putting a whole group into one window task.

A group (one archive, one connection and symbol) can hold a large share of all
rows. Its rows are cut into fixed ranges of the order column; per-range totals are
summed first (partial aggregation), a small window over the range totals gives
each range its starting offset, and the running count inside a range is a window
over that range only. The result equals a window over the whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHUNK_CONF = "depthbook.prefix.chunkRows"
DEFAULT_CHUNK_ROWS = 1 << 20


def chunk_rows(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(CHUNK_CONF, str(DEFAULT_CHUNK_ROWS)))


def running_count(df: DataFrame, keys: list[str], order: str, flag, out: str) -> DataFrame:
    """Add ``out`` = number of rows with ``flag`` true at or before each row.

    ``order`` is a numeric column, unique within ``keys``. ``flag`` is a boolean
    column or expression; NULL counts as false.
    """
    size = chunk_rows(df)
    flag_col = F.col(flag) if isinstance(flag, str) else flag
    tmp_chunk, tmp_flag, tmp_off = "__chunk", "__flag", "__offset"
    base = (df.withColumn(tmp_chunk, F.floor(F.col(order) / F.lit(size)))
              .withColumn(tmp_flag, F.coalesce(flag_col, F.lit(False)).cast("bigint")))
    totals = base.groupBy(*keys, tmp_chunk).agg(F.sum(tmp_flag).alias("__n"))
    by_chunk = Window.partitionBy(*keys).orderBy(tmp_chunk).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    offsets = totals.select(*keys, tmp_chunk,
                            (F.sum("__n").over(by_chunk) - F.col("__n")).alias(tmp_off))
    inside = Window.partitionBy(*keys, tmp_chunk).orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (base.join(offsets, [*keys, tmp_chunk], "inner")
                .withColumn(out, F.col(tmp_off) + F.sum(tmp_flag).over(inside))
                .drop(tmp_chunk, tmp_flag, tmp_off))


def positions(df: DataFrame, keys: list[str], order: str, out: str) -> DataFrame:
    """Add ``out`` = 1-based position of each row within ``keys`` in ``order``."""
    return running_count(df, keys, order, F.lit(True), out)


def with_previous(df: DataFrame, keys: list[str], pos: str, cols: list[str],
                  prefix: str = "prev_", earlier: DataFrame | None = None) -> DataFrame:
    """Attach the given columns of the row at position ``pos - 1`` of the same group.

    An equi-join on (keys, position) replaces ``lag`` so no group has to be held
    by one task; the first row of a group gets NULLs. ``earlier`` may have rows that
    came before position 1, with the same columns.
    """
    rows = df.select(*keys, pos, *cols)
    if earlier is not None:
        rows = rows.unionByName(earlier)
    prev = rows.select(*keys, (F.col(pos) + F.lit(1)).alias(pos), *[F.col(c).alias(prefix + c) for c in cols])
    return df.join(prev, [*keys, pos], "left")
