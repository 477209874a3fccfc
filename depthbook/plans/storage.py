"""Stored-output listings: current files, publish manifest, storage per symbol and
symbols unknown to the pair list or used outside their listing dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depthbook.functions.scalars import clean_symbol, symbol_list

BOOK_KEY = ["venue", "symbol", "out_date", "interval_label", "depth"]
MB = 1048576.0


def current_outputs(stored: DataFrame) -> DataFrame:
    """One row per (venue, SYMBOL, date, label, depth): the latest write (ties: higher id)."""
    s = stored.withColumn("symbol", clean_symbol("symbol"))
    latest = s.groupBy(*BOOK_KEY).agg(
        F.max(F.struct("written_at", "output_id", "bytes", "path", "row_count")).alias("m"),
        F.count(F.lit(1)).alias("versions"))
    return latest.select(*BOOK_KEY, F.col("m.output_id").alias("output_id"), F.col("m.bytes").alias("bytes"),
                         "versions", (F.col("m.bytes") == 0).alias("empty"), F.col("m.path").alias("path"),
                         F.col("m.row_count").alias("row_count"))


def list_book(stored: DataFrame) -> DataFrame:
    return current_outputs(stored).select(*BOOK_KEY, "output_id", "bytes", "versions", "empty")


def publish_manifest(stored: DataFrame) -> DataFrame:
    """One row per distinct path (latest write), zero-byte files excluded, with the path
    inside the publishing target and size."""
    latest = stored.groupBy("path").agg(F.max(F.struct("written_at", "output_id", "venue", "symbol", "out_date",
                                                       "bytes", "row_count")).alias("m"))
    m = latest.select("path", "m.*").where(F.col("bytes") > 0)
    return m.select("path", F.regexp_replace("path", r"^books/", "").alias("path_in_repo"), "venue",
                    clean_symbol("symbol").alias("symbol"), "out_date", "bytes",
                    (F.col("bytes") / MB).alias("size_mb"), F.col("row_count").alias("rows"))


def storage_by_symbol(stored: DataFrame, files: DataFrame) -> DataFrame:
    out = current_outputs(stored).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("output_files"), (F.sum("bytes") / MB).alias("output_mb"))
    arc = files.groupBy(clean_symbol("symbol").alias("symbol")).agg(
        F.count(F.lit(1)).alias("archive_files"), (F.sum("bytes") / MB).alias("archive_mb"))
    j = out.join(arc, "symbol", "full")
    return j.select("symbol", F.coalesce("output_files", F.lit(0)).cast("bigint").alias("output_files"),
                    F.coalesce("output_mb", F.lit(0.0)).alias("output_mb"),
                    F.coalesce("archive_files", F.lit(0)).cast("bigint").alias("archive_files"),
                    F.coalesce("archive_mb", F.lit(0.0)).alias("archive_mb"))


def symbol_universe(pairs: DataFrame, files: DataFrame, feed_symbols: DataFrame, stored: DataFrame,
                    requests: DataFrame) -> DataFrame:
    """Symbols per source not in the pair list (unknown), or, for archives and outputs,
    used on a day before listing or on/after delisting (outside_listing)."""
    p = pairs.select(clean_symbol("symbol").alias("symbol"), "listed_on", "delisted_on")
    dated = (files.select(F.lit("archives").alias("source"), clean_symbol("symbol").alias("symbol"),
                          F.col("file_date").alias("day"))
             .unionByName(stored.select(F.lit("outputs").alias("source"), clean_symbol("symbol").alias("symbol"),
                                        F.col("out_date").alias("day"))))
    undated = (feed_symbols.select(F.lit("feed").alias("source"), clean_symbol("symbol").alias("symbol"),
                                   F.lit(None).cast("date").alias("day"))
               .unionByName(requests.select(F.lit("requests").alias("source"),
                                            F.explode(symbol_list("symbols")).alias("symbol"),
                                            F.lit(None).cast("date").alias("day"))))
    rows = dated.unionByName(undated).join(p, "symbol", "left")
    outside = (F.col("day") < F.col("listed_on")) | (F.col("delisted_on").isNotNull() & (
        F.col("day") >= F.col("delisted_on")))
    prob = (F.when(F.col("listed_on").isNull(), F.lit("unknown"))
             .when(F.col("source").isin("archives", "outputs") & F.coalesce(outside, F.lit(False)),
                   F.lit("outside_listing")))
    return (rows.withColumn("problem", prob).where(F.col("problem").isNotNull())
            .groupBy("source", "symbol", "problem").agg(F.count(F.lit(1)).alias("rows"))
            .select("source", "symbol", "problem", "rows"))


# Reference SQL (DuckDB, input tables as views under their names) stating what
# the listings return; the tests compare each listing with it.

LIST_BOOK_SQL = """
with s as (
  select *, upper(trim(symbol)) as sym,
         row_number() over (partition by venue, upper(trim(symbol)), out_date, interval_label, depth
                            order by written_at desc, output_id desc) as rn,
         count(*) over (partition by venue, upper(trim(symbol)), out_date, interval_label, depth) as versions
  from stored_outputs)
select venue, sym as symbol, out_date, interval_label, depth, output_id, bytes, versions, bytes = 0 as empty
from s where rn = 1
"""

PUBLISH_MANIFEST_SQL = """
with s as (
  select *, row_number() over (partition by path order by written_at desc, output_id desc) as rn
  from stored_outputs)
select path, regexp_replace(path, '^books/', '') as path_in_repo, venue, upper(trim(symbol)) as symbol,
       out_date, bytes, bytes / 1048576.0 as size_mb, row_count as rows
from s where rn = 1 and bytes > 0
"""

STORAGE_BY_SYMBOL_SQL = """
with cur as (
  select *, row_number() over (partition by venue, upper(trim(symbol)), out_date, interval_label, depth
                               order by written_at desc, output_id desc) as rn
  from stored_outputs),
o as (select upper(trim(symbol)) as symbol, count(*) as n, sum(bytes) / 1048576.0 as mb
      from cur where rn = 1 group by 1),
a as (select upper(trim(symbol)) as symbol, count(*) as n, sum(bytes) / 1048576.0 as mb
      from archive_files group by 1)
select coalesce(o.symbol, a.symbol) as symbol, coalesce(o.n, 0) as output_files, coalesce(o.mb, 0) as output_mb,
       coalesce(a.n, 0) as archive_files, coalesce(a.mb, 0) as archive_mb
from o full join a on o.symbol = a.symbol
"""
