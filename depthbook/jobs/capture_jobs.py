"""Jobs on the capture table: order books of the live feed, and one complete table of updates from
the live feed and the delivered archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depthbook.functions.scalars import clean_symbol, parse_interval, utc_day
from depthbook.jobs.archive_jobs import write_outcomes
from depthbook.operators.parse import depth_fields
from depthbook.operators.replay import BOOK_SIDE, Replay, last_in_buckets
from depthbook.sinks.parquet import write_book
from depthbook.sources.tables import stored_table

DAY = ["symbol", "date"]
LIVE_BOOK_SCHEMA = (f"conn_id bigint, ts bigint, source_ts bigint, recv_seq bigint, snap_id bigint, bids {BOOK_SIDE}, "
                    f"asks {BOOK_SIDE}, symbol string, date date")
UPDATE_SCHEMA = ("update_id bigint, source string, event_ms bigint, bids array<array<string>>, asks array<array<string>>, "
                 "symbol string, date date")


def live_books(capture: DataFrame, interval_ms: int, depth: int) -> DataFrame:
    """Top ``depth`` levels per connection and symbol after the last message of each time bucket.

    A book lives as long as its connection, over any number of snapshots and UTC days. Messages
    without ``event_ms`` are a bucket of their own.
    """
    book = F.struct("conn_id", "symbol")
    kind = F.when(F.col("event_type") == "snapshot", "snapshot").otherwise("delta")
    rp = Replay.of_messages(capture.select(book.alias("file_id"), F.col("recv_seq").alias("line_no"), F.col("event_ms").alias("ts"),
                                           kind.alias("type"), "snap_id", F.col("bids").alias("b"), F.col("asks").alias("a")))
    samples = last_in_buckets(rp.ok_headers, interval_ms)
    latest = rp.ok_headers.where("is_snapshot").select("file_id", "epoch", "snap_id")
    about = rp.ok_headers.select("file_id", "line_no", "epoch", F.col("ts").alias("source_ts")).join(latest, ["file_id", "epoch"])
    return (rp.books_at(samples.join(about, ["file_id", "line_no"]), depth)
            .select("file_id.conn_id", "file_id.symbol", F.col("bucket").alias("ts"), "source_ts",
                    F.col("line_no").alias("recv_seq"), "snap_id", "bids", "asks"))


def live_book_job(spark: SparkSession, capture: DataFrame, out_dir: str, interval: str = "1m", depth: int = 20) -> DataFrame:
    """Write the live feed's sampled books by symbol and UTC day; returns the table."""
    if depth <= 0:
        raise ValueError("depth must be positive")
    books = live_books(capture, parse_interval(interval)[0], depth)
    write_book(books.withColumn("date", utc_day("ts")), out_dir, DAY, ["ts", "recv_seq"])
    return stored_table(spark, out_dir, LIVE_BOOK_SCHEMA).select(
        "conn_id", "symbol", "ts", "source_ts", "recv_seq", "snap_id", "bids", "asks")


def complete_updates(capture: DataFrame, archive_lines: DataFrame) -> DataFrame:
    """One row per symbol and update id that the live capture or the archives have.

    The live update counts where both have one. Among several of a source the first counts: by
    arrival, or by archive and line. ``archive_lines`` are lines as unpacked from archives.
    """
    none = F.array().cast("array<array<string>>")
    levels = [F.coalesce("bids", none).alias("bids"), F.coalesce("asks", none).alias("asks")]
    live = (capture.where((F.col("event_type") != "snapshot") & F.col("final_id").isNotNull() & F.col("event_ms").isNotNull())
            .select(clean_symbol("symbol").alias("symbol"), F.col("final_id").alias("update_id"),
                    F.struct(F.lit(0).alias("rank"), F.col("recv_seq").alias("first"), F.lit(0).cast("bigint").alias("second"),
                             "event_ms", *levels).alias("update")))
    deltas = depth_fields(archive_lines).where(F.col("is_object") & (F.col("type") == "delta")
                                               & F.col("ts").isNotNull() & F.col("u").isNotNull())
    archived = deltas.withColumnsRenamed({"b": "bids", "a": "asks", "ts": "event_ms"}).select(
        clean_symbol("symbol").alias("symbol"), F.col("u").alias("update_id"),
        F.struct(F.lit(1).alias("rank"), F.col("zip_id").alias("first"), F.col("line_no").alias("second"), "event_ms", *levels).alias("update"))
    # Repeated messages meet in the partial minimum of each task already.
    taken = live.unionAll(archived).groupBy("symbol", "update_id").agg(F.min("update").alias("update"))
    return taken.select("symbol", "update_id", utc_day("update.event_ms").alias("date"),
                        F.when(F.col("update.rank") == 0, "live").otherwise("archive").alias("source"),
                        "update.event_ms", "update.bids", "update.asks")


def capture_repair_job(spark: SparkSession, capture: DataFrame, archive_lines: DataFrame, out_dir: str) -> DataFrame:
    """Write the complete updates by symbol and UTC day; returns the table.

    The outcome report has each day's number of updates and how many were filled from archives.
    """
    write_book(complete_updates(capture, archive_lines), out_dir, DAY, ["update_id"])
    table = stored_table(spark, out_dir, UPDATE_SCHEMA).select("symbol", "update_id", "date", "source", "event_ms", "bids", "asks")
    write_outcomes(table.groupBy(*DAY).agg(F.count_if(F.col("source") == "archive").alias("filled"),
                                           F.count("*").alias("updates")), out_dir)
    return table
