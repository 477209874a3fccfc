"""Ready-to-run reports and jobs over a folder of input tables.

Every function takes ``(spark, base)`` where ``base`` holds the input tables as
``<base>/<table>.parquet`` and returns a DataFrame. Jobs that write tables put
them in a new folder below the session's shared checkpoint folder and return
what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depthbook.jobs.archive_jobs import archive_unpack_job as _unpack_job
from depthbook.jobs.archive_jobs import flat_conversion_job as _flat_job
from depthbook.jobs.archive_jobs import message_book_job as _message_job
from depthbook.jobs.archive_jobs import resume_conversion_job as _resume_job
from depthbook.jobs.archive_jobs import sampled_book_job as _sampled_job
from depthbook.jobs.backfill_jobs import backfill_job as _backfill_job
from depthbook.jobs.backfill_jobs import scheduled_window_job as _scheduled_job
from depthbook.jobs.capture_jobs import capture_repair_job as _repair_job
from depthbook.jobs.capture_jobs import live_book_job as _live_book_job
from depthbook.jobs.feed_jobs import capture_day_files as _day_files
from depthbook.jobs.feed_jobs import capture_progress
from depthbook.jobs.feed_jobs import feed_capture_job as _capture_job
from depthbook.jobs.publish_jobs import publish_closed_days
from depthbook.operators import archive_reports as ar
from depthbook.operators import book_metrics as bm
from depthbook.operators import feed as fd
from depthbook.operators import prices
from depthbook.operators.overlap import feed_archive_overlap
from depthbook.operators.parse import depth_fields, flat_rows, flatten_depth_strict as _strict, \
    parse_depth_lines as _lenient
from depthbook.operators.replay import Replay, as_of_books, book_epochs as _epochs, bucket_samples, sampled_books
from depthbook.plans import backfill as bf
from depthbook.plans import storage as stg
from depthbook.session import apply_engine_conf, work_dir
from depthbook.sinks.parquet import SAMPLED_BOOKS_LEVEL, partition_counts, verify_counts, write_book as _write, write_tasks
from depthbook.sources.tables import Tables


def _t(spark: SparkSession, base: str) -> Tables:
    """The input tables, after applying the settings the engine relies on (UTC days,
    adaptive execution, dynamic partition overwrite) to the caller's session."""
    apply_engine_conf(spark)
    return Tables(spark, base)


def _sampled(spark: SparkSession, base: str, interval_ms: int, depth: int, tasks: int | None = None) -> DataFrame:
    t = _t(spark, base)
    return sampled_books(Replay(t.archive_lines, t.archive_files), interval_ms, depth, tasks)


# ---- archive parsing and per-archive reports -------------------------------------------------

def parse_depth_lines(spark, base):
    return _lenient(_t(spark, base).archive_lines)


def flatten_depth_strict(spark, base):
    return _strict(_t(spark, base).archive_lines)


def count_lines(spark, base):
    t = _t(spark, base)
    return ar.count_lines(t.archive_lines, t.archive_files)


def malformed_lines(spark, base):
    return ar.malformed_lines(depth_fields(_t(spark, base).archive_lines))


def integrity_report(spark, base):
    t = _t(spark, base)
    return ar.integrity_report(depth_fields(t.archive_lines), t.archive_files)


def archive_status(spark, base):
    t = _t(spark, base)
    rp = Replay(t.archive_lines, t.archive_files)
    return rp.status.select("file_id", "status", "failed_line_no", "applied")


def archive_audit_job(spark, base):
    t = _t(spark, base)
    rp = Replay(t.archive_lines, t.archive_files)
    return ar.archive_audit(rp.fields, t.archive_files, rp.status)


def archive_coverage_matrix(spark, base):
    t = _t(spark, base)
    rp = Replay(t.archive_lines, t.archive_files)
    return ar.coverage_matrix(t.archive_files, rp.status)


def archive_name_parse(spark, base):
    return ar.archive_name_parse(_t(spark, base).archive_files)


def book_epochs(spark, base):
    return _epochs(depth_fields(_t(spark, base).archive_lines))


def ready_gate_drops(spark, base):
    return ar.ready_gate_drops(depth_fields(_t(spark, base).archive_lines))


def ts_regressions(spark, base):
    return ar.ts_regressions(depth_fields(_t(spark, base).archive_lines))


def duplicate_archive_lines(spark, base):
    return ar.duplicate_lines(_t(spark, base).archive_lines)


def update_rate_per_minute(spark, base):
    return ar.update_rate_per_minute(depth_fields(_t(spark, base).archive_lines))


def zero_quantity_check(spark, base):
    return ar.zero_quantity_check(depth_fields(_t(spark, base).archive_lines))


def distinct_prices_approx(spark, base):
    return ar.distinct_prices_approx(depth_fields(_t(spark, base).archive_lines))


def encode_levels_text(spark, base):
    return ar.encode_levels_text(depth_fields(_t(spark, base).archive_lines))


def resample_last_message(spark, base, interval: str = "1m"):
    """Last strictly parsed message of each time bucket per archive, no replay."""
    from depthbook.functions.scalars import parse_interval, bucket_start
    ms, _ = parse_interval(interval)
    rows = flat_rows(depth_fields(_t(spark, base).archive_lines))
    if ms <= 200:
        return rows.select("file_id", "ts", F.col("ts").alias("source_ts"), "cts", "type", "u", "seq", "line_no")
    last = rows.withColumn("bucket", bucket_start("ts", ms)).groupBy("file_id", "bucket").agg(
        F.max(F.struct("ts", "line_no", "cts", "type", "u", "seq")).alias("m"))
    return last.select("file_id", F.col("bucket").alias("ts"), F.col("m.ts").alias("source_ts"), "m.cts", "m.type",
                       "m.u", "m.seq", "m.line_no")


# ---- replayed books and book metrics ----------------------------------------------------------

def level_spans(spark, base):
    t = _t(spark, base)
    return Replay(t.archive_lines, t.archive_files).level_spans().drop("epoch")


def level_lifetimes(spark, base):
    t = _t(spark, base)
    rp = Replay(t.archive_lines, t.archive_files)
    return bm.level_lifetimes(rp, rp.level_spans())


def price_text_collisions(spark, base):
    t = _t(spark, base)
    return bm.price_text_collisions(Replay(t.archive_lines, t.archive_files).level_spans())


def book_as_of(spark, base, depth: int = 10, step: str = "1h"):
    from depthbook.functions.scalars import parse_interval
    t = _t(spark, base)
    ms, _ = parse_interval(step)
    return as_of_books(Replay(t.archive_lines, t.archive_files), t.archive_files, ms, depth)


def sampled_books_1m(spark, base):
    """Top-10 book at the last message of every one-minute bucket of every archive."""
    return _sampled(spark, base, 60_000, 10).drop("line_no")


def best_quotes_series(spark, base):
    return bm.best_quotes(_sampled(spark, base, 60_000, 1)).drop("file_date")


def daily_spread_stats(spark, base):
    return bm.daily_spread_stats(bm.best_quotes(_sampled(spark, base, 60_000, 1)))


def depth_imbalance_series(spark, base):
    return bm.depth_imbalance(_sampled(spark, base, 60_000, 5))


def depth_within_band(spark, base, band_bps: float = 50.0):
    return bm.depth_within_band(_sampled(spark, base, 3_600_000, 200), band_bps)


def market_order_impact(spark, base, notional: float = 10000.0):
    return bm.market_order_impact(_sampled(spark, base, 3_600_000, 200), notional)


def crossed_book_check(spark, base):
    return bm.crossed_books(_sampled(spark, base, 60_000, 1))


def top_of_book_changes(spark, base):
    from depthbook.operators.replay import message_books
    t = _t(spark, base)
    return bm.top_of_book_changes(message_books(Replay(t.archive_lines, t.archive_files), 1))


def cross_venue_quotes_job(spark, base):
    """Best prices over all venues per symbol and minute, to find price differences."""
    return bm.cross_venue_quotes(bm.best_quotes(_sampled(spark, base, 60_000, 1)), _t(spark, base).archive_files)


def book_checksum_series(spark, base, interval: str = "1m", depth: int = 10):
    """Checksum of every sampled book, to compare two conversions of an archive."""
    from depthbook.functions.scalars import parse_interval
    return bm.book_checksums(_sampled(spark, base, parse_interval(interval)[0], depth))


def order_flow_minutes(spark, base):
    from depthbook.operators.replay import message_books
    t = _t(spark, base)
    return bm.order_flow_minutes(message_books(Replay(t.archive_lines, t.archive_files), 1))


def price_bars(spark, base):
    """Open, high, low and close of the mid price per venue and symbol, in bars of a minute to a day."""
    from depthbook.operators.replay import message_books
    t = _t(spark, base)
    return prices.price_bars(bm.quote_states(message_books(Replay(t.archive_lines, t.archive_files), 1)), t.archive_files)


def return_correlations(spark, base):
    """How closely the five-minute returns of every two symbols move together."""
    return prices.return_correlations(bm.best_quotes(_sampled(spark, base, 60_000, 1)))


# ---- archive conversion jobs ------------------------------------------------------------------

def archive_unpack_job(spark, base):
    return _unpack_job(spark, _t(spark, base).archive_zips, work_dir(spark, "unpacked"))


def flat_conversion_job(spark, base):
    t = _t(spark, base)
    return _flat_job(spark, t.archive_lines, t.archive_files, work_dir(spark, "flat"))


def sampled_book_job(spark, base, interval: str = "1m", depth: int = 10):
    t = _t(spark, base)
    return _sampled_job(spark, t.archive_lines, t.archive_files, work_dir(spark, "sampled-books"),
                        interval, depth)


def message_book_job(spark, base, depth: int = 200):
    t = _t(spark, base)
    return _message_job(spark, t.archive_lines, t.archive_files, work_dir(spark, "message-books"), depth)


def resume_conversion_job(spark, base, interval: str = "1m", depth: int = 10):
    """Convert the archives whose books aren't stored yet; one row per archive with its outcome."""
    t = _t(spark, base)
    return _resume_job(spark, t.archive_lines, t.archive_files, t.stored_outputs, work_dir(spark, "resumed-books"), interval, depth)


def write_book(spark, base):
    """Write the default sampled books and return rows per written partition."""
    rows = _sampled(spark, base, 60_000, 10, write_tasks(spark)).withColumnRenamed("file_date", "date") \
        .withColumn("interval", F.lit("1m")).withColumn("depth", F.lit(10))
    path = work_dir(spark, "book")
    _write(rows, path, ["symbol", "date", "interval", "depth"], ["ts", "line_no"], level=SAMPLED_BOOKS_LEVEL, dealt=True)
    from depthbook.jobs.archive_jobs import SAMPLED_SCHEMA
    return partition_counts(spark.read.schema(SAMPLED_SCHEMA).parquet(path), ["symbol", "date"])


def verify_write(spark, base, verify: bool = True):
    """Write the default sampled books, read them back and compare rows per partition.
    With ``verify`` off nothing is compared and no row comes back."""
    from depthbook.jobs.archive_jobs import SAMPLED_SCHEMA
    t, day = _t(spark, base), ["symbol", "date"]
    rp = Replay(t.archive_lines, t.archive_files)
    rows = sampled_books(rp, 60_000, 10, write_tasks(spark)).withColumnRenamed("file_date", "date") \
        .withColumn("interval", F.lit("1m")).withColumn("depth", F.lit(10))
    path = work_dir(spark, "book")
    _write(rows, path, ["symbol", "date", "interval", "depth"], ["ts", "line_no"], level=SAMPLED_BOOKS_LEVEL, dealt=True)
    found = partition_counts(spark.read.schema(SAMPLED_SCHEMA).parquet(path), day)
    # Each sample gives a book, so the samples tell how many there have to be without a second replay.
    headers = rp.ok_headers.select("file_id", "line_no", "symbol", F.col("file_date").alias("date"))
    samples = bucket_samples(rp.ok_headers, 60_000).join(headers, ["file_id", "line_no"])
    counts = verify_counts(partition_counts(samples, day), found, day)
    return counts if verify else counts.where(F.lit(False))


# ---- live feed ----------------------------------------------------------------------------

def parse_feed(spark, base):
    return fd.parse_feed(_t(spark, base).feed_lines)


def parse_snapshots(spark, base):
    return fd.parse_snapshots(_t(spark, base).feed_snapshots)


def filter_symbols(spark, base):
    t = _t(spark, base)
    return fd.filter_symbols(fd.parse_feed(t.feed_lines), t.pairs).select("recv_seq", "symbol")


def interleave_feed(spark, base):
    t = _t(spark, base)
    return fd.interleave_feed(t.feed_lines, t.feed_snapshots)


def _sequenced(spark, base):
    t = _t(spark, base)
    snaps = fd.parse_snapshots(t.feed_snapshots)
    return fd.sequence(snaps, fd.depth_diffs(t.feed_lines)), snaps


def sequence_feed(spark, base):
    seq, _ = _sequenced(spark, base)
    return seq.select("recv_seq", "conn_id", "symbol", "epoch", "outcome")


def feed_gaps(spark, base):
    seq, _ = _sequenced(spark, base)
    return fd.feed_gaps(seq)


def day_rolls(spark, base):
    seq, _ = _sequenced(spark, base)
    return fd.day_rolls(seq)


def live_coverage_windows(spark, base, max_gap_ms: int = 60_000):
    """Spans of time in which the live capture has an unbroken book per symbol."""
    seq, _ = _sequenced(spark, base)
    return fd.coverage_windows(seq, max_gap_ms)


def feed_drop_reasons(spark, base):
    seq, snaps = _sequenced(spark, base)
    return fd.drop_reasons(seq, snaps)


def feed_completeness_daily(spark, base):
    seq, _ = _sequenced(spark, base)
    return fd.completeness_daily(seq)


def feed_vs_archive_overlap(spark, base):
    """Shared update ids of the live capture and the delivered archives, per archive."""
    return feed_archive_overlap(archive_unpack_job(spark, base), fd.depth_diffs(_t(spark, base).feed_lines))


def dedupe_landed_feed(spark, base):
    return fd.dedupe_report(_t(spark, base).feed_lines)


def feed_latency_quantiles(spark, base):
    return fd.latency_quantiles(_t(spark, base).feed_lines)


def late_arrivals_report(spark, base, threshold_ms: int = 1000):
    return fd.late_arrivals(_t(spark, base).feed_lines, threshold_ms)


def connection_sessions(spark, base):
    t = _t(spark, base)
    return fd.connection_sessions(t.feed_lines, t.feed_snapshots)


def feed_capture_job(spark, base):
    t = _t(spark, base)
    return _capture_job(spark, t.feed_lines, t.feed_snapshots, t.pairs, work_dir(spark, "capture"))


def backlog_capture_job(spark, base, batch_rows: int = 1000):
    """Capture the whole feed in batches of ``batch_rows``; returns what each batch took in and kept."""
    t, path = _t(spark, base), work_dir(spark, "capture")
    _capture_job(spark, t.feed_lines, t.feed_snapshots, t.pairs, path, batch_rows)
    return capture_progress(spark, path)


def capture_day_files(spark, base):
    """Files and rows of each symbol's day in a fresh capture table, and whether the day is closed."""
    t, path = _t(spark, base), work_dir(spark, "capture")
    _capture_job(spark, t.feed_lines, t.feed_snapshots, t.pairs, path)
    return _day_files(spark, path)


def publish_closed_days_job(spark, base):
    """One file per symbol and finished UTC day of a fresh capture table, ready to hand on."""
    t, path = _t(spark, base), work_dir(spark, "capture")
    _capture_job(spark, t.feed_lines, t.feed_snapshots, t.pairs, path)
    return publish_closed_days(spark, path, work_dir(spark, "published"))


def live_book_job(spark, base, interval: str = "1m", depth: int = 20):
    """Order books rebuilt from the live capture, per connection and symbol at one-minute samples."""
    return _live_book_job(spark, feed_capture_job(spark, base), work_dir(spark, "live-books"), interval, depth)


def capture_repair_job(spark, base):
    """The live capture's updates, with those that it missed filled from the delivered archives."""
    return _repair_job(spark, feed_capture_job(spark, base), archive_unpack_job(spark, base), work_dir(spark, "updates"))


# ---- planning and storage -----------------------------------------------------------------

def validate_requests(spark, base):
    return bf.validate_requests(_t(spark, base).backfill_requests).select(
        "request_id", "interval_ms", "interval_label", "end_date", "days", "error", "valid")


def interval_parse(spark, base):
    return bf.interval_parse(_t(spark, base).backfill_requests)


def plan_days(spark, base):
    return bf.plan_days(_t(spark, base).backfill_requests)


def pending_days(spark, base):
    t = _t(spark, base)
    return bf.pending_days(t.backfill_requests, t.stored_outputs)


def next_window(spark, base):
    t = _t(spark, base)
    return bf.next_window(t.stored_outputs, t.pairs)


def outcome_rollup(spark, base):
    t = _t(spark, base)
    plan = bf.plan_rows(t.backfill_requests)
    from depthbook.operators.replay import archive_status as status_of, message_headers
    fields = depth_fields(t.archive_lines)
    status = status_of(fields, message_headers(fields), t.archive_files)
    return bf.outcome_rollup(bf.day_statuses(plan, t.stored_outputs, t.archive_files, status))


def output_path(spark, base, label: str = "1m", depth: int = 10):
    return bf.output_paths(_t(spark, base).archive_files, label, depth)


def list_book(spark, base):
    return stg.list_book(_t(spark, base).stored_outputs)


def publish_manifest_job(spark, base):
    return stg.publish_manifest(_t(spark, base).stored_outputs)


def storage_by_symbol(spark, base):
    t = _t(spark, base)
    return stg.storage_by_symbol(t.stored_outputs, t.archive_files)


def symbol_universe_check(spark, base):
    t = _t(spark, base)
    feed_syms = fd.parse_feed(t.feed_lines).select("symbol").where(F.col("symbol").isNotNull())
    return stg.symbol_universe(t.pairs, t.archive_files, feed_syms, t.stored_outputs, t.backfill_requests)


def backfill_job(spark, base):
    t = _t(spark, base)
    return _backfill_job(spark, t.backfill_requests, t.archive_files, t.archive_lines, t.stored_outputs,
                         work_dir(spark, "backfill"))


def scheduled_window_job(spark, base):
    t = _t(spark, base)
    return _scheduled_job(spark, t.stored_outputs, t.archive_files, t.archive_lines, t.pairs,
                          work_dir(spark, "scheduled"))
