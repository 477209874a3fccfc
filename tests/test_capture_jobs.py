"""Jobs on the capture table and resumed conversions, compared with plain Python over the same rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

import fold
from depthbook.jobs import capture_jobs
from depthbook.operators.replay import Replay, message_books, sampled_books
from depthbook.session import apply_engine_conf
from depthbook.sources.tables import read_table

CAPTURE = "conn_id bigint, symbol string, recv_seq bigint, event_type string, snap_id bigint, event_ms bigint, final_id bigint, " \
          "bids array<array<string>>, asks array<array<string>>"


def levels(side):
    return [(x["price"], x["qty"]) for x in side]


def test_best_prices_equal_those_of_whole_books(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    rp = Replay(read_table(spark, base, "archive_lines"), read_table(spark, base, "archive_files"))
    first = lambda books, n: sorted((r.file_id, r.line_no, levels(r.bids)[:n], levels(r.asks)[:n]) for r in books.collect())
    assert first(message_books(rp, 1), 1) == first(message_books(rp, 2), 1)
    assert first(sampled_books(rp, 60_000, 1), 1) == first(sampled_books(rp, 60_000, 3), 1)


def captured(spark, rows):
    return spark.createDataFrame(rows, CAPTURE).withColumn("date", F.lit(None).cast("date"))


def test_live_books_go_on_over_days_and_start_again_with_snapshots(spark, tmp_path):
    apply_engine_conf(spark)
    day = 86_400_000
    # Made-up capture: two connections and a symbol each, a snapshot in the middle, and a row without time.
    rows = [(1, "AUSDT", 1, "snapshot", 7, 1_000, None, [["9", "1"], ["8.0", "2"]], [["10", "1"]]),
            (1, "AUSDT", 2, "depthUpdate", None, 2_000, 8, [["9", "0"], ["8", "5"]], None),
            (1, "AUSDT", 4, "depthUpdate", None, day + 1, 9, [], [["10", "0.0"]]),
            (1, "AUSDT", 6, "snapshot", 20, day + 60_000, None, [["1", "x"]], []),
            (1, "AUSDT", 7, "depthUpdate", None, None, 21, [], [["2", "3"]]),
            (2, "AUSDT", 3, "snapshot", 1, 1_500, None, [], [["11", "4"]])]
    found = {(r.conn_id, r.ts): (r.recv_seq, r.source_ts, r.snap_id, levels(r.bids), levels(r.asks))
             for r in capture_jobs.live_book_job(spark, captured(spark, rows), str(tmp_path / "books")).collect()}
    assert found == {
        (1, 0): (2, 2_000, 7, [("8.0", "2"), ("8", "5")], [("10", "1")]),
        (1, day): (4, day + 1, 7, [("8.0", "2"), ("8", "5")], []),
        (1, day + 60_000): (6, day + 60_000, 20, [("1", "x")], []),
        (1, None): (7, None, 20, [("1", "x")], [("2", "3")]),
        (2, 0): (3, 1_500, 1, [], [("11", "4")])}
