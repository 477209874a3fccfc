"""Relational replay compared with an expected result from its definition."""

import pytest
from pyspark.sql import functions as F

import fold
from depthbook.operators.replay import Replay, as_of_books, message_books, sampled_books
from depthbook.sources.tables import read_table


def _expected(lines):
    pdf = lines.select("file_id", "line_no", "line").toPandas().sort_values(["file_id", "line_no"])
    out = {}
    for fid, g in pdf.groupby("file_id"):
        status, rows = fold.archive_messages(list(zip(g.line_no, g.line)))
        out[int(fid)] = (status, rows)
    return out


def _levels(side):
    return [(x["price"], x["qty"]) for x in side]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sampled_books_match_fold(spark, data_dir, scale, small_pieces):
    base = f"{data_dir}/{scale}"
    lines, files = read_table(spark, base, "archive_lines"), read_table(spark, base, "archive_files")
    got = {(r.file_id, r.ts): (r.line_no, r.source_ts, _levels(r.bids), _levels(r.asks))
           for r in sampled_books(Replay(lines, files), 60_000, 10).collect()}
    exp = {}
    for fid, (status, rows) in _expected(lines).items():
        if status == "ok":
            for bucket, r in fold.sample(rows, 60_000).items():
                exp[(fid, bucket)] = (r.line_no, r.ts, r.top("b", 10), r.top("a", 10))
    assert got == exp


def test_message_books_match_fold(spark, data_dir, small_pieces):
    base = f"{data_dir}/sf0.001"
    lines, files = read_table(spark, base, "archive_lines"), read_table(spark, base, "archive_files")
    got = {(r.file_id, r.line_no): (r.ts, r.cts, r.u, r.seq, _levels(r.bids), _levels(r.asks))
           for r in message_books(Replay(lines, files), 200).collect()}
    exp = {}
    for fid, (status, rows) in _expected(lines).items():
        if status == "ok":
            for r in rows:
                exp[(fid, r.line_no)] = (r.ts, r.cts, r.u, r.seq, r.top("b", 200), r.top("a", 200))
    assert got == exp


def test_archive_status_matches_fold(spark, data_dir):
    base = f"{data_dir}/odd"
    lines, files = read_table(spark, base, "archive_lines"), read_table(spark, base, "archive_files")
    got = {r.file_id: r.status for r in Replay(lines, files).status.collect()}
    exp = {fid: st for fid, (st, _) in _expected(lines).items()}
    listed = {r.file_id for r in files.select("file_id").collect()}
    for fid in listed - set(exp):
        exp[fid] = "empty"
    assert got == exp


def test_book_as_of_matches_fold(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    lines, files = read_table(spark, base, "archive_lines"), read_table(spark, base, "archive_files")
    step = 3_600_000
    got = {(r.file_id, r.instant_ms): (r.last_line_no, _levels(r.bids), _levels(r.asks))
           for r in as_of_books(Replay(lines, files), files, step, 5).collect()}
    days = {r.file_id: r.d for r in files.select("file_id", F.datediff("file_date", F.lit("1970-01-01"))
                                                  .alias("d")).collect()}
    exp = {}
    for fid, (status, rows) in _expected(lines).items():
        if status != "ok":
            continue
        d0 = days[fid] * 86_400_000
        for k in range(24):
            inst = d0 + k * step
            best = [r for r in rows if r[1] is not None and r[1] <= inst]
            if best:
                r = max(best, key=lambda x: x[0])
                exp[(fid, inst)] = (r.line_no, r.top("b", 5), r.top("a", 5))
    assert got == exp
