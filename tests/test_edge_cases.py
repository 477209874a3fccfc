"""Replay and parsing rules on small hand-built archives (made-up lines for the test)."""

import datetime as dt

from pyspark.sql import functions as F

import fold
from depthbook.functions.scalars import interval_fields, parse_interval
from depthbook.operators.replay import Replay, message_books, sampled_books

SCHEMA = "line_id bigint, file_id bigint, symbol string, file_date date, path string, line_no bigint, line string"


def _msg(ts, typ, b=None, a=None, extra=""):
    parts = [] if b is None else [f'"b":{b}']
    parts += [] if a is None else [f'"a":{a}']
    ts_txt = "null" if ts is None else str(ts)
    return f'{{"ts":{ts_txt},"type":"{typ}","data":{{"u":1,"seq":2{"," if parts else ""}{",".join(parts)}}}{extra}}}'


ARCHIVE = [
    _msg(5, "delta", '[["9","1"]]'),                                  # before the first snapshot: ignored
    _msg(10, "snapshot", '[["100","1"],["100.0","2"],["99","3"],["x","4"]]', '[["101","1"],["102","2"]]'),
    _msg(20, "delta", '[["100","0"],["100","5"]]'),                   # removed then re-inserted: moves last
    _msg(30, "delta", '[["98","0e3"],[99.50,"7"]]', '[["101","0.0"]]'),  # absent removal; numeric price text
    "",                                                                # blank line: skipped
    "not json",
    _msg(25, "Delta", '[["1","1"]]'),                                  # mis-cased type: skipped
    _msg(None, "delta", '[["97","x"]]'),                               # NULL ts; non-numeric qty stays
    _msg(70_000, "snapshot", '[["50","1"]]', None),                    # new epoch clears the book
    _msg(70_001, "delta", '[["51","1"],["51","2"]]'),                  # duplicate in one message: last wins
]


def _lines(spark, texts, file_id=1):
    rows = [(file_id * 1000 + i, file_id, "ABCUSDT", dt.date(2025, 5, 1), "archives/v/ABCUSDT/x.zip", i + 1, t)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def _books(df):
    return {r.line_no: ([(x.price, x.qty) for x in r.bids], [(x.price, x.qty) for x in r.asks])
            for r in df.collect()}


def test_message_books_follow_the_rules(spark):
    lines = _lines(spark, ARCHIVE)
    got = _books(message_books(Replay(lines), 10))
    status, rows = fold.archive_messages(list(enumerate(ARCHIVE, 1)))
    assert status == "ok"
    assert got == {r.line_no: (r.top("b", 10), r.top("a", 10)) for r in rows}
    # after line 3 the re-inserted "100" ranks after "100.0" (equal numbers by insertion)
    assert got[3][0][:2] == [("100.0", "2"), ("100", "5")]
    # non-numeric price ranks as 0: last among bids
    assert got[2][0][-1] == ("x", "4")
    assert got[4][0][2] == ("99.50", "7")
    assert got[10] == ([("51", "2"), ("50", "1")], [])
    assert 1 not in got and 5 not in got and 7 not in got


def test_sampled_books_buckets_and_null_ts(spark):
    lines = _lines(spark, ARCHIVE)
    rows = {r.ts: r for r in sampled_books(Replay(lines), 60_000, 2).collect()}
    assert set(rows) == {0, 60_000, None}
    assert rows[0].line_no == 4 and rows[0].source_ts == 30
    assert rows[None].line_no == 8 and [(x.price, x.qty) for x in rows[None].bids][:1] == [("100.0", "2")]
    assert rows[60_000].line_no == 10


def test_fatal_lines_fail_only_their_archive(spark):
    good = _lines(spark, ARCHIVE, 1)
    bad_levels = _lines(spark, [_msg(1, "snapshot", '[["1","2","3"]]')], 2)
    not_object = _lines(spark, [_msg(1, "snapshot", '[["1","2"]]'), "[1,2]"], 3)
    no_snapshot = _lines(spark, [_msg(1, "delta", '[["1","2"]]')], 4)
    status = {r.file_id: (r.status, r.reason) for r in
              Replay(good.unionByName(bad_levels).unionByName(not_object).unionByName(no_snapshot)).status.collect()}
    assert status == {1: ("ok", None), 2: ("failed", "bad_levels"), 3: ("failed", "not_object"),
                      4: ("failed", "no_snapshot")}


def test_interval_texts(spark):
    # Made-up interval texts for the test.
    texts = ["1m", "15m", "1.50m", " RAW ", "", "250ms", "0.5s", "0m", "-1m", "5x", "2h", "1.0h", ".5s"]
    df = spark.createDataFrame([(t,) for t in texts], "interval string")
    iv = interval_fields("interval")
    got = {r.interval: (r.ms, r.label, r.ok) for r in
           df.select("interval", iv["ms"].alias("ms"), iv["label"].alias("label"), iv["ok"].alias("ok")).collect()}
    assert got["1m"] == (60000, "1m", True)
    assert got["15m"] == (900000, "15m", True)
    assert got["1.50m"] == (90000, "1.5m", True)
    assert got[" RAW "] == (200, "raw", True) and got[""] == (200, "raw", True)
    assert got["250ms"] == (250, "250ms", True)
    assert got["0.5s"] == (500, "0.5s", True)
    assert got["1.0h"] == (3600000, "1h", True)
    assert got[".5s"] == (500, "0.5s", True)
    for bad in ("0m", "-1m", "5x"):
        assert got[bad] == (None, None, False)
    for t in texts:
        if got[t][2]:
            assert parse_interval(t) == got[t][:2]


def test_zero_quantities(spark):
    from depthbook.functions.scalars import is_zero_qty
    df = spark.createDataFrame([(q,) for q in ["0", "0.0", "0.000", "0e3", "-0", "x", "", "NaN", "-1", "2.5"]],
                               "q string")
    got = {r.q: r.z for r in df.select("q", is_zero_qty("q").alias("z")).collect()}
    assert [k for k, v in got.items() if v] == ["0", "0.0", "0.000", "0e3", "-0"]


def test_encode_levels(spark):
    from depthbook.functions.scalars import encode_pairs
    df = spark.createDataFrame([([["1.5", "2"], ["1.4", "3"]],), ([],), (None,)], "l array<array<string>>")
    assert [r.t for r in df.select(encode_pairs("l").alias("t")).collect()] == \
        ['[["1.5", "2"], ["1.4", "3"]]', "[]", "[]"]


def test_bucket_floor_for_negative_ts(spark):
    from depthbook.functions.scalars import bucket_start
    df = spark.createDataFrame([(-7,), (7,)], "ts bigint")
    assert [r.b for r in df.select(bucket_start("ts", 5).alias("b")).collect()] == [-10, 5]


def test_running_count_over_ranges_equals_window(spark, small_pieces):
    from pyspark.sql import Window
    from depthbook.functions.prefix import running_count
    df = spark.range(0, 200).select((F.col("id") % 3).alias("k"), (F.col("id") * 7 % 200).alias("o"),
                                    (F.col("id") % 5 == 0).alias("f"))
    got = running_count(df, ["k"], "o", F.col("f"), "n")
    w = Window.partitionBy("k").orderBy("o").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    exp = df.withColumn("n", F.sum(F.col("f").cast("bigint")).over(w))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, exp.collect()))
