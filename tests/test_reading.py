"""Reading of JSON lines, days and symbols at their limits (made-up lines for the test)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from depthbook.functions.scalars import clean_symbol, utc_day
from depthbook.operators.feed import connection_sessions
from depthbook.operators.parse import parse_depth_lines

SCHEMA = "line_id bigint, file_id bigint, symbol string, file_date date, path string, line_no bigint, line string"


def _lines(spark, *texts):
    return spark.createDataFrame([(i, 1, "ABCUSDT", dt.date(2025, 5, 1), "p", i, t) for i, t in enumerate(texts)], SCHEMA)


@pytest.mark.parametrize("text, valid", [
    ('{"note":["a,1,b"],"ts":1}', True),
    ('{"note":["a\\\\",1,"b\\",2,"],"ts":1}', True),
    ('{"ts":1,"ts":2}', True),
    ('{"ts":1} x', False),
    ('{"ts":1},{"ts":2}', False),
    ('{"b":[.5]}', False),
    ('{"b":[01]}', False),
    ("", False),
    (None, False),
])
def test_validity_is_judged_on_the_line_as_written(spark, text, valid):
    assert bool(parse_depth_lines(_lines(spark, text)).first()["is_json"]) is valid


def test_numbers_keep_their_text_and_last_key_wins(spark):
    row = parse_depth_lines(_lines(spark, '{"ts":1,"ts":2,"data":{"u":7,"b":[[1.50,"2"],["a,3,b",4e0]]}}')).first()
    assert (row["ts"], row["u"], row["b"]) == (2, 7, [["1.50", "2"], ["a,3,b", "4e0"]])


def test_days_reach_from_year_1_to_9999(spark):
    times = [-62_135_596_800_001, -62_135_596_800_000, -1, 0, 16_725_225_600_000, 253_402_300_799_999, 253_402_300_800_000, None]
    days = [r[0] for r in spark.createDataFrame([(t,) for t in times], "t bigint").select(utc_day("t").cast("string")).collect()]
    assert days == [None, "0001-01-01", "1969-12-31", "1970-01-01", "2500-01-01", "9999-12-31", None, None]


def test_symbols_lose_white_space_of_any_kind(spark):
    assert spark.range(1).select(clean_symbol(F.lit("\t abcUsdt\r\n"))).first()[0] == "ABCUSDT"


def test_sessions_last_to_the_microsecond(spark):
    start = dt.datetime(2025, 5, 1)
    rows = [(1, 1, start, "{}"), (2, 1, start + dt.timedelta(microseconds=1_500_001), "{}")]
    feed = spark.createDataFrame(rows, "recv_seq bigint, conn_id bigint, recv_ts timestamp_ntz, line string")
    snapshots = spark.createDataFrame([], "conn_id bigint")
    assert connection_sessions(feed, snapshots).first()["duration_s"] == 1.500001
