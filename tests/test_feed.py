"""Relational feed sequencing compared with an independent sequential fold."""

import collections
import math

import pytest

import fold
from depthbook.operators import feed
from depthbook.sources.tables import read_table


def _n(x):
    return None if x is None or (isinstance(x, float) and math.isnan(x)) else int(x)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sequence_matches_fold(spark, data_dir, scale, small_pieces):
    base = f"{data_dir}/{scale}"
    fl, fs = read_table(spark, base, "feed_lines"), read_table(spark, base, "feed_snapshots")
    got = {r.recv_seq: (r.conn_id, r.symbol, r.epoch, r.outcome) for r in feed.sequence_feed(fl, fs).collect()}
    evs = collections.defaultdict(list)
    for r in feed.parse_snapshots(fs).collect():
        evs[(r.conn_id, r.symbol)].append(dict(recv_seq=r.recv_seq, is_snapshot=True, snap_id=r.snap_id,
                                               first_id=None, final_id=None, prev_final_id=None))
    for r in feed.depth_diffs(fl).collect():
        evs[(r.conn_id, r.symbol)].append(dict(recv_seq=r.recv_seq, is_snapshot=False, snap_id=None,
                                               first_id=_n(r.first_id), final_id=_n(r.final_id),
                                               prev_final_id=_n(r.prev_final_id)))
    exp = {}
    for (conn, sym), e in evs.items():
        e.sort(key=lambda x: x["recv_seq"])
        for seq, (ep, out) in fold.sequence_events(e).items():
            exp[seq] = (conn, sym, ep, out)
    assert got == exp
    assert {"accepted", "gate", "gap", "after_gap", "stale"} <= {v[3] for v in got.values()}


def test_parse_feed_keeps_case_distinct_fields(spark):
    # Made-up envelope for the test: E/e and U/u differ only by case.
    line = ('{"stream":"abcusdt@depth20@100ms","data":{"e":"depthUpdate","E":1000,"T":999,"U":5,"u":9,'
            '"pu":4,"b":[["1.5","2"]],"a":[]}}')
    df = spark.createDataFrame([(1, 7, None, line), (2, 7, None, '{"result":null,"id":1}')],
                               "recv_seq bigint, conn_id bigint, recv_ts timestamp_ntz, line string")
    rows = feed.parse_feed(df).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.symbol, r.event_type, r.event_ms, r.txn_ms, r.first_id, r.final_id, r.prev_final_id) == \
        ("ABCUSDT", "depthUpdate", 1000, 999, 5, 9, 4)
    assert r.bids == [["1.5", "2"]] and r.asks == []
