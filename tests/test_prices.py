"""Price bars, correlations of returns and spans of live coverage against plain Python."""

import datetime as dt
import math
import random
from itertools import combinations

import numpy as np

from depthbook.operators.feed import coverage_windows
from depthbook.operators.prices import FRAMES, price_bars, return_correlations

DAY = dt.date(2025, 5, 1)
MIDNIGHT = 1_746_057_600_000


def test_bars_equal_a_plain_grouping(spark):
    rng = random.Random(3)
    rows = [(f, n, "ABC" if f < 3 else "XYZ", MIDNIGHT + rng.randrange(0, 9_000_000, 20_000) - 4_000_000,
             float(rng.randrange(90, 100)), 1.0, float(rng.randrange(100, 110)), 1.0) for f in range(5) for n in range(60)]
    venues = {0: "a", 1: "b", 2: "a", 3: "a", 4: "a"}
    states = spark.createDataFrame(rows, "file_id bigint, line_no bigint, symbol string, ts bigint, bid double, bid_qty double, ask double, ask_qty double")
    files = spark.createDataFrame(list(venues.items()), "file_id bigint, venue string")
    bars = {}
    for f, n, symbol, ts, bid, _, ask, _ in sorted(rows, key=lambda r: (r[3], r[0], r[1])):
        for frame, length in FRAMES.items():
            bars.setdefault((venues[f], symbol, frame, ts - ts % length), []).append((bid + ask) / 2)
    found = {tuple(r)[:4]: tuple(r)[4:] for r in price_bars(states, files).select(
        "venue", "symbol", "frame", "start_ms", "states", "open", "high", "low", "close").collect()}
    assert found == {k: (len(m), m[0], max(m), min(m), m[-1]) for k, m in bars.items()}


def plain_returns(quotes):
    """Mean return by symbol and instant: every instant of an archive looks up its latest quote."""
    gains = {}
    for f in {q[0] for q in quotes}:
        own = sorted((q[3], q[4]) for q in quotes if q[0] == f and q[3] is not None and q[4] is not None and 0 < q[4] < math.inf)
        symbol = next(q[1] for q in quotes if q[0] == f)
        prices = [(t, [mid for ts, mid in own if ts <= t][-1]) for t in range(MIDNIGHT, MIDNIGHT + 86_400_000, 300_000)
                  if own and own[0][0] <= t <= own[-1][0]]
        for (_, old), (t, new) in zip(prices, prices[1:]):
            gains.setdefault(symbol, {}).setdefault(t, []).append(math.log(new / old))
    return {s: {t: sum(g) / len(g) for t, g in by.items()} for s, by in gains.items()}


def test_correlations_equal_a_plain_lookup(spark):
    rng = random.Random(5)
    symbols = ["B", "A", "C", "A", "still", "short"]
    quotes = []
    for f, symbol in enumerate(symbols):
        # From before midnight on, with pauses; the last archive is too short to compare.
        minutes = range(-10, 30 if symbol == "short" else 400)
        for minute in (m for m in minutes if rng.random() < 0.4):
            mid = 5.0 if symbol == "still" else 100 + rng.random()
            quotes.append((f, symbol, DAY, MIDNIGHT + minute * 60_000, rng.choice([mid] * 9 + [0.0 if symbol != "still" else mid])))
        quotes += [(f, symbol, DAY, None, 7.0), (f, symbol, DAY, MIDNIGHT + 90_000_000, float("nan"))]
    gains = plain_returns(quotes)
    expected = {}
    for a, b in combinations(sorted(gains), 2):
        shared = sorted(gains[a].keys() & gains[b].keys())
        if len(shared) >= 30:
            x, y = ([gains[s][t] for t in shared] for s in (a, b))
            expected[a, b] = (len(shared), None if "still" in (a, b) else float(np.corrcoef(x, y)[0, 1]))
    frame = spark.createDataFrame(quotes, "file_id bigint, symbol string, file_date date, ts bigint, mid double")
    found = {(r.symbol_a, r.symbol_b): (r.instants, r.correlation) for r in return_correlations(frame).collect()}
    assert found.keys() == expected.keys() and len(found) == 6
    for pair, (instants, correlation) in expected.items():
        assert found[pair][0] == instants
        assert found[pair][1] is None if correlation is None else abs(found[pair][1] - correlation) < 2e-9


def test_spans_join_over_connections(spark):
    rows = [("A", 1, 1, 0), ("A", 1, 1, 900_000), ("A", 2, 1, 100), ("A", 2, 1, 200), ("A", 3, 1, 960_000),  # inside, then just near enough
            ("A", 1, 2, 1_020_001), ("A", 1, 2, None), ("B", 1, 1, 5)]
    seq = spark.createDataFrame([(*r, "accepted") for r in rows] + [("B", 1, 1, 9_000, "stale")],
                                "symbol string, conn_id bigint, epoch bigint, event_ms bigint, outcome string")
    found = sorted(tuple(r) for r in coverage_windows(seq).select("symbol", "from_ms", "to_ms", "connections", "diffs").collect())
    assert found == [("A", 0, 960_000, 3, 5), ("A", 1_020_001, 1_020_001, 1, 1), ("B", 5, 5, 1, 1)]
