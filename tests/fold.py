"""Expected results for the replay and sequencing tests, worked out from their definitions in
plain Python.

A book isn't replayed here. Each applied message knows all level updates since the latest
snapshot, and a side of the book follows from them: the last update of each price text
counts, and prices whose last quantity is zero are out.
"""

from __future__ import annotations

import json
import math
import re
from typing import NamedTuple


class Number(str):
    """A JSON number, kept as the text it was written with."""


def _refuse(constant):
    raise ValueError(constant)


def load(line):
    """(value, True) of a line of JSON, (None, False) for anything else."""
    try:
        return json.loads(line, parse_int=Number, parse_float=Number, parse_constant=_refuse), True
    except (TypeError, ValueError):
        return None, False


def value_of(text):
    """The number that a text reads as, NaN if it doesn't."""
    try:
        return float(text)
    except ValueError:
        return math.nan


def whole(value):
    """A JSON number as a 64-bit integer, None if it isn't one."""
    if isinstance(value, Number) and re.fullmatch("-?[0-9]+", value) and -2**63 <= int(value) < 2**63:
        return int(value)
    return None


class Message(NamedTuple):
    """An applied message; ``updates`` are those of its side ("b" or "a") since the latest snapshot."""

    line_no: int
    ts: int | None
    cts: int | None
    u: int | None
    seq: int | None
    log: list
    first: int
    last: int

    def updates(self, side):
        return [level for message in self.log[self.first:self.last + 1] for level in message[side]]

    def top(self, side, depth):
        """The best ``depth`` levels. Of equal numbers, the one that has been in the book longer comes first."""
        seen = {}
        for place, (price, qty) in enumerate(self.updates(side)):
            since = seen.get(price, (None,))[0]
            seen[price] = (None, None) if value_of(qty) == 0 else (place if since is None else since, str(qty))
        best_first = -1 if side == "b" else 1

        def rank(item):
            number = value_of(item[0])
            return (0.0 if math.isnan(number) else number) * best_first, item[1][0]

        live = [item for item in seen.items() if item[1][0] is not None]
        return [(str(price), qty) for price, (_, qty) in sorted(live, key=rank)[:depth]]


def archive_messages(lines):
    """("ok", applied messages) of an archive given as (line_no, text) in order, or ("failed", [])."""
    values = [(line_no, *load(text)) for line_no, text in lines]
    if any(valid and not isinstance(value, dict) for _, value, valid in values):
        return "failed", []
    log, rows, start = [], [], None
    for line_no, value, valid in values:
        kind = value.get("type") if valid else None
        if kind != "snapshot" and (kind != "delta" or start is None):
            continue
        data = value["data"] if isinstance(value.get("data"), dict) else {}
        sides = {side: data.get(side) if data.get(side) is not None else [] for side in "ba"}
        if not all(isinstance(s, list) and all(isinstance(x, list) and len(x) == 2 for x in s) for s in sides.values()):
            return "failed", []
        start = len(log) if kind == "snapshot" else start
        log.append({"line_no": line_no, **sides})
        rows.append(Message(line_no, whole(value.get("ts")), whole(value.get("cts")), whole(data.get("u")),
                            whole(data.get("seq")), log, start, len(log) - 1))
    return ("ok", rows) if rows else ("failed", [])


def sample(rows, interval_ms):
    """Last message (greatest ts, then line_no) of each bucket; those without ts are a bucket of their own."""
    buckets = {}
    for row in rows:
        buckets.setdefault(None if row.ts is None else row.ts // interval_ms * interval_ms, []).append(row)
    return {bucket: max(found, key=lambda r: (r.ts or 0, r.line_no)) for bucket, found in buckets.items()}


def sequence_events(events):
    """Sequential feed sequencing of one (connection, symbol) stream.

    events: list of dicts in arrival order with keys recv_seq, is_snapshot, snap_id,
    first_id, final_id, prev_final_id. Returns {recv_seq: (epoch, outcome)} for diffs.
    """
    out = {}
    epoch, snap, gate_open, last_final, broken = 0, None, False, None, False
    for ev in events:
        if ev["is_snapshot"]:
            epoch += 1
            snap, gate_open, last_final, broken = ev["snap_id"], False, None, False
            continue
        if epoch == 0:
            out[ev["recv_seq"]] = (0, "no_snapshot")
            continue
        ids = (ev["first_id"], ev["final_id"], ev["prev_final_id"])
        if snap is None or any(x is None for x in ids) or ev["final_id"] <= snap:
            out[ev["recv_seq"]] = (epoch, "stale")
            continue
        if broken:
            out[ev["recv_seq"]] = (epoch, "after_gap")
            continue
        if not gate_open:
            if ev["first_id"] <= snap <= ev["final_id"]:
                gate_open = True
                last_final = ev["final_id"]
                out[ev["recv_seq"]] = (epoch, "accepted")
            else:
                out[ev["recv_seq"]] = (epoch, "gate")
            continue
        if ev["prev_final_id"] != last_final:
            broken = True
            out[ev["recv_seq"]] = (epoch, "gap")
            continue
        last_final = ev["final_id"]
        out[ev["recv_seq"]] = (epoch, "accepted")
    return out
