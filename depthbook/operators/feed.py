"""Live depth feed: envelope parsing, snapshot parsing, interleaving and sequencing.

Sequencing rules per (connection, symbol) in arrival order: each snapshot starts
an epoch with its ``snap_id`` (diffs before the first snapshot have no snapshot);
a diff with ``final_id <= snap_id`` (or any NULL id) is stale; the gate opens at
the first non-stale diff with ``first_id <= snap_id <= final_id`` (that diff is
accepted) and earlier non-stale diffs are dropped; after it each diff's
``prev_final_id`` must equal the previous accepted diff's ``final_id``, else that
diff is the gap and every later diff of the epoch is dropped.

All of it is relational: epochs are distributed running counts, the governing
snapshot is an equi-join on the epoch, the gate and the gap are per-epoch minima,
and "previous accepted diff" is a join on the position among post-gate diffs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depthbook.functions.prefix import positions, running_count, with_previous
from depthbook.functions.scalars import clean_symbol, epoch_ms_of_local, utc_day
from depthbook.operators.parse import integer_field, not_a_list, text_field, with_parsed_json
from depthbook.session import materialize

LEVELS_TYPE = "array<array<string>>"
FEED_COLUMNS = ("event_type", "snap_id", "event_ms", "txn_ms", "first_id", "final_id",
                "prev_final_id", "bids", "asks")


#: Struct fields are found by name regardless of case, so keys that differ in case alone are read apart.
_ENVELOPE = {"__v": f"struct<stream:variant,data:struct<e:variant,u:variant,pu:variant,b:{LEVELS_TYPE},a:{LEVELS_TYPE}>>",
             "__upper": "struct<data:struct<E:variant,T:variant,U:variant>>"}
_SNAPSHOT = f"struct<lastUpdateId:variant,E:variant,T:variant,bids:{LEVELS_TYPE},asks:{LEVELS_TYPE}>"


def _pairs(levels: Column, path: str) -> Column:
    """``levels``, read from ``path``; empty where there are none, NULL where they aren't a list."""
    return F.when(levels.isNull() & ~not_a_list(levels, path), F.array().cast(LEVELS_TYPE)).otherwise(levels)


def dedupe_lines(feed_lines: DataFrame) -> DataFrame:
    """One row per arrival position: rows landed twice share ``recv_seq`` and are copies."""
    return feed_lines.dropDuplicates(["recv_seq"])


def envelope_fields(feed_lines: DataFrame) -> DataFrame:
    """Every landed row with ``is_envelope`` (a JSON object with a text stream and an
    object data) and the parsed capture columns."""
    parsed = with_parsed_json(feed_lines, "line", **_ENVELOPE)
    v, data, upper = F.col("__v"), F.col("__v.data"), F.col("__upper.data")
    has_stream = F.schema_of_variant(v["stream"]) == "STRING"
    stream = F.try_variant_get(v["stream"], "$", "string")
    return parsed.select(
        *[c for c in feed_lines.columns],
        F.coalesce(has_stream & data.isNotNull(), F.lit(False)).alias("is_envelope"),
        v.isNotNull().alias("is_object"),
        F.upper(F.substring_index(stream, "@", 1)).alias("symbol"),
        text_field(data["e"]).alias("event_type"),
        F.lit(None).cast("bigint").alias("snap_id"),
        integer_field(upper["E"]).alias("event_ms"),
        integer_field(upper["T"]).alias("txn_ms"),
        integer_field(upper["U"]).alias("first_id"),
        integer_field(data["u"]).alias("final_id"),
        integer_field(data["pu"]).alias("prev_final_id"),
        _pairs(data["b"], "data.b").alias("bids"),
        _pairs(data["a"], "data.a").alias("asks"),
    )


def parse_feed(feed_lines: DataFrame) -> DataFrame:
    """Envelopes -> capture columns plus symbol, one row per distinct landed row."""
    env = envelope_fields(feed_lines).where("is_envelope")
    return dedupe_lines(env).select("recv_seq", "conn_id", "symbol", *FEED_COLUMNS)


def snapshot_fields(snapshots: DataFrame) -> DataFrame:
    """Every fetched body with ``is_snapshot`` (an object with an integer ``lastUpdateId``) and capture columns."""
    body, v = with_parsed_json(snapshots, "body", __v=_SNAPSHOT), F.col("__v")
    snap_id = integer_field(v["lastUpdateId"])
    return body.select(
        "fetch_id", "recv_seq", "conn_id", "symbol",
        F.lit("snapshot").alias("event_type"), snap_id.alias("snap_id"),
        integer_field(v["E"]).alias("event_ms"), integer_field(v["T"]).alias("txn_ms"),
        F.lit(None).cast("bigint").alias("first_id"), F.lit(None).cast("bigint").alias("final_id"),
        F.lit(None).cast("bigint").alias("prev_final_id"),
        _pairs(v["bids"], "bids").alias("bids"), _pairs(v["asks"], "asks").alias("asks"),
        snap_id.isNotNull().alias("is_snapshot"))


def parse_snapshots(snapshots: DataFrame) -> DataFrame:
    """Snapshot bodies with an integer ``lastUpdateId`` -> capture rows; error bodies dropped."""
    return snapshot_fields(snapshots).where("is_snapshot").drop("is_snapshot")


def depth_diffs(feed_lines: DataFrame) -> DataFrame:
    return parse_feed(feed_lines).where(F.col("event_type") == "depthUpdate")


def interleave(snaps: DataFrame, diffs: DataFrame) -> DataFrame:
    """Snapshots and diffs in one table with ``is_snapshot`` and ``pos`` (1.. per
    connection and symbol in arrival order)."""
    cols = ["recv_seq", "conn_id", "symbol", *FEED_COLUMNS]
    both = (snaps.select(*cols, F.lit(True).alias("is_snapshot"))
            .unionByName(diffs.select(*cols, F.lit(False).alias("is_snapshot"))))
    return positions(both, ["conn_id", "symbol"], "recv_seq", "pos")


def interleave_feed(feed_lines: DataFrame, snapshots: DataFrame) -> DataFrame:
    rows = interleave(parse_snapshots(snapshots), depth_diffs(feed_lines))
    return rows.select("recv_seq", "conn_id", "symbol", "event_type", "pos", "snap_id", "first_id",
                       "final_id", "prev_final_id")


KEYS = ["conn_id", "symbol"]
EPOCH = [*KEYS, "epoch"]
#: Where the sequencing of each connection and symbol stands after some of its rows: the number of
#: snapshots, the latest one's id, the last accepted diff (null while the gate is shut), whether a
#: gap has ended the epoch, and the latest arrival position.
STATE_SCHEMA = ("conn_id bigint, symbol string, epoch bigint, gov_snap_id bigint, last_final_id bigint, "
                "broken boolean, last_seq bigint")
#: Before every arrival position: stands for gates and gaps of rows that were sequenced earlier.
_BEFORE = -(1 << 63)


def numbered_events(snaps: DataFrame, diffs: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """Snapshots and diffs in one table with their ``epoch``; rows not behind ``state`` are left out."""
    cols = ["recv_seq", "conn_id", "symbol", *FEED_COLUMNS]
    both = (snaps.select(*cols, F.lit(True).alias("is_snapshot"))
            .unionByName(diffs.select(*cols, F.lit(False).alias("is_snapshot"))))
    if state is None:
        return running_count(both, KEYS, "recv_seq", F.col("is_snapshot"), "epoch")
    known = state.select(*KEYS, F.col("epoch").alias("epochs_before"), "last_seq")
    both = both.join(known, KEYS, "left").where(F.col("last_seq").isNull() | (F.col("recv_seq") > F.col("last_seq")))
    both = running_count(both, KEYS, "recv_seq", F.col("is_snapshot"), "epoch")
    return (both.withColumn("epoch", F.col("epoch") + F.coalesce("epochs_before", F.lit(0)))
            .drop("epochs_before", "last_seq"))


def outcomes(both: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """The diffs of ``numbered_events`` with their ``outcome``; see ``sequence``."""
    gov = both.where("is_snapshot").select(*EPOCH, F.col("snap_id").alias("gov_snap_id"))
    if state is not None:
        gov = gov.unionAll(state.where("epoch > 0").select(*EPOCH, "gov_snap_id"))
    d = both.where(~F.col("is_snapshot")).drop("is_snapshot", "snap_id").join(gov, EPOCH, "left")
    ids_known = (F.col("first_id").isNotNull() & F.col("final_id").isNotNull()
                 & F.col("prev_final_id").isNotNull() & F.col("gov_snap_id").isNotNull())
    d = d.withColumn("stale", (F.col("epoch") >= 1) & ~F.coalesce(
        ids_known & (F.col("final_id") > F.col("gov_snap_id")), F.lit(False)))
    live = d.where((F.col("epoch") >= 1) & ~F.col("stale"))
    opens = (F.col("first_id") <= F.col("gov_snap_id")) & (F.col("gov_snap_id") <= F.col("final_id"))
    gates = live.where(opens).select(*EPOCH, "recv_seq")
    if state is not None:
        gates = gates.unionAll(state.where("last_final_id is not null").select(*EPOCH, F.lit(_BEFORE)))
    gates = gates.groupBy(*EPOCH).agg(F.min("recv_seq").alias("gate_seq"))
    cand = live.join(gates, EPOCH).where(F.col("recv_seq") >= F.col("gate_seq"))
    cand = positions(cand.select(*EPOCH, "recv_seq", "final_id", "prev_final_id", "first_id"), EPOCH, "recv_seq", "cpos")
    earlier = None if state is None else state.where("last_final_id is not null").select(
        *EPOCH, F.lit(0).cast("bigint").alias("cpos"), F.col("last_final_id").alias("final_id"))
    cand = with_previous(cand, EPOCH, "cpos", ["final_id"], prefix="last_", earlier=earlier)
    gaps = cand.where(F.col("prev_final_id") != F.col("last_final_id")).select(*EPOCH, "recv_seq", "last_final_id", "first_id")
    if state is not None:
        nothing = F.lit(None).cast("bigint")
        gaps = gaps.unionAll(state.where("broken").select(*EPOCH, F.lit(_BEFORE), nothing, nothing))
    gaps = (gaps.groupBy(*EPOCH).agg(F.min(F.struct("recv_seq", "last_final_id", "first_id")).alias("g"))
            .select(*EPOCH, F.col("g.recv_seq").alias("gap_seq"), (F.col("g.last_final_id") + 1).alias("gap_expected_id"),
                    F.col("g.first_id").alias("gap_actual_id")))
    d = d.join(gates, EPOCH, "left").join(gaps, EPOCH, "left")
    outcome = (F.when(F.col("epoch") == 0, F.lit("no_snapshot"))
                .when(F.col("stale"), F.lit("stale"))
                .when(F.col("gate_seq").isNull() | (F.col("recv_seq") < F.col("gate_seq")), F.lit("gate"))
                .when(F.col("recv_seq") == F.col("gap_seq"), F.lit("gap"))
                .when(F.col("recv_seq") > F.col("gap_seq"), F.lit("after_gap"))
                .otherwise(F.lit("accepted")))
    return d.withColumn("outcome", outcome)


def state_after(both: DataFrame, seq: DataFrame, state: DataFrame) -> DataFrame:
    """``state`` moved on by the rows of ``both`` and their outcomes ``seq``.

    What a row does to the state is a value that can be combined in any order, so the rows of one
    symbol need not come together.
    """
    snapshots = both.where("is_snapshot").select(
        *EPOCH, F.col("snap_id").alias("gov_snap_id"), F.lit(None).cast("bigint").alias("last_final_id"),
        F.lit(False).alias("broken"), F.col("recv_seq").alias("last_seq"))
    accepted = F.when(F.col("outcome") == "accepted", F.col("final_id"))
    diffs = seq.select(*EPOCH, "gov_snap_id", accepted.alias("last_final_id"),
                       F.col("outcome").isin("gap", "after_gap").alias("broken"), F.col("recv_seq").alias("last_seq"))
    epochs = (state.select(*diffs.columns).unionAll(snapshots).unionAll(diffs).groupBy(*EPOCH)
              .agg(F.max("gov_snap_id").alias("gov_snap_id"),
                   F.max_by("last_final_id", F.when(F.col("last_final_id").isNotNull(), F.col("last_seq"))).alias("last_final_id"),
                   F.bool_or("broken").alias("broken"), F.max("last_seq").alias("last_seq")))
    latest = epochs.groupBy(*KEYS).agg(F.max(F.struct("epoch", "gov_snap_id", "last_final_id", "broken", "last_seq")).alias("s"))
    return latest.select(*KEYS, "s.*")


def sequence(snaps: DataFrame, diffs: DataFrame, staged: bool = True) -> DataFrame:
    """Classify every diff: accepted, no_snapshot, stale, gate, gap or after_gap.

    Output: diff columns plus ``epoch``, ``gov_snap_id`` and ``outcome``. With
    ``staged`` the epoch-numbered events and the result are written below the
    checkpoint folder, so the several per-epoch steps read them instead of
    re-parsing the feed.
    """
    both = numbered_events(snaps, diffs)
    if not staged:
        return outcomes(both)
    return materialize(outcomes(materialize(both, "feed-epochs")), "feed-sequenced")


def sequence_feed(feed_lines: DataFrame, snapshots: DataFrame) -> DataFrame:
    seq = sequence(parse_snapshots(snapshots), depth_diffs(feed_lines))
    return seq.select("recv_seq", "conn_id", "symbol", "epoch", "outcome")


def feed_gaps(seq: DataFrame) -> DataFrame:
    """Per epoch: the gap row (expected vs actual first id) or a gate that never opened."""
    keys = ["conn_id", "symbol", "epoch"]
    gap = (seq.where(F.col("outcome") == "gap")
           .select(*keys, F.lit("gap").alias("kind"), "recv_seq",
                   F.col("gap_expected_id").alias("expected_id"), F.col("gap_actual_id").alias("actual_id")))
    never = (seq.where((F.col("epoch") >= 1) & ~F.col("stale") & F.col("gate_seq").isNull())
             .groupBy(*keys).agg(F.min(F.struct("recv_seq", "first_id", "gov_snap_id")).alias("f"))
             .select(*keys, F.lit("gate_never_opened").alias("kind"), F.col("f.recv_seq").alias("recv_seq"),
                     (F.col("f.gov_snap_id") + 1).alias("expected_id"), F.col("f.first_id").alias("actual_id")))
    return gap.unionByName(never)


def day_rolls(seq: DataFrame) -> DataFrame:
    """Accepted diffs whose UTC day differs from the previous accepted diff's day."""
    keys = ["conn_id", "symbol"]
    acc = (seq.where((F.col("outcome") == "accepted") & F.col("event_ms").isNotNull())
           .select(*keys, "recv_seq", utc_day("event_ms").alias("day")))
    acc = positions(acc, keys, "recv_seq", "apos")
    acc = with_previous(acc, keys, "apos", ["day"])
    return (acc.where(F.col("prev_day").isNotNull() & (F.col("day") != F.col("prev_day")))
            .select("recv_seq", "conn_id", "symbol", "prev_day", "day"))


OUTCOMES = ("accepted", "stale", "gate", "gap", "after_gap", "no_snapshot")


def drop_reasons(seq: DataFrame, snaps: DataFrame) -> DataFrame:
    keys = ["conn_id", "symbol"]
    counts = seq.groupBy(*keys).agg(
        *[F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES])
    sn = snaps.groupBy(*keys).agg(F.count(F.lit(1)).alias("snapshots"))
    out = counts.join(sn, keys, "full")
    return out.select(*keys, *[F.coalesce(o, F.lit(0)).cast("bigint").alias(o) for o in OUTCOMES],
                      F.coalesce("snapshots", F.lit(0)).cast("bigint").alias("snapshots"))


def completeness_daily(seq: DataFrame) -> DataFrame:
    d = seq.where(F.col("event_ms").isNotNull()).withColumn("day", utc_day("event_ms"))
    g = d.groupBy("symbol", "day").agg(F.count(F.lit(1)).alias("diffs"),
                                      F.count_if(F.col("outcome") == "accepted").alias("accepted"))
    return g.select("symbol", "day", "diffs", "accepted", (F.col("diffs") - F.col("accepted")).alias("dropped"),
                    (F.col("accepted") / F.col("diffs")).alias("accepted_share"))


def coverage_windows(seq: DataFrame, max_gap_ms: int = 60_000) -> DataFrame:
    """Spans of event time in which a symbol's book is unbroken, over all connections.

    Accepted diffs of one epoch cover all between the first and the last of them. Spans that
    overlap or lie at most ``max_gap_ms`` apart are joined. Diffs without an event time count for none.
    """
    epochs = (seq.where((F.col("outcome") == "accepted") & F.col("event_ms").isNotNull()).groupBy("symbol", "conn_id", "epoch")
              .agg(F.min("event_ms").alias("from_ms"), F.max("event_ms").alias("to_ms"), F.count("*").alias("diffs")))
    # Windows run over epochs, of which there is one for each snapshot that was fetched.
    order = Window.partitionBy("symbol").orderBy("from_ms", "to_ms", "conn_id", "epoch")
    covered = F.max("to_ms").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce((F.col("from_ms") - covered > max_gap_ms).cast("int"), F.lit(0))
    spans = epochs.withColumn("starts", starts).withColumn("span", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return spans.groupBy("symbol", "span").agg(
        F.min("from_ms").alias("from_ms"), F.max("to_ms").alias("to_ms"), F.countDistinct("conn_id").alias("connections"),
        F.sum("diffs").alias("diffs")).drop("span")


def with_arrival_lag(feed_lines: DataFrame) -> DataFrame:
    """Parsed distinct envelopes with ``recv_ms`` and ``lag_ms`` = arrival minus event time."""
    rows = envelope_fields(feed_lines).where("is_envelope")
    rows = dedupe_lines(rows).withColumn("recv_ms", epoch_ms_of_local("recv_ts"))
    return rows.withColumn("lag_ms", F.col("recv_ms") - F.col("event_ms"))


def latency_quantiles(feed_lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    rows = with_arrival_lag(feed_lines).where(
        (F.col("event_type") == "depthUpdate") & F.col("event_ms").isNotNull())
    q = F.percentile_approx("lag_ms", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"), q.alias("q"),
                                      F.max("lag_ms").alias("max_ms")).select(
        "symbol", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"), "max_ms")


def late_arrivals(feed_lines: DataFrame, threshold_ms: int = 1000) -> DataFrame:
    rows = with_arrival_lag(feed_lines).where(F.col("event_ms").isNotNull())
    return rows.where(F.col("lag_ms") > F.lit(int(threshold_ms))).select(
        "recv_seq", "conn_id", "symbol", "event_ms", "lag_ms")


def connection_sessions(feed_lines: DataFrame, snapshots: DataFrame) -> DataFrame:
    rows = envelope_fields(dedupe_lines(feed_lines))
    per = rows.groupBy("conn_id").agg(
        F.min("recv_ts").alias("first_recv"), F.max("recv_ts").alias("last_recv"),
        F.count(F.lit(1)).alias("lines"), F.count_if(~F.col("is_envelope")).alias("bad_lines"),
        F.array_sort(F.collect_set(F.when(F.col("is_envelope") & (F.col("event_type") == "depthUpdate"),
                                          F.col("symbol")))).alias("symbols"))
    sn = snapshots.groupBy("conn_id").agg(F.count(F.lit(1)).alias("snapshots"))
    first, last = (F.unix_micros(F.col(c).cast("timestamp")) for c in ("first_recv", "last_recv"))
    dur = (last - first) / F.lit(1_000_000.0)
    return per.join(sn, "conn_id", "left").select(
        "conn_id", F.col("first_recv").cast("timestamp"), F.col("last_recv").cast("timestamp"),
        dur.alias("duration_s"), "lines", "bad_lines", "symbols",
        F.coalesce("snapshots", F.lit(0)).cast("bigint").alias("snapshots"))


def dedupe_report(feed_lines: DataFrame) -> DataFrame:
    """One row per arrival position with its copy count; ``recv_ts`` as a session-zone
    (UTC) timestamp, the same wall-clock value."""
    return feed_lines.groupBy("recv_seq").agg(
        F.first("conn_id").alias("conn_id"), F.first("recv_ts").cast("timestamp").alias("recv_ts"),
        F.first("line").alias("line"), F.count(F.lit(1)).alias("copies"))


def listed_symbols(pairs: DataFrame) -> DataFrame:
    return pairs.select(clean_symbol("symbol").alias("sym"), "listed_on", "delisted_on")


def filter_symbols(msgs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Keep messages whose symbol (trimmed, upper-cased) is subscribed: listed in the
    pair list and not delisted before the message's UTC day. A NULL event day keeps
    the message when the symbol is listed at all."""
    m = msgs.withColumn("sym", clean_symbol("symbol")).withColumn("day", utc_day("event_ms"))
    p = listed_symbols(pairs)
    cond = (m["sym"] == p["sym"]) & (p["delisted_on"].isNull() | m["day"].isNull()
                                     | (p["delisted_on"] > m["day"]))
    return m.join(p, cond, "left_semi").drop("sym", "day")


# Reference SQL (DuckDB, input tables as views under their names) for the
# landed-row report; the tests compare it with the report.

DEDUPE_LANDED_SQL = """
select recv_seq, any_value(conn_id) as conn_id, any_value(recv_ts) as recv_ts, any_value(line) as line,
       count(*) as copies
from feed_lines group by recv_seq
"""

LATE_ARRIVALS_SQL = """
with d as (select distinct on (recv_seq) * from feed_lines),
p as (select recv_seq, conn_id, upper(split_part(json_extract_string(line, '$.stream'), '@', 1)) as symbol,
             try_cast(json_extract(line, '$.data.E') as bigint) as event_ms, epoch_us(recv_ts) // 1000 as recv_ms,
             json_extract(line, '$.data') as data, json_extract(line, '$.stream') as stream
      from d where json_valid(line) and json_type(line) = 'OBJECT')
select recv_seq, conn_id, symbol, event_ms, recv_ms - event_ms as lag_ms from p
where json_type(stream) = 'VARCHAR' and json_type(data) = 'OBJECT' and event_ms is not null
  and recv_ms - event_ms > 1000
"""
