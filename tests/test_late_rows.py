"""Late and repeated deliveries, streamed with restarts and compared with a plain walk through the batches."""

from collections import defaultdict

from pyspark.sql import functions as F

from depthbook.operators.feed import interleave_feed
from depthbook.session import apply_engine_conf, materialize
from depthbook.sources.tables import read_table
from depthbook.streaming import late_rows


def walked(rows, deliveries):
    """``rows``: (recv_seq, conn_id, symbol, is_snapshot); ``deliveries``: (batch_no, recv_seq)."""
    by_seq, batches = defaultdict(set), defaultdict(set)
    for row in rows:
        by_seq[row[0]].add(tuple(row))
    for batch, seq in deliveries:
        batches[batch] |= by_seq[seq]
    seen, last, counts = set(), {}, defaultdict(lambda: [0, 0, 0, 0])
    for _, brought in sorted(batches.items()):
        for row in brought:
            count = counts[row[1:3]]
            if row in seen:
                count[3] += 1
            else:
                count[0] += 1
                count[2 if row[3] else 1] += row[0] < last.get(row[1:3], row[0])
        seen |= brought
        for seq, *feed, _ in brought:
            last[tuple(feed)] = max(seq, last.get(tuple(feed), seq))
    return {key: tuple(count) for key, count in counts.items()}


def found(report):
    return {(r.conn_id, r.symbol): (r.delivered, r.lost_diffs, r.lost_snapshots, r.repeats) for r in report.collect()}


def test_small_cases(spark):
    # Made-up deliveries: 3 comes after 5, 2 comes again late, 5 twice in a batch, the other symbol is on time.
    brought = [(1, 1, "A", True), (1, 2, "A", False), (2, 5, "A", False), (2, 5, "A", False), (3, 3, "A", False),
               (3, 2, "A", False), (4, 2, "A", False), (4, 4, "A", True), (4, 6, "B", False), (4, 7, None, False), (5, 6, None, False)]
    rows = spark.createDataFrame([(batch, seq, 1, symbol, snap) for batch, seq, symbol, snap in brought], late_rows.DELIVERED_SCHEMA)
    assert found(late_rows.late_rows(rows)) == {(1, "A"): (5, 1, 1, 2), (1, "B"): (1, 0, 0, 0), (1, None): (2, 1, 0, 0)}
    assert found(late_rows.late_rows(rows.where("false"))) == {}


def test_stream_with_restarts_equals_a_walk_through_all_batches(spark, data_dir, tmp_path):
    apply_engine_conf(spark)
    lines, snapshots, deliveries = (read_table(spark, f"{data_dir}/odd", name) for name in ("feed_lines", "feed_snapshots", "feed_deliveries"))
    rows = materialize(interleave_feed(lines, snapshots).select(
        "recv_seq", "conn_id", "symbol", (F.col("event_type") == "snapshot").alias("is_snapshot")), "feed-rows")
    landed, out, progress = (str(tmp_path / name) for name in ("landed", "out", "progress"))
    middle = deliveries.agg(F.percentile_approx("batch_no", 0.5)).first()[0]
    # The parts share a batch, which so comes in two micro-batches.
    for part in (f"batch_no < {middle} or batch_no = {middle} and recv_seq % 2 = 0", f"batch_no > {middle} or batch_no = {middle} and recv_seq % 2 = 1"):
        deliveries.where(part).repartition(2).write.mode("append").parquet(landed)
        for _ in range(2):
            late_rows.run_deliveries(spark, landed, rows, out, progress)
    expected = walked(rows.collect(), deliveries.select("batch_no", "recv_seq").collect())
    assert found(late_rows.late_rows(late_rows.read_delivered(spark, out))) == expected
    assert all(sum(count[i] for count in expected.values()) for i in range(4))
