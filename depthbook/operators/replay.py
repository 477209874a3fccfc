"""Order-book replay of daily archives as a relational plan.

Replay rules (per archive, in ``line_no`` order): only JSON-object lines of type
exactly ``snapshot`` or ``delta`` apply; a snapshot clears both sides and applies
its levels; deltas before the archive's first snapshot are ignored; a level is
keyed by its exact price text; a numerically zero quantity removes it (removing an
absent level is a no-op); non-numeric quantities stay; the last update in
(line, position) order wins. Sides rank by numeric price (bids descending, asks
ascending, non-numeric as 0) and equal numbers by first insertion, where a level
re-inserted after removal counts as new.

Instead of folding every message into a mutable book, the plan works on *level
spans*: each update of a (archive, epoch, side, price) key is live from its own
message until the next update of the same key or the next snapshot. The book at a
chosen set of sample messages is then the top-N of the spans covering each sample.
An archive is cut into segments of its lines. Whole messages are shuffled once, by
segment, and opened into spans there. A segment also gets the levels that are live
where it starts, so no archive is ever held by one task and no book is ever listed
beyond the levels asked for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from depthbook.functions.prefix import running_count
from depthbook.functions.scalars import bucket_start, is_zero_qty, sort_price, BASE_INTERVAL_MS
from depthbook.operators.parse import depth_fields
from depthbook.session import materialize

BLOCK_CONF = "depthbook.replay.blockSamples"
DEFAULT_BLOCK_SAMPLES = 256
LEVEL = "struct<price:string,qty:string>"
BOOK_SIDE = f"array<{LEVEL}>"
#: So many pairs of a sample and a span are compared at a time.
CELLS = 1 << 22
#: A segment has as many lines as so many blocks have samples. One task makes its books, and writes them into one file.
BLOCKS_PER_FILE = 64
#: Before the first and after the last line of an archive.
BEFORE, AFTER = np.iinfo(np.int64).min, np.iinfo(np.int64).max
SIDES = {"bid": "b", "ask": "a"}


def block_samples(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(BLOCK_CONF, str(DEFAULT_BLOCK_SAMPLES)))


def applicable(fields: DataFrame) -> DataFrame:
    """Lines that are replay messages: JSON objects of type exactly snapshot or delta."""
    return fields.where(F.col("is_object") & F.col("type").isin("snapshot", "delta"))


def message_headers(fields: DataFrame) -> DataFrame:
    """Narrow message rows with ``epoch`` = snapshots at or before the line (0 = not ready)."""
    hdr = applicable(fields).select(
        "file_id", "symbol", "file_date", "line_no", "ts", "cts", "type", "u", "seq",
        (F.col("type") == "snapshot").alias("is_snapshot"),
        (F.col("b_not_list") | F.col("a_not_list") | F.col("b_non_pair") | F.col("a_non_pair"))
        .alias("bad_levels"))
    return running_count(hdr, ["file_id"], "line_no", F.col("is_snapshot"), "epoch")


def book_epochs(fields: DataFrame) -> DataFrame:
    return (message_headers(fields).where(F.col("epoch") >= 1)
            .select("file_id", "line_no", "ts", "type", "epoch", "is_snapshot"))


def archive_status(fields: DataFrame, headers: DataFrame, files: DataFrame | None) -> DataFrame:
    """Per archive: ``status`` (ok, failed, empty), ``reason``, ``failed_line_no``, ``applied``.

    A line fails the archive when it is valid JSON but not an object, or when an
    applied message holds a level list that is not a list or a level that is not
    a pair. An archive with no applied snapshot also fails. ``applied`` counts the
    messages applied before the failing line.
    """
    per_line = fields.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.min(F.when(F.col("is_json") & ~F.col("is_object"), F.col("line_no"))).alias("not_object_line"))
    applied = headers.where(F.col("epoch") >= 1)
    per_msg = applied.groupBy("file_id").agg(
        F.min(F.when(F.col("bad_levels"), F.col("line_no"))).alias("bad_levels_line"),
        F.min(F.when(F.col("is_snapshot"), F.col("line_no"))).alias("first_snapshot_line"))
    st = per_line.join(per_msg, "file_id", "left").withColumn(
        "failed_line_no", F.least("not_object_line", "bad_levels_line"))
    counted = (applied.select("file_id", "line_no")
               .join(st.select("file_id", "failed_line_no"), "file_id")
               .where(F.col("failed_line_no").isNull() | (F.col("line_no") < F.col("failed_line_no")))
               .groupBy("file_id").agg(F.count(F.lit(1)).alias("applied")))
    st = st.join(counted, "file_id", "left")
    if files is not None:
        st = files.select("file_id").join(st, "file_id", "left")
    total = F.coalesce(F.col("total"), F.lit(0)).cast("bigint")
    no_snapshot = F.col("first_snapshot_line").isNull() | (
        F.col("failed_line_no").isNotNull() & (F.col("first_snapshot_line") >= F.col("failed_line_no")))
    reason = (F.when(total == 0, F.lit("empty"))
               .when(F.col("not_object_line").isNotNull(), F.lit("not_object"))
               .when(F.col("bad_levels_line").isNotNull(), F.lit("bad_levels"))
               .when(no_snapshot, F.lit("no_snapshot")))
    status = (F.when(total == 0, F.lit("empty")).when(reason.isNotNull(), F.lit("failed"))
               .otherwise(F.lit("ok")))
    return st.select("file_id", total.alias("total"), status.alias("status"), reason.alias("reason"),
                     "failed_line_no", F.coalesce("applied", F.lit(0)).cast("bigint").alias("applied"),
                     "first_snapshot_line")


class Replay:
    """Derived tables of one replay over archive lines (and optionally the listing)."""

    def __init__(self, lines: DataFrame, files: DataFrame | None = None, staged: bool = True):
        """Parse once; with ``staged`` the parsed lines, message headers and archive
        status are written below the checkpoint folder and read back, so every later
        step reuses them instead of re-parsing and re-sequencing the archives."""
        self.staged = staged
        self.fields = self._stage(depth_fields(lines), "parsed-lines")
        self.headers = self._stage(message_headers(self.fields), "message-headers")
        self.status = self._stage(archive_status(self.fields, self.headers, files), "archive-status")
        ok = self.status.where(F.col("status") == "ok").select("file_id")
        self.ok_headers = (self.headers.where(F.col("epoch") >= 1).join(ok, "file_id", "left_semi"))

    @classmethod
    def of_messages(cls, messages: DataFrame) -> Replay:
        """A replay of sound messages from another source than archives.

        ``messages`` has ``file_id`` (of any type: what shares one is one book), ``line_no`` (their
        order), ``ts``, ``type``, ``b`` and ``a``; further columns are kept in ``headers``.
        """
        rp = cls.__new__(cls)
        rp.staged = True
        rp.fields = materialize(messages.withColumn("is_object", F.lit(True)), "messages")
        headers = rp.fields.drop("b", "a", "is_object").withColumn("is_snapshot", F.col("type") == "snapshot")
        rp.headers = materialize(running_count(headers, ["file_id"], "line_no", F.col("is_snapshot"), "epoch"), "message-headers")
        rp.ok_headers = rp.headers.where(F.col("epoch") >= 1)
        return rp

    def _stage(self, df: DataFrame, name: str) -> DataFrame:
        return materialize(df, name) if self.staged else df

    def level_updates(self) -> DataFrame:
        """One row per level entry of every applied message of the ok archives."""
        hdr = self.ok_headers.select("file_id", "line_no", "epoch")
        # Joined before the lists are opened, so whole messages move and not each of their levels.
        msgs = applicable(self.fields).select("file_id", "line_no", "b", "a").join(hdr, ["file_id", "line_no"])
        sides = F.array(*[F.struct(F.lit(side).alias("side"), F.col(levels).alias("levels")) for side, levels in SIDES.items()])
        return (msgs.select("file_id", "line_no", "epoch", F.explode(sides).alias("s"))
                .select("file_id", "line_no", "epoch", "s.side", F.posexplode("s.levels").alias("ord", "lvl"))
                .select("file_id", "line_no", "side", "ord", F.get("lvl", 0).alias("price"), F.get("lvl", 1).alias("qty"), "epoch"))

    def spans(self) -> DataFrame:
        """Level spans: every update with the next update of its key and its insertion point."""
        w = Window.partitionBy("file_id", "epoch", "side", "price").orderBy("line_no", "ord")
        upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ups = self.level_updates().withColumn("live", ~is_zero_qty("qty"))
        birth = F.col("live") & F.coalesce(~F.lag("live").over(w), F.lit(True))
        return ups.select("*", F.lead("line_no").over(w).alias("next_line"),
                          F.max(F.when(birth, F.struct("line_no", "ord"))).over(upto).alias("born"))

    def snapshot_lines(self) -> DataFrame:
        """(file_id, epoch, next_snapshot_line): the line that ends each epoch, NULL for the last."""
        snaps = self.ok_headers.where("is_snapshot").select("file_id", "epoch", "line_no")
        nxt = snaps.select("file_id", (F.col("epoch") - 1).alias("epoch"),
                           F.col("line_no").alias("next_snapshot_line"))
        return snaps.select("file_id", "epoch").join(nxt, ["file_id", "epoch"], "left")

    def level_spans(self) -> DataFrame:
        """One row per live run of a level: from_line (set) to to_line (changed, removed,
        cleared by the next snapshot, or NULL when it survives to the end)."""
        sp = self.spans().where(F.col("live") & (F.col("next_line").isNull() |
                                                 (F.col("next_line") != F.col("line_no"))))
        sp = sp.join(self.snapshot_lines(), ["file_id", "epoch"], "left")
        return sp.select("file_id", "side", "price", "qty", F.col("line_no").alias("from_line"),
                         F.coalesce("next_line", "next_snapshot_line").alias("to_line"), "epoch")

    def books_at(self, samples: DataFrame, depth: int | None = None, tasks: int | None = None) -> DataFrame:
        """Top-N book after each sample message: ``samples`` with ``bids`` and ``asks``.

        ``samples`` has (file_id, line_no) of applied messages of ok archives, ``depth`` unless it
        is given for all, and any further columns. A message may be sampled several times, say for
        several intervals. Empty sides are empty arrays.

        The lines of an archive are cut into segments, and the samples of a segment into blocks. With
        ``tasks``, the books come in so many partitions, each with whole segments, so that they can
        be written as they are.
        """
        if depth is not None:
            samples = samples.withColumn("depth", F.lit(int(depth)))
        size = block_samples(samples)
        segment = F.floor(F.col("line_no") / (size * BLOCKS_PER_FILE)).alias("segment")
        messages = applicable(self.fields).select("file_id", segment, "line_no", (F.col("type") == "snapshot").alias("is_snapshot"),
                                                  *[c for side, levels in SIDES.items() for c in levels_apart(side, levels)])
        wanted = samples.select("file_id", segment, F.struct(*[c for c in samples.columns if c != "file_id"]).alias("sample"))
        rows = (messages.unionByName(levels_at_starts(messages), allowMissingColumns=True)
                .unionByName(wanted, allowMissingColumns=True))
        if tasks is not None:
            rows = rows.repartition(tasks, "file_id", "segment")

        def books_of_segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in blocks_of_segment(pa.Table.from_batches(batches), size):
                yield from books_of_block(block).to_batches()

        out = StructType([wanted.schema["file_id"], wanted.schema["sample"],
                          *[StructField(side, DataType.fromDDL(BOOK_SIDE)) for side in ("bids", "asks")]])
        books = rows.groupBy("file_id", "segment").applyInArrow(books_of_segment, out)
        kept = [c for c in samples.columns if c != "file_id" and (c != "depth" or depth is None)]
        return books.select("file_id", *[F.col("sample")[c].alias(c) for c in kept], "bids", "asks")


def levels_apart(side: str, levels: str) -> list[Column]:
    """The list ``levels`` of a message as lists of prices, quantities and ranks. A removed level has no rank."""
    def each(value: Column, name: str) -> Column:
        return F.transform(levels, value).alias(f"{side}_{name}")

    def rank(level: Column) -> Column:
        number = sort_price(F.get(level, 0))
        return F.when(~is_zero_qty(F.get(level, 1)), -number if side == "bid" else number)

    return [each(lambda level: F.get(level, 0), "price"), each(lambda level: F.get(level, 1), "qty"), each(rank, "rank")]


def levels_at_starts(messages: DataFrame) -> DataFrame:
    """The levels that are live where a segment starts, each as a message without ``line_no``.

    ``born_line`` and ``born_ord`` tell where the level was inserted. Only archives of several
    segments have such levels. Each segment is summed up to its last update of every level first.
    """
    file = Window.partitionBy("file_id")
    by_segment = file.orderBy("segment")
    segments = (messages.groupBy("file_id", "segment").agg(F.max("is_snapshot").alias("clears"))
                .select("file_id", "segment", F.count_if("clears").over(by_segment).alias("era"), F.max("segment").over(file).alias("last"),
                        F.min(F.when(F.col("clears"), F.col("segment"))).over(by_segment.rowsBetween(1, Window.unboundedFollowing))
                        .alias("next_clear"))
                .where(F.col("segment") < F.col("last")))
    # Written first: one row stands for thousands of lines, so it is small enough to be sent to the messages.
    segments = materialize(segments, "segments")
    out = StructType([*messages.select("file_id", "segment").schema, *DataType.fromDDL(
        "side string, price string, qty string, rank double, born_line bigint, born_ord bigint, unbroken boolean")])
    left = (messages.join(segments.select("file_id", "segment"), ["file_id", "segment"], "left_semi")
            .groupBy("file_id", "segment").applyInArrow(levels_left, out).withColumn("live", F.col("rank").isNotNull())
            .join(segments, ["file_id", "segment"]))
    level = Window.partitionBy("file_id", "era", "side", "price").orderBy("segment")
    birth = F.col("live") & ~(F.col("unbroken") & F.coalesce(F.lag("live").over(level), F.lit(False)))
    until = F.coalesce(F.lead("segment").over(level), "next_clear", "last")
    born = F.max(F.when(birth, F.struct("born_line", "born_ord"))).over(level)
    lists = [F.when(F.col("side") == side, F.array(name)).alias(f"{side}_{name}") for side in SIDES for name in ("price", "qty", "rank")]
    return (left.select("*", until.alias("until"), born.alias("born")).where("live")
            .select("file_id", F.explode(F.sequence(F.col("segment") + 1, F.col("until"))).alias("segment"), "born.*", *lists))


def level_runs(rows: pa.Table, side: str) -> pa.Table:
    """The updates of one side in a segment, by price and time, each with the line that ends it.

    ``rows`` are messages, and levels from before the segment. ``born_line`` and ``born_ord`` tell
    where the level was inserted, ``unbroken`` whether that was its first update since the last
    snapshot. ``stays`` marks the last update of a level if no snapshot follows.
    """
    clears = np.sort(rows.filter(pc.fill_null(rows["is_snapshot"], False))["line_no"].to_numpy())
    prices = rows[f"{side}_price"].combine_chunks()
    row = pc.list_parent_indices(prices).to_numpy()
    position = np.arange(len(row)) - np.searchsorted(row, row)
    values = {name: pc.list_flatten(rows[f"{side}_{name}"].combine_chunks()) for name in ("price", "qty", "rank")}
    line = pc.fill_null(rows["line_no"], BEFORE).to_numpy()[row]
    price = values["price"].dictionary_encode("encode").indices.to_numpy()
    order = np.lexsort((position, line, price))
    born_line = pc.coalesce(rows["born_line"], rows["line_no"]).to_numpy()[row][order]
    born_ord = np.maximum(position, pc.fill_null(rows["born_ord"], 0).to_numpy()[row])[order]
    price, line = price[order], line[order]
    epoch = np.searchsorted(clears, line, "right")
    live = values["rank"].is_valid().to_numpy(zero_copy_only=False)[order]
    first, after_live = np.ones(len(row), bool), np.zeros(len(row), bool)
    first[1:] = (price[1:] != price[:-1]) | (epoch[1:] != epoch[:-1])
    after_live[1:] = live[:-1]
    born = np.maximum.accumulate(np.where(live & (first | ~after_live), np.arange(len(row)), 0))
    last = np.append(first[1:], True)[:len(row)]
    until = np.where(last, np.append(clears, AFTER)[epoch], np.append(line[1:], AFTER)[:len(row)])
    return pa.table({"side": pa.array([side] * len(row), pa.string()), **{name: values[name].take(pa.array(order)) for name in values},
                     "born_line": born_line[born], "born_ord": born_ord[born], "line": line, "until": until,
                     "unbroken": first[born], "stays": last & (epoch == len(clears))})


def levels_left(messages: pa.Table) -> pa.Table:
    """The last update of each level of a segment since its last snapshot, removals included."""
    for name in ("born_line", "born_ord"):
        messages = messages.append_column(name, pa.nulls(len(messages), pa.int64()))
    runs = pa.concat_tables([level_runs(messages, side) for side in SIDES])
    runs = runs.filter(runs["stays"]).drop_columns(["line", "until", "stays"])
    about = messages.select(["file_id", "segment"]).take(pa.array(np.zeros(len(runs), int)))
    return pa.table(dict(zip(about.column_names + runs.column_names, about.columns + runs.columns)))


def blocks_of_segment(rows: pa.Table, size: int) -> Iterator[pa.Table]:
    """The samples of a segment in blocks of ``size`` sampled lines, each with the level spans live in it.

    The sampled lines are numbered; spans and samples have these numbers.
    """
    samples = rows.filter(pc.is_valid(rows["sample"])).select(["file_id", "sample"])
    lines = pc.struct_field(samples["sample"], "line_no").to_numpy()
    sampled = np.unique(lines)
    if not len(sampled):
        rows = rows.slice(0, 0)
    samples = samples.append_column("lo", pa.array(np.searchsorted(sampled, lines)))
    spans = pa.concat_tables([level_runs(rows, side) for side in SIDES])
    for number, line in (("lo", "line"), ("hi", "until")):
        spans = spans.append_column(number, pa.array(np.searchsorted(sampled, spans[line].to_numpy())))
    # A span that ends before the next sample is in no book.
    spans = spans.filter(pc.and_(pc.is_valid(spans["rank"]), pc.less(spans["lo"], spans["hi"]))).select(
        ["side", "rank", "born_line", "born_ord", "price", "qty", "lo", "hi"])
    for start in range(0, len(sampled), size):
        end = start + size
        here = pc.and_(pc.greater_equal(samples["lo"], start), pc.less(samples["lo"], end))
        yield pa.concat_tables([samples.filter(here), spans.filter(pc.and_(pc.less(spans["lo"], end), pc.greater(spans["hi"], start)))],
                               promote_options="default")


def books_of_block(rows: pa.Table) -> pa.Table:
    """The books at the samples of one block.

    ``rows`` are the samples, with ``lo`` as their number, and the level spans, live at the samples
    ``lo`` up to but not including ``hi``.
    """
    samples = rows.filter(pc.is_valid(rows["sample"]))
    at = samples["lo"].to_numpy()[:, None]
    depth = pc.struct_field(samples["sample"], "depth").to_numpy()[:, None]
    sides = []
    for side in ("bid", "ask"):
        spans = rows.filter(pc.equal(rows["side"], side)).sort_by([(c, "ascending") for c in ("rank", "born_line", "born_ord")])
        lo, hi = spans["lo"].to_numpy(), spans["hi"].to_numpy()
        sizes, listed = [np.zeros(1, int)], [np.zeros(0, int)]
        step = max(1, CELLS // max(1, len(lo)))
        for first in range(0, len(at), step):
            now = at[first:first + step]
            live = (lo <= now) & (now < hi)
            live &= np.cumsum(live, axis=1, dtype=np.int32) <= depth[first:first + step]
            sizes.append(live.sum(axis=1))
            listed.append(np.nonzero(live)[1])
        levels = spans.select(["price", "qty"]).take(pa.array(np.concatenate(listed))).combine_chunks().to_struct_array()
        levels = levels.combine_chunks() if isinstance(levels, pa.ChunkedArray) else levels
        sides.append(pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()), levels))
    return pa.table({"file_id": samples["file_id"], "sample": samples["sample"], "bids": sides[0], "asks": sides[1]})


def last_in_buckets(headers: DataFrame, interval_ms: int) -> DataFrame:
    """(file_id, line_no, bucket) of the last message, by ts and line_no, of each time bucket."""
    last = (headers.withColumn("bucket", bucket_start("ts", interval_ms))
            .groupBy("file_id", "bucket")
            .agg(F.max(F.struct("ts", "line_no")).alias("m")))
    return last.select("file_id", F.col("m.line_no").alias("line_no"), "bucket")


def bucket_samples(headers: DataFrame, interval_ms: int) -> DataFrame:
    """Last message (greatest ts, then line_no) of each fixed time bucket of each archive.

    Returns (file_id, line_no, bucket). With an interval at or below the base
    cadence every message is its own sample and ``bucket`` is its ts.
    """
    if interval_ms <= BASE_INTERVAL_MS:
        return headers.select("file_id", "line_no", F.col("ts").alias("bucket"))
    return last_in_buckets(headers, interval_ms)


def variant_samples(headers: DataFrame, variants: DataFrame) -> DataFrame:
    """Bucket samples for several parameter sets at once.

    ``variants``: (variant, file_id, interval_ms, depth), one row per archive and
    parameter set. Returns (variant, file_id, line_no, bucket, depth).
    """
    h = headers.select("file_id", "line_no", "ts").join(variants, "file_id")
    bucketed = F.col("interval_ms") > BASE_INTERVAL_MS
    h = h.withColumn("bucket", F.when(bucketed, F.col("ts") - F.pmod("ts", F.col("interval_ms")))
                     .otherwise(F.col("ts")))
    h = h.withColumn("bkey", F.when(bucketed, F.struct(F.lit(0).cast("bigint").alias("l"), "bucket"))
                     .otherwise(F.struct(F.col("line_no").alias("l"), "bucket")))
    last = (h.groupBy("variant", "file_id", "bkey", "depth")
            .agg(F.max(F.struct("ts", "line_no")).alias("m")))
    return last.select("variant", "file_id", F.col("m.line_no").alias("line_no"),
                       F.col("bkey.bucket").alias("bucket"), "depth")


#: What a book row has of its message.
MESSAGE_COLUMNS = ["file_id", "line_no", "symbol", "file_date", "ts", "cts", "u", "seq"]


def sampled_books(rp: Replay, interval_ms: int, depth: int, tasks: int | None = None) -> DataFrame:
    """Book at the last message of each time bucket: the sampled book table rows.

    ``tasks`` as in ``Replay.books_at``.
    """
    samples = bucket_samples(rp.ok_headers, interval_ms).join(rp.ok_headers.select(*MESSAGE_COLUMNS), ["file_id", "line_no"])
    return (rp.books_at(samples, depth, tasks)
            .select("file_id", "symbol", "file_date", F.col("bucket").alias("ts"),
                    F.col("ts").alias("source_ts"), "cts", F.lit("snapshot").alias("type"), "u", "seq",
                    "bids", "asks", "line_no"))


def sampled_books_for(rp: Replay, variants: DataFrame, files: DataFrame, tasks: int | None = None) -> DataFrame:
    """Sampled book rows for several (interval, depth) parameter sets in one plan.

    ``variants``: (variant, file_id, interval_ms, depth). Output adds ``variant`` and the ``venue``
    that ``files`` has. ``tasks`` as in ``Replay.books_at``.
    """
    samples = (variant_samples(rp.ok_headers, variants).join(rp.ok_headers.select(*MESSAGE_COLUMNS), ["file_id", "line_no"])
               .join(files.select("file_id", "venue"), "file_id"))
    return (rp.books_at(samples, tasks=tasks)
            .select("variant", "venue", "file_id", "symbol", "file_date", F.col("bucket").alias("ts"),
                    F.col("ts").alias("source_ts"), "cts", F.lit("snapshot").alias("type"), "u", "seq",
                    "bids", "asks", "line_no"))


def message_books(rp: Replay, depth: int, files: DataFrame | None = None, tasks: int | None = None) -> DataFrame:
    """Book after every applied message of every ok archive, with the depth used.

    With ``files``, their ``venue`` is added. ``tasks`` as in ``Replay.books_at``.
    """
    samples, about = rp.ok_headers.select(*MESSAGE_COLUMNS), []
    if files is not None:
        samples, about = samples.join(files.select("file_id", "venue"), "file_id"), ["venue"]
    return (rp.books_at(samples, depth, tasks)
            .select(*about, "file_id", "line_no", "symbol", "file_date", "ts", "cts",
                    F.lit("snapshot").alias("type"), "u", "seq", "bids", "asks",
                    F.lit(int(depth)).alias("depth")))


def as_of_books(rp: Replay, files: DataFrame, step_ms: int, depth: int) -> DataFrame:
    """Book as of every multiple of ``step_ms`` within each archive's UTC day.

    The book after the last applied message (by line_no) whose ts is at or before
    the instant; instants before any such message give no row.
    """
    from depthbook.functions.scalars import day_start_ms, MS_PER_DAY

    day = files.select("file_id", day_start_ms("file_date").alias("d0"))
    n = MS_PER_DAY // step_ms + (1 if MS_PER_DAY % step_ms else 0)
    first_inst = (F.col("d0") + F.lit(step_ms) * F.greatest(
        F.lit(0), F.ceil((F.col("ts") - F.col("d0")) / F.lit(step_ms))).cast("bigint"))
    msg = (rp.ok_headers.where(F.col("ts").isNotNull()).select("file_id", "line_no", "ts")
           .join(day, "file_id")
           .withColumn("inst", first_inst)
           .where(F.col("inst") < F.col("d0") + F.lit(MS_PER_DAY))
           .groupBy("file_id", "d0", "inst").agg(F.max("line_no").alias("best")))
    instants = day.select("file_id", "d0", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("k")) \
        .withColumn("inst", F.col("d0") + F.col("k").cast("bigint") * F.lit(step_ms))
    run = Window.partitionBy("file_id").orderBy("inst").rowsBetween(Window.unboundedPreceding,
                                                                    Window.currentRow)
    asof = (instants.join(msg, ["file_id", "d0", "inst"], "left")
            .withColumn("last_line_no", F.max("best").over(run))
            .where(F.col("last_line_no").isNotNull())
            .join(rp.status.where(F.col("status") == "ok").select("file_id"), "file_id", "left_semi"))
    samples = asof.select("file_id", F.col("last_line_no").alias("line_no")).distinct()
    books = rp.books_at(samples, depth)
    return (asof.join(books.withColumnRenamed("line_no", "last_line_no"), ["file_id", "last_line_no"])
            .select("file_id", F.col("inst").alias("instant_ms"), "last_line_no", "bids", "asks"))
