"""Conversations as a trie of shared beginnings, with what each shared turn would save.

A node stands for a distinct sequence of first turns. The trie is found from its leaves up:
start with the longest conversations, merge those that end at a depth with the nodes that are
left there, add each node up, take its last turn away and group again. One pass over the depths
finds all nodes and their totals.

Conversations are sorted by their turns and cut into slices of bounded size, so each slice is
peeled by itself. Only nodes on the path of a slice's first or last conversation can go on in
another slice. These are held back with what they have so far, and peeled again together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthbook.session import materialize

#: Turns that are peeled at a time. A longer conversation makes a slice of its own.
SLICE_TURNS = 200_000
#: A slice takes at least so many conversations, as two rows can be all that is left of it.
LEAST_ROWS = 8

TOTALS = ("conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
NODE = pa.schema([("depth", pa.int64()), *((name, pa.int64()) for name in TOTALS), ("ends_sha256", pa.string()),
                  ("key", pa.binary()), ("parent_key", pa.binary()), ("parent_conv_id", pa.int64())])
HELD = pa.list_(pa.struct([("depth", pa.int64()), *((name, pa.int64()) for name in TOTALS), ("ends_sha256", pa.string())]))
PATH = pa.list_(pa.struct([("said", pa.binary()), ("chars", pa.int64())]))
PEELED = pa.schema([*NODE, ("path", PATH), ("held", HELD)])
PEELED_SCHEMA = ("depth bigint, conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, "
                 "ends_sha256 string, key binary, parent_key binary, parent_conv_id bigint, "
                 "path array<struct<said:binary,chars:bigint>>, held array<struct<depth:bigint,conv_id:bigint,n_convs:bigint,"
                 "n_children:bigint,n_leaves:bigint,saved_tokens:bigint,ends_sha256:string>>")
NO_MEMBERS = hashlib.sha256().hexdigest()


class Node:
    """Totals of a node over the part of its subtree that was added up so far. A node that is held
    back has no ``conv_id``, as a smaller one may follow."""

    __slots__ = ("keys", "path", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256", "parent")

    def __init__(self, keys: list[bytes], path: list[dict]):
        self.keys, self.path, self.parent = keys, path, None
        self.conv_id, self.ends_sha256 = None, None
        self.n_convs = self.n_children = self.n_leaves = self.saved_tokens = 0

    def add(self, conv_id: int, n_convs: int, n_children: int, n_leaves: int, saved_tokens: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n_convs += n_convs
        self.n_children += n_children
        self.n_leaves += n_leaves
        self.saved_tokens += saved_tokens

    def totals(self) -> list[int]:
        return [getattr(self, name) for name in TOTALS]


def prefix_keys(path: list[dict]) -> list[bytes]:
    """A digest for each number of first turns, from none to all."""
    digest = hashlib.md5(usedforsecurity=False)
    keys = [digest.digest()]
    for turn in path:
        digest.update(turn["said"])
        keys.append(digest.digest())
    return keys


def peel(rows: list[dict], whole: bool) -> tuple[list[tuple[int, Node]], list[dict]]:
    """Nodes of a slice with their depth, and rows for what other slices may add to.

    A row has a ``path`` and, in ``held``, what is known of nodes on it. ``whole`` says that there
    are no other slices.
    """
    keys = [prefix_keys(row["path"]) for row in rows]
    borders = [] if whole else [0, len(rows) - 1]
    open_keys = {key for i in borders for key in keys[i]}
    ended: dict[int, list[tuple[int, dict]]] = {}
    for i, row in enumerate(rows):
        for part in row["held"]:
            ended.setdefault(part["depth"], []).append((i, part))
    done, held, alive = [], {}, {}
    for depth in range(max(ended, default=-1), -1, -1):
        for i, part in ended.pop(depth, ()):
            if keys[i][depth] not in alive:
                alive[keys[i][depth]] = Node(keys[i], rows[i]["path"])
            node = alive[keys[i][depth]]
            node.add(*(part[name] for name in TOTALS))
            node.ends_sha256 = node.ends_sha256 or part["ends_sha256"]
        shorter: dict[bytes, Node] = {}
        for key, node in alive.items():
            if key in open_keys:
                held[key] = {"depth": depth, **dict(zip(TOTALS, node.totals())), "ends_sha256": node.ends_sha256}
                node.conv_id = None
                continue
            node.n_leaves = node.n_leaves or 1
            done.append((depth, node))
            if depth:
                node.saved_tokens += (node.n_convs - 1) * node.path[depth - 1]["chars"]
                above = node.keys[depth - 1]
                if above not in shorter:
                    shorter[above] = Node(node.keys, node.path)
                node.parent = shorter[above]
                node.parent.add(node.conv_id, node.n_convs, 1, node.n_leaves, node.saved_tokens)
        alive = shorter
    rest = []
    for i in borders:
        parts = [held.pop(key) for key in keys[i] if key in held]
        if parts:
            rest.append({"path": rows[i]["path"], "held": parts})
    return done, rest


def peeled_slices(rows: DataFrame, whole: bool = False) -> DataFrame:
    """Nodes of sorted ``rows``, and in ``path`` and ``held`` the rows that are left."""

    def result(done: list[tuple[int, Node]], rest: list[dict]) -> Iterator[pa.RecordBatch]:
        columns = [[depth for depth, _ in done], *([getattr(node, name) for _, node in done] for name in TOTALS),
                   [node.ends_sha256 or NO_MEMBERS for _, node in done], [node.keys[depth] for depth, node in done],
                   [node.keys[depth - 1] if depth else None for depth, node in done],
                   [node.parent.conv_id if node.parent else None for _, node in done]]
        nothing = [None] * len(done)
        yield pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip([*columns, nothing, nothing], PEELED)],
                                         schema=PEELED)
        if rest:
            yield pa.RecordBatch.from_pylist(rest, schema=PEELED)

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, turns = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                held.append(row)
                turns += len(row["path"]) + 1
                if not whole and turns >= SLICE_TURNS and len(held) >= LEAST_ROWS:
                    yield from result(*peel(held, whole))
                    held, turns = [], 0
        if held:
            yield from result(*peel(held, whole))

    return rows.select("path", "held").mapInArrow(slices, PEELED_SCHEMA)


def member_digests(ends: DataFrame) -> DataFrame:
    """``conv_id`` (the smallest), ``n_convs`` and ``ends_sha256`` of the conversations with each ``said``.

    Ids are hashed one after the other as they arrive in order, so their number doesn't matter.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("n_convs", pa.int64()), ("ends_sha256", pa.string())])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        said = first = digest = None
        n = 0
        for batch in batches:
            rows = []
            for key, conv_id in zip(batch["said"].to_pylist(), batch["conv_id"].to_pylist()):
                if key == said:
                    digest.update(b",%d" % conv_id)
                    n += 1
                    continue
                if n:
                    rows.append({"conv_id": first, "n_convs": n, "ends_sha256": digest.hexdigest()})
                said, first, n, digest = key, conv_id, 1, hashlib.sha256(b"%d" % conv_id)
            yield pa.RecordBatch.from_pylist(rows, schema=schema)
        if n:
            yield pa.RecordBatch.from_pylist([{"conv_id": first, "n_convs": n, "ends_sha256": digest.hexdigest()}], schema=schema)

    return (ends.repartition("said").sortWithinPartitions("said", "conv_id")
            .mapInArrow(hashed, "conv_id bigint, n_convs bigint, ends_sha256 string"))


def _digest(*parts: Column) -> Column:
    """16 bytes that tell texts apart, whatever they hold."""
    lengths = [F.concat(F.octet_length(part).cast("string"), F.lit(":"), part) for part in parts]
    return F.unhex(F.md5(F.concat(*lengths)))


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id`` and ``path``, a digest and a length for each turn in order. Texts stay behind."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", _digest(role, text).alias("said"), F.length(text).cast("bigint").alias("chars"))
    paths = (turns.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
             .select(F.col("conv_id").cast("bigint").alias("conv_id"),
                     F.transform("turns", lambda t: F.struct(t["said"].alias("said"), t["chars"].alias("chars"))).alias("path")))
    if conversations is None:
        return paths
    ids = conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("bigint").alias("conv_id")).distinct()
    return ids.join(paths, "conv_id", "left").withColumn("path", F.coalesce("path", F.array().cast(paths.schema["path"].dataType)))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one (depth 0) on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are put in order by ``turn``,
    nulls first; those that share a number are put in a fixed order. Null roles and texts count
    as empty, rows without ``conv_id`` and other columns are ignored. ``conversations`` adds ids of
    conversations that may have no turns. Without any conversation there are no nodes.

    Returns ``conv_id`` (the smallest of its conversations), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens`` (code points of all turns in the
    subtree that need not be stored or read again) and ``ends_sha256`` (digest of the ids of the
    conversations that end there). The turns of a conversation come together in one row, with 24
    bytes each.
    """
    paths = materialize(conversation_paths(turns, conversations), "conversation-paths")
    ended = member_digests(paths.select("conv_id", F.md5(F.array_join(F.transform("path.said", F.hex), "").cast("binary")).alias("said")))
    nothing = F.lit(0).cast("bigint")
    part = F.struct(F.size("path").cast("bigint").alias("depth"), "conv_id", "n_convs", nothing.alias("n_children"),
                    nothing.alias("n_leaves"), nothing.alias("saved_tokens"), "ends_sha256")
    rows = paths.join(ended, "conv_id").select("path", F.array(part).alias("held"))
    peeled = materialize(peeled_slices(rows.repartitionByRange("path").sortWithinPartitions("path")), "prefix-nodes")
    nodes = peeled.where("path is null").drop("path", "held")
    later = None
    while True:
        rows = peeled.where("path is not null").select("path", "held")
        n, size = rows.agg(F.count("*"), F.sum(F.size("path") + 1)).first()
        if not n:
            break
        last = n <= LEAST_ROWS or size <= SLICE_TURNS
        # Few partitions, so that each has rows for whole slices and far fewer are left every time.
        rows = rows.coalesce(1) if last else rows.repartitionByRange(max(1, n // (16 * LEAST_ROWS)), "path")
        peeled = materialize(peeled_slices(rows.sortWithinPartitions("path"), last), "prefix-nodes")
        found = peeled.where("path is null").drop("path", "held")
        later = found if later is None else later.unionAll(found)
    if later is not None:
        # Nodes that were ready before their parent; only nodes that crossed slices can be such parents.
        parents = later.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
        nodes = nodes.unionAll(later).join(parents, "parent_key", "left")
        nodes = nodes.withColumn("parent_conv_id", F.coalesce("above", "parent_conv_id"))
    return nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
