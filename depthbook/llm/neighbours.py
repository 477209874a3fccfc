"""Approximate nearest neighbours through a neighbour graph.

The graph is built by NN-descent: a neighbour of a neighbour is likely a neighbour too. In
each round every vector brings its neighbours, and those that it is a neighbour of,
together; they are compared with each other, and each keeps the nearest it has met. Two that
met there before aren't compared again. Rounds end when few neighbours are new. The first lists come from sorting the vectors by the sides of
random planes on which they lie and comparing those that end up side by side.

A query walks the graph greedily: it keeps the nearest vectors found so far, looks at the
neighbours of each, and stops when a whole step brings nothing nearer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depthbook.session import materialize

GRAPH_DEGREE = 28
#: Vectors compared with each other after a sort, the number of sorts, and the planes of each.
SIDE_BY_SIDE, SORTS, PLANES = 128, 3, 30
ROUNDS, STEPS = 8, 8
#: A round that changes fewer of the graph's edges is the last.
SETTLED = 0.02
#: Nearest vectors that a query keeps while it walks.
BREADTH = 200
LINK = "node bigint, other bigint, distance double"


def packed(vector: Column | str, kind: str) -> Column:
    """ARRAY<DOUBLE> as the bytes of numbers of one ``numpy`` kind, which move faster than arrays."""

    @F.arrow_udf("binary")
    def of(vectors: pa.Array) -> pa.Array:
        return pa.array([v.values.to_numpy(zero_copy_only=False).astype(kind).tobytes() for v in vectors], pa.binary())

    return of(vector)


def rows_of(vectors: pa.Array, kind: str = "f4") -> np.ndarray:
    return np.frombuffer(b"".join(vectors.to_pylist()), kind).reshape(len(vectors), -1)


def squared_distances(x: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of a small block; the diagonal is infinite."""
    norms = (x * x).sum(axis=1)
    d = np.maximum(norms[:, None] + norms - 2 * (x @ x.T), 0).astype(np.float64)
    np.fill_diagonal(d, np.inf)
    return d


def links_within(ids: np.ndarray, x: np.ndarray, radius: np.ndarray, most: int, fresh: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """For each vector of a block the nearest others, at most ``most``, that lie inside its radius.

    With ``fresh``, one of each pair is new to the block.
    """
    d = squared_distances(x)
    if fresh is not None:
        d[np.ix_(~fresh, ~fresh)] = np.inf
    most = min(most, len(ids) - 1)
    if most < 1:
        return ids[:0], ids[:0], radius[:0]
    near = np.argpartition(d, most - 1, axis=1)[:, :most]
    found = np.take_along_axis(d, near, axis=1)
    row, column = np.nonzero(found < radius[:, None])
    return ids[row], ids[near[row, column]], found[row, column]


def usable_vectors(table: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """``vec_id`` and ``vector`` of the rows whose vector is neither null, zero nor damaged."""
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (table.select(F.col(vec_id).alias("vec_id"), F.col(embedding).cast("array<double>").alias("vector"))
            .where("vec_id IS NOT NULL AND vector IS NOT NULL").where(~bad & F.exists("vector", lambda x: x != 0)))


def nearest(links: DataFrame, most: int, by: str = "node") -> DataFrame:
    """The ``most`` nearest distinct links of each node; ties go to the smaller id."""
    order = Window.partitionBy(by).orderBy("distance", "other")
    distinct = links.groupBy(by, "other").agg(F.min("distance").alias("distance"))
    return distinct.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most).drop("place")


def nearest_known(links: DataFrame, most: int) -> DataFrame:
    """As ``nearest``, with ``fresh``: whether a link was never kept before."""
    flags = links.groupBy("node", "other").agg(F.min("distance").alias("distance"), F.bool_and("fresh").alias("fresh"))
    order = Window.partitionBy("node").orderBy("distance", "other")
    return flags.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most).drop("place")


def sides(vector: Column | str, planes: np.ndarray) -> Column:
    """A number whose bits say on which side of each plane a vector lies."""

    @F.arrow_udf("bigint")
    def code(vectors: pa.Array) -> pa.Array:
        return pa.array((rows_of(vectors) @ planes > 0) @ (1 << np.arange(planes.shape[1])))

    return code(vector)


def first_links(vectors: DataFrame, size: int, degree: int, seed: int) -> DataFrame:
    """Links between vectors that lie on the same sides of random planes."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, x = batch["node"].to_numpy(), rows_of(batch["vector"])
            blocks = np.array_split(np.arange(len(ids)), max(1, len(ids) // SIDE_BY_SIDE))
            found = [links_within(ids[b], x[b], np.full(len(b), np.inf), degree) for b in blocks]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["node", "other", "distance"])

    links = None
    for planes in np.random.default_rng(seed).normal(size=(SORTS, size, PLANES)):
        found = (vectors.select("node", "vector", sides("vector", planes).alias("sides"))
                 .repartitionByRange("sides", "node").sortWithinPartitions("sides", "node").mapInArrow(compare, LINK))
        links = found if links is None else links.unionAll(found)
    return links


def introduced(graph: DataFrame, vectors: DataFrame, degree: int) -> DataFrame:
    """Nearer links among the vectors that share a neighbour and haven't met there before."""
    back = Window.partitionBy("host").orderBy("distance", "guest")
    inward = (graph.select(F.col("other").alias("host"), F.col("node").alias("guest"), "distance", "fresh")
              .withColumn("place", F.row_number().over(back)).where(F.col("place") <= degree))
    guests = (graph.select(F.col("node").alias("host"), F.col("other").alias("guest"), "fresh")
              .unionAll(inward.select("host", "guest", "fresh")).groupBy("host", "guest").agg(F.bool_and("fresh").alias("fresh")))
    radius = graph.groupBy("node").agg(F.when(F.count("*") >= degree, F.max("distance")).otherwise(float("inf")).alias("radius"))
    known = vectors.join(radius, "node", "left").select(
        F.col("node").alias("guest"), F.coalesce("radius", F.lit(float("inf"))).alias("radius"), "vector")

    @F.arrow_udf("array<struct<node: bigint, other: bigint, distance: double>>")
    def meet(lists: pa.Array) -> pa.Array:
        found, ends = [], [0]
        for guests in lists:
            node, radius, vector, fresh = guests.values.flatten()
            found.append(links_within(node.to_numpy(), rows_of(vector), radius.to_numpy(), degree // 2,
                                      fresh.to_numpy(zero_copy_only=False)))
            ends.append(ends[-1] + len(found[-1][0]))
        columns = [pa.array(np.concatenate(c)) for c in zip(*found)]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, ["node", "other", "distance"]))

    # A list has at most twice the graph's degree of members.
    guest = F.struct("guest", "radius", "vector", "fresh")
    met = (guests.join(known, "guest").groupBy("host").agg(F.collect_list(guest).alias("guests"), F.bool_or("fresh").alias("any"))
           .where("any").select(meet.asNondeterministic()("guests").alias("links")))
    return met.select(F.inline("links"))


def neighbour_graph(vectors: DataFrame, size: int, degree: int = GRAPH_DEGREE, seed: int = 7,
                    rounds: int = ROUNDS) -> DataFrame:
    """``node``, ``other`` and squared ``distance``: about the ``degree`` nearest others of each node.

    ``vectors`` has a BIGINT ``node`` and ``vector``, the bytes of ``size`` 32-bit floats.
    """
    new = F.lit(True).alias("fresh")
    graph = materialize(nearest_known(first_links(vectors, size, degree, seed).select("*", new), degree), "neighbour-graph")
    for _ in range(rounds):
        met = graph.withColumn("fresh", F.lit(False)).unionAll(introduced(graph, vectors, degree).select("*", new))
        graph = materialize(nearest_known(met, degree), "neighbour-graph")
        fresh, total = graph.agg(F.count_if("fresh"), F.count("*")).first()
        if fresh <= SETTLED * total:
            break
    return graph.drop("fresh")


def distance_between(a: Column | str, b: Column | str, kind: str = "f4") -> Column:
    """Squared Euclidean distance of two columns of packed vectors of one length."""

    @F.arrow_udf("double")
    def squared(x: pa.Array, y: pa.Array) -> pa.Array:
        return pa.array(((rows_of(x, kind) - rows_of(y, kind)).astype("f8") ** 2).sum(axis=1))

    return squared.asNondeterministic()(a, b)


def walked(graph: DataFrame, vectors: DataFrame, queries: DataFrame, breadth: int = BREADTH) -> DataFrame:
    """``node`` (the query), ``other`` and squared ``distance`` of the vectors nearest to each
    query node after a greedy walk that starts at the query's own neighbours."""
    asked = queries.select("node").join(vectors, "node").select("node", F.col("vector").alias("asked"))
    steps = graph.select(F.col("node").alias("other"), F.col("other").alias("next"))
    found = materialize(graph.join(queries.select("node"), "node", "left_semi").select(
        "node", "other", "distance", F.lit(0).alias("step")), "walk")
    for step in range(1, STEPS + 1):
        ahead = found.where(F.col("step") == step - 1).join(steps, "other").select(
            "node", F.col("next").alias("other"), F.lit(False).alias("met")).where("node != other")
        fresh = (ahead.unionAll(found.select("node", "other", F.lit(True))).groupBy("node", "other")
                 .agg(F.bool_or("met").alias("met")).where("not met").drop("met"))
        measured = (fresh.join(vectors.withColumnRenamed("node", "other"), "other").join(asked, "node")
                    .select("node", "other", distance_between("vector", "asked").alias("distance"), F.lit(step).alias("step")))
        order = Window.partitionBy("node").orderBy("distance", "other")
        found = materialize(found.unionAll(measured).withColumn("place", F.row_number().over(order))
                            .where(F.col("place") <= breadth).drop("place"), "walk")
        if found.where(F.col("step") == step).isEmpty():
            break
    return found.drop("step")


def nearest_neighbours(table: DataFrame, queries: Column, k: int = 10, vec_id: str = "vec_id",
                       embedding: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows found for each row of ``table`` that ``queries`` selects.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the Euclidean distance in
    double precision; ties go to the smaller id. ``queries`` is a condition on ``vec_id``. Rows
    with a null id, or a vector that is null, zero, or holds a null or a number that isn't
    finite, take no part, and neither do vectors of another length than most have. Equal
    vectors are one node of the graph, so any number of copies costs no more than ``k``.
    """
    usable = materialize(usable_vectors(table, vec_id, embedding), "vectors")
    sizes = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if not sizes:
        return table.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    usable = usable.where(F.size("vector") == sizes["size"])
    copies = Window.partitionBy("vector").orderBy("vec_id")
    nodes = materialize(usable.groupBy("vector").agg(F.min("vec_id").alias("node")).select(
        "node", F.col("vector").alias("original"), packed("vector", "f4").alias("vector"), packed("vector", "f8").alias("exact")), "nodes")
    vectors, originals = nodes.select("node", "vector"), nodes.select("node", F.col("original").alias("vector"))
    # The first copies are all that a result can hold.
    members = materialize(usable.withColumn("place", F.row_number().over(copies)).where(F.col("place") <= k + 1)
                          .join(originals, "vector").select("node", F.col("vec_id").alias("member")), "copies")
    asked = materialize(usable.where(queries).join(originals, "vector").select("node", F.col("vec_id").alias("query_id")), "asked")
    graph = neighbour_graph(vectors, sizes["size"])
    # Rounding to 32 bits may swap near ties, so a few more than k are measured exactly.
    rough = nearest(walked(graph, vectors, asked.select("node").distinct()), 2 * k)
    exact = nodes.select("node", "exact")
    near = (rough.join(exact, "node").join(exact.toDF("other", "exact_other"), "other")
            .select("node", "other", distance_between("exact", "exact_other", "f8").alias("distance")))
    own = asked.select("node", F.col("node").alias("other"), F.lit(0.0).alias("distance")).distinct()
    results = (asked.join(near.unionAll(own), "node").join(members.withColumnRenamed("node", "other"), "other")
               .where("query_id != member"))
    order = Window.partitionBy("query_id").orderBy("distance", "member")
    return (results.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("member").alias("vec_id"), F.sqrt("distance").alias("score")))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Ten nearest neighbours of every hundredth row of ``embeddings`` among all others."""
    return nearest_neighbours(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
