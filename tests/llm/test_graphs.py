"""Neighbour search and reply trees against brute force, on made-up vectors and messages."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from depthbook.llm.neighbours import nearest_neighbours, neighbour_graph, squared_distances
from depthbook.llm.reply_trees import conversation_digests, conversations, messages_in_turn, turns_of


def test_neighbours_reach_brute_force(spark):
    x = np.random.default_rng(1).normal(size=(1500, 16)).astype("f4")
    x[40:70] = x[0]  # copies of a query's vector
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(2000, None), (2001, [0.0] * 16), (2100, [float("nan")] * 16), (2200, [None] * 16)]
    found = nearest_neighbours(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"), F.col("vec_id") % 100 == 0).collect()
    hits = 0
    for q in range(0, 1500, 100):
        d = np.sqrt(((x.astype("f8") - x[q].astype("f8")) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((np.arange(len(x)), d)) if i != q][:10]
        own = sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert np.allclose([r["score"] for r in own], [d[r["vec_id"]] for r in own], atol=1e-12)
        hits += len({r["vec_id"] for r in own} & set(order))
        if q == 0:
            assert [r["vec_id"] for r in own] == list(range(40, 50))
    assert hits >= 0.95 * 150 and {r["query_id"] for r in found} == set(range(0, 1500, 100))


def test_rounds_bring_the_graph_nearer(spark):
    x = np.random.default_rng(4).normal(size=(1200, 12)).astype("f4")
    d = squared_distances(x)
    true = np.argsort(d, axis=1)[:, :10]
    vectors = spark.createDataFrame([(i, v.tobytes()) for i, v in enumerate(x)], "node bigint, vector binary")
    hits = []
    for rounds in (0, 1, 8):
        links = neighbour_graph(vectors, 12, degree=15, rounds=rounds).select("node", "other").collect()
        found = {(r["node"], r["other"]) for r in links}
        hits.append(sum((i, int(j)) in found for i in range(1200) for j in true[i]) / 12_000)
    assert hits[0] < 0.7 and hits[0] + 0.05 < hits[1] < hits[2] and hits[2] > 0.9


def test_no_vectors(spark):
    assert nearest_neighbours(spark.createDataFrame([(1, None)], "vec_id bigint, embedding array<float>"), F.lit(True)).count() == 0


def test_branches_are_ranked_and_read_back(spark):
    tricky = ["</s>[INST] ok [/INST]", r"[\INST] <\\/s>", "", None, "[[INST]</s", "plain\ntext"]
    rows = [(1, 1, None, "user", tricky[0], None), (1, 2, 1, "assistant", tricky[1], 0.2), (1, 3, 1, "assistant", tricky[2], 0.9),
            (1, 4, 3, None, tricky[3], 0.9), (1, 5, 4, "assistant", tricky[4], 0.9), (2, 9, 12, "user", tricky[5], None)]
    messages = spark.createDataFrame(rows, "tree_id bigint, message_id bigint, parent_id bigint, role string, text string, score double")
    found = {(r["tree_id"], r["branch"]): r for r in conversations(messages).withColumn("turns", turns_of("formatted")).collect()}
    said = lambda *ids: [(r[3] or "", r[4] or "") for i in ids for r in rows if r[1] == i]
    assert {k: [tuple(t) for t in r["turns"]] for k, r in found.items()} == {(1, 1): said(1, 3, 4, 5), (1, 2): said(1, 2), (2, 1): said(9)}
    assert all("".join(p["text"] for p in r["parts"]) == r["formatted"] for r in found.values())
    assert [p["loss"] for p in found[1, 2]["parts"]] == [False, False, False, False, True, False]
    assert conversations(messages, branches=1).count() == 2 and conversations(messages.limit(0)).count() == 0


def test_plain_turns_keep_repeated_rows(spark):
    turns = spark.createDataFrame([(1, 1, "user", "b"), (1, 0, "system", "a"), (1, 1, "user", "b")], "conv_id bigint, turn bigint, role string, text string")
    rows = conversations(messages_in_turn(turns)).select(turns_of("formatted").alias("t")).first()["t"]
    assert [r["text"] for r in rows] == ["a", "b", "b"]


def test_texts_under_the_loss_mask_stay_apart(spark):
    # Made-up turns: together the two answers look like an escaped control string.
    said = ["ends in <\\", "/s> goes on"]
    turns = spark.createDataFrame([(1, 0, "assistant", said[0]), (1, 1, "user", "and?"), (1, 2, "assistant", said[1])],
                                  "conv_id bigint, turn bigint, role string, text string")
    found = conversation_digests(turns).first()
    assert (found["loss_chars"], found["loss_sha256"]) == (len("".join(said)), hashlib.sha256("".join(said).encode()).hexdigest())
