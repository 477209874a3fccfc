"""Turn repair, compared with a search in order of cost, and the trie of beginnings, compared with
sets of prefixes. All conversations are made up for the tests."""

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest

from depthbook.llm import prefix_trie, turn_repair

TURNS = "conv_id bigint, turn bigint, role string, text string, path string, held int"


def cheapest_by_cost(turns):
    faults = turn_repair.faults(turns)
    after = {"": "u", "s": "u", "u": "a", "a": "u"}
    queue, done = [(0, "", 0, "")], set()
    while True:
        cost, letters, place, last = heapq.heappop(queue)
        if place == len(turns) and last in ("", "a"):
            return cost, letters
        if (place, last) in done:
            continue
        done.add((place, last))
        heapq.heappush(queue, (cost + 2, letters + "I", place, after[last]))
        if place == len(turns):
            continue
        heapq.heappush(queue, (cost + 3, letters + "D", place + 1, last))
        if faults[place] not in ("blank", "duplicate"):
            late, role = faults[place] == "truncated", turns[place][0][:1]
            if role == after[last] or (role == "s" and last == ""):
                heapq.heappush(queue, (cost + late, letters + "K", place + 1, role))
            heapq.heappush(queue, (cost + 2 + late, letters + "R", place + 1, after[last]))


def test_edits_are_the_cheapest_and_first_in_the_alphabet():
    rng = random.Random(3)
    roles, texts = ["system", "user", "assistant", "user", "assistant", ""], ["", " \t", "a.", "b", "c.", "d?", "e", "f! ", " "]
    for _ in range(3_000):
        turns = [(rng.choice(roles), rng.choice(texts)) for _ in range(rng.randrange(9))]
        found = turn_repair.repaired(turns)
        assert (found["cost"], found["audit"]) == cheapest_by_cost(turns)
        assert re.fullmatch("(s?(ua)+)?", "".join(turn["role"][0] for turn in found["turns"]))


def test_a_very_long_conversation_is_repaired():
    turns = [(("user", "assistant")[i % 7 % 2], f"{i}" + "." * (i % 5 > 0)) for i in range(20_000)]
    found = turn_repair.repaired(turns)
    assert found["truncated"] == 4_000 and len(found["audit"]) >= 20_000


def test_repair_report(spark):
    rows = [(1, 5, "assistant", "Fine."), (1, 1, "user", "How are you?"), (1, None, "system", "Be kind."),
            (2, 0, "user", None), (2, 1, None, "Cut off her"), (None, None, None, None), (3, 2, "user", "Hi."), (3, 2, "user", "Hi.")]
    report = {r.conv_id: r for r in turn_repair.repaired_conversations(
        spark.createDataFrame([(*row, "x", 1) for row in rows], TURNS)).collect()}
    assert (report[1].gaps, report[1].cost, report[1].audit) == (3, 0, "KKK")
    assert (report[2].blank, report[2].truncated, report[2].audit, report[2].cost) == (1, 1, "DD", 6)
    assert (report[3].duplicate, report[3].gaps, report[3].audit) == (1, 0, "KDI")
    assert (report[None].blank, report[None].audit, report[None].turns) == (1, "D", [])
    assert turn_repair.repaired_conversations(spark.createDataFrame([], TURNS)).count() == 0


def trie_of_sets(conversations):
    """Nodes worked out from the set of conversations that start with each prefix."""
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].add(prefix)
    leaves, saved, nodes = {}, {}, set()
    for prefix in sorted(members, key=len, reverse=True):
        below = children[prefix]
        leaves[prefix] = sum(leaves[c] for c in below) or 1
        saved[prefix] = sum(saved[c] for c in below) + (len(members[prefix]) - 1) * (len(prefix[-1][1]) if prefix else 0)
        ends = ",".join(str(c) for c in sorted(members[prefix]) if len(conversations[c]) == len(prefix))
        nodes.add((min(members[prefix]), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(members[prefix]), len(below),
                   leaves[prefix], saved[prefix], hashlib.sha256(ends.encode()).hexdigest()))
    return nodes


@pytest.mark.parametrize("slice_turns", [20, 200_000])
def test_trie_equals_sets_of_prefixes(spark, monkeypatch, slice_turns):
    monkeypatch.setattr(prefix_trie, "SLICE_TURNS", slice_turns)
    rng = random.Random(5)
    conversations = {i: tuple((rng.choice(["user", "", "assistant"]), rng.choice(["", "ab", "ü", "a:b", "1:a"])) for _ in range(rng.randrange(5)))
                     for i in range(-20, 300)}
    conversations |= {i: (("user", "same"), ("assistant", "copy")) for i in range(300, 500)}
    conversations[1_000] = tuple(("user", str(i)) for i in range(300))
    rows = [(i, j, role or None, text or None, "x", 1) for i, turns in conversations.items() for j, (role, text) in enumerate(turns)]
    rows.append((None, 0, "user", "nobody's", "x", 1))
    rng.shuffle(rows)
    ids = spark.createDataFrame([(i,) for i in [*conversations, 5, None]], "conv_id bigint")
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS), ids).collect()
    assert len(found) == len(set(found)) and {tuple(row) for row in found} == trie_of_sets(conversations)


def test_trie_without_conversations(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
    turnless = prefix_trie.prefix_trie(spark.createDataFrame([], TURNS), spark.createDataFrame([(4,)], "conv_id int")).collect()
    assert [tuple(row) for row in turnless] == [(4, 0, None, 1, 0, 1, 0, hashlib.sha256(b"4").hexdigest())]
