"""Repair of damaged conversations at the least cost.

A sound conversation has an optional system turn, then user and assistant in turn, and ends
with the assistant; an empty one is sound too. These edits lead there:

    D  delete a turn                                     3
    I  insert an empty user or assistant turn            2
    K  keep a turn                                       0
    R  give a turn the role user or assistant            2

Blank and repeated turns have to go. A turn that stops in the middle of a sentence costs 1 more
unless it is deleted. The cheapest edits are searched depth first, letters in alphabetical
order, under a cost bound that rises until a path fits (iterative-deepening A*). Places from
which the rest can't be repaired within what was left are remembered and not entered again. So
the first path that is found is the cheapest, and the first in the alphabet among equals.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = 3, 2, 0, 2
UNFINISHED = 1
BLANK, REPEATED, CUT_OFF, FINE = "blank", "duplicate", "truncated", ""
LEGAL_PAIRS = {"su", "ua", "au"}
#: After which initial of a role which ones may follow; an empty text stands for the beginning.
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
_SIGN = re.compile(r"[^\x20\t-\r]")

Turn = tuple[str, str]
REPAIRED = ("struct<blank:bigint,duplicate:bigint,truncated:bigint,illegal:bigint,cost:bigint,audit:string,"
            "turns:array<struct<role:string,text:string>>>")


def faults(turns: Sequence[Turn]) -> list[str]:
    """The first fault of each turn: blank, said before by the same role, or cut off."""
    found, seen = [], set()
    for turn in turns:
        # Only white space is stripped, so what is left ends with the last sign of the text.
        text = turn[1].rstrip(" \t\n\v\f\r")
        found.append(BLANK if not _SIGN.search(text) else REPEATED if turn in seen else FINE if text[-1] in ".!?" else CUT_OFF)
        seen.add(turn)
    return found


def least_cost(initials: str, unfinished: Sequence[bool]) -> list[int]:
    """A lower bound for the cost of repairing what follows each place, ends included.

    No edit removes more than two neighbouring role errors, and each costs at least 2, so a run
    of n errors costs at least n, rounded up to an even number.
    """
    bounds, run, runs = [0], 0, 0
    for place in range(len(initials) - 1, -1, -1):
        if initials[place:place + 2] in LEGAL_PAIRS or place + 1 == len(initials):
            runs, run = runs + run + run % 2, 0
        else:
            run += 1
        bounds.append(runs + run + run % 2)
    cut_off = [0, *accumulate(UNFINISHED * flag for flag in reversed(unfinished))]
    return [a + b for a, b in zip(bounds, cut_off)][::-1]


def cheapest_edits(initials: str, unfinished: Sequence[bool]) -> tuple[int, str]:
    """Cost and letters of the edits for turns that need not be deleted.

    ``initials`` has one letter for each turn's role. A state is a place between turns and the
    last role said there.
    """
    end, ahead = len(initials), least_cost(initials, unfinished)
    failed: dict[tuple[int, str], int] = {}

    def steps(place: int, last: str):
        """Letter, cost, next place and role said, for the edits that are possible, in the alphabet's order."""
        wanted = FOLLOWERS[last][-1]
        if place < end:
            yield "D", DELETE, place + 1, last
        yield "I", INSERT, place, wanted
        if place < end:
            late = UNFINISHED * unfinished[place]
            if initials[place] in FOLLOWERS[last]:
                yield "K", KEEP + late, place + 1, initials[place]
            yield "R", REROLE + late, place + 1, wanted

    bound = ahead[0]
    while True:
        path, trail = [], [(0, "", bound, steps(0, ""))]
        while trail:
            place, last, left, options = trail[-1]
            if place == end and last in ("", "a"):
                return bound - left, "".join(path)
            for letter, cost, to, said in options:
                rest = left - cost
                if rest >= ahead[to] and failed.get((to, said), -1) < rest:
                    path.append(letter)
                    trail.append((to, said, rest, steps(to, said)))
                    break
            else:
                failed[place, last] = left
                trail.pop()
                if path:
                    path.pop()
        bound += 1


def repaired(turns: Sequence[Turn]) -> dict:
    """Faults, edits and repaired turns of one conversation, given as pairs of role and text."""
    found = faults(turns)
    roles = [role[0] if role in ("system", "user", "assistant") else " " for role, _ in turns]
    stay = [fault not in (BLANK, REPEATED) for fault in found]
    cost, edits = cheapest_edits("".join(r for r, s in zip(roles, stay) if s), [f == CUT_OFF for f, s in zip(found, stay) if s])
    audit, result, edits = [], [], iter(edits)
    forced = iter(stay)
    kept = iter(turns)

    def delete_forced() -> None:
        """Turns that must go are deleted before the next edit: no letter comes before D."""
        for may_stay in forced:
            if may_stay:
                return
            audit.append("D")
            next(kept)

    delete_forced()
    last = ""
    for letter in edits:
        audit.append(letter)
        wanted = FOLLOWERS[last][-1]
        if letter == "I":
            result.append((ROLES[wanted], ""))
            last = wanted
            continue
        role, text = next(kept)
        if letter != "D":
            result.append((role, text) if letter == "K" else (ROLES[wanted], text))
            last = result[-1][0][0]
        delete_forced()
    return {"blank": found.count(BLANK), "duplicate": found.count(REPEATED), "truncated": found.count(CUT_OFF),
            "illegal": sum(a + b not in LEGAL_PAIRS for a, b in zip(roles, roles[1:])),
            "cost": cost + DELETE * (len(stay) - sum(stay)), "audit": "".join(audit),
            "turns": [{"role": role, "text": text} for role, text in result]}


def repair(conversations: Column | str) -> Column:
    """``repaired`` for a column of arrays of turns."""
    counts = [(name, pa.int64()) for name in ("blank", "duplicate", "truncated", "illegal", "cost")]
    turns = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    result = pa.struct([*counts, ("audit", pa.string()), ("turns", turns)])

    @F.arrow_udf(REPAIRED)
    def of(rows: pa.Array) -> pa.Array:
        return pa.array([repaired([(turn["role"], turn["text"]) for turn in row or ()]) for row in rows.to_pylist()], result)

    return of.asNondeterministic()(conversations)


def turn_gaps(turns: Column) -> Column:
    """How many numbers are missing between the smallest and the largest of an array; nulls don't count."""
    known = F.array_distinct(F.filter(turns, lambda turn: turn.isNotNull()))
    return F.coalesce(F.array_max(known) - F.array_min(known) + 1 - F.size(known), F.lit(0)).cast("bigint")


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the edits that repair it, and the repaired turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns
    are put in order by ``turn``, then by role and text, nulls first. Null roles and texts count
    as empty, and rows without ``conv_id`` belong to one conversation. A role other than system,
    user and assistant is never kept. Returns ``conv_id``, ``gaps`` (missing turn numbers),
    ``blank``, ``duplicate``, ``truncated`` and ``illegal`` (counts of faults), ``cost``, ``audit``
    (a letter for each edit) and ``turns``. A conversation is one row, so all its turns come together.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return (whole.select("conv_id", turn_gaps(F.col("turns.turn")).alias("gaps"), repair("turns").alias("repaired"))
            .select("conv_id", "gaps", "repaired.*"))
