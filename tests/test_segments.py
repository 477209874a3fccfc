"""Books of archives that are cut into several segments of lines."""

import json
import random
from datetime import date

import pytest

import fold
from depthbook import catalog, session
from depthbook.operators import replay


def _made_up_lines(seed: int) -> list[str]:
    """Invented messages on few prices, so that levels stay, go and come back across many segments."""
    pick = random.Random(seed)

    def levels() -> list[list[str]]:
        return [[pick.choice(["1", "1.0", "2", "3", "x"]), pick.choice(["0", "0.0", "5", "7", "y"])] for _ in range(pick.randrange(3))]

    return [json.dumps({"type": "snapshot" if i == 2 or pick.random() < 0.04 else "delta", "ts": i * 1000,
                        "data": {"u": i, "seq": i, "b": levels(), "a": levels()}}) for i in range(90)]


@pytest.mark.parametrize("interval_ms", [0, 7000])
def test_levels_pass_from_segment_to_segment(spark, monkeypatch, small_pieces, interval_ms):
    monkeypatch.setattr(replay, "BLOCKS_PER_FILE", 2)
    archives = {file_id: _made_up_lines(file_id) for file_id in range(1, 7)}
    lines = spark.createDataFrame(
        [(file_id * 1000 + i, file_id, "AB", date(2025, 5, 1), "ab", i, line) for file_id, some in archives.items() for i, line in enumerate(some)],
        "line_id long, file_id long, symbol string, file_date date, path string, line_no long, line string")
    got = {(r.file_id, r.line_no): ([tuple(x) for x in r.bids], [tuple(x) for x in r.asks])
           for r in replay.sampled_books(replay.Replay(lines), interval_ms, 4).collect()}
    expected = {}
    for file_id, some in archives.items():
        rows = fold.archive_messages(list(enumerate(some)))[1]
        for r in fold.sample(rows, interval_ms).values() if interval_ms else rows:
            expected[file_id, r.line_no] = r.top("b", 4), r.top("a", 4)
    assert got == expected


def test_whole_messages_are_shuffled_once(spark):
    """Opened into levels, messages would take several times their size in shuffle files."""
    lines = spark.createDataFrame([], "line_id long, file_id long, symbol string, file_date date, path string, line_no long, line string")
    books = replay.message_books(replay.Replay(lines), 1)
    plan = books._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate posexplode" not in plan


def test_books_are_verified_without_a_second_copy(spark, tmp_path, monkeypatch):
    """The rows to be found again are counted from the samples, so no copy of the books is staged."""
    lines = [(file_id * 1000 + i, file_id, symbol, date(2025, 5, 1), "ab", i, line)
             for file_id, symbol in ((1, "AB"), (2, "CD")) for i, line in enumerate(_made_up_lines(file_id))]
    spark.createDataFrame(lines, "line_id long, file_id long, symbol string, file_date date, path string, line_no long, line string").write.parquet(
        f"{tmp_path}/archive_lines.parquet")
    spark.createDataFrame([(1,), (2,)], "file_id long").write.parquet(f"{tmp_path}/archive_files.parquet")
    staged, stage = [], session.materialize
    monkeypatch.setattr(session, "materialize", lambda df, name: staged.append(name) or stage(df, name))
    counts = {r.symbol: (r.expected, r.found, r.ok) for r in catalog.verify_write(spark, str(tmp_path)).collect()}
    assert counts == {"AB": (2, 2, True), "CD": (2, 2, True)} and not staged
