"""Writing replayed books: what it computes, and what it leaves on disk."""

import json
import time
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from depthbook.session import materialize


def _archives(spark, messages: int):
    """One made-up archive: a snapshot, then a new best bid every minute."""
    lines = [json.dumps({"type": "delta" if i else "snapshot", "ts": i * 60_000, "data": {"u": i, "seq": i, "b": [[str(i + 1), "1"]], "a": []}})
             for i in range(messages)]
    day = date(2025, 5, 1)
    return (spark.createDataFrame([(i, 1, "AB", day, "ab", i, line) for i, line in enumerate(lines)],
                                  "line_id long, file_id long, symbol string, file_date date, path string, line_no long, line string"),
            spark.createDataFrame([(1, "v", "AB", day)], "file_id long, venue string, symbol string, file_date date"))


def test_written_tables_leave_no_shuffle_files(spark):
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()

    def shuffles() -> set[Path]:
        return {f for folder in folders for f in Path(folder).rglob("shuffle_*.data")}

    before = shuffles()
    materialize(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    end = time.monotonic() + 10
    while shuffles() - before and time.monotonic() < end:
        time.sleep(0.1)
    assert not shuffles() - before
