"""Delivered archives, order flow and comparisons between sources, on made-up rows."""

import datetime as dt
import hashlib
import io
import zipfile
from depthbook.operators.overlap import feed_archive_overlap

DAY = dt.date(2025, 5, 1)
LEVELS = "array<struct<price:string,qty:string>>"


def packed(*members: bytes) -> bytes:
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED) as archive:
        for i, member in enumerate(members):
            archive.writestr(f"{i}.data", member)
    return file.getvalue()


def test_overlap_counts_shared_ids(spark):
    line = '{"ts":1,"type":"%s","data":{"u":%d,"b":[],"a":[]}}'
    lines = [(1, "abc", DAY, line % ("delta", u)) for u in (3, 4, 4, 6, 9)] + [
        (1, "abc", DAY, line % ("Delta", 100)), (1, "abc", DAY, "[1]"), (1, "abc", DAY, None), (2, "XYZ", DAY, line % ("delta", 3))]
    noon = 1_746_100_800_000
    diffs = [("ABC", noon, u) for u in (1, 4, 5, 5, 6, 7)] + [("ABC", noon + 86_400_000, 9), ("ABC", noon, None), ("ABC", None, 9)]
    found = feed_archive_overlap(spark.createDataFrame(lines, "zip_id bigint, symbol string, file_date date, line string"),
                                 spark.createDataFrame(diffs, "symbol string, event_ms bigint, final_id bigint")).collect()
    assert [tuple(r) for r in found] == [(1, "ABC", DAY, 3, 9, 4, 5, 4, 3, 2)]
