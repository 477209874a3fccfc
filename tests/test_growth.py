"""Plans that stay within bounds when the archives grow."""

import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from depthbook.functions.prefix import with_previous
from depthbook.operators.feed import envelope_fields
from depthbook.operators.parse import depth_fields
from depthbook.session import materialize
from depthbook.sinks.parquet import DEFAULT_LEVEL, SAMPLED_BOOKS_LEVEL, write_book


def test_long_tables_are_not_broadcast(spark):
    """A million made-up message times take few MB as Parquet, but many times that in memory."""
    times = materialize(spark.range(1_000_000).select(F.lit(1).alias("file_id"), F.col("id").alias("pos"),
                                                      (F.col("id") * 7).alias("ts")), "made-up-times")
    joined = with_previous(times, ["file_id"], "pos", ["ts"])
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()


def test_only_sampled_books_take_the_highest_compression(spark, tmp_path):
    """Its setup is paid for every page, so those files have no pages of dictionaries either."""
    rows = spark.range(100).select(F.lit("A").alias("symbol"), F.col("id").alias("ts"), (F.col("id") % 3).cast("string").alias("price"))
    for level, dictionary in ((SAMPLED_BOOKS_LEVEL, False), (DEFAULT_LEVEL, True)):
        folder = tmp_path / str(level)
        assert write_book(rows, str(folder), ["symbol"], ["ts"], level=level) == 100
        column = pq.ParquetFile(next(folder.rglob("*.parquet"))).metadata.row_group(0).column(1)
        assert (column.compression, column.has_dictionary_page) == ("ZSTD", dictionary)
        assert spark.read.parquet(str(folder)).select(*rows.columns).exceptAll(rows).isEmpty()


def test_fields_of_a_line_are_read_in_one_pass(spark):
    """Each path that is looked up in a parsed line copies its part of the line, level lists included."""
    lines = spark.createDataFrame([], "line string")
    for parsed, passes in ((depth_fields(lines), 4), (envelope_fields(lines), 5)):
        paths = set(re.findall(r"\$[.\[][\w.\[\]]+", parsed._jdf.queryExecution().analyzed().toString()))
        assert 0 < len(paths) <= passes
