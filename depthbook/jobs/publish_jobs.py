"""Publishes the finished days of the capture table as a dataset of one file per symbol and UTC day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depthbook.jobs.feed_jobs import CAPTURE_SCHEMA, capture_day_files, read_capture
from depthbook.session import materialize
from depthbook.sinks.files import make_folder, move_into_place, remove_own_folder, staging_folder

DAY = ["symbol", "date"]


def day_path() -> Column:
    """Where a day's file lies below the target folder."""
    return F.format_string("%s/%s_%s_depth20.parquet", "symbol", F.date_format("date", "yyyy-MM-dd"), "symbol")


def stored_days(files: DataFrame) -> DataFrame:
    """``file``, ``rows`` and ``bytes`` of each symbol and day, as read back from the files that hold them."""
    return (files.groupBy(*DAY, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes"))
            .agg(F.count("*").alias("rows")))


def published_days(spark: SparkSession, target: str) -> DataFrame:
    return stored_days(spark.read.schema(CAPTURE_SCHEMA).option("recursiveFileLookup", "true").parquet(target))


def publish_closed_days(spark: SparkSession, capture_dir: str, target: str) -> DataFrame:
    """Write a file below ``target`` for every closed day that has none, or whose capture has grown since.

    The capture table only ever gains rows, so a file with as many rows as the table has for its day
    is complete and stays as it is. New files are written beside the dataset, read back, and moved
    into place only if all of them hold what the table has: readers never see half a day. Returns
    one row per published file.
    """
    make_folder(spark, target)
    closed = materialize(capture_day_files(spark, capture_dir).where("closed").select(*DAY, "rows"), "closed-days")
    due = materialize(closed.join(published_days(spark, target).select(*DAY, "rows"), [*DAY, "rows"], "left_anti"), "due-days")
    if not due.isEmpty():
        staged = staging_folder(target)
        # The partition columns are copies, as Spark leaves those out of the files.
        (read_capture(spark, capture_dir).join(due.select(*DAY), DAY, "left_semi")
         .withColumns({"of_symbol": F.col("symbol"), "of_date": F.col("date")})
         .repartition("of_symbol", "of_date").sortWithinPartitions("of_symbol", "of_date", "recv_seq")
         .write.partitionBy("of_symbol", "of_date").option("maxRecordsPerFile", 0)
         .option("compression", "zstd").parquet(staged))
        written = materialize(stored_days(spark.read.schema(CAPTURE_SCHEMA).parquet(staged)), "written-days")
        wrong = due.join(written, [*DAY, "rows"], "full").groupBy(*DAY).agg(
            F.count("*").alias("n"), F.count("file").alias("files")).where("n != 1 OR files != 1")
        if not wrong.isEmpty():
            raise RuntimeError(f"files in {staged} do not hold the rows of their days; nothing was published")
        move_into_place(spark, ((row.file, f"{target}/{row.path}") for row in
                                written.select("file", day_path().alias("path")).toLocalIterator()))
        remove_own_folder(spark, staged)
    return (published_days(spark, target).join(closed.select(*DAY), DAY, "left_semi")
            .select(*DAY, day_path().alias("path"), "rows", "bytes"))
