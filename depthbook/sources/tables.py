"""Readers for the input tables: archive lines and listings, landed feed, snapshots,
stored-output listings, backfill requests and the pair list."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "pairs", "archive_lines", "archive_files", "archive_zips", "feed_lines", "feed_snapshots",
    "stored_outputs", "backfill_requests",
)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table stored as ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def stored_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``; empty if nothing was ever written there. Any other error stops the job."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class Tables:
    """Lazy access to the input tables under one folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)
