"""Feed rows that reach the streamed sequencing too late, counted from its record of deliveries.

Sequencing takes each connection and symbol in the order of arrival positions. A row that comes in
a later batch than a row behind it is lost to it, unless an earlier batch has brought it already.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depthbook.sources.tables import stored_table

DELIVERIES_SCHEMA = "delivery_id bigint, batch_no bigint, recv_seq bigint"
DELIVERED_SCHEMA = "batch_no bigint, recv_seq bigint, conn_id bigint, symbol string, is_snapshot boolean"
FEED = ["conn_id", "symbol"]


def run_deliveries(spark: SparkSession, deliveries_dir: str, feed_rows: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Add what has been delivered since the last run to the table at ``out_dir``, then stop.

    ``feed_rows`` has ``recv_seq``, ``conn_id``, ``symbol`` and ``is_snapshot``; deliveries of anything
    else don't count. Spark's file sink commits each micro-batch once, so a restart from
    ``checkpoint`` neither loses nor repeats a delivery.
    """
    deliveries = spark.readStream.schema(DELIVERIES_SCHEMA).parquet(deliveries_dir)
    (deliveries.join(feed_rows, "recv_seq").select("batch_no", "recv_seq", *FEED, "is_snapshot")
     .writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def read_delivered(spark: SparkSession, out_dir: str) -> DataFrame:
    return stored_table(spark, out_dir, DELIVERED_SCHEMA)


def late_rows(delivered: DataFrame) -> DataFrame:
    """Delivered, lost and repeated rows per connection and symbol.

    A row is lost if a batch before its first one had brought a higher arrival position of the same
    connection and symbol. Every further batch that brings a row is a repeat; being brought twice by
    one batch counts once. The order inside a batch doesn't matter.
    """
    rows = (delivered.groupBy(*FEED, "is_snapshot", "recv_seq", "batch_no").agg(F.lit(1).alias("brought"))
            .groupBy(*FEED, "is_snapshot", "recv_seq").agg(F.min("batch_no").alias("batch_no"), F.sum("brought").alias("batches")))
    # One row per batch at most goes through the window, however many rows a symbol has.
    before = Window.partitionBy(*FEED).orderBy("batch_no").rowsBetween(Window.unboundedPreceding, -1)
    reached = delivered.groupBy(*FEED, "batch_no").agg(F.max("recv_seq").alias("last")).select(
        F.struct(*FEED, "batch_no").alias("batch"), F.max("last").over(before).alias("reached"))
    lost = F.coalesce(F.col("recv_seq") < F.col("reached"), F.lit(False))
    return (rows.join(reached, F.struct(*FEED, "batch_no").eqNullSafe(F.col("batch"))).groupBy(*FEED).agg(
        F.count("*").alias("delivered"), F.count_if(lost & ~F.col("is_snapshot")).alias("lost_diffs"),
        F.count_if(lost & F.col("is_snapshot")).alias("lost_snapshots"), F.sum(F.col("batches") - 1).alias("repeats")))
