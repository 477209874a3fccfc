"""How far the live capture and the delivered archives of the same venue cover each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthbook.functions.scalars import utc_day
from depthbook.operators.parse import depth_fields
from depthbook.operators.replay import applicable
from depthbook.session import materialize

DAY = ["symbol", "day"]


def feed_archive_overlap(lines: DataFrame, diffs: DataFrame) -> DataFrame:
    """Update ids that each archive shares with the captured feed of its symbol and UTC day.

    ``lines`` are unpacked archive lines, ``diffs`` parsed depth updates. Repeated messages
    count once. Archives without ids, and those of days that the feed lacks, give no row.
    """
    archived = materialize(
        applicable(depth_fields(lines)).where(F.col("u").isNotNull())
        .select("zip_id", F.upper("symbol").alias("symbol"), F.col("file_date").alias("day"), F.col("u").alias("id"))
        .distinct(), "archive-ids")
    captured = materialize(
        diffs.where(F.col("final_id").isNotNull() & F.col("event_ms").isNotNull())
        .select("symbol", utc_day("event_ms").alias("day"), F.col("final_id").alias("id")).distinct(), "feed-ids")

    archives = archived.groupBy("zip_id", *DAY).agg(
        F.min("id").alias("first_id"), F.max("id").alias("last_id"), F.count("*").alias("archive_ids"))
    days = captured.groupBy(*DAY).agg(
        F.min("id").alias("first_fed"), F.max("id").alias("last_fed"), F.count("*").alias("feed_ids"))
    both = archives.join(days, DAY)

    fed = (captured.join(both.select("zip_id", *DAY, "first_id", "last_id"), DAY)
           .groupBy("zip_id").agg(F.count_if(F.col("id").between(F.col("first_id"), F.col("last_id"))).alias("feed_inside")))
    found = (archived.join(both.select("zip_id", "first_fed", "last_fed"), "zip_id")
             .join(captured.withColumn("captured", F.lit(True)), [*DAY, "id"], "left")
             .groupBy("zip_id").agg(
                 F.count_if(F.col("id").between(F.col("first_fed"), F.col("last_fed"))).alias("archive_inside"),
                 F.count("captured").alias("shared")))
    return both.join(fed, "zip_id").join(found, "zip_id").select(
        "zip_id", *DAY, "first_id", "last_id", "archive_ids", "feed_ids", "feed_inside", "archive_inside", "shared")
