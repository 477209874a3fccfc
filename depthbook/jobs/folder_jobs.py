"""Conversion of a folder of ZIP archive files into a flat message table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depthbook.jobs.archive_jobs import write_outcomes
from depthbook.operators.parse import depth_fields, flat_rows, strict_outcome
from depthbook.session import materialize
from depthbook.sinks.parquet import write_book
from depthbook.sources.packed import unpacked_lines
from depthbook.sources.tables import stored_table

ROWS_SCHEMA = ("line_no bigint, ts bigint, cts bigint, type string, u bigint, seq bigint, "
               "bids array<array<string>>, asks array<array<string>>, zip_id bigint")
REPORT_SCHEMA = "zip_id bigint, status string, reason string, lines bigint, rows bigint, errors bigint, bytes bigint"


def zip_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files ``<number>.zip`` of ``folder``, with the number as ``zip_id``. Other files are left out."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(folder)
    number = F.regexp_extract("path", r"([^/]+)\.zip$", 1).try_cast("bigint")
    return files.select(number.alias("zip_id"), "content").where(F.col("zip_id").isNotNull())


def zip_folder_conversion_job(spark: SparkSession, folder: str, out_dir: str, verify: bool = True) -> DataFrame:
    """Convert the ZIP files of ``folder`` that weren't converted before; returns the table of all.

    Rows are the strictly parsed lines, as in the flat table of listed archives. The report has the
    ``lines``, ``rows``, ``errors`` (lines that give no row) and ``bytes`` of each file, or the
    ``reason`` why it failed. Failed files are tried again by the next run. A file's rows are
    replaced as a whole, so a run that breaks off leaves no repeated rows behind.
    """
    done = stored_table(spark, f"{out_dir}/_outcomes", REPORT_SCHEMA).where("status = 'converted'").select("zip_id").distinct()
    files = zip_files(spark, folder)
    # Written first: what is converted now must not change while this run adds its own.
    skipped = materialize(files.select("zip_id").join(done, "zip_id", "left_semi"), "converted-files")
    about = [F.lit(None).cast("string").alias("symbol"), F.lit(None).cast("date").alias("file_date")]
    lines = unpacked_lines(files.join(skipped, "zip_id", "left_anti").select("zip_id", *about, "content"))
    fields = materialize(depth_fields(lines.withColumnRenamed("zip_id", "file_id")), "zip-fields")
    good = fields.where(F.col("line_no").isNotNull())
    write_book(flat_rows(good).drop("symbol", "file_date").withColumnRenamed("file_id", "zip_id"), out_dir, ["zip_id"], ["line_no"])

    table = stored_table(spark, out_dir, ROWS_SCHEMA)
    parsed = strict_outcome(fields).groupBy(F.col("file_id").alias("zip_id")).agg(
        F.max("reason").alias("reason"), F.count("line_no").alias("lines"), F.count_if(F.col("outcome") == "ok").alias("rows"))
    parts = (table.select("zip_id", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"))
             .groupBy("zip_id", "file").agg(F.first("size").alias("size"), F.count("*").alias("found")))
    stored = parts.groupBy("zip_id").agg(F.sum("size").alias("bytes"), F.sum("found").alias("found"))
    nothing, missing = F.lit(0).cast("bigint"), F.lit(None).cast("string")
    report = (files.select("zip_id").join(skipped, "zip_id", "left_anti").join(parsed, "zip_id", "left").join(stored, "zip_id", "left")
              .select("zip_id", "reason", *[F.coalesce(c, nothing).alias(c) for c in ("lines", "rows", "bytes", "found")]))
    if verify:
        differs = F.when(F.col("found") != F.col("rows"), F.format_string("%d of %d rows read back", "found", "rows"))
        report = report.withColumn("reason", F.coalesce("reason", differs))
    report = report.select("zip_id", F.when(F.col("reason").isNull(), "converted").otherwise("failed").alias("status"), "reason",
                           "lines", "rows", (F.col("lines") - F.col("rows")).alias("errors"), "bytes")
    before = skipped.select("zip_id", F.lit("skipped").alias("status"), missing.alias("reason"),
                            *[F.lit(None).cast("bigint").alias(c) for c in ("lines", "rows", "errors", "bytes")])
    write_outcomes(report.unionAll(before), out_dir)
    return table.select("zip_id", "line_no", "ts", "cts", "type", "u", "seq", "bids", "asks")
