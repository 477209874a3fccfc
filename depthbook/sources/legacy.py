"""Import of capture files written by an earlier capture tool.

Those files use field names that differ only by case (``e``/``E``, ``u``/``U``),
store ids as unsigned 64-bit integers (read by Spark as DECIMAL(20,0)) and keep
levels as JSON text. They are read in a separate session with case-sensitive
resolution, renamed to the capture columns, ids narrowed to BIGINT (values above
the signed range become NULL), levels parsed, and written as a new table that the
main session reads. Symbol and UTC day come from the file names
``<SYMBOL>/<yyyy-MM-dd>_<SYMBOL>_depth<N>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RENAMES = {"e": "event_type", "lastUpdateId": "snap_id", "E": "event_ms", "T": "txn_ms", "U": "first_id",
           "u": "final_id", "pu": "prev_final_id"}
NAME_PATTERN = r"(\d{4}-\d{2}-\d{2})_([^_/]+)_depth(\d+)\.parquet"
LEVELS = "array<array<string>>"


def import_legacy_capture(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """Rename, narrow and parse legacy capture files at ``source`` into ``out_dir``."""
    cs = spark.newSession()
    cs.conf.set("spark.sql.caseSensitive", "true")
    raw = cs.read.parquet(source).select("*", F.col("_metadata.file_path").alias("file_path"))
    cols = [F.col(old).try_cast("bigint").alias(new) if old != "e" else F.col(old).alias(new)
            for old, new in RENAMES.items()]
    out = raw.select(*cols, F.from_json("bids", LEVELS).alias("bids"), F.from_json("asks", LEVELS).alias("asks"),
                     F.regexp_extract("file_path", NAME_PATTERN, 2).alias("symbol"),
                     F.to_date(F.regexp_extract("file_path", NAME_PATTERN, 1)).alias("date"),
                     F.regexp_extract("file_path", NAME_PATTERN, 3).cast("int").alias("depth"))
    out.write.mode("error").partitionBy("symbol", "date").option("compression", "zstd").parquet(out_dir)
    return spark.read.parquet(out_dir).select("symbol", "date", "depth", *RENAMES.values(), "bids", "asks")
