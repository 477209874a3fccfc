"""Spark session settings and the shared work folder used by writing jobs."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the engine relies on: UTC day arithmetic, ANSI stays on (all casts of
# untrusted text use try_cast), adaptive execution re-plans joins and partition counts.
ENGINE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Sizes are measured on compressed data. Runs of ids and line numbers shrink so much there that
    # at the default of 10 MB a table of millions of rows passes for small enough to broadcast.
    "spark.sql.autoBroadcastJoinThreshold": "1m",
    # A JSON object that repeats a key is valid; its last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "depthbook", driver_memory: str | None = None) -> SparkSession:
    """Create or return a session with the engine settings applied.

    ``driver_memory`` sizes the JVM heap of a local-mode session, where the driver
    also runs every task; it only takes effect when this call starts the JVM. On a
    cluster, executor memory comes from the cluster's own configuration.
    """
    builder = (SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if master:
        builder = builder.master(master)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in ENGINE_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_engine_conf(spark)
    return spark


def apply_engine_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the engine needs to an existing session."""
    for key, value in ENGINE_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a folder every executor can reach. Only a
    local-mode session without the setting gets a fresh private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="depthbook-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared checkpoint folder for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/depthbook/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def short_shuffles(spark: SparkSession) -> Iterator[None]:
    """Spark removes the shuffle files of each query that runs within this as soon as it ends.

    Otherwise they fill the disks until the driver happens to collect its garbage. It suits writes,
    as nothing reads their shuffles again.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def materialize(df, name: str):
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    Cuts the lineage at a point several later steps reuse, so the work before it
    runs once, survives the loss of executors, and later reads prune columns.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    with short_shuffles(spark):
        df.write.mode("error").parquet(path)
    return spark.read.parquet(path)
