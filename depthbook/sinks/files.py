"""Files of a dataset under names of their own, on any file system that Spark can write to."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession


def make_folder(spark: SparkSession, path: str) -> None:
    """Make a folder unless there is one."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)


def staging_folder(target: str) -> str:
    """A new folder below ``target`` that readers of the dataset skip, on the same file system."""
    return f"{target}/_staged-{uuid.uuid4().hex}"


def move_into_place(spark: SparkSession, moves: Iterable[tuple[str, str]]) -> None:
    """Rename each file (a URI, as Spark reports it) to its path; an earlier file of that name is replaced at once.

    Only names pass through here, one at a time, as when Spark commits the files of a write.
    """
    jvm, hadoop = spark._jvm, spark._jvm.org.apache.hadoop.fs
    rename = getattr(hadoop, "Options$Rename")
    replace = spark.sparkContext._gateway.new_array(rename, 1)
    replace[0] = rename.valueOf("OVERWRITE")
    conf = spark._jsc.hadoopConfiguration()
    for file, path in moves:
        source, place = hadoop.Path(jvm.java.net.URI(file)), hadoop.Path(path)
        files = hadoop.FileContext.getFileContext(source.toUri(), conf)
        files.mkdir(place.getParent(), hadoop.permission.FsPermission.getDirDefault(), True)
        files.rename(source, place, replace)


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Remove a ``staging_folder`` that this run has made."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
