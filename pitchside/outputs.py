"""Output folders that outlast a run.

A job that is run again with the same folder never touches what is there. It writes to a
subfolder of its own, and readers take the newest one that Spark has marked as complete.
So new output takes the place of old in one step, and a stopped run changes nothing.
Older subfolders stay until the folder's owner removes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def _files(spark: SparkSession, path: str) -> tuple:
    """The file system that holds a path, and the path as it knows it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def is_folder(spark: SparkSession, path: str) -> bool:
    files, place = _files(spark, path)
    return files.exists(place) and files.getFileStatus(place).isDirectory()


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself has made under a new name in this run. Never pass a path that was given."""
    files, place = _files(spark, path)
    files.delete(place, True)


def new_run(folder: str) -> str:
    """A path in ``folder`` for the output of this run. Later runs sort behind it."""
    return f"{folder}/run-{time.time_ns()}-{uuid.uuid4().hex[:8]}"


def newest_run(spark: SparkSession, folder: str) -> str | None:
    """The newest complete output in ``folder``."""
    files, marks = _files(spark, f"{folder}/run-*/_SUCCESS")
    done = sorted(str(m.getPath().getParent()) for m in files.globStatus(marks) or [])
    return done[-1] if done else None


def replace(frame: DataFrame, folder: str) -> DataFrame:
    """Write ``frame`` as the newest output in ``folder`` and return it read back."""
    path = new_run(folder)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What a stream has appended to ``path`` so far; no rows if there is nothing yet."""
    return spark.read.schema(schema).parquet(path) if is_folder(spark, path) else spark.createDataFrame([], schema)
