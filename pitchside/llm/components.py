"""Groups of rows that links join directly or through others."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.session import fresh_path


def store(frame: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Write a table to the shared folder, or to a new place in ``folder``, and read it back, which ends its lineage.

    Spark removes shuffle files once their plans are collected as garbage. That is asked for here, as
    a driver with little to do would otherwise keep the files of all earlier steps. The table is opened
    first: Spark may hold the plan of the last write until it has something else to do.
    """
    path = f"{folder}/{name}-{uuid.uuid4().hex[:12]}" if folder else fresh_path(frame.sparkSession, name)
    frame.write.parquet(path)
    stored = frame.sparkSession.read.parquet(path)
    frame.sparkSession.sparkContext._jvm.System.gc()
    return stored


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for every id in ``links`` (a, b).

    Each round gives every id the smallest component among its neighbours' and then
    that component's own, so the number of rounds grows with the logarithm of the longest
    chain, not with its length. Links of a row to itself are allowed; null ends are not.
    """
    both = store(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = store(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("id"), F.least("a", "b").alias("component")), "components")
    while True:
        near = both.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        nearer = labels.join(near, "id").select("id", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        jump = labels.select(F.col("id").alias("component"), F.col("component").alias("next"))
        moved = store(nearer.join(jump, "component", "left").select("id", "old", F.least("component", "next").alias("component")), "components")
        labels = moved.select("id", "component")
        if moved.where("old <> component").isEmpty():
            return labels
