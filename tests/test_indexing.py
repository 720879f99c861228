"""Category codes on columns with few values."""

from __future__ import annotations

from pyspark.sql import functions as F

from pitchside.operators.indexing import category_codes, encode


def test_rows_with_few_values_stay_apart(spark):
    # As for a dictionary whose size Spark can't foresee.
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = spark.range(0, 8000, 1, 8).withColumn("venue", F.when(F.col("id") % 2 == 0, "Home").when(F.col("id") % 5 > 0, "Away"))
        out = encode(rows, category_codes(rows, "venue"), "venue", "venue_code")
        assert {tuple(r) for r in out.groupBy("venue", "venue_code").count().collect()} == {("Home", 1, 4000), ("Away", 0, 3200), (None, -1, 800)}
        assert max(r["count"] for r in out.groupBy(F.spark_partition_id()).count().collect()) == 1000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
