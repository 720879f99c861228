"""Dense ids and category codes without a single-partition window.

``dense_index`` numbers rows 0..n-1 in a sort order.  The rows are range
partitioned (each partition a contiguous slice of the order, hot keys
split by the later sort columns), numbered locally, and shifted by the
running total of the partition sizes.  Only one row per partition ever
meets in one place, so the table can be of any size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.session import shared_dir

_LOW_BITS = (1 << 33) - 1
#: Longest dictionary that is sent to every task, about 20 MB of names.
BROADCAST_CODES = 200_000


def dense_index(df: DataFrame, order_by: Sequence[str | Column], id_col: str = "row_id",
                partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` numbering the rows 0..n-1 in ``order_by`` order.

    The order should be total (unique); ties get distinct ids in an
    arbitrary order.  The numbered rows are checkpointed to the shared
    folder, so the partition layout that the offsets describe is fixed even
    if an executor is lost and work is recomputed.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    tagged = ordered.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), 33)
    sizes = tagged.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    # One row per partition: the window below runs over a table whose size is
    # bounded by the partition count, not by the data.
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"))
    out = tagged.join(F.broadcast(offsets), part == offsets["_part"])
    return out.withColumn(id_col, F.col("_off") + (F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)))) \
        .drop("_mid", "_part", "_off")


def category_codes(values: DataFrame, col: str, code_col: str = "code") -> DataFrame:
    """Dictionary ``(col, code)`` numbering distinct non-null values from 0.

    Values are ordered by their UTF-8 bytes (Spark's string order), case,
    spaces and Unicode form as stored.
    """
    distinct = values.select(col).where(F.col(col).isNotNull()).distinct()
    coded = dense_index(distinct, [col], id_col="_code")
    return coded.select(col, F.col("_code").cast("int").alias(code_col))


def encode(df: DataFrame, codes: DataFrame, col: str, code_col: str) -> DataFrame:
    """Attach a dictionary code to ``col``; a null or unknown value gets -1.

    Rows with few different values, such as venues, must not be shuffled by them: each value's rows would
    meet in one task. So a dictionary of up to ``BROADCAST_CODES`` values goes to the rows, whatever size Spark expects it to have.
    """
    codes = codes.withColumnRenamed("code", code_col)
    out = df.join(F.broadcast(codes) if codes.count() <= BROADCAST_CODES else codes, col, "left")
    return out.withColumn(code_col, F.coalesce(F.col(code_col), F.lit(-1)))
