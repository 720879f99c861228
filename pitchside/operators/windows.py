"""Trailing statistics over each team's ordered match history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.functions.columns import finite
from pitchside.session import shared_dir

_LOW_BITS = (1 << 33) - 1


def trailing_mean(df: DataFrame, cols: Sequence[str], by: Sequence[str],
                  order_by: Sequence, n: int = 3, suffix: str = "_rolling") -> DataFrame:
    """Add ``<col><suffix>``: the mean over the ``n`` previous rows of the group.

    The current row is excluded, and the mean is null unless all ``n``
    previous values are present (NaN and infinity count as missing).  All
    columns share one window, so Spark plans one exchange, one sort and
    one window operator for them.
    """
    w = Window.partitionBy(*by).orderBy(*order_by).rowsBetween(-n, -1)
    means = {}
    for c in cols:
        v = finite(c)
        means[f"{c}{suffix}"] = F.when(F.count(v).over(w) == n, F.avg(v).over(w))
    return df.withColumns(means)


def complete_windows(df: DataFrame, cols: Sequence[str], suffix: str = "_rolling") -> DataFrame:
    """Keep rows whose trailing means are all present."""
    return df.dropna(how="any", subset=[f"{c}{suffix}" for c in cols])


def split_trailing_mean(df: DataFrame, cols: Sequence[str], by: Sequence[str],
                        order_by: Sequence, n: int = 3, suffix: str = "_rolling",
                        partitions: int | None = None) -> DataFrame:
    """:func:`trailing_mean` for groups of any size, hot groups split across tasks.

    A plain window sends each group to one task, so a user holding a third
    of all events would be one task.  Here the rows are range partitioned
    on ``(by, order_by)``, which cuts a hot group into slices of even size,
    and checkpointed so the slices stay fixed.  Each slice needs only the
    ``n`` rows just before it: the last ``n`` rows of every slice (found
    from the slice sizes, without a shuffle) form a table of at most
    ``n * partitions`` rows, whose ordered lags give every slice its
    carry-in rows, joined back by broadcast.  The previous ``n`` values of
    a row are then its own lags within the slice or, for the first rows of
    a slice, the carry-in rows of the same group.
    """
    spark = df.sparkSession
    shared_dir(spark)
    p = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in by] + [F.col(c) if isinstance(c, str) else c for c in order_by]
    tagged = (df.repartitionByRange(p, *keys).sortWithinPartitions(*keys)
              .withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright("_mid", 33))
              .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)))
              .withColumn("_grp", F.struct(*[F.col(c) for c in by]))
              .withColumns({f"_v_{c}": finite(c) for c in cols})
              .checkpoint(eager=True))
    vals = [f"_v_{c}" for c in cols]
    # Rows of a slice are numbered 0..size-1, so its last n rows need only the size.
    sizes = tagged.groupBy("_part").agg(F.count("*").alias("_size"))
    tails = tagged.join(F.broadcast(sizes), "_part").where(F.col("_pos") >= F.col("_size") - n) \
        .select("_part", "_mid", "_grp", *vals)
    # At most n rows per slice meet here, so one ordered pass over them is bounded by the slice count.
    w_all = Window.orderBy("_mid")
    lagged = tails.select("_part", "_mid", *[
        F.lag(c, j).over(w_all).alias(f"_c{j}{c}") for j in range(1, n + 1) for c in ["_grp", *vals]])
    first = Window.partitionBy("_part").orderBy("_mid")
    carry = lagged.withColumn("_r", F.row_number().over(first)).where(F.col("_r") == 1).drop("_r", "_mid")
    w_seg = Window.partitionBy("_part", *by).orderBy("_mid")
    seg = tagged.withColumn("_i", F.row_number().over(w_seg))
    seg = seg.withColumns({f"_l{k}{c}": F.lag(c, k).over(w_seg) for k in range(1, n + 1) for c in vals})
    seg = seg.join(F.broadcast(carry), "_part", "left")
    out = {}
    for c in vals:
        prev = []
        for k in range(1, n + 1):
            conds = F.when(F.col("_i") > k, F.col(f"_l{k}{c}"))
            for i in range(1, k + 1):
                j = k - i + 1
                same = F.col(f"_c{j}_grp").eqNullSafe(F.col("_grp"))
                conds = conds.when((F.col("_i") == i) & same, F.col(f"_c{j}{c}"))
            prev.append(conds)
        total = prev[-1]
        for v in reversed(prev[:-1]):
            total = total + v
        present = sum((v.isNotNull().cast("int") for v in prev), F.lit(0))
        out[f"{c[3:]}{suffix}"] = F.when(present == n, total / F.lit(float(n)))
    helpers = [c for c in seg.columns if c.startswith("_") and c not in df.columns]
    return seg.withColumns(out).drop(*helpers)
