"""Small checked reshaping steps on whole tables.

Spark's own calls are lenient where a table-building job should not be:
``drop`` ignores unknown names, renaming can produce two columns of one
name, and ``unionByName`` fails late on a type clash.  These wrappers check
first and then use the plain DataFrame call, so the plan is unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``df`` without ``cols``; a name that is not a column raises ``ValueError``."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"no such columns: {missing}")
    return df.drop(*cols)


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Every column name lower-cased; two names that fold together raise ``ValueError``."""
    lower = [c.lower() for c in df.columns]
    clashes = sorted({c for c in lower if lower.count(c) > 1})
    if clashes:
        raise ValueError(f"column names collide when lower-cased: {clashes}")
    return df.toDF(*lower)


def union_tables(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack tables by column name, keeping repeats; a column a table lacks is null there.

    A column typed differently in different tables is read as text in all
    of them, so that, for example, a numeric column in one table and a text
    column in another stack without error and without losing values.
    """
    if not frames:
        raise ValueError("no tables to stack")
    types: dict[str, set] = {}
    for f in frames:
        for field in f.schema.fields:
            types.setdefault(field.name, set()).add(field.dataType)
    mixed = {name for name, ts in types.items() if len(ts) > 1}

    def aligned(f: DataFrame) -> DataFrame:
        return f.select(*[F.col(c).cast("string").alias(c) if c in mixed else F.col(c) for c in f.columns])

    out = aligned(frames[0])
    for f in frames[1:]:
        out = out.unionByName(aligned(f), allowMissingColumns=True)
    return out


def sort_rows(df: DataFrame, cols: Sequence[str | Column]) -> DataFrame:
    """Ascending sort with missing values last (Spark's default puts them first)."""
    return df.orderBy(*[(F.col(c) if isinstance(c, str) else c).asc_nulls_last() for c in cols])


def head(df: DataFrame, order_by: Sequence[str | Column], n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (a top-k: each task keeps only ``n``)."""
    return sort_rows(df, order_by).limit(n)


def apply_per_group(df: DataFrame, by: Sequence[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
                    schema: T.StructType | str) -> DataFrame:
    """Run a caller's table-to-table pandas function once per group and stack the results.

    Rows with a null key are left out.  Each group is handed to ``fn`` whole,
    so this is for functions that need a group at a time and for groups that
    fit in one task's memory; the library's own jobs use Spark expressions.
    """
    keyed = df
    for c in by:
        keyed = keyed.where(F.col(c).isNotNull())
    return keyed.groupBy(*by).applyInPandas(fn, schema)
