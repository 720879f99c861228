"""Loading the match archive into a clean, typed table with a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.functions.columns import finite, parse_date
from pitchside.operators.versions import current_rows
from pitchside.outputs import replace
from pitchside.session import fresh_path, shared_dir
from pitchside.sources.tables import MATCH_FIELDS, Tables

NON_NEGATIVE = ["gf", "ga", "sh", "sot", "fk", "pk", "pkatt"]


def classify(rows: DataFrame) -> DataFrame:
    """Clean values and add ``reason``: the first validity rule a row breaks, else null.

    NaN and infinity become null first; the rules, in order: ``date``
    (not a real yyyy-MM-dd date), ``venue`` (not Home, Away or Neutral),
    ``result`` (not W, D, L or null), ``negative`` (a count below zero),
    ``sot_above_sh`` and ``pk_above_pkatt``.
    """
    doubles = [n for n, t in MATCH_FIELDS if isinstance(t, T.DoubleType)]
    cleaned = rows.withColumns({c: finite(c) for c in doubles}).withColumn("_date", parse_date("date"))
    negative = F.lit(False)
    for c in NON_NEGATIVE:
        negative = negative | F.coalesce(F.col(c) < 0, F.lit(False))
    reason = (F.when(F.col("_date").isNull(), "date")
              .when(~F.coalesce(F.col("venue").isin("Home", "Away", "Neutral"), F.lit(False)), "venue")
              .when(F.col("result").isNotNull() & ~F.col("result").isin("W", "D", "L"), "result")
              .when(negative, "negative")
              .when(F.coalesce(F.col("sot") > F.col("sh"), F.lit(False)), "sot_above_sh")
              .when(F.coalesce(F.col("pk") > F.col("pkatt"), F.lit(False)), "pk_above_pkatt"))
    return cleaned.withColumn("reason", reason).withColumn("date", F.col("_date")).drop("_date")


def load_archive(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Write the clean table and the quarantine under ``out_dir`` (a new folder if None) and return both.

    Each takes the place of an earlier one there once it is complete, so a stopped run can be repeated.
    """
    out = out_dir or fresh_path(spark, "archive")
    shared_dir(spark)
    rows = classify(current_rows(Tables(spark, tables_dir).match_log)).checkpoint()
    names = [n for n, _ in MATCH_FIELDS]
    rejected = replace(rows.where("reason is not null").select(*names, "reason"), f"{out}/quarantine")
    return replace(rows.where("reason is null").select(*names), f"{out}/clean"), rejected


def load_match_archive(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current, valid archive rows with typed dates and missing numbers as null.

    Invalid rows are written to the quarantine table beside the clean one.
    """
    clean, _ = load_archive(spark, tables_dir, out_dir)
    return clean
