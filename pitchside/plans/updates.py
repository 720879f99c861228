"""The update feed: redeliveries, merging into the archive and delivery lag.

Updates are later collections of archive rows.  A message can be
delivered more than once (same ``update_id``, same values), and a match
row's newest version is the one collected last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.functions.columns import parse_date
from pitchside.operators.versions import latest_per_key
from pitchside.outputs import replace
from pitchside.session import fresh_path
from pitchside.sources.tables import MATCH_COLUMNS, MATCH_KEY, Tables

DAY_MICROS = 86_400_000_000


def distinct_messages(updates: DataFrame) -> DataFrame:
    """One row per ``update_id``; rows sharing it are copies of one message.

    An aggregation (first row per id) that combines map-side, so a message
    redelivered many times moves once per map task.
    """
    return updates.dropDuplicates(["update_id"])


def dedupe_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The update feed with redelivered messages removed."""
    return distinct_messages(Tables(spark, tables_dir).match_updates)


def merge_versions(archive: DataFrame, updates: DataFrame) -> DataFrame:
    """Newest version of every ``(league_id, team, date, comp)`` from archive and feed.

    Latest ``scraped_at`` wins; on a tie an update beats an archive row,
    then the larger ``update_id``, then the larger ``row_index``.  The
    result is a function of the set of versions, so applying the same
    updates again, in any order or batch split, gives the same table.
    """
    arch = archive.select(*MATCH_COLUMNS).withColumns(
        {"_src": F.lit(0), "update_id": F.lit(None).cast("long")})
    upd = distinct_messages(updates).select(*MATCH_COLUMNS, "update_id").withColumn("_src", F.lit(1))
    both = arch.unionByName(upd)
    best = latest_per_key(both, MATCH_KEY, ["scraped_at", "_src", "update_id", "row_index"])
    return best.select(*MATCH_COLUMNS)


def upsert_match_updates(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The archive with the update feed merged in: newest version per match row.

    The merged archive is written to ``out_dir`` (a new folder if None) and returned read back. It takes
    the place of an earlier one there in a single step, once all of it is written.
    """
    t = Tables(spark, tables_dir)
    merged = merge_versions(t.match_log, t.match_updates)
    return replace(merged, out_dir or fresh_path(spark, "match-archive"))


def lag_days(date: str = "date", scraped_at: str = "scraped_at"):
    """Whole days from the start of the match date to the collection time, rounded down."""
    start = parse_date(date).cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", start, F.col(scraped_at))
    return F.floor(micros / F.lit(DAY_MICROS)).cast("int")


def late_update_report(spark: SparkSession, tables_dir: str, late_after_days: int = 14) -> DataFrame:
    """Per league: messages, the largest delivery lag in days and messages later than the limit."""
    msgs = distinct_messages(Tables(spark, tables_dir).match_updates)
    lagged = msgs.select("league_id", lag_days().alias("lag"))
    return lagged.groupBy("league_id").agg(
        F.count("*").alias("n"), F.max("lag").alias("max_lag_days"),
        F.count_if(F.col("lag") > late_after_days).alias("late"))


def match_versions(archive: DataFrame, updates: DataFrame) -> DataFrame:
    """Every collected version of each match that changed something, with the time it was current.

    Of versions collected at the same time one counts: an update before an archive row, then the larger ``update_id``,
    then the larger ``row_index``. A version equal to the one before it in all but its index and time is left out.
    ``valid_from`` and ``valid_to`` (null for the last) bound its time, and ``changed`` names the columns that differ
    from the version before.
    """
    both = archive.select(*MATCH_COLUMNS, F.lit(0).alias("_src"), F.lit(None).cast("bigint").alias("update_id")).unionByName(
        updates.select(*MATCH_COLUMNS, F.lit(1).alias("_src"), "update_id"))
    at_once = latest_per_key(both, [*MATCH_KEY, "scraped_at"], ["_src", "update_id", "row_index"]).drop("_src", "update_id")
    order = Window.partitionBy(*MATCH_KEY).orderBy("scraped_at")
    told = [c for c in MATCH_COLUMNS if c not in (*MATCH_KEY, "row_index", "scraped_at")]
    before = at_once.withColumns({"_before": F.lag(F.struct(*told)).over(order), "_first": F.row_number().over(order) == 1})
    differ = F.array_compact(F.array(*(F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), c) for c in told)))
    changed = before.withColumn("changed", F.when(F.col("_first"), F.array().cast("array<string>")).otherwise(differ)).where(F.col("_first") | (F.size("changed") > 0))
    out = changed.withColumns({"valid_from": F.col("scraped_at"), "valid_to": F.lead("scraped_at").over(order)})
    return out.select(*(c for c in MATCH_COLUMNS if c != "scraped_at"), "valid_from", "valid_to", "changed")


def archive_at(history: DataFrame, time: str) -> DataFrame:
    """The match archive as it stood at a time, from :func:`match_versions`."""
    now = F.lit(time).cast("timestamp_ntz")
    known = history.where((F.col("valid_from") <= now) & (F.col("valid_to").isNull() | (F.col("valid_to") > now)))
    return known.withColumnRenamed("valid_from", "scraped_at").select(*MATCH_COLUMNS)


def match_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All versions of each match, written to ``out_dir`` (a new folder if None) and returned read back."""
    t = Tables(spark, tables_dir)
    return replace(match_versions(t.match_log, t.match_updates), out_dir or fresh_path(spark, "match-history"))
