"""Streaming jobs over the match update feed and the page store.

Each job reads its feed with a file stream source: new files are picked up once, and
progress lives in the checkpoint folder. A micro-batch only appends rows to plain Parquet,
and readers pick the newest row of each key. A batch that is replayed after a stop
appends rows that are there already, which changes no result. Neither does the order of
arrival or how the messages are split into batches.

The jobs run the stream to the end of the available input and return the final table.
Given the ``out_dir`` of an earlier run, they go on where it ended and read only new files;
otherwise they start in a new folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.functions.columns import parse_date, win_label
from pitchside.operators.versions import in_own_league, latest_per_key
from pitchside.operators.windows import complete_windows, trailing_mean
from pitchside.outputs import appended, is_folder, newest_run, replace
from pitchside.plans.updates import merge_versions
from pitchside.session import fresh_path
from pitchside.sources.pages import latest_pages
from pitchside.sources.tables import MATCH_KEY, SCHEMAS, STATS, Tables

LATE_AFTER_DAYS = 14


def feed(spark: SparkSession, folder: str, table: str, bytes_per_batch: int = 1 << 30) -> DataFrame:
    """Stream the Parquet files of ``table`` in ``folder``.

    A batch takes files up to ``bytes_per_batch``, but one at least. What a job does once a batch, such as
    reading the archive, then depends on the size of the feed and not on the number of its files.

    ``<table>.parquet`` may be a folder of part files, which is then the source, or
    a single file, beside which later ones arrive as ``<table>*.parquet``.
    """
    stream = spark.readStream.schema(SCHEMAS[table]).option("maxBytesPerTrigger", bytes_per_batch)
    if is_folder(spark, f"{folder}/{table}.parquet"):
        return stream.parquet(f"{folder}/{table}.parquet")
    return stream.option("pathGlobFilter", f"{table}*.parquet").parquet(folder)


def run_to_end(stream: DataFrame, apply: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, batch by batch, then stop."""
    stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def schema_of(table: str, more: str = "") -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in SCHEMAS[table]) + more


# -- newest version of each match ------------------------------------------------

def stream_upsert_updates(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Newest version of each team's match from the update feed read as a stream."""
    out = out_dir or fresh_path(spark, "stream-upsert")
    order = ["scraped_at", "update_id"]

    def apply(batch: DataFrame, batch_id: int) -> None:
        latest_per_key(batch, MATCH_KEY, order).write.mode("append").parquet(f"{out}/versions")

    run_to_end(feed(spark, tables_dir, "match_updates"), apply, f"{out}/_checkpoint")
    return latest_per_key(appended(spark, f"{out}/versions", schema_of("match_updates")), MATCH_KEY, order)


# -- recent form kept current -------------------------------------------------------

FORM_COLUMNS = ["league_id", "team", "date", "result", "target"] + [f"{s}_rolling" for s in STATS]
_FORM = "league_id bigint, team string, batch bigint, matches array<struct<date string, result string, target int, " + ", ".join(f"{s}_rolling double" for s in STATS) + ">>"


def _form(versions: DataFrame, teams: DataFrame, leagues: DataFrame, batch_id: int) -> DataFrame:
    """One row for each of ``teams`` with all its matches that have a recent form, maybe none."""
    formed = complete_windows(trailing_mean(in_own_league(versions, leagues), STATS, ["league_id", "team"], ["date"]), STATS)
    matches = formed.withColumn("target", win_label("result")).groupBy("league_id", "team").agg(F.collect_list(F.struct(*FORM_COLUMNS[2:])).alias("matches"))
    return teams.join(matches, ["league_id", "team"], "left").select(
        "league_id", "team", F.lit(batch_id).cast("bigint").alias("batch"), F.coalesce("matches", F.array()).alias("matches"))


def stream_form_updates(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Recent-form features of league matches kept current as the update feed arrives.

    A changed match moves the windows of the later matches of its team. So each batch works out the form of
    the teams that it touches anew, from their whole history, and appends it. The newest batch of each team counts.
    """
    t = Tables(spark, tables_dir)
    out = out_dir or fresh_path(spark, "stream-form")
    teams = lambda rows: rows.select("league_id", "team").distinct()
    if not newest_run(spark, f"{out}/archive"):
        archive = merge_versions(t.match_log, spark.createDataFrame([], SCHEMAS["match_updates"]))
        replace(_form(archive, teams(t.match_log), t.leagues, -1), f"{out}/archive")

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{out}/updates")
        touched = teams(batch)
        known = lambda rows: rows.join(touched, ["league_id", "team"], "left_semi")
        versions = merge_versions(known(t.match_log), known(appended(spark, f"{out}/updates", schema_of("match_updates"))))
        _form(versions, touched, t.leagues, batch_id).write.mode("append").parquet(f"{out}/form")

    run_to_end(feed(spark, tables_dir, "match_updates"), apply, f"{out}/_checkpoint")
    both = spark.read.parquet(newest_run(spark, f"{out}/archive")).unionByName(appended(spark, f"{out}/form", _FORM))
    newest = latest_per_key(both, ["league_id", "team"], ["batch"])
    return newest.select("league_id", "team", F.inline("matches")).select(*FORM_COLUMNS)


# -- daily results with late rows set aside ---------------------------------------

def is_late(date: str = "date", scraped_at: str = "scraped_at", days: int = LATE_AFTER_DAYS):
    start = parse_date(date).cast("timestamp_ntz")
    return F.coalesce(F.col(scraped_at) > start + F.make_dt_interval(F.lit(days)), F.lit(False))


def _messages(spark: SparkSession, out_dir: str, late: bool) -> DataFrame:
    """Messages of the daily results in ``out_dir`` that arrived in time or too late, each once."""
    rows = appended(spark, f"{out_dir}/messages", schema_of("match_updates", ", late boolean"))
    return rows.where(F.col("late") == late).drop("late").dropDuplicates(["update_id"])


def late_updates(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows that arrived too late for the daily results kept in ``out_dir``."""
    return _messages(spark, out_dir, late=True)


def stream_daily_results(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Results per league and match day from the update stream, without rows that arrive too late.

    The messages are stored apart by lateness, and a message that was delivered again counts once.
    """
    out = out_dir or fresh_path(spark, "stream-daily")

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("late", is_late()).write.mode("append").partitionBy("late").parquet(f"{out}/messages")

    run_to_end(feed(spark, tables_dir, "match_updates"), apply, f"{out}/_checkpoint")
    r = F.col("result")
    return _messages(spark, out, late=False).groupBy("league_id", "date").agg(
        F.count_if(r == "W").alias("wins"), F.count_if(r == "D").alias("draws"), F.count_if(r == "L").alias("losses"),
        F.count_if(r.isNull() | ~r.isin("W", "D", "L")).alias("unknown"))


# -- latest successful page fetches -----------------------------------------------------

def incremental_page_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Latest status-200 fetch per url. Each batch appends its own latest fetches and reads no earlier page."""
    out = out_dir or fresh_path(spark, "page-ingest")

    def apply(batch: DataFrame, batch_id: int) -> None:
        latest_pages(batch).write.mode("append").parquet(f"{out}/pages")

    run_to_end(feed(spark, tables_dir, "crawl_pages"), apply, f"{out}/_checkpoint")
    kept = appended(spark, f"{out}/pages", "url string, page_id bigint, fetched_at timestamp_ntz, html string")
    return latest_pages(kept.withColumn("status", F.lit(200)))
