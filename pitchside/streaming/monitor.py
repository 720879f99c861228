"""How well the win model does on matches that the update feed brings."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.functions.columns import day_code, kickoff_hour, parse_date
from pitchside.operators.indexing import category_codes, encode
from pitchside.operators.versions import in_own_league, latest_per_key, stored_league_rows
from pitchside.outputs import appended, new_run, newest_run, replace
from pitchside.plans.archive import with_schedule_features
from pitchside.plans.forecast import SCHEDULE, fit, score
from pitchside.session import fresh_path
from pitchside.sources.tables import Tables
from pitchside.streaming.feeds import feed, run_to_end

_SCORES = "league_id bigint, team string, date string, scraped_at timestamp_ntz, update_id bigint, result string, hour int, predicted int"


def _trained(spark: SparkSession, league: DataFrame, out: str) -> DataFrame:
    """The codes of venues and opponents that the model in ``out`` knows, with the model's path; a model is grown if there is none."""
    known = newest_run(spark, f"{out}/codes")
    if known:
        return spark.read.parquet(known)
    rows = with_schedule_features(league, league).where("hour is not null and day_code is not null")
    path = new_run(f"{out}/model")
    fit(rows, SCHEDULE, ["league_id", "team", "date"]).save(path)
    codes = [category_codes(league, c).select(F.lit(c).alias("kind"), F.col(c).alias("value"), "code") for c in ("venue", "opponent")]
    return replace(codes[0].unionByName(codes[1]).withColumn("model", F.lit(path)), f"{out}/codes")


def monitor_forecasts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Matches, picks and hits per week among league matches that are new on the update feed.

    The schedule-feature forest learns from all archived league matches, once per ``out_dir``. Each batch of the feed is scored
    and appended to ``scores``. Of several versions of a match the newest counts, so a correction replaces an earlier score, and
    neither a message that is delivered again nor a batch that is replayed after a stop counts twice.
    """
    t = Tables(spark, tables_dir)
    out = out_dir or fresh_path(spark, "monitor")
    league = stored_league_rows(t, ["time", "venue", "opponent", "result"])
    codes = _trained(spark, league, out)
    forest = RandomForestClassificationModel.load(codes.select("model").first().model)
    of = lambda kind: codes.where(F.col("kind") == kind).select(F.col("value").alias(kind), "code")

    def apply(batch: DataFrame, batch_id: int) -> None:
        new = in_own_league(batch, t.leagues).join(league.select("league_id", "team", "date"), ["league_id", "team", "date"], "left_anti")
        rows = encode(encode(new, of("venue"), "venue", "venue_code"), of("opponent"), "opponent", "opp_code")
        rows = rows.withColumns({"kickoff": kickoff_hour("time"), "hour": F.coalesce(kickoff_hour("time"), F.lit(-1)), "day_code": F.coalesce(day_code(parse_date("date")), F.lit(-1))})
        scored = score(forest, rows, SCHEDULE).withColumn("hour", F.col("kickoff"))
        scored.select("league_id", "team", "date", "scraped_at", "update_id", "result", "hour", "predicted").write.mode("append").parquet(f"{out}/scores")

    run_to_end(feed(spark, tables_dir, "match_updates"), apply, f"{out}/_checkpoint")
    newest = latest_per_key(appended(spark, f"{out}/scores", _SCORES), ["league_id", "team", "date"], ["scraped_at", "update_id"])
    rows = newest.withColumn("week_start", F.trunc(parse_date("date"), "week")).where("hour is not null and week_start is not null and result in ('W', 'D', 'L')")
    won, picked = F.col("result") == "W", F.col("predicted") == 1
    weeks = rows.groupBy("week_start").agg(F.count("*").alias("matches"), F.count_if(won).alias("wins"), F.count_if(picked).alias("picks"), F.count_if(won & picked).alias("hits"))
    return weeks.withColumn("precision", F.when(F.col("picks") > 0, F.col("hits") / F.col("picks")).otherwise(0.0))
