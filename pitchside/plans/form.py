"""Recent form, stand-in scoring and the pairing of both sides of a game.

Recent form is the mean of each statistic over a team's previous three
league matches.  The stand-in score predicts a win when the trailing goals
for exceed the trailing goals against; it gives the metric and pairing
jobs an exact expected output, while the forest jobs in
:mod:`pitchside.plans.forecast` reuse the same operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.functions.columns import parse_date, win_label
from pitchside.operators import metrics
from pitchside.operators.pairing import pair_sides as pair_rows
from pitchside.operators.versions import league_rows, stored_league_rows
from pitchside.operators.windows import complete_windows, split_trailing_mean, trailing_mean
from pitchside.sources.tables import STATS, Tables

CUTOFF = "2022-01-01"
ROLLING = [f"{s}_rolling" for s in STATS]


def form_rows(league: DataFrame, split_hot_groups: bool = False) -> DataFrame:
    """League rows with the eight trailing means (null when the window is incomplete).

    A team's history grows with the seasons it plays, not with the archive,
    so one window per team is the default.  ``split_hot_groups`` switches to
    the range-sliced version for archives where one team holds a large share
    of the rows; both give the same means.
    """
    mean = split_trailing_mean if split_hot_groups else trailing_mean
    return mean(league, STATS, ["league_id", "team"], ["date"], n=3)


def trailing_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every league row with its trailing means; none dropped."""
    t = Tables(spark, tables_dir)
    rows = form_rows(league_rows(t.match_log, t.leagues, STATS))
    return rows.select("league_id", "team", "date", *ROLLING)


def recent_form_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """League rows with a full three-match window, with label and trailing means."""
    t = Tables(spark, tables_dir)
    rows = complete_windows(form_rows(league_rows(t.match_log, t.leagues, ["season", "opponent", "venue", "result", *STATS])), STATS)
    return rows.select("league_id", "team", "season", parse_date("date").alias("date"), "opponent",
                       "venue", "result", win_label("result").alias("target"), *STATS, *ROLLING)


def stand_in_scores(league: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Test-period form rows scored by the rule ``gf_rolling > ga_rolling``."""
    rows = complete_windows(form_rows(league), STATS)
    rows = rows.where(parse_date("date") > F.lit(cutoff).cast("date"))
    return rows.withColumns({
        "actual": win_label("result"),
        "predicted": (F.col("gf_rolling") > F.col("ga_rolling")).cast("int"),
    })


def _scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return stand_in_scores(league_rows(t.match_log, t.leagues, ["result", *STATS]))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual by predicted counts of the stand-in scores; empty cells 0."""
    return metrics.confusion_matrix(_scored(spark, tables_dir))


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of the stand-in scores."""
    return metrics.accuracy(_scored(spark, tables_dir))


def precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision for wins of the stand-in scores."""
    return metrics.precision(_scored(spark, tables_dir))


def agreed_picks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the backed side fared where one side is predicted to win and the other not."""
    t = Tables(spark, tables_dir)
    scored = stand_in_scores(stored_league_rows(t, ["opponent", "result", *STATS]))
    pairs = pair_rows(scored, t.team_aliases, ["team", "actual", "predicted"], ["team", "predicted"])
    return metrics.agreed_picks(pairs)


def pair_sides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each league row beside the row in which its opponent reports the same game."""
    t = Tables(spark, tables_dir)
    rows = stored_league_rows(t, ["opponent", "result"])
    cols = ["team", "opponent", "result"]
    pairs = pair_rows(rows, t.team_aliases, cols, cols)
    return pairs.select("league_id", "date", "team_x", "opponent_x", "result_x",
                        "team_y", "opponent_y", "result_y")


def game_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per league game, home side first."""
    t = Tables(spark, tables_dir)
    rows = stored_league_rows(t, ["opponent", "venue", "gf", "result"])
    pairs = pair_rows(rows, t.team_aliases, ["team", "venue", "gf", "result"], ["team", "gf"])
    home = pairs.where(F.col("venue_x") == "Home")
    return home.select("league_id", "date", F.col("team_x").alias("home_team"),
                       F.col("team_y").alias("away_team"), F.col("gf_x").alias("home_goals"),
                       F.col("gf_y").alias("away_goals"), F.col("result_x").alias("home_result"))


def side_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paired league rows that disagree on score, result or venue (first rule broken)."""
    t = Tables(spark, tables_dir)
    rows = stored_league_rows(t, ["opponent", "gf", "ga", "result", "venue"])
    cols = ["team", "gf", "ga", "result", "venue"]
    p = pair_rows(rows, t.team_aliases, cols, cols)
    score_bad = (~F.col("gf_x").eqNullSafe(F.col("ga_y"))) | (~F.col("ga_x").eqNullSafe(F.col("gf_y")))
    rx, ry = F.col("result_x"), F.col("result_y")
    result_ok = (((rx == "W") & (ry == "L")) | ((rx == "D") & (ry == "D")) | ((rx == "L") & (ry == "W")))
    vx, vy = F.col("venue_x"), F.col("venue_y")
    venue_ok = (((vx == "Home") & (vy == "Away")) | ((vx == "Away") & (vy == "Home"))
                | ((vx == "Neutral") & (vy == "Neutral")))
    rule = (F.when(score_bad, "score")
            .when(~F.coalesce(result_ok, F.lit(False)), "result")
            .when(~F.coalesce(venue_ok, F.lit(False)), "venue"))
    out = p.withColumn("rule", rule).where(F.col("rule").isNotNull())
    return out.select("league_id", "date", "team_x", "team_y", "rule")


def events_trailing_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's mean event value over their three previous events."""
    ev = Tables(spark, tables_dir).events.distinct()
    # Events without a time or id sort after the dated ones, as in a sorted event log.
    order = [F.col("ts").asc_nulls_last(), F.col("event_id").asc_nulls_last(), F.col("value")]
    # One user may hold a large share of all events, so hot users are split across tasks.
    out = split_trailing_mean(ev, ["value"], ["user_id"], order, n=3)
    return out.select("event_id", "user_id", "ts", "value", "value_rolling")
