"""Reports over the match archive: records, shares, form, codes and profiles.

Every job reads the archive with its declared schema, keeps the current
version of each match row and, where it says so, only league matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.functions.columns import (
    day_code, drop_nan, finite, kickoff_hour, parse_date, win_label)
from pitchside.operators.indexing import category_codes, dense_index, encode
from pitchside.operators.pairing import alias_table, with_mapped_name
from pitchside.operators.versions import current_rows, league_rows
from pitchside.functions.columns import name_key
from pitchside.sources.tables import STATS, Tables

RESULTS = ["W", "D", "L"]


def _league(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    t = Tables(spark, tables_dir)
    return league_rows(t.match_log, t.leagues, columns)


def team_season_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """League results per team-season: played, wins, draws, losses and goals."""
    rows = _league(spark, tables_dir, ["season", "result", "gf", "ga"])
    res = F.col("result")
    return rows.groupBy("league_id", "season", "team").agg(
        F.count_if(res.isin(RESULTS)).alias("played"),
        F.count_if(res == "W").alias("wins"),
        F.count_if(res == "D").alias("draws"),
        F.count_if(res == "L").alias("losses"),
        F.coalesce(F.sum(drop_nan("gf")), F.lit(0.0)).alias("goals_for"),
        F.coalesce(F.sum(drop_nan("ga")), F.lit(0.0)).alias("goals_against"))


def home_advantage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of home wins, draws and losses per league-season."""
    rows = _league(spark, tables_dir, ["season", "venue", "result"]).where((F.col("venue") == "Home") & F.col("result").isin(RESULTS))
    agg = rows.groupBy("league_id", "season").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("result") == "W").alias("w"),
        F.count_if(F.col("result") == "D").alias("d"),
        F.count_if(F.col("result") == "L").alias("l"))
    return agg.select("league_id", "season", "n",
                      (F.col("w") / F.col("n")).alias("home_win_share"),
                      (F.col("d") / F.col("n")).alias("home_draw_share"),
                      (F.col("l") / F.col("n")).alias("home_loss_share"))


def shooting_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Goals per shot and per shot on target for each team-season's league matches."""
    rows = _league(spark, tables_dir, ["season", "gf", "sh", "sot"]).select(
        "league_id", "season", "team",
        drop_nan("gf").alias("gf"), drop_nan("sh").alias("sh"), drop_nan("sot").alias("sot"))
    rows = rows.dropna(subset=["gf", "sh", "sot"])
    agg = rows.groupBy("league_id", "season", "team").agg(
        F.count("*").alias("n"), F.sum("gf").alias("goals"),
        F.sum("sh").alias("shots"), F.sum("sot").alias("on_target"))
    return agg.select(
        "league_id", "season", "team", "n", "goals", "shots", "on_target",
        F.when(F.col("shots") != 0, F.col("goals") / F.col("shots")).alias("goals_per_shot"),
        F.when(F.col("on_target") != 0, F.col("goals") / F.col("on_target")).alias("goals_per_on_target"))


def current_team_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each team's mean statistics over its three latest league matches.

    ``row_number() <= 3`` lets Spark cut every team to three rows inside
    each map task before the shuffle (a per-group limit), so a team with a
    long history moves only three rows.
    """
    rows = _league(spark, tables_dir, STATS)
    w = Window.partitionBy("league_id", "team").orderBy(F.col("date").desc())
    last3 = rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 3)
    aggs = [F.count("*").alias("_n"), F.max("date").alias("last_date")]
    for s in STATS:
        v = finite(s)
        aggs.append(F.when(F.count(v) == 3, F.avg(v)).alias(f"{s}_form"))
    return last3.groupBy("league_id", "team").agg(*aggs).where(F.col("_n") == 3).drop("_n")


def alias_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Teams whose mapped name never appears as an opponent in their league."""
    t = Tables(spark, tables_dir)
    rows = league_rows(t.match_log, t.leagues, ["opponent"])
    teams = rows.groupBy("league_id", "team").agg(F.count("*").alias("n_rows"))
    aliases = alias_table(t.team_aliases).select("league_id", "team", "alias")
    teams = teams.join(aliases, ["league_id", "team"], "left").select(
        "league_id", "team", "n_rows",
        F.col("alias").isNotNull().alias("has_alias"),
        name_key(F.coalesce("alias", "team")).alias("_k"))
    opponents = rows.select("league_id", "opponent").distinct() \
        .select("league_id", name_key("opponent").alias("_k")).distinct()
    gaps = teams.join(opponents, ["league_id", "_k"], "left_anti")
    return gaps.select("league_id", "team", "has_alias", "n_rows")


def mapped_team_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short spelling of each (league, team) as used in opponent columns."""
    t = Tables(spark, tables_dir)
    teams = t.match_log.select("league_id", "team").distinct()
    aliases = alias_table(t.team_aliases)
    out = teams.join(aliases, ["league_id", "team"], "left")
    return out.select("league_id", "team",
                      F.coalesce("alias", "team").alias("new_team"),
                      F.coalesce("conflicted", F.lit(False)).alias("conflicted"))


def win_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Win label of every stored result value, with its row count."""
    ml = Tables(spark, tables_dir).match_log
    return ml.groupBy("result").agg(F.count("*").alias("n")).select(
        "result", win_label("result").alias("target"), "n")


def _codes_with_counts(rows: DataFrame, col: str) -> DataFrame:
    counts = rows.groupBy(col).agg(F.count("*").alias("n"))
    codes = category_codes(counts, col)
    out = counts.join(codes, col, "left")
    return out.select(col, F.coalesce("code", F.lit(-1)).alias("code"), "n")


def venue_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted-order codes of the venue values of league matches."""
    return _codes_with_counts(_league(spark, tables_dir, ["venue"]), "venue")


def opponent_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted-order codes of the opponent names of league matches."""
    return _codes_with_counts(_league(spark, tables_dir, ["opponent"]), "opponent")


def kickoff_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kick-off hour read from every distinct time text."""
    ml = Tables(spark, tables_dir).match_log
    times = ml.select("time").where(F.col("time").isNotNull()).distinct()
    return times.select("time", kickoff_hour("time").alias("hour"))


def day_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday number of every valid date text, with the stored day name when consistent."""
    ml = Tables(spark, tables_dir).match_log
    days = ml.groupBy("date").agg(F.min("day").alias("lo"), F.max("day").alias("hi"),
                                  F.count_if(F.col("day").isNull()).alias("nulls"))
    valid = days.where(parse_date("date").isNotNull())
    return valid.select(
        F.col("date").alias("date_text"), day_code(parse_date("date")).alias("day_code"),
        F.when((F.col("lo") == F.col("hi")) & (F.col("nulls") == 0), F.col("lo")).alias("day_name"))


def parse_match_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct date text with its calendar date, or null and a flag when invalid."""
    ml = Tables(spark, tables_dir).match_log
    texts = ml.select(F.col("date").alias("date_text")).distinct()
    return texts.select("date_text", parse_date("date_text").alias("match_date")) \
        .withColumn("valid", F.col("match_date").isNotNull())


def with_schedule_features(rows: DataFrame, code_rows: DataFrame) -> DataFrame:
    """Add ``target``, ``venue_code``, ``opp_code``, ``hour`` and ``day_code``.

    Codes are numbered over ``code_rows`` (all league rows), so they do not
    depend on any later split or filter.
    """
    out = encode(rows, category_codes(code_rows, "venue"), "venue", "venue_code")
    out = encode(out, category_codes(code_rows, "opponent"), "opponent", "opp_code")
    return out.withColumns({
        "target": win_label("result"),
        "hour": kickoff_hour("time"),
        "day_code": day_code(parse_date("date")),
    })


def match_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model-ready league match table with the four schedule features."""
    rows = _league(spark, tables_dir, ["time", "venue", "result", "opponent", "season"])
    feats = with_schedule_features(rows, rows)
    return feats.select("league_id", "team", "season", parse_date("date").alias("date"),
                        "opponent", "venue", "result", "target", "venue_code", "opp_code",
                        "hour", "day_code")


def league_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current league-competition rows of each team, values as stored."""
    rows = _league(spark, tables_dir, ["time", "round", "venue", "result", "gf", "ga", "opponent", "season"])
    return rows.select("row_index", "date", "time", "comp", "round", "venue", "result",
                       "opponent", "gf", "ga", "season", "team", "league_id", "scraped_at")


def split_column(date: str = "date", cutoff: str = "2022-01-01", cutoff_to_test: bool = False):
    """'train' before the cutoff, 'test' after it, null on the cutoff day (unless sent to test)."""
    d = F.col(date)
    c = F.lit(cutoff).cast("date")
    test = (d >= c) if cutoff_to_test else (d > c)
    return F.when(d < c, "train").when(test, "test")


def time_split(spark: SparkSession, tables_dir: str, cutoff: str = "2022-01-01",
               cutoff_to_test: bool = False) -> DataFrame:
    """League rows assigned to training or testing by a date cutoff."""
    rows = _league(spark, tables_dir, []).withColumn("date", parse_date("date")).where(F.col("date").isNotNull())
    return rows.select("league_id", "team", "date",
                       split_column("date", cutoff, cutoff_to_test).alias("split"))


def result_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rows whose result letter contradicts the goals, with no shoot-out note."""
    rows = current_rows(Tables(spark, tables_dir).match_log, ["result", "gf", "ga", "notes"])
    gf, ga, res = F.col("gf"), F.col("ga"), F.col("result")
    expected = F.when(gf > ga, "W").when(gf == ga, "D").otherwise("L")
    shootout = F.coalesce(F.lower("notes").contains("penalties"), F.lit(False))
    bad = rows.where(gf.isNotNull() & ga.isNotNull() & res.isNotNull()
                     & (res != expected) & ~shootout)
    return bad.select("league_id", "team", "date", "comp", "result", "gf", "ga", "notes")


def match_row_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense ids 0..n-1 of league rows in (league_id, team, date) order."""
    rows = _league(spark, tables_dir, []).select("league_id", "team", "date")
    return dense_index(rows, ["league_id", "team", "date"], "row_id")


def value_counts(df: DataFrame, cols: list[str], keep_null: bool = False) -> DataFrame:
    """Rows per value, most frequent first, then by value."""
    if not keep_null:
        for c in cols:
            df = df.where(F.col(c).isNotNull())
    return df.groupBy(*cols).agg(F.count("*").alias("n")).orderBy(F.col("n").desc(), *cols)


def team_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """League rows per (league, team), most frequent first."""
    return value_counts(_league(spark, tables_dir, []), ["league_id", "team"])


def round_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """League rows per round label, most frequent first; null rounds left out."""
    return value_counts(_league(spark, tables_dir, ["round"]), ["round"])


def comp_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current archive rows per competition, most frequent first."""
    return value_counts(current_rows(Tables(spark, tables_dir).match_log, []), ["comp"])


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, columns, team-seasons, leagues and exact repeats of the raw archive.

    One grouping by every column gives both the distinct rows and, summed,
    the row count, so the table is shuffled once.
    """
    ml = Tables(spark, tables_dir).match_log
    n_cols = len(ml.columns)
    grouped = ml.groupBy(*ml.columns).agg(F.count("*").alias("_copies"))
    agg = grouped.agg(F.sum("_copies").alias("n_rows"), F.count("*").alias("_distinct"),
                      F.count_distinct("league_id", "season", "team").alias("n_team_seasons"),
                      F.count_distinct("league_id").alias("n_leagues"))
    return agg.select(F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
                      F.lit(n_cols).alias("n_columns"), "n_team_seasons", "n_leagues",
                      (F.coalesce("n_rows", F.lit(0)) - F.col("_distinct")).cast("long").alias("n_repeated"))


def coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """League rows per team-season against the double round robin's count."""
    t = Tables(spark, tables_dir)
    rows = league_rows(t.match_log, t.leagues, ["season"])
    counts = rows.groupBy("league_id", "season", "team").agg(F.count("*").alias("n_rows"))
    out = counts.join(t.leagues.select("league_id", "n_teams"), "league_id", "left")
    expected = (F.lit(2) * (F.col("n_teams") - 1)).cast("long")
    return out.select("league_id", "season", "team", "n_rows", expected.alias("expected"),
                      (expected - F.col("n_rows")).alias("short"))


def league_season_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every league-season between a league's first and last, against the expected grid.

    The grid comes from each league's season range (``sequence`` + explode
    over one row per league), not from a cross join.
    """
    t = Tables(spark, tables_dir)
    rows = league_rows(t.match_log, t.leagues, ["season"])
    per_season = rows.groupBy("league_id", "season").agg(
        F.count_distinct("team").alias("teams_present"), F.count("*").alias("rows_present"))
    ranges = per_season.groupBy("league_id").agg(F.min("season").alias("lo"), F.max("season").alias("hi"))
    grid = ranges.select("league_id", F.explode(F.sequence("lo", "hi")).alias("season"))
    out = grid.join(per_season, ["league_id", "season"], "left") \
        .join(t.leagues.select("league_id", "n_teams"), "league_id", "left")
    n = F.col("n_teams").cast("long")
    return out.select(
        "league_id", "season",
        F.coalesce("teams_present", F.lit(0)).cast("long").alias("teams_present"),
        F.coalesce("rows_present", F.lit(0)).cast("long").alias("rows_present"),
        n.alias("teams_expected"), (n * 2 * (n - 1)).alias("rows_expected"))


def approx_team_season_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct (season, team) pairs per league (HyperLogLog++, 1% rsd)."""
    ml = Tables(spark, tables_dir).match_log
    return ml.groupBy("league_id").agg(
        F.approx_count_distinct(F.struct("season", "team"), rsd=0.01).cast("double").alias("team_seasons"))


def approx_stat_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of shots and shot distance per league (rank error under 0.01%)."""
    rows = _league(spark, tables_dir, ["sh", "dist"]).select("league_id", drop_nan("sh").alias("sh"),
                                              drop_nan("dist").alias("dist"))
    long = rows.unpivot("league_id", ["sh", "dist"], "stat", "value").where(F.col("value").isNotNull())
    q = long.groupBy("league_id", "stat").agg(
        F.percentile_approx("value", [0.25, 0.5, 0.75], 10000).alias("q"))
    return q.select("league_id", "stat", F.col("q")[0].alias("q1"), F.col("q")[1].alias("q2"),
                    F.col("q")[2].alias("q3"))
