"""Jobs on whole league games: who met whom, standings, ratings and the rest of a season.

A match row names its opponent in a short spelling. :func:`opponents` finds the team that
is meant, once per distinct spelling and not once per row.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.functions.columns import finite, spelling
from pitchside.operators.pairing import with_mapped_name, with_name_key
from pitchside.operators.versions import stored_league_rows
from pitchside.session import fresh_path
from pitchside.sources.tables import Tables

DECIDED = ("W", "D", "L")
#: Rating of a team without results, and points that a win against an equal team moves, twice over.
FIRST_RATING, STEP = 1500.0, 20.0
#: Seasons played out per league. The standard error of a title share is then under 0.004.
SIMULATIONS = 20_000


def short_names(rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Each (league_id, team) of ``rows`` with the comparison key of its short name in ``short``."""
    teams = with_mapped_name(rows.select("league_id", "team").distinct(), aliases)
    return with_name_key(teams, "new_team", "short").select("league_id", "team", "short")


def opponents(rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """``rows`` with ``rivals``: the league's other teams that ``opponent`` may mean, in order of name."""
    named = with_name_key(rows.select("league_id", "opponent").distinct(), "opponent", "short")
    found = named.join(short_names(rows, aliases), ["league_id", "short"])
    meant = found.groupBy("league_id", "opponent").agg(F.array_sort(F.collect_set("team")).alias("meant"))
    return rows.join(meant, ["league_id", "opponent"], "left").withColumn(
        "rivals", F.filter(F.coalesce("meant", F.array().cast("array<string>")), lambda t: t != F.col("team"))).drop("meant")


def league_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Teams of each league-season by points, goal difference and goals; equal teams share a rank."""
    t = Tables(spark, tables_dir)
    rows = stored_league_rows(t, ["season", "result", "gf", "ga"])
    result, total = F.col("result"), lambda c: F.coalesce(F.sum(finite(c)), F.lit(0.0))
    sums = rows.groupBy("league_id", "season", "team").agg(
        F.count_if(result.isin(*DECIDED)).alias("played"), (3 * F.count_if(result == "W") + F.count_if(result == "D")).alias("points"),
        total("gf").alias("goals_for"), total("ga").alias("goals_against"))
    order = Window.partitionBy("league_id", "season").orderBy(*(F.desc(c) for c in ("points", "goal_difference", "goals_for")))
    return sums.withColumn("goal_difference", F.col("goals_for") - F.col("goals_against")).withColumn("rank", F.rank().over(order))


def head_to_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All games between each pair of teams of a league, with wins each way and draws.

    Both teams report a game. Where they disagree, the home side is believed, or the team that comes
    first by name if not exactly one says it played at home.
    """
    t = Tables(spark, tables_dir)
    rows = opponents(stored_league_rows(t, ["opponent", "venue", "result"]), t.team_aliases).where(F.col("result").isin(*DECIDED))
    pairs = rows.withColumn("rival", F.explode("rivals")).withColumns({"team_a": F.least("team", "rival"), "team_b": F.greatest("team", "rival")})
    by_a = F.col("team") == F.col("team_a")
    # The winner, as the row tells it: 1 for the first team, -1 for the second.
    told = F.when(F.col("result") == "D", 0).when((F.col("result") == "W") == by_a, 1).otherwise(-1)
    home = F.col("venue") == "Home"
    games = pairs.groupBy("league_id", "team_a", "team_b", "date").agg(
        F.count_if(home).alias("homes"), F.max(F.when(home, told)).alias("by_home"), F.max(F.when(by_a, told)).alias("by_a"), F.max(told).alias("by_any"))
    winner = F.when(F.col("homes") == 1, F.col("by_home")).otherwise(F.coalesce("by_a", "by_any"))
    return games.withColumn("winner", winner).groupBy("league_id", "team_a", "team_b").agg(
        F.count("*").alias("games"), F.count_if(F.col("winner") == 1).alias("a_wins"), F.count_if(F.col("winner") == -1).alias("b_wins"),
        F.count_if(F.col("winner") == 0).alias("draws"))


def suggest_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A short spelling for each team that no opponent column names.

    On the dates of such a team's matches, the teams it names as opponents name it in turn. The
    spelling they use most often is proposed.
    """
    t = Tables(spark, tables_dir)
    rows = stored_league_rows(t, ["opponent"])
    named = with_name_key(rows.select("league_id", "opponent").distinct(), "opponent", "short")
    missing = short_names(rows, t.team_aliases).join(named, ["league_id", "short"], "left_anti").select("league_id", "team")
    asked = opponents(rows, t.team_aliases).join(missing, ["league_id", "team"], "left_semi")
    asked = asked.select("league_id", "date", F.col("team").alias("missing"), F.get("rivals", F.lit(0)).alias("team"))
    told = asked.join(rows.select("league_id", "team", "date", "opponent"), ["league_id", "team", "date"])
    spelled = told.groupBy("league_id", "missing", "opponent").agg(F.count("*").alias("n")).withColumn("alias", spelling("opponent"))
    votes = spelled.groupBy("league_id", "missing", "alias").agg(F.sum("n").alias("votes"))
    first = Window.partitionBy("league_id", "missing").orderBy(F.desc("votes"), "alias")
    return votes.withColumn("place", F.row_number().over(first)).where("place = 1").select("league_id", F.col("missing").alias("team"), "alias", "votes")


def rate(rows: DataFrame) -> DataFrame:
    """Elo ratings of both sides before each match, and of the own side after it.

    ``rows`` has ``league_id``, ``team``, ``date``, ``result`` and ``rival`` (null if unknown), one row per team and date. A rating depends on
    all earlier ones of the league, so each league is folded by date in one task. It has a few hundred rows a season.
    """

    def fold(league: pd.DataFrame) -> pd.DataFrame:
        league = league.sort_values("date", ignore_index=True)
        now: dict[str, float] = {}
        before, rival_before, after = (np.empty(len(league)) for _ in range(3))
        won = league["result"].map({"W": 1.0, "D": 0.5, "L": 0.0}).tolist()
        team, rival, date = (league[c].tolist() for c in ("team", "rival", "date"))
        start = 0
        while start < len(league):
            end = start
            while end < len(league) and date[end] == date[start]:
                own, other = now.get(team[end], FIRST_RATING), now.get(rival[end], FIRST_RATING)
                before[end], rival_before[end] = own, other
                after[end] = own if math.isnan(won[end]) else own + STEP * (won[end] - 1 / (1 + 10 ** ((other - own) / 400)))
                end += 1
            # Matches of one date are all judged by the ratings before it.
            now.update(zip(team[start:end], after[start:end].tolist()))
            start = end
        return league[["league_id", "team", "date"]].assign(rating=before, rival_rating=rival_before, rating_after=after)

    return rows.select("league_id", "team", "date", "result", "rival").groupBy("league_id").applyInPandas(
        fold, "league_id bigint, team string, date string, rating double, rival_rating double, rating_after double")


def team_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ratings of both sides before each league match, from all earlier results of the league."""
    t = Tables(spark, tables_dir)
    rows = opponents(stored_league_rows(t, ["opponent", "result"]), t.team_aliases).withColumn("rival", F.get("rivals", F.lit(0)))
    return rate(rows).drop("rating_after")


def outcome_chances(games: DataFrame, played: DataFrame, width: int = 50, trust: int = 30) -> DataFrame:
    """``games`` with ``p_home``, ``p_draw`` and ``p_away``, learned from ``played`` home matches.

    Both have ``gap``, the home side's rating less the other's; ``played`` also has ``result``. The chances are the shares
    of results at gaps within the same ``width``, mixed with ``trust`` matches of average results, so that rare gaps stay sober.
    """
    step = F.round(F.col("gap") / width)
    shares = lambda rows, by: rows.groupBy(*by).agg(F.count("*").alias("n"), *(F.count_if(F.col("result") == r).alias(r) for r in DECIDED))
    # One row for all matches; one more of each result keeps every chance above zero.
    average = shares(played, []).select(F.struct(*(((F.col(r) + 1) / (F.col("n") + 3)).alias(r) for r in DECIDED)))
    near = shares(played.withColumn("step", step), ["step"])
    joined = games.withColumn("step", step).join(near, "step", "left").withColumn("average", average.scalar())
    names = zip(DECIDED, ("p_home", "p_draw", "p_away"))
    chance = {name: (F.coalesce(r, F.lit(0)) + trust * F.col(f"average.{r}")) / (F.coalesce("n", F.lit(0)) + trust) for r, name in names}
    return joined.withColumns(chance).select(*games.columns, *chance)


def play_out(teams: DataFrame, games: DataFrame, simulations: int = SIMULATIONS) -> DataFrame:
    """The probability of finishing first of every team in ``teams`` (``league_id``, ``team``, ``points``).

    The remaining ``games`` (``home_team``, ``away_team`` and their three chances) are drawn many times over, each league in a
    task of its own with a seed of its own. Teams that are level on points share the title.
    """

    def draw(league: pd.DataFrame, left: pd.DataFrame) -> pd.DataFrame:
        random, place = np.random.default_rng(int(league["league_id"].iloc[0]) % 2**63), {t: i for i, t in enumerate(league["team"])}
        points = np.tile(league["points"].to_numpy(np.int32)[:, None], simulations)
        for home, away, p_home, p_draw in zip(left["home_team"], left["away_team"], left["p_home"], left["p_draw"]):
            luck = random.random(simulations)
            won, drawn = luck < p_home, (luck >= p_home) & (luck < p_home + p_draw)
            points[place[home]] += 3 * won + drawn
            points[place[away]] += 3 * ~(won | drawn) + drawn
        first = points == points.max(0)
        return league[["league_id", "team"]].assign(title_share=(first / first.sum(0)).mean(1))

    return teams.groupBy("league_id").cogroup(games.groupBy("league_id")).applyInPandas(draw, "league_id bigint, team string, title_share double")


def season_projection(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Points so far, expected final points and chance of the title for each team of each league's latest season.

    Every game of the double round robin that no team has reported counts as remaining. They are written with their chances
    to ``remaining_games`` in ``out_dir``, which must not hold it yet (a new folder if None).
    """
    t = Tables(spark, tables_dir)
    rows = opponents(stored_league_rows(t, ["season", "opponent", "venue", "result"]), t.team_aliases).withColumn("rival", F.get("rivals", F.lit(0))).checkpoint()
    rated = rate(rows).checkpoint()
    now = rated.groupBy("league_id", "team").agg(F.max_by("rating_after", "date").alias("rating"))
    played = rated.join(rows.where("venue = 'Home' and rival is not null").where(F.col("result").isin(*DECIDED)).select("league_id", "team", "date", "result"), ["league_id", "team", "date"])
    played = played.select((F.col("rating") - F.col("rival_rating")).alias("gap"), "result")

    latest = rows.groupBy("league_id").agg(F.max("season").alias("season"))
    season = rows.join(latest, ["league_id", "season"], "left_semi")
    teams = season.groupBy("league_id", "season", "team").agg((3 * F.count_if(F.col("result") == "W") + F.count_if(F.col("result") == "D")).alias("points"))
    home = F.col("venue") == "Home"
    known = season.where(F.col("result").isin(*DECIDED) & F.col("venue").isin("Home", "Away")).withColumn("rival", F.explode("rivals")).select(
        "league_id", F.when(home, F.col("team")).otherwise(F.col("rival")).alias("home_team"), F.when(home, F.col("rival")).otherwise(F.col("team")).alias("away_team"))
    side = lambda name: teams.join(now, ["league_id", "team"]).select("league_id", F.col("team").alias(f"{name}_team"), F.col("rating").alias(name))
    # A league has some twenty teams, so its grid of games stays small.
    grid = side("home").join(side("away"), "league_id").where("home_team <> away_team").join(known, ["league_id", "home_team", "away_team"], "left_anti")
    chances = outcome_chances(grid.withColumn("gap", F.col("home") - F.col("away")), played)
    path = f"{out_dir or fresh_path(spark, 'season')}/remaining_games"
    chances.select("league_id", "home_team", "away_team", "p_home", "p_draw", "p_away").write.parquet(path)
    left = spark.read.parquet(path)

    of = lambda side, win: left.select("league_id", F.col(f"{side}_team").alias("team"), (3 * F.col(win) + F.col("p_draw")).alias("more"))
    coming = of("home", "p_home").unionByName(of("away", "p_away")).groupBy("league_id", "team").agg(F.count("*").alias("remaining"), F.sum("more").alias("more"))
    out = teams.join(coming, ["league_id", "team"], "left").join(play_out(teams, left), ["league_id", "team"])
    return out.select("league_id", "season", "team", "points", F.coalesce("remaining", F.lit(0)).cast("bigint").alias("remaining"),
                      (F.col("points") + F.coalesce("more", F.lit(0.0))).alias("expected_points"), "title_share")
