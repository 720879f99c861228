"""Goal forecasts from every team's attack and defence.

A side's goals are taken as Poisson, with a mean that is the product of its own attack, its
rival's weakness and, at home, the home factor of the league. The factors are those under which the
goals scored so far are most likely.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.functions.columns import finite, parse_date
from pitchside.operators.versions import stored_league_rows
from pitchside.plans.forecast import CUTOFF
from pitchside.plans.games import opponents
from pitchside.sources.tables import Tables

CHANCES = ["p_home", "p_draw", "p_away"]


def _fitted(factor: np.ndarray, goals: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """``goals`` / ``expected``. Where nothing can be expected, the goals say nothing about the factor, which stays."""
    return np.divide(goals, expected, out=factor.copy(), where=expected > 0)


def goal_factors(rows: DataFrame, tolerance: float = 1e-12, most_steps: int = 20_000) -> DataFrame:
    """The maximum-likelihood factors of each league, one row per league: its ``home`` factor, and ``teams`` with the
    ``attack`` and ``weakness`` of each. The unnamed last entry is an average team.

    ``rows`` has ``league_id``, ``team``, ``rival``, ``at_home`` and ``goals``. Only the number of matches and the goals of
    each pair of teams matter, so these are summed before a league comes together in one task. Every step scales one kind
    of factor until expected and scored goals agree, which raises the likelihood up to its maximum. A team that has not
    played, or only against teams that nobody scores against, counts as average.
    """
    pairs = rows.groupBy("league_id", "team", "rival", "at_home").agg(F.count("*").alias("n"), F.sum("goals").alias("goals"))

    def fit(league: pd.DataFrame) -> pd.DataFrame:
        names, place = np.unique(league[["team", "rival"]].to_numpy(str), return_inverse=True)
        own, other = place.reshape(-1, 2).T
        n, goals, at_home = league["n"].to_numpy(float), league["goals"].to_numpy(float), league["at_home"].to_numpy(bool)
        total = lambda by, values: np.bincount(by, values, len(names))
        scored, conceded, home_goals = total(own, goals), total(other, goals), goals[at_home].sum()
        attack, weakness, home = np.ones(len(names)), np.ones(len(names)), 1.0
        for _ in range(most_steps):
            before = np.concatenate([attack, weakness, [home]])
            games = n * np.where(at_home, home, 1.0)
            attack = _fitted(attack, scored, total(own, weakness[other] * games))
            weakness = _fitted(weakness, conceded, total(other, attack[own] * games))
            # Without home games, or goals in them, the factor stays as it is.
            expected = (attack[own] * weakness[other] * n)[at_home].sum()
            home = home_goals / expected if expected > 0 else home
            if np.allclose(before, np.concatenate([attack, weakness, [home]]), rtol=tolerance, atol=0):
                break
        games = n * np.where(at_home, home, 1.0)
        faced, allowed = weakness[other] * games, attack[own] * games
        average = lambda exposure: goals.sum() / exposure.sum() if exposure.sum() > 0 else 0.0
        attack = np.where(total(own, faced) > 0, attack, average(faced))
        weakness = np.where(total(other, allowed) > 0, weakness, average(allowed))
        return pd.DataFrame({"league_id": league["league_id"].iloc[:1], "home": home, "names": [[*names, ""]],
                             "attack": [[*attack, average(faced)]], "weakness": [[*weakness, average(allowed)]]})

    found = pairs.groupBy("league_id").applyInPandas(fit, "league_id bigint, home double, names array<string>, attack array<double>, weakness array<double>")
    return found.select("league_id", "home", F.map_from_arrays("names", F.arrays_zip("attack", "weakness")).alias("teams"))


def _score_chances(mean: float) -> np.ndarray:
    """Poisson probabilities of 0, 1, 2 ... goals, up to where they no longer count."""
    goals = np.arange(int(mean + 12 * mean**0.5) + 30)
    ways = np.concatenate([[0.0], np.cumsum(np.log(goals[1:]))])
    return np.exp(goals * np.log(max(mean, 1e-300)) - mean - ways)


@F.pandas_udf(T.StructType([T.StructField(c, T.DoubleType()) for c in CHANCES]))
def result_chances(home_goals: pd.Series, away_goals: pd.Series) -> pd.DataFrame:
    """The chances of home win, draw and away win for two independent Poisson means; null if one is missing."""
    out = np.full((len(home_goals), 3), np.nan)
    for i in np.flatnonzero(home_goals.notna() & away_goals.notna()):
        home, away = _score_chances(home_goals.iloc[i]), _score_chances(away_goals.iloc[i])
        size = min(len(home), len(away))
        both = home[:size] @ away[:size]
        fewer = np.concatenate([[0.0], np.cumsum(away)])
        won = home @ fewer[np.minimum(np.arange(len(home)), len(away))]
        out[i] = won, both, max(0.0, 1 - won - both)
    return pd.DataFrame(out, columns=CHANCES).astype("Float64")


def goal_forecast(spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """The goals that both sides of each league game after the cutoff are likely to score, and the chances of each result.

    The factors come from all matches before the cutoff. A team that has none counts as an average one of its league. In a league without any, goals and chances are null.
    """
    t = Tables(spark, tables_dir)
    day, end = F.col("match_date"), F.lit(cutoff).cast("date")
    rows = opponents(stored_league_rows(t, ["opponent", "venue", "gf"]), t.team_aliases).select(
        "league_id", "team", parse_date("date").alias("match_date"), F.get("rivals", F.lit(0)).alias("rival"), (F.col("venue") == "Home").alias("at_home"), finite("gf").alias("goals"))
    rows = rows.where("rival is not null").checkpoint()
    factors = goal_factors(rows.where((day < end) & (F.col("goals") >= 0)))
    games = rows.where((day > end) & F.col("at_home")).join(factors, "league_id", "left")
    of = lambda team: F.coalesce(F.try_element_at("teams", team), F.try_element_at("teams", F.lit("")))
    home, away = of(F.col("team")), of(F.col("rival"))
    means = games.select("league_id", day.alias("date"), F.col("team").alias("home_team"), F.col("rival").alias("away_team"),
                         (home["attack"] * away["weakness"] * F.col("home")).alias("home_goals"), (away["attack"] * home["weakness"]).alias("away_goals"))
    return means.withColumn("chances", result_chances("home_goals", "away_goals")).select(*means.columns, "chances.*")
