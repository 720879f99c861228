"""Goal forecasts, on small leagues whose results are made up for the test."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from pitchside.plans import goals
from tests.conftest import tables_dir
from tests.test_games import match, save

ROWS = "league_id long, team string, rival string, at_home boolean, goals double"


def factors(spark, rows):
    found = goals.goal_factors(spark.createDataFrame(rows, ROWS)).collect()
    return {r.league_id: (r.home, {t: (v.attack, v.weakness) for t, v in r.teams.items()}) for r in found}


def test_factors_solve_the_likelihood_equations(spark):
    # At the maximum, every team is expected to score and to concede what it did, and so are the home sides.
    names, rows = ["Ash", "Birch", "Cedar", "Elm"], []
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            if a != b:
                rows += [(1, a, b, True, float((3 * i + j) % 4 + 1)), (1, b, a, False, float((i + 2 * j) % 3))] * (1 + (i + j) % 2)
    home, teams = factors(spark, rows)[1]
    mean = lambda r: teams[r[1]][0] * teams[r[2]][1] * (home if r[3] else 1)
    for chosen in [lambda r: r[3], *(lambda r, k=k, t=t: r[k] == t for k in (1, 2) for t in names)]:
        assert sum(mean(r) for r in rows if chosen(r)) == pytest.approx(sum(r[4] for r in rows if chosen(r)))


def test_teams_without_goals_or_matches(spark):
    # Ash never scores. Cedar is only ever met by Ash, so how weak it is stays open; it counts as average.
    got = factors(spark, [(1, "Ash", "Birch", True, 0.0), (1, "Birch", "Ash", False, 2.0), (1, "Ash", "Cedar", False, 0.0), (2, "Elm", "Fir", True, 0.0)])
    home, teams = got[1]
    assert teams["Ash"][0] == 0 and teams["Birch"][0] * teams["Ash"][1] == pytest.approx(2)
    assert teams["Cedar"] == pytest.approx(teams[""])
    assert all(math.isfinite(x) for _, ts in got.values() for pair in ts.values() for x in pair)


def test_chances_are_sums_over_all_scores(spark):
    means = [(1.4, 0.9), (0.0, 2.0), (0.0, 0.0), (6.5, 0.2), (None, 1.0), (900.0, 1.0)]
    got = spark.createDataFrame(means, "h double, a double").coalesce(1).select(goals.result_chances("h", "a").alias("p")).select("p.*").collect()
    chance = lambda m, k: math.exp(-m) * m**k / math.factorial(k)
    for (h, a), p in zip(means[:4], got):
        grid = {(i, j): chance(h, i) * chance(a, j) for i in range(60) for j in range(60)}
        want = [sum(v for (i, j), v in grid.items() if test(i, j)) for test in (lambda i, j: i > j, lambda i, j: i == j, lambda i, j: i < j)]
        assert list(p) == pytest.approx(want, abs=1e-12)
    assert tuple(got[4]) == (None, None, None)
    assert list(got[5]) == pytest.approx([1, 0, 0], abs=1e-9)


def test_forecast_uses_earlier_matches_only(spark, tmp_path):
    # Days count from August 2021; the cutoff is day 153.
    rows = [match(0, "Ash", "Birch", "Home", "W", gf=3.0), match(0, "Birch", "ASH ", "Away", "L", gf=1.0),
            match(7, "Ash", "Birch", "Away", "W", gf=2.0), match(7, "Birch", "Ash", "Home", "L", gf=1.5),
            match(8, "Ash", "Birch", "Home", "L", gf=float("nan")), match(9, "Ash", "Birch", "Home", "L", gf=-1.0), match(10, "Ash", "Nobody", "Home", "W", gf=9.0),
            match(153, "Ash", "Birch", "Home", "W", gf=9.0),
            match(160, "Ash", "Birch", "Home", "W", gf=9.0), match(160, "Birch", "Ash", "Away", "L", gf=0.0), match(170, "Elm", "Ash", "Home", None)]
    got = {r.home_team: r for r in goals.goal_forecast(spark, save(spark, tmp_path, rows, [])).collect()}
    assert set(got) == {"Ash", "Elm"}
    # Attack * weakness is a for Ash and b for Birch: a * home + a = 5, b * home + b = 2.5, and (a + b) * home = 4.5.
    home = 4.5 / 3
    assert got["Ash"].home_goals == pytest.approx(5 / (1 + home) * home) and got["Ash"].away_goals == pytest.approx(2.5 / (1 + home))
    # Elm is new, so it counts as an average team.
    assert got["Elm"].home_goals > 0 and got["Elm"].p_home + got["Elm"].p_draw + got["Elm"].p_away == pytest.approx(1)


def test_league_without_earlier_matches(spark, tmp_path):
    rows = [match(160, "Ash", "Birch", "Home", "W", gf=1.0), match(160, "Birch", "Ash", "Away", "L", gf=0.0)]
    assert [tuple(r)[4:] for r in goals.goal_forecast(spark, save(spark, tmp_path, rows, [])).collect()] == [(None,) * 5]


def test_forecast_goals_match_those_scored(spark):
    """Over all archived games, as many goals are forecast as are scored later, within a tenth."""
    folder = tables_dir()
    got = goals.goal_forecast(spark, folder).cache()
    assert got.count() == got.select("league_id", "date", "home_team").distinct().count() > 0
    log = spark.read.parquet(f"{folder}/match_log.parquet").select("league_id", F.to_date("date").alias("date"), F.col("team").alias("home_team"), "gf").dropDuplicates(["league_id", "date", "home_team"])
    sums = got.join(log, ["league_id", "date", "home_team"]).agg(F.sum("home_goals"), F.sum("gf"), F.max(F.abs(F.col("p_home") + F.col("p_draw") + F.col("p_away") - 1))).first()
    assert sums[0] == pytest.approx(sums[1], rel=0.1) and sums[2] < 1e-9
