"""Jobs on whole games, on a small league whose results are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from pitchside.plans import games
from pitchside.sources.tables import MATCH_COLUMNS, SCHEMAS

LEAGUE = (1, "North League", "Northland", 1, 4, "North Cup")
ALIASES = [(1, "Ash United", " Ash Utd "), (1, "Ash United", "Ashes"), (1, "Elm", "Elm")]


def match(day: int, team: str, opponent: str, venue: str, result: str | None, season: int = 2022, **more):
    values = {"row_index": day, "date": (dt.date(2021, 8, 1) + dt.timedelta(days=day)).isoformat(), "comp": "North League", "day": "Sun", "venue": venue,
              "result": result, "opponent": opponent, "season": season, "team": team, "league_id": 1, "scraped_at": dt.datetime(2022, 6, 1)} | more
    return tuple(values.get(c) for c in MATCH_COLUMNS)


def save(spark, folder, rows, aliases=ALIASES) -> str:
    for name, data in (("match_log", rows), ("leagues", [LEAGUE]), ("team_aliases", aliases)):
        spark.createDataFrame(data, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = [
        # Both sides agree: Ash beats Birch.
        match(0, "Ash United", "Birch", "Home", "W"), match(0, "Birch", "ASH UTD", "Away", "L"),
        # They disagree, and the home side (Birch) is believed: a draw.
        match(7, "Ash United", "Birch ", "Away", "W"), match(7, "Birch", "Ash Utd", "Home", "D"),
        # They disagree on neutral ground, and the first by name (Ash) is believed.
        match(14, "Ash United", "Birch", "Neutral", "L"), match(14, "Birch", "Ash Utd", "Neutral", "L"),
        # One report only, an older version of it, and a game not played yet.
        match(21, "Birch", "Cedar", "Home", "L", scraped_at=dt.datetime(2022, 1, 1)), match(21, "Birch", "Cedar", "Home", "W"),
        match(28, "Cedar Town", "Birch", "Home", None),
        # No opponent column says "Cedar Town": its opponents write "Cedar".
        match(35, "Cedar Town", "Birch", "Away", "D"), match(35, "Birch", "Cedar", "Home", "D"),
        match(42, "Cedar Town", "Elm", "Home", "L"), match(42, "Elm", " Cedar", "Away", "W"),
        match(49, "Cedar Town", "Elm", "Away", "L"), match(49, "Elm", "cedar", "Home", "W"),
        # A cup match counts nowhere.
        match(50, "Elm", "Birch", "Home", "W", comp="North Cup"),
    ]
    return save(spark, tmp_path_factory.mktemp("games"), rows)


def test_head_to_head(spark, folder):
    got = sorted(tuple(r) for r in games.head_to_head(spark, folder).collect())
    assert got == [(1, "Ash United", "Birch", 3, 1, 1, 1), (1, "Birch", "Cedar Town", 1, 0, 0, 1), (1, "Cedar Town", "Elm", 2, 0, 2, 0)]


def test_missing_short_names_are_suggested(spark, folder):
    # Birch once and Elm once write "Cedar"; Elm's "cedar" is another spelling.
    assert [tuple(r) for r in games.suggest_aliases(spark, folder).collect()] == [(1, "Cedar Town", "Cedar", 2)]


def test_ratings_use_earlier_dates_only(spark, folder):
    got = {(r.team, r.date[5:]): (r.rating, r.rival_rating) for r in games.team_ratings(spark, folder).collect()}
    assert got["Ash United", "08-01"] == got["Birch", "08-01"] == (1500, 1500)
    assert got["Ash United", "08-08"] == (1510, 1490) and got["Birch", "08-08"] == (1490, 1510)
    expected = 1 / (1 + 10 ** ((1490 - 1510) / 400))
    assert got["Ash United", "08-15"][0] == pytest.approx(1510 + 20 * (1 - expected))
    assert got["Birch", "08-15"][0] == pytest.approx(1490 + 20 * (0.5 - (1 - expected)))
    # Nobody is called just "Cedar", so that rival is unknown; an open game moves nothing.
    assert got["Birch", "08-22"][1] == 1500 and got["Cedar Town", "09-05"][0] == 1500


def test_a_season_is_played_out(spark, tmp_path):
    names, day, rows = ["Ash", "Birch", "Cedar", "Elm"], 0, []
    for season in (2020, 2021, 2022):
        for home in names:
            for away in names:
                day += 7
                # The first by name always wins, and the last two games of the last season are open.
                if home == away or (season == 2022 and home == "Elm" and away in ("Ash", "Cedar")):
                    continue
                won = home < away
                rows += [match(day - 900, home, away, "Home", "W" if won else "L", season), match(day - 900, away, home, "Away", "L" if won else "W", season)]
    folder, out = save(spark, tmp_path, rows, []), str(tmp_path / "out")
    got = {r.team: r for r in games.season_projection(spark, folder, out).collect()}
    assert {t: (r.season, r.points, r.remaining) for t, r in got.items()} == {"Ash": (2022, 15, 1), "Birch": (2022, 12, 0), "Cedar": (2022, 3, 1), "Elm": (2022, 0, 2)}
    left = {r.away_team: r for r in spark.read.parquet(f"{out}/remaining_games").collect()}
    assert set(left) == {"Ash", "Cedar"} and all(r.home_team == "Elm" and r.p_home + r.p_draw + r.p_away == pytest.approx(1) for r in left.values())
    assert got["Ash"].expected_points == pytest.approx(15 + 3 * left["Ash"].p_away + left["Ash"].p_draw)
    assert (got["Ash"].title_share, got["Birch"].title_share) == (1, 0)


def test_chances_follow_the_results_at_similar_gaps(spark):
    played = spark.createDataFrame([(200.0, "W")] * 90 + [(200.0, "D")] * 30 + [(-200.0, "L")] * 120, "gap double, result string")
    near, far = outcome = games.outcome_chances(spark.createDataFrame([(1, 210.0), (2, 900.0)], "id int, gap double"), played).orderBy("id").collect()
    # Thirty average matches are mixed in; a gap never seen has only those.
    average = [91 / 243, 31 / 243, 121 / 243]
    assert list(near[2:]) == pytest.approx([(n + 30 * a) / 150 for n, a in zip((90, 30, 0), average)])
    assert list(far[2:]) == pytest.approx(average) and len(outcome) == 2


def test_level_teams_share_the_title(spark):
    teams = spark.createDataFrame([(1, "a", 3), (1, "b", 3), (1, "c", 0), (2, "a", 1)], "league_id long, team string, points long")
    left = spark.createDataFrame([(1, "c", "a", 0.5, 0.0, 0.5)], "league_id long, home_team string, away_team string, p_home double, p_draw double, p_away double")
    got = {(r.league_id, r.team): r.title_share for r in games.play_out(teams, left).collect()}
    # a wins and is alone in front, or c wins and all three are level.
    assert got == pytest.approx({(1, "a"): 2 / 3, (1, "b"): 1 / 6, (1, "c"): 1 / 6, (2, "a"): 1}, abs=0.02)
