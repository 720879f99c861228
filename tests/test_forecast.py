"""Held-out checks of the forest forecasts on a league archive built by the test.

The archive is made up for the test: in every game the home side wins, so
a forest that reads the venue code must score the later, held-out games
almost perfectly, and the two sides of a game must get opposite picks.
"""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pitchside.plans import forecast
from pitchside.sources.tables import MATCH_COLUMNS, SCHEMAS, STATS

LEAGUES = [(1, "North League", "Northland", 1, 6, "North Cup"),
           (2, "South League", "Southland", 1, 6, "South Cup")]
TEAMS = {1: ["Ash", "Birch", "Cedar", "Elm", "Fir", "Oak"],
         2: ["Lynx", "Otter", "Puma", "Stoat", "Vole", "Wolf"]}


def _row(**values):
    return tuple(values.get(c) for c in MATCH_COLUMNS)


def _archive():
    rng = random.Random(7)
    rows, idx = [], 0
    start = dt.date(2020, 8, 1)
    for league_id, teams in TEAMS.items():
        league = dict(LEAGUES_BY_ID[league_id])
        for week in range(150):
            day = start + dt.timedelta(days=7 * week)
            season = day.year if day.month < 7 else day.year + 1
            order = teams[:]
            rng.shuffle(order)
            for home, away in zip(order[0::2], order[1::2]):
                hg, ag = rng.randint(2, 4), rng.randint(0, 1)
                for team, opp, venue, res, gf, ga in ((home, away, "Home", "W", hg, ag),
                                                      (away, home, "Away", "L", ag, hg)):
                    idx += 1
                    rows.append(_row(
                        row_index=idx, date=day.isoformat(), time=f"{rng.choice([12, 15, 17])}:00",
                        comp=league["name"], round=f"Matchweek {week}", day=day.strftime("%a"),
                        venue=venue, result=res, gf=float(gf), ga=float(ga), opponent=opp,
                        sh=float(rng.randint(5, 20)), sot=float(rng.randint(1, 8)),
                        dist=rng.uniform(12, 22), fk=float(rng.randint(0, 2)), pk=0.0, pkatt=0.0,
                        season=season, team=team, league_id=league_id,
                        scraped_at=dt.datetime(2024, 1, 1)))
    return rows


LEAGUES_BY_ID = {lid: {"name": name} for lid, name, *_ in LEAGUES}


@pytest.fixture(scope="module")
def archive_dir(spark):
    folder = tempfile.mkdtemp(prefix="pitchside-forecast-")
    spark.createDataFrame(_archive(), SCHEMAS["match_log"]).write.parquet(
        os.path.join(folder, "match_log.parquet"))
    spark.createDataFrame(LEAGUES, SCHEMAS["leagues"]).write.parquet(
        os.path.join(folder, "leagues.parquet"))
    spark.createDataFrame([], SCHEMAS["team_aliases"]).write.parquet(
        os.path.join(folder, "team_aliases.parquet"))
    return folder


def _accuracy(df):
    r = df.agg(F.avg((F.col("actual") == F.col("predicted")).cast("double")).alias("a"),
               F.count("*").alias("n")).first()
    return r.a, r.n


def _hits(rows):
    backed = [r for r in rows if r.predicted == 1]
    return len(backed), sum(r.actual for r in backed)


def test_baseline_forecast_learns_home_wins(spark, archive_dir, tmp_path):
    out = str(tmp_path / "out")
    scored = forecast.baseline_forecast(spark, archive_dir, out_dir=out)
    acc, n = _accuracy(scored)
    assert n > 200
    assert acc >= 0.95
    rows, (report,) = scored.collect(), spark.read.parquet(f"{out}/precision").collect()
    assert (report.predicted_pos, report.true_pos) == _hits(rows)
    assert spark.read.parquet(f"{out}/accuracy").first().accuracy == pytest.approx(acc)
    cells = {r.actual: (r.predicted_0, r.predicted_1) for r in spark.read.parquet(f"{out}/confusion_matrix").collect()}
    assert cells == {a: tuple(sum((r.actual, r.predicted) == (a, p) for r in rows) for p in (0, 1)) for a in (0, 1)}


def test_predict_matches_probability_and_class_agree(spark, archive_dir):
    df = forecast.predict_matches(spark, archive_dir)
    bad = df.where((F.col("probability") < 0) | (F.col("probability") > 1)
                   | (F.col("predicted") != (F.col("probability") > 0.5).cast("int")))
    assert bad.count() == 0
    assert df.where(F.col("date") < F.lit(forecast.CUTOFF).cast("date")).count() == 0


def test_holdout_evaluate_sizes_and_precision(spark, archive_dir):
    r = forecast.holdout_evaluate(spark, archive_dir).first()
    rows = forecast.form_feature_rows(spark, archive_dir)
    cutoff = F.lit(forecast.CUTOFF).cast("date")
    assert r.n_train == rows.where(F.col("match_date") < cutoff).count()
    assert r.n_test == rows.where(F.col("match_date") > cutoff).count()
    assert r.precision >= 0.95


def test_form_forecast_backs_one_side_per_game(spark, archive_dir, tmp_path):
    out = str(tmp_path / "out")
    df = forecast.form_forecast(spark, archive_dir, out_dir=out)
    n = df.count()
    assert n > 100
    assert df.where(F.col("team_x") == F.col("team_y")).count() == 0
    one_sided = df.where(F.col("predicted_x") != F.col("predicted_y")).count()
    assert one_sided / n >= 0.9
    picks = Counter(r.actual_x for r in df.collect() if (r.predicted_x, r.predicted_y) == (1, 0))
    assert {r.actual_x: r.n for r in spark.read.parquet(f"{out}/agreed_picks").collect()} == picks
    report = spark.read.parquet(f"{out}/precision").first()
    assert (report.predicted_pos, report.true_pos) == _hits(spark.read.parquet(f"{out}/predictions").collect())


def test_per_league_forecast_scores_each_league(spark, archive_dir, tmp_path):
    out = str(tmp_path / "out")
    df = forecast.per_league_forecast(spark, archive_dir, out_dir=out)
    reports = {r.league_id: (r.predicted_pos, r.true_pos) for r in spark.read.parquet(f"{out}/precision").collect()}
    assert reports == {i: _hits(df.where(F.col("league_id") == i).collect()) for i in TEAMS}
    for league_id in TEAMS:
        acc, n = _accuracy(df.where(F.col("league_id") == league_id))
        assert n > 100
        assert acc >= 0.95


def test_fit_forest_ranks_venue_first(spark, archive_dir):
    rows = {r.feature: r for r in forecast.fit_forest(spark, archive_dir).collect()}
    assert set(rows) == set(forecast.SCHEDULE)
    assert max(rows.values(), key=lambda r: r.importance).feature == "venue_code"
    assert rows["venue_code"].trees == 50
    assert os.path.exists(rows["venue_code"].model_path.replace("file:", ""))


def test_forecast_calibration_bins_cover_every_test_row(spark, archive_dir):
    cal = forecast.forecast_calibration(spark, archive_dir).collect()
    scored = forecast.predict_matches(spark, archive_dir)
    _, n_test = _accuracy(forecast.baseline_forecast(spark, archive_dir))
    assert all(0 <= r.bin < 10 and r.lower <= r.mean_probability <= r.upper for r in cal)
    n_form_test = forecast.holdout_evaluate(spark, archive_dir).first().n_test
    assert sum(r.n for r in cal) == n_form_test
    assert scored.count() == n_test
    # Home sides always win here, so confident bins are right: high bins win, low bins lose.
    for r in cal:
        if r.bin >= 8:
            assert r.win_share >= 0.9
        if r.bin <= 1:
            assert r.win_share <= 0.1


def test_games_are_forecast_once(spark, archive_dir, tmp_path):
    got = forecast.game_forecast(spark, archive_dir, out_dir=str(tmp_path / "out")).collect()
    assert len(got) == len({(r.league_id, r.date, r.home_team, r.away_team) for r in got}) > 100
    # The home side always wins in this archive, so nothing else can be learned.
    assert all((r.actual, r.predicted, r.p_home, r.p_draw + r.p_away) == ("W", "W", 1, 0) for r in got)
    matrix = {tuple(r) for r in spark.read.parquet(str(tmp_path / "out" / "outcome_matrix")).collect()}
    assert matrix == {("W", len(got), 0, 0), ("D", 0, 0, 0), ("L", 0, 0, 0)}


def test_forest_is_tuned_before_the_held_out_rows(spark, archive_dir, tmp_path):
    got = forecast.tune_forest(spark, archive_dir, (10, 5000), out_dir=str(tmp_path)).orderBy("min_split").collect()
    # A node of under 5,000 rows never splits then, so all rows get the same pick.
    assert [(r.min_split, r.chosen) for r in got] == [(10, True), (5000, False)] and got[0].precision > 0.95 > got[1].precision
    held, = spark.read.parquet(str(tmp_path / "held_out")).collect()
    assert held.min_split == 10 and held.n_train == got[0].n_train + got[0].n_valid and held.precision > 0.95


def test_years_are_tested_on_their_past(spark, archive_dir):
    got = {r.year: r for r in forecast.yearly_backtest(spark, archive_dir).collect()}
    assert sorted(got) == [2021, 2022, 2023] and all(r.precision > 0.95 and r.hits <= r.picks <= r.n_test for r in got.values())
    assert got[2022].n_train > got[2021].n_train > 0


def test_venue_matters_most(spark, archive_dir):
    got = {r.predictor: r for r in forecast.predictor_importance(spark, archive_dir).collect()}
    assert set(got) == set(forecast.FORM) and len({(r.n_test, r.precision) for r in got.values()}) == 1
    assert max(got.values(), key=lambda r: r.loss).predictor == "venue_code" and got["venue_code"].loss > 0.3


def test_more_rows_make_more_tasks_not_larger_ones(spark, archive_dir, monkeypatch):
    sizes = []

    class Learner:
        def fit(self, data):
            sizes.extend(data.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect())

    monkeypatch.setattr(forecast, "forest", Learner)
    monkeypatch.setattr(forecast, "TASK_ROWS", 100)
    rows = forecast.schedule_rows(spark, archive_dir)
    forecast.fit(rows, forecast.SCHEDULE, ["league_id", "team", "date"])
    # Rows are dealt by hash, so tasks differ a little.
    assert sum(sizes) == rows.count() == 1800 and len(sizes) == 18 and max(sizes) < 150


def test_league_models_read_only_their_league(spark, archive_dir, monkeypatch, capsys):
    rows, fit = [], forecast.fit
    monkeypatch.setattr(forecast, "fit", lambda train, *args, **params: rows.append(train) or fit(train, *args, **params))
    forecast.per_league_forecast(spark, archive_dir)
    for train in rows:
        train.explain()
    assert len(rows) == capsys.readouterr().out.count("PartitionFilters: [isnotnull(league_id") == 2


def test_years_hold_their_rows_one_after_another(spark, archive_dir, monkeypatch):
    held, most, precision_after = [], [], forecast.precision_after

    def recorded(*args, **params):
        held.append(1)
        most.append(len(held))
        try:
            return precision_after(*args, **params)
        finally:
            held.pop()

    monkeypatch.setattr(forecast, "precision_after", recorded)
    assert forecast.yearly_backtest(spark, archive_dir).count() == len(most) == 3
    assert max(most) == 1


def test_many_matches_are_learned_from_as_groups(spark, monkeypatch):
    """Every row counts in its group, and the model fits the codes of single opponents."""
    learned, assemble = [], forecast._assemble
    monkeypatch.setattr(forecast, "GROUPED_ROWS", 100_000)
    monkeypatch.setattr(forecast, "_assemble", lambda rows, predictors: learned.append(rows) or assemble(rows, predictors))
    rows = spark.range(200_000).select((F.col("id") % 2).alias("venue_code"), (F.col("id") % 93).alias("opp_code"), F.lit(15).alias("hour"), (F.col("id") % 7).alias("day_code"))
    rows = rows.withColumn("target", (F.col("opp_code") >= 48).cast("int"))
    model = forecast.fit(rows, forecast.SCHEDULE, ["opp_code", "day_code"])
    # 93 opponents in 31 ranges, 2 venues and 7 weekdays, each drawn from 100 times.
    assert learned[0].agg(F.count("*"), F.round(F.sum("weight"))).first() == (31 * 2 * 7 * 100, 200_000)
    assert forecast.score(model, rows.limit(5000), forecast.SCHEDULE).where("predicted <> target").isEmpty()


def test_games_are_stored_without_what_is_behind_their_form(spark, archive_dir, monkeypatch):
    stored, frame = [], type(spark.range(1))
    checkpoint = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda rows, *args: stored.append(set(rows.columns)) or checkpoint(rows, *args))
    assert forecast.game_feature_rows(spark, archive_dir).count() > 100
    assert len(stored) == 1 and not stored[0] & {*STATS, "comp", "scraped_at"}
