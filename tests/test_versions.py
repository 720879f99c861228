"""The pick of current match versions, and the merged archive written by repeated runs."""

from __future__ import annotations

import datetime as dt

from pitchside.operators.versions import current_rows
from pitchside.outputs import newest_run
from pitchside.plans import archive, updates
from pitchside.sources.tables import MATCH_COLUMNS, SCHEMAS
from tests.conftest import tables_dir


def _plan(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


def test_reports_read_only_the_columns_they_need(spark):
    plan = _plan(archive.team_season_records(spark, tables_dir()))
    assert "result" in plan
    assert not any(c in plan for c in ("match_report", "notes", "attendance", "captain"))


def test_values_of_tied_versions_come_from_one_row(spark):
    def row(**values):
        same = dict(league_id=1, team="Ash", date="2024-01-06", comp="Cup", row_index=3, scraped_at=dt.datetime(2024, 2, 1))
        return tuple({**same, **values}.get(c) for c in MATCH_COLUMNS)

    tied = [row(result="W", gf=1.0, ga=0.0), row(result="D", gf=3.0, ga=3.0), row(result=None, gf=9.0, ga=9.0),
            row(result="W", gf=8.0, ga=0.0, row_index=2)]
    log = spark.createDataFrame(tied, SCHEMAS["match_log"])
    best = current_rows(log, ["result", "gf", "ga"]).collect()
    assert [(r.result, r.gf, r.ga) for r in best] == [("W", 1.0, 0.0)]
    assert [(r.gf, r.ga) for r in current_rows(log, ["gf", "ga"]).collect()] == [(9.0, 9.0)]


def test_merged_archive_is_the_same_after_a_second_run(spark, tmp_path):
    first = updates.upsert_match_updates(spark, tables_dir(), str(tmp_path))
    again = updates.upsert_match_updates(spark, tables_dir(), str(tmp_path))
    stored = spark.read.parquet(newest_run(spark, str(tmp_path)))
    assert first.count() == again.count() > 0
    assert again.exceptAll(first).isEmpty() and stored.exceptAll(again).isEmpty()


def test_history_keeps_what_changed(spark):
    def row(day, update_id=None, **values):
        same = dict(league_id=1, team="Ash", date="2024-01-06", comp="Cup", row_index=3, gf=float("nan"), scraped_at=dt.datetime(2024, 2, day))
        return (*([] if update_id is None else [update_id]), *({**same, **values}.get(c) for c in MATCH_COLUMNS))

    log = spark.createDataFrame([row(1), row(1), row(3, result="L"), row(5, result="D", row_index=9)], SCHEMAS["match_log"])
    feed = spark.createDataFrame([row(2, 1), row(3, 2, result="W"), row(3, 3, result="D"), row(9, 4, result="D", gf=1.0, notes="late")], SCHEMAS["match_updates"])
    history = updates.match_versions(log, feed).orderBy("valid_from")
    day = lambda t: t and t.day
    # Day 2 repeats day 1, update 3 counts on day 3, and day 5 repeats it.
    assert [(day(r.valid_from), day(r.valid_to), r.result, r.changed) for r in history.collect()] == [
        (1, 3, None, []), (3, 9, "D", ["result"]), (9, None, "D", ["gf", "notes"])]
    assert [r.result for r in updates.archive_at(history, "2024-02-02").collect()] == [None]
    assert [r.notes for r in updates.archive_at(history, "2024-02-09").collect()] == ["late"]
    assert updates.archive_at(history, "2024-01-01").isEmpty()
