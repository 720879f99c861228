"""Streams over a table stored as one file or as a folder of part files, and restarts."""

from __future__ import annotations

import os
import shutil

import pytest

from pitchside.plans import archive, form
from pitchside.sources.tables import Tables
from pitchside.streaming import feeds, monitor
from tests.conftest import tables_dir


def _rows(frame):
    return sorted(map(str, frame.collect()))


@pytest.fixture()
def folder_tables(spark, tmp_path):
    """The smallest tables, with the update feed and the page store as folders of three files."""
    for name in ("match_log", "leagues"):
        shutil.copy(os.path.join(tables_dir(), f"{name}.parquet"), tmp_path)
    for name in ("match_updates", "crawl_pages"):
        spark.read.parquet(os.path.join(tables_dir(), f"{name}.parquet")).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


@pytest.mark.parametrize("job", [feeds.stream_upsert_updates, feeds.stream_form_updates, feeds.stream_daily_results, feeds.incremental_page_ingest])
def test_folder_of_part_files_gives_the_rows_of_one_file(spark, folder_tables, job):
    assert _rows(job(spark, folder_tables)) == _rows(job(spark, tables_dir()))


def test_small_files_share_a_batch(spark, folder_tables, tmp_path):
    for job in (feeds.stream_form_updates, monitor.monitor_forecasts):
        out = str(tmp_path / job.__name__)
        job(spark, folder_tables, out)
        assert [f for f in os.listdir(f"{out}/_checkpoint/commits") if f.isdigit()] == ["0"]


def test_second_run_reads_only_new_files(spark, tmp_path):
    updates = spark.read.parquet(os.path.join(tables_dir(), "match_updates.parquet"))
    table, out = str(tmp_path / "match_updates.parquet"), str(tmp_path / "out")
    updates.where("update_id % 2 = 0").coalesce(1).write.parquet(table)
    feeds.stream_upsert_updates(spark, str(tmp_path), out)
    batches = len(os.listdir(f"{out}/_checkpoint/commits"))
    updates.where("update_id % 2 = 1").coalesce(1).write.mode("append").parquet(table)
    second = _rows(feeds.stream_upsert_updates(spark, str(tmp_path), out))
    assert len(os.listdir(f"{out}/_checkpoint/commits")) > batches
    assert second == _rows(feeds.stream_upsert_updates(spark, tables_dir()))
    assert _rows(feeds.stream_upsert_updates(spark, str(tmp_path), out)) == second


def test_no_updates_leave_the_archive_as_it_is(spark, tmp_path):
    for name in ("match_log", "leagues"):
        shutil.copy(os.path.join(tables_dir(), f"{name}.parquet"), tmp_path)
    archive = form.recent_form_features(spark, str(tmp_path))
    assert feeds.stream_form_updates(spark, str(tmp_path)).count() == archive.count() > 0
    assert feeds.stream_daily_results(spark, str(tmp_path)).isEmpty()


def test_forecasts_are_monitored_across_restarts(spark, tmp_path):
    """Each message counts once, however the feed is cut and however often the job is run."""
    for name in ("match_log", "leagues"):
        shutil.copy(os.path.join(tables_dir("odd"), f"{name}.parquet"), tmp_path)
    updates = spark.read.parquet(os.path.join(tables_dir("odd"), "match_updates.parquet"))
    table, out = str(tmp_path / "match_updates.parquet"), str(tmp_path / "out")
    for part in (0, 1):
        updates.where(f"update_id % 2 = {part}").repartition(2).write.mode("append").parquet(table)
        monitor.monitor_forecasts(spark, str(tmp_path), out)
    got = sorted(map(tuple, monitor.monitor_forecasts(spark, str(tmp_path), out).collect()))
    assert got == sorted(map(tuple, monitor.monitor_forecasts(spark, tables_dir("odd")).collect()))

    league = {(r.league_id, r.team, r.date) for r in archive.league_matches(spark, tables_dir("odd")).collect()}
    names, newest = {(r.league_id, r.league_name) for r in Tables(spark, tables_dir("odd")).leagues.collect()}, {}
    for r in sorted(updates.collect(), key=lambda r: (r.scraped_at, r.update_id)):
        if (r.league_id, r.comp) in names and (r.league_id, r.team, r.date) not in league:
            newest[r.league_id, r.team, r.date] = r
    scored = [r for r in newest.values() if r.time and r.result]
    assert (sum(r[1] for r in got), sum(r[2] for r in got)) == (len(scored), sum(r.result == "W" for r in scored)) and len(scored) > 10
    assert all(r[0].weekday() == 0 and r[4] <= r[3] <= r[1] for r in got)
