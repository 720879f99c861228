"""HTML scanning and the page-store jobs on a small page store built by the test.

The pages below are made up for the test: a season page with a standings
table, its previous-season link, two team pages (one without a shooting
link), one shooting log, a failed fetch and markup that must not count
(comments, scripts, hidden tables).
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pitchside.sources import pages
from pitchside.sources.tables import SCHEMAS

ROOT = "https://stats.example.test"
SEASON_URL = f"{ROOT}/en/comps/9/Premier-League-Stats"
PREV_URL = f"{ROOT}/en/comps/9/2023-2024/2023-2024-Premier-League-Stats"
VALE_URL = f"{ROOT}/en/squads/aa11/Port-Vale-Stats"
TOWN_URL = f"{ROOT}/en/squads/bb22/Old-Town-Stats"
GONE_URL = f"{ROOT}/en/squads/cc33/Lost-City-Stats"
SHOOT_URL = f"{ROOT}/en/squads/aa11/2024-2025/matchlogs/all_comps/shooting/Port-Vale-Match-Logs"

FIX_HEAD = ["Date", "Time", "Comp", "Round", "Day", "Venue", "Result", "GF", "GA", "Opponent",
            "xG", "xGA", "Poss", "Attendance", "Captain", "Formation", "Referee",
            "Match Report", "Notes"]


def _tr(cells, tag="td"):
    return "<tr>" + "".join(f"<{tag}>{c}</{tag}>" for c in cells) + "</tr>"


SEASON_HTML = f"""<html><body>
<a class="button prev" href="/en/comps/9/2023-2024/2023-2024-Premier-League-Stats">Previous</a>
<a class="prev" href="/en/comps/9/2022-2023/ignored">Second prev link</a>
<a href="/en/squads/zz99/Outside-Stats">not in the standings</a>
<!-- <table class="stats_table"><tr><td><a href="/en/squads/xx00/Commented-Stats">x</a></td></tr></table> -->
<table class="stats_table sortable">
<thead><tr><th>Rk</th><th>Squad</th></tr></thead>
<tbody>
<tr><td>1</td><td><a href="/en/squads/aa11/Port-Vale-Stats">Port Vale</a></td></tr>
<tr><td>2</td><td><a href="/en/squads/bb22/Old-Town-Stats">Old Town</a></td></tr>
<tr><td>3</td><td><a href="/en/squads/cc33/Lost-City-Stats">Lost City</a></td></tr>
</tbody></table>
</body></html>"""

VALE_HTML = f"""<html><body>
<!-- <table><caption>Scores &amp; Fixtures</caption><tr><th>Date</th></tr><tr><td>1999-01-01</td></tr></table> -->
<div style="display: none"><table><caption>Scores &amp; Fixtures</caption>
<tr><th>Date</th></tr><tr><td>1998-01-01</td></tr></table></div>
<a href="/en/squads/aa11/2024-2025/matchlogs/all_comps/shooting/Port-Vale-Match-Logs">Shooting</a>
<a href="/en/squads/aa11/2024-2025/matchlogs/all_comps/shooting/second">second</a>
<table class="stats_table"><caption>Scores &amp; Fixtures 2024-2025</caption>
<thead>{_tr(FIX_HEAD, "th")}</thead>
<tbody>
{_tr(["2024-08-10", "15:00 (16:00)", "Premier League", "Matchweek 1", "Sat", "Home", "W", "2", "1",
      "Old Town", "1.8", "0.9", "55", "12,345", "A Captain", "4-4-2", "A Referee", "Match Report", ""])}
{_tr(["2024-08-17", "20:00", "FA Cup", "Round 1", "Sat", "Away", "L", "0", "1",
      "Far Rovers", "0.5", "1.1", "40", "3,000", "A Captain", "4-3-3", "B Referee", "Match Report", ""])}
{_tr(["2024-08-24", "12:30", "Premier League", "Matchweek 2", "Sat", "Away", "", "", "",
      "Lost City", "", "", "", "", "", "", "", "Head-to-Head", ""])}
</tbody></table>
</body></html>"""

TOWN_HTML = f"""<html><body>
<table><caption>Scores &amp; Fixtures</caption>
<thead>{_tr(FIX_HEAD, "th")}</thead>
{_tr(["2024-08-10", "15:00", "Premier League", "Matchweek 1", "Sat", "Away", "L", "1", "2",
      "Port Vale", "0.9", "1.8", "45", "12,345", "B Captain", "4-4-2", "A Referee", "Match Report", ""])}
</table></body></html>"""

SHOOT_HTML = """<html><body>
<table><caption>Shooting 2024-2025</caption>
<thead>
<tr><th colspan="2"></th><th colspan="6">Standard</th></tr>
<tr><th>Date</th><th>Comp</th><th>Sh</th><th>SoT</th><th>Dist</th><th>FK</th><th>PK</th><th>PKatt</th></tr>
</thead>
<tbody>
<tr><td>2024-08-10</td><td>Premier League</td><td>14</td><td>6</td><td>17.5</td><td>1</td><td>0</td><td>0</td></tr>
<tr><td>2024-08-17</td><td>FA Cup</td><td>7</td><td>2</td><td>20.1</td><td>0</td><td>0</td><td>0</td></tr>
</tbody></table></body></html>"""

T0 = dt.datetime(2024, 9, 1, 8, 0, 0)


def _pages_rows():
    return [
        (1, SEASON_URL, T0, 200, SEASON_HTML),
        (2, VALE_URL, T0, 200, "<html>an older copy of the page</html>"),
        (3, VALE_URL, T0 + dt.timedelta(hours=1), 200, VALE_HTML),
        (4, VALE_URL, T0 + dt.timedelta(hours=2), 500, "<html>server error</html>"),
        (5, TOWN_URL, T0, 200, TOWN_HTML),
        (6, SHOOT_URL, T0, 200, SHOOT_HTML),
        (7, PREV_URL, T0, 404, "<html>not found</html>"),
    ]


@pytest.fixture(scope="module")
def store(spark):
    folder = tempfile.mkdtemp(prefix="pitchside-pages-")
    spark.createDataFrame(_pages_rows(), SCHEMAS["crawl_pages"]).write.parquet(
        os.path.join(folder, "crawl_pages.parquet"))
    starts = [(1, 9, "Premier League", "England", f"  {SEASON_URL} ", 2025, T0),
              (2, 9, "Premier League", "England", SEASON_URL, 2025, T0)]
    spark.createDataFrame(starts, SCHEMAS["start_pages"]).write.parquet(
        os.path.join(folder, "start_pages.parquet"))
    return folder


def test_page_links_read_latest_successful_fetch(spark, store):
    rows = pages.page_links(spark, store).where(f"url = '{VALE_URL}'").orderBy("pos").collect()
    assert [r.href for r in rows] == [
        "/en/squads/aa11/2024-2025/matchlogs/all_comps/shooting/Port-Vale-Match-Logs",
        "/en/squads/aa11/2024-2025/matchlogs/all_comps/shooting/second"]
    assert [r.pos for r in rows] == [0, 1]


def test_standings_and_previous_links(spark, store):
    team = pages.standings_team_links(spark, store).orderBy("pos").collect()
    assert [r.team_url for r in team] == [VALE_URL, TOWN_URL, GONE_URL]
    prev = pages.previous_season_links(spark, store).collect()
    assert [(r.url, r.prev_url) for r in prev] == [(SEASON_URL, PREV_URL)]
