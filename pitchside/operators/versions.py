"""Current versions of match rows and the league-competition filter.

The archive holds repeated collections of the same match.  A match row is
keyed by ``(league_id, team, date, comp)``; its current version has the
latest ``scraped_at``, then the larger ``row_index``.  The choice is an
aggregation, not a window, so it combines map-side before the shuffle:
a key repeated millions of times still sends one row per map task.

A job names the columns it needs, and only those are read and shuffled.
Two collections can agree on ``scraped_at`` and ``row_index`` yet differ
elsewhere. The needed columns then decide, in table order, greatest first,
so the values of a chosen row always come from one stored row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.session import shared_dir
from pitchside.sources.tables import MATCH_KEY, Tables


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row greatest by ``order``, then by all other columns.

    Comparing the remaining columns last makes the pick deterministic even
    when two different rows tie on ``order``; exact repeats collapse.
    """
    key, order = list(key), list(order)
    rest = [c for c in df.columns if c not in key and c not in order]
    packed = F.max(F.struct(*order, *rest)).alias("_best")
    out = df.groupBy(*key).agg(packed)
    return out.select(*key, *[F.col(f"_best.{c}").alias(c) for c in order + rest]).select(*df.columns)


def current_rows(match_log: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Current version of every ``(league_id, team, date, comp)`` match row.

    The result has the key, ``scraped_at``, ``row_index`` and ``columns``, or every column if None.
    """
    order = ["scraped_at", "row_index"]
    if columns is not None:
        match_log = match_log.select(*[c for c in match_log.columns if c in {*MATCH_KEY, *order, *columns}])
    return latest_per_key(match_log, MATCH_KEY, order)


def in_own_league(rows: DataFrame, leagues: DataFrame) -> DataFrame:
    """Rows whose competition is the league their team-season was collected for.

    A semi join on ``(league_id, comp = league_name)``; the league list is
    one row per league, and Spark broadcasts it only when its measured size
    is under the broadcast threshold.
    """
    names = leagues.select("league_id", F.col("league_name").alias("comp"))
    return rows.join(names, ["league_id", "comp"], "left_semi")


def league_rows(match_log: DataFrame, leagues: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Current versions of league matches, with ``columns`` as in :func:`current_rows`.

    The league filter runs before the versioning shuffle: ``comp`` is part
    of the version key, so filtering first gives the same rows and shuffles
    only league matches.
    """
    return current_rows(in_own_league(match_log, leagues), columns)


def stored_league_rows(tables: Tables, columns: Sequence[str]) -> DataFrame:
    """:func:`league_rows` of the archive, checkpointed, for jobs that use them more than once.

    The archive is then read, and its versions are picked, a single time.
    """
    shared_dir(tables.spark)
    return league_rows(tables.match_log, tables.leagues, columns).checkpoint()
