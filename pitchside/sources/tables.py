"""Declared schemas of the input tables and a loader that applies them.

Schemas are declared, never inferred, so that a file with a changed or
missing column fails at the boundary instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _D, _L, _I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()
_TS = T.TimestampNTZType()

# Columns of one team's view of one match, in stored order.
MATCH_FIELDS = [
    ("row_index", _L), ("date", _S), ("time", _S), ("comp", _S), ("round", _S),
    ("day", _S), ("venue", _S), ("result", _S), ("gf", _D), ("ga", _D),
    ("opponent", _S), ("xg", _D), ("xga", _D), ("poss", _D), ("attendance", _D),
    ("captain", _S), ("formation", _S), ("referee", _S), ("match_report", _S),
    ("notes", _S), ("sh", _D), ("sot", _D), ("dist", _D), ("fk", _D), ("pk", _D),
    ("pkatt", _D), ("season", _I), ("team", _S), ("league_id", _L),
    ("scraped_at", _TS),
]

SCHEMAS: dict[str, T.StructType] = {
    "match_log": T.StructType([T.StructField(n, t) for n, t in MATCH_FIELDS]),
    "match_updates": T.StructType(
        [T.StructField("update_id", _L)] + [T.StructField(n, t) for n, t in MATCH_FIELDS]),
    "crawl_pages": T.StructType([
        T.StructField("page_id", _L), T.StructField("url", _S),
        T.StructField("fetched_at", _TS), T.StructField("status", _I),
        T.StructField("html", _S)]),
    "start_pages": T.StructType([
        T.StructField("start_id", _L), T.StructField("league_id", _L),
        T.StructField("league_name", _S), T.StructField("country", _S),
        T.StructField("url", _S), T.StructField("season", _I),
        T.StructField("added_at", _TS)]),
    "team_aliases": T.StructType([
        T.StructField("league_id", _L), T.StructField("team", _S),
        T.StructField("alias", _S)]),
    "leagues": T.StructType([
        T.StructField("league_id", _L), T.StructField("league_name", _S),
        T.StructField("country", _S), T.StructField("tier", _I),
        T.StructField("n_teams", _I), T.StructField("cup_name", _S)]),
    "events": T.StructType([
        T.StructField("event_id", _L), T.StructField("ts", _TS),
        T.StructField("user_id", _L), T.StructField("event_type", _S),
        T.StructField("value", _D), T.StructField("props", _S)]),
    "pages": T.StructType([
        T.StructField("page_id", _L), T.StructField("url", _S),
        T.StructField("html", _S)]),
}

MATCH_COLUMNS = [n for n, _ in MATCH_FIELDS]
MATCH_KEY = ["league_id", "team", "date", "comp"]
STATS = ["gf", "ga", "sh", "sot", "dist", "fk", "pk", "pkatt"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, d).match_log``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.dir, name)
