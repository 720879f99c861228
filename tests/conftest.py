"""Shared fixtures: one local Spark session, the test-data folder and a DuckDB runner."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest

from pitchside.session import build_session

TABLES = ["match_log", "match_updates", "crawl_pages", "start_pages", "team_aliases",
          "leagues", "events", "pages"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str = "sf0.001") -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", shuffle_partitions=4)
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pitchside-test-ckpt-"))
    yield s
    s.stop()


def run_duckdb(sql: str, folder: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return DuckResult(cols, cur.fetchall())


class DuckResult:
    """Column names and Python-valued rows of a DuckDB result (null stays None, NaN stays NaN)."""

    def __init__(self, columns, rows):
        self.columns = columns
        self.rows = rows


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_pandas(pdf) -> list[tuple]:
    import pandas as pd
    out = []
    for rec in pdf.itertuples(index=False):
        row = []
        for v in rec:
            if v is pd.NaT:
                v = None
            elif not isinstance(v, (list, tuple, str)) and v is not None:
                try:
                    if pd.isna(v) and not (isinstance(v, float) and math.isnan(v)):
                        v = None
                except (TypeError, ValueError):
                    pass
            if isinstance(v, pd.Timestamp):
                v = v.to_pydatetime()
            row.append(_norm(v))
        out.append(tuple(row))
    return out


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def sort_rows(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def assert_same_rows(spark_df, pdf, columns_only=False):
    assert list(spark_df.columns) == list(pdf.columns), (spark_df.columns, list(pdf.columns))
    got = sort_rows(rows_of_spark(spark_df))
    want = sort_rows([tuple(_norm(v) for v in r) for r in pdf.rows])
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"\n got {g}\nwant {w}"
