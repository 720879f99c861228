"""The split trailing mean equals the one-window version, hot groups included."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from pitchside.operators.versions import league_rows
from pitchside.operators.windows import split_trailing_mean, trailing_mean
from pitchside.plans.form import form_rows
from pitchside.sources.tables import Tables
from tests.conftest import rows_of_spark, sort_rows, tables_dir


def _events(spark):
    rng = random.Random(3)
    t0 = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(600):
        user = 1 if i % 3 else rng.choice([2, 3, 4, None])
        value = rng.choice([rng.uniform(-5, 5), None, float("nan"), float("inf")]) if i % 17 == 0 \
            else rng.uniform(0, 10)
        ts = None if i % 97 == 0 else t0 + dt.timedelta(minutes=rng.randint(0, 5000))
        rows.append((i, user, ts, value))
    return spark.createDataFrame(rows, "event_id long, user_id long, ts timestamp_ntz, value double")


@pytest.mark.parametrize("partitions", [1, 3, 16, 64])
def test_split_equals_single_window_on_hot_user(spark, partitions):
    ev = _events(spark)
    order = [F.col("ts").asc_nulls_last(), F.col("event_id").asc_nulls_last()]
    want = trailing_mean(ev, ["value"], ["user_id"], order, n=3)
    got = split_trailing_mean(ev, ["value"], ["user_id"], order, n=3, partitions=partitions)
    assert got.columns == want.columns
    g = sort_rows(rows_of_spark(got))
    w = sort_rows(rows_of_spark(want))
    assert g == w


def test_split_keeps_every_row_with_two_stats(spark):
    rows = [(k, d, float(d), float(-d)) for k in ("a", "b") for d in range(10)]
    df = spark.createDataFrame(rows, "team string, d int, x double, y double")
    got = split_trailing_mean(df, ["x", "y"], ["team"], ["d"], n=3, partitions=4)
    want = trailing_mean(df, ["x", "y"], ["team"], ["d"], n=3)
    assert sort_rows(rows_of_spark(got)) == sort_rows(rows_of_spark(want))
    assert got.where("team = 'a' and d = 3").first().x_rolling == 1.0


def test_form_rows_same_with_split_groups(spark):
    t = Tables(spark, tables_dir("odd"))
    rows = league_rows(t.match_log, t.leagues)
    plain = form_rows(rows)
    split = form_rows(rows, split_hot_groups=True)
    assert split.columns == plain.columns
    assert sort_rows(rows_of_spark(split)) == sort_rows(rows_of_spark(plain))
