"""Checked reshaping helpers and the calibration bins on small tables built by the test."""

from __future__ import annotations

import pandas as pd
import pytest

from pitchside.operators import frames


def test_drop_columns_rejects_unknown(spark):
    df = spark.createDataFrame([(1, "a", "x")], "id int, comp string, notes string")
    assert frames.drop_columns(df, ["comp", "notes"]).columns == ["id"]
    with pytest.raises(ValueError, match="nope"):
        frames.drop_columns(df, ["comp", "nope"])


def test_lowercase_columns_and_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "Date int, GF int")
    assert frames.lowercase_columns(df).columns == ["date", "gf"]
    clash = spark.createDataFrame([(1, 2)], "`xG` int, `XG` int")
    with pytest.raises(ValueError, match="xg"):
        frames.lowercase_columns(clash)


def test_union_tables_keeps_repeats_and_aligns_types(spark):
    a = spark.createDataFrame([(1, 2.5), (1, 2.5)], "id int, poss double")
    b = spark.createDataFrame([(2, "n/a", "x")], "id int, poss string, notes string")
    out = frames.union_tables([a, b])
    assert dict(out.dtypes)["poss"] == "string"
    got = sorted(tuple(r) for r in out.collect())
    assert got == [(1, "2.5", None), (1, "2.5", None), (2, "n/a", "x")]


def test_sort_rows_and_head_put_nulls_last(spark):
    df = spark.createDataFrame([(None,), (3,), (1,), (2,)], "d int")
    assert [r.d for r in frames.sort_rows(df, ["d"]).collect()] == [1, 2, 3, None]
    assert [r.d for r in frames.head(df, ["d"], 2).collect()] == [1, 2]


def test_apply_per_group_drops_null_keys(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 5.0), (None, 9.0)], "team string, v double")

    def centred(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf.assign(v=pdf.v - pdf.v.mean())

    out = frames.apply_per_group(df, ["team"], centred, "team string, v double")
    assert sorted(tuple(r) for r in out.collect()) == [("a", -1.0), ("a", 1.0), ("b", 0.0)]
