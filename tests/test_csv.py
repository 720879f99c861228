"""CSV export round trip and the spreadsheet-dialect reader."""

from __future__ import annotations

import datetime as dt
import math
import os
import struct
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pitchside.sources import csv_files
from pitchside.sources.tables import MATCH_COLUMNS, SCHEMAS, Tables
from tests.conftest import tables_dir


def _bits(v):
    if isinstance(v, float):
        return ("f", struct.pack(">d", v))
    return v


def _multiset(rows):
    out = {}
    for r in rows:
        key = tuple(_bits(v) for v in r)
        out[key] = out.get(key, 0) + 1
    return out


def _odd_rows():
    base = {c: None for c in MATCH_COLUMNS}
    texts = ['quote " inside', "comma, here", "line\nbreak", "  padded  ", "", "Zürich – ☃", '""', "NA"]
    nums = [float("nan"), -0.0, 0.1 + 0.2, 1e-300, float("inf"), -1.5, None, 2.0]
    rows = []
    for i, (t, x) in enumerate(zip(texts, nums)):
        r = dict(base, row_index=i, date="2024-02-29" if i % 2 else "not a date", team=t, notes=t,
                 gf=x, xg=x, season=2024, league_id=1,
                 scraped_at=dt.datetime(2024, 1, 1, 12, 0, 0, 123456 + i))
        rows.append(tuple(r[c] for c in MATCH_COLUMNS))
    rows.append(rows[0])
    return rows


def test_exact_csv_round_trip_of_odd_values(spark):
    rows = _odd_rows()
    df = spark.createDataFrame(rows, SCHEMAS["match_log"])
    path = os.path.join(tempfile.mkdtemp(prefix="pitchside-csv-"), "out")
    csv_files.write_match_csv(df.repartition(3), path)
    with pytest.raises(AnalysisException):
        csv_files.write_match_csv(df, path)
    back = csv_files.read_exact_csv(spark, path, SCHEMAS["match_log"]).collect()
    assert _multiset(tuple(r) for r in back) == _multiset(rows)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_export_match_csv_equals_archive(spark, scale):
    folder = tables_dir(scale)
    back = csv_files.export_match_csv(spark, folder)
    ml = Tables(spark, folder).match_log
    ml = ml.withColumn("date", F.try_to_date("date", "yyyy-MM-dd"))
    assert back.columns == ml.columns
    assert _multiset(tuple(r) for r in back.collect()) == _multiset(tuple(r) for r in ml.collect())


def test_second_export_takes_the_place_of_the_first(spark, tmp_path):
    for scale in ("odd", "sf0.001"):
        back = csv_files.export_match_csv(spark, tables_dir(scale), str(tmp_path))
        assert back.count() == Tables(spark, tables_dir(scale)).match_log.count()


def test_part_files_are_bounded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "FILE_ROWS", 4)
    rows, path = _odd_rows(), str(tmp_path / "out")
    csv_files.write_match_csv(spark.createDataFrame(rows, SCHEMAS["match_log"]).coalesce(1), path)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 3
    back = csv_files.read_exact_csv(spark, path, SCHEMAS["match_log"]).collect()
    assert _multiset(tuple(r) for r in back) == _multiset(rows)


def _sheet(path, header, lines):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(",".join(header) + "\n")
        for line in lines:
            fh.write(line + "\n")


def test_read_match_csv_reads_index_and_null_tokens(spark):
    header = [""] + [c for c in MATCH_COLUMNS if c != "row_index"]
    width = len(header)

    def line(**v):
        cells = [""] * width
        for k, val in v.items():
            cells[0 if k == "row_index" else header.index(k)] = val
        return ",".join(cells)

    folder = tempfile.mkdtemp(prefix="pitchside-sheet-")
    _sheet(os.path.join(folder, "part.csv"), header, [
        line(row_index="7", date="2024-03-01", team='"Said ""Hi"", then left"', gf="3", xg="NaN",
             season="2024", league_id="12", notes="N/A", scraped_at="2024-03-02 10:11:12.000001"),
        line(row_index="8", date="2024-03-08", team="Plain", gf="NA", xg="1.25", season="2024",
             league_id="12", notes="null", scraped_at="2024-03-09 00:00:00.000000"),
    ])
    rows = sorted(csv_files.read_match_csv(spark, folder).collect(), key=lambda r: r.row_index)
    assert [r.row_index for r in rows] == [7, 8]
    assert rows[0].team == 'Said "Hi", then left'
    assert rows[0].gf == 3.0 and rows[0].xg is None and rows[0].notes is None
    assert rows[1].gf is None and rows[1].xg == 1.25 and rows[1].notes is None
    assert rows[0].scraped_at == dt.datetime(2024, 3, 2, 10, 11, 12, 1)
    assert rows[0].season == 2024 and rows[0].league_id == 12
    assert not any(isinstance(v, float) and math.isnan(v) for r in rows for v in r)


def test_read_match_csv_rejects_missing_column(spark):
    header = [""] + [c for c in MATCH_COLUMNS if c not in ("row_index", "referee")]
    folder = tempfile.mkdtemp(prefix="pitchside-sheet-")
    _sheet(os.path.join(folder, "part.csv"), header, [",".join(["1"] + [""] * (len(header) - 1))])
    with pytest.raises(ValueError, match="referee"):
        csv_files.read_match_csv(spark, folder)
