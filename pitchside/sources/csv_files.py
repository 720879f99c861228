"""CSV export and import of the match table.

Two dialects:

* the exact dialect of :func:`write_match_csv` -- header line, quotes
  doubled inside quoted fields, null as an empty field and empty text as
  ``""``, full-precision doubles and microsecond timestamps -- reads back to
  exactly the rows written;
* the spreadsheet dialect read by :func:`read_match_csv` -- an unnamed first
  column holding the row index, empty fields and the tokens ``NA``, ``N/A``,
  ``null`` and ``NaN`` for missing values -- is read into declared types.

Spark writes a folder of part files in parallel.  Quoted fields may hold line
breaks, so a file can only be read from its start, by one task.  Part files
therefore end after ``FILE_ROWS`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.outputs import new_run, newest_run
from pitchside.session import fresh_path
from pitchside.sources.tables import MATCH_FIELDS, SCHEMAS, Tables

TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
SHEET_TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
#: Rows of a part file, about 50 MB of matches.
FILE_ROWS = 250_000
NULL_TOKENS = ["", "NA", "N/A", "null", "NaN"]

_EXACT = {
    "header": "true", "quote": '"', "escape": '"', "nullValue": None, "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TS_FORMAT, "timestampFormat": TS_FORMAT, "encoding": "UTF-8",
}


# Stand-in for a quoted empty field while reading: two private-use code points.
_EMPTY_MARK = "\ue000\ue001"


def write_match_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV folder with a header. ``path`` must not exist yet."""
    opts = {k: v for k, v in _EXACT.items() if v is not None}
    df.write.options(**opts, maxRecordsPerFile=FILE_ROWS).csv(path)


def read_exact_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by :func:`write_match_csv` with its declared schema.

    An unquoted empty field is null.  A quoted empty field is read as a
    private-use marker first (the CSV reader would otherwise turn it into
    null too) and then restored to empty text.
    """
    opts = {k: v for k, v in _EXACT.items() if v is not None and k != "emptyValue"}
    raw = spark.read.schema(schema).options(multiLine="true", mode="FAILFAST", emptyValue=_EMPTY_MARK,
                                            **opts).csv(path)
    cols = [F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in schema.fields]
    return raw.select(*cols)


def export_match_csv(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the whole archive as CSV and return the folder read back.

    The read-back rows equal the archive's, nulls, empty text, NaN, every
    bit of each double, microseconds and all characters included; the
    ``date`` text is returned as a calendar date. Each export has a subfolder of its own in ``path`` (a new folder if
    None), and the newest complete one counts, so a second export takes the place of the first.
    """
    ml = Tables(spark, tables_dir).match_log
    folder = path or fresh_path(spark, "match-csv")
    write_match_csv(ml, new_run(folder))
    back = read_exact_csv(spark, newest_run(spark, folder), SCHEMAS["match_log"])
    return back.withColumn("date", F.try_to_date("date", "yyyy-MM-dd"))


def read_match_csv(spark: SparkSession, path: str, index_col: str = "row_index") -> DataFrame:
    """Read a spreadsheet-dialect match CSV into the declared match columns.

    The unnamed first column becomes ``index_col``; every other declared
    column must be named in the header (a missing one raises ``ValueError``).
    Values are read as text, null tokens become null, and numbers, seasons,
    ids and timestamps are cast to their declared types.
    """
    opts = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
            "encoding": "UTF-8"}
    header = spark.read.options(**opts).csv(path).columns
    declared = [n for n, _ in MATCH_FIELDS if n != index_col]
    missing = [n for n in declared if n not in header]
    if missing:
        raise ValueError(f"CSV header lacks declared columns: {missing}")
    text_schema = T.StructType([T.StructField(c, T.StringType()) for c in header])
    raw = spark.read.schema(text_schema).options(**opts).csv(path)
    first = header[0]

    def val(name):
        c = F.col(f"`{name}`")
        return F.when(~c.isin(NULL_TOKENS), c)

    cols = []
    for name, dtype in MATCH_FIELDS:
        src = first if name == index_col else name
        v = val(src)
        if isinstance(dtype, T.TimestampNTZType):
            v = F.to_timestamp_ntz(v, F.lit(SHEET_TS_FORMAT))
        elif not isinstance(dtype, T.StringType):
            v = v.try_cast(dtype)
        cols.append(v.alias(name))
    return raw.select(*cols)
