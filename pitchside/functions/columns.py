"""Column expressions used across the jobs.

All of these are native Spark expressions, so they run inside whole-stage
code generation; only :func:`name_key` needs Python (Unicode
normalisation has no SQL function) and runs as an Arrow-batched UDF.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SITE_ROOT = "https://stats.example.test"

# Strict calendar-date text: four, two and two ASCII digits.
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_nan(c: str | Column) -> Column:
    """NaN becomes null; other values pass."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def finite(c: str | Column) -> Column:
    """NaN and +/- infinity become null; other values pass."""
    c = col(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def win_label(result: str | Column = "result", positive: str = "W") -> Column:
    """1 for the positive result, 0 for anything else, a missing result included."""
    return col(result).eqNullSafe(F.lit(positive)).cast("int")


def parse_date(text: str | Column = "date") -> Column:
    """Calendar date of exact ``yyyy-MM-dd`` text naming a real day, else null."""
    t = col(text)
    return F.when(t.rlike(DATE_TEXT), F.try_to_date(t, "yyyy-MM-dd"))


def kickoff_hour(time: str | Column = "time") -> Column:
    """Hour before the first ``:`` that has text after it; null when unreadable.

    ``'20:00 (21:00)'`` gives 20, ``'09:05'`` 9 and ``'16:'`` null.
    """
    head = F.regexp_replace(col(time), r":.+", "")
    return F.when(head.rlike(r"^\s*[+-]?[0-9]+\s*$"), head.try_cast("int"))


def day_code(date: str | Column = "date") -> Column:
    """Weekday number of a date, Monday 0 to Sunday 6."""
    return F.weekday(col(date))


def team_from_url(url: str | Column = "url") -> Column:
    """Long team name of a team page url: last path segment, ``-Stats`` removed,
    hyphens as spaces (``.../Port-Vale-Stats`` gives ``Port Vale``)."""
    last = F.substring_index(col(url), "/", -1)
    return F.replace(F.replace(last, F.lit("-Stats"), F.lit("")), F.lit("-"), F.lit(" "))


def absolute_url(href: str | Column) -> Column:
    """Site root followed by the href as written (plain concatenation)."""
    return F.concat(F.lit(SITE_ROOT), col(href))


def url_kind(url: str | Column = "url") -> Column:
    """Kind of a stored page, judged from its url."""
    u = col(url)
    return (F.when(u.contains("/matchlogs/all_comps/shooting/"), "shooting")
            .when(u.contains("/en/comps/"), "season")
            .when(u.contains("/squads/"), "team")
            .otherwise("other"))


def _fold(s):
    if s is None:
        return None
    return unicodedata.normalize("NFC", s.strip()).casefold()


@F.pandas_udf(T.StringType())
def name_key(names: pd.Series) -> pd.Series:
    """Comparison key of a team name: trimmed, NFC-normalised and case-folded."""
    return names.map(_fold, na_action="ignore")


@F.pandas_udf(T.StringType())
def spelling(names: pd.Series) -> pd.Series:
    """A team name as it is written, trimmed and NFC-normalised."""
    return names.map(lambda s: unicodedata.normalize("NFC", s.strip()), na_action="ignore")
