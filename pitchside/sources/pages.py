"""Jobs over the page store: latest fetches, links and tables of stored pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.functions.columns import absolute_url, team_from_url, url_kind
from pitchside.operators.versions import latest_per_key
from pitchside.sources.html import page_scanner
from pitchside.sources.tables import Tables

FIXTURES = "Scores & Fixtures"
SHOOTING = "Shooting"
SHOOTING_COLUMNS = {"sh": "Sh", "sot": "SoT", "dist": "Dist", "fk": "FK", "pk": "PK", "pkatt": "PKatt"}
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _scan_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def latest_fetches(crawl_pages: DataFrame) -> DataFrame:
    """``url``, ``fetched_at`` and ``page_id`` of the fetch to read: the latest with status 200 (ties: larger ``page_id``)."""
    ok = crawl_pages.where(F.col("status") == 200)
    best = ok.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id")).alias("best"))
    return best.select("url", "best.*")


def stored_html(crawl_pages: DataFrame, fetches: DataFrame) -> DataFrame:
    """The pages of ``fetches`` with their html, dealt out by url so that parsing them uses every core.

    An explicit partition count keeps adaptive execution from merging pages, which are small but costly to
    parse, into a few tasks. Should a fetch be stored twice with different html, the greater text counts.
    """
    key = ["url", "fetched_at", "page_id"]
    pages = crawl_pages.where(F.col("status") == 200).select(*key, "html").join(fetches.select(*key), key)
    return latest_per_key(pages.repartition(_scan_partitions(pages), "url"), ["url"], key[1:]).select("url", "page_id", "fetched_at", "html")


def latest_pages(crawl_pages: DataFrame) -> DataFrame:
    """Per url, the fetch of :func:`latest_fetches` with its html. The choice reads no html, and only chosen pages are dealt out."""
    return stored_html(crawl_pages, latest_fetches(crawl_pages))


def scanned_pages(pages: DataFrame, tables: tuple[str, ...] = ()) -> DataFrame:
    """``pages`` with ``anchors`` and ``tables`` (see :func:`page_scanner`) instead of html."""
    scan = page_scanner(tables)(F.col("html"))
    cols = [c for c in pages.columns if c != "html"]
    return pages.select(*cols, scan.alias("_scan")).select(*cols, "_scan.anchors", "_scan.tables")


def to_number(cell: str | Column) -> Column:
    """Cell text as a double: ',' groups thousands; empty or non-numeric text is null."""
    c = F.replace(F.col(cell) if isinstance(cell, str) else cell, F.lit(","), F.lit(""))
    return F.when(F.trim(c).rlike(_NUMBER), F.trim(c).try_cast("double"))


def cell_of(header: str | Column, cells: str | Column, name: str) -> Column:
    """The cell under the first header column called ``name`` (null when absent)."""
    h = F.col(header) if isinstance(header, str) else header
    c = F.col(cells) if isinstance(cells, str) else cells
    pos = F.array_position(h, F.lit(name))
    return F.when(pos > 0, F.get(c, (pos - 1).cast("int")))


def first_link(anchors: str | Column, keep) -> Column:
    """``href`` of the first anchor satisfying ``keep`` (a function of the anchor struct)."""
    a = F.col(anchors) if isinstance(anchors, str) else anchors
    return F.get(F.filter(a, keep), 0)["href"]


def _latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_pages(Tables(spark, tables_dir).crawl_pages)


def latest_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every stored url, the fetch later steps must read: the newest successful one."""
    return _latest(spark, tables_dir)


def anchor_rows(scanned: DataFrame, key_cols: list[str]) -> DataFrame:
    """One row per anchor: ``key_cols``, ``pos`` from 0 in document order, ``href``."""
    return scanned.select(*key_cols, F.posexplode("anchors").alias("pos", "a")) \
        .select(*key_cols, F.col("pos").cast("int").alias("pos"), F.col("a.href").alias("href"))


def page_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every anchor's link target on each stored page, in document order."""
    return anchor_rows(scanned_pages(_latest(spark, tables_dir)), ["url"])


def web_page_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every anchor's link target on each page of a generic page table."""
    pages = Tables(spark, tables_dir).pages
    # Spread the parse over the cluster, however the table is split into files.
    pages = pages.repartition(_scan_partitions(pages), "page_id")
    return anchor_rows(scanned_pages(pages), ["page_id", "url"])


def standings_links(scanned: DataFrame) -> DataFrame:
    """``(url, pos, team_url)``: /squads/ links inside each page's first stats_table."""
    keep = F.filter("anchors", lambda a: a["in_stats_table"] & a["href"].contains("/squads/"))
    return scanned.select("url", F.posexplode(keep).alias("pos", "a")).select(
        "url", F.col("pos").cast("int").alias("pos"), absolute_url(F.col("a.href")).alias("team_url"))


def standings_team_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team page urls listed in each season page's standings table."""
    return standings_links(scanned_pages(_latest(spark, tables_dir)))


def prev_links(scanned: DataFrame) -> DataFrame:
    """``(url, prev_url)``: each page's first class-``prev`` anchor with an href."""
    href = first_link("anchors", lambda a: a["prev"] & a["href"].isNotNull())
    return scanned.select("url", absolute_url(href).alias("prev_url")).where(F.col("prev_url").isNotNull())


def previous_season_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each season page's link to the previous season's page."""
    return prev_links(scanned_pages(_latest(spark, tables_dir)))


def shooting_link_of(anchors: str = "anchors") -> Column:
    return absolute_url(first_link(anchors, lambda a: a["href"].contains("all_comps/shooting/")))


def shooting_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each team page's link to its all-competitions shooting log."""
    scanned = scanned_pages(_latest(spark, tables_dir))
    return scanned.select("url", shooting_link_of().alias("shooting_url")) \
        .where(F.col("shooting_url").isNotNull())


def table_rows(scanned: DataFrame, index: int, key_cols: list[str]) -> DataFrame:
    """One row per data row of ``tables[index]``: keys, ``row_pos``, ``header``, ``cells``."""
    t = F.get(F.col("tables"), index)
    return scanned.select(*key_cols, t["header"].alias("header"),
                          F.posexplode(t["rows"]).alias("row_pos", "cells")).select(
        *key_cols, F.col("row_pos").cast("int").alias("row_pos"), "header", "cells")


def fixture_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 'Scores & Fixtures' table of every stored page, as header and cell arrays."""
    scanned = scanned_pages(_latest(spark, tables_dir), (FIXTURES,))
    return table_rows(scanned, 0, ["url"]).select("url", "row_pos", "header", "cells")


def shooting_rows(rows: DataFrame, key_cols: list[str]) -> DataFrame:
    """Per-match shooting numbers from shooting table rows; tables missing a column give none."""
    present = F.lit(True)
    for name in SHOOTING_COLUMNS.values():
        present = present & (F.array_position("header", F.lit(name)) > 0)
    present = present & (F.array_position("header", F.lit("Date")) > 0)
    stats = [to_number(cell_of("header", "cells", name)).alias(col)
             for col, name in SHOOTING_COLUMNS.items()]
    return rows.where(present).select(
        *key_cols, "row_pos", F.trim(cell_of("header", "cells", "Date")).alias("date"), *stats)


def shooting_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-match shooting numbers of every stored shooting log page, keyed by date."""
    scanned = scanned_pages(_latest(spark, tables_dir), (SHOOTING,))
    return shooting_rows(table_rows(scanned, 0, ["url"]), ["url"])


def fetch_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetches and distinct urls per page kind and HTTP status."""
    cp = Tables(spark, tables_dir).crawl_pages.select("url", "status")
    return cp.groupBy(url_kind("url").alias("kind"), "status").agg(
        F.count("*").alias("fetches"), F.count_distinct("url").alias("urls"))


def team_names_from_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long team name of every stored team page url."""
    cp = Tables(spark, tables_dir).crawl_pages.select("url")
    urls = cp.where(F.col("url").contains("/squads/") & ~F.col("url").contains("/matchlogs/")).distinct()
    return urls.select("url", team_from_url("url").alias("team"))
