"""First or last row per key, and per-key summaries of listing rows.

``first_per_key`` is the one top-1 primitive of the package: a ``row_number``
window filtered to 1. Spark plans it as a partial ``WindowGroupLimit`` before
the shuffle and a final one after it, so a hot key (the promoted advert that
heads every result page) sends at most one row per map partition across the
network instead of all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from advertlake.functions import dates
from advertlake.operators.keys import KEYED_LISTING_SQL, keyed_listing


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key group under ``order``; ties keep an arbitrary copy."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


DEDUP_BY_LINK_SQL = "WITH " + KEYED_LISTING_SQL + r"""
SELECT snapshot_date, short_job_link, min(seq) AS seq, count(*) AS n_rows
FROM keyed GROUP BY snapshot_date, short_job_link
"""


def dedup_by_link(listing_rows: DataFrame) -> DataFrame:
    """First row per day and short link, with the number of cards that day (repeats included).

    A plain hash aggregate: ``min(seq)`` and ``count`` combine map-side, so
    the shuffle carries one partial row per key and map partition.
    """
    keyed = keyed_listing(listing_rows)
    return keyed.groupBy("snapshot_date", "short_job_link").agg(
        F.min("seq").alias("seq"), F.count(F.lit(1)).alias("n_rows")
    )


def listing_by_link_day(listing_rows: DataFrame) -> DataFrame:
    """Keyed listing rows reduced to the first row per short link and day."""
    return first_per_key(keyed_listing(listing_rows), ["short_job_link", "snapshot_date"], [F.col("seq")])


DISTINCT_LINKS_SQL = "WITH " + KEYED_LISTING_SQL + r"""
SELECT short_job_link, min(snapshot_date) AS first_day, max(snapshot_date) AS last_day,
       count(DISTINCT snapshot_date) AS days_listed
FROM keyed GROUP BY short_job_link
"""


def distinct_links(listing_rows: DataFrame) -> DataFrame:
    """Distinct short links ever listed with first and last day and number of days listed.

    Days are first reduced per (link, day) by a map-side-combined aggregate,
    so the count of distinct days never holds a hot link's rows in one task.
    """
    per_day = keyed_listing(listing_rows).groupBy("short_job_link", "snapshot_date").agg(F.count(F.lit(1)).alias("_n"))
    return per_day.groupBy("short_job_link").agg(
        F.min("snapshot_date").alias("first_day"),
        F.max("snapshot_date").alias("last_day"),
        F.count(F.lit(1)).alias("days_listed"),
    )


HIGH_WATERMARK_SQL = r"""
WITH d AS (
  SELECT DISTINCT coalesce(try_strptime(nullif(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})', 1), ''), '%Y-%m-%d')::DATE,
                           scrap_date) AS day
  FROM listing_rows)
SELECT max(day) AS last_day, (SELECT max(day) FROM d WHERE day < (SELECT max(day) FROM d)) AS previous_day FROM d
"""


def listing_days(listing_rows: DataFrame) -> DataFrame:
    """Distinct listing days (file-name date, else stored date) over all rows."""
    return listing_rows.select(dates.snapshot_date("file_name", "scrap_date").alias("snapshot_date")).distinct()


def high_watermark(listing_rows: DataFrame) -> DataFrame:
    """Latest listing day and the distinct day before it, as one row.

    Days are de-duplicated map-side first; the final list holds distinct
    calendar days only, a set bounded by the calendar, not by the data.
    """
    days = listing_days(listing_rows)
    top2 = days.agg(F.sort_array(F.collect_list("snapshot_date"), asc=False).alias("d"))
    return top2.select(F.get("d", 0).alias("last_day"), F.get("d", 1).alias("previous_day"))
