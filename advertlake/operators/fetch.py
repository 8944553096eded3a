"""Fetch log triage and the crawl frontier of result pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advertlake.functions import urls

MAX_TRIES = 3

FETCH_TRIAGE_SQL = r"""
SELECT url, fetch_date, count(*) AS attempts,
  CASE WHEN bool_or(status = 200) THEN 'done' WHEN count(*) >= 3 THEN 'abandoned' ELSE 'retry' END AS outcome
FROM raw_pages GROUP BY url, fetch_date
"""


def fetch_triage(raw_pages: DataFrame, max_tries: int = MAX_TRIES) -> DataFrame:
    """Class each page and day as ``done``, ``retry`` or ``abandoned``.

    Every non-200 attempt counts as a try, a missing response included; a
    page is abandoned after ``max_tries`` failed tries. A hash aggregate on
    (url, day) that combines map-side.
    """
    agg = raw_pages.groupBy("url", "fetch_date").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.bool_or(F.coalesce(F.col("status") == 200, F.lit(False))).alias("_ok"),
    )
    outcome = (
        F.when(F.col("_ok"), F.lit("done"))
        .when(F.col("attempts") >= max_tries, F.lit("abandoned"))
        .otherwise(F.lit("retry"))
    )
    return agg.select("url", "fetch_date", "attempts", outcome.alias("outcome"))


def page_frontier(page_counts: DataFrame, base_url: str = urls.SEARCH_PAGE_URL) -> DataFrame:
    """Every result-page URL to fetch per crawl day, pages 1..N.

    N is the greatest page count read that day; days with no count or N < 1
    give nothing (``sequence(1, 0)`` would count down, so it is guarded).
    """
    per_day = page_counts.groupBy("fetch_date").agg(F.max("page_count").alias("n")).where(F.col("n") >= 1)
    pages = per_day.select("fetch_date", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("page"))
    return pages.select("fetch_date", F.col("page").cast("int"), F.concat(F.lit(base_url), F.col("page").cast("string")).alias("url"))
