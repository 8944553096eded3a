"""Repeatable choice of links to read again: the refresh queue and backfill batches.

Links are ordered by plain binary string order, so the choice does not depend
on how the data is partitioned. Only the chosen top-k (a bounded number of
rows) is ever ordered in one task; the full link set is never sorted globally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from advertlake.operators.keys import keyed_listing
from advertlake.sources.scans import scan_latest_snapshot

REFRESH_LIMIT = 5000
BATCH_SIZE = 5000


def ranked_top(links: DataFrame, n: int, col: str = "short_job_link") -> DataFrame:
    """The ``n`` smallest distinct values with their 1-based rank.

    ``orderBy().limit()`` is a distributed top-k; the rank is then taken over
    at most ``n`` rows.
    """
    top = links.select(col).distinct().orderBy(col).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(col)).cast("int"))


def refresh_queue(prior_active: DataFrame, limit: int = REFRESH_LIMIT) -> DataFrame:
    """At most ``limit`` previously active links to read again, ranked in binary order."""
    return ranked_top(prior_active, limit)


def backfill_batches(listing_rows: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Links of the newest snapshot file split into batches 1, 2 and 3.

    Batch 1 is the first ``size`` links in binary order, batch 2 the next
    ``size``, batch 3 the rest. The first ``2 * size`` links are ranked as a
    bounded top-k and joined back by broadcast; every other link is batch 3.
    """
    newest = scan_latest_snapshot(listing_rows.select("file_name", "seq", "scrap_date", "job_url"))
    links = keyed_listing(newest).select("short_job_link").distinct()
    head = ranked_top(links, 2 * size).select(
        "short_job_link", F.when(F.col("rank") <= size, F.lit(1)).otherwise(F.lit(2)).alias("batch")
    )
    joined = links.join(F.broadcast(head), "short_job_link", "left")
    return joined.select("short_job_link", F.coalesce(F.col("batch"), F.lit(3)).cast("int").alias("batch"))


REFRESH_QUEUE_SQL = r"""
SELECT short_job_link, rank::INTEGER AS rank FROM (
  SELECT short_job_link, row_number() OVER (ORDER BY short_job_link COLLATE "C") AS rank
  FROM (SELECT DISTINCT short_job_link FROM prior_active))
WHERE rank <= 5000
"""

BACKFILL_BATCHES_SQL = r"""
WITH l AS (
  SELECT DISTINCT split_part(regexp_replace(job_url, 'keyword=[^&]+&', '', 'g'), '?', 1) AS short_job_link
  FROM listing_rows
  WHERE file_name = (SELECT max(file_name) FROM listing_rows) AND job_url IS NOT NULL AND job_url <> '-'),
r AS (SELECT short_job_link, row_number() OVER (ORDER BY short_job_link COLLATE "C") AS rn FROM l)
SELECT short_job_link, (CASE WHEN rn <= 5000 THEN 1 WHEN rn <= 10000 THEN 2 ELSE 3 END)::INTEGER AS batch FROM r
"""
