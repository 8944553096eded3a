"""Advert keys on listing and detail rows.

``keyed_listing`` is the shared first step of every listing job: it drops
cards without a link, derives the clean URL, codes, short link and advert
key, and dates each row by its file name. All of it is row-local, so it runs
inside the scan's code-generated stage with no shuffle; the ``job_url``
filter is pushed down to the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advertlake.functions import dates, urls

# DuckDB form of the shared listing keys, used by the reference SQL of several queries.
KEYED_LISTING_SQL = r"""
keyed AS (
  SELECT *,
    regexp_replace(job_url, 'keyword=[^&]+&', '', 'g') AS job_url_hit,
    nullif(regexp_extract(job_url, '/jobadvert/([A-Za-z0-9-]+)\?', 1), '') AS job_code,
    split_part(regexp_replace(job_url, 'keyword=[^&]+&', '', 'g'), '?', 1) AS short_job_link,
    coalesce(nullif(regexp_extract(job_url, '/jobadvert/([A-Za-z0-9-]+)\?', 1), ''),
             split_part(regexp_replace(job_url, 'keyword=[^&]+&', '', 'g'), '?', 1)) AS advert_key,
    coalesce(try_strptime(nullif(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})', 1), ''), '%Y-%m-%d')::DATE,
             scrap_date) AS snapshot_date
  FROM listing_rows
  WHERE job_url IS NOT NULL AND job_url <> '-'
)"""


def with_url_keys(df: DataFrame, url_col: str = "job_url") -> DataFrame:
    """Add ``job_url_hit``, ``job_code``, ``job_code_lenient`` and ``short_job_link``."""
    hit = urls.strip_keyword_param(url_col)
    return df.withColumns(
        {
            "job_url_hit": hit,
            "job_code": urls.job_code_strict(hit),
            "job_code_lenient": urls.job_code_lenient(hit),
            "short_job_link": urls.short_link(hit),
        }
    )


def with_link(listing_rows: DataFrame) -> DataFrame:
    """Listing rows whose card has a link."""
    return listing_rows.where(F.col("job_url").isNotNull() & (F.col("job_url") != "-"))


def keyed_listing(listing_rows: DataFrame) -> DataFrame:
    """Listing rows with a link, keyed and dated.

    Adds ``job_url_hit``, ``job_code``, ``job_code_lenient``,
    ``short_job_link``, ``advert_key`` and ``snapshot_date`` (the date in the
    file name, else the stored date). Cards with link NULL or ``-`` are dropped.
    """
    return with_url_keys(with_link(listing_rows)).withColumns(
        {
            "advert_key": urls.advert_key("job_code", "short_job_link"),
            "snapshot_date": dates.snapshot_date("file_name", "scrap_date"),
        }
    )


ADVERT_KEYS_SQL = r"""
SELECT DISTINCT seq,
  regexp_replace(job_url, 'keyword=[^&]+&', '', 'g') AS job_url_hit,
  nullif(regexp_extract(job_url, '/jobadvert/([A-Za-z0-9-]+)\?', 1), '') AS job_code,
  nullif(regexp_extract(job_url, '/jobadvert/([A-Za-z0-9-]+)', 1), '') AS job_code_lenient,
  split_part(regexp_replace(job_url, 'keyword=[^&]+&', '', 'g'), '?', 1) AS short_job_link
FROM listing_rows
"""


def advert_keys(listing_rows: DataFrame) -> DataFrame:
    """Keys of every listing row, one per distinct ``seq`` (copies share a seq)."""
    keyed = with_url_keys(listing_rows.select("seq", "job_url"))
    return keyed.select("seq", "job_url_hit", "job_code", "job_code_lenient", "short_job_link").dropDuplicates(["seq"])


SEARCH_KEYWORD_SQL = r"""
SELECT DISTINCT seq,
  CASE WHEN job_url LIKE '%keyword=%' THEN
    nullif(replace(replace(regexp_extract(job_url, 'keyword=([^&]*)', 1), '%20', ' '), '''', '%27'), '')
  END AS search_keyword
FROM listing_rows
"""


def search_keywords(listing_rows: DataFrame) -> DataFrame:
    """Search keyword that led to each listed advert, one row per ``seq``."""
    return listing_rows.select("seq", urls.search_keyword("job_url").alias("search_keyword")).dropDuplicates(["seq"])


def detail_url(df: DataFrame) -> DataFrame:
    """Detail rows with one ``url`` column, whichever URL column their file used."""
    return df.withColumn("url", F.coalesce(F.col("job_url_hit"), F.col("job_url")))


CONFORM_DETAIL_SQL = r"""
WITH d AS (SELECT DISTINCT seq, feed, scraped_date, coalesce(job_url_hit, job_url) AS url FROM detail_rows)
SELECT seq, feed, scraped_date,
  regexp_replace(url, 'keyword=[^&]+&', '', 'g') AS job_url_hit,
  nullif(regexp_extract(url, '/jobadvert/([A-Za-z0-9-]+)\?', 1), '') AS job_code,
  nullif(regexp_extract(url, '/jobadvert/([A-Za-z0-9-]+)', 1), '') AS job_code_lenient,
  split_part(regexp_replace(url, 'keyword=[^&]+&', '', 'g'), '?', 1) AS short_job_link
FROM d
"""


def conform_detail(detail_rows: DataFrame) -> DataFrame:
    """One URL column and derived keys for every detail row, one row per ``seq``."""
    rows = detail_url(detail_rows.select("seq", "feed", "scraped_date", "job_url_hit", "job_url"))
    rows = rows.drop("job_url_hit", "job_url")
    keyed = with_url_keys(rows, "url")
    return keyed.select(
        "seq", "feed", "scraped_date", "job_url_hit", "job_code", "job_code_lenient", "short_job_link"
    ).dropDuplicates(["seq"])


BACKFILL_URL_SQL = r"""
SELECT DISTINCT seq,
  coalesce(job_url_hit, job_url, 'https://jobs.example.org/candidate/jobadvert/' || job_reference_number) AS url,
  (job_url_hit IS NULL AND job_url IS NULL AND job_reference_number IS NOT NULL) AS rebuilt
FROM detail_rows WHERE feed = 'refresh'
"""


def backfill_url(detail_rows: DataFrame) -> DataFrame:
    """Refresh rows with a URL rebuilt from the reference number where both URL columns are missing."""
    rows = detail_rows.where(F.col("feed") == "refresh")
    stored = F.coalesce(F.col("job_url_hit"), F.col("job_url"))
    return rows.select(
        "seq",
        F.coalesce(stored, urls.rebuilt_url("job_reference_number")).alias("url"),
        (stored.isNull() & F.col("job_reference_number").isNotNull()).alias("rebuilt"),
    ).dropDuplicates(["seq"])
