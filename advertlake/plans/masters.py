"""Master tables built from all snapshots, and their incremental loads.

Masters are stored tables partitioned by day (and feed for details), see
``sources.versions``: a load adds or replaces whole days and leaves the others
as they are, and readers prune by day. Loads read a master's newest day and,
to tell new adverts, its keys; snapshots up to that day are not read again.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advertlake.functions import dates, urls
from advertlake.functions.markup import strip_markup
from advertlake.operators.dedup import first_per_key
from advertlake.operators.keys import KEYED_LISTING_SQL, with_link
from advertlake.operators.novelty import NEW_JOBS_COLUMNS, merged_adverts, new_jobs
from advertlake.operators.sql_fragments import markup_text_sql
from advertlake.sources import versions
from advertlake.sources.scans import file_name_pattern, scan_by_file_name

LISTING_MASTER_COLUMNS = [
    "snapshot_date", "job_url_hit", "seq", "job_code", "short_job_link", "role", "job_url", "compass", "salary",
    "closing_date", "employment_type", "working_pattern", "page_number", "url_hit",
]
DETAIL_MASTER_COLUMNS = [
    "feed", "scraped_date", "job_url_hit", "seq", "short_job_link", "job_title", "job_reference_number", "band",
    "employer_name",
]
COMPACT_COLUMNS = ["scraped_date", "job_url_hit", "seq", "job_title", "job_reference_number", "band"]
REFRESH_STEM = "job_information_updated"


def listing_master(listing_rows: DataFrame) -> DataFrame:
    """All listing snapshots, dated by file name, keyed, first row per day and clean URL.

    Older and newer layouts are read alike: the search-keyword column of
    older files is not carried, and the stored date gives way to the file's.
    The rows lie in ranges of (day, clean URL), so they can be written by day
    without another shuffle. What meets in one task is at most one advert's
    cards of a day, as many as the day has result pages.
    """
    clean_url = urls.strip_keyword_param("job_url")
    rows = with_link(listing_rows).withColumn("snapshot_date", dates.snapshot_date("file_name", "scrap_date"))
    # The clean URL is added after the shuffle, which has the whole URL already.
    rows = rows.repartitionByRange("snapshot_date", clean_url).withColumn("job_url_hit", clean_url)
    first = first_per_key(rows, ["snapshot_date", "job_url_hit"], [F.col("seq")])
    first = first.withColumns({"job_code": urls.job_code_strict("job_url_hit"), "short_job_link": urls.short_link("job_url_hit")})
    return first.select(*LISTING_MASTER_COLUMNS)


def _detail_url(df: DataFrame) -> F.Column:
    stored = F.coalesce(F.col("job_url_hit"), F.col("job_url"))
    return urls.strip_keyword_param(stored)


def refresh_part(detail_rows: DataFrame) -> DataFrame:
    """Refresh files named exactly ``job_information_updated_YYYY-MM-DD.csv``, keyed by URL.

    A row with no URL gets one rebuilt from its reference number; one row per
    (day, URL) is kept, the first by seq; markup in references becomes text.
    """
    rows = scan_by_file_name(detail_rows.where(F.col("feed") == "refresh"), (REFRESH_STEM,))
    stored = F.coalesce(F.col("job_url_hit"), F.col("job_url"), urls.rebuilt_url("job_reference_number"))
    rows = rows.withColumn("job_url_hit", urls.strip_keyword_param(stored)).drop("job_url")
    first = first_per_key(rows, ["scraped_date", "job_url_hit"], [F.col("seq")])
    return first.withColumn("job_reference_number", strip_markup("job_reference_number"))


def first_seen_part(detail_rows: DataFrame) -> DataFrame:
    """All first-seen rows keyed by advert code (else short link), first per day and key."""
    rows = detail_rows.where(F.col("feed") == "first_seen")
    rows = rows.withColumn("job_url_hit", _detail_url(rows)).drop("job_url")
    key = urls.advert_key(urls.job_code_strict("job_url_hit"), urls.short_link("job_url_hit"))
    first = first_per_key(rows.withColumn("_key", key), ["scraped_date", "_key"], [F.col("seq")]).drop("_key")
    return first.withColumn("job_reference_number", strip_markup("job_reference_number"))


def detail_master(detail_rows: DataFrame) -> DataFrame:
    """Refresh part plus first-seen part; no de-duplication across the two feeds.

    Gives the rows of ``refresh_part`` and ``first_seen_part`` in one scan and
    one shuffle: both keep their first row by seq per (feed, day, key), the
    key being the clean URL for refresh rows and the advert code (else short
    link) for first-seen rows, so markup is also stripped in one pass. The rows
    lie in ranges of (day, feed, key), so they can be written by day and feed
    without another shuffle.
    """
    is_refresh = F.col("feed") == "refresh"
    refresh_file = F.col("file_name").rlike(file_name_pattern((REFRESH_STEM,))) & dates.date_in_name("file_name").isNotNull()
    rows = detail_rows.where((is_refresh & refresh_file) | (F.col("feed") == "first_seen"))
    stored = F.coalesce(F.col("job_url_hit"), F.col("job_url"))
    rebuilt = F.coalesce(stored, urls.rebuilt_url("job_reference_number"))
    rows = rows.withColumn("job_url_hit", urls.strip_keyword_param(F.when(is_refresh, rebuilt).otherwise(stored)))
    rows = rows.drop("job_url")
    code_key = urls.advert_key(urls.job_code_strict("job_url_hit"), urls.short_link("job_url_hit"))
    key = F.when(is_refresh, F.col("job_url_hit")).otherwise(code_key)
    rows = rows.withColumn("_key", key).repartitionByRange("scraped_date", "feed", "_key")
    first = first_per_key(rows, ["scraped_date", "feed", "_key"], [F.col("seq")]).drop("_key")
    first = first.withColumn("job_reference_number", strip_markup("job_reference_number"))
    return first.withColumn("short_job_link", urls.short_link("job_url_hit"))


def compact_snapshots(detail_rows: DataFrame) -> DataFrame:
    """All refresh files cleaned and de-duplicated, ready to be written as one day-partitioned table."""
    return refresh_part(detail_rows)


def detail_master_from_compacted(spark: SparkSession, compacted_path: str, detail_rows: DataFrame) -> DataFrame:
    """The detail master, its refresh rows read from the compacted table instead of the scattered files.

    Of ``detail_rows`` only first-seen rows and refresh rows after the
    compacted table's newest day are used.
    """
    compacted = versions.read_table(spark, compacted_path)
    mark = high_watermark(spark, compacted_path, "scraped_date")
    newer = (F.col("feed") == "first_seen") | (F.lit(mark is None) | (F.col("scraped_date") > F.lit(mark)))
    compacted = compacted.withColumn("short_job_link", urls.short_link("job_url_hit"))
    return detail_master(detail_rows.where(newer)).unionByName(compacted, allowMissingColumns=True)


def write_and_read(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str], arranged: bool = False) -> DataFrame:
    """Replace a whole master, partitioned as given, and read it back."""
    versions.replace_table(df, path, partition_by, arranged=arranged)
    return versions.read_table(spark, path)


def high_watermark(spark: SparkSession, master_path: str, column: str = "snapshot_date") -> _dt.date | None:
    """The master's latest day."""
    return versions.read_table(spark, master_path).agg(F.max(column)).first()[0]


def not_in_master(spark: SparkSession, master_path: str, keyed: DataFrame) -> DataFrame:
    """Listing rows whose advert key the master lacks; missing keys count as equal."""
    seen = versions.read_table(spark, master_path).select(F.col("advert_key").alias("_seen"))
    return keyed.join(seen, F.col("advert_key").eqNullSafe(F.col("_seen")), "left_anti")


def store_listing_snapshots(listing_rows: DataFrame, path: str) -> None:
    """Store arrived listing rows by day; a day that arrives again replaces the earlier one.

    Loads from this table read only the days they need. Rows that arrive in
    order of days, as snapshot files do, are written as they are read.
    """
    rows = listing_rows.withColumn("snapshot_date", dates.snapshot_date("file_name", "scrap_date"))
    versions.replace_days(rows, path, "snapshot_date", arranged=versions.lie_by_day(rows, "snapshot_date"))


def listing_since(listing_rows: DataFrame, mark: _dt.date | None, inclusive: bool = False) -> DataFrame:
    """Listing rows of days after ``mark``, or from it on.

    Rows that are stored by day (``store_listing_snapshots``) are chosen by
    their partition, so files of earlier days are not opened.
    """
    if mark is None:
        return listing_rows
    stored = "snapshot_date" in listing_rows.columns
    day = F.col("snapshot_date") if stored else dates.snapshot_date("file_name", "scrap_date")
    return listing_rows.where(day >= F.lit(mark) if inclusive else day > F.lit(mark))


def append_new_snapshots(spark: SparkSession, master_path: str, listing_rows: DataFrame) -> DataFrame:
    """Add only listing days after the master's newest one; earlier days are neither read nor changed.

    Running the same load twice leaves the master as after the first run.
    Returns the rows that were loaded.
    """
    mark = high_watermark(spark, master_path)
    versions.replace_days(listing_master(listing_since(listing_rows, mark)), master_path, "snapshot_date", arranged=True)
    loaded = versions.read_table(spark, master_path)
    return loaded if mark is None else loaded.where(F.col("snapshot_date") > F.lit(mark))


def replay_last_day(spark: SparkSession, master_path: str, listing_rows: DataFrame) -> DataFrame:
    """Reload the master's newest day as a whole, together with every later day.

    A changed file for that day is reflected, also if it has no rows left;
    earlier days are neither read nor changed. All days are written at once,
    so the arrived rows are gone through for one load only. Returns the rows
    written.
    """
    mark = high_watermark(spark, master_path)
    rows = listing_master(listing_since(listing_rows, mark, inclusive=True))
    versions.replace_days(rows, master_path, "snapshot_date", arranged=True, also=[] if mark is None else [mark])
    written = versions.read_table(spark, master_path)
    return written if mark is None else written.where(F.col("snapshot_date") >= F.lit(mark))


def new_jobs_master(listing_rows: DataFrame) -> DataFrame:
    """Master of new adverts: each advert key on its first listing day."""
    return new_jobs(listing_rows).select(*NEW_JOBS_COLUMNS)


def merged_master(listing_rows: DataFrame, detail_rows: DataFrame) -> DataFrame:
    """Master of merged snapshots: every day's new adverts with that day's first-seen details."""
    return merged_adverts(listing_rows, detail_rows)


LISTING_MASTER_SQL = "WITH " + KEYED_LISTING_SQL + r"""
SELECT snapshot_date, job_url_hit, seq, job_code, short_job_link, role, job_url, compass, salary, closing_date,
  employment_type, working_pattern, page_number, url_hit
FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_date, job_url_hit ORDER BY seq) AS rn FROM keyed)
WHERE rn = 1
"""

_REFRESH_SQL = r"""
r AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY scraped_date, u ORDER BY seq) AS rn FROM (
      SELECT *, regexp_replace(coalesce(job_url_hit, job_url,
               'https://jobs.example.org/candidate/jobadvert/' || job_reference_number), 'keyword=[^&]+&', '', 'g') AS u
      FROM detail_rows
      WHERE feed = 'refresh' AND regexp_matches(file_name, '^job_information_updated_\d{4}-\d{2}-\d{2}\.csv$')
        AND try_strptime(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})', 1), '%Y-%m-%d') IS NOT NULL))
  WHERE rn = 1)"""

COMPACT_SNAPSHOTS_SQL = "WITH " + _REFRESH_SQL + r"""
SELECT scraped_date, u AS job_url_hit, seq, job_title, """ + markup_text_sql("job_reference_number") + r""" AS job_reference_number, band
FROM r
"""

DETAIL_MASTER_SQL = "WITH " + _REFRESH_SQL + r""",
f AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY scraped_date,
        coalesce(nullif(regexp_extract(u, '/jobadvert/([A-Za-z0-9-]+)\?', 1), ''), split_part(u, '?', 1)) ORDER BY seq) AS rn
    FROM (SELECT *, regexp_replace(coalesce(job_url_hit, job_url), 'keyword=[^&]+&', '', 'g') AS u
          FROM detail_rows WHERE feed = 'first_seen'))
  WHERE rn = 1),
b AS (SELECT * FROM r UNION ALL SELECT * FROM f)
SELECT feed, scraped_date, u AS job_url_hit, seq, split_part(u, '?', 1) AS short_job_link, job_title,
  """ + markup_text_sql("job_reference_number") + r""" AS job_reference_number, band, employer_name
FROM b
"""
