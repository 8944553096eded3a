"""Current state of every advert and the open-adverts table.

``latest_state`` keeps each advert's last listing row and derives closing
date, days to close, status and salary bounds; ``active_jobs`` adds the
latest employer, contact and description details. Both top-1 steps and the
join are keyed on ``short_job_link``, so Spark reuses one hash partitioning
for the windows and the join instead of shuffling again.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from advertlake.functions import dates, pay, urls
from advertlake.operators.dedup import first_per_key
from advertlake.operators.keys import KEYED_LISTING_SQL, keyed_listing
from advertlake.operators.sql_fragments import closing_date_sql, salary_bounds_sql, salary_tokens_sql

DEFAULT_AS_OF = "2024-04-30"

STATE_COLUMNS = [
    "short_job_link", "job_code", "role", "salary", "closing_date", "scrap_date", "today_date",
    "days_to_close", "active_inactive", "salary_range_start", "salary_range_end",
]
DETAIL_COLUMNS = [
    "job_summary", "job_description", "band", "employer_name", "employer_address", "employer_post_code",
    "employer_website", "contact_person_position", "contact_person_name", "contact_person_email",
    "contact_person_number",
]


def _date(value: str | _dt.date) -> _dt.date:
    return _dt.date.fromisoformat(value) if isinstance(value, str) else value


def with_state(rows: DataFrame, as_of: str | _dt.date) -> DataFrame:
    """Parse closing date and salary of listing rows and rate them as of ``as_of``."""
    closing = dates.parse_display_date("closing_date")
    days = dates.days_to_close(closing, as_of)
    sal = pay.salary_range("salary")
    return rows.withColumns(
        {
            "closing_date": closing,
            "today_date": dates.as_date(as_of),
            "days_to_close": days,
            "active_inactive": dates.advert_status(days),
            "salary_range_start": sal["start"],
            "salary_range_end": sal["end"],
        }
    )


def latest_listing(keyed: DataFrame, as_of: str | _dt.date | None = None) -> DataFrame:
    """Last keyed listing row per short link (by day, then seq), ignoring days after ``as_of``."""
    if as_of is not None:
        keyed = keyed.where(F.col("snapshot_date") <= dates.as_date(as_of))
    return first_per_key(keyed, ["short_job_link"], [F.col("snapshot_date").desc(), F.col("seq").desc()])


def latest_state(listing_rows: DataFrame, as_of: str | _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every advert's last listing row on ``as_of`` with closing date, status and salary range."""
    cols = ["seq", "file_name", "scrap_date", "role", "job_url", "salary", "closing_date"]
    last = latest_listing(keyed_listing(listing_rows.select(*cols)), as_of)
    last = last.withColumn("scrap_date", F.col("snapshot_date"))
    return with_state(last, as_of).select(*STATE_COLUMNS)


def detail_with_link(detail_rows: DataFrame) -> DataFrame:
    """Detail rows that carry a URL, with the short link of that URL."""
    url = F.coalesce(F.col("job_url_hit"), F.col("job_url"))
    return detail_rows.where(url.isNotNull()).withColumn("short_job_link", urls.short_link(url))


def _feed_rank() -> F.Column:
    return F.when(F.col("feed") == "first_seen", F.lit(0)).otherwise(F.lit(1))


def latest_detail(detail_rows: DataFrame, as_of: str | _dt.date | None = None) -> DataFrame:
    """Newest detail row per short link across both feeds.

    Greatest ``scraped_date`` wins, then the first-seen feed over a refresh
    of the same day, then the highest ``seq``. Rows without a URL are left out.
    """
    rows = detail_with_link(detail_rows)
    if as_of is not None:
        rows = rows.where(F.col("scraped_date") <= dates.as_date(as_of))
    order = [F.col("scraped_date").desc(), _feed_rank().asc(), F.col("seq").desc()]
    return first_per_key(rows, ["short_job_link"], order)


def last_detail_per_day(detail_rows: DataFrame) -> DataFrame:
    """Last detail row (highest seq) of each advert on each fetch day."""
    rows = detail_with_link(detail_rows)
    return first_per_key(rows, ["scraped_date", "short_job_link"], [F.col("seq").desc()])


def active_with_details(state_rows: DataFrame, detail_rows: DataFrame, as_of: str | _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The open adverts of ``latest_state`` rows with their latest description, employer and contact details.

    The detail side is reduced to one row per short link before the join, so
    the left join keeps exactly one row per open advert.
    """
    detail_cols = ["seq", "feed", "scraped_date", "job_url_hit", "job_url", *DETAIL_COLUMNS]
    details = latest_detail(detail_rows.select(*detail_cols), as_of).select("short_job_link", *DETAIL_COLUMNS)
    active = state_rows.where(F.col("active_inactive") == "active")
    return active.join(details, "short_job_link", "left").select(*STATE_COLUMNS, *DETAIL_COLUMNS)


def active_jobs(listing_rows: DataFrame, detail_rows: DataFrame, as_of: str | _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Open adverts on ``as_of`` with their latest details."""
    return active_with_details(latest_state(listing_rows, as_of), detail_rows, as_of)


def active_count(listing_rows: DataFrame) -> DataFrame:
    """Active adverts on every listing day, as ``latest_state(as_of=day)`` would count them.

    Evaluated in one pass instead of one state table per day: each advert's
    last row of a listing day stays its latest row until its next listing
    day, and is active until its closing date. That gives one interval of
    active days per (advert, listing day); +1 at its start and -1 at its end
    are summed per date and accumulated over the ordered dates. Only the
    per-date sums (one row per calendar day) are ordered globally.
    """
    keyed = keyed_listing(listing_rows.select("seq", "file_name", "scrap_date", "job_url", "closing_date"))
    per_day = first_per_key(keyed, ["short_job_link", "snapshot_date"], [F.col("seq").desc()])
    w = Window.partitionBy("short_job_link").orderBy("snapshot_date")
    closing = dates.parse_display_date("closing_date")
    seg = per_day.select(
        "snapshot_date",
        F.lead("snapshot_date").over(w).alias("next_day"),
        closing.alias("closing"),
    )
    end = F.least(F.col("next_day"), F.col("closing"))
    seg = seg.where(end.isNull() | (end > F.col("snapshot_date")))
    # Both events of an interval come from one pass over it: +1 on its first day, -1 on its end (if any).
    events = F.array(
        F.struct(F.col("snapshot_date").alias("day"), F.lit(1).alias("delta")),
        F.struct(end.alias("day"), F.lit(-1).alias("delta")),
    )
    bounds = seg.select(F.inline(events)).where(F.col("day").isNotNull())
    days = (
        listing_rows.select(dates.snapshot_date("file_name", "scrap_date").alias("day"))
        .distinct()
        .withColumn("delta", F.lit(0))
    )
    deltas = bounds.unionByName(days).groupBy("day").agg(
        F.sum("delta").alias("delta"), F.max(F.col("delta") == 0).alias("is_listing_day")
    )
    running = F.sum("delta").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    counted = deltas.withColumn("active_count", running.cast("bigint"))
    return counted.where("is_listing_day").select(F.col("day").alias("snapshot_date"), "active_count")


_LO, _HI = salary_bounds_sql("salary", "tk")

LATEST_STATE_SQL = (
    "WITH " + KEYED_LISTING_SQL + r""",
last AS (
  SELECT *, row_number() OVER (PARTITION BY short_job_link ORDER BY snapshot_date DESC, seq DESC) AS rn
  FROM keyed WHERE snapshot_date <= DATE '2024-04-30'),
s AS (SELECT *, """ + closing_date_sql("closing_date") + " AS cd, " + salary_tokens_sql("salary") + r""" AS tk
      FROM last WHERE rn = 1)
SELECT short_job_link, job_code, role, salary, cd AS closing_date, snapshot_date AS scrap_date,
  DATE '2024-04-30' AS today_date, (cd - DATE '2024-04-30')::INTEGER AS days_to_close,
  CASE WHEN cd - DATE '2024-04-30' <= 0 THEN 'closed' ELSE 'active' END AS active_inactive,
  """ + _LO + " AS salary_range_start, " + _HI + r""" AS salary_range_end
FROM s
"""
)

ACTIVE_JOBS_SQL = (
    "WITH st AS (" + LATEST_STATE_SQL.replace("WITH ", "WITH ", 1) + r"""),
d AS (
  SELECT *, split_part(coalesce(job_url_hit, job_url), '?', 1) AS link,
    row_number() OVER (PARTITION BY split_part(coalesce(job_url_hit, job_url), '?', 1)
                       ORDER BY scraped_date DESC, CASE WHEN feed = 'first_seen' THEN 0 ELSE 1 END, seq DESC) AS rn
  FROM detail_rows WHERE coalesce(job_url_hit, job_url) IS NOT NULL AND scraped_date <= DATE '2024-04-30')
SELECT st.*, d.job_summary, d.job_description, d.band, d.employer_name, d.employer_address, d.employer_post_code,
  d.employer_website, d.contact_person_position, d.contact_person_name, d.contact_person_email, d.contact_person_number
FROM st LEFT JOIN (SELECT * FROM d WHERE rn = 1) d ON d.link = st.short_job_link
WHERE st.active_inactive = 'active'
"""
)

LATEST_DETAIL_SQL = r"""
SELECT short_job_link, seq, scraped_date, feed, band FROM (
  SELECT *, split_part(coalesce(job_url_hit, job_url), '?', 1) AS short_job_link,
    row_number() OVER (PARTITION BY split_part(coalesce(job_url_hit, job_url), '?', 1)
                       ORDER BY scraped_date DESC, CASE WHEN feed = 'first_seen' THEN 0 ELSE 1 END, seq DESC) AS rn
  FROM detail_rows WHERE coalesce(job_url_hit, job_url) IS NOT NULL) WHERE rn = 1
"""

LAST_DETAIL_PER_DAY_SQL = r"""
SELECT scraped_date, short_job_link, seq, feed FROM (
  SELECT *, split_part(coalesce(job_url_hit, job_url), '?', 1) AS short_job_link,
    row_number() OVER (PARTITION BY scraped_date, split_part(coalesce(job_url_hit, job_url), '?', 1)
                       ORDER BY seq DESC) AS rn
  FROM detail_rows WHERE coalesce(job_url_hit, job_url) IS NOT NULL) WHERE rn = 1
"""

ACTIVE_COUNT_SQL = (
    "WITH " + KEYED_LISTING_SQL + r""",
days AS (SELECT DISTINCT coalesce(try_strptime(nullif(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})', 1), ''),
                                  '%Y-%m-%d')::DATE, scrap_date) AS d FROM listing_rows),
last AS (
  SELECT days.d, k.short_job_link, k.closing_date,
    row_number() OVER (PARTITION BY days.d, k.short_job_link ORDER BY k.snapshot_date DESC, k.seq DESC) AS rn
  FROM days JOIN keyed k ON k.snapshot_date <= days.d)
SELECT days.d AS snapshot_date,
  count(last.short_job_link) FILTER (WHERE last.rn = 1 AND (
     """ + closing_date_sql("last.closing_date") + r""" IS NULL OR """ + closing_date_sql("last.closing_date") + r""" > days.d)) AS active_count
FROM days LEFT JOIN last ON last.d = days.d
GROUP BY days.d
"""
)
