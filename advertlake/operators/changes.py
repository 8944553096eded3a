"""What changed: fields of an advert's page between reads, periods of an unchanged card, two published tables.

Timelines hold one row per advert and day, so each is bounded by the calendar;
texts cross the network once, with their row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from advertlake.operators import state
from advertlake.operators.dedup import listing_by_link_day
from advertlake.operators.keys import KEYED_LISTING_SQL, keyed_listing

# Text columns of a detail row that say where it came from, not what the page said.
SOURCE_COLUMNS = ("file_name", "feed", "job_url_hit", "job_url", "page_number", "short_job_link")
CARD_COLUMNS = ["role", "compass", "salary", "closing_date", "employment_type", "working_pattern"]
# Columns of the active table that change with the run date alone.
RUN_COLUMNS = ("scrap_date", "today_date", "days_to_close", "active_inactive")


def advert_page_changes(detail_rows: DataFrame) -> DataFrame:
    """Each change of a field between successive reads of an advert's page.

    Empty values and ``-`` were not read: they are skipped, and the next known
    value is compared with the last known one.
    """
    reads = state.last_detail_per_day(detail_rows)
    fields = [f.name for f in reads.schema.fields if isinstance(f.dataType, StringType) and f.name not in SOURCE_COLUMNS]
    before = Window.partitionBy("short_job_link").orderBy("scraped_date").rowsBetween(Window.unboundedPreceding, -1)
    knowns = {}
    for name in fields:
        known = F.when(~F.col(name).isin("", "-"), F.struct(F.col("scraped_date").alias("day"), F.col(name).alias("value")))
        knowns[f"_{name}"] = known
    reads = reads.withColumns(knowns)
    reads = reads.withColumns({f"_last{name}": F.last(name, ignorenulls=True).over(before) for name in knowns})

    def change(name: str) -> Column:
        new, old = F.col(f"_{name}"), F.col(f"_last_{name}")
        found = F.struct(F.lit(name).alias("field"), old["day"].alias("previous_read_on"), old["value"].alias("old_value"), new["value"].alias("new_value"))
        return F.when(new["value"] != old["value"], found)

    changed = reads.select("short_job_link", F.col("scraped_date").alias("changed_on"), F.explode(F.array_compact(F.array(*map(change, fields)))).alias("c"))
    return changed.select("short_job_link", "c.field", "changed_on", "c.previous_read_on", "c.old_value", "c.new_value")


def advert_versions(listing_rows: DataFrame) -> DataFrame:
    """Periods of successive listing days on which an advert's card stayed the same.

    A card is the advert's first row of a day. Days without any listing
    interrupt nothing; an advert that vanishes and returns starts anew.
    """
    # One row per calendar day, so the order over all days is small.
    days = keyed_listing(listing_rows.select("file_name", "scrap_date", "job_url")).select("snapshot_date").distinct()
    numbered = days.select("snapshot_date", F.row_number().over(Window.orderBy("snapshot_date")).alias("_day"), F.max("snapshot_date").over(Window.partitionBy()).alias("_newest"))
    cards = listing_by_link_day(listing_rows.select("seq", "file_name", "scrap_date", "job_url", *CARD_COLUMNS))
    cards = cards.join(F.broadcast(numbered), "snapshot_date").withColumn("_card", F.struct(*CARD_COLUMNS))
    order = Window.partitionBy("short_job_link").orderBy("_day")
    same = (F.lag("_day").over(order) == F.col("_day") - 1) & F.lag("_card").over(order).eqNullSafe(F.col("_card"))
    versions = cards.withColumn("_new", F.when(same, 0).otherwise(1)).withColumn("version", F.sum("_new").over(order).cast("int"))
    periods = versions.groupBy("short_job_link", "version").agg(
        F.min("snapshot_date").alias("valid_from"), F.max("snapshot_date").alias("valid_to"), F.count("*").alias("n_days"),
        (F.max("snapshot_date") == F.max("_newest")).alias("is_current"), F.min_by("_card", "_day").alias("_card"),
    )
    return periods.select("short_job_link", "version", "valid_from", "valid_to", "n_days", "is_current", "_card.*")


def active_jobs_changes(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Adverts added to, removed from or changed in the active table; applied to the older table they give the newer one.

    Columns that follow from the run date alone are left out. Rows hold the
    newer table's values, of removed adverts the older one's.
    """
    columns = [c for c in newer.columns if c not in (*RUN_COLUMNS, "short_job_link")]
    old = older.select("short_job_link", F.struct(*columns).alias("old"))
    new = newer.select("short_job_link", F.struct(*columns).alias("new"))
    both = old.join(new, "short_job_link", "full").where(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    differing = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in sorted(columns)]))
    rows = both.select("short_job_link", change.alias("change"), differing.alias("fields"), F.coalesce("new", "old").alias("row"))
    return rows.select("short_job_link", "change", F.when(F.col("change") == "changed", F.col("fields")).alias("changed_fields"), "row.*")


ADVERT_PAGE_CHANGES_SQL = r"""
WITH d AS (
  SELECT *, row_number() OVER (PARTITION BY scraped_date, short_job_link ORDER BY seq DESC) AS rn
  FROM (SELECT *, split_part(coalesce(job_url_hit, job_url), '?', 1) AS short_job_link FROM detail_rows WHERE coalesce(job_url_hit, job_url) IS NOT NULL)),
r AS (SELECT * EXCLUDE (rn, seq, file_name, feed, job_url_hit, job_url, page_number) FROM d WHERE rn = 1),
u AS (UNPIVOT r ON COLUMNS(* EXCLUDE (short_job_link, scraped_date)) INTO NAME field VALUE v),
k AS (
  SELECT *, lag(v) OVER w AS old_value, lag(scraped_date) OVER w AS previous_read_on FROM u WHERE v NOT IN ('', '-')
  WINDOW w AS (PARTITION BY short_job_link, field ORDER BY scraped_date))
SELECT short_job_link, field, scraped_date AS changed_on, previous_read_on, old_value, v AS new_value FROM k WHERE v <> old_value
"""

ADVERT_VERSIONS_SQL = "WITH " + KEYED_LISTING_SQL + r""",
c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY short_job_link, snapshot_date ORDER BY seq) AS rn FROM keyed) WHERE rn = 1),
n AS (SELECT *, dense_rank() OVER (ORDER BY snapshot_date) AS d, max(snapshot_date) OVER () AS newest,
        row(role, compass, salary, closing_date, employment_type, working_pattern) AS card FROM c),
s AS (SELECT *, CASE WHEN lag(d) OVER w = d - 1 AND lag(card) OVER w IS NOT DISTINCT FROM card THEN 0 ELSE 1 END AS fresh
      FROM n WINDOW w AS (PARTITION BY short_job_link ORDER BY d)),
v AS (SELECT *, sum(fresh) OVER (PARTITION BY short_job_link ORDER BY d)::INTEGER AS version FROM s)
SELECT short_job_link, version, min(snapshot_date) AS valid_from, max(snapshot_date) AS valid_to, count(*) AS n_days,
  max(snapshot_date) = any_value(newest) AS is_current, role, compass, salary, closing_date, employment_type, working_pattern
FROM v GROUP BY ALL
"""
_COMPARED = ["job_code", "role", "salary", "closing_date", "salary_range_start", "salary_range_end", *state.DETAIL_COLUMNS]
ACTIVE_JOBS_CHANGES_SQL = (
    "WITH n AS (" + state.ACTIVE_JOBS_SQL + "), o AS (" + state.ACTIVE_JOBS_SQL.replace("2024-04-30", "2024-04-29") + "), j AS ("
    "SELECT coalesce(n.short_job_link, o.short_job_link) AS short_job_link, "
    "CASE WHEN o.short_job_link IS NULL THEN 'added' WHEN n.short_job_link IS NULL THEN 'removed' ELSE 'changed' END AS change, "
    "list_filter([" + ", ".join(f"CASE WHEN n.{c} IS DISTINCT FROM o.{c} THEN '{c}' END" for c in sorted(_COMPARED)) + "], lambda x: x IS NOT NULL) AS fields, "
    + ", ".join(f"CASE WHEN n.short_job_link IS NULL THEN o.{c} ELSE n.{c} END AS {c}" for c in _COMPARED)
    + " FROM n FULL JOIN o ON n.short_job_link = o.short_job_link) "
    "SELECT short_job_link, change, CASE WHEN change = 'changed' THEN fields END AS changed_fields, " + ", ".join(_COMPARED)
    + " FROM j WHERE change <> 'changed' OR len(fields) > 0"
)
