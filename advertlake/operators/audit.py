"""Audit of the daily listing snapshots: missing result pages, unusable rows, adverts that came and went."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from advertlake.functions import dates, pay
from advertlake.operators.keys import KEYED_LISTING_SQL, keyed_listing
from advertlake.operators.sql_fragments import closing_date_sql, salary_bounds_sql, salary_tokens_sql


def without_link(listing_rows: DataFrame) -> DataFrame:
    """Rows that no keyed table can hold, dated, to be set aside."""
    rows = listing_rows.where(F.col("job_url").isNull() | (F.col("job_url") == "-"))
    return rows.withColumn("snapshot_date", dates.snapshot_date("file_name", "scrap_date"))


def row_counts(listing_rows: DataFrame) -> DataFrame:
    """Per day: rows, surplus copies, rows with unusable values, and result pages that no row came from.

    Rows with equal ``seq`` are copies and count once.
    """
    rows = listing_rows.withColumn("snapshot_date", dates.snapshot_date("file_name", "scrap_date"))
    flags = {
        "n_without_link": F.col("job_url").isNull() | (F.col("job_url") == "-"),
        "n_bad_closing": dates.parse_display_date("closing_date").isNull(),
        "n_without_pay": pay.salary_range("salary")["start"].isNull(),
        "n_misdated": ~F.col("scrap_date").eqNullSafe(F.col("snapshot_date")),
    }
    once = rows.groupBy("snapshot_date", "seq").agg(
        F.count("*").alias("n"), F.max("page_number").alias("page"), *[F.max(flag).alias(name) for name, flag in flags.items()]
    )
    pages = once.groupBy("snapshot_date", "page").agg(
        F.count("*").alias("rows"), F.sum("n").alias("n"), *[F.count_if(name).alias(name) for name in flags]
    )
    missing = F.greatest(F.max("page"), F.lit(0)) - F.count_if(F.col("page") >= 1)
    return pages.groupBy("snapshot_date").agg(
        F.sum("rows").alias("n_rows"), (F.sum("n") - F.sum("rows")).alias("n_copies"), *[F.sum(name).alias(name) for name in flags],
        missing.cast("long").alias("pages_missing"),
    )


def advert_counts(listing_rows: DataFrame) -> DataFrame:
    """Per day: adverts, those never listed before, and those of the listing day before that are gone."""
    days = listing_rows.select(dates.snapshot_date("file_name", "scrap_date").alias("snapshot_date")).distinct()
    # One row per calendar day, so the order over all days is small.
    following = days.withColumn("next_day", F.lead("snapshot_date").over(Window.orderBy("snapshot_date")))
    listed = keyed_listing(listing_rows.select("file_name", "scrap_date", "job_url")).select("advert_key", "snapshot_date").distinct()
    order = Window.partitionBy("advert_key").orderBy("snapshot_date")
    seen = listed.withColumns({"first": F.lag("snapshot_date").over(order).isNull(), "again": F.lead("snapshot_date").over(order)})
    seen = seen.join(F.broadcast(following), "snapshot_date")
    came = seen.select("snapshot_date", F.lit(1).alias("n_adverts"), F.col("first").cast("int").alias("n_new"), F.lit(0).alias("n_gone"))
    gone = seen.where(F.col("next_day").isNotNull() & ~F.col("next_day").eqNullSafe(F.col("again")))
    gone = gone.select(F.col("next_day").alias("snapshot_date"), F.lit(0).alias("n_adverts"), F.lit(0).alias("n_new"), F.lit(1).alias("n_gone"))
    return came.union(gone).groupBy("snapshot_date").agg(*[F.sum(c).alias(c) for c in ("n_adverts", "n_new", "n_gone")])


def daily_snapshot_audit(listing_rows: DataFrame) -> DataFrame:
    """One row per listing day with all counts of ``row_counts`` and ``advert_counts``; none is NULL."""
    counts = ["n_adverts", "n_new", "n_gone"]
    joined = row_counts(listing_rows).join(advert_counts(listing_rows), "snapshot_date", "left")
    return joined.fillna(0, counts)


_LOW, _HIGH = salary_bounds_sql("salary", "tk")
DAILY_SNAPSHOT_AUDIT_SQL = "WITH " + KEYED_LISTING_SQL + r""",
r AS (SELECT *, """ + salary_tokens_sql("salary") + r""" AS tk,
        coalesce(try_strptime(nullif(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})', 1), ''), '%Y-%m-%d')::DATE, scrap_date) AS d FROM listing_rows),
o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY d, seq) AS rn FROM r) WHERE rn = 1),
c AS (
  SELECT d, count(*) AS n_rows, count(*) FILTER (job_url IS NULL OR job_url = '-') AS n_without_link,
    count(*) FILTER (""" + closing_date_sql("closing_date") + r""" IS NULL) AS n_bad_closing, count(*) FILTER ((""" + _LOW + r""") IS NULL) AS n_without_pay,
    count(*) FILTER (scrap_date IS DISTINCT FROM d) AS n_misdated, max(page_number) - count(DISTINCT page_number) AS pages_missing
  FROM o GROUP BY d),
days AS (SELECT d, lag(d) OVER (ORDER BY d) AS before FROM c),
k AS (SELECT DISTINCT snapshot_date AS d, advert_key FROM keyed)
SELECT c.d AS snapshot_date, c.n_rows, (SELECT count(*) FROM r WHERE r.d = c.d) - c.n_rows AS n_copies, c.n_without_link, c.n_bad_closing, c.n_without_pay,
  c.n_misdated, c.pages_missing, (SELECT count(*) FROM k WHERE k.d = c.d) AS n_adverts,
  (SELECT count(*) FROM (SELECT advert_key, min(d) AS f FROM k GROUP BY 1) x WHERE x.f = c.d) AS n_new,
  (SELECT count(*) FROM k WHERE k.d = days.before AND NOT EXISTS (SELECT 1 FROM k n WHERE n.d = c.d AND n.advert_key = k.advert_key)) AS n_gone
FROM c JOIN days ON days.d = c.d
"""
