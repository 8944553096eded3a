"""Advert lifetimes, employer hiring volume, weekly demand and salary changes by profession.

Everything starts from the keyed listing reduced to one row per (advert,
listing day): a top-1 that Spark limits per map partition before the
shuffle, so the promoted advert heading every result page ships one row per
partition, not all its cards. The per-advert steps after it are keyed on the
short link, the key that reduction already partitioned by. Listing days (one
row per calendar day) give each day its next crawl day and week.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from advertlake.functions import dates, pay
from advertlake.functions.dates import trim_ws
from advertlake.operators import classify
from advertlake.operators import taxonomy as tx
from advertlake.operators.dedup import listing_by_link_day
from advertlake.operators.keys import KEYED_LISTING_SQL
from advertlake.operators.sql_fragments import closing_date_sql, salary_bounds_sql, salary_tokens_sql

# How an advert's listing ended: still on the board on the newest listing day, gone once its
# closing date had come, or gone before its closing date (or without a readable one).
LISTED = "listed"
CLOSED = "closed"
WITHDRAWN = "withdrawn"

# Direction of a salary change, by the midpoint of its numeric range in the same pay unit.
UP = "up"
DOWN = "down"
OTHER = "other"


def employer_name(compass: Column | str) -> Column:
    """Employer of a card's ``Employer - Town`` line: the text before the last `` - ``; NULL for ``-``."""
    c = trim_ws(compass)
    name = F.when(c.contains(" - "), trim_ws(F.regexp_extract(c, r"^(.*) - ", 1))).otherwise(c)
    return F.when((c != F.lit("-")) & (c != F.lit("")), name)


def pay_unit(salary: Column | str) -> Column:
    """Words after the last number of a salary text (``a year``, ``an hour``); empty without a number."""
    return trim_ws(F.regexp_extract(salary if isinstance(salary, Column) else F.col(salary), r"[0-9]\s*([^0-9]*)$", 1))


def crawl_days(listing_rows: DataFrame) -> DataFrame:
    """Every listing day with the next listing day (NULL on the newest) and its week's Monday.

    One row per calendar day, so the global order is over days, not rows.
    """
    days = listing_rows.select(dates.snapshot_date("file_name", "scrap_date").alias("day")).distinct()
    monday = F.date_sub(F.col("day"), (F.dayofweek("day") + 5) % 7)
    return days.withColumns({"next_day": F.lead("day").over(Window.orderBy("day")), "week_start": monday})


def advert_spans(listing_rows: DataFrame) -> DataFrame:
    """One row per advert: first and last listing day, days listed, last title, employer and closing date,
    the first listing day it was missing from (``missing_from``) and how its listing ended (``outcome``).

    The title, employer line and closing date are those of the advert's first
    card on its last listing day; ``first_salary`` is the salary text of its
    first card on its first listing day.
    """
    cols = ["seq", "file_name", "scrap_date", "job_url", "role", "compass", "closing_date", "salary"]
    per_day = listing_by_link_day(listing_rows.select(*cols))
    last = F.max_by(F.struct("role", "compass", "closing_date"), "snapshot_date")
    spans = per_day.groupBy("short_job_link").agg(
        F.min("snapshot_date").alias("first_day"),
        F.max("snapshot_date").alias("last_day"),
        F.count(F.lit(1)).alias("days_listed"),
        last.alias("_last"),
        F.min_by(F.struct("salary"), "snapshot_date")["salary"].alias("first_salary"),
    )
    spans = spans.select(
        "short_job_link", F.col("_last.role").alias("role"), employer_name("_last.compass").alias("employer"),
        "first_day", "last_day", "days_listed", dates.parse_display_date("_last.closing_date").alias("closing_date"),
        "first_salary",
    )
    # One row per calendar day: bounded by the calendar, so broadcast without a counting job.
    nxt = crawl_days(listing_rows).select(F.col("day").alias("last_day"), F.col("next_day").alias("missing_from"))
    spans = spans.join(F.broadcast(nxt), "last_day", "left")
    outcome = (
        F.when(F.col("missing_from").isNull(), F.lit(LISTED))
        .when(F.col("closing_date") <= F.col("missing_from"), F.lit(CLOSED))
        .otherwise(F.lit(WITHDRAWN))
    )
    return spans.withColumn("outcome", outcome)


LIFETIME_COLUMNS = [
    "short_job_link", "role", "profession", "employer", "first_day", "last_day", "days_listed", "closing_date",
    "missing_from", "outcome",
]


def advert_lifetime(listing_rows: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """How long each advert stayed listed and how its listing ended, with its profession and employer.

    The profession is the title classifier's final tag for the advert's last
    title.
    """
    spans = advert_spans(listing_rows)
    classified = classify.with_classes(spans, listing_rows, taxonomy)
    return classified.withColumn("profession", F.col("final_tag")).select(*LIFETIME_COLUMNS)


def lifetime_by_profession(lifetime: DataFrame) -> DataFrame:
    """Per profession and employer: adverts, how their listings ended, and days listed so far."""
    outcome = F.col("outcome")
    return lifetime.groupBy("profession", "employer").agg(
        F.count(F.lit(1)).alias("adverts"),
        F.count_if(outcome == LISTED).alias("still_listed"),
        F.count_if(outcome == CLOSED).alias("closed"),
        F.count_if(outcome == WITHDRAWN).alias("withdrawn"),
        F.avg("days_listed").alias("mean_days_listed"),
        F.max("days_listed").alias("max_days_listed"),
    )


def employer_hiring_volume(listing_rows: DataFrame) -> DataFrame:
    """New adverts per employer and week (Monday start), and the share still listed on the week's last listing day.

    An advert is new in the week of its first listing day; it is open at the
    week's end when it was still listed on that week's last listing day.
    """
    spans = advert_spans(listing_rows)
    weeks = crawl_days(listing_rows).groupBy("week_start").agg(F.max("day").alias("week_last_day"))
    monday = F.date_sub(F.col("first_day"), (F.dayofweek("first_day") + 5) % 7)
    # One row per calendar week, bounded like the days it comes from.
    spans = spans.withColumn("week_start", monday).join(F.broadcast(weeks), "week_start", "left")
    is_open = F.col("last_day") >= F.col("week_last_day")
    out = spans.groupBy("employer", "week_start").agg(
        F.count(F.lit(1)).alias("new_adverts"), F.count_if(is_open).alias("open_at_week_end")
    )
    return out.withColumn("share_open", F.col("open_at_week_end") / F.col("new_adverts"))


def weekly_profession_demand(listing_rows: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """New adverts per profession, week (Monday start) and pay unit, with their advertised pay.

    An advert counts in the week of its first listing day, with the salary
    of its first card then. Pay is the midpoint of the salary range; adverts
    without a numeric salary form the group whose ``pay_unit`` is NULL, so
    every new advert is counted once. Hourly and yearly pay are kept apart.
    """
    spans = advert_spans(listing_rows)
    classified = classify.with_classes(spans, listing_rows, taxonomy)
    advertised = known_salary("first_salary")
    rng = pay.salary_range(advertised)
    mid = (rng["start"] + rng["end"]) / 2
    monday = F.date_sub(F.col("first_day"), (F.dayofweek("first_day") + 5) % 7)
    rows = classified.select(
        F.col("final_tag").alias("profession"), monday.alias("week_start"),
        F.when(mid.isNotNull(), pay_unit(advertised)).alias("pay_unit"), mid.alias("_mid"),
    )
    return rows.groupBy("profession", "week_start", "pay_unit").agg(
        F.count(F.lit(1)).alias("new_adverts"),
        F.avg("_mid").alias("mean_pay_midpoint"),
        F.min("_mid").alias("min_pay_midpoint"),
        F.max("_mid").alias("max_pay_midpoint"),
    )


def salary_direction(salary: Column, previous: Column) -> Column:
    """``up``/``down`` when the range midpoint moved within one pay unit, else ``other``."""
    now, before = pay.salary_range(salary), pay.salary_range(previous)
    mid_now = (now["start"] + now["end"]) / 2
    mid_before = (before["start"] + before["end"]) / 2
    same_unit = pay_unit(salary) == pay_unit(previous)
    return (
        F.when(same_unit & (mid_now > mid_before), F.lit(UP))
        .when(same_unit & (mid_now < mid_before), F.lit(DOWN))
        .otherwise(F.lit(OTHER))
    )


def known_salary(salary: Column | str) -> Column:
    """Salary text, NULL when missing (NULL, empty or the ``-`` placeholder)."""
    t = trim_ws(salary)
    return F.when((t != F.lit("-")) & (t != F.lit("")), F.col(salary) if isinstance(salary, str) else salary)


def salary_changes_by_profession(listing_rows: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Salary changes while listed, per profession and direction: changes and adverts with such a change.

    A change is a listing day with a known salary that differs from the
    advert's last known salary before that day; days without a salary (the
    ``-`` placeholder) are skipped rather than counted as changes to and from
    nothing. The profession is that of the advert's last title. Changes are
    gathered per advert in the window's own partitioning.
    """
    cols = ["seq", "file_name", "scrap_date", "job_url", "role", "salary"]
    per_day = listing_by_link_day(listing_rows.select(*cols)).withColumn("_known", known_salary("salary"))
    before = Window.partitionBy("short_job_link").orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, -1)
    marked = per_day.withColumn("_prev", F.last("_known", ignorenulls=True).over(before))
    changed = F.col("_known").isNotNull() & F.col("_prev").isNotNull() & (F.col("_known") != F.col("_prev"))
    direction = F.when(changed, salary_direction(F.col("_known"), F.col("_prev")))
    per_advert = marked.groupBy("short_job_link").agg(
        F.max_by(F.struct("role"), "snapshot_date")["role"].alias("role"),
        F.collect_list(direction).alias("directions"),
    )
    per_advert = per_advert.where(F.size("directions") > 0)
    classified = classify.with_classes(per_advert, listing_rows, taxonomy)
    events = classified.select(
        "short_job_link", F.col("final_tag").alias("profession"), F.explode("directions").alias("direction")
    )
    return events.groupBy("profession", "direction").agg(
        F.count(F.lit(1)).alias("changes"), F.count_distinct("short_job_link").alias("adverts")
    )


def closing_date_changes(listing_rows: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Closing dates moved while listed, per profession and employer of the advert's last card.

    A change is a listing day whose readable closing date differs from the
    last readable one before it; ``shift`` is the difference in days
    (positive: extended, negative: brought forward). Changes are summed per
    advert on the window's own partitioning, then per group: ``adverts``
    with at least one change, ``changes``, ``extensions``,
    ``brought_forward`` and the mean shift in days.
    """
    cols = ["seq", "file_name", "scrap_date", "job_url", "role", "compass", "closing_date"]
    per_day = listing_by_link_day(listing_rows.select(*cols)).withColumn(
        "_closing", dates.parse_display_date("closing_date")
    )
    before = Window.partitionBy("short_job_link").orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, -1)
    prev = F.last("_closing", ignorenulls=True).over(before)
    marked = per_day.withColumn("_prev", prev)
    moved = F.col("_closing").isNotNull() & F.col("_prev").isNotNull() & (F.col("_closing") != F.col("_prev"))
    shift = F.when(moved, F.datediff("_closing", "_prev"))
    per_advert = marked.groupBy("short_job_link").agg(
        F.max_by(F.struct("role", "compass"), "snapshot_date").alias("_last"),
        F.count(shift).alias("_changes"),
        F.count_if(shift > 0).alias("_extended"),
        F.count_if(shift < 0).alias("_forward"),
        F.sum(shift).alias("_shift_total"),
    )
    per_advert = per_advert.where(F.col("_changes") > 0).select(
        "short_job_link", F.col("_last.role").alias("role"), employer_name("_last.compass").alias("employer"),
        "_changes", "_extended", "_forward", "_shift_total",
    )
    classified = classify.with_classes(per_advert, listing_rows, taxonomy)
    return classified.groupBy(F.col("final_tag").alias("profession"), "employer").agg(
        F.count(F.lit(1)).alias("adverts"),
        F.sum("_changes").alias("changes"),
        F.sum("_extended").alias("extensions"),
        F.sum("_forward").alias("brought_forward"),
        (F.sum("_shift_total") / F.sum("_changes")).alias("mean_shift_days"),
    )


def _employer_sql(c: str) -> str:
    t = rf"regexp_replace({c}, '^\s+|\s+$', '', 'g')"
    inner = rf"regexp_replace(regexp_extract({t}, '^(.*) - ', 1), '^\s+|\s+$', '', 'g')"
    return f"(CASE WHEN {t} IN ('-', '') THEN NULL WHEN {t} LIKE '% - %' THEN {inner} ELSE {t} END)"


def _mid_sql(c: str) -> str:
    lo, hi = salary_bounds_sql(c, salary_tokens_sql(c))
    return f"(({lo}) + ({hi})) / 2"


def _unit_sql(c: str) -> str:
    return rf"regexp_replace(regexp_extract({c}, '[0-9]\s*([^0-9]*)$', 1), '^\s+|\s+$', '', 'g')"


_DAY_SQL = r"""coalesce(try_strptime(nullif(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})', 1), ''), '%Y-%m-%d')::DATE,
                     scrap_date)"""

_SPANS_SQL = KEYED_LISTING_SQL + r""",
per_day AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY short_job_link, snapshot_date ORDER BY seq) AS rn
                           FROM keyed) WHERE rn = 1),
days AS (SELECT day, lead(day) OVER (ORDER BY day) AS next_day,
           (day - ((dayofweek(day) + 6) % 7)::INTEGER) AS week_start
         FROM (SELECT DISTINCT """ + _DAY_SQL + r""" AS day FROM listing_rows)),
adv AS (
  SELECT short_job_link, min(snapshot_date) AS first_day, max(snapshot_date) AS last_day, count(*) AS days_listed,
    arg_max({'role': role, 'compass': compass, 'closing': closing_date}, snapshot_date) AS l,
    arg_min({'salary': salary}, snapshot_date).salary AS first_salary
  FROM per_day GROUP BY short_job_link),
spans AS (
  SELECT a.short_job_link, a.l.role AS role, """ + _employer_sql("a.l.compass") + r""" AS employer, a.first_day, a.last_day,
    a.days_listed, """ + closing_date_sql("a.l.closing") + r""" AS closing_date, a.first_salary, d.next_day AS missing_from
  FROM adv a LEFT JOIN days d ON d.day = a.last_day),
life AS (
  SELECT s.*, CASE WHEN missing_from IS NULL THEN 'listed' WHEN closing_date <= missing_from THEN 'closed'
                   ELSE 'withdrawn' END AS outcome
  FROM spans s)"""

_TAGS_SQL = "WITH " + tx._PREP_CTE + "," + tx.TITLES_SQL + classify._SQL_BODY + ","

ADVERT_LIFETIME_SQL = _TAGS_SQL + _SPANS_SQL + r"""
SELECT l.short_job_link, l.role, t.final_tag AS profession, l.employer, l.first_day, l.last_day, l.days_listed,
  l.closing_date, l.missing_from, l.outcome
FROM life l LEFT JOIN tags t USING (role)
"""

LIFETIME_BY_PROFESSION_SQL = _TAGS_SQL + _SPANS_SQL + r"""
SELECT t.final_tag AS profession, l.employer, count(*) AS adverts,
  count(*) FILTER (WHERE outcome = 'listed') AS still_listed, count(*) FILTER (WHERE outcome = 'closed') AS closed,
  count(*) FILTER (WHERE outcome = 'withdrawn') AS withdrawn, avg(days_listed) AS mean_days_listed,
  max(days_listed) AS max_days_listed
FROM life l LEFT JOIN tags t USING (role)
GROUP BY ALL
"""

EMPLOYER_HIRING_VOLUME_SQL = "WITH " + _SPANS_SQL + r""",
wk AS (SELECT week_start, max(day) AS week_last_day FROM days GROUP BY week_start)
SELECT l.employer, w.week_start, count(*) AS new_adverts,
  count(*) FILTER (WHERE l.last_day >= w.week_last_day) AS open_at_week_end,
  (count(*) FILTER (WHERE l.last_day >= w.week_last_day))::DOUBLE / count(*) AS share_open
FROM life l JOIN wk w ON w.week_start = l.first_day - ((dayofweek(l.first_day) + 6) % 7)::INTEGER
GROUP BY ALL
"""

SALARY_CHANGES_BY_PROFESSION_SQL = _TAGS_SQL + KEYED_LISTING_SQL + r""",
per_day AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY short_job_link, snapshot_date ORDER BY seq) AS rn
                           FROM keyed) WHERE rn = 1),
k AS (SELECT short_job_link, snapshot_date,
             CASE WHEN regexp_replace(salary, '^\s+|\s+$', '', 'g') NOT IN ('-', '') THEN salary END AS salary FROM per_day),
ev AS (SELECT short_job_link, salary,
         last_value(salary IGNORE NULLS) OVER (PARTITION BY short_job_link ORDER BY snapshot_date
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
       FROM k),
ch AS (
  SELECT short_job_link,
    CASE WHEN """ + _unit_sql("salary") + " = " + _unit_sql("prev") + " AND " + _mid_sql("salary") + " > " + _mid_sql("prev") + r""" THEN 'up'
         WHEN """ + _unit_sql("salary") + " = " + _unit_sql("prev") + " AND " + _mid_sql("salary") + " < " + _mid_sql("prev") + r""" THEN 'down'
         ELSE 'other' END AS direction
  FROM ev WHERE salary IS NOT NULL AND prev IS NOT NULL AND salary <> prev),
last_role AS (SELECT short_job_link, arg_max({'role': role}, snapshot_date).role AS role FROM per_day GROUP BY short_job_link)
SELECT t.final_tag AS profession, ch.direction, count(*) AS changes, count(DISTINCT ch.short_job_link) AS adverts
FROM ch JOIN last_role r USING (short_job_link) LEFT JOIN tags t USING (role)
GROUP BY ALL
"""

WEEKLY_PROFESSION_DEMAND_SQL = _TAGS_SQL + _SPANS_SQL + r""",
firsts AS (SELECT l.*, t.final_tag AS profession,
        CASE WHEN regexp_replace(first_salary, '^\s+|\s+$', '', 'g') NOT IN ('-', '') THEN first_salary END AS ks
      FROM life l LEFT JOIN tags t USING (role)),
priced AS (SELECT profession, first_day - ((dayofweek(first_day) + 6) % 7)::INTEGER AS week_start, ks,
        """ + _mid_sql("ks") + r""" AS mid FROM firsts)
SELECT profession, week_start, CASE WHEN mid IS NOT NULL THEN """ + _unit_sql("ks") + r""" END AS pay_unit,
  count(*) AS new_adverts, avg(mid) AS mean_pay_midpoint, min(mid) AS min_pay_midpoint, max(mid) AS max_pay_midpoint
FROM priced GROUP BY ALL
"""

CLOSING_DATE_CHANGES_SQL = _TAGS_SQL + KEYED_LISTING_SQL + r""",
per_day AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY short_job_link, snapshot_date ORDER BY seq) AS rn
                           FROM keyed) WHERE rn = 1),
cds AS (SELECT short_job_link, snapshot_date, """ + closing_date_sql("closing_date") + r""" AS cd FROM per_day),
prior AS (SELECT short_job_link, cd,
            last_value(cd IGNORE NULLS) OVER (PARTITION BY short_job_link ORDER BY snapshot_date
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
          FROM cds),
moves AS (SELECT short_job_link, (cd - prev)::BIGINT AS shift FROM prior WHERE cd IS NOT NULL AND prev IS NOT NULL AND cd <> prev),
per_advert AS (SELECT short_job_link, count(*) AS n, count(*) FILTER (WHERE shift > 0) AS ext,
                 count(*) FILTER (WHERE shift < 0) AS fwd, sum(shift) AS total
               FROM moves GROUP BY short_job_link),
last_card AS (SELECT short_job_link, arg_max({'role': role, 'compass': compass}, snapshot_date) AS l
              FROM per_day GROUP BY short_job_link)
SELECT t.final_tag AS profession, """ + _employer_sql("c.l.compass") + r""" AS employer, count(*) AS adverts,
  sum(a.n) AS changes, sum(a.ext) AS extensions, sum(a.fwd) AS brought_forward,
  sum(a.total)::DOUBLE / sum(a.n) AS mean_shift_days
FROM per_advert a JOIN last_card c USING (short_job_link) LEFT JOIN tags t ON t.role = c.l.role
GROUP BY ALL
"""
