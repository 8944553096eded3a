"""Posts advertised again: a new advert of the same employer and title soon after an earlier one ended.

An advert looks for the latest end among earlier ones, so no pairs of adverts
are formed: ends are reduced to one per employer, title and day, and a running
maximum over days carries the latest one to every later listing day. A post
that is advertised thousands of times costs one row a day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from advertlake.functions import dates
from advertlake.functions.text import normalise_title
from advertlake.operators import classify, lifecycle
from advertlake.operators.keys import KEYED_LISTING_SQL, keyed_listing
from advertlake.operators.sql_fragments import closing_date_sql

MOST_DAYS = 28


def employer_of(compass: Column | str) -> Column:
    """The text before the last `` - `` of an employer line, all of it without one, trimmed."""
    c = F.col(compass) if isinstance(compass, str) else compass
    return dates.trim_ws(F.when(c.contains(" - "), F.regexp_extract(c, r"(?s)^(.*) - ", 1)).otherwise(c))


def advert_ends(listing_rows: DataFrame) -> DataFrame:
    """Each advert key with first title, employer and day, and the day on which it ended.

    An advert ends on its last listing day, or on the closing date of its last
    row if that is readable and earlier.
    """
    keyed = keyed_listing(listing_rows.select("seq", "file_name", "scrap_date", "job_url", "role", "compass", "closing_date"))
    place = F.struct("snapshot_date", "seq")
    adverts = keyed.groupBy("advert_key").agg(
        F.min_by(F.struct("role", "compass"), place).alias("first"), F.max_by(F.struct("closing_date"), place).alias("last"),
        F.min("snapshot_date").alias("listed_on"), F.max("snapshot_date").alias("last_day"),
    )
    return adverts.select(
        "advert_key", F.col("first.role").alias("role"), normalise_title("first.role").alias("title_norm"),
        employer_of("first.compass").alias("employer"), "listed_on",
        F.least("last_day", dates.parse_display_date("last.closing_date")).alias("ended_on"),
    )


def readvertised_posts(listing_rows: DataFrame, taxonomy: DataFrame, most_days: int = MOST_DAYS) -> DataFrame:
    """Adverts listed 1 to ``most_days`` days after an earlier one of the same employer and title ended.

    Of several earlier adverts the one with the latest end counts, then the
    greatest key. Empty employers and titles match nothing.
    """
    adverts = advert_ends(listing_rows).where((F.col("employer") != "") & (F.col("title_norm") != ""))
    post = ["employer", "title_norm"]
    # An earlier advert was listed before the later one, even where its closing date had passed by then.
    seen_from = F.date_add(F.greatest("ended_on", "listed_on"), 1).alias("day")
    ended = adverts.groupBy(*post, seen_from).agg(F.max(F.struct("ended_on", "advert_key")).alias("earlier"))
    asked = adverts.select(*post, F.col("listed_on").alias("day")).distinct()
    days = ended.unionByName(asked, allowMissingColumns=True).groupBy(*post, "day").agg(F.max("earlier").alias("earlier"))
    latest = days.withColumn("earlier", F.max("earlier").over(Window.partitionBy(*post).orderBy("day")))
    between = F.datediff("listed_on", "earlier.ended_on")
    found = adverts.join(latest.withColumnRenamed("day", "listed_on"), [*post, "listed_on"]).where(between <= most_days)
    found = found.select(
        "advert_key", F.col("earlier.advert_key").alias("earlier_advert_key"), *post, "role", "listed_on",
        F.col("earlier.ended_on").alias("earlier_ended_on"), between.alias("days_between"),
    )
    return classify.with_classes(found, listing_rows, taxonomy).select(
        "advert_key", "earlier_advert_key", *post, F.col("final_tag").alias("profession"), "listed_on", "earlier_ended_on", "days_between"
    )


def readvertised_by_profession(listing_rows: DataFrame, taxonomy: DataFrame, readvertised: DataFrame) -> DataFrame:
    """Per profession: adverts, those listed again, and their share."""
    adverts = classify.with_classes(advert_ends(listing_rows).select("advert_key", "role"), listing_rows, taxonomy)
    every = adverts.groupBy(F.col("final_tag").alias("profession")).agg(F.count("*").alias("n_adverts"))
    again = readvertised.groupBy(F.col("profession").alias("_of")).agg(F.count("*").alias("n_again"))
    n_again = F.coalesce("n_again", F.lit(0))
    joined = every.join(again, F.col("profession").eqNullSafe(F.col("_of")), "left")
    return joined.select("profession", "n_adverts", n_again.alias("n_readvertised"), (n_again / F.col("n_adverts")).alias("share"))


READVERTISED_POSTS_SQL = lifecycle._TAGS_SQL + KEYED_LISTING_SQL + r""",
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY advert_key ORDER BY snapshot_date, seq) AS rn FROM keyed) WHERE rn = 1),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY advert_key ORDER BY snapshot_date DESC, seq DESC) AS rn FROM keyed) WHERE rn = 1),
a AS (
  SELECT f.advert_key, f.role, t.title_norm, f.snapshot_date AS listed_on,
    trim(CASE WHEN f.compass LIKE '% - %' THEN regexp_extract(f.compass, '(?s)^(.*) - ', 1) ELSE f.compass END) AS employer,
    least(l.snapshot_date, """ + closing_date_sql("l.closing_date") + r""") AS ended_on
  FROM f JOIN l USING (advert_key) JOIN titles t ON t.role = f.role),
p AS (
  SELECT a.*, e.advert_key AS earlier_advert_key, e.ended_on AS earlier_ended_on,
    row_number() OVER (PARTITION BY a.advert_key ORDER BY e.ended_on DESC, e.advert_key DESC) AS rn
  FROM a JOIN a e ON a.employer = e.employer AND a.title_norm = e.title_norm AND e.listed_on < a.listed_on
    AND date_diff('day', e.ended_on, a.listed_on) BETWEEN 1 AND 28
  WHERE a.employer <> '' AND a.title_norm <> '')
SELECT p.advert_key, p.earlier_advert_key, p.employer, p.title_norm, tags.final_tag AS profession, p.listed_on, p.earlier_ended_on,
  date_diff('day', p.earlier_ended_on, p.listed_on)::INTEGER AS days_between
FROM p LEFT JOIN tags USING (role) WHERE p.rn = 1
"""
