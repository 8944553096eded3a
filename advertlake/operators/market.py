"""What the market asks and pays: pay by band and week, vacancies by area, requirements, phrases no keyword covers.

Each starts from one row per advert; titles are classified once each, and
groups are counted before they are ranked, so that a frequent value costs one
row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from advertlake.functions import dates, pay
from advertlake.operators import classify, lifecycle, novelty, state
from advertlake.operators import taxonomy as tx
from advertlake.operators.sql_fragments import salary_bounds_sql, salary_tokens_sql

LONGEST_PHRASE = 3
CLOSING_SOON_DAYS = 7
REQUIREMENT_KINDS = {
    "essential": ("qualification_essentials", "experience_essentials", "additional_criteria_essentials"),
    "desirable": ("qualification_desirable", "experience_desirable", "additional_criteria_desirable"),
}


def yearly_midpoint(salary: str) -> Column:
    """Mean of both bounds of a yearly salary text, else NULL."""
    bounds = pay.salary_range(salary)
    return F.when(F.col(salary).contains(" a year"), (bounds["start"] + bounds["end"]) / 2)


def first_bands(detail_rows: DataFrame) -> DataFrame:
    """The first band that any page of an advert named, by day, then first-seen feed, then row."""
    rows = state.detail_with_link(detail_rows.select("seq", "feed", "scraped_date", "job_url_hit", "job_url", "band"))
    place = F.struct("scraped_date", F.when(F.col("feed") == "first_seen", 0).otherwise(1), "seq")
    return rows.where(F.col("band").isNotNull()).groupBy("short_job_link").agg(F.min_by("band", place).alias("band"))


def band_pay_spread(listing_rows: DataFrame, detail_rows: DataFrame) -> DataFrame:
    """Per pay band and week of first listing: quartiles of advertised yearly pay, against the band's usual range.

    Quartiles interpolate linearly. A week is off the usual range when its
    median lies outside the quartiles of all weeks.
    """
    new = novelty.new_jobs(listing_rows.select("seq", "file_name", "scrap_date", "job_url", "salary"))
    new = new.select("short_job_link", "snapshot_date", yearly_midpoint("salary").alias("midpoint")).where("midpoint is not null")
    banded = new.join(first_bands(detail_rows), "short_job_link").withColumn("pay_band", pay.band_grade("band")["pay_band"])
    monday = F.date_sub("snapshot_date", F.weekday("snapshot_date")).alias("week_start")
    counts = banded.where("pay_band is not null").groupBy("pay_band", monday, "midpoint").agg(F.count("*").alias("n"))

    def quartile(part: float) -> Column:
        return F.percentile("midpoint", part, F.col("n"))

    weekly = counts.groupBy("pay_band", "week_start").agg(
        F.sum("n").alias("n_adverts"), F.min("midpoint").alias("lowest"), quartile(0.25).alias("lower_quartile"), quartile(0.5).alias("median"),
        quartile(0.75).alias("upper_quartile"), F.max("midpoint").alias("highest"),
    )
    usual = counts.groupBy("pay_band").agg(quartile(0.25).alias("usual_low"), quartile(0.75).alias("usual_high"))
    off = (F.col("median") < F.col("usual_low")) | (F.col("median") > F.col("usual_high"))
    return weekly.join(usual, "pay_band").withColumn("off_usual", off)


def vacancies_by_area(active: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Open adverts per postcode area and profession, with employers, adverts closing soon and median yearly pay."""
    area = F.nullif(F.regexp_extract(F.upper(dates.trim_ws("employer_post_code")), "^[A-Z]+", 0), F.lit(""))
    adverts = active.select("role", "salary", "employer_name", "days_to_close", area.alias("postcode_area"))
    classified = classify.with_classes(adverts, adverts, taxonomy).withColumn("midpoint", yearly_midpoint("salary"))
    return classified.groupBy("postcode_area", F.col("final_tag").alias("profession")).agg(
        F.count("*").alias("n_open"), F.count_distinct("employer_name").alias("n_employers"),
        F.count_if(F.col("days_to_close") <= CLOSING_SOON_DAYS).alias("n_closing_soon"), F.percentile("midpoint", 0.5).alias("median_yearly_pay"),
    )


def requirements_by_profession(detail_rows: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Every person-specification requirement per profession, with the adverts that call it essential or desirable.

    Requirements are the items of the lists, compared without letter case and
    spacing; an advert counts once for each kind.
    """
    columns = [c for kind in REQUIREMENT_KINDS.values() for c in kind]
    latest = state.latest_detail(detail_rows.select("seq", "feed", "scraped_date", "job_url_hit", "job_url", "job_title", *columns))

    def items(column: str) -> Column:
        spaced = F.regexp_replace(F.coalesce(column, F.lit("")), r"(?U)\s+", " ")
        cleaned = F.transform(F.split(spaced, r"\. "), lambda x: F.lower(F.regexp_replace(x, r"^[. ]+|[. ]+$", "")))
        return F.filter(cleaned, lambda x: ~x.isin("", "-"))

    named = {kind: F.array_distinct(F.concat(*map(items, own))) for kind, own in REQUIREMENT_KINDS.items()}
    adverts = latest.select(F.col("job_title").alias("role"), *[c.alias(kind) for kind, c in named.items()])
    adverts = adverts.where((F.size("essential") > 0) | (F.size("desirable") > 0))
    titles = latest.select(F.col("job_title").alias("role"))
    adverts = classify.with_classes(adverts, titles, taxonomy).select(F.col("final_tag").alias("profession"), *named)

    def marked(kind: str) -> Column:
        return F.transform(kind, lambda x: F.struct(x.alias("requirement"), F.lit(kind).alias("kind")))

    each = adverts.select("profession", F.explode(F.concat(*map(marked, named))).alias("of"))
    counts = each.groupBy("profession", "of.requirement").agg(*[F.count_if(F.col("of.kind") == kind).alias(f"n_{kind}") for kind in named])
    total = adverts.groupBy(F.col("profession").alias("_of")).agg(F.count("*").alias("n_adverts"))
    return counts.join(F.broadcast(total), F.col("profession").eqNullSafe(F.col("_of"))).drop("_of")


def phrases(title_norm: str) -> Column:
    """The distinct phrases of one to three words of a title; marks end a phrase."""
    found, word = tx.tokens(title_norm), r"^[\p{L}\p{N}]"

    def of_length(n: int) -> Column:
        parts = F.transform(found, lambda x, i: F.slice(found, i + 1, n))
        whole = F.filter(parts, lambda p: (F.size(p) == n) & F.forall(p, lambda w: w.rlike(word)))
        return F.transform(whole, lambda p: F.array_join(p, " "))

    return F.array_distinct(F.concat(*map(of_length, range(1, LONGEST_PHRASE + 1))))


def unclassified_title_phrases(listing_rows: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Phrases in titles that no profession claims, with the unclassified and classified adverts that hold them.

    Adverts are counted per title first, and each title's phrases are found once.
    """
    new = novelty.new_jobs(listing_rows.select("seq", "file_name", "scrap_date", "job_url", "role")).where("role is not null")
    titles = new.groupBy("role").agg(F.count("*").alias("n"))
    classified = classify.classify_titles(listing_rows, taxonomy).select("role", "title_norm", F.col("final_tag").isNull().alias("open"))
    each = titles.join(classified, "role").select("n", "open", F.explode(phrases("title_norm")).alias("phrase"))
    counted = each.groupBy("phrase").agg(
        F.sum(F.when(F.col("open"), F.col("n")).otherwise(0)).alias("n_unclassified"), F.sum(F.when(F.col("open"), 0).otherwise(F.col("n"))).alias("n_classified")
    )
    n_tokens = F.size(F.split("phrase", " ")).alias("n_tokens")
    return counted.where("n_unclassified > 0").select("phrase", n_tokens, "n_unclassified", "n_classified")


_ITEMS_SQL = (
    "list_filter(list_transform(string_split(regexp_replace(coalesce({c}, ''), '[\\s\u00a0]+', ' ', 'g'), '. '), "
    "lambda x: lower(regexp_replace(x, '^[. ]+|[. ]+$', '', 'g'))), lambda x: x NOT IN ('', '-'))"
)


def _midpoint_sql(rows: str) -> str:
    """DuckDB rows of ``rows`` with ``midpoint``, the mean of both bounds of a yearly salary."""
    low, high = salary_bounds_sql("salary", "tk")
    return f"(SELECT *, CASE WHEN salary LIKE '% a year%' THEN (({low}) + ({high})) / 2 END AS midpoint FROM (SELECT *, {salary_tokens_sql('salary')} AS tk FROM {rows}))"


BAND_PAY_SPREAD_SQL = novelty._FIRST_SQL + r""",
b AS (
  SELECT split_part(coalesce(job_url_hit, job_url), '?', 1) AS short_job_link,
    arg_min(band, (scraped_date, CASE feed WHEN 'first_seen' THEN 0 ELSE 1 END, seq)) AS band
  FROM detail_rows WHERE band IS NOT NULL AND coalesce(job_url_hit, job_url) IS NOT NULL GROUP BY 1),
a AS (SELECT b.band AS pay_band, date_trunc('week', snapshot_date)::DATE AS week_start, midpoint
      FROM """ + _midpoint_sql("first") + r""" f JOIN b USING (short_job_link) WHERE midpoint IS NOT NULL AND b.band LIKE 'B%'),
u AS (SELECT pay_band, quantile_cont(midpoint, 0.25) AS usual_low, quantile_cont(midpoint, 0.75) AS usual_high FROM a GROUP BY 1),
w AS (SELECT pay_band, week_start, count(*) AS n_adverts, min(midpoint) AS lowest, quantile_cont(midpoint, 0.25) AS lower_quartile,
        quantile_cont(midpoint, 0.5) AS median, quantile_cont(midpoint, 0.75) AS upper_quartile, max(midpoint) AS highest FROM a GROUP BY 1, 2)
SELECT w.*, u.usual_low, u.usual_high, w.median < u.usual_low OR w.median > u.usual_high AS off_usual FROM w JOIN u USING (pay_band)
"""

VACANCIES_BY_AREA_SQL = lifecycle._TAGS_SQL + "active AS (" + state.ACTIVE_JOBS_SQL + r""")
SELECT nullif(regexp_extract(upper(trim(employer_post_code)), '^[A-Z]+'), '') AS postcode_area, tags.final_tag AS profession, count(*) AS n_open,
  count(DISTINCT employer_name) AS n_employers, count(*) FILTER (days_to_close <= 7) AS n_closing_soon, quantile_cont(midpoint, 0.5) AS median_yearly_pay
FROM """ + _midpoint_sql("active") + r""" a LEFT JOIN tags USING (role) GROUP BY 1, 2
"""

UNCLASSIFIED_TITLE_PHRASES_SQL = lifecycle._TAGS_SQL + novelty._FIRST_SQL.removeprefix("WITH ") + r""",
w AS (SELECT tt.role, tt.t, tags.final_tag IS NULL AS open FROM tt JOIN tags USING (role)),
p AS (
  SELECT DISTINCT role, open, n_tokens, array_to_string(t[i:i + n_tokens - 1], ' ') AS phrase
  FROM w, unnest(range(1, len(t) + 1)) AS a(i), unnest([1, 2, 3]) AS b(n_tokens)
  WHERE i + n_tokens - 1 <= len(t) AND len(list_filter(t[i:i + n_tokens - 1], lambda x: NOT regexp_matches(x, '^[\p{L}\p{N}]'))) = 0)
SELECT phrase, n_tokens, count(*) FILTER (open) AS n_unclassified, count(*) FILTER (NOT open) AS n_classified
FROM first JOIN p USING (role) GROUP BY phrase, n_tokens HAVING count(*) FILTER (open) > 0
"""

_NAMED_SQL = ", ".join(
    "list_distinct(" + " || ".join(_ITEMS_SQL.format(c=c) for c in own) + f") AS {kind}" for kind, own in REQUIREMENT_KINDS.items()
)
# Titles of detail rows are classified here, so they stand in for those of the listing.
REQUIREMENTS_BY_PROFESSION_SQL = lifecycle._TAGS_SQL.replace("FROM listing_rows", "FROM (SELECT job_title AS role FROM detail_rows)") + r"""
d AS (SELECT *, row_number() OVER (PARTITION BY split_part(coalesce(job_url_hit, job_url), '?', 1)
        ORDER BY scraped_date DESC, CASE feed WHEN 'first_seen' THEN 0 ELSE 1 END, seq DESC) AS rn
      FROM detail_rows WHERE coalesce(job_url_hit, job_url) IS NOT NULL),
a AS (SELECT job_title AS role, """ + _NAMED_SQL + r""" FROM d WHERE rn = 1),
p AS (SELECT tags.final_tag AS profession, essential, desirable FROM a LEFT JOIN tags USING (role) WHERE len(essential) + len(desirable) > 0),
e AS (SELECT profession, unnest(essential) AS requirement, 1 AS e, 0 AS d FROM p UNION ALL SELECT profession, unnest(desirable), 0, 1 FROM p)
SELECT e.profession, requirement, sum(e)::BIGINT AS n_essential, sum(d)::BIGINT AS n_desirable,
  (SELECT count(*) FROM p WHERE p.profession IS NOT DISTINCT FROM e.profession) AS n_adverts
FROM e GROUP BY e.profession, requirement
"""
