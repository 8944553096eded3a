"""Per-value clean-ups applied to distinct texts or to every row.

Distinct values are computed with a map-side-combined aggregate before any
parsing, so each text is parsed once however often it repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advertlake.functions import dates, markup, pay, text
from advertlake.operators.sql_fragments import markup_text_sql, salary_bounds_sql, salary_tokens_sql

PARSE_CLOSING_DATES_SQL = r"""
SELECT closing_date,
  coalesce(try_strptime(regexp_replace(closing_date, '^\s+|\s+$', '', 'g'), '%d %B %Y'),
           try_strptime(regexp_replace(closing_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d'))::DATE AS closing_day
FROM (SELECT DISTINCT closing_date FROM listing_rows WHERE closing_date IS NOT NULL)
"""

BAND_GRADE_SQL = r"""
SELECT band, CASE WHEN starts_with(band, 'B') THEN band END AS pay_band,
  CASE WHEN NOT starts_with(band, 'B') THEN band END AS grade
FROM (SELECT DISTINCT band FROM detail_rows WHERE band IS NOT NULL)
"""

NORMALISE_TITLE_SQL = r"""
SELECT role, regexp_replace(lower(replace(replace(regexp_replace(role, '([-/,–])', ' \1 ', 'g'), '*', ' '), '''', '')),
                            '^\s+|\s+$', '', 'g') AS title_norm
FROM (SELECT DISTINCT role FROM listing_rows WHERE role IS NOT NULL)
"""

FLATTEN_DESCRIPTION_SQL = r"""
SELECT DISTINCT seq, regexp_replace(regexp_replace(
    regexp_replace(regexp_replace(job_description, '^Job description[\s\x{a0}]*', ''), '^Job responsibilities[\s\x{a0}]*', ''),
    '[\s\x{a0}]+', ' ', 'g'), '^\s+|\s+$', '', 'g') AS job_description
FROM detail_rows
"""


def salary_ranges(listing_rows: DataFrame) -> DataFrame:
    """Numeric lower and upper bound of every distinct salary text."""
    salaries = listing_rows.select("salary").where(F.col("salary").isNotNull()).distinct()
    sal = pay.salary_range("salary")
    return salaries.select("salary", sal["start"].alias("salary_range_start"), sal["end"].alias("salary_range_end"))


def closing_dates(listing_rows: DataFrame) -> DataFrame:
    """Every distinct closing-date text parsed to a date; failures are NULL."""
    texts = listing_rows.select("closing_date").where(F.col("closing_date").isNotNull()).distinct()
    return texts.select("closing_date", dates.parse_display_date("closing_date").alias("closing_day"))


def band_grades(detail_rows: DataFrame) -> DataFrame:
    """Every distinct band text split into a pay band or a grade."""
    bands = detail_rows.select("band").where(F.col("band").isNotNull()).distinct()
    bg = pay.band_grade("band")
    return bands.select("band", bg["pay_band"].alias("pay_band"), bg["grade"].alias("grade"))


def normalised_titles(listing_rows: DataFrame) -> DataFrame:
    """Every distinct title with its form for keyword matching."""
    roles = listing_rows.select("role").where(F.col("role").isNotNull()).distinct()
    return roles.select("role", text.normalise_title("role").alias("title_norm"))


def flattened_descriptions(detail_rows: DataFrame) -> DataFrame:
    """Descriptions on one line without their section headings, one row per ``seq``."""
    rows = detail_rows.select("seq", text.flatten_description("job_description").alias("job_description"))
    return rows.dropDuplicates(["seq"])


def clean_references(detail_rows: DataFrame) -> DataFrame:
    """Reference numbers with markup reduced to their text, one row per ``seq``.

    Only values containing ``<`` reach Python; the rest stay in the JVM.
    """
    rows = detail_rows.select("seq", "job_reference_number").dropDuplicates(["seq"])
    return rows.select("seq", markup.strip_markup("job_reference_number").alias("job_reference_number"))


def _salary_sql() -> str:
    lo, hi = salary_bounds_sql("salary", "tk")
    return (
        f"SELECT salary, {lo} AS salary_range_start, {hi} AS salary_range_end FROM "
        f"(SELECT salary, {salary_tokens_sql('salary')} AS tk FROM "
        "(SELECT DISTINCT salary FROM listing_rows WHERE salary IS NOT NULL))"
    )


SALARY_RANGE_SQL = _salary_sql()


STRIP_MARKUP_SQL = (
    "SELECT DISTINCT seq, " + markup_text_sql("job_reference_number") + " AS job_reference_number FROM detail_rows"
)
