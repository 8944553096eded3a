"""Erasing contact persons from detail rows whose adverts are no longer listed."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from advertlake.functions import dates
from advertlake.operators.keys import keyed_listing

CONTACT_COLUMNS = ["contact_person_name", "contact_person_email", "contact_person_number"]
TEXT_COLUMNS = ["job_summary", "main_duties_of_the_job", "about_us", "job_description"]
REMOVED = "[removed]"


def contact_pattern() -> Column:
    """A pattern of the row's contact values as whole words in any letter case, longer ones first; NULL without any."""
    values = F.array_distinct(F.array_compact(F.array(*[dates.trim_ws(c) for c in CONTACT_COLUMNS])))
    values = F.filter(values, lambda v: ~v.isin("", "-"))
    longest_first = F.array_sort(values, lambda a, b: F.length(b) - F.length(a))
    # Quoted, so that every character stands for itself.
    quoted = F.transform(longest_first, lambda v: F.concat(F.lit(r"\Q"), F.replace(v, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E")))
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join(quoted, "|"), F.lit(r")(?![\p{L}\p{N}])"))
    return F.when(F.size(values) > 0, pattern)


def _marked(rows: DataFrame, links: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rows with ``_listed``, true where ``links`` has their link, in ranges of ``partition_by`` and link.

    A marker for each listed link of a partition travels with the rows and
    heads its group, so their long texts are shuffled once for both the look-up
    and the write.
    """
    group = [*partition_by, "short_job_link"]
    marks = rows.select(*group).distinct().join(links, "short_job_link", "left_semi").withColumn("_mark", F.lit(True))
    both = rows.withColumn("_mark", F.lit(None).cast("boolean")).unionByName(marks, allowMissingColumns=True)
    marks_first = Window.partitionBy(*group).orderBy(F.col("_mark").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    both = both.repartitionByRange(*group).withColumn("_listed", F.first("_mark").over(marks_first))
    return both.where(F.col("_mark").isNull()).drop("_mark")


def erase_old_contacts(
    detail_master: DataFrame, listing_rows: DataFrame, keep_from: str | _dt.date, partition_by: Sequence[str] = ()
) -> DataFrame:
    """The detail master without contact persons of adverts that are not listed on ``keep_from`` or later.

    Their name, mail address and phone number become NULL, and where the texts
    of the same row hold one of them, ``[removed]`` stands instead. ``erased``
    marks these rows. Rows without a link are erased too. Applying it again
    changes nothing. The result can be written by the columns ``partition_by``
    without another shuffle.
    """
    listed = keyed_listing(listing_rows.select("file_name", "scrap_date", "job_url")).where(F.col("snapshot_date") >= dates.as_date(keep_from))
    rows = _marked(detail_master, listed.select("short_job_link").distinct(), partition_by)
    rows = rows.withColumn("erased", F.col("_listed").isNull()).withColumn("_pattern", contact_pattern())
    search = F.col("erased") & F.col("_pattern").isNotNull()
    texts = {c: F.when(search, F.regexp_replace(c, F.col("_pattern"), F.lit(REMOVED))).otherwise(F.col(c)) for c in TEXT_COLUMNS}
    contacts = {c: F.when(~F.col("erased"), F.col(c)) for c in CONTACT_COLUMNS}
    return rows.withColumns(texts | contacts).select(*detail_master.columns, "erased")
