"""The listing and detail masters rebuilt from folders of saved daily CSV files.

The files of a folder may have different columns: older listing files carry a
search keyword, older refresh files another URL column, and dates come with or
without a time.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from advertlake.functions import dates
from advertlake.plans import masters
from advertlake.sources import scans

LISTING_TYPES = {
    "seq": "bigint", "file_name": "string", "scrap_date": "date", "role": "string", "job_url": "string", "compass": "string",
    "salary": "string", "closing_date": "string", "employment_type": "string", "working_pattern": "string", "page_number": "int",
    "url_hit": "string", "keyword": "string",
}
DETAIL_TYPES = {
    "seq": "bigint", "file_name": "string", "feed": "string", "scraped_date": "date", "job_url_hit": "string",
    "job_url": "string", "job_title": "string", "job_reference_number": "string", "band": "string", "employer_name": "string",
    "job_description": "string",
}
MASTER_COLUMNS = [
    "master", "seq", "snapshot_date", "job_url_hit", "short_job_link", "title", "salary", "closing_date", "job_description",
    "job_reference_number",
]


def typed(rows: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Text columns read as the declared types; a column that no file has is NULL, and bad values are NULL."""

    def read(name: str, kind: str) -> Column:
        if name not in rows.columns:
            return F.lit(None).cast(kind)
        return dates.parse_iso_date(name) if kind == "date" else F.col(name).try_cast(kind)

    return rows.select(*[read(name, kind).alias(name) for name, kind in columns.items()])


def masters_from_csv(spark: SparkSession, listing_folder: str, detail_folder: str, out_dir: str) -> DataFrame:
    """Rebuild both masters from CSV files, replacing the ones in ``out_dir``, and return their rows together.

    Rules and keys are those of ``masters.listing_master`` and
    ``masters.detail_master``; the stored masters are ``listing`` and ``details``.
    """
    listing = masters.listing_master(typed(scans.scan_csv_folder(spark, listing_folder), LISTING_TYPES))
    details = masters.detail_master(typed(scans.scan_csv_folder(spark, detail_folder), DETAIL_TYPES))
    listing = masters.write_and_read(spark, listing, f"{out_dir}/listing", ["snapshot_date"], arranged=True)
    details = masters.write_and_read(spark, details, f"{out_dir}/details", ["scraped_date", "feed"], arranged=True)
    details = details.withColumns({"master": F.lit("detail"), "snapshot_date": F.col("scraped_date"), "title": F.col("job_title")})
    both = listing.withColumns({"master": F.lit("listing"), "title": F.col("role")}).unionByName(details, allowMissingColumns=True)
    return both.select(*MASTER_COLUMNS)
