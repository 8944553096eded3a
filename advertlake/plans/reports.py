"""Published reports: the classified open-adverts report and CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advertlake.operators import classify
from advertlake.sources.sinks import export_csv, read_csv_report

# Columns of the classified report, in publication order.
CATEGORISED_COLUMNS = [
    "short_job_link", "job_code", "role", "salary", "closing_date", "scrap_date", "active_inactive",
    "salary_range_start", "salary_range_end", "job_summary", "job_description", "employer_name", "employer_address",
    "employer_post_code", "employer_website", "contact_person_position", "contact_person_name",
    "contact_person_email", "contact_person_number", *classify.REPORT_TAG_COLUMNS, "final_tag",
    "major_specialisation", "specialisation",
]
EXPORT_COLUMNS = ["short_job_link", "role", "salary", "closing_date", "days_to_close", "employer_name"]


def categorised_report(active: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Open adverts with profession flags, final profession and speciality: 29 columns."""
    return classify.categorise(active, taxonomy).select(*CATEGORISED_COLUMNS)


def export_report(spark: SparkSession, report: DataFrame, path: str) -> DataFrame:
    """Write ``report`` as one CSV file with placeholders and return it read back as a table."""
    export_csv(report, path)
    return read_csv_report(spark, path, report.schema)


def export_active_jobs(spark: SparkSession, active: DataFrame, path: str) -> DataFrame:
    """Publish the open adverts as a CSV report; the read-back has NULLs where the file has placeholders."""
    return export_report(spark, active, path).select(*EXPORT_COLUMNS)


def nulls_for_placeholders(df: DataFrame, placeholder: str = "-") -> DataFrame:
    """Text columns with the placeholder turned into NULL, as a CSV round trip gives them."""
    cols = [
        F.nullif(F.col(f.name), F.lit(placeholder)).alias(f.name) if f.dataType.typeName() == "string" else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)
