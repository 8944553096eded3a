"""CSV reports; stored tables are written by ``versions``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType


def export_csv(df: DataFrame, path: str, placeholder: str = "-") -> None:
    """Write one CSV report with a header: missing text as ``placeholder``, missing numbers and dates empty.

    Dates are ISO ``yyyy-MM-dd``; fields are quoted with ``"`` when needed;
    text keeps its outer spaces (the writer would trim them by default).
    The report is a single file, written by one task that does nothing else: it is meant for a
    bounded table such as the open adverts, not for history.
    """
    cols = [
        F.coalesce(F.col(f.name), F.lit(placeholder)).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in df.schema.fields
    ]
    (
        df.select(*cols)
        .repartition(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("dateFormat", "yyyy-MM-dd")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv_report(spark: SparkSession, path: str, schema: StructType, placeholder: str = "-") -> DataFrame:
    """Read a CSV report back: placeholders and empty fields become NULL.

    ``multiLine`` keeps quoted fields that span lines in one record.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", placeholder)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )
