"""Scans of stored tables: CSV snapshot files, successful pages, files by name, the newest snapshot."""

from __future__ import annotations

import csv
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from advertlake.functions import dates

# File stems of the two detail feeds; names are <stem>_YYYY-MM-DD.csv.
DETAIL_FILE_STEMS = ("job_information_updated", "jd_page_for_new_job")



def scan_csv_table(
    spark: SparkSession, path: str | list[str], schema: StructType, with_position: bool = False, glob: str | None = None,
    line_end: str | None = None,
) -> DataFrame:
    """Read CSV snapshot files with a header row; quoted fields may span lines and quotes are doubled.

    With ``line_end``, only it ends a row, and line ends inside fields stay as
    they are; otherwise it is found out, and those inside fields are unified.

    The header must name the schema's columns in order: a file whose header
    differs fails the scan instead of having its columns silently swapped.
    ``glob`` keeps only files whose names match it, searching ``path``
    recursively. ``with_position`` adds ``file_name`` and ``row_pos``, which
    increases with the row's place in its file: a file whose fields may span
    lines is never split, so one task reads it from start to end.
    """
    reader = (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("enforceSchema", False)
    )
    if line_end:
        reader = reader.option("lineSep", line_end)
    if glob is not None:
        reader = reader.option("pathGlobFilter", glob).option("recursiveFileLookup", True)
    df = reader.csv(path)
    if with_position:
        df = df.select(
            "*", F.col("_metadata.file_name").alias("file_name"), F.monotonically_increasing_id().alias("row_pos")
        )
    return df


def union_snapshots(frames: Sequence[DataFrame]) -> DataFrame:
    """Union tables by column name; a column missing from a table is NULL in its rows."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def scan_snapshot_folder(
    spark: SparkSession, folder: str, layouts: Mapping[str, StructType], with_position: bool = False
) -> DataFrame:
    """Every CSV snapshot under ``folder``, with columns aligned by name across header layouts.

    ``layouts`` maps a file-name glob (such as the older layout's days) to
    that layout's schema; each layout is one scan of its files, and the
    scans are unioned by name. A file matched by the wrong layout fails the
    scan rather than being read with shifted columns.
    """
    frames = [scan_csv_table(spark, folder, schema, with_position, glob) for glob, schema in layouts.items()]
    return union_snapshots(frames)


def first_lines(spark: SparkSession, files: Sequence[str]) -> list[str | None]:
    """The text before the first line feed of each file, None if the file is empty; no file is read further.

    Files are opened through Hadoop, as Spark's own readers do, and may be
    compressed. Several are opened at a time, as remote folders answer slowly.
    """
    java, settings = spark._jvm, spark._jsc.hadoopConfiguration()
    hadoop = java.org.apache.hadoop
    codecs = hadoop.io.compress.CompressionCodecFactory(settings)

    def first_line(file: str) -> str | None:
        path = hadoop.fs.Path(java.java.net.URI(file))
        stream, codec, line = path.getFileSystem(settings).open(path), codecs.getCodec(path), hadoop.io.Text()
        try:
            length = hadoop.util.LineReader(codec.createInputStream(stream) if codec else stream, b"\n").readLine(line)
            return line.toString() if length else None
        finally:
            stream.close()

    with ThreadPoolExecutor(8) as pool:
        return list(pool.map(first_line, files))


def csv_layouts(spark: SparkSession, folder: str) -> dict[tuple[tuple[str, ...], str | None], list[str]]:
    """The CSV files under ``folder`` by the columns that their first line names and the line end, if it is a line feed.

    Files may be compressed with gzip (``.csv.gz``).
    """
    files = sorted(spark.read.option("pathGlobFilter", "*.{csv,csv.gz}").option("recursiveFileLookup", True).text(folder).inputFiles())
    found: dict[tuple[tuple[str, ...], str | None], list[str]] = {}
    for file, header in zip(files, first_lines(spark, files)):
        if header is not None:
            columns = next(csv.reader([header.removeprefix("\ufeff").rstrip("\r")]))
            found.setdefault((tuple(columns), None if header.endswith("\r") else "\n"), []).append(unquote(file))
    return found


def scan_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every CSV file under ``folder``, plain or gzipped, as text columns, whatever columns each file has, in any order.

    Files are grouped by header, each group is one scan, and the scans are
    united by column name. Empty fields are NULL; other text stays as it is.
    """
    frames = []
    for (columns, line_end), files in csv_layouts(spark, folder).items():
        rows = scan_csv_table(spark, files, StructType([StructField(c, StringType()) for c in columns]), line_end=line_end)
        frames.append(rows.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in columns]))
    if not frames:
        raise FileNotFoundError(f"no CSV files under {folder}")
    return union_snapshots(frames)


SCAN_RAW_PAGES_SQL = "SELECT fetch_id, url, kind, fetch_date, html FROM raw_pages WHERE status = 200"

SCAN_BY_FILE_NAME_SQL = r"""
SELECT seq, file_name, strptime(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})', 1), '%Y-%m-%d')::DATE AS file_date, feed
FROM detail_rows
WHERE regexp_matches(file_name, '^(job_information_updated|jd_page_for_new_job)_\d{4}-\d{2}-\d{2}\.csv$')
  AND try_strptime(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})', 1), '%Y-%m-%d') IS NOT NULL
"""

SNAPSHOT_DATE_FROM_PATH_SQL = r"""
SELECT seq, file_name, scrap_date, d AS snapshot_date, d IS DISTINCT FROM scrap_date AS date_differs FROM (
  SELECT *, coalesce(try_strptime(nullif(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})', 1), ''), '%Y-%m-%d')::DATE,
                     scrap_date) AS d
  FROM listing_rows)
"""

SCAN_LATEST_SNAPSHOT_SQL = r"""
SELECT seq, file_name, job_url, role FROM listing_rows
WHERE file_name = (SELECT max(file_name) FROM listing_rows)
"""


def scan_raw_pages(raw_pages: DataFrame, kind: str | None = None) -> DataFrame:
    """Fetched pages that succeeded (status 200); the input of every extraction job.

    The status and kind filters reach the Parquet reader as pushed filters.
    """
    pages = raw_pages.where(F.col("status") == 200)
    if kind is not None:
        pages = pages.where(F.col("kind") == kind)
    return pages.select("fetch_id", "url", "kind", "fetch_date", "html")


def file_name_pattern(stems: tuple[str, ...] = DETAIL_FILE_STEMS) -> str:
    """Regular expression of ``<stem>_YYYY-MM-DD.csv`` names, nothing else."""
    return r"^(" + "|".join(stems) + r")_\d{4}-\d{2}-\d{2}\.csv$"


def scan_by_file_name(rows: DataFrame, stems: tuple[str, ...] = DETAIL_FILE_STEMS) -> DataFrame:
    """Rows whose file is named exactly ``<stem>_YYYY-MM-DD.csv``, with the file date.

    Chunk-suffixed names and names with an impossible date are left out.
    """
    file_date = dates.date_in_name("file_name")
    kept = rows.where(F.col("file_name").rlike(file_name_pattern(stems)) & file_date.isNotNull())
    return kept.withColumn("file_date", file_date)


def snapshot_date_from_path(listing_rows: DataFrame) -> DataFrame:
    """Every listing row dated by its file name, flagging rows whose stored date differs."""
    d = dates.snapshot_date("file_name", "scrap_date")
    return listing_rows.select(
        "seq", "file_name", "scrap_date", d.alias("snapshot_date"),
        (~d.eqNullSafe(F.col("scrap_date"))).alias("date_differs"),
    )


def scan_latest_snapshot(rows: DataFrame, name_col: str = "file_name") -> DataFrame:
    """Rows of the newest snapshot file only: the greatest file name in binary order.

    The newest name is found first (a one-value aggregate); filtering on it
    as a literal lets Parquet skip every row group whose range of names
    excludes it, where a join would read all rows of all files.
    """
    newest = rows.agg(F.max(name_col)).first()[0]
    return rows.where(F.col(name_col) == F.lit(newest))
