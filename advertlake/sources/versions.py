"""Stored tables that are replaced, in whole or by day, without deleting or changing a file.

Every write puts its rows into a folder of its own and then adds an entry to
the table's log. Readers follow the log, so they see a table as it was before
a write or after it, never in between, and a write that is cut short leaves
nothing that a reader would find. A table has one writer at a time. Folders
that no entry in use names may be removed once no reader needs them.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# One entry for a whole table (without a day), or one for each day that a write replaced.
LOG = "number long, folder string, day date, day_column string, through long, columns string"


def log_entries(spark: SparkSession, path: str) -> list[Row]:
    """The table's log, oldest entry first; empty if nothing was ever written."""
    try:
        entries = spark.read.schema(LOG).parquet(f"{path}/log").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return sorted(entries, key=lambda e: (e["number"], e["folder"]))


def exists(spark: SparkSession, path: str) -> bool:
    """Whether the table was ever written."""
    return bool(log_entries(spark, path))


def unused_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders of earlier writes that the table no longer reads; what was replaced is still in them until they are removed."""
    entries = log_entries(spark, path)
    return [f"{path}/rows/{folder}" for folder in sorted({e["folder"] for e in entries} - set(_current(entries)))]


def _current(entries: list[Row]) -> dict[str, list[dt.date | None]]:
    """The folders in use, each with the days read from it; no day stands for all that no later folder replaced."""
    start = max((i for i, e in enumerate(entries) if e["day"] is None), default=0)
    folders: dict[str, list[dt.date | None]] = {}
    for day, entry in {e["day"]: e for e in entries[start:]}.items():
        folders.setdefault(entry["folder"], []).append(day)
    return folders


def lie_by_day(df: DataFrame, day_column: str) -> bool:
    """Whether the tasks that read ``df`` hold few days each, so that writing by day makes few more files than there are days and tasks."""
    parts = df.select(F.col(day_column).alias("day"), F.spark_partition_id().alias("task")).distinct()
    found = parts.agg(F.count(F.lit(1)), F.count_distinct("day"), F.count_distinct("task")).first()
    return found[0] <= 2 * (found[1] + found[2])


def _write(df: DataFrame, path: str, partition_by: Sequence[str], arranged: bool = False) -> str:
    """Write rows to a new folder; large days are split over several tasks and small ones share files' tasks."""
    folder = f"write=w{uuid.uuid4().hex}"
    if partition_by:
        rows = df if arranged else df.hint("rebalance", *partition_by)
        rows.sortWithinPartitions(*partition_by).write.partitionBy(*partition_by).option("compression", "zstd").parquet(f"{path}/rows/{folder}")
    else:
        df.write.option("compression", "zstd").parquet(f"{path}/rows/{folder}")
    return folder


def _enter(df: DataFrame, path: str, folder: str, days: Iterable[dt.date | None], day_column: str | None, through: int | None) -> None:
    spark, columns = df.sparkSession, df.schema.json()
    number = max((e["number"] for e in log_entries(spark, path)), default=0) + 1
    rows = [(number, folder, day, day_column, through, columns) for day in days]
    if rows:
        spark.createDataFrame(rows, LOG).coalesce(1).write.mode("append").parquet(f"{path}/log")


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), through: int | None = None, arranged: bool = False) -> None:
    """Make ``df`` the whole table at ``path``.

    ``through`` may note the last batch that the table takes in, see ``taken_through``.
    ``arranged`` rows lie in few tasks for each day already and are written without another shuffle.
    """
    _enter(df, path, _write(df, path, partition_by, arranged), [None], None, through)


def replace_days(
    df: DataFrame, path: str, day_column: str, days: Sequence[dt.date] | None = None, partition_by: Sequence[str] = (),
    arranged: bool = False, also: Sequence[dt.date] = (),
) -> None:
    """Replace the given days of the table at ``path`` by ``df``; other days stay as they are.

    Without ``days``, those that ``df`` holds are replaced, and those in
    ``also``. A given day of which ``df`` has no row becomes empty.
    ``partition_by`` names further columns to partition by; a whole table
    written before must have the same.
    ``arranged`` is that of ``replace_table``.
    """
    if days is not None:
        df = df.where(F.col(day_column).isin(list(days)))
    folder = _write(df, path, [day_column, *partition_by], arranged)
    if days is None:
        written = df.sparkSession.read.schema(df.schema).parquet(f"{path}/rows/{folder}")
        found = written.select(day_column).where(F.col(day_column).isNotNull()).distinct().collect()
        days = sorted({r[0] for r in found} | set(also))
    _enter(df, path, folder, days, day_column, None)


def taken_through(spark: SparkSession, path: str) -> int | None:
    """The last batch that the newest whole table takes in."""
    whole = [e for e in log_entries(spark, path) if e["day"] is None]
    return whole[-1]["through"] if whole else None


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The table as its log has it now; filters on the day column skip the folders of other days."""
    entries = log_entries(spark, path)
    if not entries:
        raise FileNotFoundError(f"no table was written at {path}")
    schema = StructType.fromJson(json.loads(entries[-1]["columns"]))
    folders = _current(entries)
    replaced = [day for days in folders.values() for day in days if day is not None]
    reader = spark.read.schema(schema).option("basePath", f"{path}/rows")
    rows = reader.parquet(*[f"{path}/rows/{folder}" for folder in folders])
    # Without any row in them, the folders name no columns to filter on.
    if replaced and "write" in rows.columns:
        day = F.col(entries[-1]["day_column"])
        current = F.lit(False)
        for folder, days in folders.items():
            inside = ~F.coalesce(day.isin(replaced), F.lit(False)) if None in days else day.isin(days)
            current |= (F.col("write") == folder.removeprefix("write=")) & inside
        rows = rows.where(current)
    return rows.select(*schema.fieldNames())
