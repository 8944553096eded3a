"""Streaming forms of the incremental loads over arriving listing files.

Every query keeps a checkpoint, so a restart resumes from the last committed
micro-batch: files already read are not read again, and a batch that was
interrupted is replayed. Each batch of a table writes only its own folder,
``epoch=<id>``, which a replay replaces as a whole; what earlier batches wrote
is never read or moved by a load, so no crash can lose or double it. Readers
choose among the rows of the batches. Between runs, ``compact_listing_master``
and ``compact_state`` merge all batches into one base table, after which
readers take the base and newer batches only. A table belongs to one checkpoint.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from advertlake.functions import dates, pay
from advertlake.operators.dedup import first_per_key
from advertlake.operators.keys import keyed_listing
from advertlake.operators.state import latest_listing
from advertlake.sources import versions

MASTER_COLUMNS = ["snapshot_date", "job_url_hit", "seq", "short_job_link", "role", "salary"]
STATE_COLUMNS = [
    "short_job_link", "role", "salary", "closing_date", "scrap_date", "days_to_close", "active_inactive",
    "salary_range_start", "salary_range_end",
]


def _source(spark: SparkSession, source_dir: str, schema: StructType, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def write_batch(rows: DataFrame, path: str, epoch_id: int) -> None:
    """Write one micro-batch to its own folder, replacing what an interrupted try left there."""
    rows.write.mode("overwrite").parquet(f"{path}/batches/epoch={epoch_id}")


def _all_rows(spark: SparkSession, path: str) -> DataFrame:
    """The base table's rows and those of newer batches, with their ``epoch``."""
    batches, merged = spark.read.parquet(f"{path}/batches"), versions.taken_through(spark, f"{path}/base")
    if merged is None:
        return batches
    return versions.read_table(spark, f"{path}/base").unionByName(batches.where(F.col("epoch") > merged))


def _compact(spark: SparkSession, path: str, rows: DataFrame) -> None:
    newest = spark.read.parquet(f"{path}/batches").agg(F.max("epoch")).first()[0]
    if newest is not None:
        versions.replace_table(rows, f"{path}/base", through=newest)


def load_listing_batch(batch: DataFrame, master_path: str, epoch_id: int) -> None:
    """Add a batch's first row per (day, clean URL) to the streamed listing master."""
    first = first_per_key(keyed_listing(batch), ["snapshot_date", "job_url_hit"], [F.col("seq")])
    write_batch(first.select(*MASTER_COLUMNS), master_path, epoch_id)


def _first_cards(spark: SparkSession, master_path: str) -> DataFrame:
    return first_per_key(_all_rows(spark, master_path), ["snapshot_date", "job_url_hit"], [F.col("seq")])


def read_listing_master(spark: SparkSession, master_path: str) -> DataFrame:
    """The streamed listing master: the first row by seq per (day, clean URL) over all batches."""
    return _first_cards(spark, master_path).select(*MASTER_COLUMNS)


def compact_listing_master(spark: SparkSession, master_path: str) -> None:
    """Merge all batches of the streamed listing master into its base table; run it while no stream writes."""
    _compact(spark, master_path, _first_cards(spark, master_path))


def stream_listing_master(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    master_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Load every arriving listing file into the master that ``read_listing_master`` reads.

    Rows for days already loaded (late files, re-crawls) are added like any
    others; nothing loaded before is rewritten. Runs until the files present
    at start are processed (``availableNow``).
    """
    stream = _source(spark, source_dir, schema, files_per_batch)
    return (
        stream.writeStream.foreachBatch(lambda batch, epoch_id: load_listing_batch(batch, master_path, epoch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def stream_new_adverts(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    out_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Emit each advert key once, when first seen, across all runs.

    Streaming ``dropDuplicates`` keeps every seen key in the state store
    (no watermark: an old advert must never be announced again, however late
    its row arrives), and the file sink commits each batch exactly once.
    Keys only are emitted, as the first row of a key within a batch is not
    defined by the stream.
    """
    keys = keyed_listing(_source(spark, source_dir, schema, files_per_batch)).select("advert_key")
    return (
        keys.dropDuplicates(["advert_key"])
        .writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def load_state_batch(batch: DataFrame, state_path: str, epoch_id: int, as_of: str | _dt.date) -> None:
    """Add the last card of each short link in a batch to the streamed state."""
    rows = keyed_listing(batch.select("seq", "file_name", "scrap_date", "job_url", "role", "salary", "closing_date"))
    write_batch(_state_columns(latest_listing(rows, as_of), as_of), state_path, epoch_id)


def _state_columns(rows: DataFrame, as_of: str | _dt.date) -> DataFrame:
    closing = dates.parse_display_date("closing_date")
    days = dates.days_to_close(closing, as_of)
    sal = pay.salary_range("salary")
    return rows.select(
        "short_job_link", "role", "salary", closing.alias("closing_date"), F.col("snapshot_date").alias("scrap_date"),
        days.alias("days_to_close"), dates.advert_status(days).alias("active_inactive"),
        sal["start"].alias("salary_range_start"), sal["end"].alias("salary_range_end"), "seq",
    )


def stream_latest_state(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    state_path: str,
    checkpoint: str,
    as_of: str | _dt.date,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep each advert's latest state current as listing rows arrive.

    Each batch writes the last card, by (day, seq), of every short link in it,
    and ``read_state`` takes each link's last one over all batches, so a late
    row from an older day never replaces a newer one. The stream itself keeps
    no adverts in memory. Days after ``as_of`` are ignored.
    """
    stream = _source(spark, source_dir, schema, files_per_batch)
    return (
        stream.writeStream.foreachBatch(lambda batch, epoch_id: load_state_batch(batch, state_path, epoch_id, as_of))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _newest_states(spark: SparkSession, state_path: str) -> DataFrame:
    rows = _all_rows(spark, state_path)
    # Rows written without their number in the listing are told apart by day and batch.
    order = [F.col(c).desc() for c in ("scrap_date", "seq", "epoch") if c in rows.columns]
    return first_per_key(rows, ["short_job_link"], order)


def read_state(spark: SparkSession, state_path: str) -> DataFrame:
    """The streamed state table: each short link's last card over all batches."""
    return _newest_states(spark, state_path).select(*STATE_COLUMNS)


def compact_state(spark: SparkSession, state_path: str) -> None:
    """Merge all batches of the streamed state into its base table; run it while no stream writes."""
    _compact(spark, state_path, _newest_states(spark, state_path))
