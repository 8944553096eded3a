"""Streamed tables stay whole when a batch is interrupted and replayed. All rows are made up."""

from __future__ import annotations

import datetime as dt
import os

from advertlake.session import table, work_dir
from advertlake.streaming import listing as streaming
from tests.conftest import rows_of_spark


def test_replaying_a_half_written_batch_loses_and_doubles_nothing(spark, data_root):
    rows = table(spark, f"{data_root}/sf0.001", "listing_rows")
    middle = rows.agg({"seq": "avg"}).first()[0]
    early, late = rows.where(rows["seq"] <= middle), rows.where(rows["seq"] > middle)
    path, whole = work_dir(spark, "test_stream"), work_dir(spark, "test_stream_whole")
    streaming.load_listing_batch(early, path, 0)
    before = rows_of_spark(streaming.read_listing_master(spark, path))
    streaming.load_listing_batch(late.where("seq % 2 = 0"), path, 1)  # what a crash left of the second batch
    assert set(map(repr, before)) <= set(map(repr, rows_of_spark(streaming.read_listing_master(spark, path))))
    streaming.load_listing_batch(late, path, 1)
    streaming.load_listing_batch(rows, whole, 0)
    assert rows_of_spark(streaming.read_listing_master(spark, path)) == rows_of_spark(streaming.read_listing_master(spark, whole))


def test_state_is_that_of_the_newest_batch(spark):
    path = work_dir(spark, "test_state")
    schema = ("short_job_link string, role string, salary string, closing_date date, scrap_date date, days_to_close int, "
              "active_inactive string, salary_range_start double, salary_range_end double")
    row = lambda link, role, day: (link, role, None, None, dt.date(2024, 4, day), None, None, None, None)
    streaming.write_batch(spark.createDataFrame([row("a", "Porter", 1), row("b", "Nurse", 1)], schema), path, 0)
    streaming.write_batch(spark.createDataFrame([row("a", "Head Porter", 2)], schema), path, 1)
    assert {(r["short_job_link"], r["role"]) for r in streaming.read_state(spark, path).collect()} == {("a", "Head Porter"), ("b", "Nurse")}


def test_compacted_batches_read_as_before(spark, data_root):
    rows = table(spark, f"{data_root}/sf0.001", "listing_rows")
    path = work_dir(spark, "test_stream_compact")
    streaming.load_listing_batch(rows.where("seq % 3 = 0"), path, 0)
    streaming.load_listing_batch(rows.where("seq % 3 = 1"), path, 1)
    before = rows_of_spark(streaming.read_listing_master(spark, path))
    streaming.compact_listing_master(spark, path)
    assert rows_of_spark(streaming.read_listing_master(spark, path)) == before
    streaming.load_listing_batch(rows.where("seq % 3 = 2"), path, 2)
    streaming.compact_listing_master(spark, path)
    whole = work_dir(spark, "test_stream_at_once")
    streaming.load_listing_batch(rows, whole, 0)
    assert rows_of_spark(streaming.read_listing_master(spark, path)) == rows_of_spark(streaming.read_listing_master(spark, whole))


def test_a_late_card_of_an_older_day_replaces_no_newer_one(spark):
    """The cards are made up."""
    path, arrivals = work_dir(spark, "test_late_card"), work_dir(spark, "test_late_card_files")
    schema = "seq long, file_name string, scrap_date date, role string, job_url string, salary string, closing_date string"
    card = lambda seq, day, role: (seq, f"cards_2024-04-{day:02}.csv", None, role, "https://jobs.example.org/candidate/jobadvert/A1?x=1", None, None)
    for cards in ([card(5, 9, "Porter")], [card(9, 8, "Old"), card(4, 9, "Same day, earlier card")], [card(6, 9, "Head Porter")]):
        spark.createDataFrame(cards, schema).coalesce(1).write.mode("append").parquet(arrivals)
        streaming.stream_latest_state(spark, arrivals, spark.read.parquet(arrivals).schema, path, f"{path}-seen", "2024-04-30").awaitTermination()
        streaming.compact_state(spark, path)
    assert [(r["role"], r["scrap_date"]) for r in streaming.read_state(spark, path).collect()] == [("Head Porter", dt.date(2024, 4, 9))]
    assert not os.path.exists(f"{path.removeprefix('file:')}-seen/state"), "the stream holds all adverts in memory"
