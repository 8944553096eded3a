"""Properties of the written tables: incremental equals rebuild, re-runs change nothing, CSV round trip."""

from __future__ import annotations

import datetime as dt
import os
import pathlib

from pyspark.sql import functions as F

from advertlake.functions import dates
from advertlake.operators import state
from advertlake.plans import late, masters, reports
from advertlake.session import SCAN_SIZE, SHUFFLE_SIZE, table, work_dir
from advertlake.sources import versions
from tests.conftest import rows_of_spark

MARK = dt.date(2024, 3, 20)


def _listing(spark, data_root):
    return table(spark, f"{data_root}/sf0.001", "listing_rows")


def test_append_equals_rebuild_and_is_idempotent(spark, data_root):
    listing = _listing(spark, data_root)
    full = masters.listing_master(listing)
    path = work_dir(spark, "test_append")
    versions.replace_table(full.where(F.col("snapshot_date") <= F.lit(MARK)), path, ["snapshot_date"])
    first = masters.append_new_snapshots(spark, path, listing)
    assert first.count() == full.where(F.col("snapshot_date") > F.lit(MARK)).count()
    second = masters.append_new_snapshots(spark, path, listing)
    assert second.count() == 0
    assert rows_of_spark(versions.read_table(spark, path).select(*full.columns)) == rows_of_spark(full)


def test_replay_replaces_the_last_day(spark, data_root):
    listing = _listing(spark, data_root)
    full = masters.listing_master(listing)
    path = work_dir(spark, "test_replay")
    stale = full.where(F.col("snapshot_date") == F.lit(MARK)).withColumn("role", F.lit("stale"))
    versions.replace_table(full.where(F.col("snapshot_date") < F.lit(MARK)).unionByName(stale), path, ["snapshot_date"])
    masters.replay_last_day(spark, path, listing.where(F.col("scrap_date") <= F.lit(MARK)))
    back = versions.read_table(spark, path).select(*full.columns)
    assert rows_of_spark(back) == rows_of_spark(full.where(F.col("snapshot_date") <= F.lit(MARK)))


def test_replay_writes_the_last_and_later_days_together(spark):
    def card(seq, day, url, role="Porter"):
        return (seq, f"listing_{day}.csv", dt.date.fromisoformat(day), role, url)

    def rows(*cards):
        some = spark.createDataFrame(list(cards), "seq long, file_name string, scrap_date date, role string, job_url string")
        return some.withColumns({c: F.lit(None).cast("string") for c in ("compass", "salary", "closing_date", "employment_type", "working_pattern", "url_hit")}).withColumn("page_number", F.lit(1))

    path, url = work_dir(spark, "test_replay_once"), "https://jobs.example.org/candidate/jobadvert/{}?language=en"
    old = card(1, "2024-03-19", url.format("A-1"))
    versions.replace_table(masters.listing_master(rows(old, card(2, "2024-03-20", url.format("A-1")))), path, ["snapshot_date"])
    # Made-up cards: one comes twice, one has no link, one no title, and the master's newest day has none left.
    later = card(3, "2024-03-21", url.format("B-2"), None)
    arrived = rows(later, later, card(4, "2024-03-21", url.format("B-2")), card(5, "2024-03-21", None), card(6, "2024-03-22", url.format("C-3")))
    written = masters.replay_last_day(spark, path, arrived.union(rows(old)))
    assert rows_of_spark(written.select("seq", "role")) == [(3, None), (6, "Porter")]
    assert rows_of_spark(versions.read_table(spark, path).select("seq")) == [(1,), (3,), (6,)]
    assert {e["number"] for e in versions.log_entries(spark, path)} == {1, 2}
    assert masters.replay_last_day(spark, path, rows(old)).isEmpty()
    assert rows_of_spark(versions.read_table(spark, path).select("seq")) == [(1,), (3,)]


def test_csv_report_round_trip(spark, data_root):
    listing = _listing(spark, data_root)
    details = table(spark, f"{data_root}/sf0.001", "detail_rows")
    active = state.active_jobs(listing, details)
    back = reports.export_active_jobs(spark, active, work_dir(spark, "test_csv"))
    expected = reports.nulls_for_placeholders(active.select(*reports.EXPORT_COLUMNS))
    assert rows_of_spark(back) == rows_of_spark(expected)
    files = [f for f in os.listdir(back.inputFiles()[0].removeprefix("file:").rsplit("/", 1)[0]) if f.endswith(".csv")]
    assert len(files) == 1


def test_loads_open_no_file_of_loaded_days(spark, data_root):
    listing = _listing(spark, data_root)
    full = masters.listing_master(listing)
    path, arrivals = work_dir(spark, "test_skip"), work_dir(spark, "test_skip_arrivals")
    versions.replace_table(full.where(F.col("snapshot_date") <= F.lit(MARK)), path, ["snapshot_date"])
    masters.store_listing_snapshots(listing, arrivals)
    old = list(pathlib.Path(arrivals).glob(f"rows/*/snapshot_date={MARK - dt.timedelta(days=1)}/*.parquet"))
    assert old
    for file in old:
        file.write_text("no Parquet file any more")
        file.with_name(f".{file.name}.crc").unlink(missing_ok=True)
    arrived = versions.read_table(spark, arrivals)
    assert "snapshot_date" in masters.listing_since(arrived, MARK)._jdf.queryExecution().executedPlan().toString().split("PartitionFilters")[1]
    masters.append_new_snapshots(spark, path, arrived)
    assert rows_of_spark(versions.read_table(spark, path).select(*full.columns)) == rows_of_spark(full)


def test_compacted_refresh_rows_stand_in_for_their_files(spark, data_root):
    details = table(spark, f"{data_root}/sf0.001", "detail_rows")
    path, mark = work_dir(spark, "test_compacted"), F.lit(dt.date(2024, 4, 10))
    compacted = masters.compact_snapshots(details.where(F.col("scraped_date") <= mark))
    versions.replace_table(compacted, path, ["scraped_date"])
    later = details.where((F.col("feed") == "first_seen") | (F.col("scraped_date") > mark))
    rebuilt = masters.detail_master_from_compacted(spark, path, later).select(*masters.DETAIL_MASTER_COLUMNS)
    assert rows_of_spark(rebuilt) == rows_of_spark(masters.detail_master(details).select(*masters.DETAIL_MASTER_COLUMNS))


def test_listing_master_is_written_by_day_after_one_shuffle(spark, data_root):
    full = masters.listing_master(_listing(spark, data_root))
    assert full._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    path = work_dir(spark, "test_one_shuffle")
    back = masters.write_and_read(spark, full, path, ["snapshot_date"], arranged=True)
    assert rows_of_spark(back.select(*full.columns)) == rows_of_spark(full)


def test_a_task_scans_few_megabytes_unless_the_session_says_otherwise(spark, data_root):
    kept = spark.conf.get(SCAN_SIZE)
    try:
        spark.conf.unset(SCAN_SIZE)
        _listing(spark, data_root)
        assert spark.conf.get(SCAN_SIZE) == "16m"
        spark.conf.set(SCAN_SIZE, "64m")
        _listing(spark, data_root)
        assert spark.conf.get(SCAN_SIZE) == "64m"
    finally:
        spark.conf.set(SCAN_SIZE, kept)


def test_a_task_reads_few_megabytes_of_a_shuffle_unless_the_session_says_otherwise(spark, data_root):
    kept = spark.conf.get(SHUFFLE_SIZE)
    try:
        spark.conf.unset(SHUFFLE_SIZE)
        _listing(spark, data_root)
        assert spark.conf.get(SHUFFLE_SIZE) == "8m"
        spark.conf.set(SHUFFLE_SIZE, "32m")
        _listing(spark, data_root)
        assert spark.conf.get(SHUFFLE_SIZE) == "32m"
    finally:
        spark.conf.set(SHUFFLE_SIZE, kept)


def test_listing_master_shuffles_each_url_once(spark, data_root):
    plan = masters.listing_master(_listing(spark, data_root))._jdf.queryExecution().executedPlan().toString()
    assert "AS job_url_hit" in plan.split("Exchange ")[0]
    assert "AS job_url_hit" not in plan.split("Exchange ")[1]


def test_rows_in_order_of_days_are_written_as_they_are_read(spark):
    days = spark.range(0, 4000, 1, 8).withColumn("n", (F.col("id") / 50).cast("int"))
    ordered = days.withColumn("day", F.date_add(F.lit(MARK).cast("date"), F.col("n")))
    scattered = days.withColumn("day", F.date_add(F.lit(MARK).cast("date"), (F.col("id") % 80).cast("int")))
    assert versions.lie_by_day(ordered, "day")
    assert not versions.lie_by_day(scattered, "day")


def test_changes_of_a_late_snapshot_are_not_computed_again_when_read(spark, data_root):
    listing, details = _listing(spark, data_root), table(spark, f"{data_root}/sf0.001", "detail_rows")
    is_late, base = dates.snapshot_date("file_name", "scrap_date") == F.lit(MARK), work_dir(spark, "test_late")
    known, paths = listing.where(~is_late), [f"{base}/{name}" for name in ("listing", "new", "merged")]
    for path, rows in zip(paths, (masters.listing_master(known), masters.new_jobs_master(known), masters.merged_master(known, details))):
        versions.replace_table(rows, path, ["snapshot_date"])
    changed = late.load_late_snapshot(spark, *paths, listing.where(is_late), details)
    assert not set(changed.inputFiles()) & {*listing.inputFiles(), *details.inputFiles()}
    assert rows_of_spark(versions.read_table(spark, paths[1])) == rows_of_spark(masters.new_jobs_master(listing).select(*versions.read_table(spark, paths[1]).columns))


def test_a_late_snapshot_is_joined_with_details_once(spark, data_root, monkeypatch):
    listing, details = _listing(spark, data_root), table(spark, f"{data_root}/sf0.001", "detail_rows")
    is_late, base = dates.snapshot_date("file_name", "scrap_date") == F.lit(MARK), work_dir(spark, "test_late_once")
    known, paths = listing.where(~is_late), [f"{base}/{name}" for name in ("listing", "new", "merged")]
    for path, rows in zip(paths, (masters.listing_master(known), masters.new_jobs_master(known), masters.merged_master(known, details))):
        versions.replace_table(rows, path, ["snapshot_date"])
    read, swap = [], late._swap

    def watched(spark, path, before, after):
        read.extend(after.inputFiles())
        return swap(spark, path, before, after)

    monkeypatch.setattr(late, "_swap", watched)
    # Cards that come twice, and cards without a link.
    arrived = listing.where(is_late)
    odd = arrived.withColumn("job_url", F.lit(None).cast("string")).union(arrived)
    assert not late.load_late_snapshot(spark, *paths, arrived.union(odd), details).isEmpty()
    assert read and not set(read) & {*listing.inputFiles(), *details.inputFiles()}
    full = masters.merged_master(listing, details)
    assert rows_of_spark(versions.read_table(spark, paths[2]).select(*full.columns)) == rows_of_spark(full)
    assert late.load_late_snapshot(spark, *paths, arrived, details).isEmpty()


def test_detail_master_is_written_by_day_after_one_shuffle(spark, data_root):
    full = masters.detail_master(table(spark, f"{data_root}/sf0.001", "detail_rows"))
    assert full._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
