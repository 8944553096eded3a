"""Stored tables: readers see whole writes only, and nothing is deleted. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from advertlake.session import work_dir
from advertlake.sources import versions
from tests.conftest import rows_of_spark

ONE, TWO, THREE = (dt.date(2024, 3, d) for d in (1, 2, 3))


def table(spark, *rows):
    return spark.createDataFrame(rows, "day date, title string")


def test_a_second_write_is_what_readers_see(spark):
    path = work_dir(spark, "test_versions")
    assert not versions.exists(spark, path)
    with pytest.raises(FileNotFoundError):
        versions.read_table(spark, path)
    versions.replace_table(table(spark, (ONE, "Porter")), path)
    first = versions.read_table(spark, path)
    versions.replace_table(table(spark, (ONE, "Nurse")).withColumnRenamed("title", "role"), path)
    assert rows_of_spark(versions.read_table(spark, path)) == [(ONE, "Nurse")]
    assert versions.read_table(spark, path).columns == ["day", "role"]
    assert rows_of_spark(first) == [(ONE, "Porter")]


def test_a_write_that_stops_before_its_log_entry_changes_nothing(spark, monkeypatch):
    path = work_dir(spark, "test_versions")
    versions.replace_table(table(spark, (ONE, "Porter")), path)

    def crash(*args):
        raise OSError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(versions, "_enter", crash)
        with pytest.raises(OSError):
            versions.replace_table(table(spark, (ONE, "Nurse")), path)
    assert rows_of_spark(versions.read_table(spark, path)) == [(ONE, "Porter")]


@pytest.mark.parametrize("whole_first", [True, False])
def test_days_are_replaced_one_by_one(spark, whole_first):
    path = work_dir(spark, "test_versions")
    start = table(spark, (ONE, "a"), (TWO, "b"), (None, "no day") if whole_first else (TWO, "c"))
    if whole_first:
        versions.replace_table(start, path, ["day"])
    else:
        versions.replace_days(start, path, "day")
    versions.replace_days(table(spark, (TWO, "new"), (THREE, "later")), path, "day")
    kept = [(None, "no day")] if whole_first else []
    assert sorted(rows_of_spark(versions.read_table(spark, path)), key=str) == sorted([(ONE, "a"), (TWO, "new"), (THREE, "later"), *kept], key=str)
    versions.replace_days(table(spark, (THREE, "not asked for")), path, "day", [ONE])
    assert sorted(rows_of_spark(versions.read_table(spark, path)), key=str) == sorted([(TWO, "new"), (THREE, "later"), *kept], key=str)
    versions.replace_days(start.limit(0), path, "day")
    assert len(rows_of_spark(versions.read_table(spark, path))) == 2 + len(kept)
