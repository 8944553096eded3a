"""CSV snapshot sources: multi-line quoted fields, row positions and header layouts aligned by name."""

from __future__ import annotations

import csv
import gzip
import os
import tempfile

import pytest
from pyspark.sql.types import StringType, StructField, StructType

from advertlake.plans import csv_masters
from advertlake.session import work_dir
from advertlake.sources import scans, versions

OLDER = StructType([StructField(c, StringType()) for c in ("job_title", "keyword", "job_title_link", "salary")])
NEWER = StructType([StructField(c, StringType()) for c in ("job_title", "job_title_link", "salary")])

# Made-up cards; the older layout carries the search keyword in the second column.
OLDER_ROWS = [
    ("Staff Nurse", "nurse", "/jobadvert/A-1?keyword=nurse&language=en", "£28,407 a year"),
    ('Ward "Sister"\nNights', "nurse", "/jobadvert/B-2?language=en", "-"),
    ("Porter", "porter", "/jobadvert/C-3?language=en", "£12.45 an hour"),
]
NEWER_ROWS = [
    ("Team Secretary", "/jobadvert/D-4?language=en", "Negotiable"),
    ("Estates\nEngineer", "/jobadvert/E-5?language=en", "£30,000 to £35,000 a year"),
]


def _write(folder: str, name: str, header: list[str], rows: list[tuple], end: str = "\r\n") -> None:
    with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as f:
        w = csv.writer(f, quoting=csv.QUOTE_MINIMAL, lineterminator=end)
        w.writerow(header)
        w.writerows(rows)


@pytest.fixture(scope="module")
def folder():
    path = tempfile.mkdtemp(prefix="advertlake-csv-")
    os.makedirs(os.path.join(path, "2024-03"))
    _write(path, "listing_page_all_2024-03-01.csv", OLDER.fieldNames(), OLDER_ROWS)
    _write(os.path.join(path, "2024-03"), "listing_page_all_2024-03-11.csv", NEWER.fieldNames(), NEWER_ROWS)
    return path


def test_multiline_fields_and_positions(spark, folder):
    df = scans.scan_csv_table(spark, os.path.join(folder, "listing_page_all_2024-03-01.csv"), OLDER, with_position=True)
    rows = sorted(df.collect(), key=lambda r: r["row_pos"])
    assert [tuple(r[c] for c in OLDER.fieldNames()) for r in rows] == OLDER_ROWS
    assert {r["file_name"] for r in rows} == {"listing_page_all_2024-03-01.csv"}


def test_folder_aligns_layouts_by_name(spark, folder):
    layouts = {"*2024-03-0?.csv": OLDER, "*2024-03-1?.csv": NEWER}
    df = scans.scan_snapshot_folder(spark, folder, layouts)
    assert df.columns == ["job_title", "keyword", "job_title_link", "salary"]
    got = sorted(tuple(r) for r in df.collect())
    want = sorted(OLDER_ROWS + [(t, None, link, sal) for t, link, sal in NEWER_ROWS])
    assert got == want


def test_wrong_layout_fails_instead_of_shifting_columns(spark, folder):
    df = scans.scan_snapshot_folder(spark, folder, {"*.csv": NEWER})
    with pytest.raises(Exception):
        df.collect()


def test_files_of_any_layout_are_read_by_their_header(spark):
    folder = tempfile.mkdtemp(prefix="advertlake-csv-")
    _write(folder, "a (1).csv", ["title", "keyword", "salary"], [(" Porter ", "", '1,5 "net"'), ("Two\nlines\r\nand more", "x", "-")], end="\n")
    _write(folder, "b.csv", ["salary", "title"], [("2", "Nurse")])
    found = scans.scan_csv_folder(spark, folder)
    assert set(found.columns) == {"title", "keyword", "salary"}
    got = {tuple(r) for r in found.select("title", "keyword", "salary").collect()}
    assert got == {(" Porter ", None, '1,5 "net"'), ("Two\nlines\r\nand more", "x", "-"), ("Nurse", None, "2")}


def test_gzipped_files_are_read_like_plain_ones(spark):
    folder = tempfile.mkdtemp(prefix="advertlake-csv-")
    _write(folder, "a.csv", ["title", "salary"], [("Porter", "1")], end="\n")
    with gzip.open(os.path.join(folder, "b.csv.gz"), "wt", newline="", encoding="utf-8") as f:
        f.write('salary,title\n"2","Two\nlines"\n')
    got = {tuple(r) for r in scans.scan_csv_folder(spark, folder).select("title", "salary").collect()}
    assert got == {("Porter", "1"), ("Two\nlines", "2")}


def test_masters_from_csv_are_written_without_another_shuffle(spark, monkeypatch):
    listings, details = (tempfile.mkdtemp(prefix="advertlake-csv-") for _ in range(2))
    url = "https://jobs.example.org/candidate/jobadvert/{}?language=en"
    # Made-up adverts: rows that come twice, rows without a URL or a title.
    _write(listings, "listing_2024-03-01.csv", ["seq", "file_name", "scrap_date", "role", "job_url"], [
        ("1", "listing_2024-03-01.csv", "2024-03-01", "Porter", url.format("A-1")), ("1", "listing_2024-03-01.csv", "2024-03-01", "Porter", url.format("A-1")),
        ("2", "listing_2024-03-01.csv", "2024-03-01", "", url.format("B-2")), ("3", "listing_2024-03-01.csv", "2024-03-01", "Nurse", ""),
    ])
    name = "jd_page_for_new_job_2024-03-01.csv"
    _write(details, name, ["seq", "file_name", "feed", "scraped_date", "job_url_hit", "job_title", "job_description"], [
        ("4", name, "first_seen", "2024-03-01", url.format("A-1"), "Porter", "Two\nlines"), ("4", name, "first_seen", "2024-03-01", url.format("A-1"), "Porter", "Two\nlines"),
        ("5", name, "first_seen", "2024-03-01", "", "Nurse", ""), ("6", name, "first_seen", "2024-03-01", "", "Cook", "Late"),
    ])
    hinted, hint = [], type(spark.range(1)).hint
    monkeypatch.setattr(type(spark.range(1)), "hint", lambda df, name, *columns: hinted.append(name) or hint(df, name, *columns))
    out = work_dir(spark, "test_csv_masters")
    found = csv_masters.masters_from_csv(spark, listings, details, out).select("master", "seq", "title", "job_description")
    assert sorted(map(tuple, found.collect())) == [("detail", 4, "Porter", "Two\nlines"), ("detail", 5, "Nurse", None), ("listing", 1, "Porter", None), ("listing", 2, None, None)]
    assert versions.read_table(spark, f"{out}/details").count() == 2
    assert "rebalance" not in hinted


def test_layouts_are_found_without_a_pass_over_the_files(spark):
    folder = tempfile.mkdtemp(prefix="advertlake-csv-")
    _write(folder, "a (1).csv", ["title", "salary"], [("Porter", "1")], end="\n")
    _write(folder, "b.csv", ["\ufeffsalary", "title"], [("2", "Two\nlines")])
    open(os.path.join(folder, "empty.csv"), "w").close()
    with gzip.open(os.path.join(folder, "c.csv.gz"), "wt", newline="", encoding="utf-8") as f:
        f.write("title,salary\n")
    spark.sparkContext.setJobGroup("layouts", "layouts of CSV files")
    found = scans.csv_layouts(spark, folder)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("layouts")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    names = {layout: [os.path.basename(f) for f in files] for layout, files in found.items()}
    assert names == {(("title", "salary"), "\n"): ["a (1).csv", "c.csv.gz"], (("salary", "title"), None): ["b.csv"]}
