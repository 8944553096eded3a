"""Column expressions on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from advertlake.functions import dates, pay, text, urls


def _one(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_keyword_param_removed_only_when_followed_by_more_parameters(spark):
    got = _one(spark, [
        "/jobadvert/A-1?keyword=x&page=2",
        "/jobadvert/A-1?page=2&keyword=x",
        "/jobadvert/A-1?keyword=&language=en",
        "/jobadvert/A-1?keyword=a&keyword=b&language=en",
        None,
    ], urls.strip_keyword_param)
    assert got == [
        "/jobadvert/A-1?page=2",
        "/jobadvert/A-1?page=2&keyword=x",
        "/jobadvert/A-1?keyword=&language=en",
        "/jobadvert/A-1?language=en",
        None,
    ]


def test_strict_and_lenient_codes(spark):
    values = ["/jobadvert/A-1", "/jobadvert/A-1?x=1", "https://h/other/B-2?x", "-"]
    assert _one(spark, values, urls.job_code_strict) == [None, "A-1", None, None]
    assert _one(spark, values, urls.job_code_lenient) == ["A-1", "A-1", None, None]


def test_short_link_and_search_keyword(spark):
    assert _one(spark, ["a/b?c=1", "a/b", None], urls.short_link) == ["a/b", "a/b", None]
    got = _one(spark, [
        "?keyword=children's%20nurse&page=1", "?keyword=&page=1", "?page=1", "?language=en&keyword=admin", None,
    ], urls.search_keyword)
    assert got == ["children%27s nurse", None, None, "admin", None]


def test_display_dates(spark):
    got = _one(spark, [
        "5 January 2024", " 5 january 2024 ", "5 Ionawr 2024", "31 February 2024", "2024-01-05", "-", None,
    ], dates.parse_display_date)
    d = dt.date(2024, 1, 5)
    assert got == [d, d, None, None, d, None, None]


def test_date_in_file_name(spark):
    got = _one(spark, [
        "listing_page_all_2024-03-18 (1).csv", "job_information_updated_2024-04-03_chunk1.csv", "x_2024-02-31.csv", "x.csv",
    ], dates.date_in_name)
    assert got == [dt.date(2024, 3, 18), dt.date(2024, 4, 3), None, None]


def test_status_from_days(spark):
    got = _one(spark, [1, 0, -1, None], dates.advert_status, "v int")
    assert got == ["active", "closed", "closed", "active"]


def test_salary_bounds(spark):
    values = [
        "£28,000 to £34,500 a year", "£12.50 an hour", "£400 a session", "£400 to £450 a session",
        "Depends on experience", "Cyflog: Yn dibynnu ar brofiad", "Negotiable", "-",
        "£28,407 to £34,581 a year per annum pro rata", None,
    ]
    got = [(r["start"], r["end"]) for r in _one(spark, values, pay.salary_range)]
    assert got == [
        (28000.0, 34500.0), (12.5, 12.5), (400.0, 400.0), (400.0, 450.0),
        (None, None), (None, None), (None, None), (None, None), (None, None), (None, None),
    ]


def test_band_or_grade(spark):
    got = [(r["pay_band"], r["grade"]) for r in _one(spark, ["Band 5", "Consultant", "band 5", None], pay.band_grade)]
    assert got == [("Band 5", None), (None, "Consultant"), (None, "band 5"), (None, None)]


def test_title_normalisation(spark):
    got = _one(spark, ["Consultant-Cardiology", "Children's Nurse*", "  Ward  Clerk  ", "A–B,C/D"], text.normalise_title)
    assert got == ["consultant - cardiology", "childrens nurse", "ward  clerk", "a – b , c / d"]


def test_employer_line_and_labels(spark):
    block = "\nQuenford Trust\n        \nCompass\nQuenford\n"
    assert _one(spark, [block, None], text.employer_line) == ["Quenford Trust - Quenford", None]
    label = lambda c: text.strip_prefix_label(c, "Salary: ")
    assert _one(spark, ["Salary: £1 a year", "£1 a year"], label) == ["£1 a year", "£1 a year"]


def test_description_flattened(spark):
    got = _one(spark, ["Job description\nJob responsibilities \nLine one  and\n\ntwo ", None], text.flatten_description)
    assert got == ["Line one and two", None]


def test_capitalise_list(spark):
    assert _one(spark, ["health care assistant, hca", None], text.capitalise_list) == ["Health care assistant, Hca", None]


def test_page_parameter_is_what_follows_the_last_one(spark):
    assert _one(spark, ["/search?page=1&page=23", "/search", None], urls.page_param) == ["23", "/search", None]


def test_garbled_markers_are_removed_inside_texts(spark):
    assert _one(spark, ["  Ward \u00acSister ", "\u00c4\u00ec", None], text.clean_text) == ["Ward Sister", "", None]


def test_snapshot_dates_come_with_or_without_a_time(spark):
    values = ["2024-03-05", " 2024-03-05 00:00:00", "2024-03-05T10:30:00", "2024-02-30", "5 March", None]
    assert _one(spark, values, dates.parse_iso_date) == [dt.date(2024, 3, 5)] * 3 + [None] * 3
