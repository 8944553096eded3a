"""Extraction round trip: render known fields to pages, extract, compare.

All pages, names, addresses and mails below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from advertlake.sources import html, pages

LISTING_PAGE = """<html><head><script>var x = "</p>";</script></head><body>
<ul class="nhsuk-pagination__list"><li><a class="nhsuk-pagination__link" href="?page=2">Next <span>2 of 17</span></a></li></ul>
<ul>
<li class="nhsuk-list-panel search-result nhsuk-u-padding-3">
 <div class="nhsuk-grid-column-two-thirds"><h2><a href="/candidate/jobadvert/A-1?keyword=x&amp;language=en"> Staff Nurse </a></h2></div>
 <h3 class="nhsuk-u-font-weight-bold">
Example Trust

<div>Compass</div>
Townsville
</h3>
 <ul><li class="marginBt">Salary:  £28,000 to
 £34,000 a year</li>
 <li data-test="search-result-closingDate">Closing date: 5 April 2024</li>
 <li data-test="search-result-workingPattern">Working pattern: Full time, Part time</li></ul>
</li>
<li class="nhsuk-list-panel search-result nhsuk-u-padding-3">
 <div class="nhsuk-grid-column-two-thirds"><a href="/candidate/jobadvert/B-2">Porter</a></div>
 <ul><li data-test="search-result-jobType">Contract type: Permanent</li></ul>
</li>
</ul></body></html>"""

DETAIL_PAGE = """<html><body>
<h1 class="nhsuk-heading-xl nhsuk-u-margin-bottom-2 word-wrap"> Ward Clerk </h1>
<p id="job_overview">Summary text
<p id="job_description">Duties text</p>
<div class="hide-mobile">Job description
Job description Job responsibilities
Line one.   Line two.</div>
<p id="date_posted">1 March 2024</p>
<p id="trac-job-reference">R&amp;1</p>
<ul class="nhsuk-list nhsuk-list--bullet nhsuk-u-margin-bottom-2"><li>Degree</li></ul>
<ul class="nhsuk-list nhsuk-list--bullet nhsuk-u-margin-bottom-2"><li>Degree</li></ul>
<ul class="nhsuk-list nhsuk-list--bullet nhsuk-u-margin-bottom-2"><li>Typing

</li></ul>
<ul class="nhsuk-list nhsuk-list--bullet nhsuk-u-margin-bottom-4"><li>Driving</li></ul>
<p id="employer_name_details">Example Trust</p>
<p id="employer_address_line_1">1 Road</p><p id="employer_address_line_2"></p>
<p id="employer_town">Town</p><p id="employer_county"></p><p id="employer_postcode">ZZ1 1ZZ</p>
<p id="employer_website_url">www.example.net (Opens in a new tab)</p>
<p id="contact_details_name">Outside Block</p>
<div id="contact_details"><p id="contact_details_job_title"> Manager </p><p id="contact_details_email">a@example.org</p></div>
</body></html>"""

MISSING_COUNTY_PAGE = """<html><body><p id="employer_name_details">Other Trust</p>
<p id="employer_address_line_1">2 Road</p><p id="employer_address_line_2">Flat 1</p>
<p id="employer_town">Town</p><p id="employer_postcode">ZZ2 2ZZ</p></body></html>"""

PAGES_SCHEMA = "fetch_id bigint, url string, kind string, status int, attempt int, fetch_date date, html string"


def _pages(spark):
    day = dt.date(2024, 3, 1)
    rows = [
        (1, "https://jobs.example.org/candidate/search/results?language=en&page=1", "listing", 200, 1, day, LISTING_PAGE),
        (2, "https://jobs.example.org/candidate/jobadvert/C-3?keyword=x&language=en", "detail", 200, 1, day, DETAIL_PAGE),
        (3, "https://jobs.example.org/candidate/jobadvert/C-4", "detail", 200, 1, day, MISSING_COUNTY_PAGE),
        (4, "https://jobs.example.org/candidate/jobadvert/C-5", "detail", 503, 1, day, "Service unavailable"),
        (5, "https://jobs.example.org/candidate/jobadvert/C-6", "detail", None, 1, day, None),
        (6, "https://jobs.example.org/candidate/jobadvert/C-7", "detail", 200, 1, day, "<p>broken <b>page"),
    ]
    return spark.createDataFrame(rows, PAGES_SCHEMA)


def test_tree_closes_paragraphs_and_keeps_script_text():
    root = html.parse("<script>var a='</p>';</script><p id=a>one<p id=b>two</p>")
    assert root.by_id("a").text() == "one"
    assert root.by_id("b").text() == "two"


def test_listing_cards(spark):
    cards = {r["card_position"]: r for r in pages.listing_cards(_pages(spark)).collect()}
    first, second = cards[1], cards[2]
    assert first["role"] == "Staff Nurse"
    assert first["job_url"] == "https://jobs.example.org/candidate/jobadvert/A-1?keyword=x&language=en"
    assert first["compass"] == "Example Trust - Townsville"
    assert first["salary"] == "£28,000 to £34,000 a year"
    assert first["closing_date"] == "5 April 2024"
    assert first["employment_type"] is None
    assert first["working_pattern"] == "Full time, Part time"
    assert second["employment_type"] == "Permanent"
    assert second["compass"] is None and second["salary"] is None


def test_page_count(spark):
    counts = {r["fetch_id"]: r["page_count"] for r in pages.page_counts(_pages(spark)).collect()}
    assert counts == {1: 17}


def test_advert_details(spark):
    rows = {r["fetch_id"]: r for r in pages.advert_details(_pages(spark)).collect()}
    assert set(rows) == {2, 3, 6}
    d = rows[2]
    assert d["job_title"] == "Ward Clerk"
    assert d["job_summary"].strip() == "Summary text"
    assert d["job_description"] == "Line one. Line two."
    assert d["job_reference_number"] == "R&1"
    assert d["qualification_essentials"] == "Degree"
    assert d["experience_essentials"] == "Typing"
    assert d["additional_criteria_essentials"] is None
    assert d["qualification_desirable"] == "Driving"
    assert d["employer_address"] == "1 Road Town ZZ1 1ZZ"
    assert d["employer_website"] == "www.example.net"
    assert d["contact_person_position"] == "Manager"
    assert d["contact_person_name"] is None
    assert d["contact_person_email"] == "a@example.org"
    assert d["job_url_hit"] == "https://jobs.example.org/candidate/jobadvert/C-3?language=en"
    assert rows[3]["employer_address"] is None
    assert rows[3]["employer_name"] == "Other Trust"
    assert rows[6]["job_title"] is None


def test_listing_snapshot_keeps_an_advert_once_a_day(spark):
    day = dt.date(2024, 3, 1)
    url = "https://jobs.example.org/candidate/search/results?language=en"
    rows = [
        (10, url, "listing", 200, 1, day, LISTING_PAGE),
        (11, f"{url}&page=2", "listing", 200, 1, day, LISTING_PAGE),
        (12, f"{url}&page=2", "listing", 200, 1, day, LISTING_PAGE),
        (13, f"{url}&page=3", "listing", 200, 1, day + dt.timedelta(1), LISTING_PAGE),
    ]
    found = pages.listing_snapshot(spark.createDataFrame(rows, PAGES_SCHEMA)).collect()
    assert sorted((r["scrap_date"].day, r["short_job_link"].rsplit("/", 1)[1], r["job_code"] or "", r["page_number"]) for r in found) == [
        (1, "A-1", "A-1", 2), (1, "B-2", "", 2), (2, "A-1", "A-1", 3), (2, "B-2", "", 3),
    ]
