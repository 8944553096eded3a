"""Changes, re-advertised posts, audit, pay and phrases on small rows that are made up for these tests."""

from __future__ import annotations

import datetime as dt

import pytest

from advertlake.operators import audit, changes, fetch, market, readvertised
from advertlake.session import table

URL = "https://jobs.example.org/candidate/jobadvert/"


@pytest.fixture(scope="module")
def make(spark, data_root):
    """Builds rows of a stored table's layout from the given columns; the others are NULL."""
    schemas = {name: table(spark, f"{data_root}/sf0.001", name).schema for name in ("listing_rows", "detail_rows", "taxonomy")}

    def rows(name: str, *given: dict):
        schema = schemas[name]
        return spark.createDataFrame([tuple(row.get(c) for c in schema.fieldNames()) for row in given], schema)

    return rows


def day(number: int) -> dt.date:
    return dt.date(2024, 3, 1) + dt.timedelta(days=number - 1)


def card(seq: int, number: int, code: str, **others) -> dict:
    name = f"listing_page_all_{day(number)}.csv"
    return {"seq": seq, "file_name": name, "scrap_date": day(number), "job_url": f"{URL}{code}?language=en", "page_number": 1, "url_hit": "", **others}


def test_page_changes_skip_what_was_not_read(make):
    values = ["A", None, "A", "B", "A", "-", "", "a"]
    rows = [{"seq": i, "file_name": "", "feed": "refresh", "scraped_date": day(i), "job_url_hit": URL + "X-1?a=1", "band": v} for i, v in enumerate(values, 1)]
    found = changes.advert_page_changes(make("detail_rows", *rows)).orderBy("changed_on").collect()
    assert [tuple(r) for r in found] == [
        (URL + "X-1", "band", day(4), day(3), "A", "B"), (URL + "X-1", "band", day(5), day(4), "B", "A"), (URL + "X-1", "band", day(8), day(5), "A", "a"),
    ]


def test_a_card_that_returns_starts_a_new_version(make):
    rows = [card(1, 1, "X-1", salary="1"), card(2, 2, "X-1", salary="1"), card(3, 4, "X-1", salary=None), card(4, 6, "X-1", salary=None), card(5, 5, "Y-1")]
    found = changes.advert_versions(make("listing_rows", *rows)).where("short_job_link like '%X-1'").orderBy("version").collect()
    # No card was listed on the third day at all, so it interrupts nothing; the fifth day does.
    assert [(r.version, r.valid_from, r.valid_to, r.n_days, r.is_current) for r in found] == [
        (1, day(1), day(2), 2, False), (2, day(4), day(4), 1, False), (3, day(6), day(6), 1, True),
    ]


def test_of_several_earlier_adverts_the_last_to_end_counts(make):
    post = {"role": "Porter - Nights", "compass": "City Hospital - North - Leeds"}
    rows = [
        card(1, 1, "A-1", **post), card(2, 9, "B-1", **post), card(3, 9, "C-1", **post), card(4, 12, "D-1", **{**post, "role": "PORTER - nights"}),
        card(5, 12, "E-1", **{**post, "compass": "city hospital - North - Leeds"}), card(6, 12, "F-1", role="Porter - Nights", compass=" - Leeds"),
        card(7, 45, "G-1", **post), card(8, 20, "H-1", closing_date="1 March 2024", role="Cook", compass="Ward"), card(9, 20, "I-1", role="Cook", compass="Ward"),
    ]
    listing = make("listing_rows", *rows)
    sheets = make("taxonomy", {"dictionary": "HCA_Keywords", "keyword": "porter", "seq": 1})
    found = readvertised.readvertised_posts(listing, sheets)
    got = {r.advert_key: (r.earlier_advert_key, r.days_between, r.profession) for r in found.collect()}
    # Of the two that ended on the ninth day, the greater key; the cook's first advert had closed before it was listed.
    assert got == {"B-1": ("A-1", 8, "HCA"), "C-1": ("A-1", 8, "HCA"), "D-1": ("C-1", 3, "HCA")}
    summary = {r.profession: (r.n_adverts, r.n_readvertised) for r in readvertised.readvertised_by_profession(listing, sheets, found).collect()}
    assert summary == {"HCA": (7, 3), None: (2, 0)}


def test_audit_counts_copies_and_missing_pages_once(make):
    rows = [card(1, 1, "A-1"), card(1, 1, "A-1"), card(2, 1, "B-1", page_number=4), {**card(3, 1, ""), "job_url": "-"}, {**card(4, 3, "A-1"), "scrap_date": day(2)}]
    listing = make("listing_rows", *rows)
    found = [r.asDict() for r in audit.daily_snapshot_audit(listing).orderBy("snapshot_date").collect()]
    counts = ["n_rows", "n_copies", "n_without_link", "n_misdated", "pages_missing", "n_adverts", "n_new", "n_gone"]
    assert [[r[c] for c in counts] for r in found] == [[3, 1, 1, 0, 2, 2, 2, 0], [1, 0, 0, 1, 0, 1, 0, 1]]
    assert audit.without_link(listing).count() == 1


def test_marks_end_a_phrase(make):
    listing = make("listing_rows", card(1, 1, "A-1", role="Data Analyst - Nights"), card(2, 1, "B-1", role="data data DATA"), card(3, 1, "C-1", role="Nurse Data"))
    found = market.unclassified_title_phrases(listing, make("taxonomy", {"dictionary": "HCA_Keywords", "keyword": "porter", "seq": 1}))
    assert {tuple(r) for r in found.collect()} == {
        ("data", 1, 2, 1), ("analyst", 1, 1, 0), ("nights", 1, 1, 0), ("data analyst", 2, 1, 0), ("data data", 2, 1, 0), ("data data data", 3, 1, 0),
    }


def test_quartiles_interpolate(make):
    pay = [20000, 21000, 25000, 40000]
    listing = make("listing_rows", *[card(i, 4, f"A-{i}", salary=f"\u00a3{p:,} a year") for i, p in enumerate(pay)], card(9, 4, "A-9", salary="\u00a312 an hour"))
    details = make("detail_rows", *[
        {"seq": i, "file_name": "", "feed": "first_seen", "scraped_date": day(4), "job_url_hit": f"{URL}A-{i}?x=1", "band": "Band 3"} for i in range(10)
    ])
    (row,) = market.band_pay_spread(listing, details).collect()
    assert row.week_start == dt.date(2024, 3, 4)
    assert tuple(row)[2:] == (4, 20000.0, 20750.0, 23000.0, 28750.0, 40000.0, 20750.0, 28750.0, False)


def test_frontier_lists_every_page_of_a_day(spark):
    counts = spark.createDataFrame([(1, day(1), 2), (2, day(1), 3), (3, day(2), None), (4, day(3), 0)], "fetch_id long, fetch_date date, page_count int")
    found = fetch.page_frontier(counts, "/search?page=").orderBy("page").collect()
    assert [tuple(r) for r in found] == [(day(1), n, f"/search?page={n}") for n in (1, 2, 3)]
