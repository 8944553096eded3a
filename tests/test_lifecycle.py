"""Advert lifetimes, hiring volume, weekly demand and salary changes on hand-built listing rows.

Each result is checked against a brute-force Python computation over the
same rows, and a few rows are pinned by hand.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import defaultdict

import pytest

from advertlake.operators import lifecycle
from tests.conftest import assert_same
from tests.test_classify import TAXONOMY

BASE = "https://jobs.example.org/candidate/jobadvert/"
LISTING_SCHEMA = (
    "seq long, file_name string, scrap_date date, role string, job_url string, compass string, salary string, "
    "closing_date string"
)

# Made-up cards over four listing days (2024-03-01, -02, -04 and -11; no crawl on the 3rd).
D1, D2, D4, D11 = dt.date(2024, 3, 1), dt.date(2024, 3, 2), dt.date(2024, 3, 4), dt.date(2024, 3, 11)
CARDS = [
    # link, day, title, employer line, salary, closing date
    ("A-1", D1, "Team Secretary", "Alpha Health - Quenford", "£10 an hour", "30 April 2024"),
    ("A-1", D2, "Team Secretary", "Alpha Health - Quenford", "-", "30 April 2024"),
    ("A-1", D4, "Team Secretary", "Alpha Health - Quenford", "£12 an hour", "30 April 2024"),
    ("A-1", D11, "Team Secretary", "Alpha Health - Quenford", "£12 an hour", "30 April 2024"),
    ("B-2", D1, "Estates Engineer", "Beta Trust - North - Kelwell", "£30,000 a year", " 1 March 2024"),
    ("B-2", D1, "Estates Engineer", "Beta Trust - North - Kelwell", "£30,000 a year", " 1 March 2024"),
    ("C-3", D1, "Support Worker", "-", "£30,000 a year", "30 April 2024"),
    ("C-3", D2, "Support Worker", "-", "£25,000 to £27,000 a year", "30 April 2024"),
    ("D-4", D2, "Ward Sister", None, "£20,000 a year", "4 March 2024"),
    ("D-4", D4, "Ward Sister", None, "£10 an hour", "4 March 2024"),
    ("E-5", D4, None, "Solo Employer", None, "not a date"),
    ("F-6", D11, "Consultant-Cardiology", "Alpha Health - Quenford", "Negotiable", "-"),
]


@pytest.fixture(scope="module")
def frames(spark):
    rows = []
    for i, (code, day, role, compass, salary, closing) in enumerate(CARDS, start=1):
        url = f"{BASE}{code}?keyword=x&language=en"
        rows.append((i, f"listing_page_all_{day.isoformat()}.csv", day, role, url, compass, salary, closing))
    # A card without a link, on a day no advert is listed: still a listing day.
    rows.append((99, "listing_page_all_2024-03-12.csv", dt.date(2024, 3, 12), "Nurse", "-", None, None, None))
    listing = spark.createDataFrame(rows, LISTING_SCHEMA)
    taxonomy = spark.createDataFrame(TAXONOMY, "dictionary string, keyword string, major_speciality string, seq int")
    return listing, taxonomy


DAYS = sorted({c[1] for c in CARDS} | {dt.date(2024, 3, 12)})


def _brute_spans():
    by_link = defaultdict(dict)
    for code, day, role, compass, salary, closing in CARDS:
        by_link[BASE + code].setdefault(day, (role, compass, salary, closing))
    out = {}
    for link, per_day in by_link.items():
        days = sorted(per_day)
        last = days[-1]
        later = [d for d in DAYS if d > last]
        out[link] = (days[0], last, len(days), later[0] if later else None, per_day[last])
    return out


def test_lifetime_matches_brute_force(frames):
    listing, taxonomy = frames
    got = {r["short_job_link"]: r for r in lifecycle.advert_lifetime(listing, taxonomy).collect()}
    want = _brute_spans()
    assert set(got) == set(want)
    for link, (first, last, n, missing_from, _) in want.items():
        r = got[link]
        assert (r["first_day"], r["last_day"], r["days_listed"], r["missing_from"]) == (first, last, n, missing_from)


def test_lifetime_outcomes_and_employers(frames):
    listing, taxonomy = frames
    got = {r["short_job_link"].rsplit("/", 1)[1]: r for r in lifecycle.advert_lifetime(listing, taxonomy).collect()}
    # The 12th is the newest listing day (only a card without a link), so nothing is still listed.
    assert got["A-1"]["outcome"] == "withdrawn"
    assert got["B-2"]["outcome"] == "closed" and got["B-2"]["closing_date"] == dt.date(2024, 3, 1)
    assert got["C-3"]["outcome"] == "withdrawn"
    assert got["D-4"]["outcome"] == "closed"
    assert got["E-5"]["outcome"] == "withdrawn" and got["E-5"]["closing_date"] is None
    assert got["A-1"]["employer"] == "Alpha Health"
    assert got["B-2"]["employer"] == "Beta Trust - North"
    assert got["C-3"]["employer"] is None and got["D-4"]["employer"] is None
    assert got["E-5"]["employer"] == "Solo Employer"
    assert got["A-1"]["profession"] == "Admin" and got["B-2"]["profession"] == "Engineer"
    assert got["F-6"]["profession"] == "Doctor"
    assert got["E-5"]["profession"] is None and got["D-4"]["profession"] is None


def test_lifetime_by_profession_adds_up(frames):
    listing, taxonomy = frames
    lifetime = lifecycle.advert_lifetime(listing, taxonomy)
    rows = lifecycle.lifetime_by_profession(lifetime).collect()
    assert sum(r["adverts"] for r in rows) == lifetime.count()
    for r in rows:
        assert r["still_listed"] + r["closed"] + r["withdrawn"] == r["adverts"]
    admin = [r for r in rows if r["profession"] == "Admin"][0]
    assert (admin["adverts"], admin["mean_days_listed"], admin["max_days_listed"]) == (1, 4.0, 4)


def test_hiring_volume_matches_brute_force(frames):
    listing, _ = frames
    got = {(r["employer"], r["week_start"]): (r["new_adverts"], r["open_at_week_end"], r["share_open"])
           for r in lifecycle.employer_hiring_volume(listing).collect()}

    def monday(d):
        return d - dt.timedelta(days=d.weekday())

    week_last = {}
    for d in DAYS:
        week_last[monday(d)] = max(week_last.get(monday(d), d), d)
    lifetime = {r: v for r, v in _brute_spans().items()}
    want = defaultdict(lambda: [0, 0])
    for first, last, _, _, (_, compass, _, _) in lifetime.values():
        employer = None if compass in (None, "-") else compass.rsplit(" - ", 1)[0]
        key = (employer, monday(first))
        want[key][0] += 1
        want[key][1] += last >= week_last[monday(first)]
    assert got == {k: (n, o, o / n) for k, (n, o) in want.items()}
    # The week of 26 February ends on Saturday 2 March: A-1 and C-3 were still listed then, B-2 was not.
    assert got[("Alpha Health", dt.date(2024, 2, 26))] == (1, 1, 1.0)
    assert got[("Beta Trust - North", dt.date(2024, 2, 26))] == (1, 0, 0.0)


def test_salary_changes_skip_missing_days(frames):
    listing, taxonomy = frames
    got = {(r["profession"], r["direction"]): (r["changes"], r["adverts"])
           for r in lifecycle.salary_changes_by_profession(listing, taxonomy).collect()}
    # A-1: £10 -> '-' -> £12 an hour is one rise, not two changes to and from nothing.
    # C-3: £30,000 -> £25,000 to £27,000 a year falls; D-4 changes pay unit; B-2 repeats a card.
    assert got == {("Admin", "up"): (1, 1), ("HCA", "down"): (1, 1), (None, "other"): (1, 1)}


def test_weekly_profession_demand(frames):
    listing, taxonomy = frames
    got = {(r["profession"], r["week_start"], r["pay_unit"]): (r["new_adverts"], r["mean_pay_midpoint"])
           for r in lifecycle.weekly_profession_demand(listing, taxonomy).collect()}
    feb26, mar4, mar11 = dt.date(2024, 2, 26), dt.date(2024, 3, 4), dt.date(2024, 3, 11)
    # Pay is that of each advert's first card: D-4 starts at £20,000 a year, not its later hourly rate;
    # E-5 has no salary and F-6 says 'Negotiable', so both count without a pay unit.
    assert got == {
        ("Admin", feb26, "an hour"): (1, 10.0),
        ("Engineer", feb26, "a year"): (1, 30000.0),
        ("HCA", feb26, "a year"): (1, 30000.0),
        (None, feb26, "a year"): (1, 20000.0),
        (None, mar4, None): (1, None),
        ("Doctor", mar11, None): (1, None),
    }
    assert sum(n for n, _ in got.values()) == len({c[0] for c in CARDS})


def test_closing_date_changes(spark, frames):
    _, taxonomy = frames
    # Made-up cards: X is extended by 14 days (across a day without a readable date), then brought forward
    # by 5; Y keeps its date; Z goes from an unreadable date to a readable one, which is not a move.
    cards = [
        ("X-1", D1, "Team Secretary", "Alpha Health - Quenford", "1 April 2024"),
        ("X-1", D2, "Team Secretary", "Alpha Health - Quenford", "-"),
        ("X-1", D4, "Team Secretary", "Alpha Health - Quenford", "15 April 2024"),
        ("X-1", D11, "Team Secretary", "Alpha Health - Quenford", "10 April 2024"),
        ("Y-2", D1, "Team Secretary", "Alpha Health - Quenford", "1 April 2024"),
        ("Y-2", D2, "Team Secretary", "Alpha Health - Quenford", "1 April 2024"),
        ("Z-3", D1, "Estates Engineer", "Beta Trust - Kelwell", "soon"),
        ("Z-3", D2, "Estates Engineer", "Beta Trust - Kelwell", "5 April 2024"),
    ]
    rows = [(i, f"listing_page_all_{day.isoformat()}.csv", day, role, f"{BASE}{code}?language=en", compass, None, closing)
            for i, (code, day, role, compass, closing) in enumerate(cards, start=1)]
    listing = spark.createDataFrame(rows, LISTING_SCHEMA)
    result = lifecycle.closing_date_changes(listing, taxonomy)
    got = [r.asDict() for r in result.collect()]
    assert got == [{"profession": "Admin", "employer": "Alpha Health", "adverts": 1, "changes": 2, "extensions": 1,
                    "brought_forward": 1, "mean_shift_days": 4.5}]
    # The SQL statement of the result agrees on these rows too.
    folder = tempfile.mkdtemp(prefix="advertlake-moves-")
    listing.toPandas().to_parquet(os.path.join(folder, "listing_rows.parquet"))
    taxonomy.toPandas().to_parquet(os.path.join(folder, "taxonomy.parquet"))
    assert_same(result, folder, lifecycle.CLOSING_DATE_CHANGES_SQL)
