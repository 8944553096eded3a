"""Erasing contact persons. Names, addresses and numbers are made up for the test."""

from __future__ import annotations

import datetime as dt

from advertlake.operators import privacy
from tests.conftest import rows_of_spark

URL = "https://jobs.example.org/candidate/jobadvert/"
COLUMNS = ["short_job_link", *privacy.CONTACT_COLUMNS, *privacy.TEXT_COLUMNS]


def test_contacts_of_unlisted_adverts_are_erased(spark):
    text = "Ask ANN LEE or Ann Lee-Smith (a.lee+x@mail.example), not Joann Lee; tel 020 (1)."
    rows = [
        (URL + "OLD", " Ann Lee ", "a.lee+x@mail.example", "020 (1)", text, None, "Ann  Lee", "ann lee2 ann lee"),
        (URL + "NEW", "Ann Lee", "-", None, text, None, "Ann Lee", ""),
        (None, "-", "", "Ann", "Ann - Ann", None, None, "banned"),
        (URL + "ODD", r"A\Eb.*", "A", None, r"a\eb.* A\Ebcc a.", None, None, None),
    ]
    master = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in COLUMNS))
    listed = [("listing_page_all_2024-04-02.csv", None, URL + "NEW?a=1"), ("listing_page_all_2024-03-31.csv", None, URL + "OLD?a=1")]
    listing = spark.createDataFrame(listed, "file_name string, scrap_date date, job_url string")
    once = privacy.erase_old_contacts(master, listing, dt.date(2024, 4, 1))
    found = {r.short_job_link: tuple(r)[1:] for r in once.collect()}
    removed = "Ask [removed] or [removed]-Smith ([removed]), not Joann Lee; tel [removed]."
    assert found[URL + "OLD"] == (None, None, None, removed, None, "Ann  Lee", "ann lee2 [removed]", True)
    assert found[URL + "NEW"] == ("Ann Lee", "-", None, text, None, "Ann Lee", "", False)
    assert found[None] == (None, None, None, "[removed] - [removed]", None, None, "banned", True)
    assert found[URL + "ODD"] == (None, None, None, r"[removed] [removed]\Ebcc [removed].", None, None, None, True)
    twice = privacy.erase_old_contacts(once.drop("erased"), listing, dt.date(2024, 4, 1))
    assert rows_of_spark(twice) == rows_of_spark(once)
