"""Extraction of listing cards and advert details from stored pages.

Each page is parsed once, on an executor, inside ``mapInPandas``; only the
columns the parser needs (``fetch_id`` and ``html``, already filtered to
status 200 and the page kind at the Parquet scan) cross into Python. The
parser returns raw element texts; labels, white space and joins are then
applied as Spark expressions. A missing element blanks only its field and a
malformed page never fails the job.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, IntegerType, LongType, StringType, StructField, StructType

from advertlake.functions import dates, text, urls
from advertlake.operators.dedup import first_per_key
from advertlake.sources import html
from advertlake.session import ship_package
from advertlake.sources.scans import scan_raw_pages

# Selectors of the board's result pages.
CARD_CLASSES = ("nhsuk-list-panel", "search-result", "nhsuk-u-padding-3")
CARD_TITLE_CLASSES = ("nhsuk-grid-column-two-thirds",)
CARD_EMPLOYER_CLASSES = ("nhsuk-u-font-weight-bold",)
CARD_SALARY_CLASSES = ("marginBt",)
CARD_DATA_TEST = {
    "closing_date": "search-result-closingDate",
    "employment_type": "search-result-jobType",
    "working_pattern": "search-result-workingPattern",
}
PAGINATION_LIST_CLASSES = ("nhsuk-pagination__list",)
PAGINATION_LINK_CLASSES = ("nhsuk-pagination__link",)

# Selectors of the board's advert pages.
TITLE_CLASSES = ("nhsuk-heading-xl", "nhsuk-u-margin-bottom-2", "word-wrap")
DESCRIPTION_CLASSES = ("hide-mobile",)
TEXT_IDS = {
    "job_summary": "job_overview",
    "main_duties_of_the_job": "job_description",
    "about_us": "about_organisation",
    "date_posted": "date_posted",
    "band": "payscheme-band",
}
REFERENCE_IDS = ("trac-job-reference", "job_reference_number")
ESSENTIAL_CLASSES = ("nhsuk-list", "nhsuk-list--bullet", "nhsuk-u-margin-bottom-2")
DESIRABLE_CLASSES = ("nhsuk-list", "nhsuk-list--bullet", "nhsuk-u-margin-bottom-4")
BACKGROUND_CHECK_ID = "dbs-container"
BACKGROUND_CHECK_LABEL = "Disclosure and Barring Service Check"
EMPLOYER_IDS = {
    "employer_name": "employer_name_details",
    "address_line_1": "employer_address_line_1",
    "address_line_2": "employer_address_line_2",
    "town": "employer_town",
    "county": "employer_county",
    "employer_post_code": "employer_postcode",
    "employer_website": "employer_website_url",
}
ADDRESS_PARTS = ("address_line_1", "address_line_2", "town", "county", "employer_post_code")
CONTACT_BLOCK_ID = "contact_details"
CONTACT_IDS = {
    "contact_person_position": "contact_details_job_title",
    "contact_person_name": "contact_details_name",
    "contact_person_email": "contact_details_email",
    "contact_person_number": "contact_details_number",
}

_S = StringType()

CARD_SCHEMA = StructType(
    [StructField("fetch_id", LongType()), StructField("url", _S), StructField("fetch_date", DateType()),
     StructField("card_position", IntegerType())]
    + [StructField(c, _S) for c in ("role", "href", "compass", "salary", *CARD_DATA_TEST)]
)
SNAPSHOT_COLUMNS = [
    "scrap_date", "short_job_link", "job_code", "job_url_hit", "role", "job_url", "compass", "salary", *CARD_DATA_TEST,
    "page_number", "url_hit",
]
PAGE_COUNT_SCHEMA = StructType([StructField("fetch_id", LongType()), StructField("fetch_date", DateType()), StructField("pagination_text", _S)])
DETAIL_RAW_FIELDS = (
    "job_title", "job_description", *TEXT_IDS, "reference_primary", "reference_secondary",
    "disclosure_and_barring_service_check", *EMPLOYER_IDS, "contact_block", *CONTACT_IDS,
)
DETAIL_SCHEMA = StructType(
    [StructField("fetch_id", LongType()), StructField("url", _S), StructField("fetch_date", DateType())]
    + [StructField(c, _S) for c in DETAIL_RAW_FIELDS]
    + [StructField("essential_lists", ArrayType(_S)), StructField("desirable_lists", ArrayType(_S))]
)


def _cards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = [f.name for f in CARD_SCHEMA.fields]
    for batch in batches:
        out = []
        for fetch_id, url, day, page in zip(batch["fetch_id"], batch["url"], batch["fetch_date"], batch["html"]):
            root = html.parse(page)
            for pos, card in enumerate(root.find_all("li", CARD_CLASSES), start=1):
                link = card.find("a")
                row = {
                    "fetch_id": fetch_id,
                    "url": url,
                    "fetch_date": day,
                    "card_position": pos,
                    "role": html.text_of(card.find("div", CARD_TITLE_CLASSES)),
                    "href": None if link is None else link.attrs.get("href"),
                    "compass": html.text_of(card.find("h3", CARD_EMPLOYER_CLASSES)),
                    "salary": html.text_of(card.find("li", CARD_SALARY_CLASSES)),
                }
                for name, test in CARD_DATA_TEST.items():
                    row[name] = html.text_of(card.find("li", data_test=test))
                out.append(row)
        yield pd.DataFrame(out, columns=cols)


def _page_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for fetch_id, fetch_date, page in zip(batch["fetch_id"], batch["fetch_date"], batch["html"]):
            root = html.parse(page)
            found = None
            for ul in root.find_all("ul", PAGINATION_LIST_CLASSES):
                found = ul.find("a", PAGINATION_LINK_CLASSES)
                if found is not None:
                    break
            out.append({"fetch_id": fetch_id, "fetch_date": fetch_date, "pagination_text": html.text_of(found)})
        yield pd.DataFrame(out, columns=["fetch_id", "fetch_date", "pagination_text"])


def _detail_row(fetch_id: int, url: str, fetch_date, page: str) -> dict:
    root = html.parse(page)
    row: dict = {"fetch_id": fetch_id, "url": url, "fetch_date": fetch_date}
    row["job_title"] = html.text_of(root.find("h1", TITLE_CLASSES))
    row["job_description"] = html.text_of(root.find("div", DESCRIPTION_CLASSES))
    for name, element_id in TEXT_IDS.items():
        row[name] = html.text_of(root.find("p", id=element_id))
    row["reference_primary"] = html.text_of(root.find("p", id=REFERENCE_IDS[0]))
    row["reference_secondary"] = html.text_of(root.find("p", id=REFERENCE_IDS[1]))
    row["disclosure_and_barring_service_check"] = html.text_of(root.find("div", id=BACKGROUND_CHECK_ID))
    for name, element_id in EMPLOYER_IDS.items():
        row[name] = html.text_of(root.find("p", id=element_id))
    block = root.by_id(CONTACT_BLOCK_ID)
    row["contact_block"] = None if block is None else ""
    for name, element_id in CONTACT_IDS.items():
        row[name] = None if block is None else html.text_of(block.by_id(element_id))
    row["essential_lists"] = [ul.text() for ul in root.find_all("ul", ESSENTIAL_CLASSES)]
    row["desirable_lists"] = [ul.text() for ul in root.find_all("ul", DESIRABLE_CLASSES)]
    return row


def _details(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = [f.name for f in DETAIL_SCHEMA.fields]
    for batch in batches:
        rows = [
            _detail_row(i, u, d, p)
            for i, u, d, p in zip(batch["fetch_id"], batch["url"], batch["fetch_date"], batch["html"])
        ]
        yield pd.DataFrame(rows, columns=cols)


def _clean_label(c: Column | str, label: str) -> Column:
    return dates.trim_ws(text.strip_prefix_label(dates.trim_ws(c), label))


def _cleaned_cards(raw_pages: DataFrame) -> DataFrame:
    """Cards of every stored result page with the page's URL and day."""
    ship_package(raw_pages.sparkSession)
    pages = scan_raw_pages(raw_pages, "listing").select("fetch_id", "url", "fetch_date", "html")
    raw = pages.mapInPandas(_cards, CARD_SCHEMA)
    return raw.select(
        "fetch_id",
        "url",
        "fetch_date",
        "card_position",
        dates.trim_ws("role").alias("role"),
        F.concat(F.lit(urls.SITE_ROOT), F.col("href")).alias("job_url"),
        text.employer_line("compass").alias("compass"),
        dates.trim_ws(text.strip_prefix_label(text.collapse_ws("salary"), text.FIELD_LABELS["salary"])).alias("salary"),
        *[_clean_label(c, text.FIELD_LABELS[c]).alias(c) for c in CARD_DATA_TEST],
    )


def listing_cards(raw_pages: DataFrame) -> DataFrame:
    """One row per advert card of every stored result page, in card order."""
    return _cleaned_cards(raw_pages).drop("url", "fetch_date")


def listing_snapshot(raw_pages: DataFrame) -> DataFrame:
    """Each crawl day's adverts from its stored result pages, one row per day and short link.

    An advert on several pages, or on a page stored twice that day, keeps its
    first card by page number (unnumbered pages last), fetch and position.
    Cards without a link are left out; missing fields stay NULL.
    """
    cards = _cleaned_cards(raw_pages).where(F.col("job_url").isNotNull())
    page = F.regexp_extract("url_hit", r"^.*page=(\d+)$", 1)
    keyed = cards.withColumnsRenamed({"url": "url_hit", "fetch_date": "scrap_date"}).withColumns({
        "page_number": F.nullif(page, F.lit("")).try_cast("int"),
        "job_url_hit": urls.strip_keyword_param("job_url"),
    })
    keyed = keyed.withColumns({
        "short_job_link": urls.short_link("job_url_hit"), "job_code": urls.job_code_strict("job_url_hit"),
    })
    order = [F.col("page_number").asc_nulls_last(), F.col("fetch_id"), F.col("card_position")]
    return first_per_key(keyed, ["scrap_date", "short_job_link"], order).select(*SNAPSHOT_COLUMNS)


def page_counts(raw_pages: DataFrame) -> DataFrame:
    """Number of result pages read from each stored result page, with the day of its fetch.

    The integer after the last ``of `` in the first pagination link; NULL
    when there is no link or no integer follows.
    """
    ship_package(raw_pages.sparkSession)
    pages = scan_raw_pages(raw_pages, "listing").select("fetch_id", "fetch_date", "html")
    raw = pages.mapInPandas(_page_counts, PAGE_COUNT_SCHEMA)
    t = F.col("pagination_text")
    tail = F.substring_index(t, "of ", -1)
    digits = F.nullif(F.regexp_extract(tail, r"^(\d+)", 1), F.lit(""))
    count = F.when(t.contains("of "), digits.try_cast("int"))
    return raw.select("fetch_id", "fetch_date", count.alias("page_count"))


def raw_details(raw_pages: DataFrame) -> DataFrame:
    """Raw element texts of every stored advert page (one parse per page)."""
    ship_package(raw_pages.sparkSession)
    pages = scan_raw_pages(raw_pages, "detail").select("fetch_id", "url", "fetch_date", "html")
    return pages.mapInPandas(_details, DETAIL_SCHEMA)


def _spec(lists: str, i: int) -> Column:
    distinct = F.array_distinct(F.col(lists))
    return text.bullets_to_sentences(F.get(distinct, i))


def person_spec(raw: DataFrame) -> DataFrame:
    """Essential and desirable lists: 1st, 2nd, 3rd distinct lists of each kind."""
    return raw.select("fetch_id", *_person_spec_cols())


def _person_spec_cols() -> list[Column]:
    return [
        _spec("essential_lists", 0).alias("qualification_essentials"),
        _spec("desirable_lists", 0).alias("qualification_desirable"),
        _spec("essential_lists", 1).alias("experience_essentials"),
        _spec("desirable_lists", 1).alias("experience_desirable"),
        _spec("essential_lists", 2).alias("additional_criteria_essentials"),
        _spec("desirable_lists", 2).alias("additional_criteria_desirable"),
    ]


def employer(raw: DataFrame) -> DataFrame:
    """Employer name, address, postcode and website.

    The address joins the non-empty trimmed parts with single spaces and is
    NULL when any of its five elements is absent (an empty one is skipped).
    """
    return raw.select("fetch_id", *_employer_cols())


def _employer_cols() -> list[Column]:
    parts = [dates.trim_ws(p) for p in ADDRESS_PARTS]
    all_present = F.lit(True)
    for p in ADDRESS_PARTS:
        all_present = all_present & F.col(p).isNotNull()
    address = F.array_join(F.filter(F.array(*parts), lambda s: s != F.lit("")), " ")
    website = F.replace(dates.trim_ws("employer_website"), F.lit(text.FIELD_LABELS["website"]), F.lit(""))
    return [
        dates.trim_ws("employer_name").alias("employer_name"),
        F.when(all_present, address).alias("employer_address"),
        dates.trim_ws("employer_post_code").alias("employer_post_code"),
        website.alias("employer_website"),
    ]


def contact(raw: DataFrame) -> DataFrame:
    """Contact person's position, name, mail and phone, read inside the contact block only."""
    return raw.select("fetch_id", *_contact_cols())


def _contact_cols() -> list[Column]:
    return [dates.trim_ws(c).alias(c) for c in CONTACT_IDS]


def advert_details(raw_pages: DataFrame) -> DataFrame:
    """The 26-column detail snapshot row of every stored advert page.

    Texts are trimmed; the description is flattened to one line; the
    reference is the first of its two ids; the background-check text loses
    its heading; dates stay as displayed, as in the stored detail files.
    """
    raw = raw_details(raw_pages)
    bgc = dates.trim_ws(F.replace(dates.trim_ws("disclosure_and_barring_service_check"),
                                  F.lit(BACKGROUND_CHECK_LABEL), F.lit("")))
    return raw.select(
        "fetch_id",
        dates.trim_ws("job_title").alias("job_title"),
        F.col("job_summary"),
        F.col("main_duties_of_the_job"),
        F.col("about_us"),
        text.flatten_description("job_description", repeated=True).alias("job_description"),
        dates.trim_ws("date_posted").alias("date_posted"),
        dates.trim_ws("band").alias("band"),
        dates.trim_ws(F.coalesce("reference_primary", "reference_secondary")).alias("job_reference_number"),
        *_person_spec_cols(),
        F.regexp_replace(bgc, r"\n", "").alias("disclosure_and_barring_service_check"),
        *_employer_cols(),
        *_contact_cols(),
        urls.strip_keyword_param("url").alias("job_url_hit"),
        urls.page_param("url").alias("page_number"),
        F.col("fetch_date").alias("scraped_date"),
    )
