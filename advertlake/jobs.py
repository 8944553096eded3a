"""One entry point per named query: ``job(spark, tables_dir) -> DataFrame``.

Each job reads the stored tables it needs from ``tables_dir`` and runs the
library's operators with their default parameters. Jobs that publish tables
keep them under the session's checkpoint folder, where a new run replaces what
the last one published, and return the table read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from advertlake.operators import (
    audit, changes, classify, dedup, fetch, history, keys, legacy, lifecycle, market, novelty, privacy, readvertised, selection, state, taxonomy, values,
)
from advertlake.sources import pages, scans, versions
from advertlake.plans import daily, masters, reports
from advertlake.session import published_dir, table, work_dir


def _listing(spark: SparkSession, d: str) -> DataFrame:
    return table(spark, d, "listing_rows")


def _detail(spark: SparkSession, d: str) -> DataFrame:
    return table(spark, d, "detail_rows")


def advert_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean URL, strict and lenient codes and short link of every listing row."""
    return keys.advert_keys(_listing(spark, tables_dir))


def search_keyword_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search keyword that led to each listed advert."""
    return keys.search_keywords(_listing(spark, tables_dir))


def conform_detail_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One URL column and derived keys for every detail row."""
    return keys.conform_detail(_detail(spark, tables_dir))


def backfill_url_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh rows with URLs rebuilt from the reference number."""
    return keys.backfill_url(_detail(spark, tables_dir))


def dedup_by_link_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First listing row per day and short link."""
    return dedup.dedup_by_link(_listing(spark, tables_dir))


def distinct_links_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct short links with first and last listing day."""
    return dedup.distinct_links(_listing(spark, tables_dir))


def high_watermark_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest listing day and the day before it."""
    return dedup.high_watermark(_listing(spark, tables_dir))


def _published(spark: SparkSession, name: str, df: DataFrame, partition_by: Sequence[str] = (), arranged: bool = False) -> DataFrame:
    """Publish ``df`` as a whole table, which replaces the one published before, and read it back."""
    path = published_dir(spark, name)
    versions.replace_table(df, path, partition_by, arranged=arranged)
    return versions.read_table(spark, path)


def latest_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every advert's latest state on the default run date, published as a table and read back."""
    return _published(spark, "latest_state", state.latest_state(_listing(spark, tables_dir)))


def active_jobs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open adverts with their latest details on the default run date, published as a table and read back."""
    return _published(spark, "active_jobs", state.active_jobs(_listing(spark, tables_dir), _detail(spark, tables_dir)))


def latest_detail_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest detail row of every advert."""
    return state.latest_detail(_detail(spark, tables_dir)).select("short_job_link", "seq", "scraped_date", "feed", "band")


def last_detail_per_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last detail row of each advert per fetch day."""
    return state.last_detail_per_day(_detail(spark, tables_dir)).select("scraped_date", "short_job_link", "seq", "feed")


def active_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active adverts on every listing day."""
    return state.active_count(_listing(spark, tables_dir))


def _raw_pages(spark: SparkSession, d: str) -> DataFrame:
    return table(spark, d, "raw_pages")


def salary_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric bounds of every distinct salary text."""
    return values.salary_ranges(_listing(spark, tables_dir))


def parse_closing_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct closing-date text parsed to a date."""
    return values.closing_dates(_listing(spark, tables_dir))


def band_grade_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct band text as pay band or grade."""
    return values.band_grades(_detail(spark, tables_dir))


def normalise_title_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct title normalised for keyword matching."""
    return values.normalised_titles(_listing(spark, tables_dir))


def flatten_description_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptions flattened to one line."""
    return values.flattened_descriptions(_detail(spark, tables_dir))


def strip_markup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reference numbers with markup reduced to text."""
    return values.clean_references(_detail(spark, tables_dir))


def scan_raw_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored pages that were fetched successfully."""
    return scans.scan_raw_pages(_raw_pages(spark, tables_dir))


def scan_by_file_name_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail rows from files named exactly <stem>_YYYY-MM-DD.csv."""
    rows = scans.scan_by_file_name(_detail(spark, tables_dir).select("seq", "file_name", "feed"))
    return rows.select("seq", "file_name", "file_date", "feed")


def snapshot_date_from_path_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing rows dated by file name."""
    return scans.snapshot_date_from_path(_listing(spark, tables_dir))


def scan_latest_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the newest listing file."""
    rows = _listing(spark, tables_dir).select("seq", "file_name", "job_url", "role")
    return scans.scan_latest_snapshot(rows)


def new_jobs_master_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every advert key on its first listing day (not written)."""
    return novelty.new_jobs(_listing(spark, tables_dir)).select(*novelty.NEW_JOBS_COLUMNS)


def daily_new_adverts_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default day's merged snapshot rows (not written)."""
    return novelty.daily_new_adverts(_listing(spark, tables_dir), _detail(spark, tables_dir))


def merged_master_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day's new adverts with first-seen details (not written)."""
    return novelty.merged_adverts(_listing(spark, tables_dir), _detail(spark, tables_dir))


def new_count_by_keyword_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New adverts per day and search keyword."""
    return novelty.new_count_by_keyword(_listing(spark, tables_dir))


def refresh_queue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Previously active links to read again."""
    return selection.refresh_queue(table(spark, tables_dir, "prior_active"))


def backfill_batches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest snapshot's links in three backfill batches."""
    return selection.backfill_batches(_listing(spark, tables_dir))


def fetch_triage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch outcome per page and day."""
    return fetch.fetch_triage(_raw_pages(spark, tables_dir))


def timeline_cases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timeline alignment case of every listed advert."""
    return history.timeline_cases(
        history.listing_days_per_link(_listing(spark, tables_dir)),
        history.detail_days_per_link(_detail(spark, tables_dir)),
    )


def salary_change_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary change flag and change day per advert and listing day."""
    return history.salary_change_dates(_listing(spark, tables_dir))


def _taxonomy(spark: SparkSession, d: str) -> DataFrame:
    return table(spark, d, "taxonomy")


def prepare_taxonomy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword sheets as one clean dictionary table."""
    return taxonomy.prepare_taxonomy(_taxonomy(spark, tables_dir))


def title_keyword_matches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dictionary keywords found in each listed title."""
    prepared = taxonomy.prepare_taxonomy(_taxonomy(spark, tables_dir))
    return taxonomy.title_keyword_matches(taxonomy.titles(_listing(spark, tables_dir)), prepared)


def profession_tags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profession of each listed title."""
    return classify.profession_tags(_listing(spark, tables_dir), _taxonomy(spark, tables_dir))


def title_speciality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speciality and major speciality of each listed title."""
    return classify.title_speciality(_listing(spark, tables_dir), _taxonomy(spark, tables_dir))


def keywords_to_specialities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Doctor-dictionary keywords and major specialities of each listed title."""
    return classify.keywords_to_specialities(_listing(spark, tables_dir), _taxonomy(spark, tables_dir))


def extract_listing_cards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Advert cards of every stored result page."""
    return pages.listing_cards(_raw_pages(spark, tables_dir))


def listing_snapshot_from_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each crawl day's adverts from stored result pages, written by day and read back."""
    return _published(spark, "listing_snapshot", pages.listing_snapshot(_raw_pages(spark, tables_dir)), ["scrap_date"])


def extract_page_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of result pages read from each stored result page."""
    return pages.page_counts(_raw_pages(spark, tables_dir)).select("fetch_id", "page_count")


def page_frontier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result-page URLs to fetch per crawl day."""
    return fetch.page_frontier(pages.page_counts(_raw_pages(spark, tables_dir)))


def extract_person_spec_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Essential and desirable lists of every stored advert page."""
    return pages.person_spec(pages.raw_details(_raw_pages(spark, tables_dir)))


def extract_employer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employer block of every stored advert page."""
    return pages.employer(pages.raw_details(_raw_pages(spark, tables_dir)))


def extract_contact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contact block of every stored advert page."""
    return pages.contact(pages.raw_details(_raw_pages(spark, tables_dir)))


def extract_advert_details_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detail snapshot row of every stored advert page."""
    return pages.advert_details(_raw_pages(spark, tables_dir))


def listing_master_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the listing master, write it partitioned by day and read it back."""
    return _published(spark, "listing_master", masters.listing_master(_listing(spark, tables_dir)), ["snapshot_date"], arranged=True)


def new_jobs_master_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the new-adverts master, write it partitioned by day and read it back."""
    return _published(spark, "new_jobs_master", masters.new_jobs_master(_listing(spark, tables_dir)), ["snapshot_date"])


def merged_master_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the merged master, write it partitioned by day and read it back."""
    df = masters.merged_master(_listing(spark, tables_dir), _detail(spark, tables_dir))
    return _published(spark, "merged_master", df, ["snapshot_date"])


def detail_master_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the detail master, write it partitioned by day and feed and read it back."""
    df = masters.detail_master(_detail(spark, tables_dir)).select(*masters.DETAIL_MASTER_COLUMNS)
    return _published(spark, "detail_master", df, ["scraped_date", "feed"], arranged=True)


def compact_snapshots_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact all refresh files into one day-partitioned table and read it back.

    ``masters.detail_master_from_compacted`` takes it in place of these files.
    """
    compacted = masters.compact_snapshots(_detail(spark, tables_dir))
    return _published(spark, "compact_snapshots", compacted, ["scraped_date"]).select(*masters.COMPACT_COLUMNS)


def _prior_active(spark: SparkSession, d: str) -> DataFrame:
    return table(spark, d, "prior_active")


def daily_new_adverts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the default day: write its four snapshots and return the merged one."""
    out = published_dir(spark, "daily_snapshots")
    return daily.daily_snapshots(spark, _listing(spark, tables_dir), _detail(spark, tables_dir), state.DEFAULT_AS_OF, out)


def advert_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timelines of the previously active adverts, with last rows and the active list."""
    detail_master = masters.detail_master(_detail(spark, tables_dir))
    return history.advert_history(_listing(spark, tables_dir), detail_master, _prior_active(spark, tables_dir))


def history_active_jobs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Still-active previously listed adverts from their history, with details of the newest detail day."""
    detail_master = masters.detail_master(_detail(spark, tables_dir))
    timeline = history.advert_history(_listing(spark, tables_dir), detail_master, _prior_active(spark, tables_dir))
    return history.history_active_jobs(timeline, detail_master)


def categorised_jobs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open adverts, published as a table, with profession and speciality, as the 29-column report."""
    active = active_jobs_job(spark, tables_dir)
    return reports.categorised_report(active, _taxonomy(spark, tables_dir))


def export_csv_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the open adverts as one CSV report and read it back."""
    active = state.active_jobs(_listing(spark, tables_dir), _detail(spark, tables_dir))
    return reports.export_active_jobs(spark, active, work_dir(spark, "active_jobs_csv"))


def refresh_details_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-read queued previously active adverts from stored pages into a refresh snapshot."""
    out = work_dir(spark, "refresh_details")
    return daily.refresh_details(spark, _prior_active(spark, tables_dir), _raw_pages(spark, tables_dir), out)


def daily_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole daily workload on the default run date; returns the published report."""
    return daily.daily_run(
        spark,
        _listing(spark, tables_dir),
        _detail(spark, tables_dir),
        _raw_pages(spark, tables_dir),
        _taxonomy(spark, tables_dir),
        state.DEFAULT_AS_OF,
        work_dir(spark, "daily_run"),
    )


def legacy_profession_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Older classifier's profession of each listed title."""
    return legacy.legacy_profession(spark, _listing(spark, tables_dir), _taxonomy(spark, tables_dir))


def legacy_primary_speciality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Older classifier's primary major speciality of each listed title."""
    return legacy.legacy_primary_speciality(spark, _listing(spark, tables_dir), _taxonomy(spark, tables_dir))


def legacy_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Older classifier's publication report over the previously active adverts."""
    listing = _listing(spark, tables_dir)
    detail_master = masters.detail_master(_detail(spark, tables_dir))
    prior = _prior_active(spark, tables_dir)
    timeline = history.advert_history(listing, detail_master, prior)
    taxonomy_rows = _taxonomy(spark, tables_dir)
    return legacy.legacy_report(spark, timeline, detail_master, masters.listing_master(listing), taxonomy_rows, prior)


def advert_lifetime_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each listed advert stayed on the board and how its listing ended."""
    return lifecycle.advert_lifetime(_listing(spark, tables_dir), _taxonomy(spark, tables_dir))


def lifetime_by_profession_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Advert lifetimes and listing outcomes per profession and employer."""
    lifetime = lifecycle.advert_lifetime(_listing(spark, tables_dir), _taxonomy(spark, tables_dir))
    return lifecycle.lifetime_by_profession(lifetime)


def employer_hiring_volume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New adverts per employer and week, with the share still open at the week's end."""
    return lifecycle.employer_hiring_volume(_listing(spark, tables_dir))


def salary_changes_by_profession_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary changes while listed, per profession and direction."""
    return lifecycle.salary_changes_by_profession(_listing(spark, tables_dir), _taxonomy(spark, tables_dir))


def weekly_profession_demand_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New adverts per profession, week and pay unit, with their advertised pay."""
    return lifecycle.weekly_profession_demand(_listing(spark, tables_dir), _taxonomy(spark, tables_dir))


def closing_date_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closing dates moved while listed, per profession and employer."""
    return lifecycle.closing_date_changes(_listing(spark, tables_dir), _taxonomy(spark, tables_dir))


def readvertised_posts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts advertised again within 28 days, published with a summary per profession."""
    listing, sheets = _listing(spark, tables_dir), _taxonomy(spark, tables_dir)
    found = _published(spark, "readvertised_posts", readvertised.readvertised_posts(listing, sheets))
    _published(spark, "readvertised_by_profession", readvertised.readvertised_by_profession(listing, sheets, found))
    return found


def advert_page_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes of every field of the advert pages between successive reads."""
    return changes.advert_page_changes(_detail(spark, tables_dir))


def advert_versions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which each advert's card stayed the same."""
    return changes.advert_versions(_listing(spark, tables_dir))


def active_jobs_changes_job(
    spark: SparkSession, tables_dir: str, previous: str = "2024-04-29", as_of: str = state.DEFAULT_AS_OF
) -> DataFrame:
    """Publish the open adverts of ``as_of`` and return how they differ from those of ``previous``."""
    listing, details = _listing(spark, tables_dir), _detail(spark, tables_dir)
    older = _published(spark, "active_jobs", state.active_jobs(listing, details, previous))
    newer = _published(spark, "active_jobs", state.active_jobs(listing, details, as_of))
    return changes.active_jobs_changes(older, newer)


def band_pay_spread_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Advertised yearly pay per pay band and week, against the band's usual range."""
    return market.band_pay_spread(_listing(spark, tables_dir), _detail(spark, tables_dir))


def vacancies_by_area_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open adverts on the default run date per postcode area and profession."""
    active = state.active_jobs(_listing(spark, tables_dir), _detail(spark, tables_dir))
    return market.vacancies_by_area(active, _taxonomy(spark, tables_dir))


def requirements_by_profession_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What employers ask for, per profession."""
    return market.requirements_by_profession(_detail(spark, tables_dir), _taxonomy(spark, tables_dir))


def unclassified_title_phrases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phrases of titles without a profession, to extend the keyword sheets."""
    return market.unclassified_title_phrases(_listing(spark, tables_dir), _taxonomy(spark, tables_dir))


def daily_snapshot_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit every listing day; rows without a link go to a table of their own."""
    listing = _listing(spark, tables_dir)
    _published(spark, "listing_quarantine", audit.without_link(listing))
    return audit.daily_snapshot_audit(listing)


ERASED_COLUMNS = [
    "seq", "feed", "scraped_date", "short_job_link", "erased", "contact_person_position", *privacy.CONTACT_COLUMNS, *privacy.TEXT_COLUMNS,
]


def erase_old_contacts_job(spark: SparkSession, tables_dir: str, keep_from: str = "2024-04-01") -> DataFrame:
    """Replace the detail master by one without contact persons of adverts no longer listed from a day on.

    Earlier versions of the master keep them until the folders that
    ``versions.unused_folders`` names are removed.
    """
    parts = ["scraped_date", "feed"]
    full = _published(spark, "detail_master_with_texts", masters.detail_master(_detail(spark, tables_dir)), parts, arranged=True)
    cleaned = privacy.erase_old_contacts(full, _listing(spark, tables_dir), keep_from, parts)
    return _published(spark, "detail_master_with_texts", cleaned, parts, arranged=True).select(*ERASED_COLUMNS)
