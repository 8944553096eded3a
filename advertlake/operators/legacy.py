"""The older title classifier and its publication report.

It tags a title with three keyword sets (excluded roles, seniority terms,
doctor specialities), runs a substring cascade over the title, and lets the
excluded-role tags override the cascade for titles it labels as doctors.
Sets are compared as sorted sets, so the result never depends on set order,
and lookups are made in lower case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from advertlake.functions import pay, text
from advertlake.operators import taxonomy as tx
from advertlake.operators.dedup import first_per_key
from advertlake.session import broadcast_if_small

# Seniority terms of doctor adverts.
SENIORITY_TERMS = [
    "Junior Doctor", "General Practitioner", "Consultant", "Specialty Doctor", "Specialist", "ST3+ Middle Grade",
    "Locum Consultant", "Senior Consultant", "Sr Consultant", "Sr. Consultant", "Senior Specialist",
]
# Roles that are not doctors even when a speciality is named.
EXCLUDED_ROLES = [
    "HCA", "Healthcare Assistant", "Health Care Assistant", "Nurses", "Nurse", "Sister", "Secretary",
    "Palliative Care", "Administration Assistant", "Administrator", "Receptionist", "MDT", "Clerk",
    "Clerical Officer", "Lab Assistant", "Manager", "Admin Support", "Trainee", "Pharmacist", "Dietitian", "Pharmacy",
]

# Substring cascade: first group whose term occurs in the lower-cased title wins.
CASCADE_NURSE = ["Nurse", "Nursing", "Sister"]
CASCADE_HEALTHCARE = [
    "Therapist", "Psychologist", "Healthcare", "Clinical", "Pharmacist", "Practitioner", "Physician", "Medical",
    "HCA", "Health care assistant", "Midwife",
]
CASCADE_ADMIN = [
    "Admin support", "Admin", "Administrator", "Manager", "Coordinator", "Supervisor", "Lead", "Secretary",
    "Support", "Receptionist", "Clerk", "Clerical officer", "Administration assistant", "Mdt", "Analyst",
    " Business Intelligence",
]
CASCADE_ENGINEER = ["Engineer", "Engineering", "Technical", "Technician"]
CASCADE_PROJECT = ["Project", "Programme", "Planner"]
FURTHER_REVIEW = "Other - Requires Further Review"

# Excluded-role tag combinations and the profession they give to a title the cascade calls a doctor.
OVERRIDES = {
    "Pharmacist": [
        "Pharmacy", "Pharmacist", "Pharmacist, Pharmacy", "Pharmacy, Pharmacist", "Manager, Pharmacy",
        "Trainee, Pharmacy", "Pharmacist, Palliative care", "Administrator, Pharmacy",
    ],
    "Dietitian": ["Dietitian", "Dietitian, Palliative care", "Palliative care, Dietitian"],
    "Health Care Assistant": [
        "Hca", "Health care assistant, Hca", "Healthcare assistant", "Health care assistant", "Hca, Health care assistant",
    ],
    "Palliative Care": [
        "Palliative care", "Palliative care, Secretary", "Secretary, Palliative care", "Palliative care, Manager",
    ],
    "Nurse": ["Nurse", "Nursing", "Sister"],
    "Administration": [
        "Manager", "Secretary", "Administrator", "Administrator, Palliative care", "Palliative care, Administrator",
        "Receptionist", "Clerk", "Receptionist, Clerk", "Clerical officer, Receptionist",
        "Receptionist, Clerical officer", "Clerical officer", "Admin support", "Administration assistant",
        "Administrator, Receptionist", "Receptionist, Administrator", "Administrator, Secretary",
        "Secretary, Administrator", "Admin support, Receptionist", "Admin support, Administrator", "Mdt",
        "Secretary, Mdt", "Mdt, Secretary", "Admin support, Administrator", "Manager, Mdt", "Analyst",
    ],
}
REVIEW_TAGS = ["Trainee", ""]

EXCLUDED_SHEET = "excluded_roles"
SENIORITY_SHEET = "seniority"


def tag_set_key(tag: str) -> str:
    """Order-free, case-free key of a ``, ``-separated tag combination."""
    return ", ".join(sorted(x.strip().lower() for x in tag.split(", "))) if tag else ""


def _contains_any(c: Column, terms: list[str]) -> Column:
    out = F.lit(False)
    for t in terms:
        out = out | c.contains(t.lower())
    return out


def word_lists(spark: SparkSession) -> DataFrame:
    """The excluded-role and seniority lists as a dictionary table (lower case)."""
    rows = [(EXCLUDED_SHEET, t.lower()) for t in EXCLUDED_ROLES] + [(SENIORITY_SHEET, t.lower()) for t in SENIORITY_TERMS]
    return spark.createDataFrame(rows, "dictionary string, keyword string")


def speciality_keywords(prepared: DataFrame) -> Column:
    """All doctor speciality keywords as one array, for the substring cascade."""
    doctors = prepared.where(F.col("dictionary") == tx.DOCTOR_SHEET)
    return doctors.agg(F.collect_set("keyword")).scalar()


def cascade_label(title_lower: Column, specialities: Column) -> Column:
    """First substring group found in the title: nurse, doctor speciality, care, admin, engineer, project."""
    spec = F.exists(specialities, lambda keyword: title_lower.contains(keyword))
    return (
        F.when(_contains_any(title_lower, CASCADE_NURSE), F.lit("Nurse"))
        .when(spec, F.lit("Doctors"))
        .when(_contains_any(title_lower, CASCADE_HEALTHCARE), F.lit("Health Care Assistant"))
        .when(_contains_any(title_lower, CASCADE_ADMIN), F.lit("Administration"))
        .when(_contains_any(title_lower, CASCADE_ENGINEER), F.lit("Engineer"))
        .when(_contains_any(title_lower, CASCADE_PROJECT), F.lit("Project Management"))
        .otherwise(F.lit(FURTHER_REVIEW))
    )


def override_profession(provisional: Column, cascade: Column) -> Column:
    """The cascade label, unless it says doctor: then the excluded-role tag set decides."""
    key = F.array_join(F.array_sort(F.transform(F.split(F.lower(provisional), ", "), lambda s: F.trim(s))), ", ")
    by_tag = F.when(provisional == F.lit("Doctors"), F.lit("Doctors"))
    for profession, tags in OVERRIDES.items():
        by_tag = by_tag.when(key.isin(sorted({tag_set_key(t) for t in tags})), F.lit(profession))
    by_tag = by_tag.when(key.isin([tag_set_key(t) for t in REVIEW_TAGS]), F.lit(FURTHER_REVIEW)).otherwise(F.lit("Doctors"))
    doctor_to_nurse = (provisional == F.lit("Doctors")) & (cascade == F.lit("Health Care Assistant"))
    return F.when(cascade == F.lit("Doctors"), by_tag).when(doctor_to_nurse, F.lit("Nurse")).otherwise(cascade)


def legacy_classify_keyed(spark: SparkSession, table: DataFrame, taxonomy: DataFrame, key: str) -> DataFrame:
    """Rows keyed by ``key`` with ``role`` and ``title_norm``, plus the older classifier's columns.

    Adds the matched sets, provisional tag, cascade label, profession and
    primary major speciality; rows without a title get NULL for each.
    """
    prepared = tx.prepare_taxonomy(taxonomy)
    doctors = prepared.where(F.col("dictionary") == tx.DOCTOR_SHEET)
    dictionary = word_lists(spark).unionByName(doctors.select("dictionary", "keyword"))
    hits = tx.title_hits(table, dictionary, key)
    sets = {"excluded": EXCLUDED_SHEET, "seniority": SENIORITY_SHEET, "spec": tx.DOCTOR_SHEET}
    out = hits.withColumns(
        {name: F.array_sort(F.array_distinct(tx.keywords_of("hits", d))) for name, d in sets.items()}
    )

    # Majors of the matched specialities; regrouped on role, the key the matching is partitioned by.
    majors_of = broadcast_if_small(doctors.select(F.col("keyword").alias("_kw"), "major_speciality", "first_seq"))
    exploded = out.select(*out.columns, F.explode_outer("spec").alias("_kw"))
    with_major = exploded.join(majors_of, "_kw", "left")
    starts = F.filter("hits", lambda h: (h["dictionary"] == tx.DOCTOR_SHEET) & (h["keyword"] == F.col("_kw")))
    position = F.get(F.transform(starts, lambda h: h["start"]), 0)
    out = with_major.groupBy(key).agg(
        *[F.first(c).alias(c) for c in out.columns if c not in (key, "hits")],
        F.array_sort(F.collect_set("major_speciality")).alias("majors"),
        F.min_by(F.col("major_speciality"), F.struct(position, F.col("_kw"), F.col("first_seq"))).alias("_first_major"),
    )
    primary = F.when(F.size("majors") > 1, F.col("_first_major")).otherwise(F.get(F.col("majors"), 0))

    provisional = (
        F.when(F.size("excluded") > 0, text.capitalise_list(F.array_join("excluded", ", ")))
        .when(F.size("spec") > 0, F.lit("Doctors"))
        .otherwise(F.lit(""))
    )
    out = out.withColumn("_specialities", speciality_keywords(prepared))
    cascade = cascade_label(F.lower(F.col("title_norm")), F.col("_specialities"))
    out = out.withColumns({"provisional_tag": provisional, "cascade_label": cascade, "primary_major": primary})
    out = out.withColumn("profession", override_profession(F.col("provisional_tag"), F.col("cascade_label")))
    titled = F.col("role").isNotNull()
    classes = {
        "excluded_roles": F.array_join("excluded", ", "),
        "seniority": F.array_join("seniority", ", "),
        "specialities": F.col("spec"),
        **{c: F.col(c) for c in ("majors", "provisional_tag", "cascade_label", "profession", "primary_major")},
    }
    kept = [c for c in table.columns if c not in classes]
    return out.select(*kept, *[F.when(titled, v).alias(c) for c, v in classes.items()])


def legacy_classify(spark: SparkSession, roles: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Distinct titles with the older classifier's sets, tags, profession and primary major speciality."""
    return legacy_classify_keyed(spark, tx.titles(roles), taxonomy, "role")


def legacy_profession(spark: SparkSession, roles: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Older classifier's profession per distinct title, with the sets and labels behind it."""
    return legacy_classify(spark, roles, taxonomy).drop("primary_major")


def legacy_primary_speciality(spark: SparkSession, roles: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Primary major speciality per distinct title: with several, that of the speciality first in the title."""
    return legacy_classify(spark, roles, taxonomy).select("role", "specialities", "majors", "primary_major")


# Business names of the publication report.
PUBLICATION_NAMES = {
    "title_norm": "role", "salary": "salary_range", "closing_date": "job_closing_date",
    "scrap_date": "job_listing_page_scrape_date", "scraped_date": "job_description_page_scrape_date",
    "updated_on": "job_description_page_latest_scrape_date", "today_date": "scraped_file_creation_date",
    "active_inactive": "job_active_inactive", "salary_change_date": "date_salary_range_updated",
    "primary_major": "major_specialisation", "specialisation": "specialisation", "date_posted": "job_posted_date",
    "employer_name": "employer_or_trust_name", "employer_address": "employer_or_trust_address",
    "employer_post_code": "employer_or_trust_postcode", "employer_website": "employer_or_trust_website",
    "contact_person_position": "job_contact_person_designation", "contact_person_name": "job_contact_person_name",
    "contact_person_email": "job_contact_person_email", "contact_person_number": "job_contact_person_phonenumber",
    "employment_type": "job_type",
}
REPORT_DETAIL_COLUMNS = [
    "job_summary", "date_posted", "job_description", "main_duties_of_the_job", "about_us", "band", "employer_name",
    "qualification_essentials", "qualification_desirable", "experience_essentials", "experience_desirable",
    "additional_criteria_essentials", "additional_criteria_desirable", "employer_address", "employer_post_code",
    "employer_website", "contact_person_position", "contact_person_name", "contact_person_email",
    "contact_person_number",
]


def legacy_report(
    spark: SparkSession,
    history: DataFrame,
    detail_master: DataFrame,
    listing_master: DataFrame,
    taxonomy: DataFrame,
    links: DataFrame | None = None,
) -> DataFrame:
    """The older classifier's publication report over the active list of the advert history.

    ``history`` is ``advert_history`` output; its active-list rows are
    classified by title, given the newest detail row by date, the newest
    listing's contract type and working pattern, the older salary bounds,
    band or grade, cleaned text and business column names. ``links`` (a
    ``short_job_link`` column, such as the previous active list the history
    was built from) narrows both masters before their per-link top-1s, so
    only those adverts' rows are shuffled; the report is the same.
    """
    active = history.where("in_active_list").drop("is_last_row", "in_active_list", "timeline_case", "latest_salary")
    # One row per link: classified in place, so the history is not evaluated again for its titles.
    titled = active.withColumn("title_norm", text.normalise_title("role"))
    classified = legacy_classify_keyed(spark, titled, taxonomy, "short_job_link")
    classified = classified.withColumn("title_norm", text.padded_title("role"))
    classified = classified.withColumn("specialisation", F.array_join("specialities", ", "))
    classified = classified.select(*active.columns, "title_norm", "primary_major", "specialisation", "profession")
    details = detail_master.where(F.col("short_job_link").isNotNull())
    if links is not None:
        keep = links.select("short_job_link").distinct()
        details = details.join(keep, "short_job_link", "left_semi")
        listing_master = listing_master.join(keep, "short_job_link", "left_semi")
    per_day = first_per_key(details, ["scraped_date", "short_job_link"], [F.col("seq").desc()])
    newest_detail = first_per_key(per_day, ["short_job_link"], [F.col("scraped_date").desc()])
    newest_detail = newest_detail.select("short_job_link", *[F.col(c).alias(f"d_{c}") for c in REPORT_DETAIL_COLUMNS])
    newest_listing = first_per_key(listing_master, ["short_job_link"], [F.col("snapshot_date").desc(), F.col("seq").desc()])
    terms = newest_listing.select("short_job_link", "employment_type", "working_pattern")
    report = classified.join(newest_detail, "short_job_link", "left").join(terms, "short_job_link", "left")
    report = report.drop("date_posted").withColumns({c: F.col(f"d_{c}") for c in REPORT_DETAIL_COLUMNS})
    report = report.drop(*[f"d_{c}" for c in REPORT_DETAIL_COLUMNS], "role")
    sal = pay.salary_range("salary", welsh=False, trim=False)
    bg = pay.band_grade("band")
    profession = text.relabel_profession("profession")
    report = report.withColumns(
        {
            "salary_range_start": sal["start"],
            "salary_range_end": sal["end"],
            "band": bg["pay_band"],
            "grade": bg["grade"],
            "profession": profession,
            "working_pattern": text.primary_working_pattern(text.clean_text("working_pattern")),
            "employment_type": text.clean_text("employment_type"),
            "date_posted": F.coalesce(*[F.try_to_date(F.trim("date_posted"), f) for f in ("d MMMM yyyy", "yyyy-MM-dd")]),
        }
    )
    report = report.withColumns(
        {
            "area_specialisation_doctors": F.when(profession == "Doctor", F.col("primary_major")),
            "area_specialisation_nurse_cw": F.when(profession.isin("Care Worker (HCA)", "Nurse"), F.col("primary_major")),
        }
    )
    strings = [f.name for f in report.schema.fields if f.dataType.typeName() == "string"]
    report = report.withColumns({c: text.clean_text(c) for c in strings})
    return report.withColumnsRenamed(PUBLICATION_NAMES)

