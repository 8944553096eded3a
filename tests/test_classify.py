"""Title classification on a small dictionary: precedence, speciality choice, older overrides."""

from __future__ import annotations

import pytest

from advertlake.operators import classify, legacy

TAXONOMY = [
    ("Final_Speciality", "cardiology", "Medicine", 1),
    ("Final_Speciality", "Cardiology ", "Cardiac", 2),
    ("Nurse_Keywords", "mental health", "Mental Health", 3),
    ("Nurse_Keywords", "mental health liaison", "Mental Health", 4),
    ("AHP_Keywords", "paramedic, ", "Paramedics", 5),
    ("Admin_Keywords", "secretary", None, 6),
    ("Admin_Keywords", None, None, 7),
    ("HCA_Keywords", "support worker", None, 8),
    ("Engineer_Keywords", "engineer", None, 9),
]

CASES = [
    ("Consultant-Cardiology", "Doctor", "cardiology", "Medicine"),
    ("Cardiology Nurse", "Nurse", None, None),
    ("Mental Health Liaison Nurse", "Nurse", "mental health", "Mental Health"),
    ("Nurse/Paramedic", "AHP", "paramedic", "Paramedics"),
    ("Physician Associate or Nurse", "Physician_Associate", None, None),
    ("Cardiology Secretary", "Doctor", "cardiology", "Medicine"),
    ("Team Secretary", "Admin", "secretary", None),
    ("Support Worker", "HCA", "support worker", None),
    ("Estates Engineer", "Engineer", "engineer", None),
    ("Nursery Cook", "Nurse", None, None),
    ("Ward Sister", None, None, None),
    ("Junior Doctor", "Doctor", None, None),
]


@pytest.fixture(scope="module")
def frames(spark):
    taxonomy = spark.createDataFrame(TAXONOMY, "dictionary string, keyword string, major_speciality string, seq int")
    roles = spark.createDataFrame([(c[0],) for c in CASES] + [(None,), (CASES[0][0],)], "role string")
    return roles, taxonomy


def test_final_tag_and_speciality(frames):
    roles, taxonomy = frames
    got = {r["role"]: (r["final_tag"], r["speciality"], r["major_speciality"])
           for r in classify.title_speciality(roles, taxonomy).collect()}
    assert got == {c[0]: c[1:] for c in CASES}


def test_fallback_doctor_has_no_doctor_flag(frames):
    roles, taxonomy = frames
    tags = {r["role"]: r for r in classify.profession_tags(roles, taxonomy).collect()}
    assert tags["Junior Doctor"]["doctor"] is False
    assert tags["Cardiology Nurse"]["nurse"] is True and tags["Cardiology Nurse"]["doctor"] is False
    assert tags["Nurse/Paramedic"]["ahp"] is True


def test_doctor_keywords_and_majors(frames):
    roles, taxonomy = frames
    got = {r["role"]: (r["specialities"], r["majors"]) for r in classify.keywords_to_specialities(roles, taxonomy).collect()}
    assert got["Consultant-Cardiology"] == (["cardiology"], ["Cardiac", "Medicine"])
    assert "Team Secretary" not in got


def test_report_keeps_advert_rows(spark, frames):
    _, taxonomy = frames
    adverts = spark.createDataFrame([("a", "Team Secretary"), ("b", "Team Secretary"), ("c", None)], "link string, role string")
    out = classify.categorise(adverts, taxonomy)
    assert out.count() == 3
    tags = {r["link"]: r["final_tag"] for r in out.collect()}
    assert tags["a"] == tags["b"] and tags["a"] is not None
    assert tags["c"] is None


@pytest.mark.parametrize(
    "provisional, cascade, profession",
    [
        ("Doctors", "Doctors", "Doctors"),
        ("Pharmacy, Pharmacist", "Doctors", "Pharmacist"),
        ("Pharmacist, Pharmacy", "Doctors", "Pharmacist"),
        ("Palliative care, Dietitian", "Doctors", "Dietitian"),
        ("Hca, Health care assistant", "Doctors", "Health Care Assistant"),
        ("Secretary, Palliative care", "Doctors", "Palliative Care"),
        ("Receptionist, Clerical officer", "Doctors", "Administration"),
        ("Trainee", "Doctors", "Other - Requires Further Review"),
        ("", "Doctors", "Other - Requires Further Review"),
        ("Lab assistant", "Doctors", "Doctors"),
        ("Doctors", "Health Care Assistant", "Nurse"),
        ("Nurse", "Nurse", "Nurse"),
        ("", "Engineer", "Engineer"),
    ],
)
def test_older_overrides(spark, provisional, cascade, profession):
    df = spark.createDataFrame([(provisional, cascade)], "p string, c string")
    got = df.select(legacy.override_profession(df["p"], df["c"])).first()[0]
    assert got == profession


def test_older_classifier_on_titles(spark, frames):
    _, taxonomy = frames
    roles = spark.createDataFrame(
        [("Consultant Cardiology",), ("Cardiology Secretary",), ("Estates Engineer",), ("Pharmacy Cardiology Technician",)],
        "role string",
    )
    got = {r["role"]: r for r in legacy.legacy_classify(spark, roles, taxonomy).collect()}
    assert got["Consultant Cardiology"]["profession"] == "Doctors"
    assert got["Consultant Cardiology"]["seniority"] == "consultant"
    assert got["Cardiology Secretary"]["provisional_tag"] == "Secretary"
    assert got["Cardiology Secretary"]["profession"] == "Administration"
    assert got["Estates Engineer"]["profession"] == "Engineer"
    assert got["Pharmacy Cardiology Technician"]["profession"] == "Pharmacist"
    assert got["Consultant Cardiology"]["primary_major"] in ("Medicine", "Cardiac")


def test_first_speciality_by_its_token_in_the_title(spark):
    taxonomy = spark.createDataFrame(
        [("Final_Speciality", "Cardiology", "Cardiac", 1), ("Final_Speciality", "Ear, nose and throat", "Surgery", 2)],
        "dictionary string, keyword string, major_speciality string, seq int",
    )
    roles = spark.createDataFrame([("Consultant Cardiology with Ear, Nose and Throat",)], "role string")
    assert legacy.legacy_classify(spark, roles, taxonomy).first()["primary_major"] == "Cardiac"


def test_older_classifier_takes_any_number_of_specialities(spark):
    """Made-up dictionary of 12,000 specialities; the last one is found inside a longer word."""
    rows = spark.range(12_000).selectExpr(
        "'Final_Speciality' AS dictionary", "concat('zz', id, 'q') AS keyword", "'Other' AS major_speciality", "cast(id AS int) AS seq"
    )
    roles = spark.createDataFrame([("Consultant xzz11999qx",), ("Gardener",)], "role string")
    found = {r.role: r.cascade_label for r in legacy.legacy_classify(spark, roles, rows).collect()}
    assert found == {"Consultant xzz11999qx": "Doctors", "Gardener": legacy.FURTHER_REVIEW}
