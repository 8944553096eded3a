"""Profession and speciality of advert titles from keyword dictionaries.

Precedence is fixed: allied health (AHP) first, then physician associate,
nurse, doctor, admin, health care assistant and engineer; a title that none
of these claims but mentions ``doctor`` is a doctor without a speciality.
Every flag is a native expression over one ``dictionary -> matches`` map per
distinct title, so each title is tokenised and matched once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from advertlake.operators import taxonomy as tx
from advertlake.session import broadcast_if_small

# Final labels, in order of precedence, with the dictionary that gives their speciality.
TAG_DICTIONARY = {
    "AHP": tx.AHP_SHEET,
    "Physician_Associate": None,
    "Nurse": tx.NURSE_SHEET,
    "Doctor": tx.DOCTOR_SHEET,
    "Admin": tx.ADMIN_SHEET,
    "HCA": tx.HCA_SHEET,
    "Engineer": tx.ENGINEER_SHEET,
}
# Labels whose major speciality is looked up in their dictionary.
MAJOR_TAGS = ("Doctor", "Nurse", "AHP")
# Substrings of the normalised title that mark nurse and physician-associate roles.
NURSE_TERMS = ("nurse", "nursing")
PA_TERMS = ("physician associate", "physician assistant")
# Case-sensitive phrase in the original title that marks an allied health role.
AHP_PHRASE = "Allied Health Professionals"
DOCTOR_FALLBACK_TERM = "doctor"

FLAG_COLUMNS = ["nurse", "pa", "ahp", "doctor", "admin", "hca", "engineer"]
CLASS_COLUMNS = ["m", *FLAG_COLUMNS, "final_tag", "speciality", "major_speciality"]


def _has(d: str) -> Column:
    return F.coalesce(F.col("m")[d].isNotNull(), F.lit(False))


def _contains_any(c: Column, terms: tuple[str, ...]) -> Column:
    out = F.lit(False)
    for t in terms:
        out = out | F.coalesce(c.contains(t), F.lit(False))
    return out


def with_flags(matched: DataFrame) -> DataFrame:
    """Add the seven profession flags and ``final_tag`` to titles with their match map."""
    norm = F.col("title_norm")
    nurse = _contains_any(norm, NURSE_TERMS)
    pa = _contains_any(norm, PA_TERMS)
    ahp = _has(tx.AHP_SHEET) | _contains_any(F.col("role"), (AHP_PHRASE,))
    doctor = _has(tx.DOCTOR_SHEET) & ~(nurse | pa | ahp)
    admin = _has(tx.ADMIN_SHEET) & ~(nurse | pa | ahp | doctor)
    hca = _has(tx.HCA_SHEET) & ~(nurse | pa | ahp | doctor | admin)
    engineer = _has(tx.ENGINEER_SHEET) & ~(nurse | pa | ahp | doctor | admin | hca)
    flagged = matched.withColumns(
        {"nurse": nurse, "pa": pa, "ahp": ahp, "doctor": doctor, "admin": admin, "hca": hca, "engineer": engineer}
    )
    flags = {"AHP": "ahp", "Physician_Associate": "pa", "Nurse": "nurse", "Doctor": "doctor",
             "Admin": "admin", "HCA": "hca", "Engineer": "engineer"}
    tag = None
    for label in TAG_DICTIONARY:
        cond = F.col(flags[label])
        tag = F.when(cond, F.lit(label)) if tag is None else tag.when(cond, F.lit(label))
    tag = tag.when(_contains_any(norm, (DOCTOR_FALLBACK_TERM,)), F.lit("Doctor"))
    return flagged.withColumn("final_tag", tag)


def classify_titles(roles: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Distinct titles with match map, flags, final tag, speciality and major speciality."""
    prepared = tx.prepare_taxonomy(taxonomy)
    flagged = with_flags(tx.matches_by_role(tx.titles(roles), prepared))
    speciality = None
    for label, sheet in TAG_DICTIONARY.items():
        if sheet is None:
            continue
        cond = (F.col("final_tag") == label) & (F.col("doctor") if label == "Doctor" else F.lit(True))
        pick = F.get(F.col("m")[sheet], 0)
        speciality = F.when(cond, pick) if speciality is None else speciality.when(cond, pick)
    out = flagged.withColumn("speciality", speciality)
    out = out.withColumn(
        "_major_dict",
        F.when(F.col("final_tag").isin(*MAJOR_TAGS) & F.col("speciality").isNotNull(),
               F.col("final_tag")),
    )
    majors = broadcast_if_small(tx.first_major(prepared)).select(
        F.col("dictionary").alias("_d"), F.col("keyword").alias("_k"), F.col("major_speciality")
    )
    dict_of = F.create_map(*[x for label in MAJOR_TAGS for x in (F.lit(label), F.lit(TAG_DICTIONARY[label]))])
    out = out.withColumn("_d", dict_of[F.col("_major_dict")])
    joined = out.join(majors, (out["_d"] == majors["_d"]) & (out["speciality"] == majors["_k"]), "left")
    return joined.drop("_d", "_k", "_major_dict")


def with_classes(adverts: DataFrame, roles: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Adverts with the classification of their title; NULL for every such column where they have none.

    ``roles`` has every title of ``adverts`` in its column ``role``, best as a
    stored table. Each distinct title is matched once, and no other column of
    the adverts passes through the matching.
    """
    classes = classify_titles(roles, taxonomy).select("role", *CLASS_COLUMNS)
    return adverts.join(classes, "role", "left")


def profession_tags(roles: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """One profession per distinct title, with the seven flags."""
    return classify_titles(roles, taxonomy).select("role", *FLAG_COLUMNS, "final_tag")


def title_speciality(roles: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Chosen speciality and major speciality per distinct title."""
    return classify_titles(roles, taxonomy).select("role", "final_tag", "speciality", "major_speciality")


def keywords_to_specialities(roles: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Per title with a doctor-dictionary match: sorted distinct keywords and their major specialities.

    The matched keywords are exploded and joined (broadcast, size-checked) to
    the doctor dictionary; the regrouping is keyed on ``role`` like the
    matching before it, so it needs no further shuffle.
    """
    prepared = tx.prepare_taxonomy(taxonomy)
    hits = tx.title_hits(tx.titles(roles), prepared)
    doctor = hits.select("role", tx.keywords_of("hits", tx.DOCTOR_SHEET).alias("kws")).where(F.size("kws") > 0)
    doctor_rows = broadcast_if_small(
        prepared.where(F.col("dictionary") == tx.DOCTOR_SHEET).select(F.col("keyword").alias("kw"), "major_speciality")
    )
    exploded = doctor.select("role", "kws", F.explode("kws").alias("kw"))
    return exploded.join(doctor_rows, "kw", "left").groupBy("role").agg(
        F.array_sort(F.array_distinct(F.first("kws"))).alias("specialities"),
        F.array_sort(F.collect_set("major_speciality")).alias("majors"),
    )


REPORT_TAG_COLUMNS = {
    "doctor_tag": "doctor", "nurse_tag": "nurse", "physician_associate_tag": "pa", "admin_tag": "admin",
    "engineer_tag": "engineer", "hca_tag": "hca", "ahp_tag": "ahp",
}


def categorise(adverts: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Adverts with profession flags, final profession, speciality and major speciality."""
    classified = with_classes(adverts, adverts, taxonomy)
    cols = [F.col(v).alias(k) for k, v in REPORT_TAG_COLUMNS.items()]
    cols += [F.col("final_tag"), F.col("major_speciality").alias("major_specialisation"),
             F.col("speciality").alias("specialisation")]
    return classified.select(*adverts.columns, *cols)


_SQL_BODY = r""",
m AS (
  SELECT t.role, t.title_norm,
    bool_or(k.dictionary = 'AHP_Keywords') AS has_ahp, bool_or(k.dictionary = 'Final_Speciality') AS has_doc,
    bool_or(k.dictionary = 'Admin_Keywords') AS has_admin, bool_or(k.dictionary = 'HCA_Keywords') AS has_hca,
    bool_or(k.dictionary = 'Engineer_Keywords') AS has_eng
  FROM titles t LEFT JOIN tkm k USING (role) GROUP BY t.role, t.title_norm),
f1 AS (
  SELECT *, (title_norm LIKE '%nurse%' OR title_norm LIKE '%nursing%') AS nurse,
    (title_norm LIKE '%physician associate%' OR title_norm LIKE '%physician assistant%') AS pa,
    (coalesce(has_ahp, false) OR role LIKE '%Allied Health Professionals%') AS ahp FROM m),
f2 AS (SELECT *, coalesce(has_doc, false) AND NOT (nurse OR pa OR ahp) AS doctor FROM f1),
f3 AS (SELECT *, coalesce(has_admin, false) AND NOT (nurse OR pa OR ahp OR doctor) AS admin FROM f2),
f4 AS (SELECT *, coalesce(has_hca, false) AND NOT (nurse OR pa OR ahp OR doctor OR admin) AS hca FROM f3),
f5 AS (SELECT *, coalesce(has_eng, false) AND NOT (nurse OR pa OR ahp OR doctor OR admin OR hca) AS engineer FROM f4),
tags AS (
  SELECT *, CASE WHEN ahp THEN 'AHP' WHEN pa THEN 'Physician_Associate' WHEN nurse THEN 'Nurse'
    WHEN doctor THEN 'Doctor' WHEN admin THEN 'Admin' WHEN hca THEN 'HCA' WHEN engineer THEN 'Engineer'
    WHEN title_norm LIKE '%doctor%' THEN 'Doctor' END AS final_tag FROM f5)"""

PROFESSION_TAGS_SQL = (
    "WITH " + tx._PREP_CTE + "," + tx.TITLES_SQL + _SQL_BODY
    + "\nSELECT role, nurse, pa, ahp, doctor, admin, hca, engineer, final_tag FROM tags\n"
)

TITLE_SPECIALITY_SQL = (
    "WITH " + tx._PREP_CTE + "," + tx.TITLES_SQL + _SQL_BODY + r""",
sp AS (
  SELECT tags.role, tags.final_tag,
    (SELECT k.matches[1] FROM tkm k WHERE k.role = tags.role AND k.dictionary =
       CASE WHEN tags.final_tag = 'Doctor' AND tags.doctor THEN 'Final_Speciality' WHEN tags.final_tag = 'Nurse' THEN 'Nurse_Keywords'
            WHEN tags.final_tag = 'AHP' THEN 'AHP_Keywords' WHEN tags.final_tag = 'Admin' THEN 'Admin_Keywords'
            WHEN tags.final_tag = 'HCA' THEN 'HCA_Keywords' WHEN tags.final_tag = 'Engineer' THEN 'Engineer_Keywords' END) AS speciality
  FROM tags)
SELECT sp.role, sp.final_tag, sp.speciality,
  (SELECT arg_min(p.major_speciality, p.first_seq) FROM prep p WHERE p.keyword = sp.speciality AND p.dictionary =
     CASE sp.final_tag WHEN 'Doctor' THEN 'Final_Speciality' WHEN 'Nurse' THEN 'Nurse_Keywords' WHEN 'AHP' THEN 'AHP_Keywords' END)
    AS major_speciality
FROM sp
"""
)

KEYWORDS_TO_SPECIALITIES_SQL = (
    "WITH " + tx._PREP_CTE + "," + tx.TITLES_SQL + r"""
SELECT k.role, list_sort(list_distinct(k.matches)) AS specialities,
  coalesce((SELECT list_sort(list(DISTINCT p.major_speciality)) FROM prep p
   WHERE p.dictionary = 'Final_Speciality' AND list_contains(k.matches, p.keyword) AND p.major_speciality IS NOT NULL), []) AS majors
FROM tkm k WHERE k.dictionary = 'Final_Speciality'
"""
)
