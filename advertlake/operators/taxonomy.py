"""Keyword dictionaries and whole-token phrase matching of titles.

A title matches a keyword where the keyword's tokens equal consecutive title
tokens. Matching is a join, not a per-title loop: every title token position
is joined (broadcast, size-checked) with the keywords whose first token is
that token, and the candidate is kept when the title's token slice at that
position equals the keyword's tokens. Titles are matched once each, as
distinct values, against all dictionaries together, and every match of a
title is gathered into one array in the same pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from advertlake.functions.dates import trim_ws
from advertlake.functions.text import normalise_title
from advertlake.operators.dedup import first_per_key
from advertlake.session import broadcast_if_small

# Tokens: runs of letters and digits, optionally joined by '&', or any other single non-space character.
TOKEN_PATTERN = r"[\p{L}\p{N}]+(?:&[\p{L}\p{N}]+)*|\S"

# Dictionary (sheet) names of the current classifier.
DOCTOR_SHEET = "Final_Speciality"
NURSE_SHEET = "Nurse_Keywords"
AHP_SHEET = "AHP_Keywords"
ADMIN_SHEET = "Admin_Keywords"
HCA_SHEET = "HCA_Keywords"
ENGINEER_SHEET = "Engineer_Keywords"


def tokens(c: Column | str) -> Column:
    """Token list of a normalised text."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_extract_all(col, F.lit(TOKEN_PATTERN), 0)


def prepare_taxonomy(taxonomy: DataFrame) -> DataFrame:
    """One clean dictionary table: (dictionary, keyword, major_speciality, first_seq).

    AHP entries are comma lists and give one keyword per item. Keywords are
    trimmed and lower-cased; empty and NULL keywords are dropped; each
    distinct triple keeps its lowest ``seq``.
    """
    items = F.when(F.col("dictionary") == AHP_SHEET, F.split(F.col("keyword"), ",")).otherwise(F.array(F.col("keyword")))
    exploded = taxonomy.select("dictionary", "major_speciality", "seq", F.explode(items).alias("keyword"))
    cleaned = exploded.withColumn("keyword", F.lower(trim_ws("keyword"))).where(
        F.col("keyword").isNotNull() & (F.col("keyword") != "")
    )
    return cleaned.groupBy("dictionary", "keyword", "major_speciality").agg(F.min("seq").cast("int").alias("first_seq"))


def titles(roles: DataFrame) -> DataFrame:
    """Distinct non-NULL titles with their normalised form."""
    distinct = roles.select("role").where(F.col("role").isNotNull()).distinct()
    return distinct.withColumn("title_norm", normalise_title("role"))


def title_hits(title_table: DataFrame, dictionary: DataFrame, key: str = "role") -> DataFrame:
    """Each title with ``hits``: its keyword matches in title order, in one pass.

    ``title_table`` has one row per non-NULL ``key`` (distinct titles keyed
    by ``role``, or adverts keyed by their link) and a ``title_norm``
    column; its other columns are carried through. ``dictionary`` has
    ``dictionary`` and ``keyword``. ``hits`` is an array of
    (start, n, length, keyword, dictionary) sorted by first start token, then
    keyword tokens, length and text, with one entry per matched (dictionary,
    keyword) at its first start. Titles without a match keep an empty array.

    Token positions are joined (left, broadcast when the dictionary is small)
    to the keywords starting with that token; the aggregate is keyed on
    ``key``, by which the input is usually already hash-partitioned (the
    distinct-title step, or the latest-state window of the adverts), so the
    match adds no shuffle of its own.
    """
    kw = dictionary.select("dictionary", "keyword").distinct().withColumn("_kw_tokens", tokens("keyword"))
    kw = kw.select(
        F.col("dictionary").alias("_kw_dictionary"), F.col("keyword").alias("_kw_keyword"), "_kw_tokens",
        F.get("_kw_tokens", 0).alias("_kw_first"), F.size("_kw_tokens").alias("_kw_n"),
    )
    kw = broadcast_if_small(kw.where(F.col("_kw_n") > 0))
    tt = title_table.withColumn("_title_tokens", tokens("title_norm"))
    positions = tt.select(*title_table.columns, "_title_tokens", F.posexplode_outer("_title_tokens").alias("_title_pos", "_title_first"))
    on = (positions["_title_first"] == kw["_kw_first"]) & (
        F.slice(positions["_title_tokens"], positions["_title_pos"] + 1, kw["_kw_n"]) == kw["_kw_tokens"]
    )
    cand = positions.join(kw, on, "left")
    hit = F.when(
        F.col("_kw_dictionary").isNotNull(),
        F.struct(F.col("_title_pos").cast("int").alias("start"), F.col("_kw_n").alias("n"),
                 F.length("_kw_keyword").alias("length"), F.col("_kw_keyword").alias("keyword"), F.col("_kw_dictionary").alias("dictionary")),
    )
    carried = [F.first(c).alias(c) for c in title_table.columns if c != key]
    grouped = cand.groupBy(key).agg(*carried, F.array_sort(F.collect_list(hit)).alias("_title_hits"))
    first_only = F.filter(
        "_title_hits",
        lambda x, i: ~F.exists(
            F.slice("_title_hits", 1, i), lambda y: (y["dictionary"] == x["dictionary"]) & (y["keyword"] == x["keyword"])
        ),
    )
    return grouped.withColumn("hits", first_only).drop("_title_hits")


def keywords_of(hits: Column | str, dictionary: str) -> Column:
    """Matched keywords of one dictionary, in match order (an empty array when none)."""
    h = F.col(hits) if isinstance(hits, str) else hits
    return F.transform(F.filter(h, lambda x: x["dictionary"] == F.lit(dictionary)), lambda x: x["keyword"])


def hits_map(hits: Column | str) -> Column:
    """``dictionary -> matched keywords`` map of a hits array, NULL when nothing matched."""
    h = F.col(hits) if isinstance(hits, str) else hits
    dicts = F.array_distinct(F.transform(h, lambda x: x["dictionary"]))
    lists = F.transform(
        dicts, lambda d: F.transform(F.filter(h, lambda x: x["dictionary"] == d), lambda x: x["keyword"])
    )
    return F.when(F.size(h) > 0, F.map_from_arrays(dicts, lists))


def matches_by_role(title_table: DataFrame, prepared: DataFrame) -> DataFrame:
    """Titles with a ``dictionary -> matches`` map (NULL when nothing matched)."""
    return title_hits(title_table, prepared).withColumn("m", hits_map("hits")).drop("hits")


def title_keyword_matches(title_table: DataFrame, prepared: DataFrame) -> DataFrame:
    """Per (role, dictionary): distinct matched keywords by first start token, shorter first on ties."""
    by_role = matches_by_role(title_table, prepared)
    return by_role.select("role", "title_norm", F.explode("m").alias("dictionary", "matches"))


def first_major(prepared: DataFrame) -> DataFrame:
    """Major speciality of the lowest-seq row per (dictionary, keyword)."""
    top = first_per_key(prepared, ["dictionary", "keyword"], [F.col("first_seq")])
    return top.select("dictionary", "keyword", "major_speciality")


_TOKENS_SQL = r"regexp_extract_all({c}, '[\p{{L}}\p{{N}}]+(?:&[\p{{L}}\p{{N}}]+)*|\S')"

PREPARE_TAXONOMY_SQL = r"""
WITH e AS (
  SELECT dictionary, major_speciality, seq,
    unnest(CASE WHEN dictionary = 'AHP_Keywords' THEN string_split(keyword, ',') ELSE [keyword] END) AS kw
  FROM taxonomy)
SELECT dictionary, lower(regexp_replace(kw, '^\s+|\s+$', '', 'g')) AS keyword, major_speciality, min(seq)::INTEGER AS first_seq
FROM e WHERE kw IS NOT NULL AND regexp_replace(kw, '^\s+|\s+$', '', 'g') <> ''
GROUP BY ALL
"""

TITLES_SQL = r"""
titles AS (
  SELECT role, regexp_replace(lower(replace(replace(regexp_replace(role, '([-/,–])', ' \1 ', 'g'), '*', ' '), '''', '')),
                              '^\s+|\s+$', '', 'g') AS title_norm
  FROM (SELECT DISTINCT role FROM listing_rows WHERE role IS NOT NULL)),
tt AS (SELECT role, title_norm, """ + _TOKENS_SQL.format(c="title_norm") + r""" AS t FROM titles),
kw AS (SELECT DISTINCT dictionary, keyword, """ + _TOKENS_SQL.format(c="keyword") + r""" AS k FROM prep),
hits AS (
  SELECT tt.role, kw.dictionary, kw.keyword, min(p.i) AS start, len(kw.k) AS n
  FROM tt, kw, unnest(range(len(tt.t))) AS p(i)
  WHERE len(kw.k) > 0 AND tt.t[p.i + 1 : p.i + len(kw.k)] = kw.k
  GROUP BY ALL),
tkm AS (
  SELECT h.role, any_value(tt.title_norm) AS title_norm, h.dictionary,
    list(h.keyword ORDER BY h.start, h.n, length(h.keyword), h.keyword) AS matches
  FROM hits h JOIN tt USING (role) GROUP BY h.role, h.dictionary)"""

_PREP_CTE = "prep AS (" + PREPARE_TAXONOMY_SQL + ")"

TITLE_KEYWORD_MATCHES_SQL = "WITH " + _PREP_CTE + "," + TITLES_SQL + "\nSELECT role, title_norm, dictionary, matches FROM tkm\n"
