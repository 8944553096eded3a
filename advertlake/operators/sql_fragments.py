"""DuckDB forms of column expressions, used to state queries' results as SQL."""

from __future__ import annotations

from advertlake.functions import pay

_TRIM = r"regexp_replace({c}, '^\s+|\s+$', '', 'g')"
_CLOSING_SQL = (
    "coalesce(try_strptime(" + _TRIM + ", '%d %B %Y'), try_strptime(" + _TRIM + ", '%Y-%m-%d'))::DATE"
)


def closing_date_sql(c: str) -> str:
    """DuckDB form of ``parse_display_date``."""
    return _CLOSING_SQL.format(c=c)


def salary_tokens_sql(c: str) -> str:
    """DuckDB form of ``salary_tokens``."""
    text = f"replace({c}, ' to ', ' ')"
    for noise in pay.SALARY_NOISE:
        text = f"replace({text}, '{noise}', '')"
    return f"string_split(trim({text}), ' ')"


def salary_bounds_sql(c: str, tk: str) -> tuple[str, str]:
    """DuckDB forms of the two salary bounds, given the token list column ``tk``."""
    lo = f"(CASE WHEN len({tk}) IN (1, 2, 4) THEN {tk}[1] WHEN len({tk}) = 3 AND {tk}[1] <> 'Depends' THEN {tk}[1] END)"
    hi = f"(CASE WHEN len({tk}) IN (1, 3) THEN {lo} WHEN len({tk}) IN (2, 4) THEN {tk}[2] END)"
    ok = f"(TRY_CAST({lo} AS DOUBLE) IS NOT NULL AND TRY_CAST({hi} AS DOUBLE) IS NOT NULL AND {c} <> '{pay.WELSH_DEPENDS}')"
    return (f"CASE WHEN {ok} THEN TRY_CAST({lo} AS DOUBLE) END", f"CASE WHEN {ok} THEN TRY_CAST({hi} AS DOUBLE) END")


def markup_text_sql(c: str) -> str:
    """DuckDB form of ``strip_markup`` for tags and the five XML entities."""
    text = f"regexp_replace({c}, '<[^>]*>', '', 'g')"
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "''"), ("&amp;", "&")):
        text = f"replace({text}, '{entity}', '{char}')"
    return f"(CASE WHEN {c} LIKE '%<%' THEN {text} ELSE {c} END)"
