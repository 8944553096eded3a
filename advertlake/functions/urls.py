"""Advert identity from links: clean URL, advert codes, short link, search keyword.

Every function returns a native Column expression, so keys are computed inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Board address used to rebuild a missing advert URL from its reference number.
ADVERT_BASE_URL = "https://jobs.example.org/candidate/jobadvert/"
# Prefix of card links, which are relative on result pages.
SITE_ROOT = "https://jobs.example.org"
# Search-result page address; the page number is appended.
SEARCH_PAGE_URL = "https://jobs.example.org/candidate/search/results?language=en&page="

_KEYWORD_PARAM = r"keyword=[^&]+&"
_CODE_STRICT = r"/jobadvert/([A-Za-z0-9-]+)\?"
_CODE_LENIENT = r"/jobadvert/([A-Za-z0-9-]+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_keyword_param(url: Column | str) -> Column:
    """Remove every ``keyword=<value>&``; a final or empty keyword parameter stays."""
    return F.regexp_replace(_col(url), _KEYWORD_PARAM, "")


def job_code_strict(url: Column | str) -> Column:
    """Code between ``/jobadvert/`` and a directly following ``?``; NULL when absent."""
    return F.nullif(F.regexp_extract(_col(url), _CODE_STRICT, 1), F.lit(""))


def job_code_lenient(url: Column | str) -> Column:
    """Code after ``/jobadvert/`` with no ``?`` required (refresh files lack it)."""
    return F.nullif(F.regexp_extract(_col(url), _CODE_LENIENT, 1), F.lit(""))


def short_link(url: Column | str) -> Column:
    """URL up to its first ``?``."""
    return F.substring_index(_col(url), "?", 1)


def advert_key(code: Column | str, link: Column | str) -> Column:
    """Novelty key: the advert code, else the short link (unparsable URLs stay apart)."""
    return F.coalesce(_col(code), _col(link))


def search_keyword(url: Column | str) -> Column:
    """Value of the first ``keyword=`` parameter, ``%20`` as space and ``'`` as ``%27``.

    Only these two substitutions are made, as the board's links carry them;
    it is not general URL decoding. Absent or empty values give NULL.
    """
    raw = F.regexp_extract(_col(url), r"keyword=([^&]*)", 1)
    decoded = F.replace(F.replace(raw, F.lit("%20"), F.lit(" ")), F.lit("'"), F.lit("%27"))
    return F.when(_col(url).contains("keyword="), F.nullif(decoded, F.lit("")))


def page_param(url: Column | str) -> Column:
    """Text after the last ``page=``; the whole URL when there is none."""
    return F.substring_index(_col(url), "page=", -1)


def rebuilt_url(reference: Column | str) -> Column:
    """Advert URL rebuilt from the employer reference number, as stored."""
    return F.concat(F.lit(ADVERT_BASE_URL), _col(reference))
