"""Column expressions used by the operators; all but ``strip_markup`` are JVM-native."""

from advertlake.functions.dates import (
    advert_status,
    as_date,
    date_in_name,
    days_to_close,
    parse_display_date,
    parse_iso_date,
    snapshot_date,
    trim_ws,
)
from advertlake.functions.pay import band_grade, salary_range
from advertlake.functions.text import (
    bullets_to_sentences,
    capitalise_list,
    clean_text,
    collapse_ws,
    employer_line,
    flatten_description,
    normalise_title,
    primary_working_pattern,
    relabel_profession,
    strip_prefix_label,
    strip_suffix_label,
)
from advertlake.functions.urls import (
    advert_key,
    job_code_lenient,
    job_code_strict,
    page_param,
    rebuilt_url,
    search_keyword,
    short_link,
    strip_keyword_param,
)

__all__ = [
    "advert_key", "advert_status", "as_date", "band_grade", "bullets_to_sentences", "capitalise_list",
    "clean_text", "collapse_ws", "date_in_name", "days_to_close", "employer_line", "flatten_description",
    "job_code_lenient", "job_code_strict", "normalise_title", "page_param", "parse_display_date",
    "parse_iso_date", "primary_working_pattern", "rebuilt_url", "relabel_profession", "salary_range",
    "search_keyword", "short_link", "snapshot_date", "strip_keyword_param",
    "strip_prefix_label", "strip_suffix_label", "trim_ws",
]
