"""Text clean-up of extracted fields and advert titles, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from advertlake.functions.dates import trim_ws

# Labels printed before card and advert fields; removed exactly, never as a character set.
FIELD_LABELS = {
    "salary": "Salary: ",
    "closing_date": "Closing date: ",
    "employment_type": "Contract type: ",
    "working_pattern": "Working pattern: ",
    "website": " (Opens in a new tab)",
}
# Section headings that open an advert's description block, removed in this order.
DESCRIPTION_HEADINGS = ("Job description", "Job responsibilities")
# Icon label printed inside the employer line of a result card.
EMPLOYER_ICON_LABEL = "Compass"
# Garbled-encoding markers blanked in the older publication report.
ENCODING_MARKERS = ("  â€“  ", "¬", "Äì", "ÔøΩ", "â€“")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def collapse_ws(c: Column | str) -> Column:
    """Collapse every run of white space (no-break spaces too) to one space, then trim."""
    return trim_ws(F.regexp_replace(_col(c), r"[\s\u00a0]+", " "))


def strip_prefix_label(c: Column | str, label: str) -> Column:
    """Drop an exact leading label such as ``Salary: ``, also where trimming left the label alone."""
    text = _col(c)
    return F.when(text == label.strip(), F.lit("")).when(text.startswith(label), text.substr(F.lit(len(label) + 1), F.length(text))).otherwise(text)


def strip_suffix_label(c: Column | str, label: str) -> Column:
    """Drop an exact trailing label such as `` (Opens in a new tab)``."""
    text = _col(c)
    return F.when(text.endswith(label), text.substr(F.lit(1), F.length(text) - len(label))).otherwise(text)


def employer_line(c: Column | str) -> Column:
    """Card employer block: lines trimmed, empty lines and the icon label dropped, joined by `` - ``."""
    lines = F.transform(F.split(_col(c), r"\r?\n"), lambda s: trim_ws(s))
    kept = F.filter(lines, lambda s: (s != F.lit("")) & (s != F.lit(EMPLOYER_ICON_LABEL)))
    return F.when(_col(c).isNotNull(), F.array_join(kept, " - "))


def flatten_description(c: Column | str, repeated: bool = False) -> Column:
    """Description on one line, without its leading section headings.

    A leading ``Job description`` and then a leading ``Job responsibilities``
    (each with the white space after it) are removed; every run of white
    space, newlines and no-break spaces included, becomes one space. With
    ``repeated``, any run of leading headings is removed, as page bodies
    print the heading more than once.
    """
    text = _col(c)
    if repeated:
        headings = "|".join(DESCRIPTION_HEADINGS)
        return collapse_ws(F.regexp_replace(text, r"^[\s\u00a0]*(?:(?:" + headings + r")[\s\u00a0]*)+", ""))
    for heading in DESCRIPTION_HEADINGS:
        text = F.regexp_replace(text, r"^" + heading + r"[\s\u00a0]*", "")
    return collapse_ws(text)


def bullets_to_sentences(c: Column | str) -> Column:
    """List text trimmed, each blank-line break turned into ``. ``."""
    return F.regexp_replace(trim_ws(c), r" ?\n\n", ". ")


def padded_title(c: Column | str) -> Column:
    """Title with its marks set apart, in its own case; see ``normalise_title``."""
    text = F.regexp_replace(_col(c), "([-/,–])", " $1 ")
    return trim_ws(F.translate(text, "*'", " "))


def normalise_title(c: Column | str) -> Column:
    """Title prepared for keyword matching.

    One space either side of ``-``, ``/``, ``,`` and the en dash; ``*`` to a
    space; apostrophes deleted; lower case; outer white space removed. Inner
    runs of spaces are kept.
    """
    return F.lower(padded_title(c))


def capitalise_list(c: Column | str) -> Column:
    """For each ``, ``-separated item: first letter upper case, the rest lower."""
    items = F.split(_col(c), ", ")
    cap = F.transform(items, lambda s: F.concat(F.upper(F.substring(s, 1, 1)), F.lower(F.substring(s, 2, 1 << 30))))
    return F.when(_col(c).isNotNull(), F.array_join(cap, ", "))


def clean_text(c: Column | str) -> Column:
    """Trim and remove garbled-encoding markers inside the text; NULL stays NULL."""
    text = _col(c)
    for marker in ENCODING_MARKERS:
        text = F.replace(text, F.lit(marker), F.lit(" " if marker.startswith(" ") else ""))
    return trim_ws(text)


def primary_working_pattern(c: Column | str) -> Column:
    """First item of a comma-separated working-pattern list."""
    return F.substring_index(_col(c), ",", 1)


def relabel_profession(c: Column | str) -> Column:
    """Publication names of professions."""
    text = F.replace(_col(c), F.lit("Doctors"), F.lit("Doctor"))
    return F.replace(text, F.lit("Health Care Assistant"), F.lit("Care Worker (HCA)"))
