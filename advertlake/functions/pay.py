"""Salary text to numeric bounds, and pay band versus grade."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Welsh for "depends on experience", shown instead of an amount.
WELSH_DEPENDS = "Cyflog: Yn dibynnu ar brofiad"
# Substrings deleted from salary text, in this order, after " to " becomes a space.
SALARY_NOISE = (" a year", "£", ",", "Cyflog: ", " an hour")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def salary_tokens(salary: Column | str, welsh: bool = True, trim: bool = True) -> Column:
    """Salary text reduced to its space-separated amount tokens."""
    text = F.replace(_col(salary), F.lit(" to "), F.lit(" "))
    for noise in SALARY_NOISE:
        if noise == "Cyflog: " and not welsh:
            continue
        text = F.replace(text, F.lit(noise), F.lit(""))
    if trim:
        text = F.trim(text)
    return F.split(text, " ")


def salary_range(salary: Column | str, welsh: bool = True, trim: bool = True) -> Column:
    """Lower and upper bound as ``struct<start: double, end: double>``.

    One token gives (t1, t1); two give (t1, t2); three give NULLs when the
    first is ``Depends`` and (t1, t1) otherwise (``£400 a session``); four give
    (t1, t2); more give NULLs. A bound that is not a number makes both NULL.
    Hourly, daily and yearly amounts share the columns and are not converted.
    ``welsh=False, trim=False`` gives the older report's variant.
    """
    tokens = salary_tokens(salary, welsh, trim)
    n = F.size(tokens)
    t1 = F.get(tokens, 0)
    t2 = F.get(tokens, 1)
    lo_text = F.when(n.isin(1, 2, 4), t1).when((n == 3) & (t1 != F.lit("Depends")), t1)
    hi_text = F.when(n.isin(1, 3), lo_text).when(n.isin(2, 4), t2)
    lo = lo_text.try_cast("double")
    hi = hi_text.try_cast("double")
    ok = lo.isNotNull() & hi.isNotNull()
    if welsh:
        ok = ok & (_col(salary) != F.lit(WELSH_DEPENDS))
    return F.struct(F.when(ok, lo).alias("start"), F.when(ok, hi).alias("end"))


def band_grade(band: Column | str) -> Column:
    """A value starting with capital ``B`` is a pay band, any other value a grade.

    Returns ``struct<pay_band, grade>``; NULL gives neither. Text is unchanged,
    so ``band 5`` is a grade.
    """
    b = _col(band)
    is_band = b.startswith("B")
    return F.struct(F.when(is_band, b).alias("pay_band"), F.when(~is_band, b).alias("grade"))
