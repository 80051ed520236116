"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation, and all are safe under ANSI mode: malformed text becomes
null instead of failing the task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two date layouts the monthly files use.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
US_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} 12:00:00 AM$"

# First year of the study period; month indexes count from its January.
BASE_YEAR = 2014


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_flight_date(text: Column | str) -> Column:
    """Flight date from 'YYYY-MM-DD' or 'M/D/YYYY 12:00:00 AM'.

    Anything else, and names of days that do not exist ('2015-02-30'), give
    null.  The layout is checked with a regular expression before the
    (strict) date parser runs, so mismatched text never reaches it.
    """
    t = _col(text)
    return (
        F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))
        .when(
            t.rlike(US_DATE_PATTERN),
            F.try_to_date(F.substring_index(t, " ", 1), "M/d/yyyy"),
        )
    )


def lenient_double(text: Column | str) -> Column:
    """Numeric text to double: '-7.00' is -7.0; '' or junk is null.

    Blank text, the common non-number in these files, is tested first: a
    failing ``try_cast`` is far slower than a comparison.
    """
    t = _col(text)
    return F.when(t != F.lit(""), t.try_cast("double"))


def lenient_int(text: Column | str) -> Column:
    """Numeric text to int through double: '1.00' is 1; '' or junk is null."""
    return lenient_double(text).try_cast("int")


def null_if_text_null(text: Column | str) -> Column:
    """The text 'NULL' marks a missing value; every other text is kept."""
    t = _col(text)
    return F.when(t == F.lit("NULL"), F.lit(None).cast("string")).otherwise(t)


def month_index(date: Column | str, base_year: int = BASE_YEAR) -> Column:
    """Running month number: January of ``base_year`` is 1."""
    d = _col(date)
    return ((F.year(d) - F.lit(base_year)) * F.lit(12) + F.month(d)).cast("int")


def file_month(src_file: Column | str) -> Column:
    """First day of the month a file reports, from 'otp_YYYY_MM_NNN.csv'."""
    f = _col(src_file)
    ym = F.regexp_extract(f, r"otp_([0-9]{4})_([0-9]{2})_", 0)
    return F.when(
        ym != F.lit(""),
        F.try_to_date(
            F.concat(
                F.regexp_extract(f, r"otp_([0-9]{4})_([0-9]{2})_", 1),
                F.lit("-"),
                F.regexp_extract(f, r"otp_([0-9]{4})_([0-9]{2})_", 2),
                F.lit("-01"),
            ),
            "yyyy-MM-dd",
        ),
    )


def undirected_pair(a: Column | str, b: Column | str) -> tuple[Column, Column]:
    """The two ends ordered by binary comparison, so both directions match."""
    ca, cb = _col(a), _col(b)
    return F.least(ca, cb), F.greatest(ca, cb)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Floating-point quotient; null when the denominator is 0 or null."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def null_if_sentinel(c: Column | str, sentinel: float = -1.0) -> Column:
    """A sentinel value (by default -1) marks a missing number."""
    x = _col(c).cast("double")
    return F.when(x != F.lit(sentinel), x)


def positive_or_null(c: Column | str) -> Column:
    """The value when it is above 0, else null (for conditional sums)."""
    x = _col(c)
    return F.when(x > 0, x)
