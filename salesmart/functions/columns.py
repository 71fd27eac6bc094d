"""Scalar column expressions shared by every layer.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a header may not keep: space, comma, semicolon, braces,
# parentheses, newline, tab and equals sign.  Each becomes one underscore.
UNSAFE_NAME_CHARS = r"[ ,;{}()\n\t=]"

# Format of order dates in the seller's report, and the date that stands in
# for a missing one.
REPORT_DATE_FORMAT = "MM-dd-yy"
MISSING_DATE = "1900-01-01"


def sanitize_name(name: str) -> str:
    """Replace each unsafe header character by one underscore; no trimming."""
    return re.sub(UNSAFE_NAME_CHARS, "_", name)


def sanitize_names(names: Sequence[str]) -> list[str]:
    """Sanitize a header, refusing two raw names that end up equal."""
    clean = [sanitize_name(n) for n in names]
    seen: dict[str, str] = {}
    for raw, new in zip(names, clean):
        if new in seen:
            raise ValueError(
                f"columns {seen[new]!r} and {raw!r} both sanitize to {new!r}")
        seen[new] = raw
    return clean


def strip_quotes(c: Column) -> Column:
    """Remove every double quote, then trim spaces."""
    return F.trim(F.regexp_replace(c, '"', ""))


def parse_report_date(c: Column) -> Column:
    """Parse a report date (``MM-dd-yy``, quotes and padding allowed).

    Anything else (one-digit months, four-digit years, impossible dates,
    words) becomes NULL instead of failing the job.
    """
    return F.try_to_date(strip_quotes(c), REPORT_DATE_FORMAT)


def try_number(c: Column, spark_type: str) -> Column:
    """Convert text to a number, NULL when the text is not one."""
    return c.try_cast(spark_type)


def fill_blank(c: Column, default: str) -> Column:
    """Replace NULL, empty or all-space text with a sentinel."""
    return F.when(c.isNull() | (F.trim(c) == ""), F.lit(default)).otherwise(c)


def concat_key(parts: Iterable[Column], sep: str | None = None) -> Column:
    """Join key parts; NULL when any part is NULL (unlike ``concat_ws``)."""
    parts = list(parts)
    if sep is None:
        return F.concat(*parts)
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(p)
    return F.concat(*pieces)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def time_key(d: Column) -> Column:
    """A date as the eight-digit text ``yyyyMMdd``."""
    return F.date_format(d, "yyyyMMdd")


def calendar_parts(d: Column) -> dict[str, Column]:
    """Day, month, quarter, calendar year and ISO week of a date.

    The week is the ISO 8601 week while the year is the calendar year, so
    2022-01-01 is week 52 of year 2022.
    """
    return {
        "Day": F.dayofmonth(d),
        "Month": F.month(d),
        "Quarter": F.quarter(d),
        "Year": F.year(d),
        "Week": F.weekofyear(d),
    }


# Status texts that count as a completed or a rejected order.  Matching is
# exact: case and spaces matter, and everything else is Pending.
COMPLETED_STATUSES = ("Shipped", "Delivered", "Expedited")
REJECTED_STATUSES = ("Cancelled", "Returned")


def status_category(status: Column) -> Column:
    """Completed, Rejected or Pending (the default, NULL included)."""
    return (F.when(status.isin(*COMPLETED_STATUSES), F.lit("Completed"))
            .when(status.isin(*REJECTED_STATUSES), F.lit("Rejected"))
            .otherwise(F.lit("Pending")))


# A well-formed email: local part, one @, a domain with at least one dot and a
# top-level domain of two or more ASCII letters, nothing before or after.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"


def valid_email(email: Column) -> Column:
    """True for a well-formed address, false otherwise (never NULL)."""
    return F.coalesce(email.rlike(EMAIL_PATTERN), F.lit(False))


def exact_sum(c: Column) -> Column:
    """Sum amounts as decimals, to be summed again by ``money_sum``."""
    return F.sum(c.try_cast("decimal(38,6)"))


def money_sum(c: Column) -> Column:
    """Sum amounts exactly, whatever the row order, and return a double.

    Amounts are doubles, whose sums depend on the order rows are added in.
    Summing them as ``decimal(38,6)`` is exact for report amounts (two
    decimals), so every run and every grouping of files gives the same total.
    Values a decimal cannot hold (NaN, infinities) are left out.
    """
    return exact_sum(c).cast("double")
