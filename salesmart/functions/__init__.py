"""Column expressions: parsing, keys, calendar parts and rules."""

from salesmart.functions.columns import (
    COMPLETED_STATUSES,
    EMAIL_PATTERN,
    MISSING_DATE,
    REJECTED_STATUSES,
    calendar_parts,
    concat_key,
    exact_sum,
    fill_blank,
    money_sum,
    parse_report_date,
    sanitize_name,
    sanitize_names,
    status_category,
    strip_quotes,
    time_key,
    try_number,
    utc_date,
    valid_email,
)

__all__ = [
    "COMPLETED_STATUSES",
    "EMAIL_PATTERN",
    "MISSING_DATE",
    "REJECTED_STATUSES",
    "calendar_parts",
    "concat_key",
    "exact_sum",
    "fill_blank",
    "money_sum",
    "parse_report_date",
    "sanitize_name",
    "sanitize_names",
    "status_category",
    "strip_quotes",
    "time_key",
    "try_number",
    "utc_date",
    "valid_email",
]
