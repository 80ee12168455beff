"""Parse transaction times written as ISO-8601 text into UTC instants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, 'T' or one space, time, an optional fraction of up to 6 digits, then
# 'Z', an offset +hh:mm / -hh:mm, or nothing (read as UTC).
ISO_INSTANT = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?\z"

def parse_instant(text: Column) -> Column:
    """The instant ``text`` names, or null when it is not readable ISO-8601.

    The pattern gate decides what is readable. Past the gate, text carries a
    zone exactly when it ends in 'Z' or has '+' or '-' six characters from
    the end; text without one gets 'Z' appended so it is read as UTC whatever
    the session time zone, and Spark's own timestamp cast does the parsing
    (an impossible date such as Feb 30 comes out null instead of raising).
    """
    zoned = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    utc_text = F.concat(text, F.when(zoned, F.lit("")).otherwise(F.lit("Z")))
    return F.when(text.rlike(ISO_INSTANT), utc_text.try_cast("timestamp"))


def time_problem(text: Column, parsed: Column) -> Column:
    """'missing_time' for null or empty text, 'unreadable_time' when it does not parse, else null."""
    return (
        F.when(text.isNull() | (text == ""), F.lit("missing_time"))
        .when(parsed.isNull(), F.lit("unreadable_time"))
    )


MICROS_PER_DAY = 86_400_000_000


def whole_days_between(later: Column, earlier: Column) -> Column:
    """Whole days from ``earlier`` to ``later``, rounded down (negative when ``earlier`` is later)."""
    diff = F.unix_micros(later) - F.unix_micros(earlier)
    return F.floor(diff / F.lit(MICROS_PER_DAY)).cast("bigint")


def utc_instant(iso_text: str) -> Column:
    """A literal instant from ISO text with an explicit zone, such as '2025-01-01T00:00:00Z'."""
    return parse_instant(F.lit(iso_text))
