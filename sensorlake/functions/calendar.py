"""Calendar fields and text forms of timestamps (session time zone UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col):
    return F.col(col) if isinstance(col, str) else col


# English weekday names, Monday first (the order of ``weekday``: Monday = 0).
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def time_key(ts="timestamp") -> Column:
    """Integer yyyyMMddHH of the timestamp (integer arithmetic, no text formatting)."""
    t = _c(ts)
    return (F.year(t).cast("long") * 1_000_000 + F.month(t) * 10_000 + F.dayofmonth(t) * 100
            + F.hour(t)).cast("long")


def weekday_name(ts="timestamp") -> Column:
    """Full English weekday name."""
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), F.weekday(_c(ts)) + 1)


def calendar_features(ts="timestamp") -> dict:
    """Weekday name, 'Yes'/'No' weekend flag, date text and hour, for ``withColumns``."""
    t = _c(ts)
    return {
        "day_of_week": weekday_name(t),
        "is_weekend": F.when(F.weekday(t) >= 5, F.lit("Yes")).otherwise(F.lit("No")),
        "date": F.to_date(t).cast("string"),
        "hour": F.hour(t).cast("long"),
    }


def iso_timestamp_text(ts="timestamp") -> Column:
    """'yyyy-MM-ddTHH:mm:ss', with '.ffffff' only when there are microseconds."""
    t = _c(ts)
    base = F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.when(F.pmod(F.unix_micros(t), F.lit(1_000_000)) != 0,
                  F.date_format(t, ".SSSSSS")).otherwise(F.lit(""))
    return F.concat(base, frac)


def event_id_text(seq: Column) -> Column:
    """'EVT_' plus the number, zero-padded to at least six digits and never cut."""
    return F.format_string("EVT_%06d", seq.cast("long"))


TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
DATE_TEXT = "yyyy-MM-dd"


def parse_timestamp_text(text) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' text, with optional microseconds. Under ANSI mode a
    malformed value fails the job instead of turning into null; null stays null."""
    return F.to_timestamp(_c(text), TIMESTAMP_TEXT)


def parse_date_text(text) -> Column:
    """Parse 'yyyy-MM-dd' text strictly (an impossible date such as 02-30 fails)."""
    return F.to_date(_c(text), DATE_TEXT)
