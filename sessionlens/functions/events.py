"""Event-level column rules: timestamps and message text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instants accepted as event times: date, 'T', time, optional
# milliseconds, then 'Z' or a +HH:MM / -HH:MM offset.
ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?(Z|[+-][0-9]{2}:[0-9]{2})$"
EPOCH_MILLIS = r"^[0-9]{1,15}$"


def event_time(timestamp_text: Column) -> Column:
    """The instant of an event's ``timestamp`` field.

    Digits only (a JSON number or a string of digits) are epoch milliseconds;
    an ISO-8601 instant naming a valid date and time is that instant; anything
    else is NULL.  ``try_cast`` keeps impossible dates such as 02-30 NULL
    instead of failing the job under ANSI mode.
    """
    return (
        F.when(timestamp_text.rlike(EPOCH_MILLIS), F.timestamp_millis(timestamp_text.try_cast("bigint")))
        .when(timestamp_text.rlike(ISO_INSTANT), timestamp_text.try_cast("timestamp"))
    )


SURROGATE_PAIR_ESCAPE = r"(?<!\\)\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2}"


def _utf8_of_pair(esc: Column) -> Column:
    """The character of one ``\\uD8xx\\uDCxx`` escape pair, via its UTF-8 bytes."""
    hi = F.conv(F.substring(esc, 3, 4), 16, 10).cast("long")
    lo = F.conv(F.substring(esc, 9, 4), 16, 10).cast("long")
    cp = F.lit(0x10000) + F.shiftleft(hi - 0xD800, 10) + (lo - 0xDC00)
    b = [F.lit(0xF0) + F.shiftright(cp, 18),
         F.lit(0x80) + (F.shiftright(cp, 12) % 64),
         F.lit(0x80) + (F.shiftright(cp, 6) % 64),
         F.lit(0x80) + (cp % 64)]
    hexed = F.concat(*[F.lpad(F.hex(x), 2, "0") for x in b])
    return F.decode(F.unhex(hexed), "UTF-8")


def decode_surrogate_escapes(text: Column) -> Column:
    """Replace escaped surrogate pairs (characters outside the Basic
    Multilingual Plane, such as emoji) by the characters themselves.

    Spark's JSON writer escapes such characters when it re-serialises an
    array or object; every other character is already written as is.  Only
    texts containing an escape pay for the rewrite.
    """
    found = F.array_distinct(F.regexp_extract_all(text, F.lit(SURROGATE_PAIR_ESCAPE), 0))
    fixed = F.aggregate(found, text, lambda acc, esc: F.replace(acc, esc, _utf8_of_pair(esc)))
    return F.when(text.contains("\\u"), fixed).otherwise(text)


def preview(text: Column, length: int = 100) -> Column:
    """The first ``length`` characters (code points) of a text, NULL stays NULL."""
    return F.substring(text, 1, length)


def newest_first(*tie_breakers: str) -> list[Column]:
    """Order newest event first (NULL times last), then unique tie-breakers."""
    return [F.col("ts").desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tie_breakers]


def oldest_first(*tie_breakers: str) -> list[Column]:
    """Order oldest event first (NULL times last), then unique tie-breakers."""
    return [F.col("ts").asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tie_breakers]
