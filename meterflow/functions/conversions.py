"""Typed conversions of raw usage text, as built-in column expressions.

Every conversion is null-safe and never raises, whatever the session's ANSI
setting: bad input becomes null.  The rules are deliberately narrower than
Spark's own casts, which truncate ``"12.7"`` to 12 or accept many date forms.

* Integer texts: trimmed of spaces, an optional sign and ASCII digits that fit
  the target width; anything else is null.
* Decimal texts: trimmed, optional sign, digits with an optional fraction and
  an optional exponent.
* Time texts: trimmed, ``yyyy-MM-dd``, then optionally ``T`` or a space and
  ``HH:mm:ss`` with an optional fraction (cut to microseconds), then optionally
  ``Z`` or ``+HH:mm`` / ``-HH:mm``.  No zone means UTC.  Impossible calendar
  values are null.

Dates and midnights are computed from epoch micro- and day-counts, so they do
not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TEXT = r"^[+-]?[0-9]+\z"
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_TIME_TEXT = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
              r"(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.([0-9]+))?)?"
              r"(Z|[+-][0-9]{2}:[0-9]{2})?\z")
_MICROS_PER_DAY = 86_400_000_000
INT32_MIN, INT32_MAX = -(2 ** 31), 2 ** 31 - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def integer_text(c: Column | str, type_name: str = "bigint") -> Column:
    """Signed decimal integer text to ``bigint`` or ``int``; null otherwise."""
    t = F.trim(_col(c))
    return F.when(t.rlike(_INTEGER_TEXT), t.try_cast(type_name))


def narrow_int(c: Column | str) -> Column:
    """A 64-bit integer as ``int``, null outside the signed 32-bit range."""
    v = _col(c)
    return F.when(v.between(INT32_MIN, INT32_MAX), v.cast("int"))


def decimal_text(c: Column | str) -> Column:
    """Decimal or exponent text to ``double``; null otherwise, also beyond the range of a double."""
    t = F.trim(_col(c))
    value = t.try_cast("double")
    return F.when(t.rlike(_DECIMAL_TEXT) & (F.abs(value) < float("inf")), value)


def time_text(c: Column | str) -> Column:
    """ISO-like time text to a timestamp instant; null if it breaks the rule.

    One regular expression enforces the rule; the text is then completed to
    a full ISO instant (midnight for a plain date, ``Z`` when no zone is given)
    and read by Spark's built-in string-to-timestamp cast, which rejects
    impossible calendar values and keeps microseconds.
    """
    t = F.trim(_col(c))
    has_clock = F.substring(t, 11, 1).isin("T", " ")
    full = F.when(has_clock, t).otherwise(F.concat(F.substring(t, 1, 10), F.lit("T00:00:00"), F.substring(t, 11, 6)))
    zoned = full.endswith("Z") | (F.substring(full, -6, 1).isin("+", "-") & (F.substring(full, -3, 1) == ":"))
    instant = F.when(zoned, full).otherwise(F.concat(full, F.lit("Z")))
    return F.when(t.rlike(_TIME_TEXT), instant.try_cast("timestamp"))


def utc_date(ts: Column | str) -> Column:
    """The calendar date, in UTC, of a timestamp instant."""
    micros, day = F.unix_micros(_col(ts)), F.lit(_MICROS_PER_DAY)
    whole_days = F.call_function("div", micros - F.pmod(micros, day), day)  # in integers, which are exact for far dates
    return F.date_from_unix_date(whole_days.cast("int"))


def utc_midnight(d: Column | str) -> Column:
    """Midnight UTC of a date, as a timestamp instant."""
    return F.timestamp_micros(F.unix_date(_col(d)).cast("bigint") * _MICROS_PER_DAY)


def date_text(c: Column | str) -> Column:
    """Time text to the UTC date of the instant it names."""
    return utc_date(time_text(c))
