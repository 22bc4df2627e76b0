"""Scalar column functions used across the jobs.

Dates are computed from epoch arithmetic, not from the session time zone, so
a job gives the same partition on any host.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000

# Export timestamps: date, a space, time, an optional fraction of up to six digits.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
# Export integers: an optional sign and digits.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# Money: optional minus, digits, optional point with one or two decimals.
MONEY_TEXT = r"^-?[0-9]+(\.[0-9]{1,2})?$"


def utf8_text(c: Column) -> Column:
    """Bytes to text; each invalid UTF-8 sequence becomes U+FFFD; null stays null."""
    return F.make_valid_utf8(c.cast("string"))


def epoch_seconds(ms: Column) -> Column:
    """Epoch milliseconds to seconds as a double, fraction kept."""
    return ms.cast("double") / F.lit(1000.0)


def ms_timestamp(ms: Column) -> Column:
    """Epoch milliseconds to a timestamp; times before 1970 round toward earlier."""
    return F.timestamp_millis(ms)


def micros_timestamp(us: Column) -> Column:
    """Epoch microseconds to a timestamp."""
    return F.timestamp_micros(us)


def ms_date(ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).cast("int"))


def int32_from_text(c: Column) -> Column:
    """Export text to INT: trimmed sign and digits within 32 bits, else null."""
    t = F.trim(c)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


def strict_timestamp_text(c: Column) -> Column:
    """True when the text reads as ``YYYY-MM-DD HH:MM:SS[.ffffff]`` and is a real instant."""
    return c.rlike(TIMESTAMP_TEXT) & F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]")).isNotNull()


def micros_from_text(c: Column) -> Column:
    """Export timestamp text, with an optional trailing ``Z``, to UTC epoch microseconds."""
    body = F.regexp_replace(c, "Z$", "")
    ok = strict_timestamp_text(body)
    ts = F.try_to_timestamp(F.concat(body, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS] Z"))
    return F.when(ok, F.unix_micros(ts))


def money_from_text(c: Column) -> Column:
    """Money text such as ``12.50`` or ``-3`` to decimal(18,2); other forms give null."""
    t = F.trim(c)
    return F.when(t.rlike(MONEY_TEXT), t.try_cast("decimal(18,2)"))
