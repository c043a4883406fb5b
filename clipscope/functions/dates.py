"""Reading dates and instants from the ISO-8601 strings the platform returns.

Both readers are independent of the session time zone and of ANSI mode: a
string that does not have the expected shape, or names a day that does not
exist, gives NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-mm-dd, alone or followed by 'T' or a space and more text.
_DATE_SHAPE = r"(?s)^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?\z"
# yyyy-mm-ddThh:mm:ss, an optional fraction, an optional trailing Z.
_INSTANT_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?\z"


def calendar_date(s: Column) -> Column:
    """The calendar day written in the first ten characters, with no zone shift."""
    return F.when(s.rlike(_DATE_SHAPE), F.try_to_date(F.substring(s, 1, 10), "yyyy-MM-dd"))


def utc_instant(s: Column) -> Column:
    """The UTC instant of yyyy-mm-ddThh:mm:ss[.fff][Z]; NULL for any other string."""
    whole = F.try_to_timestamp(
        F.concat(F.substring(s, 1, 19), F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ssX")
    )
    frac = F.regexp_extract(s, r"\.([0-9]+)", 1)
    micros = F.when(frac == "", F.lit(0)).otherwise(
        F.rpad(F.substring(frac, 1, 6), 6, "0").cast("long")
    )
    return F.when(s.rlike(_INSTANT_SHAPE), F.timestamp_micros(F.unix_micros(whole) + micros))


def hours_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in hours, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3_600_000_000.0)
