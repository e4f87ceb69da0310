"""Column functions for check-in and tweet times.

All of them are built from JVM-side Spark SQL expressions and none of them
consults the session time zone: check-in times are plain wall times
(``timestamp_ntz``) and tweet times are epoch milliseconds, so every result
is the same whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A check-in time is accepted only in this exact layout: a 4-digit year and
# 1 or 2 digits for every other field, with nothing around it.
UTC_TIME_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$"

# English full day names, indexed by Spark's dayofweek() (1 = Sunday).
WEEKDAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc_time(text: str | Column) -> Column:
    """Parse a ``YYYY-M-D H:M:S`` string into ``timestamp_ntz``, or NULL.

    NULL is returned for anything that is not exactly that layout or that
    does not name a real calendar date and time (month 13, 30 February,
    second 60, year 0 and so on). No error is raised under ANSI mode.

    The layout is checked with one anchored regular expression; the value is
    then parsed by Spark's strict datetime parser with an explicit ``+0000``
    offset appended, so the session time zone plays no part, and turned back
    into a wall time by adding its epoch seconds to 1970-01-01 00:00:00. The
    whole expression is a single parse per row, which keeps it cheap even
    where Spark evaluates it inside a filter without common-subexpression
    elimination.
    """
    s = _col(text)
    instant = F.try_to_timestamp(F.concat(s, F.lit(" +0000")), F.lit("yyyy-M-d H:m:s Z"))
    return F.when(s.rlike(UTC_TIME_PATTERN) & ~s.startswith("0000"), timestamp_of(F.unix_seconds(instant)))


def _epoch_ntz() -> Column:
    return F.make_timestamp_ntz(F.lit(1970), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def epoch_seconds(ts_ntz: str | Column) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a ``timestamp_ntz`` value."""
    return F.timestamp_diff("SECOND", _epoch_ntz(), _col(ts_ntz))


def timestamp_of(seconds: str | Column) -> Column:
    """The ``timestamp_ntz`` that lies this many seconds after 1970-01-01 00:00:00."""
    return F.timestamp_add("SECOND", _col(seconds), _epoch_ntz())


def shift_minutes(ts_ntz: str | Column, minutes: str | Column) -> Column:
    """Add signed minutes to a wall time, with no zone or daylight rules."""
    return F.timestamp_add("MINUTE", _col(minutes), _col(ts_ntz))


def format_wall_time(ts_ntz: str | Column) -> Column:
    """Render a ``timestamp_ntz`` as ``YYYY-MM-DD HH:MM:SS`` with zero padding."""
    return _col(ts_ntz).cast("string")


def weekday_name(d: str | Column) -> Column:
    """English full day name of a DATE (or ``timestamp_ntz``) value."""
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), F.dayofweek(_col(d)))


def utc_date_of_ms(ms: str | Column) -> Column:
    """UTC calendar date of an epoch-millisecond instant."""
    return F.date_from_unix_date(F.floor(_col(ms) / MS_PER_DAY).cast("int"))


def utc_hour_of_ms(ms: str | Column) -> Column:
    """UTC hour of day, 0 to 23, of an epoch-millisecond instant."""
    return F.floor(F.pmod(_col(ms), F.lit(MS_PER_DAY)) / MS_PER_HOUR).cast("int")


def wall_time_of_ms(ms: str | Column, tz: str = "UTC") -> Column:
    """What a clock in the time zone ``tz`` shows at an epoch-millisecond instant, daylight saving included.

    ``tz`` is an IANA name such as ``America/New_York``; an unknown one is an
    error. The result is a ``timestamp_ntz`` that keeps the milliseconds.
    """
    utc = F.timestamp_add("MILLISECOND", _col(ms), _epoch_ntz())
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)
