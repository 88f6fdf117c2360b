"""Time arithmetic on UTC instants that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND
SECONDS_PER_DAY = 86_400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant (NULL stays NULL)."""
    micros = F.unix_micros(_col(ts))
    days = F.floor(micros / F.lit(float(MICROS_PER_DAY))).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts: Column | str) -> Column:
    """Hour of the UTC day, 0 to 23."""
    micros = F.unix_micros(_col(ts))
    return F.pmod(F.floor(micros / F.lit(3_600.0 * MICROS_PER_SECOND)), F.lit(24)).cast("int")


def whole_seconds_between(start: str, end: str) -> Column:
    """Signed whole seconds from column `start` to column `end`, truncated toward zero.

    Subtracting microsecond counts is exact across clock changes, and unlike
    subtracting unix seconds it does not count second boundaries.
    """
    return F.expr(f"(unix_micros(`{end}`) - unix_micros(`{start}`)) div {MICROS_PER_SECOND}")


def seconds_between(start: str, end: str) -> Column:
    """Signed seconds from `start` to `end` as a double, fractions kept."""
    delta = F.unix_micros(F.col(end)) - F.unix_micros(F.col(start))
    return delta / F.lit(float(MICROS_PER_SECOND))


def clock_time_of_day(seconds: Column) -> Column:
    """Seconds folded into one day (0 to 86399, negatives wrap) shown as HH:mm:ss."""
    def two_digits(number: Column) -> Column:
        return F.lpad(number.cast("int").cast("string"), 2, "0")

    s = F.pmod(seconds, F.lit(SECONDS_PER_DAY))
    return F.concat(two_digits(s / 3600), F.lit(":"), two_digits((s % 3600) / 60), F.lit(":"), two_digits(s % 60))


def trip_duration_time(pickup: str, dropoff: str) -> Column:
    """The mart's trip duration: whole seconds modulo one day, as HH:mm:ss."""
    return clock_time_of_day(whole_seconds_between(pickup, dropoff))


def miles_to_km(miles: Column | str) -> Column:
    """Miles times 1.60934, rounded to two places with halves away from zero."""
    return F.round(_col(miles) * F.lit(1.60934), 2)


def iso_week_start(day: Column | str) -> Column:
    """The Monday of a date's ISO week."""
    return F.next_day(F.date_sub(_col(day), 7), "Mon")
