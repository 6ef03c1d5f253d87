"""Time expressions that do not depend on the session time zone.

Buckets are computed from epoch microseconds, and labels are rendered through
``TIMESTAMP_NTZ`` so the text is always UTC whatever the session zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000

# Text form of a window label: ISO-8601 UTC with three millisecond digits and a literal Z.
ISO_MILLIS_UTC = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_to_seconds(ts: str | Column, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` that contains ``ts``."""
    step = seconds * MICROS_PER_SECOND
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def minute_start(ts: str | Column) -> Column:
    """UTC minute containing ``ts``."""
    return floor_to_seconds(ts, 60)


def second_start(ts: str | Column) -> Column:
    """Whole UTC second containing ``ts``."""
    return floor_to_seconds(ts, 1)


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """``later - earlier`` in (fractional) seconds, as a double."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS_PER_SECOND))


def utc_wall_clock(ts: str | Column) -> Column:
    """The UTC wall-clock time of an instant, as TIMESTAMP_NTZ."""
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") + F.make_dt_interval(
        secs=F.unix_micros(_col(ts)) / F.lit(float(MICROS_PER_SECOND)).cast("decimal(20,6)")
    )


def iso_millis_utc(ts: str | Column) -> Column:
    """``ts`` as text such as ``2026-06-01T07:30:04.999Z``, independent of the session zone."""
    return F.date_format(utc_wall_clock(ts), ISO_MILLIS_UTC)


def window_label(window_end: str | Column) -> Column:
    """Label a window by its last instant: end minus one millisecond, as UTC text."""
    return iso_millis_utc(F.timestamp_micros(F.unix_micros(_col(window_end)) - F.lit(1000)))
