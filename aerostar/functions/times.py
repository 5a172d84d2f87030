"""Time parsing and arithmetic on UTC wall-clock timestamps.

All derived times are ``timestamp_ntz`` holding UTC wall-clock values, and
they are computed without reference to the session time zone: ISO text is
read as a local time and shifted by its own offset, epochs are added to the epoch
origin, and instants are converted explicitly.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch() -> Column:
    """The epoch origin as a UTC wall-clock time."""
    return F.lit(_dt.datetime(1970, 1, 1)).cast("timestamp_ntz")


# YYYY-MM-DDTHH:MM:SS, an optional fraction, then Z or a +hh:mm / -hh:mm offset.
ISO_INSTANT = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.(\d+))?(Z|([+-])(\d{2}):(\d{2}))$"

# Epoch seconds beyond this magnitude are treated as out of range.
EPOCH_LIMIT = 9.2e9

RUN_HOUR = re.compile(r"^(\d{4})(\d{2})(\d{2})T(\d{2})(\d{2})(\d{2})$")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_instant_to_ntz(text) -> Column:
    """ISO-8601 instant text to its UTC wall-clock time; NULL for any other text.

    The pattern is matched once. After that every part but the fraction has a
    fixed width, counted from the start or, for the offset, from the end.
    """
    # The pattern's end also matches before a final line break.
    t = F.rtrim(_col(text), F.lit("\n\r\u0085\u2028\u2029"))
    in_utc = F.endswith(t, F.lit("Z"))
    # Digits after the microseconds are dropped.
    local = F.substring(t, F.lit(1), F.least(F.lit(26), F.char_length(t) - F.when(in_utc, 1).otherwise(6)))
    hours, minutes = F.substring(t, -5, 2).try_cast("int"), F.substring(t, -2, 2).try_cast("int")
    ahead = F.when(F.substring(t, -6, 1) == "-", -1).otherwise(1) * (hours * 60 + minutes)
    offset_min = F.when(in_utc, 0).when(minutes < 60, ahead)
    return F.when(F.rlike(_col(text), F.lit(ISO_INSTANT)),
                  F.timestamp_add("MINUTE", -offset_min, local.try_cast("timestamp_ntz")))


def is_iso_instant(text) -> Column:
    """True when text is a well-formed ISO instant naming a real date and time."""
    return iso_instant_to_ntz(text).isNotNull()


def epoch_seconds_to_ntz(seconds, limit: float = EPOCH_LIMIT) -> Column:
    """Epoch seconds to UTC wall-clock time; NULL when NULL or beyond ``limit``."""
    s = _col(seconds)
    return F.when(F.abs(s) <= F.lit(limit), F.timestamp_add("SECOND", s, _epoch()))


def to_utc_ntz(instant) -> Column:
    """An instant (``timestamp``) as UTC wall-clock ``timestamp_ntz``."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"),
                              _col(instant).cast("timestamp_ntz"))


def ingestion_time(year, month, day, hour) -> Column:
    """Top of the ingestion hour from integer calendar parts; NULL if any is NULL."""
    return F.try_make_timestamp_ntz(_col(year), _col(month), _col(day), _col(hour),
                                    F.lit(0), F.lit(0))


def seconds_between(start, end) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when end is earlier)."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def epoch_seconds(ntz) -> Column:
    """Seconds since the epoch of a UTC wall-clock time (tz-independent)."""
    return F.timestamp_diff("SECOND", _epoch(), _col(ntz))


def parse_run_hour(token: str) -> _dt.datetime:
    """Parse a run token ``yyyyMMdd'T'HHmmss``; minutes and seconds are dropped.

    Any other text is an error, so a run never silently widens to a backfill.
    """
    m = RUN_HOUR.match(token or "")
    if not m:
        raise ValueError(f"run hour must look like 20251001T090000, got {token!r}")
    y, mo, d, h, mi, s = (int(x) for x in m.groups())
    _dt.datetime(y, mo, d, h, mi, s)  # rejects impossible dates and times
    return _dt.datetime(y, mo, d, h)


def format_run_hour(hour: _dt.datetime) -> str:
    return hour.strftime("%Y%m%dT%H0000")


def hour_folders(hour: _dt.datetime) -> tuple[str, str, str, str]:
    """Zero-padded year, month, day and hour text of a run hour."""
    return (f"{hour.year:04d}", f"{hour.month:02d}", f"{hour.day:02d}", f"{hour.hour:02d}")
