"""Facts carried by a landed file's path.

Landing paths look like ``.../raw/<feed>/YYYY/MM/DD/HH/<station id>.json``:
the folders name the UTC hour the file was written in and the file name names
the station. Both the partition parts and the station are recovered from the
path text with JVM-side regular expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PARTS = ["year", "month", "day", "hour"]
# Digit groups per level: year, month, day, hour.
_LEVELS = (r"(\d{4})", r"(\d{2})", r"(\d{2})", r"(\d{2})")
_LEVELS_PLAIN = (r"\d{4}", r"\d{2}", r"\d{2}", r"\d{2}")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def path_part(path, feed: str, level: int) -> Column:
    """The ``level``-th calendar folder after ``/<feed>/`` as text, '' when absent.

    Each level is matched on its own: the month is the two digits after
    ``/<feed>/YYYY/``, so a path with a well-formed year but odd month still
    yields its year.
    """
    prefix = "/".join(_LEVELS_PLAIN[:level])
    body = (prefix + "/" if prefix else "") + _LEVELS[level]
    return F.regexp_extract(_col(path), f"/{feed}/{body}/", 1)


def path_parts(path, feed: str) -> list[Column]:
    """year, month, day and hour columns (zero-padded text) parsed from a path."""
    return [path_part(path, feed, i).alias(name) for i, name in enumerate(PARTS)]


def path_hour(path, feed: str) -> Column:
    """The UTC hour named by the first ``/<feed>/YYYY/MM/DD/HH/`` as timestamp_ntz.

    NULL when the folder pattern is absent or does not name a real hour.
    """
    pattern = f"/{feed}/" + "/".join(_LEVELS) + "/"
    p = _col(path)
    hit = F.regexp_extract(p, pattern, 0) != ""
    parts = [F.regexp_extract(p, pattern, i + 1).try_cast("int") for i in range(4)]
    return F.when(hit, F.try_make_timestamp_ntz(*parts, F.lit(0), F.lit(0)))


def station_digits(path) -> Column:
    """The decimal digits just before a final ``.json``; '' when there are none."""
    return F.regexp_extract(_col(path), r"(\d+)\.json$", 1)


def station_id_from_path(path) -> Column:
    """The path's station as bigint, NULL when the file name carries no digits."""
    d = station_digits(path)
    return F.when(d != "", d.try_cast("bigint"))
