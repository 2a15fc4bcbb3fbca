"""Time columns: parsing mixed-format bar times, time of day, bar sizes."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bar time layouts written by the collectors, tried in this order.  Before
# matching, a comma or any run of spaces is collapsed to one space.
DATETIME_FORMATS = ("yyyyMMdd HH:mm:ss", "yyyy-MM-dd HH:mm:ss", "dd-MM-yyyy HH:mm")
DATE_FORMATS = ("yyyyMMdd", "yyyy-MM-dd")
ALL_FORMATS = ("yyyyMMdd HH:mm:ss", "yyyyMMdd", "yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd", "dd-MM-yyyy HH:mm")


def _sub(col: Column, start: int, length: int) -> Column:
    return F.substring(col, start, length)


# Each layout as (shape before the separator, shape after it, ISO builder).
# A shape writes every ASCII digit as "d"; the separator between date and
# time is any run of spaces or commas.  Date-only layouts have no separator.
_LAYOUTS = {
    "yyyyMMdd HH:mm:ss": ("dddddddd", "dd:dd:dd", lambda x: F.concat(
        _sub(x, 1, 4), F.lit("-"), _sub(x, 5, 2), F.lit("-"), _sub(x, 7, 2), F.lit(" "), _sub(x, -8, 8))),
    "yyyyMMdd": ("dddddddd", None, lambda x: F.concat(
        _sub(x, 1, 4), F.lit("-"), _sub(x, 5, 2), F.lit("-"), _sub(x, 7, 2), F.lit(" 00:00:00"))),
    "yyyy-MM-dd HH:mm:ss": ("dddd-dd-dd", "dd:dd:dd", lambda x: F.concat(
        _sub(x, 1, 10), F.lit(" "), _sub(x, -8, 8))),
    "yyyy-MM-dd": ("dddd-dd-dd", None, lambda x: F.concat(_sub(x, 1, 10), F.lit(" 00:00:00"))),
    "dd-MM-yyyy HH:mm": ("dd-dd-dddd", "dd:dd", lambda x: F.concat(
        _sub(x, 7, 4), F.lit("-"), _sub(x, 4, 2), F.lit("-"), _sub(x, 1, 2), F.lit(" "), _sub(x, -5, 5), F.lit(":00"))),
}


def _fits(shape: Column, before: str, after: str | None) -> Column:
    if after is None:
        return shape == F.lit(before)
    gap = F.length(shape) - F.lit(len(before) + len(after))
    middle = F.substring(shape, len(before) + 1, F.greatest(gap, F.lit(0)))
    return (
        (gap >= 1)
        & shape.startswith(before)
        & shape.endswith(after)
        & (F.replace(middle, F.lit(" "), F.lit("")) == F.lit(""))
    )


def time_shape(text: Column | str) -> Column:
    """The shape of time text: every ASCII digit written as ``d`` and every comma as a space."""
    col = F.col(text) if isinstance(text, str) else text
    return F.translate(col, "0123456789,", "dddddddddd ")


def parse_bar_time(text: Column | str, formats=ALL_FORMATS, shape: Column | str | None = None) -> Column:
    """Zone-less timestamp from bar time text; null when no layout fits.

    Layouts are tried in the order of ``formats``; any run of spaces or
    commas may separate date and time.  Each layout is recognised from the
    text's shape (digits written as ``d``, commas as spaces), the fitting one
    is rearranged to ISO text, and a cast reads it, so impossible dates
    (31 February), empty text and junk give null.  A date alone means
    midnight.  Only ``translate``, prefix/suffix tests and substrings run per
    row: no date formatter and no regular expression.  ``shape`` may name a
    column already holding :func:`time_shape` of the text, so it is computed
    once per row.
    """
    col = F.col(text) if isinstance(text, str) else text
    if shape is None:
        shape = time_shape(col)
    elif isinstance(shape, str):
        shape = F.col(shape)
    iso = None
    for fmt in formats:
        before, after, build = _LAYOUTS[fmt]
        hit = _fits(shape, before, after)
        iso = F.when(hit, build(col)) if iso is None else iso.when(hit, build(col))
    return iso.try_cast("timestamp_ntz")


def seconds_of_day(ts: Column | str) -> Column:
    """Whole seconds since midnight of a zone-less timestamp."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.hour(col) * 3600 + F.minute(col) * 60 + F.second(col)


def clock(text: str) -> int:
    """Seconds since midnight of an ``HH:MM`` or ``HH:MM:SS`` text."""
    parts = [int(p) for p in text.split(":")]
    while len(parts) < 3:
        parts.append(0)
    return parts[0] * 3600 + parts[1] * 60 + parts[2]


_SIZE = re.compile(r"^\s*(\d+)\s*(sec|secs|second|seconds|min|mins|minute|minutes|hour|hours|day|days)\s*$")
_UNIT = {"sec": 1, "secs": 1, "second": 1, "seconds": 1, "min": 60, "mins": 60, "minute": 60,
         "minutes": 60, "hour": 3600, "hours": 3600, "day": 86400, "days": 86400}


def bar_seconds(bar_size: str) -> int:
    """Length in seconds of a bar size such as ``5 mins`` or ``1 day``."""
    m = _SIZE.match(bar_size)
    if not m:
        raise ValueError(f"unknown bar size {bar_size!r}")
    return int(m.group(1)) * _UNIT[m.group(2)]


def interval(seconds: int) -> Column:
    """A day-time interval literal of ``seconds``."""
    return F.expr(f"INTERVAL {int(seconds)} SECONDS")


def bucket_start(ts: Column | str, seconds: int) -> Column:
    """Start of the ``seconds``-long bucket holding ``ts``, aligned to midnight.

    Buckets must divide a day so that alignment to the epoch of zone-less time
    equals alignment to midnight.
    """
    if seconds <= 0 or 86400 % seconds:
        raise ValueError("bucket length must divide a day")
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.window(col, f"{int(seconds)} seconds").start


def floor_to_step(ts: Column | str, step_seconds: Column) -> Column:
    """Start of the bucket holding ``ts`` for a per-row bucket length, aligned to midnight."""
    col = F.col(ts) if isinstance(ts, str) else ts
    sod = seconds_of_day(col)
    micros = F.unix_micros(col.cast("timestamp")) % 1000000
    back = (sod % step_seconds).cast("decimal(18,6)") + micros.cast("decimal(18,6)") / 1000000
    return col - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), back)
