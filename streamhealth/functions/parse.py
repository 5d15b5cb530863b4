"""Strict parsing of exported text columns into typed values.

Exports land with every column as text. These helpers turn text into typed
values without a schema-inference pass and without Spark's lenient casts:
``try_cast`` alone trims spaces and accepts forms the exporter never writes,
so each parse is guarded by an anchored pattern first. All helpers return
``Column`` expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer as the exporter writes it: optional sign, ASCII digits, nothing else.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"
# A UTC sample time: date, space or 'T', time to the second, optional
# fraction, then ' UTC' or 'Z'.
UTC_TIME_TEXT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?( UTC|Z)\z"
)
# The rio clock: characters 1-10 and 12-16 of the time text joined by a space.
RIO_CLOCK_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}\z"
# The hour an export file covers, as named in its file name.
FILE_HOUR_TEXT = r"([0-9]{4})_([0-9]{2})_([0-9]{2})_([0-9]{2})"
# Length of the numeric stream id at the end of a linear title.
STREAM_ID_CHARS = 19


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_long(c: Column | str) -> Column:
    """Text to a signed 64-bit integer: optional sign and digits only, else null.

    Overflow gives null too, so a 20-digit id never wraps.
    """
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint"))


def decimal_number(c: Column | str) -> Column:
    """Text to a double when it is a plain decimal number, else null."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def utc_sample_time(c: Column | str) -> Column:
    """Sample-time text to a UTC wall-clock ``timestamp_ntz``, to the second.

    Accepts ``yyyy-MM-dd HH:mm:ss[.f...] UTC`` and ``yyyy-MM-ddTHH:mm:ss[.f...]Z``;
    anything else, including impossible calendar values, gives null. The value
    is a wall clock, so the session time zone never moves it.
    """
    c = _col(c)
    canonical = F.concat(F.substring(c, 1, 10), F.lit(" "), F.substring(c, 12, 8))
    return F.when(c.rlike(UTC_TIME_TEXT), canonical.try_cast("timestamp_ntz"))


def utc_sample_instant(c: Column | str) -> Column:
    """Like ``utc_sample_time``, with the fraction of a second to the microsecond."""
    c = _col(c)
    fraction = F.regexp_extract(c, r"\.[0-9]{1,6}", 0)
    instant = F.concat(F.substring(c, 1, 10), F.lit(" "), F.substring(c, 12, 8), fraction)
    return F.when(c.rlike(UTC_TIME_TEXT), instant.try_cast("timestamp_ntz"))


def rio_clock_time(c: Column | str) -> Column:
    """The rio clock reading as a UTC wall-clock ``timestamp_ntz``, to the minute.

    Only characters 1-10 and 12-16 of the text count (date and ``HH:mm``);
    seconds, fractions and any offset written after them are ignored.
    """
    c = _col(c)
    clock = F.concat(F.substring(c, 1, 10), F.lit(" "), F.substring(c, 12, 5))
    return F.when(clock.rlike(RIO_CLOCK_TEXT), clock.try_cast("timestamp_ntz"))


def shift_hours(ts: Column, hours: int) -> Column:
    """Move a wall-clock timestamp by a fixed number of hours (no daylight saving)."""
    return F.timestamp_add("HOUR", F.lit(hours), ts)


def stream_id_from_title(title: Column | str) -> Column:
    """The stream id: the title's last 19 characters read as a 64-bit integer."""
    tail = F.right(_col(title), F.lit(STREAM_ID_CHARS))
    return strict_long(tail)


def file_name(path: Column | str) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(_col(path), "/", -1)


def file_hour_stamp(source_file: Column | str) -> Column:
    """The ``yyyy_MM_dd_HH`` text in an export file's name, or '' when absent."""
    return F.regexp_extract(file_name(source_file), FILE_HOUR_TEXT, 0)


def stamp_hour(stamp: Column | str) -> Column:
    """A ``yyyy_MM_dd_HH`` stamp as a wall-clock hour; null when absent or impossible."""
    stamp = _col(stamp)
    text = F.concat(
        F.translate(F.substring(stamp, 1, 10), "_", "-"),
        F.lit(" "),
        F.substring(stamp, 12, 2),
        F.lit(":00:00"),
    )
    return F.when(F.length(stamp) == 13, text.try_cast("timestamp_ntz"))


def file_hour(source_file: Column | str) -> Column:
    """The UTC hour an export file covers, from ``yyyy_MM_dd_HH`` in its file name.

    On large row sets prefer ``with_file_hour``, which extracts the stamp once.
    """
    return stamp_hour(file_hour_stamp(source_file))


def with_file_hour(df, source_col: str = "source_file", out_col: str = "file_hour"):
    """Add the file hour, matching the file name pattern once per row."""
    stamped = df.withColumn("_file_stamp", file_hour_stamp(source_col))
    return stamped.withColumn(out_col, stamp_hour("_file_stamp")).drop("_file_stamp")


def calendar_dates(name: Column | str, trailing_underscore: bool) -> Column:
    """All ``yyyy_MM_dd`` substrings of a name that are real calendar dates, in order.

    Every starting position is a candidate (matches may overlap), so a digit
    run such as ``12026_03_17`` still yields 2026-03-17. With
    ``trailing_underscore`` the date must be followed by ``_``.
    """
    suffix = "_" if trailing_underscore else ""
    pattern = r"(?=([0-9]{4}_[0-9]{2}_[0-9]{2}" + suffix + r"))"
    candidates = F.regexp_extract_all(_col(name), F.lit(pattern), 1)
    dates = F.transform(
        candidates, lambda s: F.try_to_date(F.substring(s, 1, 10), "yyyy_MM_dd")
    )
    return F.filter(dates, lambda d: d.isNotNull())


def first_calendar_date(name: Column | str, trailing_underscore: bool) -> Column:
    """The first of a name's ``calendar_dates``, or null."""
    return F.get(calendar_dates(name, trailing_underscore), 0)
