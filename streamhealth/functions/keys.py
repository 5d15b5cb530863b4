"""Time keys: the integer date, hour and floored-minute columns facts are keyed by.

Buckets are three integer columns (``DATE_KEY`` as yyyyMMdd, ``HOUR_KEY``,
``MINUTE_KEY``) rather than one timestamp. Every helper works on wall-clock
``timestamp_ntz`` values or on plain integers, so the session time zone and
daylight-saving gaps never change a key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKET_MINUTES = 15
MS_PER_DAY = 86_400_000


def date_key(d: Column) -> Column:
    """yyyyMMdd as an integer, from a date or wall-clock timestamp."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def floor_minute(minute: Column, width: int = BUCKET_MINUTES) -> Column:
    """Floor a minute of the hour to a multiple of ``width``, restarting each hour."""
    return (minute - minute % F.lit(width)).cast("int")


def time_keys(ts: Column, width: int = BUCKET_MINUTES) -> dict[str, Column]:
    """``DATE_KEY``, ``HOUR_KEY`` and ``MINUTE_KEY`` of a wall-clock timestamp."""
    return {
        "DATE_KEY": date_key(ts),
        "HOUR_KEY": F.hour(ts).cast("int"),
        "MINUTE_KEY": floor_minute(F.minute(ts), width),
    }


def bucket_start(
    date_key_col: Column | str = "DATE_KEY",
    hour_col: Column | str = "HOUR_KEY",
    minute_col: Column | str = "MINUTE_KEY",
) -> Column:
    """The wall-clock start of the bucket named by the three keys."""
    dk = F.col(date_key_col) if isinstance(date_key_col, str) else date_key_col
    hk = F.col(hour_col) if isinstance(hour_col, str) else hour_col
    mk = F.col(minute_col) if isinstance(minute_col, str) else minute_col
    return F.try_make_timestamp_ntz(
        (dk / 10000).cast("int"),
        ((dk / 100).cast("int") % 100),
        dk % 100,
        hk,
        mk,
        F.lit(0),
    )


def epoch_ms_keys(ms: Column, width: int = BUCKET_MINUTES) -> dict[str, Column]:
    """UTC date text and bucket keys of epoch milliseconds, by integer arithmetic.

    Negative values count backwards from 1970-01-01, so -1 ms is
    1969-12-31 23:59:59.999 and falls in the 23:45 bucket.
    """
    day = F.floor(ms / F.lit(MS_PER_DAY)).cast("int")
    date = F.date_from_unix_date(day)
    ms_of_day = F.pmod(ms, F.lit(MS_PER_DAY))
    minute_of_day = F.floor(ms_of_day / F.lit(60_000)).cast("int")
    return {
        "date_text": date.cast("string"),
        "DATE_KEY": date_key(date),
        "HOUR_KEY": F.floor(minute_of_day / 60).cast("int"),
        "MINUTE_KEY": floor_minute(minute_of_day % 60, width),
    }


def epoch_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock ``timestamp_ntz``.

    Built from the calendar fields alone. Spark's own timestamp difference
    passes through the session time zone and so gains or loses an hour across
    a daylight-saving change; this does not.
    """
    day = F.unix_date(F.to_date(ts)).cast("bigint")
    minutes = day * 1440 + F.hour(ts) * 60 + F.minute(ts)
    seconds = F.extract(F.lit("SECOND"), ts)
    return minutes * F.lit(60_000_000) + (seconds * F.lit(1_000_000)).cast("bigint")


def bucket_index(start: Column) -> Column:
    """Number of a 15-minute bucket since 1970, so that neighbours differ by one."""
    return (epoch_micros(start) / F.lit(BUCKET_MINUTES * 60_000_000)).cast("bigint")


def minutes_between(start: Column, end: Column) -> Column:
    """Fractional minutes from ``start`` to ``end``; negative when ``end`` is earlier."""
    return (epoch_micros(end) - epoch_micros(start)) / F.lit(60_000_000.0)


def whole_minutes_between(start: Column, end: Column) -> Column:
    """Whole minutes from ``start`` to ``end``, rounded down."""
    return F.floor((epoch_micros(end) - epoch_micros(start)) / F.lit(60_000_000)).cast("bigint")
