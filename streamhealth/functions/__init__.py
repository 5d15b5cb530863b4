"""Column-level building blocks: strict text parsing, time keys and metrics."""

from streamhealth.functions.parse import (
    decimal_number,
    file_hour,
    first_calendar_date,
    rio_clock_time,
    shift_hours,
    stream_id_from_title,
    strict_long,
    utc_sample_time,
)
from streamhealth.functions.keys import (
    bucket_start,
    date_key,
    epoch_ms_keys,
    minutes_between,
    time_keys,
)
from streamhealth.functions.metrics import percent_of, ratio_percent

__all__ = [
    "bucket_start",
    "date_key",
    "decimal_number",
    "epoch_ms_keys",
    "file_hour",
    "first_calendar_date",
    "minutes_between",
    "percent_of",
    "ratio_percent",
    "rio_clock_time",
    "shift_hours",
    "stream_id_from_title",
    "strict_long",
    "time_keys",
    "utc_sample_time",
]
