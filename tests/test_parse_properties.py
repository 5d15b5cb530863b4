"""Property tests: the column parsers against plain-Python statements of the same rules."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streamhealth.functions.keys import epoch_ms_keys, time_keys
from streamhealth.functions.parse import decimal_number, strict_long, utc_sample_time

INT_CHARS = "0123456789+- .e\tx"


def py_strict_long(s):
    if s is None or not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if -(2**63) <= v < 2**63 else None


def py_decimal(s):
    if s is None or not re.fullmatch(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)", s):
        return None
    return float(s)


def py_utc(s):
    if s is None:
        return None
    m = re.fullmatch(
        r"([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})([.][0-9]+)?( UTC|Z)", s
    )
    if not m:
        return None
    try:
        return dt.datetime(*[int(g) for g in m.groups()[:6]])
    except ValueError:
        return None


texts = st.lists(st.one_of(st.none(), st.text(alphabet=INT_CHARS, max_size=22)), min_size=1, max_size=300)


@settings(max_examples=5, deadline=None)
@given(texts)
def test_strict_parsers_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select(strict_long("s").alias("l"), decimal_number("s").alias("d")).collect()
    for v, r in zip(values, got):
        assert r["l"] == py_strict_long(v), v
        want = py_decimal(v)
        assert (r["d"] is None and want is None) or r["d"] == want, v


moments = st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2060, 12, 31))
forms = st.sampled_from(["{d} {t}.000 UTC", "{d}T{t}Z", "{d} {t} UTC", "{d} {t}.5 UTC", "{d} {t}+0000", "{d} {t}"])


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(moments, forms), min_size=1, max_size=200))
def test_sample_time_keys_match_python(spark, cases):
    texts_ = [f.format(d=m.strftime("%Y-%m-%d"), t=m.strftime("%H:%M:%S")) for m, f in cases]
    texts_ += ["2026-02-29 10:00:00.000 UTC", "2024-02-29 10:00:00.000 UTC", "2026-13-01 00:00:00Z"]
    df = spark.createDataFrame([(t,) for t in texts_], "s string")
    ts = utc_sample_time("s")
    keys = time_keys(ts)
    got = df.select(*[v.alias(k) for k, v in keys.items()]).collect()
    for text, r in zip(texts_, got):
        want = py_utc(text)
        if want is None:
            assert r["DATE_KEY"] is None, text
        else:
            assert r["DATE_KEY"] == want.year * 10000 + want.month * 100 + want.day, text
            assert r["HOUR_KEY"] == want.hour and r["MINUTE_KEY"] == want.minute // 15 * 15, text


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=-(10**13), max_value=10**13), min_size=1, max_size=300))
def test_epoch_keys_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "ms bigint")
    keys = epoch_ms_keys(F.col("ms"))
    got = df.select(*[v.alias(k) for k, v in keys.items()]).collect()
    for v, r in zip(values, got):
        moment = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=v)
        assert r["date_text"] == moment.strftime("%Y-%m-%d")
        assert r["DATE_KEY"] == moment.year * 10000 + moment.month * 100 + moment.day
        assert (r["HOUR_KEY"], r["MINUTE_KEY"]) == (moment.hour, moment.minute // 15 * 15)
