"""Weekly and monthly figures from stored sketches, against the facts themselves."""

from __future__ import annotations

import datetime as dt
import math
import os
import uuid
from collections import defaultdict

from pyspark.sql import functions as F

from streamhealth.plans import period_report


def _period_starts(key: int):
    day = dt.datetime.strptime(str(key), "%Y%m%d").date()
    return ("week", day - dt.timedelta(days=day.weekday())), ("month", day.replace(day=1))


def _check(report, facts):
    groups = defaultdict(list)
    for r in facts:
        for period, start in _period_starts(r.DATE_KEY):
            groups[r.family, r.component, period, start].append(r)
    assert len(report) == len(groups)
    for r in report:
        own = groups[r.family, r.component, r.period, r.period_start]
        assert (r.days, r.facts) == (len({f.DATE_KEY for f in own}), len(own))
        streams = len({f.STREAM_ID for f in own})
        assert abs(r.approx_streams - streams) <= 0.05 * streams
        rates = sorted(f.rate for f in own if f.rate is not None)
        for name, q in period_report.QUANTILES.items():
            if not rates:
                assert r[name] is None
                continue
            rank, away = math.ceil(q * len(rates)), max(1, 0.01 * len(rates))
            near = [x for i, x in enumerate(rates, 1) if abs(i - rank) <= away]
            assert near[0] <= r[name] <= near[-1] and r[name] in rates


def test_report_matches_the_facts(spark, mid_dir):
    facts = period_report.facts_with_rates(spark, mid_dir).collect()
    _check(period_report.period_service_report(spark, mid_dir).collect(), facts)


def test_days_stay_and_are_replaced_one_by_one(spark, scratch_dir):
    def facts(rows):
        return spark.createDataFrame(rows, "family string, component string, DATE_KEY int, STREAM_ID bigint, rate double")

    path = os.path.join(scratch_dir, uuid.uuid4().hex)
    sunday = [("rio", "recorder", 20260301, i, float(i)) for i in range(500)]
    monday = [("rio", "recorder", 20260302, i, None) for i in range(250, 750)]
    linear = [("linear", "pillar", 20260302, 1, 99.0)]
    period_report.store_summaries(facts(sunday + monday[:3] + linear), path)
    # Later runs bring their own days only.
    for _ in range(2):
        period_report.store_summaries(facts(monday), path)
    got = period_report.periods(spark.read.parquet(path)).orderBy("family", "period", "period_start")
    _check(got.collect(), facts(sunday + monday + linear).collect())
    assert got.where(F.col("period") == "week").count() == 3
