"""Archive jobs against a plain-Python restatement over the same listing."""

from __future__ import annotations

import datetime as dt
import re

from streamhealth.operators.lifecycle import expired_archive
from streamhealth.plans import lifecycle
from streamhealth.sources.tables import read_table


def _real(y: str, m: str, d: str):
    try:
        return dt.date(int(y), int(m), int(d))
    except ValueError:
        return None


def _first_date(name: str, underscore: bool):
    for i in range(len(name)):
        m = re.match(r"([0-9]{4})_([0-9]{2})_([0-9]{2})" + ("_" if underscore else ""), name[i:])
        if m:
            day = _real(*m.groups())
            if day is not None:
                return day
    return None


def _inside(path: str, folder: str) -> bool:
    prefix = f"/{folder}/archive/"
    return path.startswith(prefix) and "/" not in path[len(prefix):]


def test_catch_up_matches_python(spark, mid_dir):
    listing = read_table(spark, mid_dir, "archive_files").collect()
    for folder in ("linear", "rio"):
        cutoff = dt.date(2026, 3, 17)
        want = set()
        for r in listing:
            name = r["path"].rsplit("/", 1)[-1]
            named = re.findall(r"(?=([0-9]{4})_([0-9]{2})_([0-9]{2})_)", name)
            if _inside(r["path"], folder) and any((_real(*d) or dt.date.max) <= cutoff for d in named):
                want.add(r["path"])
        got = lifecycle.archive_retention_catch_up(spark, mid_dir, folder, "2026-03-20")
        assert {r[0] for r in got.collect()} == want


def test_one_due_date_in_a_name_is_enough(spark):
    names = {
        "x_2026_03_25_y_2026_03_10_a.csv": True,
        "x_2026_03_10_y_2026_03_25_a.csv": True,
        "x_2026_02_30_y_2026_03_17_a.csv": True,
        "x_2026_03_25_y_2026_03_18_a.csv": False,
        "x_2026_03_10.csv": False,
    }
    archive = spark.createDataFrame([(f"/linear/archive/{n}",) for n in names], "path string")
    got = expired_archive(archive, "linear", "2026-03-20", catch_up=True).collect()
    assert {r.path.rsplit("/", 1)[1] for r in got} == {n for n, due in names.items() if due}


def test_daily_retention_matches_python_for_rio(spark, mid_dir):
    listing = read_table(spark, mid_dir, "archive_files").collect()
    want = {
        r["path"]
        for r in listing
        if _inside(r["path"], "rio") and "2026_03_17_" in r["path"].rsplit("/", 1)[-1]
    }
    got = lifecycle.archive_retention(spark, mid_dir, "rio", "2026-03-20")
    assert {r[0] for r in got.collect()} == want


def test_archive_volume_matches_python(spark, mid_dir):
    listing = read_table(spark, mid_dir, "archive_files").collect()
    want: dict = {}
    for r in listing:
        path = r["path"]
        folder, name = (path.rsplit("/", 1) if "/" in path else (None, path))
        key = (folder, _first_date(name, False))
        files, size, empty = want.get(key, (0, 0, 0))
        want[key] = (files + 1, size + r["length_bytes"], empty + (r["length_bytes"] == 0))
    got = {
        (r["folder"], r["name_date"]): (r["files"], r["bytes"], r["empty_files"])
        for r in lifecycle.archive_volume(spark, mid_dir).collect()
    }
    assert got == want
