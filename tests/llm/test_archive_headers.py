"""Every record of an archive carries the headers that the WARC standard asks for."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from streamhealth.llm import warc


def test_mandatory_headers(spark, scratch_dir):
    rows = [(1, "http://x/1", "same"), (2, "http://x/2", "same"), (3, "http://x/3", "long" * 100), (4, None, None)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    path = os.path.join(scratch_dir, uuid.uuid4().hex)
    captured = dt.datetime(2026, 3, 1, 2, tzinfo=dt.timezone(dt.timedelta(hours=3)))
    archive = warc.write_pages(pages, "page_id", "url", "html", path, segment_bytes=150, captured=captured)
    records = warc.read_records(spark, archive).collect()
    kinds = []
    for record in records:
        fields = dict(line.split(": ", 1) for line in record.header.split("\r\n") if ": " in line)
        assert fields["WARC-Date"] == "2026-02-28T23:00:00Z"
        assert {"WARC-Type", "WARC-Record-ID", "Content-Length"} <= set(fields)
        assert int(fields["Content-Length"]) == len(record.block)
        assert ("WARC-Profile" in fields) == ("WARC-Refers-To" in fields) == (fields["WARC-Type"] == "revisit")
        kinds.append(fields["WARC-Type"])
    assert sorted(kinds) == ["continuation"] * 2 + ["response"] * 3 + ["revisit"]
