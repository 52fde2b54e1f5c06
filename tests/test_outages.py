"""Outages of sites on made-up requests with known answers."""

from __future__ import annotations

import datetime as dt

import pytest

from accesslens.operators.outages import site_outages
from sample_logs import SITE_FILES_SCHEMA


def test_failures_and_silence(spark):
    start = dt.datetime(2025, 3, 3, 10, 0)
    seen = [  # minutes after the start, host, status
        (0, "a", 200), (50, "a", 404), (50, "b", 500), (51, "b", 503), (51, "b", 503), (115, "c", 500), (116, None, 500), (118, "a", 301),
        (130, "c", 500), (177, "a", 200), (237, "a", 200), (500, "a", 200), (501, "a", 500), (700, "a", 600),
    ]
    rows = [("f1" if k % 2 else "f2", h, s, start + dt.timedelta(minutes=m)) for k, (m, h, s) in enumerate(seen)]
    rows += [("f1", "a", 200, None), ("f1", "a", None, start + dt.timedelta(minutes=300))]
    files = spark.createDataFrame([(k, "t", "s", f"f{k}", start, None) for k in (1, 2, 2)], SITE_FILES_SCHEMA)
    requests = spark.createDataFrame(rows, "source_file string, host string, status int, event_time timestamp")
    found = sorted(((r.last_answered - start).seconds // 60, (r.next_answered - start).seconds // 60, r.n_failed, r.n_hosts) for r in site_outages(requests, files).collect())
    assert found == [(50, 118, 4, 2), (177, 237, 0, 0), (237, 500, 0, 0)]
    with pytest.raises(ValueError, match="60"):
        site_outages(requests, files, minutes=30)
