"""Agent families, broken links and page flows on made-up requests with known answers."""

from __future__ import annotations

import datetime as dt

import pytest
from accesslens.operators.requests import combined_requests
from sample_logs import clf


def test_combined_lines_give_referer_and_agent(spark):
    plain = clf("h", 3, "/x", 404, 5)
    lines = [plain, f'{plain} "a \\"b\\"" "c"', f'{plain} "-" ""  more', f'{plain} "only"', f'{plain[:-2]} "r" "no size"', 'junk "a" "b"', f'{plain} "a" "b"c']
    found = combined_requests(spark.createDataFrame([(x,) for x in lines], "line string")).select("status", "referer", "agent").collect()
    assert [tuple(r) for r in found] == [(404, 'a \\"b\\"', "c"), (404, "-", ""), (404, "r", "no size")]
