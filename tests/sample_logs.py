"""Small made-up access logs for tests: a few tenants, sites and files.

Every host, path, tenant and file here is invented for the tests.  The
rows include junk lines, a repeated line, missing sizes, an impossible
date, a site name of digits only and one with a trailing blank.
"""

from __future__ import annotations

import datetime as dt

LINE_SCHEMA = "line_id long, source_file string, line_no int, line string, received_at timestamp"
SITE_FILES_SCHEMA = (
    "file_id long, tenant string, site string, source_file string, uploaded_at timestamp, result_name string"
)

F1 = "file:/up/a/007/access-1.log"
F2 = "file:/up/a/shop/access-2.log"
F3 = "file:/up/b/shop/access-3.log"
F4 = "file:/up/c/lost/access-4.log"  # never registered


def clf(host, day, path, status, size, method="GET", offset="+0000"):
    return f'{host} - - [{day:02d}/Mar/2025:10:00:00 {offset}] "{method} {path} HTTP/1.1" {status} {size}'


def _file_lines(source_file, day, spec):
    out = []
    for i, (host, path, status, size) in enumerate(spec):
        out.append((source_file, i + 1, clf(host, day, path, status, size)))
    return out


def log_rows():
    rows = []
    rows += _file_lines(F1, 3, [
        ("10.0.0.1", "/index.html", 200, 100), ("10.0.0.1", "/a.png", 200, 5),
        ("10.0.0.2", "/index.html", 404, "-"), ("10.0.0.3", "/b.html", 500, 7),
    ])
    rows += _file_lines(F2, 4, [
        ("h.example", "/shop.html", 200, 1), ("h.example", "/shop.html", 200, 1),
        ("g.example", "/cart", 301, "-"),
    ])
    rows += [(F2, 4, "junk line"), (F2, 5, ""), (F2, 6, "junk line")]
    rows += _file_lines(F3, 5, [("z.example", "/x.html", 200, 3), ("z.example", "/y", 403, 0)])
    rows += [(F3, 3, clf("z.example", 31, "/late", 200, 9).replace("31/Mar", "31/Feb"))]
    rows += _file_lines(F4, 6, [("q.example", "/q", 200, 1)])
    received = {F1: dt.datetime(2025, 3, 3, 12), F2: dt.datetime(2025, 3, 9, 1), F3: dt.datetime(2025, 3, 5, 12),
                F4: dt.datetime(2025, 3, 6, 12)}
    return [(i + 1, f, n, line, received[f]) for i, (f, n, line) in enumerate(rows)]


def site_file_rows():
    t = dt.datetime(2025, 3, 1)
    return [
        (1, "a@example.org", "007", F1, t, None),
        (2, "a@example.org", "shop ", F2, t, None),
        (3, "a@example.org", "shop ", F2, t + dt.timedelta(days=1), None),  # registered twice
        (4, "b@example.org", "shop", F3, t, None),
        (5, "b@example.org", "ghost", "file:/up/b/ghost/never.log", t, None),  # never arrived
    ]


def frames(spark):
    lines = spark.createDataFrame(log_rows(), LINE_SCHEMA)
    site_files = spark.createDataFrame(site_file_rows(), SITE_FILES_SCHEMA)
    return lines, site_files
