"""What the jobs in :mod:`accesslens.plans.jobs` return, stated as DuckDB SQL.

Each constant is one self-contained statement over the stored tables,
registered as views under their table names (``log_lines``, ``site_files``,
``saved_reports`` and so on).  The tests run a job on Spark and its statement
on DuckDB and compare the two results as multisets of rows.

The access-log grammar is written here a second time, for DuckDB's RE2
engine, directly from the grammar's description (not derived from the Spark
patterns), so that a mistake in one is unlikely to repeat in the other.
Counts are cast to BIGINT and ranks to INTEGER to match the Spark types.
"""

from __future__ import annotations


def _q(pattern: str) -> str:
    """A regex as a SQL string literal."""
    return "'" + pattern.replace("'", "''") + "'"


# English month abbreviations of CLF times.
_MONTH = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"

# host ident user [time] "request" status [size] [anything]; groups:
# host, ident, usr, ts, req, st, sz.
_CLEAN_RE = (
    r"(?s)^\s*(\S+)\s+(\S+)\s+(\S+)\s+"
    r"\[(\d\d/" + _MONTH + r"/\d\d\d\d:\d\d:\d\d:\d\d [+-]\d\d\d\d)\]\s+"
    r'"((?:[^"\\]|\\.)*)"\s+'
    r"(\d\d\d)(?:\s+(\d+|-)(?:\s.*)?|(?:\s.*)?)$"
)
# The target of a request, in steps: trim, drop the first token, drop a final HTTP/ token.
_TARGET = r"""regexp_replace(regexp_replace(regexp_replace(
            g.req, '^\s+|\s+$', '', 'g'), '^\S+\s*', ''), '(?:^|\s+)HTTP/\S*$', '')"""

PARSED_CTE = f"""
parsed_groups AS (
    SELECT l.*, regexp_matches(l.line, {_q(_CLEAN_RE)}) AS ok,
           regexp_extract(l.line, {_q(_CLEAN_RE)}, ['host', 'ident', 'usr', 'ts', 'req', 'st', 'sz']) AS g
    FROM log_lines l
),
parsed AS (
    SELECT * EXCLUDE (ok, g),
        CASE WHEN ok THEN g.host END AS host,
        CASE WHEN ok THEN g.ts END AS "timestamp",
        CASE WHEN ok THEN nullif({_TARGET}, '') END AS path,
        CASE WHEN ok THEN TRY_CAST(g.st AS INTEGER) END AS status,
        CASE WHEN ok AND g.sz NOT IN ('', '-') THEN TRY_CAST(g.sz AS BIGINT) END AS content_size,
        CASE WHEN ok THEN try_strptime(g.ts, '%d/%b/%Y:%H:%M:%S %z') AT TIME ZONE 'UTC' END AS event_time,
        ok AS parse_ok
    FROM parsed_groups
)"""

MEMBERS_CTE = """
members AS (SELECT DISTINCT tenant, site, source_file FROM site_files)"""

SITE_REQUESTS_CTE = f"""{PARSED_CTE},{MEMBERS_CTE},
site_requests AS (
    SELECT m.tenant, m.site, p.*, CAST(p.event_time AS DATE) AS log_date
    FROM parsed p JOIN members m USING (source_file)
)"""

# -- the original job's field rules ---------------------------------------------
# First token plus the one space or tab after it.
_COMPAT_HOST_RE = r"^(\S+[ \t])"
# Digits ending the line after white space; one final line terminator is ignored.
_COMPAT_SIZE_RE = r"\s(\d+)(?:\r\n|[\r\n\x{85}\x{2028}\x{2029}])?$"

# Each list below holds every candidate of a line, and the last one counts:
# times are pieces behind a "[" with the marks of a CLF time in their places,
# and statuses and targets are read from all text behind a double quote.
COMPAT_CTE = f"""
compat_pieces AS (
    SELECT l.*, string_split(l.line, '[')[2:] AS brackets, string_split(l.line, '"') AS q
    FROM log_lines l
),
compat_tails AS (
    SELECT * EXCLUDE (q), [array_to_string(q[k:], '"') FOR k IN range(2, len(q) + 1)] AS tails
    FROM compat_pieces
),
compat_words AS (
    SELECT *, [string_split_regex(t, '\\s+') FOR t IN tails] AS words FROM compat_tails
),
compat_tokens AS (
    SELECT * EXCLUDE (brackets, tails, words),
        coalesce([s[1:26] FOR s IN brackets
            IF translate(s[1:3] || s[7:27], '123456789', '000000000') = '00//0000:00:00:00 -0000]'
            AND regexp_full_match(s[4:6], '\\w\\w\\w')][-1], '') AS "timestamp",
        coalesce([w[2] FOR w IN words
            IF regexp_full_match(w[1], '\\w+') AND starts_with(w[3], 'HTTP')
            AND contains(array_to_string(w[3:], ' ')[5:], '"')][-1], '') AS path,
        coalesce([w[2] FOR w IN words IF w[1] = '' AND w[2] <> ''][-1], '') AS status_token,
        regexp_extract(line, {_q(_COMPAT_SIZE_RE)}, 1) AS size_digits
    FROM compat_words
),
compat AS (
    SELECT * EXCLUDE (status_token, size_digits),
        regexp_extract(line, {_q(_COMPAT_HOST_RE)}, 1) AS host,
        CASE WHEN regexp_matches(status_token, '^[+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]*)$')
             THEN TRY_CAST(
                 regexp_extract(status_token, '^([+-]?)', 1)
                 || coalesce(nullif(regexp_extract(status_token, '^[+-]?([0-9]*)', 1), ''), '0')
                 AS INTEGER)
        END AS status,
        CASE WHEN size_digits <> '' THEN TRY_CAST(size_digits AS INTEGER) END AS content_size
    FROM compat_tokens
)"""


def _ranked(source: str, groups: str, key: str, k: int, value: str = "count") -> str:
    """Rows of ``source`` ranked per ``groups`` by value desc, key asc; ranks 1..k."""
    part = f"PARTITION BY {groups}" if groups else ""
    return f"""
    SELECT *, CAST(row_number() OVER ({part} ORDER BY {value} DESC, {key}) AS INTEGER) AS rank
    FROM {source}
    QUALIFY rank <= {k}"""


# -- parsing ----------------------------------------------------------------------
PARSE_ACCESS_LOG_SQL = f"""WITH {PARSED_CTE}
SELECT line_id, host, "timestamp", path, status, content_size, event_time, parse_ok FROM parsed"""

PARSE_ACCESS_LOG_COMPAT_SQL = f"""WITH {COMPAT_CTE}
SELECT line_id, host, "timestamp", path, status, content_size FROM compat"""

EXTRACT_HOST_SQL = f"WITH {COMPAT_CTE} SELECT line_id, host FROM compat"
EXTRACT_TIMESTAMP_SQL = f'WITH {COMPAT_CTE} SELECT line_id, "timestamp" FROM compat'
EXTRACT_PATH_SQL = f"WITH {COMPAT_CTE} SELECT line_id, path FROM compat"
EXTRACT_STATUS_SQL = f"WITH {COMPAT_CTE} SELECT line_id, status FROM compat"
EXTRACT_CONTENT_SIZE_SQL = f"WITH {COMPAT_CTE} SELECT line_id, content_size FROM compat"

FILL_MISSING_SQL = f"""WITH {PARSED_CTE}
SELECT line_id, host, path, coalesce(status, 0) AS status, coalesce(content_size, 0) AS content_size
FROM parsed"""

MISSING_SIZE_ROWS_SQL = f"""WITH {PARSED_CTE}
SELECT line_id, status, parse_ok FROM parsed WHERE content_size IS NULL"""

PAGE_REQUESTS_SQL = f"""WITH {PARSED_CTE}
SELECT line_id, path FROM parsed WHERE contains(path, 'html')"""

ERROR_REQUESTS_SQL = f"""WITH {PARSED_CTE}
SELECT line_id, host, path, status, event_time FROM parsed WHERE status BETWEEN 400 AND 599"""

# Terms of the example search: every one must occur, ignoring case.
SEARCH_LOGS_SQL = """
SELECT line_id, source_file, line_no, line FROM log_lines
WHERE contains(lower(line), 'get') AND contains(lower(line), ' 404 ') AND contains(lower(line), 'mozilla')"""

# Lines are cut into words wherever an ASCII character is neither letter nor digit.
BUILD_SEARCH_INDEX_SQL = r"""WITH words AS (
    SELECT source_file, line_no, row, lower(unnest(regexp_extract_all(line, '[0-9A-Za-z\x{80}-\x{10FFFF}]+'))) AS term
    FROM (SELECT *, row_number() OVER () AS row FROM log_lines)
)
SELECT source_file, term, count(DISTINCT row) AS n_lines, count(*) AS n_occurrences,
       min(line_no) AS first_line_no, max(line_no) AS last_line_no
FROM words GROUP BY source_file, term"""

BUILD_SUBSTRING_INDEX_SQL = """WITH triples AS (
    SELECT source_file, row, unnest(list_transform(range(1, length(low) - 1), lambda i: substring(low, i, 3))) AS triple
    FROM (SELECT source_file, lower(line) AS low, row_number() OVER () AS row FROM log_lines)
)
SELECT source_file, triple, count(DISTINCT row) AS n_lines FROM triples GROUP BY source_file, triple"""

# -- counts and rankings -------------------------------------------------------------
MISSING_SIZE_BY_STATUS_SQL = f"""WITH {PARSED_CTE}
SELECT status, count(*) AS count FROM parsed WHERE content_size IS NULL GROUP BY status"""

HITS_BY_PATH_SQL = f"""WITH {PARSED_CTE}
SELECT path, count(*) AS count FROM parsed WHERE path IS NOT NULL GROUP BY path"""

HITS_BY_PAGE_SQL = f"""WITH {PARSED_CTE}
SELECT path, count(*) AS count FROM parsed WHERE contains(path, 'html') GROUP BY path"""

HITS_BY_HOST_SQL = f"""WITH {PARSED_CTE}
SELECT host, count(*) AS count FROM parsed WHERE host IS NOT NULL GROUP BY host"""

TOP_FILES_SQL = f"""WITH {PARSED_CTE},
counts AS (SELECT path, count(*) AS count FROM parsed WHERE path IS NOT NULL GROUP BY path),
ranked AS ({_ranked("counts", "", "path", 10)})
SELECT rank, path, count FROM ranked"""

TOP_PAGES_SQL = f"""WITH {PARSED_CTE},
counts AS (SELECT path, count(*) AS count FROM parsed WHERE contains(path, 'html') GROUP BY path),
ranked AS ({_ranked("counts", "", "path", 1)})
SELECT rank, path, count FROM ranked"""

TOP_HOSTS_SQL = f"""WITH {PARSED_CTE},
counts AS (SELECT host, count(*) AS count FROM parsed WHERE host IS NOT NULL GROUP BY host),
ranked AS ({_ranked("counts", "", "host", 10)})
SELECT rank, host, count FROM ranked"""


def _section_keys(source: str, groups: str, sections=("top_10_pages", "top_files", "top_ip")) -> str:
    """One row per (groups, section, name) occurrence: paths, HTML pages and hosts."""
    sel = {
        "top_files": f"SELECT {groups}, 'top_files' AS section, path AS name FROM {source} WHERE path IS NOT NULL",
        "top_10_pages": f"SELECT {groups}, 'top_10_pages' AS section, path AS name FROM {source} WHERE contains(path, 'html')",
        "top_ip": f"SELECT {groups}, 'top_ip' AS section, host AS name FROM {source} WHERE host IS NOT NULL",
    }
    return "\n    UNION ALL ".join(sel[s] for s in sections)


def _section_rankings(source: str, groups: str, sections=("top_10_pages", "top_files", "top_ip")) -> str:
    """CTEs keys, counts, ranked: per (groups, section) ranks 1..10 (1 for pages)."""
    return f"""
keys AS ({_section_keys(source, groups, sections)}),
counts AS (SELECT {groups}, section, name, count(*) AS value FROM keys GROUP BY ALL),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY {groups}, section ORDER BY value DESC, name) AS INTEGER) AS rank
    FROM counts
    QUALIFY rank <= CASE WHEN section = 'top_10_pages' THEN 1 ELSE 10 END
)"""


SITE_RANKINGS_SQL = f"""WITH {SITE_REQUESTS_CTE},{_section_rankings("site_requests", "tenant, site")}
SELECT tenant, site, section, rank, name, value FROM ranked"""

# The per-site insights job saves reports; read back as rows they equal the site rankings.
SITE_INSIGHTS_REPORT_SQL = SITE_RANKINGS_SQL

RANKING_ENTRIES_SQL = f"""WITH {SITE_REQUESTS_CTE},{_section_rankings("site_requests", "tenant, site")}
SELECT tenant, site, section,
       list({{'name': name, 'value': value}} ORDER BY rank) AS entries
FROM ranked GROUP BY tenant, site, section"""

TENANT_RANKINGS_SQL = f"""WITH {PARSED_CTE},
owners AS (SELECT DISTINCT tenant, source_file FROM site_files),
tenant_requests AS (SELECT o.tenant, p.* FROM parsed p JOIN owners o USING (source_file)),
{_section_rankings("tenant_requests", "tenant", ("top_files", "top_ip"))[1:]}
SELECT tenant, section, rank, name, value FROM ranked"""

INSIGHTS_REPORT_SQL = f"""WITH {PARSED_CTE},
all_requests AS (SELECT 0 AS g, * FROM parsed),
{_section_rankings("all_requests", "g")[1:]},
sections AS (SELECT section, list({{'name': name, 'value': value}} ORDER BY rank) AS entries
             FROM ranked GROUP BY section)
SELECT
    coalesce((SELECT entries FROM sections WHERE section = 'top_10_pages'), []) AS top_10_pages,
    coalesce((SELECT entries FROM sections WHERE section = 'top_files'), []) AS top_files,
    coalesce((SELECT entries FROM sections WHERE section = 'top_ip'), []) AS top_ip"""

TSV_REQUESTS_CTE = """
tsv AS (
    SELECT *, url AS path, response AS status, bytes AS content_size,
           make_timestamp("time" * 1000000) AS event_time
    FROM tsv_requests
)"""

READ_LOG_TSV_SQL = f"""WITH {TSV_REQUESTS_CTE}
SELECT row_id, source_file, host,
    CASE WHEN "time" IS NOT NULL THEN strftime(event_time, '%d/%b/%Y:%H:%M:%S') || ' +0000' END AS "timestamp",
    path, status, content_size, event_time,
    "time" IS NOT NULL AND response IS NOT NULL AND url IS NOT NULL AS parse_ok,
    concat_ws(chr(9), coalesce(host, ''), coalesce(logname, ''), coalesce(CAST("time" AS VARCHAR), ''),
              coalesce(method, ''), coalesce(url, ''), coalesce(CAST(response AS VARCHAR), ''),
              coalesce(CAST(bytes AS VARCHAR), ''), coalesce(referer, ''), coalesce(useragent, '')) AS line
FROM tsv"""

SITE_OUTAGES_SQL = f"""WITH {PARSED_CTE},{MEMBERS_CTE},{TSV_REQUESTS_CTE},
known AS (
    SELECT m.tenant, m.site, r.* EXCLUDE (source_file)
    FROM (SELECT source_file, host, status, event_time FROM parsed UNION ALL SELECT source_file, host, status, event_time FROM tsv) r
    JOIN members m USING (source_file)
),
answered AS (SELECT DISTINCT tenant, site, event_time FROM known WHERE status < 500 AND event_time IS NOT NULL),
gaps AS (
    SELECT tenant, site, event_time AS last_answered, lead(event_time) OVER (PARTITION BY tenant, site ORDER BY event_time) AS next_answered
    FROM answered
)
SELECT g.*, count(f.status) AS n_failed, count(DISTINCT f.host) AS n_hosts
FROM gaps g LEFT JOIN known f ON f.tenant = g.tenant AND f.site = g.site AND f.status BETWEEN 500 AND 599
    AND f.event_time > g.last_answered AND f.event_time < g.next_answered
WHERE g.next_answered - g.last_answered >= INTERVAL 60 MINUTE GROUP BY ALL"""

TSV_FILE_REPORT_SQL = f"""WITH {TSV_REQUESTS_CTE},{_section_rankings("tsv", "source_file")}
SELECT source_file, section, rank, name, value FROM ranked"""

COMBINED_SITE_REPORT_SQL = f"""WITH {PARSED_CTE},{MEMBERS_CTE},
both_kinds AS (
    SELECT source_file, host, path FROM parsed
    UNION ALL SELECT source_file, host, url FROM tsv_requests
),
site_requests AS (SELECT m.tenant, m.site, b.* FROM both_kinds b JOIN members m USING (source_file)),
{_section_rankings("site_requests", "tenant, site")[1:]}
SELECT tenant, site, section, rank, name, value FROM ranked"""

COMPAT_FILE_REPORT_SQL = f"""WITH {COMPAT_CTE},
keys AS (
    SELECT source_file, 'top_files' AS section, path AS name FROM compat
    UNION ALL SELECT source_file, 'top_10_pages', path FROM compat WHERE contains(path, 'html')
    UNION ALL SELECT source_file, 'top_ip', host FROM compat
),
counts AS (SELECT source_file, section, name, count(*) AS value FROM keys GROUP BY ALL),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY source_file, section ORDER BY value DESC, name) AS INTEGER) AS rank
    FROM counts
    QUALIFY rank <= CASE WHEN section = 'top_10_pages' THEN 1 ELSE 10 END
)
SELECT source_file, section, rank, name, value FROM ranked"""

# -- sites and catalog ---------------------------------------------------------------
_FIRST_REGISTRATION = "(SELECT tenant, site FROM site_files ORDER BY file_id LIMIT 1)"

SELECT_SITE_SQL = f"""WITH {SITE_REQUESTS_CTE}
SELECT line_id, source_file, host, path, status, content_size, event_time, parse_ok
FROM site_requests SEMI JOIN {_FIRST_REGISTRATION} AS f USING (tenant, site)"""

TENANT_LOGS_SQL = f"""WITH {SITE_REQUESTS_CTE}
SELECT site, line_id, host, path, status, event_time, parse_ok
FROM site_requests WHERE tenant = (SELECT tenant FROM site_files ORDER BY file_id LIMIT 1)"""

SITE_INVENTORY_SQL = f"""WITH {SITE_REQUESTS_CTE}
SELECT tenant, site, source_file, count(*) AS n_lines, count(*) FILTER (WHERE parse_ok) AS n_parsed,
       min(event_time) AS first_time, max(event_time) AS last_time
FROM site_requests GROUP BY tenant, site, source_file"""

SITE_CATALOG_SQL = """
SELECT tenant, site, source_file, count(*) AS n_registrations,
       min(uploaded_at) AS first_uploaded_at, max(uploaded_at) AS last_uploaded_at,
       source_file IN (SELECT source_file FROM log_lines) AS has_lines
FROM site_files GROUP BY tenant, site, source_file"""

CATALOG_AUDIT_SQL = """
WITH regs AS (
    SELECT source_file, count(*) AS n_registrations, count(DISTINCT [tenant, site]) AS n_sites,
           max(per_pair) AS most_per_pair
    FROM (SELECT *, count(*) OVER (PARTITION BY source_file, tenant, site) AS per_pair FROM site_files)
    GROUP BY source_file
),
lines AS (SELECT source_file, count(*) AS n_lines FROM log_lines GROUP BY source_file),
files AS (SELECT source_file FROM regs UNION SELECT source_file FROM lines),
joined AS (
    SELECT f.source_file, coalesce(r.n_registrations, 0) AS n_registrations, coalesce(r.n_sites, 0) AS n_sites,
           coalesce(l.n_lines, 0) AS n_lines, coalesce(r.most_per_pair, 0) AS most_per_pair
    FROM files f LEFT JOIN regs r USING (source_file) LEFT JOIN lines l USING (source_file)
)
SELECT source_file, n_registrations, n_sites, n_lines,
       CASE WHEN n_registrations = 0 THEN 'unregistered'
            WHEN n_lines = 0 THEN 'never_arrived'
            ELSE 'registered_twice' END AS issue
FROM joined WHERE n_registrations = 0 OR n_lines = 0 OR most_per_pair > 1"""

ACCOUNT_SITES_SQL = f"""WITH {MEMBERS_CTE[1:]},
site_lines AS (
    SELECT m.tenant, count(*) AS n_lines FROM log_lines l JOIN members m USING (source_file) GROUP BY m.tenant
),
regs AS (SELECT tenant, count(DISTINCT site) AS n_sites, count(DISTINCT source_file) AS n_files
         FROM site_files GROUP BY tenant)
SELECT a.account_id, a.email, coalesce(r.n_sites, 0) AS n_sites, coalesce(r.n_files, 0) AS n_files,
       coalesce(s.n_lines, 0) AS n_lines
FROM accounts a LEFT JOIN regs r ON r.tenant = a.email LEFT JOIN site_lines s ON s.tenant = a.email"""

VERSIONS_CTE = """
site_files_with_lines AS (
    SELECT DISTINCT m.tenant, m.site, m.source_file FROM members m
    WHERE m.source_file IN (SELECT source_file FROM log_lines)
),
versions AS (
    SELECT tenant, site, count(*) AS n_files,
           sha256(string_agg(source_file, chr(10) ORDER BY encode(source_file))) AS data_version
    FROM site_files_with_lines GROUP BY tenant, site
)"""

SITE_DATA_VERSION_SQL = f"""WITH {MEMBERS_CTE},{VERSIONS_CTE}
SELECT tenant, site, n_files, data_version FROM versions"""

SITE_NAME_COLLISIONS_SQL = """
SELECT site, count(DISTINCT tenant) AS n_tenants, count(DISTINCT source_file) AS n_files,
       list(DISTINCT tenant ORDER BY tenant) AS tenants
FROM site_files GROUP BY site HAVING count(DISTINCT tenant) >= 2"""

INGEST_SITE_LOGS_SQL = f"""WITH {SITE_REQUESTS_CTE}
SELECT tenant, site, line_id, source_file, line_no, host, path, status, content_size, event_time,
       parse_ok, log_date
FROM site_requests"""

REPORT_STATUS_SQL = f"""WITH {MEMBERS_CTE},{VERSIONS_CTE},
saved AS (SELECT tenant, site, count(*) AS n_reports, max(created_at) AS latest_report_at,
                 list(data_version) AS versions
          FROM saved_reports GROUP BY tenant, site)
SELECT coalesce(v.tenant, s.tenant) AS tenant, coalesce(v.site, s.site) AS site,
       CASE WHEN v.tenant IS NULL THEN 'orphan'
            WHEN s.tenant IS NULL THEN 'missing'
            WHEN list_contains(s.versions, v.data_version) THEN 'current'
            ELSE 'stale' END AS status,
       coalesce(s.n_reports, 0) AS n_reports, s.latest_report_at
FROM versions v FULL OUTER JOIN saved s ON v.tenant = s.tenant AND v.site = s.site"""

REFRESH_REPORTS_SQL = f"""WITH {SITE_REQUESTS_CTE},{VERSIONS_CTE},
current_reports AS (
    SELECT r.tenant, r.site, max(len(r.top_files)) AS n_top_files
    FROM saved_reports r JOIN versions v
      ON r.tenant = v.tenant AND r.site = v.site AND r.data_version = v.data_version
    GROUP BY r.tenant, r.site
),
fresh AS (
    SELECT tenant, site, least(count(DISTINCT path), 10) AS n_top_files
    FROM site_requests GROUP BY tenant, site
)
SELECT v.tenant, v.site, v.data_version, c.tenant IS NULL AS refreshed,
       CAST(coalesce(c.n_top_files, f.n_top_files) AS INTEGER) AS n_top_files
FROM versions v
LEFT JOIN current_reports c ON c.tenant = v.tenant AND c.site = v.site
LEFT JOIN fresh f ON f.tenant = v.tenant AND f.site = v.site"""

PURGE_SITES_SQL = f"""WITH {MEMBERS_CTE[1:]},
line_counts AS (SELECT m.tenant, m.site, count(*) AS n_lines
                FROM log_lines l JOIN members m USING (source_file) GROUP BY m.tenant, m.site),
report_counts AS (SELECT tenant, site, count(*) AS n_reports FROM saved_reports GROUP BY tenant, site),
sites AS (
    SELECT coalesce(l.tenant, r.tenant) AS tenant, coalesce(l.site, r.site) AS site,
           coalesce(l.n_lines, 0) AS n_lines, coalesce(r.n_reports, 0) AS n_reports
    FROM line_counts l FULL OUTER JOIN report_counts r ON l.tenant = r.tenant AND l.site = r.site
)
SELECT * FROM sites s
WHERE NOT EXISTS (SELECT 1 FROM purge_requests p WHERE p.tenant = s.tenant AND p.site = s.site)"""

ARCHIVE_LOGS_SQL = f"""WITH {SITE_REQUESTS_CTE}
SELECT tenant, site, log_date, count(*) AS n_rows, count(DISTINCT source_file) AS n_files,
       CAST(coalesce(sum(content_size), 0) AS BIGINT) AS bytes_sum
FROM site_requests
WHERE log_date >= DATE '2025-03-01' AND log_date < DATE '2025-03-15'
GROUP BY tenant, site, log_date"""

# -- reports ---------------------------------------------------------------------------
READ_REPORT_SQL = """
SELECT report_id, tenant, site, data_version, created_at,
       CAST(coalesce(len(top_10_pages), 0) AS INTEGER) AS n_pages,
       CAST(coalesce(len(top_files), 0) AS INTEGER) AS n_files,
       CAST(coalesce(len(top_ip), 0) AS INTEGER) AS n_ips
FROM saved_reports"""

_REPORT_ENTRIES = """
    SELECT {keys}, 'top_10_pages' AS section, e.* FROM {src}, unnest(top_10_pages) WITH ORDINALITY AS e(entry, rank)
    UNION ALL SELECT {keys}, 'top_files', e.* FROM {src}, unnest(top_files) WITH ORDINALITY AS e(entry, rank)
    UNION ALL SELECT {keys}, 'top_ip', e.* FROM {src}, unnest(top_ip) WITH ORDINALITY AS e(entry, rank)"""


def _report_rows(src: str, keys: str) -> str:
    return _REPORT_ENTRIES.format(src=src, keys=keys)


REPORT_ROWS_SQL = f"""
WITH entries AS ({_report_rows("saved_reports", "report_id")})
SELECT report_id, section, CAST(rank AS INTEGER) AS rank, entry.name AS name, entry.value AS value
FROM entries"""

LATEST_REPORTS_CTE = """
latest AS (
    SELECT *, count(*) OVER (PARTITION BY tenant, site) - 1 AS n_dropped
    FROM saved_reports
    QUALIFY row_number() OVER (PARTITION BY tenant, site ORDER BY created_at DESC, report_id DESC) = 1
)"""

DEDUPE_SAVED_REPORTS_SQL = f"""WITH {LATEST_REPORTS_CTE[1:]}
SELECT tenant, site, report_id, data_version, created_at, n_dropped FROM latest"""

WRITE_REPORT_SQL = f"""WITH {LATEST_REPORTS_CTE[1:]},
entries AS ({_report_rows("latest", "tenant, site")})
SELECT tenant, site, section, CAST(rank AS INTEGER) AS rank, entry.name AS name, entry.value AS value
FROM entries"""

REPORT_CHANGES_SQL = f"""WITH {SITE_REQUESTS_CTE},{_section_rankings("site_requests", "tenant, site")},
{LATEST_REPORTS_CTE[1:]},
old_entries AS ({_report_rows("latest", "tenant, site")}),
old AS (SELECT tenant, site, section, entry.name AS name, CAST(rank AS INTEGER) AS rank, entry.value AS value
        FROM old_entries),
both_sites AS (SELECT DISTINCT tenant, site FROM members
               WHERE source_file IN (SELECT source_file FROM log_lines)
               INTERSECT SELECT tenant, site FROM saved_reports),
new AS (SELECT r.* FROM ranked r SEMI JOIN both_sites b ON r.tenant = b.tenant AND r.site = b.site),
old_kept AS (SELECT o.* FROM old o SEMI JOIN both_sites b ON o.tenant = b.tenant AND o.site = b.site)
SELECT coalesce(o.tenant, n.tenant) AS tenant, coalesce(o.site, n.site) AS site,
       coalesce(o.section, n.section) AS section, coalesce(o.name, n.name) AS name,
       o.rank AS old_rank, n.rank AS new_rank, o.value AS old_value, n.value AS new_value
FROM old_kept o FULL OUTER JOIN new n
  ON o.tenant = n.tenant AND o.site = n.site AND o.section = n.section AND o.name = n.name"""

# -- traffic ----------------------------------------------------------------------------
STATUS_BY_SITE_SQL = f"""WITH {SITE_REQUESTS_CTE}
SELECT tenant, site, status, count(*) AS count FROM site_requests GROUP BY tenant, site, status"""

MISSING_SIZE_AUDIT_SQL = f"""WITH {SITE_REQUESTS_CTE}
SELECT tenant, site, status, count(*) AS count FROM site_requests
WHERE content_size IS NULL GROUP BY tenant, site, status"""

DAILY_SITE_TRAFFIC_SQL = f"""WITH {SITE_REQUESTS_CTE}
SELECT tenant, site, log_date, count(*) AS n_requests, count(DISTINCT host) AS n_hosts,
       count(*) FILTER (WHERE status BETWEEN 400 AND 599) AS n_errors,
       CAST(coalesce(sum(content_size), 0) AS BIGINT) AS bytes
FROM site_requests GROUP BY tenant, site, log_date"""

HOST_ACTIVITY_SQL = f"""WITH {SITE_REQUESTS_CTE}
SELECT tenant, site, host, count(*) AS n_requests,
       count(*) FILTER (WHERE status BETWEEN 400 AND 599) AS n_errors,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM site_requests WHERE host IS NOT NULL GROUP BY tenant, site, host"""

ISSUE_SUMMARY_SQL = f"""WITH {SITE_REQUESTS_CTE}
SELECT tenant, site, status, path, count(*) AS n, min(event_time) AS first_seen,
       max(event_time) AS last_seen, count(DISTINCT host) AS n_hosts
FROM site_requests WHERE status BETWEEN 400 AND 599 GROUP BY tenant, site, status, path"""

TOP_ERROR_PATHS_SQL = f"""WITH {SITE_REQUESTS_CTE},
counts AS (
    SELECT tenant, site, path, count(*) AS n_errors, count(*) FILTER (WHERE status = 404) AS n_404
    FROM site_requests WHERE status BETWEEN 400 AND 599 AND path IS NOT NULL
    GROUP BY tenant, site, path
),
ranked AS ({_ranked("counts", "tenant, site", "path", 10, value="n_errors")})
SELECT tenant, site, rank, path, n_errors, n_404 FROM ranked"""

LATE_DATA_DAYS_SQL = f"""WITH {SITE_REQUESTS_CTE}
SELECT tenant, site, log_date, count(*) AS n_late, count(DISTINCT source_file) AS n_late_files,
       max(received_at) AS last_received_at
FROM site_requests
WHERE log_date IS NOT NULL AND received_at >= CAST(log_date + INTERVAL 2 DAY AS TIMESTAMP)
GROUP BY tenant, site, log_date"""

HOURLY_STATUS_MIX_SQL = f"""WITH {SITE_REQUESTS_CTE}
SELECT tenant, site, date_trunc('hour', event_time) AS hour, count(*) AS n_requests,
       count(*) FILTER (WHERE status BETWEEN 200 AND 299) AS n_2xx,
       count(*) FILTER (WHERE status BETWEEN 300 AND 399) AS n_3xx,
       count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS n_4xx,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS n_5xx
FROM site_requests GROUP BY tenant, site, date_trunc('hour', event_time)"""

# Visits from single requests: a request starts a visit when the host's previous
# request to the site is at least 30 minutes older.
HOST_SESSIONS_SQL = f"""WITH {SITE_REQUESTS_CTE},
timed AS (
    SELECT tenant, site, host, event_time,
           lag(event_time) OVER (PARTITION BY tenant, site, host ORDER BY event_time) AS prev
    FROM site_requests WHERE host IS NOT NULL AND event_time IS NOT NULL
),
numbered AS (
    SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(event_time) - epoch_us(prev) >= 1800000000
                       THEN 1 ELSE 0 END)
              OVER (PARTITION BY tenant, site, host ORDER BY event_time
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit
    FROM timed
)
SELECT tenant, site, host, CAST(visit AS INTEGER) AS visit, min(event_time) AS visit_start,
       max(event_time) AS visit_end, count(*) AS n_requests,
       (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1e6 AS duration_sec
FROM numbered GROUP BY tenant, site, host, visit"""

# The clean grammar up to the size, then the quoted referer of a combined line.
_REFERER_RE = (
    r"(?s)^\s*\S+\s+\S+\s+\S+\s+"
    r"\[\d\d/" + _MONTH + r"/\d\d\d\d:\d\d:\d\d:\d\d [+-]\d\d\d\d\]\s+"
    r'"(?:[^"\\]|\\.)*"\s+'
    r'\d\d\d\s+(?:\d+|-)\s+"((?:[^"\\]|\\.)*)"(?:\s.*)?$'
)

REFERER_RANKINGS_SQL = f"""WITH {MEMBERS_CTE},
lines AS (
    SELECT source_file,
           CASE WHEN regexp_matches(line, {_q(_REFERER_RE)})
                THEN nullif(nullif(regexp_extract(line, {_q(_REFERER_RE)}, 1), ''), '-') END AS referer
    FROM log_lines WHERE regexp_matches(line, {_q(_CLEAN_RE)})
),
per_site AS (
    SELECT m.tenant, m.site, l.referer, count(*) AS n
    FROM lines l JOIN members m USING (source_file) GROUP BY m.tenant, m.site, l.referer
),
totals AS (
    SELECT tenant, site, CAST(sum(n) AS BIGINT) AS n_requests,
           CAST(coalesce(sum(n) FILTER (WHERE referer IS NULL), 0) AS BIGINT) AS n_no_referer
    FROM per_site GROUP BY tenant, site
),
top AS ({_ranked("(SELECT * FROM per_site WHERE referer IS NOT NULL)", "tenant, site", "referer", 10, value="n")})
SELECT t.tenant, t.site, t.n_requests, t.n_no_referer, t.n_no_referer / t.n_requests AS no_referer_share,
       top.rank, top.referer, top.n
FROM totals t LEFT JOIN top USING (tenant, site)"""

# -- quality -----------------------------------------------------------------------------
PARSE_QUALITY_SQL = f"""WITH {PARSED_CTE},
flagged AS (
    SELECT *, line = lag(line) OVER (PARTITION BY source_file ORDER BY line_no) AND
              lag(line_no) OVER (PARTITION BY source_file ORDER BY line_no) = line_no - 1 AS repeat
    FROM parsed
)
SELECT source_file, count(*) AS n_lines, count(*) FILTER (WHERE parse_ok) AS n_parsed,
       count(*) FILTER (WHERE regexp_matches(line, '^\\s*$')) AS n_blank,
       count(*) FILTER (WHERE parse_ok AND event_time IS NULL) AS n_bad_time,
       count(*) FILTER (WHERE repeat) AS n_repeats
FROM flagged GROUP BY source_file"""

QUARANTINE_UNPARSED_LINES_SQL = f"""WITH {PARSED_CTE}
SELECT line_id, source_file, line_no, line, regexp_matches(line, '^\\s*$') AS blank
FROM parsed WHERE NOT parse_ok"""

COMPAT_CLEAN_DIFFERENCES_SQL = f"""WITH {PARSED_CTE},{COMPAT_CTE},
pairs AS (
    SELECT p.line_id,
        p.host AS c_host, nullif(regexp_replace(c.host, '\\s$', ''), '') AS o_host,
        p."timestamp" AS c_ts, nullif(c."timestamp", '') AS o_ts,
        p.path AS c_path, nullif(c.path, '') AS o_path,
        p.status AS c_status, c.status AS o_status,
        p.content_size AS c_size, CAST(c.content_size AS BIGINT) AS o_size
    FROM parsed p JOIN compat c USING (line_id)
)
SELECT field, n_differ, (SELECT count(*) FROM log_lines) AS n_lines FROM (
    SELECT 'host' AS field, count(*) FILTER (WHERE c_host IS DISTINCT FROM o_host) AS n_differ FROM pairs
    UNION ALL SELECT 'timestamp', count(*) FILTER (WHERE c_ts IS DISTINCT FROM o_ts) FROM pairs
    UNION ALL SELECT 'path', count(*) FILTER (WHERE c_path IS DISTINCT FROM o_path) FROM pairs
    UNION ALL SELECT 'status', count(*) FILTER (WHERE c_status IS DISTINCT FROM o_status) FROM pairs
    UNION ALL SELECT 'content_size', count(*) FILTER (WHERE c_size IS DISTINCT FROM o_size) FROM pairs
)"""

SAVED_SEARCH_HITS_SQL = f"""WITH {MEMBERS_CTE[1:]},
owners AS (SELECT DISTINCT tenant, source_file FROM members),
tenant_lines AS (SELECT o.tenant, lower(l.line) AS low FROM log_lines l JOIN owners o USING (source_file)),
searches AS (
    SELECT search_id, tenant, list_distinct(list_transform(list_filter(terms, lambda t: t IS NOT NULL), lambda t: lower(t))) AS low_terms
    FROM saved_searches
),
hits AS (
    SELECT s.search_id, count(*) AS n_matches
    FROM searches s JOIN tenant_lines t ON s.tenant = t.tenant
    WHERE list_bool_and(list_transform(s.low_terms, lambda x: contains(t.low, x))) IS NOT FALSE
    GROUP BY s.search_id
)
SELECT s.search_id, s.tenant, CAST(len(s.low_terms) AS INTEGER) AS n_terms,
       coalesce(h.n_matches, 0) AS n_matches
FROM searches s LEFT JOIN hits h USING (search_id)"""

# The SQL statement of each job, by query name.
# Neighbouring page requests of a host, at most half an hour apart, with different paths.
PAGE_FLOWS_SQL = f"""WITH {SITE_REQUESTS_CTE},
pages AS (
    SELECT *, lag(path) OVER w AS from_path, lag(event_time) OVER w AS before
    FROM site_requests WHERE contains(path, 'html') AND host IS NOT NULL AND event_time IS NOT NULL
    WINDOW w AS (PARTITION BY tenant, site, host ORDER BY event_time, line_id, path)
)
SELECT tenant, site, from_path, path AS to_path, count(*) AS n_steps, count(DISTINCT host) AS n_hosts
FROM pages WHERE from_path <> path AND event_time - before <= INTERVAL 30 MINUTE GROUP BY ALL"""

# Behind status and size: referer and agent, each in double quotes.
_AGENT_RE = r'^\s*\S+\s+\S+\s+\S+\s+\[[^\]]+\]\s+"(?:[^"\\]|\\.)*"\s+\d\d\d(?:\s+(?:\d+|-))?\s+"((?:[^"\\]|\\.)*)"\s+"((?:[^"\\]|\\.)*)"(?:\s|$)'
AGENTS_CTE = f"""{PARSED_CTE},{MEMBERS_CTE},
with_agents AS (
    SELECT source_file, host, path, status, event_time, regexp_extract(line, {_q("(?s)" + _AGENT_RE)}, 1) AS referer,
           regexp_extract(line, {_q("(?s)" + _AGENT_RE)}, 2) AS agent
    FROM parsed WHERE parse_ok AND regexp_matches(line, {_q("(?s)" + _AGENT_RE)})
    UNION ALL
    SELECT source_file, host, url, response, make_timestamp("time" * 1000000), referer, useragent FROM tsv_requests
),
site_agents AS (SELECT m.tenant, m.site, a.* FROM with_agents a JOIN members m USING (source_file))"""

AGENT_FAMILIES_SQL = f"""WITH {AGENTS_CTE},
named AS (SELECT *, lower(regexp_replace(agent, '^\\s+|\\s+$', '', 'g')) AS name FROM site_agents)
SELECT tenant, site, CAST(event_time AS DATE) AS log_date,
       CASE WHEN coalesce(name, '') IN ('', '-') THEN 'empty' WHEN regexp_matches(name, 'bot|crawl|spider') THEN 'crawler'
            WHEN regexp_matches(name, '^(mozilla|opera)/') THEN 'browser' ELSE 'library' END AS family,
       count(*) AS n_requests
FROM named GROUP BY ALL"""

BROKEN_LINKS_SQL = f"""WITH {AGENTS_CTE}
SELECT tenant, site, path, referer, count(*) AS n_requests, count(DISTINCT host) AS n_hosts, max(event_time) AS last_seen
FROM site_agents WHERE status = 404 AND path IS NOT NULL AND referer <> '-' AND regexp_matches(referer, '\\S')
GROUP BY ALL"""

EXPORT_DAILY_ISSUES_SQL = f"""WITH {SITE_REQUESTS_CTE},
daily AS (
    SELECT tenant, site, status, path, log_date, count(*) AS n_new, min(event_time) AS first_time
    FROM site_requests WHERE status BETWEEN 400 AND 599 GROUP BY ALL
)
SELECT tenant, site, status, path, log_date, CASE WHEN row_number() OVER w = 1 THEN 'open' ELSE 'update' END AS action,
       n_new, CAST(sum(n_new) OVER w AS BIGINT) AS n_total, min(first_time) OVER w AS first_seen
FROM daily
WINDOW w AS (PARTITION BY tenant, site, status, path ORDER BY log_date NULLS LAST ROWS UNBOUNDED PRECEDING)"""

QUERIES = {
    "parse_access_log": PARSE_ACCESS_LOG_SQL,
    "parse_access_log_compat": PARSE_ACCESS_LOG_COMPAT_SQL,
    "extract_host": EXTRACT_HOST_SQL,
    "extract_timestamp": EXTRACT_TIMESTAMP_SQL,
    "extract_path": EXTRACT_PATH_SQL,
    "extract_status": EXTRACT_STATUS_SQL,
    "extract_content_size": EXTRACT_CONTENT_SIZE_SQL,
    "fill_missing": FILL_MISSING_SQL,
    "missing_size_rows": MISSING_SIZE_ROWS_SQL,
    "page_requests": PAGE_REQUESTS_SQL,
    "error_requests": ERROR_REQUESTS_SQL,
    "search_logs": SEARCH_LOGS_SQL,
    "missing_size_by_status": MISSING_SIZE_BY_STATUS_SQL,
    "hits_by_path": HITS_BY_PATH_SQL,
    "hits_by_page": HITS_BY_PAGE_SQL,
    "hits_by_host": HITS_BY_HOST_SQL,
    "top_files": TOP_FILES_SQL,
    "top_pages": TOP_PAGES_SQL,
    "top_hosts": TOP_HOSTS_SQL,
    "insights_report": INSIGHTS_REPORT_SQL,
    "site_rankings": SITE_RANKINGS_SQL,
    "site_insights_report": SITE_INSIGHTS_REPORT_SQL,
    "ranking_entries": RANKING_ENTRIES_SQL,
    "tenant_rankings": TENANT_RANKINGS_SQL,
    "combined_site_report": COMBINED_SITE_REPORT_SQL,
    "read_log_tsv": READ_LOG_TSV_SQL,
    "tsv_file_report": TSV_FILE_REPORT_SQL,
    "compat_file_report": COMPAT_FILE_REPORT_SQL,
    "select_site": SELECT_SITE_SQL,
    "tenant_logs": TENANT_LOGS_SQL,
    "site_inventory": SITE_INVENTORY_SQL,
    "site_catalog": SITE_CATALOG_SQL,
    "catalog_audit": CATALOG_AUDIT_SQL,
    "account_sites": ACCOUNT_SITES_SQL,
    "site_data_version": SITE_DATA_VERSION_SQL,
    "build_search_index": BUILD_SEARCH_INDEX_SQL,
    "build_substring_index": BUILD_SUBSTRING_INDEX_SQL,
    "site_outages": SITE_OUTAGES_SQL,
    "site_name_collisions": SITE_NAME_COLLISIONS_SQL,
    "ingest_site_logs": INGEST_SITE_LOGS_SQL,
    "report_status": REPORT_STATUS_SQL,
    "refresh_reports": REFRESH_REPORTS_SQL,
    "purge_sites": PURGE_SITES_SQL,
    "archive_logs": ARCHIVE_LOGS_SQL,
    "read_report": READ_REPORT_SQL,
    "report_rows": REPORT_ROWS_SQL,
    "dedupe_saved_reports": DEDUPE_SAVED_REPORTS_SQL,
    "write_report": WRITE_REPORT_SQL,
    "report_changes": REPORT_CHANGES_SQL,
    "status_by_site": STATUS_BY_SITE_SQL,
    "missing_size_audit": MISSING_SIZE_AUDIT_SQL,
    "daily_site_traffic": DAILY_SITE_TRAFFIC_SQL,
    "host_activity": HOST_ACTIVITY_SQL,
    "issue_summary": ISSUE_SUMMARY_SQL,
    "export_daily_issues": EXPORT_DAILY_ISSUES_SQL,
    "page_flows": PAGE_FLOWS_SQL,
    "agent_families": AGENT_FAMILIES_SQL,
    "broken_links": BROKEN_LINKS_SQL,
    "top_error_paths": TOP_ERROR_PATHS_SQL,
    "late_data_days": LATE_DATA_DAYS_SQL,
    "hourly_status_mix": HOURLY_STATUS_MIX_SQL,
    "host_sessions": HOST_SESSIONS_SQL,
    "referer_rankings": REFERER_RANKINGS_SQL,
    "parse_quality": PARSE_QUALITY_SQL,
    "quarantine_unparsed_lines": QUARANTINE_UNPARSED_LINES_SQL,
    "compat_clean_differences": COMPAT_CLEAN_DIFFERENCES_SQL,
    "saved_search_hits": SAVED_SEARCH_HITS_SQL,
}
