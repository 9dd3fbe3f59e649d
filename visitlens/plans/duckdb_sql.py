"""Independent statements of what the queries return, as DuckDB SQL.

Each constant is a self-contained query over views named after the input
tables (`access_log`, `course_lines`, `lesson_lines`, `ip_ranges`,
`profile_lines`, `ip_labels`). They are written from the definitions, not
from the Spark plans, and the test suite compares every query with its
statement here. Settings are the defaults: domain `example.com`, zone
+08:00.
"""

from __future__ import annotations

# Shared steps: tokens, fields, times, resources, addresses and catalogs.
_BASE = r"""
WITH tok AS (
  SELECT log_file, line_no, received_at, line, string_split(rtrim(line, ' '), ' ') AS t
  FROM access_log
),
fields AS (
  SELECT log_file, line_no, received_at, line,
         len(t) < 12 AS short,
         t[1] AS ip,
         t[4] || ' ' || t[5] AS time,
         t[10] AS traffic,
         replace(t[12], '"', '') AS url,
         t[9] AS status
  FROM tok
),
full_fields AS (SELECT * FROM fields WHERE NOT short),
timed AS (
  SELECT *,
    CASE WHEN regexp_full_match(regexp_extract(time, '(?s)\[(.*)\]', 1),
           '[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}')
         THEN coalesce(epoch_ms(try_strptime(regexp_extract(time, '(?s)\[(.*)\]', 1), '%d/%b/%Y:%H:%M:%S %z')), 0)
         ELSE 0 END::BIGINT AS epoch_ms
  FROM full_fields
),
localized AS (
  SELECT *, strftime(make_timestamp((floor(epoch_ms / 1000)::BIGINT + 28800) * 1000000), '%Y-%m-%d %H:%M:%S') AS local_time
  FROM timed
),
content AS (
  SELECT * FROM localized
  WHERE traffic <> '0'
    AND (contains(url, 'example.com/video/') OR contains(url, 'example.com/article/')
         OR contains(url, 'example.com/code/') OR contains(url, 'example.com/learn/'))
),
resourced AS (
  SELECT *,
    substr(url, instr(url, 'example.com') + 11) AS path,
    string_split(regexp_replace(substr(url, instr(url, 'example.com') + 11), '/+$', ''), '/') AS pieces,
    CASE WHEN regexp_full_match(traffic, '[+-]?[0-9]+') THEN try_cast(traffic AS BIGINT) END AS traffic_value
  FROM content
),
typed AS (
  SELECT *,
    CASE WHEN len(pieces) >= 2 THEN pieces[2] ELSE '' END AS source_type,
    CASE WHEN len(pieces) >= 2 THEN
      CASE WHEN regexp_full_match(pieces[3], '[+-]?[0-9]+') THEN try_cast(pieces[3] AS BIGINT) END
    ELSE 0 END AS source_id,
    CASE WHEN len(pieces) >= 2 THEN
      coalesce(regexp_full_match(pieces[3], '[+-]?[0-9]+') AND try_cast(pieces[3] AS BIGINT) IS NOT NULL, false)
    ELSE true END AS ok
  FROM resourced
),
ip_numbers AS (
  SELECT ip,
    CASE WHEN regexp_full_match(ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
          AND list_max(o) <= 255
    THEN o[1] * 16777216 + o[2] * 65536 + o[3] * 256 + o[4] END AS ip_number
  FROM (SELECT ip, list_transform(string_split(ip, '.'), lambda x: try_cast(x AS BIGINT)) AS o
        FROM (SELECT DISTINCT string_split(rtrim(line, ' '), ' ')[1] AS ip FROM access_log))
),
ip_city AS (
  SELECT n.ip, n.ip_number,
    coalesce((SELECT first(r.city ORDER BY r.ip_start DESC, r.ip_end ASC, r.city ASC)
              FROM ip_ranges r WHERE n.ip_number BETWEEN r.ip_start AND r.ip_end), 'unknown') AS city
  FROM ip_numbers n
),
visits_src AS (
  SELECT t.log_file, t.line_no, t.line,
    NOT t.ok OR t.traffic_value IS NULL AS blank,
    NOT t.ok AS bad_id, t.traffic_value IS NULL AS bad_traffic,
    CASE WHEN NOT t.ok OR t.traffic_value IS NULL THEN '' ELSE t.path END AS url,
    CASE WHEN NOT t.ok OR t.traffic_value IS NULL THEN '' ELSE t.source_type END AS source_type,
    CASE WHEN NOT t.ok OR t.traffic_value IS NULL THEN 0 ELSE t.source_id END::BIGINT AS source_id,
    CASE WHEN NOT t.ok OR t.traffic_value IS NULL THEN 0 ELSE t.traffic_value END::BIGINT AS traffic,
    CASE WHEN NOT t.ok OR t.traffic_value IS NULL THEN '' ELSE t.ip END AS ip,
    CASE WHEN NOT t.ok OR t.traffic_value IS NULL THEN '' ELSE c.city END AS city,
    CASE WHEN NOT t.ok OR t.traffic_value IS NULL THEN '' ELSE t.local_time END AS time,
    CASE WHEN NOT t.ok OR t.traffic_value IS NULL THEN 0
         ELSE substr(t.local_time, 12, 2)::BIGINT * 60 + substr(t.local_time, 15, 2)::BIGINT END::BIGINT AS minute
  FROM typed t LEFT JOIN ip_city c ON c.ip = t.ip
),
visits AS (SELECT url, source_type, source_id, traffic, ip, city, time, minute FROM visits_src),
course_split AS (
  SELECT crawled_at, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM course_lines
),
courses AS (
  SELECT f[1] AS url, replace(f[2], ' ', '') AS name, replace(f[3], ' ', '') AS label, crawled_at
  FROM course_split WHERE len(f) >= 3
),
lesson_split AS (
  SELECT crawled_at, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM lesson_lines
),
lessons AS (
  SELECT f[1] AS url, replace(f[2], ' ', '') AS video_url, replace(f[3], ' ', '') AS name, crawled_at
  FROM lesson_split WHERE len(f) >= 3
),
menu AS (
  SELECT c.url AS course_url, c.name AS course_name, c.label, l.video_url AS lesson_url, l.name AS lesson_name
  FROM courses c JOIN lessons l ON c.url = l.url
),
enriched AS (
  SELECT v.*, m.course_url, m.course_name, m.label, m.lesson_name
  FROM visits v JOIN menu m ON v.url = m.lesson_url
),
lesson_visits AS (SELECT * FROM enriched WHERE source_type IN ('video', 'code')),
cleaned AS (SELECT local_time AS time, url, traffic, ip FROM content),
daily_typed AS (
  SELECT *,
    contains(url, 'http://www.example.com/') AS has_prefix,
    string_split(regexp_replace(substr(url, instr(url, 'http://www.example.com/') + 23), '/+$', ''), '/') AS cms,
    CASE WHEN regexp_full_match(traffic, '[+-]?[0-9]+') THEN try_cast(traffic AS BIGINT) END AS traffic_value
  FROM cleaned
),
daily_parts AS (
  SELECT *,
    CASE WHEN len(cms) >= 2 THEN cms[1] ELSE '' END AS cms_type,
    CASE WHEN len(cms) >= 2 THEN
      CASE WHEN regexp_full_match(cms[2], '[+-]?[0-9]+') THEN try_cast(cms[2] AS BIGINT) END
    ELSE 0 END AS cms_id
  FROM daily_typed
),
daily_visits AS (
  SELECT d.url, d.cms_type, d.cms_id::BIGINT AS cms_id, d.traffic_value::BIGINT AS traffic, d.ip, c.city, d.time,
         replace(substr(d.time, 1, 10), '-', '') AS day
  FROM daily_parts d LEFT JOIN ip_city c ON c.ip = d.ip
  WHERE d.has_prefix AND d.traffic_value IS NOT NULL AND d.cms_id IS NOT NULL
),
session_rows AS (
  SELECT ip, url, time,
    (date_diff('day', DATE '1970-01-01', substr(time, 1, 10)::DATE) * 86400
      + substr(time, 12, 2)::BIGINT * 3600 + substr(time, 15, 2)::BIGINT * 60 + substr(time, 18, 2)::BIGINT) AS secs
  FROM visits WHERE time <> '' AND time <> '1970-01-01 08:00:00'
),
session_marked AS (
  SELECT *, CASE WHEN secs - lag(secs) OVER (PARTITION BY ip ORDER BY secs, url) <= 1800 THEN 0 ELSE 1 END AS starts
  FROM session_rows
),
session_numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY ip ORDER BY secs, url ROWS UNBOUNDED PRECEDING) AS sid
  FROM session_marked
),
sessions AS (
  SELECT ip, min(time) AS session_start, max(time) AS session_end, count(*)::BIGINT AS visits,
         count(DISTINCT url)::BIGINT AS distinct_urls, min(secs) AS start_secs, max(secs) AS end_secs
  FROM session_numbered GROUP BY ip, sid
)
"""

SCAN_ACCESS_LOG = _BASE + "SELECT log_file, line_no, line FROM access_log"

LOG_FIELDS = _BASE + "SELECT log_file, line_no, ip, time, traffic, url FROM full_fields"

NONZERO_TRAFFIC = _BASE + "SELECT log_file, line_no, ip, time, traffic, url FROM full_fields WHERE traffic <> '0'"

CONTENT_URLS = _BASE + """
SELECT log_file, line_no, ip, time, traffic, url FROM full_fields
WHERE contains(url, 'example.com/video/') OR contains(url, 'example.com/article/')
   OR contains(url, 'example.com/code/') OR contains(url, 'example.com/learn/')
"""

LOG_EPOCH_MILLIS = _BASE + "SELECT log_file, line_no, time, epoch_ms FROM timed"

LOG_LOCAL_TIME = _BASE + "SELECT log_file, line_no, epoch_ms, local_time FROM localized"

MINUTE_OF_DAY = _BASE + """
SELECT log_file, line_no, local_time,
       (substr(local_time, 12, 2)::BIGINT * 60 + substr(local_time, 15, 2)::BIGINT)::BIGINT AS minute
FROM localized
"""

DAY_KEY = _BASE + "SELECT log_file, line_no, local_time, replace(substr(local_time, 1, 10), '-', '') AS day FROM localized"

URL_RESOURCE = _BASE + """
SELECT log_file, line_no, substr(url, instr(url, 'example.com') + 11) AS path,
  CASE WHEN len(p) >= 2 THEN p[2] ELSE '' END AS source_type,
  (CASE WHEN len(p) >= 2 THEN
     CASE WHEN regexp_full_match(p[3], '[+-]?[0-9]+') THEN try_cast(p[3] AS BIGINT) END
   ELSE 0 END)::BIGINT AS source_id,
  CASE WHEN len(p) >= 2 THEN coalesce(regexp_full_match(p[3], '[+-]?[0-9]+') AND try_cast(p[3] AS BIGINT) IS NOT NULL, false)
  ELSE true END AS ok
FROM (
  SELECT *, string_split(regexp_replace(substr(url, instr(url, 'example.com') + 11), '/+$', ''), '/') AS p
  FROM full_fields
  WHERE contains(url, 'example.com/video/') OR contains(url, 'example.com/article/')
     OR contains(url, 'example.com/code/') OR contains(url, 'example.com/learn/')
)
"""

URL_CMS = _BASE + """
SELECT log_file, line_no, url, has_prefix,
  CASE WHEN has_prefix THEN CASE WHEN len(p) >= 2 THEN p[1] ELSE '' END END AS cms_type,
  (CASE WHEN has_prefix THEN CASE WHEN len(p) >= 2 THEN
     CASE WHEN regexp_full_match(p[2], '[+-]?[0-9]+') THEN try_cast(p[2] AS BIGINT) END
   ELSE 0 END END)::BIGINT AS cms_id
FROM (
  SELECT *, contains(url, 'http://www.example.com/') AS has_prefix,
    string_split(regexp_replace(substr(url, instr(url, 'http://www.example.com/') + 23), '/+$', ''), '/') AS p
  FROM full_fields
  WHERE contains(url, 'example.com/video/') OR contains(url, 'example.com/article/')
     OR contains(url, 'example.com/code/') OR contains(url, 'example.com/learn/')
)
"""

CLEAN_ACCESS_LOG = _BASE + "SELECT time, url, traffic, ip FROM cleaned"

VISITS = _BASE + "SELECT * FROM visits"

MALFORMED_VISITS = _BASE + "SELECT log_file, line_no, line, bad_id, bad_traffic FROM visits_src WHERE blank"

REJECT_LOG_LINES = _BASE + """
SELECT log_file, line_no, line, 'short_line' AS reason FROM fields WHERE short
UNION ALL
SELECT log_file, line_no, line, CASE WHEN bad_id THEN 'bad_id' ELSE 'bad_traffic' END FROM visits_src WHERE blank
"""

LINE_OUTCOME_COUNTS = _BASE + """
SELECT outcome, count(*)::BIGINT AS lines FROM (
  SELECT CASE WHEN short THEN 'short_line'
              WHEN traffic = '0' THEN 'zero_traffic'
              WHEN NOT (contains(url, 'example.com/video/') OR contains(url, 'example.com/article/')
                        OR contains(url, 'example.com/code/') OR contains(url, 'example.com/learn/')) THEN 'not_content'
              ELSE 'content' END AS outcome
  FROM fields
) WHERE outcome <> 'content' GROUP BY outcome
UNION ALL
SELECT CASE WHEN blank THEN 'malformed' ELSE 'visit' END, count(*)::BIGINT FROM visits_src GROUP BY 1
"""

IP_REGION = _BASE + "SELECT ip, ip_number, city FROM ip_city"

COURSE_CATALOG = _BASE + "SELECT url, name, label FROM courses"

LESSON_CATALOG = _BASE + "SELECT url, video_url, name FROM lessons"

COURSE_MENU = _BASE + "SELECT * FROM menu"

ENRICHED_VISITS = _BASE + "SELECT * FROM enriched"

LESSON_VISITS = _BASE + "SELECT * FROM lesson_visits"

MINUTE_CITY_REPORT = _BASE + "SELECT minute, city, count(*)::BIGINT AS times FROM visits GROUP BY minute, city"

LABEL_CITY_REPORT = _BASE + "SELECT label, city, count(*)::BIGINT AS times FROM lesson_visits GROUP BY label, city"

LABEL_MINUTE_REPORT = _BASE + "SELECT label, minute, count(*)::BIGINT AS times FROM lesson_visits GROUP BY label, minute"

ALL_REPORTS = _BASE + """
SELECT 'minute_city' AS report, NULL::VARCHAR AS label, city, minute, count(*)::BIGINT AS times FROM visits GROUP BY city, minute
UNION ALL
SELECT 'label_city', label, city, NULL::BIGINT, count(*)::BIGINT FROM lesson_visits GROUP BY label, city
UNION ALL
SELECT 'label_minute', label, NULL::VARCHAR, minute, count(*)::BIGINT FROM lesson_visits GROUP BY label, minute
"""

REPORT_RELOAD = ALL_REPORTS

PREVIEW_ENRICHED_SOURCE = ENRICHED_VISITS

TOP_VIDEOS_PER_MINUTE = _BASE + """
SELECT minute, url, times, rank FROM (
  SELECT minute, url, times, row_number() OVER (PARTITION BY minute ORDER BY times DESC, url ASC)::BIGINT AS rank
  FROM (SELECT minute, url, count(*)::BIGINT AS times FROM enriched WHERE source_type = 'video' GROUP BY minute, url)
) WHERE rank <= 3
"""

DAILY_VISITS = _BASE + "SELECT * FROM daily_visits"

STORE_DAILY_VISITS = DAILY_VISITS

VISITS_BY_DAY_CITY = _BASE + "SELECT day, city, count(*)::BIGINT AS times FROM daily_visits GROUP BY day, city"

TRAFFIC_BY_DAY_TYPE = _BASE + """
SELECT day, cms_type, count(*)::BIGINT AS visits, sum(traffic)::BIGINT AS traffic FROM daily_visits GROUP BY day, cms_type
"""

CITY_RANKING_BY_DAY = _BASE + """
SELECT day, city, times, dense_rank() OVER (PARTITION BY day ORDER BY times DESC)::BIGINT AS rank
FROM (SELECT day, city, count(*)::BIGINT AS times FROM daily_visits GROUP BY day, city)
"""

TOP_COURSES_PER_DAY = _BASE + """
SELECT day, course_url, times, rank FROM (
  SELECT day, course_url, times, row_number() OVER (PARTITION BY day ORDER BY times DESC, course_url ASC)::BIGINT AS rank
  FROM (SELECT substr(time, 1, 10) AS day, course_url, count(*)::BIGINT AS times FROM lesson_visits GROUP BY 1, 2)
) WHERE rank <= 5
"""

LABEL_SHARE_BY_CITY = _BASE + """
SELECT label, city, times, times / sum(times) OVER (PARTITION BY city) AS share
FROM (SELECT label, city, count(*)::BIGINT AS times FROM lesson_visits GROUP BY label, city)
"""

LABEL_CITY_ROLLUP = _BASE + """
SELECT 'label_city' AS level, label, city, count(*)::BIGINT AS times FROM lesson_visits GROUP BY label, city
UNION ALL SELECT 'label', label, NULL, count(*)::BIGINT FROM lesson_visits GROUP BY label
UNION ALL SELECT 'all', NULL, NULL, count(*)::BIGINT FROM lesson_visits
"""

LABEL_DAILY_TREND = _BASE + """
SELECT d.day, d.label, d.times, coalesce(p.times, 0)::BIGINT AS prev_times, (d.times - coalesce(p.times, 0))::BIGINT AS change
FROM (SELECT substr(time, 1, 10)::DATE AS day, label, count(*)::BIGINT AS times FROM lesson_visits GROUP BY 1, 2) d
LEFT JOIN (SELECT substr(time, 1, 10)::DATE AS day, label, count(*)::BIGINT AS times FROM lesson_visits GROUP BY 1, 2) p
  ON p.label = d.label AND p.day = d.day - INTERVAL 1 DAY
"""

UNIQUE_VISITORS_PER_DAY = _BASE + """
SELECT substr(time, 1, 10) AS day, count(DISTINCT ip)::BIGINT AS visitors, count(*)::BIGINT AS visits
FROM visits WHERE time <> '' GROUP BY 1
"""

MOBILE_SHARE_BY_DAY = _BASE + """
SELECT day, lines, mobile_lines, mobile_lines / lines AS mobile_share FROM (
  SELECT substr(time, 1, 10) AS day, count(*)::BIGINT AS lines,
    count(*) FILTER (WHERE starts_with(url, 'http://m.example.com/') OR starts_with(url, 'https://m.example.com/'))::BIGINT AS mobile_lines
  FROM cleaned GROUP BY 1
)
"""

GEO_COVERAGE = _BASE + """
SELECT day, visits, unknown, unknown / visits AS unknown_share FROM (
  SELECT substr(time, 1, 10) AS day, count(*)::BIGINT AS visits, count(*) FILTER (WHERE city = 'unknown')::BIGINT AS unknown
  FROM visits WHERE time <> '' GROUP BY 1
)
"""

COURSE_REACH = _BASE + """
SELECT course_url, count(DISTINCT ip)::BIGINT AS visitors, count(*)::BIGINT AS visits FROM lesson_visits GROUP BY course_url
"""

HOURLY_LABEL_VISITS = _BASE + """
SELECT label, (minute // 60)::BIGINT AS hour, count(*)::BIGINT AS times FROM lesson_visits GROUP BY 1, 2
"""

UNCATALOGUED_VISITS = _BASE + """
SELECT url, min(source_type) AS source_type, count(*)::BIGINT AS times FROM visits
WHERE source_type IN ('video', 'code') AND url NOT IN (SELECT video_url FROM lessons)
GROUP BY url
"""

CATALOG_DUPLICATES = _BASE + """
SELECT url, count(*)::BIGINT AS rows, count(DISTINCT label)::BIGINT AS labels FROM courses GROUP BY url HAVING count(*) > 1
"""

ORPHAN_LESSONS = _BASE + """
SELECT url, video_url, name FROM lessons WHERE url NOT IN (SELECT url FROM courses)
"""

COURSE_CATALOG_LATEST = _BASE + """
SELECT url, name, label, crawled_at FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY crawled_at DESC, label ASC, name ASC) AS r FROM courses
) WHERE r = 1
"""

LESSON_CATALOG_LATEST = _BASE + """
SELECT video_url, url, name, crawled_at FROM (
  SELECT *, row_number() OVER (PARTITION BY video_url ORDER BY crawled_at DESC, url ASC, name ASC) AS r FROM lessons
) WHERE r = 1
"""

IP_RANGE_OVERLAPS = """
WITH r AS (
  SELECT ip_start, ip_end, city, row_number() OVER (PARTITION BY ip_start, ip_end, city) AS occ FROM ip_ranges
)
SELECT a.ip_start AS a_start, a.ip_end AS a_end, a.city AS a_city,
       b.ip_start AS b_start, b.ip_end AS b_end, b.city AS b_city,
       (least(a.ip_end, b.ip_end) - greatest(a.ip_start, b.ip_start) + 1)::BIGINT AS shared
FROM r a JOIN r b ON a.ip_start <= b.ip_end AND b.ip_start <= a.ip_end
WHERE (a.ip_start, a.ip_end, a.city, a.occ) < (b.ip_start, b.ip_end, b.city, b.occ)
"""

DEDUP_ACCESS_LOG = """
SELECT log_file, line_no, received_at, line FROM (
  SELECT *, row_number() OVER (PARTITION BY log_file, line_no ORDER BY received_at, line) AS r FROM access_log
) WHERE r = 1
"""

LATE_LINES = _BASE + """
SELECT log_file, line_no, make_timestamp(epoch_ms * 1000) AS event_time, received_at,
       floor((epoch_us(received_at) - epoch_ms * 1000) / 1000000)::BIGINT AS delay_seconds
FROM timed WHERE epoch_ms <> 0 AND epoch_us(received_at) - epoch_ms * 1000 > 600000000
"""

INGEST_AUDIT = _BASE + """
, late AS (
  SELECT log_file, count(*) AS n FROM timed
  WHERE epoch_ms <> 0 AND epoch_us(received_at) - epoch_ms * 1000 > 600000000 GROUP BY log_file
)
SELECT f.log_file, count(*)::BIGINT AS rows, count(DISTINCT f.line_no)::BIGINT AS distinct_lines,
       (count(*) - count(DISTINCT f.line_no))::BIGINT AS repeated,
       count(*) FILTER (WHERE f.short)::BIGINT AS short_lines,
       coalesce(any_value(l.n), 0)::BIGINT AS late_lines,
       min(f.received_at) AS first_received, max(f.received_at) AS last_received
FROM fields f LEFT JOIN late l ON l.log_file = f.log_file GROUP BY f.log_file
"""

TOP_IPS = _BASE + """
SELECT rank, ip, lines FROM (
  SELECT ip, count(*)::BIGINT AS lines, row_number() OVER (ORDER BY count(*) DESC, ip ASC)::BIGINT AS rank
  FROM full_fields GROUP BY ip
) WHERE rank <= 20
"""

BURST_IPS = _BASE + """
SELECT ip, substr(local_time, 1, 16) AS minute, count(*)::BIGINT AS lines
FROM localized WHERE epoch_ms <> 0 GROUP BY 1, 2 HAVING count(*) > 30
"""

VISITOR_SESSIONS = _BASE + "SELECT ip, session_start, session_end, visits, distinct_urls FROM sessions"

SESSION_SUMMARY_BY_DAY = _BASE + """
SELECT substr(session_start, 1, 10) AS day, count(*)::BIGINT AS sessions, avg(visits) AS avg_visits,
       avg(end_secs - start_secs) AS avg_seconds
FROM sessions GROUP BY 1
"""

PAGE_TRANSITIONS = _BASE + """
SELECT from_url, to_url, count(*)::BIGINT AS transitions FROM (
  SELECT lag(url) OVER (PARTITION BY ip, sid ORDER BY secs, url) AS from_url, url AS to_url FROM session_numbered
) WHERE from_url IS NOT NULL GROUP BY 1, 2
"""



INCREMENTAL_VISITS = _BASE + """
SELECT log_file, line_no, url, source_type, source_id, traffic, ip, city, time, minute FROM visits_src
"""

STATUS_BY_DAY = _BASE + """
SELECT substr(local_time, 1, 10) AS day,
       CASE WHEN regexp_full_match(status, '[1-5][0-9][0-9]') THEN substr(status, 1, 1) || 'xx' ELSE 'other' END AS status_class,
       count(*)::BIGINT AS lines
FROM localized GROUP BY 1, 2
"""

VALID_VISITS = _BASE + """
SELECT url, source_type, source_id, traffic, ip, city, time, minute FROM visits_src WHERE NOT blank
"""

_HISTORY = _BASE + """,
crawls AS (
  SELECT url, crawled_at, name, label FROM (
    SELECT *, row_number() OVER (PARTITION BY url, crawled_at ORDER BY label, name) AS r FROM courses
  ) WHERE r = 1
),
changes AS (
  SELECT * FROM (
    SELECT *, lag(name) OVER w AS old_name, lag(label) OVER w AS old_label FROM crawls WINDOW w AS (PARTITION BY url ORDER BY crawled_at)
  ) WHERE old_name IS DISTINCT FROM name OR old_label IS DISTINCT FROM label
),
history AS (
  SELECT url, name, label, crawled_at AS valid_from, lead(crawled_at) OVER (PARTITION BY url ORDER BY crawled_at) AS valid_to FROM changes
)
"""

COURSE_HISTORY = _HISTORY + "SELECT * FROM history"

LABEL_VISITS_AS_OF = _HISTORY + """,
moments AS (
  SELECT url, time, (time::TIMESTAMP - INTERVAL 8 HOUR) AS at FROM visits
  WHERE source_type IN ('video', 'code') AND time <> '1970-01-01 08:00:00'
)
SELECT substr(m.time, 1, 10)::DATE AS day, h.label, count(*)::BIGINT AS times
FROM moments m
JOIN (SELECT DISTINCT url AS course_url, video_url FROM lessons) l ON l.video_url = m.url
JOIN history h ON h.url = l.course_url AND h.valid_from <= m.at AND (h.valid_to IS NULL OR m.at < h.valid_to)
GROUP BY 1, 2
"""

RELATED_COURSES = _BASE + """,
seen AS (SELECT DISTINCT course_url, ip FROM lesson_visits),
sizes AS (SELECT course_url, count(*) AS n FROM seen GROUP BY course_url),
pairs AS (
  SELECT a.course_url, b.course_url AS related_url, count(*)::BIGINT AS shared
  FROM seen a JOIN seen b ON a.ip = b.ip AND a.course_url <> b.course_url GROUP BY 1, 2
),
scored AS (
  SELECT p.*, shared / (s.n + o.n - shared) AS score
  FROM pairs p JOIN sizes s ON s.course_url = p.course_url JOIN sizes o ON o.course_url = p.related_url
)
SELECT course_url, rank, related_url, shared, score FROM (
  SELECT *, row_number() OVER (PARTITION BY course_url ORDER BY score DESC, related_url)::BIGINT AS rank FROM scored
) WHERE rank <= 10
"""

_TIMED_VISITS = _BASE + """,
timed_visits AS (SELECT * FROM visits WHERE time NOT IN ('', '1970-01-01 08:00:00'))
"""

COURSE_FUNNEL = _TIMED_VISITS + """,
pages AS (SELECT url AS course_url, ip, time FROM timed_visits),
taken AS (
  SELECT DISTINCT l.url AS course_url, v.ip, v.time, v.source_type FROM timed_visits v JOIN lessons l ON l.video_url = v.url
),
watched AS (
  SELECT DISTINCT p.course_url, p.ip, v.time FROM pages p
  JOIN taken v ON v.course_url = p.course_url AND v.ip = p.ip AND v.source_type = 'video' AND v.time >= p.time
),
practised AS (
  SELECT DISTINCT w.course_url, w.ip FROM watched w
  JOIN taken v ON v.course_url = w.course_url AND v.ip = w.ip AND v.source_type = 'code' AND v.time >= w.time
)
SELECT c.url AS course_url, coalesce(o.n, 0)::BIGINT AS opened, coalesce(w.n, 0)::BIGINT AS watched, coalesce(p.n, 0)::BIGINT AS practised
FROM (SELECT DISTINCT url FROM courses) c
LEFT JOIN (SELECT course_url, count(DISTINCT ip) AS n FROM pages GROUP BY 1) o ON o.course_url = c.url
LEFT JOIN (SELECT course_url, count(DISTINCT ip) AS n FROM watched GROUP BY 1) w ON w.course_url = c.url
LEFT JOIN (SELECT course_url, count(DISTINCT ip) AS n FROM practised GROUP BY 1) p ON p.course_url = c.url
"""

VISITOR_RETENTION = _TIMED_VISITS + """,
days AS (SELECT DISTINCT ip, substr(time, 1, 10)::DATE AS day FROM timed_visits),
firsts AS (SELECT ip, min(day) AS first_day FROM days GROUP BY ip)
SELECT f.first_day, (d.day - f.first_day)::BIGINT AS days_later, count(*)::BIGINT AS visitors,
       count(*) / (SELECT count(*) FROM firsts x WHERE x.first_day = f.first_day) AS share
FROM days d JOIN firsts f ON f.ip = d.ip GROUP BY 1, 2
"""

COURSE_COMPLETION = _BASE + """,
listed AS (
  SELECT DISTINCT l.url AS course_url, l.video_url FROM lessons l JOIN courses c ON c.url = l.url
  WHERE starts_with(l.video_url, '/video/') OR starts_with(l.video_url, '/code/')
),
sizes AS (SELECT course_url, count(*)::BIGINT AS lessons FROM listed GROUP BY 1),
learners AS (
  SELECT l.course_url, v.ip, count(DISTINCT v.url) AS seen
  FROM visits v JOIN listed l ON l.video_url = v.url WHERE v.source_type IN ('video', 'code') GROUP BY 1, 2
)
SELECT s.course_url, s.lessons, count(l.ip)::BIGINT AS learners, count(CASE WHEN l.seen = s.lessons THEN 1 END)::BIGINT AS finished,
       avg(l.seen / s.lessons) AS avg_share
FROM sizes s LEFT JOIN learners l ON l.course_url = s.course_url GROUP BY 1, 2
"""

CONCURRENT_VISITORS = _BASE + """
SELECT strftime(m, '%Y-%m-%d %H:%M') AS minute, count(*)::BIGINT AS visitors
FROM (SELECT unnest(generate_series(date_trunc('minute', session_start::TIMESTAMP), date_trunc('minute', session_end::TIMESTAMP), INTERVAL 1 MINUTE)) AS m FROM sessions)
GROUP BY m
"""

VIDEO_WATCH_TIME = _BASE + """,
lengths AS (
  SELECT video_url AS url, max(regexp_extract(name, '\\(([0-9]{2}):([0-9]{2})\\)$', 1)::BIGINT * 60 + regexp_extract(name, '\\(([0-9]{2}):([0-9]{2})\\)$', 2)::BIGINT) AS length_seconds
  FROM lessons WHERE regexp_matches(name, '\\([0-9]{2}:[0-9]{2}\\)$') GROUP BY 1
),
moments AS (SELECT DISTINCT ip, sid, secs FROM session_numbered),
ends AS (SELECT ip, sid, secs, lead(secs) OVER (PARTITION BY ip, sid ORDER BY secs) - secs AS gap FROM moments),
watched AS (SELECT DISTINCT ip, sid, secs, url FROM session_numbered WHERE url LIKE '/video/%')
SELECT w.url, l.length_seconds, count(*)::BIGINT AS visits, count(gap)::BIGINT AS measured,
       coalesce(sum(CASE WHEN gap IS NOT NULL THEN least(gap, length_seconds) END), 0)::BIGINT AS watched_seconds,
       count(CASE WHEN gap >= length_seconds THEN 1 END)::BIGINT AS finished
FROM watched w JOIN lengths l ON l.url = w.url JOIN ends e ON e.ip = w.ip AND e.sid = w.sid AND e.secs = w.secs
GROUP BY 1, 2
"""

VISIT_ANOMALIES = _TIMED_VISITS + """,
counts AS (SELECT substr(time, 1, 10)::DATE AS day, minute, count(*)::BIGINT AS visits FROM timed_visits GROUP BY 1, 2),
days AS (SELECT day, max(minute) AS latest, row_number() OVER (ORDER BY day) AS n, count(*) OVER () AS days FROM counts GROUP BY day),
grid AS (
  SELECT d.day, d.n, m.minute, coalesce(c.visits, 0)::BIGINT AS visits
  FROM days d JOIN (SELECT unnest(range(1440))::BIGINT AS minute) m ON d.n < d.days OR m.minute <= d.latest
  LEFT JOIN counts c ON c.day = d.day AND c.minute = m.minute
),
past AS (
  SELECT g.day, g.minute, g.visits, list(p.visits) AS past
  FROM grid g JOIN grid p ON p.minute = g.minute AND p.n BETWEEN g.n - 7 AND g.n - 1
  GROUP BY 1, 2, 3 HAVING count(*) >= 3
),
usual AS (SELECT *, list_median(past)::DOUBLE AS expected FROM past),
spread AS (SELECT *, list_median(list_transform(past, lambda x: abs(x - expected)))::DOUBLE AS spread FROM usual)
SELECT day, minute, visits, expected, spread,
       CASE WHEN visits - expected > 4 * greatest(spread, sqrt(expected), 1) THEN 'peak'
            WHEN expected - visits > 4 * greatest(spread, sqrt(expected), 1) THEN 'outage' END AS alarm
FROM spread
"""

STREAMING_LESSON_STARTS = _BASE + """,
seen AS (
  SELECT DISTINCT ip, path AS url, source_type, local_time AS time, epoch_ms // 1000 AS secs FROM typed
  WHERE ok AND traffic_value IS NOT NULL AND epoch_ms <> 0
    AND epoch_us(received_at) BETWEEN epoch_ms * 1000 AND epoch_ms * 1000 + 86400000000
)
SELECT p.ip, p.url AS course_url, p.time AS opened_at, arg_min(s.url, (s.secs, s.url)) AS lesson_url, (min(s.secs) - p.secs)::BIGINT AS wait_seconds
FROM seen p
JOIN (SELECT DISTINCT url, video_url FROM lessons) l ON l.url = p.url
JOIN seen s ON s.ip = p.ip AND s.url = l.video_url AND s.source_type IN ('video', 'code') AND s.secs BETWEEN p.secs AND p.secs + 1800
GROUP BY p.ip, p.url, p.time, p.secs
"""
