"""Reference SQL (DuckDB, over the input tables as views) for file selection,
Landing, daily deduplication and full-refresh layer counts. The tests
compare the jobs with it."""

from __future__ import annotations

from strata import enrolments as E
from strata.plans.report_sql import FULL_REFRESH_CTES, HEADER_NAMES, TYPED_LINES_CTES

_FIELDS = ", ".join(f"r.{c}" for c in E.RAW_COLUMNS)
_RAW = ", ".join(E.RAW_COLUMNS)
_HEADER_OK = (
    "coalesce(list_transform(string_split(header, ','), lambda x: lower(trim(x, ' '))) = "
    f"{HEADER_NAMES}, false)"
)

# Calendar runs and the file versions modified within each run date's UTC day.
INGEST_NEW_FILES = """
SELECT c.run_id, c.run_date, f.file_id, f.file_path, f.modified_at
FROM run_calendar c JOIN extract_files f
  ON f.modified_at >= CAST(c.run_date AS TIMESTAMP)
 AND f.modified_at < CAST(c.run_date AS TIMESTAMP) + INTERVAL 1 DAY
"""

# Every line of every file selected for each distinct run date, any header.
INGEST_MANY_FILES = f"""
SELECT strftime(d.run_date, '%Y-%m-%d') AS processing_date, f.file_path, f.modified_at, r.line_no, {_FIELDS}
FROM (SELECT DISTINCT run_date FROM run_calendar) d
JOIN extract_files f
  ON f.modified_at >= CAST(d.run_date AS TIMESTAMP)
 AND f.modified_at < CAST(d.run_date AS TIMESTAMP) + INTERVAL 1 DAY
JOIN extract_rows r ON r.file_id = f.file_id
"""

SKIP_EMPTY_FILES = """
SELECT f.file_id, f.file_path, coalesce(n.lines, 0) AS lines, coalesce(n.lines, 0) >= 1 AS lands
FROM extract_files f LEFT JOIN (SELECT file_id, count(*) AS lines FROM extract_rows GROUP BY 1) n
  ON n.file_id = f.file_id
"""

FILE_INGEST_AUDIT = f"""
SELECT f.file_id, f.file_path, f.modified_at, CAST(f.modified_at AS DATE) AS window_date,
  {_HEADER_OK} AS header_ok, coalesce(n.lines, 0) AS lines,
  CASE WHEN NOT {_HEADER_OK} THEN 'rejected_header' WHEN coalesce(n.lines, 0) = 0 THEN 'empty'
       ELSE 'landed' END AS outcome,
  (SELECT count(*) FROM run_calendar c WHERE c.run_date = CAST(f.modified_at AS DATE)) AS runs
FROM extract_files f LEFT JOIN (SELECT file_id, count(*) AS lines FROM extract_rows GROUP BY 1) n
  ON n.file_id = f.file_id
"""

# Landing after every calendar run: accepted lines under their run date.
_LANDING = f"""
SELECT strftime(CAST(f.modified_at AS DATE), '%Y-%m-%d') AS processing_date, f.file_path, f.modified_at,
       r.line_no, {_FIELDS}
FROM extract_files f JOIN extract_rows r ON r.file_id = f.file_id
WHERE {_HEADER_OK} AND CAST(f.modified_at AS DATE) IN (SELECT run_date FROM run_calendar)
"""
RAW_TO_LANDING = _LANDING
LANDING_WRITE = _LANDING
LANDING_PARTITION_SCAN = f"""
SELECT * FROM ({_LANDING}) WHERE processing_date = (
  SELECT strftime(min(run_date), '%Y-%m-%d') FROM run_calendar WHERE trigger = 'rerun')
"""

CSV_LINES_DAILY = TYPED_LINES_CTES + """,
daily AS (SELECT *, CAST(modified_at AS DATE) AS batch_date FROM typed)
"""

MERGE_SOURCE_CHECK = CSV_LINES_DAILY + """
SELECT batch_date, Student_ID, Course_ID, count(*) AS lines FROM daily
GROUP BY batch_date, Student_ID, Course_ID HAVING count(*) > 1
"""

DEDUPE_BY_KEY = CSV_LINES_DAILY + f"""
SELECT batch_date, {_RAW} FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_date, Student_ID, Course_ID
                               ORDER BY modified_at DESC, file_path DESC, line_no DESC) AS rn
  FROM daily) WHERE rn = 1
"""

_ATTRS = [c for c in E.DIM_STUDENT_COLUMNS if c != "Student_ID"]
STUDENT_ATTRIBUTE_CONFLICTS = FULL_REFRESH_CTES + f"""
, long AS (
  {" UNION ALL ".join(f"SELECT Student_ID, '{a}' AS attribute, CAST({a} AS VARCHAR) AS value FROM silver" for a in _ATTRS)}
),
survivors AS (
  {" UNION ALL ".join(f"SELECT Student_ID, '{a}' AS attribute, CAST({a} AS VARCHAR) AS survivor_value FROM dim_student" for a in _ATTRS)}
),
conflicts AS (
  SELECT Student_ID, attribute,
         count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS distinct_values
  FROM long GROUP BY 1, 2
)
SELECT c.Student_ID, c.attribute, c.distinct_values, s.survivor_value
FROM conflicts c LEFT JOIN survivors s ON s.Student_ID = c.Student_ID AND s.attribute = c.attribute
WHERE c.distinct_values >= 2
"""

FULL_REFRESH = FULL_REFRESH_CTES + "SELECT * FROM fact"

LAYER_ROW_COUNTS = FULL_REFRESH_CTES + """
SELECT 'raw' AS layer, count(*) AS rows FROM typed
UNION ALL SELECT 'bronze', count(*) FROM bronze
UNION ALL SELECT 'silver', count(*) FROM silver
UNION ALL SELECT 'dim_student', count(*) FROM dim_student
UNION ALL SELECT 'dim_course', count(*) FROM dim_course
UNION ALL SELECT 'fact', count(*) FROM fact
"""
