"""Reference SQL (DuckDB) for replaying a run list: it rebuilds the state of
every table after every run by brute force (all versions written up to that
run, latest per key), independently of the one-pass backfill, and states the
final tables, the per-run merge counts and the measures after each run."""

from __future__ import annotations

from strata import enrolments as E
from strata.plans.report_sql import HEADER_NAMES, TYPED_LINES_CTES, silver_ctes, typed_lines_ctes

_RAW = ", ".join(E.RAW_COLUMNS)

# Every calendar run, in run_id order.
CALENDAR_RUNS = "SELECT run_id, run_date FROM run_calendar"

# Every date from the calendar's first to its last run date, numbered from 1.
DAILY_RUNS = """
SELECT CAST(row_number() OVER (ORDER BY run_date) AS BIGINT) AS run_id, run_date FROM (
  SELECT CAST(unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY)) AS DATE) AS run_date
  FROM run_calendar)
"""


def _latest(versions: str, keys: str, columns: str) -> str:
    return f"""SELECT {columns} FROM (
    SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY wrote DESC) AS rn FROM {versions}) WHERE rn = 1"""


def replay_ctes(runs: str, typed: str = TYPED_LINES_CTES) -> str:
    return typed + f""",
runs AS ({runs}),
day_lines AS (
  SELECT *, CAST(modified_at AS DATE) AS d FROM typed
  WHERE CAST(modified_at AS DATE) IN (SELECT run_date FROM runs)
),
batches AS (
  SELECT {_RAW}, d AS Processing_Date FROM (
    SELECT *, row_number() OVER (PARTITION BY d, Student_ID, Course_ID
                                 ORDER BY modified_at DESC, file_path DESC, line_no DESC) AS rn
    FROM day_lines) WHERE rn = 1
),{silver_ctes("batches", "b_")},
bronze_w AS (SELECT r.run_id AS wrote, b.* FROM batches b JOIN runs r ON b.Processing_Date = r.run_date),
silver_w AS (SELECT r.run_id AS wrote, s.* FROM b_silver s JOIN runs r ON s.Processing_Date = r.run_date),
student_w AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY wrote, Student_ID
                               ORDER BY Enrollment_Date DESC NULLS LAST, Course_ID ASC) AS rn
  FROM silver_w) WHERE rn = 1),
course_w AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY wrote, Course_ID
                               ORDER BY Enrollment_Date DESC NULLS LAST, Student_ID ASC) AS rn
  FROM silver_w) WHERE rn = 1),
bronze_final AS ({_latest("bronze_w", "Student_ID, Course_ID", _RAW + ", Processing_Date")}),
silver_final AS ({_latest("silver_w", "Student_ID, Course_ID", ", ".join(E.silver_schema().fieldNames()))}),
fact_final AS (SELECT {", ".join(E.FACT_COLUMNS)} FROM silver_final),
student_final AS ({_latest("student_w", "Student_ID", ", ".join(E.DIM_STUDENT_COLUMNS))}),
course_final AS ({_latest("course_w", "Course_ID", ", ".join(E.DIM_COURSE_COLUMNS))})
"""


def _log(versions: str, keys: str, table: str) -> str:
    return f"""
  SELECT r.run_id, r.run_date, '{table}' AS table_name,
    (SELECT count(*) FROM (SELECT {keys}, min(wrote) AS f FROM {versions} GROUP BY {keys}) WHERE f = r.run_id)
      AS rows_inserted,
    (SELECT count(*) FROM {versions} WHERE wrote = r.run_id) AS source_rows,
    (SELECT count(*) FROM (SELECT {keys}, min(wrote) AS f FROM {versions} GROUP BY {keys}) WHERE f <= r.run_id)
      AS total_rows
  FROM runs r"""


def merge_log(runs: str) -> str:
    parts = " UNION ALL ".join([
        _log("bronze_w", "Student_ID, Course_ID", E.BRONZE),
        _log("silver_w", "Student_ID, Course_ID", E.SILVER),
        _log("student_w", "Student_ID", E.DIM_STUDENT),
        _log("course_w", "Course_ID", E.DIM_COURSE),
        _log("silver_w", "Student_ID, Course_ID", E.FACT),
    ])
    return replay_ctes(runs) + f"""
SELECT run_id, run_date, table_name, rows_inserted, source_rows - rows_inserted AS rows_updated,
       0 AS rows_deleted, source_rows AS rows_affected, total_rows
FROM ({parts})
"""


def kpi_by_run(runs: str) -> str:
    return replay_ctes(runs) + """,
alive AS (
  SELECT r.run_id AS at_run, v.* FROM runs r JOIN silver_w v ON v.wrote <= r.run_id
  QUALIFY row_number() OVER (PARTITION BY r.run_id, v.Student_ID, v.Course_ID ORDER BY v.wrote DESC) = 1
)
SELECT r.run_id, r.run_date, count(DISTINCT a.Student_ID) AS total_students,
       count(DISTINCT a.Course_ID) AS total_courses, avg(a.Performance_Score) AS average_score,
       avg(a.Completion_Time_Days) AS average_completion_days, avg(a.Quiz_Average_Score) AS average_quiz_score
FROM runs r LEFT JOIN alive a ON a.at_run = r.run_id
GROUP BY r.run_id, r.run_date
"""


LANDING_TO_BRONZE = replay_ctes(CALENDAR_RUNS) + "SELECT * FROM bronze_final"
SILVER_TRANSFORM = replay_ctes(CALENDAR_RUNS) + "SELECT * FROM silver_final"
GOLD_LAYER = replay_ctes(CALENDAR_RUNS) + "SELECT * FROM fact_final"
INCREMENTAL_HISTORY = merge_log(CALENDAR_RUNS)
KPI_BY_RUN_DATE = kpi_by_run(CALENDAR_RUNS)
CHANGED_ROWS_SCAN = replay_ctes(CALENDAR_RUNS) + """
SELECT * FROM silver_final WHERE Processing_Date = (
  SELECT run_date FROM run_calendar WHERE trigger = 'backfill' ORDER BY run_id LIMIT 1)
"""
FACT_DIMENSION_COVERAGE = replay_ctes(CALENDAR_RUNS) + """
SELECT (SELECT count(*) FROM fact_final) AS fact_rows,
  (SELECT count(*) FROM fact_final f WHERE f.Student_ID NOT IN (SELECT Student_ID FROM student_final))
    AS facts_without_student,
  (SELECT count(*) FROM fact_final f WHERE f.Course_ID NOT IN (SELECT Course_ID FROM course_final))
    AS facts_without_course,
  (SELECT count(*) FROM student_final d WHERE d.Student_ID NOT IN (SELECT Student_ID FROM fact_final))
    AS students_without_fact,
  (SELECT count(*) FROM course_final d WHERE d.Course_ID NOT IN (SELECT Course_ID FROM fact_final))
    AS courses_without_fact
"""

UPSERT_BRONZE = replay_ctes(DAILY_RUNS) + "SELECT * FROM bronze_final"
UPSERT_SILVER = replay_ctes(DAILY_RUNS) + "SELECT * FROM silver_final"
UPSERT_DIM_STUDENT = replay_ctes(DAILY_RUNS) + "SELECT * FROM student_final"
UPSERT_DIM_COURSE = replay_ctes(DAILY_RUNS) + "SELECT * FROM course_final"
UPSERT_FACT = replay_ctes(DAILY_RUNS) + "SELECT * FROM fact_final"
INCREMENTAL_RUN = UPSERT_DIM_STUDENT
MERGE_METRICS = f"""
SELECT run_date AS batch_date, table_name, rows_inserted, rows_updated, rows_deleted, rows_affected, total_rows
FROM ({merge_log(DAILY_RUNS)})
"""

_DATA = [c for c in E.silver_schema().fieldNames() if c != E.PROCESSING_DATE]
INCREMENTAL_REFRESH_DIFF = replay_ctes(DAILY_RUNS) + """,
full_bronze AS (
  SELECT {raw}, (SELECT max(run_date) FROM run_calendar) AS Processing_Date FROM (
    SELECT *, row_number() OVER (PARTITION BY Student_ID, Course_ID
                                 ORDER BY modified_at DESC, file_path DESC, line_no DESC) AS rn
    FROM typed) WHERE rn = 1
),{full}
SELECT coalesce(i.Student_ID, r.Student_ID) AS Student_ID, coalesce(i.Course_ID, r.Course_ID) AS Course_ID,
  CASE WHEN r.Student_ID IS NULL THEN 'only_incremental' WHEN i.Student_ID IS NULL THEN 'only_refresh'
       ELSE 'different_values' END AS kind
FROM silver_final i FULL OUTER JOIN f_silver r ON i.Student_ID = r.Student_ID AND i.Course_ID = r.Course_ID
WHERE i.Student_ID IS NULL OR r.Student_ID IS NULL OR NOT ({same})
""".format(raw=_RAW, full=silver_ctes("full_bronze", "f_"),
           same=" AND ".join(f"i.{c} IS NOT DISTINCT FROM r.{c}" for c in _DATA))

# Each file path once, at its earliest version, as a stream takes them.
FIRST_VERSIONS = """first_files AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY modified_at, file_id) AS rn
    FROM extract_files) WHERE rn = 1
),
"""
_STREAM_TYPED = typed_lines_ctes("first_files", FIRST_VERSIONS)
_STREAM_DAYS = "SELECT CAST(row_number() OVER (ORDER BY d) AS BIGINT) AS run_id, d AS run_date FROM " \
    "(SELECT DISTINCT CAST(modified_at AS DATE) AS d FROM first_files)"
INCREMENTAL_STREAM = replay_ctes(_STREAM_DAYS, _STREAM_TYPED) + "SELECT * FROM fact_final"
LANDING_STREAM = "WITH " + FIRST_VERSIONS.rstrip().rstrip(",") + """
SELECT strftime(CAST(f.modified_at AS DATE), '%Y-%m-%d') AS processing_date, f.file_path, f.modified_at,
       r.line_no, """ + ", ".join(f"r.{c}" for c in E.RAW_COLUMNS) + """
FROM first_files f JOIN extract_rows r ON r.file_id = f.file_id
WHERE coalesce(list_transform(string_split(f.header, ','), lambda x: lower(trim(x, ' '))) = """ + \
    HEADER_NAMES + """, false)
"""

# Rows Silver validation drops per daily batch and reason, with the batch size.
REJECTIONS_BY_DAY = replay_ctes(DAILY_RUNS) + """
SELECT b.Processing_Date AS batch_date,
  CASE WHEN b.Student_ID IS NULL OR b.Course_ID IS NULL OR b.Enrollment_Date IS NULL THEN 'missing_field'
       ELSE 'bad_date_order' END AS reason,
  count(*) AS rows, any_value(n.batch_rows) AS batch_rows
FROM batches b
JOIN (SELECT Processing_Date, count(*) AS batch_rows FROM batches GROUP BY 1) n USING (Processing_Date)
WHERE NOT EXISTS (SELECT 1 FROM b_silver s WHERE s.Processing_Date = b.Processing_Date
                  AND s.Student_ID = b.Student_ID AND s.Course_ID = b.Course_ID)
GROUP BY 1, 2
"""

LANDING_FILE_COUNTS = TYPED_LINES_CTES + """
SELECT CAST(modified_at AS DATE) AS run_date, file_id, file_path, count(*) AS lines FROM typed
WHERE CAST(modified_at AS DATE) IN (SELECT run_date FROM run_calendar) GROUP BY ALL
"""

# Every visual on its own, over the tables after the last run.
REPORT_PAGE = replay_ctes(CALENDAR_RUNS) + """,
joined AS (
  SELECT f.*, d.* EXCLUDE (Student_ID) FROM fact_final f LEFT JOIN student_final d ON d.Student_ID = f.Student_ID
),
kpis AS (
  SELECT CAST(count(DISTINCT Student_ID) AS DOUBLE) AS total_students,
    CAST(count(DISTINCT Course_ID) AS DOUBLE) AS total_courses, avg(Performance_Score) AS average_score,
    avg(Completion_Time_Days) AS average_completion_days, avg(Quiz_Average_Score) AS average_quiz_score
  FROM fact_final
)
SELECT 'kpi_summary' AS visual, CAST(NULL AS VARCHAR) AS field, 'total_students' AS member, total_students AS value FROM kpis
UNION ALL SELECT 'kpi_summary', NULL, 'total_courses', total_courses FROM kpis
UNION ALL SELECT 'kpi_summary', NULL, 'average_score', average_score FROM kpis
UNION ALL SELECT 'kpi_summary', NULL, 'average_completion_days', average_completion_days FROM kpis
UNION ALL SELECT 'kpi_summary', NULL, 'average_quiz_score', average_quiz_score FROM kpis
UNION ALL SELECT 'students_by_status', 'Status', Status, count(DISTINCT Student_ID) FROM fact_final GROUP BY Status
UNION ALL SELECT 'students_by_grade', 'Final_Grade', Final_Grade, count(DISTINCT Student_ID) FROM fact_final
  GROUP BY Final_Grade
UNION ALL SELECT 'hours_by_age', 'Age', CAST(Age AS VARCHAR), sum(Time_Spent_on_Course_hrs) FROM joined GROUP BY Age
UNION ALL SELECT 'decomposition_tree', NULL, NULL, avg(Completion_Time_Days) FROM joined
UNION ALL SELECT 'decomposition_tree', 'Preferred_Learning_Style', Preferred_Learning_Style, avg(Completion_Time_Days)
  FROM joined GROUP BY Preferred_Learning_Style
UNION ALL SELECT 'decomposition_tree', 'Parent_Involvement', Parent_Involvement, avg(Completion_Time_Days)
  FROM joined WHERE Preferred_Learning_Style = 'Visual' GROUP BY Parent_Involvement
UNION ALL SELECT DISTINCT 'slicer_values', 'Status', Status, CAST(NULL AS DOUBLE) FROM fact_final WHERE Status IS NOT NULL
UNION ALL SELECT DISTINCT 'slicer_values', 'Final_Grade', Final_Grade, CAST(NULL AS DOUBLE) FROM fact_final
  WHERE Final_Grade IS NOT NULL
UNION ALL SELECT DISTINCT 'slicer_values', 'Language_Proficiency', Language_Proficiency, CAST(NULL AS DOUBLE)
  FROM student_final WHERE Language_Proficiency IS NOT NULL
"""

# Where each course loses enrolments, by one lookup per figure.
COURSE_LOSSES = replay_ctes(CALENDAR_RUNS) + """
SELECT b.Course_ID,
  (SELECT Course_Name FROM course_final c WHERE c.Course_ID = b.Course_ID) AS Course_Name,
  count(*) AS bronze_rows,
  (SELECT count(*) FROM silver_final s WHERE s.Course_ID = b.Course_ID) AS silver_rows,
  (SELECT avg(Performance_Score) FROM fact_final f WHERE f.Course_ID = b.Course_ID) AS average_score,
  (SELECT count(DISTINCT f.Student_ID) FROM fact_final f WHERE f.Course_ID = b.Course_ID
     AND f.Student_ID IN (SELECT Student_ID FROM student_final WHERE Internet_Access = 'No')) AS offline_students
FROM bronze_final b GROUP BY b.Course_ID
"""

_ATTRIBUTES = "(" + ", ".join(E.DIM_STUDENT_COLUMNS[1:]) + ")"

# A version begins where the student's row of the date before differs.
DIM_STUDENT_HISTORY = replay_ctes(DAILY_RUNS) + f""",
starts AS (
  SELECT w.* FROM student_w w LEFT JOIN student_w p ON p.Student_ID = w.Student_ID
    AND p.wrote = (SELECT max(q.wrote) FROM student_w q WHERE q.Student_ID = w.Student_ID AND q.wrote < w.wrote)
  WHERE p.Student_ID IS NULL OR row{_ATTRIBUTES.replace("(", "(w.").replace(", ", ", w.")} IS DISTINCT FROM
    row{_ATTRIBUTES.replace("(", "(p.").replace(", ", ", p.")}
)
SELECT *, valid_to IS NULL AS is_current FROM (
  SELECT {", ".join(E.DIM_STUDENT_COLUMNS)}, Processing_Date AS valid_from,
    (SELECT min(n.Processing_Date) FROM starts n WHERE n.Student_ID = s.Student_ID AND n.wrote > s.wrote) AS valid_to
  FROM starts s)
"""

_PASSES = """greatest(student_id_null_rate, course_id_null_rate, enrollment_date_null_rate) <= 0.03 AND kept_share >= 0.93"""

QUALITY_GATE = replay_ctes(DAILY_RUNS) + f""",
lines_of AS (
  SELECT d AS run_date, count(*) AS landed_lines, count_if(Student_ID IS NULL) / count(*) AS student_id_null_rate,
    count_if(Course_ID IS NULL) / count(*) AS course_id_null_rate,
    count_if(Enrollment_Date IS NULL) / count(*) AS enrollment_date_null_rate,
    (SELECT count(*) FROM silver_w s WHERE s.Processing_Date = d)
      / (SELECT count(*) FROM batches b WHERE b.Processing_Date = d) AS kept_share
  FROM day_lines GROUP BY d
)
SELECT r.run_date, coalesce(landed_lines, 0) AS landed_lines, student_id_null_rate, course_id_null_rate,
  enrollment_date_null_rate, kept_share, coalesce({_PASSES}, true) AS passed,
  (SELECT count(DISTINCT (Student_ID, Course_ID)) FROM silver_w s WHERE s.Processing_Date <= r.run_date
     AND s.Processing_Date IN (SELECT run_date FROM lines_of WHERE {_PASSES})) AS silver_rows
FROM runs r LEFT JOIN lines_of USING (run_date)
"""
