"""Reference SQL for the full-refresh queries, written for DuckDB over the input
tables registered as views (``extract_files``, ``extract_rows``,
``run_calendar``, ``slicer_picks``).

It states the same results as the Spark jobs independently, row by row, and
the tests compare the two. ``FULL_REFRESH_CTES`` builds typed lines, the
Bronze batch, Silver and Gold as common table expressions; each constant
below appends the final query.
"""

from __future__ import annotations

from strata import enrolments as E

HEADER_NAMES = "[" + ", ".join(f"'{c.lower()}'" for c in E.RAW_COLUMNS) + "]"


def _typed_field(c: str) -> str:
    if c in E.INTEGER_COLUMNS:
        return f"CASE WHEN regexp_full_match(r.{c}, '[+-]?[0-9]+') THEN TRY_CAST(r.{c} AS INTEGER) END AS {c}"
    if c in E.DECIMAL_COLUMNS:
        t = f"regexp_replace(r.{c}, '^\\s+|\\s+$', '', 'g')"
        return (
            f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?|NaN') "
            f"THEN TRY_CAST({t} AS DOUBLE) END AS {c}"
        )
    return f"r.{c} AS {c}"


def _default(c: str) -> str:
    v = E.DEFAULTS[c]
    if isinstance(v, str):
        return f"coalesce({c}, '{v}') AS {c}"
    if isinstance(v, float):
        return f"CASE WHEN {c} IS NULL OR isnan({c}) THEN {v}::DOUBLE ELSE {c} END AS {c}"
    return f"coalesce({c}, {v}) AS {c}"


def _date_expr(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) END"
    )


def _date(c: str) -> str:
    return f"{_date_expr(c)} AS {c}"


_RAW = ", ".join(E.RAW_COLUMNS)
_FILLED = ", ".join(_default(c) if c in E.DEFAULTS else c for c in (*E.RAW_COLUMNS, "Processing_Date"))
_PARSED = ", ".join(
    _date(c) if c in (E.ENROLLMENT_DATE, E.COMPLETION_DATE) else c for c in (*E.RAW_COLUMNS, "Processing_Date")
)
_DAYS = "CAST(date_diff('day', Enrollment_Date, Completion_Date) AS INTEGER)"
_SILVER = ", ".join(
    {
        E.DAYS_COLUMN: f"{_DAYS} AS {E.DAYS_COLUMN}",
        E.SCORE_COLUMN: (
            "Quiz_Average_Score * CAST(0.2 AS DOUBLE) + Assignment_Average_Score * CAST(0.2 AS DOUBLE)"
            f" + Project_Score * CAST(0.1 AS DOUBLE) AS {E.SCORE_COLUMN}"
        ),
        E.CATEGORY_COLUMN: (
            f"CASE WHEN {_DAYS} IS NULL THEN 'In-Progress' WHEN {_DAYS} <= 90 THEN 'On-Time' "
            f"ELSE 'Delayed' END AS {E.CATEGORY_COLUMN}"
        ),
    }.get(c, c)
    for c in (*E.RAW_COLUMNS, "Processing_Date")
)

def typed_lines_ctes(files: str = "extract_files", prelude: str = "") -> str:
    """Accepted file versions of ``files`` and their typed lines; ``prelude``
    defines extra CTEs first."""
    return f"""
WITH {prelude}accepted AS (
  SELECT file_id, file_path, modified_at FROM {files}
  WHERE header IS NOT NULL
    AND list_transform(string_split(header, ','), lambda x: lower(trim(x, ' '))) = {HEADER_NAMES}
),
typed AS (
  SELECT r.file_id, r.line_no, a.file_path, a.modified_at,
    {", ".join(_typed_field(c) for c in E.RAW_COLUMNS)}
  FROM extract_rows r JOIN accepted a ON r.file_id = a.file_id
)"""


# Accepted file versions and their typed lines.
TYPED_LINES_CTES = typed_lines_ctes()


def silver_ctes(bronze: str, prefix: str = "") -> str:
    """Cleaning, date parsing, validation and derived columns over the
    Bronze rows of CTE ``bronze``; the last CTE is ``{prefix}silver``."""
    return f"""
{prefix}filled AS (
  SELECT {_FILLED} FROM {bronze}
  WHERE Student_ID IS NOT NULL AND Course_ID IS NOT NULL AND Enrollment_Date IS NOT NULL
),
{prefix}parsed AS (SELECT {_PARSED} FROM {prefix}filled),
{prefix}valid AS (
  SELECT * FROM {prefix}parsed
  WHERE Completion_Date IS NULL OR (Enrollment_Date IS NOT NULL AND Completion_Date >= Enrollment_Date)
),
{prefix}silver AS (SELECT {_SILVER} FROM {prefix}valid)"""


# Typed lines of accepted files, the Bronze batch, Silver and Gold of one full
# refresh stamped with the calendar's last run date.
FULL_REFRESH_CTES = TYPED_LINES_CTES + f""",
bronze AS (
  SELECT {_RAW}, (SELECT max(run_date) FROM run_calendar) AS Processing_Date
  FROM (
    SELECT *, row_number() OVER (PARTITION BY Student_ID, Course_ID
                                 ORDER BY modified_at DESC, file_path DESC, line_no DESC) AS rn
    FROM typed
  ) WHERE rn = 1
),{silver_ctes("bronze")},
fact AS (SELECT {", ".join(E.FACT_COLUMNS)} FROM silver),
dim_student AS (
  SELECT {", ".join(E.DIM_STUDENT_COLUMNS)} FROM (
    SELECT *, row_number() OVER (PARTITION BY Student_ID
      ORDER BY Processing_Date DESC, Enrollment_Date DESC NULLS LAST, Course_ID ASC) AS rn
    FROM silver) WHERE rn = 1
),
dim_course AS (
  SELECT {", ".join(E.DIM_COURSE_COLUMNS)} FROM (
    SELECT *, row_number() OVER (PARTITION BY Course_ID
      ORDER BY Processing_Date DESC, Enrollment_Date DESC NULLS LAST, Student_ID ASC) AS rn
    FROM silver) WHERE rn = 1
)
"""

_KPIS = """count(DISTINCT Student_ID) AS total_students, count(DISTINCT Course_ID) AS total_courses,
  avg(Performance_Score) AS average_score, avg(Completion_Time_Days) AS average_completion_days,
  avg(Quiz_Average_Score) AS average_quiz_score"""

# Headline measures of the Gold fact.
KPI_SUMMARY = FULL_REFRESH_CTES + f"SELECT {_KPIS} FROM fact"

TOTAL_STUDENTS = FULL_REFRESH_CTES + "SELECT count(DISTINCT Student_ID) AS total_students FROM fact"
TOTAL_COURSES = FULL_REFRESH_CTES + "SELECT count(DISTINCT Course_ID) AS total_courses FROM fact"
AVERAGE_SCORE = FULL_REFRESH_CTES + "SELECT avg(Performance_Score) AS average_score FROM fact"
AVERAGE_COMPLETION_DAYS = FULL_REFRESH_CTES + "SELECT avg(Completion_Time_Days) AS average_completion_days FROM fact"
AVERAGE_QUIZ_SCORE = FULL_REFRESH_CTES + "SELECT avg(Quiz_Average_Score) AS average_quiz_score FROM fact"

DEFAULT_SUMS = FULL_REFRESH_CTES + "SELECT " + ", ".join(
    f"CAST(sum({c}) AS {'BIGINT' if c in E.INTEGER_COLUMNS else 'DOUBLE'}) AS {c}" for c in E.SUMMED_FACT_COLUMNS
) + " FROM fact"

CATEGORY_COUNTS = FULL_REFRESH_CTES + (
    "SELECT Course_Completion_Rate, count(*) AS enrolments FROM fact GROUP BY 1"
)

STUDENTS_BY_STATUS = FULL_REFRESH_CTES + """
SELECT Status, total_students,
  CAST(row_number() OVER (ORDER BY total_students DESC, Status ASC NULLS FIRST) AS INTEGER) AS rank
FROM (SELECT Status, count(DISTINCT Student_ID) AS total_students FROM fact GROUP BY 1)
"""

STUDENTS_BY_GRADE = FULL_REFRESH_CTES + """
SELECT Final_Grade, total_students,
  CAST(row_number() OVER (ORDER BY total_students DESC, Final_Grade ASC NULLS FIRST) AS INTEGER) AS rank
FROM (SELECT Final_Grade, count(DISTINCT Student_ID) AS total_students FROM fact GROUP BY 1)
"""

MEASURE_FILTER = FULL_REFRESH_CTES + """
SELECT Final_Grade, count(DISTINCT Student_ID) AS total_students FROM fact GROUP BY 1
HAVING count(DISTINCT Student_ID) * 10 >= (SELECT count(DISTINCT Student_ID) FROM fact)
"""

HOURS_BY_AGE = FULL_REFRESH_CTES + """
SELECT Age, hours, CAST(row_number() OVER (ORDER BY hours DESC, Age ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT d.Age, CAST(sum(f.Time_Spent_on_Course_hrs) AS DOUBLE) AS hours
      FROM fact f LEFT JOIN dim_student d ON f.Student_ID = d.Student_ID GROUP BY 1)
"""

RANK_BY_MEASURE = FULL_REFRESH_CTES + """
SELECT Course_ID, average_score,
  CAST(row_number() OVER (ORDER BY average_score DESC, Course_ID ASC) AS INTEGER) AS rank
FROM (SELECT Course_ID, avg(Performance_Score) AS average_score FROM fact GROUP BY 1)
"""

TABLE_PREVIEW = FULL_REFRESH_CTES + "SELECT * FROM fact ORDER BY Student_ID, Course_ID LIMIT 1000"

_STUDENT_ROWS = "fact f LEFT JOIN dim_student d ON f.Student_ID = d.Student_ID"

DECOMPOSITION_TREE = FULL_REFRESH_CTES + f"""
SELECT 0 AS level, NULL AS learning_style, NULL AS parent_involvement,
       count(*) AS enrolments, avg(f.Completion_Time_Days) AS value FROM {_STUDENT_ROWS}
UNION ALL
SELECT 1, d.Preferred_Learning_Style, NULL, count(*), avg(f.Completion_Time_Days)
FROM {_STUDENT_ROWS} GROUP BY d.Preferred_Learning_Style
UNION ALL
SELECT 2, d.Preferred_Learning_Style, d.Parent_Involvement, count(*), avg(f.Completion_Time_Days)
FROM {_STUDENT_ROWS} WHERE d.Preferred_Learning_Style = 'Visual'
GROUP BY d.Preferred_Learning_Style, d.Parent_Involvement
"""

TOP_MEMBERS_PER_LEVEL = FULL_REFRESH_CTES + f"""
SELECT * FROM (
  SELECT level, parent, member, value,
    CAST(row_number() OVER (PARTITION BY level, parent
         ORDER BY value DESC NULLS LAST, member ASC NULLS FIRST) AS INTEGER) AS rank
  FROM (
    SELECT 1 AS level, NULL AS parent, d.Preferred_Learning_Style AS member, avg(f.Completion_Time_Days) AS value
    FROM {_STUDENT_ROWS} GROUP BY d.Preferred_Learning_Style
    UNION ALL
    SELECT 2, d.Preferred_Learning_Style, d.Parent_Involvement, avg(f.Completion_Time_Days)
    FROM {_STUDENT_ROWS} GROUP BY d.Preferred_Learning_Style, d.Parent_Involvement
  )
) WHERE rank <= 5
"""

LOWEST_VALUE_SPLIT = FULL_REFRESH_CTES + f"""
SELECT 'Parent_Involvement' AS attribute, d.Parent_Involvement AS member,
       avg(f.Completion_Time_Days) AS value, count(*) AS enrolments
FROM {_STUDENT_ROWS} WHERE d.Preferred_Learning_Style = 'Visual'
GROUP BY d.Parent_Involvement HAVING avg(f.Completion_Time_Days) IS NOT NULL
ORDER BY value ASC, attribute ASC, member ASC NULLS FIRST LIMIT 1
"""

SLICER_VALUES = FULL_REFRESH_CTES + """
SELECT DISTINCT 'Status' AS column_name, Status AS value FROM fact WHERE Status IS NOT NULL
UNION SELECT DISTINCT 'Final_Grade', Final_Grade FROM fact WHERE Final_Grade IS NOT NULL
UNION SELECT DISTINCT 'Language_Proficiency', Language_Proficiency FROM dim_student
      WHERE Language_Proficiency IS NOT NULL
"""

MEASURES_BY_COURSE = FULL_REFRESH_CTES + """
SELECT m.Course_ID, c.Course_Name, c.Grade_Level, m.enrolments, m.total_students, m.average_score,
       m.average_completion_days, m.average_quiz_score
FROM (SELECT Course_ID, count(*) AS enrolments, count(DISTINCT Student_ID) AS total_students,
             avg(Performance_Score) AS average_score, avg(Completion_Time_Days) AS average_completion_days,
             avg(Quiz_Average_Score) AS average_quiz_score FROM fact GROUP BY 1) m
LEFT JOIN dim_course c ON m.Course_ID = c.Course_ID
"""

MEASURES_BY_ATTRIBUTE = FULL_REFRESH_CTES + f"""
, joined AS (SELECT f.*, {", ".join("d." + a + " AS a_" + a for a in E.STUDENT_ATTRIBUTES)} FROM {_STUDENT_ROWS}),
long AS (
  {" UNION ALL ".join(
      f"SELECT '{a}' AS attribute, CAST(a_{a} AS VARCHAR) AS member, Student_ID, Course_ID, "
      f"Performance_Score, Completion_Time_Days, Quiz_Average_Score FROM joined"
      for a in E.STUDENT_ATTRIBUTES)}
)
SELECT attribute, member, count(*) AS enrolments, {_KPIS} FROM long GROUP BY attribute, member
"""

CROSS_FILTER = FULL_REFRESH_CTES + f"""
, rows AS (
  SELECT f.*, d.Language_Proficiency, d.Gender, d.Preferred_Learning_Style, c.Grade_Level
  FROM fact f LEFT JOIN dim_student d ON f.Student_ID = d.Student_ID
              LEFT JOIN dim_course c ON f.Course_ID = c.Course_ID
),
picked AS (SELECT DISTINCT selection_id, column_name FROM slicer_picks),
scoped AS (
  SELECT s.selection_id, r.* FROM (SELECT DISTINCT selection_id FROM slicer_picks) s, rows r
  WHERE NOT EXISTS (
    SELECT 1 FROM picked p WHERE p.selection_id = s.selection_id AND NOT EXISTS (
      SELECT 1 FROM slicer_picks m WHERE m.selection_id = p.selection_id AND m.column_name = p.column_name
        AND m.member = CASE p.column_name WHEN 'Status' THEN r.Status WHEN 'Final_Grade' THEN r.Final_Grade
          WHEN 'Language_Proficiency' THEN r.Language_Proficiency WHEN 'Gender' THEN r.Gender
          WHEN 'Preferred_Learning_Style' THEN r.Preferred_Learning_Style
          WHEN 'Grade_Level' THEN r.Grade_Level END))
)
SELECT s.selection_id, coalesce(k.total_students, 0) AS total_students,
       coalesce(k.total_courses, 0) AS total_courses, k.average_score, k.average_completion_days,
       k.average_quiz_score
FROM (SELECT DISTINCT selection_id FROM slicer_picks) s
LEFT JOIN (SELECT selection_id, {_KPIS} FROM scoped GROUP BY 1) k ON s.selection_id = k.selection_id
"""

JOIN_STUDENT = FULL_REFRESH_CTES + "SELECT f.*, " + ", ".join(
    f"d.{c}" for c in E.DIM_STUDENT_COLUMNS[1:]
) + f" FROM {_STUDENT_ROWS}"

JOIN_COURSE = FULL_REFRESH_CTES + (
    "SELECT f.*, c.Course_Name, c.Grade_Level FROM fact f LEFT JOIN dim_course c ON f.Course_ID = c.Course_ID"
)

FILTER_BY_DIMENSION = FULL_REFRESH_CTES + """
SELECT f.* FROM fact f WHERE f.Student_ID IN (
  SELECT Student_ID FROM dim_student WHERE Language_Proficiency IN ('Basic', 'Advanced'))
"""

FACT_PERFORMANCE = FULL_REFRESH_CTES + "SELECT * FROM fact"
DIM_STUDENT = FULL_REFRESH_CTES + "SELECT * FROM dim_student"
DIM_COURSE = FULL_REFRESH_CTES + "SELECT * FROM dim_course"
SILVER_BATCH = FULL_REFRESH_CTES + "SELECT * FROM silver"
BRONZE_BATCH = FULL_REFRESH_CTES + "SELECT * FROM bronze"
CSV_CONTRACT_SCAN = FULL_REFRESH_CTES + f"SELECT file_id, line_no, {_RAW} FROM typed"
DEDUPE_EXACT = FULL_REFRESH_CTES + f"SELECT DISTINCT {_RAW} FROM typed"
CLEAN_BATCH = FULL_REFRESH_CTES + "SELECT DISTINCT * FROM filled"
DROP_MISSING_KEYS = FULL_REFRESH_CTES + """
SELECT * FROM bronze WHERE Student_ID IS NOT NULL AND Course_ID IS NOT NULL AND Enrollment_Date IS NOT NULL
"""
FILL_DEFAULTS = FULL_REFRESH_CTES + "SELECT * FROM filled"
PARSE_DATES = FULL_REFRESH_CTES + "SELECT Student_ID, Course_ID, Enrollment_Date, Completion_Date FROM parsed"
DATE_ORDER_FILTER = FULL_REFRESH_CTES + "SELECT Student_ID, Course_ID, Enrollment_Date, Completion_Date FROM valid"
COMPLETION_DAYS = FULL_REFRESH_CTES + "SELECT Student_ID, Course_ID, Completion_Time_Days FROM silver"
PERFORMANCE_SCORE = FULL_REFRESH_CTES + (
    "SELECT Student_ID, Course_ID, Quiz_Average_Score, Assignment_Average_Score, Project_Score, "
    "Performance_Score FROM silver"
)
COMPLETION_CATEGORY = FULL_REFRESH_CTES + (
    "SELECT Student_ID, Course_ID, Completion_Time_Days, Course_Completion_Rate FROM silver"
)
BUSINESS_METRICS = FULL_REFRESH_CTES + (
    "SELECT Student_ID, Course_ID, Completion_Time_Days, Performance_Score, Course_Completion_Rate FROM silver"
)
REJECTED_ROWS = FULL_REFRESH_CTES + f"""
SELECT Student_ID, Course_ID, Enrollment_Date, Completion_Date,
  CASE WHEN Student_ID IS NULL OR Course_ID IS NULL OR Enrollment_Date IS NULL THEN 'missing_field'
       ELSE 'bad_date_order' END AS reason
FROM (SELECT b.*, {_date_expr('b.Enrollment_Date')} AS e, {_date_expr('b.Completion_Date')} AS c
      FROM bronze b)
WHERE Student_ID IS NULL OR Course_ID IS NULL OR Enrollment_Date IS NULL
   OR NOT (c IS NULL OR (e IS NOT NULL AND c >= e))
"""
CLEANING_AUDIT = FULL_REFRESH_CTES + """
SELECT (SELECT count(*) FROM bronze) AS rows_in,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM bronze)) AS rows_after_exact_dedupe,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM bronze)
         WHERE Student_ID IS NOT NULL AND Course_ID IS NOT NULL AND Enrollment_Date IS NOT NULL)
         AS rows_after_key_drop
"""
NOT_NULL_CHECK = FULL_REFRESH_CTES + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS null_count FROM silver"
    for c in E.REQUIRED_SILVER_COLUMNS
)


def _min_split_path() -> str:
    attrs = E.STUDENT_ATTRIBUTES
    member = "CASE {p}.attribute " + " ".join(
        f"WHEN '{a}' THEN CAST(r.{a} AS VARCHAR)" for a in attrs) + " END"
    ctes = [f"rows0 AS (SELECT f.Completion_Time_Days, {', '.join('d.' + a for a in attrs)} FROM {_STUDENT_ROWS})"]
    picks = []
    for k in range(1, len(attrs) + 1):
        used = " AND ".join(f"attribute IS DISTINCT FROM (SELECT attribute FROM pick{j})" for j in range(1, k)) or "TRUE"
        cands = " UNION ALL ".join(
            f"SELECT '{a}' AS attribute, CAST({a} AS VARCHAR) AS member, avg(Completion_Time_Days) AS value, "
            f"count(*) AS enrolments FROM rows{k - 1} GROUP BY 2" for a in attrs)
        ctes.append(
            f"pick{k} AS (SELECT {k} AS step, * FROM ({cands}) WHERE value IS NOT NULL AND {used} "
            f"ORDER BY value, attribute, member NULLS FIRST LIMIT 1)")
        ctes.append(
            f"rows{k} AS (SELECT r.* FROM rows{k - 1} r, pick{k} p "
            f"WHERE ({member.format(p='p')}) IS NOT DISTINCT FROM p.member)")
        picks.append(f"SELECT * FROM pick{k}")
    return FULL_REFRESH_CTES + ", " + ",\n".join(ctes) + "\n" + " UNION ALL ".join(picks)


# The path of lowest-value splits of average completion days.
MIN_SPLIT_PATH = _min_split_path()
