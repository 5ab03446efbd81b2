"""The student-enrolment configuration of the generic operators.

This is the only module that knows the enrolment extract's columns. Every
operator elsewhere takes column names, keys, defaults and thresholds as
arguments; this module supplies the values for the course-enrolment feed.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 34 columns of the daily extract, in the order the CSV header lists them.
RAW_COLUMNS: tuple[str, ...] = (
    "Student_ID", "Name", "Age", "Gender", "Grade_Level", "Course_ID", "Course_Name",
    "Enrollment_Date", "Completion_Date", "Status", "Final_Grade", "Attendance_Rate",
    "Time_Spent_on_Course_hrs", "Assignments_Completed", "Quizzes_Completed", "Forum_Posts",
    "Messages_Sent", "Quiz_Average_Score", "Assignment_Scores", "Assignment_Average_Score",
    "Project_Score", "Extra_Credit", "Overall_Performance", "Feedback_Score",
    "Parent_Involvement", "Demographic_Group", "Internet_Access", "Learning_Disabilities",
    "Preferred_Learning_Style", "Language_Proficiency", "Participation_Rate",
    "Completion_Time_Days", "Performance_Score", "Course_Completion_Rate",
)

# Extract fields holding whole numbers.
INTEGER_COLUMNS: tuple[str, ...] = (
    "Age", "Assignments_Completed", "Quizzes_Completed", "Forum_Posts", "Messages_Sent",
    "Completion_Time_Days",
)

# Extract fields holding decimal numbers.
DECIMAL_COLUMNS: tuple[str, ...] = (
    "Attendance_Rate", "Time_Spent_on_Course_hrs", "Quiz_Average_Score",
    "Assignment_Average_Score", "Project_Score", "Extra_Credit", "Overall_Performance",
    "Feedback_Score", "Performance_Score", "Course_Completion_Rate",
)

KEY = ("Student_ID", "Course_ID")
STUDENT_KEY = ("Student_ID",)
COURSE_KEY = ("Course_ID",)

ENROLLMENT_DATE = "Enrollment_Date"
COMPLETION_DATE = "Completion_Date"
PROCESSING_DATE = "Processing_Date"
LANDING_DATE = "processing_date"

# Rows missing any of these cannot be placed and never reach Silver.
CRITICAL_COLUMNS = ("Student_ID", "Course_ID", "Enrollment_Date")

# Defaults that replace nulls (and NaN in decimals) when a batch is cleaned.
DEFAULTS: dict[str, object] = {
    "Age": 0,
    "Assignments_Completed": 0,
    "Quizzes_Completed": 0,
    "Forum_Posts": 0,
    "Messages_Sent": 0,
    "Attendance_Rate": 0.0,
    "Time_Spent_on_Course_hrs": 0.0,
    "Quiz_Average_Score": 0.0,
    "Assignment_Average_Score": 0.0,
    "Project_Score": 0.0,
    "Extra_Credit": 0.0,
    "Overall_Performance": 0.0,
    "Feedback_Score": 0.0,
    "Status": "In-progress",
    "Final_Grade": "N/A",
    "Gender": "Unknown",
    "Parent_Involvement": "Unknown",
    "Demographic_Group": "Unknown",
    "Internet_Access": "Unknown",
    "Learning_Disabilities": "Unknown",
    "Preferred_Learning_Style": "Unknown",
    "Language_Proficiency": "Unknown",
    "Participation_Rate": "Unknown",
}

# Performance score weights: quiz average, assignment average, project score.
SCORE_WEIGHTS: tuple[tuple[str, float], ...] = (
    ("Quiz_Average_Score", 0.2),
    ("Assignment_Average_Score", 0.2),
    ("Project_Score", 0.1),
)

# Completion category labels and the on-time limit in days (inclusive).
IN_PROGRESS_LABEL = "In-Progress"
ON_TIME_LABEL = "On-Time"
DELAYED_LABEL = "Delayed"
ON_TIME_MAX_DAYS = 90

DAYS_COLUMN = "Completion_Time_Days"
SCORE_COLUMN = "Performance_Score"
CATEGORY_COLUMN = "Course_Completion_Rate"

# Silver columns that must never be null when Silver is published.
REQUIRED_SILVER_COLUMNS: tuple[str, ...] = tuple(DEFAULTS) + (SCORE_COLUMN, CATEGORY_COLUMN)

# dim_student columns, in table order.
DIM_STUDENT_COLUMNS: tuple[str, ...] = (
    "Student_ID", "Name", "Age", "Gender", "Demographic_Group", "Internet_Access",
    "Learning_Disabilities", "Preferred_Learning_Style", "Language_Proficiency",
    "Parent_Involvement",
)

# dim_course columns, in table order.
DIM_COURSE_COLUMNS: tuple[str, ...] = ("Course_ID", "Course_Name", "Grade_Level")

# fact_student_performance columns, in table order.
FACT_COLUMNS: tuple[str, ...] = (
    "Student_ID", "Course_ID", "Enrollment_Date", "Completion_Date", "Status", "Final_Grade",
    "Attendance_Rate", "Time_Spent_on_Course_hrs", "Assignments_Completed",
    "Quizzes_Completed", "Forum_Posts", "Messages_Sent", "Quiz_Average_Score",
    "Assignment_Scores", "Assignment_Average_Score", "Project_Score", "Extra_Credit",
    "Overall_Performance", "Feedback_Score", "Completion_Time_Days", "Performance_Score",
    "Course_Completion_Rate", "Processing_Date",
)

# Numeric fact columns that the semantic model sums by default.
SUMMED_FACT_COLUMNS: tuple[str, ...] = (
    "Attendance_Rate", "Time_Spent_on_Course_hrs", "Assignments_Completed",
    "Quizzes_Completed", "Forum_Posts", "Messages_Sent", "Quiz_Average_Score",
    "Assignment_Average_Score", "Project_Score", "Extra_Credit", "Overall_Performance",
    "Feedback_Score", "Completion_Time_Days", "Performance_Score",
)

# Student attributes used for slicing and decomposition.
STUDENT_ATTRIBUTES: tuple[str, ...] = (
    "Age", "Gender", "Demographic_Group", "Internet_Access", "Learning_Disabilities",
    "Preferred_Learning_Style", "Language_Proficiency", "Parent_Involvement",
)

# Table names of the layered store.
BRONZE = "bronze_data"
SILVER = "silver_data"
DIM_STUDENT = "dim_student"
DIM_COURSE = "dim_course"
FACT = "fact_student_performance"
REJECTED = "silver_rejected"


def _raw_type(name: str) -> T.DataType:
    if name in INTEGER_COLUMNS:
        return T.IntegerType()
    if name in DECIMAL_COLUMNS:
        return T.DoubleType()
    return T.StringType()


def typed_schema() -> T.StructType:
    """The 34 extract columns with their contract types; dates stay text."""
    return T.StructType([T.StructField(c, _raw_type(c), True) for c in RAW_COLUMNS])


def raw_text_schema() -> T.StructType:
    """The 34 extract columns as text, the way Landing stores them."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])


def bronze_schema() -> T.StructType:
    return T.StructType(typed_schema().fields + [T.StructField(PROCESSING_DATE, T.DateType(), True)])


def silver_schema() -> T.StructType:
    fields = []
    for f in typed_schema().fields:
        if f.name in (ENROLLMENT_DATE, COMPLETION_DATE):
            fields.append(T.StructField(f.name, T.DateType(), True))
        elif f.name == CATEGORY_COLUMN:
            fields.append(T.StructField(f.name, T.StringType(), True))
        else:
            fields.append(f)
    fields.append(T.StructField(PROCESSING_DATE, T.DateType(), True))
    return T.StructType(fields)


def _project(schema: T.StructType, names: tuple[str, ...]) -> T.StructType:
    by_name = {f.name: f for f in schema.fields}
    return T.StructType([by_name[n] for n in names])


def dim_student_schema() -> T.StructType:
    return _project(silver_schema(), DIM_STUDENT_COLUMNS)


def dim_course_schema() -> T.StructType:
    return _project(silver_schema(), DIM_COURSE_COLUMNS)


def fact_schema() -> T.StructType:
    return _project(silver_schema(), FACT_COLUMNS)


def table_schemas() -> dict[str, T.StructType]:
    """The five stored tables, in the order in which a run writes them."""
    return {
        BRONZE: bronze_schema(), SILVER: silver_schema(), DIM_STUDENT: dim_student_schema(),
        DIM_COURSE: dim_course_schema(), FACT: fact_schema(),
    }
