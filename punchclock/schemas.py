"""Fixed schemas of every table the engine reads or writes (never inferred)."""

from pyspark.sql import types as T

STAGED_EMPLOYEES = T.StructType(
    [
        T.StructField("employee_id", T.LongType(), False),
        T.StructField("full_name", T.StringType(), True),
    ]
)

STAGED_WORKTIMES = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("employee_id", T.LongType(), True),
        T.StructField("start_date", T.StringType(), True),
        T.StructField("start_time", T.StringType(), True),
        T.StructField("stop_date", T.StringType(), True),
        T.StructField("stop_time", T.StringType(), True),
    ]
)

DELIVERED_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
        T.StructField("received_at", T.TimestampNTZType(), False),
    ]
)

REPORT_CALLS = T.StructType(
    [
        T.StructField("call_id", T.LongType(), False),
        T.StructField("report", T.StringType(), False),
        T.StructField("month", T.IntegerType(), False),
        T.StructField("year", T.IntegerType(), False),
        T.StructField("requested_at", T.TimestampNTZType(), False),
    ]
)

# Clean shift table as published: typed dates, zero-padded time-of-day text, instants.
CLEAN_WORKTIMES = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("employee_id", T.LongType(), True),
        T.StructField("start_date", T.DateType(), True),
        T.StructField("start_time", T.StringType(), True),
        T.StructField("stop_date", T.DateType(), True),
        T.StructField("stop_time", T.StringType(), True),
        T.StructField("start_ts", T.TimestampNTZType(), True),
        T.StructField("stop_ts", T.TimestampNTZType(), True),
    ]
)

VALIDATION_ERRORS = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("entity", T.StringType(), False),
        T.StructField("record_id", T.LongType(), False),
        T.StructField("rule", T.StringType(), False),
        T.StructField("message", T.StringType(), False),
    ]
)

# Column order of each staged table, used when naming null columns.
STAGED_COLUMNS = {
    "employee": [f.name for f in STAGED_EMPLOYEES.fields],
    "worktime": [f.name for f in STAGED_WORKTIMES.fields],
}
