"""DuckDB statements stating what the validation and report jobs return.

They read the same Parquet tables registered as views under their table names and serve
as an independent statement of the rules in tests. They share one WITH block that judges
every staged row.
"""

# Day-first instant grammar, as in punchclock.functions.timestamps (RE2 syntax).
_INSTANT = r"'^([0-9]{1,2})\.([0-9]{2})\.([0-9]{4}) +([0-9]{1,2}):([0-5][0-9]):([0-5][0-9])(?:[.,]([0-9]+))?$'"
_FIELDS = "['d','mo','y','h','mi','se','fr']"
# Millionths of an hour to DECIMAL(38,6) without passing through a double.
_DEC = "(CAST({0} AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)))::DECIMAL(38,6)"


def _side(p: str) -> str:
    return f"""
    CASE WHEN {p}_ok AND TRY_CAST({p}p.y AS INT) >= 1 AND TRY_CAST({p}p.h AS INT) <= 23
         THEN try_cast({p}p.y || '-' || {p}p.mo || '-' || lpad({p}p.d, 2, '0') AS DATE) END AS {p}_day"""


JUDGED_ROWS_SQL = f"""
WITH emp_judged AS (
  SELECT employee_id, full_name,
         coalesce(employee_id < 0, false) AS v1,
         coalesce(length(full_name) = 0, true) AS v2,
         coalesce(regexp_matches(full_name, '[^\\p{{L}}\\t-\\r\\x{{85}}\\p{{Z}}]'), false) AS v3
  FROM temp_employees),
accepted_employees AS (
  SELECT employee_id, full_name FROM emp_judged WHERE NOT (v1 OR v2 OR v3)),
wt_text AS (
  SELECT *, start_date || ' ' || start_time AS s_txt, stop_date || ' ' || stop_time AS e_txt
  FROM temp_worktimes),
wt_parts AS (
  SELECT *, regexp_extract(s_txt, {_INSTANT}, {_FIELDS}) AS sp,
            regexp_extract(e_txt, {_INSTANT}, {_FIELDS}) AS ep,
            coalesce(regexp_full_match(s_txt, {_INSTANT}), false) AS s_ok,
            coalesce(regexp_full_match(e_txt, {_INSTANT}), false) AS e_ok
  FROM wt_text),
wt_days AS (
  SELECT *, {_side('s')}, {_side('e')} FROM wt_parts),
wt_parsed AS (
  SELECT id, employee_id, start_date, start_time, stop_date, stop_time,
         CASE WHEN s_day IS NOT NULL THEN date_diff('day', DATE '1970-01-01', s_day)::BIGINT * 86400
              + TRY_CAST(sp.h AS INT) * 3600 + TRY_CAST(sp.mi AS INT) * 60 + TRY_CAST(sp.se AS INT) END AS s_sec,
         CASE WHEN s_day IS NOT NULL THEN TRY_CAST(rpad(substr(sp.fr, 1, 6), 6, '0') AS BIGINT) END AS s_frac,
         CASE WHEN s_day IS NOT NULL THEN rtrim(substr(sp.fr, 7), '0') END AS s_sub,
         CASE WHEN e_day IS NOT NULL THEN date_diff('day', DATE '1970-01-01', e_day)::BIGINT * 86400
              + TRY_CAST(ep.h AS INT) * 3600 + TRY_CAST(ep.mi AS INT) * 60 + TRY_CAST(ep.se AS INT) END AS e_sec,
         CASE WHEN e_day IS NOT NULL THEN TRY_CAST(rpad(substr(ep.fr, 1, 6), 6, '0') AS BIGINT) END AS e_frac,
         CASE WHEN e_day IS NOT NULL THEN rtrim(substr(ep.fr, 7), '0') END AS e_sub
  FROM wt_days),
wt_rows AS (
  SELECT *, make_timestamp(s_sec * 1000000 + s_frac) AS start_ts,
            make_timestamp(e_sec * 1000000 + e_frac) AS stop_ts,
            id < 0 AS v4,
            coalesce(employee_id < 0, false) AS v5,
            s_sec IS NULL AS v6,
            e_sec IS NULL AS v7,
            (coalesce(s_sec * 1000000 + s_frac, -62135596800000000) > coalesce(e_sec * 1000000 + e_frac, -62135596800000000))
             OR (coalesce(s_sec * 1000000 + s_frac, -62135596800000000) = coalesce(e_sec * 1000000 + e_frac, -62135596800000000)
                 AND coalesce(s_sub, '') > coalesce(e_sub, '')) AS v8
  FROM wt_parsed),
wt_judged AS (
  SELECT *, NOT (v4 OR v5 OR v6 OR v7 OR v8)
            AND coalesce(employee_id, 0) NOT IN (SELECT employee_id FROM accepted_employees) AS v9
  FROM wt_rows),
accepted_worktimes AS (
  SELECT id, coalesce(employee_id, 0) AS employee_id, coalesce(employee_id, 0) AS emp,
         CAST(start_ts AS DATE) AS start_date, strftime(start_ts, '%H:%M:%S') AS start_time,
         CAST(stop_ts AS DATE) AS stop_date, strftime(stop_ts, '%H:%M:%S') AS stop_time,
         start_ts, stop_ts, e_sec - s_sec AS seconds
  FROM wt_judged WHERE NOT (v4 OR v5 OR v6 OR v7 OR v8 OR v9))
"""

VALIDATE_EMPLOYEES_SQL = JUDGED_ROWS_SQL + "SELECT employee_id, full_name FROM accepted_employees"

VALIDATE_WORKTIMES_SQL = JUDGED_ROWS_SQL + """
SELECT id, employee_id, start_date, start_time, stop_date, stop_time, start_ts, stop_ts
FROM accepted_worktimes"""

EMPLOYEE_RULE_SQL = {
    "V1": "SELECT employee_id, full_name, printf('Employee ID %d is invalid', employee_id) AS message FROM emp_judged WHERE v1",
    "V2": "SELECT employee_id, full_name, printf('Employee (id: %d); Employee full name is empty', employee_id) AS message FROM emp_judged WHERE v2",
    "V3": "SELECT employee_id, full_name, printf('Employee (id: %d); Employee full name contains invalid characters', employee_id) AS message FROM emp_judged WHERE v3",
}
WORKTIME_RULE_SQL = {
    "V4": "SELECT id, employee_id, printf('WorkTime ID %d is invalid', id) AS message FROM wt_judged WHERE v4",
    "V5": "SELECT id, employee_id, printf('WorkTime (id: %d); Employee ID %d is invalid', id, coalesce(employee_id, 0)) AS message FROM wt_judged WHERE v5",
    "V6": "SELECT id, employee_id, printf('WorkTime (id: %d); Start date and time is invalid', id) AS message FROM wt_judged WHERE v6",
    "V7": "SELECT id, employee_id, printf('WorkTime (id: %d); Stop date and time is invalid', id) AS message FROM wt_judged WHERE v7",
    "V8": "SELECT id, employee_id, printf('WorkTime (id: %d); Start date and time is after stop date and time', id) AS message FROM wt_judged WHERE v8",
    "V9": "SELECT id, employee_id, printf('WorkTime (id: %d); Employee ID %d does not exist', id, coalesce(employee_id, 0)) AS message FROM wt_judged WHERE v9",
}
RULE_VIOLATIONS_SQL = {
    code: JUDGED_ROWS_SQL + sql for code, sql in {**EMPLOYEE_RULE_SQL, **WORKTIME_RULE_SQL}.items()
}

PARSE_SHIFT_TIMES_SQL = JUDGED_ROWS_SQL + """
SELECT id, start_ts, stop_ts, CAST(start_ts AS DATE) AS start_date, CAST(stop_ts AS DATE) AS stop_date
FROM wt_judged"""

SHIFT_DURATIONS_SQL = JUDGED_ROWS_SQL + """
SELECT id, e_sec - s_sec AS seconds FROM wt_judged WHERE s_sec IS NOT NULL AND e_sec IS NOT NULL"""

EMPLOYEE_SHIFT_DETAIL_SQL = JUDGED_ROWS_SQL + """
SELECT w.id, w.employee_id, e.full_name, w.start_ts, w.stop_ts, w.seconds
FROM accepted_worktimes w JOIN accepted_employees e ON e.employee_id = w.emp"""


def _in_month(month: int, year: int) -> str:
    return f"year(start_date) = {year} AND month(start_date) = {month}"


def absent_employees_report_sql(month: int = 1, year: int = 2023) -> str:
    return JUDGED_ROWS_SQL + f"""
SELECT employee_id AS ID, full_name AS Osoba FROM accepted_employees
EXCEPT
SELECT e.employee_id, e.full_name FROM accepted_employees e
JOIN accepted_worktimes w ON e.employee_id = w.emp WHERE {_in_month(month, year)}"""


def work_hours_report_sql(month: int = 1, year: int = 2023) -> str:
    return JUDGED_ROWS_SQL + f"""
SELECT e.employee_id AS ID, e.full_name AS Osoba, {_DEC.format('(sum(w.seconds) * 1000000) // 3600')} AS Godziny
FROM accepted_employees e JOIN accepted_worktimes w ON e.employee_id = w.emp
WHERE {_in_month(month, year)} GROUP BY e.employee_id, e.full_name ORDER BY Godziny DESC"""


_OT_MICRO = "CASE WHEN w.seconds > 28800 THEN (w.seconds * 1000000) // 3600 - 8000000 ELSE 0 END"


def overtime_report_sql(month: int = 1, year: int = 2023) -> str:
    return JUDGED_ROWS_SQL + f"""
SELECT e.employee_id AS ID, e.full_name AS Osoba, {_DEC.format('sum(' + _OT_MICRO + ')')} AS Nadgodziny
FROM accepted_employees e JOIN accepted_worktimes w ON e.employee_id = w.emp
WHERE {_in_month(month, year)} GROUP BY e.employee_id, e.full_name ORDER BY Nadgodziny DESC"""


MONTHLY_HOURS_ALL_MONTHS_SQL = JUDGED_ROWS_SQL + f"""
SELECT year(w.start_date)::INT AS year, month(w.start_date)::INT AS month, e.employee_id, e.full_name,
       count(*) AS shifts, {_DEC.format('(sum(w.seconds) * 1000000) // 3600')} AS hours
FROM accepted_employees e JOIN accepted_worktimes w ON e.employee_id = w.emp
GROUP BY ALL"""

MONTHLY_OVERTIME_ALL_MONTHS_SQL = JUDGED_ROWS_SQL + f"""
SELECT year(w.start_date)::INT AS year, month(w.start_date)::INT AS month, e.employee_id, e.full_name,
       count(*) FILTER (WHERE w.seconds > 28800) AS overtime_shifts,
       {_DEC.format('sum(' + _OT_MICRO + ')')} AS overtime
FROM accepted_employees e JOIN accepted_worktimes w ON e.employee_id = w.emp
GROUP BY ALL"""

MONTHLY_ABSENCE_COUNTS_SQL = JUDGED_ROWS_SQL + """
SELECT year(start_date)::INT AS year, month(start_date)::INT AS month, count(DISTINCT emp) AS present,
       (SELECT count(*) FROM accepted_employees) - count(DISTINCT emp) AS absent
FROM accepted_worktimes GROUP BY ALL"""


# ---------------------------------------------------------------- joins, constraints, logs

SHIFTS_WITH_ACCEPTED_EMPLOYEE_SQL = JUDGED_ROWS_SQL + """
SELECT id, employee_id FROM temp_worktimes WHERE employee_id IN (SELECT employee_id FROM accepted_employees)"""

ORPHAN_SHIFTS_SQL = JUDGED_ROWS_SQL + """
SELECT id, employee_id,
       CASE WHEN employee_id IN (SELECT employee_id FROM temp_employees) THEN 'rejected' ELSE 'missing' END AS reason
FROM temp_worktimes
WHERE employee_id IS NULL OR employee_id NOT IN (SELECT employee_id FROM accepted_employees)"""

NULL_STAGED_FIELDS_SQL = """
SELECT 'employee' AS entity, employee_id AS record_id,
       list_filter([CASE WHEN employee_id IS NULL THEN 'employee_id' END,
                    CASE WHEN full_name IS NULL THEN 'full_name' END], lambda x: x IS NOT NULL) AS null_columns
FROM temp_employees WHERE employee_id IS NULL OR full_name IS NULL
UNION ALL
SELECT 'worktime', id,
       list_filter([CASE WHEN id IS NULL THEN 'id' END, CASE WHEN employee_id IS NULL THEN 'employee_id' END,
                    CASE WHEN start_date IS NULL THEN 'start_date' END, CASE WHEN start_time IS NULL THEN 'start_time' END,
                    CASE WHEN stop_date IS NULL THEN 'stop_date' END, CASE WHEN stop_time IS NULL THEN 'stop_time' END],
                   lambda x: x IS NOT NULL)
FROM temp_worktimes
WHERE id IS NULL OR employee_id IS NULL OR start_date IS NULL OR start_time IS NULL OR stop_date IS NULL OR stop_time IS NULL"""


def shifts_starting_in_month_sql(month: int = 1, year: int = 2023) -> str:
    return JUDGED_ROWS_SQL + f"""
SELECT id, employee_id, start_date, start_time, stop_date, stop_time FROM wt_judged
WHERE s_sec IS NOT NULL AND year(start_ts) = {year} AND month(start_ts) = {month}"""


_VIOLATIONS = """
violations AS (
  SELECT 'employee' AS entity, employee_id AS record_id, r.rule
  FROM emp_judged, (VALUES ('V1'), ('V2'), ('V3')) r(rule)
  WHERE (r.rule = 'V1' AND v1) OR (r.rule = 'V2' AND v2) OR (r.rule = 'V3' AND v3)
  UNION ALL
  SELECT 'worktime', id, r.rule
  FROM wt_judged, (VALUES ('V4'), ('V5'), ('V6'), ('V7'), ('V8'), ('V9')) r(rule)
  WHERE (r.rule = 'V4' AND v4) OR (r.rule = 'V5' AND v5) OR (r.rule = 'V6' AND v6)
     OR (r.rule = 'V7' AND v7) OR (r.rule = 'V8' AND v8) OR (r.rule = 'V9' AND v9))
"""

ERROR_COUNTS_BY_RULE_SQL = JUDGED_ROWS_SQL + "," + _VIOLATIONS + """
SELECT rule, entity, count(*) AS violations, count(DISTINCT record_id) AS records FROM violations GROUP BY ALL"""

STAGING_RECONCILIATION_SQL = JUDGED_ROWS_SQL + "," + _VIOLATIONS + """,
judged AS (
  SELECT 'employee' AS entity, (v1 OR v2 OR v3) AS rejected FROM emp_judged
  UNION ALL SELECT 'worktime', (v4 OR v5 OR v6 OR v7 OR v8 OR v9) FROM wt_judged)
SELECT j.entity, count(*) AS staged, count(*) FILTER (WHERE NOT rejected) AS accepted,
       count(*) FILTER (WHERE rejected) AS rejected,
       (SELECT count(*) FROM violations v WHERE v.entity = j.entity) AS violations, 0::BIGINT AS rejected_without_violation
FROM judged j GROUP BY j.entity"""

MISSING_EMPLOYEE_IDS_SQL = JUDGED_ROWS_SQL + """
SELECT coalesce(employee_id, 0) AS employee_id, count(*) AS shifts,
       CASE WHEN coalesce(employee_id, 0) IN (SELECT employee_id FROM temp_employees) THEN 'rejected' ELSE 'missing' END AS status
FROM wt_judged WHERE v9 GROUP BY ALL"""

REJECTED_SHIFTS_BY_EMPLOYEE_SQL = JUDGED_ROWS_SQL + "," + _VIOLATIONS + """
SELECT w.employee_id, count(DISTINCT w.id) AS rejected, list_sort(list_distinct(list(v.rule))) AS rules
FROM violations v JOIN wt_judged w ON v.entity = 'worktime' AND v.record_id = w.id
GROUP BY w.employee_id"""

# ---------------------------------------------------------------- profiles and windows

DAILY_HEADCOUNT_SQL = JUDGED_ROWS_SQL + """
SELECT CAST(start_ts AS DATE) AS day, count(DISTINCT emp) AS employees, count(*) AS shifts, sum(seconds) AS total_seconds
FROM accepted_worktimes GROUP BY ALL"""

HOURS_BY_WEEKDAY_AND_HOUR_SQL = JUDGED_ROWS_SQL + """
SELECT isodow(start_ts)::INT AS weekday, hour(start_ts)::INT AS hour, count(*) AS shifts, sum(seconds) AS total_seconds
FROM accepted_worktimes GROUP BY ALL"""

EMPLOYEE_ACTIVITY_SUMMARY_SQL = JUDGED_ROWS_SQL + """
SELECT e.employee_id, e.full_name, count(w.id) AS shifts, coalesce(sum(w.seconds), 0)::BIGINT AS total_seconds,
       count(w.id) FILTER (WHERE w.seconds > 28800) AS overtime_shifts, min(w.start_ts) AS first_start,
       max(w.stop_ts) AS last_stop
FROM accepted_employees e LEFT JOIN accepted_worktimes w ON w.emp = e.employee_id GROUP BY ALL"""

REPEATED_SHIFT_ENTRIES_SQL = JUDGED_ROWS_SQL + """
SELECT employee_id, start_ts, stop_ts, count(*) AS entries, list_sort(list(id)) AS ids
FROM accepted_worktimes GROUP BY ALL HAVING count(*) > 1"""

SHIFT_LENGTH_OUTLIERS_SQL = JUDGED_ROWS_SQL + """,
stats AS (SELECT emp, count(*) AS n, avg(seconds) AS mean, stddev_pop(seconds) AS sd FROM accepted_worktimes GROUP BY emp)
SELECT w.id, w.employee_id, w.seconds, (w.seconds - s.mean) / s.sd AS z
FROM accepted_worktimes w JOIN stats s USING (emp)
WHERE s.n >= 5 AND s.sd > 0 AND abs(w.seconds - s.mean) > 3 * s.sd"""

GAPS_BETWEEN_SHIFTS_SQL = JUDGED_ROWS_SQL + """
SELECT id, employee_id, lag(id) OVER w AS previous_id,
       epoch(date_trunc('second', start_ts))::BIGINT - lag(epoch(date_trunc('second', stop_ts))::BIGINT) OVER w AS gap_seconds
FROM accepted_worktimes WINDOW w AS (PARTITION BY emp ORDER BY start_ts, stop_ts, id)"""

OVERLAPPING_SHIFTS_SQL = JUDGED_ROWS_SQL + """
SELECT a.id, a.employee_id, count(*) AS overlaps FROM accepted_worktimes a JOIN accepted_worktimes b
ON a.emp = b.emp AND a.id <> b.id AND a.start_ts < b.stop_ts AND b.start_ts < a.stop_ts GROUP BY ALL"""

CONSECUTIVE_WORK_DAYS_SQL = JUDGED_ROWS_SQL + """,
days AS (SELECT DISTINCT emp, CAST(start_ts AS DATE) AS day FROM accepted_worktimes),
islands AS (SELECT emp, day, day - CAST(row_number() OVER (PARTITION BY emp ORDER BY day) AS INT) AS grp FROM days)
SELECT emp AS employee_id, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS days FROM islands GROUP BY emp, grp"""

HOURS_RANK_PER_MONTH_SQL = MONTHLY_HOURS_ALL_MONTHS_SQL.replace(
    "\nSELECT year(w.start_date)", "\n, monthly AS (SELECT year(w.start_date)", 1
) + """)
SELECT year, month, employee_id, hours, rank() OVER (PARTITION BY year, month ORDER BY hours DESC)::INT AS rank FROM monthly"""

TOP_OVERTIME_PER_MONTH_SQL = MONTHLY_OVERTIME_ALL_MONTHS_SQL.replace(
    "\nSELECT year(w.start_date)", "\n, monthly AS (SELECT year(w.start_date)", 1
) + """)
SELECT * FROM (
  SELECT year, month, row_number() OVER (PARTITION BY year, month ORDER BY overtime DESC, employee_id)::INT AS position,
         employee_id, full_name, overtime FROM monthly WHERE overtime > 0) WHERE position <= 10"""

CUMULATIVE_HOURS_YEAR_TO_DATE_SQL = MONTHLY_HOURS_ALL_MONTHS_SQL.replace(
    "\nSELECT year(w.start_date)", "\n, monthly AS (SELECT year(w.start_date)", 1
) + """)
SELECT employee_id, year, month, hours,
       sum(hours) OVER (PARTITION BY employee_id, year ORDER BY month)::DECIMAL(38,6) AS ytd_hours FROM monthly"""

INVALID_NAME_CHARACTERS_SQL = """
WITH chars AS (
  SELECT DISTINCT employee_id, unnest(regexp_extract_all(coalesce(full_name, ''), '([^\\p{L}\\t-\\r\\x{85}\\p{Z}])', 1)) AS c
  FROM temp_employees)
SELECT unicode(c)::INT AS code_point, c AS character, count(*) AS names FROM chars GROUP BY ALL"""

SIMILAR_EMPLOYEE_NAMES_SQL = """
WITH n AS (
  SELECT employee_id, trim(regexp_replace(lower(full_name), '[\\t-\\r\\x{85}\\p{Z}]+', ' ', 'g'), ' ') AS name
  FROM temp_employees WHERE full_name IS NOT NULL)
SELECT name, list_sort(list(employee_id)) AS ids, count(*) AS count FROM n WHERE name <> '' GROUP BY name HAVING count(*) > 1"""

# ---------------------------------------------------------------- delivered lines

_LINES = """
WITH lines AS (
  SELECT '{kind}' AS kind, file_name, line_no, received_at,
         regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '\\r$', '') AS t
  FROM {table} WHERE line_no > 1),
parts AS (SELECT *, string_split(t, ';') AS p FROM lines),
fields AS (
  SELECT kind, file_name, line_no, received_at, len(p) AS n,
         {fields}
  FROM parts),
judged AS (
  SELECT *, CASE WHEN n < {n} THEN 'fields'
                 WHEN NOT ({ids_ok}) THEN 'id'
                 WHEN {too_wide} THEN 'width' END AS reason
  FROM fields)
"""


def _id_ok(c: str) -> str:
    return f"({c} = '' OR (regexp_full_match({c}, '-?[0-9]+') AND try_cast({c} AS INTEGER) IS NOT NULL))"


def _lines_sql(kind: str) -> str:
    if kind == "employee":
        names = ["employee_id", "full_name"]
        fields = "p[1] AS f_employee_id, array_to_string(list_slice(p, 2, len(p)), ';') AS f_full_name"
        ids = ["f_employee_id"]
        table = "employee_lines"
    else:
        names = ["id", "employee_id", "start_date", "start_time", "stop_date", "stop_time"]
        fields = ", ".join(
            [f"p[{i + 1}] AS f_{c}" for i, c in enumerate(names[:-1])]
            + ["array_to_string(list_slice(p, 6, len(p)), ';') AS f_stop_time"]
        )
        ids = ["f_id", "f_employee_id"]
        table = "shift_lines"
    too_wide = " OR ".join(f"coalesce(length(f_{c}) > 255, false)" for c in names)
    return _LINES.format(
        kind=kind, table=table, fields=fields, n=len(names),
        ids_ok=" AND ".join(_id_ok(c) for c in ids), too_wide=too_wide,
    )


def _key(kind: str) -> str:
    c = "f_employee_id" if kind == "employee" else "f_id"
    return f"CASE WHEN {c} = '' THEN 0 ELSE CAST({c} AS BIGINT) END"


MALFORMED_FILE_LINES_SQL = (
    "SELECT * FROM ("
    + _lines_sql("employee")
    + "SELECT kind, file_name, line_no, reason FROM judged WHERE reason IS NOT NULL) UNION ALL SELECT * FROM ("
    + _lines_sql("worktime")
    + "SELECT kind, file_name, line_no, reason FROM judged WHERE reason IS NOT NULL)"
)

DUPLICATE_LOAD_KEYS_SQL = " UNION ALL ".join(
    "SELECT * FROM ("
    + _lines_sql(kind)
    + f"""SELECT kind, {_key(kind)} AS id, count(*) AS occurrences, count(DISTINCT file_name) AS files
          FROM judged WHERE reason IS NULL GROUP BY ALL HAVING count(*) > 1)"""
    for kind in ("employee", "worktime")
)

EMPLOYEE_MASTER_UPSERT_SQL = _lines_sql("employee") + f"""
SELECT {_key('employee')} AS employee_id,
       arg_max(f_full_name, (received_at, file_name, line_no)) AS full_name,
       arg_max(file_name, (received_at, file_name, line_no)) AS file_name,
       arg_max(line_no, (received_at, file_name, line_no)) AS line_no, count(*) AS versions
FROM judged WHERE reason IS NULL GROUP BY 1"""

EMPLOYEE_NAME_HISTORY_SQL = _lines_sql("employee") + f""",
names AS (
  SELECT employee_id, full_name, NULL::TIMESTAMP AS since FROM temp_employees
  UNION ALL
  SELECT {_key('employee')}, arg_max(f_full_name, (file_name, line_no)), received_at FROM judged WHERE reason IS NULL GROUP BY ALL),
numbered AS (SELECT *, row_number() OVER w AS n, lag(full_name) OVER w AS before FROM names
             WINDOW w AS (PARTITION BY employee_id ORDER BY since NULLS FIRST))
SELECT employee_id, (row_number() OVER w)::INT AS version, full_name, since AS valid_from, lead(since) OVER w AS valid_to
FROM numbered WHERE n = 1 OR full_name IS DISTINCT FROM before WINDOW w AS (PARTITION BY employee_id ORDER BY since NULLS FIRST)"""

STREAMING_LINE_DEDUP_SQL = _lines_sql("worktime") + f"""
SELECT {_key('worktime')} AS id, arg_min(file_name, (received_at, file_name, line_no)) AS file_name,
       arg_min(line_no, (received_at, file_name, line_no)) AS line_no, count(*) AS copies
FROM judged WHERE reason IS NULL GROUP BY 1"""


# ---------------------------------------------------------------- pipeline and all-months

VALIDATE_STAGED_DATA_SQL = JUDGED_ROWS_SQL + """
SELECT 'employee' AS entity, employee_id AS record_id, (v1::INT + v2::INT + v3::INT) AS violations,
       NOT (v1 OR v2 OR v3) AS accepted FROM emp_judged
UNION ALL
SELECT 'worktime', id, (v4::INT + v5::INT + v6::INT + v7::INT + v8::INT + v9::INT),
       NOT (v4 OR v5 OR v6 OR v7 OR v8 OR v9) FROM wt_judged"""

PUBLISH_CLEAN_SHIFTS_BY_MONTH_SQL = JUDGED_ROWS_SQL + """
SELECT id, employee_id, start_date, start_time, stop_date, stop_time, start_ts, stop_ts,
       strftime(start_date, '%Y-%m') AS start_month
FROM accepted_worktimes"""

_MONTHLY_FACTS = """,
facts AS (
  SELECT emp, year(start_date)::INT AS y, month(start_date)::INT AS m, sum(seconds) AS s,
         sum(CASE WHEN seconds > 28800 THEN (seconds * 1000000) // 3600 - 8000000 ELSE 0 END) AS ot
  FROM accepted_worktimes GROUP BY ALL)
"""

REQUESTED_REPORTS_BATCH_SQL = JUDGED_ROWS_SQL + _MONTHLY_FACTS + f"""
SELECT c.call_id, c.report, e.employee_id AS ID, e.full_name AS Osoba,
       CASE WHEN c.report = 'hours' THEN {_DEC.format('(f.s * 1000000) // 3600')} ELSE {_DEC.format('f.ot')} END AS value
FROM report_calls c JOIN facts f ON f.y = c.year AND f.m = c.month
JOIN accepted_employees e ON e.employee_id = f.emp
WHERE c.report IN ('hours', 'overtime')
UNION ALL
SELECT c.call_id, c.report, e.employee_id, e.full_name, NULL
FROM report_calls c, accepted_employees e
WHERE c.report = 'absence'
  AND NOT EXISTS (SELECT 1 FROM facts f WHERE f.emp = e.employee_id AND f.y = c.year AND f.m = c.month)"""

MONTH_OVER_MONTH_HOURS_CHANGE_SQL = JUDGED_ROWS_SQL + _MONTHLY_FACTS + f""",
h AS (SELECT emp, y * 12 + m - 1 AS k, {_DEC.format('(s * 1000000) // 3600')} AS hours FROM facts),
keys AS (SELECT emp, k FROM h UNION SELECT emp, k + 1 FROM h)
SELECT keys.emp AS employee_id, (keys.k // 12)::INT AS year, (keys.k % 12 + 1)::INT AS month,
       coalesce(c.hours, 0)::DECIMAL(38,6) AS hours, coalesce(p.hours, 0)::DECIMAL(38,6) AS previous_hours,
       (coalesce(c.hours, 0) - coalesce(p.hours, 0))::DECIMAL(38,6) AS change
FROM keys LEFT JOIN h c ON c.emp = keys.emp AND c.k = keys.k
          LEFT JOIN h p ON p.emp = keys.emp AND p.k = keys.k - 1"""

HOURS_SPLIT_AT_MONTH_BOUNDARIES_SQL = JUDGED_ROWS_SQL + f""",
secs AS (SELECT emp, epoch(date_trunc('second', start_ts))::BIGINT AS a, epoch(date_trunc('second', stop_ts))::BIGINT AS b,
                start_ts, stop_ts FROM accepted_worktimes),
months AS (SELECT emp, a, b, unnest(generate_series(date_trunc('month', start_ts), date_trunc('month', stop_ts),
                                                    INTERVAL 1 MONTH)) AS mo FROM secs WHERE b > a),
pieces AS (SELECT emp, year(mo)::INT AS year, month(mo)::INT AS month,
                  least(b, epoch(mo + INTERVAL 1 MONTH)::BIGINT) - greatest(a, epoch(mo)::BIGINT) AS sec FROM months)
SELECT emp AS employee_id, year, month, sum(sec)::BIGINT AS seconds,
       {_DEC.format('(sum(sec)::BIGINT * 1000000) // 3600')} AS hours
FROM pieces WHERE sec > 0 GROUP BY ALL"""

LATE_ARRIVING_SHIFTS_SQL = _lines_sql("worktime").replace("\nWITH lines AS", "\nWITH lines AS", 1) + f""",
start_parts AS (
  SELECT *, f_start_date || ' ' || f_start_time AS s_txt FROM judged WHERE reason IS NULL),
sp AS (
  SELECT *, regexp_extract(s_txt, {_INSTANT}, {_FIELDS}) AS sp, coalesce(regexp_full_match(s_txt, {_INSTANT}), false) AS s_ok
  FROM start_parts),
sd AS (SELECT *, {_side('s')} FROM sp),
parsed AS (
  SELECT file_name, line_no, {_key('worktime')} AS id, received_at,
         make_timestamp((date_diff('day', DATE '1970-01-01', s_day)::BIGINT * 86400 + TRY_CAST(sp.h AS INT) * 3600
                         + TRY_CAST(sp.mi AS INT) * 60 + TRY_CAST(sp.se AS INT)) * 1000000
                        + TRY_CAST(rpad(substr(sp.fr, 1, 6), 6, '0') AS BIGINT)) AS start_ts
  FROM sd WHERE s_day IS NOT NULL)
SELECT file_name, line_no, id, start_ts, received_at,
       date_diff('day', CAST(start_ts AS DATE), CAST(received_at AS DATE))::INT AS days_late
FROM parsed WHERE date_diff('day', CAST(start_ts AS DATE), CAST(received_at AS DATE)) > 28"""
