"""What the entry-point jobs return, stated as plain SQL.

Each constant is a standalone query over the source tables registered as
views under their own names (``submission``, ``task``, ``step``, ``answer``,
``answer_to_shape``, ``pull_request``, ``backfill_range``).  They are written
for DuckDB and state the result of the job of the same name in
``shapetally.jobs`` with its default parameters: every project, every day for
the range views, and the example day and step for the daily views.  The tests
run both and compare.
"""

from __future__ import annotations

from shapetally.jobs import DEFAULT_DAY, DEFAULT_STEP
from shapetally.schemas import SOURCE_SCHEMAS

_STATES = "('acknowledged', 'approved', 'completed', 'delivered', 'in progress')"
_DAY = "CAST(s.timestamp - INTERVAL 210 MINUTE AS DATE)"

# Submissions counted by the range views: projects in scope on the submission
# and its task, counted state, current round.
_COUNTED = f"""
    SELECT s.id AS submission_id, s.project_id, s.task_id, s.task_string_id,
           s.step_id, s.timestamp, {_DAY} AS reporting_day
    FROM submission s
    WHERE s.project_id IS NOT NULL
      AND EXISTS (SELECT 1 FROM task t
                  WHERE t.id = s.task_id AND t.round = s.round
                    AND t.project_id IS NOT NULL AND t.state IN {_STATES})
"""

# Submissions counted by the daily views: also a step of the example ordinal.
_COUNTED_DAILY = f"""
    {_COUNTED}
      AND {_DAY} = DATE '{DEFAULT_DAY}'
      AND EXISTS (SELECT 1 FROM step p
                  WHERE p.id = s.step_id AND p.project_id IS NOT NULL
                    AND p.ordinal = {DEFAULT_STEP})
"""


# One count per shape key; two different counts for a key fail the query.
_KEY_VALUE = """CASE WHEN MIN(COALESCE(count, 0)) <> MAX(COALESCE(count, 0))
        THEN error('conflicting values for one key') ELSE MIN(COALESCE(count, 0)) END"""


def _joined(counted: str) -> str:
    return f"""
    SELECT c.*, a.answer_id, sh.shape_name, sh.count
    FROM ({counted}) c
    LEFT JOIN answer a
      ON a.submission_id = c.submission_id AND a.submission_date = c.timestamp
     AND a.project_id IS NOT NULL
    LEFT JOIN answer_to_shape sh
      ON sh.answer_id = a.answer_id AND sh.submission_date = c.timestamp
    """


def _report(joined: str, extra: str = "") -> str:
    return f"""
    WITH keyed AS (
        SELECT {extra} project_id, reporting_day, task_string_id, shape_name,
               task_id, submission_id, answer_id, {_KEY_VALUE} AS v
        FROM ({joined}) j
        GROUP BY ALL
    )
    SELECT {extra} CAST(project_id AS VARCHAR) AS project_id,
           reporting_day AS submission_date,
           task_string_id AS task_id,
           shape_name AS shape_type,
           CAST(COUNT(DISTINCT submission_id) AS BIGINT) AS last_submission_count,
           CAST(NULLIF(SUM(v), 0) AS BIGINT) AS last_submission_shape_count
    FROM keyed
    GROUP BY ALL
    """


DAILY_STEP_REPORT_SQL = _report(_joined(_COUNTED_DAILY))

RANGE_REPORT_SQL = _report(_joined(_COUNTED))

# A typed date: four-digit year, one- or two-digit month and day, real.
_DATE_PARTS = r"'^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$'"


def _parse_day(text: str) -> str:
    return f"""CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') AND NOT starts_with({text}, '0000')
        THEN TRY_CAST(printf('%04d-%02d-%02d',
                CAST(regexp_extract({text}, {_DATE_PARTS}, 1) AS INTEGER),
                CAST(regexp_extract({text}, {_DATE_PARTS}, 2) AS INTEGER),
                CAST(regexp_extract({text}, {_DATE_PARTS}, 3) AS INTEGER)) AS DATE)
        END"""


STEP_CALENDAR_SQL = f"""
    WITH parsed AS (
        SELECT range_id, step,
               {_parse_day("trim(start_date)")} AS first_day,
               {_parse_day("trim(end_date)")} AS last_day
        FROM backfill_range
    )
    SELECT range_id, step, CAST(d AS DATE) AS day
    FROM parsed, generate_series(first_day, last_day, INTERVAL 1 DAY) g(d)
    WHERE step IS NOT NULL AND first_day IS NOT NULL AND last_day IS NOT NULL
      AND first_day <= last_day
"""

_BACKFILL_PAIRS = f"SELECT DISTINCT day, step FROM ({STEP_CALENDAR_SQL}) WHERE step IN (1, 2)"


def _step_report(pairs: str, same_group: str = "") -> str:
    counted = f"""
        SELECT c.*, p.ordinal AS step
        FROM ({_COUNTED}) c
        JOIN step p ON p.id = c.step_id AND p.project_id IS NOT NULL
        WHERE EXISTS (SELECT 1 FROM ({pairs}) q
                      WHERE q.day = c.reporting_day AND q.step = p.ordinal {same_group})
    """
    return f"""
    SELECT CAST(step AS INTEGER) AS step, project_id, submission_date, task_id, shape_type,
           last_submission_count, last_submission_shape_count
    FROM ({_report(_joined(counted), "step,")})
    """


BACKFILL_REPORT_SQL = _step_report(_BACKFILL_PAIRS)

_ALL_DAYS = "SELECT DISTINCT CAST(timestamp - INTERVAL 210 MINUTE AS DATE) AS day FROM submission"
_ALL_DAYS_BOTH_STEPS = f"""
    SELECT day, 1 AS step FROM ({_ALL_DAYS})
    UNION ALL
    SELECT day, 2 AS step FROM ({_ALL_DAYS})
"""

STEP_PAIR_REPORT_SQL = f"""
    WITH per_step AS ({_step_report(_ALL_DAYS_BOTH_STEPS)})
    SELECT project_id, submission_date, task_id, shape_type,
           MAX(CASE WHEN step = 1 THEN last_submission_count END) AS step1_submission_count,
           MAX(CASE WHEN step = 1 THEN last_submission_shape_count END) AS step1_shape_count,
           MAX(CASE WHEN step = 2 THEN last_submission_count END) AS step2_submission_count,
           MAX(CASE WHEN step = 2 THEN last_submission_shape_count END) AS step2_shape_count
    FROM per_step
    GROUP BY ALL
"""

BACKFILL_ROW_COUNTS_SQL = f"""
    SELECT CAST(q.step AS INTEGER) AS step, q.day,
           CAST(COUNT(r.step) AS BIGINT) AS row_count
    FROM ({_BACKFILL_PAIRS}) q
    LEFT JOIN ({BACKFILL_REPORT_SQL}) r
      ON r.step = q.step AND r.submission_date = q.day
    GROUP BY q.step, q.day
"""

TOP_REPORT_ROWS_SQL = f"""
    SELECT * FROM (
        SELECT CAST(ROW_NUMBER() OVER (
                   ORDER BY last_submission_count DESC NULLS FIRST,
                            project_id ASC NULLS FIRST, submission_date ASC NULLS FIRST,
                            task_id ASC NULLS FIRST, shape_type ASC NULLS FIRST) AS INTEGER) AS rank,
               *
        FROM ({RANGE_REPORT_SQL})
    ) WHERE rank <= 5000
"""

REPORT_DETAIL_SQL = f"""
    SELECT CAST(project_id AS BIGINT) AS project_id, reporting_day, task_id, task_string_id,
           submission_id, answer_id, shape_name,
           CAST(CASE WHEN MIN(COALESCE(count, 0)) <> MAX(COALESCE(count, 0))
                     THEN error('conflicting values for one key')
                     WHEN COUNT(count) = 0 THEN NULL ELSE MIN(COALESCE(count, 0)) END AS BIGINT)
               AS shape_count
    FROM ({_joined(_COUNTED)})
    GROUP BY ALL
"""

PROJECT_DAY_SUMMARY_SQL = f"""
    WITH keyed AS (
        SELECT j.project_id, j.reporting_day, p.ordinal, j.task_id, j.submission_id,
               j.answer_id, j.shape_name, {_KEY_VALUE} AS v
        FROM ({_joined(_COUNTED)}) j
        LEFT JOIN step p ON p.id = j.step_id
        GROUP BY ALL
    )
    SELECT CAST(project_id AS BIGINT) AS project_id, reporting_day,
           CAST(ordinal AS INTEGER) AS ordinal,
           CAST(COUNT(DISTINCT submission_id) AS BIGINT) AS submissions,
           CAST(COUNT(DISTINCT task_id) AS BIGINT) AS tasks,
           CAST(COALESCE(SUM(v), 0) AS BIGINT) AS shapes
    FROM keyed
    GROUP BY ALL
"""

SHAPE_TYPE_DAILY_TOTALS_SQL = f"""
    WITH keyed AS (
        SELECT project_id, reporting_day, shape_name, task_id, submission_id, answer_id,
               {_KEY_VALUE} AS v
        FROM ({_joined(_COUNTED)})
        GROUP BY ALL
    )
    SELECT CAST(project_id AS BIGINT) AS project_id, reporting_day, shape_name AS shape_type,
           CAST(COUNT(DISTINCT submission_id) AS BIGINT) AS submissions,
           CAST(NULLIF(SUM(v), 0) AS BIGINT) AS shapes
    FROM keyed
    GROUP BY ALL
"""


def _signed_half(hex16: str) -> str:
    unsigned = f"CAST(('0x' || {hex16}) AS UBIGINT)"
    return (
        f"CAST(CAST({unsigned} AS HUGEINT) - CASE WHEN {unsigned} >= 9223372036854775808 "
        f"THEN CAST(18446744073709551616 AS HUGEINT) ELSE 0 END AS BIGINT)"
    )


SHAPE_KEY_FINGERPRINT_SQL = f"""
    WITH keys AS (
        SELECT DISTINCT task_id, submission_id, answer_id, shape_name
        FROM ({_joined(_COUNTED_DAILY)})
    ), texts AS (
        SELECT *, concat_ws('', CAST(task_id AS VARCHAR), CAST(submission_id AS VARCHAR),
                            CAST(answer_id AS VARCHAR), shape_name) AS key_text
        FROM keys
    )
    SELECT task_id, submission_id, answer_id, shape_name, key_text,
           {_signed_half("substr(md5(key_text), 1, 16)")} AS hash_hi,
           {_signed_half("substr(md5(key_text), 17, 16)")} AS hash_lo
    FROM texts
"""

FIXED_POINT_SHAPE_TOTAL_SQL = """
    WITH triples AS (
        SELECT DISTINCT answer_id, submission_date, shape_name,
               COALESCE(CAST(count AS DOUBLE) / 8.0, 0.0) AS v
        FROM answer_to_shape
    )
    SELECT answer_id, CAST(SUM(CAST(FLOOR(v * 1000000) AS BIGINT)) AS DOUBLE) / 1000000.0 AS shape_total
    FROM triples
    GROUP BY answer_id
"""

ANSWER_TIMESTAMP_MISMATCH_AUDIT_SQL = """
    SELECT DISTINCT a.answer_id, a.submission_id, a.submission_date AS answer_time,
           s.timestamp AS submission_time,
           epoch_us(a.submission_date) - epoch_us(s.timestamp) AS difference_us
    FROM answer a
    JOIN submission s ON s.id = a.submission_id
    WHERE a.submission_date IS DISTINCT FROM s.timestamp
"""

SHAPE_TIMESTAMP_MISMATCH_AUDIT_SQL = """
    SELECT DISTINCT sh.answer_id, sh.shape_name, sh.submission_date AS shape_time,
           a.submission_date AS answer_time,
           epoch_us(sh.submission_date) - epoch_us(a.submission_date) AS difference_us
    FROM answer_to_shape sh
    JOIN answer a ON a.answer_id = sh.answer_id
    WHERE sh.submission_date IS NULL OR sh.submission_date IS DISTINCT FROM a.submission_date
"""


def _orphans(name: str, table: str, column: str, target: str, key: str) -> str:
    return f"""
    SELECT '{name}' AS reference,
           CAST(COUNT(*) AS BIGINT) AS referencing_rows,
           CAST(COUNT(*) FILTER (WHERE NOT EXISTS
               (SELECT 1 FROM {target} t WHERE t.{key} = r.{column})) AS BIGINT) AS orphan_rows,
           CAST(COUNT(DISTINCT r.{column}) FILTER (WHERE NOT EXISTS
               (SELECT 1 FROM {target} t WHERE t.{key} = r.{column})) AS BIGINT) AS orphan_values
    FROM {table} r
    WHERE r.{column} IS NOT NULL
    """


ORPHAN_REFERENCE_AUDIT_SQL = " UNION ALL ".join(
    [
        _orphans("submission.task_id", "submission", "task_id", "task", "id"),
        _orphans("submission.step_id", "submission", "step_id", "step", "id"),
        _orphans("answer.submission_id", "answer", "submission_id", "submission", "id"),
        _orphans("answer_to_shape.answer_id", "answer_to_shape", "answer_id", "answer", "answer_id"),
    ]
)

SHAPE_COUNT_CONFLICTS_SQL = """
    SELECT answer_id, submission_date, shape_name,
           CAST(COUNT(DISTINCT COALESCE(count, 0)) AS BIGINT) AS distinct_counts,
           CAST(MIN(COALESCE(count, 0)) AS BIGINT) AS min_count,
           CAST(MAX(COALESCE(count, 0)) AS BIGINT) AS max_count
    FROM answer_to_shape
    GROUP BY ALL
    HAVING COUNT(DISTINCT COALESCE(count, 0)) >= 2
"""


def _repeats(table: str) -> str:
    return f"""
    SELECT '{table}' AS table_name,
           CAST((SELECT COUNT(*) FROM {table}) AS BIGINT) AS total_rows,
           CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {table})) AS BIGINT) AS distinct_rows,
           CAST((SELECT COUNT(*) FROM {table}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {table}))
                AS BIGINT) AS repeated_rows
    """


REPEATED_ROW_COUNTS_SQL = " UNION ALL ".join(
    _repeats(t) for t in ("submission", "task", "step", "answer", "answer_to_shape")
)

PROJECT_MISMATCH_AUDIT_SQL = """
    SELECT s.id AS submission_id, s.project_id, t.project_id AS task_project_id,
           p.project_id AS step_project_id
    FROM submission s
    LEFT JOIN task t ON t.id = s.task_id
    LEFT JOIN step p ON p.id = s.step_id
    WHERE COALESCE(s.project_id <> t.project_id, FALSE)
       OR COALESCE(s.project_id <> p.project_id, FALSE)
"""

SHARED_TASK_REFERENCE_AUDIT_SQL = """
    SELECT task_string_id, CAST(COUNT(DISTINCT task_id) AS BIGINT) AS tasks,
           CAST(COUNT(*) AS BIGINT) AS submissions,
           MIN(timestamp) AS first_time, MAX(timestamp) AS last_time
    FROM submission
    WHERE task_string_id IS NOT NULL AND task_id IS NOT NULL
    GROUP BY task_string_id
    HAVING COUNT(DISTINCT task_id) > 1
"""

TASK_ROUND_PROGRESS_SQL = """
    SELECT s.task_id, s.round,
           CAST(COUNT(DISTINCT s.id) AS BIGINT) AS submissions,
           MIN(s.timestamp) AS first_time, MAX(s.timestamp) AS last_time,
           EXISTS (SELECT 1 FROM task t WHERE t.id = s.task_id AND t.round = s.round) AS is_current
    FROM submission s
    WHERE s.task_id IS NOT NULL AND s.round IS NOT NULL
    GROUP BY s.task_id, s.round
"""

TASKS_WITHOUT_CURRENT_SUBMISSION_SQL = f"""
    SELECT t.id AS task_id, t.project_id, t.round, t.state
    FROM task t
    WHERE t.state IN {_STATES} AND t.round IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM submission s WHERE s.task_id = t.id AND s.round = t.round)
"""

STEP_HANDOFF_LAG_SQL = """
    WITH firsts AS (
        SELECT s.task_id, s.round,
               MIN(s.timestamp) FILTER (WHERE p.ordinal = 1) AS first_step1,
               MIN(s.timestamp) FILTER (WHERE p.ordinal = 2) AS first_step2
        FROM submission s JOIN step p ON p.id = s.step_id
        WHERE s.task_id IS NOT NULL AND s.round IS NOT NULL
        GROUP BY s.task_id, s.round
    )
    SELECT task_id, round, first_step1, first_step2,
           epoch_us(first_step2) - epoch_us(first_step1) AS lag_us
    FROM firsts
    WHERE first_step1 IS NOT NULL AND first_step2 IS NOT NULL
"""

_VALIDATED = f"""
    SELECT message_id, publish_time,
           CASE
             WHEN attributes IS NULL OR (attributes._date IS NULL AND attributes.step IS NULL)
               THEN 'no_attributes'
             WHEN attributes._date IS NULL OR attributes.step IS NULL THEN 'missing_attribute'
             WHEN attributes.step NOT IN ('1', '2') THEN 'invalid_step'
             WHEN ({_parse_day("attributes._date")}) IS NULL THEN 'invalid_date'
           END AS reason,
           {_parse_day("attributes._date")} AS parsed_day,
           attributes.step AS step_text
    FROM pull_request
"""

REQUEST_VALIDATION_SQL = f"""
    SELECT DISTINCT message_id, publish_time,
           CASE WHEN reason IS NULL THEN parsed_day END AS request_day,
           CASE WHEN reason IS NULL THEN CAST(step_text AS INTEGER) END AS step,
           reason
    FROM ({_VALIDATED})
"""

REQUEST_QUEUE_STATE_SQL = f"""
    SELECT parsed_day AS request_day, CAST(step_text AS INTEGER) AS step,
           CAST(COUNT(DISTINCT message_id) AS BIGINT) AS messages,
           CAST(COUNT(*) AS BIGINT) AS deliveries,
           MIN(publish_time) AS first_publish, MAX(publish_time) AS last_publish
    FROM ({_VALIDATED})
    WHERE reason IS NULL
    GROUP BY ALL
"""

REQUEST_LATENESS_SQL = f"""
    SELECT DISTINCT message_id, parsed_day AS request_day, CAST(step_text AS INTEGER) AS step,
           publish_time, CAST(CAST(publish_time AS DATE) - parsed_day AS INTEGER) AS days_late
    FROM ({_VALIDATED})
    WHERE reason IS NULL
"""

REQUEST_STREAM_PULL_SQL = _step_report(
    f"SELECT DISTINCT parsed_day AS day, CAST(step_text AS INTEGER) AS step "
    f"FROM ({_VALIDATED}) WHERE reason IS NULL"
)

BACKFILL_REQUESTS_PUBLISH_SQL = f"""
    SELECT strftime(day, '%Y-%m-%d') AS _date, CAST(step AS VARCHAR) AS step
    FROM ({STEP_CALENDAR_SQL})
"""

_DECLARED = ", ".join(
    f"('{table}', '{field.name}', '{field.dataType.simpleString().upper()}')"
    for table, schema in SOURCE_SCHEMAS.items()
    for field in schema.fields
)

# DuckDB names its types differently; a zone-free Parquet timestamp is its
# TIMESTAMP, a zoned one TIMESTAMP WITH TIME ZONE.
SOURCE_SCHEMA_CHECK_SQL = f"""
    WITH declared(table_name, column_name, declared_type) AS (VALUES {_DECLARED}),
    found AS (
        SELECT table_name, column_name,
               CASE data_type
                 WHEN 'INTEGER' THEN 'INT'
                 WHEN 'VARCHAR' THEN 'STRING'
                 WHEN 'TIMESTAMP' THEN 'TIMESTAMP_NTZ'
                 WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'TIMESTAMP'
                 ELSE data_type
               END AS found_type
        FROM information_schema.columns
    )
    SELECT d.table_name, d.column_name, d.declared_type, f.found_type,
           CASE WHEN f.found_type IS NULL THEN 'missing'
                WHEN f.found_type = d.declared_type THEN 'ok'
                ELSE 'mismatch' END AS status
    FROM declared d
    LEFT JOIN found f ON f.table_name = d.table_name AND f.column_name = d.column_name
"""

SUBMISSION_STREAM_INTAKE_SQL = """
    SELECT DISTINCT id, project_id, task_id, task_string_id, step_id, round, timestamp,
           CAST(timestamp - INTERVAL 210 MINUTE AS DATE) AS reporting_day
    FROM submission
"""

LIVE_SUBMISSION_TOTALS_SQL = """
    WITH keys AS (
        SELECT answer_id, submission_date, shape_name, MIN(COALESCE(count, 0)) AS low, MAX(COALESCE(count, 0)) AS high
        FROM answer_to_shape GROUP BY ALL
    ), held AS (
        SELECT s.id, a.answer_id, k.low, k.high
        FROM (SELECT DISTINCT id, timestamp FROM submission) s
        JOIN (SELECT DISTINCT answer_id, submission_id, submission_date FROM answer) a
          ON a.submission_id = s.id AND a.submission_date = s.timestamp
        LEFT JOIN keys k ON k.answer_id = a.answer_id AND k.submission_date = a.submission_date
    ), totals AS (
        SELECT id, COUNT(DISTINCT answer_id) AS answers,
               CASE WHEN COUNT(*) FILTER (low <> high) = 0 THEN COALESCE(SUM(low), 0) END AS shapes
        FROM held GROUP BY id
    )
    SELECT DISTINCT s.id AS submission_id, s.project_id, CAST(s.timestamp - INTERVAL 210 MINUTE AS DATE) AS reporting_day,
           COALESCE(t.answers, 0) AS answers, CAST(CASE WHEN t.id IS NULL THEN 0 ELSE t.shapes END AS BIGINT) AS shapes
    FROM submission s LEFT JOIN totals t ON t.id = s.id
"""

DASHBOARD_REFRESH_SQL = f"""
    SELECT 'range_report' AS view, CAST(COUNT(*) AS BIGINT) AS rows FROM ({RANGE_REPORT_SQL})
    UNION ALL
    SELECT 'shape_type_daily_totals', CAST(COUNT(*) AS BIGINT) FROM ({SHAPE_TYPE_DAILY_TOTALS_SQL})
    UNION ALL
    SELECT 'project_day_summary', CAST(COUNT(*) AS BIGINT) FROM ({PROJECT_DAY_SUMMARY_SQL})
"""

# The latest load of each stored day, in UTC (Nairobi is three hours ahead all year).
_LOADS = """
    SELECT step, submission_date AS day, MAX(ingestion_timestamp) AS stamp,
           MAX(ingestion_timestamp) - INTERVAL 3 HOUR AS loaded
    FROM stored_step_report GROUP BY ALL
"""

_STALE_GROUPS = f"""
    SELECT DISTINCT l.step, l.day, s.project_id, s.task_string_id
    FROM submission s
    JOIN step p ON p.id = s.step_id
    JOIN ({_LOADS}) l ON l.step = p.ordinal AND l.day = {_DAY}
    JOIN task t ON t.id = s.task_id
    WHERE s.project_id IS NOT NULL
      AND (t.last_update_timestamp IS NULL OR t.last_update_timestamp > l.loaded)
"""

_SAME_GROUP = "AND q.project_id = c.project_id AND q.task_string_id IS NOT DISTINCT FROM c.task_string_id"

CHANGED_TASK_REFRESH_SQL = f"""
    WITH stale AS MATERIALIZED ({_STALE_GROUPS})
    SELECT *, TRUE AS refreshed FROM ({_step_report("SELECT * FROM stale", _SAME_GROUP)})
    UNION ALL
    SELECT DISTINCT r.step, r.project_id, r.submission_date, r.task_id, r.shape_type,
           r.last_submission_count, r.last_submission_shape_count, FALSE
    FROM stored_step_report r
    JOIN ({_LOADS}) l ON l.step = r.step AND l.day = r.submission_date AND l.stamp = r.ingestion_timestamp
    WHERE NOT EXISTS (SELECT 1 FROM stale q
                      WHERE q.step = r.step AND q.day = r.submission_date
                        AND CAST(q.project_id AS VARCHAR) = r.project_id
                        AND q.task_string_id IS NOT DISTINCT FROM r.task_id)
"""

_REQUESTED = f"SELECT request_day AS day, step, last_publish FROM ({REQUEST_QUEUE_STATE_SQL})"

REQUEST_OUTCOME_AUDIT_SQL = f"""
    WITH keys AS (
        SELECT p.ordinal AS step, j.reporting_day AS day,
               COUNT(DISTINCT (j.project_id, j.task_string_id, j.shape_name)) AS report_rows
        FROM ({_joined(_COUNTED)}) j
        JOIN step p ON p.id = j.step_id AND p.project_id IS NOT NULL
        GROUP BY ALL
    )
    SELECT q.day AS request_day, CAST(q.step AS INTEGER) AS step, q.last_publish, l.loaded AS last_load,
           CAST(COALESCE(k.report_rows, 0) AS BIGINT) AS report_rows,
           CASE WHEN l.loaded >= q.last_publish THEN 'loaded' WHEN l.loaded IS NOT NULL THEN 'outdated'
                WHEN k.report_rows > 0 THEN 'lost' ELSE 'empty' END AS status
    FROM ({_REQUESTED}) q
    LEFT JOIN ({_LOADS}) l ON l.day = q.day AND l.step = q.step
    LEFT JOIN keys k ON k.day = q.day AND k.step = q.step
"""

REPORT_RECONCILIATION_SQL = f"""
    SELECT s.project_id, {_DAY} AS reporting_day,
           CASE WHEN t.id IS NULL THEN 'no_task'
                WHEN t.project_id IS NULL THEN 'task_out_of_scope'
                WHEN t.state IS NULL OR t.state NOT IN {_STATES} THEN 'state_not_counted'
                WHEN s.round IS NULL OR t.round IS NULL OR s.round <> t.round THEN 'other_round'
                WHEN p.id IS NULL THEN 'no_step'
                WHEN p.project_id IS NULL THEN 'step_out_of_scope'
                WHEN p.ordinal IS NULL OR p.ordinal NOT IN (1, 2) THEN 'other_step'
                ELSE 'step_' || p.ordinal END AS outcome,
           COUNT(*) AS submissions
    FROM submission s
    LEFT JOIN task t ON t.id = s.task_id
    LEFT JOIN step p ON p.id = s.step_id
    WHERE s.project_id IS NOT NULL
    GROUP BY ALL
"""

REPORT_VERSION_HISTORY_SQL = """
    WITH loads AS (
        SELECT step, submission_date, ingestion_timestamp,
               ROW_NUMBER() OVER w AS n, LEAD(ingestion_timestamp) OVER w AS following
        FROM (SELECT DISTINCT step, submission_date, ingestion_timestamp FROM stored_step_report)
        WINDOW w AS (PARTITION BY step, submission_date ORDER BY ingestion_timestamp)
    ), held AS (
        SELECT DISTINCT r.*, l.n, l.following
        FROM stored_step_report r JOIN loads l USING (step, submission_date, ingestion_timestamp)
    ), marked AS (
        SELECT *, LAG(n) OVER same AS n_before, LEAD(n) OVER same AS n_after
        FROM held
        WINDOW same AS (PARTITION BY step, project_id, submission_date, task_id, shape_type,
                        last_submission_count, last_submission_shape_count ORDER BY n)
    )
    SELECT a.step, a.project_id, a.submission_date, a.task_id, a.shape_type, a.last_submission_count,
           a.last_submission_shape_count, a.ingestion_timestamp AS valid_from,
           (SELECT ARG_MIN(z.following, z.n) FROM marked z
            WHERE z.step = a.step AND z.submission_date = a.submission_date
              AND z.project_id = a.project_id
              AND z.task_id IS NOT DISTINCT FROM a.task_id AND z.shape_type IS NOT DISTINCT FROM a.shape_type
              AND z.last_submission_count IS NOT DISTINCT FROM a.last_submission_count
              AND z.last_submission_shape_count IS NOT DISTINCT FROM a.last_submission_shape_count
              AND z.n >= a.n AND (z.n_after IS NULL OR z.n_after > z.n + 1) AND z.following IS NOT NULL) AS valid_to
    FROM marked a WHERE n_before IS NULL OR n_before < n - 1
"""

_REVIEWABLE = f"""
    SELECT s.id, s.task_id, s.timestamp, t.project_id, {_DAY} AS day, p.ordinal
    FROM submission s
    JOIN task t ON t.id = s.task_id AND t.project_id IS NOT NULL AND t.state IN {_STATES}
    JOIN step p ON p.id = s.step_id AND p.project_id IS NOT NULL AND p.ordinal IN (1, 2)
    WHERE s.project_id IS NOT NULL
"""

REVIEW_BACKLOG_SQL = f"""
    WITH taken AS ({_REVIEWABLE}),
    days AS (SELECT CAST(d AS DATE) AS day FROM (SELECT MIN(day) AS a, MAX(day) AS b FROM taken), generate_series(a, b, INTERVAL 1 DAY) g(d)),
    last_of_day AS (SELECT task_id, project_id, day, ARG_MAX(ordinal, (timestamp, id)) AS ordinal FROM taken GROUP BY ALL),
    spans AS (SELECT *, LEAD(day) OVER (PARTITION BY task_id ORDER BY day) AS until FROM last_of_day),
    waits AS (
        SELECT d.day, s.project_id, s.task_id FROM days d
        JOIN spans s ON s.day <= d.day AND (s.until IS NULL OR d.day < s.until) AND s.ordinal = 1
    ),
    grid AS (SELECT project_id, day FROM (SELECT DISTINCT project_id FROM task WHERE project_id IS NOT NULL), days)
    SELECT g.project_id, g.day AS reporting_day,
           (SELECT COUNT(*) FROM waits w WHERE w.day = g.day AND w.project_id = g.project_id) AS waiting,
           (SELECT COUNT(*) FROM waits w LEFT JOIN waits b ON b.task_id = w.task_id AND b.day = w.day - 1
            WHERE w.day = g.day AND w.project_id = g.project_id AND b.task_id IS NULL) AS entered,
           (SELECT COUNT(*) FROM waits b LEFT JOIN waits w ON b.task_id = w.task_id AND b.day = w.day - 1
            WHERE b.day = g.day - 1 AND b.project_id = g.project_id AND w.task_id IS NULL) AS cleared
    FROM grid g
"""

REVIEW_CREDIT_SQL = f"""
    WITH counted AS (
        SELECT c.*, p.ordinal FROM ({_COUNTED}) c
        JOIN step p ON p.id = c.step_id AND p.project_id IS NOT NULL AND p.ordinal IN (1, 2)
    ), pairs AS (
        SELECT r.submission_id AS review_id, ARG_MAX(w.submission_id, (w.timestamp, w.submission_id)) AS reviewed_id
        FROM counted r LEFT JOIN counted w ON w.task_id = r.task_id AND w.ordinal = 1 AND w.timestamp <= r.timestamp
        WHERE r.ordinal = 2 GROUP BY ALL
    ), keyed AS (
        SELECT submission_id, answer_id, shape_name, MIN(COALESCE(count, 0)) AS v, MAX(COALESCE(count, 0)) AS most
        FROM ({_joined("SELECT * FROM counted")}) GROUP BY ALL
    ), totals AS (SELECT submission_id, shape_name, SUM(v) AS total, BOOL_OR(v <> most) AS unclear FROM keyed GROUP BY ALL),
    changes AS (
        SELECT q.review_id, t.shape_name, SUM(CASE WHEN t.submission_id = q.review_id THEN total ELSE -total END) AS change,
               BOOL_OR(unclear) AS unclear
        FROM pairs q JOIN totals t ON t.submission_id IN (q.review_id, q.reviewed_id)
        WHERE q.reviewed_id IS NOT NULL GROUP BY ALL
    )
    SELECT q.review_id, q.reviewed_id, w.project_id, w.reporting_day,
           CAST(CASE WHEN NOT BOOL_OR(unclear) THEN SUM(GREATEST(change, 0)) END AS BIGINT) AS shapes_added,
           CAST(CASE WHEN NOT BOOL_OR(unclear) THEN SUM(GREATEST(-change, 0)) END AS BIGINT) AS shapes_removed
    FROM pairs q LEFT JOIN counted w ON w.submission_id = q.reviewed_id LEFT JOIN changes c USING (review_id)
    GROUP BY ALL
"""

# Job name -> the SQL stating its result.
BY_JOB: dict[str, str] = {
    "daily_step_report": DAILY_STEP_REPORT_SQL,
    "range_report": RANGE_REPORT_SQL,
    "step_calendar": STEP_CALENDAR_SQL,
    "backfill_report": BACKFILL_REPORT_SQL,
    "backfill_row_counts": BACKFILL_ROW_COUNTS_SQL,
    "step_pair_report": STEP_PAIR_REPORT_SQL,
    "dashboard_refresh": DASHBOARD_REFRESH_SQL,
    "top_report_rows": TOP_REPORT_ROWS_SQL,
    "report_detail": REPORT_DETAIL_SQL,
    "project_day_summary": PROJECT_DAY_SUMMARY_SQL,
    "shape_type_daily_totals": SHAPE_TYPE_DAILY_TOTALS_SQL,
    "shape_key_fingerprint": SHAPE_KEY_FINGERPRINT_SQL,
    "fixed_point_shape_total": FIXED_POINT_SHAPE_TOTAL_SQL,
    "answer_timestamp_mismatch_audit": ANSWER_TIMESTAMP_MISMATCH_AUDIT_SQL,
    "shape_timestamp_mismatch_audit": SHAPE_TIMESTAMP_MISMATCH_AUDIT_SQL,
    "orphan_reference_audit": ORPHAN_REFERENCE_AUDIT_SQL,
    "shape_count_conflicts": SHAPE_COUNT_CONFLICTS_SQL,
    "repeated_row_counts": REPEATED_ROW_COUNTS_SQL,
    "project_mismatch_audit": PROJECT_MISMATCH_AUDIT_SQL,
    "shared_task_reference_audit": SHARED_TASK_REFERENCE_AUDIT_SQL,
    "task_round_progress": TASK_ROUND_PROGRESS_SQL,
    "tasks_without_current_submission": TASKS_WITHOUT_CURRENT_SUBMISSION_SQL,
    "step_handoff_lag": STEP_HANDOFF_LAG_SQL,
    "request_validation": REQUEST_VALIDATION_SQL,
    "request_queue_state": REQUEST_QUEUE_STATE_SQL,
    "request_stream_pull": REQUEST_STREAM_PULL_SQL,
    "request_lateness": REQUEST_LATENESS_SQL,
    "backfill_requests_publish": BACKFILL_REQUESTS_PUBLISH_SQL,
    "submission_stream_intake": SUBMISSION_STREAM_INTAKE_SQL,
    "live_submission_totals": LIVE_SUBMISSION_TOTALS_SQL,
    "source_schema_check": SOURCE_SCHEMA_CHECK_SQL,
    "changed_task_refresh": CHANGED_TASK_REFRESH_SQL,
    "request_outcome_audit": REQUEST_OUTCOME_AUDIT_SQL,
    "report_reconciliation": REPORT_RECONCILIATION_SQL,
    "report_version_history": REPORT_VERSION_HISTORY_SQL,
    "review_backlog": REVIEW_BACKLOG_SQL,
    "review_credit": REVIEW_CREDIT_SQL,
}
