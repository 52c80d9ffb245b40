"""The reconciliation queries in DuckDB SQL."""

from crewbrief.queries.payloads_sql import NOW, RESULT_REPLIES

_GRADE = """CASE WHEN sdo_content_designer = 1 AND percentage < 90 THEN 0
    WHEN sdo_content_designer = 2 AND percentage <> 100 THEN 0 ELSE 1 END"""

DECISIONS = f"""{RESULT_REPLIES},
current_replies AS (
    SELECT * FROM result_replies
    QUALIFY row_number() OVER (PARTITION BY sdo_mmember_id ORDER BY fetched_at DESC, seq DESC) = 1
),
pending AS (
    SELECT a.*, sdo_content_designer, coalesce(outcome, 'none') AS reply_state, status, points, percentage, duration,
           started, ended, coalesce(sdo_status_id, 4) AS old_status,
           CASE WHEN outcome = 'result'
                THEN date_sub('second', coalesce(started, sdo_time_begin_server, {NOW}), {NOW}) END AS elapsed_seconds,
           work_date < {NOW}::DATE OR coalesce(elapsed_seconds > 1200, false) AS expired
    FROM assignments a JOIN job_types USING (jp_id) LEFT JOIN current_replies USING (sdo_mmember_id)
    WHERE a.sdo_mmember_id IS NOT NULL AND sdo_evaluation IS NULL
),
ruled AS (
    SELECT *, CASE WHEN reply_state = 'failed_call' THEN 0
                   WHEN status = 1 AND old_status <> 1
                       THEN CASE WHEN sdo_content_designer IN (1, 2) THEN sdo_content_designer ELSE 3 END
                   WHEN reply_state = 'result' THEN CASE WHEN expired THEN 4 WHEN status = 0 THEN 5 ELSE 6 END
                   WHEN work_date < {NOW}::DATE THEN 7 ELSE 8 END AS rule_no
    FROM pending
),
decisions AS (
    SELECT *, CASE WHEN rule_no IN (1, 2, 3) THEN {_GRADE} WHEN rule_no IN (4, 5, 7) THEN 0 WHEN rule_no = 6 THEN status
                   ELSE old_status END AS new_status,
           new_status <> old_status AND rule_no IN (1, 2, 3, 4, 7) AS closes,
           new_status <> old_status AND rule_no IN (1, 2, 3, 4, 5, 7) AS reports
    FROM ruled
)"""

OPEN_WITH_RESULTS = f"""
WITH {DECISIONS}
SELECT jp_instructions_id, sdo_mmember_id, reply_state, status, points, percentage, duration, started, ended
FROM pending"""

PENDING_ASSIGNMENTS = f"""
WITH {DECISIONS}
SELECT jp_instructions_id, sdo_mmember_id, work_date, sdo_content_designer, reply_state, status, percentage,
       elapsed_seconds, expired
FROM pending"""

EXPIRED_ASSIGNMENTS = f"""
WITH {DECISIONS}
SELECT jp_instructions_id, work_date, elapsed_seconds,
       CASE WHEN work_date < {NOW}::DATE THEN 'day' ELSE 'time_limit' END AS cause
FROM pending WHERE expired"""

TRANSITIONS = f"""
WITH {DECISIONS}
SELECT jp_instructions_id, old_status, rule_no, new_status, closes, reports FROM decisions"""

GRADED_PASSES = f"""
WITH {RESULT_REPLIES},
passes AS (
    SELECT sdo_mmember_id, first(percentage ORDER BY fetched_at, seq) AS percentage
    FROM result_replies WHERE status = 1 GROUP BY ALL
)
SELECT jp_instructions_id, sdo_content_designer, percentage, {_GRADE} AS graded_status,
       CASE WHEN sdo_evaluation IS NOT NULL THEN sdo_status_id IS NOT DISTINCT FROM graded_status END AS agrees
FROM assignments JOIN job_types USING (jp_id) JOIN passes USING (sdo_mmember_id)"""

CHANGED_ASSIGNMENTS = f"""
WITH {DECISIONS}
SELECT jp_instructions_id, jp_id, personal_id, sdo_mmember_id, work_date,
       if(closes, new_status, sdo_status_id) AS sdo_status_id,
       if(closes, coalesce(percentage, 0), sdo_evaluation) AS sdo_evaluation,
       if(closes, coalesce(points, 0), sdo_points) AS sdo_points,
       if(closes, coalesce(duration, 0), sdo_duration) AS sdo_duration,
       sdo_time_begin,
       coalesce(sdo_time_begin_server, CASE WHEN status <> 4 THEN {NOW} END) AS sdo_time_begin_server,
       if(closes, ended, sdo_time_end) AS sdo_time_end
FROM decisions
EXCEPT SELECT * FROM assignments"""

_RECONCILED = f"""
changed AS ({CHANGED_ASSIGNMENTS}),
reconciled AS (
    SELECT *, true AS is_changed FROM changed
    UNION ALL SELECT *, false FROM assignments ANTI JOIN changed USING (jp_instructions_id)
)"""

RECONCILED_ASSIGNMENTS = f"""
WITH {_RECONCILED}
SELECT jp_instructions_id, sdo_status_id, sdo_evaluation, sdo_points, sdo_duration, sdo_time_begin_server, sdo_time_end
FROM reconciled"""

CHANGES_BY_WORK_DATE = f"""
WITH {_RECONCILED}
SELECT r.work_date, count(*) AS n_rows,
       count(a.sdo_evaluation) AS closed_before, count(r.sdo_evaluation) AS closed_after,
       count(*) FILTER (is_changed) AS changed, bool_or(is_changed) AS rewritten
FROM reconciled r JOIN assignments a USING (jp_instructions_id) GROUP BY r.work_date"""
