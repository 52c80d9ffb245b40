"""DuckDB SQL equivalents of the exact (non-approximate) reports."""

from crewbrief.queries.master_data_sql import HIERARCHY_PAIRS
from crewbrief.queries.payloads_sql import FAILED, PASSED, RESULT_REPLIES

COMPLIANCE = f"""
SELECT CASE grouping(dor_kod, pred_id) WHEN 0 THEN 'enterprise' WHEN 1 THEN 'road' ELSE 'network' END AS level,
       work_date, dor_kod, pred_id, count(*) AS n_assignments,
       count(*) FILTER ({PASSED}) AS n_passed, count(*) FILTER ({FAILED}) AS n_failed,
       count(*) FILTER (sdo_evaluation IS NULL AND sdo_mmember_id IS NOT NULL) AS n_waiting,
       count(*) FILTER (sdo_evaluation IS NULL AND sdo_mmember_id IS NULL) AS n_unbriefed,
       n_passed / nullif(n_passed + n_failed, 0) AS pass_rate
FROM assignments LEFT JOIN persons USING (personal_id) LEFT JOIN enterprises USING (pred_id)
GROUP BY work_date, ROLLUP (dor_kod, pred_id)"""

CREW_CLEARANCE = f"""
WITH requirements AS (
    SELECT pred_id, podr_id, personal_id, jp_id, work_date, bool_or({PASSED}) AS met
    FROM assignments JOIN persons USING (personal_id) JOIN job_types USING (jp_id)
    WHERE sdo_content_id <> 0 GROUP BY ALL
)
SELECT pred_id, podr_id, work_date, count(DISTINCT personal_id) AS n_people, count(*) AS n_required,
       count(*) FILTER (met) AS n_met, count(DISTINCT personal_id) FILTER (NOT met) AS n_blocked,
       bool_and(met) AS cleared
FROM requirements GROUP BY pred_id, podr_id, work_date"""

FAILURE_RUNS = f"""
WITH days AS (
    SELECT personal_id, work_date, count(*) FILTER ({FAILED}) AS failed
    FROM assignments WHERE sdo_evaluation IS NOT NULL GROUP BY ALL
),
islands AS (
    SELECT *, work_date = max(work_date) OVER (PARTITION BY personal_id) AS is_latest,
           row_number() OVER (PARTITION BY personal_id ORDER BY work_date)
         - row_number() OVER (PARTITION BY personal_id, failed > 0 ORDER BY work_date) AS island
    FROM days
)
SELECT personal_id, min(work_date) AS first_date, max(work_date) AS last_date, count(*) AS n_days,
       sum(failed)::BIGINT AS n_failed, bool_or(is_latest) AS ongoing
FROM islands WHERE failed > 0 GROUP BY personal_id, island HAVING n_days >= 3"""

RETAKES = f"""
WITH {RESULT_REPLIES},
tries AS (
    SELECT * FROM result_replies WHERE sdo_mmember_id IS NOT NULL AND status IN (0, 1) AND ended IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sdo_mmember_id, ended ORDER BY fetched_at, seq) = 1
)
SELECT sdo_mmember_id, count(*) AS attempts, count(*) FILTER (status = 0) AS failed_attempts,
       max(percentage) AS best_percentage, min(ended) FILTER (status = 1) AS first_pass_at,
       min(ended) IS DISTINCT FROM first_pass_at AND first_pass_at IS NOT NULL AS passed_on_retake
FROM tries GROUP BY sdo_mmember_id"""

HIERARCHY_TOTALS = f"""
WITH units(top_id, pred_id) AS (
    SELECT pred_id, pred_id FROM enterprises
    UNION SELECT ancestor_id, descendant_id FROM ({HIERARCHY_PAIRS})
),
briefings AS (SELECT * FROM units JOIN persons USING (pred_id) JOIN assignments USING (personal_id))
SELECT e.pred_id,
       (SELECT count(*) FROM units WHERE top_id = e.pred_id) AS n_units,
       (SELECT count(*) FROM units JOIN staff s USING (pred_id) WHERE top_id = e.pred_id AND s.deleted IS NULL)
           AS n_staff,
       (SELECT count(*) FROM briefings WHERE top_id = e.pred_id) AS n_assignments,
       (SELECT count(*) FROM briefings WHERE top_id = e.pred_id AND {PASSED}) AS n_passed,
       (SELECT count(*) FROM briefings WHERE top_id = e.pred_id AND {FAILED}) AS n_failed
FROM enterprises e"""

ORPHANS = """
WITH pointers(relation, parent, parent_key) AS (
    SELECT 'crew_enterprise', 'enterprises', pred_id::VARCHAR FROM crews WHERE deleted IS NULL
    UNION ALL SELECT 'staff_enterprise', 'enterprises', pred_id::VARCHAR FROM staff WHERE deleted IS NULL
    UNION ALL SELECT 'staff_crew', 'crews', pred_id || ':' || podr_id FROM staff WHERE deleted IS NULL
    UNION ALL SELECT 'person_crew', 'crews', pred_id || ':' || podr_id FROM persons
    UNION ALL SELECT 'assignment_person', 'persons', personal_id::VARCHAR FROM assignments
    UNION ALL SELECT 'assignment_job_type', 'job_types', jp_id::VARCHAR FROM assignments
),
parents(parent, parent_key, live) AS (
    SELECT 'enterprises', pred_id::VARCHAR, deleted IS NULL FROM enterprises
    UNION ALL SELECT 'crews', pred_id || ':' || podr_id, deleted IS NULL FROM crews
    UNION ALL SELECT 'persons', personal_id::VARCHAR, true FROM persons
    UNION ALL SELECT 'job_types', jp_id::VARCHAR, true FROM job_types
)
SELECT relation, parent_key, if(live IS NULL, 'missing', 'deleted') AS problem, count(*) AS n_rows
FROM pointers LEFT JOIN parents USING (parent, parent_key)
WHERE parent_key IS NOT NULL AND live IS NOT TRUE GROUP BY ALL"""

ASSIGNMENTS_TO_LEAVERS = f"""
SELECT jp_instructions_id, personal_id, work_date, max(deleted) AS left_at, bool_or({PASSED}) AS passed
FROM assignments JOIN persons USING (personal_id) JOIN staff ON personid = person_id AND personid <> ''
GROUP BY jp_instructions_id, personal_id, work_date
HAVING bool_and(coalesce(deleted < work_date::TIMESTAMP, false))"""

JOURNAL_PROBLEMS = """
WITH journalled AS (
    SELECT jp_instructions_id, count(*) AS n, list(status_index ORDER BY status_index) AS indexes,
           list(sdo_status_id ORDER BY status_index) FILTER (status = 4) AS outcomes
    FROM (SELECT DISTINCT * FROM status_journal) GROUP BY jp_instructions_id
)
SELECT * FROM (
    SELECT jp_instructions_id,
           unnest([
               CASE WHEN n IS NULL THEN 'no_journal' END,
               CASE WHEN jp_id IS NULL THEN 'no_assignment' END,
               CASE WHEN sdo_evaluation IS NULL OR n IS NULL THEN NULL WHEN outcomes IS NULL THEN 'missing_close'
                    WHEN outcomes[-1] IS DISTINCT FROM sdo_status_id THEN 'wrong_result' END,
               CASE WHEN indexes <> range(n) THEN 'index_gap' END
           ]) AS problem,
           coalesce(n, 0) AS journal_rows
    FROM assignments FULL JOIN journalled USING (jp_instructions_id)
)
WHERE problem IS NOT NULL"""
