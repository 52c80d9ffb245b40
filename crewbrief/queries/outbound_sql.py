"""DuckDB SQL equivalents of the request and journal queries."""

from crewbrief.queries.defaults import EXAMPLE_ENDPOINTS
from crewbrief.queries.intake_sql import FIRST_STATUSES, NEXT_JOURNAL_INDEXES
from crewbrief.queries.payloads_sql import NOW, RESULT_CODE
from crewbrief.queries.results_sql import DECISIONS

SIGNED_REQUESTS = f"""
WITH sessions AS (
    SELECT jp_id, work_date, min(sdo_measure_id) AS id FROM briefing_sessions WHERE sdo_measure_id <> 0 GROUP BY ALL
),
targets(kind, method, target) AS (
    SELECT 'find_person', 'GET', '?pwtabnumber=' || tpperson || '&'
    FROM persons WHERE sdo_person_id IS NULL AND tpperson <> ''
    UNION SELECT 'add_to_group', 'POST', '/measureGroups/1/childMeasures/' || id || '?' FROM sessions
    UNION SELECT 'enrol', 'POST', '/measures/' || id || '/members/' || sdo_person_id || '?regtype=1&'
    FROM assignments JOIN sessions USING (jp_id, work_date) JOIN persons USING (personal_id)
    WHERE sdo_mmember_id IS NULL AND sdo_person_id IS NOT NULL
    UNION SELECT 'get_result', 'GET', '/measureResults/' || sdo_mmember_id || '?'
    FROM assignments JOIN job_types USING (jp_id) WHERE sdo_mmember_id IS NOT NULL AND sdo_evaluation IS NULL
),
plain AS (
    SELECT *, '{EXAMPLE_ENDPOINTS.learning_url}' || target || 'appid={EXAMPLE_ENDPOINTS.app_id}' AS url FROM targets
)
SELECT kind, method, url || '&sign=' || sign AS url, sign
FROM (SELECT *, upper(md5(url || '&secretkey={EXAMPLE_ENDPOINTS.secret}')) AS sign FROM plain)"""

PERSON_LOOKUPS = """
SELECT personal_id, tpperson, if(error IS NULL, coalesce(body, ''), '') AS body,
       if(seq IS NULL, 'no reply', error) AS error
FROM persons LEFT JOIN (
    SELECT tpperson, seq, body, error FROM service_replies WHERE kind = 'person'
    QUALIFY seq = min(seq) OVER (PARTITION BY tpperson)
) USING (tpperson)
WHERE sdo_person_id IS NULL AND tpperson <> ''"""

APPENDED_JOURNAL = f"""
WITH {DECISIONS},
additions AS (
    SELECT * FROM ({FIRST_STATUSES})
    WHERE jp_instructions_id NOT IN (SELECT jp_instructions_id FROM status_journal WHERE status IN (2, 3))
    UNION ALL (
        SELECT jp_instructions_id, 4, new_status FROM decisions WHERE reports
        EXCEPT SELECT jp_instructions_id, status, sdo_status_id FROM status_journal
    )
)
SELECT DISTINCT jp_instructions_id, status_index, status, sdo_status_id, date_set, date_sent, false AS is_new
FROM status_journal
UNION ALL
SELECT jp_instructions_id,
       (coalesce(next_index, 0) + row_number() OVER (PARTITION BY jp_instructions_id ORDER BY status) - 1)::INT,
       status, sdo_status_id, {NOW}, NULL, true
FROM additions LEFT JOIN ({NEXT_JOURNAL_INDEXES}) USING (jp_instructions_id)"""

COMPACTED_JOURNAL = f"""
WITH entries AS (SELECT DISTINCT *, {RESULT_CODE} AS result FROM status_journal),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY jp_instructions_id ORDER BY status_index)
            - row_number() OVER (PARTITION BY jp_instructions_id, status, result ORDER BY status_index) AS island
    FROM entries
)
SELECT jp_instructions_id, (row_number() OVER runs - 1)::INT AS run_index, status, result, count(*) AS n_rows,
       min(date_set) AS date_set, min(date_sent) AS date_sent, lead(status) OVER runs IS NULL AS is_current
FROM islands GROUP BY jp_instructions_id, status, result, island
WINDOW runs AS (PARTITION BY jp_instructions_id ORDER BY min(status_index))"""
