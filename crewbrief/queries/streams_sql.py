"""The outcome stream's expected output in DuckDB SQL, computed by replaying each assignment's results in order."""

from crewbrief.queries.payloads_sql import NOW, RESULT_REPLIES


def _result_replay_ctes(predicate: str) -> str:
    """Build the ``polls`` and ``closings`` CTEs for the enrolled assignments that match the SQL ``predicate``."""
    return f"""
WITH RECURSIVE {RESULT_REPLIES},
polls AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY sdo_mmember_id ORDER BY fetched_at, seq) AS turn,
           min(fetched_at) FILTER (status NOT IN (1, 4)) OVER (PARTITION BY sdo_mmember_id) AS first_seen
    FROM result_replies WHERE outcome = 'result'
),
walk AS (
    SELECT jp_instructions_id, sdo_mmember_id, sdo_content_designer AS designer, (work_date + 1)::TIMESTAMP AS midnight,
           0::BIGINT AS turn, midnight AS deadline, NULL::TIMESTAMP AS passed_at, 0 AS percentage
    FROM assignments JOIN job_types USING (jp_id) WHERE sdo_mmember_id IS NOT NULL AND {predicate}
    UNION ALL
    SELECT jp_instructions_id, w.sdo_mmember_id, designer, midnight, p.turn,
           if(status IN (1, 4), deadline, least(midnight, coalesce(started, first_seen) + INTERVAL 1201 SECONDS)),
           CASE WHEN status = 1 THEN fetched_at END, p.percentage
    FROM walk w JOIN polls p ON p.sdo_mmember_id = w.sdo_mmember_id AND p.turn = w.turn + 1
    WHERE passed_at IS NULL AND fetched_at < deadline
),
closings AS (
    SELECT jp_instructions_id, if(passed_at IS NULL, 'expired', 'graded') AS reason,
           coalesce(passed_at, deadline) AS closed_at,
           CASE WHEN passed_at IS NULL OR (designer = 1 AND percentage < 90) OR (designer = 2 AND percentage <> 100)
                THEN 0 ELSE 1 END AS sdo_status_id,
           percentage AS sdo_evaluation
    FROM walk QUALIFY turn = max(turn) OVER (PARTITION BY jp_instructions_id)
)"""


CLOSINGS = f"""{_result_replay_ctes("sdo_evaluation IS NULL")}
SELECT * FROM closings WHERE reason = 'graded' OR closed_at <= {NOW}"""

CONTRADICTED_CLOSINGS = f"""{_result_replay_ctes("sdo_evaluation IS NOT NULL")}
SELECT jp_instructions_id, personal_id, work_date, a.sdo_status_id IS NOT DISTINCT FROM 1 AS stored_passed,
       a.sdo_evaluation AS stored_evaluation, c.sdo_status_id = 1 AS passed, c.sdo_evaluation AS evaluation,
       reason, closed_at
FROM assignments a JOIN closings c USING (jp_instructions_id)
WHERE (a.sdo_status_id IS NOT DISTINCT FROM 1) <> (c.sdo_status_id = 1) AND EXISTS (
    SELECT 1 FROM polls p WHERE p.sdo_mmember_id = a.sdo_mmember_id AND status = 1 AND fetched_at::DATE <= a.work_date
)"""
