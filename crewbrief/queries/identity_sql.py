"""DuckDB SQL equivalents of the exact-match identity queries."""

MATCHED_IDENTITIES = """
WITH live AS (
    SELECT *, lower(name || ' ' || first_name || ' ' || last_name) AS full_name FROM staff WHERE deleted IS NULL
)
SELECT personal_id, pred_id, sotr_id, bool_or(way = 'id') AS by_id, bool_or(way = 'name') AS by_name
FROM (
    SELECT personal_id, s.pred_id, sotr_id, 'id' AS way
    FROM persons p JOIN live s ON person_id = personid AND person_id <> ''
    UNION ALL
    SELECT personal_id, s.pred_id, sotr_id, 'name'
    FROM persons p JOIN live s ON p.pred_id = s.pred_id AND p.podr_id = s.podr_id AND lower(fio) = full_name
)
GROUP BY personal_id, pred_id, sotr_id"""

IDENTITY_CLUSTERS = f"""
WITH RECURSIVE matches AS MATERIALIZED ({MATCHED_IDENTITIES}),
neighbours(one, other) AS MATERIALIZED (
    SELECT a.personal_id, b.personal_id FROM matches a JOIN matches b USING (pred_id, sotr_id)
    UNION SELECT a.personal_id, b.personal_id FROM persons a JOIN persons b USING (person_id) WHERE person_id <> ''
),
reached(personal_id, member) AS (
    SELECT personal_id, personal_id FROM persons
    UNION SELECT personal_id, other FROM reached JOIN neighbours ON member = one
),
clustered AS (SELECT personal_id, min(member) AS cluster_id FROM reached GROUP BY ALL),
headcounts AS (
    SELECT cluster_id, count(DISTINCT (pred_id, sotr_id)) AS n_staff
    FROM clustered JOIN matches USING (personal_id) GROUP BY ALL
)
SELECT personal_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS n_persons, coalesce(n_staff, 0) AS n_staff
FROM clustered LEFT JOIN headcounts USING (cluster_id)"""
