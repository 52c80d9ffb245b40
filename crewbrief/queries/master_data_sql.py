"""DuckDB SQL equivalents of the master data queries."""

from collections.abc import Callable

from crewbrief.functions.names import CYRILLIC_TO_LATIN
from crewbrief.queries.payloads_sql import SNAPSHOT_ROWS, valid_rows
from crewbrief.sources.snapshots import (
    CREWS,
    EDGES,
    ENTERPRISES,
    FORMS,
    POSITIONS,
    ROADS,
    STAFF,
    FormSpec,
)


def _last_rows(form: FormSpec) -> str:
    snapshot_key = ", ".join((*form.table.keys, "fetched_at"))
    return f"""SELECT * FROM ({valid_rows(form)})
    QUALIFY row_number() OVER (PARTITION BY {snapshot_key} ORDER BY seq DESC, pos DESC) = 1"""


def _merge_steps(form: FormSpec) -> str:
    """Build a query that labels each key's stored row (null ``fetched_at``) and snapshot rows with a merge action."""
    union_stored = f"UNION ALL BY NAME SELECT *, deleted IS NOT NULL AS is_deleted FROM {form.table.name}"
    state = f"struct_pack({', '.join((*form.attributes, 'is_deleted'))})"
    return f"""
    SELECT *, CASE WHEN fetched_at IS NULL THEN 'stored' WHEN row_number() OVER in_order = 1 THEN 'insert'
                   WHEN {state} IS DISTINCT FROM lag({state}) OVER in_order THEN 'update' ELSE 'unchanged' END AS action
    FROM (({_last_rows(form)}) {union_stored if form in (ENTERPRISES, CREWS, STAFF) else ""})
    WINDOW in_order AS (PARTITION BY {", ".join(form.table.keys)} ORDER BY fetched_at NULLS FIRST)"""


def _merged(form: FormSpec) -> str:
    keys = ", ".join(form.table.keys)
    return f"""
    WITH {SNAPSHOT_ROWS},
    steps AS (
        ({_merge_steps(form)}) UNION ALL BY NAME
        SELECT NULL::TIMESTAMP AS deleted, NULL::TIMESTAMP AS added, NULL::TIMESTAMP AS modified WHERE false
    )
    SELECT {", ".join(form.fields.values())},
           CASE WHEN action = 'stored' THEN deleted WHEN is_deleted THEN fetched_at END AS deleted,
           max(CASE action WHEN 'insert' THEN fetched_at ELSE added END) OVER (PARTITION BY {keys}) AS added,
           CASE action WHEN 'update' THEN fetched_at ELSE modified END AS modified
    FROM steps WHERE action <> 'unchanged'
    QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY fetched_at DESC NULLS LAST) = 1"""


def _action_counts(form: FormSpec) -> str:
    return f"""
    SELECT fetched_at, count(*) FILTER (action = 'insert') AS inserted, count(*) FILTER (action = 'update') AS updated,
           count(*) FILTER (action = 'unchanged') AS unchanged
    FROM ({_merge_steps(form)}) WHERE action <> 'stored' GROUP BY fetched_at"""


def _summary(form: FormSpec) -> str:
    return f"""
    SELECT '{form.table.name}' AS table_name, fetched_at, coalesce(COLUMNS('inserted|updated|unchanged'), 0),
           coalesce(rejected, 0) AS rejected, coalesce(total, 0) AS total
    FROM (SELECT DISTINCT fetched_at FROM master_feed WHERE form_id = {form.form_id})
    LEFT JOIN ({_action_counts(form)}) USING (fetched_at)
    LEFT JOIN (
        SELECT fetched_at, count(bad_field) AS rejected, count(*) AS total
        FROM snapshot_rows WHERE form_id = {form.form_id} GROUP BY fetched_at
    ) USING (fetched_at)"""


def _duplicates(form: FormSpec) -> str:
    return f"""
    SELECT {form.form_id} AS form_id, fetched_at, concat_ws(':', {", ".join(form.table.keys)}) AS row_key,
           count(*) AS copies,
           count(DISTINCT struct_pack({", ".join((*form.attributes, "is_deleted"))})) > 1 AS conflicting,
           max(seq) AS winner_seq, last(pos ORDER BY seq, pos) AS winner_pos
    FROM ({valid_rows(form)}) GROUP BY fetched_at, row_key HAVING copies > 1"""


def _union_all_forms(build_query: Callable[[FormSpec], str]) -> str:
    queries = (
        f"SELECT '{form.table.name}' AS table_name, * FROM ({build_query(form)})"
        for form in FORMS
    )
    return f"WITH {SNAPSHOT_ROWS} SELECT * EXCLUDE (is_deleted), is_deleted FROM ({' UNION ALL BY NAME '.join(queries)})"


def _tombstones(form: FormSpec) -> str:
    return f"""
    SELECT '{form.table.name}' AS table_name, seq, pos, concat_ws(':', {", ".join(form.table.keys)}) AS row_key,
           CASE WHEN is_deleted THEN fetched_at END AS deleted
    FROM ({valid_rows(form)})"""


def _latin(expr: str) -> str:
    for cyrillic, latin in CYRILLIC_TO_LATIN.items():
        expr = f"replace({expr}, '{cyrillic}', '{latin}')"
    return expr


STORED_STAFF = "SELECT * FROM staff"

DECODED_ROWS = (
    f"WITH {SNAPSHOT_ROWS} SELECT seq, pos, form_id, field_values FROM snapshot_rows"
)

REJECTED_ROWS = f"""
WITH {SNAPSHOT_ROWS}
SELECT seq, pos, form_id, names[bad_field] AS field_name, field_values[bad_field] AS field_value,
       CASE field_value WHEN '' THEN 'empty' ELSE 'not_integer' END AS reason
FROM snapshot_rows WHERE bad_field IS NOT NULL"""

TYPED_ROWS = _union_all_forms(valid_rows)
LAST_ROWS = _union_all_forms(_last_rows)
TOMBSTONES = f"WITH {SNAPSHOT_ROWS} {' UNION ALL '.join(_tombstones(form) for form in FORMS if form.soft_delete)}"

DUPLICATE_KEYS = f"WITH {SNAPSHOT_ROWS} {' UNION ALL '.join(map(_duplicates, FORMS))}"

STAFF_CHANGES = f"""
WITH {SNAPSHOT_ROWS},
newest AS (
    SELECT * FROM ({valid_rows(STAFF)})
    QUALIFY row_number() OVER (PARTITION BY pred_id, sotr_id ORDER BY fetched_at DESC, seq DESC, pos DESC) = 1
),
compared AS (
    SELECT pred_id, sotr_id, s.added IS NOT NULL AS is_stored, n.seq IS NOT NULL AS is_sent,
           concat_ws(',',
               {", ".join(f"CASE WHEN s.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in STAFF.attributes)},
               CASE WHEN (s.deleted IS NOT NULL) <> n.is_deleted THEN 'deleted' END) AS differing
    FROM staff s FULL JOIN newest n USING (pred_id, sotr_id)
)
SELECT pred_id, sotr_id,
       CASE WHEN NOT is_stored THEN 'insert' WHEN NOT is_sent THEN 'retained' WHEN differing <> '' THEN 'update'
            ELSE 'unchanged' END AS action,
       CASE action WHEN 'update' THEN differing ELSE '' END AS changed_columns
FROM compared"""

STAFF_VERSIONS = f"""
WITH {SNAPSHOT_ROWS}
SELECT pred_id, sotr_id, (row_number() OVER versions)::INT AS version_no, {", ".join(STAFF.attributes)}, is_deleted,
       fetched_at AS valid_from, lead(fetched_at) OVER versions AS valid_to
FROM ({_merge_steps(STAFF)}) WHERE action <> 'unchanged'
WINDOW versions AS (PARTITION BY pred_id, sotr_id ORDER BY fetched_at NULLS FIRST)"""

MERGED_ROADS = f"""
WITH {SNAPSHOT_ROWS}
SELECT dor_kod, name, sname FROM ({_last_rows(ROADS)})
QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY dor_kod)"""
MERGED_POSITIONS = _merged(POSITIONS)
MERGED_ENTERPRISES = _merged(ENTERPRISES)
MERGED_CREWS = _merged(CREWS)
MERGED_EDGES = f"""
WITH {SNAPSHOT_ROWS}
SELECT pred_v_id, pred_n_id, min(fetched_at) AS first_seen FROM ({valid_rows(EDGES)}) GROUP BY ALL"""

SNAPSHOT_SUMMARY = f"WITH {SNAPSHOT_ROWS} {' UNION ALL '.join(map(_summary, FORMS))}"
COUNTS_PER_TABLE = f"""
SELECT table_name, sum(COLUMNS('inserted|updated|unchanged|rejected|total'))::BIGINT
FROM ({SNAPSHOT_SUMMARY}) GROUP BY table_name"""

HIERARCHY_PAIRS = f"""
WITH RECURSIVE edges AS MATERIALIZED ({MERGED_EDGES}),
reached(ancestor_id, descendant_id, depth) AS (
    SELECT pred_v_id, pred_n_id, 1 FROM edges
    UNION
    SELECT ancestor_id, pred_n_id, depth + 1 FROM reached JOIN edges ON descendant_id = pred_v_id
    WHERE depth < (SELECT count(*) FROM edges)
)
SELECT ancestor_id, descendant_id, min(depth) AS depth FROM reached GROUP BY ALL"""

ENTERPRISES_IN_SCOPE = """
SELECT pred_id, dor_kod, vd_id, gr_id, name FROM enterprises
WHERE (vd_id BETWEEN 900 AND 999 AND gr_id IN (7, 70)) OR (vd_id = 0 AND gr_id = 10)"""

CHILDREN_IN_SCOPE = f"""
SELECT kind, pred_id, child_id, name, deleted IS NOT NULL AS is_deleted
FROM (
    SELECT 'crew' AS kind, pred_id, podr_id AS child_id, name, deleted FROM crews
    UNION ALL SELECT 'staff', pred_id, sotr_id, name, deleted FROM staff
)
WHERE pred_id IN (SELECT pred_id FROM ({ENTERPRISES_IN_SCOPE}))"""

LATIN_NAMES = f"""
SELECT pred_id, sotr_id, {_latin("name")} AS name_latin, {_latin("first_name")} AS first_name_latin,
       {_latin("last_name")} AS last_name_latin
FROM staff"""

LOGIN_BASES = f"""
SELECT pred_id, sotr_id, login, {_latin("concat(name, '_', first_name[1], last_name[1])")} AS login_base,
       login_base IN (login, regexp_replace(login, '_[1-9][0-9]*$', '')) AS fits_name
FROM staff"""
