"""The JSON feeds decoded in DuckDB SQL, as common table expressions for the other ``*_sql`` modules.

Each of those modules states what the queries beside it return, in a second engine, over views named
after the input tables. Queries that parse XML, hand out logins or estimate have no SQL.
"""

from crewbrief.sources.snapshots import FORMS, FormSpec

NOW = "TIMESTAMP '2024-01-15 12:00:00'"
RESULT_CODE = "CASE sdo_status_id WHEN 1 THEN '1' WHEN 0 THEN '-1' ELSE '' END"
PASSED = "(sdo_evaluation IS NOT NULL AND sdo_status_id IS NOT DISTINCT FROM 1)"
FAILED = "(sdo_evaluation IS NOT NULL AND sdo_status_id IS DISTINCT FROM 1)"


def parse_integer(text: str, data_type: str = "bigint") -> str:
    return (
        rf"TRY_CAST(regexp_extract({text}, '^\s*([+-]?[0-9]+)\s*$', 1) AS {data_type})"
    )


def _json(text: str) -> str:
    return f"CASE WHEN json_valid({text}) THEN {text} ELSE 'null' END::JSON"


def _json_string(path: str) -> str:
    return f"CASE json_type(doc, '{path}') WHEN 'VARCHAR' THEN doc ->> '{path}' ELSE '' END"


def _json_timestamp(field: str) -> str:
    shape = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"
    return f"try_strptime(regexp_extract(doc ->> '{field}', '^{shape}$'), '%Y-%m-%dT%H:%M:%S')"


def _form_schema_row(form: FormSpec) -> str:
    return f"({form.form_id}, {form.field_names}, {[form.table.types[column] for column in form.fields.values()]})"


SNAPSHOT_ROWS = f"""
forms(form_id, names, types) AS (VALUES {", ".join(map(_form_schema_row, FORMS))}),
page_docs AS (SELECT seq, fetched_at, form_id, {_json("body")} AS doc FROM master_feed WHERE error IS NULL),
elements AS (
    SELECT seq, fetched_at, form_id, unnest(listed) AS element, generate_subscripts(listed, 1)::INT - 1 AS pos
    FROM (SELECT *, json_extract(doc -> ('/' || list_max(json_keys(doc))), '$[*]') AS listed FROM page_docs)
),
records AS (SELECT *, {_json("(element ->> '$')")} AS record FROM elements),
snapshot_rows AS (
    SELECT *, list_filter(range(1, len(types) + 1), lambda i: CASE types[i]
        WHEN 'bigint' THEN {parse_integer("field_values[i]")} IS NULL
        WHEN 'int' THEN {parse_integer("field_values[i]", "int")} IS NULL END)[1] AS bad_field
    FROM (
        SELECT seq, pos, fetched_at, form_id, names, types,
               list_transform(names, lambda name: coalesce(record ->> ('/' || name), '')) AS field_values
        FROM records JOIN forms USING (form_id)
    )
)"""


def valid_rows(form: FormSpec) -> str:
    """A query on ``snapshot_rows`` for the form's valid rows, typed."""
    types = form.table.types
    values = (
        f"{text if types[column] == 'string' else parse_integer(text, types[column])} AS {column}"
        for text, column in (
            (f"field_values[{n}]", column)
            for n, column in enumerate(form.fields.values(), 1)
        )
    )
    return f"""
    SELECT fetched_at, seq, pos, {", ".join(values)}, {form.soft_delete} AND field_values[-1] = 'D' AS is_deleted
    FROM snapshot_rows WHERE form_id = {form.form_id} AND bad_field IS NULL"""


_REPLY_DOCS = f"reply_docs AS (SELECT *, CASE WHEN error IS NULL THEN {_json('body')} END AS doc FROM service_replies)"

RESULT_REPLIES = f"""{_REPLY_DOCS},
result_replies AS (
    SELECT seq, fetched_at, sdo_mmember_id,
           CASE WHEN error <> 'HTTP 404' THEN 'failed_call' WHEN status IS NULL THEN 'no_result' ELSE 'result' END
               AS outcome,
           status,
           CASE WHEN status IS NOT NULL THEN coalesce({parse_integer("doc ->> 'mrscore'", "int")}, 0) END AS points,
           CASE WHEN status IS NOT NULL THEN coalesce({parse_integer("doc ->> 'mrscoreinpercent'", "int")}, 0) END
               AS percentage,
           CASE WHEN status IS NOT NULL THEN coalesce({parse_integer("doc ->> 'mrduration'", "int")}, 0) END AS duration,
           CASE WHEN status IS NOT NULL THEN coalesce({parse_integer("doc ->> 'mmid'")}, 0) END AS mmid,
           CASE WHEN status IS NOT NULL THEN {_json_timestamp("mrstarttime")} END AS started,
           CASE WHEN status IS NOT NULL THEN {_json_timestamp("mrendtime")} END AS ended
    FROM (SELECT *, {parse_integer("doc ->> 'mrstatusid'", "int")} AS status FROM reply_docs WHERE kind = 'result')
)"""

DECODED_RESULTS = (
    f"WITH {RESULT_REPLIES} SELECT * EXCLUDE (fetched_at) FROM result_replies"
)

DECODED_PERSONS = f"""
WITH {_REPLY_DOCS},
judged AS (
    SELECT seq, tpperson, address, {parse_integer("id_text")} AS id,
           CASE WHEN coalesce(json_array_length(doc), 0) = 0 THEN 'no_reply' WHEN address = '' THEN 'no_email'
                WHEN id_text = '' THEN 'no_id' WHEN coalesce(id, 0) = 0 THEN 'bad_id' ELSE 'accepted' END AS outcome
    FROM (
        SELECT *, {_json_string("$[0].personemail")} AS address, {_json_string("$[0].personid")} AS id_text
        FROM reply_docs WHERE kind = 'person'
    )
)
SELECT seq, tpperson, outcome, CASE WHEN outcome = 'accepted' THEN id END AS sdo_person_id,
       CASE WHEN outcome = 'accepted' THEN address END AS email
FROM judged"""

CREATED_IDS = f"""
WITH {_REPLY_DOCS}
SELECT seq, kind, nullif({parse_integer("id_text")}, 0) AS created_id
FROM (
    SELECT *, CASE WHEN kind = 'session' THEN (doc -> 'meid')::VARCHAR WHEN error IS NULL THEN body END AS id_text
    FROM reply_docs WHERE kind IN ('session', 'enrol')
)"""
