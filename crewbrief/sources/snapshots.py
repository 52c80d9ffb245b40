"""Decode the master-data feed: paginated nightly full snapshots, one form per table.

A page is a JSON object. Its rows are the elements of the array under its lexicographically largest
key. Each element is either a JSON object or a string containing one.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    concat_ws,
    count,
    from_json,
    get,
    isnotnull,
    lit,
    map_keys,
    schema_of_variant,
    struct,
    try_element_at,
    try_parse_json,
    when,
)

from crewbrief import schemas
from crewbrief.functions.parsing import (
    with_column_evaluated_once,
    to_integer,
    with_parsed_json,
    with_json_fields,
)
from crewbrief.schemas import Table

# The source field and exact value that mark a snapshot row as deleted.
DELETE_FIELD, DELETE_MARK = "Cor_Tip", "D"


@dataclass(frozen=True, eq=False)
class FormSpec:
    """Mapping from a snapshot form to its target table.

    ``fields`` maps the feed's case-sensitive field names to columns. Unmapped columns are managed
    locally and preserved by merges. ``added_column`` records when a key first appeared.
    """

    form_id: int
    table: Table
    fields: dict[str, str]
    soft_delete: bool = True
    added_column: str | None = "added"

    @property
    def field_names(self) -> list[str]:
        return [*self.fields, DELETE_FIELD] if self.soft_delete else list(self.fields)

    @property
    def integer_types(self) -> dict[int, str]:
        """The data type of each integer field, keyed by field index."""
        types = (self.table.types[column] for column in self.fields.values())
        return {
            index: data_type
            for index, data_type in enumerate(types)
            if data_type != "string"
        }

    @property
    def attributes(self) -> list[str]:
        """The non-key columns that a merge compares to detect changes."""
        return [
            column for column in self.fields.values() if column not in self.table.keys
        ]


# Form IDs and field names match the source feed exactly, including case.
ROADS = FormSpec(
    21530903,
    schemas.ROADS,
    {"dor_kod": "dor_kod", "Name": "name", "Sname": "sname"},
    soft_delete=False,
    added_column=None,
)
POSITIONS = FormSpec(
    21530901,
    schemas.POSITIONS,
    {"Dol_id": "dol_id", "Name": "name", "SName": "sname", "VName": "vname"},
)
ENTERPRISES = FormSpec(
    21530904,
    schemas.ENTERPRISES,
    {
        "Pred_id": "pred_id",
        "Dor_Kod": "dor_kod",
        "Vd_Id": "vd_id",
        "Name": "name",
        "SName": "sname",
        "VName": "vname",
        "GR_id": "gr_id",
    },
)
CREWS = FormSpec(
    21530905,
    schemas.CREWS,
    {
        "Pred_id": "pred_id",
        "Podr_Id": "podr_id",
        "Podr_Nom": "podr_num",
        "Name": "name",
        "SName": "sname",
        "VName": "vname",
    },
)
STAFF = FormSpec(
    21530902,
    schemas.STAFF,
    {
        "Pred_id": "pred_id",
        "Sotr_Id": "sotr_id",
        "Podr_id": "podr_id",
        "Dol_Id": "dol_id",
        "Name": "name",
        "First_Name": "first_name",
        "Last_Name": "last_name",
        "PERSONID": "personid",
    },
)
EDGES = FormSpec(
    21530907,
    schemas.EDGES,
    {"pred_v_id": "pred_v_id", "pred_n_id": "pred_n_id"},
    soft_delete=False,
    added_column="first_seen",
)
FORMS = (ROADS, POSITIONS, ENTERPRISES, CREWS, STAFF, EDGES)

_PAGE_ERROR_EXPR = """CASE
    WHEN size(elements) > 0 THEN NULL
    WHEN error IS NOT NULL THEN 'transport'
    WHEN members IS NOT NULL THEN 'empty'
    ELSE 'malformed' END"""
_ROW_ERROR_EXPR = "IF(bad_field.value = '', 'empty', 'not_integer')"


def parse_pages(pages: DataFrame, forms: tuple[FormSpec, ...] = FORMS) -> DataFrame:
    """Parse each page into ``elements``, an array of strings.

    Pages without elements get a ``problem`` (``transport``, ``empty`` or ``malformed``). Only those
    pages keep their ``body``.
    """
    parsed = with_parsed_json(
        pages, "members", F.expr("IF(error IS NULL, body, NULL)"), "map<string,string>"
    )
    return (
        with_column_evaluated_once(parsed, "elements", _parse_elements(forms))
        .withColumn("problem", F.expr(_PAGE_ERROR_EXPR))
        .selectExpr(
            "* EXCEPT (members, body)", "IF(problem IS NULL, NULL, body) AS body"
        )
    )


@cache
def _parse_elements(forms: tuple[FormSpec, ...]) -> Column:
    max_key = array_max(map_keys("members"))
    rows_json = try_element_at("members", max_key)
    # In a string map, an array and a string-encoded array look the same. Reparse only pages that may have the latter.
    rows_variant = try_element_at(
        try_parse_json("body").try_cast("map<string,variant>"), max_key
    )
    is_string = col("body").contains('"[') & schema_of_variant(rows_variant).eqNullSafe(
        "STRING"
    )
    has_rows = (
        col("form_id").isin([form.form_id for form in forms])
        & rows_json.startswith("[")
        & ~is_string
    )
    return when(has_rows, from_json(rows_json, "array<string>"))


def decode_pages(pages: DataFrame, forms: tuple[FormSpec, ...] = FORMS) -> DataFrame:
    """Explode pages into snapshot rows. A page without rows yields a single row with its ``problem``.

    Each snapshot row has ``pos``, its form's ``field_values`` as strings, and the parsed integer fields at
    the same indexes in ``numbers``. ``bad_field`` has the name and raw value of the first that fails to parse.
    """
    rows = parse_pages(pages, forms).selectExpr(
        "* EXCEPT (elements)", "posexplode_outer(elements) AS (pos, element)"
    )
    rows = with_json_fields(rows, "record", col("element"), _build_field_aliases(forms))
    for name, expr in _row_parsers(forms).items():
        rows = with_column_evaluated_once(rows, name, when(isnotnull("pos"), expr))
    return rows.drop("element", "record")


def _build_field_aliases(forms: tuple[FormSpec, ...]) -> dict[str, str]:
    """Map field names to numbered aliases, since some differ only in case and Spark is case-insensitive."""
    names = dict.fromkeys(name for form in forms for name in form.field_names)
    return {name: f"field_{index}" for index, name in enumerate(names)}


@cache
def _row_parsers(forms: tuple[FormSpec, ...]) -> dict[str, Column]:
    """Build the expressions, in dependency order, that extract and validate a form's fields from ``record``.

    Integers are validated per field index rather than per form, which keeps the generated code small
    enough for the JVM to compile.
    """
    aliases = _build_field_aliases(forms)
    indexes = range(max(max(form.integer_types) for form in forms) + 1)

    def extract_field_values(form: FormSpec) -> Column:
        fields_sql = ", ".join(
            f"coalesce(record.{aliases[name]}, '')" for name in form.field_names
        )
        return F.expr(f"array({fields_sql})")

    def parse_integer_at(index: int) -> Column:
        number = lit(0)
        for data_type in ("int", "bigint"):
            if form_ids := [
                form.form_id
                for form in forms
                if form.integer_types.get(index) == data_type
            ]:
                parsed = to_integer(get("field_values", index), data_type)
                number = when(col("form_id").isin(form_ids), parsed).otherwise(number)
        return number

    bad_index = F.expr(
        f"CASE {' '.join(f'WHEN numbers[{index}] IS NULL THEN {index}' for index in indexes)} END"
    )
    bad_field = struct(
        get(case_by_form(forms, lambda form: lit(form.field_names)), bad_index).alias(
            "name"
        ),
        get("field_values", bad_index).alias("value"),
    )
    return {
        "field_values": case_by_form(forms, extract_field_values),
        "numbers": array(*map(parse_integer_at, indexes)),
        "bad_field": when(bad_index.isNotNull(), bad_field),
    }


def case_by_form(
    forms: tuple[FormSpec, ...], build_expr: Callable[[FormSpec], Column]
) -> Column:
    """Return a column that evaluates ``build_expr(form)`` for the form matching each row's ``form_id``."""
    return coalesce(
        *(when(F.expr(f"form_id = {form.form_id}"), build_expr(form)) for form in forms)
    )


@cache
def typed_fields(form: FormSpec) -> dict[str, Column]:
    """Map column names to a valid row's values, cast to the table schema, plus an ``is_deleted`` flag."""
    integer_types = form.integer_types
    typed_columns = {
        column: (
            get("numbers", index).cast(integer_types[index])
            if index in integer_types
            else get("field_values", index)
        )
        for index, column in enumerate(form.fields.values())
    }
    return typed_columns | {
        "is_deleted": get("field_values", len(form.fields)).eqNullSafe(DELETE_MARK)
    }


def is_valid_row() -> Column:
    return F.expr("pos IS NOT NULL AND bad_field IS NULL")


def select_valid_rows(decoded: DataFrame, form: FormSpec) -> DataFrame:
    """Select the form's valid rows as typed columns, along with ``fetched_at``, ``seq`` and ``pos``."""
    typed_columns = typed_fields(form)
    valid_df = decoded.where(col("form_id") == form.form_id).where(is_valid_row())
    return valid_df.withColumns(typed_columns).selectExpr(
        "fetched_at", "seq", "pos", *typed_columns
    )


def row_key(forms: tuple[FormSpec, ...] = FORMS) -> Column:
    """Return a valid row's key as a string. Composite keys are joined with a colon."""
    return case_by_form(
        forms,
        lambda form: concat_ws(":", *map(typed_fields(form).get, form.table.keys)),
    )


def select_typed_rows(
    decoded: DataFrame, forms: tuple[FormSpec, ...] = FORMS
) -> DataFrame:
    """Like :func:`select_valid_rows` for several forms in one pass, adding ``table_name`` and a string ``row_key``."""
    columns = dict.fromkeys(
        [*(name for form in forms for name in form.fields.values()), "is_deleted"]
    )

    def build_column(name: str) -> Column:
        forms_with_column = tuple(form for form in forms if name in typed_fields(form))
        return case_by_form(
            forms_with_column, lambda form: typed_fields(form)[name]
        ).alias(name)

    return decoded.where(
        col("form_id").isin([form.form_id for form in forms]) & is_valid_row()
    ).select(
        case_by_form(forms, lambda form: lit(form.table.name)).alias("table_name"),
        row_key(forms).alias("row_key"),
        *("fetched_at", "seq", "pos"),
        *map(build_column, columns),
    )


def read_form(pages: DataFrame, form: FormSpec) -> DataFrame:
    """Decode only this form's pages from the raw feed and apply :func:`select_valid_rows`."""
    return select_valid_rows(
        decode_pages(pages.where(col("form_id") == form.form_id), (form,)), form
    )


def select_rejected_rows(decoded: DataFrame) -> DataFrame:
    """Select the snapshot rows that fail schema validation, each with its first invalid field."""
    return decoded.where(isnotnull("bad_field")).selectExpr(
        "seq",
        "pos",
        "form_id",
        "fetched_at",
        "bad_field.name AS field_name",
        "bad_field.value AS field_value",
        f"{_ROW_ERROR_EXPR} AS reason",
    )


def count_snapshot_rows(decoded: DataFrame) -> DataFrame:
    """Return ``total`` and ``rejected`` row counts and the last page's ``seq`` per snapshot, including empty ones."""
    return decoded.groupBy("form_id", "fetched_at").agg(
        count("bad_field").alias("rejected"),
        count("pos").alias("total"),
        F.max("seq").alias("last_seq"),
    )


def build_page_quarantine_rows(parsed_pages: DataFrame) -> DataFrame:
    """Build quarantine rows for pages that have no snapshot rows."""
    rejected_pages = parsed_pages.where(col("problem").isNotNull()).withColumnsRenamed(
        {"problem": "reason", "error": "detail"}
    )
    return schemas.QUARANTINE.conform(
        rejected_pages.withColumns({"feed": lit("master"), "pos": lit(None)})
    )


def build_snapshot_quarantine_rows(decoded: DataFrame) -> DataFrame:
    """Build quarantine rows for invalid rows and for pages that have no snapshot rows."""
    return decoded.where(~is_valid_row()).selectExpr(
        "'master' AS feed",
        "seq",
        "pos",
        "fetched_at",
        f"coalesce(problem, {_ROW_ERROR_EXPR}) AS reason",
        "coalesce(error, bad_field.name) AS detail",
        "coalesce(body, to_json(field_values)) AS body",
    )
