"""Strict parsers for service payloads that never raise on malformed input."""

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    expr,
    from_json,
    lit,
    nullifzero,
    schema_of_variant,
    try_variant_get,
    when,
)

# Randomized so that a payload cannot close or reopen the wrapper it is parsed in.
WRAPPER_NAME = f"w{uuid.uuid4().hex[:16]}"

_INTEGER_PATTERN = r"\A\s*[+-]?[0-9]+\s*\z"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def to_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse ASCII digits with an optional sign and surrounding whitespace; null if invalid or out of range."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def to_id(text: Column) -> Column:
    """Parse an id from a response. The services use 0 for a missing id, so it maps to null."""
    return nullifzero(to_integer(text))


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    Catalyst inlines a projected expression into every filter that references it, but never pushes a
    filter on a generator's output below the generator.
    """
    return df.withColumn(name, explode(array(value)))


def with_parsed_json(
    df: DataFrame, name: str, text: Column, data_type: str
) -> DataFrame:
    """Add ``text`` parsed as ``data_type``, or null if it is not exactly one valid JSON value.

    ``from_json`` stops after the first value and returns partial results for malformed input. The
    text is therefore parsed inside a wrapper, which must contain exactly one value, include its end
    sentinel and produce no corrupt record. Field names are case-sensitive. Any value can be read as
    a string, but only a JSON number can be read as a numeric type.
    """
    wrapped = concat(
        lit(f'{{"{WRAPPER_NAME}":{{"value":['), text, lit(f'],"{WRAPPER_NAME}":[]}}}}')
    )
    parsed = from_json(
        wrapped,
        f"{WRAPPER_NAME} map<string, array<{data_type}>>, _corrupt_record string",
        _STRICT_JSON_OPTIONS,
    )
    wrapper_col = f"_json.{WRAPPER_NAME}"
    is_valid_sql = f"""_json._corrupt_record IS NULL AND size({wrapper_col}) = 2
        AND size({wrapper_col}['value']) = 1 AND size({wrapper_col}['{WRAPPER_NAME}']) = 0"""
    value = expr(f"IF({is_valid_sql}, get({wrapper_col}['value'], 0), NULL)")
    return with_column_evaluated_once(
        with_column_evaluated_once(df, "_json", parsed), name, value
    ).drop("_json")


def with_json_fields(
    df: DataFrame, name: str, text: Column, fields: Mapping[str, str]
) -> DataFrame:
    """Add a struct of strings parsed from a JSON object. ``fields`` maps JSON keys to struct field names."""
    source_ddl, target_ddl = (
        ", ".join(f"`{field}`: string" for field in names)
        for names in (fields, fields.values())
    )
    return with_parsed_json(df, name, text, f"struct<{source_ddl}>").withColumn(
        name, col(name).cast(f"struct<{target_ddl}>")
    )


def get_json_string(value: Column, path: str) -> Column:
    """Return the string at ``path`` in a variant, or ``''`` if it is missing or not a string."""
    is_string = schema_of_variant(try_variant_get(value, path, "variant")) == "STRING"
    return when(is_string, try_variant_get(value, path, "string")).otherwise("")
