"""Column expressions shared by several operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sha2,
    substring,
    transform,
    unhex,
)


def sanitized_text(name: str = "text") -> Column:
    """Return the text column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col(name), lit("")))


def text_digest() -> Column:
    """Return a 128-bit hash of the text, for joining or grouping on equal texts without shuffling them."""
    return unhex(substring(sha2(sanitized_text(), 256), 1, 32))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``body``.

    Spark does not eliminate common subexpressions inside higher-order functions, so an array referenced
    in a lambda would be rebuilt for every element. Binding it to a lambda variable avoids that.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add the given fields of ``struct`` as columns, replacing any existing columns of the same name.

    No temporary column name can collide with the input columns.
    """
    nested_df = df.select(F.struct("*").alias("row"), struct.alias("added"))
    passthrough_cols = (
        col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in field_names
    )
    return nested_df.select(
        *passthrough_cols, *(col("added")[name].alias(name) for name in field_names)
    )
