"""Deduplication and join helpers that tolerate heavily skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

# Ingestion order of a feed's rows: by response, then by position within the response.
ARRIVAL_ORDER = ("seq", "pos")
# Fetch order of responses, which differs from ingestion order for late-arriving data.
RECENCY_ORDER = ("fetched_at", "seq")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return the first row per key. Partial aggregation reduces hot keys before the shuffle."""
    return _select_per_key(df, keys, order, "min_by")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return the last row per key; see :func:`first_per_key`."""
    return _select_per_key(df, keys, order, "max_by")


def _select_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func: str
) -> DataFrame:
    value_columns = (name for name in df.columns if name not in keys)
    agg_expr = expr(
        f"{agg_func}(struct({_quote_columns(value_columns)}), struct({_quote_columns(order)})) AS _picked"
    )
    return df.groupBy(*keys).agg(agg_expr).selectExpr("* EXCEPT (_picked)", "_picked.*")


def _quote_columns(columns: Iterable[str]) -> str:
    return ", ".join(f"`{name}`" for name in columns)


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on ``keys`` in a way that allows skew join optimization.

    Adaptive query execution (AQE) splits a skewed partition only if no other operator reuses either
    of the join's shuffles. Here, an aggregation before or after the join usually does. Adding a hash
    of the keys to the join keys forces separate shuffles without changing the result. A side that is
    small at runtime is still broadcast. The keys must have the same types on both sides.
    """
    left, right = (
        side.selectExpr("*", f"hash({_quote_columns(keys)}) AS _bucket")
        for side in (df, lookup_df)
    )
    return left.join(right, [*keys, "_bucket"], how).drop("_bucket")


def filter_new_keys(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``existing_df``, using a null-safe anti join."""
    existing_keys_df = existing_df.selectExpr(
        *(f"`{key}` AS `_known_{key}`" for key in keys)
    )
    return df.join(
        existing_keys_df,
        expr(" AND ".join(f"`{key}` <=> `_known_{key}`" for key in keys)),
        "left_anti",
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores ahead of a fan-out, however small the input is.

    Partitions by a hash of the keys. After a join on the same keys, Spark would optimize away a
    repartition by the raw keys and then coalesce the join's shuffle partitions.
    """
    return df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, xxhash64(*keys)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
