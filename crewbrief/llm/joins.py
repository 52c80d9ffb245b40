"""Join a narrow lookup table to a corpus whose text is expensive to shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from crewbrief.operators.lookups import lookup

# Keeps a broadcast under about 100 MB, assuming a few fixed-width columns per row.
MAX_BROADCAST_ROWS = 1_000_000


def join_with_auto_broadcast(
    docs: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Join ``docs`` to ``lookup_df``, a materialized table with a few fixed-width columns.

    Triggers a count of ``lookup_df``. A small table is broadcast to avoid shuffling the text; a larger
    one uses a shuffle join in which Spark can split skewed keys. Both strategies return the same rows.
    """
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        return docs.join(broadcast(lookup_df), list(join_keys), how)
    return lookup(docs, lookup_df, join_keys, how)
