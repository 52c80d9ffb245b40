"""Build runtime range filters from a set of IDs, for predicate pushdown against Parquet min/max statistics."""

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, shiftright

_MAX_CELLS = 4096
_MAX_RANGES = 128
# A cell is a bin of values that differ only in this many low-order bits. The coarsest level has 1024 cells in total.
_COARSER_BITS = list(range(6, 55, 6))


def build_range_filter(df: DataFrame, column: str) -> Column:
    """Build a predicate that matches every value of the integer ``column`` in ``df``, with few false positives."""
    predicates = (
        f"{column} >= {low}L AND {column} <= {high}L"
        for low, high in compute_covering_ranges(df, column)
    )
    return expr(" OR ".join(predicates) or "false")


def compute_covering_ranges(
    df: DataFrame, column: str, max_ranges: int = _MAX_RANGES
) -> list[tuple[int, int]]:
    """Return at most ``max_ranges`` inclusive ranges that cover all values, split at the largest gaps.

    This keeps one old ID among recent ones from causing a scan of all the history in between. Values are
    binned into increasingly coarse cells until there are few enough to collect, regardless of input size.
    """
    ids_df = df.select(column).dropna()
    for bits in _candidate_cell_bits(ids_df, column):
        cell_bounds_df = ids_df.groupBy(shiftright(column, bits)).agg(
            F.min(column).alias("low"), F.max(column).alias("high")
        )
        cells = cell_bounds_df.select("low", "high").orderBy("low").take(_MAX_CELLS + 1)
        if len(cells) <= _MAX_CELLS:
            break
    indices_by_gap = sorted(
        range(1, len(cells)), key=lambda i: cells[i - 1].high - cells[i].low
    )
    split_points = sorted({0, *indices_by_gap[: max_ranges - 1], len(cells)})
    return [
        (cells[start].low, cells[end - 1].high) for start, end in pairwise(split_points)
    ]


def _candidate_cell_bits(ids_df: DataFrame, column: str) -> Iterator[int]:
    """Yield the bit shifts to try, starting at 0. If that is too fine, one pass of approximate counts prunes the rest."""
    yield 0
    levels_df = ids_df.select(column, explode(lit(_COARSER_BITS)).alias("_bits"))
    cell_counts_df = levels_df.groupBy("_bits").agg(
        expr(f"approx_count_distinct(shiftright({column}, _bits), 0.1)")
    )
    yield from sorted(
        bits for bits, n_cells in cell_counts_df.collect() if n_cells <= _MAX_CELLS
    )
