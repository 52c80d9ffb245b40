"""Apply Python functions to text columns in size-bounded Arrow slices."""

from collections.abc import Callable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import from_arrow_type

T = TypeVar("T")

_SLICE_BYTES = 1 << 20
# Added to each row's text size so that slices of very short texts are also bounded.
_ROW_OVERHEAD_BYTES = 512


def slice_by_size(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices whose ``sizes`` sum to at most ``budget``. An oversized element gets its own slice."""
    cumulative_sizes = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_sizes,
                    cumulative_sizes[start] - sizes[start] + budget,
                    "right",
                )
            ),
        )
        yield slice(start, end)
        start = end


def slice_text_batches(*texts: pa.Array, budget: int = _SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices that each hold about ``budget`` bytes of the given text columns."""
    return slice_by_size(
        sum(pc.binary_length(column).to_numpy() for column in texts)
        + _ROW_OVERHEAD_BYTES,
        budget,
    )


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    """Iterate over record batches row by row, for tables in which each row is a large unit of work."""
    return (row for batch in batches for row in batch.to_struct_array())


def map_texts(
    func: Callable[..., pa.Array | Sequence], return_type: pa.DataType, *texts: Column
) -> Column:
    """Apply ``func`` to slices of the non-null ``texts`` columns. It must return one value per row.

    A task's working memory then scales with the slice size or the longest text, not the partition size.
    """

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in map(pa.StructArray.flatten, batches):
            for row_slice in slice_text_batches(*columns):
                yield pa.array(
                    func(*(column[row_slice] for column in columns)), return_type
                )

    # Marking the UDF nondeterministic stops Spark from re-evaluating it for a filter on its result.
    return arrow_udf(
        apply_to_slices, from_arrow_type(return_type)
    ).asNondeterministic()(struct(*texts))


def broadcast_helper(spark: SparkSession, helper: T) -> Callable[[], T]:
    """Broadcast a fixed-size helper, such as a tokenizer. Each worker reuses its copy and caches across tasks."""
    # Use cloudpickle because default broadcast pickling requires the helper's class to be installed on the executors.
    broadcast = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(helper)})

    def get_helper() -> T:
        if "helper" not in broadcast.value:
            broadcast.value["helper"] = cloudpickle.loads(broadcast.value["pickled"])
        return broadcast.value["helper"]

    return get_helper


def counts_to_offsets(counts: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def positions_within_groups(counts: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its group, given the sizes of consecutive groups."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def build_list_array(
    values: np.ndarray | pa.Array, counts: np.ndarray | Sequence[int]
) -> pa.ListArray:
    """Split flat ``values`` into consecutive lists with the lengths given by ``counts``."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )
