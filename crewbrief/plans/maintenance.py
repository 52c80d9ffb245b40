"""Table maintenance for a store with frequent writes."""

from collections.abc import Iterable

from crewbrief import schemas
from crewbrief.schemas import Table
from crewbrief.sources.store import Store

MAX_UNCOMPACTED_FOLDERS = 8


def pack_tables(
    store: Store,
    tables: Iterable[Table] = schemas.TABLES,
    max_loose: int = MAX_UNCOMPACTED_FOLDERS,
    for_good: bool = True,
) -> None:
    """Compact the small folders left by frequent runs and merge their deltas, since both slow down every read."""
    with store.transaction() as txn:
        for table in tables:
            txn.pack(table, max_loose, for_good)
