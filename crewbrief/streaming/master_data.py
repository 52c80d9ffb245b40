"""Update the master tables incrementally as their snapshot pages arrive."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from crewbrief.plans.master_data import merge_pages, merge_reader, sync_master_data
from crewbrief.schemas import MASTER_FEED
from crewbrief.sources.snapshots import FormSpec
from crewbrief.sources.store import Store
from crewbrief.streaming.sink import start_feed_stream


def start_merge(
    store: Store, pages_df: DataFrame, form: FormSpec, interval: str | None = None
) -> StreamingQuery:
    """Merge a stream of master-feed pages, and the pages landed by fetches, into the form's table.

    Each row tracks its source snapshot row, so neither a late page nor a duplicate page can
    overwrite a newer snapshot, regardless of micro-batch boundaries.
    """
    form_pages_df = pages_df.where(col("form_id") == form.form_id)
    merge_fn = partial(merge_pages, form=form)
    return start_feed_stream(
        store,
        merge_reader(form),
        MASTER_FEED,
        form_pages_df,
        merge_fn,
        interval,
        locks=[store.master_lock],
    )


def start_sync(
    store: Store, pages_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Sync all six tables whenever new pages arrive from ``pages_df`` or from a fetch.

    The sync tracks its own offsets, so it counts each page once whether a stream or a batch job runs it.
    """
    sync_fn = partial(sync_master_data, store)
    return start_feed_stream(
        store,
        "sync",
        MASTER_FEED,
        pages_df,
        lambda *_: None,
        interval,
        sync_fn,
        [store.master_lock],
    )
