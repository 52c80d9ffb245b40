"""Maintain streaming counts of the work feed's replies, failures and items per road and hour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, size
from pyspark.sql.streaming import StreamingQuery

from crewbrief import schemas
from crewbrief.functions.times import hour_start
from crewbrief.operators.scope import with_road
from crewbrief.sources.store import Store, Transaction
from crewbrief.sources.work_items import decode_replies
from crewbrief.streaming.sink import start_feed_stream

UNKNOWN_ROAD = 0
_COUNT_COLUMNS = ("n_replies", "n_transport", "n_unusable", "n_items")


def start_feed_health(
    store: Store, feed_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates the hourly counts. A late reply counts towards the hour in which it was fetched.

    The counts are additive, so the output table is the only state and no watermark is needed to
    close an hourly window. Replies are pre-aggregated per enterprise before they are joined to their road.
    """
    problem = col("problem")

    def update_counts(txn: Transaction, batch_df: DataFrame) -> None:
        replies_df = decode_replies(batch_df).withColumn(
            "hour_start", hour_start(col("fetched_at"))
        )
        enterprise_counts_df = replies_df.groupBy("pred_id", "hour_start").agg(
            count("*").alias("n_replies"),
            count_if(problem == "transport").alias("n_transport"),
            count_if(problem != "transport").alias("n_unusable"),
            F.sum(size("items")).alias("n_items"),
        )
        new_counts_df = with_road(
            enterprise_counts_df, store.read(schemas.ENTERPRISES)
        ).fillna({"dor_kod": UNKNOWN_ROAD})
        counts_df = store.read(schemas.FEED_HEALTH).unionByName(
            new_counts_df.drop("pred_id")
        )
        totals_df = counts_df.groupBy(*schemas.FEED_HEALTH.keys).agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        )
        txn.replace(schemas.FEED_HEALTH, totals_df)

    return start_feed_stream(
        store, "feed_health", schemas.WORK_FEED, feed_df, update_counts, interval
    )
