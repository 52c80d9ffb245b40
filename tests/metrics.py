"""Count the rows that Spark tasks read, write and shuffle, using a dedicated event log."""

import json
import tempfile
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace


@contextmanager
def rows_moved(spark, scratch_folder):
    """Yield an object that is populated on exit with the block's ``scanned``, ``written`` and ``shuffled`` row counts."""
    sc = spark._jsc.sc()
    jvm = spark._jvm
    log_dir = Path(tempfile.mkdtemp(dir=scratch_folder))
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    row_counts = SimpleNamespace()
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield row_counts
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    with open(log_dir / "events") as event_log:
        task_metrics = [
            json.loads(line)["Task Metrics"]
            for line in event_log
            if '"Task Metrics"' in line
        ]
    row_counts.scanned = sum(
        task["Input Metrics"]["Records Read"] for task in task_metrics
    )
    row_counts.written = sum(
        task["Output Metrics"]["Records Written"] for task in task_metrics
    )
    row_counts.shuffled = sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"]
        for task in task_metrics
    )
