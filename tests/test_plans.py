"""Tests for physical plan properties that affect scalability."""

import inspect
import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from crewbrief.operators.lookups import first_per_key, lookup
from crewbrief.queries import discover_queries
from crewbrief.session import get_shared_dir

# Queries that write are excluded from plan checks because their final plan is only a scan of the output.
WRITER_PREFIXES = """
    archive_history poll_master_data
    audit_log backfill_contacts deliver_statuses enrolment_retry export_changes failure_risk_model feed_errors
    intake_assignments journal_append journal_compact merge_ person_link poll_work publish_reports reconcile_results
    register_ reject_rows run_ service_lookup settings_ status_outbox stream_ sync_master_data table_write
    work_request_encode
""".split()
READ_ONLY = [
    name for name in discover_queries() if not name.startswith(tuple(WRITER_PREFIXES))
]


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_avoids_cross_joins_global_windows_and_repeated_parsing(
    spark, sample_dir, name
):
    plan = get_physical_plan(
        discover_queries()[name](spark, str(sample_dir / "sf0.001"))
    )
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)
    assert plan.count("from_xml(") <= 1 and plan.count("ArrowEvalPython") <= 1


def test_all_queries_accept_state_dir_as_third_parameter():
    assert all(
        list(inspect.signature(query).parameters)[2] == "state_dir"
        for query in discover_queries().values()
    )


def test_predicate_pushdown_and_column_pruning(spark, sample_dir, set_conf):
    set_conf({"spark.sql.maxMetadataStringLength": "1000"})
    queries = discover_queries()
    input_dir = str(sample_dir / "sf0.001")
    assert "EqualTo(form_id,21530902)" in get_physical_plan(
        queries["change_classify"](spark, input_dir)
    )
    assert "EqualTo(docform_id,10001)" in get_physical_plan(
        queries["active_crews"](spark, input_dir)
    )
    transition_plan = get_physical_plan(queries["status_transition"](spark, input_dir))
    assert (
        "EqualTo(kind,result)" in transition_plan
        and "IsNull(sdo_evaluation)" in transition_plan
    )
    assert (
        "ReadSchema: struct<jp_id:bigint,sdo_content_designer:int>" in transition_plan
    )


def test_lookup_between_aggregations_uses_skew_join(spark, set_conf):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    skewed_df = spark.range(90000, numPartitions=8).withColumn(
        "key", greatest(col("id") - 30000, lit(0))
    )
    lookup_df = first_per_key(
        spark.range(90000).select(col("id").alias("key"), lit(2).alias("n")),
        ["key"],
        ["n"],
    )
    totals_df = (
        lookup(skewed_df, lookup_df, ["key"])
        .groupBy("key")
        .agg(F.sum(col("n") * col("id")))
    )
    assert len(totals_df.collect()) == 60000
    assert "skew=true" in get_physical_plan(totals_df)


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
