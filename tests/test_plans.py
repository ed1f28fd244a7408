"""Physical-plan checks: the work stays in the JVM, scans read only the
columns they need and take the filters they can, and joins of fact rows are
equi-joins, never cartesian products."""

import pytest
from pyspark.sql import functions as F

from tests.compare import data_dir
from txwatch.operators import rules
from txwatch.plans import detection, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOIN_REPORTS = [
    reports.alerted_transactions, reports.fraud_by_category, reports.merchant_fraud_summary,
    reports.high_risk_users, reports.fraud_rate_by_category, reports.hourly_pattern_by_transaction,
    reports.orphan_alerts, reports.category_comparison, reports.fraud_timeseries,
]


@pytest.mark.parametrize("job", JOIN_REPORTS, ids=lambda f: f.__name__)
def test_joins_prune_and_filter(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert "details" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "IsNotNull(transaction_id)" in plan


def test_join_splits_a_heavy_user(spark):
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    for name, value in small.items():
        spark.conf.set(name, value)
    try:
        # Made-up transactions: one user sends nine tenths of them within a window, from two places.
        rows = spark.range(0, 40_000, 1, 8).select(
            F.when(F.col("id") % 10 > 0, "heavy").otherwise(F.concat(F.lit("u"), "id")).alias("user_id"),
            F.col("id").cast("string").alias("transaction_id"),
            F.timestamp_seconds(F.lit(1_711_000_200)).alias("event_time"),
            F.when(F.col("id") % 2 == 0, "DE").otherwise("FR").alias("location"),
        )
        hits = rules.impossible_travel_alerts(rows, slide=None)
        assert len(hits.collect()) == 36_000
        assert "skew=true" in _plan(hits)
    finally:
        for name in small:
            spark.conf.unset(name)


@pytest.mark.parametrize("job", [detection.detect_fraud, detection.impossible_travel_alerts, detection.watermark_dropped_rows])
def test_rules_read_parsed_messages(spark, job):
    assert "from_json" not in _plan(job(spark, data_dir("sf0.001")))
