"""Batch detection against its SQL statement."""

import pytest

from tests.compare import assert_same_rows, data_dir, duckdb_over, rows_of_spark, rows_of_sql
from txwatch.plans import detection as D

QUERIES = [
    "high_value_alerts", "multi_location_windows", "multi_location_tumbling", "impossible_travel_alerts",
    "impossible_travel_tumbling_alerts", "backfill_detection", "missing_alert_audit", "watermark_dropped_rows",
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_detection_matches_sql(spark, scale, name):
    folder = data_dir(scale)
    df = getattr(D, name)(spark, folder)
    assert_same_rows(rows_of_spark(df), rows_of_sql(duckdb_over(folder), getattr(D, name.upper() + "_SQL")))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(D.detect_fraud, D.DETECTED_ALERTS_SQL), (D.append_alerts_dedup, D.STORED_ALERTS_SQL)])
def test_alert_rows_match_sql(spark, scale, job, sql):
    """Details and ids aside, which are texts made from these columns."""
    folder = data_dir(scale)
    df = job(spark, folder).select("user_id", "transaction_id", "fraud_type", "window_start")
    assert_same_rows(rows_of_spark(df), rows_of_sql(duckdb_over(folder), sql))
