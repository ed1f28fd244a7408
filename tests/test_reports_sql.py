"""Each report against its SQL statement, on a regular and an odd data set
(the odd one has NULLs, repeated rows and repeated keys)."""

import pytest

from tests.compare import assert_same_rows, data_dir, duckdb_over, rows_of_spark, rows_of_sql
from txwatch.plans import reports as R

REPORTS = [
    "transaction_totals", "transaction_profile", "transactions_by_category", "processing_latency",
    "validated_totals", "alert_totals", "alerts_by_type", "fraud_type_share", "duplicate_alerts",
    "alerted_transactions", "transactions_with_alerts", "alerts_with_transactions", "non_fraud_transactions",
    "flag_fraud", "orphan_alerts", "stale_validations", "fraud_amount_by_type", "fraud_impact",
    "alerts_by_category", "fraud_transactions_by_category", "fraud_by_category", "fraud_by_category_by_transaction",
    "merchant_fraud_summary", "fraud_totals", "detection_latency", "fraud_timeseries", "high_risk_users",
    "fraud_rate_by_category", "fraud_rate_by_category_by_transaction", "category_risk_bands", "hourly_pattern",
    "hourly_pattern_by_transaction", "overall_fraud_rate", "clean_summary", "category_comparison",
    "category_scorecard", "etl_reconciliation", "etl_reconciliation_by_transaction", "financial_reconciliation",
    "financial_reconciliation_by_transaction", "reconciliation_metrics", "status_distribution", "executive_summary", "fraud_trend_report",
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request):
    return request.param


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, scale, name):
    folder = data_dir(scale)
    sql = getattr(R, name.upper() + "_SQL")
    df = getattr(R, name)(spark, folder)
    assert_same_rows(rows_of_spark(df), rows_of_sql(duckdb_over(folder), sql))


def test_daily_profile_is_close(spark):
    folder = data_dir("sf0.01")
    got = {r["event_date"]: r for r in R.approx_transaction_profile(spark, folder).collect()}
    exact = duckdb_over(folder).execute(
        "SELECT (timezone('UTC', event_time))::DATE AS d, count(*), coalesce(sum(amount), 0),"
        " count(DISTINCT user_id), count(DISTINCT merchant_category) FROM ledger GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    for d, n, total, users, cats in exact:
        r = got[d]
        assert r["tx_count"] == n and r["total_amount"] == total
        assert abs(r["approx_unique_users"] - users) <= 0.05 * users
        assert abs(r["approx_category_count"] - cats) <= 0.05 * cats
