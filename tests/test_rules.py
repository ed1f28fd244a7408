"""The fraud rules and the reconciliations on small made-up rows."""

import datetime as dt
from decimal import Decimal

import pytest

from txwatch import schemas as S
from txwatch.operators import reconcile, rules


def _ledger(spark, rows):
    full = [(tid, user, dt.datetime(2024, 1, 1, 10, m), "Grocery", None if amt is None else Decimal(amt), loc,
             dt.datetime(2024, 1, 1, 10, m)) for tid, user, m, amt, loc in rows]
    return spark.createDataFrame(full, S.LEDGER_SCHEMA)


def test_threshold_is_strict(spark):
    rows = [("t1", "u", 0, "5000.00", "USA"), ("t2", "u", 0, None, "USA"), ("t3", "u", 0, "5000.01", "USA")]
    hits = {r.transaction_id for r in rules.high_value(_ledger(spark, rows)).collect()}
    assert hits == {"t3"}
    wire = spark.createDataFrame([("a", 5000.004), ("b", 5000.0), ("c", None), ("d", float("nan"))], "transaction_id string, amount double")
    assert {r.transaction_id for r in rules.high_value(wire).collect()} == {"a"}


ALIGNMENT = [
    ((1, "USA"), (3, "UK"), 4, 2),
    ((0, "USA"), (5, "UK"), 2, 2),
    ((1, "USA"), (8, "UK"), 2, 2),
    ((4, "USA"), (11, "UK"), 0, 0),
    ((9, "USA"), (11, "UK"), 2, 0),
    ((0, "USA"), (10, "UK"), 0, 0),
    ((1, "USA"), (3, None), 0, 0),
]


@pytest.mark.parametrize("first,second,sliding,tumbling", ALIGNMENT)
def test_window_alignment(spark, first, second, sliding, tumbling):
    led = _ledger(spark, [("t1", "u", first[0], "1", first[1]), ("t2", "u", second[0], "1", second[1])])
    assert rules.impossible_travel_alerts(led).count() == sliding
    assert rules.impossible_travel_alerts(led, slide=None).count() == tumbling


def _fan_out(spark):
    led = _ledger(spark, [("a1", "a", 1, "6000", "USA"), ("a2", "a", 3, "100", "UK"), ("b1", "b", 1, "50", "USA")])
    alerts = rules.ledger_alerts(led)
    validated = led.filter("transaction_id = 'b1'")
    return led, alerts, validated


def test_fan_out_etl(spark):
    led, alerts, validated = _fan_out(spark)
    assert alerts.count() == 5
    r = reconcile.etl_reconciliation(led, alerts, validated).collect()[0]
    assert (r.total_ingest, r.fraud_total, r.validated_total, r.balanced) == (6150.0, 18200.0, 50.0, False)
    t = reconcile.etl_reconciliation(led, alerts, validated, grain="transaction").collect()[0]
    assert (t.fraud_total, t.balanced) == (6100.0, True)


def test_fan_out_financial(spark):
    led, alerts, validated = _fan_out(spark)
    r = reconcile.financial_reconciliation(led, alerts, validated).collect()[0]
    assert (r.fraud_count, round(r.fraud_pct, 2), r.count_difference, r.amount_difference, r.reconciled) == (
        2, 66.67, 0, Decimal("12100.00"), False)


def test_fan_out_metrics(spark):
    led, alerts, validated = _fan_out(spark)
    r = reconcile.reconciliation_metrics(led, alerts, validated).collect()[0]
    assert (r.fraud_amount, r.expected_validated, r.validation_gap, round(r.fraud_rate, 2)) == (
        Decimal("6000.00"), -2, -3, 166.67)
    assert (r.amount_reconciliation, r.reconciled) == (Decimal("100.00"), False)
    status = {x.status: x for x in reconcile.status_distribution(reconcile.reconciliation_metrics(led, alerts, validated)).collect()}
    assert status["Pending"]["count"] == 0 and status["Pending"]["amount"] == Decimal("100.00")


def test_empty_tables_give_zeros(spark):
    led = _ledger(spark, [])
    alerts = rules.ledger_alerts(led)
    r = reconcile.reconciliation_metrics(led, alerts, led).collect()[0]
    assert (r.total_transactions, r.total_amount, r.fraud_rate, r.reconciled) == (0, Decimal("0.00"), 0.0, True)
    e = reconcile.etl_reconciliation(led, alerts, led).collect()[0]
    assert (e.total_ingest, e.balanced, e.fraud_by_category) == (0.0, True, [])
