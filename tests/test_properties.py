"""Invariants over small generated ledgers and alert sets (made-up rows)."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from txwatch import schemas as S
from txwatch.operators import joins, reconcile, rules

BASE = dt.datetime(2024, 1, 1, 10, 0)

ledger_rows = st.lists(
    st.tuples(
        st.sampled_from(["u1", "u2", "u3"]),
        st.integers(min_value=0, max_value=40),
        st.sampled_from(["Grocery", "Fuel", None]),
        st.one_of(st.none(), st.decimals(min_value=-100, max_value=9000, places=2)),
        st.sampled_from(["US", "GB", "DE", None]),
    ),
    min_size=1,
    max_size=25,
)
alert_picks = st.lists(st.tuples(st.integers(min_value=0, max_value=30), st.sampled_from(["HIGH_VALUE", "IMPOSSIBLE_TRAVEL", None])), max_size=20)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frames(spark, rows, picks):
    ledger = [(f"t{i}", u, BASE + dt.timedelta(minutes=m), c, a, loc, BASE) for i, (u, m, c, a, loc) in enumerate(rows)]
    alerts = [(i, "u1", f"t{k}" if k < 28 else None, t, BASE, "{}") for i, (k, t) in enumerate(picks)]
    return (spark.createDataFrame(ledger, S.LEDGER_SCHEMA), spark.createDataFrame(alerts, S.STORED_ALERT_SCHEMA))


@SETTINGS
@given(ledger_rows, alert_picks)
def test_clean_and_flagged_partition_the_ledger(spark, rows, picks):
    ledger, alerts = _frames(spark, rows, picks)
    clean = {r.transaction_id for r in joins.non_fraud_transactions(ledger, alerts).collect()}
    flagged = {r.transaction_id for r in joins.flagged_transactions(ledger, alerts).collect()}
    assert clean.isdisjoint(flagged)
    assert clean | flagged == {f"t{i}" for i in range(len(rows))}


@SETTINGS
@given(ledger_rows, alert_picks)
def test_transaction_grain_balances_on_correct_data(spark, rows, picks):
    ledger, alerts = _frames(spark, rows, picks)
    validated = joins.non_fraud_transactions(ledger, alerts)
    assert reconcile.etl_reconciliation(ledger, alerts, validated, grain="transaction").collect()[0].balanced
    fin = reconcile.financial_reconciliation(ledger, alerts, validated, grain="transaction").collect()[0]
    assert fin.reconciled and fin.count_difference == 0 and fin.amount_difference == Decimal("0.00")


@SETTINGS
@given(ledger_rows)
def test_travel_alerts_only_in_multi_location_windows(spark, rows):
    ledger, _ = _frames(spark, rows, [])
    alerts = rules.ledger_alerts(ledger).filter("fraud_type = 'IMPOSSIBLE_TRAVEL'").collect()
    by_key = {}
    for u, m, _, _, loc in rows:
        for start_min in {m - m % 5, m - m % 5 - 5}:
            by_key.setdefault((u, start_min), set()).add(loc)
    expected = set()
    for i, (u, m, _, _, _) in enumerate(rows):
        for start_min in {m - m % 5, m - m % 5 - 5}:
            if len(by_key[(u, start_min)] - {None}) > 1:
                expected.add((f"t{i}", BASE + dt.timedelta(minutes=start_min)))
    assert {(a.transaction_id, a.window_start) for a in alerts} == expected
