"""Traces, audits, exports and the complete run."""

import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, data_dir, duckdb_over, rows_of_spark, rows_of_sql
from txwatch import schemas as S
from txwatch.operators import audits, ingest, pseudonyms
from txwatch.plans import detection, review
from txwatch.sources.tables import read_alerts, read_ledger, read_messages, seeded_store, stored


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["transaction_trace", "alert_fairness_audit", "rule_sensitivity_report"])
def test_review_matches_sql(spark, scale, name):
    folder = data_dir(scale)
    got = rows_of_spark(getattr(review, name)(spark, folder))
    assert_same_rows(got, rows_of_sql(duckdb_over(folder), getattr(review, f"{name.upper()}_SQL")))


def test_usual_settings_flag_what_the_backfill_flags(spark):
    folder = data_dir("sf0.01")
    usual = {r.fraud_type: r.flagged_transactions for r in review.rule_sensitivity_report(spark, folder).filter("setting in (10, 5000)").collect()}
    called = detection.backfill_detection(spark, folder).groupBy("fraud_type").agg(F.count_distinct("transaction_id").alias("n"))
    assert usual == {r.fraud_type: r.n for r in called.collect()}


def test_global_rank_with_ties_and_odd_sizes(spark):
    rows = spark.range(0, 1000, 1, 7).select((F.col("id") % 3).alias("x"), F.col("id").alias("y"))
    ranked = audits.with_global_rank(rows, ["x", "y"]).orderBy("position").collect()
    assert [(r.x, r.y) for r in ranked] == sorted((i % 3, i) for i in range(1000))
    assert [r.position for r in ranked] == list(range(1, 1001))
    assert audits.with_global_rank(rows.limit(0), ["x", "y"]).collect() == []


def test_export_keeps_joins_and_hides_people(spark, capsys):
    folder = data_dir("odd")
    secret = b"made up for this test"
    ledger, alerts = read_ledger(spark, folder), read_alerts(spark, folder)
    exported = pseudonyms.pseudonymised_ledger(ledger, secret)
    of = lambda text: None if text is None else hmac.new(secret, text.encode(), hashlib.sha256).hexdigest()
    want = {r.transaction_id: (of(r.user_id), of(r.location)) for r in ledger.collect()}
    assert {r.transaction_id: (r.user_token, r.location_token) for r in exported.collect()} == want
    out = pseudonyms.pseudonymised_alerts(alerts, secret)
    tokens = {r.alert_id: r for r in out.collect()}
    users = {r.user_id for r in alerts.collect()} | {r.user_id for r in ledger.collect()}
    for r in alerts.collect():
        assert tokens[r.alert_id].user_token == of(r.user_id)
        details = tokens[r.alert_id].details or ""
        assert "location" not in details and "user" not in details and not any(u in details for u in users if u)
    exported.explain(True)
    out.explain(True)
    plans = capsys.readouterr().out
    inner = bytes(b ^ 0x36 for b in secret.ljust(64, b"\0"))
    assert "Scan" in plans and secret.decode() not in plans and secret.hex() not in plans.lower() and inner.hex() not in plans.lower()
    first, second = (review.pseudonymised_export_job(spark, folder).agg(F.min("user_token")).first()[0] for _ in range(2))
    assert first != second


def test_complete_run_balances_and_repeats(spark):
    folder = data_dir("odd")
    store = seeded_store(spark, folder, "test-complete", [S.LEDGER, S.VALIDATED])
    tables = {"quarantine": S.QUARANTINE_SCHEMA, S.LEDGER: S.LEDGER_SCHEMA, S.ALERTS: S.DETECTED_ALERT_SCHEMA, S.VALIDATED: S.LEDGER_SCHEMA}
    results = []
    for _ in range(2):
        balance = review.run_everything(store, read_messages(spark, folder), read_alerts(spark, folder))
        results.append((rows_of_spark(balance.orderBy("event_date")), {t: store.read(t, s).count() for t, s in tables.items()}))
    assert results[0] == results[1]
    balance, counts = results[0]
    assert sum(r[1] for r in balance) == counts[S.LEDGER] and sum(r[5] for r in balance) == counts[S.VALIDATED]
    accepted = ingest.accepted_messages(ingest.parse_messages(read_messages(spark, folder)))
    fresh = accepted.join(read_ledger(spark, folder), "transaction_id", "left_anti").select("transaction_id").distinct().count()
    assert counts[S.LEDGER] == read_ledger(spark, folder).count() + fresh
    con = duckdb_over(folder)
    flagged = {r[0] for r in rows_of_sql(con, "SELECT transaction_id FROM fraud_alerts")} | {r.transaction_id for r in store.read(S.ALERTS, S.DETECTED_ALERT_SCHEMA).collect()}
    ledger = store.read(S.LEDGER, S.LEDGER_SCHEMA).collect()
    assert sum(r[3] for r in balance) == sum(r.transaction_id in flagged for r in ledger)


def test_complete_run_keeps_only_rejected_bodies(spark, monkeypatch):
    folder, kept = data_dir("odd"), {}

    def keep(rows, job):
        kept[job] = stored(rows, job)
        return kept[job]

    monkeypatch.setattr(review, "stored", keep)
    store = seeded_store(spark, folder, "test-bodies", [S.LEDGER, S.VALIDATED])
    review.run_everything(store, read_messages(spark, folder), read_alerts(spark, folder))
    messages = kept["classified-messages"]
    assert messages.filter("reject_reason is null").count() > 0 == messages.filter("reject_reason is null and value is not null").count()
    quarantined = store.read("quarantine", S.QUARANTINE_SCHEMA)
    assert quarantined.count() > 0 == quarantined.filter("value is null").count()
