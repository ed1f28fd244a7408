"""Batch jobs: the validation run, the exports and the report documents."""

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, data_dir, duckdb_over, norm, rows_of_spark, rows_of_sql
from txwatch import schemas as S
from txwatch.operators import documents
from txwatch.plans import jobs, retention
from txwatch.plans import reports as R
from txwatch.sources.tables import TableStore, new_run_folder, read_alerts, read_ledger, read_validated, seeded_store


def test_validation_inserts_clean_rows_once(spark):
    folder = data_dir("odd")
    ledger, alerts = read_ledger(spark, folder), read_alerts(spark, folder)
    store = seeded_store(spark, folder, "test-validation", [S.VALIDATED])
    inserted, count = jobs.validate(store, ledger, alerts)
    want = rows_of_sql(duckdb_over(folder), R.NON_FRAUD_TRANSACTIONS_SQL + """
        AND NOT EXISTS (SELECT 1 FROM validated_transactions v WHERE v.transaction_id = t.transaction_id)""")
    assert_same_rows(rows_of_spark(inserted), want)
    assert count == len(want)
    again, count2 = jobs.validate(store, ledger, alerts)
    assert again.count() == 0 and count2 == 0
    before = read_validated(spark, folder).count()
    assert store.read(S.VALIDATED, S.LEDGER_SCHEMA).count() == before + len(want)


def test_validation_job_writes_its_reports(spark):
    folder = data_dir("sf0.01")
    store = seeded_store(spark, folder, "test-validation-run", [S.VALIDATED])
    inserted, reports_at = jobs.run_validation(store, read_ledger(spark, folder), read_alerts(spark, folder))
    recon = spark.read.json(f"{reports_at}/reconciliation_report").collect()[0]
    assert recon["inserted"] == inserted.count()
    assert spark.read.json(f"{reports_at}/fraud_by_merchant").count() > 0
    assert spark.read.json(f"{reports_at}/clean_summary").filter(F.col("is_total")).count() == 1
    again, _ = jobs.run_validation(store, read_ledger(spark, folder), read_alerts(spark, folder))
    assert again.count() == 0


def test_csv_exports_read_back(spark):
    folder = data_dir("odd")
    back = jobs.merchant_summary_csv_job(spark, folder)
    assert_same_rows(rows_of_spark(back), rows_of_sql(duckdb_over(folder), R.MERCHANT_FRAUD_SUMMARY_SQL))
    cats = jobs.category_alert_csv_job(spark, folder)
    want = [r for r in rows_of_sql(duckdb_over(folder), R.ALERTS_BY_CATEGORY_SQL) if r[0] is not None]
    assert_same_rows(rows_of_spark(cats), want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fraud_report_equals_its_reports(spark, scale):
    folder = data_dir(scale)
    doc = jobs.report_document(spark, folder).first()
    one = lambda name: {k: norm(v) for k, v in getattr(R, name)(spark, folder).first().asDict().items()}
    for section, names, lists in [
        ("transaction_stats", ["transaction_totals"], {"by_category": "transactions_by_category"}),
        ("fraud_stats", ["alert_totals", "overall_fraud_rate"],
         {"by_type": "alerts_by_type", "amount_by_type": "fraud_amount_by_type", "by_category": "alerts_by_category"}),
        ("validation_stats", ["validated_totals"], {}),
        ("performance_stats", ["processing_latency", "detection_latency"], {}),
    ]:
        got = doc[section].asDict()
        for key, name in lists.items():
            assert_same_rows([tuple(map(norm, r)) for r in got.pop(key)], rows_of_spark(getattr(R, name)(spark, folder)))
        want = {k: v for name in names for k, v in one(name).items()}
        assert {k: norm(v) for k, v in got.items()} == pytest.approx(want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_analytical_report_equals_its_reports(spark, scale):
    folder = data_dir(scale)
    doc = jobs.analytical_report_job(spark, folder).first()
    assert_same_rows([tuple(map(norm, doc["executive_summary"]))], rows_of_spark(R.executive_summary(spark, folder)))
    for section, name in [
        ("status_distribution", "status_distribution"), ("category_scorecard", "category_scorecard"),
        ("hourly_pattern", "hourly_pattern"), ("high_risk_users", "high_risk_users"), ("risk_bands", "category_risk_bands"),
    ]:
        want = getattr(R, name)(spark, folder)
        got = [tuple(norm(r[c]) for c in doc[section][0].asDict()) for r in doc[section]] if doc[section] else []
        assert_same_rows(got, rows_of_spark(want.select(*doc[section][0].asDict()) if got else want))


def test_report_documents_of_empty_tables(spark):
    tables = [read(spark, data_dir("odd")).limit(0) for read in (read_ledger, read_alerts, read_validated)]
    report = documents.fraud_report(*tables).first()
    assert report["transaction_stats"]["tx_count"] == 0 and report["fraud_stats"]["fraud_rate_percent"] == 0
    report = documents.analytical_report(*tables).first()
    assert report["executive_summary"]["unique_users"] == 0 and report["high_risk_users"] == []


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_retention_keeps_totals_and_repeats(spark, scale):
    folder = data_dir(scale)
    tables = {S.LEDGER: S.LEDGER_SCHEMA, S.ALERTS: S.STORED_ALERT_SCHEMA, S.VALIDATED: S.LEDGER_SCHEMA}
    old = seeded_store(spark, folder, "test-retention", list(tables))
    first, second = (TableStore(spark, new_run_folder(spark, "test-retained")) for _ in range(2))
    totals = retention.apply_retention(old, first)
    con = duckdb_over(folder)
    assert_same_rows(rows_of_spark(totals), rows_of_sql(con, retention.RETENTION_SQL))
    assert totals.count() > 0
    con.execute("CREATE TABLE gone AS SELECT transaction_id FROM ledger WHERE timezone('UTC', event_time)::DATE < (SELECT max(timezone('UTC', event_time)::DATE) FROM ledger) - 14")
    for name, schema in tables.items():
        want = rows_of_sql(con, f"SELECT {', '.join(schema.names)} FROM {name} WHERE transaction_id IS NULL OR transaction_id NOT IN (SELECT * FROM gone)")
        assert_same_rows(rows_of_spark(first.read(name, schema)), want)
    assert retention.apply_retention(first, second).count() == 0
    for name, schema in (tables | {retention.TOTALS: retention.TOTALS_SCHEMA}).items():
        assert_same_rows(rows_of_spark(second.read(name, schema)), rows_of_spark(first.read(name, schema)))
