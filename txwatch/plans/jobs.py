"""Batch jobs: the periodic validation run, the CSV exports and the
analytical report."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txwatch import schemas as S
from txwatch.operators import documents, joins, reconcile, reports
from txwatch.sources import sinks
from txwatch.sources.tables import TableStore, new_run_folder, read_alerts, read_ledger, read_validated, seeded_store

MERCHANT_CSV_HEADER = ["Merchant Category", "Fraud Count", "Avg Fraud Amount", "Total Fraud Amount", "Fraud Types Count"]
CATEGORY_CSV_HEADER = ["merchant_category", "count"]


def validate(store: TableStore, ledger: DataFrame, alerts: DataFrame) -> tuple[DataFrame, int]:
    """Copy ledger rows without any alert into the store's validated table,
    skipping those already there; validation is never withdrawn.  Returns
    the inserted rows and their count, observed while they are written."""
    clean = joins.non_fraud_transactions(ledger, alerts)
    inserted = sinks.insert_if_absent(store, S.VALIDATED, clean, ["transaction_id"], S.LEDGER_SCHEMA)
    seen = Observation("validated_inserts")
    inserted.observe(seen, F.count(F.lit(1)).alias("n")).write.format("noop").mode("overwrite").save()
    return inserted, seen.get["n"]


def run_validation(store: TableStore, ledger: DataFrame, alerts: DataFrame) -> tuple[DataFrame, str]:
    """One validation run: insert clean rows, then write the clean-amount
    summary, the reconciliation report (with pass or fail and the inserted
    count) and fraud by merchant category over the updated tables, in a new
    folder of the store's ``runs``.  Safe to repeat: a second run inserts
    nothing.  Returns the inserted rows and the run's report folder."""
    inserted, count = validate(store, ledger, alerts)
    validated = store.read(S.VALIDATED, S.LEDGER_SCHEMA)
    folder = f"{store.path('runs')}/{uuid.uuid4().hex}"
    reports.clean_summary(ledger, alerts).coalesce(1).write.json(f"{folder}/clean_summary")
    recon = reconcile.etl_reconciliation(ledger, alerts, validated).withColumn("inserted", F.lit(count))
    recon.coalesce(1).write.json(f"{folder}/reconciliation_report")
    by_merchant = reports.fraud_transactions_by_category(ledger, alerts)
    by_merchant.coalesce(1).write.json(f"{folder}/fraud_by_merchant")
    return inserted, folder


def validation_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run validation over the stored tables (the validated table layered
    over the stored one); returns the rows it inserted."""
    store = seeded_store(spark, data_dir, "validation", [S.VALIDATED])
    inserted, _ = run_validation(store, read_ledger(spark, data_dir), read_alerts(spark, data_dir))
    return inserted


MERCHANT_CSV_SCHEMA = T.StructType(
    [
        T.StructField("merchant_category", T.StringType()),
        T.StructField("fraud_count", T.LongType()),
        T.StructField("avg_fraud_amount", T.DecimalType(38, 2)),
        T.StructField("total_fraud_amount", T.DecimalType(38, 2)),
        T.StructField("fraud_types_count", T.LongType()),
    ]
)


def merchant_summary_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the per-category fraud summary as one CSV file and read it
    back."""
    path = new_run_folder(spark, "merchant-csv")
    summary = reports.merchant_fraud_summary(read_ledger(spark, data_dir), read_alerts(spark, data_dir))
    sinks.write_single_csv(summary, path, MERCHANT_CSV_HEADER)
    return sinks.read_csv(spark, path, MERCHANT_CSV_SCHEMA)


CATEGORY_CSV_SCHEMA = T.StructType(
    [T.StructField("merchant_category", T.StringType()), T.StructField("count", T.LongType())]
)


def category_alert_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export matched alerts per non-NULL category as one CSV file and read
    it back."""
    path = new_run_folder(spark, "category-csv")
    counts = reports.alerts_by_category(read_ledger(spark, data_dir), read_alerts(spark, data_dir))
    counts = counts.filter(F.col("merchant_category").isNotNull())
    sinks.write_single_csv(counts, path, CATEGORY_CSV_HEADER)
    return sinks.read_csv(spark, path, CATEGORY_CSV_SCHEMA)


def analytical_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the analytical report, write it as a JSON document and read it
    back."""
    path = new_run_folder(spark, "analytical-report")
    doc = documents.analytical_report(read_ledger(spark, data_dir), read_alerts(spark, data_dir), read_validated(spark, data_dir))
    doc.write.json(path)
    return spark.read.schema(doc.schema).json(path)


def report_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fraud report as one JSON document and read it back."""
    path = new_run_folder(spark, "report")
    doc = documents.fraud_report(read_ledger(spark, data_dir), read_alerts(spark, data_dir), read_validated(spark, data_dir))
    doc.write.json(path)
    return spark.read.schema(doc.schema).json(path)
