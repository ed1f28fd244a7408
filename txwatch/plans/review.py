"""Jobs that look across tables: traces, audits, exports and the complete run."""

from __future__ import annotations

import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch import schemas as S
from txwatch.functions import utc_date
from txwatch.operators import audits, documents, ingest, joins, pseudonyms, reconcile, reports, rules
from txwatch.plans import detection, jobs
from txwatch.plans.ingest import PARSED_MESSAGES_SQL, QUARANTINE
from txwatch.sources import sinks
from txwatch.sources.tables import TableStore, new_run_folder, read_alerts, read_ledger, read_messages, read_table, read_validated, seeded_store, stored

TRANSACTION_TRACE_SQL = PARSED_MESSAGES_SQL + """
, m AS (SELECT transaction_id, count(*) AS n, min(broker_time) AS t FROM outcomes WHERE reject_reason IS NULL GROUP BY 1),
a AS (SELECT transaction_id, count(*) AS n, min(detection_time) AS t FROM fraud_alerts WHERE transaction_id IS NOT NULL GROUP BY 1),
ids AS (SELECT transaction_id FROM m UNION SELECT transaction_id FROM ledger UNION SELECT transaction_id FROM a
        UNION SELECT transaction_id FROM validated_transactions)
SELECT i.transaction_id, coalesce(m.n, 0), m.t, l.transaction_id IS NOT NULL, l.processing_time, coalesce(a.n, 0), a.t,
       v.transaction_id IS NOT NULL,
       CASE WHEN l.transaction_id IS NULL THEN 'Missing' WHEN a.n > 0 THEN 'Fraud' WHEN v.transaction_id IS NOT NULL THEN 'Validated'
            ELSE 'Pending' END
FROM ids i LEFT JOIN m USING (transaction_id) LEFT JOIN ledger l USING (transaction_id) LEFT JOIN a USING (transaction_id)
LEFT JOIN validated_transactions v USING (transaction_id)
"""


def transaction_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction id with its messages, ledger row, alerts and status."""
    accepted = ingest.accepted_messages(ingest.parse_messages(read_messages(spark, data_dir)))
    return audits.transaction_trace(accepted, read_ledger(spark, data_dir), read_alerts(spark, data_dir), read_validated(spark, data_dir))


ALERT_FAIRNESS_AUDIT_SQL = """
WITH t AS (SELECT *, transaction_id IN (SELECT transaction_id FROM fraud_alerts WHERE transaction_id IS NOT NULL) AS f FROM ledger),
homes AS (SELECT user_id, location, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, location) AS k
          FROM ledger WHERE location IS NOT NULL GROUP BY 1, 2),
users AS (SELECT user_id, row_number() OVER (ORDER BY coalesce(sum(amount), 0), user_id) AS p, count(*) OVER () AS n FROM ledger GROUP BY 1),
placed AS (SELECT 'location' AS dimension, h.location AS segment, u.user_id FROM users u LEFT JOIN homes h ON h.user_id = u.user_id AND k = 1
           UNION ALL SELECT 'spending', (1 + 4 * (p - 1) // n)::VARCHAR, user_id FROM users),
g AS (SELECT dimension, segment, count(DISTINCT t.user_id) AS users, count(*) AS n, count(*) FILTER (f) AS hits FROM placed JOIN t USING (user_id) GROUP BY 1, 2)
SELECT dimension, segment, users, n, hits, 100.0 * hits / n,
       (100.0 * hits / n) / nullif((SELECT 100.0 * count(*) FILTER (f) / count(*) FROM t), 0)
FROM g
"""


def alert_fairness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of flagged transactions by the users' home and spending."""
    return audits.alert_fairness(read_ledger(spark, data_dir), read_alerts(spark, data_dir))


def _sensitivity_sql() -> str:
    high = [f"SELECT 'HIGH_VALUE' AS fraud_type, {t} AS setting, * FROM ledger WHERE amount > {t}" for t in rules.THRESHOLDS]
    travel = [
        f"""SELECT DISTINCT 'IMPOSSIBLE_TRAVEL', {m}, l.* FROM ledger l JOIN (
            SELECT user_id, time_bucket(INTERVAL {m * 30} SECOND, event_time) - to_seconds({m * 30} * k) AS s FROM ledger, range(2) r(k)
            GROUP BY 1, 2 HAVING count(DISTINCT location) > 1) w
            ON w.user_id = l.user_id AND l.event_time >= s AND l.event_time < s + to_seconds({m * 60})"""
        for m in rules.WINDOW_MINUTES
    ]
    settings = [f"('HIGH_VALUE', {t})" for t in rules.THRESHOLDS] + [f"('IMPOSSIBLE_TRAVEL', {m})" for m in rules.WINDOW_MINUTES]
    return f"""WITH hits AS ({" UNION ALL ".join(high + travel)})
    SELECT s.fraud_type, s.setting, count(h.transaction_id), count(DISTINCT h.user_id), coalesce(sum(h.amount), 0),
           coalesce(100.0 * count(h.transaction_id) / nullif((SELECT count(*) FROM ledger), 0), 0)
    FROM (VALUES {", ".join(settings)}) s(fraud_type, setting) LEFT JOIN hits h USING (fraud_type, setting) GROUP BY 1, 2"""


RULE_SENSITIVITY_REPORT_SQL = _sensitivity_sql()


def rule_sensitivity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the ledger each rule flags at other thresholds and windows."""
    return rules.rule_sensitivity(read_ledger(spark, data_dir))


def export_pseudonymised(ledger: DataFrame, alerts: DataFrame, secret: bytes, folder: str) -> None:
    """Write ledger and alerts with the same tokens to ``folder``."""
    pseudonyms.pseudonymised_ledger(ledger, secret).write.parquet(f"{folder}/ledger")
    pseudonyms.pseudonymised_alerts(alerts, secret).write.parquet(f"{folder}/alerts")


def pseudonymised_export_job(spark: SparkSession, data_dir: str, secret: bytes | None = None) -> DataFrame:
    """Export ledger and alerts with tokens for users and locations; returns
    the exported ledger.

    The same ``secret`` gives the same tokens on every run.  Without one the run
    draws its own and forgets it, so its tokens match no other export.
    """
    folder = new_run_folder(spark, "pseudonymised-export")
    export_pseudonymised(read_ledger(spark, data_dir), read_alerts(spark, data_dir), secret or secrets.token_bytes(32), folder)
    return spark.read.parquet(f"{folder}/ledger")


def balance_by_date(ledger: DataFrame, alerts: DataFrame, validated: DataFrame) -> DataFrame:
    """Per UTC event date the ledger's amount against what is flagged and what
    is validated; each transaction counts once."""
    rows = joins.mark_flagged(ledger.select("transaction_id", "event_time", "amount"), alerts).withColumn("of", F.lit("ledger"))
    both = rows.unionByName(validated.select("transaction_id", "event_time", "amount", F.lit(False).alias("is_flagged"), F.lit("validated").alias("of")))
    figures = []
    for name, which in (("total", F.col("of") == "ledger"), ("flagged", F.col("is_flagged")), ("validated", F.col("of") == "validated")):
        amount = F.coalesce(F.sum(F.when(which, F.col("amount"))), F.lit(0)).cast(S.SUM_TYPE)
        figures += [F.count(F.when(which, 1)).alias(f"{name}_count"), amount.alias(f"{name}_amount")]
    gap = F.abs(F.col("total_amount") - F.col("flagged_amount") - F.col("validated_amount")).cast(S.SUM_TYPE)
    return both.groupBy(utc_date("event_time").alias("event_date")).agg(*figures).withColumn("amount_difference", gap).withColumn("reconciled", F.col("amount_difference") < 0.01)


def run_everything(store: TableStore, messages: DataFrame, earlier_alerts: DataFrame) -> DataFrame:
    """Take ``messages`` through the whole system into ``store``: quarantine,
    ledger, alerts, validated table, and in a new folder of its ``runs`` the
    reconciliation report, the merchant summary and the analytical report.
    Returns the balance by event date.  A second run adds no row to a table.

    Every table takes only rows whose key it lacks, so a run that was cut off is
    simply repeated.
    """
    # Only the quarantine needs the bodies.
    body = F.when(F.col("reject_reason").isNotNull(), F.col("value"))
    classified = stored(ingest.classified_messages(messages).withColumn("value", body), "classified-messages")
    key = ["msg_partition", "msg_offset"]
    sinks.insert_if_absent(store, QUARANTINE, ingest.rejected(classified).dropDuplicates(key), key, S.QUARANTINE_SCHEMA, returning=False)
    accepted = ingest.accepted(classified)
    new = sinks.first_per_key(ingest.to_ledger_rows(accepted, keep=ingest.ORDER_COLUMNS), ["transaction_id"], ingest.ORDER_COLUMNS)
    sinks.insert_if_absent(store, S.LEDGER, new, ["transaction_id"], S.LEDGER_SCHEMA, returning=False)
    detection.merge_alerts(store, rules.detect_fraud(accepted, keep=ingest.ORDER_COLUMNS))

    ledger = store.read(S.LEDGER, S.LEDGER_SCHEMA)
    detected = store.read(S.ALERTS, S.DETECTED_ALERT_SCHEMA).select("user_id", "transaction_id", "fraud_type", "detection_time", "details")
    # Both tables number their alerts in their own way; reports only count them.
    alerts = earlier_alerts.withColumn("alert_id", F.col("alert_id").cast("string")).unionByName(detected.withColumn("alert_id", F.lit("new")))
    jobs.validate(store, ledger, alerts)
    validated = store.read(S.VALIDATED, S.LEDGER_SCHEMA)
    folder = f"{store.path('runs')}/{uuid.uuid4().hex}"
    reconcile.financial_reconciliation(ledger, alerts, validated, grain="transaction").write.json(f"{folder}/reconciliation")
    sinks.write_single_csv(reports.merchant_fraud_summary(ledger, alerts), f"{folder}/merchants", jobs.MERCHANT_CSV_HEADER)
    documents.analytical_report(ledger, alerts, validated).write.json(f"{folder}/analytical_report")
    balance_by_date(ledger, alerts, validated).write.parquet(f"{folder}/balance")
    return store.spark.read.parquet(f"{folder}/balance")


def end_to_end_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages through the whole system in one run, on top of the stored
    tables; returns the balance by event date."""
    store = seeded_store(spark, data_dir, "end-to-end", [S.LEDGER, S.VALIDATED])
    return run_everything(store, read_messages(spark, data_dir), read_alerts(spark, data_dir))
