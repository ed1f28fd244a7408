"""Reports over the stored ledger, alert store and validated table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txwatch.operators import audits, joins, reconcile, reports
from txwatch.sources.tables import new_run_folder, read_alerts, read_ledger, read_validated


def _la(spark: SparkSession, data_dir: str):
    return read_ledger(spark, data_dir), read_alerts(spark, data_dir)


def _lav(spark: SparkSession, data_dir: str):
    return read_ledger(spark, data_dir), read_alerts(spark, data_dir), read_validated(spark, data_dir)


# ---------------------------------------------------------------- ledger only

TRANSACTION_TOTALS_SQL = """
SELECT count(*) AS tx_count, coalesce(sum(amount), 0)::DECIMAL(38,2) AS total_amount FROM ledger
"""


def transaction_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger row count and amount total."""
    return reports.transaction_totals(read_ledger(spark, data_dir))


TRANSACTION_PROFILE_SQL = """
SELECT count(*) AS total_count, sum(amount)::DECIMAL(38,2) AS total_amount, avg(amount)::DOUBLE AS avg_amount,
       min(amount) AS min_amount, max(amount) AS max_amount,
       count(DISTINCT merchant_category) AS category_count, count(DISTINCT user_id) AS unique_users
FROM ledger
"""


def transaction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger profile: counts, total, mean, extremes, categories, users."""
    return reports.transaction_profile(read_ledger(spark, data_dir))


TRANSACTIONS_BY_CATEGORY_SQL = """
SELECT merchant_category, count(*) AS tx_count, sum(amount)::DECIMAL(38,2) AS total_amount,
       avg(amount)::DOUBLE AS avg_amount
FROM ledger GROUP BY merchant_category
"""


def transactions_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: transactions, amount total and mean."""
    return reports.transactions_by_category(read_ledger(spark, data_dir))


PROCESSING_LATENCY_SQL = """
SELECT coalesce(avg((epoch_us(processing_time) - epoch_us(event_time)) / 1e6), 0)::DOUBLE
       AS avg_processing_latency_seconds
FROM ledger
"""


def processing_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean seconds from event time to processing time."""
    return reports.processing_latency(read_ledger(spark, data_dir))


def approx_transaction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC event date: exact count and total, approximate distinct users
    and categories."""
    return reports.daily_profile(read_ledger(spark, data_dir))


VALIDATED_TOTALS_SQL = """
SELECT count(*) AS validated_count, coalesce(sum(amount), 0)::DECIMAL(38,2) AS validated_amount
FROM validated_transactions
"""


def validated_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated row count and amount total."""
    return reports.validated_totals(read_validated(spark, data_dir))


# ----------------------------------------------------------- alert store only

ALERT_TOTALS_SQL = """
SELECT count(*) AS total_fraud_alerts, count(DISTINCT fraud_type) AS fraud_type_count FROM fraud_alerts
"""


def alert_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored alerts and distinct fraud types."""
    return reports.alert_totals(read_alerts(spark, data_dir))


ALERTS_BY_TYPE_SQL = """
SELECT fraud_type, count(*) AS count FROM fraud_alerts GROUP BY fraud_type
"""


def alerts_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored alerts per fraud type."""
    return reports.alerts_by_type(read_alerts(spark, data_dir))


FRAUD_TYPE_SHARE_SQL = """
SELECT fraud_type, count(*) AS alert_count, 100.0 * count(*) / sum(count(*)) OVER () AS share_pct
FROM fraud_alerts GROUP BY fraud_type
"""


def fraud_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fraud type: stored alerts and share of all alerts."""
    return reports.fraud_type_share(read_alerts(spark, data_dir))


DUPLICATE_ALERTS_SQL = """
SELECT transaction_id, fraud_type, details, count(*) AS copies, min(alert_id) AS first_alert_id,
       min(detection_time) AS first_detection, max(detection_time) AS last_detection
FROM fraud_alerts GROUP BY transaction_id, fraud_type, details HAVING count(*) > 1
"""


def duplicate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert groups stored more than once."""
    return audits.duplicate_alerts(read_alerts(spark, data_dir))


# ------------------------------------------------------------------- joins

ALERTED_TRANSACTIONS_SQL = """
SELECT a.alert_id, a.fraud_type, a.detection_time, a.transaction_id, t.user_id, t.event_time,
       t.merchant_category, t.amount, t.location
FROM fraud_alerts a JOIN ledger t ON a.transaction_id = t.transaction_id
"""


def alerted_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each alert with its ledger transaction; orphans drop out."""
    return joins.alerted_transactions(*_la(spark, data_dir))


TRANSACTIONS_WITH_ALERTS_SQL = """
SELECT t.transaction_id, t.user_id, t.event_time, t.merchant_category, t.amount, t.location,
       a.alert_id, a.fraud_type
FROM ledger t LEFT JOIN fraud_alerts a ON a.transaction_id = t.transaction_id
"""


def transactions_with_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ledger row with each of its alerts' types."""
    return joins.transactions_with_alerts(*_la(spark, data_dir))


ALERTS_WITH_TRANSACTIONS_SQL = """
SELECT a.alert_id, a.user_id, a.transaction_id, a.fraud_type, a.detection_time,
       t.merchant_category, t.amount, t.event_time
FROM fraud_alerts a LEFT JOIN ledger t ON a.transaction_id = t.transaction_id
"""


def alerts_with_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every alert with its transaction's details where it has landed."""
    return joins.alerts_with_transactions(*_la(spark, data_dir))


NON_FRAUD_TRANSACTIONS_SQL = """
SELECT t.* FROM ledger t
WHERE NOT EXISTS (SELECT 1 FROM fraud_alerts a WHERE a.transaction_id = t.transaction_id)
"""


def non_fraud_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows with no alert at all."""
    return joins.non_fraud_transactions(*_la(spark, data_dir))


FLAG_FRAUD_SQL = """
SELECT t.transaction_id, t.user_id, t.event_time, t.merchant_category, t.amount, t.location,
       a.alert_id, a.fraud_type, a.fraud_type IS NOT NULL AS is_fraud
FROM ledger t LEFT JOIN fraud_alerts a ON a.transaction_id = t.transaction_id
"""


def flag_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger-to-alert rows marked fraud or not."""
    return joins.flag_fraud(joins.transactions_with_alerts(*_la(spark, data_dir)))


ORPHAN_ALERTS_SQL = """
SELECT alert_id, user_id, transaction_id, fraud_type, detection_time,
       CASE WHEN transaction_id IS NULL THEN 'null_transaction_id' ELSE 'not_in_ledger' END AS reason
FROM fraud_alerts a
WHERE a.transaction_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM ledger t WHERE t.transaction_id = a.transaction_id)
"""


def orphan_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts that point at no ledger transaction."""
    return audits.orphan_alerts(*_la(spark, data_dir))


STALE_VALIDATIONS_SQL = """
SELECT v.transaction_id, v.user_id, v.amount, count(*) AS alert_count,
       list_sort(list_distinct(list(a.fraud_type))) AS fraud_types, min(a.detection_time) AS first_detection
FROM validated_transactions v JOIN fraud_alerts a ON a.transaction_id = v.transaction_id
GROUP BY v.transaction_id, v.user_id, v.amount
"""


def stale_validations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated transactions that have since been alerted."""
    return audits.stale_validations(read_validated(spark, data_dir), read_alerts(spark, data_dir))


# ---------------------------------------------------------- matched alerts

_J2 = "fraud_alerts a JOIN ledger t ON a.transaction_id = t.transaction_id"

FRAUD_AMOUNT_BY_TYPE_SQL = f"""
SELECT a.fraud_type, count(*) AS count, coalesce(sum(t.amount), 0)::DECIMAL(38,2) AS total_amount
FROM {_J2} GROUP BY a.fraud_type
"""


def fraud_amount_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fraud type: matched alerts and the amount they cover."""
    return reports.fraud_amount_by_type(*_la(spark, data_dir))


FRAUD_IMPACT_SQL = """
SELECT a.fraud_type, count(*) AS count, coalesce(sum(t.amount), 0)::DECIMAL(38,2) AS total_amount,
       coalesce(avg(t.amount)::DOUBLE, 0) AS avg_amount, coalesce(max(t.amount), 0) AS max_amount
FROM fraud_alerts a LEFT JOIN ledger t ON a.transaction_id = t.transaction_id GROUP BY a.fraud_type
"""


def fraud_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fraud type over all alerts: count and amount total, mean, max."""
    return reports.fraud_impact(*_la(spark, data_dir))


ALERTS_BY_CATEGORY_SQL = f"""
SELECT t.merchant_category, count(*) AS fraud_count FROM {_J2} GROUP BY t.merchant_category
"""


def alerts_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched alerts per merchant category."""
    return reports.alerts_by_category(*_la(spark, data_dir))


FRAUD_TRANSACTIONS_BY_CATEGORY_SQL = f"""
SELECT t.merchant_category, count(DISTINCT t.transaction_id) AS fraud_count,
       coalesce(sum(t.amount), 0)::DECIMAL(38,2) AS total_fraud_amount
FROM {_J2} GROUP BY t.merchant_category
"""


def fraud_transactions_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: distinct flagged transactions, amount per alert."""
    return reports.fraud_transactions_by_category(*_la(spark, data_dir))


FRAUD_BY_CATEGORY_SQL = f"""
SELECT t.merchant_category, count(*) AS fraud_count, sum(t.amount)::DECIMAL(38,2) AS fraud_amount,
       avg(t.amount)::DOUBLE AS avg_fraud_amount
FROM {_J2} GROUP BY t.merchant_category
"""


def fraud_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: matched alerts, amount and mean amount."""
    return reports.fraud_by_category(*_la(spark, data_dir))


FRAUD_BY_CATEGORY_BY_TRANSACTION_SQL = """
WITH flagged AS (
    SELECT t.* FROM ledger t WHERE EXISTS (SELECT 1 FROM fraud_alerts a WHERE a.transaction_id = t.transaction_id)
)
SELECT f.merchant_category, count(*) AS fraud_count, sum(f.amount)::DECIMAL(38,2) AS fraud_amount,
       avg(f.amount)::DOUBLE AS avg_fraud_amount,
       (SELECT count(DISTINCT a.fraud_type) FROM fraud_alerts a JOIN ledger t2 ON a.transaction_id = t2.transaction_id
        WHERE t2.merchant_category IS NOT DISTINCT FROM f.merchant_category) AS fraud_types
FROM flagged f GROUP BY f.merchant_category
"""


def fraud_by_category_by_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, each flagged transaction counted once."""
    return reports.fraud_by_category(*_la(spark, data_dir), grain="transaction")


MERCHANT_FRAUD_SUMMARY_SQL = f"""
SELECT t.merchant_category, count(*) AS fraud_count,
       CASE WHEN count(t.amount) > 0 THEN
         (sign(sum(t.amount)) * floor((2 * abs(sum(t.amount) * 100)::HUGEINT + count(t.amount))
                                      // (2 * count(t.amount)))::HUGEINT / 100)::DECIMAL(38,2) END AS avg_fraud_amount,
       round(sum(t.amount), 2)::DECIMAL(38,2) AS total_fraud_amount,
       count(DISTINCT a.fraud_type) AS fraud_types_count
FROM {_J2} GROUP BY t.merchant_category
"""


def merchant_fraud_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which categories attract fraud and how much, rounded to cents."""
    return reports.merchant_fraud_summary(*_la(spark, data_dir))


FRAUD_TOTALS_SQL = f"""
SELECT count(DISTINCT a.transaction_id) AS fraud_count, coalesce(sum(t.amount), 0)::DECIMAL(38,2) AS fraud_amount
FROM {_J2}
"""


def fraud_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct flagged transactions and amount per matched alert."""
    return reports.fraud_totals(*_la(spark, data_dir))


DETECTION_LATENCY_SQL = f"""
SELECT coalesce(avg((epoch_us(a.detection_time) - epoch_us(t.event_time)) / 1e6), 0)::DOUBLE
       AS avg_fraud_detection_latency_seconds
FROM {_J2}
"""


def detection_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean seconds from event time to detection over matched alerts."""
    return reports.detection_latency(*_la(spark, data_dir))


FRAUD_TIMESERIES_SQL = f"""
WITH hits AS (
    SELECT date_trunc('hour', timezone('UTC', t.event_time)) AS hour FROM {_J2}
), grid AS (
    SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM hits HAVING count(*) > 0
)
SELECT timezone('UTC', g.hour) AS hour, (SELECT count(*) FROM hits h WHERE h.hour = g.hour) AS alert_count
FROM grid g
"""


def fraud_timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched alerts per UTC hour, empty hours zero."""
    return reports.fraud_timeseries(*_la(spark, data_dir))


HIGH_RISK_USERS_SQL = f"""
SELECT (row_number() OVER (ORDER BY fraud_count DESC, user_id))::INTEGER AS rank, *
FROM (
    SELECT t.user_id, count(DISTINCT t.transaction_id) AS fraud_count,
           coalesce(sum(t.amount), 0)::DECIMAL(38,2) AS total_fraud_amount,
           count(DISTINCT t.merchant_category) AS categories_affected
    FROM {_J2} GROUP BY t.user_id HAVING count(DISTINCT t.transaction_id) > 1
)
ORDER BY fraud_count DESC, user_id LIMIT 10
"""


def high_risk_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten users with the most distinct flagged transactions."""
    return reports.high_risk_users(*_la(spark, data_dir))


# ---------------------------------------------- ledger rows and their alerts

_J3 = "ledger t LEFT JOIN fraud_alerts a ON a.transaction_id = t.transaction_id"
# 100 x part / whole rounded half up to two places, in exact integer arithmetic.
_PCT = "(((2 * 10000 * {p})::HUGEINT + {w}) // (2 * {w}) / 100)::DECIMAL(10,2)"

FRAUD_RATE_BY_CATEGORY_SQL = f"""
SELECT merchant_category, total_tx, fraud_tx, {_PCT.format(p="fraud_tx", w="total_tx")} AS fraud_rate_pct
FROM (SELECT t.merchant_category, count(*) AS total_tx, count(a.fraud_type) AS fraud_tx
      FROM {_J3} GROUP BY t.merchant_category)
WHERE fraud_tx > 0
"""


def fraud_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: share of ledger-to-alert rows with a fraud type."""
    return reports.fraud_rate_by_category(*_la(spark, data_dir))


FRAUD_RATE_BY_CATEGORY_BY_TRANSACTION_SQL = f"""
SELECT merchant_category, total_tx, fraud_tx, {_PCT.format(p="fraud_tx", w="total_tx")} AS fraud_rate_pct
FROM (SELECT t.merchant_category, count(*) AS total_tx,
             count(*) FILTER (WHERE EXISTS (SELECT 1 FROM fraud_alerts a WHERE a.transaction_id = t.transaction_id
                                            AND a.fraud_type IS NOT NULL)) AS fraud_tx
      FROM ledger t GROUP BY t.merchant_category)
"""


def fraud_rate_by_category_by_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: share of transactions with an alert, each once."""
    return reports.fraud_rate_by_category(*_la(spark, data_dir), grain="transaction")


CATEGORY_RISK_BANDS_SQL = f"""
SELECT *, CASE WHEN fraud_rate_pct < 5 THEN 'low' WHEN fraud_rate_pct < 10 THEN 'medium' ELSE 'high' END AS risk_band
FROM ({FRAUD_RATE_BY_CATEGORY_SQL})
"""


def category_risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category fraud rate banded low, medium or high."""
    return reports.category_risk_bands(reports.fraud_rate_by_category(*_la(spark, data_dir)))


HOURLY_PATTERN_SQL = f"""
SELECT hour(timezone('UTC', t.event_time))::INTEGER AS hour, count(*) AS tx_count, count(a.fraud_type) AS fraud_count
FROM {_J3} GROUP BY 1
"""


def hourly_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour of day: ledger-to-alert rows and those with fraud."""
    return reports.hourly_pattern(*_la(spark, data_dir))


HOURLY_PATTERN_BY_TRANSACTION_SQL = """
SELECT hour(timezone('UTC', t.event_time))::INTEGER AS hour, count(*) AS tx_count,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM fraud_alerts a WHERE a.transaction_id = t.transaction_id
                                      AND a.fraud_type IS NOT NULL)) AS fraud_count
FROM ledger t GROUP BY 1
"""


def hourly_pattern_by_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour of day: transactions and flagged ones, each once."""
    return reports.hourly_pattern(*_la(spark, data_dir), grain="transaction")


OVERALL_FRAUD_RATE_SQL = """
SELECT coalesce(100.0 * (SELECT count(*) FROM fraud_alerts) / nullif((SELECT count(*) FROM ledger), 0), 0)::DOUBLE
       AS fraud_rate_percent
"""


def overall_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert rows per hundred ledger transactions."""
    return reports.overall_fraud_rate(*_la(spark, data_dir))


CLEAN_SUMMARY_SQL = """
WITH clean AS (
    SELECT * FROM ledger t WHERE NOT EXISTS (SELECT 1 FROM fraud_alerts a WHERE a.transaction_id = t.transaction_id)
)
SELECT merchant_category, coalesce(sum(amount), 0)::DECIMAL(38,2) AS total_amount, false AS is_total
FROM clean WHERE merchant_category IS NOT NULL GROUP BY merchant_category
UNION ALL
SELECT NULL, coalesce(sum(amount), 0)::DECIMAL(38,2), true FROM clean
"""


def clean_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount of never-alerted transactions per category plus the total."""
    return reports.clean_summary(*_la(spark, data_dir))


CATEGORY_COMPARISON_SQL = f"""
SELECT c.merchant_category, c.tx_count, coalesce(f.fraud_count, 0) AS fraud_count
FROM (SELECT merchant_category, count(*) AS tx_count FROM ledger GROUP BY 1) c
LEFT JOIN (SELECT t.merchant_category, count(*) AS fraud_count FROM {_J2} GROUP BY 1) f
  ON c.merchant_category IS NOT DISTINCT FROM f.merchant_category
"""


def category_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: transactions beside matched alerts."""
    return reports.category_comparison(*_la(spark, data_dir))


CATEGORY_SCORECARD_SQL = f"""
WITH fbc AS ({FRAUD_BY_CATEGORY_SQL}), rates AS ({FRAUD_RATE_BY_CATEGORY_SQL}),
top AS (SELECT * FROM fbc ORDER BY fraud_count DESC, merchant_category ASC NULLS LAST LIMIT 6)
SELECT (row_number() OVER (ORDER BY top.fraud_count DESC, top.merchant_category ASC NULLS LAST))::INTEGER AS rank,
       top.merchant_category, top.fraud_count, top.fraud_amount, top.avg_fraud_amount, r.fraud_rate_pct
FROM top LEFT JOIN rates r ON top.merchant_category IS NOT DISTINCT FROM r.merchant_category
"""


def category_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six categories with the most matched alerts, with fraud rate."""
    return reports.category_scorecard(*_la(spark, data_dir))


# ------------------------------------------------------------ reconciliation

_TOTALS = """
totals AS (SELECT count(*) AS total_count, coalesce(sum(amount), 0)::DECIMAL(38,2) AS total_amount FROM ledger),
valid AS (SELECT count(*) AS validated_count, coalesce(sum(amount), 0)::DECIMAL(38,2) AS validated_amount
          FROM validated_transactions)
"""

ETL_RECONCILIATION_SQL = f"""
WITH {_TOTALS},
fraud AS (SELECT coalesce(sum(t.amount), 0)::DECIMAL(38,2) AS f FROM {_J2}),
cats AS (SELECT t.merchant_category, count(*) AS count FROM {_J2} GROUP BY 1)
SELECT total_amount::DOUBLE AS total_ingest, f::DOUBLE AS fraud_total, validated_amount::DOUBLE AS validated_total,
       abs(total_amount - f - validated_amount) < 0.01 AS balanced,
       coalesce((SELECT list({{'merchant_category': merchant_category, 'count': count}}
                             ORDER BY count DESC, merchant_category ASC NULLS LAST) FROM cats), []) AS fraud_by_category
FROM totals, valid, fraud
"""


def etl_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance check: ledger amount = fraud (per alert) + validated.  Writes
    the report to a run folder and returns it read back."""
    folder = new_run_folder(spark, "reconciliation-report")
    reconcile.etl_reconciliation(*_lav(spark, data_dir)).write.parquet(folder)
    return spark.read.parquet(folder)


_FLAGGED = "ledger t WHERE EXISTS (SELECT 1 FROM fraud_alerts a WHERE a.transaction_id = t.transaction_id)"

ETL_RECONCILIATION_BY_TRANSACTION_SQL = f"""
WITH {_TOTALS},
fraud AS (SELECT coalesce(sum(t.amount), 0)::DECIMAL(38,2) AS f FROM {_FLAGGED}),
cats AS (SELECT t.merchant_category, count(*) AS count FROM {_FLAGGED} GROUP BY 1)
SELECT total_amount::DOUBLE AS total_ingest, f::DOUBLE AS fraud_total, validated_amount::DOUBLE AS validated_total,
       abs(total_amount - f - validated_amount) < 0.01 AS balanced,
       coalesce((SELECT list({{'merchant_category': merchant_category, 'count': count}}
                             ORDER BY count DESC, merchant_category ASC NULLS LAST) FROM cats), []) AS fraud_by_category
FROM totals, valid, fraud
"""


def etl_reconciliation_by_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance check with each flagged transaction counted once."""
    return reconcile.etl_reconciliation(*_lav(spark, data_dir), grain="transaction")


def _financial_sql(fraud_amount_from: str) -> str:
    return f"""
WITH {_TOTALS},
fraud AS (SELECT count(DISTINCT a.transaction_id) AS fraud_count FROM {_J2}),
famount AS (SELECT coalesce(sum(t.amount), 0)::DECIMAL(38,2) AS fraud_amount FROM {fraud_amount_from})
SELECT total_count, total_amount, fraud_count, fraud_amount,
       coalesce(100.0 * fraud_count / nullif(total_count, 0), 0)::DOUBLE AS fraud_pct,
       validated_count, validated_amount, total_count - fraud_count AS expected_validated,
       abs(total_count - fraud_count - validated_count) AS count_difference,
       abs(total_amount - fraud_amount - validated_amount)::DECIMAL(38,2) AS amount_difference,
       abs(total_amount - fraud_amount - validated_amount) < 0.01 AS reconciled
FROM totals, valid, fraud, famount
"""


FINANCIAL_RECONCILIATION_SQL = _financial_sql(_J2)
FINANCIAL_RECONCILIATION_BY_TRANSACTION_SQL = _financial_sql(_FLAGGED)


def financial_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, amounts, expected versus actual validated, status."""
    return reconcile.financial_reconciliation(*_lav(spark, data_dir))


def financial_reconciliation_by_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Financial reconciliation with each flagged transaction once."""
    return reconcile.financial_reconciliation(*_lav(spark, data_dir), grain="transaction")


RECONCILIATION_METRICS_SQL = f"""
WITH {_TOTALS},
alerts AS (SELECT count(*) AS total_fraud_alerts FROM fraud_alerts),
hv AS (SELECT coalesce(sum(t.amount), 0)::DECIMAL(38,2) AS fraud_amount
       FROM fraud_alerts a LEFT JOIN ledger t ON a.transaction_id = t.transaction_id
       WHERE a.fraud_type = 'HIGH_VALUE')
SELECT total_count AS total_transactions, total_amount, total_fraud_alerts, validated_count, validated_amount,
       fraud_amount, total_count - total_fraud_alerts AS expected_validated,
       total_count - total_fraud_alerts - validated_count AS validation_gap,
       (total_amount - validated_amount - fraud_amount)::DECIMAL(38,2) AS amount_reconciliation,
       coalesce(100.0 * total_fraud_alerts / nullif(total_count, 0), 0)::DOUBLE AS fraud_rate,
       abs(total_amount - validated_amount - fraud_amount) < 100 AS reconciled
FROM totals, valid, alerts, hv
"""


def reconciliation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analytical report's reconciliation figures."""
    return reconcile.reconciliation_metrics(*_lav(spark, data_dir))


STATUS_DISTRIBUTION_SQL = f"""
WITH m AS ({RECONCILIATION_METRICS_SQL}),
s AS (
    SELECT 'Validated' AS status, validated_count AS count, validated_amount::DECIMAL(38,2) AS amount FROM m
    UNION ALL SELECT 'Fraud', total_fraud_alerts, fraud_amount::DECIMAL(38,2) FROM m
    UNION ALL SELECT 'Pending', greatest(0, validation_gap), abs(amount_reconciliation)::DECIMAL(38,2) FROM m
)
SELECT status, count, amount, 100.0 * count / nullif(sum(count) OVER (), 0) AS count_share_pct,
       100.0 * amount::DOUBLE / nullif(sum(amount) OVER (), 0)::DOUBLE AS amount_share_pct
FROM s
"""


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated, Fraud and Pending counts and amounts with shares."""
    return reconcile.status_distribution(reconcile.reconciliation_metrics(*_lav(spark, data_dir)))


EXECUTIVE_SUMMARY_SQL = f"""
SELECT m.*, (SELECT coalesce(avg(amount)::DOUBLE, 0) FROM ledger) AS avg_amount,
       (SELECT count(DISTINCT user_id) FROM ledger) AS unique_users,
       (SELECT count(DISTINCT merchant_category) FROM ledger) AS category_count,
       (SELECT count(DISTINCT fraud_type) FROM fraud_alerts) AS fraud_type_count
FROM ({RECONCILIATION_METRICS_SQL}) m
"""


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One KPI row for the executive page."""
    return reconcile.executive_summary(*_lav(spark, data_dir))


FRAUD_TREND_REPORT_SQL = """
WITH t AS (
    SELECT timezone('UTC', event_time)::DATE AS d, merchant_category AS c, amount,
           transaction_id IN (SELECT transaction_id FROM fraud_alerts WHERE transaction_id IS NOT NULL) AS f FROM ledger
), grid AS (
    SELECT c, g::DATE AS d FROM (SELECT DISTINCT c FROM t), (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS g FROM t)
), daily AS (
    SELECT g.d, g.c, count(t.d) AS n, count(*) FILTER (f) AS hits, coalesce(sum(amount) FILTER (f), 0) AS amount
    FROM grid g LEFT JOIN t ON t.d = g.d AND t.c IS NOT DISTINCT FROM g.c GROUP BY 1, 2
), weekly AS (
    SELECT *, 100.0 * sum(hits) OVER w / nullif(sum(n) OVER w, 0) AS pct FROM daily
    WINDOW w AS (PARTITION BY c ORDER BY d ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)
SELECT *, lag(pct, 7) OVER (PARTITION BY c ORDER BY d) FROM weekly
"""


def fraud_trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud per merchant category and day, week against week."""
    return reports.fraud_trend(*_la(spark, data_dir))
