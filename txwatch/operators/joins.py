"""Joins between the ledger and the alert store.

All are equi-joins on ``transaction_id``; Catalyst and adaptive execution
choose broadcast or sort-merge at run time from the real sizes, as the alert
store grows with the ledger and no side has a fixed size.  Alerts with a NULL
``transaction_id`` can match nothing, so they never enter a join's shuffle
(where they would all hash to one partition); outer joins add them back
unmatched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEDGER_DETAIL = ["transaction_id", "user_id", "event_time", "merchant_category", "amount", "location"]


def _keyed(alerts: DataFrame) -> DataFrame:
    return alerts.filter(F.col("transaction_id").isNotNull())


def alerted_transactions(ledger: DataFrame, alerts: DataFrame) -> DataFrame:
    """Inner join: one row per alert whose transaction is in the ledger."""
    a = _keyed(alerts).select("alert_id", "fraud_type", "detection_time", "transaction_id")
    tx = ledger.select(*LEDGER_DETAIL)
    return a.join(tx, "transaction_id").select(
        "alert_id", "fraud_type", "detection_time", "transaction_id",
        "user_id", "event_time", "merchant_category", "amount", "location",
    )


def transactions_with_alerts(ledger: DataFrame, alerts: DataFrame) -> DataFrame:
    """Left join from the ledger: one row per (transaction, alert), and one
    row with NULL alert columns for a transaction without alerts."""
    a = _keyed(alerts).select("transaction_id", "alert_id", "fraud_type")
    return ledger.select(*LEDGER_DETAIL).join(a, "transaction_id", "left").select(*LEDGER_DETAIL, "alert_id", "fraud_type")


def alerts_with_transactions(ledger: DataFrame, alerts: DataFrame) -> DataFrame:
    """Left join from the alerts: every alert, with its transaction's
    category, amount and event time where the transaction has landed."""
    cols = ["alert_id", "user_id", "transaction_id", "fraud_type", "detection_time"]
    tx = ledger.select("transaction_id", "merchant_category", "amount", "event_time")
    matched = _keyed(alerts).select(*cols).join(tx, "transaction_id", "left")
    unkeyed = alerts.filter(F.col("transaction_id").isNull()).select(
        *cols,
        F.lit(None).cast("string").alias("merchant_category"),
        F.lit(None).cast(ledger.schema["amount"].dataType).alias("amount"),
        F.lit(None).cast("timestamp").alias("event_time"),
    )
    out = cols + ["merchant_category", "amount", "event_time"]
    return matched.select(*out).unionByName(unkeyed.select(*out))


def non_fraud_transactions(ledger: DataFrame, alerts: DataFrame) -> DataFrame:
    """Anti join: ledger rows that no alert names.  NULL alert ids exclude
    nothing (unlike NOT IN)."""
    return ledger.join(_keyed(alerts).select("transaction_id"), "transaction_id", "left_anti").select(ledger.columns)


def flagged_transactions(ledger: DataFrame, alerts: DataFrame, typed_only: bool = False) -> DataFrame:
    """Semi join: ledger rows with at least one alert, each row once.  With
    ``typed_only`` the alert must carry a fraud type."""
    a = _keyed(alerts)
    if typed_only:
        a = a.filter(F.col("fraud_type").isNotNull())
    return ledger.join(a.select("transaction_id"), "transaction_id", "left_semi")


def mark_flagged(ledger: DataFrame, alerts: DataFrame, typed_only: bool = False, name: str = "is_flagged") -> DataFrame:
    """Every ledger row once, with a boolean: does any alert name it?

    The alert side is reduced to distinct transaction ids before the join,
    so a transaction with many alerts still gives one row.
    """
    a = _keyed(alerts)
    if typed_only:
        a = a.filter(F.col("fraud_type").isNotNull())
    keys = a.select("transaction_id").distinct().withColumn(name, F.lit(True))
    return ledger.join(keys, "transaction_id", "left").withColumn(name, F.coalesce(F.col(name), F.lit(False)))


def flag_fraud(joined: DataFrame) -> DataFrame:
    """Add ``is_fraud``: the row carries a fraud type."""
    return joined.withColumn("is_fraud", F.col("fraud_type").isNotNull())
