"""Reconciliation of the ledger, the alert store and the validated table.

Three formulas are in use and each keeps its own operator:

* ``etl_reconciliation`` -- the batch run's balance check,
* ``financial_reconciliation`` -- counts and amounts with differences,
* ``reconciliation_metrics`` -- the analytical report's figures, with the
  high-value amount only and a tolerance of 100.

With ``grain="alert"`` a transaction with several alerts adds its amount once
per alert, so correct data fails the balance check; ``grain="transaction"``
counts each flagged transaction once and correct data balances.

Alerts are first reduced to one row per transaction (with its number of
alerts), so the join with the ledger carries each transaction once.  Every
figure is a one-row aggregate; the final cross joins are between one-row
frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txwatch.operators.reports import _check_grain, _count, _sum0
from txwatch.schemas import HIGH_VALUE, SUM_TYPE


def _alerts_per_transaction(alerts: DataFrame) -> DataFrame:
    """One row per alerted transaction id: its number of alerts, and of
    HIGH_VALUE alerts."""
    return (
        alerts.filter(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(
            _count().alias("n_alerts"),
            F.count(F.when(F.col("fraud_type") == HIGH_VALUE, 1)).alias("n_high_value"),
        )
    )


def _flagged(ledger: DataFrame, alerts: DataFrame) -> DataFrame:
    """Ledger rows with at least one alert, each once, with alert counts."""
    return ledger.select("transaction_id", "merchant_category", "amount").join(
        _alerts_per_transaction(alerts), "transaction_id"
    )


def _fraud_weight(grain: str):
    return F.col("n_alerts") if grain == "alert" else F.lit(1)


def _fraud_figures(ledger: DataFrame, alerts: DataFrame, grain: str) -> DataFrame:
    """One row: distinct flagged transactions and the fraud amount at the
    given grain."""
    w = _fraud_weight(grain)
    return _flagged(ledger, alerts).agg(
        _count().alias("fraud_count"),
        F.coalesce(F.sum(F.col("amount") * w).cast(SUM_TYPE), F.lit(0).cast(SUM_TYPE)).alias("fraud_amount"),
    )


def _sorted_category_counts(counts: DataFrame) -> DataFrame:
    """(merchant_category, count) rows as one sorted array: count
    descending, then category ascending with NULL last.  One element per
    category, however many rows fed the counts."""
    key = F.struct(
        (-F.col("count")).alias("k1"),
        F.col("merchant_category").isNull().alias("k2"),
        F.col("merchant_category").alias("k3"),
        F.col("count").alias("k4"),
    )
    arr = F.array_sort(F.collect_list(key))
    return counts.agg(
        F.transform(arr, lambda e: F.struct(e["k3"].alias("merchant_category"), e["k4"].alias("count"))).alias(
            "fraud_by_category"
        )
    )


def etl_reconciliation(
    ledger: DataFrame, alerts: DataFrame, validated: DataFrame, tolerance: float = 0.01, grain: str = "alert"
) -> DataFrame:
    """Ledger total, fraud total and validated total; balanced when the
    ledger equals fraud plus validated within ``tolerance``; matched alert
    rows (or flagged transactions) per category attached."""
    _check_grain(grain)
    flagged = _flagged(ledger, alerts)
    w = _fraud_weight(grain)
    total = ledger.agg(_sum0().alias("t"))
    fraud = flagged.agg(F.coalesce(F.sum(F.col("amount") * w).cast(SUM_TYPE), F.lit(0).cast(SUM_TYPE)).alias("f"))
    valid = validated.agg(_sum0().alias("v"))
    by_cat = _sorted_category_counts(
        flagged.groupBy("merchant_category").agg(F.sum(w).cast("long").alias("count"))
    )
    gap = F.abs(F.col("t") - F.col("f") - F.col("v"))
    return total.crossJoin(fraud).crossJoin(valid).crossJoin(by_cat).select(
        F.col("t").cast("double").alias("total_ingest"),
        F.col("f").cast("double").alias("fraud_total"),
        F.col("v").cast("double").alias("validated_total"),
        (gap < F.lit(tolerance)).alias("balanced"),
        F.coalesce("fraud_by_category", F.array()).alias("fraud_by_category"),
    )


def financial_reconciliation(
    ledger: DataFrame, alerts: DataFrame, validated: DataFrame, tolerance: float = 0.01, grain: str = "alert"
) -> DataFrame:
    """Counts and amounts of the three tables, the expected validated count
    (ledger minus flagged), their differences and a status decided by the
    amount difference alone."""
    _check_grain(grain)
    total = ledger.agg(_count().alias("total_count"), _sum0().alias("total_amount"))
    fraud = _fraud_figures(ledger, alerts, grain)
    valid = validated.agg(_count().alias("validated_count"), _sum0().alias("validated_amount"))
    amount_diff = F.abs(F.col("total_amount") - F.col("fraud_amount") - F.col("validated_amount")).cast(SUM_TYPE)
    expected = F.col("total_count") - F.col("fraud_count")
    return total.crossJoin(fraud).crossJoin(valid).select(
        "total_count",
        "total_amount",
        "fraud_count",
        "fraud_amount",
        F.coalesce(F.try_divide(F.col("fraud_count") * 100.0, F.col("total_count")), F.lit(0.0)).alias("fraud_pct"),
        "validated_count",
        "validated_amount",
        expected.alias("expected_validated"),
        F.abs(expected - F.col("validated_count")).alias("count_difference"),
        amount_diff.alias("amount_difference"),
        (amount_diff < F.lit(tolerance)).alias("reconciled"),
    )


def reconciliation_metrics(
    ledger: DataFrame, alerts: DataFrame, validated: DataFrame, tolerance: float = 100
) -> DataFrame:
    """The analytical report's reconciliation.

    fraud_amount is the amount under HIGH_VALUE alerts only, once per alert;
    the expected validated count subtracts alert rows, not transactions.
    Empty tables give zeros.
    """
    total = ledger.agg(_count().alias("total_transactions"), _sum0().alias("total_amount"))
    n_alerts = alerts.agg(_count().alias("total_fraud_alerts"))
    valid = validated.agg(_count().alias("validated_count"), _sum0().alias("validated_amount"))
    hv = _flagged(ledger, alerts).agg(
        F.coalesce(F.sum(F.col("amount") * F.col("n_high_value")).cast(SUM_TYPE), F.lit(0).cast(SUM_TYPE)).alias(
            "fraud_amount"
        )
    )
    return metrics_of(total.crossJoin(n_alerts).crossJoin(valid).crossJoin(hv), tolerance)


def metrics_of(figures: DataFrame, tolerance: float = 100) -> DataFrame:
    """The reconciliation metrics from their one row of counts and amounts."""
    expected = F.col("total_transactions") - F.col("total_fraud_alerts")
    recon = (F.col("total_amount") - F.col("validated_amount") - F.col("fraud_amount")).cast(SUM_TYPE)
    return figures.select(
        "total_transactions",
        "total_amount",
        "total_fraud_alerts",
        "validated_count",
        "validated_amount",
        "fraud_amount",
        expected.alias("expected_validated"),
        (expected - F.col("validated_count")).alias("validation_gap"),
        recon.alias("amount_reconciliation"),
        F.coalesce(
            F.try_divide(F.col("total_fraud_alerts") * 100.0, F.col("total_transactions")), F.lit(0.0)
        ).alias("fraud_rate"),
        (F.abs(recon) < F.lit(tolerance)).alias("reconciled"),
    )


def status_distribution(metrics: DataFrame) -> DataFrame:
    """Validated, Fraud and Pending counts and amounts with their shares.
    Pending is the positive validation gap and the absolute amount gap."""
    rows = metrics.select(
        F.inline(
            F.array(
                F.struct(F.lit("Validated").alias("status"), F.col("validated_count").alias("count"),
                         F.col("validated_amount").cast(SUM_TYPE).alias("amount")),
                F.struct(F.lit("Fraud").alias("status"), F.col("total_fraud_alerts").alias("count"),
                         F.col("fraud_amount").cast(SUM_TYPE).alias("amount")),
                F.struct(F.lit("Pending").alias("status"), F.greatest(F.lit(0).cast("long"), F.col("validation_gap")).alias("count"),
                         F.abs(F.col("amount_reconciliation")).cast(SUM_TYPE).alias("amount")),
            )
        )
    )
    # Three rows: the shares are taken over a window of the whole frame.
    whole = Window.partitionBy()
    count_sum = F.sum("count").over(whole)
    amount_sum = F.sum("amount").over(whole)
    return rows.select(
        "status",
        "count",
        "amount",
        F.when(count_sum != 0, F.col("count") * 100.0 / count_sum).alias("count_share_pct"),
        F.when(amount_sum != 0, F.col("amount").cast("double") * 100.0 / amount_sum.cast("double")).alias("amount_share_pct"),
    )


def executive_summary(ledger: DataFrame, alerts: DataFrame, validated: DataFrame) -> DataFrame:
    """One KPI row: the reconciliation metrics plus mean amount, distinct
    users and categories, and the number of fraud types."""
    metrics = reconciliation_metrics(ledger, alerts, validated)
    prof = ledger.agg(
        F.coalesce(F.avg("amount").cast("double"), F.lit(0.0)).alias("avg_amount"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("merchant_category").alias("category_count"),
    )
    types = alerts.agg(F.count_distinct("fraud_type").alias("fraud_type_count"))
    return metrics.crossJoin(prof).crossJoin(types)
