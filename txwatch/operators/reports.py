"""Report aggregations over the ledger, the alert store and the validated
table.

"Matched alerts" means the inner join of alerts and ledger, one row per alert:
a transaction with three alerts counts three times.  The ``*_by_transaction``
forms count each flagged transaction once, so their totals balance against the
ledger.  Sums of amounts are exact decimals; rounded figures use exact integer
arithmetic.  Rows are ordered by the measure descending, then by key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txwatch.functions import (
    exact_mean_half_up,
    exact_pct_half_up,
    seconds_between,
    utc_date,
    utc_hour_of_day,
    utc_hour_start,
)
from txwatch.operators import joins
from txwatch.schemas import SUM_TYPE
from txwatch.sources.tables import stored


def _zero() -> Column:
    return F.lit(0).cast(SUM_TYPE)


def _sum(c: str = "amount") -> Column:
    return F.sum(c).cast(SUM_TYPE)


def _sum0(c: str = "amount") -> Column:
    return F.coalesce(_sum(c), _zero())


def _avg(c: str = "amount") -> Column:
    return F.avg(c).cast("double")


def _count() -> Column:
    return F.count(F.lit(1))


# --- the ledger alone -------------------------------------------------------


def transaction_totals(ledger: DataFrame) -> DataFrame:
    """Row count and exact amount total (0 when empty)."""
    return ledger.agg(_count().alias("tx_count"), _sum0().alias("total_amount"))


def transaction_profile(ledger: DataFrame) -> DataFrame:
    """Counts, total, mean, extremes, distinct categories and users."""
    return ledger.agg(
        _count().alias("total_count"),
        _sum().alias("total_amount"),
        _avg().alias("avg_amount"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        F.count_distinct("merchant_category").alias("category_count"),
        F.count_distinct("user_id").alias("unique_users"),
    )


def transactions_by_category(ledger: DataFrame) -> DataFrame:
    """Per category (NULL its own group): count, total and mean amount."""
    return (
        ledger.groupBy("merchant_category")
        .agg(_count().alias("tx_count"), _sum().alias("total_amount"), _avg().alias("avg_amount"))
        .orderBy(F.desc("tx_count"), F.asc_nulls_last("merchant_category"))
    )


def validated_totals(validated: DataFrame) -> DataFrame:
    """Validated row count and exact amount total (0 when empty)."""
    return validated.agg(_count().alias("validated_count"), _sum0().alias("validated_amount"))


def processing_latency(ledger: DataFrame) -> DataFrame:
    """Mean seconds from event to processing time; negatives kept; 0 if no
    row has both."""
    lat = seconds_between("event_time", "processing_time")
    return ledger.agg(F.coalesce(F.avg(lat), F.lit(0.0)).alias("avg_processing_latency_seconds"))


def daily_profile(ledger: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per UTC event date: exact count and total, and approximate distinct
    users and categories (HyperLogLog++, ``relative_error`` standard error),
    which stay cheap however many users a day holds."""
    return (
        ledger.groupBy(utc_date("event_time").alias("event_date"))
        .agg(
            _count().alias("tx_count"),
            _sum0().alias("total_amount"),
            F.approx_count_distinct("user_id", relative_error).alias("approx_unique_users"),
            F.approx_count_distinct("merchant_category", relative_error).alias("approx_category_count"),
        )
        .orderBy("event_date")
    )


# --- the alert store alone --------------------------------------------------


def alert_totals(alerts: DataFrame) -> DataFrame:
    """All alert rows and the number of distinct fraud types."""
    return alerts.agg(_count().alias("total_fraud_alerts"), F.count_distinct("fraud_type").alias("fraud_type_count"))


def alerts_by_type(alerts: DataFrame) -> DataFrame:
    """Alert rows per fraud type, orphans and repeats included."""
    return alerts.groupBy("fraud_type").agg(_count().alias("count")).orderBy(F.desc("count"), F.asc_nulls_last("fraud_type"))


def fraud_type_share(alerts: DataFrame) -> DataFrame:
    """Per fraud type: alert rows and their percentage of all alert rows."""
    counts = alerts.groupBy("fraud_type").agg(_count().alias("alert_count"))
    # One row per fraud type, so a global window over the grouped rows is cheap.
    total = F.sum("alert_count").over(Window.partitionBy())
    return counts.select("fraud_type", "alert_count", (F.col("alert_count") * 100.0 / total).alias("share_pct")).orderBy(
        F.desc("alert_count"), F.asc_nulls_last("fraud_type")
    )


# --- matched alerts ---------------------------------------------------------


def fraud_amount_by_type(ledger: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per fraud type over matched alerts: rows and amount they cover."""
    j = joins.alerted_transactions(ledger, alerts)
    return j.groupBy("fraud_type").agg(_count().alias("count"), _sum0().alias("total_amount")).orderBy(
        F.desc("count"), F.asc_nulls_last("fraud_type")
    )


def fraud_impact(ledger: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per fraud type over all alerts (unmatched ones add no amount): count,
    and total, mean and maximum amount, each 0 when none."""
    j = joins.alerts_with_transactions(ledger, alerts)
    return j.groupBy("fraud_type").agg(
        _count().alias("count"),
        _sum0().alias("total_amount"),
        F.coalesce(_avg(), F.lit(0.0)).alias("avg_amount"),
        F.coalesce(F.max("amount"), F.lit(0).cast(ledger.schema["amount"].dataType)).alias("max_amount"),
    ).orderBy(F.desc("count"), F.asc_nulls_last("fraud_type"))


def alerts_by_category(ledger: DataFrame, alerts: DataFrame) -> DataFrame:
    """Matched alert rows per ledger category."""
    j = joins.alerted_transactions(ledger, alerts)
    return j.groupBy("merchant_category").agg(_count().alias("fraud_count")).orderBy(
        F.desc("fraud_count"), F.asc_nulls_last("merchant_category")
    )


def fraud_transactions_by_category(ledger: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per category: distinct flagged transactions, amount summed per alert."""
    j = joins.alerted_transactions(ledger, alerts)
    return j.groupBy("merchant_category").agg(
        F.count_distinct("transaction_id").alias("fraud_count"), _sum0().alias("total_fraud_amount")
    ).orderBy(F.desc("fraud_count"), F.asc_nulls_last("merchant_category"))


def fraud_by_category(ledger: DataFrame, alerts: DataFrame, grain: str = "alert") -> DataFrame:
    """Per category: fraud count, amount and mean amount.

    ``grain="alert"`` counts matched alert rows; ``grain="transaction"``
    counts each flagged ledger row once and adds ``fraud_types``, the
    distinct fraud types of its alerts.
    """
    if grain == "alert":
        j = joins.alerted_transactions(ledger, alerts)
        return j.groupBy("merchant_category").agg(
            _count().alias("fraud_count"), _sum().alias("fraud_amount"), _avg().alias("avg_fraud_amount")
        ).orderBy(F.desc("fraud_count"), F.asc_nulls_last("merchant_category"))
    _check_grain(grain)
    # Collapse alerts to one row per transaction before the join, so each
    # flagged transaction adds its amount once; its sorted set of types rides
    # along for the distinct-type count.
    a = alerts.filter(F.col("transaction_id").isNotNull())
    per_tx = a.groupBy("transaction_id").agg(F.array_sort(F.collect_set("fraud_type")).alias("_types"))
    j = ledger.select("transaction_id", "merchant_category", "amount").join(per_tx, "transaction_id")
    # collect_set over type sets stays as small as the number of type
    # combinations, whatever the number of transactions.
    return j.groupBy("merchant_category").agg(
        _count().alias("fraud_count"),
        _sum().alias("fraud_amount"),
        _avg().alias("avg_fraud_amount"),
        F.size(F.array_distinct(F.flatten(F.collect_set("_types")))).cast("long").alias("fraud_types"),
    ).orderBy(F.desc("fraud_count"), F.asc_nulls_last("merchant_category"))


def merchant_fraud_summary(ledger: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per category over matched alerts: count, mean and total amount
    rounded half up to cents, and the number of fraud types."""
    j = joins.alerted_transactions(ledger, alerts)
    g = j.groupBy("merchant_category").agg(
        _count().alias("fraud_count"),
        _sum().alias("_sum"),
        F.count("amount").alias("_n"),
        F.count_distinct("fraud_type").alias("fraud_types_count"),
    )
    return g.select(
        "merchant_category",
        "fraud_count",
        exact_mean_half_up("_sum", "_n").alias("avg_fraud_amount"),
        F.round("_sum", 2).cast(SUM_TYPE).alias("total_fraud_amount"),
        "fraud_types_count",
    ).orderBy(F.desc("fraud_count"), F.asc_nulls_last("merchant_category"))


def fraud_totals(ledger: DataFrame, alerts: DataFrame) -> DataFrame:
    """Distinct flagged transactions; amount summed per matched alert."""
    j = joins.alerted_transactions(ledger, alerts)
    return j.agg(F.count_distinct("transaction_id").alias("fraud_count"), _sum0().alias("fraud_amount"))


def detection_latency(ledger: DataFrame, alerts: DataFrame) -> DataFrame:
    """Mean seconds from event time to detection time over matched alerts."""
    j = joins.alerted_transactions(ledger, alerts)
    lat = seconds_between("event_time", "detection_time")
    return j.agg(F.coalesce(F.avg(lat), F.lit(0.0)).alias("avg_fraud_detection_latency_seconds"))


def fraud_timeseries(ledger: DataFrame, alerts: DataFrame) -> DataFrame:
    """Matched alerts per UTC calendar hour, every hour from the first to the
    last alerted one, empty hours 0."""
    j = joins.alerted_transactions(ledger, alerts).select(utc_hour_start("event_time").alias("hour"))
    counts = j.groupBy("hour").agg(_count().alias("alert_count"))
    # The hour grid spans the alerted period: its size follows the time
    # range, not the data volume.
    grid = counts.agg(F.min("hour").alias("lo"), F.max("hour").alias("hi")).filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour")
    )
    return grid.join(counts, "hour", "left").select("hour", F.coalesce("alert_count", F.lit(0)).cast("long").alias("alert_count")).orderBy("hour")


def high_risk_users(ledger: DataFrame, alerts: DataFrame, k: int = 10) -> DataFrame:
    """Top-k ledger users by distinct flagged transactions (more than one),
    ties broken by user id."""
    j = joins.alerted_transactions(ledger, alerts)
    g = j.groupBy("user_id").agg(
        F.count_distinct("transaction_id").alias("fraud_count"),
        _sum0().alias("total_fraud_amount"),
        F.count_distinct("merchant_category").alias("categories_affected"),
    ).filter(F.col("fraud_count") > 1)
    top = g.orderBy(F.desc("fraud_count"), F.asc("user_id")).limit(k)
    # k rows, so ranking them in one partition is cheap.
    rank = F.row_number().over(Window.orderBy(F.desc("fraud_count"), F.asc("user_id"))).cast("int")
    return top.select(rank.alias("rank"), "user_id", "fraud_count", "total_fraud_amount", "categories_affected")


# --- ledger rows with their alerts -------------------------------------------


def _check_grain(grain: str) -> None:
    if grain not in ("alert", "transaction"):
        raise ValueError(f"grain must be 'alert' or 'transaction', not {grain!r}")


def fraud_rate_by_category(ledger: DataFrame, alerts: DataFrame, grain: str = "alert") -> DataFrame:
    """Per category: rows, rows with fraud and the fraud rate in percent.

    ``grain="alert"`` counts ledger-to-alert rows (a transaction with k
    alerts counts k times) and keeps only categories with fraud;
    ``grain="transaction"`` counts each ledger row once and keeps all.
    """
    _check_grain(grain)
    if grain == "alert":
        rows = joins.transactions_with_alerts(ledger, alerts).withColumn("_f", F.col("fraud_type").isNotNull())
    else:
        rows = joins.mark_flagged(ledger, alerts, typed_only=True, name="_f")
    g = rows.groupBy("merchant_category").agg(
        _count().alias("total_tx"), F.count(F.when(F.col("_f"), 1)).alias("fraud_tx")
    )
    if grain == "alert":
        g = g.filter(F.col("fraud_tx") > 0)
    return g.select(
        "merchant_category", "total_tx", "fraud_tx", exact_pct_half_up("fraud_tx", "total_tx").alias("fraud_rate_pct")
    ).orderBy(F.desc("fraud_rate_pct"), F.asc_nulls_last("merchant_category"))


def category_risk_bands(rates: DataFrame, low: float = 5, high: float = 10) -> DataFrame:
    """Band a fraud rate: below ``low`` is low, below ``high`` medium, else
    high; a rate on a bound falls in the higher band."""
    rate = F.col("fraud_rate_pct")
    band = F.when(rate < F.lit(low), "low").when(rate < F.lit(high), "medium").otherwise("high")
    return rates.withColumn("risk_band", band)


def hourly_pattern(ledger: DataFrame, alerts: DataFrame, grain: str = "alert") -> DataFrame:
    """Per UTC hour of day with data: rows and rows with fraud.

    ``grain="alert"`` counts ledger-to-alert rows; ``grain="transaction"``
    counts each ledger row once."""
    _check_grain(grain)
    if grain == "alert":
        rows = joins.transactions_with_alerts(ledger, alerts).withColumn("_f", F.col("fraud_type").isNotNull())
    else:
        rows = joins.mark_flagged(ledger, alerts, typed_only=True, name="_f")
    return rows.groupBy(utc_hour_of_day("event_time").alias("hour")).agg(
        _count().alias("tx_count"), F.count(F.when(F.col("_f"), 1)).alias("fraud_count")
    ).orderBy("hour")


def fraud_trend(ledger: DataFrame, alerts: DataFrame, days: int = 7) -> DataFrame:
    """Per merchant category (NULL its own) and UTC date from the ledger's
    first to its last: transactions, flagged ones (each once) and their amount,
    the share flagged over the last ``days`` dates, and that share as many dates
    earlier.  Dates without transactions count 0."""
    rows = joins.mark_flagged(ledger.select("transaction_id", "event_time", "merchant_category", "amount"), alerts)
    flagged = F.col("is_flagged")
    daily = stored(
        rows.groupBy("merchant_category", utc_date("event_time").alias("event_date")).agg(
            _count().alias("tx_count"), F.count(F.when(flagged, 1)).alias("flagged_count"), F.sum(F.when(flagged, F.col("amount"))).cast(SUM_TYPE).alias("flagged_amount")
        ),
        "daily-fraud",
    )
    # One row, so that the cross join gives a row per category.
    span = daily.agg(F.min("event_date").alias("first"), F.max("event_date").alias("last"))
    every = daily.select("merchant_category").distinct().crossJoin(span).select("merchant_category", F.explode(F.sequence("first", "last")).alias("event_date"))
    figures = ["tx_count", "flagged_count", "flagged_amount"]
    empty = every.select("*", *[F.lit(0).cast(daily.schema[f].dataType).alias(f) for f in figures])
    filled = daily.unionByName(empty).groupBy("event_date", "merchant_category").agg(
        *[F.coalesce(F.sum(f), F.lit(0)).cast(daily.schema[f].dataType).alias(f) for f in figures]
    )
    dates = Window.partitionBy("merchant_category").orderBy("event_date")
    week = dates.rowsBetween(1 - days, 0)
    share = F.try_divide(F.sum("flagged_count").over(week) * 100.0, F.sum("tx_count").over(week))
    return filled.withColumn("week_flagged_pct", share).withColumn("previous_week_flagged_pct", F.lag("week_flagged_pct", days).over(dates))


def overall_fraud_rate(ledger: DataFrame, alerts: DataFrame) -> DataFrame:
    """100 x alert rows / ledger rows; 0 with an empty ledger."""
    n_tx = ledger.agg(_count().alias("n_tx"))
    n_alerts = alerts.agg(_count().alias("n_alerts"))
    # Both sides are one-row aggregates.
    return n_tx.crossJoin(n_alerts).select(
        F.coalesce(F.try_divide(F.col("n_alerts") * 100.0, F.col("n_tx")), F.lit(0.0)).alias("fraud_rate_percent")
    )


def clean_summary(ledger: DataFrame, alerts: DataFrame) -> DataFrame:
    """Amount of never-alerted transactions per non-NULL category, plus one
    grand-total row (NULL category, ``is_total``) over all clean rows."""
    clean = joins.non_fraud_transactions(ledger, alerts)
    per_cat = clean.filter(F.col("merchant_category").isNotNull()).groupBy("merchant_category").agg(
        _sum0().alias("total_amount")
    ).withColumn("is_total", F.lit(False))
    total = clean.agg(_sum0().alias("total_amount")).select(
        F.lit(None).cast("string").alias("merchant_category"), "total_amount", F.lit(True).alias("is_total")
    )
    return per_cat.unionByName(total).orderBy("is_total", F.desc("total_amount"), "merchant_category")


def category_comparison(ledger: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per ledger category: transactions beside matched alert rows (0 if
    none); NULL matches NULL."""
    tx = ledger.groupBy("merchant_category").agg(_count().alias("tx_count"))
    fr = alerts_by_category(ledger, alerts).withColumnRenamed("merchant_category", "_cat")
    return tx.join(fr, tx.merchant_category.eqNullSafe(fr._cat), "left").select(
        "merchant_category", "tx_count", F.coalesce("fraud_count", F.lit(0)).cast("long").alias("fraud_count")
    ).orderBy(F.desc("tx_count"), F.asc_nulls_last("merchant_category"))


def category_scorecard(ledger: DataFrame, alerts: DataFrame, k: int = 6) -> DataFrame:
    """The k categories with the most matched alerts, with their fraud rate
    (NULL matches NULL; NULL rate if the category has none)."""
    order = [F.desc("fraud_count"), F.asc_nulls_last("merchant_category")]
    top = fraud_by_category(ledger, alerts).orderBy(*order).limit(k)
    rates = fraud_rate_by_category(ledger, alerts).select(F.col("merchant_category").alias("_cat"), "fraud_rate_pct")
    joined = top.join(rates, top.merchant_category.eqNullSafe(rates._cat), "left")
    # k rows, so ranking them in one partition is cheap.
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return joined.select(
        rank.alias("rank"), "merchant_category", "fraud_count", "fraud_amount", "avg_fraud_amount", "fraud_rate_pct"
    )
