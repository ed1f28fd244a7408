"""The two report documents, each a single row of nested figures.

Both join ledger and alerts once and reduce the rows to a small summary, which
is stored; all sections are read from the summary.  The figures equal those of
the reports of the same names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txwatch.functions import exact_pct_half_up, seconds_between, utc_hour_of_day
from txwatch.operators import joins, reconcile, reports
from txwatch.schemas import HIGH_VALUE, SUM_TYPE
from txwatch.sources.tables import stored


def _total(name: str) -> Column:
    return F.coalesce(F.sum(name), F.lit(0)).cast(SUM_TYPE)


def _n(name: str = "n") -> Column:
    return F.coalesce(F.sum(name), F.lit(0)).cast("long")


def _mean(total: str, count: str) -> Column:
    """Mean of a sum of amounts, with the six decimal places of Spark's own."""
    return F.try_divide(F.sum(total), F.sum(count)).cast("decimal(22,6)").cast("double")


def _listed(rows: DataFrame, name: str, first: str | None = None) -> DataFrame:
    """The rows as one sorted array; only for results of bounded size."""
    columns = ([first] if first else []) + [c for c in rows.columns if c != first]
    return rows.agg(F.array_sort(F.collect_list(F.struct(*columns))).alias(name))


def _joined(parts: list[DataFrame]) -> DataFrame:
    """One-row frames side by side."""
    out = parts[0]
    for part in parts[1:]:
        out = out.crossJoin(part)
    return out


def _section(name: str, parts: list[DataFrame]) -> DataFrame:
    row = _joined(parts)
    return row.select(F.struct(*row.columns).alias(name))


def fraud_report(ledger: DataFrame, alerts: DataFrame, validated: DataFrame) -> DataFrame:
    """The fraud report: ``generated_at``, ``transaction_stats`` (totals and
    per-category volumes), ``fraud_stats`` (alert totals, alerts and amounts by
    type, alerts by category, overall rate), ``validation_stats`` and
    ``performance_stats`` (processing and detection latency).  Lists hold one
    element per category or type.

    Transactions and alerts, these with their transaction's values, are summed
    up together by kind, type and category.
    """
    def rows(of: DataFrame, kind: str, until: str) -> DataFrame:
        return of.select(F.lit(kind).alias("kind"), "fraud_type", "merchant_category", "amount", seconds_between("event_time", until).alias("seconds"),
                         F.col("event_time").isNotNull().alias("matched"))

    transactions = rows(ledger.withColumn("fraud_type", F.lit(None).cast("string")), "transaction", "processing_time")
    # A stored transaction always has an event time, so an alert without one found no transaction.
    both = transactions.unionByName(rows(joins.alerts_with_transactions(ledger, alerts), "alert", "detection_time"))
    summary = stored(
        both.groupBy("kind", "fraud_type", "merchant_category", "matched").agg(
            F.count("*").alias("n"), F.sum("amount").cast(SUM_TYPE).alias("amount"), F.count("amount").alias("amounts"),
            F.sum("seconds").alias("seconds"), F.count("seconds").alias("latencies"),
        ),
        "report-summary",
    )
    tx, raised = summary.filter("kind = 'transaction'"), summary.filter("kind = 'alert'")
    matched = raised.filter("matched")
    latency = F.coalesce(F.try_divide(F.sum("seconds"), F.sum("latencies")), F.lit(0.0))
    by_kind = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("n")))
    rate = F.coalesce(F.try_divide(F.coalesce(by_kind("alert"), F.lit(0)) * 100.0, by_kind("transaction")), F.lit(0.0))
    volumes = tx.groupBy("merchant_category").agg(_n().alias("tx_count"), F.sum("amount").cast(SUM_TYPE).alias("total_amount"), _mean("amount", "amounts").alias("avg_amount"))
    return _joined([
        _section("transaction_stats", [tx.agg(_n().alias("tx_count"), _total("amount").alias("total_amount")), _listed(volumes, "by_category")]),
        _section("fraud_stats", [
            raised.agg(_n().alias("total_fraud_alerts"), F.count_distinct("fraud_type").alias("fraud_type_count")),
            _listed(raised.groupBy("fraud_type").agg(_n().alias("count")), "by_type"),
            _listed(matched.groupBy("fraud_type").agg(_n().alias("count"), _total("amount").alias("total_amount")), "amount_by_type"),
            _listed(matched.groupBy("merchant_category").agg(_n().alias("fraud_count")), "by_category"),
            summary.agg(rate.alias("fraud_rate_percent")),
        ]),
        _section("validation_stats", [reports.validated_totals(validated)]),
        _section("performance_stats", [tx.agg(latency.alias("avg_processing_latency_seconds")), matched.agg(latency.alias("avg_fraud_detection_latency_seconds"))]),
    ]).select(F.current_timestamp().alias("generated_at"), "*")


def analytical_report(ledger: DataFrame, alerts: DataFrame, validated: DataFrame, categories: int = 6, users: int = 10) -> DataFrame:
    """The analytical report: executive KPIs and reconciliation (a struct), and
    the status split, category scorecard and risk bands, hourly pattern and
    high-risk users (arrays of rows).  Every array is bounded: three statuses,
    ``categories``, 24 hours, ``users``, one band per category.

    Every transaction is joined with the number of its alerts, then summed up
    by category and hour, and by user.
    """
    count = lambda which: F.count(F.when(which, 1))
    per_tx = alerts.filter("transaction_id is not null").groupBy("transaction_id").agg(
        F.count("*").alias("alerts"), F.count("fraud_type").alias("typed"), count(F.col("fraud_type") == HIGH_VALUE).alias("high")
    )
    rows = stored(
        ledger.select("transaction_id", "user_id", "merchant_category", "amount", utc_hour_of_day("event_time").alias("hour"))
        .join(per_tx, "transaction_id", "left").drop("transaction_id").fillna(0, ["alerts", "typed", "high"]),
        "counted-transactions",
    )
    times = lambda name: F.sum(F.col("amount") * F.col(name)).cast(SUM_TYPE)
    summary = stored(
        rows.groupBy("merchant_category", "hour").agg(
            F.count("*").alias("n"), F.sum("amount").cast(SUM_TYPE).alias("amount"), F.count("amount").alias("amounts"),
            F.sum("alerts").alias("alerts"), F.sum("typed").alias("typed"), F.sum(F.greatest("alerts", F.lit(1))).alias("pairs"),
            F.sum(F.when(F.col("alerts") > 0, F.col("amount") * F.col("alerts"))).cast(SUM_TYPE).alias("fraud_amount"),
            F.sum(F.when(F.col("amount").isNotNull(), F.col("alerts"))).alias("fraud_amounts"), times("high").alias("high_amount"),
        ),
        "analytical-summary",
    )
    by_user = stored(
        rows.groupBy("user_id").agg(
            count(F.col("alerts") > 0).alias("fraud_count"), F.coalesce(times("alerts"), F.lit(0)).cast(SUM_TYPE).alias("total_fraud_amount"),
            F.count_distinct(F.when(F.col("alerts") > 0, F.col("merchant_category"))).alias("categories_affected"),
        ),
        "analytical-users",
    )

    raised = alerts.agg(F.count("*").alias("total_fraud_alerts"), F.count_distinct("fraud_type").alias("fraud_type_count"))
    totals = summary.agg(_n().alias("total_transactions"), _total("amount").alias("total_amount"), _total("high_amount").alias("fraud_amount"))
    metrics = reconcile.metrics_of(totals.crossJoin(raised.drop("fraud_type_count")).crossJoin(reports.validated_totals(validated)))
    profile = summary.agg(F.coalesce(_mean("amount", "amounts"), F.lit(0.0)).alias("avg_amount"), F.count_distinct("merchant_category").alias("category_count"))
    kpis = _joined([metrics, profile, by_user.agg(F.count("user_id").alias("unique_users")), raised.drop("total_fraud_alerts")])

    score = summary.groupBy("merchant_category").agg(
        _n("alerts").alias("fraud_count"), F.sum("fraud_amount").cast(SUM_TYPE).alias("fraud_amount"), _mean("fraud_amount", "fraud_amounts").alias("avg_fraud_amount"),
        F.when(F.sum("typed") > 0, exact_pct_half_up(F.sum("typed"), F.sum("pairs"))).alias("fraud_rate_pct"),
    )

    def top(of: DataFrame, order: list[Column], k: int) -> DataFrame:
        # k rows, so ranking them in one partition is cheap.
        return of.orderBy(*order).limit(k).withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))

    best = top(score.filter("fraud_count > 0"), [F.desc("fraud_count"), F.asc_nulls_last("merchant_category")], categories)
    bands = reports.category_risk_bands(score.filter("fraud_rate_pct is not null").select("merchant_category", "fraud_rate_pct"))
    hours = summary.groupBy("hour").agg(_n("pairs").alias("tx_count"), _n("typed").alias("fraud_count"))
    risky = top(by_user.filter("fraud_count > 1"), [F.desc("fraud_count"), F.asc("user_id")], users)
    return _joined([
        kpis.select(F.struct(*[c for c in metrics.columns], "avg_amount", "unique_users", "category_count", "fraud_type_count").alias("executive_summary")),
        _listed(reconcile.status_distribution(metrics), "status_distribution"),
        _listed(best, "category_scorecard", "rank"),
        _listed(bands, "risk_bands"),
        _listed(hours, "hourly_pattern"),
        _listed(risky, "high_risk_users", "rank"),
    ]).withColumn("generated_at", F.current_timestamp())
