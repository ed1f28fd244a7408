"""Data-quality audits of the stored tables.

They surface what the append-only design leaves behind: alerts for
transactions that never landed, alerts stored twice by replays, validations
that an alert has since contradicted, and transaction ids sent more than
once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txwatch.operators.joins import _keyed, mark_flagged
from txwatch.schemas import SUM_TYPE
from txwatch.sources.tables import stored


def orphan_alerts(ledger: DataFrame, alerts: DataFrame) -> DataFrame:
    """Alerts whose transaction id is NULL or names no ledger row, with the
    reason."""
    cols = ["alert_id", "user_id", "transaction_id", "fraud_type", "detection_time"]
    missing = _keyed(alerts).select(*cols).join(ledger.select("transaction_id"), "transaction_id", "left_anti")
    return (
        missing.select(*cols, F.lit("not_in_ledger").alias("reason"))
        .unionByName(alerts.filter(F.col("transaction_id").isNull()).select(*cols, F.lit("null_transaction_id").alias("reason")))
    )


def duplicate_alerts(alerts: DataFrame) -> DataFrame:
    """Groups of alerts equal in transaction, type and details (NULLs equal)
    stored more than once, with the number of copies, the first alert id and
    the first and last detection times."""
    return (
        alerts.groupBy("transaction_id", "fraud_type", "details")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("alert_id").alias("first_alert_id"),
            F.min("detection_time").alias("first_detection"),
            F.max("detection_time").alias("last_detection"),
        )
        .filter(F.col("copies") > 1)
    )


def stale_validations(validated: DataFrame, alerts: DataFrame) -> DataFrame:
    """Validated transactions that have an alert now: the number of alerts,
    their sorted distinct types and the first detection time."""
    per_tx = _keyed(alerts).groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("alert_count"),
        # At most as many elements as there are fraud types.
        F.array_sort(F.collect_set("fraud_type")).alias("fraud_types"),
        F.min("detection_time").alias("first_detection"),
    )
    return validated.select("transaction_id", "user_id", "amount").join(per_tx, "transaction_id")


def duplicate_transactions(candidates: DataFrame, ledger: DataFrame) -> DataFrame:
    """Transaction ids sent in two or more accepted messages, or already in
    the ledger and sent again.

    ``candidates`` are accepted messages as ledger rows.  ``versions`` counts
    the distinct (user, event time, category, amount, location) tuples among
    the messages and the ledger row (NULLs equal); ``conflict`` is more than
    one version.  Messages and ledger go through one shuffle together, and
    each id's tuples are reduced to distinct ones before it.
    """
    tup = F.struct("user_id", "event_time", "merchant_category", "amount", "location").alias("_v")
    msgs = candidates.select("transaction_id", tup, F.lit(1).alias("_m"), F.lit(False).alias("_l"))
    led = ledger.select("transaction_id", tup, F.lit(0).alias("_m"), F.lit(True).alias("_l"))
    both = msgs.unionByName(led)
    g = both.groupBy("transaction_id").agg(
        F.sum("_m").cast("long").alias("message_count"),
        F.max("_l").alias("in_ledger"),
        F.count_distinct("_v").alias("versions"),
    )
    return g.filter((F.col("message_count") >= 2) | (F.col("in_ledger") & (F.col("message_count") >= 1))).select(
        "transaction_id", "message_count", "in_ledger", "versions", (F.col("versions") > 1).alias("conflict")
    )


def transaction_trace(accepted: DataFrame, ledger: DataFrame, alerts: DataFrame, validated: DataFrame) -> DataFrame:
    """Where every transaction id stands, from its messages to its validation.

    The four tables are tagged and meet in one aggregation by id, so an id takes
    one shuffle however many of them know it, and repeats shrink before it.
    Status is Missing (not in the ledger), Fraud (has alerts), Validated or
    Pending, the first that holds.
    """
    time = lambda column=None: (F.col(column) if column else F.lit(None)).cast("timestamp")

    def tagged(rows: DataFrame, kind: str, received: str | None = None, stored_at: str | None = None, detected: str | None = None) -> DataFrame:
        return rows.filter("transaction_id is not null").select(
            "transaction_id", F.lit(kind).alias("kind"), time(received).alias("received"), time(stored_at).alias("stored_at"), time(detected).alias("detected")
        )

    every = (
        tagged(accepted, "message", received="broker_time")
        .unionByName(tagged(ledger, "ledger", stored_at="processing_time"))
        .unionByName(tagged(alerts, "alert", detected="detection_time"))
        .unionByName(tagged(validated, "validated"))
    )
    count = lambda kind: F.count(F.when(F.col("kind") == kind, 1))
    traced = every.groupBy("transaction_id").agg(
        count("message").alias("message_count"), F.min("received").alias("first_received"), (count("ledger") > 0).alias("in_ledger"),
        F.min("stored_at").alias("stored_at"), count("alert").alias("alert_count"), F.min("detected").alias("first_detection"),
        (count("validated") > 0).alias("validated"),
    )
    status = F.when(~F.col("in_ledger"), "Missing").when(F.col("alert_count") > 0, "Fraud").when(F.col("validated"), "Validated").otherwise("Pending")
    return traced.withColumn("status", status)


def with_global_rank(rows: DataFrame, order: list[str], name: str = "position") -> DataFrame:
    """Number all rows from 1 in ``order``, whose columns must tell them apart.

    Rows are dealt out by ranges of ``order`` and numbered within each range;
    the ranges before it give a range its offset.  No task holds more than a range.
    """
    ranged = stored(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    # One row per range.
    offsets = ranged.groupBy("_range").count().withColumn(
        "_before", F.coalesce(F.sum("count").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return ranged.withColumn("_within", within).join(offsets.drop("count"), "_range").withColumn(
        name, F.col("_before") + F.col("_within")
    ).drop("_range", "_before", "_within")


def alert_fairness(ledger: DataFrame, alerts: DataFrame, segments: int = 4) -> DataFrame:
    """Whether alerts fall unevenly on groups of users.

    Users belong to the segment of their home (the location they use most,
    ties to the smallest) and to one of ``segments`` equal groups by spending,
    ties by id.  Per segment: users, transactions, flagged_transactions, their
    share in per cent and its ratio to the share over the whole ledger.
    """
    places = mark_flagged(ledger.select("transaction_id", "user_id", "location", "amount"), alerts).groupBy("user_id", "location").agg(
        F.count("*").alias("n"), F.count(F.when(F.col("is_flagged"), 1)).alias("flagged"), F.sum("amount").cast(SUM_TYPE).alias("spent")
    )
    home = F.min(F.when(F.col("location").isNotNull(), F.struct((-F.col("n")).alias("rank"), "location")))
    users = places.groupBy("user_id").agg(
        home["location"].alias("home"), F.sum("n").alias("n"), F.sum("flagged").alias("flagged"),
        F.coalesce(F.sum("spent"), F.lit(0)).cast(SUM_TYPE).alias("spent"),
    )
    ranked = with_global_rank(users, ["spent", "user_id"])
    total = ranked.agg(F.count("*").alias("all_users"))  # one row
    group = F.expr(f"{segments} * (position - 1) div all_users + 1").cast("string")
    belongs = F.array(F.struct(F.lit("location").alias("dimension"), F.col("home").alias("segment")), F.struct(F.lit("spending").alias("dimension"), group.alias("segment")))
    rows = ranked.crossJoin(F.broadcast(total)).select("n", "flagged", F.inline(belongs))
    summed = rows.groupBy("dimension", "segment").agg(
        F.count("*").alias("users"), F.sum("n").alias("transactions"), F.sum("flagged").alias("flagged_transactions")
    )
    # Each dimension covers the whole ledger.
    whole = Window.partitionBy("dimension")
    overall = 100.0 * F.sum("flagged_transactions").over(whole) / F.sum("transactions").over(whole)
    share = 100.0 * F.col("flagged_transactions") / F.col("transactions")
    return summed.withColumn("flagged_pct", share).withColumn("rate_ratio", F.when(overall > 0, share / overall))
