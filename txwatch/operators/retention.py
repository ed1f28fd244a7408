"""Data retention: which transactions are past their period, and the
anonymous daily totals that take their place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txwatch.functions import utc_date
from txwatch.functions.columns import MICROS_PER_DAY
from txwatch.operators.joins import mark_flagged
from txwatch.schemas import SUM_TYPE

RETENTION_DAYS = 14


def split_expired(ledger: DataFrame, days: int = RETENTION_DAYS) -> tuple[DataFrame, DataFrame]:
    """(kept, expired) rows: a row expires when its UTC date is more than
    ``days`` days before the ledger's newest.

    The limit is one instant, fetched first, so that either side prunes files by
    event time.  An empty ledger has no expired rows.
    """
    newest = ledger.agg(F.max(F.unix_micros("event_time"))).first()[0]
    if newest is None:
        return ledger, ledger.limit(0)
    limit = F.timestamp_micros(F.lit((newest // MICROS_PER_DAY - days) * MICROS_PER_DAY))
    return ledger.filter((F.col("event_time") >= limit) | F.col("event_time").isNull()), ledger.filter(F.col("event_time") < limit)


def daily_totals(expired: DataFrame, alerts: DataFrame, validated: DataFrame) -> DataFrame:
    """Per UTC event date and merchant category (NULL its own group): all rows
    (tx_count), those with an alert and those in the validated table, with
    their exact amounts.  Each transaction counts once."""
    rows = mark_flagged(expired.select("transaction_id", "event_time", "merchant_category", "amount"), alerts)
    known = validated.select("transaction_id").distinct().withColumn("is_validated", F.lit(True))
    figures = []
    for name, amount, which in (("tx", "total", F.lit(True)), ("flagged", "flagged", F.col("is_flagged")), ("validated", "validated", F.col("is_validated"))):
        figures.append(F.count(F.when(which, 1)).alias(f"{name}_count"))
        figures.append(F.coalesce(F.sum(F.when(which, F.col("amount"))), F.lit(0)).cast(SUM_TYPE).alias(f"{amount}_amount"))
    return rows.join(known, "transaction_id", "left").groupBy(utc_date("event_time").alias("event_date"), "merchant_category").agg(*figures)


def without_transactions(rows: DataFrame, expired: DataFrame) -> DataFrame:
    """``rows`` that name no expired transaction.  Rows without a transaction
    id stay, and keep out of the join."""
    named = rows.filter("transaction_id is not null").join(expired.select("transaction_id"), "transaction_id", "left_anti")
    return named.select(rows.columns).unionByName(rows.filter("transaction_id is null"))
