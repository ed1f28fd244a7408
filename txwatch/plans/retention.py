"""The retention job: tables without expired personal data, and daily totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txwatch import schemas as S
from txwatch.operators import retention
from txwatch.sources.tables import TableStore, new_run_folder, seeded_store, stored

TOTALS = "daily_totals"
_FIGURES = [("tx_count", T.LongType()), ("total_amount", S.SUM_TYPE), ("flagged_count", T.LongType()), ("flagged_amount", S.SUM_TYPE),
            ("validated_count", T.LongType()), ("validated_amount", S.SUM_TYPE)]
TOTALS_SCHEMA = T.StructType(
    [T.StructField("event_date", T.DateType()), T.StructField("merchant_category", T.StringType())] + [T.StructField(*f) for f in _FIGURES]
)

RETENTION_SQL = """
WITH old AS (
    SELECT *, timezone('UTC', event_time)::DATE AS event_date,
           transaction_id IN (SELECT transaction_id FROM fraud_alerts WHERE transaction_id IS NOT NULL) AS f,
           transaction_id IN (SELECT transaction_id FROM validated_transactions) AS v
    FROM ledger WHERE timezone('UTC', event_time)::DATE < (SELECT max(timezone('UTC', event_time)::DATE) FROM ledger) - 14
)
SELECT event_date, merchant_category, count(*), coalesce(sum(amount), 0), count(*) FILTER (f), coalesce(sum(amount) FILTER (f), 0),
       count(*) FILTER (v), coalesce(sum(amount) FILTER (v), 0)
FROM old GROUP BY 1, 2
"""


def apply_retention(store: TableStore, target: TableStore, days: int = retention.RETENTION_DAYS) -> DataFrame:
    """Write the tables of ``store`` without expired transactions to the empty
    store ``target``; returns the daily totals that replace them.

    ``target`` also takes over the totals of earlier runs; those of one date and
    category are added up.  Nothing in ``store`` is changed: readers switch to
    ``target`` when the job has ended, and whoever owns ``store`` deletes it.  A
    run that was cut off is repeated with a new target.
    """
    ledger, alerts, validated = (
        store.read(*t) for t in ((S.LEDGER, S.LEDGER_SCHEMA), (S.ALERTS, S.STORED_ALERT_SCHEMA), (S.VALIDATED, S.LEDGER_SCHEMA))
    )
    kept, expired = retention.split_expired(ledger, days)
    expired = stored(expired.select("transaction_id", "event_time", "merchant_category", "amount"), "expired")
    fresh = stored(retention.daily_totals(expired, alerts, validated), "new-totals")
    target.append(S.LEDGER, kept, S.LEDGER_SCHEMA)
    target.append(S.ALERTS, retention.without_transactions(alerts, expired), S.STORED_ALERT_SCHEMA)
    target.append(S.VALIDATED, retention.without_transactions(validated, expired), S.LEDGER_SCHEMA)
    every = store.read(TOTALS, TOTALS_SCHEMA).unionByName(fresh).groupBy("event_date", "merchant_category")
    target.append(TOTALS, every.agg(*[F.sum(name).cast(kind).alias(name) for name, kind in _FIGURES]), TOTALS_SCHEMA)
    return fresh


def retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop transactions past their retention period from the ledger, the alert
    store and the validated table; returns the totals kept instead."""
    store = seeded_store(spark, data_dir, "before-retention", [S.LEDGER, S.ALERTS, S.VALIDATED])
    return apply_retention(store, TableStore(spark, new_run_folder(spark, "retained")))
