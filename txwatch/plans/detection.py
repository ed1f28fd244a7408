"""Batch detection: both fraud rules over the message table or the stored
ledger, the merged alert set, backfills and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txwatch import schemas as S
from txwatch.operators import ingest, rules
from txwatch.plans.ingest import PARSED_MESSAGES_SQL
from txwatch.sources import sinks
from txwatch.sources.tables import TableStore, new_run_folder, read_alerts, read_ledger, read_messages, read_table, stored
from txwatch.streaming import watermark

# Accepted messages in DuckDB SQL: the parsed messages with no reject reason.
ACCEPTED_MESSAGES_SQL = PARSED_MESSAGES_SQL
_ACCEPTED = "outcomes WHERE reject_reason IS NULL"


def _accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.accepted(ingest.classified_messages(read_messages(spark, data_dir)))


def _stored_accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted messages for rules that read them several times: parsed once
    and stored."""
    return stored(_accepted(spark, data_dir), "accepted-messages")


HIGH_VALUE_ALERTS_SQL = ACCEPTED_MESSAGES_SQL + f"""
SELECT user_id, transaction_id, event_time, amount, 'HIGH_VALUE' AS fraud_type FROM {_ACCEPTED} AND amount > 5000
"""


def high_value_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A HIGH_VALUE alert per accepted message above 5000."""
    return rules.high_value_alerts(_accepted(spark, data_dir))


def _windows_sql(slide_minutes: int, size_minutes: int = 10) -> str:
    n = size_minutes // slide_minutes
    return f"""
, windowed AS (
    SELECT a.*, time_bucket(INTERVAL {slide_minutes} MINUTE, event_time) - to_minutes({slide_minutes} * k) AS window_start
    FROM (SELECT * FROM {_ACCEPTED}) a, range({n}) r(k)
), flagged AS (
    SELECT user_id, window_start, list_sort(list(DISTINCT location) FILTER (WHERE location IS NOT NULL)) AS locations
    FROM windowed GROUP BY user_id, window_start HAVING count(DISTINCT location) > 1
)
"""


def _multi_location_sql(slide_minutes: int) -> str:
    return ACCEPTED_MESSAGES_SQL + _windows_sql(slide_minutes) + """
SELECT f.user_id, f.window_start, f.window_start + INTERVAL 10 MINUTE AS window_end, f.locations,
       list_sort(list(w.transaction_id)) AS transaction_ids
FROM flagged f JOIN windowed w USING (user_id, window_start)
GROUP BY f.user_id, f.window_start, f.locations
"""


def _travel_sql(slide_minutes: int) -> str:
    return ACCEPTED_MESSAGES_SQL + _windows_sql(slide_minutes) + """
SELECT f.user_id, w.transaction_id, f.window_start, f.window_start + INTERVAL 10 MINUTE AS window_end, f.locations,
       'IMPOSSIBLE_TRAVEL' AS fraud_type
FROM flagged f JOIN windowed w USING (user_id, window_start)
"""


MULTI_LOCATION_WINDOWS_SQL = _multi_location_sql(5)
MULTI_LOCATION_TUMBLING_SQL = _multi_location_sql(10)
IMPOSSIBLE_TRAVEL_ALERTS_SQL = _travel_sql(5)
IMPOSSIBLE_TRAVEL_TUMBLING_ALERTS_SQL = _travel_sql(10)


def multi_location_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """User sliding windows (10 minutes every 5) with several locations."""
    return rules.multi_location_windows(_stored_accepted(spark, data_dir))


def multi_location_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """User tumbling 10-minute windows with several locations."""
    return rules.multi_location_windows(_stored_accepted(spark, data_dir), slide=None)


def impossible_travel_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """An IMPOSSIBLE_TRAVEL alert per transaction per flagged sliding window."""
    return rules.impossible_travel_alerts(_stored_accepted(spark, data_dir))


def impossible_travel_tumbling_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """IMPOSSIBLE_TRAVEL alerts over tumbling 10-minute windows."""
    return rules.impossible_travel_alerts(_stored_accepted(spark, data_dir), slide=None)


_DETECTED = ACCEPTED_MESSAGES_SQL + _windows_sql(5) + f"""
, detected AS (
    SELECT user_id, transaction_id, 'HIGH_VALUE' AS fraud_type, NULL::TIMESTAMPTZ AS window_start,
           broker_time, msg_partition, msg_offset
    FROM {_ACCEPTED} AND amount > 5000
    UNION ALL
    SELECT user_id, w.transaction_id, 'IMPOSSIBLE_TRAVEL', window_start, w.broker_time, w.msg_partition, w.msg_offset
    FROM flagged f JOIN windowed w USING (user_id, window_start)
)
"""

# The alerts' rows without their details text.
DETECTED_ALERTS_SQL = _DETECTED + "SELECT user_id, transaction_id, fraud_type, window_start FROM detected"

# One alert per identity, its user from the earliest message.
STORED_ALERTS_SQL = _DETECTED + """
SELECT first(user_id ORDER BY broker_time, msg_partition, msg_offset) AS user_id, transaction_id, fraud_type, window_start
FROM detected GROUP BY transaction_id, fraud_type, window_start
"""


def detect_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both rules as one alert set in the stored alert shape."""
    return rules.detect_fraud(_stored_accepted(spark, data_dir))


def append_alerts_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the detected alerts into a fresh alert store twice (the second
    time as a replay) and return the store: one row per alert identity."""
    store = TableStore(spark, new_run_folder(spark, "alert-store"))
    detected = rules.detect_fraud(_stored_accepted(spark, data_dir), keep=ingest.ORDER_COLUMNS).persist()
    try:
        merge_alerts(store, detected)
        merge_alerts(store, detected)
    finally:
        detected.unpersist()
    return store.read("fraud_alerts", S.DETECTED_ALERT_SCHEMA).select(
        "alert_id", "user_id", "transaction_id", "fraud_type", "window_start"
    )


def merge_alerts(store: TableStore, detected: DataFrame, now=None) -> DataFrame:
    """Append to the store's alert table one alert per identity it lacks,
    the user and details from the earliest message; returns the rows
    appended."""
    now = F.current_timestamp() if now is None else now
    first = rules.one_per_identity(detected, ingest.ORDER_COLUMNS).withColumn("detection_time", now)
    held = store.read(S.ALERTS, S.DETECTED_ALERT_SCHEMA).select(rules.identity())
    folder = store.append(S.ALERTS, sinks.absent_from(first, held, ["identity"]), S.DETECTED_ALERT_SCHEMA)
    return read_table(store.spark, folder, schema=S.DETECTED_ALERT_SCHEMA)


BACKFILL_ALERT_SCHEMA = T.StructType(
    [
        T.StructField("alert_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("fraud_type", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("locations", T.ArrayType(T.StringType())),
    ]
)

_LEDGER_WINDOWS = """
WITH windowed AS (
    SELECT t.*, time_bucket(INTERVAL 5 MINUTE, event_time) - to_minutes(5 * k) AS window_start
    FROM ledger t, range(2) r(k)
), flagged AS (
    SELECT user_id, window_start, list_sort(list(DISTINCT location) FILTER (WHERE location IS NOT NULL)) AS locations
    FROM windowed GROUP BY user_id, window_start HAVING count(DISTINCT location) > 1
), called AS (
    SELECT user_id, transaction_id, 'HIGH_VALUE' AS fraud_type, NULL::TIMESTAMPTZ AS window_start,
           NULL::VARCHAR[] AS locations
    FROM ledger WHERE amount > 5000
    UNION ALL
    SELECT w.user_id, w.transaction_id, 'IMPOSSIBLE_TRAVEL', f.window_start, f.locations
    FROM windowed w JOIN flagged f USING (user_id, window_start)
)
"""

BACKFILL_DETECTION_SQL = _LEDGER_WINDOWS + "SELECT * FROM called"


def backfill_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun both rules over the stored ledger and write the alert set to a
    fresh alert store (insert-if-absent, replacing nothing)."""
    store = TableStore(spark, new_run_folder(spark, "backfill"))
    called = rules.ledger_alerts(read_ledger(spark, data_dir))
    keyed = called.withColumn("alert_id", rules.alert_identity_id("fraud_type", "transaction_id", "window_start"))
    written = sinks.insert_if_absent(store, "fraud_alerts", keyed, ["alert_id"], BACKFILL_ALERT_SCHEMA)
    return written.select("user_id", "transaction_id", "fraud_type", "window_start", "locations")


MISSING_ALERT_AUDIT_SQL = _LEDGER_WINDOWS + """
SELECT user_id, transaction_id, fraud_type, window_start FROM called c
WHERE NOT EXISTS (SELECT 1 FROM fraud_alerts a WHERE a.transaction_id = c.transaction_id
                  AND a.fraud_type = c.fraud_type)
"""


def missing_alert_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts the rules call for over the ledger that the store lacks."""
    return rules.missing_alerts(read_ledger(spark, data_dir), read_alerts(spark, data_dir))


WATERMARK_DROPPED_ROWS_SQL = ACCEPTED_MESSAGES_SQL + f"""
, acc AS (
    SELECT *, time_bucket(INTERVAL 1 HOUR, broker_time) AS batch FROM {_ACCEPTED}
), marks AS (
    SELECT batch, max(max(event_time)) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                  - INTERVAL 2 MINUTE AS watermark
    FROM acc GROUP BY batch
), placed AS (
    SELECT a.*, m.watermark, time_bucket(INTERVAL 5 MINUTE, a.event_time) AS s0 FROM acc a JOIN marks m USING (batch)
)
SELECT msg_partition, msg_offset, transaction_id, user_id, event_time,
       ((s0 + INTERVAL 5 MINUTE <= watermark)::INTEGER + (s0 + INTERVAL 10 MINUTE <= watermark)::INTEGER)
           AS windows_missed,
       (epoch_us(watermark) - epoch_us(event_time)) / 1e6 AS lateness_seconds
FROM placed WHERE s0 + INTERVAL 5 MINUTE <= watermark
"""


def watermark_dropped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted messages too late for one or both of their travel windows
    when replayed one broker hour per micro-batch."""
    return watermark.late_rows(_stored_accepted(spark, data_dir))
