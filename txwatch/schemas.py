"""Schemas of the wire format and of the stored tables.

All schemas are declared, never inferred: a stream cannot infer, and a batch
job must read yesterday's folder the same way as today's.
"""

from pyspark.sql import types as T

# The six fields a transaction message carries on the wire.
WIRE_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("merchant_category", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("location", T.StringType()),
    ]
)
WIRE_FIELDS = [f.name for f in WIRE_SCHEMA.fields]

# A raw message as landed from the broker.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("broker_time", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# Exact amounts are stored in cents.
AMOUNT_TYPE = T.DecimalType(18, 2)
# Sums of amounts never overflow.
SUM_TYPE = T.DecimalType(38, 2)

# The ledger and the validated table share one schema.
LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("merchant_category", T.StringType()),
        T.StructField("amount", AMOUNT_TYPE),
        T.StructField("location", T.StringType()),
        T.StructField("processing_time", T.TimestampType()),
    ]
)
LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]

# The stored alert table.
STORED_ALERT_SCHEMA = T.StructType(
    [
        T.StructField("alert_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("fraud_type", T.StringType()),
        T.StructField("detection_time", T.TimestampType()),
        T.StructField("details", T.StringType()),
    ]
)

# Alerts written by txwatch's own detection: the id is a deterministic hash of
# the alert identity (fraud_type, transaction_id, window_start).
DETECTED_ALERT_SCHEMA = T.StructType(
    [
        T.StructField("alert_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("fraud_type", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("detection_time", T.TimestampType()),
        T.StructField("details", T.StringType()),
    ]
)

# Rejected messages with the reason they were rejected.
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("broker_time", T.TimestampType()),
        T.StructField("value", T.StringType()),
        T.StructField("reject_reason", T.StringType()),
    ]
)

HIGH_VALUE = "HIGH_VALUE"
IMPOSSIBLE_TRAVEL = "IMPOSSIBLE_TRAVEL"

# Table names inside a data folder.
MESSAGES = "tx_messages"
LEDGER = "ledger"
ALERTS = "fraud_alerts"
VALIDATED = "validated_transactions"
