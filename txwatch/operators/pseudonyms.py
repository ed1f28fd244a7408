"""Replacing users and locations by tokens that still join.

A token is the keyed hash (HMAC-SHA-256) of a text: equal texts get equal
tokens, and without the secret nobody can compute the token of a known text.
The secret enters as a one-row table, so it stands in no query plan.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Fields of an alert's details that name neither a user nor a place, with their types.
KEPT_DETAILS = (
    "transaction_id string, timestamp string, merchant_category string, amount decimal(38,2), event_time string, processing_time string,"
    " fraud_type string, detection_time string, window struct<start:string,end:string>"
)
BLOCK = 64


def with_key(rows: DataFrame, secret: bytes) -> DataFrame:
    """``rows`` with the two masked forms of the secret that the hash takes."""
    key = (hashlib.sha256(secret).digest() if len(secret) > BLOCK else secret).ljust(BLOCK, b"\0")
    masked = tuple(bytearray(b ^ mask for b in key) for mask in (0x36, 0x5C))
    spark = rows.sparkSession
    keys = spark.createDataFrame(spark.sparkContext.parallelize([masked], 1), "_inner binary, _outer binary")
    return rows.crossJoin(F.broadcast(keys))  # one row


def token(text: str) -> Column:
    """The token of the column ``text``; null for null."""
    inner = F.unhex(F.sha2(F.concat("_inner", F.encode(F.col(text), "UTF-8")), 256))
    return F.sha2(F.concat("_outer", inner), 256)


def pseudonymised_ledger(ledger: DataFrame, secret: bytes) -> DataFrame:
    """The ledger with user_token and location_token for user and location."""
    return with_key(ledger, secret).select(
        "transaction_id", token("user_id").alias("user_token"), "event_time", "merchant_category", "amount", token("location").alias("location_token"),
        "processing_time",
    )


def pseudonymised_alerts(alerts: DataFrame, secret: bytes) -> DataFrame:
    """The alerts with user_token for the user.  Of the details only known
    fields without users and places stay; details that are no JSON become {}."""
    details = F.to_json(F.coalesce(F.from_json("details", KEPT_DETAILS, {"mode": "PERMISSIVE"}), F.from_json(F.lit("{}"), KEPT_DETAILS)))
    return with_key(alerts, secret).select(
        "alert_id", token("user_id").alias("user_token"), "transaction_id", "fraud_type", "detection_time",
        F.when(F.col("details").isNotNull(), details).alias("details"),
    )
