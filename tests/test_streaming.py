"""Streaming jobs on small made-up micro-batches: late data, repeated
messages, windows that never close, restarts, and agreement with the batch
statement of the watermark."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from txwatch import schemas as S
from txwatch.operators import ingest, rules
from txwatch.sources.tables import TableStore, new_run_folder
from txwatch.streaming import queries as Q

USERS = {"a": "user-a", "b": "user-b", "c": "user-c", "d": "user-d"}

# Made-up messages, one broker hour per micro-batch: (batch, id, location,
# event minute after 10:00).  The letter of an id is its user.
BATCHES = [
    (0, "a1", "USA", 1), (0, "a2", "UK", 3), (0, "a2", "UK", 3), (0, "b1", "USA", 4),
    (1, "c1", "USA", 8),
    (2, "c2", "USA", 8),
    (3, "b2", "UK", 2),
    (4, "d1", "USA", 20), (4, "d2", "UK", 21),
]


def _message(i, batch, tid, loc, minute, amount=10.0):
    body = {"transaction_id": tid, "user_id": USERS[tid[0]],
            "timestamp": f"2024-01-01T10:{minute:02d}:00Z", "merchant_category": "Grocery",
            "amount": amount, "location": loc}
    return (i, 0, dt.datetime(2024, 1, 1, 11 + batch, 0, i), json.dumps(body))


def _write_tables(spark, folder, rows, ledger_rows=()):
    spark.createDataFrame(rows, S.MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{folder}/tx_messages.parquet")
    spark.createDataFrame(list(ledger_rows), S.LEDGER_SCHEMA).coalesce(1).write.parquet(f"{folder}/ledger.parquet")


@pytest.fixture()
def e3(spark, tmp_path):
    rows = [_message(i, *b) for i, b in enumerate(BATCHES)]
    # A broken body in the first batch is quarantined, not fatal.
    rows.append((99, 1, dt.datetime(2024, 1, 1, 11, 0, 59), "{bad"))
    folder = str(tmp_path / "data")
    _write_tables(spark, folder, rows)
    return folder


def _travel(store):
    return {(r.transaction_id, r.window_start.strftime("%H:%M"), r.user_id)
            for r in Q.stored_alerts(store, [Q.TRAVEL_ALERTS]).collect()}


EXPECTED_TRAVEL = {
    ("a1", "09:55", "user-a"), ("a2", "09:55", "user-a"),
    ("a1", "10:00", "user-a"), ("a2", "10:00", "user-a"), ("b1", "10:00", "user-b"), ("b2", "10:00", "user-b"),
}


def test_alert_store_merge_is_idempotent(spark, e3):
    from txwatch.operators import rules
    from txwatch.plans import detection
    from txwatch.sources.tables import new_run_folder

    acc = ingest.accepted(ingest.classified_messages(spark.read.parquet(f"{e3}/tx_messages.parquet")))
    detected = rules.detect_fraud(acc, keep=ingest.ORDER_COLUMNS)
    store = TableStore(spark, new_run_folder(spark, "test-merge"))
    first = detection.merge_alerts(store, detected).count()
    assert detection.merge_alerts(store, detected).count() == 0
    ids = store.read("fraud_alerts", S.DETECTED_ALERT_SCHEMA).select("alert_id", "fraud_type", "transaction_id",
                                                                    F.col("window_start"))
    assert ids.count() == first == ids.select("alert_id").distinct().count()
    assert ids.select("fraud_type", "transaction_id", "window_start").distinct().count() == first


def test_travel_rows_enter_the_join_once(spark, e3, capsys):
    accepted = ingest.accepted(ingest.classified_messages(spark.read.parquet(f"{e3}/tx_messages.parquet")))
    for size, slide in (("10 minutes", "5 minutes"), ("10 minutes", None), ("10 minutes", "4 minutes")):
        columns = ["transaction_id", "window_start", "window_end", "locations"]
        got = rules.travel_hits(accepted, size, slide).select(columns)
        want = rules.in_flagged_windows(rules.with_windows(accepted, size, slide)).select(columns)
        assert sorted(got.collect()) == sorted(want.collect()) != []
    rules.travel_hits(accepted).explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "Expand" not in plan  # which would repeat every row for each of its windows


def test_heavy_window_spreads_over_join_keys(spark, tmp_path):
    # Made-up emitted rows of one user in one window.
    window = F.struct(F.lit(dt.datetime(2024, 1, 1, 10)).alias("start"), F.lit(dt.datetime(2024, 1, 1, 10, 10)).alias("end"))
    place = F.array(F.when(F.col("id") % 7 == 0, "UK").otherwise("USA"))
    first = F.struct(F.lit(dt.datetime(2024, 1, 1, 11)).alias("broker_time"), F.lit(0).alias("msg_partition"), F.col("id").alias("msg_offset"))
    batch = spark.range(2000).select(
        window.alias("window"), F.lit("h").alias("user_id"), F.col("id").cast("string").alias("transaction_id"), place.alias("locations"), first.alias("first"))
    hits = Q.travel_alerts(batch.hint("merge"))
    assert hits.count() == 2000
    join = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sizes = Q.travel_alerts(batch.hint("merge")).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", join)
    assert len(sizes) > 4 and max(r["count"] for r in sizes) < 1000
