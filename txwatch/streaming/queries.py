"""The streaming queries of the detection job and their sinks.

Each query has its own checkpoint and writes through ``foreachBatch`` into
its own folder of the store (concurrent writers never share a folder):

* quarantine: rejected messages with their reason, tagged with their batch id
  and stored once per batch;
* ledger: new transactions, first arrival winning.  Keyed state knows every
  transaction id that has arrived or was in the ledger before the first
  micro-batch, so landing a micro-batch never reads the ledger;
* high value: one alert per transaction id into ``alerts_high_value``, by the
  same kind of state;
* travel: a stateful aggregation per (window, user, transaction id) under
  an event-time watermark, emitted in append mode when the watermark passes
  the window's end; the micro-batch then stores the windows with more than
  one location in ``travel_windows`` and one alert per transaction in
  ``alerts_travel``.  A window is emitted exactly once, so every alert
  identity comes from one batch, and storing each batch's alerts once (by
  batch id) makes a replay harmless;
* monitor: arrival hour, lag and outcome of every message, stored once per
  batch, for the figures of :mod:`txwatch.streaming.monitor`.

Alert ids are deterministic hashes of (fraud_type, transaction_id,
window_start), so a restart or a replayed micro-batch stores nothing twice.
The travel state holds one row per (window, user, transaction id): the
id's earliest message and its locations; the watermark evicts a window's
rows when it emits them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from txwatch import schemas as S
from txwatch.functions import alert_identity_id
from txwatch.operators import ingest
from txwatch.operators.rules import (
    HIGH_VALUE_THRESHOLD,
    WINDOW_SIZE,
    WINDOW_SLIDE,
    high_value,
    high_value_details,
    travel_details,
)
from txwatch.sources.tables import TableStore, conform, read_table

QUARANTINE = "quarantine"
HIGH_VALUE_ALERTS = "alerts_high_value"
TRAVEL_ALERTS = "alerts_travel"
TRAVEL_WINDOWS = "travel_windows"
MONITORED = "monitored_messages"
ORDER = ingest.ORDER_COLUMNS
#: Parts of a (window, user) in the join that gives alerts their window's locations.
SALTS = 16
#: Settings for the session that runs these queries.  The state knows every transaction id, so it is kept in
#: RocksDB on local disk instead of in the executors' memory, and a checkpoint holds the changes of a micro-batch only.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_BATCH_ID = T.StructField("batch_id", T.LongType())
QUARANTINE_STORE_SCHEMA = T.StructType(S.QUARANTINE_SCHEMA.fields + [_BATCH_ID])
TRAVEL_STORE_SCHEMA = T.StructType(S.DETECTED_ALERT_SCHEMA.fields + [_BATCH_ID])
TRAVEL_WINDOWS_SCHEMA = T.StructType(
    [
        T.StructField("window", T.StructType([T.StructField("start", T.TimestampType()), T.StructField("end", T.TimestampType())])),
        T.StructField("user_id", T.StringType()),
        T.StructField("window_locations", T.ArrayType(T.StringType())),
    ]
)


#: The arrival time of what was stored before the first micro-batch.
BEFORE = 0


def first_arrivals(rows: DataFrame, key: str, order: list[str], earlier: DataFrame | None = None) -> DataFrame:
    """The streamed ``rows`` whose ``key`` has not arrived before, one per key,
    for output mode update.

    Within a micro-batch the smallest ``order`` wins.  All rows of a micro-batch
    carry its time, which a replay repeats, so a key is new if its first and its
    last arrival are the same.  ``earlier`` streams rows that are stored already;
    their keys never count as new.  The state keeps a row per key for good and
    assumes that nothing else writes to the table.
    """
    payload = F.struct(*[c for c in rows.columns if c != key and c not in order])
    timed = rows.select(key, F.unix_micros(F.current_timestamp()).alias("_arrival"), *order, payload.alias("_row"))
    if earlier is not None:
        empty = [F.lit(None).cast(timed.schema[c].dataType).alias(c) for c in [*order, "_row"]]
        timed = timed.unionByName(earlier.select(key, F.lit(BEFORE).cast("long").alias("_arrival"), *empty))
    arrivals = timed.groupBy(key).agg(
        F.min_by("_row", F.struct("_arrival", *order)).alias("_row"), F.min("_arrival").alias("_first"), F.max("_arrival").alias("_last")
    )
    return arrivals.filter((F.col("_first") == F.col("_last")) & (F.col("_first") > BEFORE)).select(key, "_row.*")


def stored_earlier(stream: DataFrame, store: TableStore, table: str, key: str) -> DataFrame | None:
    """A stream over the keys that ``table`` held before the store's own rows."""
    out = None
    for location in store.seeds.get(table, []):
        # A stream takes a single file only where it is given as a pattern.
        pattern = f"{location[:-1]}[{location[-1]}]"
        keys = stream.sparkSession.readStream.schema(f"{key} string").parquet(pattern)
        out = keys if out is None else out.unionByName(keys)
    return out


def new_transactions(stream: DataFrame, store: TableStore) -> DataFrame:
    """Ledger rows of transactions that arrive for the first time."""
    rows = ingest.to_ledger_rows(ingest.accepted(ingest.classified_messages(stream)), keep=ORDER)
    return first_arrivals(rows, "transaction_id", ORDER, stored_earlier(stream, store, S.LEDGER, "transaction_id"))


def new_high_value_alerts(stream: DataFrame, store: TableStore, threshold: float) -> DataFrame:
    """HIGH_VALUE alerts of transactions that have none yet."""
    hits = high_value(ingest.accepted(ingest.classified_messages(stream)), threshold)
    rows = hits.select("transaction_id", "user_id", high_value_details().alias("details"), *ORDER)
    kind, window = F.lit(S.HIGH_VALUE), F.lit(None).cast("timestamp")
    return first_arrivals(rows, "transaction_id", ORDER, stored_earlier(stream, store, HIGH_VALUE_ALERTS, "transaction_id")).select(
        alert_identity_id(kind, "transaction_id", window).alias("alert_id"), "user_id", "transaction_id", kind.alias("fraud_type"),
        window.alias("window_start"), F.current_timestamp().alias("detection_time"), "details",
    )


def travel_locations(batch: DataFrame) -> DataFrame:
    """The windows of the emitted rows that show several locations, with these."""
    # A set of location sets is as long as its number of locations allows, however many transactions a window has.
    locations = F.array_sort(F.array_distinct(F.flatten(F.collect_set("locations"))))
    return batch.groupBy("window", "user_id").agg(locations.alias("window_locations")).filter(F.size("window_locations") > 1)


def travel_alerts(batch: DataFrame, flagged: DataFrame | None = None) -> DataFrame:
    """Alerts, with their message order, for the emitted rows whose window
    shows several locations.  ``flagged`` has these windows, if they are
    stored already."""
    flagged = travel_locations(batch) if flagged is None else flagged
    # A stream's joins are not split at run time, so a heavy user's window is dealt out by transaction beforehand.
    flagged = flagged.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = batch.withColumn("salt", F.pmod(F.xxhash64("transaction_id"), F.lit(SALTS)).cast("int"))
    hits = salted.join(flagged, ["window", "user_id", "salt"]).select(
        "user_id", "transaction_id", F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"), F.col("window_locations").alias("locations"), "first.*",
    )
    return hits.select(
        "user_id", "transaction_id", F.lit(S.IMPOSSIBLE_TRAVEL).alias("fraud_type"), "window_start",
        F.current_timestamp().alias("detection_time"), travel_details().alias("details"), *ORDER,
    )


def stored_alerts(store: TableStore, tables: list[str]) -> DataFrame:
    """The alert table: the union of the given alert folders."""
    out = None
    for t in tables:
        if t == TRAVEL_ALERTS:
            df = store.read(t, TRAVEL_STORE_SCHEMA).select(*S.DETECTED_ALERT_SCHEMA.names)
        else:
            df = store.read(t, S.DETECTED_ALERT_SCHEMA)
        out = df if out is None else out.unionByName(df)
    return out


def stored_quarantine(store: TableStore) -> DataFrame:
    """All quarantined messages across micro-batches."""
    return store.read(QUARANTINE, QUARANTINE_STORE_SCHEMA).select(*S.QUARANTINE_SCHEMA.names)
