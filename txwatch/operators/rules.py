"""The two fraud rules and the alert set they produce.

* HIGH_VALUE: a transaction whose wire amount is strictly above a threshold
  (5000 by default), compared on the parsed double before any rounding.
* IMPOSSIBLE_TRAVEL: a user whose transactions in one event-time window show
  more than one distinct non-NULL location.  Windows are epoch-aligned and
  half-open; by default 10 minutes long, starting every 5, so every event
  lies in two windows.  Every transaction in a flagged window is alerted, once
  per flagged window.  No distance or speed is involved.

Batch detection never gathers a window's transactions into one list: it
finds the flagged (user, window) keys from their sets of locations, which
partial aggregation shrinks before the shuffle, stores them and joins them
back to the rows.  A user who sends a large share of all traffic then costs a
skewed join partition rather than one huge in-memory list, and adaptive
execution splits it, as both sides of the join come straight from files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txwatch.functions import alert_identity_id, iso_utc_text
from txwatch.schemas import HIGH_VALUE, IMPOSSIBLE_TRAVEL, SUM_TYPE
from txwatch.sources.tables import stored

WINDOW_SIZE = "10 minutes"
WINDOW_SLIDE = "5 minutes"
HIGH_VALUE_THRESHOLD = 5000
IDENTITY = ["fraud_type", "transaction_id", "window_start"]


def high_value(df: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD, amount: str = "amount") -> DataFrame:
    """Rows whose amount is strictly above ``threshold``; NULL and NaN never
    alert."""
    a = F.col(amount)
    return df.filter((a > F.lit(threshold)) & ~F.isnan(a.cast("double")))


def high_value_alerts(accepted: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD) -> DataFrame:
    """One HIGH_VALUE alert per accepted message above the threshold;
    repeated messages give repeated alerts."""
    return high_value(accepted, threshold).select(
        "user_id", "transaction_id", "event_time", "amount", F.lit(HIGH_VALUE).alias("fraud_type")
    )


def with_windows(df: DataFrame, size: str = WINDOW_SIZE, slide: str | None = WINDOW_SLIDE) -> DataFrame:
    """One row per (row, window containing its event time), with
    ``window_start`` and ``window_end``.  ``slide=None`` gives tumbling
    windows."""
    w = F.window("event_time", size, slide or size)
    return df.select("*", w.alias("_w")).select(
        "*", F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end")
    ).drop("_w")


def flagged_windows(windowed: DataFrame) -> DataFrame:
    """(user_id, window_start, window_end, locations) for every user window
    with more than one distinct non-NULL location; locations sorted.

    The set of locations is reduced before the shuffle, so it costs one
    exchange and is as long as the number of locations, not of rows.
    """
    locations = F.array_sort(F.collect_set("location"))
    return (
        windowed.groupBy("user_id", "window_start", "window_end")
        .agg(locations.alias("locations"))
        .filter(F.size("locations") > 1)
    )


def in_flagged_windows(windowed: DataFrame) -> DataFrame:
    """The rows of flagged windows, with the window's sorted locations.

    The flagged windows are stored first: an aggregation right below the join
    would keep Spark from splitting a heavy user's partition.
    """
    flagged = stored(flagged_windows(windowed), "flagged-windows")
    return windowed.join(flagged, ["user_id", "window_start", "window_end"])


def travel_hits(accepted: DataFrame, size: str = WINDOW_SIZE, slide: str | None = WINDOW_SLIDE) -> DataFrame:
    """Every (row, flagged window) pair: the row's columns plus the window
    and its sorted locations.  Reads ``accepted`` twice.

    All rows between two window starts lie in the same windows, so rows and
    flagged windows meet by user and slot between starts.  A row then enters
    the join once instead of once per window, and only flagged windows, which
    are stored first, are repeated.
    """
    step = slide or size
    flagged = stored(flagged_windows(with_windows(accepted, size, slide)), "flagged-windows")
    last = F.col("window_end") - F.expr("INTERVAL 1 MICROSECOND")
    slots = flagged.withColumn("_slot", F.explode(F.sequence("window_start", last, F.expr(f"INTERVAL {step}"))))
    rows = accepted.withColumn("_slot", F.window("event_time", step)["start"])
    # Where a window is no whole number of slots long, its last slot reaches beyond it.
    return rows.join(slots, ["user_id", "_slot"]).filter(F.col("event_time") < F.col("window_end")).drop("_slot")


def impossible_travel_alerts(
    accepted: DataFrame, size: str = WINDOW_SIZE, slide: str | None = WINDOW_SLIDE
) -> DataFrame:
    """One IMPOSSIBLE_TRAVEL alert per transaction per flagged window,
    repeated messages repeated."""
    return travel_hits(accepted, size, slide).select(
        "user_id", "transaction_id", "window_start", "window_end", "locations",
        F.lit(IMPOSSIBLE_TRAVEL).alias("fraud_type"),
    )


def multi_location_windows(
    accepted: DataFrame, size: str = WINDOW_SIZE, slide: str | None = WINDOW_SLIDE
) -> DataFrame:
    """Flagged user windows with their sorted locations and the sorted
    transaction ids of all their rows (repeats kept).

    Only flagged windows gather their ids, so a heavy user's ordinary
    windows, which show one location, never build a list.
    """
    hits = travel_hits(accepted, size, slide)
    return hits.groupBy("user_id", "window_start", "window_end").agg(
        F.first("locations").alias("locations"), F.array_sort(F.collect_list("transaction_id")).alias("transaction_ids")
    ).select("user_id", "window_start", "window_end", "locations", "transaction_ids")


def high_value_details() -> Column:
    """The alerted message's fields as JSON text."""
    return F.to_json(
        F.struct(
            "transaction_id", "user_id", "timestamp", "merchant_category", "amount", "location",
            iso_utc_text("event_time").alias("event_time"),
        )
    )


def travel_details() -> Column:
    """The window and its sorted locations as JSON text."""
    return F.to_json(
        F.struct(
            F.struct(iso_utc_text("window_start").alias("start"), iso_utc_text("window_end").alias("end")).alias("window"),
            F.col("locations"),
        )
    )


def detect_fraud(
    accepted: DataFrame,
    threshold: float = HIGH_VALUE_THRESHOLD,
    size: str = WINDOW_SIZE,
    slide: str | None = WINDOW_SLIDE,
    keep: list[str] | None = None,
) -> DataFrame:
    """Both rules as one alert set: user_id, transaction_id, fraud_type,
    window_start (NULL for HIGH_VALUE) and details.  Duplicates are kept: a
    transaction can appear once per flagged window and once for high value.
    ``keep`` names extra message columns carried along (such as the broker
    coordinates used to pick the earliest message)."""
    keep = keep or []
    hv = high_value(accepted, threshold).select(
        "user_id", "transaction_id", F.lit(HIGH_VALUE).alias("fraud_type"),
        F.lit(None).cast("timestamp").alias("window_start"), high_value_details().alias("details"), *keep,
    )
    tr = travel_hits(accepted, size, slide).select(
        "user_id", "transaction_id", F.lit(IMPOSSIBLE_TRAVEL).alias("fraud_type"), "window_start",
        travel_details().alias("details"), *keep,
    )
    return hv.unionByName(tr)


def identity() -> Column:
    """An alert's identity as a struct, to group and join by.  Structs with a
    NULL in the same place are equal.

    Every field may be NULL, whatever the column says: joining structs that
    differ in that needs a cast, for which rows grouped by identity would be
    shuffled again.
    """
    return F.struct(*[F.when(F.col(c).isNotNull(), F.col(c)).alias(c) for c in IDENTITY]).alias("identity")


def one_per_identity(alerts: DataFrame, order: list[str]) -> DataFrame:
    """One alert per identity (fraud_type, transaction_id, window_start;
    NULLs equal), taken from the earliest row by ``order``, with a
    deterministic ``alert_id`` and the ``identity`` itself as a struct.

    ``min_by`` aggregates partially before the shuffle, so a repeated
    identity never gathers its copies in one place.  The rows stay grouped by
    ``identity``, so a join on it does not shuffle them again.
    """
    payload = [c for c in alerts.columns if c not in IDENTITY and c not in order]
    first = F.min_by(F.struct(*payload), F.struct(*order))
    return (
        alerts.groupBy(identity())
        .agg(first.alias("_first"))
        .select("identity", "identity.*", "_first.*")
        .withColumn("alert_id", alert_identity_id(*IDENTITY))
    )


def ledger_alerts(ledger: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD, size: str = WINDOW_SIZE,
                  slide: str | None = WINDOW_SLIDE) -> DataFrame:
    """Both rules over stored ledger rows: user_id, transaction_id,
    fraud_type, window_start (NULL for high value) and the window's sorted
    locations (NULL for high value)."""
    hv = high_value(ledger, threshold).select(
        "user_id", "transaction_id", F.lit(HIGH_VALUE).alias("fraud_type"),
        F.lit(None).cast("timestamp").alias("window_start"), F.lit(None).cast("array<string>").alias("locations"),
    )
    tr = travel_hits(ledger.select("user_id", "transaction_id", "event_time", "location"), size, slide).select(
        "user_id", "transaction_id", F.lit(IMPOSSIBLE_TRAVEL).alias("fraud_type"), "window_start", "locations"
    )
    return hv.unionByName(tr)


def missing_alerts(ledger: DataFrame, alerts: DataFrame, **rule_args) -> DataFrame:
    """Rule hits over the ledger for which the alert store has no alert of
    the same transaction and type."""
    called = ledger_alerts(ledger, **rule_args)
    stored = alerts.filter(F.col("transaction_id").isNotNull() & F.col("fraud_type").isNotNull()).select(
        "transaction_id", "fraud_type"
    )
    return called.join(stored, ["transaction_id", "fraud_type"], "left_anti").select(
        "user_id", "transaction_id", "fraud_type", "window_start"
    )


THRESHOLDS = (1000, 2500, 5000, 7500)
WINDOW_MINUTES = (6, 10, 20, 30)


def rule_sensitivity(ledger: DataFrame, thresholds: tuple[int, ...] = THRESHOLDS, minutes: tuple[int, ...] = WINDOW_MINUTES) -> DataFrame:
    """What each rule would flag at other settings: fraud_type, setting,
    flagged_transactions, flagged_users, flagged_amount and flagged_pct.

    All settings share one pass.  Travel windows slide by half their length, so
    a window is two neighbouring slots of that half, and all of a slot's rows lie
    in the same two windows.  Rows therefore shrink to one per user, setting and
    slot, whose locations only need comparing with the slots beside it.
    """
    over = ledger.select("user_id", "amount", F.explode(F.array(*map(F.lit, thresholds))).alias("setting")).filter("amount > setting")
    high = over.groupBy("setting", "user_id").agg(F.count("*").alias("n"), F.sum("amount").alias("amount")).withColumn("fraud_type", F.lit(HIGH_VALUE))

    slot = F.floor(F.unix_micros("event_time") / (F.col("setting") * 30_000_000))
    slots = (
        ledger.select("user_id", "event_time", "location", "amount", F.explode(F.array(*map(F.lit, minutes))).alias("setting"))
        .groupBy("user_id", "setting", slot.alias("slot"))
        .agg(F.count("*").alias("n"), F.sum("amount").alias("amount"), F.min("location").alias("low"), F.max("location").alias("high"))
    )
    order = Window.partitionBy("user_id", "setting").orderBy("slot")

    def differs(beside: Callable[..., Column], step: int) -> Column:
        """Whether the window of a slot and the one beside it has several locations."""
        near = beside("slot").over(order) == F.col("slot") + step
        other = lambda name: F.when(near, beside(name).over(order))
        return F.coalesce(F.least("low", other("low")) != F.greatest("high", other("high")), F.lit(False))

    travel = slots.withColumn("hit", differs(F.lag, -1) | differs(F.lead, 1)).filter("hit").withColumn("fraud_type", F.lit(IMPOSSIBLE_TRAVEL))
    hits = high.unionByName(travel.select(high.columns)).groupBy("fraud_type", "setting", "user_id").agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"))
    found = hits.groupBy("fraud_type", "setting").agg(F.sum("n").alias("n"), F.count("*").alias("users"), F.sum("amount").cast(SUM_TYPE).alias("amount"))
    settings = [(HIGH_VALUE, t) for t in thresholds] + [(IMPOSSIBLE_TRAVEL, m) for m in minutes]
    every = ledger.sparkSession.createDataFrame(settings, "fraud_type string, setting int")
    total = ledger.agg(F.count("*").alias("total"))  # one row
    zero = lambda name: F.coalesce(name, F.lit(0))
    return every.join(found, ["fraud_type", "setting"], "left").crossJoin(total).select(
        "fraud_type", "setting", zero("n").alias("flagged_transactions"), zero("users").alias("flagged_users"),
        zero("amount").cast(SUM_TYPE).alias("flagged_amount"), F.when(F.col("total") > 0, 100.0 * zero("n") / F.col("total")).otherwise(0.0).alias("flagged_pct"),
    )
