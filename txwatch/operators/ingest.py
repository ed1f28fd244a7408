"""Message parsing, validation and projection to ledger rows.

A raw message carries a JSON body in ``value``.  Parsing never fails: a body
that is not a JSON object gives six NULL fields, a field of the wrong type
gives NULL, and an unparseable timestamp gives a NULL event time.  Validation
then sorts every message into accepted or one reject reason, so accepted and
rejected rows together are exactly the input rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txwatch import schemas as S
from txwatch.functions import iso_utc_text, parse_iso_event_time

ORDER_COLUMNS = ["broker_time", "msg_partition", "msg_offset"]
MESSAGE_KEY = ["msg_partition", "msg_offset", "broker_time"]

# Reject reasons, in the order they are tested.
MALFORMED = "malformed"
MISSING_TRANSACTION_ID = "missing_transaction_id"
MISSING_USER_ID = "missing_user_id"
BAD_TIMESTAMP = "bad_timestamp"
BAD_AMOUNT = "bad_amount"
ACCEPTED = "accepted"


def _non_finite(amount: Column) -> Column:
    return F.isnan(amount) | (F.abs(amount) == F.lit(float("inf")))


# Texts that from_json may have made of a number, a boolean, an object or an array.
UNQUOTED = r"(?s)^(-?\d+(\.\d+)?([eE][+-]?\d+)?|true|false|\{.*\}|\[.*\])$"
# Text after a closing brace: the rest of an outer object, part of a string, or more than one value.
TRAILING = r"\}\s*\S"
# Numbers that from_json reads, though strict JSON has none.
NON_FINITE = r":\s*[+-]?(NaN|Infinity|INF)\b"


def _token_type(name: str) -> Column:
    """JSON type of a field of the message body; NULL if it has none."""
    return F.schema_of_variant(F.variant_get(F.try_parse_json(F.col("_body")), f"$.{name}", "variant"))


def _is_one_value(body: Column) -> Column:
    """Whether nothing follows the first JSON value; the full check runs
    only where the text leaves a doubt."""
    # Between two neighbours in an array, so that a stray closing bracket shows as well.
    placed = F.concat(F.lit("[0,"), F.regexp_replace(body, NON_FINITE, ":0"), F.lit(",0]"))
    alone = F.coalesce(F.json_array_length(placed) == 3, F.lit(False))
    return F.when(~body.rlike(TRAILING), True).otherwise(alone)


def parse_messages(raw: DataFrame, value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Parse each message body into the six wire fields plus ``event_time``.

    ``value`` may be a string or Kafka's binary.  Strings are kept exactly as
    sent (JSON escapes decoded); a value of another type gives NULL, and a
    body that is not one JSON object gives NULL in every field.  ``amount`` is a JSON number; the bare tokens
    NaN and Infinity stay as they are, while any quoted value, "NaN"
    included, gives NULL.  ``keep`` names columns copied through (by default
    the broker coordinates when present).
    """
    if keep is None:
        keep = [c for c in MESSAGE_KEY if c in raw.columns]
    body = F.col(value_col).cast("string")
    # The generator makes the parsed fields real columns: filters on them
    # (validation) stay above it instead of being rewritten into a second
    # parse of the body, so each body is parsed exactly once.  Naming the
    # (default) parse mode keeps the optimizer from splitting the parse into
    # one pruned parse per field.
    data = F.from_json(F.col("_body"), S.WIRE_SCHEMA, {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    nulls = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in S.WIRE_SCHEMA.fields])
    src = raw.select(*keep, body.alias("_body"))
    parsed = src.select(*keep, "_body", F.inline(F.array(F.coalesce(F.when(_is_one_value(F.col("_body")), data), nulls))))
    amount = F.col("amount")
    # Spark reads a quoted "NaN" or "Infinity" as a number; only a non-finite
    # value needs the second look at the token's JSON type.
    quoted = F.coalesce(_token_type("amount"), F.lit("")) == "STRING"
    amount = F.when(_non_finite(amount), F.when(~quoted, amount)).otherwise(amount)
    # Likewise a number, boolean or object read as text, which only some texts can be.  The second look stands in a later
    # branch: beside an "or", Spark would parse every body again, as all fields share that parse.
    text = lambda n: F.when(~F.col(n).rlike(UNQUOTED), F.col(n)).when(F.coalesce(_token_type(n), F.lit("STRING")) == "STRING", F.col(n)).alias(n)
    out = parsed.select(*keep, *map(text, S.WIRE_FIELDS[:4]), amount.cast("double").alias("amount"), text("location"))
    out = out.withColumn("event_time", parse_iso_event_time("timestamp"))
    # A second generator does the same for the checked fields: validation would repeat every check for each time it names a field.
    return out.select(*keep, F.inline(F.array(F.struct(*S.WIRE_FIELDS, "event_time"))))


def reject_reason(parsed: DataFrame | None = None) -> Column:
    """The first reason a parsed message cannot become a ledger row, or NULL
    when it is accepted.  Empty strings count as present."""
    all_null = F.lit(True)
    for name in S.WIRE_FIELDS:
        all_null = all_null & F.col(name).isNull()
    return (
        F.when(all_null, F.lit(MALFORMED))
        .when(F.col("transaction_id").isNull(), F.lit(MISSING_TRANSACTION_ID))
        .when(F.col("user_id").isNull(), F.lit(MISSING_USER_ID))
        .when(F.col("event_time").isNull(), F.lit(BAD_TIMESTAMP))
        .when(F.col("amount").isNotNull() & _non_finite(F.col("amount")), F.lit(BAD_AMOUNT))
    )


def classify(parsed: DataFrame) -> DataFrame:
    """Add ``reject_reason`` (NULL for accepted messages)."""
    return parsed.withColumn("reject_reason", reject_reason())


def accepted_messages(parsed: DataFrame) -> DataFrame:
    """Parsed messages that can become ledger rows."""
    return classify(parsed).filter(F.col("reject_reason").isNull()).drop("reject_reason")


def classified_messages(raw: DataFrame, value_col: str = "value") -> DataFrame:
    """Parsed messages with their raw body (as ``value`` text) and
    ``reject_reason``; parse once, then split into accepted and rejected."""
    keep = [c for c in MESSAGE_KEY if c in raw.columns]
    src = raw.select(*keep, F.col(value_col).cast("string").alias("value"))
    return classify(parse_messages(src, "value", keep + ["value"]))


def rejected(classified: DataFrame) -> DataFrame:
    """Rejected messages: broker coordinates, raw body and reason."""
    keep = [c for c in MESSAGE_KEY if c in classified.columns]
    return classified.filter(F.col("reject_reason").isNotNull()).select(*keep, "value", "reject_reason")


def accepted(classified: DataFrame) -> DataFrame:
    """Accepted messages, without the raw body."""
    return classified.filter(F.col("reject_reason").isNull()).drop("reject_reason", "value")


def quarantine_rows(raw: DataFrame, value_col: str = "value") -> DataFrame:
    """Rejected messages with their raw body and the reason, one row per
    rejected input row."""
    return rejected(classified_messages(raw, value_col))


def outcome_summary(raw: DataFrame) -> DataFrame:
    """Messages per validation outcome ('accepted' or a reject reason) with
    their share of all messages."""
    outcomes = classify(parse_messages(raw, keep=[])).select(
        F.coalesce(F.col("reject_reason"), F.lit(ACCEPTED)).alias("outcome")
    )
    counts = outcomes.groupBy("outcome").agg(F.count(F.lit(1)).alias("message_count"))
    # One row per outcome, a handful at most, so a global window is cheap.
    total = F.sum("message_count").over(Window.partitionBy())
    return counts.select(
        "outcome", "message_count", (F.col("message_count") * 100.0 / total).alias("share_pct")
    )


def to_ledger_rows(accepted: DataFrame, now: Column | None = None, keep: list[str] | None = None) -> DataFrame:
    """Project accepted messages to the seven ledger columns.

    The amount becomes exact cents, rounded half up from the wire value's
    decimal text (5000.004 becomes 5000.00); ``processing_time`` is ``now``,
    the job's clock by default.
    """
    now = F.current_timestamp() if now is None else now
    cols = [
        F.col("transaction_id"),
        F.col("user_id"),
        F.col("event_time"),
        F.col("merchant_category"),
        F.col("amount").try_cast(S.AMOUNT_TYPE).alias("amount"),
        F.col("location"),
        now.alias("processing_time"),
    ]
    return accepted.select(*cols, *(keep or []))


def encode_transactions(ledger: DataFrame) -> DataFrame:
    """Ledger rows as wire JSON messages: ``transaction_id`` and ``value``.

    The timestamp is the event time in ISO-8601 UTC with microseconds and a Z
    suffix; the amount is a JSON number with the ledger's exact digits; NULLs
    are written as JSON null so every message has all six fields.
    """
    body = F.struct(
        F.col("transaction_id"),
        F.col("user_id"),
        F.when(F.col("event_time").isNotNull(), iso_utc_text("event_time")).alias("timestamp"),
        F.col("merchant_category"),
        F.col("amount"),
        F.col("location"),
    )
    return ledger.select("transaction_id", F.to_json(body, {"ignoreNullFields": "false"}).alias("value"))
