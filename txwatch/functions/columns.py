"""Time, rounding, JSON and id expressions.

Time helpers work on microseconds since the epoch, so hours and dates are UTC
whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txwatch.schemas import SUM_TYPE

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# ISO-8601 date-time with seconds, an optional fraction and an optional
# zone suffix: Z, +hh:mm or -hh:mm.  No suffix means UTC.
ZONE_SUFFIX = r"(Z|[+-]\d{2}:\d{2})$"
ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_event_time(text: Column | str) -> Column:
    """ISO-8601 text to a UTC instant; anything else, including
    out-of-range fields such as 30 February, gives NULL rather than an error.
    """
    text = _col(text)
    zoned = F.when(text.rlike(ZONE_SUFFIX), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_DATE_TIME), zoned.try_cast("timestamp"))


def _micros(ts: Column | str) -> Column:
    return F.unix_micros(_col(ts))


def utc_hour_start(ts: Column | str) -> Column:
    """The instant truncated to its UTC hour."""
    m = _micros(ts)
    return F.timestamp_micros(m - F.pmod(m, F.lit(MICROS_PER_HOUR)))


def utc_hour_of_day(ts: Column | str) -> Column:
    """Hour of day 0-23 in UTC."""
    in_day = F.pmod(_micros(ts), F.lit(MICROS_PER_DAY))
    return ((in_day - F.pmod(in_day, F.lit(MICROS_PER_HOUR))) / MICROS_PER_HOUR).cast("int")


def utc_date(ts: Column | str) -> Column:
    """Calendar date in UTC."""
    m = _micros(ts)
    days = (m - F.pmod(m, F.lit(MICROS_PER_DAY))) / MICROS_PER_DAY
    return F.date_from_unix_date(days.cast("int"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """end - start in seconds, microsecond precision, sign kept."""
    return (_micros(end) - _micros(start)) / MICROS_PER_SECOND


def iso_utc_text(ts: Column | str) -> Column:
    """An instant as ISO-8601 UTC text with microseconds and a Z suffix,
    independent of the session time zone."""
    m = _micros(ts)
    secs = ((m - F.pmod(m, F.lit(MICROS_PER_SECOND))) / MICROS_PER_SECOND).cast("decimal(18,6)")
    # The UTC wall clock as the epoch plus an interval, both zoneless, and as text directly: formatting it would go through the session zone.
    wall = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=secs)
    whole = F.translate(wall.cast("string"), " ", "T")
    frac = F.lpad(F.pmod(m, F.lit(MICROS_PER_SECOND)).cast("string"), 6, "0")
    return F.concat(whole, F.lit("."), frac, F.lit("Z"))


def _exact_ratio_half_up(numerator: Column, denominator: Column) -> Column:
    """round(numerator / denominator) half away from zero, exactly, for
    integral decimal inputs with denominator > 0."""
    twice = F.lit(2) * denominator
    num = F.lit(2) * F.abs(numerator) + denominator
    q = ((num - F.pmod(num, twice)) / twice).cast("decimal(38,0)")
    return F.when(numerator < 0, -q).otherwise(q)


def exact_mean_half_up(total: Column | str, count: Column | str, scale: int = 2) -> Column:
    """Exact mean of amounts (sum ``total``, ``count`` terms) rounded half up
    to ``scale`` places; NULL when ``count`` is 0.

    Spark's decimal division rounds to six places first, which can turn a
    mean of x.xx4999996 into x.xx5 and then round it the wrong way; integer
    arithmetic on the unscaled sum avoids the double rounding.
    """
    total, count = _col(total), _col(count)
    factor = 10**scale
    unscaled = (total.cast(SUM_TYPE) * F.lit(factor)).cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    q = _exact_ratio_half_up(unscaled, n)
    return F.when(count > 0, (q / F.lit(factor)).cast(f"decimal(38,{scale})"))


def exact_pct_half_up(part: Column | str, whole: Column | str, scale: int = 2) -> Column:
    """100 x part / whole, rounded half up to ``scale`` places, as
    decimal(10, scale); NULL when ``whole`` is 0."""
    part, whole = _col(part), _col(whole)
    factor = 10**scale
    num = (part.cast("decimal(38,0)") * F.lit(100 * factor)).cast("decimal(38,0)")
    q = _exact_ratio_half_up(num, whole.cast("decimal(38,0)"))
    return F.when(whole > 0, (q / F.lit(factor)).cast(f"decimal(10,{scale})"))


def alert_identity_id(fraud_type: Column | str, transaction_id: Column | str, window_start: Column | str) -> Column:
    """A deterministic id of the alert identity (type, transaction, window).

    JSON encoding keeps the three parts apart whatever characters the ids
    hold, and the window start enters as epoch microseconds so the id does
    not depend on the session time zone.
    """
    key = F.to_json(
        F.struct(
            _col(fraud_type).alias("t"),
            _col(transaction_id).alias("x"),
            F.unix_micros(_col(window_start)).alias("w"),
        )
    )
    return F.sha2(key, 256)
