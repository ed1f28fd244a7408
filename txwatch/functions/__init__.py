"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from Spark's own functions, so the
expressions stay inside whole-stage code generation and behave the same in
batch and streaming plans.
"""

from txwatch.functions.columns import (
    alert_identity_id,
    exact_mean_half_up,
    exact_pct_half_up,
    iso_utc_text,
    parse_iso_event_time,
    seconds_between,
    utc_date,
    utc_hour_of_day,
    utc_hour_start,
)
