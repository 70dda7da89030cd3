"""Column expressions shared by the operators; all are Spark built-ins."""

from basketflow.functions.hashing import keyed_bucket, keyed_hash, weighted_label
from basketflow.functions.text import lenient_utf8, to_json_text
from basketflow.functions.time import (
    floor_time,
    minutes_between,
    seconds_between,
    utc_date,
    utc_hour,
)

__all__ = [
    "keyed_hash",
    "keyed_bucket",
    "weighted_label",
    "lenient_utf8",
    "to_json_text",
    "floor_time",
    "minutes_between",
    "seconds_between",
    "utc_date",
    "utc_hour",
]
