"""Text and JSON helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zone-less ISO time text with all six fraction digits, so a JSON round trip
# keeps microseconds.
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def lenient_utf8(raw: Column | str) -> Column:
    """Bytes as UTF-8 text, each invalid sequence replaced by U+FFFD."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    return F.make_valid_utf8(raw.cast("string"))


def to_json_text(value: Column | str) -> Column:
    """JSON text of a struct or array; null fields are omitted, times keep micros."""
    value = F.col(value) if isinstance(value, str) else value
    return F.to_json(value, {"timestampFormat": ISO_MICROS, "timeZone": "UTC"})
