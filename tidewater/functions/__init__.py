"""Column expressions: all JVM-side, so they stay inside whole-stage code generation."""

from tidewater.functions.columns import (
    epoch_seconds, int32_from_text, micros_from_text, micros_timestamp, money_from_text, ms_date,
    ms_timestamp, strict_timestamp_text, utf8_text,
)

__all__ = [
    "epoch_seconds", "int32_from_text", "micros_from_text", "micros_timestamp", "money_from_text",
    "ms_date", "ms_timestamp", "strict_timestamp_text", "utf8_text",
]
