"""Column expressions shared by the models."""

from platewise.functions.metrics import (ratio_half_up, rating_tier, order_volume_tier,
                                         temperature_category, wind_category)
from platewise.functions.temporal import (PLACEHOLDER_TS, parse_iso_date, parse_utc_text,
                                          parse_placed_at, is_strict_timestamp_text,
                                          is_strict_date_text)
from platewise.functions.text import strip_ws

__all__ = [
    "ratio_half_up", "rating_tier", "order_volume_tier", "temperature_category", "wind_category",
    "PLACEHOLDER_TS", "parse_iso_date", "parse_utc_text", "parse_placed_at",
    "is_strict_timestamp_text", "is_strict_date_text", "strip_ws",
]
