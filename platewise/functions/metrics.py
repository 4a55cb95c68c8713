"""Ratios and the report's tier labels."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ratio_half_up(numerator: Column | str, denominator: Column | str, places: int = 4) -> Column:
    """``numerator / denominator`` of two non-negative integers, rounded with exact halves up.

    The rounding is done on the exact fraction with integer arithmetic, so 57/800 = 0.07125
    gives 0.0713 although the nearest double lies just below the half. NULL unless the
    denominator is positive.
    """
    n, d = _c(numerator).cast("long"), _c(denominator).cast("long")
    scale = 10 ** places
    # floor((2*scale*n + d) / (2*d)) computed exactly on longs.
    x, y = n * (2 * scale) + d, d * 2
    rounded = ((x - F.pmod(x, y)) / y).cast("long")
    return F.when(d > 0, rounded.cast("double") / F.lit(float(scale)))


def rating_tier(average_rating: Column | str) -> Column:
    """NULL counts as 0: below 3.5 Low, below 4.2 Medium, otherwise High."""
    r = F.coalesce(_c(average_rating), F.lit(0.0))
    return F.when(r < 3.5, "Low").when(r < 4.2, "Medium").otherwise("High")


def order_volume_tier(actual_orders: Column | str) -> Column:
    """NULL or 0 No Orders; below 10 Low Volume; below 50 Medium Volume; else High Volume."""
    n = F.coalesce(_c(actual_orders), F.lit(0))
    return (F.when(n == 0, "No Orders").when(n < 10, "Low Volume")
            .when(n < 50, "Medium Volume").otherwise("High Volume"))


def temperature_category(avg_temperature: Column | str) -> Column:
    """NULL No Data; below 10 Cold; below 25 Moderate; otherwise Hot (degrees Celsius)."""
    t = _c(avg_temperature)
    return (F.when(t.isNull(), "No Data").when(t < 10, "Cold")
            .when(t < 25, "Moderate").otherwise("Hot"))


def wind_category(avg_wind_speed: Column | str) -> Column:
    """NULL No Data; below 10 Calm; below 30 Moderate Wind; otherwise Strong Wind (km/h)."""
    w = _c(avg_wind_speed)
    return (F.when(w.isNull(), "No Data").when(w < 10, "Calm")
            .when(w < 30, "Moderate Wind").otherwise("Strong Wind"))
