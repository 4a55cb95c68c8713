"""Lazily built staging and daily models over one set of raw tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from platewise.plans import daily, staging
from platewise.session import checkpoint
from platewise.sources.raw import RawTables


class Models:
    """Every staging and daily model of one set of raw tables, built on first use.

    Each attribute is a lazy DataFrame; nothing runs until an action. Models share their
    inputs, so a job that needs several of them describes one plan.
    """

    def __init__(self, raw: RawTables):
        self.raw = raw
        self.spark = raw.spark

    def materialize(self, *names: str) -> None:
        """Compute these models now and keep their rows, for a job that reads them several times."""
        for name in names:
            self.__dict__[name] = checkpoint(getattr(self, name))

    @cached_property
    def stg_org(self) -> DataFrame:
        return staging.stg_org(self.raw["org"])

    @cached_property
    def stg_platform(self) -> DataFrame:
        return staging.stg_platform(self.raw["platform"])

    @cached_property
    def stg_outlet(self) -> DataFrame:
        return staging.stg_outlet(self.raw["outlet"])

    @cached_property
    def stg_listing(self) -> DataFrame:
        return staging.stg_listing(self.raw["listing"])

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.raw["listing_orders"])

    @cached_property
    def stg_orders_daily(self) -> DataFrame:
        return staging.stg_orders_daily(self.raw["orders_daily"])

    @cached_property
    def stg_rank(self) -> DataFrame:
        return staging.stg_rank(self.raw["rank_snapshots"])

    @cached_property
    def stg_ratings_agg(self) -> DataFrame:
        return staging.stg_ratings_agg(self.raw["ratings_agg"])

    @cached_property
    def stg_weather(self) -> DataFrame:
        return staging.stg_weather(self.raw["weather"])

    @cached_property
    def daily_order_counts(self) -> DataFrame:
        return daily.daily_order_counts(self.stg_orders)

    @cached_property
    def int_daily_orders(self) -> DataFrame:
        return daily.int_daily_orders(self.stg_orders_daily, self.daily_order_counts)

    @cached_property
    def int_daily_rank(self) -> DataFrame:
        return daily.int_daily_rank(self.stg_rank)

    @cached_property
    def int_daily_ratings(self) -> DataFrame:
        return daily.int_daily_ratings(self.stg_ratings_agg)

    @cached_property
    def int_daily_weather(self) -> DataFrame:
        return daily.int_daily_weather(self.stg_weather)

    @cached_property
    def int_hourly_weather(self) -> DataFrame:
        return daily.int_hourly_weather(self.stg_weather)
