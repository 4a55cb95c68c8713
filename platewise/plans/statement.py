"""Monthly sales of outlets, credited by who held a listing when an order was placed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from platewise.operators.lookup import look_up
from platewise.plans.summaries import placed_orders

GROUP = ["month", "org_id", "outlet_id", "platform_id"]


def _in_force(placed_at: str) -> Column:
    return (F.col(placed_at) >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col(placed_at) < F.col("valid_to")))


def outlet_monthly_statement(stg_orders: DataFrame, listing_history: DataFrame, outlet_history: DataFrame) -> DataFrame:
    """Listings and distinct orders per month, restaurant group, outlet and platform.

    Each order goes to the outlet and platform of its listing's version in force when it was placed,
    and to the group of that outlet's version in force then; where there is none, to NULL.

    An entity has few versions, so orders meet them by id and the version is picked by time. The
    orders of a busy listing are dealt over many tasks for that.
    """
    orders = placed_orders(stg_orders).select("order_id", "listing_id", "placed_at", F.trunc("order_date", "month").alias("month"),
                                              (F.col("status") == "completed").alias("completed"), (F.col("status") == "cancelled").alias("cancelled"))
    held = listing_history.select("listing_id", "outlet_id", "platform_id", "valid_from", "valid_to")
    orders = look_up(orders, held, "listing_id", "order_id", _in_force("placed_at")).drop("valid_from", "valid_to")
    owned = outlet_history.select(F.col("outlet_id").alias("owned_outlet"), "org_id", "valid_from", "valid_to")
    orders = look_up(orders.withColumn("owned_outlet", F.col("outlet_id")), owned, "owned_outlet", "order_id", _in_force("placed_at"))

    # One row per order and one per listing of a group, so that one aggregation tells both apart and no row is copied per count.
    no_id, no = F.lit(None).cast("long"), F.lit(False)
    counted = F.array(F.struct(F.col("order_id").alias("order"), no_id.alias("listing"), "completed", "cancelled"),
                      F.struct(no_id.alias("order"), F.col("listing_id").alias("listing"), no.alias("completed"), no.alias("cancelled")))
    once = (orders.select(*GROUP, F.inline(counted)).groupBy(*GROUP, "order", "listing")
            .agg(F.max("completed").alias("completed"), F.max("cancelled").alias("cancelled")))
    return once.groupBy(*GROUP).agg(F.count("listing").alias("listings"), F.count("order").alias("orders"),
                                    F.count_if("completed").alias("completed_orders"), F.count_if("cancelled").alias("cancelled_orders"))
