"""Visitor sessions: stretches of the clickstream without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.columns import MICROS_PER_DAY


def visitor_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per session: visitor, first and last event, events, distinct products and orders.

    An event belongs to the session of the event before it if it comes at most
    ``gap_minutes`` later. Events without a visitor or a time are left out.

    A crawler may own a tenth of all events, so no task sorts a visitor's whole
    history: events are moved once, by visitor and day, and joined to stretches within
    the day. Most stretches are whole sessions. Only those that a pause doesn't part
    from midnight are put together per visitor, and their ids are counted again where
    a session has several.
    """
    gap = gap_minutes * 60_000_000
    paused = lambda start, end: F.unix_micros(start) - F.unix_micros(end) > gap
    opening = lambda start, before: F.when(before.isNull() | paused(F.col(start), before), F.col(start))
    events = (events.where("user_id IS NOT NULL AND event_time IS NOT NULL")
              .withColumn("day", F.floor(F.unix_micros("event_time") / F.lit(MICROS_PER_DAY))))
    in_day = Window.partitionBy("user_id", "day").orderBy("event_time")
    opens = events.withColumn("opens", opening("event_time", F.lag("event_time").over(in_day)))
    stretches = opens.withColumn("stretch", F.last("opens", ignorenulls=True).over(in_day)).groupBy("user_id", "day", "stretch").agg(
        F.max("event_time").alias("session_end"), F.count(F.lit(1)).alias("n_events"),
        F.collect_set("product_id").alias("products"), F.collect_set("transaction_id").alias("orders"))
    stretches = stretches.withColumns({"n_products": F.size("products").cast("long"), "n_orders": F.size("orders").cast("long")})
    since_midnight = F.unix_micros("stretch") - F.col("day") * MICROS_PER_DAY
    to_midnight = (F.col("day") + 1) * MICROS_PER_DAY - F.unix_micros("session_end")
    at_midnight = F.least(since_midnight, to_midnight) <= gap
    whole = stretches.where(~at_midnight).withColumnRenamed("stretch", "session_start")

    in_order = Window.partitionBy("user_id").orderBy("stretch")
    parts = (stretches.where(at_midnight).drop("products", "orders")
             .withColumn("opens", opening("stretch", F.lag("session_end").over(in_order)))
             .withColumn("session_start", F.last("opens", ignorenulls=True).over(in_order)))
    joined = parts.groupBy("user_id", "session_start").agg(
        F.max("session_end").alias("session_end"), F.sum("n_events").alias("n_events"), F.count(F.lit(1)).alias("n_parts"),
        F.max("n_products").alias("n_products"), F.max("n_orders").alias("n_orders"))
    several = joined.where("n_parts > 1").select("user_id", "session_start")
    tagged = lambda ids, kind: F.transform(ids, lambda i: F.struct(F.lit(kind).alias("kind"), i.alias("id")))
    ids = (stretches.where(at_midnight)
           .join(parts.select("user_id", "stretch", "session_start").join(several, ["user_id", "session_start"]), ["user_id", "stretch"])
           .select("user_id", "session_start", F.explode(F.concat(tagged("products", "product"), tagged("orders", "order"))).alias("i")))
    counts = ids.distinct().groupBy("user_id", "session_start").agg(
        F.count_if(F.col("i.kind") == "product").alias("all_products"), F.count_if(F.col("i.kind") == "order").alias("all_orders"))
    joined = joined.join(counts, ["user_id", "session_start"], "left").withColumns(
        {"n_products": F.coalesce("all_products", "n_products"), "n_orders": F.coalesce("all_orders", "n_orders")})
    columns = ["user_id", "session_start", "session_end", "n_events", "n_products", "n_orders"]
    return whole.select(*columns).unionByName(joined.select(*columns))
