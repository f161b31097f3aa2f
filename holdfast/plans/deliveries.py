"""Stored tables kept up to date delivery by delivery, instead of being rebuilt.

A delivery is a set of raw feeds with a number. Everything derived from it is
stored under that number and only ever added to:

- clean rows: keyed tables gain the keys they lack, payments and events one
  partition per delivery;
- daily activity: what the delivery adds to each customer and day, late payments
  for earlier orders included. A customer's history is the sum over deliveries;
- panel rows: those of customers whose activity changed, from their first changed
  day on. They replace the earlier rows for the same days; all other rows of the
  panel stay untouched in their files. Equal days in a row are stored as one span,
  so matching them with later deliveries moves the spans and not every day;
- co-purchase counts: what the changed orders count for now less what they did.

So the work of a delivery grows with its own rows and the customers and orders
that they touch. A delivery is complete when its last table is written; one that
comes again after that adds nothing, and one that was stopped starts over and
replaces its own partitions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.functions.columns import utc_date
from holdfast.operators import clean, features, recommend
from holdfast.schemas import CLEAN_TABLES, MONEY
from holdfast.sources import buckets, sinks


def _partition(df: DataFrame, path: str, number: int) -> DataFrame:
    """Store ``df`` as the partition of delivery ``number`` and return the whole table.

    The rows go straight to the partition's folder: a write by partition column
    would sort all of them by that one value first.
    """
    sinks.write_table(df, f"{path}/delivery={number}", "overwrite")
    return _until(df.sparkSession.read.schema(_with_delivery(df)).parquet(path), number)


def _with_delivery(df: DataFrame) -> str:
    return ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema), "delivery int"])


def _until(df: DataFrame, number: int) -> DataFrame:
    return df.where(F.col("delivery") <= number)


def store_clean(feeds: Mapping[str, DataFrame], store: str, number: int) -> dict[str, DataFrame]:
    """Add a delivery's raw ``feeds`` (by feed name) to the clean tables; returns those, up to this delivery."""
    tables = {}
    for name, (feed, keys) in CLEAN_TABLES.items():
        if feed in feeds:
            rows = clean.CLEANERS[name](feeds[feed])
            tables[name] = _until(buckets.insert_new(rows.withColumn("delivery", F.lit(number)), f"{store}/{name}", keys), number) \
                if keys else _partition(rows, f"{store}/{name}", number)
    return tables


def activity_changes(orders: DataFrame, payments: DataFrame, events: DataFrame, number: int) -> DataFrame:
    """What delivery ``number`` adds to each customer's days, in the columns of ``features.daily_activity``.

    The clean tables carry the delivery of each row. Only the new events are read.
    New orders meet all their payments, and new payments their earlier orders.
    """
    new = F.col("delivery") == number
    new_orders = orders.where(new)
    added = features.daily_activity(new_orders, payments.join(new_orders.select("order_id"), "order_id", "left_semi"),
                                    events.where(new))
    late = (payments.where(new).groupBy("order_id").agg(F.sum("payment_value").alias("paid"))
            .join(clean.valid_orders(orders.where(~new)), "order_id")
            .select("customer_id", utc_date("order_purchase_ts").alias("feature_date"), F.col("paid").alias("daily_gmv"))
            .where("customer_id IS NOT NULL"))
    return _summed(added.unionByName(late, allowMissingColumns=True))


def _summed(daily: DataFrame) -> DataFrame:
    kind = lambda c: MONEY if c == "daily_gmv" else "long"
    return daily.groupBy("customer_id", "feature_date").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast(kind(c)).alias(c) for c in features.DAILY_MEASURES])


def changed_spans(changes: DataFrame, number: int) -> DataFrame:
    """``customer_id, since``: the first panel day that delivery ``number`` changes, for each customer in it.

    Where a customer comes back later than their last day, the days between are new as well.
    """
    new = F.col("delivery") == number
    own = changes.where(new).groupBy("customer_id").agg(F.min("feature_date").alias("first"))
    before = (changes.where(~new).join(own.select("customer_id"), "customer_id", "left_semi")
              .groupBy("customer_id").agg(F.max("feature_date").alias("last")))
    return own.join(before, "customer_id", "left").select("customer_id", F.least("first", F.date_add("last", 1)).alias("since"))


def changed_panel(changes: DataFrame, spans: DataFrame) -> DataFrame:
    """The panel of the customers in ``spans`` from ``since`` on, as spans of equal days, from the activity of all deliveries."""
    daily = _summed(changes.join(spans.select("customer_id"), "customer_id", "left_semi"))
    daily = daily.join(spans.select("customer_id", F.col("since").alias("_since")), "customer_id")
    return features.panel_spans(daily, since="_since").withColumn("feature_date", F.col("_from")).drop("_since")


def pair_changes(items: DataFrame, number: int) -> DataFrame:
    """``product_a, product_b, n``: how delivery ``number`` changes the co-purchase counts."""
    new = F.col("delivery") == number
    touched = items.join(items.where(new).select("order_id").distinct(), "order_id", "left_semi")
    before = recommend.copurchase_pairs(touched.where(~new)).withColumn("n", -F.col("n"))
    return (recommend.copurchase_pairs(touched).unionByName(before)
            .groupBy("product_a", "product_b").agg(F.sum("n").alias("n")).where("n <> 0"))


def load_delivery(feeds: Mapping[str, DataFrame], store: str, number: int) -> None:
    """Bring the tables below ``store`` up to date with delivery ``number``.

    ``feeds`` holds its raw orders, order lines, payments and events by feed name,
    and any other raw feeds. Deliveries are loaded in the order of their numbers.
    """
    spark = next(iter(feeds.values())).sparkSession
    done = f"{store}/loads/{number}"
    if sinks.is_finished(spark, done):
        return
    tables = store_clean(feeds, store, number)
    changes = _partition(activity_changes(tables["orders"], tables["payments"], tables["events"], number),
                         f"{store}/activity", number)
    spans = _partition(changed_spans(changes, number), f"{store}/panel_spans", number)
    _partition(changed_panel(changes, spans.where(F.col("delivery") == number)), f"{store}/panel", number)
    _partition(pair_changes(tables["order_items"], number), f"{store}/copurchase_changes", number)
    sinks.mark_finished(spark, done)


def stored_panel(spark: SparkSession, store: str) -> DataFrame:
    """The panel after all deliveries, with ``last_delivery``: the one that last changed the customer's activity."""
    later = Window.partitionBy("customer_id").orderBy(F.desc("delivery"))
    spans = spark.read.parquet(f"{store}/panel_spans").select(
        "customer_id", "delivery", F.max("delivery").over(later).alias("last_delivery"),
        F.min("since").over(later.rowsBetween(Window.unboundedPreceding, -1)).alias("replaced_from"))
    rows = spark.read.parquet(f"{store}/panel").join(spans, ["customer_id", "delivery"])
    kept = rows.withColumn("_to", F.least("_to", F.date_sub("replaced_from", 1))).where("_from <= _to")
    return features.panel_days(kept, keep=["last_delivery"])


def stored_pairs(spark: SparkSession, store: str) -> DataFrame:
    """The co-purchase counts after all deliveries."""
    return (spark.read.parquet(f"{store}/copurchase_changes").groupBy("product_a", "product_b")
            .agg(F.sum("n").alias("n")).where("n <> 0"))
