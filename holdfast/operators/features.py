"""Daily roll-ups and the dense daily customer feature panel.

Two families live here:

- the tagged roll-up path (``behavior_daily``, ``order_values``,
  ``order_spend_daily``, ``unified_daily``): clickstream and order spend per
  global id and day;
- the panel path (``daily_activity`` -> ``panel_spans`` -> ``panel_days``):
  one row per customer and calendar day from the customer's first to last
  active day, with trailing sums and recency.

Scale notes. The clickstream is collapsed to one row per visitor and day
before anything else, with map-side partial aggregation, so a crawler that
owns a large share of the rows costs one row per day after the first
stage. Order and event measures are folded into a single aggregation over
the union of both sources (one shuffle instead of two aggregations and a
full outer join). Trailing sums change only on active days and when such a
day leaves a window, so the per-customer windows run over those days alone.
The rows for all the days between are made last: they are never shuffled,
sorted or spilled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.columns import utc_date
from holdfast.operators.clean import valid_orders
from holdfast.schemas import MONEY

PANEL_WINDOWS = (7, 30, 60, 90)
NO_ORDER_RECENCY = 999

# Event names counted by the panel (lower-cased, untrimmed).
PANEL_EVENT_NAMES = {"daily_views": ("view",), "daily_carts": ("cart",),
                     "daily_purchases": ("purchase",)}
# Event names counted by the tagged roll-up.
ROLLUP_EVENT_NAMES = {"views": ("view",), "adds_to_cart": ("addtocart", "add_to_cart"),
                      "purchases": ("transaction", "purchase")}

# Daily measure -> the name stem of its trailing sums.
ROLLING_STEMS = (("daily_orders", "f"), ("daily_gmv", "m"),
                 ("daily_views", "views"), ("daily_events_total", "events"))
DAILY_MEASURES = ("daily_orders", "daily_gmv", "daily_views", "daily_carts",
                  "daily_purchases", "daily_events_total")


def _count_of(col: str, names: Sequence[str]) -> Column:
    return F.count_if(F.col(col).isin(*names))


def _present_events(events: DataFrame) -> DataFrame:
    return events.where(F.col("event_time").isNotNull() & F.col("user_id").isNotNull())


# --------------------------------------------------------------------------
# Tagged roll-up path
# --------------------------------------------------------------------------

def behavior_daily(events: DataFrame, names: dict[str, Sequence[str]] = ROLLUP_EVENT_NAMES) -> DataFrame:
    """Per user and UTC day: total, view, add-to-cart and purchase counts, last event time."""
    return (_present_events(events)
            .groupBy("user_id", utc_date("event_time").alias("activity_date"))
            .agg(F.count(F.lit(1)).alias("total_events"),
                 *[_count_of("event_type", v).alias(k) for k, v in names.items()],
                 F.max("event_time").alias("last_event_time")))


def order_values(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Value of each order with a purchase time and at least one line.

    ``order_value`` sums price + freight over lines where both are present;
    every status counts. Lines are summed per order before the join, so the
    join is one-to-one.
    """
    per_order = (items.groupBy("order_id")
                 .agg(F.sum(F.col("price") + F.col("freight_value")).alias("order_value")))
    return (orders.where(F.col("order_purchase_ts").isNotNull())
            .select("order_id", "customer_id", "order_purchase_ts")
            .join(per_order, "order_id", "inner"))


def order_spend_daily(values: DataFrame) -> DataFrame:
    """Per customer and UTC purchase day: number of orders and their total value."""
    return (values.groupBy("customer_id", utc_date("order_purchase_ts").alias("activity_date"))
            .agg(F.count(F.lit(1)).alias("num_orders"),
                 F.sum("order_value").cast(MONEY).alias("total_spent")))


def unified_daily(behavior_tagged: DataFrame, spend_tagged: DataFrame) -> DataFrame:
    """Full outer combination of tagged behaviour and spend roll-ups per id and day.

    Missing measures are 0 and ``last_event_time`` stays NULL on spend-only
    rows. Both inputs hold one row per (id, day), so summing their union is
    the full outer join, done as one aggregation.
    """
    b = behavior_tagged.select(
        "global_customer_id", F.col("activity_date").alias("feature_date"),
        "total_events", "views", "adds_to_cart", "purchases",
        F.lit(0).cast("long").alias("num_orders"), F.lit(None).cast(MONEY).alias("total_spent"),
        "last_event_time")
    s = spend_tagged.select(
        "global_customer_id", F.col("activity_date").alias("feature_date"),
        *[F.lit(0).cast("long").alias(c) for c in ("total_events", "views", "adds_to_cart", "purchases")],
        "num_orders", "total_spent", F.lit(None).cast("timestamp").alias("last_event_time"))
    counts = ("total_events", "views", "adds_to_cart", "purchases", "num_orders")
    return (b.unionByName(s).groupBy("global_customer_id", "feature_date")
            .agg(*[F.sum(c).cast("long").alias(c) for c in counts],
                 F.coalesce(F.sum("total_spent"), F.lit(0)).cast(MONEY).alias("total_spent"),
                 F.max("last_event_time").alias("last_event_time")))


# --------------------------------------------------------------------------
# Panel path
# --------------------------------------------------------------------------

def daily_orders(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per customer and UTC purchase day over valid orders: order count and payments.

    Payments are summed per order before the join, so each order meets one
    payment row; an order without payments adds 0.
    """
    pay = payments.groupBy("order_id").agg(F.sum("payment_value").alias("order_paid"))
    return (valid_orders(orders).select("order_id", "customer_id", "order_purchase_ts")
            .join(pay, "order_id", "left")
            .groupBy("customer_id", utc_date("order_purchase_ts").alias("feature_date"))
            .agg(F.count(F.lit(1)).alias("daily_orders"),
                 F.coalesce(F.sum("order_paid"), F.lit(0)).cast(MONEY).alias("daily_gmv")))


def daily_events(events: DataFrame, names: dict[str, Sequence[str]] = PANEL_EVENT_NAMES) -> DataFrame:
    """Per user and UTC day: view, cart, purchase and total event counts."""
    return (_present_events(events)
            .groupBy(F.col("user_id").alias("customer_id"),
                     utc_date("event_time").alias("feature_date"))
            .agg(*[_count_of("event_type", v).alias(k) for k, v in names.items()],
                 F.count(F.lit(1)).alias("daily_events_total")))


def daily_activity(orders: DataFrame, payments: DataFrame, events: DataFrame,
                   names: dict[str, Sequence[str]] = PANEL_EVENT_NAMES) -> DataFrame:
    """Sparse daily table: one row per customer and day with any order or event.

    Equivalent to the full outer join of ``daily_orders`` and
    ``daily_events`` with missing measures 0, computed as one aggregation
    over the union of valid orders (with their payments) and clean events.
    """
    pay = payments.groupBy("order_id").agg(F.sum("payment_value").alias("order_paid"))
    zero = F.lit(0).cast("long")
    order_rows = (valid_orders(orders).select("order_id", "customer_id", "order_purchase_ts")
                  .join(pay, "order_id", "left")
                  .select("customer_id", utc_date("order_purchase_ts").alias("feature_date"),
                          F.lit(1).cast("long").alias("o"), F.col("order_paid").alias("g"),
                          *[zero.alias(k) for k in names], zero.alias("t")))
    event_rows = (_present_events(events)
                  .select(F.col("user_id").alias("customer_id"),
                          utc_date("event_time").alias("feature_date"),
                          zero.alias("o"), F.lit(None).cast(MONEY).alias("g"),
                          *[F.coalesce(F.col("event_type").isin(*v), F.lit(False)).cast("long").alias(k)
                            for k, v in names.items()],
                          F.lit(1).cast("long").alias("t")))
    return (order_rows.unionByName(event_rows)
            .where(F.col("customer_id").isNotNull() & F.col("feature_date").isNotNull())
            .groupBy("customer_id", "feature_date")
            .agg(F.sum("o").alias("daily_orders"),
                 F.coalesce(F.sum("g"), F.lit(0)).cast(MONEY).alias("daily_gmv"),
                 *[F.sum(k).alias(k) for k in names],
                 F.sum("t").alias("daily_events_total")))


def _customer_window(order_col: str = "feature_date") -> Window:
    return Window.partitionBy("customer_id").orderBy(order_col)


def steady_spans(daily: DataFrame, totals: Mapping[str, tuple[str, int]], active: Column | None = None,
                 end: Column | None = None, since: str | None = None) -> DataFrame:
    """Stretches of days over which no trailing total of a customer changes.

    ``totals`` maps a name to a measure of ``daily`` and the days it is summed over.
    A day's value joins a total on that day and leaves it N days later, so running
    sums over these few days give all totals; the days between need no window.
    Each row keeps the columns of the day that it comes from, and has ``_from``,
    ``_to``, ``_own`` (it starts on that very day) and the totals. Together the rows
    cover each customer's days from the first to the last one with activity
    (``active``: which rows of ``daily`` count as such; all by default), or to
    ``end`` when that is later. ``since`` may name a date column: earlier days only
    add to the totals.
    """
    offsets = sorted({0, *(n for _, n in totals.values())})
    # Dealt by customer before the rows are multiplied, so each is moved once.
    steps = (daily.repartition("customer_id").withColumn("_after", F.explode(F.array(*map(F.lit, offsets))))
             .withColumn("_from", F.date_add("feature_date", F.col("_after"))))
    in_order = Window.partitionBy("customer_id").orderBy(F.asc("_from"), F.desc("_after"))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    own = F.col("_after") == 0
    day = F.when(own if active is None else own & active, F.col("feature_date"))

    def total(measure: str, days: int) -> Column:
        value = F.coalesce(F.col(measure), F.lit(0).cast(daily.schema[measure].dataType))
        return F.sum(F.when(own, value).when(F.col("_after") == days, -value)).over(so_far)

    orders = [F.max(F.when(own & (F.col("daily_orders") > 0), F.col("feature_date"))).over(so_far).alias("_last_order_date")] \
        if "daily_orders" in daily.columns else []
    spans = steps.select(*daily.columns, "_from", own.alias("_own"), *orders,
                         F.min(day).over(whole).alias("_first"), F.max(day).over(whole).alias("_last"),
                         F.lead("_from").over(in_order).alias("_next"), *[total(*t).alias(name) for name, t in totals.items()])
    last = F.col("_last") if end is None else F.greatest("_last", end)
    starts = [F.col("_from"), F.col("_first"), *([F.col(since)] if since else [])]
    return (spans.where("_last IS NOT NULL").withColumn("_to", F.least(F.coalesce(F.date_sub("_next", 1), last), last))
            .withColumn("_own", F.col("_own") & (F.col("_from") >= F.greatest(*starts)))
            .withColumn("_from", F.greatest(*starts)).where("_from <= _to").drop("_next", "_first", "_last"))


def split_by_month(spans: DataFrame) -> DataFrame:
    """``spans`` cut at the ends of months."""
    months = F.sequence(F.trunc("_from", "month"), F.trunc("_to", "month"), F.expr("INTERVAL 1 MONTH"))
    start = F.greatest("_from", "_month")
    return (spans.withColumn("_month", F.explode(months))
            .withColumn("_own", F.col("_own") & (start == F.col("_from")))
            .withColumn("_to", F.least("_to", F.last_day("_month"))).withColumn("_from", start).drop("_month"))


def each_day(spans: DataFrame) -> DataFrame:
    """One row per day of each span, dated ``feature_date``; ``_own`` is true on the day that the span comes from."""
    days = F.explode(F.sequence(F.unix_date("_from"), F.unix_date("_to")))
    return (spans.withColumn("_day", days).withColumn("_own", F.col("_own") & (F.col("_day") == F.unix_date("_from")))
            .withColumn("feature_date", F.date_from_unix_date("_day")).drop("_day", "_from", "_to"))


def panel_spans(daily: DataFrame, windows: Sequence[int] = PANEL_WINDOWS, end: Column | None = None,
                since: str | None = None) -> DataFrame:
    """The panel as spans of equal days, from the sparse daily table; ``panel_days`` makes its rows."""
    totals = {f"{stem}_{n}": (measure, n) for n in windows for measure, stem in ROLLING_STEMS}
    spans = steady_spans(daily, totals, end=end, since=since)
    return spans.withColumns({name: F.col(name).cast(MONEY if measure == "daily_gmv" else "long")
                              for name, (measure, _) in totals.items()})


def panel_days(spans: DataFrame, windows: Sequence[int] = PANEL_WINDOWS, keep: Sequence[str] = ()) -> DataFrame:
    """One panel row per day of each span: filler days have every daily measure 0; recency is 999 before the first order.

    ``keep`` names further columns of ``spans`` that its days carry.
    """
    days = each_day(spans)
    recency = F.coalesce(F.datediff("feature_date", "_last_order_date"), F.lit(NO_ORDER_RECENCY)).cast("int")
    measures = {m: F.when(F.col("_own"), F.col(m)).otherwise(F.lit(0).cast(days.schema[m].dataType)) for m in DAILY_MEASURES}
    return days.withColumns({**measures, "recency_days": recency}).select(*panel_columns(windows), *keep)


def panel_columns(windows: Sequence[int] = PANEL_WINDOWS) -> list[str]:
    """Column order of the published panel."""
    cols = ["customer_id", "feature_date", *DAILY_MEASURES, "recency_days"]
    for n in windows:
        cols += [f"{stem}_{n}" for _, stem in ROLLING_STEMS]
    return cols


def feature_panel(orders: DataFrame, payments: DataFrame, events: DataFrame,
                  windows: Sequence[int] = PANEL_WINDOWS, end: Column | None = None) -> DataFrame:
    """The dense daily customer panel from clean orders, payments and events.

    With ``end``, every customer's panel runs on to that date.
    """
    daily = daily_activity(orders, payments, events)
    return panel_days(panel_spans(daily, windows, end), windows)


def month_ends_between(start: Column, end: Column) -> Column:
    """The last days of months that lie in [start, end], as an array."""
    months = F.sequence(F.trunc(start, "month"), F.trunc(end, "month"), F.expr("INTERVAL 1 MONTH"))
    return F.filter(F.transform(months, F.last_day), lambda d: (d >= start) & (d <= end))


def month_end_features(daily: DataFrame, snapshots: DataFrame, windows: Sequence[int] = (30, 90)) -> DataFrame:
    """Panel features of ``snapshots`` (``customer_id``, ``snapshot_date``: month ends without gaps).

    Each active day goes only to the month ends whose windows hold it, so the
    work grows with the active days, not with their product with the history.
    The last order day is carried forward from one snapshot to the next.
    """
    reach = F.date_add("feature_date", max(*windows, 31) - 1)
    near = daily.withColumn("snapshot_date", F.explode(month_ends_between(F.col("feature_date"), reach)))
    sums = [F.sum(F.when(F.col("feature_date") > F.date_sub("snapshot_date", n), F.col(measure))).alias(f"{stem}_{n}")
            for n in windows for measure, stem in ROLLING_STEMS]
    near = near.groupBy("customer_id", "snapshot_date").agg(
        F.max(F.when(F.col("daily_orders") > 0, F.col("feature_date"))).alias("_order_day"), *sums)
    last_order = F.last("_order_day", ignorenulls=True).over(_customer_window("snapshot_date"))
    recency = F.coalesce(F.datediff("snapshot_date", last_order), F.lit(NO_ORDER_RECENCY)).cast("int")
    return snapshots.join(near, ["customer_id", "snapshot_date"], "left").select(
        *snapshots.columns, recency.alias("recency_days"),
        *[F.coalesce(f"{stem}_{n}", F.lit(0)).cast(MONEY if measure == "daily_gmv" else "long").alias(f"{stem}_{n}")
          for n in windows for measure, stem in ROLLING_STEMS])


def panel_rows_at(daily: DataFrame, dates: DataFrame, date_col: str = "as_of_date",
                  windows: Sequence[int] = PANEL_WINDOWS, as_of: bool = False) -> DataFrame:
    """Panel feature values at given dates, computed from the sparse daily table.

    ``dates`` is a small table of dates (broadcast; a handful of month ends or
    one observation end). For each customer and date it returns what the
    dense panel row would hold: ``recency_days`` and the trailing sums
    ``f_N``, ``m_N``, ``views_N``, ``events_N``. With ``as_of`` False the row
    exists only when the date lies within the customer's panel (first to last
    active day); with ``as_of`` True a date after the last active day takes
    the last panel row instead (``feature_date`` = that day), and dates
    before the first active day give no row.

    This touches (active days x dates) rows instead of building the dense
    panel (customers x calendar days) and running windows over it; the
    filler days of the panel hold zero measures, so the sums are the same.
    """
    span = Window.partitionBy("customer_id")
    sparse = daily.select("*", F.min("feature_date").over(span).alias("_first"),
                          F.max("feature_date").over(span).alias("_last"))
    d = dates.select(F.col(date_col).alias("_d"), *[c for c in dates.columns if c != date_col])
    # dates is a small, caller-bounded table.
    j = sparse.crossJoin(F.broadcast(d)).where(F.col("_first") <= F.col("_d"))
    if not as_of:
        j = j.where(F.col("_d") <= F.col("_last"))
    e = F.least(F.col("_d"), F.col("_last"))
    j = j.withColumn("_e", e).where(F.col("feature_date") <= F.col("_e"))
    aggs = [F.max(F.when(F.col("daily_orders") > 0, F.col("feature_date"))).alias("_last_order")]
    for n in windows:
        inside = F.col("feature_date") > F.date_sub(F.col("_e"), n)
        for measure, stem in ROLLING_STEMS:
            dtype = MONEY if measure == "daily_gmv" else "long"
            aggs.append(F.coalesce(F.sum(F.when(inside, F.col(measure))), F.lit(0)).cast(dtype)
                        .alias(f"{stem}_{n}"))
    keys = ["customer_id", "_d", "_e", *[c for c in dates.columns if c != date_col]]
    out = j.groupBy(*keys).agg(*aggs)
    recency = F.coalesce(F.datediff("_e", "_last_order"), F.lit(NO_ORDER_RECENCY)).cast("int")
    return out.select("customer_id", F.col("_d").alias(date_col), F.col("_e").alias("feature_date"),
                      *[c for c in dates.columns if c != date_col], recency.alias("recency_days"),
                      *[f"{stem}_{n}" for n in windows for _, stem in ROLLING_STEMS])
