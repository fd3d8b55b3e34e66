"""Ordered analyses: running values, moving means, growth, gaps and streaks.

Series over a mart (one row per day or month) use plain windows: their size
is bounded by the calendar, not by the data volume. Per-customer series use
the sliced operators of ``strata.operators.windows`` so a customer with a
large share of all orders is still processed by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.money import money, pct, ratio_money
from strata.operators.windows import SlicedOrder, previous_value
from strata.plans.marts import completed_lines_with_products, completed_orders

_ROWS_SO_FAR = (Window.unboundedPreceding, Window.currentRow)


def moving_average_revenue(daily: DataFrame) -> DataFrame:
    """Trailing, centred and forward three-row means and a trailing seven-row mean of daily revenue."""
    w = Window.orderBy("order_date")
    rev = F.col("total_revenue").cast("double")
    return daily.select(
        "order_date", "total_revenue",
        F.avg(rev).over(w.rowsBetween(-2, 0)).alias("trailing_3"),
        F.avg(rev).over(w.rowsBetween(-1, 1)).alias("centred_3"),
        F.avg(rev).over(w.rowsBetween(0, 2)).alias("forward_3"),
        F.avg(rev).over(w.rowsBetween(-6, 0)).alias("trailing_7"))


def mom_growth(monthly: DataFrame) -> DataFrame:
    """Month over month change of revenue, absolute and in percent (NULL on a zero base)."""
    prev = F.lag("total_revenue").over(Window.orderBy("year_month"))
    out = monthly.select("year_month", "total_revenue", prev.alias("previous_revenue"))
    change = (F.col("total_revenue") - F.col("previous_revenue")).cast("decimal(16,2)")
    return out.select("year_month", "total_revenue", "previous_revenue", change.alias("change"),
                      F.when(F.col("previous_revenue") != 0, pct(change, "previous_revenue", 10, 2))
                      .alias("change_pct"))


def category_month_revenue(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    lines = completed_lines_with_products(orders, items, products)
    return (lines.groupBy("category", F.year("order_date").alias("year"), F.month("order_date").alias("month"))
            .agg(money(F.sum("revenue")).alias("revenue")))


def yoy_growth(per_month: DataFrame) -> DataFrame:
    """Revenue against the same category and month of the latest earlier year present.

    The window groups by (category, month), one row per year: bounded by the
    number of years.
    """
    prev = F.lag("revenue").over(Window.partitionBy("category", "month").orderBy("year"))
    out = per_month.withColumn("prev_year_revenue", prev)
    change = F.col("revenue") - F.col("prev_year_revenue")
    return out.select("category", "year", "month", "revenue", "prev_year_revenue",
                      F.when(F.col("prev_year_revenue") != 0, pct(change, "prev_year_revenue", 10, 2))
                      .alias("yoy_pct"))


def running_extremes(daily: DataFrame) -> DataFrame:
    w = Window.orderBy("order_date").rowsBetween(*_ROWS_SO_FAR)
    return (daily.select("order_date", "total_revenue",
                         F.max("total_revenue").over(w).alias("running_max"),
                         F.min("total_revenue").over(w).alias("running_min"))
            .withColumn("is_new_high", F.col("total_revenue") == F.col("running_max")))


def revenue_streaks(daily: DataFrame) -> DataFrame:
    """Maximal runs of adjacent days above the mean daily revenue; length counts qualifying days only."""
    # revenue > mean  <=>  revenue * days > total, compared exactly in decimals.
    total = daily.agg(F.sum("total_revenue")).scalar()
    days = daily.agg(F.count(F.lit(1))).scalar()
    w = Window.orderBy("order_date")
    flagged = daily.select("order_date", (F.col("total_revenue") * days > total).alias("_up"))
    # Each non-qualifying day starts a new island; qualifying days share the island of the break before them.
    islands = flagged.withColumn("_island", F.sum(F.when(~F.col("_up"), 1).otherwise(0)).over(w.rowsBetween(*_ROWS_SO_FAR)))
    return (islands.where("_up").groupBy("_island")
            .agg(F.min("order_date").alias("start_date"), F.max("order_date").alias("end_date"),
                 F.count(F.lit(1)).cast("int").alias("length"))
            .drop("_island"))


def running_customer_spend(orders: DataFrame) -> DataFrame:
    """Running spend per customer by row and by date (same-day orders share the date value)."""
    done = completed_orders(orders).select("customer_id", "order_id", "order_date", "total_amount")
    order = [F.col("order_date").asc(), F.col("order_id").asc()]
    by_row = SlicedOrder(done, ["customer_id"], order).running_sums(
        {"running_rows": "total_amount", "running_count": F.lit(1).cast("bigint")})
    per_day = done.groupBy("customer_id", "order_date").agg(F.sum("total_amount").alias("_day"))
    by_day = SlicedOrder(per_day, ["customer_id"], [F.col("order_date").asc()]).running_sums(
        {"running_range": "_day"}).drop("_day")
    joined = by_row.join(by_day, ["customer_id", "order_date"])
    return joined.select(
        "customer_id", "order_id", "order_date", "total_amount",
        F.col("running_rows").cast("decimal(20,2)").alias("running_rows"),
        F.col("running_range").cast("decimal(20,2)").alias("running_range"),
        "running_count",
        ratio_money("running_rows", "running_count", 12, 2).alias("running_avg"))


def order_gaps(orders: DataFrame) -> DataFrame:
    """Days since the customer's previous completed order (NULL for the first)."""
    done = completed_orders(orders).select("order_id", "customer_id", "order_date")
    prev = previous_value(done, ["customer_id"], [F.col("order_date").asc(), F.col("order_id").asc()],
                          "order_date", "previous_order_date")
    return prev.select("order_id", "customer_id", "order_date", "previous_order_date",
                       F.datediff("order_date", "previous_order_date").alias("days_since_previous"))


def first_last_orders(orders: DataFrame) -> DataFrame:
    """Each customer's first and last completed order by (date, id) and the change in amount.

    ``min_by`` / ``max_by`` aggregate partially on every task, so a customer
    with many orders never gathers them in one place.
    """
    done = completed_orders(orders)
    key = F.struct("order_date", "order_id")
    per = done.groupBy("customer_id").agg(
        F.min_by("order_id", key).alias("first_order_id"), F.min_by("total_amount", key).alias("first_amount"),
        F.max_by("order_id", key).alias("last_order_id"), F.max_by("total_amount", key).alias("last_amount"))
    return per.withColumn("growth", (F.col("last_amount") - F.col("first_amount")).cast("decimal(11,2)"))


def lower_tail_means(orders: DataFrame, items: DataFrame, products: DataFrame,
                     cuts: tuple = (0.25, 0.5, 0.75)) -> DataFrame:
    """Per category, mean line revenue of items whose percent rank is at most each cut.

    Percent rank depends only on a value's position, so the work runs on a
    histogram of (category, revenue) counts: the running count over it gives
    every value's rank without sorting item rows of a category in one task.
    """
    lines = completed_lines_with_products(orders, items, products)
    hist = lines.groupBy("category", "revenue").agg(F.count(F.lit(1)).alias("_n"),
                                                   F.sum("revenue").alias("_s"))
    order = SlicedOrder(hist, ["category"], [F.col("revenue").asc()])
    cum = order.running_sums({"_cum": "_n"})
    sizes = order.df.groupBy("category").agg(F.sum("_n").alias("_size"))
    ranked = cum.join(sizes, "category").withColumn("_rank", F.col("_cum") - F.col("_n") + 1)
    pr = F.when(F.col("_size") > 1, (F.col("_rank") - 1) / (F.col("_size") - 1)).otherwise(F.lit(0.0))
    ranked = ranked.withColumn("_pr", pr)
    aggs = []
    for cut in cuts:
        inside = F.col("_pr") <= F.lit(cut)
        name = f"mean_upto_{int(round(cut * 100))}"
        aggs.append((F.sum(F.when(inside, F.col("_s"))).cast("double")
                     / F.sum(F.when(inside, F.col("_n")))).alias(name))
    return ranked.groupBy("category").agg(*aggs)
