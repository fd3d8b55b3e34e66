"""Customer, product and revenue analyses over the staged tables.

Inputs are the staged tables (``customers``, ``products``, ``orders``,
``items``); revenue is always exact line revenue of completed orders, summed
as decimals and rounded once for output.

Grouped rankings use ``top_k_per_group`` and global tiles use
``group_row_number`` (see ``strata.operators.windows``) because a segment, a
country or the whole customer table may be a single huge group; plain windows
appear only over inputs whose size is fixed (the product catalogue, the
categories) or bounded by the calendar (a daily or monthly mart).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.money import line_revenue, money, pct, ratio_money, wide
from strata.functions.text import standardize
from strata.operators.joins import spread
from strata.operators.windows import group_row_number, ntile_of, top_k_per_group
from strata.plans.marts import completed_lines, completed_lines_with_products, completed_orders


def customer_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per buying customer: distinct completed orders and exact revenue."""
    return (completed_lines(orders, items).groupBy("customer_id")
            .agg(F.count_distinct("order_id").alias("order_count"), F.sum("revenue").alias("_revenue")))


def customer_revenue_top(customers: DataFrame, orders: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the highest completed revenue, ranked 1..k (ties by id)."""
    per = customer_revenue(orders, items).withColumn("revenue", money("_revenue"))
    best = per.orderBy(F.col("revenue").desc(), F.col("customer_id").asc()).limit(k)
    ranked = best.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("revenue").desc(), F.col("customer_id").asc())).cast("int"))
    named = ranked.join(customers.select("customer_id", "customer_name", "country"), "customer_id", "left")
    return named.select("rank", "customer_id", "customer_name", "country", "order_count", "revenue",
                        ratio_money("_revenue", "order_count").alias("avg_order"))


def rfm_scores(orders: DataFrame, as_of: dt.date = dt.date(2026, 1, 1), tiles: int = 5) -> DataFrame:
    """Recency, frequency and monetary tiles (1 best) of customers with completed orders."""
    per = (completed_orders(orders).groupBy("customer_id").agg(
        F.datediff(F.lit(as_of), F.max("order_date")).alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("total_amount").alias("monetary")))
    scored = per
    for name, order in (("r_score", F.col("recency_days").asc()),
                        ("f_score", F.col("frequency").desc()),
                        ("m_score", F.col("monetary").desc())):
        numbered = group_row_number(scored, None, [order, F.col("customer_id").asc()],
                                    out="_pos", with_group_size="_n")
        scored = numbered.withColumn(name, ntile_of(F.col("_pos"), F.col("_n"), tiles)).drop("_pos", "_n")
    return scored.select(
        "customer_id", F.col("recency_days").cast("int").alias("recency_days"), "frequency",
        F.col("monetary").cast("decimal(20,2)").alias("monetary"), "r_score", "f_score", "m_score",
        F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                 F.col("m_score").cast("string")).alias("rfm"))


def value_segments(orders: DataFrame, items: DataFrame, tiles: int = 5) -> DataFrame:
    """Top fifth of buyers by revenue High, bottom fifth Low, the rest Medium."""
    per = customer_revenue(orders, items).select("customer_id", money("_revenue").alias("revenue"))
    numbered = group_row_number(per, None, [F.col("revenue").desc(), F.col("customer_id").asc()],
                                out="_pos", with_group_size="_n")
    tiled = numbered.withColumn("tile", ntile_of(F.col("_pos"), F.col("_n"), tiles))
    segment = (F.when(F.col("tile") == 1, "High").when(F.col("tile") == tiles, "Low").otherwise("Medium"))
    return tiled.select("customer_id", "revenue", "tile", segment.alias("value_segment"))


def _completed_order_counts(orders: DataFrame) -> DataFrame:
    return completed_orders(orders).groupBy("customer_id").agg(F.count(F.lit(1)).alias("completed_orders"))


def signup_cohorts(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per signup month: customers, their completed revenue, revenue per customer, repeat share."""
    rev = completed_lines(orders, items).groupBy("customer_id").agg(F.sum("revenue").alias("_rev"))
    base = (customers.select("customer_id", F.date_format("signup_date", "yyyy-MM").alias("cohort"))
            .join(rev, "customer_id", "left")
            .join(_completed_order_counts(orders), "customer_id", "left"))
    per = base.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum("_rev"), F.lit(0)).alias("_revenue"),
        F.count_if(F.col("completed_orders") >= 2).alias("_repeat"))
    return per.select("cohort", "customers", money("_revenue").alias("revenue"),
                      ratio_money("_revenue", "customers", 12, 2).alias("revenue_per_customer"),
                      pct("_repeat", "customers").alias("repeat_pct"))


def customer_lifecycle(orders: DataFrame) -> DataFrame:
    """First and last completed order, lifetime, orders, revenue, mean gap and expected next order."""
    per = completed_orders(orders).groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("order_count"),
        F.sum("total_amount").alias("revenue"))
    lifetime = F.datediff("last_order_date", "first_order_date")
    gap = F.when(F.col("order_count") > 1, lifetime.cast("double") / (F.col("order_count") - 1))
    out = per.select("customer_id", "first_order_date", "last_order_date", lifetime.alias("lifetime_days"),
                     "order_count", F.col("revenue").cast("decimal(20,2)").alias("revenue"),
                     gap.alias("avg_gap_days"))
    return out.withColumn("next_order_date", F.when(
        F.col("avg_gap_days").isNotNull(),
        F.date_add("last_order_date", F.round("avg_gap_days").cast("int"))))


def segment_analysis(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per segment: customers, buyers, mean completed orders and revenue; non-buyers count as zero."""
    rev = completed_lines(orders, items).groupBy("customer_id").agg(F.sum("revenue").alias("_rev"))
    base = (customers.select("customer_id", "customer_segment")
            .join(_completed_order_counts(orders), "customer_id", "left")
            .join(rev, "customer_id", "left"))
    per = base.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("completed_orders") > 0).alias("buyers"),
        F.coalesce(F.sum("completed_orders"), F.lit(0)).alias("_orders"),
        F.coalesce(F.sum("_rev"), F.lit(0)).alias("_revenue"))
    return per.select("customer_segment", "customers", "buyers",
                      (F.col("_orders").cast("double") / F.col("customers")).alias("avg_orders"),
                      money("_revenue").alias("total_revenue"),
                      ratio_money("_revenue", "customers", 12, 2).alias("avg_revenue"))


def purchase_patterns(orders: DataFrame, items: DataFrame, products: DataFrame,
                      min_categories: int = 3) -> DataFrame:
    """Buyers of at least ``min_categories`` categories with orders, revenue and what they bought.

    Lines become one row for each order and each product of it, and those one for each product of a
    customer, so that distinct orders and products are plain counts.
    """
    kind = "decimal(38,8)"
    per_order = (completed_lines_with_products(orders, items, products).groupBy("customer_id", "order_id")
                 .agg(F.sum("revenue").cast(kind).alias("revenue"), F.collect_set(F.struct("product_id", "category")).alias("products")))

    def part(product, category, orders, revenue):
        return F.struct(product.alias("product_id"), category.alias("category"), orders.alias("orders"), revenue.cast(kind).alias("revenue"))

    # One row for the order itself, without a product, and one for each of its products.
    parts = F.concat(
        F.array(part(F.lit(None).cast("bigint"), F.lit(None).cast("string"), F.lit(1), F.col("revenue"))),
        F.transform("products", lambda p: part(p["product_id"], p["category"], F.lit(0), F.lit(0))))
    per = (per_order.select("customer_id", F.inline(parts)).groupBy("customer_id", "product_id", "category")
           .agg(F.sum("orders").alias("_orders"), F.sum("revenue").cast(kind).alias("_rev"))
           .groupBy("customer_id").agg(
               F.sum("_orders").alias("order_count"), F.sum("_rev").alias("_revenue"),
               F.count("product_id").alias("distinct_products"), F.array_sort(F.collect_set("category")).alias("categories"))
           .withColumn("distinct_categories", F.size("categories").cast("bigint")))
    return (per.where(F.col("distinct_categories") >= min_categories)
            .select("customer_id", "order_count", money("_revenue").alias("revenue"),
                    ratio_money("_revenue", "order_count").alias("avg_order"),
                    "distinct_products", "distinct_categories", "categories"))


def top_customers_per_category(orders: DataFrame, items: DataFrame, products: DataFrame,
                               k: int = 5) -> DataFrame:
    """The k biggest spending customers of every category."""
    per = (completed_lines_with_products(orders, items, products)
           .groupBy("category", "customer_id").agg(money(F.sum("revenue")).alias("revenue")))
    best = top_k_per_group(per, ["category"], [F.col("revenue").desc(), F.col("customer_id").asc()], k)
    return best.select("category", "position", "customer_id", "revenue")


def country_top_customers(customers: DataFrame, orders: DataFrame, items: DataFrame,
                          year: int = 2025, k: int = 100) -> DataFrame:
    """Customers ranked by revenue within their country for one year, ranks up to k, with share."""
    lines = completed_lines(orders, items).where(F.year("order_date") == year)
    per = (lines.join(customers.select("customer_id", "country"), "customer_id")
           .groupBy("country", "customer_id").agg(F.sum("revenue").alias("_rev")))
    country_total = per.groupBy("country").agg(F.sum("_rev").alias("_country_rev"))
    best = top_k_per_group(per, ["country"], [F.col("_rev").desc()], k, out="rank", with_ties=True)
    return (best.join(country_total, "country")
            .select("country", "customer_id", money("_rev").alias("revenue"), "rank",
                    pct("_rev", "_country_rev").alias("share_pct")))


def _completed_customers_in(orders: DataFrame, year: int) -> DataFrame:
    return completed_orders(orders).where(F.year("order_date") == year).select("customer_id").distinct()


def churned_customers(orders: DataFrame, last_year: int = 2024, this_year: int = 2025) -> DataFrame:
    """Customers with a completed order in ``last_year`` and none in ``this_year``."""
    return _completed_customers_in(orders, last_year).join(
        _completed_customers_in(orders, this_year), "customer_id", "left_anti")


def returning_customers(orders: DataFrame, last_year: int = 2024, this_year: int = 2025) -> DataFrame:
    """Customers with completed orders in both years."""
    return _completed_customers_in(orders, last_year).join(
        _completed_customers_in(orders, this_year), "customer_id", "left_semi")


def customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    return (customers.join(orders.select("customer_id"), "customer_id", "left_anti")
            .select("customer_id", "signup_date", "country"))


def duplicate_person_pairs(customers: DataFrame) -> DataFrame:
    """Pairs of different ids with the same standardised name and the same country text.

    The result holds every pair of a matching group by definition, so its
    size grows with the square of a group; the equi-join on (name, country)
    only ever pairs rows of one group.
    """
    people = customers.select("customer_id", standardize("customer_name").alias("name"), "country")
    a, b = people.alias("a"), people.alias("b")
    pairs = a.join(b, (F.col("a.name") == F.col("b.name")) & (F.col("a.country") == F.col("b.country"))
                   & (F.col("a.customer_id") < F.col("b.customer_id")))
    return pairs.select(F.col("a.customer_id").alias("customer_id_1"), F.col("b.customer_id").alias("customer_id_2"),
                        F.col("a.name").alias("name"), F.col("a.country").alias("country"))


def product_pair_affinity(orders: DataFrame, items: DataFrame, min_count: int = 3) -> DataFrame:
    """Pairs of products bought in the same completed order, with the confidence of b given a.

    Pairs come from a join on ``order_id``: an order holds one to a few
    products, so each order emits only its own few pairs.
    """
    basket = completed_lines(orders, items).select("order_id", "product_id").distinct()
    orders_per_product = basket.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders_a"))
    a, b = basket.alias("a"), basket.alias("b")
    pairs = (a.join(b, (F.col("a.order_id") == F.col("b.order_id")) & (F.col("a.product_id") < F.col("b.product_id")))
             .groupBy(F.col("a.product_id").alias("product_a"), F.col("b.product_id").alias("product_b"))
             .agg(F.count(F.lit(1)).alias("pair_orders"))
             .where(F.col("pair_orders") >= min_count))
    return (pairs.join(orders_per_product.withColumnRenamed("product_id", "product_a"), "product_a")
            .select("product_a", "product_b", "pair_orders", "orders_a",
                    (F.col("pair_orders") / F.col("orders_a")).alias("confidence")))


def category_performance(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Per category: orders, items, revenue, customers, products, mean unit price and margin."""
    lines = completed_lines_with_products(orders, items, products)
    per = lines.groupBy("category").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").alias("items"),
        F.sum("revenue").alias("_revenue"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("product_id").alias("products"),
        F.sum("unit_price").alias("_price_sum"),
        F.count(F.lit(1)).alias("_lines"),
        F.sum(F.col("quantity") * F.col("cost")).alias("_cost"))
    margin = F.try_divide(wide(F.col("_revenue") - F.col("_cost")), wide("_revenue")) * F.lit(100)
    return per.select(
        "category", "orders", F.col("items").cast("bigint").alias("items"),
        money("_revenue").alias("revenue"), "customers", "products",
        ratio_money("_price_sum", "_lines").alias("avg_unit_price"),
        F.when(F.col("_revenue") != 0, money(margin, 7, 2)).alias("margin_pct"))


def top_products(orders: DataFrame, items: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the highest completed revenue."""
    per = (completed_lines(orders, items).groupBy("product_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        money(F.sum("revenue")).alias("revenue")))
    order = [F.col("revenue").desc(), F.col("product_id").asc()]
    best = per.orderBy(*order).limit(k).withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return (best.join(products.select("product_id", "product_name", "category"), "product_id", "left")
            .select("rank", "product_id", "product_name", "category", "orders", "quantity", "revenue"))


def dearest_product_per_category(products: DataFrame) -> DataFrame:
    """Every product priced at its category's maximum, ties kept."""
    top = products.groupBy("category").agg(F.max("price").alias("price"))
    return products.join(top, ["category", "price"]).select("category", "product_id", "product_name", "price")


def product_rank_tiles(products: DataFrame) -> DataFrame:
    """Ranks of each product by price within its category (the catalogue has a fixed size)."""
    by_price = Window.partitionBy("category").orderBy(F.col("price").desc())
    by_row = Window.partitionBy("category").orderBy(F.col("price").desc(), F.col("product_id").asc())
    return products.select(
        "product_id", "category", "price",
        F.row_number().over(by_row).cast("int").alias("row_num"),
        F.rank().over(by_price).cast("int").alias("price_rank"),
        F.dense_rank().over(by_price).cast("int").alias("dense"),
        F.ntile(4).over(by_row).cast("int").alias("quartile"),
        F.percent_rank().over(by_price).alias("pct_rank"),
        F.cume_dist().over(by_price).alias("cume"))


def product_revenue_pareto(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Products by revenue with running total and cumulative share.

    One row per sold product: the window runs over the product catalogue,
    whose size is fixed, not over item rows.
    """
    per = completed_lines(orders, items).groupBy("product_id").agg(F.sum("revenue").alias("_rev"))
    order = [F.col("_rev").desc(), F.col("product_id").asc()]
    w = Window.orderBy(*order)
    running = F.sum("_rev").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    total = F.sum("_rev").over(Window.partitionBy())
    out = per.select("product_id", "_rev", F.row_number().over(w).cast("int").alias("position"),
                     running.alias("_running"), total.alias("_total"))
    return out.select("position", "product_id", money("_rev").alias("revenue"),
                      money("_running", 17, 2).alias("running_revenue"),
                      pct("_running", "_total").alias("cumulative_pct"))


def category_revenue(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    return (completed_lines_with_products(orders, items, products)
            .groupBy("category").agg(F.sum("revenue").alias("_rev")))


def category_share_of_total(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's share of all completed revenue (one row per category, so a tiny window)."""
    per = category_revenue(orders, items, products)
    total = F.sum("_rev").over(Window.partitionBy())
    return (per.select("category", "_rev", total.alias("_total"))
            .select("category", money("_rev").alias("revenue"), pct("_rev", "_total").alias("share_pct")))


def sales_base(customers: DataFrame, orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Completed lines with order date and channel, customer country and product category.

    Customers are joined to the orders, so lines move once, by order, and a customer with many orders is spread as well.
    """
    done = (completed_orders(orders).select("order_id", "customer_id", "order_date", "channel")
            .join(customers.select("customer_id", "country"), "customer_id"))
    return (items.join(spread(done, "order_id"), "order_id")
            .join(products.select("product_id", "category"), "product_id")
            .select("order_id", "customer_id", "order_date", "channel", "country", "category", "product_id",
                    "quantity", line_revenue().alias("revenue")))


def revenue_rollup(base: DataFrame) -> DataFrame:
    """Revenue by country and category with country subtotals and a grand total."""
    rolled = base.rollup("country", "category").agg(
        F.count_distinct("order_id").alias("orders"), F.sum("revenue").alias("_rev"),
        F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, "detail").when(F.col("_gid") == 1, "country_total")
             .otherwise("grand_total"))
    return rolled.select(level.alias("level"), "country", "category", "orders", money("_rev").alias("revenue"))


def revenue_cube(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Completed order value for every combination of country and channel."""
    base = completed_orders(orders).join(customers.select("customer_id", "country"), "customer_id")
    cubed = base.cube("country", "channel").agg(
        F.grouping_id().cast("int").alias("grouping_id"), F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").cast("decimal(20,2)").alias("amount"))
    return cubed.select("grouping_id", "country", "channel", "orders", "amount")


def status_grouping_sets(orders: DataFrame) -> DataFrame:
    """Order counts and value for (status, channel), (status) and all orders."""
    sets = orders.groupingSets(
        [["order_status", "channel"], ["order_status"], []], "order_status", "channel").agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").cast("decimal(20,2)").alias("amount"))
    name = F.when(F.col("_gid") == 0, "status_channel").when(F.col("_gid") == 1, "status").otherwise("all")
    return sets.select(name.alias("set_name"), "order_status", "channel", "orders", "amount")


MONTHLY_PIVOT_CATEGORIES = ("Electronics", "Clothing", "Food", "Books", "Home", "Sports", "Toys")


def monthly_category_pivot(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly completed revenue with one column per listed category, zero where none."""
    lines = (completed_lines_with_products(orders, items, products)
             .withColumn("year_month", F.date_format("order_date", "yyyy-MM")))
    pivoted = lines.groupBy("year_month").pivot("category", list(MONTHLY_PIVOT_CATEGORIES)).agg(F.sum("revenue"))
    return pivoted.select("year_month", *[money(F.coalesce(F.col(c), F.lit(0))).alias(c.lower())
                                          for c in MONTHLY_PIVOT_CATEGORIES])


def unpivot_categories(pivot: DataFrame) -> DataFrame:
    """One row per month and category column of the monthly pivot."""
    cols = [c.lower() for c in MONTHLY_PIVOT_CATEGORIES]
    return pivot.unpivot(["year_month"], cols, "category", "revenue")


def month_category_grid(orders: DataFrame, items: DataFrame, products: DataFrame,
                        first_month: dt.date = dt.date(2024, 1, 1), last_month: dt.date = dt.date(2025, 12, 1)) -> DataFrame:
    """Every month of a range for every staged category, revenue zero-filled.

    The grid is made by expanding each category's row into its months, not by
    a cross join.
    """
    months = F.explode(F.sequence(F.lit(first_month), F.lit(last_month), F.expr("interval 1 month")))
    grid = (products.select("category").distinct().select("category", months.alias("_month"))
            .select("category", F.date_format("_month", "yyyy-MM").alias("year_month")))
    revenue = (completed_lines_with_products(orders, items, products)
               .groupBy(F.date_format("order_date", "yyyy-MM").alias("year_month"), "category")
               .agg(F.sum("revenue").alias("_rev")))
    return (grid.join(revenue, ["year_month", "category"], "left")
            .select("year_month", "category", money(F.coalesce(F.col("_rev"), F.lit(0))).alias("revenue")))


def _orders_of(base: DataFrame) -> DataFrame:
    """One row for each order of ``sales_base``: its quantity and revenue, in all and in each of its ``categories``.

    The joins have already put the lines of an order in one partition, so they don't move again. Counts of orders are
    then plain counts of rows.
    """
    order = ["order_id", "customer_id", "country", "channel", "order_date"]
    kind = "decimal(38,8)"
    return (base.groupBy(*order, "category")
            .agg(F.sum("quantity").alias("_quantity"), F.sum("revenue").cast(kind).alias("_revenue"))
            .groupBy(*order).agg(
                F.sum("_quantity").alias("quantity"), F.sum("_revenue").cast(kind).alias("revenue"),
                F.collect_list(F.struct("category", F.col("_quantity").alias("quantity"), F.col("_revenue").alias("revenue"))).alias("categories")))


def executive_report(base: DataFrame) -> DataFrame:
    """Totals and breakdowns by country, category, channel and day from one pass over the base.

    Each order counts towards four breakdowns and one for each of its categories. They are summed
    for each customer first, so distinct customers are a plain count as well.
    """
    def part(report, item, quantity, revenue):
        return F.struct(F.lit(report).alias("report"), item.alias("item"), quantity.alias("quantity"), revenue.alias("revenue"))

    whole = {"total": F.lit(None).cast("string"), "country": F.col("country"), "channel": F.col("channel"),
             "day": F.date_format("order_date", "yyyy-MM-dd")}
    parts = F.concat(
        F.array(*[part(report, item, F.col("quantity"), F.col("revenue")) for report, item in whole.items()]),
        F.transform("categories", lambda c: part("category", c["category"], c["quantity"], c["revenue"])))
    per_customer = (_orders_of(base).select("customer_id", F.inline(parts)).groupBy("report", "item", "customer_id")
                    .agg(F.count(F.lit(1)).alias("_orders"), F.sum("quantity").alias("_items"), F.sum("revenue").alias("_rev")))
    sums = per_customer.groupBy("report", "item").agg(
        F.sum("_orders").alias("orders"), F.count("customer_id").alias("customers"),
        F.sum("_items").cast("bigint").alias("items"), F.sum("_rev").alias("_rev"))
    return sums.select("report", "item", "orders", "customers", "items",
                       money("_rev").alias("revenue"), ratio_money("_rev", "orders").alias("avg_order"))


def shared_base_summaries(base: DataFrame) -> DataFrame:
    """Country-month, category-month and customer summaries from one shared base in one pass."""
    month, text, number = F.date_format("order_date", "yyyy-MM"), F.lit(None).cast("string"), F.lit(None).cast("bigint")

    def part(summary, country, category, customer, year_month, revenue):
        return F.struct(F.lit(summary).alias("summary"), country.alias("country"), category.alias("category"),
                        customer.alias("customer_id"), year_month.alias("year_month"), revenue.alias("revenue"))

    parts = F.concat(
        F.array(part("country_month", F.col("country"), text, number, month, F.col("revenue")),
                part("customer", text, text, F.col("customer_id"), text, F.col("revenue"))),
        F.transform("categories", lambda c: part("category_month", text, c["category"], number, month, c["revenue"])))
    keys = ["summary", "country", "category", "customer_id", "year_month"]
    return (_orders_of(base).select(F.inline(parts)).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("order_count"), money(F.sum("revenue")).alias("revenue")))


def segment_top_orders(customers: DataFrame, orders: DataFrame, k: int = 3) -> DataFrame:
    """Per segment: its k largest completed orders with running total, segment total and repeat flag."""
    done = completed_orders(orders).join(customers.select("customer_id", "customer_segment"), "customer_id")
    totals = done.groupBy("customer_segment").agg(F.sum("total_amount").cast("decimal(20,2)").alias("segment_total"))
    repeat = done.groupBy("customer_id").agg((F.count(F.lit(1)) >= 2).alias("repeat_buyer"))
    best = top_k_per_group(done.select("customer_segment", "order_id", "customer_id", "total_amount"),
                           ["customer_segment"], [F.col("total_amount").desc(), F.col("order_id").asc()], k)
    running = F.sum("total_amount").over(
        Window.partitionBy("customer_segment").orderBy("position")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (best.withColumn("running_total", running.cast("decimal(12,2)"))
            .join(totals, "customer_segment").join(repeat, "customer_id")
            .select("customer_segment", "position", "order_id", "customer_id", "total_amount",
                    "running_total", "segment_total", "repeat_buyer"))


def weighted_avg_discount(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    lines = completed_lines_with_products(orders, items, products)
    per = lines.groupBy("category").agg(
        F.sum(F.col("discount_percent") * F.col("quantity")).alias("_wsum"),
        F.sum("quantity").alias("_w"), F.avg(F.col("discount_percent").cast("double")).alias("plain_discount"))
    return per.select("category", F.when(F.col("_w") != 0, F.col("_wsum").cast("double") / F.col("_w"))
                      .alias("weighted_discount"), "plain_discount")


def status_mode_per_country(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Most frequent order status per customer country (ties to the smallest status), with its count."""
    counts = (orders.join(customers.select("customer_id", "country"), "customer_id")
              .groupBy("country", "order_status").agg(F.count(F.lit(1)).alias("n")))
    best = counts.groupBy("country").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("order_status").alias("s"))).alias("_m"),
        F.sum("n").alias("total"))
    return best.select("country", F.col("_m.s").alias("mode_status"), (-F.col("_m.neg")).alias("mode_count"),
                       "total")


def conditional_aggregates(orders: DataFrame) -> DataFrame:
    """Per channel: counts and value by status in one aggregation."""
    status = F.col("order_status")
    return orders.groupBy("channel").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(status == "completed").alias("completed_orders"),
        F.count_if(status == "cancelled").alias("cancelled_orders"),
        F.count_if(status == "returned").alias("returned_orders"),
        F.coalesce(F.sum(F.when(status == "completed", F.col("total_amount"))), F.lit(0))
        .cast("decimal(20,2)").alias("completed_amount"),
        F.avg(F.when(status == "returned", F.col("total_amount").cast("double"))).alias("returned_avg"))


def order_value_vs_mean(orders: DataFrame) -> DataFrame:
    """Each completed order against its customer's mean and the mean of all completed orders."""
    done = completed_orders(orders)
    per_customer = done.groupBy("customer_id").agg(F.sum("total_amount").alias("_csum"),
                                                  F.count(F.lit(1)).alias("_cn"))
    overall = done.agg(F.sum("total_amount").alias("_gsum"), F.count(F.lit(1)).alias("_gn"))
    gsum, gn = overall.select("_gsum").scalar(), overall.select("_gn").scalar()
    joined = done.join(per_customer, "customer_id")
    return joined.select(
        "order_id", "customer_id", "total_amount",
        ratio_money("_csum", "_cn", 12, 2).alias("customer_mean"),
        money(F.try_divide(wide(F.col("total_amount") * gn), wide(gsum)) * F.lit(100), 10, 2)
        .alias("pct_of_global_mean"),
        (F.col("total_amount") * F.col("_cn") > F.col("_csum")).alias("above_customer_mean"))


def order_total_check(orders: DataFrame, items: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Staged orders whose header amount differs from their staged items by more than ``tolerance``."""
    totals = items.groupBy("order_id").agg(F.sum(line_revenue()).alias("_items"))
    joined = orders.join(totals, "order_id", "left")
    items_total = money(F.coalesce(F.col("_items"), F.lit(0)))
    out = joined.select("order_id", "total_amount", items_total.alias("items_total"))
    out = out.withColumn("difference", (F.col("total_amount") - F.col("items_total")).cast("decimal(16,2)"))
    return out.where(F.abs(F.col("difference")) > F.lit(tolerance))
