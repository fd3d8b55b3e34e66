"""Analytical reports over the staged tables, one job per report.

Each job stages the feeds of ``folder`` and returns the report as a lazy
DataFrame. A job that needs a staged table more than once writes it first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.udfs import amount_band_vectorised
from strata.functions.text import capitalize_words, email_domain, email_username, mask_email, standardize
from strata.jobs.common import feeds, publish, staged
from strata.operators.joins import lookup
from strata.plans import analytics as A
from strata.plans import marts
from strata.plans import timeseries as TS
from strata.session import new_run_folder


def _s(spark, folder):
    s = staged(spark, folder)
    return s.customers.table, s.products.table, s.orders.table, s.order_items.table


def customer_revenue_top(spark: SparkSession, folder: str) -> DataFrame:
    c, p, o, i = _s(spark, folder)
    return A.customer_revenue_top(c, o, i, k=10)


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    c, p, o, i = _s(spark, folder)
    return A.rfm_scores(o)


def value_segments(spark: SparkSession, folder: str) -> DataFrame:
    c, p, o, i = _s(spark, folder)
    return A.value_segments(o, i)


def signup_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    c, p, o, i = _s(spark, folder)
    return A.signup_cohorts(c, o, i)


def customer_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    c, p, o, i = _s(spark, folder)
    return A.customer_lifecycle(o)


def segment_analysis(spark: SparkSession, folder: str) -> DataFrame:
    c, p, o, i = _s(spark, folder)
    return A.segment_analysis(c, o, i)


def purchase_patterns(spark: SparkSession, folder: str) -> DataFrame:
    c, p, o, i = _s(spark, folder)
    return A.purchase_patterns(o, i, p, min_categories=3)


def top_customers_per_category(spark: SparkSession, folder: str) -> DataFrame:
    c, p, o, i = _s(spark, folder)
    return A.top_customers_per_category(o, i, p, k=5)


def country_top_customers(spark: SparkSession, folder: str) -> DataFrame:
    c, p, o, i = _s(spark, folder)
    return A.country_top_customers(c, o, i, year=2025, k=100)


def churned_customers(spark: SparkSession, folder: str) -> DataFrame:
    c, p, o, i = _s(spark, folder)
    return A.churned_customers(o)


def returning_customers(spark: SparkSession, folder: str) -> DataFrame:
    c, p, o, i = _s(spark, folder)
    return A.returning_customers(o)


def duplicate_person_pairs(spark: SparkSession, folder: str) -> DataFrame:
    c, p, o, i = _s(spark, folder)
    return A.duplicate_person_pairs(c)


def customers_without_orders(spark: SparkSession, folder: str) -> DataFrame:
    c, p, o, i = _s(spark, folder)
    return A.customers_without_orders(c, o)


def product_pair_affinity(spark: SparkSession, folder: str) -> DataFrame:
    c, p, o, i = _s(spark, folder)
    return A.product_pair_affinity(o, i, min_count=3)


def category_performance(spark: SparkSession, folder: str) -> DataFrame:
    c, p, o, i = _s(spark, folder)
    return A.category_performance(o, i, p)


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    c, p, o, i = _s(spark, folder)
    return A.top_products(o, i, p, k=10)


def dearest_product_per_category(spark: SparkSession, folder: str) -> DataFrame:
    c, p, o, i = _s(spark, folder)
    return A.dearest_product_per_category(p)


def product_rank_tiles(spark: SparkSession, folder: str) -> DataFrame:
    c, p, o, i = _s(spark, folder)
    return A.product_rank_tiles(p)


def product_revenue_pareto(spark: SparkSession, folder: str) -> DataFrame:
    c, p, o, i = _s(spark, folder)
    return A.product_revenue_pareto(o, i)


def category_share_of_total(spark: SparkSession, folder: str) -> DataFrame:
    c, p, o, i = _s(spark, folder)
    return A.category_share_of_total(o, i, p)


def revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    c, p, o, i = _s(spark, folder)
    return A.revenue_rollup(A.sales_base(c, o, i, p))


def revenue_cube(spark: SparkSession, folder: str) -> DataFrame:
    c, p, o, i = _s(spark, folder)
    return A.revenue_cube(c, o)


def status_grouping_sets(spark: SparkSession, folder: str) -> DataFrame:
    c, p, o, i = _s(spark, folder)
    return A.status_grouping_sets(o)


def monthly_category_pivot(spark: SparkSession, folder: str) -> DataFrame:
    c, p, o, i = _s(spark, folder)
    return A.monthly_category_pivot(o, i, p)


def pivot_unpivot(spark: SparkSession, folder: str) -> DataFrame:
    c, p, o, i = _s(spark, folder)
    return A.unpivot_categories(A.monthly_category_pivot(o, i, p))


def month_category_grid(spark: SparkSession, folder: str) -> DataFrame:
    c, p, o, i = _s(spark, folder)
    return A.month_category_grid(o, i, p)


def executive_report(spark: SparkSession, folder: str) -> DataFrame:
    c, p, o, i = _s(spark, folder)
    return A.executive_report(A.sales_base(c, o, i, p))


def shared_base_summaries(spark: SparkSession, folder: str) -> DataFrame:
    c, p, o, i = _s(spark, folder)
    return A.shared_base_summaries(A.sales_base(c, o, i, p))


def segment_top_orders(spark: SparkSession, folder: str) -> DataFrame:
    c, p, o, i = _s(spark, folder)
    return A.segment_top_orders(c, o, k=3)


def weighted_avg_discount(spark: SparkSession, folder: str) -> DataFrame:
    c, p, o, i = _s(spark, folder)
    return A.weighted_avg_discount(o, i, p)


def status_mode_per_country(spark: SparkSession, folder: str) -> DataFrame:
    c, p, o, i = _s(spark, folder)
    return A.status_mode_per_country(c, o)


def conditional_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    c, p, o, i = _s(spark, folder)
    return A.conditional_aggregates(o)


def order_value_vs_mean(spark: SparkSession, folder: str) -> DataFrame:
    c, p, o, i = _s(spark, folder)
    return A.order_value_vs_mean(o)


def order_total_check(spark: SparkSession, folder: str) -> DataFrame:
    c, p, o, i = _s(spark, folder)
    return A.order_total_check(o, i)


def moving_average_revenue(spark: SparkSession, folder: str) -> DataFrame:
    c, p, o, i = _s(spark, folder)
    return TS.moving_average_revenue(marts.daily_sales(o, i))


def mom_growth(spark: SparkSession, folder: str) -> DataFrame:
    c, p, o, i = _s(spark, folder)
    return TS.mom_growth(marts.monthly_sales(o, i))


def yoy_growth(spark: SparkSession, folder: str) -> DataFrame:
    c, p, o, i = _s(spark, folder)
    return TS.yoy_growth(TS.category_month_revenue(o, i, p))


def running_extremes(spark: SparkSession, folder: str) -> DataFrame:
    c, p, o, i = _s(spark, folder)
    return TS.running_extremes(marts.daily_sales(o, i))


def revenue_streaks(spark: SparkSession, folder: str) -> DataFrame:
    c, p, o, i = _s(spark, folder)
    return TS.revenue_streaks(marts.daily_sales(o, i))


def running_customer_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Running spend by order and by day; both read the staged orders, which are written first."""
    orders = publish(staged(spark, folder).orders.table, f"{new_run_folder(spark, 'reports')}/orders")
    return TS.running_customer_spend(orders)


def order_gaps(spark: SparkSession, folder: str) -> DataFrame:
    c, p, o, i = _s(spark, folder)
    return TS.order_gaps(o)


def first_last_orders(spark: SparkSession, folder: str) -> DataFrame:
    c, p, o, i = _s(spark, folder)
    return TS.first_last_orders(o)


def lower_tail_means(spark: SparkSession, folder: str) -> DataFrame:
    c, p, o, i = _s(spark, folder)
    return TS.lower_tail_means(o, i, p)


def order_amount_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Low below 200, Medium below 400, High otherwise."""
    c, p, o, i = _s(spark, folder)
    band = (F.when(F.col("total_amount") < 200, "Low").when(F.col("total_amount") < 400, "Medium")
            .otherwise("High"))
    return o.select("order_id", "total_amount", band.alias("amount_band"))


# Discount rate of completed orders by customer country; other countries get the default.
COUNTRY_DISCOUNTS = {"USA": "0.15", "UK": "0.10"}
DEFAULT_DISCOUNT = "0.05"


def country_discount_rule(spark: SparkSession, folder: str) -> DataFrame:
    c, p, o, i = _s(spark, folder)
    joined = o.join(c.select("customer_id", "country"), "customer_id")
    rate = F.lit(DEFAULT_DISCOUNT).cast("decimal(3,2)")
    for country, value in COUNTRY_DISCOUNTS.items():
        rate = F.when(F.col("country") == country, F.lit(value).cast("decimal(3,2)")).otherwise(rate)
    rate = F.when(F.col("order_status") == "completed", rate).otherwise(F.lit("0.00").cast("decimal(3,2)"))
    out = joined.select("order_id", "country", "order_status", "total_amount", rate.alias("discount_rate"))
    discount = F.round(F.col("total_amount") * F.col("discount_rate"), 2).cast("decimal(10,2)")
    return (out.withColumn("discount_amount", discount)
            .withColumn("net_amount", (F.col("total_amount") - F.col("discount_amount")).cast("decimal(11,2)")))


def email_split_mask(spark: SparkSession, folder: str) -> DataFrame:
    c, p, o, i = _s(spark, folder)
    return c.select("customer_id", "email", email_username("email").alias("username"),
                    email_domain("email").alias("domain"), mask_email("email").alias("masked"))


def text_standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Standardised and capitalised form of every distinct raw customer name."""
    names = feeds(spark, folder).customer_feed.select(F.col("customer_name").alias("raw_name")) \
        .where(F.col("raw_name").isNotNull()).distinct()
    return names.select("raw_name", standardize("raw_name").alias("standardized"),
                        capitalize_words("raw_name").alias("capitalized"))


# Sales region of each country, by exact country text.
COUNTRY_REGIONS = {
    "USA": "Americas", "Canada": "Americas", "Mexico": "Americas", "Brazil": "Americas", "Chile": "Americas",
    "UK": "Europe", "Germany": "Europe", "France": "Europe", "Spain": "Europe", "Italy": "Europe",
    "Poland": "Europe", "Sweden": "Europe", "Norway": "Europe",
    "Vietnam": "Asia-Pacific", "Japan": "Asia-Pacific", "India": "Asia-Pacific", "Korea": "Asia-Pacific",
    "Australia": "Asia-Pacific",
    "Nigeria": "Africa", "Egypt": "Africa",
}


def broadcast_country_lookup(spark: SparkSession, folder: str) -> DataFrame:
    c, p, o, i = _s(spark, folder)
    out = lookup(spark, c.select("customer_id", "country"), "country", COUNTRY_REGIONS, "region", "Unknown")
    return out.select("customer_id", "country", "region")


def star_join_enriched_lines(spark: SparkSession, folder: str) -> DataFrame:
    c, p, o, i = _s(spark, folder)
    return (i.join(o.select("order_id", "order_date", "order_status", "customer_id"), "order_id")
            .join(c.select("customer_id", "customer_name", "country", "customer_segment"), "customer_id")
            .join(p.select("product_id", "product_name", "category"), "product_id")
            .select("order_item_id", "order_id", "order_date", "order_status", "customer_id", "customer_name",
                    "country", "customer_segment", "product_id", "product_name", "category", "quantity",
                    "line_total"))


def contact_list_union(spark: SparkSession, folder: str) -> DataFrame:
    """Staged customers and web-basket contacts, matched by column name, repeats removed."""
    c, p, o, i = _s(spark, folder)
    left = c.select("customer_id", "customer_name", "email", "country", F.lit("customers").alias("source"))
    right = feeds(spark, folder).basket_feed.select("customer_id", "customer_name", "email", "country",
                                                    F.lit("baskets").alias("source"))
    return left.unionByName(right, allowMissingColumns=True).distinct()


def orders_page(spark: SparkSession, folder: str, page_size: int = 50, offset: int = 100) -> DataFrame:
    """One page of staged orders, newest first; only the first offset + size rows are ever sorted together."""
    c, p, o, i = _s(spark, folder)
    order = [F.col("order_date").desc(), F.col("order_id").asc()]
    page = o.orderBy(*order).offset(offset).limit(page_size)
    return page.select((F.row_number().over(Window.orderBy(*order)) + offset).cast("int").alias("position"),
                       "order_id", "order_date", "total_amount")


def sql_view_query(spark: SparkSession, folder: str, country: str = "Germany",
                   status: str = "completed") -> DataFrame:
    """Monthly orders of one country, as a parameterised SQL statement over named views."""
    c, p, o, i = _s(spark, folder)
    o.createOrReplaceTempView("staged_orders")
    c.createOrReplaceTempView("staged_customers")
    return spark.sql(
        """
        SELECT date_format(o.order_date, 'yyyy-MM') AS year_month,
               count(*) AS orders,
               CAST(sum(o.total_amount) AS DECIMAL(20,2)) AS amount
        FROM staged_orders o JOIN staged_customers c ON o.customer_id = c.customer_id
        WHERE c.country = :country AND o.order_status = :status
        GROUP BY date_format(o.order_date, 'yyyy-MM')
        """,
        args={"country": country, "status": status})


def order_amount_bands_vectorised(spark: SparkSession, folder: str) -> DataFrame:
    """The amount bands computed by an Arrow-batched pandas UDF, for rules kept in Python."""
    c, p, o, i = _s(spark, folder)
    return o.select("order_id", "total_amount", amount_band_vectorised("total_amount").alias("amount_band"))
