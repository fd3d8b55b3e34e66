"""Staff register jobs: cleaning, imputation, performance and reporting lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.money import ratio_money
from strata.functions.text import standardize, strip_space
from strata.operators.cleaning import (clamp, flag_and_cap, mean_of, mode_of, quick_clean,
                                       remove_outliers_zscore)
from strata.operators.components import components, links_by
from strata.operators.hierarchy import walk_tree
from strata.operators.quantiles import exact_quantiles
from strata.operators.windows import fill_backward, fill_forward

EMPLOYEE_COLUMNS = ["employee_id", "name", "email", "age", "department", "country", "salary", "manager_id",
                    "status", "hire_date"]


def quick_clean_employees(employees: DataFrame) -> DataFrame:
    """Repeats removed, medians for age and salary, modes for text, tidy name and department."""
    out = quick_clean(employees, numeric=["age", "salary"],
                      text=["name", "email", "department", "country", "status"],
                      tidy=["name", "department"])
    return out.select(*EMPLOYEE_COLUMNS)


def clean_register(employees: DataFrame) -> DataFrame:
    """Tidy text, impute missing values from raw statistics, clamp ages, zero negative salaries."""
    tidy = employees.withColumns({
        "name": F.initcap(strip_space("name")),
        "email": F.lower(strip_space("email")),
        "country": F.upper(strip_space("country")),
    })
    # Means come from the raw values, before clamping; the mode from the tidied countries.
    age_mean = mean_of(employees, "age")
    salary_mean = mean_of(employees, "salary")
    country_mode = mode_of(tidy, "country")
    filled = tidy.withColumns({
        "name": F.coalesce(F.col("name"), F.lit("Unknown")),
        "email": F.coalesce(F.col("email"), F.lit("no-email@example.com")),
        "age": F.coalesce(F.col("age"), age_mean.cast("int")),
        "salary": F.coalesce(F.col("salary"), salary_mean.cast("bigint")),
        "country": F.coalesce(F.col("country"), country_mode),
    })
    clamped = filled.withColumns({
        "age": clamp("age", 0, 120).cast("int"),
        "salary": F.when(F.col("salary") < 0, F.lit(0).cast("bigint")).otherwise(F.col("salary")),
    })
    return clamped.select("employee_id", "name", "email", "age", "country", "salary", "department", "hire_date")


def impute_sale_amounts(sales: DataFrame) -> DataFrame:
    """Missing sale amounts filled five ways: constant, mean, median, previous and next of the employee."""
    stats = sales.agg(F.sum("amount").alias("s"), F.count("amount").alias("n"))
    mean = ratio_money(stats.select("s").scalar(), stats.select("n").scalar(), 12, 2)
    median = exact_quantiles(sales, "amount", {"m": 0.5}).select(F.round("m", 2).cast("decimal(12,2)")).scalar()
    base = sales.select("sale_id", "employee_id", "sale_date", "amount")
    order = ["sale_date", "sale_id"]
    forward = fill_forward(base, ["employee_id"], order, "amount", "amount_forward")
    both = fill_backward(forward, ["employee_id"], order, "amount", "amount_backward")
    amount = F.col("amount")
    return both.select(
        "sale_id", "employee_id", "amount",
        F.coalesce(amount, F.lit(0).cast("decimal(12,2)")).alias("amount_constant"),
        F.coalesce(amount, mean).alias("amount_mean"),
        F.coalesce(amount, median).alias("amount_median"),
        F.col("amount_forward").cast("decimal(12,2)"), F.col("amount_backward").cast("decimal(12,2)"))


def salary_zscore_filter(employees: DataFrame, threshold: float = 1.5) -> DataFrame:
    return remove_outliers_zscore(employees, "salary", threshold).select("employee_id", "salary")


def sale_outliers(sales: DataFrame, k: float = 1.5) -> DataFrame:
    flagged = flag_and_cap(sales.select("sale_id", "amount"), "amount", k)
    return flagged.select("sale_id", "amount", F.when(F.col("amount").isNotNull(), F.col("is_outlier"))
                          .alias("is_outlier"), "amount_capped")


def employee_performance(employees: DataFrame, sales: DataFrame) -> DataFrame:
    """Sales and revenue of each active employee with the manager's name; no sales counts as zero."""
    per = sales.groupBy("employee_id").agg(F.count(F.lit(1)).alias("sales"), F.sum("amount").alias("_rev"))
    managers = employees.select(F.col("employee_id").alias("manager_id"), F.col("name").alias("manager_name"))
    active = employees.where(F.col("status") == "active")
    joined = active.join(per, "employee_id", "left").join(managers, "manager_id", "left")
    return joined.select("employee_id", "name", "department", "manager_name",
                         F.coalesce(F.col("sales"), F.lit(0)).alias("sales"),
                         F.coalesce(F.col("_rev"), F.lit(0)).cast("decimal(22,2)").alias("revenue"))


def manager_hierarchy(employees: DataFrame, max_depth: int = 100, max_rows: int = 100_000_000) -> DataFrame:
    """Reachable employees with their level, top manager and chain of ids from the top down."""
    walked = walk_tree(employees, "employee_id", "manager_id", None, " > ", max_depth, max_rows)
    return walked.select("employee_id", F.col("depth").alias("level"), F.col("root_id").alias("top_manager_id"),
                         F.col("path").alias("chain"))


def paid_above_manager(employees: DataFrame) -> DataFrame:
    e = employees.select("employee_id", "salary", "manager_id")
    m = employees.select(F.col("employee_id").alias("manager_id"), F.col("salary").alias("manager_salary"))
    return (e.join(m, "manager_id")
            .where(F.col("salary").isNotNull() & F.col("manager_salary").isNotNull()
                   & (F.col("salary") > F.col("manager_salary")))
            .select("employee_id", "salary", "manager_id", "manager_salary"))


PERSON_DETAILS = ["customer_name", "email", "phone", "country", "customer_segment"]


def person_ids(customers: DataFrame) -> DataFrame:
    """Each customer's ``person_id``: the smallest id among those linked by email, or by name and country, directly or through others.

    Texts are compared in lower case with white space tidied; missing and blank ones link nothing.
    """
    known = lambda c: F.when(standardize(c) != "", standardize(c))
    keys = customers.select("customer_id", known("email").alias("email"), known("customer_name").alias("name"), known("country").alias("country"))
    links = links_by(keys, "customer_id", "email").union(links_by(keys, "customer_id", "name", "country"))
    groups = components(links).withColumnRenamed("node", "customer_id")
    return customers.select("customer_id").join(groups, "customer_id", "left").select(
        "customer_id", F.coalesce("root", "customer_id").alias("person_id"))


def golden_records(customers: DataFrame, persons: DataFrame) -> DataFrame:
    """One row a person: how many customer ids, the newest known value of each detail, and the first signup."""
    # The latest landing wins, then the smallest id; the aggregation works on the map side, too.
    newest = lambda c: F.max(F.when(F.col(c).isNotNull(), F.struct("last_landing_date", -F.col("customer_id"), c)))[c].alias(c)
    return customers.join(persons, "customer_id").groupBy("person_id").agg(
        F.count(F.lit(1)).alias("customer_count"), *[newest(c) for c in PERSON_DETAILS], F.min("signup_date").alias("signup_date"))


def payroll(staff: DataFrame, least_filled: int, columns: list[str]) -> DataFrame:
    """Headcount and pay of each department, over rows with enough of ``columns`` filled, department and salary among them."""
    complete = staff.dropna(thresh=least_filled, subset=columns).dropna(subset=["department", "salary"])
    return complete.groupBy("department").agg(
        F.count(F.lit(1)).alias("headcount"), F.sum("salary").alias("total_salary"),
        ratio_money(F.sum("salary"), F.count(F.lit(1)), 12, 2).alias("mean_salary"), F.min("hire_date").alias("first_hire_date"))
