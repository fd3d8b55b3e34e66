"""Staff register jobs over the ``employees`` and ``employee_sales`` feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.jobs.common import feeds, publish, staged
from strata.jobs.ingest import customer_latest_upsert
from strata.operators.cleaning import remove_outliers_iqr
from strata.operators.hierarchy import walk_tree
from strata.plans import people as P
from strata.plans.checks import CSV_HEADER, typed_csv
from strata.session import new_run_folder


def quick_clean(spark: SparkSession, folder: str) -> DataFrame:
    return P.quick_clean_employees(feeds(spark, folder).employees)


def customer_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Register cleaning: tidy text, impute, clamp ages, zero negative salaries."""
    return P.clean_register(feeds(spark, folder).employees)


def impute_missing(spark: SparkSession, folder: str) -> DataFrame:
    return P.impute_sale_amounts(feeds(spark, folder).employee_sales)


def outlier_filter_zscore(spark: SparkSession, folder: str) -> DataFrame:
    return P.salary_zscore_filter(feeds(spark, folder).employees, 1.5)


def outlier_flag_cap(spark: SparkSession, folder: str) -> DataFrame:
    return P.sale_outliers(feeds(spark, folder).employee_sales, 1.5)


def employee_performance(spark: SparkSession, folder: str) -> DataFrame:
    f = feeds(spark, folder)
    return P.employee_performance(f.employees, f.employee_sales)


def manager_hierarchy(spark: SparkSession, folder: str, max_depth: int = 100,
                      max_rows: int = 100_000_000) -> DataFrame:
    """Reporting lines walked from the top managers, with depth and size limits."""
    return P.manager_hierarchy(feeds(spark, folder).employees, max_depth, max_rows)


def paid_above_manager(spark: SparkSession, folder: str) -> DataFrame:
    return P.paid_above_manager(feeds(spark, folder).employees)


def category_hierarchy_paths(spark: SparkSession, folder: str, max_depth: int = 100) -> DataFrame:
    """Category tree walked from its roots: depth, root and ' > ' joined path of names."""
    tree = feeds(spark, folder).category_tree
    walked = walk_tree(tree, "category_id", "parent_category_id", "category_name", " > ", max_depth)
    names = tree.select("category_id", "category_name")
    return walked.join(names, "category_id").select("category_id", "category_name", "depth", "root_id", "path")


def outlier_filter_iqr(spark: SparkSession, folder: str) -> DataFrame:
    """Staged orders whose amount lies inside the exact interquartile fences."""
    orders = staged(spark, folder).orders.table
    return remove_outliers_iqr(orders, "total_amount", 1.5).select("order_id", "total_amount")


def customer_golden_records(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """One record for each person behind the current customers.

    The table ``person_ids`` under ``target`` (a new folder by default) tells each customer's person.
    """
    customers = customer_latest_upsert(spark, folder)
    persons = publish(P.person_ids(customers), f"{target or new_run_folder(spark, 'persons')}/person_ids")
    return P.golden_records(customers, persons)


def staff_export_payroll(spark: SparkSession, folder: str, strict: bool = False, target: str | None = None) -> DataFrame:
    """Headcount and payroll of each department from the staff CSV exports, written to ``target`` (a new folder by default).

    Malformed lines are dropped. With ``strict`` a single one stops the job before it writes anything.
    """
    lines = typed_csv(feeds(spark, folder).employee_csv_lines)
    if strict and (bad := lines.where("NOT is_good").select("source_file", "line_no").first()):
        raise ValueError(f"malformed line {bad.line_no} in {bad.source_file}; nothing was loaded")
    return publish(P.payroll(lines.where("is_good"), 5, CSV_HEADER), f"{target or new_run_folder(spark, 'payroll')}/payroll")
