"""Shared plumbing for the job entry points.

Every job takes a session and the folder that holds the landed feeds, and
returns a DataFrame. Jobs whose purpose is to write tables do so under a
fresh run folder (see ``strata.session.new_run_folder``) and return what
they read back.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from strata.plans.staging import (StagedTables, build_staging, stage_customers, stage_order_items, stage_orders,
                                   stage_products)
from strata.sources.feeds import Feeds

SQL_DIR = Path(__file__).resolve().parent


def feeds(spark: SparkSession, folder: str) -> Feeds:
    return Feeds(spark, folder)


def staged(spark: SparkSession, folder: str, observe: bool = False) -> StagedTables:
    """Staged tables built straight from the feeds of ``folder``."""
    f = feeds(spark, folder)
    return build_staging(f.customer_feed, f.product_feed, f.order_feed, f.order_line_feed, observe)


def publish(df: DataFrame, path: str, partition_by: list[str] | None = None,
            compression: str = "snappy") -> DataFrame:
    """Replace the Parquet table at ``path`` with ``df`` and return the table read back."""
    writer = df.write.mode("overwrite").option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by \
        else df.sparkSession.read.parquet(path)


def written_staging(spark: SparkSession, folder: str, root: str) -> dict[str, DataFrame]:
    """Write the staged tables under ``root``, each built from its written parents, for jobs that read them several times."""
    f = feeds(spark, folder)
    customers = publish(stage_customers(f.customer_feed).table, f"{root}/customers")
    products = publish(stage_products(f.product_feed).table, f"{root}/products")
    orders = publish(stage_orders(f.order_feed, customers).table, f"{root}/orders")
    items = publish(stage_order_items(f.order_line_feed, orders, products).table, f"{root}/order_items")
    return {"customers": customers, "products": products, "orders": orders, "order_items": items}


def expected_sql(name: str) -> str:
    """DuckDB SQL that states what job ``name`` returns, over views named like the feeds.

    Files that start with ``-- uses: staged`` are prefixed with the staged
    table definitions so each statement stands alone.
    """
    body = (SQL_DIR / f"{name}.sql").read_text()
    if body.startswith("-- uses: staged"):
        prefix = (SQL_DIR / "staged_tables.sql").read_text().rstrip().rstrip(",")
        body = body.split("\n", 1)[1].lstrip()
        if body.upper().startswith("WITH"):
            body = body[4:].lstrip()
            return f"{prefix},\n{body}"
        return f"{prefix}\n{body}"
    return body


def expected_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "staged_tables")
