"""Tables that remember: versions with validity dates, and a ledger of closed months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.dedupe import first_per_key
from strata.plans.raw import table_exists


def versions(landings: DataFrame, key: str, tracked: list[str], landing: str = "landing_date") -> DataFrame:
    """One row for each stretch of landings of a key whose ``tracked`` values are equal, NULL being a value of its own.

    A key has at most one landing a day, so its rows stay few and an ordinary window will do.
    """
    in_order = Window.partitionBy(key).orderBy(landing)
    now = F.struct(*tracked)
    starts = (landings.withColumn("_before", F.lag(now).over(in_order)).where(~now.eqNullSafe(F.col("_before")))
              .select(key, *tracked, F.col(landing).alias("valid_from")))
    ended = starts.withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from")))
    return ended.withColumn("is_current", F.col("valid_to").isNull())


class HistoryTable:
    """A history of versions under ``root`` that grows by batches of landed rows.

    Keys are spread over ``buckets``. Loading a batch writes only those that it touches, into a folder of its own, and then
    logs them; a bucket's newest logged folder counts. A load that stopped half way is not logged, so it changes nothing and can
    be repeated. Next to the versions each bucket keeps the landings they follow from, so
    batches may come in any order, and again: a landing replaces an earlier one of the same key and date.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, tracked: list[str], buckets: int = 32):
        self.spark, self.root = spark, root.rstrip("/")
        self.key, self.tracked, self.buckets = key, tracked, buckets

    def _newest(self) -> dict[int, int]:
        """The newest load of each bucket that has one."""
        if not table_exists(self.spark, f"{self.root}/_loads"):
            return {}
        log = self.spark.read.schema("load int, bucket int").parquet(f"{self.root}/_loads")
        return dict(log.groupBy("bucket").agg(F.max("load")).collect())

    def _read(self, part: str, loads: dict[int, int]) -> DataFrame | None:
        paths = [f"{self.root}/load={load}/{part}/bucket={b}" for b, load in loads.items()]
        return self.spark.read.parquet(*paths) if paths else None

    def load(self, batch: DataFrame) -> DataFrame:
        """Add landed rows (``landing_date``, the key and the tracked columns) and return the whole history."""
        columns = [self.key, "landing_date", *self.tracked]
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")
        rows, newest = batch.select(*columns, F.lit(0).alias("_age")), self._newest()
        touched = [b for b, in batch.select(bucket).distinct().collect()]
        if not touched:
            return self.read()
        known = self._read("landings", {b: n for b, n in newest.items() if b in touched})
        if known is not None:
            rows = rows.unionByName(known.select(*columns, F.lit(1).alias("_age")))
        load = max(newest.values(), default=0) + 1
        folder = f"{self.root}/load={load}"
        kept = first_per_key(rows, [self.key, "landing_date"], ["_age"]).select(*columns, bucket.alias("bucket"))
        kept.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{folder}/landings")
        landings = self.spark.read.parquet(f"{folder}/landings")
        history = versions(landings, self.key, self.tracked).withColumn("bucket", bucket)
        history.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{folder}/versions")
        log = self.spark.createDataFrame([(load, b) for b in touched], "load int, bucket int")
        log.coalesce(1).write.mode("append").parquet(f"{self.root}/_loads")
        return self.read()

    def read(self) -> DataFrame | None:
        """The whole history, or None before the first load."""
        return self._read("versions", self._newest())


def month_views(orders: DataFrame) -> DataFrame:
    """Completed orders and revenue of each month of order date, as known at its end and as known now.

    An order counts by the row that had landed last. One pass tells both: a row was the last at the end of its month if it had
    landed by then and the order's next row had not. An order lands at most once a day, so its rows stay few.
    """
    rows = first_per_key(orders.select("order_id", "landing_date", "order_date", "order_status", "total_amount"), ["order_id", "landing_date"], ["order_date"])
    following = F.lead("landing_date").over(Window.partitionBy("order_id").orderBy("landing_date"))
    rows = rows.withColumn("_next", following).where((F.col("order_status") == "completed") & F.col("order_date").isNotNull())
    end = F.last_day("order_date")
    closed = (F.col("landing_date") <= end) & (F.col("_next").isNull() | (F.col("_next") > end))
    current = F.col("_next").isNull()
    revenue = lambda seen: F.coalesce(F.sum(F.when(seen, F.col("total_amount"))), F.lit(0)).cast("decimal(20,2)")
    return (rows.where(closed | current).groupBy(F.date_format("order_date", "yyyy-MM").alias("order_month"))
            .agg(F.count_if(closed).alias("closed_orders"), revenue(closed).alias("closed_revenue"),
                 F.count_if(current).alias("current_orders"), revenue(current).alias("current_revenue")))


LEDGER = "order_month string, closed_orders bigint, closed_revenue decimal(20,2)"


def close_months(orders: DataFrame, ledger: str, strict: bool = False) -> DataFrame:
    """Add the months that have ended to the table at ``ledger``, and compare all closed figures with today's.

    Months in the table keep their figures, whatever has landed since; with ``strict``, meeting one
    stops the job before it writes anything. A month that hasn't ended by the latest landing is reported, but not closed yet.
    """
    spark = orders.sparkSession
    today = orders.agg(F.max("landing_date")).first()[0]
    views = month_views(orders).persist()  # one row a month, read twice
    known = spark.read.schema(LEDGER).parquet(ledger) if table_exists(spark, ledger) else spark.createDataFrame([], LEDGER)
    ended = views.where(F.last_day(F.to_date("order_month", "yyyy-MM")) <= F.lit(today)).select("order_month", "closed_orders", "closed_revenue")
    again = sorted(m for m, in ended.join(known, "order_month", "left_semi").select("order_month").collect())
    if strict and again:
        raise ValueError(f"already closed: {', '.join(again)}")
    ended.join(known, "order_month", "left_anti").coalesce(1).write.mode("append").parquet(ledger)
    closed = spark.read.schema(LEDGER).parquet(ledger).toDF("order_month", "_orders", "_revenue")
    zero = lambda *of: F.coalesce(*of, F.lit(0))
    out = views.join(closed, "order_month", "full").select(
        "order_month", zero("_orders", "closed_orders").alias("closed_orders"), zero("_revenue", "closed_revenue").cast("decimal(20,2)").alias("closed_revenue"),
        zero("current_orders").alias("current_orders"), zero("current_revenue").cast("decimal(20,2)").alias("current_revenue"))
    return out.withColumn("restated_revenue", (F.col("current_revenue") - F.col("closed_revenue")).cast("decimal(20,2)"))
