"""Merging landed batches into current-state tables, latest landing wins.

The current table keeps, per key, the row of its latest landing date plus
the set of landing dates seen for the key. Merging a batch is a union with
the current rows followed by one aggregation per key, so:

* a repeated batch changes nothing (the date set already holds its date and
  the latest row is the same);
* any split of the landing dates into batches, applied in order, gives the
  same table, because the result depends only on the union of rows seen.

Each merge writes a new version folder and never overwrites the version it
reads; the newest complete version is the current table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.dedupe import first_per_key


def merge_latest(current: DataFrame | None, batch: DataFrame, key: str, payload: list[str],
                 order_col: str = "landing_date") -> DataFrame:
    """Merged current state: latest row per key, first and last landing date, distinct landing dates."""
    incoming = batch.select(key, *payload, F.col(order_col).alias("_landing"),
                            F.array(F.col(order_col)).alias("_dates"))
    if current is not None:
        previous = current.select(key, *payload, F.col("last_landing_date").alias("_landing"),
                                  F.col("landing_dates").alias("_dates"))
        incoming = previous.unionByName(incoming)
    dates = incoming.groupBy(key).agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("_dates"))))
                                      .alias("landing_dates"))
    latest = first_per_key(incoming.drop("_dates"), key, ["_landing"], latest=True)
    dates = dates.withColumnRenamed(key, "_key")
    return (latest.join(dates, F.col(key).eqNullSafe(F.col("_key")))  # rows without a key form one version of their own
            .select(key, *payload, F.element_at("landing_dates", 1).alias("first_landing_date"),
                    F.col("_landing").alias("last_landing_date"), "landing_dates",
                    F.size("landing_dates").cast("bigint").alias("versions")))


class VersionedTable:
    """A table written as numbered version folders under ``root``.

    A version counts only once its write committed and its number was
    appended to the ``_versions`` log, so a merge that died half way is
    ignored and simply redone into the same folder.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.version = self._latest_complete()

    @property
    def _log(self) -> str:
        return f"{self.root}/_versions"

    def _latest_complete(self) -> int:
        try:
            latest = self.spark.read.schema("version int").parquet(self._log).agg(F.max("version")).first()[0]
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                return 0
            raise
        return latest or 0

    def current(self) -> DataFrame | None:
        if self.version == 0:
            return None
        return self.spark.read.parquet(f"{self.root}/v{self.version:05d}")

    def merge(self, batch: DataFrame, key: str, payload: list[str]) -> DataFrame:
        merged = merge_latest(self.current(), batch, key, payload)
        version = self.version + 1
        path = f"{self.root}/v{version:05d}"
        merged.write.mode("overwrite").parquet(path)
        self.spark.createDataFrame([(version,)], "version int").write.mode("append").parquet(self._log)
        self.version = version
        return self.spark.read.parquet(path)
