"""Raw layer: landed feed rows appended unchanged, partitioned by landing date, with lineage.

Every raw table lives at ``<root>/<table>`` as Parquet partitioned by
``partition_date`` (the landing date). An ingest log at ``<root>/_ingest_log``
(partitioned by ``raw_table``) records which dates are complete; it is the
only source of truth for "already loaded".

Restart safety: the rows of the new dates are written with dynamic partition
overwrite, which replaces exactly those date partitions, and the log entry is
appended only after that write commits. A run that stops before the log
append leaves those dates unlogged, so the next run writes them again and
replaces whatever half-written files the stopped run left. A date already in
the log is never read again, even if new files for it appear later.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.feeds import RAW_FEEDS, SCHEMAS

LOG_SCHEMA = T.StructType([
    T.StructField("partition_date", T.DateType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("raw_table", T.StringType()),
])

# Rows that one task writes for one landing date; larger dates are split.
ROWS_PER_FILE = 2_000_000


def raw_schema(feed: str) -> T.StructType:
    """A feed's columns plus ``ingested_at`` and the ``partition_date`` partition column."""
    fields = list(SCHEMAS[feed].fields) + [T.StructField("ingested_at", T.TimestampType()),
                                           T.StructField("partition_date", T.DateType())]
    return T.StructType(fields)


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing was ever written there."""
    return "PATH_NOT_FOUND" in str(error) or "Path does not exist" in str(error)


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.schema("x int").parquet(path)
    except AnalysisException as error:
        if is_missing(error):
            return False
        raise
    return True


def with_lineage(rows: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Add the run timestamp and the partition date; ``source_file`` is already on every landed row."""
    return rows.withColumns({"ingested_at": F.lit(run_ts).cast("timestamp"),
                             "partition_date": F.col("landing_date")})


class RawLayer:
    def __init__(self, spark: SparkSession, root: str, rows_per_file: int = ROWS_PER_FILE):
        self.spark = spark
        self.rows_per_file = rows_per_file
        self.root = root.rstrip("/")
        # One reader per table until it is written again: the reader keeps its
        # file listing, so repeated reads do not list every date folder again.
        self._frames: dict[str, DataFrame] = {}

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    @property
    def log_path(self) -> str:
        return f"{self.root}/_ingest_log"

    def _try_read(self, path: str, schema: T.StructType) -> DataFrame | None:
        """The Parquet table at ``path`` with ``schema``, or None when nothing was written there yet."""
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as exc:
            if is_missing(exc):
                return None
            raise

    def exists(self, table: str) -> bool:
        return table_exists(self.spark, self.path(table))

    def read(self, table: str) -> DataFrame:
        """The raw table, or an empty frame with its schema when nothing was loaded yet."""
        schema = raw_schema(RAW_FEEDS[table])
        if table in self._frames:
            return self._frames[table]
        df = self._try_read(self.path(table), schema)
        if df is None:
            return self.spark.createDataFrame([], schema)
        self._frames[table] = df
        return df

    def log(self) -> DataFrame:
        df = self._try_read(self.log_path, LOG_SCHEMA)
        return self.spark.createDataFrame([], LOG_SCHEMA) if df is None else df

    def loaded_dates(self, table: str) -> set:
        rows = self.log().where(F.col("raw_table") == table).select("partition_date").distinct().collect()
        return {r[0] for r in rows}

    def _record(self, table: str, written: DataFrame, run_ts: dt.datetime) -> None:
        entries = (written.groupBy("partition_date").agg(F.count(F.lit(1)).alias("row_count"))
                   .withColumn("ingested_at", F.lit(run_ts).cast("timestamp"))
                   .withColumn("raw_table", F.lit(table)))
        entries.write.partitionBy("raw_table").mode("append").parquet(self.log_path)

    def _clustered(self, rows: DataFrame, per_date: dict) -> DataFrame:
        """Rows hashed on the date into slices before writing, and large dates on a part of the date, too.

        ``per_date`` has the rows of each date. One with more than ``ROWS_PER_FILE`` is cut into
        as many parts as that takes, each written by a task of its own. The
        explicit slice count keeps adaptive execution from merging the slices into one writer task.
        """
        slices = int(self.spark.conf.get("spark.sql.shuffle.partitions", "200"))
        large = {d: -(-n // self.rows_per_file) for d, n in per_date.items() if n > self.rows_per_file}
        if not large:
            return rows.repartition(slices, "partition_date")
        parts = F.create_map(*[F.lit(x) for pair in large.items() for x in pair])
        part = F.pmod(F.xxhash64(*rows.columns), F.coalesce(F.try_element_at(parts, F.col("partition_date")), F.lit(1)))
        return rows.repartition(max(slices, sum(large.values())), "partition_date", part)

    @staticmethod
    def _per_date(feed: DataFrame) -> dict:
        return dict(feed.groupBy("landing_date").agg(F.count(F.lit(1))).collect())

    def _write_dates(self, table: str, rows: DataFrame, per_date: dict) -> None:
        self._frames.pop(table, None)
        (self._clustered(rows, per_date).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("partition_date")
         .parquet(self.path(table)))

    def ingest(self, table: str, feed: DataFrame, run_date: dt.date, run_ts: dt.datetime) -> list:
        """Append every landing date up to ``run_date`` that is not loaded yet; returns those dates.

        One aggregation gives the rows per landing date; that small list (one
        entry per day) decides the new dates and becomes their log entries.
        The rows themselves never leave the executors.
        """
        feed = feed.where(F.col("landing_date") <= F.lit(run_date))
        if loaded := self.loaded_dates(table):
            feed = feed.where(~F.col("landing_date").isin(loaded))
        per_date = self._per_date(feed)
        new = sorted(per_date)
        if not new:
            return []
        self._write_dates(table, with_lineage(feed, run_ts), per_date)
        entries = [(d, int(per_date[d]), run_ts, table) for d in new]
        (self.spark.createDataFrame(entries, LOG_SCHEMA).write.mode("append").partitionBy("raw_table")
         .parquet(self.log_path))
        return new

    def refresh(self, table: str, feed: DataFrame, run_ts: dt.datetime) -> None:
        """Replace one raw table with all its landed rows; other tables are not touched.

        An empty feed leaves an empty table rather than the stale one.
        """
        rows = with_lineage(feed, run_ts)
        self._frames.pop(table, None)
        (self._clustered(rows, self._per_date(feed)).write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("partition_date").parquet(self.path(table)))
        entries = (rows.groupBy("partition_date").agg(F.count(F.lit(1)).alias("row_count"))
                   .withColumn("ingested_at", F.lit(run_ts).cast("timestamp")))
        # Written to the table's own part of the log, so that an empty feed empties it as well.
        entries.write.mode("overwrite").parquet(f"{self.log_path}/raw_table={table}")

    def reload_range(self, table: str, feed: DataFrame, start: dt.date, end: dt.date, run_ts: dt.datetime) -> None:
        """Replace the partitions with dates in [start, end] by the feed rows of those dates.

        Partitions outside the range are left exactly as they were; running it
        twice gives the same table. A date that the feed no longer has is left without rows.
        """
        feed = feed.where(F.col("landing_date").between(F.lit(start), F.lit(end)))
        rows, per_date = with_lineage(feed, run_ts), self._per_date(feed)
        gone = {d for d in self.loaded_dates(table) if start <= d <= end} - set(per_date)
        if per_date:
            self._write_dates(table, rows, per_date)
        self._frames.pop(table, None)
        for date in sorted(gone):
            rows.limit(0).drop("partition_date").write.mode("overwrite").parquet(f"{self.path(table)}/partition_date={date}")
        self._record(table, rows, run_ts)

    def partition_counts(self, table: str) -> DataFrame:
        return (self.read(table).groupBy("partition_date")
                .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("source_file").alias("file_count"))
                .select(F.lit(table).alias("raw_table"), "partition_date", "row_count", "file_count"))

    def metadata(self, table: str) -> DataFrame:
        """Rows, files, first and last ingest time and missing audit values per partition."""
        missing = F.col("ingested_at").isNull() | F.col("source_file").isNull() | F.col("partition_date").isNull()
        return (self.read(table).groupBy("partition_date").agg(
            F.count(F.lit(1)).alias("row_count"), F.count_distinct("source_file").alias("file_count"),
            F.min("ingested_at").alias("first_ingested_at"), F.max("ingested_at").alias("last_ingested_at"),
            F.count_if(missing).alias("missing_audit"))
            .select(F.lit(table).alias("raw_table"), "*"))
