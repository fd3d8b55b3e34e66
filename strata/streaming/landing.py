"""Streaming ingest of landed order files into the raw orders table.

The file source tracks every file it has taken in its checkpoint, so a
restart resumes where the last committed batch ended and each file is
processed exactly once; unlike the date-based batch ingest, a new file for an
already loaded date is picked up. ``availableNow`` processes everything
present and stops, which suits a scheduled job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.feeds import ORDER_FEED


def stream_orders(spark: SparkSession, landing: str, raw: str, checkpoint: str,
                  max_files_per_trigger: int = 64) -> None:
    """Append every not yet processed landing file under ``landing`` to the raw table at ``raw``.

    Files are read with the feed schema; each row gets ``ingested_at`` and
    ``partition_date`` (its landing date) and the table is partitioned by it.
    """
    files = (spark.readStream.schema(ORDER_FEED).option("maxFilesPerTrigger", max_files_per_trigger)
             .option("recursiveFileLookup", "true").parquet(landing))
    rows = files.withColumns({"ingested_at": F.current_timestamp(), "partition_date": F.col("landing_date")})
    query = (rows.writeStream.format("parquet").option("path", raw).option("checkpointLocation", checkpoint)
             .partitionBy("partition_date").outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()


def partition_counts(spark: SparkSession, raw: str) -> DataFrame:
    """Rows per partition date of the streamed table (files committed by the stream only)."""
    return spark.read.parquet(raw).groupBy("partition_date").agg(F.count(F.lit(1)).alias("row_count"))
