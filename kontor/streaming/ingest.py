"""Incremental ingestion of arriving extract files.

New Parquet files in a source folder are read as a stream, typed and
renamed like the batch ingestion, de-duplicated against everything seen
before and appended to the processed folder.

* Repeats across micro-batches are caught by ``dropDuplicates``, whose
  keys live in the checkpointed state store (use the RocksDB provider
  for large key sets: ``spark.sql.streaming.stateStore.providerClass``).
* The file sink commits each batch in its metadata log, and the source
  offsets and state are in the checkpoint, so a restart after a stop at
  any point resumes without losing or repeating rows.
* Readers of the sink folder see only committed files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from kontor.plans import processed as P
from kontor.schemas import ORDER_LINES, SHIPPING
from kontor.sources.raw import conform


def read_stream(spark: SparkSession, source: str, schema, max_files: int | None = None) -> DataFrame:
    """Parquet files arriving under ``source`` (a folder, a file or a glob), as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def order_lines_stream(raw: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Streamed raw lines -> processed lines, once per (order, line number)."""
    lines = conform(raw, ORDER_LINES).dropDuplicates(list(ORDER_LINES.key))
    return lines.select(*[lines[src].alias(dst) for src, dst in ORDER_LINES.renames.items()]) \
        .withColumn("ingestion_date", P.timestamp_literal(at))


def shipping_stream(raw: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Streamed raw shipments -> processed shipments, exact repeats once."""
    rows = conform(raw, SHIPPING).dropDuplicates()
    return P.shipping_rows_from_distinct(rows).withColumn("ingestion_date", P.timestamp_literal(at))


def start_ingest(df: DataFrame, target: str, checkpoint: str,
                 partition_by: list[str] | None = None,
                 available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Append the stream to the Parquet folder ``target`` with exactly-once commits."""
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", target).option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def ingest_order_lines_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                              at: dt.datetime | None = None, available_now: bool = True,
                              max_files: int | None = None) -> StreamingQuery:
    raw = read_stream(spark, source, ORDER_LINES.schema, max_files)
    return start_ingest(order_lines_stream(raw, at), target, checkpoint,
                        available_now=available_now)


def ingest_shipping_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                           at: dt.datetime | None = None, available_now: bool = True,
                           max_files: int | None = None) -> StreamingQuery:
    raw = read_stream(spark, source, SHIPPING.schema, max_files)
    return start_ingest(shipping_stream(raw, at), target, checkpoint,
                        partition_by=["sh_fiscal_year"], available_now=available_now)


def read_ingested(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """The committed rows of a sink folder; none before its first batch."""
    return spark.read.schema(schema).parquet(target).select(*schema.names)
