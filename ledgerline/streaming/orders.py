"""Continuous cleansing of raw orders with a keyed upsert sink.

Each micro-batch is merged into the stored orders as a raw extract is. A version older than
the stored one can never win, whenever it arrives. A batch that is replayed after a restart
changes nothing, and the checkpoint makes the source go on after the last one that had ended.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerline.plans.runs import merge_orders
from ledgerline.session import DEFAULT_RUN_AT
from ledgerline.sources.tables import Tables


def start_orders_stream(spark: SparkSession, source: str, schema, customers: DataFrame, tables: Tables,
                        max_files_per_trigger: int | None = None, available_now: bool = True,
                        file_pattern: str | None = None, at: dt.datetime = DEFAULT_RUN_AT) -> StreamingQuery:
    """Read raw order files from the folder ``source`` (only names matching ``file_pattern``
    when given) as a stream and keep the stored orders current. The checkpoint lies with the tables."""
    reader = spark.readStream.schema(schema)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(source)
    writer = (stream.writeStream.foreachBatch(lambda batch, number: merge_orders(tables, batch, customers, at, f"batch{number:09d}"))
              .option("checkpointLocation", f"{tables.root}/_orders_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
