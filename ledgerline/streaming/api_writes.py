"""API requests applied to the stored tables as they arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerline.plans.api import apply_requests
from ledgerline.sources.tables import Tables


def start_writes_stream(spark: SparkSession, source: str, schema, tables: Tables, at: dt.datetime,
                        file_pattern: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Apply the request files of a folder, those that are new together in ``request_seq`` order.

    The stream's checkpoint lies with the tables. A restart goes on with the first batch that had not
    ended; what that had decided before the stop is kept.
    """
    reader = spark.readStream.schema(schema)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    writer = (reader.parquet(source).writeStream
              .foreachBatch(lambda batch, number: apply_requests(tables, batch, at, f"batch{number:09d}") and None)
              .option("checkpointLocation", f"{tables.root}/_requests_checkpoint"))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
