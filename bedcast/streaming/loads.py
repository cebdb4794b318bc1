"""Streaming loads over arriving files: the occupancy snapshot and forecast replies.

Each micro-batch is written by ``foreachBatch`` as its own batch partition
(``<job>-<run>-<batch id>``) with dynamic partition overwrite.  After a stop,
the query restarts from its checkpoint and replays at most the last
uncommitted micro-batch under the same id, which replaces that partition, so
every input row lands exactly once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bedcast.sources import sinks
from bedcast.sources.snapshot import snapshot_as_raw
from bedcast.sources.tables import OCCUPANCY_SNAPSHOT, WEATHER_RESPONSE
from bedcast.sources.weather import classify_replies, daily_forecasts, quarantine


def _run(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def snapshot_stream(spark: SparkSession, source_dir: str, raw_table: str, checkpoint: str,
                    mark: dt.date | None, now: dt.datetime, run_id: str,
                    available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Stream snapshot files into the raw layer: days after ``mark``, stamped ``now``.

    The mark is fixed when the stream starts; rows with an unparseable date
    are never loaded.
    """
    reader = spark.readStream.schema(OCCUPANCY_SNAPSHOT)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    rows = snapshot_as_raw(reader.parquet(source_dir), now)
    d = F.col("occupancy_date")
    due = rows.where(d.isNotNull() & (F.lit(mark).isNull() | (d > F.lit(mark))))

    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.append_batch(batch, raw_table, f"{run_id}-{batch_id:06d}")

    return _run(due.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint),
                available_now)


def weather_stream(spark: SparkSession, source_dir: str, weather_table: str,
                   quarantine_table: str, checkpoint: str, run_id: str,
                   available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Stream stored forecast replies: daily rows appended, rejected replies quarantined."""
    reader = spark.readStream.schema(WEATHER_RESPONSE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    replies = reader.parquet(source_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        classified = classify_replies(batch).cache()
        part = f"{run_id}-{batch_id:06d}"
        sinks.append_batch(daily_forecasts(classified), weather_table, part)
        sinks.append_batch(quarantine(classified), quarantine_table, part)
        classified.unpersist()

    return _run(replies.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint),
                available_now)
