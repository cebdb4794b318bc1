"""Keep the newest prediction per (pkey, occupancy_date) as log rows stream in.

The state is a streaming aggregation keyed by (pkey, occupancy_date) that
keeps the row ranked first (latest run instant, then smaller pred_occupied,
then pred_fully_occupied, nulls last, then the run text).  Because that is a
minimum over a total order, arrival order and batching cannot change it, and
repeated rows change nothing.  Each micro-batch's updated keys are upserted
into the current table, which is partitioned by forecast month: only the
months a batch touches are rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bedcast.functions.dates import parse_local_time
from bedcast.operators.predictions import RANKED_COLUMNS
from bedcast.sources import sinks
from bedcast.sources.tables import FORECAST_SCORES

KEY = ["pkey", "occupancy_date"]
MONTH = "forecast_month"
CURRENT_SCHEMA = ("pkey string, occupancy_date date, pred_time string, pred_at timestamp, program_id long, "
                  "location_id long, pred_capacity_actual double, pred_occupied double, pred_fully_occupied string")
VALUE_COLUMNS = [c for c in RANKED_COLUMNS if c not in KEY + ["pred_rank"]]


def rank_key() -> F.Column:
    """Ordering whose minimum is the rank-1 row of a key and day."""
    at = F.col("pred_at")
    po = F.col("pred_occupied")
    pf = F.col("pred_fully_occupied")
    return F.struct(at.isNull(), -F.unix_micros(at), po.isNull(), po, pf.isNull(), pf,
                    F.col("pred_time"))


def newest_per_key(log: DataFrame, state_days: int | None = None) -> DataFrame:
    """Aggregation holding the rank-1 row of every (pkey, occupancy_date).

    Without ``state_days`` the state keeps every key ever seen, which is what
    makes the result independent of arrival order.  With it, a watermark on
    the forecast day lets Spark drop the state of days older than the newest
    day seen minus ``state_days``; rows arriving later than that for such
    days are ignored, which bounds the state on an unbounded log.
    """
    rows = log.withColumn("pred_at", parse_local_time("pred_time"))
    if state_days is not None:
        rows = (rows.withColumn("occupancy_date", F.col("occupancy_date").cast("timestamp"))
                .withWatermark("occupancy_date", f"{int(state_days)} days"))
    best = F.min_by(F.struct(*VALUE_COLUMNS), rank_key()).alias("_best")
    out = rows.groupBy(*KEY).agg(best).select(*KEY, "_best.*")
    if state_days is not None:
        out = out.withColumn("occupancy_date", F.to_date("occupancy_date"))
    return out


def upsert_current(batch: DataFrame, table: str) -> None:
    """Replace the rows of the batch's keys in the current table.

    The touched month partitions are read, merged with the batch and written
    back with dynamic partition overwrite; the merged frame is checkpointed
    first so the write never reads the partitions it replaces.
    """
    spark = batch.sparkSession
    updates = batch.withColumn(MONTH, F.date_format("occupancy_date", "yyyy-MM")).cache()
    current = sinks.read_parquet_table(spark, table)
    merged = updates
    if current is not None:
        months = updates.select(MONTH).distinct()
        touched = current.join(F.broadcast(months), MONTH, "left_semi")
        kept = touched.join(updates.select(*KEY), KEY, "left_anti")
        merged = kept.select(*updates.columns).unionByName(updates).checkpoint()
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(MONTH).parquet(table))
    updates.unpersist()


def current_prediction_stream(spark: SparkSession, source_dir: str, table: str,
                              checkpoint: str, available_now: bool = True,
                              max_files: int | None = None,
                              state_days: int | None = None) -> StreamingQuery:
    """Start the stream from log files in ``source_dir`` into the current table."""
    reader = spark.readStream.schema(FORECAST_SCORES)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    state = newest_per_key(reader.parquet(source_dir), state_days)
    writer = (state.writeStream.outputMode("update")
              .foreachBatch(lambda df, _bid: upsert_current(df, table))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The current table as ranked rows (all rank 1)."""
    # A table that no batch has filled yet has no file to take a schema from.
    return (spark.read.schema(CURRENT_SCHEMA).parquet(table)
            .withColumn("pred_rank", F.lit(1))
            .select(*RANKED_COLUMNS))
