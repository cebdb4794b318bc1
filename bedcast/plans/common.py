"""Defaults shared by the jobs and small helpers to read inputs and write outputs."""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bedcast.session import ensure_checkpoint_dir, table_path
from bedcast.sources.tables import read_source

# Run dates of the daily jobs.
FEATURE_AS_OF = dt.date(2024, 2, 21)        # scoring run whose features are built
REPORT_AS_OF = dt.date(2024, 2, 25)         # first day shown by the report
REPORT_END = dt.date(2024, 2, 29)           # last day of the report's default range
WEATHER_AS_OF = dt.date(2024, 3, 1)         # first day of the newest forecast
ACTUALS_SINCE = dt.date(2023, 11, 1)        # first day with logged predictions
COHORT_SINCE = dt.date(2022, 10, 1)         # start of the cohort ranking window
STUDY_START = dt.date(2022, 10, 1)          # model table window, inclusive
STUDY_END = dt.date(2023, 9, 30)
TRAIN_END = dt.date(2023, 6, 30)            # last training day; later days are hold-out
LOAD_NOW = dt.datetime(2024, 3, 2, 6, 0, 0, tzinfo=dt.timezone.utc)  # load time stamp
FORECAST_HORIZON = 5                         # forecast days per run
STUDY_ORGS = (1, 15, 6)                      # organisations the models cover


def source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed table of ``data_dir`` with its declared schema."""
    return read_source(spark, data_dir, name)


def sources(spark: SparkSession, data_dir: str):
    """Reader bound to one data folder: ``read("occupancy_raw")``."""
    return partial(read_source, spark, data_dir)


def save_table(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite the named lake table with ``df`` and return it as stored."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    path = table_path(spark, name)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
