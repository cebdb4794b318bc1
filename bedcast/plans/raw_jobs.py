"""Jobs over the raw layer and the snapshot: audits, loads status, sketches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedcast.functions.dates import format_local_time, parse_date
from bedcast.operators import analytics, ingest, quality
from bedcast.operators.panel import latest_measures
from bedcast.plans.common import ACTUALS_SINCE, save_table, source
from bedcast.sources import catalog as C
from bedcast.sources.snapshot import SNAPSHOT_DATE, column_name_map, snapshot_as_raw
from bedcast.sources.tables import RAW_COLUMNS


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count of every column of the raw layer (repeated rows included)."""
    return quality.null_profile(source(spark, data_dir, "occupancy_raw"))


def weekday_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekdays present among occupancy dates since the first logged prediction."""
    return quality.weekday_coverage(source(spark, data_dir, "occupancy_raw"), ACTUALS_SINCE)


def duplicate_load_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load batches that were appended more than once (exact repeated rows)."""
    return quality.duplicate_loads(source(spark, data_dir, "occupancy_raw"))


def restatement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Program-days stored in more than one version, with first and last counts."""
    return quality.restatements(source(spark, data_dir, "occupancy_raw"))


def late_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows first loaded in a later batch than their day's first batch."""
    return quality.late_rows(source(spark, data_dir, "occupancy_raw"))


def location_rename_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations that appear under more than one name."""
    return quality.location_renames(source(spark, data_dir, "occupancy_raw"))


def panel_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per program: active span and the days missing inside it."""
    return quality.panel_gaps(source(spark, data_dir, "occupancy_raw"))


def load_time_local_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw load's row count and time as local twelve-hour text."""
    raw = source(spark, data_dir, "occupancy_raw")
    return (raw.groupBy("extract_date").agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("local_text", format_local_time("extract_date")))


def approx_distinct_programs_by_org(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimates of distinct programs and locations per organisation and month."""
    return analytics.approx_distinct_by_org_month(source(spark, data_dir, "occupancy_raw"))


def parse_occupancy_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct snapshot date text, the date it parses to, and its rows."""
    snap = source(spark, data_dir, "occupancy_snapshot")
    return (snap.groupBy(F.col(SNAPSHOT_DATE).alias("date_text"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("date_text", parse_date("date_text").alias("occupancy_date"), "rows"))


def clean_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot's published column names and their snake_case forms."""
    return column_name_map(source(spark, data_dir, "occupancy_snapshot"))


def snapshot_rows(spark: SparkSession, data_dir: str,
                  now: dt.datetime | None = None) -> DataFrame:
    """The snapshot in the raw layer's shape (dates parsed, stamped ``now``)."""
    return snapshot_as_raw(source(spark, data_dir, "occupancy_snapshot"), now)


def union_yearly_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw layer stacked with the current snapshot by column name."""
    return ingest.union_years(source(spark, data_dir, "occupancy_raw"),
                              snapshot_rows(spark, data_dir)).select(*RAW_COLUMNS)


def ingest_freshness_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the snapshot holds days after the raw layer's high-water mark."""
    mark = ingest.high_water_mark(source(spark, data_dir, "occupancy_raw"))
    return ingest.freshness_status(snapshot_rows(spark, data_dir), mark)


def snapshot_vs_raw_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded program-days whose published counts have since changed."""
    snap = snapshot_rows(spark, data_dir)
    snap = (snap.select("program_id", "occupancy_date",
                        quality.raw_occupied(snap).alias("snapshot_occupied"),
                        quality.raw_capacity(snap).alias("snapshot_capacity"))
            .where(F.col("occupancy_date").isNotNull()).distinct())
    # Only program-days the snapshot holds are compared, so the raw layer is
    # cut to them (a semi join) before its latest versions are picked.  Both
    # sides grow with the days, so neither is ever broadcast.
    keys = snap.select("program_id", "occupancy_date").distinct().hint("merge")
    raw = source(spark, data_dir, "occupancy_raw").join(keys, ["program_id", "occupancy_date"],
                                                         "left_semi")
    stored = latest_measures(raw).select(
        "program_id", "occupancy_date", F.col("occupied").alias("raw_occupied"),
        F.col("capacity_actual").alias("raw_capacity"))
    joined = snap.join(stored.hint("merge"), ["program_id", "occupancy_date"], "inner")
    same = (F.col("raw_occupied").eqNullSafe(F.col("snapshot_occupied"))
            & F.col("raw_capacity").eqNullSafe(F.col("snapshot_capacity")))
    return joined.where(~same).select("program_id", "occupancy_date", "raw_occupied",
                                      "snapshot_occupied", "raw_capacity", "snapshot_capacity")


def latest_resource_per_package(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog package, the newest CSV or GeoJSON resource."""
    return C.latest_resource_per_package(source(spark, data_dir, "resource_catalog"))


def current_year_resource(spark: SparkSession, data_dir: str, year: int = 2023,
                          package: str | None = None) -> DataFrame:
    """The single resource of a package that the yearly snapshot load reads."""
    return C.current_year_resource(source(spark, data_dir, "resource_catalog"), package, year)


def occupancy_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose counts are missing or contradict each other; whole rows go to the
    ``occupancy_quarantine`` table for review."""
    kept = save_table(quality.row_faults(source(spark, data_dir, "occupancy_raw")), "occupancy_quarantine")
    return kept.select("_id", "occupancy_date", "extract_date", "program_id", "reasons")
