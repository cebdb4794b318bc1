"""Data-quality audits of the raw layer and the panel.

The raw layer promises that rows agreeing in (_id, extract_date,
occupancy_date) are exact copies, so "distinct rows" is counted on those
three columns instead of hashing every column.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bedcast.functions.dates import whole_days_between
from bedcast.operators.panel import BED_TYPE

#: Bed and room capacity as published; any other text is a fault.
CAPACITY_TYPES = (BED_TYPE, "Room Based Capacity")
#: Percentage points by which a published rate may differ from its counts.
RATE_TOLERANCE = 0.01
ROW_IDENTITY = ["_id", "extract_date", "occupancy_date"]


def null_profile(df: DataFrame) -> DataFrame:
    """Null count of every column in one pass (empty text and NaN are values)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count"))
                      for c in df.columns])
    return counts.select(F.inline(pairs))


def duplicate_loads(raw: DataFrame) -> DataFrame:
    """Load batches holding exact repeated rows: rows, extra rows and date span."""
    return (raw.groupBy("extract_date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("_id", "occupancy_date").alias("_distinct"),
                 F.min("occupancy_date").alias("first_date"),
                 F.max("occupancy_date").alias("last_date"))
            .withColumn("extra_rows", F.col("rows") - F.col("_distinct"))
            .where(F.col("extra_rows") > 0)
            .select("extract_date", "rows", "extra_rows", "first_date", "last_date"))


def raw_occupied(df: DataFrame) -> F.Column:
    """Occupied count from the bed or room column, by capacity type."""
    return F.when(F.col("capacity_type") == BED_TYPE, F.col("occupied_beds")).otherwise(
        F.col("occupied_rooms"))


def raw_capacity(df: DataFrame) -> F.Column:
    """Actual capacity from the bed or room column, by capacity type."""
    return F.when(F.col("capacity_type") == BED_TYPE, F.col("capacity_actual_bed")).otherwise(
        F.col("capacity_actual_room"))


def restatements(raw: DataFrame) -> DataFrame:
    """Program-days stored in more than one distinct version, first and last counts.

    Versions are ordered by extract_date, ties to the largest _id.
    """
    occ = raw_occupied(raw)
    first_key = F.struct(F.col("extract_date"), -F.col("_id"))
    last_key = F.struct(F.col("extract_date"), F.col("_id"))
    return (raw.withColumn("_occ", occ)
            .groupBy("program_id", "occupancy_date")
            .agg(F.count_distinct("_id", "extract_date").alias("versions"),
                 F.min("extract_date").alias("first_extract"),
                 F.max("extract_date").alias("last_extract"),
                 F.min_by("_occ", first_key).alias("first_occupied"),
                 F.max_by("_occ", last_key).alias("last_occupied"))
            .where(F.col("versions") > 1))


def late_rows(raw: DataFrame) -> DataFrame:
    """Rows first loaded in a later batch than the first load of their day.

    A day's first batch is a per-day aggregate (one row per calendar day,
    broadcast); a program-day's first load is a window over (program, day).
    No window or join key is the day alone, so a day holding many rows never
    becomes a single partition.
    """
    day_first = raw.groupBy("occupancy_date").agg(F.min("extract_date").alias("_day_first"))
    per_key = Window.partitionBy("program_id", "occupancy_date")
    late = (raw.select("program_id", "occupancy_date", "extract_date")
            .withColumn("_key_first", F.min("extract_date").over(per_key))
            .join(F.broadcast(day_first), "occupancy_date")
            .where((F.col("extract_date") == F.col("_key_first"))
                   & (F.col("extract_date") > F.col("_day_first"))))
    return (late.groupBy("occupancy_date")
            .agg(F.count(F.lit(1)).alias("late_rows"),
                 F.max(whole_days_between("_day_first", "extract_date")).alias("max_delay_days")))


def location_renames(raw: DataFrame) -> DataFrame:
    """Locations seen under more than one name, names in order of first use."""
    firsts = (raw.where(F.col("location_name").isNotNull())
              .groupBy("location_id", "location_name")
              .agg(F.min("occupancy_date").alias("first_date")))
    return (firsts.groupBy("location_id")
            .agg(F.sort_array(F.collect_list(F.struct("first_date", "location_name")))
                 .alias("_names"))
            .where(F.size("_names") > 1)
            .select("location_id",
                    F.transform("_names", lambda x: x["location_name"]).alias("names"),
                    F.transform("_names", lambda x: x["first_date"]).alias("first_dates")))


def panel_gaps(raw: DataFrame) -> DataFrame:
    """Per program: active span, reported days, missing days and the longest gap."""
    days = raw.select("program_id", "occupancy_date").distinct()
    w = Window.partitionBy("program_id").orderBy("occupancy_date")
    gaps = days.withColumn(
        "_gap", F.datediff("occupancy_date", F.lag("occupancy_date").over(w)) - 1)
    return (gaps.groupBy("program_id")
            .agg(F.min("occupancy_date").alias("first_date"),
                 F.max("occupancy_date").alias("last_date"),
                 F.count(F.lit(1)).alias("days"),
                 F.coalesce(F.max("_gap"), F.lit(0)).cast("int").alias("longest_gap"))
            .withColumn("missing_days", (F.datediff("last_date", "first_date") + 1
                                         - F.col("days")).cast("long"))
            .select("program_id", "first_date", "last_date", "days", "missing_days",
                    "longest_gap"))


def capacity_changes(panel: DataFrame) -> DataFrame:
    """Days whose capacity differs from the program's previous reported day."""
    w = Window.partitionBy("program_id").orderBy("occupancy_date")
    prev = F.lag("capacity_actual").over(w)
    return (panel.select("program_id", "occupancy_date", "capacity_actual",
                         prev.alias("previous_capacity"),
                         F.row_number().over(w).alias("_n"))
            .where((F.col("_n") > 1)
                   & ~F.col("previous_capacity").eqNullSafe(F.col("capacity_actual")))
            .select("program_id", "occupancy_date", "previous_capacity", "capacity_actual"))


def organizations_by_locations(raw: DataFrame, since: dt.date) -> DataFrame:
    """Distinct locations per organisation since ``since``, most first."""
    return (raw.where(F.col("occupancy_date") >= F.lit(since))
            .groupBy("organization_id", "organization_name")
            .agg(F.count_distinct("location_id").alias("n"))
            .orderBy(F.col("n").desc(), "organization_id", "organization_name"))


def weekday_coverage(raw: DataFrame, since: dt.date) -> DataFrame:
    """Weekday names present among dates since ``since`` and their distinct dates."""
    return (raw.where(F.col("occupancy_date") >= F.lit(since))
            .select("occupancy_date").distinct()
            .groupBy(F.date_format("occupancy_date", "E").alias("weekday"))
            .agg(F.count(F.lit(1)).alias("dates")))


def horizon_coverage(current: DataFrame) -> DataFrame:
    """Distinct forecast days per key and their span."""
    return current.groupBy("pkey").agg(F.count_distinct("occupancy_date").alias("days"),
                                       F.min("occupancy_date").alias("first_date"),
                                       F.max("occupancy_date").alias("last_date"))


def constant_columns(df: DataFrame, exclude=()) -> DataFrame:
    """Columns whose non-null values are all equal (or all null), with the value as text.

    One aggregation pass computes min and max of every candidate column.
    """
    cols = [c for c in df.columns if c not in set(exclude)]
    stats = df.agg(*[F.struct(F.min(c).cast("string").alias("lo"),
                              F.max(c).cast("string").alias("hi"),
                              F.count(c).alias("n")).alias(c) for c in cols])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("s"))
                      for c in cols])
    return (stats.select(F.inline(pairs))
            .where(F.col("s.lo").eqNullSafe(F.col("s.hi")))
            .select("column_name", F.col("s.lo").alias("value")))


def row_faults(raw: DataFrame) -> DataFrame:
    """Distinct raw rows with at least one fault, all columns and ``reasons``.

    The capacity type decides whether the bed or the room columns count; without a
    known type nothing else is checked.  Reasons come in alphabetical order.  Only
    faulty rows are shuffled to find repeated ones.
    """
    bed, room = (F.col("capacity_type") == F.lit(t) for t in CAPACITY_TYPES)
    capacity, occupied, rate = (F.when(bed, F.col(b)).when(room, F.col(r)) for b, r in (
        ("capacity_actual_bed", "capacity_actual_room"), ("occupied_beds", "occupied_rooms"),
        ("occupancy_rate_beds", "occupancy_rate_rooms")))
    known = F.coalesce(bed | room, F.lit(False))
    off = F.abs(rate - 100 * occupied / F.nullif(capacity, F.lit(0))) > RATE_TOLERANCE
    faults = [("capacity_type", ~known),
              ("missing_count", known & (capacity.isNull() | occupied.isNull())),
              ("over_capacity", occupied > capacity),
              ("rate_mismatch", (capacity > 0) & occupied.isNotNull() & (rate.isNull() | off))]
    reasons = F.array_compact(F.array(*[F.when(fault, F.lit(name)) for name, fault in faults]))
    return (raw.withColumn("reasons", reasons).where(F.size("reasons") > 0)
            .dropDuplicates(ROW_IDENTITY))
