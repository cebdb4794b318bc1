"""Dated versions of what is known about a program besides its counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROGRAM_DETAILS = ["organization_id", "organization_name", "shelter_id", "location_id", "location_name",
                   "location_address", "location_city", "location_province", "location_postal_code",
                   "program_name", "sector", "program_model", "overnight_service_type", "program_area",
                   "capacity_type"]


def detail_versions(panel: DataFrame) -> DataFrame:
    """One row per run of a program's days with the same details, valid until the next one begins.

    A missing detail is no change: it takes the program's last earlier known value, else
    its first known one.  A return to earlier details begins a new version.  All steps are
    partitioned by program, as the panel already is.
    """
    program = Window.partitionBy("program_id").orderBy("occupancy_date")
    so_far = program.rowsBetween(Window.unboundedPreceding, 0)
    ever = program.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    known = panel.select("program_id", "occupancy_date", F.struct(*[
        F.coalesce(F.last(c, True).over(so_far), F.first(c, True).over(ever)).alias(c)
        for c in PROGRAM_DETAILS]).alias("details"))
    starts = (~F.col("details").eqNullSafe(F.lag("details").over(program))).cast("int")
    versions = (known.withColumn("starts", starts).withColumn("version", F.sum("starts").over(so_far).cast("int"))
                .groupBy("program_id", "version")
                .agg(F.min("occupancy_date").alias("valid_from"), F.count("*").alias("days"),
                     F.first("details").alias("details")))
    following = F.lead("valid_from").over(Window.partitionBy("program_id").orderBy("version"))
    return versions.withColumn("valid_to", F.date_sub(following, 1)).select(
        "program_id", "version", "valid_from", "valid_to", "days", "details.*")
