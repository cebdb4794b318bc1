"""Nearest programs with space for those that are full, by a join over map cells.

The map is divided into squares of several sizes.  For every full program the
finest size is picked at which its square and the eight around it hold enough
options; the nearest ones then lie within the squares around it that are a few
sizes larger.  So only programs of one neighbourhood are ever compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_KM = 6371.0
#: A square of size n spans 360 / 2 ** n degrees; size 0 is the whole world.
SIZES = (0, 4, 6, 8, 10, 12, 14, 16)
SAME_KIND = ["occupancy_date", "sector", "capacity_type"]


def distance_km(lat_a: Column, long_a: Column, lat_b: Column, long_b: Column) -> Column:
    """Great-circle distance between two points in degrees."""
    lat_a, lat_b = F.radians(lat_a), F.radians(lat_b)
    half = (F.pow(F.sin((lat_b - lat_a) / 2), 2)
            + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin(F.radians(long_b - long_a) / 2), 2))
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _cell(size: Column, step_lat: int = 0, step_long: int = 0) -> Column:
    """The square of a size that holds ``lat`` and ``long``, or one beside it; squares meet again at 180 degrees."""
    across = F.pow(F.lit(2.0), size)
    row = F.floor((F.col("lat") + 90) / 360 * across) + step_lat
    column = F.pmod(F.floor((F.col("long") + 180) / 360 * across) + step_long, across)
    return F.struct(size.cast("int").alias("size"), F.when(size == 0, 0).otherwise(row).cast("long").alias("row"),
                    column.cast("long").alias("column"))


def _around(size: Column) -> Column:
    return F.array_distinct(F.array(*[_cell(size, a, b) for a in (-1, 0, 1) for b in (-1, 0, 1)]))


def referral_options(current: DataFrame, coordinates: DataFrame, options: int = 3) -> DataFrame:
    """The nearest ``options`` programs with predicted space for each one predicted full that day.

    An option has the same sector and capacity type and another location; ties go
    to the smaller ``option_pkey``.  Rows without coordinates take no part.
    """
    rows = current.join(coordinates.where("lat is not null and long is not null"), "location_id")
    full = rows.where("pred_available = 0").select("pkey", "program_id", "location_id", *SAME_KIND, "lat", "long")
    # Programs of one location are equally far, so no more of them than options can ever be chosen.
    per_location = Window.partitionBy(*SAME_KIND, "location_id").orderBy("pkey")
    free = (rows.where("pred_available >= 1").withColumn("place", F.row_number().over(per_location))
            .where(F.col("place") <= options)
            .select(*SAME_KIND, "lat", "long", F.col("pkey").alias("option_pkey"),
                    F.col("program_id").alias("option_program_id"), F.col("location_id").alias("option_location_id"),
                    F.col("pred_available").alias("option_available")))
    sizes = F.explode(F.array(*map(F.lit, SIZES)))
    counts = (free.withColumn("size", sizes).groupBy(*SAME_KIND, _cell(F.col("size")).alias("cell"))
              .agg(F.count("*").alias("n")))
    # A full program's own location may hold options that don't count, but no more than ``options``.
    enough = (full.withColumn("size", sizes).withColumn("cell", F.explode(_around(F.col("size"))))
              .join(counts, [*SAME_KIND, "cell"]).groupBy("pkey", "occupancy_date", "size").agg(F.sum("n").alias("n"))
              .where(F.col("n") >= 2 * options).groupBy("pkey", "occupancy_date").agg(F.max("size").alias("finest")))
    # Options within the nine squares are at most 2.9 sides away.  Squares four times as wide reach that far, also
    # east and west once they are widened by the narrowing of the meridians.
    narrowing = F.ceil(-F.log2(F.greatest(F.cos(F.radians("lat")), F.lit(1e-9))))
    wider = F.coalesce(F.col("finest"), F.lit(0)) - 2 - narrowing
    search = F.array_max(F.filter(F.array(*map(F.lit, SIZES)), lambda s: (s <= F.col("wider")) | (s == 0)))
    asked = (full.join(enough, ["pkey", "occupancy_date"], "left").withColumn("wider", wider)
             .withColumn("search", search).withColumn("cell", F.explode(_around(F.col("search")))))
    offered = free.withColumn("size", sizes).withColumn("cell", _cell(F.col("size"))).alias("option")
    pairs = (asked.alias("full").join(offered, [*SAME_KIND, "cell"])
             .where("full.location_id <> option_location_id")
             .withColumn("distance_km", distance_km(*(F.col(c) for c in ("full.lat", "full.long", "option.lat", "option.long")))))
    nearest = Window.partitionBy("pkey", "occupancy_date").orderBy("distance_km", "option_pkey")
    return (pairs.withColumn("option_rank", F.row_number().over(nearest)).where(F.col("option_rank") <= options)
            .select("pkey", "occupancy_date", "option_rank", "program_id", "location_id", "option_pkey",
                    "option_program_id", "option_location_id", "option_available", "distance_km"))
