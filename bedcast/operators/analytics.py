"""Panel analytics: system totals, full-occupancy shares, streaks, sketches.

All of them are grouped aggregates with map-side partial aggregation; the
only windows are partitioned by program.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bedcast.operators.panel import BED_TYPE

FULL = 100.0


def _is_full() -> F.Column:
    return F.col("occupancy_rate") == F.lit(FULL)


def daily_system_occupancy(panel: DataFrame) -> DataFrame:
    """Per day and capacity type: programs, capacity, occupied, ratio of sums, full programs."""
    return (panel.groupBy("occupancy_date", "capacity_type")
            .agg(F.count(F.lit(1)).alias("programs"),
                 F.sum("capacity_actual").alias("capacity"),
                 F.sum("occupied").alias("occupied"),
                 F.count_if(_is_full()).alias("full_programs"))
            .withColumn("rate", F.try_divide(F.col("occupied").cast("double"),
                                             F.col("capacity").cast("double")))
            .select("occupancy_date", "capacity_type", "programs", "capacity", "occupied",
                    "rate", "full_programs"))


def full_share_by(panel: DataFrame, *keys, rows_name: str = "days") -> DataFrame:
    """Rows with a known rate, full rows and full share per group."""
    return (panel.groupBy(*keys)
            .agg(F.count("occupancy_rate").alias(rows_name),
                 F.count_if(_is_full()).alias("full_days"),
                 F.avg("occupancy_rate").alias("mean_rate"))
            .withColumn("full_share", F.try_divide(F.col("full_days").cast("double"),
                                                   F.col(rows_name).cast("double"))))


def monthly_full_rate_by_sector(panel: DataFrame) -> DataFrame:
    """Share of program-days at full occupancy per month and sector."""
    keyed = panel.withColumn("month", F.trunc("occupancy_date", "month"))
    return full_share_by(keyed, "month", "sector").select(
        "month", "sector", "days", "full_days", "full_share")


def occupancy_by_weekday(panel: DataFrame) -> DataFrame:
    """Mean rate and full share per weekday (1 = Sunday) and sector."""
    keyed = panel.withColumn("weekday", F.dayofweek("occupancy_date"))
    return full_share_by(keyed, "weekday", "sector", rows_name="rows").select(
        "weekday", "sector", "rows", "mean_rate", "full_share")


def full_rate_by_temperature_band(panel: DataFrame, weather_daily: DataFrame,
                                  band: int = 10) -> DataFrame:
    """Full share and mean rate per observed-temperature band and capacity type.

    The daily weather has one row per calendar day, so it is broadcast.
    """
    weather = (weather_daily.where(F.col("temp_avg").isNotNull())
               .select(F.col("date").alias("occupancy_date"),
                       (F.floor(F.col("temp_avg") / band) * band).cast("int").alias("band_low")))
    joined = panel.join(F.broadcast(weather), "occupancy_date", "inner")
    return full_share_by(joined, "band_low", "capacity_type").select(
        "band_low", "capacity_type", "days", "full_share", "mean_rate")


def full_day_streaks(panel: DataFrame) -> DataFrame:
    """Longest run of consecutive full days per program, its start and the run count.

    Consecutive days share ``day number - row number``; one shuffle on
    program_id serves the window and both aggregations.
    """
    full = panel.where(_is_full()).select("program_id", "occupancy_date")
    w = Window.partitionBy("program_id").orderBy("occupancy_date")
    islands = full.withColumn("_island", F.unix_date("occupancy_date") - F.row_number().over(w))
    streaks = (islands.groupBy("program_id", "_island")
               .agg(F.count(F.lit(1)).alias("_len"), F.min("occupancy_date").alias("_start")))
    best = F.struct(F.col("_len"), -F.unix_date("_start"))
    return (streaks.groupBy("program_id")
            .agg(F.max("_len").cast("int").alias("longest"),
                 F.max_by("_start", best).alias("streak_start"),
                 F.count(F.lit(1)).alias("streaks")))


def approx_distinct_by_org_month(raw: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct programs and locations per organisation and month from HLL sketches.

    Sketches are built map-side and merged after the shuffle, so memory per
    group is bounded (about 2**lg_k bytes) whatever the group's size; small
    counts are exact because the sketch keeps individual hashes until it fills.
    Relative standard error is about 1.04 / sqrt(2**lg_k).
    """
    keyed = raw.withColumn("month", F.trunc("occupancy_date", "month"))
    return (keyed.groupBy("organization_id", "month")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("program_id", lg_k)).alias("programs"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("location_id", lg_k)).alias("locations")))


def rate_quantiles(panel: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of the rate per sector and capacity type.

    Greenwald-Khanna summaries are merged across partitions; the returned
    values are observed rates whose rank is within 1/accuracy of the target.
    """
    rated = panel.where(F.col("occupancy_rate").isNotNull())
    return (rated.groupBy("sector", "capacity_type")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.percentile_approx("occupancy_rate", [0.5, 0.9], accuracy).alias("_q"))
            .select("sector", "capacity_type", "rows", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90")))


def funded_capacity(latest: DataFrame) -> DataFrame:
    """Monthly funded, in-service and occupied capacity per organisation and over all of them.

    ``latest`` is the newest version of each program-day.  Grouping sets give the
    organisations' rows and the totals (organization_id null) in one aggregation.
    """
    bed = F.coalesce(F.col("capacity_type") == BED_TYPE, F.lit(False))
    rows = latest.select(
        F.trunc("occupancy_date", "month").alias("month"), "organization_id",
        F.when(bed, "Bed").otherwise("Room").alias("capacity_kind"),
        *[F.when(bed, F.col(b)).otherwise(F.col(r)).alias(name) for name, b, r in (
            ("funded", "capacity_funding_bed", "capacity_funding_room"),
            ("in_service", "capacity_actual_bed", "capacity_actual_room"),
            ("occupied", "occupied_beds", "occupied_rooms"))])
    keys = ["month", "capacity_kind", "organization_id"]
    return (rows.groupingSets([keys, keys[:2]], *keys)
            .agg(*[F.sum(c).alias(c) for c in ("funded", "in_service", "occupied")])
            .withColumn("in_service_share", F.try_divide("in_service", "funded"))
            .withColumn("used_share", F.try_divide("occupied", "funded")))


def lookback_errors(measures: DataFrame, lookbacks=(1, 3, 7, 14, 28), leads=range(5)) -> DataFrame:
    """Error of the mean of recent days as a forecast, for each look-back and lead time.

    The run takes place ``lead`` days before the day it forecasts and knows only
    earlier days.  Running totals per program up to some days ago are shared by all
    ranges: the sum over a range is the difference of two of them, so one window
    over one shuffle answers them all.  A day counts for a lead only if the
    shortest look-back, and with it every other, has a value.
    """
    def up_to(days_ago: int, what: F.Column) -> F.Column:
        w = (Window.partitionBy("program_id").orderBy(F.unix_date("occupancy_date"))
             .rangeBetween(Window.unboundedPreceding, -days_ago))
        return F.coalesce(what.over(w), F.lit(0))

    ends = sorted({lead + 1 + back for lead in leads for back in (0, *lookbacks)})
    totals = measures.select("occupied", *[up_to(e, F.sum("occupied")).alias(f"sum_{e}") for e in ends],
                             *[up_to(e, F.count("occupied")).alias(f"n_{e}") for e in ends])

    def in_range(what: str, lead: int, back: int) -> F.Column:
        return F.col(f"{what}_{lead + 1}") - F.col(f"{what}_{lead + 1 + back}")

    forecasts = F.array(*[
        F.struct(F.lit(back).alias("lookback_days"), F.lit(lead).alias("lead_days"),
                 F.when(in_range("n", lead, min(lookbacks)) > 0,
                        in_range("sum", lead, back) / F.nullif(in_range("n", lead, back), F.lit(0))).alias("forecast"))
        for lead in leads for back in lookbacks])
    error = F.col("forecast") - F.col("occupied")
    return (totals.where("occupied is not null").select("occupied", F.inline(forecasts))
            .where("forecast is not null").groupBy("lookback_days", "lead_days")
            .agg(F.count("*").alias("rows"), F.avg(F.abs(error)).alias("mae"), F.avg(error).alias("bias")))
