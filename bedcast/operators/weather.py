"""Daily weather: station history, newest forecast per day, gap filling, joins."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bedcast.functions.dates import utc_date

MISSING_TEMP = 9999.9
DEFAULT_STATION = ("716240", "99999")
DEFAULT_FEED = "LK-40352"
TEMPS = ["temp_min", "temp_max", "temp_avg"]


def weather_history_daily(history: DataFrame, stn: str = DEFAULT_STATION[0],
                          wban: str = DEFAULT_STATION[1]) -> DataFrame:
    """One row per day for one station; 9999.9 marks a missing min or max."""
    one = history.where((F.col("stn") == stn) & (F.col("wban") == wban))
    return station_days(one).select("date", *TEMPS)


def station_days(history: DataFrame) -> DataFrame:
    """One row per station and day with its temperatures; 9999.9 marks a missing one.

    A day with several different rows keeps the one with the largest
    count_temp, then the largest temp.
    """
    rows = (history.distinct()
            .withColumn("temp_min", F.when(F.col("min") != MISSING_TEMP, F.col("min")))
            .withColumn("temp_max", F.when(F.col("max") != MISSING_TEMP, F.col("max"))))
    w = Window.partitionBy("stn", "wban", "date").orderBy(
        F.col("count_temp").desc_nulls_last(), F.col("temp").desc_nulls_last(),
        F.col("temp_max").desc_nulls_last(), F.col("temp_min").desc_nulls_last())
    return (rows.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1)
            .select("stn", "wban", "date", "temp_min", "temp_max",
                    ((F.col("temp_min") + F.col("temp_max")) / 2).alias("temp_avg")))


def fill_from_other_stations(history: DataFrame, main: tuple[str, str] = DEFAULT_STATION) -> DataFrame:
    """One row for every calendar day of ``history``, from one station each.

    A day without both temperatures at the ``main`` station comes from the first
    other station, by its numbers, that has them; ``filled`` says so.  If none
    has, what the main station knows stays.
    """
    is_main = (F.col("stn") == main[0]) & (F.col("wban") == main[1])
    complete = F.col("temp_avg").isNotNull()
    rank = F.struct(~complete, ~is_main, "stn", "wban")
    chosen = (station_days(history).where(complete | is_main).groupBy("date")
              .agg(F.min_by(F.struct(*TEMPS, "stn", "wban"), rank).alias("day")).select("date", "day.*"))
    span = history.agg(F.min("date").alias("first"), F.max("date").alias("last")).where("first is not null")
    days = span.select(F.explode(F.sequence("first", "last")).alias("date"))
    return (days.join(chosen, "date", "left")
            .select("date", *TEMPS, F.coalesce("stn", F.lit(main[0])).alias("stn"),
                    F.coalesce("wban", F.lit(main[1])).alias("wban"))
            .withColumn("filled", ~is_main))


def latest_forecast_per_date(forecasts: DataFrame, as_of: dt.date,
                             feed_key: str | None = DEFAULT_FEED) -> DataFrame:
    """One forecast per date on or after ``as_of``: the newest fetch, ties to the largest id.

    With ``feed_key=None`` every feed is kept and the pick is per (feed, date),
    so many feeds or cities run in one job.
    """
    rows = forecasts.where(F.col("date") >= F.lit(as_of))
    keys = ["date"]
    if feed_key is None:
        keys = ["feed_key", "date"]
    else:
        rows = rows.where(F.col("feed_key") == feed_key)
    w = Window.partitionBy(*keys).orderBy(F.col("fetched_at").desc(),
                                          F.col("fetch_id").desc())
    return (rows.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1)
            .select(*keys, *TEMPS))


def fill_weather_gaps(latest: DataFrame, as_of: dt.date, horizon: int = 5,
                      fill: str = "all") -> DataFrame:
    """One row per forecast day ``as_of`` .. ``as_of + horizon - 1``.

    A day is a gap when it has no row or no temp_min.  'all' fills every gap
    with the mean of each temperature over ``latest``; 'last' fills only the
    latest gap.  ``filled`` says whether values were supplied.  The spine has
    ``horizon`` rows; the means are scalar subqueries.
    """
    if fill not in ("all", "last"):
        raise ValueError("fill must be 'all' or 'last'")
    spark = latest.sparkSession
    spine = spark.range(1).select(F.explode(F.sequence(
        F.lit(as_of), F.lit(as_of + dt.timedelta(days=horizon - 1)))).alias("date"))
    joined = (spine.join(latest, "date", "left")
              .withColumn("_gap", F.col("temp_min").isNull()))
    for c in TEMPS:
        joined = joined.withColumn(f"_mean_{c}", latest.agg(F.avg(c)).scalar())
    if fill == "all":
        target = F.col("_gap")
    else:
        last_gap = F.max(F.when(F.col("_gap"), F.col("date"))).over(Window.partitionBy())
        target = F.col("_gap") & (F.col("date") == last_gap)
    out = joined.withColumn("filled", target)
    for c in TEMPS:
        out = out.withColumn(c, F.when(F.col("filled"), F.col(f"_mean_{c}")).otherwise(F.col(c)))
    return out.select("date", *TEMPS, "filled")


def forecasts_known_at_runs(forecasts: DataFrame, runs: DataFrame, horizon: int = 5,
                            feed_key: str = DEFAULT_FEED) -> DataFrame:
    """The temperatures each run would have used: one row per ``run_date`` and forecast day.

    Of the replies fetched before a run's instant ``run_at`` the newest counts; gaps are
    filled with the means over the run's other days, as in ``fill_weather_gaps``.
    """
    rows = (forecasts.where((F.col("feed_key") == feed_key) & (utc_date("fetched_at") <= F.col("date"))).distinct()
            .withColumn("run_date", F.explode(F.sequence(utc_date("fetched_at"), F.col("date"))))
            .join(F.broadcast(runs), "run_date").where(F.col("fetched_at") < F.col("run_at")))
    newest = F.max_by(F.struct(*TEMPS), F.struct("fetched_at", "fetch_id"))
    latest = rows.groupBy("run_date", "date").agg(newest.alias("latest")).select("run_date", "date", "latest.*")
    means = latest.groupBy("run_date").agg(*[F.avg(c).alias(f"mean_{c}") for c in TEMPS])
    days = runs.select("run_date", F.explode(F.sequence("run_date", F.date_add("run_date", horizon - 1))).alias("date"))
    gap = F.col("temp_min").isNull()
    return (days.join(latest, ["run_date", "date"], "left").join(means, "run_date", "left")
            .select("run_date", "date", *[F.when(gap, F.col(f"mean_{c}")).otherwise(F.col(c)).alias(c) for c in TEMPS]))


def join_weather(features: DataFrame, weather: DataFrame, date_col: str = "occupancy_date",
                 weather_date: str = "date") -> DataFrame:
    """Left join daily weather on the feature date; the weather date is dropped.

    Daily weather has one row per calendar day, so it is broadcast.
    """
    w = weather.select(F.col(weather_date).alias("_wdate"), *TEMPS)
    return (features.join(F.broadcast(w), F.col(date_col) == F.col("_wdate"), "left")
            .drop("_wdate"))


def weather_spine(features: DataFrame, weather: DataFrame,
                  date_col: str = "occupancy_date") -> DataFrame:
    """The distinct feature dates, in order, with their weather; ``gap`` marks a
    date whose weather is missing (no row or no temp_min)."""
    dates = features.select(F.col(date_col).alias("date")).distinct()
    return (dates.join(weather.select("date", *TEMPS), "date", "left")
            .withColumn("gap", F.col("temp_min").isNull())
            .orderBy("date"))
