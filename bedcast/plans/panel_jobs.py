"""Jobs over the clean occupancy panel: the panel itself, its features and analytics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedcast.functions.bands import location_risk_band
from bedcast.functions.dates import calendar_columns
from bedcast.operators import analytics, panel as P, quality, temperature
from bedcast.operators.history import detail_versions
from bedcast.operators.predictions import cap_to_capacity
from bedcast.operators.report import location_stats
from bedcast.operators.weather import (DEFAULT_STATION, fill_from_other_stations, join_weather,
                                       weather_history_daily)
from bedcast.plans.common import (COHORT_SINCE, FEATURE_AS_OF, STUDY_END, STUDY_ORGS,
                                  STUDY_START, TRAIN_END, save_table, source)
from bedcast.sources import sinks


def build_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean program x day panel of the raw layer (not written)."""
    return P.occupancy_panel(source(spark, data_dir, "occupancy_raw"))


def occupancy_panel_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean panel (latest version per program-day, integer dimension
    ids, nine-part key, cohort flag) and write it as the ``panel`` table."""
    return save_table(build_panel(spark, data_dir), "panel")


def trailing_seven_day_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per panel row, 7-calendar-day means of capacity, occupied and rate."""
    return P.trailing_means(build_panel(spark, data_dir))


def features(spark: SparkSession, data_dir: str, as_of: dt.date = FEATURE_AS_OF,
             orgs=None) -> DataFrame:
    """Five-day scoring features, optionally for some organisations only."""
    panel = build_panel(spark, data_dir)
    if orgs is not None:
        panel = panel.where(F.col("organization_id").isin(list(orgs)))
    return P.forecast_features(panel, as_of)


def forecast_features_build(spark: SparkSession, data_dir: str,
                            as_of: dt.date = FEATURE_AS_OF) -> DataFrame:
    """Scoring features of the run on the feature as-of day, written as
    ``forecast_features``: 7-day means before the run day, one row per forecast day."""
    return save_table(features(spark, data_dir, as_of), "forecast_features")


def pkey_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows per key of the modelled organisations, flagged above five."""
    return P.key_counts(features(spark, data_dir, orgs=STUDY_ORGS))


def overfull_key_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows of the modelled organisations without keys that have more
    rows than forecast days (for example a location renamed in the window)."""
    kept = P.drop_overfull_keys(features(spark, data_dir, orgs=STUDY_ORGS))
    return kept.select("pkey", "occupancy_date", "location_name", "avg_capacity_actual_l7d",
                       "avg_occupied_l7d", "avg_occupancy_rate_l7d")


def baseline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-free outlook per location: 7-day mean occupied (rounded half to
    even) capped at the 7-day mean capacity, the mean rate and its colour."""
    feats = P.drop_overfull_keys(features(spark, data_dir))
    scored = cap_to_capacity(feats.withColumn("pred_occupied", F.bround("avg_occupied_l7d", 0))
                             .withColumn("pred_capacity_actual", F.col("avg_capacity_actual_l7d")))
    stats = location_stats(scored)
    return stats.withColumn("band", location_risk_band("mean_occupancy_rate")).select(
        "location_id", "count_of_programs", "mean_occupancy_rate", "band")


def cohort_filter(spark: SparkSession, data_dir: str, mode: str = "train") -> DataFrame:
    """Key columns of the modelled cohort (organisations 1, 15, 6; in training
    mode only programs flagged clean)."""
    kept = P.cohort_filter(build_panel(spark, data_dir), STUDY_ORGS, mode)
    return kept.select("program_id", "occupancy_date", "organization_id", "model_cohort_adj")


def program_history(spark: SparkSession, data_dir: str, program_id: int | None = None,
                    on: dt.date | None = None) -> DataFrame:
    """One program's clean daily history in date order (optionally one day).

    Without ``program_id`` the smallest program id of the panel is shown.
    """
    panel = build_panel(spark, data_dir)
    if program_id is None:
        chosen = panel.agg(F.min("program_id")).scalar()
        rows = panel.where(F.col("program_id") == chosen)
    else:
        rows = panel.where(F.col("program_id") == program_id)
    if on is not None:
        rows = rows.where(F.col("occupancy_date") == F.lit(on))
    return rows.select("program_id", "occupancy_date", "pkey", "location_name",
                       "capacity_actual", "occupied", "occupancy_rate").orderBy("occupancy_date")


def capacity_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a program's actual capacity changed from its previous day."""
    return quality.capacity_changes(build_panel(spark, data_dir))


def daily_system_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """System-wide daily totals per capacity type with the ratio of sums."""
    return analytics.daily_system_occupancy(build_panel(spark, data_dir))


def monthly_full_rate_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of program-days at full occupancy per month and sector."""
    return analytics.monthly_full_rate_by_sector(build_panel(spark, data_dir))


def occupancy_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rate and full share per weekday and sector."""
    return analytics.occupancy_by_weekday(build_panel(spark, data_dir))


def weather_daily(spark: SparkSession, data_dir: str, stn: str = DEFAULT_STATION[0],
                  wban: str = DEFAULT_STATION[1]) -> DataFrame:
    """Daily observed weather of one station."""
    return weather_history_daily(source(spark, data_dir, "weather_history"), stn, wban)


def full_rate_by_temperature_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full share and mean rate per 10-degree band of observed mean temperature."""
    return analytics.full_rate_by_temperature_band(build_panel(spark, data_dir),
                                                   weather_daily(spark, data_dir))


def full_day_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest run of consecutive full days per program."""
    return analytics.full_day_streaks(build_panel(spark, data_dir))


def approx_occupancy_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of the rate per sector and capacity type."""
    return analytics.rate_quantiles(build_panel(spark, data_dir))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen calendar predictors of every distinct occupancy date."""
    dates = source(spark, data_dir, "occupancy_raw").select("occupancy_date").distinct()
    cols = calendar_columns("occupancy_date")
    return dates.select("occupancy_date", *[v.alias(k) for k, v in cols.items()])


TRAINING_COLUMNS = ["occupancy_date", *P.KEY_IDS, "occupied", "capacity_actual",
                    "occupancy_rate", "temp_min", "temp_max", "temp_avg", "split"]


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled model table: clean cohort rows of the study window with the
    observed weather, the full label and the train/test split (not written)."""
    panel = P.cohort_filter(build_panel(spark, data_dir), STUDY_ORGS, "train")
    rows = P.date_window(panel, "occupancy_date", STUDY_START, STUDY_END)
    joined = join_weather(rows.withColumn("occupancy_rate", P.label_full()),
                          weather_daily(spark, data_dir))
    split = F.when(F.col("occupancy_date") <= F.lit(TRAIN_END), F.lit("train")).otherwise(
        F.lit("test"))
    return joined.withColumn("split", split).select(*TRAINING_COLUMNS)


def training_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model table and write it partitioned by split (train and test tables)."""
    return save_table(training_table(spark, data_dir), "training_table", partition_by=["split"])


def train_test_split_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date range and size of the training and hold-out sets."""
    return (training_table(spark, data_dir).groupBy("split")
            .agg(F.min("occupancy_date").alias("min_date"),
                 F.max("occupancy_date").alias("max_date"),
                 F.count(F.lit(1)).alias("rows")))


def zero_variance_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictors with a single value in the training split."""
    train = training_table(spark, data_dir).where(F.col("split") == "train")
    return quality.constant_columns(train, exclude=("occupancy_date", "occupied",
                                                    "capacity_actual", "occupancy_rate",
                                                    "split"))


def organizations_by_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organisations ranked by distinct locations since the cohort window start."""
    return quality.organizations_by_locations(source(spark, data_dir, "occupancy_raw"),
                                              COHORT_SINCE)


def lookback_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the mean of the last 1 to 28 days predicts occupancy up to four days ahead, over all history."""
    raw = source(spark, data_dir, "occupancy_raw").select(*P.MEASURE_SOURCES)
    # Partitioned by program, the latest versions and the running totals need no further shuffle.
    return analytics.lookback_errors(P.latest_measures(raw.repartition("program_id")))


def funded_capacity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funded, in-service and occupied capacity per month and organisation, with totals."""
    return analytics.funded_capacity(P.latest_versions(source(spark, data_dir, "occupancy_raw")))


def weather_history_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily observed weather without gaps: days the main station lacks come from another one."""
    return fill_from_other_stations(source(spark, data_dir, "weather_history"))


def program_details_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names, addresses and types of every program as dated versions, written as ``program_details``."""
    return save_table(detail_versions(build_panel(spark, data_dir)), "program_details")


def temperature_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much fuller programs of each sector get for every degree that a night is warmer."""
    return temperature.temperature_effect(build_panel(spark, data_dir), weather_daily(spark, data_dir))


def refresh_saved_means(spark: SparkSession, raw: DataFrame, panel_table: str, means_table: str,
                        root: str) -> DataFrame:
    """Bring the saved panel and its seven-day means up to the raw layer; the program-days whose means changed.

    Both catalog tables are made on the first run, which lists every program-day.  A merge may
    change a program's cohort flag, and with it all of its days, so both tables are written anew
    from one shuffle of the raw rows and switched when complete.  After a stop in between, the
    next run compares with the old means again and loses no change.
    """
    panel = P.occupancy_panel(raw)
    stored = sinks.replace_table(spark, panel, panel_table, f"{root}/{panel_table}")
    means = P.trailing_means(spark.read.schema(panel.schema).parquet(stored), keep=("program_id",))
    # Written once, then compared as stored; readers see the new means only after the changes are kept.
    version = sinks.write_version(means, f"{root}/{means_table}")
    after = spark.read.schema(means.schema).parquet(version)
    before = spark.table(means_table) if spark.catalog.tableExists(means_table) else after.limit(0)
    changed = sinks.replace_table(spark, P.changed_means(before, after), f"{means_table}_changes",
                                  f"{root}/{means_table}_changes")
    sinks.switch_table(spark, means_table, version, means.schema)
    return spark.read.parquet(changed)
