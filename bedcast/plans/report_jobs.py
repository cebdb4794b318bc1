"""Jobs over the prediction log: ranking, current rows, the report and accuracy."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedcast.operators import accuracy, columns, predictions as PR, quality, report as RP
from bedcast.plans.common import (ACTUALS_SINCE, REPORT_AS_OF, REPORT_END, save_table,
                                  source)
from bedcast.operators.panel import latest_measures
from bedcast.operators.referrals import referral_options
from bedcast.plans.panel_jobs import build_panel
from bedcast.session import ensure_checkpoint_dir, lake_dir
from bedcast.sources import sinks
from bedcast.sources.tables import FORECAST_SCORES


def log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The append-only prediction log."""
    return source(spark, data_dir, "forecast_scores")


def reconcile_with_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct logged prediction capped at capacity and checked against
    the classifier."""
    rows = PR.reconcile(PR.distinct_log(log(spark, data_dir)))
    return rows.select("pkey", "occupancy_date", "pred_time", "pred_capacity_actual",
                       "pred_occupied", "pred_fully_occupied", *PR.RECONCILED)


def model_agreement_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, how often the capped count and the classifier disagree."""
    return PR.agreement_by_run(PR.reconcile(PR.distinct_log(log(spark, data_dir))))


def prediction_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """De-duplicated log ranked newest run first per key and day; written as
    ``ranked_predictions``."""
    ranked = PR.rank_predictions(log(spark, data_dir)).select(*PR.RANKED_COLUMNS)
    return save_table(ranked, "ranked_predictions")


def current(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Newest reconciled prediction per key and day from ``as_of`` on, all columns."""
    return PR.current_predictions(log(spark, data_dir), as_of)


def current_predictions(spark: SparkSession, data_dir: str,
                        as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Newest prediction of every key on each day from ``as_of`` onward,
    reconciled with capacity."""
    return current(spark, data_dir, as_of).select(*PR.CURRENT_COLUMNS)


def horizon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast days per key in the current predictions."""
    return quality.horizon_coverage(current(spark, data_dir))


def location_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location: programs reporting and the mean adjusted predicted rate."""
    return RP.location_stats(current(spark, data_dir))


def geocode_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One coordinate pair per logged location (not written)."""
    return RP.geocode_lookup(RP.latest_addresses(log(spark, data_dir)),
                             source(spark, data_dir, "address_gazetteer"))


def geocode_lookup_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each location's newest full address to the gazetteer; written as
    ``geocode_lookup``."""
    return save_table(geocode_lookup(spark, data_dir), "geocode_lookup")


def report(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """The enriched report frame (all columns)."""
    return RP.build_report(current(spark, data_dir, as_of), geocode_lookup(spark, data_dir))


def report_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current predictions with id labels, row colour, location statistics and coordinates."""
    return report(spark, data_dir).select(*RP.REPORT_BUILD_COLUMNS)


def filtered_report(spark: SparkSession, data_dir: str, start: dt.date = REPORT_AS_OF,
                    end: dt.date = REPORT_END, locations=None, orgs=None,
                    programs=None) -> DataFrame:
    """The report restricted to a date range and id lists (None = all)."""
    return RP.filter_report(report(spark, data_dir, min(start, REPORT_AS_OF)), start, end,
                            locations, orgs, programs)


def report_table(spark: SparkSession, data_dir: str, start: dt.date = REPORT_AS_OF,
                 end: dt.date = REPORT_END, locations=None, orgs=None,
                 programs=None) -> DataFrame:
    """The thirteen-column prediction table shown to users, for the days and ids they chose."""
    return RP.report_table(filtered_report(spark, data_dir, start, end, locations, orgs, programs))


def capacity_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline totals and occupancy per capacity kind."""
    return RP.capacity_kpis(RP.report_rows(filtered_report(spark, data_dir)))


def report_csv_export(spark: SparkSession, data_dir: str,
                      as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Write the report table as ``prediction.<as_of>.csv`` and return its rows
    read back with their types."""
    ensure_checkpoint_dir(spark)
    table = report_table(spark, data_dir)
    folder = f"{lake_dir(spark)}/exports"
    path = sinks.write_single_csv(table, folder, f"prediction.{as_of.isoformat()}.csv")
    schema = ("occupancy_date date, location_id bigint, program_id bigint, shelter_id bigint, "
              "sector string, overnight_service_type string, capacity_type string, "
              "pred_capacity_actual double, pred_occupied double, pred_available double, "
              "pred_fully_occupied string, pred_occupancy_rate string, fmt string")
    return spark.read.schema(schema).option("header", True).csv(path)


def location_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """One map point per location with coordinates, colour and popup text."""
    return RP.map_points(report(spark, data_dir))


def report_filter_options(spark: SparkSession, data_dir: str, locations=None,
                          orgs=(1,)) -> DataFrame:
    """Cascading filter choices of the report."""
    return RP.filter_options(report(spark, data_dir), locations, orgs)


def observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest observed measures per program-day of the raw layer."""
    return latest_measures(source(spark, data_dir, "occupancy_raw"))


def observed_on_days_of(spark: SparkSession, data_dir: str, logged: DataFrame) -> DataFrame:
    """Latest observed measures from the first to the last forecast day of ``logged``.

    The raw layer reaches back years before the log; the two days enter as
    scalar subqueries, so older rows are dropped before the shuffle.
    """
    first, last = (logged.agg(f("occupancy_date")).scalar() for f in (F.min, F.max))
    return observed(spark, data_dir).where(F.col("occupancy_date").between(first, last))


def forecast_vs_actual(spark: SparkSession, data_dir: str,
                       since: dt.date = ACTUALS_SINCE) -> DataFrame:
    """Every ranked prediction since ``since`` beside the observed occupancy."""
    recent = log(spark, data_dir).where(F.col("occupancy_date") >= F.lit(since))
    return PR.predictions_vs_actuals(PR.rank_predictions(recent), observed(spark, data_dir),
                                     since)


def forecast_error_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model and baseline error against actuals by lead time."""
    logged = log(spark, data_dir)
    return PR.error_by_horizon(logged, observed_on_days_of(spark, data_dir, logged))


def full_threshold_max_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability cut-off for 'full' that maximises F1 against actuals."""
    logged = log(spark, data_dir)
    preds = PR.distinct_log(logged).select("program_id", "occupancy_date", "Yes")
    obs = PR.actuals(observed_on_days_of(spark, data_dir, logged))
    scored = (preds.join(obs, ["program_id", "occupancy_date"], "inner")
              .withColumn("is_full", F.coalesce(F.col("actual_rate") == 100.0, F.lit(False))))
    return PR.threshold_max_f1(scored)


def forecast_accuracy_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error and bias of the logged predictions per location and week, to show where models drift.

    Every run and lead time counts.  Predictions are taken as logged; rows
    without a prediction or an actual are left out.
    """
    preds = (PR.distinct_log(log(spark, data_dir)).where("pred_occupied is not null")
             .select("program_id", "occupancy_date", "location_id", "pred_occupied"))
    actual = (build_panel(spark, data_dir).where("occupied is not null")
              .select("program_id", "occupancy_date", "occupied"))
    error = F.col("pred_occupied") - F.col("occupied")
    return (preds.join(actual, ["program_id", "occupancy_date"])
            .groupBy("location_id", F.date_trunc("week", "occupancy_date").cast("date").alias("week"))
            .agg(F.count("*").alias("rows"), F.avg(F.abs(error)).alias("mae"), F.avg(error).alias("bias")))


def prediction_log_compaction(spark: SparkSession, log_path: str, output_root: str,
                              table: str = "prediction_log") -> DataFrame:
    """Rewrite a prediction log without repeated rows, each file holding days of one month.

    The compacted log becomes the new version of the catalog table ``table``
    in one switch after the write (see ``sinks.replace_table``).  Compacting
    a compacted log writes the same rows again.
    """
    ensure_checkpoint_dir(spark)
    logdf = spark.read.schema(FORECAST_SCORES).parquet(log_path)
    # Ranges of days and keys: a busy month is split, and a reader of some days skips the other files.
    ordered = (PR.distinct_log(logdf).repartitionByRange("occupancy_date", "pkey")
               .sortWithinPartitions("occupancy_date", "pkey"))
    version = sinks.replace_table(spark, ordered, table, output_root, F.date_format("occupancy_date", "yyyy-MM"))
    return spark.read.schema(ordered.schema).option("recursiveFileLookup", True).parquet(version)


def compact_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the landed prediction log of ``data_dir`` into the lake's
    ``prediction_log`` table."""
    from bedcast.session import table_path
    from bedcast.sources.tables import source_path
    return prediction_log_compaction(spark, source_path(data_dir, "forecast_scores"),
                                     table_path(spark, "prediction_log"))


def actuals_for_predicted(spark: SparkSession, data_dir: str,
                          since: dt.date = ACTUALS_SINCE) -> DataFrame:
    """Observed days since ``since`` of every program that was ever predicted."""
    return columns.actuals_for_predicted(build_panel(spark, data_dir), log(spark, data_dir), since)


def overflow_referral_options(spark: SparkSession, data_dir: str,
                              as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """For every program predicted full, the three nearest of its kind with space that day."""
    return referral_options(current(spark, data_dir, as_of), geocode_lookup(spark, data_dir))


def full_probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often programs were full at each level of the logged probability, over all runs."""
    logged = log(spark, data_dir)
    preds = PR.distinct_log(logged).select("program_id", "occupancy_date", "Yes")
    known = PR.actuals(observed_on_days_of(spark, data_dir, logged)).where("actual_rate is not null")
    # Both sides grow with the days; by the size of its packed files, the raw layer would seem small enough to broadcast.
    return accuracy.calibration(preds.join(known.hint("merge"), ["program_id", "occupancy_date"])
                                .withColumn("is_full", F.col("actual_rate") == 100))


def occupancy_prediction_ranges(spark: SparkSession, data_dir: str,
                                as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Current predictions with the range in which four of five actual counts should lie."""
    earlier = log(spark, data_dir).where(F.col("occupancy_date") < F.lit(as_of))
    known = PR.actuals(observed_on_days_of(spark, data_dir, earlier))
    past = (PR.distinct_log(earlier).select("program_id", "occupancy_date", "pred_time", "pred_occupied")
            .join(known, ["program_id", "occupancy_date"]))
    return accuracy.prediction_ranges(current(spark, data_dir, as_of), past)
