"""Prediction log: reconciliation with capacity, ranking of runs, current rows.

The log is append-only, so the same run can be stored twice.  Copies agree in
every column whenever they agree in (occupancy_date, pkey, pred_time), so the
log is de-duplicated on those three columns only; one shuffle on
(pkey, occupancy_date) then serves both the de-duplication and the ranking
window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bedcast.functions.bands import row_risk_band
from bedcast.functions.dates import format_local_time, parse_local_time
from bedcast.operators.panel import DIMENSIONS, KEY_IDS, attach_dimension_ids, entity_key
from bedcast.sources.tables import FORECAST_SCORES

LOG_KEY = ["occupancy_date", "pkey", "pred_time"]

RECONCILED = ["pred_occupancy_rate", "pred_occupied_adj", "pred_available",
              "pred_occupancy_rate_adj", "pred_fully_occupied_adj", "flag"]


def distinct_log(log: DataFrame) -> DataFrame:
    """Each stored prediction once, partitioned by (pkey, occupancy_date)."""
    return log.repartition("pkey", "occupancy_date").dropDuplicates(LOG_KEY)


def cap_to_capacity(df: DataFrame, predicted: str = "pred_occupied",
                    capacity: str = "pred_capacity_actual") -> DataFrame:
    """Cap the predicted count at capacity and derive availability and rates.

    Division by zero gives null; negative predictions are not floored.
    """
    p, c = F.col(predicted), F.col(capacity)
    adj = F.when(p > c, c).otherwise(p)
    return (df.withColumn("pred_occupancy_rate", F.try_divide(p, c))
            .withColumn("pred_occupied_adj", adj)
            .withColumn("pred_available", F.abs(c - F.col("pred_occupied_adj")))
            .withColumn("pred_occupancy_rate_adj",
                        F.try_divide(F.col("pred_occupied_adj"), c)))


def model_agreement(df: DataFrame, label: str = "pred_fully_occupied") -> DataFrame:
    """Full by capped count ('No' only when places are known to be free) and
    whether the classifier's label agrees with it."""
    avail = F.col("pred_available")
    full_adj = F.when(avail.isNotNull() & (avail != 0), F.lit("No")).otherwise(F.lit("Yes"))
    lab = F.col(label)
    return (df.withColumn("pred_fully_occupied_adj", full_adj)
            .withColumn("flag", F.when(lab.isNotNull() & (lab != F.col("pred_fully_occupied_adj")),
                                       F.lit("No Match")).otherwise(F.lit("Match"))))


def reconcile(df: DataFrame) -> DataFrame:
    """Cap to capacity, then compare with the classifier."""
    return model_agreement(cap_to_capacity(df))


def stamp_run(df: DataFrame, now) -> DataFrame:
    """Add ``pred_time``, the run's instant; format it for display with
    :func:`bedcast.functions.dates.format_local_time`."""
    return df.withColumn("pred_time", F.lit(now).cast("timestamp"))


def rank_predictions(log: DataFrame) -> DataFrame:
    """Distinct log rows with ``pred_at`` (instant of the local run time) and
    ``pred_rank`` (1 = newest run) within each (pkey, occupancy_date).

    Rows of one run time are ordered by pred_occupied, then
    pred_fully_occupied, nulls last, then the run text.
    """
    ranked = distinct_log(log).withColumn("pred_at", parse_local_time("pred_time"))
    w = Window.partitionBy("pkey", "occupancy_date").orderBy(
        F.col("pred_at").desc_nulls_last(), F.col("pred_occupied").asc_nulls_last(),
        F.col("pred_fully_occupied").asc_nulls_last(), F.col("pred_time"))
    return ranked.withColumn("pred_rank", F.row_number().over(w))


RANKED_COLUMNS = ["pkey", "occupancy_date", "pred_time", "pred_at", "program_id", "location_id",
                  "pred_capacity_actual", "pred_occupied", "pred_fully_occupied", "pred_rank"]

CURRENT_COLUMNS = [
    "occupancy_date", "pkey", "organization_id", "organization_name", "location_id",
    "location_name", "program_id", "program_name", "shelter_id", "sector",
    "overnight_service_type", "capacity_type", "pred_capacity_actual", "pred_occupied_adj",
    "pred_available", "pred_occupancy_rate_adj", "pred_fully_occupied_adj", "flag", "pred_time",
]


def current_predictions(log: DataFrame, as_of: dt.date) -> DataFrame:
    """Newest prediction of every key and day from ``as_of`` on, reconciled.

    The date filter is applied before ranking: ranks are per day, so it is
    pushed into the log scan without changing any rank.
    """
    recent = log.where(F.col("occupancy_date") >= F.lit(as_of))
    ranked = rank_predictions(recent).where(F.col("pred_rank") == 1)
    return reconcile(ranked)


def actuals(panel: DataFrame) -> DataFrame:
    """Observed occupancy by (program_id, occupancy_date), from the panel or from
    :func:`bedcast.operators.panel.latest_measures`."""
    return panel.select("program_id", "occupancy_date",
                        F.col("occupied").alias("actual_occupied"),
                        F.col("occupancy_rate").alias("actual_rate"))


def predictions_vs_actuals(ranked: DataFrame, panel: DataFrame, since: dt.date) -> DataFrame:
    """Every ranked prediction since ``since`` with the observed occupied count."""
    preds = ranked.where(F.col("occupancy_date") >= F.lit(since))
    obs = actuals(panel).where(F.col("occupancy_date") >= F.lit(since))
    return (preds.join(obs, ["program_id", "occupancy_date"], "left")
            .select("pkey", "occupancy_date", "pred_time", "pred_rank", "pred_occupied",
                    F.col("actual_occupied").alias("occupied")))


def error_by_horizon(log: DataFrame, panel: DataFrame) -> DataFrame:
    """MAE, RMSE and bias of the model and MAE of the 7-day-mean baseline by lead time."""
    preds = (distinct_log(log).where(F.col("pred_occupied").isNotNull())
             .withColumn("lead_days", F.datediff(
                 "occupancy_date", F.to_date(F.substring("pred_time", 1, 10))).cast("int")))
    joined = (preds.join(actuals(panel), ["program_id", "occupancy_date"], "inner")
              .where(F.col("actual_occupied").isNotNull()))
    err = F.col("pred_occupied") - F.col("actual_occupied")
    return (joined.groupBy("lead_days")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.avg(F.abs(err)).alias("mae"),
                 F.sqrt(F.avg(err * err)).alias("rmse"),
                 F.avg(err).alias("bias"),
                 F.avg(F.abs(F.col("occupied") - F.col("actual_occupied"))).alias("baseline_mae"))
            .orderBy("lead_days"))


def capacity_pressure(scored: DataFrame) -> DataFrame:
    """Predicted occupied places over capacity, summed per sector and forecast day.

    Predictions count up to capacity.  A row without a prediction or a capacity
    adds its program, and nothing to either sum.
    """
    both = F.col("pred_capacity_actual").isNotNull() & F.col("pred_occupied_adj").isNotNull()
    return (scored.groupBy("sector", "occupancy_date")
            .agg(F.count_distinct("program_id").alias("programs"),
                 F.sum(F.when(both, F.col("pred_capacity_actual"))).alias("capacity"),
                 F.sum(F.when(both, F.col("pred_occupied_adj"))).alias("predicted_occupied"))
            .withColumn("pressure", F.try_divide("predicted_occupied", "capacity")))


def agreement_by_run(reconciled: DataFrame) -> DataFrame:
    """Per run: rows, rows whose models disagree, and their share."""
    return (reconciled.groupBy("pred_time")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("flag") == "No Match").alias("no_match"))
            .select("pred_time", parse_local_time("pred_time").alias("run_at"), "rows",
                    "no_match", (F.col("no_match") / F.col("rows")).alias("share")))


def threshold_max_f1(scored: DataFrame, prob: str = "Yes", label: str = "is_full",
                     buckets: int = 1024) -> DataFrame:
    """The cut-off among the distinct probabilities that maximises F1.

    A row is called full when ``prob >= threshold``.  Counts per distinct
    probability are accumulated from the top down in two exact steps that stay
    distributed: a running sum inside each of ``buckets`` probability bands,
    plus the totals of all higher bands (a table of at most ``buckets`` + 1
    rows); overall totals are scalar subqueries.
    Ties in F1 go to the smallest threshold.
    """
    per_value = (scored.where(F.col(prob).isNotNull())
                 .groupBy(prob)
                 .agg(F.count_if(F.col(label)).alias("tp_at"),
                      F.count_if(~F.col(label)).alias("fp_at"))
                 .withColumn("_band", F.least(F.greatest(F.floor(F.col(prob) * buckets),
                                                         F.lit(0)), F.lit(buckets)).cast("int")))
    band_totals = per_value.groupBy("_band").agg(F.sum("tp_at").alias("_btp"),
                                                 F.sum("fp_at").alias("_bfp"))
    above = Window.orderBy(F.col("_band").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = band_totals.select(
        "_band", F.coalesce(F.sum("_btp").over(above), F.lit(0)).alias("_otp"),
        F.coalesce(F.sum("_bfp").over(above), F.lit(0)).alias("_ofp"))
    positives = per_value.agg(F.sum("tp_at")).scalar()
    all_rows = per_value.agg(F.sum(F.col("tp_at") + F.col("fp_at"))).scalar()
    in_band = Window.partitionBy("_band").orderBy(F.col(prob).desc()).rowsBetween(
        Window.unboundedPreceding, 0)
    cum = (per_value.join(F.broadcast(offsets), "_band")
           .withColumn("tp", F.sum("tp_at").over(in_band) + F.col("_otp"))
           .withColumn("fp", F.sum("fp_at").over(in_band) + F.col("_ofp"))
           .withColumn("_pos", positives).withColumn("_rows", all_rows))
    scoredf = (cum.withColumn("precision", F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")))
               .withColumn("recall", F.try_divide(F.col("tp"), F.col("_pos")))
               .withColumn("f1", F.try_divide(2 * F.col("tp"),
                                              2 * F.col("tp") + F.col("fp")
                                              + (F.col("_pos") - F.col("tp")))))
    best = scoredf.orderBy(F.col("f1").desc_nulls_last(), F.col(prob).asc()).limit(1)
    return best.select(F.col(prob).alias("threshold"), "precision", "recall", "f1",
                       F.col("_rows").alias("rows"))


def registered_ids(log: DataFrame, rows: DataFrame, dims=DIMENSIONS) -> DataFrame:
    """Lookup (dimension, value, id) that keeps the ids the log already uses for each text.

    A text takes the smallest id the log pairs it with; texts new to the log get
    the next unused ids of their dimension, in order.
    """
    used = log.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("dimension"), F.col(name).alias("value"), F.col(id_).cast("long").alias("id"))
        for name, id_ in dims]))).groupBy("dimension", "value").agg(F.min("id").alias("id"), F.max("id").alias("last"))
    known = used.where("value is not null and id is not null").select("dimension", "value", "id")
    last = used.groupBy("dimension").agg(F.max("last").alias("last"))
    texts = rows.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("dimension"), F.col(name).alias("value")) for name, _ in dims]))).distinct()
    new = (texts.where("value is not null").join(known, ["dimension", "value"], "left_anti").join(last, "dimension", "left")
           .withColumn("id", F.coalesce("last", F.lit(0))
                       + F.row_number().over(Window.partitionBy("dimension").orderBy("value"))))
    return known.unionByName(new.select("dimension", "value", "id"))


DETAILS = ["organization_name", "location_name", "program_name", "location_address", "location_postal_code",
           "location_city", "location_province", *(name for name, _ in DIMENSIONS)]


def missed_runs(log: DataFrame, hour: int = 12) -> DataFrame:
    """Days between the log's first and last run day without any run: ``run_date``, and ``run_at`` in UTC."""
    ran = log.select(F.to_date(F.substring("pred_time", 1, 10)).alias("run_date")).distinct()
    span = ran.agg(F.min("run_date").alias("first"), F.max("run_date").alias("last")).where("first is not null")
    at = F.timestamp_seconds(F.unix_date("run_date") * 86_400 + hour * 3_600)
    return (span.select(F.explode(F.sequence("first", "last")).alias("run_date"))
            .join(ran, "run_date", "left_anti").withColumn("run_at", at))


def log_rows(scored: DataFrame, panel: DataFrame, log: DataFrame, keys=("pkey",)) -> DataFrame:
    """A scored run with all columns of the prediction log.

    Names, addresses and types come from the latest panel row of the scored key;
    dimension ids, and with them ``pkey``, match the runs that ``log`` holds.
    Rows of several runs also need the run's column in ``keys``.
    """
    latest = (panel.groupBy(*keys).agg(F.max_by(F.struct(*DETAILS), "occupancy_date").alias("latest"))
              .select(*keys, "latest.*"))
    known = [c for c in scored.columns if c not in (*DETAILS, *(id_ for _, id_ in DIMENSIONS))]
    rows = (scored.select(*known).join(latest, list(keys))
            .withColumn("occupied", F.col("avg_occupied_l7d"))
            .withColumn("occupancy_rate", F.when(F.col("avg_occupancy_rate_l7d") == 100, "Yes").otherwise("No"))
            .withColumn("pred_time", format_local_time("pred_time")))
    return (attach_dimension_ids(rows, registered_ids(log, rows)).withColumn("pkey", entity_key(*KEY_IDS))
            .select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in FORECAST_SCORES.fields]))


NEWEST_COLUMNS = ["occupancy_date", "pkey", "program_id", "program_name", "organization_id", "organization_name",
                  "location_id", "location_name", "location_address", "location_city", "location_postal_code", "sector",
                  "capacity_type", "pred_capacity_actual", "pred_occupied", "pred_available", "pred_fully_occupied",
                  "pred_occupancy_rate", "fmt", "pred_time"]


def newest_run_report(log: DataFrame, since: dt.date) -> DataFrame:
    """The newest run's rows for every program and day from ``since`` on, with the adjusted values."""
    recent = log.where(F.col("occupancy_date") >= F.lit(since))
    newest = Window.partitionBy("program_id", "occupancy_date").orderBy(parse_local_time("pred_time").desc_nulls_last())
    rows = reconcile(recent.dropDuplicates(LOG_KEY).withColumn("run", F.rank().over(newest)).where("run = 1"))
    return (rows.withColumn("pred_occupied", F.col("pred_occupied_adj"))
            .withColumn("pred_fully_occupied", F.col("pred_fully_occupied_adj"))
            .withColumn("pred_occupancy_rate", F.col("pred_occupancy_rate_adj"))
            .withColumn("fmt", row_risk_band("pred_occupancy_rate")).select(*NEWEST_COLUMNS))
