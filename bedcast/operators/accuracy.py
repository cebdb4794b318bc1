"""What past predictions say about the worth of the current ones."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def calibration(outcomes: DataFrame, prob: str = "Yes", label: str = "is_full") -> DataFrame:
    """How often programs were full at each level of the predicted probability.

    Isotonic regression joins neighbouring probabilities until the share of full rows
    rises with them: one row per level, with its range of probabilities.  Rows are
    counted per distinct probability first; Spark then joins neighbours within ranges,
    and only the levels that remain there meet in one place.
    """
    counts = (outcomes.where(F.col(prob).isNotNull()).groupBy(F.col(prob).alias("yes"))
              .agg(F.count("*").alias("rows"), F.count_if(label).alias("full_rows"))
              .withColumn("share", F.col("full_rows") / F.col("rows")))
    model = IsotonicRegression(featuresCol="yes", labelCol="share", weightCol="rows",
                               predictionCol="level").fit(counts)
    levels = (model.transform(counts).groupBy("level")
              .agg(F.min("yes").alias("yes_from"), F.max("yes").alias("yes_to"),
                   F.sum("rows").alias("rows"), F.sum("full_rows").alias("full_rows"))
              .withColumn("calibrated", F.col("full_rows") / F.col("rows")))
    # Levels of one share whose fitted values differ only by rounding are one level.
    return (levels.groupBy("calibrated")
            .agg(F.min("yes_from").alias("yes_from"), F.max("yes_to").alias("yes_to"),
                 F.sum("rows").alias("rows"), F.sum("full_rows").alias("full_rows"))
            .select("yes_from", "yes_to", "rows", "full_rows", "calibrated"))


def lead_days() -> F.Column:
    """Days from the local date of the run to the predicted day."""
    return F.datediff("occupancy_date", F.to_date(F.substring("pred_time", 1, 10)))


def prediction_ranges(current: DataFrame, past: DataFrame, tail: int = 10) -> DataFrame:
    """Each current prediction with a range that leaves out one ``tail``-th of past errors on either side.

    ``past`` holds earlier predictions with the ``actual_occupied`` count of their day.
    Only errors of the same program and lead time count.  With too few of them to leave
    one out, the range is null.  Equal errors are counted before they are put in order.
    """
    group = ["program_id", "lead_days"]
    errors = (past.withColumn("lead_days", lead_days())
              .withColumn("error", F.col("actual_occupied") - F.col("pred_occupied")).where("error is not null")
              .groupBy(*group, "error").agg(F.count("*").alias("times")))
    in_order = Window.partitionBy(*group).orderBy("error").rowsBetween(Window.unboundedPreceding, 0)
    left_out = F.floor((F.col("errors") + 1) / tail)
    bounds = (errors.withColumn("up_to", F.sum("times").over(in_order))
              .withColumn("errors", F.sum("times").over(Window.partitionBy(*group)))
              .groupBy(*group, "errors")
              .agg(F.min(F.when((left_out > 0) & (F.col("up_to") >= left_out), F.col("error"))).alias("least"),
                   F.min(F.when((left_out > 0) & (F.col("up_to") > F.col("errors") - left_out),
                                F.col("error"))).alias("most")))
    return current.withColumn("lead_days", lead_days()).join(bounds, group, "left").select(
        "pkey", "occupancy_date", "program_id", "lead_days", "pred_occupied",
        F.coalesce("errors", F.lit(0)).cast("long").alias("errors"),
        (F.col("pred_occupied") + F.col("least")).alias("low"),
        (F.col("pred_occupied") + F.col("most")).alias("high"))
