"""The clean program x day occupancy panel and the features built on it.

Grain and keys
    One row per (program_id, occupancy_date).  ``pkey`` joins nine ids with
    '-': organisation, shelter, location, program and the integer ids of
    sector, program model, overnight service type, program area and capacity
    type.

Partitioning
    The raw rows are shuffled once, on ``program_id``.  That one exchange
    serves the latest-version pick (partitioned by program and day), the cohort
    flag (partitioned by program) and stays in place through the broadcast
    dimension join, so the panel costs a single shuffle of the raw layer.  A
    program has at most one row per day and load, so no program key can grow
    into a hot partition.
"""

from __future__ import annotations

import datetime as dt
import functools
import operator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bedcast.functions.text import trim_text
from bedcast.operators.joins import checked_broadcast

# Text dimensions that get integer ids, with the id column each one gets.
DIMENSIONS = [
    ("sector", "sector_id"),
    ("program_model", "program_model_id"),
    ("overnight_service_type", "overnight_service_type_id"),
    ("program_area", "program_area_id"),
    ("capacity_type", "capacity_type_id"),
]

# The nine ids of pkey, in key order.
KEY_IDS = ["organization_id", "shelter_id", "location_id", "program_id",
           "sector_id", "program_model_id", "overnight_service_type_id",
           "program_area_id", "capacity_type_id"]

BED_TYPE = "Bed Based Capacity"

PANEL_COLUMNS = [
    "occupancy_date", *KEY_IDS, "pkey",
    "organization_name", "location_name", "program_name",
    "location_address", "location_city", "location_province", "location_postal_code",
    "sector", "program_model", "overnight_service_type", "program_area", "capacity_type",
    "occupied", "capacity_actual", "occupancy_rate", "model_cohort_adj",
]

STUDY_ORGS = (1, 15, 6)


def latest_versions(raw: DataFrame, keys=("program_id", "occupancy_date")) -> DataFrame:
    """One row per key: the latest ``extract_date``, ties to the largest ``_id``."""
    w = Window.partitionBy(*keys).orderBy(F.col("extract_date").desc_nulls_last(),
                                          F.col("_id").desc_nulls_last())
    return (raw.withColumn("_version", F.row_number().over(w))
            .where(F.col("_version") == 1).drop("_version"))


def dimension_ids(df: DataFrame, dims=DIMENSIONS) -> DataFrame:
    """Lookup (dimension, value, id): dense ranks from 1 in code-point order.

    One scan unpivots the dimension columns into (dimension, value) pairs,
    de-duplicated map-side; ranks are computed over the distinct values only,
    partitioned by the dimension, so the window never sees more than a
    dimension's domain.
    """
    pairs = F.array(*[F.struct(F.lit(name).alias("dimension"), F.col(name).alias("value"))
                      for name, _ in dims])
    parts = (df.select(F.inline(pairs)).where(F.col("value").isNotNull()).distinct())
    w = Window.partitionBy("dimension").orderBy("value")
    return parts.withColumn("id", F.dense_rank().over(w).cast("long"))


def attach_dimension_ids(df: DataFrame, lookup: DataFrame, dims=DIMENSIONS) -> DataFrame:
    """Add each dimension's integer id from a (dimension, value, id) lookup."""
    lookup = checked_broadcast(lookup)
    for name, id_col in dims:
        one = (lookup.where(F.col("dimension") == name)
               .select(F.col("value").alias(name), F.col("id").alias(id_col)))
        df = df.join(one, name, "left")
    return df


def entity_key(*id_cols: str) -> F.Column:
    """Ids joined with '-' (a missing id is skipped, as concat_ws does)."""
    return F.concat_ws("-", *[F.col(c).cast("string") for c in id_cols])


def measures_by_capacity_type(df: DataFrame) -> DataFrame:
    """capacity_actual, occupied and occupancy_rate from the bed or room columns."""
    bed = F.col("capacity_type") == BED_TYPE
    return (df.withColumn("capacity_actual", F.when(bed, F.col("capacity_actual_bed"))
                          .otherwise(F.col("capacity_actual_room")))
            .withColumn("occupied", F.when(bed, F.col("occupied_beds"))
                        .otherwise(F.col("occupied_rooms")))
            .withColumn("occupancy_rate", F.when(bed, F.col("occupancy_rate_beds"))
                        .otherwise(F.col("occupancy_rate_rooms"))))


MEASURE_SOURCES = ["program_id", "occupancy_date", "extract_date", "_id", "capacity_type",
                   "capacity_actual_bed", "capacity_actual_room", "occupied_beds", "occupied_rooms",
                   "occupancy_rate_beds", "occupancy_rate_rooms"]


def latest_measures(raw: DataFrame) -> DataFrame:
    """Observed occupied, capacity and rate per (program_id, occupancy_date).

    The same values as the panel's, without dimension ids, key or cohort
    flag: the latest-version window is partitioned by program and day, so a
    filter on the day passes below it into the scan.
    """
    latest = latest_versions(raw.select(*MEASURE_SOURCES))
    return measures_by_capacity_type(latest).select(
        "program_id", "occupancy_date", "occupied", "capacity_actual", "occupancy_rate")


def with_keys(latest: DataFrame, lookup: DataFrame) -> DataFrame:
    """Latest versions with their measures, trimmed addresses, dimension ids and ``pkey``."""
    panel = (measures_by_capacity_type(latest)
             .withColumn("location_address", trim_text("location_address"))
             .withColumn("location_city", trim_text("location_city")))
    return attach_dimension_ids(panel, lookup).withColumn("pkey", entity_key(*KEY_IDS))


def known_at_runs(raw: DataFrame, runs: DataFrame, lookback: int = 7) -> DataFrame:
    """Each program-day of the ``lookback`` days before a run, in the latest version that the run knew.

    ``runs`` has one row per run: its day ``run_date`` and the instant ``run_at``.  Every raw
    row meets only the runs of the days after it, so one plan serves runs of any number, and
    rows loaded later, restatements among them, stay out.
    """
    days = F.sequence(F.date_add("occupancy_date", 1), F.date_add("occupancy_date", lookback))
    rows = (raw.withColumn("run_date", F.explode(days)).join(F.broadcast(runs), "run_date")
            .where(F.col("extract_date") < F.col("run_at")))
    return latest_versions(rows, ("run_date", "program_id", "occupancy_date"))


def occupancy_panel(raw: DataFrame) -> DataFrame:
    """Clean program x day panel from the raw layer (see module notes)."""
    lookup = dimension_ids(raw)
    latest = latest_versions(raw.repartition("program_id"))
    panel = with_keys(latest, lookup)
    per_program = Window.partitionBy("program_id")
    single = ((F.min("pkey").over(per_program) == F.max("pkey").over(per_program))
              & F.min("location_name").over(per_program).eqNullSafe(
                  F.max("location_name").over(per_program)))
    panel = panel.withColumn("model_cohort_adj", F.when(single, 1).otherwise(0).cast("int"))
    return panel.select(*PANEL_COLUMNS)


def cohort_filter(panel: DataFrame, orgs=STUDY_ORGS, mode: str = "train") -> DataFrame:
    """Rows of the modelled organisations; training also needs the clean flag."""
    if mode not in ("train", "score"):
        raise ValueError("mode must be 'train' or 'score'")
    kept = panel.where(F.col("organization_id").isin(list(orgs)))
    if mode == "train":
        kept = kept.where(F.col("model_cohort_adj") == 1)
    return kept


def label_full(rate: str = "occupancy_rate") -> F.Column:
    """'Yes' when the rate is exactly 100, 'No' for any other known rate, else null."""
    r = F.col(rate)
    return F.when(r == 100.0, F.lit("Yes")).when(r.isNotNull(), F.lit("No"))


def date_window(df: DataFrame, col: str, start=None, end=None) -> DataFrame:
    """Inclusive date range; either side may be open."""
    if start is not None:
        df = df.where(F.col(col) >= F.lit(start))
    if end is not None:
        df = df.where(F.col(col) <= F.lit(end))
    return df


MEANS = ["avg_capacity_actual_l7d", "avg_occupied_l7d", "avg_occupancy_rate_l7d"]


def trailing_means(panel: DataFrame, days: int = 7, key: str = "pkey",
                   date_col: str = "occupancy_date", keep: tuple[str, ...] = ()) -> DataFrame:
    """Per row, means over the same key's rows in the ``days`` days ending on its date.

    Missing days are absent (not zeros) and nulls are skipped.  The frame is a
    range over day numbers, so a gap shortens the window instead of reaching
    further back.  Columns named in ``keep`` stay.
    """
    w = (Window.partitionBy(key).orderBy(F.unix_date(F.col(date_col)))
         .rangeBetween(-(days - 1), 0))
    return panel.select(
        key, date_col, *keep,
        F.avg("capacity_actual").over(w).alias("avg_capacity_actual_l7d"),
        F.avg("occupied").over(w).alias("avg_occupied_l7d"),
        F.avg("occupancy_rate").over(w).alias("avg_occupancy_rate_l7d"))


def changed_means(before: DataFrame, after: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Program-days that ``after`` gained ('added') or gives other means ('changed'), with the new means."""
    key = ["program_id", "occupancy_date"]
    old = before.select(*key, F.struct(*MEANS).alias("old"))

    def differs(mean):
        new, earlier = F.col(mean), F.col(f"old.{mean}")
        return (new.isNull() != earlier.isNull()) | F.coalesce(F.abs(new - earlier) > tolerance, F.lit(False))

    change = F.when(F.col("old").isNull(), "added").when(
        functools.reduce(operator.or_, map(differs, MEANS)), "changed")
    return (after.join(old, key, "left").withColumn("change", change).where("change is not null")
            .select(*key, "change", *MEANS))


FEATURE_GROUP = ["pkey", "organization_name", "location_name", "program_name"]
FEATURE_COLUMNS = [
    "occupancy_date", "pkey", *KEY_IDS, "organization_name", "location_name", "program_name",
    "sector", "overnight_service_type", "capacity_type",
    "avg_capacity_actual_l7d", "avg_occupied_l7d", "avg_occupancy_rate_l7d",
]


def forecast_features(panel: DataFrame, as_of: dt.date, horizon: int = 5,
                      lookback: int = 7) -> DataFrame:
    """Each key's means over the ``lookback`` days before ``as_of``, one row per forecast day.

    Groups are (pkey, organisation, location and program name), so a renamed
    location gives two groups for one key.  The remaining descriptive columns
    come from the group's latest row.  Aggregation is partial on the map side;
    only one row per group is shuffled.
    """
    start = as_of - dt.timedelta(days=lookback)
    end = as_of - dt.timedelta(days=1)
    days = F.sequence(F.lit(as_of), F.lit(as_of + dt.timedelta(days=horizon - 1)))
    return _means_per_key(date_window(panel, "occupancy_date", start, end), days)


def features_of_runs(known: DataFrame, horizon: int = 5) -> DataFrame:
    """Scoring features of every ``run_date`` of ``known``, the rows that each run averages."""
    days = F.sequence(F.col("run_date"), F.date_add("run_date", horizon - 1))
    return _means_per_key(known, days, "run_date")


def _means_per_key(rows: DataFrame, days: F.Column, *run: str) -> DataFrame:
    carried = [c for c in KEY_IDS] + ["sector", "overnight_service_type", "capacity_type"]
    grouped = (rows.groupBy(*run, *FEATURE_GROUP)
               .agg(F.avg("capacity_actual").alias("avg_capacity_actual_l7d"),
                    F.avg("occupied").alias("avg_occupied_l7d"),
                    F.avg("occupancy_rate").alias("avg_occupancy_rate_l7d"),
                    F.max_by(F.struct(*carried), F.col("occupancy_date")).alias("_latest")))
    return (grouped.withColumn("occupancy_date", F.explode(days))
            .select(*run, "occupancy_date", "pkey", *[F.col(f"_latest.{c}").alias(c) for c in KEY_IDS],
                    *FEATURE_GROUP[1:], *[F.col(f"_latest.{c}").alias(c) for c in carried[9:]],
                    "avg_capacity_actual_l7d", "avg_occupied_l7d", "avg_occupancy_rate_l7d")
            .select(*run, *FEATURE_COLUMNS))


def key_counts(features: DataFrame, key: str = "pkey", max_rows: int = 5) -> DataFrame:
    """Rows per key with ``flag = 1`` above ``max_rows``, largest first."""
    return (features.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
            .withColumn("flag", (F.col("n") > max_rows).cast("int"))
            .orderBy(F.col("n").desc(), F.col(key)))


def drop_overfull_keys(features: DataFrame, key: str | list[str] = "pkey", max_rows: int = 5) -> DataFrame:
    """Distinct rows, then every row of a key with more than ``max_rows`` rows removed.

    A key is removed completely, never partly.
    """
    distinct = features.distinct()
    n = F.count(F.lit(1)).over(Window.partitionBy(key))
    return distinct.withColumn("_n", n).where(F.col("_n") <= max_rows).drop("_n")
