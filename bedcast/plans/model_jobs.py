"""Model jobs: training by model search, leaderboard, stacks, persistence, daily scoring."""

from __future__ import annotations

import datetime as dt
import functools
import os
import uuid
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedcast.models import importance, recipe as RC, registry, search as S
from bedcast.operators import panel as P
from bedcast.operators.columns import select_columns
from bedcast.operators.predictions import (capacity_pressure, log_rows, missed_runs, newest_run_report,
                                           reconcile, stamp_run)
from bedcast.operators.weather import forecasts_known_at_runs, join_weather
from bedcast.plans.common import FEATURE_AS_OF, LOAD_NOW, STUDY_ORGS, source
from bedcast.plans.panel_jobs import build_panel, training_table
from bedcast.plans.weather_jobs import parsed_forecasts, weather_gap_fill
from bedcast.session import ensure_checkpoint_dir, run_folder, side_by_side, table_path
from bedcast.sources import sinks
from bedcast.sources.tables import FORECAST_SCORES, source_path

KINDS = ("full", "occupied")
DEPLOYED_STACK = {"full": "stack_all", "occupied": "stack_best_of_family"}
# Only the time-capped search has a limit; the models that are used train until they are done.
PER_MODEL_LIMIT_S = 60.0


def labelled(train: DataFrame, kind: str) -> DataFrame:
    """Rows with a known target and a numeric ``label`` column."""
    if kind == "full":
        return (train.where(F.col("occupancy_rate").isNotNull())
                .withColumn("label", (F.col("occupancy_rate") == "Yes").cast("double")))
    return (train.where(F.col("occupied").isNotNull())
            .withColumn("label", F.col("occupied").cast("double")))


# Model tables built in this process, by application and inputs: both searches and the hold-out scores share one.
_tables: dict[tuple[str, str], DataFrame] = {}


def _splits(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    ensure_checkpoint_dir(spark)
    inputs = spark.sparkContext.applicationId, _identity(data_dir)
    if inputs not in _tables:
        _tables[inputs] = training_table(spark, data_dir).checkpoint()
    table = _tables[inputs]
    return table.where(F.col("split") == "train"), table.where(F.col("split") == "test")


def train(spark: SparkSession, data_dir: str, kind: str,
          limit_s: float | None = None,
          candidates: list[S.Candidate] | None = None) -> registry.TrainedModel:
    """Fit the recipe on train, search the candidates, deploy the stack."""
    train_rows, _ = _splits(spark, data_dir)
    rows = labelled(train_rows, kind)
    if rows.isEmpty():
        raise ValueError(f"no labelled training rows for '{kind}' in {data_dir}: the clean "
                         "cohort of the study window is empty")
    target = RC.TARGETS[kind]
    recipe, dropped = RC.fit_recipe(rows, target)
    encoded = RC.encode(recipe, rows, *S.ROW_KEY, "label")
    encoded = encoded.checkpoint()
    if candidates is None:
        candidates = (S.classifier_candidates() if kind == "full"
                      else S.regressor_candidates())
    result = S.run_search(encoded, kind, candidates, limit_s=limit_s)
    stack_name = DEPLOYED_STACK[kind]
    model = S.deployed_model(recipe, result, stack_name)
    fitted = result.stack[stack_name]
    stack = spark.createDataFrame(
        [(kind, m, float(w)) for m, w in zip(fitted["members"], fitted["weights"])],
        registry.STACK_SCHEMA)
    info = {"dropped": dropped, "threshold": result.threshold, "stack": stack_name,
            "intercept": fitted["intercept"], "stack_cv_metric": fitted["cv_metric"]}
    return registry.TrainedModel(kind, model, recipe, S.leaderboard_for(result), stack, info)


# Bumped whenever the recipe, the candidates or the stacks change, so saved
# models of an older definition are never picked up.
MODEL_DEFINITION = "search-v5"


def _identity(data_dir: str) -> str:
    return MODEL_DEFINITION + "-" + registry.data_identity(
        [source_path(data_dir, "occupancy_raw"), source_path(data_dir, "weather_history")])


# Models as they were trained in this process, by application and the folder they are saved in.
_in_memory: dict[tuple[str, str], registry.TrainedModel] = {}


def never_saved(spark: SparkSession, data_dir: str, kind: str) -> registry.TrainedModel:
    """The model as it came out of training, which no file has been between."""
    key = spark.sparkContext.applicationId, registry.model_dir(spark, _identity(data_dir), kind)
    if key not in _in_memory:
        _in_memory[key] = train(spark, data_dir, kind)
    return _in_memory[key]


def usable(spark: SparkSession, data_dir: str, kind: str) -> registry.TrainedModel:
    """The saved model trained on these inputs, or a newly trained one that :func:`keep` has yet to save."""
    folder = registry.model_dir(spark, _identity(data_dir), kind)
    return registry.load(spark, folder, kind) if registry.exists(folder) else never_saved(spark, data_dir, kind)


def keep(spark: SparkSession, data_dir: str, kind: str, model: registry.TrainedModel) -> None:
    """Save a model trained on these inputs unless that was done before."""
    folder = registry.model_dir(spark, _identity(data_dir), kind)
    if not registry.exists(folder):
        registry.save(spark, folder, model)


def trained(spark: SparkSession, data_dir: str, kind: str) -> registry.TrainedModel:
    """The saved model trained on these inputs; trains and saves it when missing."""
    model = usable(spark, data_dir, kind)
    keep(spark, data_dir, kind, model)
    return model


def of_both_kinds(spark: SparkSession, find: Callable[[str], registry.TrainedModel]) -> dict[str, registry.TrainedModel]:
    """What ``find`` returns for the classifier and the regressor, which are worked on side by side."""
    return dict(zip(KINDS, side_by_side(spark, [functools.partial(find, k) for k in KINDS])))


def both_trained(spark: SparkSession, data_dir: str, find: Callable[..., registry.TrainedModel] = trained
                 ) -> dict[str, registry.TrainedModel]:
    """Both models as ``find`` gives them; missing ones are trained from one model table."""
    identity = _identity(data_dir)
    if not all(registry.exists(registry.model_dir(spark, identity, k)) for k in KINDS):
        _splits(spark, data_dir)
    return of_both_kinds(spark, functools.partial(find, spark, data_dir))


def score_rows(model: PipelineModel, df: DataFrame, kind: str) -> DataFrame:
    """Apply a deployed model; adds p_yes/pred_label or pred_occupied (half to even)."""
    out = model.transform(RC.as_categories(df))
    if kind == "full":
        return out
    return out.withColumn("pred_occupied", F.bround("pred_raw", 0))


def _test_rows(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    _, test = _splits(spark, data_dir)
    return labelled(test, kind)


def full_classifier_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the will-it-be-full classifier by model search (stack of all
    candidates) and score the hold-out split."""
    m = trained(spark, data_dir, "full")
    scored = score_rows(m.model, _test_rows(spark, data_dir, "full"), "full")
    return scored.select(F.col("program_id").cast("long"), "occupancy_date",
                         F.col("occupancy_rate").alias("label"), "pred_label", "p_yes")


def occupied_regressor_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the how-many-occupied regressor by model search (stack of the best
    model of each family) and score the hold-out split."""
    m = trained(spark, data_dir, "occupied")
    scored = score_rows(m.model, _test_rows(spark, data_dir, "occupied"), "occupied")
    return scored.select(F.col("program_id").cast("long"), "occupancy_date",
                         F.col("occupied").cast("long"), "pred_occupied")


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates of both searches, stacks included, ranked by cross-validated score."""
    models = both_trained(spark, data_dir)
    return models["full"].leaderboard.unionByName(models["occupied"].leaderboard)


def stacked_ensemble(spark: SparkSession, data_dir: str, target: str = "full") -> DataFrame:
    """Weights of the deployed stack's meta-model, one row per base model."""
    return trained(spark, data_dir, target).stack


def model_save_load_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save both models with their recipe and leaderboard, reload them in a new
    session, and score the hold-out split with both versions."""
    ensure_checkpoint_dir(spark)
    folder = run_folder(spark, "model-roundtrip")
    other = spark.newSession()
    _, test = _splits(spark, data_dir)
    before = of_both_kinds(spark, functools.partial(never_saved, spark, data_dir))

    def saved_and_reloaded(kind):
        registry.save(spark, os.path.join(folder, kind), before[kind])
        return registry.load(other, os.path.join(folder, kind), kind)

    after = of_both_kinds(spark, saved_and_reloaded)
    base = test.select(*P.KEY_IDS, "occupancy_date", "temp_min", "temp_max", "temp_avg")
    keep = base.columns

    def scored(models, suffix, df):
        full = score_rows(models["full"].model, df, "full").select(
            *df.columns, F.col("p_yes").alias(f"p_yes_{suffix}"))
        occ = score_rows(models["occupied"].model, full, "occupied").select(
            *full.columns, F.col("pred_occupied").alias(f"pred_occupied_{suffix}"))
        return occ

    first = scored(before, "before", base)
    both = scored(after, "after", first.select(*keep, "p_yes_before", "pred_occupied_before"))
    return both.select(F.col("program_id").cast("long"), "occupancy_date", "p_yes_before",
                       "p_yes_after", "pred_occupied_before", "pred_occupied_after")


def scoring_features(spark: SparkSession, data_dir: str, as_of: dt.date = FEATURE_AS_OF,
                     fill: str = "all") -> DataFrame:
    """Cohort features of one run with forecast weather, named as in training.

    Repeated rows are removed and overfull keys dropped before scoring; the
    seven-day means stand in for capacity, occupied and rate.
    """
    panel = build_panel(spark, data_dir).where(F.col("organization_id").isin(list(STUDY_ORGS)))
    feats = P.drop_overfull_keys(P.forecast_features(panel, as_of))
    weather = weather_gap_fill(spark, data_dir, as_of, fill)
    return measures_from_means(join_weather(feats, weather))


def measures_from_means(feats: DataFrame) -> DataFrame:
    """Features with their seven-day means under the names the models were trained on."""
    return (feats.withColumn("capacity_actual", F.col("avg_capacity_actual_l7d"))
            .withColumn("occupied", F.col("avg_occupied_l7d"))
            .withColumn("occupancy_rate", F.col("avg_occupancy_rate_l7d")))


SCORED_COLUMNS = ["occupancy_date", "pkey", "program_id", "location_id", "pred_capacity_actual",
                  "pred_fully_occupied", "No", "Yes", "pred_occupied", "pred_occupancy_rate",
                  "pred_occupied_adj", "pred_available", "pred_occupancy_rate_adj",
                  "pred_fully_occupied_adj", "flag", "pred_time"]


def score_features(models: dict[str, registry.TrainedModel], feats: DataFrame) -> DataFrame:
    """Scoring features with the answers of both models beside them."""
    s1 = score_rows(models["full"].model, feats, "full").select(
        *feats.columns, F.col("pred_label").alias("pred_fully_occupied"),
        (1 - F.col("p_yes")).alias("No"), F.col("p_yes").alias("Yes"))
    s2 = score_rows(models["occupied"].model, s1, "occupied").select(*s1.columns, "pred_occupied")
    return (s2.withColumn("pred_capacity_actual", F.col("avg_capacity_actual_l7d"))
            .withColumns({c: F.col(c).cast("long") for c in P.KEY_IDS}))


def scored_run(spark: SparkSession, data_dir: str, now: dt.datetime = LOAD_NOW) -> DataFrame:
    """The next five days of every cohort key scored with both saved models and
    reconciled with capacity, beside all feature columns (not written)."""
    return stamp_run(reconcile(score_features(both_trained(spark, data_dir), scoring_features(spark, data_dir))), now)


def score_into_log(spark: SparkSession, data_dir: str, prepare: Callable[[], tuple[DataFrame, ...]],
                   append: Callable[..., None]) -> None:
    """Call ``append`` with both models and the tables that ``prepare`` returns.

    The tables are made while missing models are being trained, and new models are saved
    while the scored rows are being appended.
    """
    models, tables = side_by_side(spark, [functools.partial(both_trained, spark, data_dir, usable), prepare])
    side_by_side(spark, [functools.partial(append, models, *tables),
                         *[functools.partial(keep, spark, data_dir, *m) for m in models.items()]])


def missed_run_backfill(spark: SparkSession, data_dir: str, log_path: str) -> DataFrame:
    """Score every day on which no run took place, as it would have been scored then, into the
    prediction log at ``log_path``.

    Restatements, late rows and forecasts that came later don't count.  All missed days are
    scored in one plan and appended as one batch; logged runs stay as they are.
    """
    ensure_checkpoint_dir(spark)
    log = read_log(spark, log_path)
    batch = f"backfill-{uuid.uuid4().hex[:12]}"

    def prepare() -> tuple[DataFrame, ...]:
        # One row per day of the calendar.
        runs = missed_runs(log).checkpoint()
        raw = source(spark, data_dir, "occupancy_raw")
        known = P.with_keys(P.known_at_runs(raw.where(F.col("organization_id").isin(list(STUDY_ORGS))), runs),
                            P.dimension_ids(raw)).checkpoint()
        feats = P.drop_overfull_keys(P.features_of_runs(known), ["run_date", "pkey"])
        weather = forecasts_known_at_runs(parsed_forecasts(spark, data_dir), runs).withColumnRenamed("date", "occupancy_date")
        feats = measures_from_means(feats.join(F.broadcast(weather), ["run_date", "occupancy_date"], "left"))
        return runs, known, feats.checkpoint()

    def append(models, runs: DataFrame, known: DataFrame, feats: DataFrame) -> None:
        scored = score_features(models, feats).join(F.broadcast(runs), "run_date").withColumnRenamed("run_at", "pred_time")
        sinks.append_batch(log_rows(scored, known, log, ("run_date", "pkey")), log_path, batch)

    score_into_log(spark, data_dir, prepare, append)
    return (sinks.read_batch(spark, log_path, batch, FORECAST_SCORES)
            .select(F.to_date(F.substring("pred_time", 1, 10)).alias("run_date"), "pkey", "occupancy_date", "program_id",
                    "location_id", "pred_capacity_actual", "occupied", "pred_fully_occupied", "No", "Yes", "pred_occupied"))


def daily_forecast_scoring(spark: SparkSession, data_dir: str,
                           now: dt.datetime = LOAD_NOW) -> DataFrame:
    """Daily run: score the next five days and append them, with all log columns, to the
    ``prediction_log_runs`` table."""
    scored = scored_run(spark, data_dir, now).checkpoint()
    append_run(spark, data_dir, scored, source(spark, data_dir, "forecast_scores"),
               table_path(spark, "prediction_log_runs"), now)
    return scored.select(*SCORED_COLUMNS)


def append_run(spark: SparkSession, data_dir: str, scored: DataFrame, log: DataFrame, log_path: str,
               now: dt.datetime) -> None:
    """Append a scored run to the prediction log at ``log_path`` as one batch.

    Ids and keys match those of ``log``; running the same hour again replaces its batch.
    """
    panel = build_panel(spark, data_dir).where(F.col("organization_id").isin(list(STUDY_ORGS)))
    sinks.append_batch(log_rows(scored, panel, log), log_path, sinks.batch_id_for("scoring", now))


def scored_run_to_report(spark: SparkSession, data_dir: str, log_path: str, now: dt.datetime = LOAD_NOW,
                         since: dt.date = FEATURE_AS_OF) -> DataFrame:
    """Score the daily run into the prediction log at ``log_path``, then report the newest run of
    every program and day from that log."""
    ensure_checkpoint_dir(spark)

    def append(models, feats: DataFrame) -> None:
        scored = stamp_run(reconcile(score_features(models, feats)), now).checkpoint()
        append_run(spark, data_dir, scored, read_log(spark, log_path), log_path, now)

    score_into_log(spark, data_dir, lambda: (scoring_features(spark, data_dir).checkpoint(),), append)
    return newest_run_report(read_log(spark, log_path), since)


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The prediction log stored in batches at ``log_path``."""
    return spark.read.schema(FORECAST_SCORES).parquet(log_path)


def scoring_table_build(spark: SparkSession, data_dir: str, as_of: dt.date = FEATURE_AS_OF) -> DataFrame:
    """The rows that the daily run scores, with the columns that models use."""
    return scoring_table(scoring_features(spark, data_dir, as_of))


def scoring_table(features: DataFrame) -> DataFrame:
    """Day, ids, measures and temperatures of scoring features, chosen by the pattern of their names.

    A column added later passes if its name fits.  The mean rate becomes the label that
    training uses.
    """
    chosen = select_columns(features, names=["occupancy_date", "occupied", "capacity_actual", "occupancy_rate"],
                            matching="(?i)(_id$|^temp)")
    first = ["occupancy_date", *P.KEY_IDS, "occupied", "capacity_actual", "occupancy_rate"]
    return (chosen.withColumn("occupancy_rate", P.label_full())
            .select(*first, *[c for c in chosen.columns if c not in first]))


# Each month's fit keeps its encoded rows in memory or on disk until it ends.
MONTHS_AT_ONCE = 3


def walk_forward_retraining(spark: SparkSession, data_dir: str, first: dt.date = dt.date(2023, 1, 1),
                            months: int = 9) -> DataFrame:
    """Each month's days scored by a classifier that saw only earlier days.

    Recipe and model are fitted anew for every month on a growing window of the same
    table, so the scores show how the classifier would have held up over time.
    """
    ensure_checkpoint_dir(spark)
    rows = labelled(training_table(spark, data_dir), "full").checkpoint()

    def scored(month: dt.date) -> DataFrame:
        following = (month + dt.timedelta(days=31)).replace(day=1)
        known = rows.where(F.col("occupancy_date") < F.lit(month))
        ahead = rows.where((F.col("occupancy_date") >= F.lit(month)) & (F.col("occupancy_date") < F.lit(following)))
        recipe, _ = RC.fit_recipe(known, RC.TARGETS["full"])
        # Not cached: the fit keeps its own copy of the encoded rows.
        model = S.classifier_candidates()[1].estimator.fit(recipe.transform(RC.as_categories(known)).select("features", "label"))
        found = model.transform(recipe.transform(RC.as_categories(ahead)))
        return found.select(
            F.col("program_id").cast("long").alias("program_id"), "occupancy_date", F.lit(month).alias("month"),
            F.col("occupancy_rate").alias("label"), F.lit(known.count()).cast("long").alias("trained_rows"),
            vector_to_array("probability")[1].alias("p_yes"))

    starts = [dt.date(first.year + (first.month - 1 + n) // 12, (first.month - 1 + n) % 12 + 1, 1 if n else first.day)
              for n in range(months)]
    # The last months have the most rows, so they are started first.
    found = side_by_side(spark, [functools.partial(scored, month) for month in reversed(starts)], MONTHS_AT_ONCE)
    return functools.reduce(DataFrame.unionByName, reversed(found))


# What a wrong prediction costs: log loss of the classifier, squared error of the regressor.
LOSSES = {"full": "-ln(greatest(1e-15, if(label = 1, p_yes, 1 - p_yes)))", "occupied": "pow(pred_raw - label, 2)"}


def predictor_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much worse each trained model scores the hold-out days when one input is shuffled."""
    found = []
    for kind, trained_model in both_trained(spark, data_dir).items():
        ranked = importance.importance(_test_rows(spark, data_dir, kind),
                                       functools.partial(score_rows, trained_model.model, kind=kind), F.expr(LOSSES[kind]))
        found.append(ranked.select(F.lit(kind).alias("target"), "*"))
    return found[0].unionByName(found[1])


def capacity_pressure_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """How full each sector is going to be on every day of the scored run."""
    return capacity_pressure(scored_run(spark, data_dir))


def novel_level_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id values met at scoring that training never saw; they map to 'new'."""
    train_rows, _ = _splits(spark, data_dir)
    panel = build_panel(spark, data_dir).where(F.col("organization_id").isin(list(STUDY_ORGS)))
    return RC.novel_levels(train_rows, P.forecast_features(panel, FEATURE_AS_OF))


def time_capped_model_search(spark: SparkSession, data_dir: str,
                             limit_s: float = PER_MODEL_LIMIT_S) -> DataFrame:
    """Classifier search in which every fit is cancelled after ``limit_s`` seconds;
    reports each candidate's status, run time and cross-validated score."""
    train_rows, _ = _splits(spark, data_dir)
    rows = labelled(train_rows, "full")
    recipe, _ = RC.fit_recipe(rows, RC.TARGETS["full"])
    encoded = RC.encode(recipe, rows, *S.ROW_KEY, "label")
    result = S.run_search(encoded.checkpoint(), "full", S.classifier_candidates(),
                          limit_s=limit_s)
    return result.leaderboard.select("model_id", "family", "status", "seconds", "metric_name",
                                     "metric", F.col("rank").cast("int").alias("rank"),
                                     F.lit(float(limit_s)).alias("limit_seconds"))


def feature_recipe_refit_at_scoring(spark: SparkSession, data_dir: str,
                                    as_of: dt.date = FEATURE_AS_OF) -> DataFrame:
    """Compare the trained recipe with one refitted on the day's scoring rows.

    Per predictor: category levels and whether the zero-variance step drops
    it, in the recipe fitted on train and in the one refitted at scoring.
    Refitting changes both, which is why scoring reuses the trained recipe.
    """
    train_rows, _ = _splits(spark, data_dir)
    scoring = scoring_features(spark, data_dir, as_of)
    rows = []
    for name, frame in (("trained", labelled(train_rows, "full")), ("refit", scoring)):
        model, dropped = RC.fit_recipe(frame, RC.TARGETS["full"])
        levels = {}
        for stage in model.stages:
            if hasattr(stage, "labelsArray"):
                for col, labels in zip(stage.getInputCols(), stage.labelsArray):
                    levels[col] = len(labels)
        for col in P.KEY_IDS + RC.TEMPERATURES:
            rows.append((name, col, levels.get(col), col in dropped))
    spark_rows = spark.createDataFrame(
        rows, "recipe string, column_name string, levels int, dropped boolean")
    t = spark_rows.where(F.col("recipe") == "trained").select(
        "column_name", F.col("levels").alias("trained_levels"),
        F.col("dropped").alias("trained_dropped"))
    r = spark_rows.where(F.col("recipe") == "refit").select(
        "column_name", F.col("levels").alias("refit_levels"),
        F.col("dropped").alias("refit_dropped"))
    return t.join(r, "column_name")

