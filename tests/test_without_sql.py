"""Checks for jobs whose output has no exact SQL statement: sketches, quantiles,
calendar parts over many years, and what the models guarantee."""

from __future__ import annotations

import datetime as dt
import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F
from bedcast.operators import analytics
from bedcast.plans import model_jobs, panel_jobs, raw_jobs

from compare import duck


def test_sketch_counts_within_error(spark, sf001):
    est = raw_jobs.approx_distinct_programs_by_org(spark, sf001).toPandas()
    con = duck(sf001)
    exact = con.execute(
        "SELECT organization_id, CAST(date_trunc('month', occupancy_date) AS DATE) AS month, "
        "count(DISTINCT program_id) AS p, count(DISTINCT location_id) AS l "
        "FROM occupancy_raw GROUP BY 1, 2").df()
    exact["month"] = pd.to_datetime(exact["month"]).dt.date
    merged = est.merge(exact, on=["organization_id", "month"], how="outer")
    assert len(merged) == len(est) == len(exact)
    for a, b in (("programs", "p"), ("locations", "l")):
        small = merged[b] <= 100
        assert (merged.loc[small, a] == merged.loc[small, b]).all()
        assert ((merged[a] - merged[b]).abs() <= 0.05 * merged[b]).all()


def test_sketch_is_exact_on_many_small_groups_and_close_on_a_large_one(spark):
    # Made-up ids: 300 groups of 1..100 values and one group of 200k values.
    small = spark.range(0, 300).select(
        F.col("id").alias("organization_id"),
        F.explode(F.sequence(F.lit(1), (F.col("id") % 100) + 1)).alias("program_id"))
    big = spark.range(0, 200_000).select(F.lit(-1).cast("long").alias("organization_id"),
                                         F.col("id").alias("program_id"))
    df = (small.unionByName(big).withColumn("location_id", F.col("program_id"))
          .withColumn("occupancy_date", F.lit(dt.date(2024, 1, 5))))
    out = {r["organization_id"]: r["programs"]
           for r in analytics.approx_distinct_by_org_month(df).collect()}
    assert all(out[g] == g % 100 + 1 for g in range(300))
    assert abs(out[-1] - 200_000) <= 0.05 * 200_000


def test_quantiles_are_observed_values_near_target_rank(spark, sf001):
    q = panel_jobs.approx_occupancy_rate_quantiles(spark, sf001).collect()
    panel = panel_jobs.build_panel(spark, sf001).where(F.col("occupancy_rate").isNotNull())
    data = panel.select("sector", "capacity_type", "occupancy_rate").toPandas()
    for row in q:
        rates = data[(data.sector == row["sector"])
                     & (data.capacity_type == row["capacity_type"])].occupancy_rate
        assert len(rates) == row["rows"]
        for target, value in ((0.5, row["p50"]), (0.9, row["p90"])):
            assert value in set(rates)
            below = (rates < value).sum()
            at_or_below = (rates <= value).sum()
            goal = target * len(rates)
            slack = 0.01 * len(rates)
            assert below - slack <= goal <= at_or_below + slack


def _calendar_brute(d: dt.date) -> dict:
    wday = (d.isoweekday() % 7) + 1
    yday = d.timetuple().tm_yday
    week = (yday - 1) // 7 + 1
    q_start = dt.date(d.year, 3 * ((d.month - 1) // 3) + 1, 1)
    first_wday = (dt.date(d.year, d.month, 1).isoweekday() % 7) + 1
    parts = {"year": d.year, "half": 1 if d.month <= 6 else 2, "quarter": (d.month - 1) // 3 + 1,
             "month": d.month, "day": d.day, "wday": wday, "mday": d.day,
             "qday": (d - q_start).days + 1, "yday": yday,
             "mweek": (d.day + first_wday - 2) // 7 + 1, "week": week, "week2": week % 2,
             "week3": week % 3, "week4": week % 4, "mday7": d.day // 7 + 1}
    return {f"d_{k}": v for k, v in parts.items()}


@pytest.fixture(scope="module")
def small_models(spark, sf0001):
    return {k: model_jobs.trained(spark, sf0001, k) for k in model_jobs.KINDS}


def test_models_beat_constant_predictors(spark, sf001):
    clf = model_jobs.full_classifier_training(spark, sf001).toPandas()
    train = panel_jobs.training_table(spark, sf001).where("split = 'train'").toPandas()
    y = (clf.label == "Yes").astype(float)
    share = (train.occupancy_rate.dropna() == "Yes").mean()
    eps = 1e-15
    p = clf.p_yes.clip(eps, 1 - eps)
    logloss = -(y * p.map(math.log) + (1 - y) * (1 - p).map(math.log)).mean()
    base = -(y * math.log(share) + (1 - y) * math.log(1 - share)).mean()
    assert logloss < base
    pos, neg = clf.p_yes[y == 1], clf.p_yes[y == 0]
    auc = ((pos.values[:, None] > neg.values[None, :]).mean()
           + 0.5 * (pos.values[:, None] == neg.values[None, :]).mean())
    assert auc >= 0.70
    reg = model_jobs.occupied_regressor_training(spark, sf001).toPandas()
    rmse = math.sqrt(((reg.pred_occupied - reg.occupied) ** 2).mean())
    base_rmse = math.sqrt(((train.occupied.dropna().mean() - reg.occupied) ** 2).mean())
    assert rmse < base_rmse
    assert (reg.pred_occupied == reg.pred_occupied.round()).all()


def test_leaderboard_and_stacks(spark, sf001):
    board = model_jobs.model_leaderboard(spark, sf001).toPandas()
    for target, higher_better in (("full", True), ("occupied", False)):
        b = board[board.target == target].sort_values("rank")
        assert list(b["rank"]) == list(range(1, len(b) + 1))
        ordered = b.metric.tolist()
        assert ordered == sorted(ordered, reverse=higher_better)
        singles = b[b.family != "stackedensemble"].metric
        best = singles.max() if higher_better else singles.min()
        for stack in b[b.family == "stackedensemble"].metric:
            if higher_better:
                assert stack >= best * 0.99
            else:
                assert stack <= best * 1.01
    for target in model_jobs.KINDS:
        weights = model_jobs.stacked_ensemble(spark, sf001, target).collect()
        assert weights and all(r["weight"] >= 0 for r in weights)


def test_other_target_is_never_a_predictor(small_models):
    for kind, model in small_models.items():
        for stage in model.recipe.stages:
            cols = stage.getInputCols() if stage.hasParam("inputCols") and stage.isSet(
                "inputCols") else []
            assert not {"occupied", "capacity_actual", "occupancy_rate",
                        "occupancy_date"} & set(cols)


def test_save_load_scores_identically(spark, sf0001):
    out = model_jobs.model_save_load_roundtrip(spark, sf0001).toPandas()
    assert len(out) > 0
    assert (out.p_yes_before == out.p_yes_after).all()
    assert (out.pred_occupied_before == out.pred_occupied_after).all()
