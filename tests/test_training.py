"""How the two model searches share their work."""

from __future__ import annotations

import datetime as dt
import threading

from bedcast.plans import model_jobs


def test_both_searches_use_one_model_table(spark, sf0001, monkeypatch):
    built, build = [], model_jobs.training_table
    monkeypatch.setattr(model_jobs, "_tables", {})
    monkeypatch.setattr(model_jobs, "training_table", lambda *inputs: built.append(inputs) or build(*inputs))
    train, test = model_jobs._splits(spark, sf0001)
    again, _ = model_jobs._splits(spark, sf0001)
    assert len(built) == 1
    assert train.count() == again.count() > 0 and test.count() > 0


def test_both_models_train_at_the_same_time(spark, sf0001, monkeypatch):
    together = threading.Barrier(2, timeout=60)

    def train(spark, data_dir, kind):
        together.wait()  # fails unless the other search has started too
        return kind

    monkeypatch.setattr(model_jobs, "_in_memory", {})
    monkeypatch.setattr(model_jobs, "train", train)
    monkeypatch.setattr(model_jobs.registry, "exists", lambda folder: False)
    monkeypatch.setattr(model_jobs.registry, "save", lambda *parts: None)
    assert model_jobs.both_trained(spark, sf0001) == {"full": "full", "occupied": "occupied"}


def test_tables_of_a_run_are_made_during_training_and_models_saved_during_scoring(spark, sf0001, monkeypatch):
    first, second, seen = threading.Barrier(3, timeout=60), threading.Barrier(3, timeout=60), []

    def train(spark, data_dir, kind):
        first.wait()
        return kind

    def prepare():
        first.wait()  # fails unless both searches are under way
        return ("features",)

    def append(models, feats):
        second.wait()  # fails unless both models are being saved
        seen.append((models, feats))

    monkeypatch.setattr(model_jobs, "_in_memory", {})
    monkeypatch.setattr(model_jobs, "train", train)
    monkeypatch.setattr(model_jobs.registry, "exists", lambda folder: False)
    monkeypatch.setattr(model_jobs.registry, "save", lambda *parts: second.wait())
    model_jobs.score_into_log(spark, sf0001, prepare, append)
    assert seen == [({"full": "full", "occupied": "occupied"}, "features")]


def test_months_are_retrained_at_the_same_time(spark, sf0001, monkeypatch):
    together, fit = threading.Barrier(2, timeout=60), model_jobs.RC.fit_recipe

    def fit_recipe(*inputs):
        together.wait()  # fails unless the other month is under way too
        return fit(*inputs)

    monkeypatch.setattr(model_jobs.RC, "fit_recipe", fit_recipe)
    found = model_jobs.walk_forward_retraining(spark, sf0001, dt.date(2022, 12, 1), 2)
    sizes = {r.month: r.trained_rows for r in found.select("month", "trained_rows").distinct().collect()}
    assert list(sorted(sizes)) == [dt.date(2022, 12, 1), dt.date(2023, 1, 1)]
    assert 0 < sizes[dt.date(2022, 12, 1)] < sizes[dt.date(2023, 1, 1)]
