"""Loads keep every row and every run; replaced tables stay readable."""

from __future__ import annotations

import datetime as dt
import itertools
import threading
import uuid

import pytest
from pyspark.sql import functions as F
from bedcast.plans import report_jobs
from bedcast.plans.common import LOAD_NOW, source
from bedcast.sources import files
from bedcast.sources.tables import source_path


def folder(tmp_path) -> str:
    return f"{tmp_path}/{uuid.uuid4().hex}"


def test_compacted_log_keeps_months_apart(spark, sf0001, tmp_path):
    name, root = f"t_{uuid.uuid4().hex[:8]}", folder(tmp_path)
    for _ in range(2):
        got = report_jobs.prediction_log_compaction(spark, source_path(sf0001, "forecast_scores"), root, name)
    months = got.select(F.input_file_name().alias("file"), F.trunc("occupancy_date", "month").alias("month")).distinct()
    assert months.count() == months.select("file").distinct().count() > 1
    assert spark.table(name).exceptAll(got).isEmpty() and spark.table(name).count() == got.count() > 0


def test_changed_file_in_a_folder_changes_its_state(spark, tmp_path):
    path = folder(tmp_path)
    spark.range(3).write.parquet(path)
    before = files.file_states(path)
    spark.range(1).write.mode("append").parquet(path)
    assert before and files.file_states(path) != before


def test_forecast_accuracy_is_never_below_its_bias(spark, sf0001):
    got = report_jobs.forecast_accuracy_by_location(spark, sf0001).collect()
    assert got and all(r["mae"] >= abs(r["bias"]) - 1e-9 and r["week"].weekday() == 0 for r in got)
