"""Round trips through the snapshot readers and the CSV export, reply output
modes, and the column helpers."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from collections import Counter
from bedcast.plans import report_jobs
from bedcast.session import lake_dir


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_report_csv_file_is_named_by_date_and_matches_the_table(spark, sf001):
    back = report_jobs.report_csv_export(spark, sf001)
    path = os.path.join(lake_dir(spark), "exports", "prediction.2024-02-25.csv")
    assert os.path.isfile(path)
    with open(path, encoding="utf-8") as fh:
        header = fh.readline().strip().split(",")
    assert header == back.columns
    assert _rows(back) == _rows(report_jobs.report_table(spark, sf001))
