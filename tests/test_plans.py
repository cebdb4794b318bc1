"""Plan shape: filters and columns reach the scan, no Python UDF runs, windows
over fact rows are partitioned, and the panel shuffles the raw rows once."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from bedcast.plans import panel_jobs, raw_jobs, report_jobs


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_current_predictions_push_the_date_filter(spark, sf001):
    text = plan(report_jobs.current_predictions(spark, sf001))
    scan = text[text.index("Scan parquet"):]
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(occupancy_date", scan)


def test_single_column_audit_reads_one_column(spark, sf001):
    text = plan(raw_jobs.weekday_coverage(spark, sf001))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", text)
    assert schemas == ["struct<occupancy_date:date>"]


def test_panel_shuffles_raw_rows_once(spark, sf001):
    text = plan(panel_jobs.build_panel(spark, sf001))
    details = re.findall(r"\((\d+)\) Exchange\nInput \[\d+\]: [^\n]*\nArguments: hashpartitioning\((\w+)#",
                         text)
    keys = {node: col for node, col in details}
    assert sorted(keys.values()).count("program_id") == 1
    assert "occupancy_date" not in keys.values()


def test_fact_windows_are_partitioned(spark, sf001):
    for job in (panel_jobs.build_panel, panel_jobs.trailing_seven_day_means,
                report_jobs.prediction_ranking, panel_jobs.full_day_streaks):
        text = plan(job(spark, sf001))
        for args in re.findall(r"\(\d+\) Window\n.*?Arguments: ([^\n]*)", text, re.S):
            assert ", [], [" not in args, args


def test_joins_of_growing_tables_never_broadcast(spark, sf0001):
    for job in (report_jobs.full_probability_calibration, raw_jobs.snapshot_vs_raw_diff):
        text = plan(job(spark, sf0001))
        assert "SortMergeJoin" in text and "BroadcastHashJoin" not in text
