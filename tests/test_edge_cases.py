"""Hand-built rows for the rules whose edges matter: capping, bands, rounding,
labels, key removal, gap filling, freshness, text formats and run ranking."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from bedcast.functions.dates import forecast_date, parse_date, parse_local_time
from bedcast.functions.text import clean_names, format_percent, id_label, trim_text
from bedcast.operators import ingest, panel as P, predictions as PR
from bedcast.operators.weather import fill_weather_gaps
from bedcast.plans import report_jobs

D = dt.date


def test_prediction_rounds_half_to_even(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (-0.5,)], "x double")
    assert [r[0] for r in df.select(F.bround("x", 0)).collect()] == [2.0, 4.0, -0.0]


def test_full_label(spark):
    df = spark.createDataFrame([(100.0,), (99.99,), (101.0,), (None,)], "occupancy_rate double")
    assert [r[0] for r in df.select(P.label_full()).collect()] == ["Yes", "No", "No", None]


def test_overfull_keys_removed_whole(spark):
    days = [D(2024, 1, d) for d in range(1, 6)]
    rows = [("A", d, "a") for d in days]
    rows += [("B", d, "b1") for d in days] + [("B", d, "b2") for d in days]
    rows += [("C", d, "c") for d in days] * 2
    df = spark.createDataFrame(rows, "pkey string, occupancy_date date, location_name string")
    kept = P.drop_overfull_keys(df)
    assert sorted({r[0] for r in kept.collect()}) == ["A", "C"]
    assert kept.count() == 10
    counts = {r["pkey"]: (r["n"], r["flag"]) for r in P.key_counts(df.distinct()).collect()}
    assert counts == {"A": (5, 0), "B": (10, 1), "C": (5, 0)}


@pytest.mark.parametrize("fill, filled_days", [("all", {4, 5}), ("last", {5})])
def test_weather_gap_fill(spark, fill, filled_days):
    latest = spark.createDataFrame(
        [(D(2024, 1, d), t, t + 5.0, t + 2.5) for d, t in ((1, 10.0), (2, 20.0), (3, 30.0))],
        "date date, temp_min double, temp_max double, temp_avg double")
    out = {r["date"].day: r for r in fill_weather_gaps(latest, D(2024, 1, 1), 5, fill).collect()}
    assert len(out) == 5
    for day in (4, 5):
        if day in filled_days:
            assert out[day]["filled"] and out[day]["temp_min"] == pytest.approx(20.0)
        else:
            assert not out[day]["filled"] and out[day]["temp_min"] is None
    assert [out[d]["temp_min"] for d in (1, 2, 3)] == [10.0, 20.0, 30.0]


@pytest.mark.parametrize("last_day, status, new_rows", [(12, "new", 2), (10, "unchanged", 0),
                                                        (9, "stale", 0)])
def test_freshness_and_increment(spark, last_day, status, new_rows):
    target = spark.createDataFrame([(D(2024, 1, d),) for d in range(1, 11)],
                                   "occupancy_date date")
    source = spark.createDataFrame([(D(2024, 1, d),) for d in range(5, last_day + 1)] + [(None,)],
                                   "occupancy_date date")
    mark = ingest.high_water_mark(target)
    row = ingest.freshness_status(source, mark).first()
    assert row["mark"] == D(2024, 1, 10) and row["status"] == status
    assert row["new_rows"] == new_rows
    assert ingest.incremental_extract(source, mark).count() == new_rows


def test_empty_target_loads_every_dated_row(spark):
    target = spark.createDataFrame([], "occupancy_date date")
    source = spark.createDataFrame([(D(2024, 1, 1),), (D(2024, 1, 1),), (None,)],
                                   "occupancy_date date")
    mark = ingest.high_water_mark(target)
    assert ingest.incremental_extract(source, mark).count() == 2
    assert ingest.freshness_status(source, mark).first()["status"] == "new"
    empty = spark.createDataFrame([(None,)], "occupancy_date date")
    assert ingest.freshness_status(empty, mark).first()["status"] == "empty"


def test_text_rules(spark):
    df = spark.createDataFrame([(1, "x", 0.87654, "\t 12 Main St \n")],
                               "id long, name string, r double, a string")
    row = df.select(id_label("id", "name"), format_percent("r"), trim_text("a")).first()
    assert tuple(row) == ("1 :  x", "87.66%", "12 Main St")
    nulls = spark.createDataFrame([(2, None, None)], "id long, name string, r double")
    assert tuple(nulls.select(id_label("id", "name"), format_percent("r")).first()) == (
        "2 :  NA", None)


def test_clean_names():
    assert clean_names(["_id", "OCCUPANCY_DATE", "occupancyRate", "2nd value", "a b", "a_b",
                        "HTTPServer"]) == [
        "id", "occupancy_date", "occupancy_rate", "x2nd_value", "a_b", "a_b_2", "http_server"]


def test_date_parsing(spark):
    texts = [" 2024-02-01 ", "2024/02/29", "20240203", "2024-02-04T00:00:00", "2024-02-05 10:00",
             "2024-02-30", "2024-13-01", "", None, "2024-02/06", "hello"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_date("s")).collect()]
    assert got == [D(2024, 2, 1), D(2024, 2, 29), D(2024, 2, 3), D(2024, 2, 4), D(2024, 2, 5),
                   None, None, None, None, None, None]
    fc = spark.createDataFrame([("2023-11-10T21:00:00-05:00",), ("bad",)], "s string")
    assert [r[0] for r in fc.select(forecast_date("s")).collect()] == [D(2023, 11, 11), None]


def test_afternoon_run_outranks_morning_run(spark):
    log = spark.createDataFrame(
        [(D(2024, 2, 25), "k", "2024-02-25 11:00 AM", 5.0, "No"),
         (D(2024, 2, 25), "k", "2024-02-25 01:00 PM", 6.0, "No"),
         (D(2024, 2, 25), "k", "2024-02-25 01:00 PM", 6.0, "No")],
        "occupancy_date date, pkey string, pred_time string, pred_occupied double, "
        "pred_fully_occupied string")
    ranked = {r["pred_time"]: r["pred_rank"] for r in PR.rank_predictions(log).collect()}
    assert ranked == {"2024-02-25 01:00 PM": 1, "2024-02-25 11:00 AM": 2}
    at = log.select(parse_local_time("pred_time")).first()[0]
    assert at == dt.datetime(2024, 2, 25, 16, 0)


def test_weather_spine_marks_gaps(spark):
    from bedcast.operators.weather import weather_spine
    feats = spark.createDataFrame([(D(2024, 1, d),) for d in (3, 1, 2, 2)], "occupancy_date date")
    weather = spark.createDataFrame([(D(2024, 1, 1), 1.0, 2.0, 1.5), (D(2024, 1, 3), None, 2.0, None)],
                                    "date date, temp_min double, temp_max double, temp_avg double")
    got = [(r["date"].day, r["gap"]) for r in weather_spine(feats, weather).collect()]
    assert got == [(1, False), (2, True), (3, True)]


def test_capacity_pressure_leaves_incomplete_rows_out_of_both_sums(spark):
    day = D(2024, 2, 21)
    rows = [("Men", day, 1, 10.0, 14.0), ("Men", day, 1, 30.0, 10.0), ("Men", day, 2, 50.0, None),
            ("Men", day, 3, None, 5.0), (None, day, 4, 0.0, 3.0), ("Youth", day, 5, None, 1.0)]
    scored = PR.reconcile(spark.createDataFrame(
        [(*r, "No") for r in rows],
        "sector string, occupancy_date date, program_id long, pred_capacity_actual double, "
        "pred_occupied double, pred_fully_occupied string"))
    got = {r.sector: tuple(r)[2:] for r in PR.capacity_pressure(scored).collect()}
    assert got == {"Men": (3, 40.0, 20.0, 0.5), None: (1, 0.0, 0.0, None), "Youth": (1, None, None, None)}


def test_report_table_shows_the_chosen_days_and_ids(spark, sf0001):
    every = report_jobs.report_table(spark, sf0001).collect()
    place = every[0].location_id
    chosen = report_jobs.report_table(spark, sf0001, end=D(2024, 2, 26), locations=[place]).collect()
    assert chosen and chosen == [r for r in every
                                 if r.location_id == place and r.occupancy_date <= D(2024, 2, 26)]
    assert report_jobs.report_table(spark, sf0001, programs=[]).collect() == []
    earlier = report_jobs.report_table(spark, sf0001, start=D(2024, 2, 20)).collect()
    assert min(r.occupancy_date for r in earlier) < D(2024, 2, 25)
