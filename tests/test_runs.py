"""Scoring runs, past and present: what a run knew, the ids of the log, and the report from it."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from bedcast.operators import panel as P, predictions as PR
from bedcast.operators.referrals import referral_options
from bedcast.operators.weather import forecasts_known_at_runs
from bedcast.plans import model_jobs
from bedcast.sources.tables import FORECAST_SCORES, OCCUPANCY_RAW

UTC = dt.timezone.utc


def frame(spark, schema, rows):
    """Rows given as dictionaries; columns left out are null."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_runs_do_not_know_later_corrections(spark):
    def row(day, loaded, occupied):
        return {"_id": 1, "program_id": 5, "occupancy_date": dt.date(2024, 1, day), "occupied_beds": occupied,
                "extract_date": dt.datetime(2024, 1, loaded, 6, tzinfo=UTC)}

    raw = frame(spark, OCCUPANCY_RAW, [row(8, 9, 10), row(8, 11, 99), row(9, 12, 77), row(1, 2, 50), row(2, 3, 40)])
    runs = spark.createDataFrame([(dt.date(2024, 1, d), dt.datetime(2024, 1, d, 12, tzinfo=UTC)) for d in (9, 11)],
                                 "run_date date, run_at timestamp")
    got = sorted((r.run_date.day, r.occupancy_date.day, r.occupied_beds) for r in P.known_at_runs(raw, runs).collect())
    # The correction of the 8th came on the 11th at six, the 9th itself only on the 12th.
    assert got == [(9, 2, 40), (9, 8, 10), (11, 8, 99)]


def test_runs_do_not_know_later_forecasts(spark):
    def reply(fetch_id, fetched, day, low):
        return (fetch_id, "LK-40352", dt.datetime(2024, 1, 9, fetched, tzinfo=UTC), dt.date(2024, 1, day), low, low + 10, low + 5)

    forecasts = spark.createDataFrame(
        [reply(1, 6, 9, 10.0), reply(1, 6, 10, 20.0), reply(2, 11, 9, 12.0), reply(3, 13, 9, 99.0)],
        "fetch_id long, feed_key string, fetched_at timestamp, date date, temp_min double, temp_max double, temp_avg double")
    runs = spark.createDataFrame([(dt.date(2024, 1, 9), dt.datetime(2024, 1, 9, 12, tzinfo=UTC))], "run_date date, run_at timestamp")
    got = {r.date.day: r.temp_min for r in forecasts_known_at_runs(forecasts, runs).collect()}
    assert got == {9: 12.0, 10: 20.0, 11: 16.0, 12: 16.0, 13: 16.0}


def test_missed_runs_are_days_between_runs(spark):
    log = frame(spark, FORECAST_SCORES, [{"pred_time": t} for t in (
        "2024-01-30 11:30 PM", "2024-02-02 07:00 AM", "2024-02-02 09:00 AM")])
    assert [(str(r.run_date), r.run_at.hour) for r in PR.missed_runs(log).orderBy("run_date").collect()] == [
        ("2024-01-31", 12), ("2024-02-01", 12)]


def test_texts_keep_the_ids_of_the_log(spark):
    log = frame(spark, FORECAST_SCORES, [
        {"sector": "Men", "sector_id": 4}, {"sector": "Men", "sector_id": 7}, {"sector": "Women", "sector_id": 2}])
    rows = spark.createDataFrame([(s, None, None, None, "Bed") for s in ("Youth", "Men", "Families", None)],
                                 ", ".join(f"{name} string" for name, _ in P.DIMENSIONS))
    got = {(r.dimension, r.value): r.id for r in PR.registered_ids(log, rows).collect()}
    assert got == {("sector", "Men"): 4, ("sector", "Women"): 2, ("sector", "Families"): 8, ("sector", "Youth"): 9,
                   ("capacity_type", "Bed"): 1}


def test_scored_run_goes_through_the_log_to_the_report(spark, sf0001, tmp_path):
    """A made-up scored run replaces older predictions of its programs and days, and only those."""
    log = spark.read.schema(FORECAST_SCORES).parquet(f"{sf0001}/forecast_scores.parquet")
    path = f"{tmp_path}/log"
    log.withColumn("load_id", F.lit("seed")).write.partitionBy("load_id").parquet(path)
    feats = model_jobs.scoring_features(spark, sf0001)
    scored = PR.stamp_run(PR.reconcile(feats.withColumns({
        "pred_capacity_actual": F.col("avg_capacity_actual_l7d"), "pred_occupied": F.lit(3.0), "Yes": F.lit(0.25),
        "No": F.lit(0.75), "pred_fully_occupied": F.lit("No")})), model_jobs.LOAD_NOW).checkpoint()
    for _ in range(2):
        model_jobs.append_run(spark, sf0001, scored, model_jobs.read_log(spark, path), path, model_jobs.LOAD_NOW)
    stored = model_jobs.read_log(spark, path)
    assert stored.count() == log.count() + scored.count()
    report = PR.newest_run_report(stored, dt.date(2024, 2, 21)).collect()
    new = {(r.program_id, r.occupancy_date) for r in scored.collect()}
    assert {(r.program_id, r.occupancy_date) for r in report if r.pred_time == "2024-03-02 01:00 AM"} == new
    assert all(r.pred_occupied == 3.0 and r.program_name and r.location_address for r in report
               if r.pred_time == "2024-03-02 01:00 AM")
    older = {(r.program_id, r.occupancy_date) for r in log.where("occupancy_date >= '2024-02-21'").collect()}
    assert {(r.program_id, r.occupancy_date) for r in report} == new | older
    known = {r.pkey for r in log.select("pkey").distinct().collect()}
    assert {r.pkey for r in report} & known


def test_scoring_table_passes_on_new_columns_that_fit(spark, sf0001):
    feats = model_jobs.scoring_features(spark, sf0001).withColumns({"REGION_ID": F.lit(1), "Temp_feels": F.lit(2.0), "note": F.lit("x")})
    assert model_jobs.scoring_table(feats).columns == [
        "occupancy_date", *P.KEY_IDS, "occupied", "capacity_actual", "occupancy_rate", "temp_min", "temp_max", "temp_avg",
        "REGION_ID", "Temp_feels"]


def test_referrals_equal_a_plain_search_all_over_the_world(spark):
    """Made-up programs in clusters, at the poles and on both sides of the date line."""
    import random
    rng = random.Random(8)
    centres = [(43.7, -79.4, 0.05), (70.0, 20.0, 0.5), (0.0, 179.9, 0.5), (0.0, -179.9, 0.5), (89.5, 10.0, 0.4), (-30.0, 5.0, 20.0)]
    day, places, rows = dt.date(2024, 1, 1), {}, []
    for n in range(400):
        lat, long, spread = rng.choice(centres)
        places[n // 2] = (max(-90.0, min(90.0, rng.gauss(lat, spread))), (rng.gauss(long, spread) + 180) % 360 - 180)
        rows.append((f"k{n:03}", day, n, n // 2, rng.choice(["Men", "Men", "Youth", None]), "Bed", float(rng.choice([0, 0, 1, 5]))))
    current = spark.createDataFrame(rows, "pkey string, occupancy_date date, program_id long, location_id long, sector string, "
                                          "capacity_type string, pred_available double")
    where = spark.createDataFrame([(i, *at) for i, at in places.items() if i % 9], "location_id long, lat double, long double")

    def km(a, b):
        (p, q), (r, s) = ([math.radians(x) for x in places[i]] for i in (a, b))
        half = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
        return 2 * 6371 * math.asin(math.sqrt(min(1, half)))

    want = {}
    for pkey, _, _, location, sector, _, available in rows:
        if available == 0 and sector and location % 9:
            found = sorted((round(km(location, o[3]), 6), o[0]) for o in rows
                           if o[6] >= 1 and o[4] == sector and o[3] != location and o[3] % 9)
            want[pkey] = found[:3]
    got = {}
    for r in referral_options(current, where).orderBy("pkey", "option_rank").collect():
        got.setdefault(r.pkey, []).append((round(r.distance_km, 6), r.option_pkey))
    assert got == want and len(want) > 50
