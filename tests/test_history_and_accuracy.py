"""Calibration, temperature effect and dated details against plain versions of the same sums."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

import numpy as np
import pytest

from bedcast.operators.accuracy import calibration
from bedcast.operators.history import PROGRAM_DETAILS, detail_versions
from bedcast.operators.temperature import temperature_effect
from bedcast.plans import panel_jobs, report_jobs


def pooled(rows):
    """Levels of (yes, is_full) rows, joined one by one in exact fractions."""
    levels = []
    for yes in sorted({y for y, _ in rows}):
        hits = [full for y, full in rows if y == yes]
        levels.append([yes, yes, len(hits), sum(hits)])
        while len(levels) > 1 and Fraction(levels[-2][3], levels[-2][2]) >= Fraction(levels[-1][3], levels[-1][2]):
            _, to, n, full = levels.pop()
            levels[-1][1:] = [to, levels[-1][2] + n, levels[-1][3] + full]
    return [tuple(level) for level in levels]


def test_calibration_joins_neighbours_exactly(spark):
    rng = np.random.default_rng(5)
    made_up = [(float(y), bool(rng.random() < y)) for y in rng.integers(0, 60, 900) / 60]
    made_up += [(0.305, True), (0.305, False), (0.306, True), (0.306, False)]
    got = calibration(spark.createDataFrame(made_up, "Yes double, is_full boolean").repartition(7))
    assert sorted(tuple(r)[:4] for r in got.collect()) == pooled(made_up)
    assert calibration(spark.createDataFrame([], "Yes double, is_full boolean")).count() == 0


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_calibration_covers_the_log(spark, request, scale):
    found = sorted(report_jobs.full_probability_calibration(spark, request.getfixturevalue(scale)).collect())
    assert found
    for low, high in zip(found, found[1:]):
        assert low.yes_to < high.yes_from and low.calibrated < high.calibrated


def effect_by_dummies(rows):
    """The temperature's coefficient beside a column for each program and month; None if it isn't the only best one."""
    programs, months = sorted({r[1] for r in rows}), sorted({(r[2].year, r[2].month) for r in rows})
    x = np.array([[*(r[1] == p for p in programs), *((r[2].year, r[2].month) == m for m in months), r[4]]
                  for r in rows], dtype=float)
    if np.linalg.matrix_rank(x) == np.linalg.matrix_rank(x[:, :-1]):
        return None
    return np.linalg.lstsq(x, np.array([r[3] for r in rows]), rcond=None)[0][-1]


def test_temperature_effect_equals_regression_with_dummies(spark):
    rng = np.random.default_rng(3)
    days = [dt.date(2023, 1, 1) + dt.timedelta(days=int(d)) for d in range(0, 150, 3)]
    temps = {d: float(rng.normal(40, 12)) for d in days}
    rows = [(sector, program, d, float(90 - 0.3 * temps[d] + program + d.month + rng.normal()), temps[d])
            for sector, members in (("Men", (1, 2, 3)), (None, (4, 5)), ("Youth", (1, 6)))
            for program in members for d in days if rng.random() < 0.7]
    rows += [("One day each", 7, days[0], 50.0, temps[days[0]]), ("One day each", 8, days[1], 60.0, temps[days[1]])]
    panel = spark.createDataFrame([r[:4] for r in rows] + [("Men", 1, dt.date(2023, 1, 2), None)],
                                  "sector string, program_id bigint, occupancy_date date, occupancy_rate double")
    weather = spark.createDataFrame(list(temps.items()), "date date, temp_avg double")
    got = {r.sector: (r.rows, r.effect) for r in temperature_effect(panel, weather).collect()}
    assert set(got) == {"Men", None, "Youth", "One day each"}
    for sector, (n, effect) in got.items():
        own = [r for r in rows if r[0] == sector]
        expected = effect_by_dummies(own)
        assert n == len(own)
        assert effect is None if expected is None else effect == pytest.approx(expected, abs=1e-8)
    assert temperature_effect(panel.limit(0), weather).count() == 0


def test_temperature_effect_on_the_tables(spark, sf0001):
    joined = (panel_jobs.build_panel(spark, sf0001).where("occupancy_rate is not null")
              .join(panel_jobs.weather_daily(spark, sf0001).where("temp_avg is not null")
                    .withColumnRenamed("date", "occupancy_date"), "occupancy_date")
              .select("sector", "program_id", "occupancy_date", "occupancy_rate", "temp_avg").collect())
    got = {r.sector: r for r in panel_jobs.temperature_effect(spark, sf0001).collect()}
    assert set(got) == {r.sector for r in joined}
    sector = min(got, key=lambda s: got[s].rows)
    expected = effect_by_dummies([tuple(r) for r in joined if r.sector == sector])
    assert got[sector].effect == (None if expected is None else pytest.approx(expected, abs=1e-7))


def test_missing_details_are_no_change(spark):
    def day(n, name, area=None):
        return {"program_id": 1, "occupancy_date": dt.date(2024, 1, n), "program_name": name, "program_area": area}

    days = [day(1, None), day(2, "North"), day(3, None), day(5, "South", "Base"), day(6, "North"), day(9, "North")]
    schema = "program_id bigint, occupancy_date date, " + ", ".join(
        f"{c} {'bigint' if c.endswith('_id') else 'string'}" for c in PROGRAM_DETAILS)
    columns = ["program_id", "occupancy_date", *PROGRAM_DETAILS]
    panel = spark.createDataFrame([tuple(d.get(c) for c in columns) for d in days], schema)
    got = [(r.version, r.valid_from.day, r.valid_to and r.valid_to.day, r.days, r.program_name, r.program_area)
           for r in detail_versions(panel).orderBy("version").collect()]
    assert got == [(1, 1, 4, 3, "North", "Base"), (2, 5, 5, 1, "South", "Base"), (3, 6, None, 2, "North", "Base")]
