"""How occupancy answers to temperature, each program compared only with itself."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Share of the temperature's own variation below which nothing but rounding is left of it.
NOTHING_LEFT = 1e-10


def _sums_within_programs(programs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums of products of month, temperature and rate after taking out program means.

    Each task adds up its programs, so what it sends on grows with the months, not the programs.
    """
    sums: dict[tuple, float] = {}
    for batch in programs:
        for sector, months in zip(batch["sector"], batch["months"]):
            rows = np.array([[m["rows"], m["temp"], m["rate"]] for m in months], dtype=float)
            names = [int(m["month"]) for m in months] + [-2, -1]
            totals = np.append(rows[:, 0], [rows[:, 1].sum(), rows[:, 2].sum()])
            products = np.diag(np.append(rows[:, 0], [sum(m["temp_temp"] for m in months), 0.0]))
            products[:-2, -2] = products[-2, :-2] = rows[:, 1]
            products[:-2, -1] = products[-1, :-2] = rows[:, 2]
            products[-2, -1] = products[-1, -2] = sum(m["temp_rate"] for m in months)
            products -= np.outer(totals, totals) / rows[:, 0].sum()
            for i, a in enumerate(names):
                for j, b in enumerate(names):
                    key = (sector, a, b)
                    sums[key] = sums.get(key, 0.0) + products[i, j]
    yield pd.DataFrame([(*key, value) for key, value in sums.items()], columns=["sector", "a", "b", "value"])


def _solve(sums: pd.DataFrame) -> pd.DataFrame:
    """The temperature's effect once months are taken out as well."""
    table = sums.pivot(index="a", columns="b", values="value").fillna(0.0)
    months = [name for name in table.index if name >= 0]
    by_month = table.loc[months, months].to_numpy()
    temp, rate = table.loc[months, -2].to_numpy(), table.loc[months, -1].to_numpy()
    explained = np.linalg.pinv(by_month, rcond=1e-10, hermitian=True) @ temp
    left = table.loc[-2, -2] - explained @ temp
    scale = sums["scale"].iloc[0]
    effect = (table.loc[-2, -1] - explained @ rate) / left if left > NOTHING_LEFT * scale else None
    return pd.DataFrame({"sector": [sums["sector"].iloc[0]], "rows": [sums["rows"].iloc[0]], "effect": [effect]})


def temperature_effect(panel: DataFrame, weather: DataFrame) -> DataFrame:
    """Percentage points of occupancy per degree Fahrenheit, one row per sector.

    Least squares with a constant for every program and every calendar month of the
    sector, over all days with a known rate and mean temperature.  Days are summed per
    program and month, program constants are taken out program by program, and what is
    left to solve is one small system per sector with a row for each month.  The effect
    is null where the constants alone explain the temperature.
    """
    days = (panel.select("sector", "program_id", "occupancy_date", "occupancy_rate")
            .join(weather.select(F.col("date").alias("occupancy_date"), "temp_avg"), "occupancy_date")
            .where("occupancy_rate is not null and temp_avg is not null")
            # Near its middle, squares of the temperature lose the least to rounding.
            .withColumn("temp", F.col("temp_avg") - 50))
    months = (days.groupBy("sector", "program_id", (F.year("occupancy_date") * 12 + F.month("occupancy_date")).alias("month"))
              .agg(F.count("*").alias("rows"), F.sum("temp").alias("temp"), F.sum("occupancy_rate").alias("rate"),
                   F.sum(F.col("temp") * F.col("temp")).alias("temp_temp"),
                   F.sum(F.col("temp") * F.col("occupancy_rate")).alias("temp_rate")))
    programs = months.groupBy("sector", "program_id").agg(F.collect_list(
        F.struct("month", "rows", "temp", "rate", "temp_temp", "temp_rate")).alias("months"))
    sums = (programs.select("sector", "months")
            .mapInPandas(_sums_within_programs, "sector string, a int, b int, value double")
            .groupBy("sector", "a", "b").agg(F.sum("value").alias("value")))
    sizes = months.groupBy("sector").agg(F.sum("rows").alias("rows"), F.sum("temp_temp").alias("scale"))
    joined = sums.join(sizes.withColumnRenamed("sector", "of"), F.col("sector").eqNullSafe(F.col("of"))).drop("of")
    return joined.groupBy("sector").applyInPandas(_solve, "sector string, rows bigint, effect double")
