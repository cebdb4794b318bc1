"""Positions in a global order, without sorting everything in one task."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedcast.llm.storage import staged


def numbered(df: DataFrame, *order: Column) -> DataFrame:
    """``df`` with ``position``, counting from 0 in the given order.

    Rows are range-partitioned and sorted; each task numbers its own, and the
    row counts of the tasks before it, one number per task, are added.
    """
    task_bits = F.monotonically_increasing_id()
    rows = staged(df.orderBy(*order).withColumn("task", F.shiftright(task_bits, 33))
                  .withColumn("row", task_bits.bitwiseAND((1 << 33) - 1)), "sorted")
    counts = sorted(rows.groupBy("task").count().collect())
    before = accumulate((n for _, n in counts), initial=0)
    offsets = df.sparkSession.createDataFrame([(task, n) for (task, _), n in zip(counts, before, strict=False)],
                                              "task long, before long")
    return (rows.join(F.broadcast(offsets), "task").withColumn("position", F.col("row") + F.col("before"))
            .drop("task", "row", "before"))
