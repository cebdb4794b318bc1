"""Incremental loading of the published snapshot into the raw layer.

The high-water mark is a one-row aggregate used as a scalar subquery in the
snapshot's filter, so the source is never shuffled or joined to decide what
is new.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bedcast.sources.tables import RAW_COLUMNS

STATUS_COLUMNS = ["mark", "source_max", "new_rows", "status"]


def high_water_mark(target: DataFrame, date_col: str = "occupancy_date") -> DataFrame:
    """One row: the latest date already loaded (null for an empty target)."""
    return target.agg(F.max(date_col).alias("mark"))


def incremental_extract(source: DataFrame, mark: DataFrame,
                        date_col: str = "occupancy_date") -> DataFrame:
    """Source rows dated strictly after the mark (all dated rows when it is null).

    Rows for days already loaded are never taken, even when restated.  The
    mark enters as a scalar subquery, evaluated once and shipped as a value.
    """
    d = F.col(date_col)
    m = mark.select("mark").scalar()
    return source.where(d.isNotNull() & (m.isNull() | (d > m)))


def freshness_status(source: DataFrame, mark: DataFrame,
                     date_col: str = "occupancy_date") -> DataFrame:
    """One row: mark, source_max, new_rows and status.

    status is 'empty' (no dated source row), 'new' (rows after the mark),
    'unchanged' (source ends on the mark) or 'stale' (source ends before it).
    """
    d = F.col(date_col)
    m = mark.select("mark").scalar()
    src = source.agg(F.max(d).alias("source_max"),
                     F.count_if(d.isNotNull()).alias("_dated"),
                     F.count_if(d.isNotNull() & (m.isNull() | (d > m))).alias("new_rows"))
    status = (F.when(F.col("_dated") == 0, F.lit("empty"))
              .when(F.col("new_rows") > 0, F.lit("new"))
              .when(F.col("source_max") == F.col("mark"), F.lit("unchanged"))
              .otherwise(F.lit("stale")))
    return (src.withColumn("mark", m)
            .select("mark", "source_max", "new_rows", status.alias("status")))


def union_years(*tables: DataFrame) -> DataFrame:
    """Stack yearly tables by column name; a missing column is null."""
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t, allowMissingColumns=True)
    return out


def upsert_raw(raw: DataFrame, snapshot_rows: DataFrame, now: dt.datetime,
               keys=("program_id", "occupancy_date")) -> DataFrame:
    """Merge snapshot rows into the raw layer, one row per key.

    A key present in the snapshot takes its snapshot row (largest _id when
    given twice) stamped ``now``; other keys keep their latest stored version.
    One shuffle on the key serves the whole merge.
    """
    incoming = (snapshot_rows.where(F.col("occupancy_date").isNotNull())
                .withColumn("extract_date", F.lit(now).cast("timestamp"))
                .withColumn("_src", F.lit(1)))
    stored = raw.select(*RAW_COLUMNS).withColumn("_src", F.lit(0))
    w = Window.partitionBy(*keys).orderBy(F.col("_src").desc(),
                                          F.col("extract_date").desc_nulls_last(),
                                          F.col("_id").desc_nulls_last())
    return (stored.unionByName(incoming.select(*RAW_COLUMNS, "_src"))
            .withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1)
            .select(*RAW_COLUMNS))
