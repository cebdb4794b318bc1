"""Intermediate tables on the cluster's shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from bedcast.session import checkpoint_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the checkpoint folder and read it back.

    Later jobs start from the written files, so a lost executor costs a re-read
    and not a recomputation.  Each call writes a new folder; the storage's own
    retention removes old ones.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/llm/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
