"""The newest-prediction stream with a state bound gives the batch ranking's
rank-1 rows when no row arrives later than the bound."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from bedcast.operators.predictions import RANKED_COLUMNS, rank_predictions
from bedcast.sources.tables import read_source
from bedcast.streaming import current_predictions as CP


def test_bounded_state_stream_matches_batch(spark, sf0001):
    log = read_source(spark, sf0001, "forecast_scores")
    run = tempfile.mkdtemp(prefix="bedcast-stream-")
    incoming, table, ckpt = (os.path.join(run, n) for n in ("incoming", "current", "ckpt"))
    # Land the log in two waves, oldest forecast days first, restarting in between.
    cut = "2024-01-15"
    for wave in (log.where(F.col("occupancy_date") < cut), log.where(F.col("occupancy_date") >= cut)):
        wave.write.mode("append").parquet(incoming)
        CP.current_prediction_stream(spark, incoming, table, ckpt, max_files=2,
                                     state_days=3650).awaitTermination()
    got = Counter(tuple(r) for r in CP.read_current(spark, table).collect())
    want = rank_predictions(log).where("pred_rank = 1").select(*RANKED_COLUMNS)
    assert got == Counter(tuple(r) for r in want.collect())
