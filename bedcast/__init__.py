"""bedcast: forecast daily shelter occupancy against capacity with Spark.

The library is a set of ``DataFrame -> DataFrame`` operators over a panel of
program x day occupancy, plus jobs that compose them: incremental loads of the
published snapshot and of weather forecasts, data-quality audits, trailing
feature tables, Spark ML model search and stacking, reconciliation of the
predictions with capacity, and the report tables built from them.

Sub-packages:

* ``sources``   - declared schemas, readers, catalog and JSON parsing, sinks.
* ``functions`` - column expressions (dates, time zones, text, bands).
* ``operators`` - DataFrame transforms (panel, features, quality, reports ...).
* ``models``    - feature recipe, model search, stacking, persistence, scoring.
* ``streaming`` - Structured Streaming versions of the loads.
* ``plans``     - named jobs taking ``(spark, data_dir)``.
"""

__all__ = ["session"]
