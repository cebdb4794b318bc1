"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``sql/<job>.sql`` file is the job's result written as one SQL query over
views named after the landed tables.  Shared definitions (the panel, the
feature window, the ranked log, daily weather) live in their own files and
are spliced in where a query names them in braces.  The SQL is a test oracle
for the Spark jobs, not an execution path.
"""

from __future__ import annotations

import os

from bedcast.operators.history import PROGRAM_DETAILS
from bedcast.sources.tables import RAW_COLUMNS

_DIR = os.path.join(os.path.dirname(__file__), "sql")
_SHARED = {"panel", "features", "log", "weather_daily", "weather_rows", "snapshot", "report",
           "training"}
KEY_IDS = ["organization_id", "shelter_id", "location_id", "program_id", "sector_id",
           "program_model_id", "overnight_service_type_id", "program_area_id",
           "capacity_type_id"]
WEATHER_AS_OF = "2024-03-01"
FEATURE_AS_OF = "2024-02-21"


def _read(name: str) -> str:
    with open(os.path.join(_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read().strip()


def shared_parts() -> dict[str, str]:
    """Shared definitions that query files splice in by name."""
    return _parts()


def expand(text: str, parts: dict[str, str] | None = None) -> str:
    """Replace ``{name}`` markers with the shared definitions."""
    for key, value in (parts or _parts()).items():
        text = text.replace("{" + key + "}", value)
    return text


def _parts() -> dict[str, str]:
    panel = _read("panel")
    features = _read("features")
    nulls = ", ".join(f'count(*) FILTER (WHERE "{c}" IS NULL) AS "{c}"' for c in RAW_COLUMNS)
    weather = _read("weather_rows")
    features_all = features.replace("{panel}", panel).replace("{org_filter}", "")
    weather_on_feature_day = weather.replace("{weather_as_of}", FEATURE_AS_OF)
    features_cohort = features.replace("{panel}", panel).replace(
        "{org_filter}", "AND organization_id IN (1, 15, 6)")
    novel = "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, v AS value, count(*) AS rows, 'new' AS mapped "
        f"FROM (SELECT CAST({c} AS VARCHAR) AS v FROM sc) s "
        f"WHERE NOT EXISTS (SELECT 1 FROM tr WHERE CAST(tr.{c} AS VARCHAR) IS NOT DISTINCT FROM s.v) "
        f"GROUP BY v" for c in KEY_IDS)
    predictors = KEY_IDS + ["temp_min", "temp_max", "temp_avg"]
    constants = "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, CAST(min({c}) AS VARCHAR) AS value, "
        f"min({c}) IS NOT DISTINCT FROM max({c}) AS single FROM tr" for c in predictors)
    return {
        "constant_predictors": "SELECT column_name, value FROM (\n" + constants
                               + "\n) WHERE single",
        "snapshot": _read("snapshot"),
        "report": _read("report"),
        "training": _read("training"),
        "features_cohort_body": features_cohort,
        "novel_levels": "SELECT * FROM (\n" + novel + "\n)",
        "raw_columns": ", ".join(RAW_COLUMNS),
        "raw_columns_but_extract": ", ".join(c for c in RAW_COLUMNS if c != "extract_date"),
        "weather_rows": weather.replace("{weather_as_of}", WEATHER_AS_OF),
        "features_all_weather": (features_all + ",\n"
                                 + weather_on_feature_day.split("WITH", 1)[1].strip()),
        "panel": panel,
        "panel_body": panel.split("WITH", 1)[1].strip(),
        "features_all": features_all,
        "features_cohort": features_cohort,
        "log": _read("log"),
        "weather_daily": _read("weather_daily"),
        "null_counts": nulls,
        "details": ", ".join(PROGRAM_DETAILS),
        "details_row": "row(" + ", ".join(PROGRAM_DETAILS) + ")",
        "known_details": ", ".join(f"coalesce(last_value({c} IGNORE NULLS) OVER so_far, "
                                   f"first_value({c} IGNORE NULLS) OVER later) AS {c}" for c in PROGRAM_DETAILS),
    }


def oracle_queries() -> dict[str, str]:
    """Job name -> reference SQL, shared definitions expanded."""
    parts = _parts()
    out = {}
    for file in sorted(os.listdir(_DIR)):
        if not file.endswith(".sql"):
            continue
        name = file[:-4]
        if name in _SHARED:
            continue
        text = _read(name)
        for key, value in parts.items():
            text = text.replace("{" + key + "}", value)
        out[name] = text
    return out
