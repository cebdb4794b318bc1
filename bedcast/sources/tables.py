"""Declared schemas of the landed tables and a reader that applies them.

Every source is read with an explicit ``StructType`` so a drifting file fails
loudly instead of silently changing types, and so Spark never has to infer.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_D = T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Columns of one program-day as published, in publication order (lower case).
OCCUPANCY_FIELDS: list[tuple[str, T.DataType]] = [
    ("_id", _L), ("occupancy_date", T.DateType()),
    ("organization_id", _L), ("organization_name", _S),
    ("shelter_id", _L), ("shelter_group", _S),
    ("location_id", _L), ("location_name", _S), ("location_address", _S),
    ("location_postal_code", _S), ("location_city", _S), ("location_province", _S),
    ("program_id", _L), ("program_name", _S), ("sector", _S), ("program_model", _S),
    ("overnight_service_type", _S), ("program_area", _S), ("service_user_count", _L),
    ("capacity_type", _S),
    ("capacity_actual_bed", _L), ("capacity_funding_bed", _L), ("occupied_beds", _L),
    ("unoccupied_beds", _L), ("unavailable_beds", _L),
    ("capacity_actual_room", _L), ("capacity_funding_room", _L), ("occupied_rooms", _L),
    ("unoccupied_rooms", _L), ("unavailable_rooms", _L),
    ("occupancy_rate_beds", _D), ("occupancy_rate_rooms", _D),
]

OCCUPANCY_RAW = _schema(*OCCUPANCY_FIELDS, ("extract_date", T.TimestampType()))
RAW_COLUMNS = [f.name for f in OCCUPANCY_RAW.fields]

# The snapshot keeps the publisher's upper-case names and leaves the date as text.
OCCUPANCY_SNAPSHOT = _schema(*[
    (n if n == "_id" else n.upper(), _S if n == "occupancy_date" else t)
    for n, t in OCCUPANCY_FIELDS])

FORECAST_SCORES = _schema(
    ("occupancy_date", T.DateType()), ("pkey", _S),
    ("organization_id", _L), ("organization_name", _S), ("shelter_id", _L),
    ("location_id", _L), ("location_name", _S), ("location_address", _S),
    ("location_postal_code", _S), ("location_city", _S), ("location_province", _S),
    ("program_id", _L), ("program_name", _S),
    ("sector_id", _L), ("sector", _S), ("program_model_id", _L), ("program_model", _S),
    ("overnight_service_type_id", _L), ("overnight_service_type", _S),
    ("program_area_id", _L), ("program_area", _S),
    ("capacity_type_id", _L), ("capacity_type", _S),
    ("pred_capacity_actual", _D), ("occupied", _D), ("occupancy_rate", _S),
    ("pred_fully_occupied", _S), ("No", _D), ("Yes", _D), ("pred_occupied", _D),
    ("pred_time", _S),
)

ADDRESS_GAZETTEER = _schema(
    ("geo_id", _L), ("address", _S), ("lat", _D), ("long", _D), ("score", _D),
    ("match_type", _S))

RESOURCE_CATALOG = _schema(
    ("resource_id", _S), ("package_id", _S), ("name", _S), ("format", _S),
    ("last_modified", T.TimestampType()), ("size_bytes", _L))

WEATHER_RESPONSE = _schema(
    ("fetch_id", _L), ("feed_key", _S), ("fetched_at", T.TimestampType()),
    ("status_code", T.IntegerType()), ("body", _S))

WEATHER_HISTORY = _schema(
    ("stn", _S), ("wban", _S), ("date", T.DateType()), ("year", _S), ("mo", _S),
    ("da", _S), ("temp", _D), ("max", _D), ("min", _D), ("prcp", _D),
    ("count_temp", _L))

SCHEMAS: dict[str, T.StructType] = {
    "occupancy_raw": OCCUPANCY_RAW,
    "occupancy_snapshot": OCCUPANCY_SNAPSHOT,
    "forecast_scores": FORECAST_SCORES,
    "address_gazetteer": ADDRESS_GAZETTEER,
    "resource_catalog": RESOURCE_CATALOG,
    "weather_response": WEATHER_RESPONSE,
    "weather_history": WEATHER_HISTORY,
}


def source_path(data_dir: str, name: str) -> str:
    """Location of a landed table: ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(source_path(data_dir, name))


def read_table(spark: SparkSession, location: str, schema: T.StructType | None = None,
               fmt: str = "parquet") -> DataFrame:
    """Full scan of a table stored at ``location`` (a path) or a catalog name."""
    if "/" not in location and spark.catalog.tableExists(location):
        return spark.table(location)
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(location)
