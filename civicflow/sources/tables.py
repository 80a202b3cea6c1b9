"""Reading the Parquet tables the jobs receive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Trip schema expected from the yellow-taxi files: 19 columns and their types.
YELLOW_TRIP_COLUMNS = [
    ("vendorid", "bigint"),
    ("tpep_pickup_datetime", "timestamp_ntz"),
    ("tpep_dropoff_datetime", "timestamp_ntz"),
    ("passenger_count", "double"),
    ("trip_distance", "double"),
    ("ratecodeid", "double"),
    ("store_and_fwd_flag", "string"),
    ("pulocationid", "bigint"),
    ("dolocationid", "bigint"),
    ("payment_type", "bigint"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("congestion_surcharge", "double"),
    ("airport_fee", "double"),
]

#: Ride-hail trip schema, shared by the Parquet table and the CSV ingest.
HAIL_TRIP_COLUMNS = [
    ("hvfhs_license_num", "string"),
    ("dispatching_base_num", "string"),
    ("originating_base_num", "string"),
    ("request_datetime", "timestamp_ntz"),
    ("on_scene_datetime", "timestamp_ntz"),
    ("pickup_datetime", "timestamp_ntz"),
    ("dropoff_datetime", "timestamp_ntz"),
    ("pulocationid", "bigint"),
    ("dolocationid", "bigint"),
    ("trip_miles", "double"),
    ("trip_time", "bigint"),
    ("base_passenger_fare", "double"),
    ("tolls", "double"),
    ("bcf", "double"),
    ("sales_tax", "double"),
    ("congestion_surcharge", "double"),
    ("airport_fee", "double"),
    ("tips", "double"),
    ("driver_pay", "double"),
    ("shared_request_flag", "string"),
    ("shared_match_flag", "string"),
    ("access_a_ride_flag", "string"),
    ("wav_request_flag", "string"),
    ("wav_match_flag", "string"),
]

#: Feed rows as landed from a message topic.
FEED_SCHEMA = ("kafka_partition int, kafka_offset bigint, kafka_ts timestamp, "
               "topic string, value string")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a folder of ``<name>.parquet`` files."""
    return spark.read.parquet(table_path(folder, name))


def check_columns(df: DataFrame, expected: list[tuple[str, str]], what: str) -> DataFrame:
    """Fail when ``df`` lacks an expected column or has it with another type."""
    actual = {f.name.lower(): f.dataType.simpleString() for f in df.schema.fields}
    problems = []
    for name, type_name in expected:
        if name not in actual:
            problems.append(f"missing column {name}")
        elif actual[name] != type_name:
            problems.append(f"{name} is {actual[name]}, expected {type_name}")
    if problems:
        raise ValueError(f"{what}: " + "; ".join(problems))
    return df


def read_yellow_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Yellow-taxi trips, schema-checked, columns in their canonical order."""
    df = read_table(spark, folder, "yellow_trips")
    check_columns(df, YELLOW_TRIP_COLUMNS, "yellow_trips")
    return df.select(*[F.col(n) for n, _ in YELLOW_TRIP_COLUMNS])
