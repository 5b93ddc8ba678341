"""Reading the forecast tables with declared schemas.

Declaring the schema avoids footer inference across thousands of files, and the Parquet scan
still receives pushed filters and a pruned read schema from Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourcast.schema import TABLE_SCHEMAS
from hourcast.session import pin_utc


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables (``hourly_forecasts``, ``forecast_batches``, ...)."""
    pin_utc(spark)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_forecast_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored forecast table (a Parquet file or folder) as the input of every report."""
    pin_utc(spark)
    return spark.read.schema(TABLE_SCHEMAS["hourly_forecasts"]).parquet(path)
