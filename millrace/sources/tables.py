"""Reading the raw tables of a landing root.

A landing root is a folder holding one Parquet dataset per raw table, named
``<table>.parquet``. Reads are lazy; Catalyst prunes columns and pushes filters into
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.session import write_table

# The raw tables of the workload, in load order.
RAW_TABLES = (
    "raw_orders", "raw_customers", "raw_products", "raw_weather_forecast", "raw_transit_lines",
    "raw_transit_departures", "storage_listing", "api_registry", "api_responses", "load_audit",
)


def table_file(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_file(root, name))


def materialize(df: DataFrame, name: str, kind: str = "table") -> DataFrame:
    """Staging models become views (recomputed on read); marts become tables, rebuilt in full."""
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df.sparkSession.table(name)
    if kind == "table":
        return write_table(df, name)
    raise ValueError(f"unknown materialization {kind!r}")
