"""File jobs: profile the raw source files without loading them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.sources.files import profile_sources as profile_files
from millrace.sources.files import readable_files
from millrace.sources.tables import RAW_TABLES


def raw_source_files(spark: SparkSession, root: str):
    """The raw tables' files directly under ``root``."""
    wanted = {f"{t}.parquet" for t in RAW_TABLES}
    return [f for f in readable_files(spark, root) if f.name in wanted]


def profile_sources(spark: SparkSession, root: str) -> DataFrame:
    return profile_files(spark, raw_source_files(spark, root))
