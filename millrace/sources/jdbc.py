"""Relational database source read in parallel ranges.

Spark splits ``[lower, upper)`` of a numeric, date or timestamp column into
``num_partitions`` strides and runs one query per stride, so the table is read by
many tasks at once. Rows outside the bounds still land in the first or last stride.
The JDBC driver jar of the database must be on the cluster's classpath.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class JdbcSource:
    url: str                       # e.g. jdbc:postgresql://host:5432/db
    table: str                     # table name or "(select ...) as t"
    partition_column: str | None = None
    lower_bound: int | str | None = None
    upper_bound: int | str | None = None
    num_partitions: int = 8
    fetch_size: int = 10_000
    properties: dict = field(default_factory=dict)  # user, password, driver ...


def jdbc_options(src: JdbcSource) -> dict[str, str]:
    opts = {"url": src.url, "dbtable": src.table, "fetchsize": str(src.fetch_size)}
    if src.partition_column:
        if src.lower_bound is None or src.upper_bound is None:
            raise ValueError("a partitioned read needs lower_bound and upper_bound")
        opts.update(partitionColumn=src.partition_column, lowerBound=str(src.lower_bound),
                    upperBound=str(src.upper_bound), numPartitions=str(src.num_partitions))
    opts.update({k: str(v) for k, v in src.properties.items()})
    return opts


def scan_jdbc(spark: SparkSession, src: JdbcSource) -> DataFrame:
    return spark.read.format("jdbc").options(**jdbc_options(src)).load()
