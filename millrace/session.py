"""Session-level helpers: where tables, checkpoints and scratch output live.

All locations come from the session so that a cluster deployment decides them:

* tables are written under ``spark.sql.warehouse.dir``;
* lineage cuts and streaming checkpoints go under ``spark.checkpoint.dir``,
  falling back to ``<warehouse>/_checkpoints`` when the setting is absent.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "millrace", master: str | None = None, **conf: str) -> SparkSession:
    """Create or get a session with the settings the jobs assume (UTC, AQE on, no UI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    return spark.sparkContext.getConf().get(key, None)


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder of the tables this library writes."""
    return _conf(spark, "spark.sql.warehouse.dir").rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints; also installs it as the RDD checkpoint dir if unset."""
    root = _conf(spark, "spark.checkpoint.dir") or (warehouse_dir(spark) + "/_checkpoints")
    root = root.rstrip("/")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a fresh folder of the shared scratch space and read back.

    It is computed once, and later changes of its inputs don't reach it.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(spark: SparkSession, name: str) -> str:
    return f"{warehouse_dir(spark)}/{name}"


def in_catalog(name: str) -> bool:
    """Whether the session catalog can hold a table of this name."""
    return re.fullmatch(r"\w+", name, re.ASCII) is not None


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """A table or view of the catalog, or a warehouse table whose name the catalog can't hold."""
    return spark.table(name) if in_catalog(name) else spark.read.parquet(table_path(spark, name))


def write_table(df: DataFrame, name: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table ``name`` in the warehouse and return the table.

    The table is registered in the session catalog over an explicit location, so a
    rebuild in a new session replaces the previous files instead of failing on them. A name
    with other characters than ASCII letters, digits and underscores stays out of the catalog.
    """
    spark = df.sparkSession
    writer = df.write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if in_catalog(name):
        writer.option("path", table_path(spark, name)).saveAsTable(name)
    else:
        writer.save(table_path(spark, name))
    return read_table(spark, name)
