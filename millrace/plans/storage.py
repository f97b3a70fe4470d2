"""Storage jobs over the local and remote file listings, and mart export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import commerce, storage
from millrace.plans.commerce import staged_customers, staged_orders
from millrace.plans.weather import daily_mart
from millrace.session import stored, table_path
from millrace.sources.files import list_tree
from millrace.sources.sinks import EXPORT_SCHEMA, copy_files, export_dataset
from millrace.sources.tables import read_raw


def listing(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "storage_listing")


def file_inventory(spark, root):
    return storage.file_inventory(listing(spark, root))


def reconcile_storage(spark, root, expected: DataFrame | None = None):
    return storage.reconcile(listing(spark, root), expected)


def only_local(spark, root):
    return storage.only_local(listing(spark, root))


def only_remote(spark, root):
    return storage.only_remote(listing(spark, root))


def in_both(spark, root):
    return storage.in_both(listing(spark, root))


def publish_datasets(spark, root, overwrite: bool = True, suffix: str | None = None):
    """Which local files a publish run copies or skips. ``publish_files`` carries out the plan."""
    return storage.publish_plan(listing(spark, root), overwrite, suffix)


def publish_new_datasets(spark, root):
    """The plan of a run that keeps what the remote side has."""
    return publish_datasets(spark, root, overwrite=False)


def publish_files(listing: DataFrame, source_root: str, target_root: str, overwrite: bool = True,
                  suffix: str | None = None) -> DataFrame:
    """Copy the local files of a listing to the target root, by their publish plan; one outcome per file."""
    return stored(copy_files(storage.publish_plan(listing, overwrite, suffix), source_root, target_root), "copied-files")


DIRECTIONS = ("upload", "download")


def sync_files(spark: SparkSession, local_root: str, remote_root: str, direction: str = "upload",
               overwrite: bool = True) -> DataFrame:
    """Copy all files of one side to the other: 'upload' from local to remote, 'download' back.

    Without ``overwrite`` files that the target has stay as they are. Nothing is deleted, and
    files that only the target has are left alone. One outcome per file of the source side,
    with the size and checksum read back from the target.
    """
    if direction not in DIRECTIONS:
        raise ValueError(f"no direction {direction!r}")
    source, target = (local_root, remote_root) if direction == "upload" else (remote_root, local_root)
    listed = (list_tree(spark, source).withColumn("side", F.lit("local"))
              .unionByName(list_tree(spark, target).withColumn("side", F.lit("remote"))))
    return publish_files(listed, source, target, overwrite).select(
        F.lit(direction).alias("direction"), "container", "name", "outcome", "size_bytes", "sha256", "content_type", "error")


def classify_listed_files(spark, root):
    return storage.classify_files(listing(spark, root))


def export_marts(spark, root, target: str | None = None):
    """Write the three marts as Parquet datasets for the dashboard; report rows and columns.

    The customer mart is built from the order summary just exported, so order lines
    are aggregated once.
    """
    target = target or table_path(spark, "dashboard_export")
    rows = [export_dataset(commerce.orders_summary(staged_orders(spark, root)), target, "orders_summary")]
    summary = spark.read.parquet(f"{target}/orders_summary")
    rows.append(export_dataset(commerce.customer_orders(staged_customers(spark, root), summary),
                               target, "customer_orders"))
    rows.append(export_dataset(daily_mart(spark, root), target, "weather_daily"))
    return spark.createDataFrame(rows, EXPORT_SCHEMA)


# -- reference SQL (DuckDB) ----------------------------------------------------
# Independent statements of what the jobs return, over the raw tables registered as
# views under their own names.

PRESENCE_CTE = """
p AS (
    SELECT container, name,
           count(*) FILTER (WHERE side = 'local') > 0 AS on_local,
           count(*) FILTER (WHERE side = 'remote') > 0 AS on_remote,
           max(size_bytes) FILTER (WHERE side = 'local') AS local_size,
           max(size_bytes) FILTER (WHERE side = 'remote') AS remote_size
    FROM storage_listing GROUP BY container, name)"""

FILE_INVENTORY_SQL = """
SELECT side, container, count(*) AS files, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
       count(*) FILTER (WHERE size_bytes = 0) AS empty_files,
       count(*) FILTER (WHERE size_bytes IS NULL) AS unknown_size, max(modified_at) AS last_modified
FROM storage_listing GROUP BY side, container ORDER BY side, container"""

RECONCILE_STORAGE_SQL = f"""WITH {PRESENCE_CTE}
SELECT container, name, local_size, remote_size,
       CASE WHEN on_local AND on_remote THEN
                CASE WHEN local_size = remote_size THEN 'MATCH' ELSE 'DIFFER' END
            WHEN on_local THEN 'LOCAL ONLY' ELSE 'REMOTE ONLY' END AS status
FROM p"""

ONLY_LOCAL_SQL = f"WITH {PRESENCE_CTE}\nSELECT container, name, local_size AS size_bytes FROM p WHERE on_local AND NOT on_remote"

ONLY_REMOTE_SQL = f"WITH {PRESENCE_CTE}\nSELECT container, name, remote_size AS size_bytes FROM p WHERE on_remote AND NOT on_local"

IN_BOTH_SQL = f"WITH {PRESENCE_CTE}\nSELECT container, name FROM p WHERE on_local AND on_remote"

PUBLISH_DATASETS_SQL = f"""WITH {PRESENCE_CTE}
SELECT container, name, local_size AS size_bytes, CASE WHEN on_remote THEN 'skip' ELSE 'copy' END AS action
FROM p WHERE on_local"""

CLASSIFY_LISTED_FILES_SQL = r"""
WITH f AS (SELECT DISTINCT container, name FROM storage_listing),
c AS (
    SELECT container, name,
           CASE WHEN name LIKE '%.%' THEN lower(regexp_extract(name, '\.([^.]*)$', 1)) END AS extension,
           'raw_' || replace(replace(lower(regexp_replace(regexp_extract(name, '[^/]*$'), '\.[^.]*$', '')),
                                     '-', '_'), ' ', '_') AS table_name
    FROM f),
r AS (
    SELECT *, CASE WHEN extension IN ('csv', 'parquet', 'json') THEN extension END AS reader,
           CASE extension WHEN 'csv' THEN 'text/csv' WHEN 'json' THEN 'application/json'
                          WHEN 'log' THEN 'text/plain' ELSE 'application/octet-stream' END AS content_type
    FROM c)
SELECT container, name, extension, reader, table_name, content_type,
       CASE WHEN reader IS NULL THEN 0
            ELSE count(*) FILTER (WHERE reader IS NOT NULL) OVER (PARTITION BY container, table_name) END AS clashes
FROM r"""
