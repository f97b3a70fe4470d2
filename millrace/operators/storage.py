"""Storage listings: inventory, local/remote reconciliation, publish plans and file classes.

A listing row is (side, container, name, size_bytes, modified_at) with side ``local``
or ``remote``. Comparing the two sides is one combining aggregate per (container,
name) - a pivot of the side - rather than a full outer join of two listings: a single
shuffle, with partial aggregation before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions import content_type, file_extension, raw_table_name, reader_for

FILE_KEY = ("container", "name")


def file_inventory(listing: DataFrame) -> DataFrame:
    size = F.col("size_bytes")
    return (listing.groupBy("side", "container").agg(
                F.count(F.lit(1)).alias("files"),
                F.coalesce(F.sum(size), F.lit(0).cast("bigint")).alias("total_bytes"),
                F.count_if(size == 0).alias("empty_files"),
                F.count_if(size.isNull()).alias("unknown_size"),
                F.max("modified_at").alias("last_modified"))
            .orderBy("side", "container"))


def presence(listing: DataFrame) -> DataFrame:
    """Per (container, name): whether it is local, remote, and the size on each side."""
    local = F.col("side") == "local"
    remote = F.col("side") == "remote"
    return listing.groupBy(*FILE_KEY).agg(
        (F.count_if(local) > 0).alias("on_local"),
        (F.count_if(remote) > 0).alias("on_remote"),
        F.max(F.when(local, F.col("size_bytes"))).alias("local_size"),
        F.max(F.when(remote, F.col("size_bytes"))).alias("remote_size"))


def reconcile(listing: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """MATCH, DIFFER, LOCAL ONLY or REMOTE ONLY per file; NOT FOUND for expected names on
    neither side. A NULL size on either side counts as different."""
    p = presence(listing)
    status = (F.when(F.col("on_local") & F.col("on_remote"),
                     F.when(F.col("local_size") == F.col("remote_size"), "MATCH").otherwise("DIFFER"))
              .when(F.col("on_local"), "LOCAL ONLY")
              .otherwise("REMOTE ONLY"))
    out = p.select(*FILE_KEY, "local_size", "remote_size", status.alias("status"))
    if expected is not None:
        missing = (expected.select(*FILE_KEY).distinct()
                   .join(p.select(*FILE_KEY), list(FILE_KEY), "left_anti")
                   .select(*FILE_KEY, F.lit(None).cast("bigint").alias("local_size"),
                           F.lit(None).cast("bigint").alias("remote_size"),
                           F.lit("NOT FOUND").alias("status")))
        out = out.unionByName(missing)
    return out


def only_local(listing: DataFrame) -> DataFrame:
    return (presence(listing).where(F.col("on_local") & ~F.col("on_remote"))
            .select(*FILE_KEY, F.col("local_size").alias("size_bytes")))


def only_remote(listing: DataFrame) -> DataFrame:
    return (presence(listing).where(F.col("on_remote") & ~F.col("on_local"))
            .select(*FILE_KEY, F.col("remote_size").alias("size_bytes")))


def in_both(listing: DataFrame) -> DataFrame:
    return presence(listing).where(F.col("on_local") & F.col("on_remote")).select(*FILE_KEY)


def publish_plan(listing: DataFrame, overwrite: bool = True, suffix: str | None = None) -> DataFrame:
    """Local files to copy to the remote side: action 'copy', or 'skip' when not overwriting
    a file the remote already has. Remote-only files never appear."""
    p = presence(listing).where(F.col("on_local"))
    if suffix:
        p = p.where(F.lower(F.col("name")).endswith(suffix.lower()))
    action = F.lit("copy") if overwrite else F.when(F.col("on_remote"), "skip").otherwise("copy")
    return p.select(*FILE_KEY, F.col("local_size").alias("size_bytes"), action.alias("action"))


def classify_files(listing: DataFrame) -> DataFrame:
    """Reader, raw table name and content type per listed file, and how many readable
    names of the same container map to the same table name."""
    files = listing.select(*FILE_KEY).distinct()
    ext = file_extension(F.col("name"))
    classified = files.select(
        *FILE_KEY,
        ext.alias("extension"),
        reader_for(ext).alias("reader"),
        raw_table_name(F.col("name")).alias("table_name"),
        content_type(ext).alias("content_type"))
    # One row per (container, table_name) of readable files: joined back without a
    # window, so a table name shared by many files is not gathered into one task.
    clash_counts = (classified.where(F.col("reader").isNotNull())
                    .groupBy("container", "table_name")
                    .agg(F.count(F.lit(1)).alias("_n")))
    return (classified.join(clash_counts, ["container", "table_name"], "left")
            .select(*FILE_KEY, "extension", "reader", "table_name", "content_type",
                    F.when(F.col("reader").isNull(), F.lit(0).cast("bigint"))
                    .otherwise(F.col("_n")).alias("clashes")))
