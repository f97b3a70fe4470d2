"""Distributed 1-based ranking over a total order.

A window without ``partitionBy`` would move every row into one task. Instead the rows
are range-partitioned on the sort keys (balanced by sampling, so a hot key value is
split by the tie-breaking keys), sorted within each partition and checkpointed to the
shared checkpoint folder. The checkpoint fixes the partition contents, so the small
per-partition row counts and the rows themselves come from the same data. A
partition's offset is the number of rows in the partitions before it; the rank is
offset + position inside the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.session import checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank",
                num_partitions: int | None = None) -> DataFrame:
    """Add ``rank_col`` = 1-based position of each row under ``order``.

    Rows equal on every sort key get consecutive ranks in arbitrary order. The output
    is ordered by rank.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order)
              .sortWithinPartitions(*order)
              .checkpoint(eager=True))
    tagged = (ranged.withColumn("_rank_mid", F.monotonically_increasing_id())
              .withColumn("_rank_pid", F.shiftright("_rank_mid", _ROW_BITS)))
    counts = tagged.groupBy("_rank_pid").agg(F.count(F.lit(1)).alias("_rank_n"))
    # One row per partition: bounded by the partition count, so this window and the
    # broadcast below stay small whatever the data size.
    offsets = counts.select(
        "_rank_pid",
        (F.sum("_rank_n").over(Window.orderBy("_rank_pid")) - F.col("_rank_n")).alias("_rank_offset"))
    row_in_part = F.col("_rank_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (tagged.join(F.broadcast(offsets), "_rank_pid")
            .withColumn(rank_col, (F.col("_rank_offset") + row_in_part + 1).cast("bigint"))
            .drop("_rank_pid", "_rank_mid", "_rank_offset"))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` with their 1-based rank.

    Planned as a partial top-k per partition plus a final merge of at most
    ``k * partitions`` rows, so no task sees more than that.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order``.

    ``row_number() <= k`` lets Spark insert a per-partition group limit before the
    shuffle, so a hot group ships at most ``k`` rows from each input partition.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("bigint"))
            .where(F.col(rank_col) <= k))
