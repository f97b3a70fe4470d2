"""Streaming jobs over departure-board envelopes.

``departures_state``: a continuously upserted table of each journey's latest state at
each stop. It is a merge-on-read table: every micro-batch writes its own latest row
per key into ``changes/batch_id=<id>`` (overwriting only that partition, so a replayed
batch rewrites the same rows), and readers take the newest row per key over the
compacted base and the later changes. Because "newest" is a maximum, arrival order
and replays cannot make an older observation win. The stream folds the changes into a
new base every ``COMPACT_EVERY`` batches.

``hourly delays``: keeps the same kind of table of the observations it has counted. Each
batch's newest rows are compared with those of earlier batches: where they win, the old
contribution is taken back and the new one counted. Windows are sums of these signed
deltas, so late or out-of-order polls move a departure between windows without any
being dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.operators import transit
from millrace.operators.transit import DELAYED_AFTER_MINUTES, normalise_mode
from millrace.streaming.files import MAX_FILE_AGE

KEY = ("journey_id", "stop_point_id")
STATE_FIELDS = ("observed_at", "state", "scheduled", "expected", "delay_minutes")
STATE_ORDER = ("observed_at", "expected", "state", "scheduled", "delay_minutes")
COMPACT_EVERY = 50  # batches


def observations(envelopes: DataFrame) -> DataFrame:
    """Departure observations with non-NULL ids (works on streaming and batch frames)."""
    stg = transit.stage_transit_departures(envelopes)
    return stg.where(F.col("journey_id").isNotNull() & F.col("stop_point_id").isNotNull())


def _newest(df: DataFrame, order: tuple[str, ...] = STATE_ORDER) -> DataFrame:
    """The row of each key that is the greatest by the fields of ``order``."""
    return df.groupBy(*KEY).agg(F.max(F.struct(*order)).alias("_r")).select(*KEY, "_r.*")


def _write_batch(rows: DataFrame, batch_id: int, path: str) -> None:
    """Write ``rows`` as the partition of this batch, replacing what an earlier try has left."""
    (rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def upsert_batch(batch: DataFrame, batch_id: int, table_root: str) -> None:
    """Write the batch's newest observation per key as change set ``batch_id``."""
    _write_batch(_newest(batch.withColumnRenamed("extracted_at", "observed_at")), batch_id, f"{table_root}/changes")
    if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
        compact_state(batch.sparkSession, table_root)


def _list_versions(spark: SparkSession, path: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("version="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def _rows(spark: SparkSession, changes: DataFrame, table_root: str, before: int | None = None) -> DataFrame:
    """Rows of the newest base and the changes after it, of batches earlier than ``before``."""
    versions = _list_versions(spark, f"{table_root}/base")
    if before is not None:
        changes = changes.where(F.col("batch_id") < before)
        versions = [v for v in versions if v < before]
    if not versions:
        return changes.drop("batch_id")
    base = spark.read.parquet(f"{table_root}/base/version={versions[-1]}")
    return changes.where(F.col("batch_id") > versions[-1]).drop("batch_id").unionByName(base)


def read_state(spark: SparkSession, table_root: str) -> DataFrame:
    """Current departures state: newest row per key over the base and later change sets."""
    changes = spark.read.parquet(f"{table_root}/changes")
    return _newest(_rows(spark, changes, table_root)).select(*KEY, *STATE_FIELDS)


def compact_state(spark: SparkSession, table_root: str, order: tuple[str, ...] = STATE_ORDER) -> int:
    """Fold the change sets into a new base version; returns the version (a batch id).

    Old versions and change sets stay on storage for a retention job to purge; readers
    skip them.
    """
    changes = spark.read.parquet(f"{table_root}/changes")
    latest_batch = changes.agg(F.max("batch_id")).first()[0]
    rows = _newest(_rows(spark, changes, table_root), order)
    # In the order of the keys, so that readers of a range of keys skip the rest.
    (rows.repartitionByRange(*KEY).sortWithinPartitions(*KEY)
     .write.mode("overwrite").parquet(f"{table_root}/base/version={latest_batch}"))
    return int(latest_batch)


def run_departures_state(spark: SparkSession, source: str, envelope_schema, table_root: str,
                         checkpoint: str, once: bool = True, poll_seconds: int = 60) -> StreamingQuery:
    """Stream envelope files from ``source`` into the departures state table."""
    stream = observations(spark.readStream.schema(envelope_schema).option("maxFileAge", MAX_FILE_AGE).parquet(source))
    writer = (stream.writeStream
              .foreachBatch(lambda df, bid: upsert_batch(df, bid, table_root))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=f"{poll_seconds} seconds")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


# -- hourly delay windows ------------------------------------------------------

# Fields of a counted observation; the greatest by them, in this order, is the newest.
COUNTED = ("extracted_at", "expected", "stop_name", "line_id", "line_designation", "transport_mode", "destination",
           "state", "scheduled")
DELTAS = "window_us bigint, transport_mode string, sign bigint, delayed bigint, delay_us bigint, with_delay bigint"


def _epoch_ntz():
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _contribution(row: str, sign: int, delayed_after_minutes: float) -> F.Column:
    """What the observation ``row`` adds to its window, or takes back with a ``sign`` of -1."""
    scheduled = F.col(f"{row}.scheduled")
    delay_us = F.timestamp_diff("MICROSECOND", scheduled, F.col(f"{row}.expected"))
    delayed = F.coalesce(delay_us > int(delayed_after_minutes * 60_000_000), F.lit(False))
    return F.struct(
        F.timestamp_diff("MICROSECOND", _epoch_ntz(), F.date_trunc("hour", scheduled)).alias("window_us"),
        normalise_mode(F.col(f"{row}.transport_mode")).alias("transport_mode"),
        F.lit(sign).cast("bigint").alias("sign"),
        (delayed.cast("bigint") * sign).alias("delayed"),
        (delay_us * sign).alias("delay_us"),
        (delay_us.isNotNull().cast("bigint") * sign).alias("with_delay"))


def count_batch(batch: DataFrame, batch_id: int, table_root: str,
                delayed_after_minutes: float = DELAYED_AFTER_MINUTES) -> None:
    """Write this batch's net change per (window, mode) as change set ``batch_id``.

    Only earlier batches are looked up and only this batch's partitions are replaced, so a
    replayed batch writes the same rows. The deltas hold one row per window and mode
    updated in a batch, not one per departure.
    """
    spark = batch.sparkSession
    newest = _newest(batch, COUNTED)
    _write_batch(newest, batch_id, f"{table_root}/changes")
    # A table without rows yet has no file to take the columns from.
    changes = spark.read.schema(newest.schema.add("batch_id", "long")).parquet(f"{table_root}/changes")
    now = changes.where(F.col("batch_id") == batch_id).select(*KEY, F.struct(*COUNTED).alias("now"))
    # Of the earlier rows only the range of the batch's journeys is read, and only its keys are shuffled.
    least, greatest = now.agg(F.min("journey_id"), F.max("journey_id")).first()
    journeys = F.col("journey_id").between(F.lit(least).cast("long"), F.lit(greatest).cast("long"))
    earlier = _rows(spark, changes, table_root, before=batch_id).where(journeys).join(now.select(*KEY), list(KEY), "left_semi")
    before = earlier.groupBy(*KEY).agg(F.max(F.struct(*COUNTED)).alias("before"))
    moved = now.join(before, list(KEY), "left").where(F.col("before").isNull() | (F.col("now") > F.col("before")))
    taken_back = F.when(F.col("before").isNotNull(), _contribution("before", -1, delayed_after_minutes))
    deltas = moved.select(F.inline(F.array_compact(F.array(_contribution("now", 1, delayed_after_minutes), taken_back))))
    net = deltas.where(F.col("window_us").isNotNull()).groupBy("window_us", "transport_mode").agg(
        *[F.sum(c).alias(c) for c in ("sign", "delayed", "delay_us", "with_delay")])
    _write_batch(net, batch_id, f"{table_root}/deltas")
    if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
        compact_state(spark, table_root, COUNTED)


def read_hourly(spark: SparkSession, table_root: str) -> DataFrame:
    """Hourly windows per mode: departures, delayed and mean delay from the signed deltas.

    Delays are summed as integer microseconds, so retractions cancel exactly.
    """
    d = spark.read.schema(DELTAS).parquet(f"{table_root}/deltas")
    agg = d.groupBy("window_us", "transport_mode").agg(
        F.sum("sign").alias("departures"), F.sum("delayed").alias("delayed"),
        F.sum("delay_us").alias("_delay_us"), F.sum("with_delay").alias("_with_delay"))
    start = F.timestamp_add("MICROSECOND", F.col("window_us"), _epoch_ntz())
    return (agg.where(F.col("departures") > 0).select(
        start.alias("window_start"),
        F.timestamp_add("HOUR", F.lit(1), start).alias("window_end"),
        "transport_mode", "departures", "delayed",
        F.when(F.col("_with_delay") > 0, F.col("_delay_us") / F.col("_with_delay") / 60_000_000.0)
        .alias("avg_delay_minutes"))
        .orderBy("window_start", F.asc_nulls_last("transport_mode")))


def run_hourly_delays(spark: SparkSession, source: str, envelope_schema, table_root: str,
                      checkpoint: str, once: bool = True, poll_seconds: int = 60) -> StreamingQuery:
    """Stream envelope files from ``source`` into the hourly delay deltas table."""
    stream = observations(spark.readStream.schema(envelope_schema).option("maxFileAge", MAX_FILE_AGE).parquet(source))
    writer = (stream.writeStream
              .foreachBatch(lambda df, bid: count_batch(df, bid, table_root))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=f"{poll_seconds} seconds")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query
