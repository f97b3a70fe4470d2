"""Exactly-once ingestion and notices of files arriving in a landing folder.

A file-source stream with a declared schema feeds a Parquet file sink. The stream's
checkpoint records which files were read and the sink's log records which batches
were committed, so a stop and restart neither skips nor repeats a file. Readers of the
target use ``spark.read.parquet(target)``, which honours the sink's log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from millrace.functions import file_extension, reader_for

# How often a continuously running ingest looks for new files.
POLL_SECONDS = 60
# Spark otherwise skips files a week older than the newest one: late deliveries count here.
MAX_FILE_AGE = "36500d"


def ingest_new_files(spark: SparkSession, landing: str, schema: T.StructType | str, target: str,
                     checkpoint: str, fmt: str = "parquet", once: bool = True,
                     poll_seconds: int = POLL_SECONDS, max_files_per_trigger: int | None = None,
                     **reader_options: str) -> StreamingQuery:
    """Append every new file of ``landing`` to the table at ``target`` exactly once.

    ``once`` processes what has arrived and stops (an ``availableNow`` trigger, for a
    scheduled run); otherwise the query keeps polling every ``poll_seconds``.
    """
    reader = spark.readStream.schema(schema).format(fmt).option("maxFileAge", MAX_FILE_AGE).options(**reader_options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _append(reader.load(landing), target, checkpoint, once, poll_seconds)


def _append(rows: DataFrame, target: str, checkpoint: str, once: bool, poll_seconds: int) -> StreamingQuery:
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("path", target).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=f"{poll_seconds} seconds")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


LISTING = "side string, container string, name string, size_bytes bigint, modified_at timestamp"


def notify_new_files(spark: SparkSession, listings: str, target: str, checkpoint: str, once: bool = True,
                     poll_seconds: int = POLL_SECONDS) -> StreamingQuery:
    """Append one notice per new data file of the landing folder to the table at ``target``.

    ``listings`` is a folder that file listings arrive in, as Parquet. Watched are local CSV,
    Parquet and JSON files of the container for raw data; none of them is opened. The
    checkpoint holds the names told so far, so neither a restart nor a listing that names a
    file again repeats a notice.
    """
    listed = spark.readStream.schema(LISTING).option("maxFileAge", MAX_FILE_AGE).parquet(listings)
    kind = reader_for(file_extension(F.col("name")))
    notices = (listed.where((F.col("side") == "local") & (F.col("container") == "raw") & kind.isNotNull())
               .select("name", kind.alias("format"), "size_bytes", "modified_at", (F.col("size_bytes") == 0).alias("is_empty"))
               .dropDuplicates(["name"]))
    return _append(notices, target, checkpoint, once, poll_seconds)
