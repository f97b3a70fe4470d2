"""Writers at the edges: envelope outputs, mart exports and dataset publishing."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from millrace.functions import content_type, file_extension
from millrace.sources.files import path_exists


def write_envelopes(latest: DataFrame, root: str) -> None:
    """One JSON-Lines output per (source, endpoint), replacing only the outputs present.

    ``latest`` has source, endpoint, response_id, extracted_at, url, record_count and
    data (valid JSON text, kept as it is). Dynamic partition overwrite rewrites only the
    endpoints that have a new envelope; an endpoint whose newest fetch failed keeps its last
    good output.
    """
    about = F.to_json(F.struct("extracted_at", "source", "endpoint", "url", "record_count"))
    # A line break in JSON text is always outside of its strings.
    envelope = F.concat(F.rtrim(about, F.lit("}")), F.lit(',"data":'), F.translate("data", "\r\n", "  "), F.lit("}"))
    (latest.select("source", "endpoint", envelope.alias("value"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("source", "endpoint").text(root))


def export_dataset(df: DataFrame, root: str, name: str) -> tuple[str, int, int]:
    """Write ``df`` as the Parquet dataset ``root/<name>``, replacing the old export.

    Returns (name, rows written, columns); rows are counted while writing.
    """
    obs = Observation(f"export_{name}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(f"{root}/{name}")
    return name, int(obs.get["rows"]), len(df.columns)


EXPORT_SCHEMA = "mart string, rows_written bigint, columns bigint"


def export_datasets(spark: SparkSession, datasets: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Export each DataFrame; one (mart, rows_written, columns) row per dataset."""
    rows = [export_dataset(df, root, name) for name, df in datasets.items()]
    return spark.createDataFrame(rows, EXPORT_SCHEMA)


def publish_datasets(spark: SparkSession, names: Sequence[str], src_root: str, dst_root: str,
                     overwrite: bool = True, fmt: str = "parquet") -> DataFrame:
    """Copy datasets from one storage root to another; never deletes at the target.

    Rows are moved, not bytes: each dataset is read and written by Spark, so the copy
    is distributed and works between any two Hadoop file systems. With ``overwrite``
    false an existing target is left as it is. One outcome row per dataset.
    """
    out = []
    for name in names:
        target = f"{dst_root}/{name}"
        try:
            if not overwrite and path_exists(spark, target):
                out.append((name, "skipped", None, None))
                continue
            df = spark.read.format(fmt).load(f"{src_root}/{name}")
            obs = Observation(f"publish_{len(out)}")
            df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").format(fmt).save(target)
            out.append((name, "copied", int(obs.get["rows"]), None))
        except Exception as exc:  # one failed dataset does not stop the others
            out.append((name, "failed", None, f"{type(exc).__name__}: {str(exc)[:300]}"))
    return spark.createDataFrame(out, "name string, outcome string, rows bigint, error string")


COPY_SCHEMA = ("container string, name string, outcome string, bytes bigint, size_bytes bigint, sha256 string, "
               "content_type string, error string")


def copy_files(plan: DataFrame, source_root: str, target_root: str, piece: int = 1 << 23) -> DataFrame:
    """Carry out a publish plan: copy each file marked 'copy' to the target root, delete nothing.

    ``plan`` has container, name and action; the roots are URIs of storage that all
    executors reach. Files are dealt out to tasks and streamed in pieces, so their size
    doesn't matter. A retried task copies its files again. One outcome per file: copied,
    skipped or failed, with the bytes copied, and the size and checksum that the target's
    file has afterwards. Store the result before using it twice, or the files are copied twice.
    """

    def copy(source: fs.FileSystem, source_path: str, target: fs.FileSystem, path: str, kind: str) -> tuple[int, str]:
        copied, digest = 0, hashlib.sha256()
        with source.open_input_stream(source_path) as read:
            target.create_dir(path.rpartition("/")[0])
            with target.open_output_stream(path, metadata={"Content-Type": kind}) as write:
                while data := read.read(piece):
                    copied += write.write(data)
                    digest.update(data)
        return copied, digest.hexdigest()

    def read_back(target: fs.FileSystem, path: str) -> tuple[int, str]:
        size, digest = 0, hashlib.sha256()
        with target.open_input_stream(path) as read:
            while data := read.read(piece):
                size += len(data)
                digest.update(data)
        return size, digest.hexdigest()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        source, source_folder = fs.FileSystem.from_uri(source_root)
        target, target_folder = fs.FileSystem.from_uri(target_root)
        for batch in batches:
            rows = []
            for r in batch.itertuples(index=False):
                path = f"{target_folder}/{r.container}/{r.name}"
                outcome, copied, held, error = "skipped", None, (None, None), None
                try:
                    if r.action == "copy":
                        sent = copy(source, f"{source_folder}/{r.container}/{r.name}", target, path, r.kind)
                        outcome, copied = "copied", sent[0]
                    held = read_back(target, path)
                    if r.action == "copy" and held != sent:
                        raise OSError("the target holds other bytes than were sent")
                except Exception as exc:  # one failed file does not stop the others
                    outcome, error = "failed", f"{type(exc).__name__}: {str(exc)[:300]}"
                rows.append((r.container, r.name, outcome, copied, *held, r.kind, error))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in COPY_SCHEMA.split(", ")]).astype(
                {"bytes": "Int64", "size_bytes": "Int64"})

    tasks = int(plan.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    files = plan.select("container", "name", "action", content_type(file_extension(F.col("name"))).alias("kind"))
    return files.repartition(tasks).mapInPandas(run, COPY_SCHEMA)
