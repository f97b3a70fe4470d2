"""From raw documents to token ids: the stages that prepare a corpus for training.

Each stage takes the documents that the one before it has kept, and the folder of the raw
tables. All but the last return documents with all their columns.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.decontamination import find_leaks
from millrace.llm.near_duplicates import near_duplicates
from millrace.llm.quality_model import quality, train
from millrace.llm.sentencepiece_codec import encode
from millrace.llm.tables import FIRST, stored
from millrace.sources.tables import read_raw

MIN_QUALITY = 0.3


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality model, trained on the labelled ones, rejects."""
    model = train(docs, read_raw(spark, root, "labels"))
    return docs.where(quality(model, F.col("text")) >= MIN_QUALITY)


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a key of id and text, in a column named like no other."""
    name = max(docs.columns, key=len) + "_key"
    return docs.withColumn(name, _key(F.col("doc_id"), F.xxhash64(F.coalesce("text", F.lit(""))))), name


def _key(doc_id: Column, node: Column) -> Column:
    return F.struct(F.coalesce(doc_id.cast("long"), F.lit(FIRST)).alias("id"), node.alias("node"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the least id of each group of near-duplicates."""
    keyed, name = _keyed(docs)
    # Of equal ids in one group, the text with the least hash stays.
    kept = (near_duplicates(docs).where(F.col("doc_id").eqNullSafe(F.col("class_id"))).groupBy("class_id", "group")
            .agg(F.min("node").alias("node")).select(_key(F.col("class_id"), F.col("node")).alias(name)))
    return keyed.join(kept, name, "left_semi").dropDuplicates([name]).drop(name)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that hold a question of the benchmark, with the same or other numbers."""
    keyed, name = _keyed(docs)
    leaks = (find_leaks(docs, read_raw(spark, root, "benchmark"))
             .select(_key(F.col("doc_id"), F.col("text_hash")).alias(name)).distinct())
    return keyed.join(leaks, name, "left_anti").drop(name)


def encode_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode(docs, model, decoded=True)


STAGES = [
    ("quality", keep_good_documents),
    ("near-duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` under ``root``, each result written before the next reads it."""
    docs = read_raw(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name)
    return docs
