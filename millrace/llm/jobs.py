"""The text operators over the ``documents`` table of a landing root.

Vocabulary files are taken from the folder that the environment variable TOKENIZER_DIR
names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.context_mixing import score_texts
from millrace.llm.decontamination import find_leaks
from millrace.llm.fingerprints import fingerprints
from millrace.llm.lexical_search import search
from millrace.llm.license_scan import scan_licenses
from millrace.llm.line_dedup import kept_digests
from millrace.llm.near_duplicates import near_duplicates
from millrace.llm.quality_model import quality, train
from millrace.llm.sentencepiece_codec import encode
from millrace.llm.sharding import assign_shards, layout
from millrace.llm.tables import held_out
from millrace.llm.token_counts import token_counts
from millrace.llm.token_files import token_files
from millrace.sources.tables import read_raw

SHARDS = 16


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece ids of each document, and the text decoded from them."""
    return encode(read_raw(spark, root, "documents"), _vocabulary("piece_bpe_32k.model"), decoded=True)


def write_document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' ids as Arrow files and list each document's place in them."""
    return token_files(read_raw(spark, root, "documents"), _vocabulary("word_bpe_49k.json"))


def scan_document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences that each document names, for filtering by terms of use."""
    return scan_licenses(read_raw(spark, root, "documents"))


def fingerprint_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints for comparing documents without their texts."""
    return fingerprints(read_raw(spark, root, "documents"))


def count_document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Each document's number of SentencePiece tokens, for budgets and batching."""
    return token_counts(read_raw(spark, root, "documents"), _vocabulary("piece_bpe_32k.model"))


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Spread the documents over 16 shards, showing which would move to a 17th."""
    return assign_shards(read_raw(spark, root, "documents"), layout(SHARDS), layout(SHARDS + 1))


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """How well a model of the other documents predicts each; unlikely texts are often junk."""
    return score_texts(read_raw(spark, root, "documents"))


def find_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark questions and would spoil an evaluation."""
    return find_leaks(read_raw(spark, root, "documents"), read_raw(spark, root, "benchmark"))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates of each document."""
    return near_duplicates(read_raw(spark, root, "documents"))


def rate_document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of each document; a fifth of the labels is held out to check it."""
    docs, labels = read_raw(spark, root, "documents"), read_raw(spark, root, "labels")
    tested = held_out(F.col("doc_id"), 5, 0)
    model = train(docs, labels.where(~tested))
    return (docs.select("doc_id", tested.alias("held_out"), quality(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def search_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item, for tracing where it may come from."""
    return search(read_raw(spark, root, "documents"), read_raw(spark, root, "benchmark"))


def drop_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the lines that earlier ones hold, such as menus and notices."""
    return kept_digests(read_raw(spark, root, "documents"))
