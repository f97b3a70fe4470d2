"""Lines that documents share, kept only in the first document that holds them.

Every line's hash is sorted together with its document and place, in ranges that tasks
stream one by one: the document that a hash begins with keeps the line, all later ones
lose it. The result is a compressed bitmap of the lines to keep for each document, so
the texts take no part in the search and can be cut wherever they are read next.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.tables import FIRST, identified, slices, stored

SHORTEST = 10  # code points of a line that counts as a copy

HASHED = "id long, node long, n_lines long, place array<int>, hash array<long>, check array<long>"
SORTED = pa.schema([("id", pa.int64()), ("node", pa.int64()), ("place", pa.int32()),
                    ("hash", pa.int64()), ("check", pa.int64())])


def _hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The 128-bit hashes of each text's lines, but for short ones, without outer blanks and A-Z in lower case."""
    for batch in slices(batches):
        n_lines, ends, places, digests = [], [0], [], []
        for text in batch.column("text").cast(pa.binary()).to_pylist():
            lines = text.lower().split(b"\n")  # of bytes, only A-Z change
            for place, line in enumerate(lines):
                key = line.strip()
                if len(key) >= SHORTEST and (len(key) >= 4 * SHORTEST or len(key.decode(errors="replace")) >= SHORTEST):
                    places.append(place)
                    digests.append(xxhash.xxh3_128_digest(key))
            n_lines.append(len(lines))
            ends.append(len(places))
        halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
        runs = [np.asarray(places, np.int32), halves[:, 0].copy(), halves[:, 1].copy()]
        offsets = pa.array(ends, pa.int32())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("node"), pa.array(n_lines, pa.int64()),
             *(pa.ListArray.from_arrays(offsets, pa.array(run)) for run in runs)],
            ["id", "node", "n_lines", "place", "hash", "check"])


def _stream_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From lines sorted by hash, document and place: those whose hash began in an earlier document.

    Their hash is left out. What this range can't decide keeps it: the lines of the range's
    very first document, as its hash may have begun in the range before. The first line of
    the range's last hash is told with it, without a place.
    """
    last, opening = None, None  # hash and first document of the hash that is being read; those of the range's first
    for batch in batches:
        if not batch.num_rows:
            continue
        ids, nodes, places, hashes, checks = (batch.column(c).to_numpy(zero_copy_only=False) for c in SORTED.names)
        begins = np.ones(len(ids), bool)
        begins[1:] = (hashes[1:] != hashes[:-1]) | (checks[1:] != checks[:-1])
        if last and last[:2] == (hashes[0], checks[0]):
            begins[0] = False
        starts = np.flatnonzero(begins)
        # The run before the batch's first start goes on from the batch before.
        firsts = np.concatenate([[last[2] if last else 0], ids[starts]])[np.cumsum(begins)]
        opening = opening or (hashes[0], checks[0], ids[0])
        undecided = (hashes == opening[0]) & (checks == opening[1]) & (ids == opening[2])
        last = (hashes[-1], checks[-1], firsts[-1])
        out = (ids != firsts) | undecided
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[out]), pa.array(nodes[out]), pa.array(places[out]),
             pa.array(hashes[out], mask=~undecided[out]), pa.array(checks[out], mask=~undecided[out])], schema=SORTED)
    if last:
        yield pa.RecordBatch.from_pylist(
            [{"id": last[2], "node": None, "place": None, "hash": last[0], "check": last[1]}], schema=SORTED)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bitmaps = []
        for n_lines, dropped in zip(*(batch.column(c).to_pylist() for c in ("n_lines", "dropped")), strict=True):
            keep = np.ones(n_lines, bool)
            keep[dropped] = False
            bitmaps.append(zlib.compress(np.packbits(keep).tobytes(), 1))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("node"), batch.column("n_lines"), pa.array(bitmaps, pa.binary())],
            ["id", "node", "n_lines", "keep"])


def line_bitmaps(docs: DataFrame) -> DataFrame:
    """``id``, ``node``, ``n_lines`` and ``keep`` for each document: a compressed bitmap of the lines to keep.

    A line is compared without its outer blanks and with A-Z in lower case, if that leaves
    ten code points or more. Of the documents that hold it, the one with the least id keeps
    all its copies. Null and empty texts have one empty line. Rows without an id count as one
    document before all others; rows with equal ids also count as one, and equal rows share
    a bitmap. ``unpacked`` reads a bitmap.

    A line that is in very many documents is spread over several ranges, as these are cut
    by document too; only the first document of each range then needs a second look.
    """
    hashed = stored(identified(docs).mapInArrow(_hash_lines, HASHED), "lines")
    order = ["hash", "check", "id", "node", "place"]
    lines = hashed.select("id", "node", F.inline(F.arrays_zip("place", "hash", "check")))
    found = stored(lines.repartitionByRange("hash", "check", "id").sortWithinPartitions(*order).mapInArrow(
        _stream_repeats, "id long, node long, place int, hash long, check long"), "repeats")
    # A few rows for each range.
    undecided = found.where(F.col("hash").isNotNull())
    least = undecided.groupBy("hash", "check").agg(F.min("id").alias("least"))
    later = undecided.where(F.col("place").isNotNull()).join(least, ["hash", "check"]).where("id > least")
    dropped = found.where(F.col("hash").isNull()).select("id", "node", "place").union(
        later.select("id", "node", "place"))
    return (hashed.select("id", "node", "n_lines", F.lit(None).cast("int").alias("place"))
            .unionByName(dropped.withColumn("n_lines", F.lit(None).cast("long")))
            .groupBy("id", "node").agg(F.max("n_lines").alias("n_lines"), F.collect_list("place").alias("dropped"))
            .mapInArrow(_pack, "id long, node long, n_lines long, keep binary"))


def unpacked(keep: bytes, n_lines: int) -> np.ndarray:
    """Whether each line stays."""
    return np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), count=n_lines).astype(bool)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        dropped, digests = [], []
        columns = (batch.column("text").cast(pa.binary()), batch.column("n_lines"), batch.column("keep"))
        for text, n_lines, keep in zip(*(c.to_pylist() for c in columns), strict=True):
            kept = unpacked(keep, n_lines)
            dropped.append(n_lines - int(kept.sum()))
            digests.append(hashlib.sha256(b"\n".join(compress(text.split(b"\n"), kept))).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("n_lines"), pa.array(dropped, pa.int64()), pa.array(digests, pa.string())],
            ["doc_id", "n_lines", "n_dropped", "kept_sha256"])


def kept_digests(docs: DataFrame) -> DataFrame:
    """Each document's number of lines, how many it loses, and the SHA-256 of the lines that stay."""
    digests = identified(docs).join(line_bitmaps(docs), ["id", "node"]).select("id", "text", "n_lines", "keep").mapInArrow(
        _digest, "doc_id long, n_lines long, n_dropped long, kept_sha256 string")
    return digests.withColumn("doc_id", F.nullif("doc_id", F.lit(FIRST)))
