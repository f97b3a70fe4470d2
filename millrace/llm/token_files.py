"""Token ids as Arrow files of equal-length sequences.

Documents are encoded in ascending id order and laid end to end, each closed by an end
id. A file holds that stream cut into rows of ``length`` ids:

* ``ids``: fixed-size list of unsigned integers, 16 bits wide where the vocabulary allows;
* ``mask``: fixed-size list of booleans, false where the last row is padded.

All rows are equally long, so row ``n`` lies at a known place of a record batch and is
read from a memory-mapped file without copying. Beside each file, ``<file>.index`` lists
its documents with their token counts.
"""

from __future__ import annotations

import functools
import os
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.tables import WordMemo, flat, slices, stored, sums, texts
from millrace.session import scratch_path

ROWS_PER_BATCH = 256
FILES = "part int, file string, n_documents long, n_ids long"
# A full stop or comma after a word is a token of its own, so the word is the same without it.
ENDS = re.compile(r"[.,](?<=[^\W_].)(?=[ \n]|\Z)")
INDEX = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64())])


@functools.lru_cache(maxsize=2)
def _encoder(definition: str) -> tuple[WordMemo, int]:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    # A special token stands apart from its neighbours, so words joined by one are encoded as if alone.
    mark_id, mark = next(((i, t.content) for i, t in tokenizer.get_added_tokens_decoder().items() if t.special), (-1, None))

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if mark is None or any(mark in w for w in words):
            return flat([e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)])
        texts = [mark.join([*words[n:n + 64], ""]) for n in range(0, len(words), 64)]
        ids = np.concatenate([e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)])
        marks = np.flatnonzero(ids == mark_id)
        return ids[ids != mark_id], np.diff(marks, prepend=-1) - 1

    return WordMemo(encode, limit=700_000), tokenizer.get_vocab_size()


def _words(text: str) -> list[str]:
    """Parts that are encoded alike alone and in the text; an empty one has no ids."""
    return ENDS.sub(r" \g<0>", text).replace("\n", " ").split(" ")


def _open(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(path)


class _Writer:
    """Appends ids to one file, full record batches first."""

    def __init__(self, path: str, length: int, width: np.dtype):
        self.length, self.width = length, width
        kind = pa.from_numpy_dtype(width)
        self.schema = pa.schema([("ids", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length))])
        fs, at = _open(path)
        self.sink = fs.open_output_stream(at)
        self.file = pa.ipc.new_file(self.sink, self.schema)
        self.rest, self.n_ids = np.zeros(0, width), 0

    def append(self, ids: np.ndarray) -> None:
        self.n_ids += len(ids)
        ids = np.concatenate([self.rest, ids.astype(self.width)])
        size = self.length * ROWS_PER_BATCH
        whole = len(ids) // size * size
        for start in range(0, whole, size):
            self._write(ids[start:start + size], size)
        self.rest = ids[whole:]

    def _write(self, ids: np.ndarray, used: int) -> None:
        columns = [pa.array(ids), pa.array(np.arange(len(ids)) < used)]
        self.file.write_batch(pa.record_batch(
            [pa.FixedSizeListArray.from_arrays(c, self.length) for c in columns], schema=self.schema))

    def close(self) -> None:
        if used := len(self.rest):
            self._write(np.concatenate([self.rest, np.zeros(-used % self.length, self.width)]), used)
        self.file.close()
        self.sink.close()


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, length: int = 2048,
                      end_id: int = 1) -> DataFrame:
    """Encode every whole text and write the files; returns one row per file.

    ``tokenizer`` is the path of a definition whose words end at white space. Rows with
    equal ids follow each other in the order of their texts' hashes; null ids come first.
    A task that runs again writes under a new name, and only files of finished tasks are
    listed, so a lost executor leaves no half-written file in the result.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo, vocabulary = _encoder(definition.value)
        fs, at = _open(folder)
        fs.create_dir(at, recursive=True)
        part = TaskContext.get().partitionId()
        path = f"{folder}/{part:06d}-{uuid.uuid4().hex[:8]}.arrow"
        writer = index = None
        n_documents = 0
        for batch in slices(batches):
            if writer is None:
                writer = _Writer(path, length, np.dtype(np.uint16 if vocabulary <= 1 << 16 else np.uint32))
                index_sink = fs.open_output_stream(_open(f"{path}.index")[1])
                index = pa.ipc.new_file(index_sink, INDEX)
            rows = [_words(t) for t in batch.column("text").to_pylist()]
            ids, per_word = memo([w for row in rows for w in row])
            n_ids = sums(per_word, np.fromiter(map(len, rows), np.int64, len(rows)))
            writer.append(np.insert(ids, np.cumsum(n_ids), end_id))
            index.write_batch(pa.record_batch([batch.column("doc_id"), pa.array(n_ids + 1)], schema=INDEX))
            n_documents += len(rows)
        if writer is not None:
            writer.close()
            index.close()
            index_sink.close()
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "file": [path],
                "n_documents": [n_documents], "n_ids": [writer.n_ids]})

    order = ["doc_id", F.xxhash64("text")]
    ordered = texts(docs).repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(ordered.mapInArrow(write, FILES), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """Read the written ids back: per document its place in the whole stream and a checksum.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the CRC-32 of its
    ids as little-endian 32-bit integers. Record batches are read one at a time.
    """
    # One row per file, so this window stays small.
    before = F.sum("n_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    placed = files.select("file", F.coalesce(before, F.lit(0)).alias("first"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, first in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                yield from _checksums(path, first)

    # A set number of tasks: by their bytes alone, these few rows would go to a single one.
    return (placed.repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")))
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def _checksums(path: str, first: int) -> Iterator[pa.RecordBatch]:
    fs, at = _open(path)
    with fs.open_input_file(f"{at}.index") as source:
        index = pa.ipc.open_file(source).read_all()
    counts = index.column("n_tokens").to_numpy()
    with fs.open_input_file(at) as source:
        file = pa.ipc.open_file(source)
        ids, batch, crcs = np.zeros(0, "<u4"), 0, []
        for count in counts:
            crc = 0
            while count:
                if not len(ids):
                    ids = file.get_batch(batch).column(0).flatten().to_numpy().astype("<u4")
                    batch += 1
                crc = zlib.crc32(ids[:count], crc)
                ids, count = ids[count:], max(0, count - len(ids))
            crcs.append(crc)
    starts = first + np.cumsum(counts) - counts
    yield pa.RecordBatch.from_arrays(
        [index.column("doc_id").combine_chunks(), pa.array(starts), pa.array(counts), pa.array(crcs, pa.int64())],
        names=["doc_id", "start", "n_tokens", "ids_crc32"])


def read_sequence(path: str, row: int) -> tuple[np.ndarray, pa.Array]:
    """Ids and mask of one row of a local file, as views into the mapped file."""
    file = pa.ipc.open_file(pa.memory_map(path))
    batch = file.get_batch(row // ROWS_PER_BATCH)
    ids, mask = (c[row % ROWS_PER_BATCH].values for c in batch.columns)
    return ids.to_numpy(), mask


def token_files(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Write the documents' ids to a fresh shared folder and describe them from the files."""
    folder = scratch_path(docs.sparkSession, "token-ids")
    return read_token_files(write_token_files(docs, tokenizer, folder, length, end_id))
