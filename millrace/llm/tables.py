"""Small helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.session import scratch_path


def texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone, a null text being an empty one."""
    # Python workers on this machine find the package where this process has found it.
    docs.sparkSession.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).parents[2]))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text"), F.lit("")).alias("text"))


FIRST = -(1 << 63)  # stands for a missing doc_id where rows are sorted or joined by it


def identified(docs: DataFrame) -> DataFrame:
    """``text`` as ``texts`` gives it, its document as ``id``, never null, and its hash as ``node``."""
    return texts(docs).select(F.coalesce("doc_id", F.lit(FIRST)).alias("id"), F.xxhash64("text").alias("node"), "text")


# A-Z are word characters here, so words keep their case.
SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The runs of ASCII letters, digits and all non-ASCII characters; none for an empty text."""
    return F.array_remove(F.split(text, SEPARATOR), "")


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the id's decimal text leaves the remainder ``fold``."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared scratch folder and read back: computed once, lineage cut."""
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def slices(batches: Iterable[pa.RecordBatch], limit: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows whose texts hold about ``limit`` bytes, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, end - start)
            start = end


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``values[start:start + length]`` one after the other."""
    ends = np.cumsum(lengths)
    if not len(ends):
        return values[:0]
    return values[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1])]


class WordMemo:
    """Remembers what a slow function gives for each word, as runs in one flat array.

    ``encode`` takes words and returns all their values in order, and how many each has.
    Words repeat so often that a task calls ``encode`` for few of them. The memo starts
    anew when it holds ``limit`` words, which bounds its memory.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = 400_000):
        self.encode, self.limit = encode, limit
        self._clear()

    def _clear(self) -> None:
        self.index: dict[str, int] = {}
        self.flat = np.zeros(0, np.int64)
        self.starts = np.zeros(0, np.int32)
        self.lengths = np.zeros(0, np.int32)

    def __call__(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All words' values in order, and how many each word has."""
        new = list(set(words).difference(self.index))
        if new and len(self.index) + len(new) > self.limit:
            self._clear()
            new = list(set(words))
        if new:
            values, lengths = self.encode(new)
            self.index.update(zip(new, range(len(self.index), len(self.index) + len(new)), strict=True))
            starts = len(self.flat) + np.cumsum(lengths) - lengths
            self.starts = np.concatenate([self.starts, starts.astype(np.int32)])
            self.lengths = np.concatenate([self.lengths, lengths.astype(np.int32)])
            self.flat = np.concatenate([self.flat, values])
        codes = np.fromiter(map(self.index.__getitem__, words), np.int32, len(words))
        lengths = self.lengths[codes].astype(np.int64)
        return gather(self.flat, self.starts[codes], lengths), lengths


def coded(split: pa.ListArray) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """The words of texts by their places in a list of distinct words; that list; each text's number of words.

    Empty words are left out of the texts.
    """
    lengths = np.diff(split.offsets.to_numpy())
    encoded = split.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    kept = codes != encoded.dictionary.index("").as_py()
    return codes[kept], encoded.dictionary, sums(kept, lengths)


def flat(runs: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All values in order, and how many each run has."""
    lengths = np.fromiter(map(len, runs), np.int64, len(runs))
    return np.fromiter((v for run in runs for v in run), np.int64, int(lengths.sum())), lengths


def sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values``, of the given lengths, zero for an empty run."""
    total = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]
