"""SentencePiece encoding and decoding with a unigram lexicon.

Ordinary documents are encoded in place: blanks bound the words, and the best path of a
text is that of its words, which the library finds. A giant document is cut into chunks that any task can take:

1. each chunk yields a transfer matrix: the best score from each state at its start to
   each state at its end, a state being how far the piece across the boundary reaches in;
2. max-plus products, which are associative, give the scores that enter each chunk;
3. with these, each chunk traces its paths back on its own, one per state at its end;
4. the states that fit together, read from the end, give the document's ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.lexicon import BLANK, NONE, Lexicon, load
from millrace.llm.tables import WordMemo, flat, gather, slices, stored, sums, texts

ENCODED = "doc_id long, n_tokens long, ids array<int>"
DECODED = f"{ENCODED}, text string"


def shared_model(docs: DataFrame, path: str) -> Broadcast[bytes]:
    """The bytes of a model file (a few megabytes) for every task."""
    with open(path, "rb") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, model: str, chunk: int = 1 << 16, decoded: bool = False) -> DataFrame:
    """Token ids of every whole text; an empty text has none.

    Texts of more than ``chunk`` characters are encoded in chunks of that size. ``decoded``
    adds what ``decode`` would, in the same pass and so without further workers.
    """
    shared = shared_model(docs, model)
    docs = texts(docs)
    giant = F.char_length("text") > chunk

    def short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = load(shared.value)
        memo = WordMemo(lambda words: flat(lexicon.library.encode(words, num_threads=1)))
        for batch in slices(batches, 1 << 21):
            rows = [lexicon.words(lexicon.written(t)) for t in batch.column("text").to_pylist()]
            ids, per_word = memo([w for row in rows for w in row])
            counts = sums(per_word, np.fromiter(map(len, rows), np.int64, len(rows)))
            offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            encoded = pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts), pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))],
                names=["doc_id", "n_tokens", "ids"])
            yield from _spell(lexicon, encoded) if decoded else [encoded]

    giants = _encode_giants(docs.where(giant), shared, chunk)
    return (docs.where(~giant).mapInArrow(short, DECODED if decoded else ENCODED)
            .unionByName(decode(giants, model) if decoded else giants))


def transfer(lexicon: Lexicon, text: str, size: int) -> np.ndarray:
    """Best scores from each entry to each exit of a chunk, given with the characters after it."""
    states = lexicon.longest
    # Behind the first word that begins past all entries, every path is the same.
    meet = next((i for i in range(states, size) if text[i] == BLANK != text[i - 1]), size)
    head, tail = text[:meet] if meet < size else text, text[meet:]
    rows = np.full((states, states), NONE, np.int64)
    after = lexicon.search(tail, [0], size - meet)[0][size - meet:] if meet < size else None
    for state in range(min(states, len(text) + 1)):
        best = lexicon.search(head, [NONE] * state + [0], meet)[0]
        ends = np.array(after if after else best[size:], np.int64)[:states]
        if after:
            ends = np.where(ends == NONE, NONE, ends + best[meet])
        rows[state, :len(ends)] = ends
    return rows


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Max-plus products of matrices, or of stacks of them; ``NONE`` stands for minus infinity."""
    a, b = a[..., :, :, None], b[..., None, :, :]
    return np.where((a == NONE) | (b == NONE), NONE, a + b).max(axis=-2)


def before_each(matrices: np.ndarray) -> np.ndarray:
    """For each matrix the product of all before it, from those of neighbouring pairs, level by level."""
    out = np.full_like(matrices, NONE)
    out[0, range(matrices.shape[1]), range(matrices.shape[1])] = 0  # what changes nothing
    if len(matrices) > 1:
        half = len(matrices) // 2
        left, right = matrices[0:2 * half:2], matrices[1:2 * half:2]
        parts = [slice(n, n + 64) for n in range(0, half, 64)]
        pairs = np.concatenate([product(left[p], right[p]) for p in parts])
        if len(matrices) % 2:
            pairs = np.concatenate([pairs, matrices[-1:]])
        out[0::2] = before_each(pairs)
        out[1::2] = np.concatenate([product(out[0:2 * half:2][p], left[p]) for p in parts])
    return out


def _encode_giants(docs: DataFrame, shared: Broadcast[bytes], chunk: int) -> DataFrame:
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        states = load(shared.value).longest
        for batch in batches:
            for row, doc_id, text in zip(batch["row"], batch["doc_id"], batch["text"], strict=True):
                text = Lexicon.written(text)
                starts = range(0, len(text), chunk)
                yield pd.DataFrame({
                    "row": row, "doc_id": pd.array([doc_id] * len(starts), "Int64"), "n": range(len(starts)),
                    "size": [min(chunk, len(text) - s) for s in starts],
                    "text": [text[s:s + chunk + states - 1] for s in starts]})

    def matrices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lexicon = load(shared.value)
        for batch in batches:
            batch["matrix"] = [transfer(lexicon, t, s).ravel()
                               for t, s in zip(batch["text"], batch["size"], strict=True)]
            yield batch[["row", "n", "matrix"]]

    def scan(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("n")
        states = load(shared.value).longest
        matrices = np.stack(group["matrix"]).reshape(-1, states, states)
        # A text is entered at its beginning alone.
        return pd.DataFrame({"row": group["row"], "n": group["n"], "entering": list(before_each(matrices)[:, 0])})

    def trace(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lexicon = load(shared.value)
        for batch in batches:
            for row in batch.itertuples(index=False):
                entering = [int(v) for v in row.entering][:len(row.text) + 1]
                best, back = lexicon.search(row.text, entering, row.size)
                ends = [e for e in range(row.size, min(len(best), row.size + lexicon.longest)) if best[e] != NONE]
                paths = [lexicon.path(row.text, back, e) for e in ends]
                yield pd.DataFrame({
                    "row": row.row, "doc_id": pd.array([row.doc_id] * len(ends), "Int64"), "n": row.n,
                    "exit": [e - row.size for e in ends], "entry": [p[1] for p in paths],
                    "ids": [p[0] for p in paths]})

    def join(group: pd.DataFrame) -> pd.DataFrame:
        by_end = {(n, e): (entry, ids) for n, e, entry, ids
                  in zip(group["n"], group["exit"], group["entry"], group["ids"], strict=True)}
        state, parts = 0, []
        for n in range(group["n"].max(), -1, -1):
            state, ids = by_end[n, state]
            parts.append(ids)
        ids = np.concatenate(parts[::-1])
        return pd.DataFrame({"doc_id": group["doc_id"].head(1).astype("Int64"), "n_tokens": len(ids), "ids": [ids]})

    # Stored, so that each row keeps its number if a task runs again.
    chunks = stored(docs.withColumn("row", F.monotonically_increasing_id())
                    .mapInPandas(cut, "row long, doc_id long, n int, size int, text string"), "chunks")
    spread = chunks.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "row", "n")
    entering = (spread.mapInPandas(matrices, "row long, n int, matrix array<long>")
                .groupBy("row").applyInPandas(scan, "row long, n int, entering array<long>"))
    return (spread.join(entering, ["row", "n"])
            .mapInPandas(trace, "row long, doc_id long, n int, exit int, entry int, ids array<int>")
            .groupBy("row").applyInPandas(join, ENCODED))


def _spell(lexicon: Lexicon, whole: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Adds the texts of encoded rows, a few hundred rows at a time."""
    lengths = np.fromiter(map(len, lexicon.surface), np.int64, len(lexicon.surface))
    starts = np.cumsum(lengths) - lengths
    joined = np.frombuffer(b"".join(lexicon.surface), np.uint8)
    for at in range(0, whole.num_rows, 256):
        batch = whole.slice(at, 256)
        ids = batch.column("ids").flatten().to_numpy()
        counts = np.diff(batch.column("ids").offsets.to_numpy())
        spelt = gather(joined, starts[ids], lengths[ids]).tobytes()
        ends = np.cumsum(sums(lengths[ids], counts)).tolist()
        # The first blank is the one that encoding puts in front.
        decoded = [spelt[a:b].decode("utf-8", "replace")[1:] for a, b in zip([0, *ends], ends, strict=False)]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.string())],
                                         names=[*batch.schema.names, "text"])


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """Adds ``text``, the text that the ids spell.

    It is the encoded text again, except that a ``▁`` in it becomes a blank. Bytes that
    form no valid UTF-8 become replacement characters.
    """
    shared = shared_model(encoded, model)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _spell(load(shared.value), batch)

    return encoded.mapInArrow(spell, DECODED)
