"""The best documents for each item of a query set, by the words that they share.

Documents are dealt over tasks, and each task searches its own with the Best Position
Algorithm: every term has a list of its documents by falling impact. The lists are read
from the top; a document found in one is looked up in all others, which tells its score
and marks its position there. The impacts at the ends of the gapless seen beginnings add
up to the most that any other document can score. Once that lies below the k-th best
score, the rest of the lists needs no look.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.tables import FIRST, identified, slices, stored

ITEM_BYTES = 1 << 22  # texts of the query set that are searched for at once, on average
HELD = 1 << 21  # postings that a task indexes at once
READ = 64  # positions of each list in the first step; every step takes twice as many

_WORD_BYTES = bytes(b + 32 if chr(b).isupper() else b if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def terms(text: bytes) -> list[bytes]:
    """The runs of ASCII letters, digits and all non-ASCII characters, A-Z in lower case."""
    return text.translate(_WORD_BYTES).split()


def _post(codes: dict[bytes, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each document's number of terms, and how often it holds the terms of the query set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            lengths, ends, found, times = [], [0], [], []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                all_terms = terms(text)
                counts = Counter(all_terms)
                known = counts.keys() & codes.keys()
                lengths.append(len(all_terms))
                found += [codes[t] for t in known]
                times += [counts[t] for t in known]
                ends.append(len(found))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(run, pa.int32())) for run in (found, times)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(lengths, pa.int64()), *lists],
                                             ["id", "n_terms", "term", "times"])
    return run


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    order = order[scores[order] > 0]
    return scores[order], ids[order]


class ImpactLists:
    """The postings of some documents, by term and falling impact, and by term and document.

    ``documents`` are places in ``ids``, which are in order; every posting is unique.
    """

    def __init__(self, ids: np.ndarray, documents: np.ndarray, codes: np.ndarray, impacts: np.ndarray, n_codes: int):
        self.ids = ids
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(codes, minlength=n_codes))])
        by_document = np.lexsort((documents, codes))
        self.documents = documents[by_document]
        by_impact = np.lexsort((-impacts[by_document], codes[by_document]))
        self.ranked, self.impacts = self.documents[by_impact], impacts[by_document][by_impact]
        self.positions = np.empty_like(by_impact)  # in the ranked list, of each posting by document
        self.positions[by_impact] = np.arange(len(by_impact))
        self.seen = np.zeros(len(by_impact), bool)
        self.scored = np.zeros(len(ids), bool)

    def search(self, codes: list[int], k: int, best: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The k best scores and ids among ``best`` and these documents; a score sums the terms' impacts."""
        lists = [(self.starts[c], self.starts[c + 1]) for c in codes if self.starts[c] < self.starts[c + 1]]
        ends = [start for start, _ in lists]  # where the part that is seen without a gap ends: the best positions
        marked, read, step = [], [], READ
        while True:
            most = sum(int(self.impacts[at]) for at, (_, stop) in zip(ends, lists, strict=True) if at < stop)
            if most == 0 or len(best[0]) == k and most < best[0][-1]:
                break
            new = np.unique(np.concatenate([self.ranked[at:min(at + step, stop)]
                                            for at, (_, stop) in zip(ends, lists, strict=True)]))
            new = new[~self.scored[new]]
            self.scored[new] = True
            read.append(new)
            scores = np.zeros(len(new), np.int64)
            for n, (start, stop) in enumerate(lists):
                places = np.minimum(np.searchsorted(self.documents[start:stop], new) + start, stop - 1)
                held = self.documents[places] == new
                positions = self.positions[places[held]]
                scores[held] += self.impacts[positions]
                self.seen[positions] = True
                marked.append(positions)
                while ends[n] < stop and self.seen[ends[n]]:
                    gaps = ~self.seen[ends[n]:min(ends[n] + step, stop)]
                    ends[n] += int(gaps.argmax()) if gaps.any() else len(gaps)
            best = _best(np.concatenate([best[0], scores]), np.concatenate([best[1], self.ids[new]]), k)
            step *= 2
        for positions in marked:
            self.seen[positions] = False
        for documents in read:
            self.scored[documents] = False
        return best


def _search(queries: list[tuple[int | None, list[int]]], weights: np.ndarray, n_documents: int, n_terms: int,
            k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each query's k best documents among all that a task gets."""

    def lists(batches: list[pa.RecordBatch]) -> ImpactLists:
        held = pa.Table.from_batches(batches).sort_by("id").combine_chunks()
        found, times = (held.column(c).combine_chunks() for c in ("term", "times"))
        documents = np.repeat(np.arange(held.num_rows), np.diff(found.offsets.to_numpy()))
        length = 100 - 50 + 50 * held.column("n_terms").to_numpy() * n_documents // n_terms
        codes, times = (np.asarray(c.flatten()).astype(np.int64) for c in (found, times))
        impacts = weights[codes] * (1_000_000_000 * times // (1000 * times + 20 * length[documents]))
        return ImpactLists(held.column("id").to_numpy(), documents, codes, impacts, len(weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch.column("term").flatten())
            if size > HELD:
                index = lists(held)
                best = [index.search(codes, k, b) for (_, codes), b in zip(queries, best, strict=True)]
                held, size = [], 0
        if held:
            index = lists(held)
            best = [index.search(codes, k, b) for (_, codes), b in zip(queries, best, strict=True)]
        for query, ((item, _), (scores, ids)) in enumerate(zip(queries, best, strict=True)):
            n = len(scores)
            yield pa.RecordBatch.from_arrays(
                [pa.array([query] * n, pa.int32()), pa.array([item] * n, pa.int64()), pa.array(ids), pa.array(scores)],
                ["query", "item_id", "doc_id", "score"])
    return run


def search(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the k best documents for each item's words.

    Scores are whole numbers: a term adds its rarity times a share that grows with its
    occurrences and falls with the document's length. Equal scores follow the ids, rows
    without an id first; repeated documents are all ranked. Items without a term, or whose
    terms no document has, give no row, nor do documents with the score 0. Equal items count
    once; different texts under one ``item_id`` are ranked each for itself.

    The texts of about 4 MB of items are searched for in one pass over the documents, so the
    terms sent to the tasks are few whatever the query set's size.
    """
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    n_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + n_bytes // ITEM_BYTES
    found = [_search_part(docs, items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part), k)
             for part in range(parts)]
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def _search_part(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    codes: dict[bytes, int] = {}
    queries = [(row.item_id, [codes.setdefault(t, len(codes)) for t in sorted(set(terms(row.text.encode())))])
               for row in items.collect()]
    postings = stored(identified(docs).select("id", "text").mapInArrow(
        _post(codes), "id long, n_terms long, term array<int>, times array<int>"), "postings")
    n_documents, n_terms = postings.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
    weights = np.zeros(len(codes), np.int64)
    for code, n in postings.select(F.explode("term").alias("term")).groupBy("term").count().collect():  # a row a term
        weights[code] = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1)))
    found = postings.mapInArrow(_search(queries, weights, n_documents, n_terms or 1, k),
                                "query int, item_id long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", F.nullif("doc_id", F.lit(FIRST)).alias("doc_id"), "score"))
