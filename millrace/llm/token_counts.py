"""Token counts without tokens.

An Aho-Corasick automaton lists every place where a piece of the vocabulary ends. A
single pass over these matches keeps, per position, the best score and the piece count of
the path that has it; no path is stored. Ties fall as in ``lexicon``, so the counts are
those of the encoder.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millrace.llm.lexicon import NONE, Lexicon, load
from millrace.llm.sentencepiece_codec import shared_model
from millrace.llm.tables import WordMemo, flat, slices, sums, texts


class Counter:
    """Counts the ids of the best path through a word."""

    def __init__(self, lexicon: Lexicon):
        self.lexicon = lexicon
        self.automaton = ahocorasick.Automaton()
        for piece, score in lexicon.scores.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()

    def count(self, word: str) -> int:
        pieces: list[list[tuple[int, int]]] = [[] for _ in range(len(word) + 1)]
        for last, piece in self.automaton.iter(word):
            pieces[last + 1].append(piece)
        best, counts = [0], [0]
        for end, char in enumerate(word, 1):
            top, n = NONE, 0
            for length, score in pieces[end]:  # the longest first, so only a better score replaces it
                if best[end - length] + score > top:
                    top, n = best[end - length] + score, counts[end - length] + 1
            if char not in self.lexicon.scores and best[-1] + self.lexicon.unknown_score > top:
                top = best[-1] + self.lexicon.unknown_score
                n = counts[-1] + (len(char.encode()) if self.lexicon.bytes else 1)
            best.append(top)
            counts.append(n)
        return counts[-1]


def token_counts(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every whole text; an empty text has none."""
    shared = shared_model(docs, model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = load(shared.value)
        counter = Counter(lexicon)
        memo = WordMemo(lambda words: flat([[counter.count(w)] for w in words]))
        for batch in slices(batches):
            rows = [lexicon.words(lexicon.written(t)) for t in batch.column("text").to_pylist()]
            per_word, _ = memo([w for row in rows for w in row])
            counts = sums(per_word, np.fromiter(map(len, rows), np.int64, len(rows)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts)], names=["doc_id", "n_tokens"])

    return texts(docs).mapInArrow(count, "doc_id long, n_tokens long")
