"""Text quality from a generalised additive model with pairwise interactions.

Each feature of a text falls into a bin, and each bin has a number; so has each pair of
bins of the features that interact most. A score is the sum of these numbers. They are
learned by boosting: shallow trees on one feature, or one pair, at a time take turns to
explain what the others leave.
"""

from __future__ import annotations

import itertools
import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.tables import texts

KINDS = ("lower", "upper", "digit", "blank", "line", "stop", "symbol", "lead", "rest")
FEATURES = (*KINDS[:-1], "length", "doubled", "packed", "distinct words", "word length")


def _kinds() -> np.ndarray:
    kinds = np.full(256, KINDS.index("symbol"))
    for kind, codes in (("lower", range(97, 123)), ("upper", range(65, 91)), ("digit", range(48, 58)),
                        ("blank", (9, 13, 32)), ("line", (10,)), ("stop", b".,;:?'\"()-"),
                        ("rest", range(128, 192)), ("lead", range(192, 256))):
        kinds[list(codes)] = KINDS.index(kind)
    return kinds


def features(text: bytes, kinds: np.ndarray) -> list[float]:
    """Shares of character kinds and signs of repetition in a whole text, as listed in ``FEATURES``."""
    codes = np.frombuffer(text, np.uint8)
    words = text.split()
    n = max(len(codes), 1)
    return [*(np.bincount(kinds[codes], minlength=len(KINDS))[:-1] / n), np.log1p(len(codes)),
            np.count_nonzero(codes[1:] == codes[:-1]) / n, len(zlib.compress(text, 1)) / (n + 20),
            len(set(words)) / max(len(words), 1), n / max(len(words), 1)]


def feature_table(column: pa.Array) -> np.ndarray:
    kinds = _kinds()
    rows = [features(t or b"", kinds) for t in column.cast(pa.binary()).to_pylist()]
    return np.array(rows, float).reshape(-1, len(FEATURES))


class Model(NamedTuple):
    """Bin edges per feature, and numbers per bin of a feature (i, i) or of a pair (i, j)."""

    start: float
    edges: list[np.ndarray]
    tables: dict[tuple[int, int], np.ndarray]

    def bins(self, table: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, column, side="right") for e, column in zip(self.edges, table.T, strict=True)])

    def score(self, table: np.ndarray) -> np.ndarray:
        """Probability of the label 1 for each row of features."""
        bins = self.bins(table)
        total = self.start + sum(numbers[bins[i], bins[j]] for (i, j), numbers in self.tables.items())
        return 1 / (1 + np.exp(-total * np.ones(len(table))))


def _corners(sums: np.ndarray) -> np.ndarray:
    """For each cut of both axes, the sums of the four corners."""
    low = sums.cumsum(0).cumsum(1)
    right, down = low[:, -1:] - low, low[-1:] - low
    return np.stack([low, right, down, low[-1, -1] - low - right - down])


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """Steps for a table of bins: cut once along each axis where that explains most, then again inside."""
    g, w = _corners(gradient), _corners(weight)
    gain = (g * g / (w + 1)).sum(0)
    a, b = np.unravel_index(np.argmax(gain), gain.shape)
    steps = np.zeros_like(gradient)
    for rows, columns in itertools.product((slice(0, a + 1), slice(a + 1, None)), (slice(0, b + 1), slice(b + 1, None))):
        part = gradient[rows, columns]
        if part.size:
            inner = depth > 1 and 1 < part.size < gradient.size
            steps[rows, columns] = (_tree(part, weight[rows, columns], depth - 1) if inner
                                    else part.sum() / (weight[rows, columns].sum() + 1))
    return steps


def fit(table: np.ndarray, labels: np.ndarray, bins: int = 48, rounds: int = 80, rate: float = 0.15,
        pairs: int = 6) -> Model:
    """Learn the numbers of all bins; with labels of one kind only, every score is near that kind."""
    start = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    cuts = np.linspace(0, 1, bins + 1)[1:-1]
    edges = [np.unique(np.quantile(c, cuts)) if len(table) else np.zeros(0) for c in table.T]
    model = Model(start, edges, {})
    at = model.bins(table)
    total = np.full(len(table), start)

    def left(i: int, j: int) -> tuple[np.ndarray, np.ndarray]:
        """What is left to explain, and its weight, by the bins of two features."""
        shape = (len(edges[i]) + 1, len(edges[j]) + 1 if i != j else 1)
        where = at[i] * shape[1] + (at[j] if i != j else 0)
        p = 1 / (1 + np.exp(-total))
        return tuple(np.bincount(where, v, shape[0] * shape[1]).reshape(shape) for v in (labels - p, p * (1 - p)))

    def boost(terms: list[tuple[int, int]]) -> None:
        for _, (i, j) in itertools.product(range(rounds), terms):
            steps = rate * _tree(*left(i, j), depth=2)
            steps = np.broadcast_to(steps, (len(edges[i]) + 1, len(edges[j]) + 1))
            model.tables[i, j] = model.tables.get((i, j), 0) + steps
            total[:] += steps[at[i], at[j]]

    def gain(pair: tuple[int, int]) -> float:
        g, w = map(_corners, left(*pair))
        return float((g * g / (w + 1)).sum(0).max())

    if len(table):
        single = range(len(FEATURES))
        boost([(i, i) for i in single])
        boost(sorted(itertools.combinations(single, 2), key=gain, reverse=True)[:pairs])
    return model


def train(docs: DataFrame, labels: DataFrame, sample: int = 40_000) -> Model:
    """Fit to ``sample`` rows of ``labels`` (``doc_id``, ``quality``) at most, chosen by the hash of their id.

    Labels that are null, or whose document is missing, count for nothing.
    """
    chosen = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), "quality").dropna()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample))

    @F.arrow_udf("array<double>")
    def measured(text: pa.Array) -> pa.Array:
        return pa.array(list(feature_table(text)), pa.list_(pa.float64()))

    # The chosen labels are few by the limit above, so the texts stay where they are.
    rows = (texts(docs).join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "quality", measured("text").alias("features")).toPandas()
            .sort_values(["doc_id", "quality"]))
    table = np.array(rows["features"].tolist(), float).reshape(-1, len(FEATURES))
    return fit(table, rows["quality"].to_numpy(float))


def quality(model: Model, text: Column) -> Column:
    """The score of a whole text, 0 to 1; a null text scores as an empty one."""

    @F.arrow_udf("double")
    def scored(text: pa.Array) -> pa.Array:
        return pa.array(model.score(feature_table(text)))

    return scored(text)
