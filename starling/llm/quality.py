"""Document quality by a generalised additive model with pairwise interactions.

Each feature of a text falls into a bin, and the log-odds of good quality are a
sum of table entries: one table per feature and one per chosen pair of features.
The tables are learned by boosting shallow trees in turn on one feature at a
time, so each table shows what its feature does.  A score is a handful of
look-ups and additions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.bytewise import LOWER, SPACE, chunks, distinct_by_text, word_hashes
from starling.llm.tables import labelled_texts, read_documents, read_table

#: Labelled rows that a model is fitted on, at most.
FIT_ROWS = 20_000
BINS = 32
PAIRS = 6
#: Bins on each side of a pair's table.
PAIR_BINS = 8
GOOD_FROM = 0.3

_NEWLINE = np.arange(256) == 10
_CLASSES = {
    "upper": (np.arange(256) >= 65) & (np.arange(256) <= 90),
    "digit": (np.arange(256) >= 48) & (np.arange(256) <= 57),
    "stop": np.isin(np.arange(256), [ord(c) for c in ".,;:?"]),
    "symbol": np.array([33 <= b < 127 and not chr(b).isalnum() and chr(b) not in ".,;:?" for b in range(256)]),
    "beyond_ascii": np.arange(256) >= 128,
    "space": SPACE,
    "line": _NEWLINE,
}
FEATURES = (*_CLASSES, "size", "word_size", "word_size_spread", "distinct_words", "top_word", "distinct_lines", "repeats")


def measure(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` for each text; an empty text has zeros."""
    n, sizes = len(bounds) - 1, np.diff(bounds)
    some = np.maximum(sizes, 1)
    total = lambda flags: np.diff(np.r_[0, np.cumsum(flags)][bounds])
    columns = [total(kind[data]) / some for kind in _CLASSES.values()]
    columns.append(np.log1p(sizes))
    low = LOWER[data]
    words, text, starts = word_hashes(low, bounds, SPACE)
    count = np.bincount(text, minlength=n)
    many = np.maximum(count, 1)
    gap = np.flatnonzero(SPACE[low])
    ends = np.minimum(np.r_[gap, len(low)][np.searchsorted(gap, starts)], bounds[text + 1]) if len(starts) else starts
    length = (ends - starts).astype(float)
    mean = np.bincount(text, length, n) / many
    columns += [mean, np.sqrt(np.maximum(np.bincount(text, length**2, n) / many - mean**2, 0))]
    order = np.lexsort((words, text))
    new = np.flatnonzero(np.r_[True, (words[order][1:] != words[order][:-1]) | (text[order][1:] != text[order][:-1])][: len(words)])
    runs, top = np.diff(np.r_[new, len(words)]), np.zeros(n)
    np.maximum.at(top, text[order][new], runs)
    columns += [np.bincount(text[order][new], minlength=n) / np.sqrt(many), top / many]
    lines, line_text, _ = word_hashes(low, bounds, _NEWLINE)
    columns.append(np.bincount(distinct_by_text(lines, line_text)[1], minlength=n) / np.maximum(np.bincount(line_text, minlength=n), 1))
    again = np.zeros(len(words))
    again[1:] = (words[1:] == words[:-1]) & (text[1:] == text[:-1])
    columns.append(np.bincount(text, again, n) / many)
    return np.nan_to_num(np.stack(columns, axis=1))


@dataclass
class AdditiveModel:
    """Bin edges, a table of log-odds per feature, and one per pair of features."""

    edges: list[np.ndarray]
    base: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, j], "right") for j, e in enumerate(self.edges)], axis=1)

    def cell(self, bins: np.ndarray, pair: tuple[int, int]) -> np.ndarray:
        a, b = (bins[:, j] * PAIR_BINS // BINS for j in pair)
        return a * PAIR_BINS + b

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        bins = self.bins(x)
        out = np.full(len(x), self.base)
        for j, table in enumerate(self.tables):
            out += table[bins[:, j]]
        for pair, table in zip(self.pairs, self.pair_tables):
            out += table[self.cell(bins, pair)]
        return out


def _tree(push: np.ndarray, mass: np.ndarray, depth: int = 2) -> np.ndarray:
    """Values per bin of the best tree of ``depth`` splits for the gradient sums ``push`` and curvature ``mass``."""
    leaf = np.full(len(push), push.sum() / (mass.sum() + 1.0))
    if depth == 0 or len(push) < 2:
        return leaf
    left, left_mass = np.cumsum(push)[:-1], np.cumsum(mass)[:-1]
    right, right_mass = push.sum() - left, mass.sum() - left_mass
    gain = left**2 / (left_mass + 1.0) + right**2 / (right_mass + 1.0)
    cut = int(gain.argmax()) + 1
    return np.r_[_tree(push[:cut], mass[:cut], depth - 1), _tree(push[cut:], mass[cut:], depth - 1)]


def _pair_tree(push: np.ndarray, mass: np.ndarray) -> np.ndarray:
    """The same on a grid: one split along one side, then each part along the other."""
    p, m = push.reshape(PAIR_BINS, PAIR_BINS), mass.reshape(PAIR_BINS, PAIR_BINS)
    best, best_gain = np.zeros_like(p), -1.0
    for cut in range(1, PAIR_BINS):
        parts = [_tree(p[s].sum(axis=0), m[s].sum(axis=0), 1) for s in (slice(cut), slice(cut, None))]
        table = np.r_[np.tile(parts[0], (cut, 1)), np.tile(parts[1], (PAIR_BINS - cut, 1))]
        gain = float((table * p - table**2 * (m + 1 / PAIR_BINS) / 2).sum())
        if gain > best_gain:
            best, best_gain = table, gain
    return best.ravel()


def fit_additive(x: np.ndarray, good: np.ndarray, rounds: int = 150, rate: float = 0.1) -> AdditiveModel:
    """Boost every feature's table in turn, then the tables of the pairs that explain most of what is left."""
    model = AdditiveModel([np.unique(np.quantile(c, np.arange(1, BINS) / BINS)) if len(x) else np.empty(0) for c in x.T])
    share = np.clip(good.mean() if len(good) else 0.5, 0.01, 0.99)
    model.base = float(np.log(share / (1 - share)))
    model.tables = [np.zeros(BINS) for _ in model.edges]
    if not len(x):
        return model
    bins, score = model.bins(x), np.full(len(x), model.base)

    def residual() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-score))
        return good - p, p * (1 - p)

    def sums(cell: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        push, mass = residual()
        return np.bincount(cell, push, size), np.bincount(cell, mass, size)

    for _ in range(rounds):
        for j, table in enumerate(model.tables):
            step = rate * _tree(*sums(bins[:, j], BINS))
            table += step
            score += step[bins[:, j]]
    cells = {pair: model.cell(bins, pair) for pair in combinations(range(x.shape[1]), 2)}
    gains = {}
    for pair, cell in cells.items():
        push, mass = sums(cell, PAIR_BINS**2)
        gains[pair] = float((_pair_tree(push, mass) * push).sum())
    model.pairs = sorted(gains, key=gains.get, reverse=True)[:PAIRS]
    model.pair_tables = [np.zeros(PAIR_BINS**2) for _ in model.pairs]
    for _ in range(rounds // 3):
        for pair, table in zip(model.pairs, model.pair_tables):
            step = rate * _pair_tree(*sums(cells[pair], PAIR_BINS**2))
            table += step
            score += step[cells[pair]]
    return model


def measured(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``(key, features)`` of every whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, bounds in chunks(batch):
                x = measure(data, bounds)
                ends = pa.array(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32))
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.ListArray.from_arrays(ends, pa.array(x.ravel()))], ["id", "features"])

    rows = docs.select(F.col(key).alias("id"), "text")
    return rows.mapInArrow(run, f"id {dict(docs.dtypes)[key]}, features array<double>").withColumnRenamed("id", key)


def train_quality(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> AdditiveModel:
    """Fit on at most ``fit_rows`` documents with a quality label, chosen by hash."""
    rows = labelled_texts(docs, labels, "quality", fit_rows).select(F.col("quality").cast("double").alias("good"), "text")
    got = measured(rows, "good").orderBy(F.xxhash64("features"), "features", "good").limit(fit_rows).collect()
    x = np.array([r["features"] for r in got], float).reshape(len(got), len(FEATURES))
    return fit_additive(x, np.array([r["good"] for r in got], float))


def quality_scores(docs: DataFrame, model: AdditiveModel, key: str = "doc_id") -> DataFrame:
    """``(key, score)``: the chance of good quality for every row; null and empty texts are scored by their zero features."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, bounds in chunks(batch):
                score = 1 / (1 + np.exp(-sent.value.log_odds(measure(data, bounds))))
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(score)], ["id", "score"])

    rows = docs.select(F.col(key).alias("id"), "text")
    return rows.mapInArrow(run, f"id {dict(docs.dtypes)[key]}, score double").withColumnRenamed("id", key)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document: ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from ``GOOD_FROM`` on).

    A fifth of the documents, by the CRC-32 of their id, is held out of training.
    """
    docs = read_documents(spark, base_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train_quality(docs.where(~held_out), read_table(spark, base_dir, "labels"))
    return quality_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )
