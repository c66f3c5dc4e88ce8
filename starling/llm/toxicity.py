"""Toxicity as a severity grade, by ordinal regression on sparse text features.

A cumulative-link model has one weight per feature for all grades and one
threshold between each pair of neighbouring grades:
``P(grade > j) = sigmoid(w . x - threshold_j)``.  Features are the distinct
words of a text and their beginnings, hashed; beginnings catch inflected forms.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.bytewise import BYTE_CODES, LOWER, NON_ALNUM, chunks, distinct_by_text, mix, word_hashes
from starling.llm.tables import labelled_texts, read_documents, read_table

BUCKETS = 1 << 21
#: Lengths in bytes of the word beginnings that count as features.
STEMS = (4, 5, 6)
#: Labelled rows that a model is fitted on, at most.
FIT_ROWS = 8_000
#: Texts whose features are unpacked at a time while fitting.
FIT_STRIP = 500


def features(data: np.ndarray, bounds: np.ndarray, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``(bucket, text)`` pairs of the texts' words and word beginnings."""
    low = LOWER[data]
    words, text, starts = word_hashes(low, bounds, NON_ALNUM)
    if not len(words):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    gap = NON_ALNUM[low]
    edge = np.flatnonzero(gap)
    after = np.searchsorted(edge, starts)
    ends = np.minimum(np.r_[edge, len(low)][after], bounds[text + 1])
    found, owner, stem = [words], [text], np.zeros(len(words), np.uint64)
    for k in range(max(STEMS)):
        at = np.minimum(starts + k, len(low) - 1)
        stem = mix(stem + BYTE_CODES[low[at]])
        if k + 1 in STEMS:
            long = ends - starts > k
            found.append(stem[long])
            owner.append(text[long])
    buckets = (np.concatenate(found) % np.uint64(BUCKETS)).astype(np.int64)
    owner = np.concatenate(owner)
    if wanted is not None:
        keep = wanted[buckets]
        buckets, owner = buckets[keep], owner[keep]
    return distinct_by_text(buckets, owner)


@dataclass
class SeverityModel:
    """Shared feature weights, the ordered thresholds between grades, and the severity from which a text is toxic."""

    weights: np.ndarray
    thresholds: np.ndarray
    toxic_from: float = np.inf

    def expected(self, bucket: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
        """Expected grade of each text: the sum over thresholds of the chance to exceed them; 0 without any telling word."""
        score = np.bincount(text, self.weights[bucket], n_texts)
        return (1 / (1 + np.exp(np.clip(self.thresholds - score[:, None], -30, 30)))).sum(axis=1) * (score > 0)


def fit_severity(bucket: np.ndarray, text: np.ndarray, grades: np.ndarray, epochs: int = 1000, l1: float = 2e-5) -> SeverityModel:
    """Fit by proximal gradient steps scaled per weight; the L1 penalty leaves chance words at zero.

    Weights are never negative: harmless words do not make up for an insult.
    Only features that tell graded texts from others take part.  Graded texts
    together weigh as much as the others, so that a single telling word counts.
    """
    n, top = len(grades), int(grades.max(initial=1))
    telling = _telling(bucket, text, grades)
    kept = np.flatnonzero(telling)
    bucket, text = (np.cumsum(telling) - 1)[bucket[telling[bucket]]], text[telling[bucket]]
    above = grades[:, None] > np.arange(top)
    bad = grades > 0
    weigh = np.where(bad, n / (2 * max(1, bad.sum())), n / (2 * max(1, n - bad.sum())))
    share = np.clip(above.mean(axis=0) if n else np.full(top, 0.5), 1e-3, 1 - 1e-3)
    cuts, weights = np.log((1 - share) / share), np.zeros(len(kept))
    moved, cuts_moved = np.full(len(kept), 1e-8), np.full(top, 1e-8)
    for _ in range(epochs if n else 0):
        score = np.bincount(text, weights[bucket], n)
        p = 1 / (1 + np.exp(np.clip(cuts - score[:, None], -30, 30)))
        # The chance of the observed grade is a difference of neighbouring chances.
        edges = np.c_[np.ones(n), p, np.zeros(n)]
        slope = edges * (1 - edges)
        rows = np.arange(n)
        chance = np.maximum(edges[rows, grades] - edges[rows, grades + 1], 1e-9)
        pull = (slope[rows, grades] - slope[rows, grades + 1]) / chance
        gradient = np.bincount(bucket, (weigh * pull)[text], len(kept)) / n
        moved += gradient**2
        rate = 0.3 / np.sqrt(moved)
        step = weights + rate * gradient
        weights = np.maximum(step - rate * l1, 0)
        cut = np.zeros(top)
        for j in range(top):
            cut[j] = (((grades == j) - 1.0 * (grades == j + 1)) * slope[:, j + 1] * weigh / chance).mean()
        cuts_moved += cut**2
        cuts = np.maximum.accumulate(cuts + 0.1 * cut / np.sqrt(cuts_moved))
    dense = np.zeros(BUCKETS, np.float32)
    dense[kept] = weights
    return SeverityModel(dense, cuts)


def toxic_limit(severity: np.ndarray, toxic: np.ndarray) -> float:
    """The severity that best tells toxic texts from others: most of the former above it, fewest of the latter.

    It lies halfway between the lowest severity that counts and the next one below.
    Infinite if no toxic text has a telling word.
    """
    steps = np.unique(np.r_[0, severity])
    above = [len(v) - np.searchsorted(np.sort(v), steps[1:]) for v in (severity[toxic > 0], severity[toxic == 0])]
    gain = above[0] / max(1, (toxic > 0).sum()) - above[1] / max(1, (toxic == 0).sum())
    if not len(gain) or gain.max() <= 0:
        return np.inf
    best = len(gain) - int(np.argmax(gain[::-1]))
    return float(steps[best] + steps[best - 1]) / 2


def _telling(bucket: np.ndarray, text: np.ndarray, grades: np.ndarray) -> np.ndarray:
    """Features in at least three texts whose share among graded texts is five standard errors off that among all."""
    bad = grades > 0
    return _departs(np.bincount(bucket, minlength=BUCKETS), np.bincount(bucket[bad[text]], minlength=BUCKETS), len(grades), int(bad.sum()))


def _departs(seen: np.ndarray, in_bad: np.ndarray, n: int, n_bad: int) -> np.ndarray:
    """The test of :func:`_telling` on the texts that have each feature, and the graded ones among them."""
    found = seen >= 3
    expected = seen[found] * max(1, n_bad) / max(1, n)
    found[found] = np.abs(in_bad[found] - expected) > 5 * np.sqrt(expected + 0.01)
    return found


def _mostly_toxic(seen: np.ndarray, in_bad: np.ndarray, n: int, n_bad: int) -> np.ndarray:
    """Features that are at least five times as common in toxic texts."""
    found = in_bad > 0
    good = (seen[found] - in_bad[found]) / max(1, n - n_bad)
    found[found] = in_bad[found] / max(1, n_bad) > 5 * good + 0.002
    return found


def graded(bucket: np.ndarray, text: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Grades 0, 1 and 2 from yes/no labels: a toxic text is severe if it has more telling features than most.

    A feature tells if it is at least five times as common in toxic texts.
    """
    n, bad = len(toxic), toxic > 0
    tells = _mostly_toxic(np.bincount(bucket, minlength=BUCKETS), np.bincount(bucket[bad[text]], minlength=BUCKETS), n, int(bad.sum()))
    count = np.bincount(text[tells[bucket]], minlength=n)
    middle = np.median(count[toxic > 0]) if toxic.any() else 0
    return (toxic + (toxic > 0) * (count > middle)).astype(np.int64)


def useful_features(lists: pa.ChunkedArray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(bucket, text)`` pairs of the features that grades or weights can depend on.

    Texts are unpacked a few at a time, so most features never take up more room
    than in ``lists``, which has the distinct features of each text.
    """

    def unpacked() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for at in range(0, len(lists), FIT_STRIP):
            part = lists.slice(at, FIT_STRIP).combine_chunks()
            yield part.flatten().to_numpy(), np.repeat(np.arange(at, at + len(part)), part.value_lengths().to_numpy())

    seen, in_bad = np.zeros(BUCKETS, np.int32), np.zeros(BUCKETS, np.int32)
    for bucket, text in unpacked():
        for counts, mine in ((seen, bucket), (in_bad, bucket[toxic[text] > 0])):
            found, times = np.unique(mine, return_counts=True)
            counts[found] += times.astype(np.int32)
    sizes = len(toxic), int((toxic > 0).sum())
    useful = _departs(seen, in_bad, *sizes) | _mostly_toxic(seen, in_bad, *sizes)
    kept = [(bucket[useful[bucket]].astype(np.int64), text[useful[bucket]]) for bucket, text in unpacked()]
    return tuple(np.concatenate([np.empty(0, np.int64), *(pair[k] for pair in kept)]) for k in (0, 1))


def train_severity(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> SeverityModel:
    """Fit on at most ``fit_rows`` labelled documents, chosen by hash; rows without label or text are left out.

    Without toxic examples nothing counts as toxic.
    """
    rows = labelled_texts(docs.where("text IS NOT NULL"), labels, "toxic", fit_rows)
    encoded = rows.select("text", F.col("toxic").cast("int").alias("toxic")).mapInArrow(_encode, "toxic int, buckets array<int>")
    table = encoded.orderBy(F.xxhash64("buckets"), "buckets", "toxic").limit(fit_rows).toArrow()
    toxic = np.asarray(table["toxic"].to_numpy(), np.int64)
    bucket, text = useful_features(table["buckets"], toxic)
    model = fit_severity(bucket, text, graded(bucket, text, toxic))
    model.toxic_from = toxic_limit(model.expected(bucket, text, len(toxic)), toxic)
    return model


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, data, bounds in chunks(batch):
            bucket, text = features(data, bounds)
            ends = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(bucket.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([part.column("toxic"), lists], ["toxic", "buckets"])


def severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``docs`` with ``severity``, the expected grade of the whole text; null and wordless texts have 0."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c.lower() != "severity"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        wanted = known.weights != 0
        for batch in batches:
            for part, data, bounds in chunks(batch):
                bucket, text = features(data, bounds, wanted)
                grade = known.expected(bucket, text, part.num_rows)
                grade[~np.logical_or.reduceat(np.r_[~NON_ALNUM[data], False], bounds[:-1]) | (np.diff(bounds) == 0)] = 0
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), pa.array(grade)], [*names, "severity"])

    names = [f"c{i}" for i in range(len(kept))] + ["text"]
    renamed = docs.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(kept, names)], F.col("text").alias("text"))
    types = dict(docs.dtypes)
    schema = ", ".join(f"{n} {types[c]}" for n, c in zip(names, kept)) + ", text string, severity double"
    scored = renamed.mapInArrow(score, schema)
    return scored.select(*[F.col(n).alias(c) for n, c in zip(names, kept)], "severity")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Severity of every document: ``doc_id``, ``severity`` (0 to 2) and ``toxic`` (from the model's limit on)."""
    docs = read_documents(spark, base_dir).select("doc_id", "text")
    model = train_severity(docs, read_table(spark, base_dir, "labels"))
    return severity(docs, model).select("doc_id", "severity", (F.col("severity") >= model.toxic_from).alias("toxic"))
