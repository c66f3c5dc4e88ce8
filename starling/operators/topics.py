"""How well a fitted topic model explains a corpus.

MLlib's own measure takes the exponential of the whole word-topic matrix for
every document.  Here each document meets only the rows of its own words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def log_gamma(x: np.ndarray) -> np.ndarray:
    return np.vectorize(math.lgamma, otypes=[float])(x)


def digamma(x: np.ndarray) -> np.ndarray:
    """The derivative of ln(gamma(x)) for positive ``x``: the recurrence up to 6 and more, then the asymptotic series."""
    x, shift = np.array(x, float), 0.0
    for _ in range(6):
        shift = shift - 1 / x
        x = x + 1
    v = 1 / (x * x)
    return shift + np.log(x) - 0.5 / x - v * (1 / 12 - v * (1 / 120 - v * (1 / 252 - v * (1 / 240 - v / 132))))


def likelihood_bound(model, vectors: DataFrame, counts: str = "counts") -> tuple[float, float]:
    """``(lower bound of the log-likelihood, number of tokens)`` of the documents in ``vectors``.

    ``model`` is an LDA model of the online optimizer and ``counts`` a column of sparse vectors.
    The bound is the one of MLlib's ``logLikelihood``.  A document's topic
    weights are its mixture times its tokens plus the prior.
    """
    alpha, topics = model.estimatedDocConcentration().toArray(), model.topicsMatrix().toArray()
    eta = model.getTopicConcentration() if model.isSet("topicConcentration") else 1 / len(alpha)
    expected = digamma(topics) - digamma(topics.sum(axis=0))
    sent = vectors.sparkSession.sparkContext.broadcast(expected)

    def bound(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if not len(rows):
                continue
            owner = np.repeat(np.arange(len(rows)), rows["words"].map(len))
            word, n = np.concatenate(rows["words"].to_numpy()), np.concatenate(rows["n"].to_numpy())
            weights = np.stack(rows["mixture"].to_numpy()) * (alpha.sum() + np.bincount(owner, n, len(rows)))[:, None]
            total = weights.sum(axis=1)
            mixed = digamma(weights) - digamma(total)[:, None]
            chance = np.exp(mixed[owner] + sent.value[word]).sum(axis=1)
            prior = ((alpha - weights) * mixed + log_gamma(weights) - log_gamma(alpha)).sum() - log_gamma(total).sum()
            yield pd.DataFrame({"bound": [n @ np.log(chance) + prior + len(rows) * math.lgamma(alpha.sum())], "tokens": [n.sum()]})

    raw = F.unwrap_udt(counts)
    mixtures = model.transform(vectors.select(counts)).select(
        raw["indices"].alias("words"), raw["values"].alias("n"), vector_to_array("topicDistribution").alias("mixture")
    )
    found = mixtures.where(F.size("words") > 0).mapInPandas(bound, "bound double, tokens double")
    documents, tokens = found.agg(F.coalesce(F.sum("bound"), F.lit(0.0)), F.coalesce(F.sum("tokens"), F.lit(0.0))).first()
    of_topics = ((eta - topics) * expected + log_gamma(topics) - math.lgamma(eta)).sum()
    of_topics += (math.lgamma(eta * len(topics)) - log_gamma(topics.sum(axis=0))).sum()
    return float(documents + of_topics), float(tokens)
