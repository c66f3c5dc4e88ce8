"""Language of a text by a bidirectional gated recurrent network over its bytes.

The network reads lower-case bytes both ways, gives every position a
probability for each language, and a document gets the mean over its positions.
Texts are read in runs of ``RUN`` bytes, many side by side, so a long text costs
no more steps than a short one and every byte is read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.bytewise import LOWER, chunks
from starling.llm.draws import let, uniform
from starling.llm.tables import first_by_hash, read_documents

RUN = 64
HIDDEN = 8
#: Documents that the network is trained on, at most, and runs taken from each.
FIT_ROWS, FIT_RUNS = 4_000, 32
UNKNOWN = "und"
#: A byte that UTF-8 never has; it fills short runs.
PAD = 255


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class ByteNetwork:
    """Weights of both directions and of the output.  ``inputs[d]`` has the three gates' sums for each byte."""

    languages: list[str]
    inputs: np.ndarray
    gates: np.ndarray
    blend: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    @classmethod
    def start(cls, languages: list[str], seed: int = 7) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        k = len(languages)
        return cls(languages, draw(2, 256, 3 * HIDDEN), draw(2, HIDDEN, 2 * HIDDEN), draw(2, HIDDEN, HIDDEN), draw(2, HIDDEN, k), np.zeros(k, np.float32))

    def parameters(self) -> list[np.ndarray]:
        return [self.inputs, self.gates, self.blend, self.out, self.bias]

    def _read(self, runs: np.ndarray, d: int, trace: list | None = None) -> np.ndarray:
        """States after each byte of ``runs`` (position, run) in direction ``d``; padding leaves the state alone."""
        h = np.zeros((runs.shape[1], HIDDEN), np.float32)
        states = np.empty((*runs.shape, HIDDEN), np.float32)
        for t in range(len(runs)) if d == 0 else range(len(runs) - 1, -1, -1):
            x = self.inputs[d][runs[t]]
            gates = _sigmoid(x[:, : 2 * HIDDEN] + h @ self.gates[d])
            keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(x[:, 2 * HIDDEN :] + (reset * h) @ self.blend[d])
            live = (runs[t] != PAD)[:, None]
            after = np.where(live, new + keep * (h - new), h)
            if trace is not None:
                trace.append((t, h, keep, reset, new, live))
            h = states[t] = after
        return states

    def positions(self, runs: np.ndarray) -> np.ndarray:
        """Probability of each language at each position of ``runs``."""
        score = self._read(runs, 0) @ self.out[0] + self._read(runs, 1) @ self.out[1] + self.bias
        score = np.exp(score - score.max(axis=-1, keepdims=True))
        return score / score.sum(axis=-1, keepdims=True)

    def gradients(self, runs: np.ndarray, labels: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean loss over all positions and its gradients, by backpropagation through time."""
        traces: list[list] = [[], []]
        states = [self._read(runs, d, traces[d]) for d in (0, 1)]
        score = states[0] @ self.out[0] + states[1] @ self.out[1] + self.bias
        score = np.exp(score - score.max(axis=-1, keepdims=True))
        p = score / score.sum(axis=-1, keepdims=True)
        live = (runs != PAD)[:, :, None]
        n = max(1, int(live.sum()))
        truth = np.eye(len(self.languages), dtype=np.float32)[labels]
        loss = -float((np.log(p + 1e-9) * truth * live).sum()) / n
        error = (p - truth) * live / np.float32(n)
        grads = [np.zeros_like(w) for w in self.parameters()]
        grads[4] += error.sum(axis=(0, 1))
        for d in (0, 1):
            grads[3][d] = np.einsum("tbh,tbk->hk", states[d], error)
            back, carried = error @ self.out[d].T, np.zeros((runs.shape[1], HIDDEN), np.float32)
            by_byte = np.zeros((*runs.shape, 3 * HIDDEN), np.float32)
            for t, h, keep, reset, new, on in reversed(traces[d]):
                total = back[t] + carried
                into = total * on
                d_new = into * (1 - keep) * (1 - new**2)
                d_keep = into * (h - new) * keep * (1 - keep)
                mixed = d_new @ self.blend[d].T
                d_reset = mixed * h * reset * (1 - reset)
                d_gates = np.concatenate([d_keep, d_reset], axis=1)
                carried = total * ~on + into * keep + mixed * reset + d_gates @ self.gates[d].T
                grads[1][d] += h.T @ d_gates
                grads[2][d] += (reset * h).T @ d_new
                by_byte[t] = np.concatenate([d_gates, d_new], axis=1)
            for c in range(3 * HIDDEN):
                grads[0][d][:, c] = np.bincount(runs.ravel(), by_byte[:, :, c].ravel(), 256)
        return loss, grads


def train_network(texts: list[bytes], langs: list[str], steps: int = 500, batch: int = 128, seed: int = 7) -> ByteNetwork:
    """Fit on random runs of the texts, every language equally often, with Adam."""
    languages = sorted(set(langs))
    net, rng = ByteNetwork.start(languages, seed), np.random.default_rng(seed)
    pool = [[np.frombuffer(t, np.uint8) for t, lang in zip(texts, langs) if lang == one and t] for one in languages]
    pool = [p or [np.frombuffer(b" ", np.uint8)] for p in pool]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in net.parameters()]
    for step in range(1, steps + 1 if len(languages) > 1 else 1):
        labels = rng.integers(len(languages), size=batch)
        runs = np.full((RUN, batch), PAD, np.uint8)
        for b, k in enumerate(labels):
            text = pool[k][rng.integers(len(pool[k]))]
            at = rng.integers(max(1, len(text) - RUN + 1))
            piece = LOWER[text[at : at + RUN]]
            runs[: len(piece), b] = piece
        _, grads = net.gradients(runs, labels)
        norm = np.sqrt(sum(float((g**2).sum()) for g in grads))
        rate = 0.02 * min(1.0, 2 * (1 - step / (steps + 1)))
        for w, g, (m, v) in zip(net.parameters(), grads, moments):
            g = g / max(1.0, norm)
            m += 0.1 * (g - m)
            v += 0.01 * (g**2 - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
    return net


def pooled(net: ByteNetwork, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Mean language probabilities over all bytes of each text; without columns if the network knows no language."""
    sizes = np.diff(bounds)
    if not net.languages:
        return np.zeros((len(sizes), 0))
    n_runs = -(-sizes // RUN)
    owner = np.repeat(np.arange(len(sizes)), n_runs)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(n_runs) - n_runs, n_runs)
    begin = bounds[owner] + place * RUN
    length = np.minimum(RUN, bounds[owner + 1] - begin)
    total = np.zeros((len(sizes), len(net.languages)))
    low = np.r_[LOWER[data], np.full(RUN, PAD, np.uint8)]
    for k in range(0, len(owner), 4096):
        part = slice(k, k + 4096)
        runs = low[begin[part] + np.arange(RUN)[:, None]]
        runs[np.arange(RUN)[:, None] >= length[part]] = PAD
        p = net.positions(runs)
        np.add.at(total, owner[part], (p * (runs != PAD)[:, :, None]).sum(axis=0))
    return total / np.maximum(sizes, 1)[:, None]


def drawn_runs(text: Column, seed: int = 7) -> Column:
    """``FIT_RUNS`` runs of ``RUN`` bytes, one from a random place in each of as many equal stretches of ``text``."""

    def draw(data: Column) -> Column:
        places = F.greatest(F.octet_length(data) - RUN, F.lit(0)) + 1
        at = lambda k: F.floor((k + uniform(F.lit(seed), k, F.octet_length(data))) / FIT_RUNS * places)
        return F.transform(F.sequence(F.lit(0), F.lit(FIT_RUNS - 1)), lambda k: F.substring(data, (at(k) + 1).cast("int"), F.lit(RUN)))

    return let(text.cast("binary"), draw)


def train_on(docs: DataFrame, fit_rows: int = FIT_ROWS) -> ByteNetwork:
    """Train on at most ``fit_rows`` documents with a language and text; only their drawn runs are collected.

    They are chosen by a hash of their id before any text is cut.
    """
    usable = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    chosen = F.broadcast(first_by_hash(usable.select(F.col("doc_id").alias("_id")).distinct(), "_id", fit_rows))
    known = usable.join(chosen, F.col("doc_id") == F.col("_id")).select("doc_id", "lang", drawn_runs(F.col("text")).alias("runs"))
    # A repeated id brings all its rows, hence the second limit.
    rows = known.orderBy(F.xxhash64("doc_id"), "doc_id", "runs").limit(fit_rows).select("lang", "runs")
    # As an Arrow table the choice is made in a task; collect() would bring every partition's candidates here.
    rows = rows.toArrow().to_pylist()
    return train_network([bytes(run) for r in rows for run in r["runs"]], [r["lang"] for r in rows for _ in r["runs"]])


def identify(docs: DataFrame, net: ByteNetwork, key: str = "doc_id") -> DataFrame:
    """``(key, lang_pred, score)`` for every row of ``docs``; the score is the pooled probability.

    A null text, one without any letter, or a network that knows no language
    gives ``und`` with score 0.
    """
    sent = docs.sparkSession.sparkContext.broadcast(net)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        names = np.array([*known.languages, UNKNOWN], object)
        for batch in batches:
            for part, data, bounds in chunks(batch):
                chance = np.c_[pooled(known, data, bounds), np.zeros(part.num_rows)]
                letters = part.column("letters").to_numpy(zero_copy_only=False)
                best = np.where(letters, chance.argmax(axis=1), len(known.languages))
                score = np.clip(chance[np.arange(len(best)), best], 0, 1)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(names[best], pa.string()), pa.array(score)], ["id", "lang_pred", "score"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    rows = docs.select(F.col(key).alias("id"), letters, "text")
    return rows.mapInArrow(predict, f"id {dict(docs.dtypes)[key]}, lang_pred string, score double").withColumnRenamed("id", key)


def document_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document: ``doc_id``, ``held_out``, ``lang_pred`` and ``score``.

    A quarter of the documents, by the CRC-32 of their id, is held out of training.
    """
    docs = read_documents(spark, base_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    net = train_on(docs.where(~held_out))
    found = identify(docs.select("doc_id", "text"), net)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
