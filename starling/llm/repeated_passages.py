"""Remove passages that repeat earlier text, exactly and byte by byte.

A byte goes if a string of ``LENGTH`` bytes around it also starts earlier in the
corpus.  Comparing all suffixes of the corpus would sort one row per byte.
Instead, every window of ``LENGTH`` bytes names one sampled suffix: of the
grams that start in its first half, the one with the least hash.  Equal windows
name the same one, so only windows whose sampled suffixes begin alike need to
meet.  They are sorted next to each other with the text around them, and each
window is looked up among those before it.  A suffix that very many texts share is
dealt to several tasks; what is new in each of them is then compared once more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.llm.bytewise import BYTE_CODES, chunks, mix
from starling.llm.tables import read_documents
from starling.session import materialize

LENGTH = 100
GRAM = LENGTH // 2
#: Size of the table that marks repeated grams.  Grams that share a bit only cost time.
TABLE_BITS = 1 << 27
#: Rows of one gram that a task takes; grams of more rows are split.  At most ``MAX_SPLIT`` grams are, the most frequent.
CROWD = 10_000
MAX_SPLIT = 100_000
#: Removed runs up to this size are sent to every task; beyond it they are joined by shuffle.
BROADCAST_BYTES = 32 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def string_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """The hash of the ``size`` bytes from each place on that has so many after it."""
    n = len(data) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    powers = np.full(len(data), _BASE, np.uint64)
    powers[0] = 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * np.multiply.accumulate(powers), out=sums[1:])
    powers = np.full(n, _INVERSE, np.uint64)
    powers[0] = 1
    return mix((sums[size:] - sums[:n]) * np.multiply.accumulate(powers))


def sampled(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(gram hash, text, first window, last window)`` of every sampled suffix; windows stay within their text."""
    grams = string_hashes(data, GRAM)
    none = np.empty(0, np.int64)
    if len(data) < LENGTH:
        return grams[:0], none, none, none
    # The place in the low half makes the leftmost of equal hashes the least.
    low = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    reach, width = LENGTH - GRAM + 1, 1
    while width * 2 <= reach:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    if width < reach:
        low = np.minimum(low[: len(low) - (reach - width)], low[reach - width :])
    at = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.ones(len(at) + 1, np.int64)
    for end in bounds[1:-1]:
        inside[max(0, end - LENGTH + 1) : end] = 0
    starts = np.flatnonzero(inside[:-1])
    if not len(starts):
        return grams[:0], none, none, none
    at = at[starts]
    new = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]) | (starts[1:] != starts[:-1] + 1)])
    last = starts[np.r_[new[1:], len(starts)] - 1]
    first = starts[new]
    return grams[at[new]], np.searchsorted(bounds, first, "right") - 1, first, last


def _repeated(docs: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A bit table of the grams that are sampled more than once; the crowded grams, and into how many parts each is split."""

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, bounds in chunks(batch):
                found, times = np.unique(sampled(data, bounds)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], ["gram", "n"])

    counted = materialize(docs.select("text").mapInArrow(grams, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).where("n > 1"))
    bit = F.pmod("gram", F.lit(TABLE_BITS))
    words = counted.groupBy(F.shiftright(bit, 3).alias("byte")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1), (bit % 8).cast("int"))).alias("bits"))
    rows = words.select(F.col("byte").cast("int"), F.col("bits").cast("short")).toArrow()
    table = np.zeros(TABLE_BITS // 8, np.uint8)
    table[rows["byte"].to_numpy()] = rows["bits"].to_numpy().astype(np.uint8)
    # No more than MAX_SPLIT grams can have so many rows.
    crowd = max(CROWD, (counted.agg(F.sum("n")).first()[0] or 0) // MAX_SPLIT)
    split = counted.where(F.col("n") > crowd).orderBy("gram").toArrow()
    return table, split["gram"].to_numpy(), split["n"].to_numpy() // crowd + 1


def _runs(flags: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of flagged neighbours in one row."""
    on = np.flatnonzero(flags)
    if not len(on):
        return on, on
    new = np.r_[True, (on[1:] != on[:-1] + 1) | (row[on[1:]] != row[on[:-1]])]
    return on[new], on[np.r_[np.flatnonzero(new)[1:], len(on)] - 1]


def repeated_runs(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``(key, runs)``: per text the maximal runs ``(start, end)`` of bytes that repeat earlier text.

    Earlier means in a text of a smaller key, or before in the same text; a null
    key comes first.  Texts without such bytes have no row.  Keys must be distinct.
    """
    kind = dict(docs.dtypes)[key]
    table, crowded, parts = _repeated(docs)
    sent = docs.sparkSession.sparkContext.broadcast((table, crowded, parts))

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, crowded, parts = sent.value
        for batch in batches:
            for part, data, bounds in chunks(batch):
                gram, text, first, last = sampled(data, bounds)
                bit = (gram.view(np.int64) % TABLE_BITS).astype(np.int64)
                keep = (table[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 > 0
                gram, text, first, last = gram[keep], text[keep], first[keep], last[keep]
                around = pa.array([data[a:b].tobytes() for a, b in zip(first, last + LENGTH)], pa.binary())
                share = np.zeros(len(gram), np.int64)
                if len(crowded):
                    at = np.minimum(np.searchsorted(crowded, gram.view(np.int64)), len(crowded) - 1)
                    many = crowded[at] == gram.view(np.int64)
                    share[many] = 1 + part.column("seed").to_numpy()[text[many]] % parts[at[many]]
                group = gram ^ mix(share.view(np.uint64))
                columns = [pa.array(group.view(np.int64)), pa.array(share), part.column("id").take(pa.array(text)), pa.array(first - bounds[text]), around]
                yield pa.RecordBatch.from_arrays(columns, ["gram", "share", "id", "start", "around"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram_before, seen = None, np.empty(0, np.uint64)
        for batch in batches:
            for part, data, bounds in chunks(batch, "around"):
                gram, share, start = (part.column(c).to_numpy() for c in ("gram", "share", "start"))
                count = np.diff(bounds) - LENGTH + 1
                row = np.repeat(np.arange(len(count)), count)
                nth = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                string = string_hashes(data, LENGTH)[bounds[row] + nth]
                # Each part of a crowded gram looks only at its own windows.
                window = string ^ mix(share.view(np.uint64))[row]
                if gram[0] != gram_before:
                    seen = seen[:0]
                _, first = np.unique(window, return_index=True)
                again = np.ones(len(window), bool)
                again[first] = np.isin(window[first], seen)
                low, high = _runs(again, row)
                new = np.flatnonzero(~again & (share[row] > 0))
                low, high = np.r_[low, new], np.r_[high, new]
                columns = [part.column("id").take(pa.array(row[low])), pa.array(start[row[low]] + nth[low]), pa.array(start[row[high]] + nth[high] + LENGTH)]
                strings = pa.array(string[low].view(np.int64), mask=np.arange(len(low)) < len(low) - len(new))
                yield pa.RecordBatch.from_arrays([*columns, strings], ["id", "start", "end", "string"])
                # Only the last gram can go on in the next rows.
                tail = window[gram[row] == gram[-1]]
                seen = np.union1d(seen, tail) if gram[0] == gram[-1] else np.unique(tail)
                gram_before = gram[-1]

    rows = docs.select(F.col(key).alias("id"), "text", F.pmod(F.xxhash64(key), F.lit(1 << 40)).alias("seed"))
    around = rows.mapInArrow(surroundings, f"gram long, share long, id {kind}, start long, around binary")
    met = around.repartition("gram").sortWithinPartitions("gram", "id", "start")
    found = met.mapInArrow(compare, f"id {kind}, start long, end long, string long")
    if len(crowded):
        # A string that is new in several parts is new only in the earliest text.
        found = materialize(found)
        order = F.row_number().over(Window.partitionBy("string").orderBy("id", "start"))
        later = found.where("string IS NOT NULL").withColumn("nth", order).where("nth > 1").drop("nth")
        found = found.where("string IS NULL").unionByName(later)
    nothing = F.array().cast("array<struct<start:long,end:long>>")

    def merge(acc, run):
        last = F.element_at(acc, -1)
        joined = F.concat(F.slice(acc, F.lit(1), F.size(acc) - 1), F.array(F.struct(last["start"].alias("start"), F.greatest(last["end"], run["end"]).alias("end"))))
        return F.when((F.size(acc) > 0) & (run["start"] <= F.get(acc, F.size(acc) - 1)["end"]), joined).otherwise(F.concat(acc, F.array(run)))

    grouped = found.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("runs"))
    return materialize(grouped.select(F.col("id").alias(key), F.aggregate("runs", nothing, merge).alias("runs")))


def _distinct_rows(docs: DataFrame, key: str) -> DataFrame:
    """``(id, text, copies)``: rows of equal key and text as one; ``id`` has the key and the text's hash."""
    rows = docs.select(F.struct(F.col(key).alias("key"), F.xxhash64("text").alias("hash")).alias("id"), "text")
    repeated = materialize(rows.groupBy(F.col("id").alias("_id")).count().where("count > 1").select("_id"))
    n = repeated.count()
    if not n:
        return rows.withColumn("copies", F.lit(1).cast("long"))
    if 64 * n <= BROADCAST_BYTES:
        repeated = F.broadcast(repeated)
    same = F.col("id") == F.col("_id")
    merged = materialize(rows.join(repeated, same, "left_semi").groupBy("id", "text").agg(F.count(F.lit(1)).alias("copies")))
    return rows.join(repeated, same, "left_anti").withColumn("copies", F.lit(1).cast("long")).unionByName(merged)


def without_repeats(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``(key, kept, n_bytes, n_removed, n_spans)`` for every row; ``kept`` has the remaining bytes.

    A null text is empty.  Texts are whole: matches never cross from one to the
    next.  Texts come in the order of their keys, null first, and under one key
    in that of their hashes.  Of rows with equal key and text the first keeps
    what is new; the others repeat it whole.
    """
    rows = _distinct_rows(docs, key)
    runs = repeated_runs(rows, "id").select(F.col("id").alias("_id"), "runs")
    size = runs.agg(F.sum(16 * F.size("runs") + 32)).first()[0] or 0
    if size <= BROADCAST_BYTES:
        runs = F.broadcast(runs)
    kind = dict(rows.dtypes)["id"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, bounds in chunks(batch):
                kept, removed, spans = [], [], []
                for i, found in enumerate(part.column("runs").to_pylist()):
                    text, at, pieces = data[bounds[i] : bounds[i + 1]], 0, []
                    for run in found or ():
                        pieces.append(text[at : run["start"]].tobytes())
                        at = run["end"]
                    pieces.append(text[at:].tobytes())
                    kept.append(b"".join(pieces))
                    removed.append(len(text) - len(kept[-1]))
                    spans.append(len(found or ()))
                columns = [part.column("id"), part.column("copies"), pa.array(kept, pa.binary()), pa.array(np.diff(bounds)), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "copies", "kept", "n_bytes", "n_removed", "n_spans"])

    found = rows.join(runs, F.col("id") == F.col("_id"), "left").drop("_id")
    found = found.mapInArrow(cut, f"id {kind}, copies long, kept binary, n_bytes long, n_removed long, n_spans long")
    each = found.select("*", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"))
    again = (F.col("copy") > 1) & (F.col("n_bytes") >= LENGTH)
    return each.select(
        F.col("id.key").alias(key),
        F.when(again, F.lit(b"")).otherwise(F.col("kept")).alias("kept"),
        "n_bytes",
        F.when(again, F.col("n_bytes")).otherwise(F.col("n_removed")).alias("n_removed"),
        F.when(again, F.lit(1).cast("long")).otherwise(F.col("n_spans")).alias("n_spans"),
    )


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What remains of every document without repeated passages.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256``.
    """
    found = without_repeats(read_documents(spark, base_dir))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
