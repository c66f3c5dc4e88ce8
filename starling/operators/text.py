"""Text-mining operators in long form: one row per (document, term).

Long form keeps every step a join or an aggregate that Spark partitions and
combines map-side; a vocabulary never has to fit on the driver, and no
document-by-vocabulary vector is ever materialised.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starling.functions import text as tf
from starling.operators import ids
from starling.session import materialize

#: Most terms whose values are sent to every task.
BROADCAST_TERMS = 500_000
#: Fewest and most words whose pairs are summed where their lines are before they move: the most common ones.
COMMON_WORDS, MOST_COMMON_WORDS = 1000, 20_000
#: Words of lines that one table sums, about, its cells, and pairs that are added to it at a time.
WORDS_PER_TABLE, TABLE_CELLS, PAIRS_AT_ONCE = 64_000_000, 16_000_000, 1_000_000


def term_counts(docs: DataFrame, doc: str, tokens: Column | str, term: str = "term", n: str = "n") -> DataFrame:
    """``(doc, term, n)``: occurrences of each token array element per document."""
    t = F.col(tokens) if isinstance(tokens, str) else tokens
    return (
        docs.select(F.col(doc), F.explode(t).alias(term))
        .groupBy(doc, term)
        .agg(F.count(F.lit(1)).alias(n))
    )


def word_count(docs: DataFrame, tokens: Column | str, word: str = "word", n: str = "n") -> DataFrame:
    """``(word, n)``: occurrences over all documents."""
    t = F.col(tokens) if isinstance(tokens, str) else tokens
    return docs.select(F.explode(t).alias(word)).groupBy(word).agg(F.count(F.lit(1)).alias(n))


def document_frequency(docs: DataFrame, doc: str, tokens: Column | str, term: str = "term") -> DataFrame:
    """``(term, doc_freq)``: number of documents containing each term."""
    t = F.col(tokens) if isinstance(tokens, str) else tokens
    return (
        docs.select(F.explode(F.array_distinct(t)).alias(term))
        .groupBy(term)
        .agg(F.count(F.lit(1)).alias("doc_freq"))
    )


def inverse_doc_frequency(docs: DataFrame, doc: str, tokens: Column | str, term: str = "term") -> DataFrame:
    """``(term, doc_freq, idf)`` with ``idf = ln((N + 1) / (doc_freq + 1))``.

    N counts every document, empty ones included; it is a scalar subquery, so
    the plan stays lazy.
    """
    n_docs = docs.select(F.count(F.lit(1))).scalar()
    dfreq = document_frequency(docs, doc, tokens, term)
    return dfreq.select(
        term, "doc_freq", F.log((n_docs + F.lit(1.0)) / (F.col("doc_freq") + F.lit(1.0))).alias("idf")
    )


def with_term_values(counts: DataFrame, values: DataFrame, term: str = "term", most: int = BROADCAST_TERMS) -> DataFrame:
    """``counts`` joined with ``values``, one row per term with ``_df``, its number of rows in ``counts``.

    The terms that many documents have, at most ``most``, are sent to every task, so
    their rows stay where they are.  Only the rows of rarer terms move.
    """
    table = values.withColumnRenamed(term, "_t")
    size = table.agg(F.count(F.lit(1)).alias("terms"), F.sum("_df").alias("rows")).first()
    if size.terms <= most:
        return counts.join(F.broadcast(table), F.col(term) == F.col("_t")).drop("_t", "_df")
    # No more than ``most`` terms can each have this share of the rows.
    common = F.col("_df") >= -(-size.rows // most)
    near = counts.join(F.broadcast(table.where(common)), F.col(term) == F.col("_t"))
    rare = counts.join(F.broadcast(table.where(common).select("_t")), F.col(term) == F.col("_t"), "left_anti")
    far = rare.join(table.where(~common), F.col(term) == F.col("_t"))
    return near.unionByName(far).drop("_t", "_df")


def tf_idf(docs: DataFrame, doc: str, tokens: Column | str, term: str = "term") -> DataFrame:
    """``(doc, term, weight)``: raw count times idf, no normalisation.

    Document frequencies come from the per-document counts themselves (one
    row per document and term).
    """
    counts = term_counts(docs, doc, tokens, term, "_n")
    n_docs = docs.count()
    found = materialize(counts.groupBy(term).agg(F.count(F.lit(1)).alias("_df")))
    idf = found.withColumn("_idf", F.log((F.lit(n_docs) + F.lit(1.0)) / (F.col("_df") + F.lit(1.0))))
    return with_term_values(counts, idf, term).select(doc, term, (F.col("_n") * F.col("_idf")).alias("weight"))


def rank_within(df: DataFrame, group: str, order_by: list[Column], name: str = "rank") -> DataFrame:
    """Number rows 1, 2, ... within each ``group`` in ``order_by`` order."""
    w = Window.partitionBy(group).orderBy(*order_by)
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def ranked_terms(weights: DataFrame, doc: str, term: str = "term", weight: str = "weight") -> DataFrame:
    """Terms of each document ranked by weight descending, then term ascending."""
    return rank_within(weights, doc, [F.col(weight).desc(), F.col(term).asc()])


def top_term(weights: DataFrame, doc: str, term: str = "term", weight: str = "weight") -> DataFrame:
    """The single highest-weighted term per document (smallest term on ties)."""
    return (
        ranked_terms(weights, doc, term, weight)
        .where(F.col("rank") == 1)
        .select(doc, term, weight)
    )


def vocabulary(counts: DataFrame, term: str = "term", n: str = "n", idx: str = "term_idx") -> DataFrame:
    """``(term, term_idx, total, doc_freq)``: terms numbered by total count descending, ties by term."""
    totals = counts.groupBy(term).agg(F.sum(n).alias("total"), F.count(F.lit(1)).alias("doc_freq"))
    return ids.ordered_index(totals, [F.col("total").desc(), F.col(term).asc()], idx).select(
        term, idx, "total", "doc_freq"
    )


def hashed_term_counts(
    docs: DataFrame, doc: str, tokens: Column | str, num_buckets: int = 10_000
) -> DataFrame:
    """``(doc, bucket, n)``: tokens hashed into ``num_buckets`` buckets, collisions summed.

    The bucket is ``pmod(hash(token), num_buckets)`` with Spark SQL's 32-bit
    Murmur3 ``hash`` (seed 42), so it is computed inside generated code and a
    token always lands in the same bucket.
    """
    t = F.col(tokens) if isinstance(tokens, str) else tokens
    exploded = docs.select(F.col(doc), F.explode(t).alias("_tok"))
    return (
        exploded.select(doc, F.pmod(F.hash("_tok"), F.lit(num_buckets)).alias("bucket"))
        .groupBy(doc, "bucket")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _word_ranges(lines_with: np.ndarray, pieces: int) -> list[tuple[int, int]]:
    """Ranges of word numbers with about equally many pairs, whose tables have at most ``TABLE_CELLS`` cells.

    ``lines_with`` is the number of lines of each word, most first.  A table has a row for each
    word of its range and a column for each lower number.
    """
    met = np.cumsum(lines_with * np.cumsum(lines_with, dtype=float))
    ranges, low = [], 0
    while low < len(met):
        even = np.searchsorted(met, (met[low - 1] if low else 0) + met[-1] / pieces, "right")
        high = int(min(len(met), max(low + 1, min(even, (low + isqrt(low * low + 4 * TABLE_CELLS)) // 2))))
        ranges.append((low, high))
        low = high
    return ranges


def _summed_pairs(lines: DataFrame, low: int, high: int) -> DataFrame:
    """``(b, a, n_ab, n_ba)``: pairs of word numbers ``a < b`` with ``low <= b < high``, summed within each task.

    A line is a sorted array of word numbers and counts.  The sums are one table of
    fixed size, so neither memory nor rows grow with the lines of a task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, (high - low) * high), np.int64)
        for batch in batches:
            lists = batch.column(0)
            packed, lengths = lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
            word, count = packed >> 32, packed & 0xFFFFFFFF
            mine = np.flatnonzero((word >= low) & (word < high))
            before = mine - np.repeat(np.cumsum(lengths) - lengths, lengths)[mine]
            met = np.cumsum(before)
            cuts = np.searchsorted(met, np.arange(PAIRS_AT_ONCE, met[-1] if len(met) else 0, PAIRS_AT_ONCE))
            for part, n in zip(np.split(mine, cuts), np.split(before, cuts)):
                other = np.arange(n.sum()) + np.repeat(part - np.cumsum(n), n)
                cell = np.repeat((word[part] - low) * high, n) + word[other]
                np.add.at(sums[0], cell, np.repeat(count[part], n))
                np.add.at(sums[1], cell, count[other])
        found = np.flatnonzero(sums[0])
        for cells in np.split(found, range(100_000, len(found), 100_000)):
            columns = [(cells // high + low).astype(np.int32), (cells % high).astype(np.int32), *sums[:, cells]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["b", "a", "n_ab", "n_ba"])

    return lines.mapInArrow(run, "b int, a int, n_ab long, n_ba long")


def word_cooccurrence(lines: DataFrame, line_key: list[str], words: Column | str) -> DataFrame:
    """``(w1, w2, n)`` over lines of already-cleaned words.

    Per line, an ordered pair of different words adds the line's count of
    ``w2``; a word occurring at least twice adds 1 to ``(w, w)``.  Summed over
    lines; not symmetric.

    Words are numbered by the lines they are in, most first, and each line
    becomes one array of numbers and counts.  An unordered pair of different
    words is met once, at the rarer one, and carries both counts, so one sum
    gives both ``(a, b)`` and ``(b, a)``.  A common word meets the words before it
    again and again, so its pairs are summed where they are and only sums move.  Each
    task does so for many lines and a range of words, so that few sums are made twice.
    Every other word gathers the beginnings of its lines, which hold the words
    before it, so its pairs are made where they are summed and never move.
    """
    w = F.col(words) if isinstance(words, str) else words
    counted = lines.select(*line_key, F.explode(w).alias("word")).groupBy(*line_key, "word").agg(F.count(F.lit(1)).alias("c"))
    vocab = materialize(ids.fit_id_dictionary(counted, "word", "wid", "_df"))
    numbered = with_term_values(counted, vocab, "word")
    # Number and count in one long value.
    packed = F.shiftleft(F.col("wid").cast("long"), 32) + F.col("c")
    per_line = materialize(numbered.groupBy(*line_key).agg(F.sort_array(F.collect_list(packed)).alias("_line")).select("_line"))
    number = lambda x: F.shiftright(x, 32).cast("int")
    count = lambda x: x.bitwiseAND(F.lit((1 << 32) - 1))
    size = vocab.agg(F.sum("_df").alias("words")).first().words or 0
    shares = max(2, -(-size // WORDS_PER_TABLE))
    # Sums of a word are at most its number in each share of the lines, and take four times the space of a word in a line's beginning.
    repeated = F.col("_df") * (size / max(1, per_line.count()) / 2) >= F.col("wid") * (4.0 * shares)
    common = min(MOST_COMMON_WORDS, max(COMMON_WORDS, vocab.where(repeated).count()))
    lines_with = np.array([r["_df"] for r in vocab.where(F.col("wid") < common).orderBy("wid").select("_df").collect()], dtype=np.int64)
    ranges = _word_ranges(lines_with, -(-lines.sparkSession.sparkContext.defaultParallelism // shares)) or [(0, 1)]
    met = per_line.select("_line", F.posexplode("_line").alias("at", "x")).select(
        number(F.col("x")).alias("b"), count(F.col("x")).alias("cb"), F.slice("_line", F.lit(1), F.col("at")).alias("before")
    )
    rare = met.where(F.col("b") >= common).repartition("b").select("b", "cb", F.explode("before").alias("y"))
    rare = rare.select("b", number(F.col("y")).alias("a"), F.col("cb").alias("n_ab"), count(F.col("y")).alias("n_ba"))
    near = reduce(DataFrame.unionByName, (_summed_pairs(per_line.coalesce(shares), *r) for r in ranges)).repartition("b")
    total = lambda pairs: pairs.groupBy("b", "a").agg(F.sum("n_ab").alias("n_ab"), F.sum("n_ba").alias("n_ba"))
    sums = total(near).unionByName(total(rare))
    selves = met.where(F.col("cb") >= 2).groupBy("b").agg(F.count(F.lit(1)).alias("n"))
    first = vocab.select(F.col("wid").alias("a"), F.col("word").alias("wa"))
    second = vocab.select(F.col("wid").alias("b"), F.col("word").alias("wb"))
    both_ways = F.array(
        F.struct(F.col("wa").alias("w1"), F.col("wb").alias("w2"), F.col("n_ab").alias("n")),
        F.struct(F.col("wb").alias("w1"), F.col("wa").alias("w2"), F.col("n_ba").alias("n")),
    )
    ordered = sums.join(first, "a").join(second, "b").select(F.explode(both_ways).alias("p")).select("p.*")
    return ordered.unionByName(selves.join(second, "b").select(F.col("wb").alias("w1"), F.col("wb").alias("w2"), "n"))


def clean_line_words(text: Column | str) -> Column:
    """Words of a line for co-occurrence: punctuation and digits removed, lower-cased, split."""
    return tf.split_words(tf.normalize_words(text))
