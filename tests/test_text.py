"""Review-text jobs compared with SQL, plus hashing and co-occurrence laws."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from starling.functions import text as tf
from starling.operators import text as tx
from starling.plans import text
from tests.compare import assert_same

CASES = [
    ("review_tokens", text.REVIEW_TOKENS_SQL),
    ("review_term_counts", text.REVIEW_TERM_COUNTS_SQL),
    ("review_idf", text.REVIEW_IDF_SQL),
    ("review_tfidf_ranked_terms", text.REVIEW_TFIDF_RANKED_TERMS_SQL),
    ("review_top_term", text.REVIEW_TOP_TERM_SQL),
    ("review_word_counts", text.REVIEW_WORD_COUNTS_SQL),
    ("review_word_cooccurrence", text.REVIEW_WORD_COOCCURRENCE_SQL),
    ("word_star_lift", text.WORD_STAR_LIFT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_text_matches_sql(spark, base_dir, duck, name, sql):
    assert_same(getattr(text, name)(spark, base_dir), duck, sql)


def test_cooccurrence_of_a_a_b(spark):
    lines = spark.createDataFrame([Row(doc=1, line=0, text="a a b")])
    words = lines.select("doc", "line", tx.clean_line_words("text").alias("w"))
    got = {(r.w1, r.w2): r.n for r in tx.word_cooccurrence(words, ["doc", "line"], "w").collect()}
    assert got == {("a", "a"): 1, ("a", "b"): 1, ("b", "a"): 2}


def test_idf_of_four_documents(spark):
    docs = spark.createDataFrame(
        [Row(d=1, t=["x", "y", "z"]), Row(d=2, t=["y", "z"]), Row(d=3, t=["z"]), Row(d=4, t=[])],
        "d int, t array<string>",
    )
    got = {r.term: r.idf for r in tx.inverse_doc_frequency(docs, "d", "t").collect()}
    assert math.isclose(got["x"], 0.916291, abs_tol=1e-6)
    assert math.isclose(got["y"], 0.510826, abs_tol=1e-6)
    assert math.isclose(got["z"], 0.223144, abs_tol=1e-6)


def test_hashed_counts_sum_to_token_counts(spark, base_dir):
    hashed = text.review_hashed_tf(spark, base_dir)
    docs = text.review_documents(spark, base_dir).select("review_id", tf.tokenize("text").alias("terms"))
    want = {r.review_id: len(r.terms) for r in docs.collect() if r.terms}
    got = {}
    for r in hashed.collect():
        assert 0 <= r.bucket < 10_000
        got[r.review_id] = got.get(r.review_id, 0) + r.n
    assert got == want


def test_same_token_same_bucket(spark):
    docs = spark.createDataFrame([Row(d=1, t=["x", "y", "x"]), Row(d=2, t=["x"])])
    rows = tx.hashed_term_counts(docs, "d", "t", 7).collect()
    x_buckets = {r.bucket for r in rows if r.n in (1, 2) and r.d == 2}
    assert {r.bucket for r in rows if r.d == 1 and r.n == 2} == x_buckets


def test_stop_words_keep_order_and_repeats(spark):
    df = spark.createDataFrame([Row(t="The cat, the DOG don't  cat\tA")])
    got = df.select(tf.clean_tokens("t").alias("x")).first().x
    assert got == ["cat", "dog", "dont", "cat"]


def test_large_result_comparison_detects_a_change(spark, base_dir, duck):
    pairs = text.review_word_counts(spark, base_dir)
    changed = pairs.withColumn("n", F.when(F.col("word") == "the", F.col("n") + 1).otherwise(F.col("n")))
    with pytest.raises(AssertionError):
        assert_same(changed, duck, text.REVIEW_WORD_COUNTS_SQL, large=10)
    assert_same(pairs, duck, text.REVIEW_WORD_COUNTS_SQL, large=10)


def test_tasks_grow_with_the_reviews(spark, base_dir, monkeypatch):
    monkeypatch.setattr(text, "REVIEWS_PER_TASK", 100)
    docs = text.review_documents(spark, base_dir)
    held = docs.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert held < 200


def test_rare_terms_get_their_values_as_well(spark):
    rows = [Row(d=d, term=t, n=d) for d in range(6) for t in ("x", f"t{d}")]
    counts = spark.createDataFrame(rows)
    values = counts.groupBy("term").agg(F.count("*").alias("_df"), F.concat(F.first("term"), F.lit("!")).alias("v"))
    got = tx.with_term_values(counts, values, "term", 3).collect()
    assert sorted((r.d, r.term, r.n, r.v) for r in got) == sorted((r.d, r.term, r.n, r.term + "!") for r in rows)


def test_top_terms_need_no_move_of_the_words(spark, base_dir):
    # The only exchange of the last plan deals the texts.
    plan = text.review_top_term(spark, base_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_pairs_of_rare_and_common_words(spark, monkeypatch):
    lines = spark.createDataFrame([Row(line=0, w=["a", "b", "c", "b"]), Row(line=1, w=["a", "b"]), Row(line=2, w=["a", "d", "d"])])
    want = {("a", "b"): 3, ("b", "a"): 2, ("a", "c"): 1, ("c", "a"): 1, ("b", "c"): 1, ("c", "b"): 2, ("b", "b"): 1,
            ("a", "d"): 2, ("d", "a"): 1, ("d", "d"): 1}
    for common in (0, 2, 100):
        monkeypatch.setattr(tx, "COMMON_WORDS", common)
        assert {(r.w1, r.w2): r.n for r in tx.word_cooccurrence(lines, ["line"], "w").collect()} == want


def test_pairs_that_come_again_are_summed_before_they_move(spark, monkeypatch):
    lines = spark.range(3000).selectExpr("id", "array('a', 'b', concat('c', id % 7), 'b', concat('d', id)) AS w").repartition(3)
    summed, real = [], tx._summed_pairs
    monkeypatch.setattr(tx, "_summed_pairs", lambda rows, low, high: summed.append((high, real(rows, low, high))) or summed[-1][1])
    monkeypatch.setattr(tx, "COMMON_WORDS", 0)
    monkeypatch.setattr(tx, "WORDS_PER_TABLE", 5000)
    monkeypatch.setattr(tx, "TABLE_CELLS", 10)
    got = {(r.w1, r.w2): r.n for r in tx.word_cooccurrence(lines, ["id"], "w").where("w1 < 'd' AND w2 < 'd'").collect()}
    want = {("a", "b"): 6000, ("b", "a"): 3000, ("b", "b"): 3000}
    for c in range(7):
        n = len(range(c, 3000, 7))
        want |= {("a", f"c{c}"): n, (f"c{c}", "a"): n, ("b", f"c{c}"): n, (f"c{c}", "b"): 2 * n}
    assert got == want
    assert summed[-1][0] >= 9 and sum(pairs.count() for _, pairs in summed) < 1000


def test_sums_of_pairs_do_not_grow_with_the_lines(spark):
    # A hundred times as many lines of the same words, over several batches, give as many rows.
    lines = lambda n: spark.range(n).selectExpr("transform(sequence(0L, 5L), x -> shiftleft(x, 32) + 1 + id % 2) AS line").coalesce(1)
    few, many = (tx._summed_pairs(lines(n), 2, 6).collect() for n in (1000, 100_000))
    assert len(few) == len(many) == 14
    assert {tuple(r) for r in many} == {(b, a, 150_000, 150_000) for b in range(2, 6) for a in range(b)}
