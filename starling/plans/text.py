"""Review-text jobs: tokens, term counts, TF-IDF, word counts, co-occurrence
and hashed term frequencies.

Documents are the current version of each review with non-null text.  Two
token forms are used:

* *terms* (TF-IDF, IDF, hashing): lower-cased, split at every ASCII white-space
  character, empties dropped; punctuation stays attached, no stop words;
* *clean tokens* (token lists, term counts): ASCII punctuation deleted first,
  then lower-cased and split, empties and stop words dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.functions import text as tf
from starling.operators import prepare
from starling.operators import text as tx
from starling.plans.common import job_dir, reused, sub
from starling.plans.rating_sql import CURRENT_REVIEWS_CTE, RATING_ROWS_CTE
from starling.session import materialize
from starling.sources import sinks, tables


#: Reviews whose words one task holds, about.
REVIEWS_PER_TASK = 20_000


def review_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(review_id, text)`` of current reviews with non-null text.

    The number of tasks grows with the reviews: a text becomes many times its
    size once it is a row per word, which adaptive execution does not foresee.
    """
    reviews = tables.reviews(spark, base_dir)
    tasks = max(spark.sparkContext.defaultParallelism, -(-reviews.count() // REVIEWS_PER_TASK))
    spread = reviews.select("review_id", "received_at", "text").repartition(tasks, "review_id")
    cur = prepare.current_reviews(spread, ["review_id", "text"])
    return cur.where(F.col("text").isNotNull())


# DuckDB building blocks: documents and the two token forms.
DOCS_CTE = (
    CURRENT_REVIEWS_CTE
    + """,
docs AS (SELECT review_id, text FROM current_reviews WHERE text IS NOT NULL),
doc_terms AS (
  SELECT review_id, term FROM (
    SELECT review_id, unnest(regexp_split_to_array(lower(text), '[\\t\\n\\x0B\\f\\r ]')) AS term FROM docs)
  WHERE term <> '')"""
)

STOP_LIST_SQL = (
    "['the','a','an','and','i','to','was','it','of','for','is','in','my','with','this',"
    "'that','we','but','they','on','you','had','not','so']"
)

CLEAN_TOKENS_SQL = (
    "list_filter(list_filter(regexp_split_to_array(lower(regexp_replace(text, '[[:punct:]]', '', 'g')), "
    f"'[\\t\\n\\x0B\\f\\r ]'), lambda t: t <> ''), lambda t: NOT list_contains({STOP_LIST_SQL}, t))"
)

# --------------------------------------------------------------------------
REVIEW_TOKENS_SQL = f"""
WITH {DOCS_CTE}
SELECT review_id, {CLEAN_TOKENS_SQL} AS tokens FROM docs
"""


def review_tokens(
    spark: SparkSession, base_dir: str, stop_words: Sequence[str] = tf.REVIEW_STOP_WORDS
) -> DataFrame:
    """Ordered clean token list per review (repeats kept)."""
    docs = review_documents(spark, base_dir)
    return docs.select("review_id", tf.clean_tokens("text", stop_words).alias("tokens"))


REVIEW_TERM_COUNTS_SQL = f"""
WITH {DOCS_CTE},
toks AS (SELECT review_id, unnest({CLEAN_TOKENS_SQL}) AS term FROM docs),
counts AS (SELECT review_id, term, count(*) AS n FROM toks GROUP BY ALL),
vocab AS (
  SELECT term, CAST(row_number() OVER (ORDER BY total DESC, term) - 1 AS INTEGER) AS term_idx
  FROM (SELECT term, sum(n) AS total FROM counts GROUP BY term))
SELECT c.review_id, c.term, v.term_idx, c.n FROM counts c JOIN vocab v USING (term)
"""


def review_term_counts(
    spark: SparkSession, base_dir: str, stop_words: Sequence[str] = tf.REVIEW_STOP_WORDS
) -> DataFrame:
    """``(review_id, term, term_idx, n)`` over a vocabulary numbered by total frequency."""
    toks = review_tokens(spark, base_dir, stop_words)
    counts = tx.term_counts(toks, "review_id", "tokens")
    vocab = materialize(tx.vocabulary(counts).select("term", "term_idx", F.col("doc_freq").alias("_df")))
    return tx.with_term_values(counts, vocab, "term").select("review_id", "term", "term_idx", "n")


REVIEW_IDF_SQL = f"""
WITH {DOCS_CTE}
SELECT term, count(DISTINCT review_id) AS doc_freq,
       ln(((SELECT count(*) FROM docs) + 1.0) / (count(DISTINCT review_id) + 1.0)) AS idf
FROM doc_terms GROUP BY term
"""


def _terms(spark: SparkSession, base_dir: str) -> DataFrame:
    return review_documents(spark, base_dir).select("review_id", tf.tokenize("text").alias("terms"))


def review_idf(spark: SparkSession, base_dir: str) -> DataFrame:
    """Document frequency and smoothed idf of every term."""
    return tx.inverse_doc_frequency(_terms(spark, base_dir), "review_id", "terms")


TFIDF_CTE = f"""{DOCS_CTE},
n_docs AS (SELECT count(*) AS n FROM docs),
idf AS (SELECT term, ln(((SELECT n FROM n_docs) + 1.0) / (count(DISTINCT review_id) + 1.0)) AS idf
        FROM doc_terms GROUP BY term),
weights AS (
  SELECT t.review_id, t.term, count(*) * any_value(i.idf) AS weight
  FROM doc_terms t JOIN idf i USING (term) GROUP BY t.review_id, t.term)"""

REVIEW_TFIDF_RANKED_TERMS_SQL = f"""
WITH {TFIDF_CTE}
SELECT review_id, term, weight,
       CAST(row_number() OVER (PARTITION BY review_id ORDER BY weight DESC, term) AS INTEGER) AS rank
FROM weights
"""


def review_tfidf_ranked_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """TF-IDF weight of each (review, term), ranked within the review."""
    weights = tx.tf_idf(_terms(spark, base_dir), "review_id", "terms")
    return tx.ranked_terms(weights, "review_id")


REVIEW_TOP_TERM_SQL = f"""
WITH {TFIDF_CTE}
SELECT review_id, term, weight FROM weights
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY weight DESC, term) = 1
"""


def review_top_term(spark: SparkSession, base_dir: str) -> DataFrame:
    """The highest-weighted TF-IDF term of each review (smallest term on ties)."""
    weights = tx.tf_idf(_terms(spark, base_dir), "review_id", "terms")
    return tx.top_term(weights, "review_id")


REVIEW_WORD_COUNTS_SQL = f"""
WITH {DOCS_CTE},
w AS (SELECT unnest(regexp_split_to_array(text, '[\\t\\n\\x0B\\f\\r ]+')) AS word FROM docs)
SELECT word, count(*) AS n FROM w WHERE word <> '' GROUP BY word
"""


def review_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each raw word (case and punctuation kept) over all current texts."""
    docs = review_documents(spark, base_dir)
    return tx.word_count(docs, tf.split_words("text"))


REVIEW_WORD_COOCCURRENCE_SQL = f"""
WITH {DOCS_CTE},
lines AS (SELECT review_id, unnest(string_split(text, chr(10))) AS line, generate_subscripts(string_split(text, chr(10)), 1) AS line_no FROM docs),
words AS (
  SELECT review_id, line_no, word FROM (
    SELECT review_id, line_no,
           unnest(regexp_split_to_array(lower(regexp_replace(line, '[\\p{{P}}[:punct:]0-9]', '', 'g')), '[\\t\\n\\x0B\\f\\r ]')) AS word
    FROM lines)
  WHERE word <> ''),
per_line AS (SELECT review_id, line_no, word, count(*) AS c FROM words GROUP BY ALL)
SELECT a.word AS w1, b.word AS w2,
       sum(CASE WHEN a.word <> b.word THEN b.c WHEN a.c >= 2 THEN 1 ELSE 0 END) AS n
FROM per_line a JOIN per_line b ON a.review_id = b.review_id AND a.line_no = b.line_no
GROUP BY a.word, b.word
HAVING sum(CASE WHEN a.word <> b.word THEN b.c WHEN a.c >= 2 THEN 1 ELSE 0 END) > 0
"""


def review_word_cooccurrence(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ordered word pairs per line of review text, weighted by the second word's count.

    Writes one ``'w1 w2 n'`` text line per pair and returns the pairs.
    """
    out = job_dir(spark, "review_word_cooccurrence", out_dir, base_dir)
    docs = review_documents(spark, base_dir)
    lines = docs.select("review_id", F.posexplode(tf.split_lines("text")).alias("line_no", "line"))
    words = lines.select("review_id", "line_no", tx.clean_line_words("line").alias("words"))
    pairs = tx.word_cooccurrence(words, ["review_id", "line_no"], "words")
    sinks.write_text(pairs, sub(out, "lines"), "%s %s %d", "w1", "w2", "n")
    # Words never contain ASCII white space, so each written line splits back exactly.
    parts = F.split(F.col("value"), " ")
    return spark.read.text(sub(out, "lines")).select(
        parts.getItem(0).alias("w1"), parts.getItem(1).alias("w2"), parts.getItem(2).cast("long").alias("n")
    )


def review_hashed_tf(spark: SparkSession, base_dir: str, num_buckets: int = 10_000) -> DataFrame:
    """``(review_id, bucket, n)``: lower-cased tokens hashed into ``num_buckets`` buckets."""
    return tx.hashed_term_counts(_terms(spark, base_dir), "review_id", "terms", num_buckets)


WORD_STAR_LIFT_SQL = f"""
WITH {RATING_ROWS_CTE},
texts AS (SELECT review_id, stars, text FROM rating_rows WHERE text IS NOT NULL),
words AS (
  SELECT DISTINCT review_id, stars,
         unnest(regexp_split_to_array(lower(regexp_replace(text, '[[:punct:]]', '', 'g')), '[\\t\\n\\x0B\\f\\r ]')) AS word
  FROM texts)
SELECT word, count(*) AS n_reviews, avg(stars) AS mean_stars, avg(stars) - (SELECT avg(stars) FROM texts) AS lift
FROM words WHERE word <> '' GROUP BY word
"""


def word_star_lift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per word, the reviews that contain it, their mean stars, and how far that is from the mean of all.

    Every word of a text counts once; case and ASCII punctuation do not matter.
    """
    texts = prepare.rating_rows(tables.reviews(spark, base_dir), ["text"]).where("text IS NOT NULL")
    with reused(texts.select("stars", "text")) as texts:
        overall = texts.agg(F.avg("stars")).first()[0]
        words = texts.select("stars", F.explode(F.array_distinct(tf.tokenize(tf.strip_punctuation("text")))).alias("word"))
        found = words.groupBy("word").agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("stars").alias("mean_stars"))
        return materialize(found.withColumn("lift", F.col("mean_stars") - F.lit(overall)))
