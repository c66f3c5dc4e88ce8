"""Model jobs: latent-factor rating models, topic models, per-group topic
regressions and classifiers on parsed sparse points.

Fits use MLlib (ALS, LDA, logistic regression, trees) on DataFrames; splits
are seeded hash splits, so reruns and repartitioning give the same rows.
Per-group regressions are solved from moments aggregated in Spark (see
:mod:`starling.operators.regression`), so no group is ever collected.
Metrics come back as small DataFrames, one row per model or setting.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import HashingTF, IndexToString, StopWordsRemover, StringIndexer, VectorIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.functions import numeric, text as tf, time
from starling.operators import activity, baseline, evaluation, factors, ids, prepare, regression, sampling, topics
from starling.plans import ingest
from starling.plans.baseline import later_years, split_by
from starling.plans.common import job_dir, reused, sub
from starling.plans.exports import mean_rating_matrix
from starling.session import checkpoint_dir, materialize
from starling.sources import parsing, sinks, tables

# --------------------------------------------------------------------------
# Latent-factor rating models.


#: Ratings that one ALS block holds, about.
RATINGS_PER_BLOCK = 1_000_000
#: Factors from which on most users and items have far fewer ratings than that.
MANY_FACTORS = 100


def _metrics_row(preds: DataFrame, label: str, prediction: str, **tags) -> DataFrame:
    m = regression.regression_metrics(preds, label, prediction)
    return m.select(*[F.lit(v).alias(k) for k, v in tags.items()], "n_rows", "rmse", "mse", "r2", "mae")


def fit_als(
    train: DataFrame,
    user: str,
    item: str,
    rating: str,
    rank: int = 10,
    max_iter: int = 10,
    reg: float = 0.1,
    nonnegative: bool = False,
    blocks: int | None = None,
    seed: int = 42,
    cold_start: str = "nan",
):
    """Fit explicit-feedback ALS; ids must be integers.

    Unless ``blocks`` is given, their number grows with the ratings.  MLlib solves
    a system of ``rank`` equations for every user and item, so models with many
    factors are fitted by :func:`starling.operators.factors.fit_factors`.
    """
    checkpoint_dir(train.sparkSession)
    blocks = blocks or max(10, train.count() // RATINGS_PER_BLOCK)
    if rank >= MANY_FACTORS and not nonnegative:
        return factors.fit_factors(train, user, item, rating, rank, max_iter, reg, blocks, seed, cold_start)
    als = ALS(
        userCol=user, itemCol=item, ratingCol=rating, rank=rank, maxIter=max_iter, regParam=reg,
        nonnegative=nonnegative, seed=seed, coldStartStrategy=cold_start, checkpointInterval=5,
        numUserBlocks=blocks, numItemBlocks=blocks,
    )
    return als.fit(train)


def mean_rating_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense-id mean ratings ``(user_idx, item_idx, rating)``, ids fitted on rating rows."""
    matrix, _, _ = mean_rating_matrix(prepare.rating_rows(tables.reviews(spark, base_dir)))
    return matrix


def als_rating_eval(
    spark: SparkSession, base_dir: str, rank: int = 150, max_iter: int = 20, reg: float = 0.33,
    weights=(0.8, 0.2), seed: int = 42,
) -> DataFrame:
    """ALS on 80% of the dense-id mean ratings; held-out predictions capped at 5.

    Cold-start rows (NaN predictions) are dropped; returns n_train and the
    RMSE, MSE, R2 and MAE over the scored test rows.
    """
    matrix = mean_rating_table(spark, base_dir).withColumn("_pair", F.concat_ws(":", "user_idx", "item_idx"))
    with reused(matrix) as matrix:
        train, test = sampling.train_test_split(matrix, weights, "_pair", seed)
        model = fit_als(train, "user_idx", "item_idx", "rating", rank, max_iter, reg, seed=seed, cold_start="drop")
        preds = model.transform(test).withColumn(
            "prediction", numeric.clamp(F.col("prediction").cast("double"), None, 5.0)
        )
        m = _metrics_row(preds, "rating", "prediction", model="als", rank=rank, max_iter=max_iter, reg=float(reg))
        # Worked out while the matrix is still kept.
        return materialize(m.withColumn("n_train", F.lit(train.count())))


def als_regularization_sweep(
    spark: SparkSession, base_dir: str, regs: Sequence[float] = (0.1, 0.33), iters: Sequence[int] = (10, 20),
    ranks: Sequence[int] = (10, 50), weights=(0.8, 0.2), seed: int = 42,
) -> DataFrame:
    """One metrics row per (reg, iterations, rank) setting, all on one cached split."""
    matrix = mean_rating_table(spark, base_dir).withColumn("_pair", F.concat_ws(":", "user_idx", "item_idx"))
    rows = []
    with reused(matrix) as matrix:
        train, test = sampling.train_test_split(matrix, weights, "_pair", seed)
        with reused(train) as train, reused(test) as test:
            for reg, it, rank in itertools.product(regs, iters, ranks):
                model = fit_als(train, "user_idx", "item_idx", "rating", rank, it, reg, seed=seed, cold_start="drop")
                preds = model.transform(test).withColumn(
                    "prediction", numeric.clamp(F.col("prediction").cast("double"), None, 5.0)
                )
                m = regression.regression_metrics(preds, "rating", "prediction").first()
                rows.append((float(reg), int(it), int(rank), m.n_rows, m.rmse, m.mse, m.r2, m.mae))
    schema = "reg double, max_iter int, rank int, n_rows long, rmse double, mse double, r2 double, mae double"
    return spark.createDataFrame(rows, schema)


def als_vote_factors(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, max_iter: int = 20, reg: float = 0.33,
    blocks: int | None = None, seed: int = 42,
) -> DataFrame:
    """Mean stars, visit time and votes per pair; non-negative ALS factors saved as JSON.

    Returns ``(kind, id, features)`` for users and items, sorted by id.
    """
    out = job_dir(spark, "als_vote_factors", out_dir, base_dir)
    rows = prepare.rating_rows(tables.reviews(spark, base_dir), ["date", "votes"])
    pairs = rows.groupBy("user_id", "business_id").agg(
        F.avg("stars").alias("stars"),
        F.avg(time.date_to_epoch_ms("date")).alias("mean_time_ms"),
        F.avg(numeric.vote_total("votes").cast("double")).alias("mean_votes"),
    )
    with reused(pairs) as pairs:
        users = ids.fit_id_dictionary(pairs, "user_id", "user_idx")
        items = ids.fit_id_dictionary(pairs, "business_id", "item_idx")
        enc = ids.encode(ids.encode(pairs, users, "user_id", "user_idx"), items, "business_id", "item_idx")
        sinks.write_parquet(enc, sub(out, "pair_means"))
        model = fit_als(
            spark.read.parquet(sub(out, "pair_means")), "user_idx", "item_idx", "stars",
            max_iter=max_iter, reg=reg, nonnegative=True, blocks=blocks, seed=seed,
        )
        factors = model.userFactors.select(F.lit("user").alias("kind"), "id", "features").unionByName(
            model.itemFactors.select(F.lit("item").alias("kind"), "id", "features")
        )
        sinks.write_json(factors.orderBy("kind", "id"), sub(out, "factors"))
    schema = T.StructType(
        [
            T.StructField("kind", T.StringType()),
            T.StructField("id", T.IntegerType()),
            T.StructField("features", T.ArrayType(T.FloatType())),
        ]
    )
    return spark.read.schema(schema).json(sub(out, "factors"))


def _trusted_share(scored: DataFrame, target: str) -> float:
    """The factor from 0 to 1 by which ``prediction`` comes closest to ``target``; 0 without scored rows."""
    known = scored.where(~F.isnan("prediction"))
    fit = known.agg(F.sum(F.col(target) * F.col("prediction")) / F.nullif(F.sum(F.col("prediction") ** 2), F.lit(0.0))).first()[0]
    return min(1.0, max(0.0, fit or 0.0))


def baseline_residual_als_eval(
    spark: SparkSession, base_dir: str, rank: int = 100, max_iter: int = 10, reg: float = 0.3,
    min_votes: int = 3, seed: int = 42,
) -> DataFrame:
    """Mean baseline alone and baseline plus an ALS fitted on its residuals, on the same test rows.

    The hold-out is the later-years split; residuals come from training rows
    with at least ``min_votes`` votes.  A tenth of them is kept back to find how much
    of a factor prediction to believe: the share, from 0 to 1, that fits their
    residuals best.  A NaN factor prediction (a user or item unseen by ALS) counts
    as 0, so such rows fall back to the baseline.
    """
    rows = materialize(prepare.rating_rows(tables.reviews(spark, base_dir), ["date", "votes"]))
    train, test = split_by(rows, later_years())
    with reused(train) as train:
        residuals = baseline.baseline_residuals(train, numeric.vote_total("votes") >= min_votes)
        users = ids.fit_id_dictionary(train, "user_id", "user_idx")
        items = ids.fit_id_dictionary(train, "business_id", "item_idx")
        enc_res = ids.encode(ids.encode(residuals, users, "user_id", "user_idx"), items, "business_id", "item_idx")
        fitted, kept_back = (materialize(part) for part in sampling.train_test_split(enc_res, (0.9, 0.1), "review_id", seed))
        model = fit_als(fitted, "user_idx", "item_idx", "residual", rank, max_iter, reg, seed=seed)
        share = _trusted_share(model.transform(kept_back), "residual")
        preds = baseline.baseline_predict(train, test)
        u = users.select(F.col("user_id").alias("_u"), "user_idx")
        i = items.select(F.col("business_id").alias("_i"), "item_idx")
        keyed = preds.join(u, preds["user_id"] == u["_u"], "left").join(i, preds["business_id"] == i["_i"], "left")
        scored = model.transform(keyed.fillna(-1, ["user_idx", "item_idx"]).withColumnRenamed("prediction", "baseline"))
        hybrid = scored.withColumn("hybrid", F.col("baseline") + share * numeric.fill_unscored(F.col("prediction").cast("double"), 0.0))
        hybrid = materialize(hybrid.select("stars", "baseline", "hybrid"))
        base_m = _metrics_row(hybrid, "stars", "baseline", model="baseline")
        hyb_m = _metrics_row(hybrid, "stars", "hybrid", model="baseline_plus_residual_als")
        return base_m.unionByName(hyb_m)


def movie_rating_als_eval(
    spark: SparkSession, base_dir: str, rank: int = 10, max_iter: int = 5, reg: float = 0.01,
    weights=(0.8, 0.2), seed: int = 42,
) -> DataFrame:
    """ALS on 80% of the parsed movie ratings (5 iterations, reg 0.01); test RMSE on scored rows."""
    good, _ = parsing.parse_rating_lines(tables.rating_lines(spark, base_dir))
    users, movies = (ids.fit_id_dictionary(good, key, name) for key, name in (("user_id", "user"), ("movie_id", "movie")))
    numbered = ids.encode(ids.encode(good, users, "user_id", "user"), movies, "movie_id", "movie")
    with reused(numbered.select("line_no", "user", "movie", "rating")) as ratings:
        train, test = sampling.train_test_split(ratings, weights, "line_no", seed)
        model = fit_als(train, "user", "movie", "rating", rank, max_iter, reg, seed=seed, cold_start="drop")
        preds = model.transform(test).withColumn("prediction", F.col("prediction").cast("double"))
        m = _metrics_row(preds, "rating", "prediction", model="als")
        return materialize(m.select("model", F.lit(train.count()).alias("n_train"), "n_rows", "rmse", "mse", "r2", "mae"))


# --------------------------------------------------------------------------
# Topic models.


#: Stop lists of the languages that reviews are written in.
TOPIC_STOP_LISTS = ("english", "french", "german", "spanish")


def review_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(review_id, tokens)``: clean tokens of every current review with text."""
    docs = prepare.current_reviews(tables.reviews(spark, base_dir), ["review_id", "text"]).where(
        F.col("text").isNotNull()
    )
    return docs.select("review_id", tf.clean_tokens("text").alias("tokens"))


def content_terms(docs: DataFrame) -> DataFrame:
    """``docs`` with ``terms``: the tokens without the stop words of the review languages."""
    stops = [w for name in TOPIC_STOP_LISTS for w in StopWordsRemover.loadDefaultStopWords(name)]
    return StopWordsRemover(inputCol="tokens", outputCol="terms", stopWords=stops).transform(
        docs.withColumn("tokens", F.coalesce("tokens", F.array().cast("array<string>")))
    )


def _counted(docs: DataFrame, buckets: int) -> DataFrame:
    """``docs`` with ``counts``, how often each bucket of hashed ``terms`` occurs."""
    return HashingTF(inputCol="terms", outputCol="counts", numFeatures=buckets).transform(docs)


def fit_topics(docs: DataFrame, k: int = 5, max_iter: int = 10, buckets: int = 1 << 16, seed: int = 42):
    """``(model, vectors)``: counts of hashed terms, then online LDA.

    Every term counts, in the bucket of its hash, so no vocabulary is collected
    and none is cut off.  The count vectors are kept (memory, spilling to disk)
    while the optimizer samples its mini-batches, so the texts are tokenised
    once for the whole fit.
    """
    vectors = _counted(content_terms(docs), buckets).drop("terms")
    lda = LDA(k=k, maxIter=max_iter, optimizer="online", seed=seed, featuresCol="counts")
    with reused(vectors.select("counts")) as counts:
        model = lda.fit(counts)
    return model, vectors


def lda_topic_terms(
    spark: SparkSession, base_dir: str, k: int = 5, max_iter: int = 10, top: int = 10, buckets: int = 1 << 16
) -> DataFrame:
    """Each topic's ``top`` terms and weights: ``(topic, rank, term, weight)``.

    A bucket goes by its most frequent term.
    """
    docs = review_corpus(spark, base_dir)
    with reused(docs) as docs:
        model, _ = fit_topics(docs, k, max_iter, buckets)
    described = model.describeTopics(top)
    exploded = described.select(
        "topic", F.posexplode(F.arrays_zip("termIndices", "termWeights")).alias("pos", "tw")
    )
    counted = content_terms(docs).select(F.explode("terms").alias("term")).groupBy("term").count()
    placed = _counted(counted.withColumn("terms", F.array("term")), buckets)
    names = placed.groupBy(F.unwrap_udt("counts")["indices"][0].alias("bucket")).agg(
        F.max_by("term", F.struct("count", "term")).alias("term")
    )
    return exploded.join(names, exploded["tw.termIndices"] == names["bucket"]).select(
        F.col("topic").cast("int").alias("topic"),
        (F.col("pos") + 1).cast("int").alias("rank"),
        "term",
        F.col("tw.termWeights").alias("weight"),
    )


def lda_fit_metrics(spark: SparkSession, base_dir: str, k: int = 5, max_iter: int = 10) -> DataFrame:
    """Log-likelihood lower bound and log-perplexity upper bound on the training corpus."""
    docs = review_corpus(spark, base_dir)
    with reused(docs) as docs:
        model, vectors = fit_topics(docs, k, max_iter)
        n_terms = content_terms(docs).select(F.explode("terms")).distinct().count()
        ll, n_tokens = topics.likelihood_bound(model, vectors)
        lp = -ll / n_tokens if n_tokens else float("nan")
        n_docs = docs.count()
    return spark.createDataFrame(
        [(n_docs, n_terms, k, max_iter, float(ll), float(lp))],
        "n_docs long, vocab_size long, k int, max_iter int, log_likelihood double, log_perplexity double",
    )


def review_topic_mixtures(
    spark: SparkSession, base_dir: str, k: int = 5, max_iter: int = 10, seed: int = 42
) -> DataFrame:
    """Topic mixture of every current review with text: ``(review_id, topics)``.

    A review without any vocabulary term has an all-zero mixture; every other
    mixture sums to 1.
    """
    docs = review_corpus(spark, base_dir)
    with reused(docs) as docs:
        model, vectors = fit_topics(docs, k, max_iter, seed=seed)
        mixed = model.transform(vectors).select("review_id", vector_to_array("topicDistribution").alias("topics"))
    return mixed


def topic_features(rows: DataFrame, k: int, max_iter: int, seed: int = 42) -> tuple[DataFrame, list[str]]:
    """Add ``topic_0 .. topic_{k-1}``: each row's topic mixture from an LDA fitted on ``rows``' text."""
    docs = rows.withColumn("tokens", tf.clean_tokens("text"))
    model, vectors = fit_topics(docs, k, max_iter, seed=seed)
    mixed = model.transform(vectors).withColumn("_mix", vector_to_array("topicDistribution"))
    names = [f"topic_{j}" for j in range(k)]
    out = mixed.select(*rows.columns, *[F.col("_mix").getItem(j).alias(n) for j, n in enumerate(names)])
    return out, names


def group_regression(
    train: DataFrame, test: DataFrame, group: str, features: list[str], label: str, min_rows: int,
    reg: float, mix: float, fallback,
) -> DataFrame:
    """Predict ``test`` with one elastic net per ``group`` having more than ``min_rows`` rows.

    Groups are counted over train and test together; fits use the group's
    training rows.  Other groups, and groups without training rows, get
    ``fallback``.  Fitted predictions are clamped to [1, 5].
    """
    both = train.select(group).unionByName(test.select(group))
    big = activity.having_count(both, group, ">", min_rows).select(F.col(group).alias("_g"))
    fits = regression.fit_elastic_net_by_group(
        train.join(big, train[group] == big["_g"], "left_semi"), group, features, label, reg, mix
    )
    f = fits.withColumnRenamed(group, "_fg")
    joined = test.join(f, test[group] == f["_fg"], "left")
    pred = F.when(
        F.col("intercept").isNotNull(), numeric.clamp(regression.grouped_prediction(features), 1.0, 5.0)
    ).otherwise(F.lit(fallback))
    return joined.select(*test.columns, pred.alias("prediction"), F.col("intercept").isNotNull().alias("own_model"))


def _topic_rows(spark: SparkSession, base_dir: str, active_only: bool) -> DataFrame:
    rows = prepare.rating_rows(tables.reviews(spark, base_dir), ["text"]).where(F.col("text").isNotNull())
    if active_only:
        rows = activity.keep_active_both(rows, "user_id", "business_id", 10, 10)
    return rows


def _topic_group_eval(
    spark: SparkSession, base_dir: str, groups: Sequence[str], with_global: bool, active_only: bool,
    k: int, max_iter: int, min_rows: int, reg: float, mix: float, seed: int,
) -> DataFrame:
    rows = _topic_rows(spark, base_dir, active_only)
    with reused(rows) as rows:
        topics, names = topic_features(rows, k, max_iter, seed)
        with reused(topics) as topics:
            train, test = sampling.train_test_split(topics, (0.7, 0.3), "review_id", seed)
            g = train.select(F.avg("stars")).first()[0]
            results = []
            if with_global:
                intercept, coefs, _ = regression.fit_elastic_net(train, names, "stars", reg, mix)
                pred = regression.linear_prediction(intercept, coefs, names)
                results.append(_metrics_row(test.withColumn("prediction", pred), "stars", "prediction", model="global"))
            for group in groups:
                preds = group_regression(train, test, group, names, "stars", min_rows, reg, mix, g)
                results.append(_metrics_row(preds, "stars", "prediction", model=f"per_{group}"))
            out = results[0]
            for r in results[1:]:
                out = out.unionByName(r)
            return spark.createDataFrame(out.collect(), out.schema)


def topic_rating_model(
    spark: SparkSession, base_dir: str, k: int = 5, max_iter: int = 10, min_rows: int = 10,
    reg: float = 0.3, mix: float = 0.8, seed: int = 42,
) -> DataFrame:
    """Topic mixtures of active users' texts, then global, per-user and per-item regressions.

    Rows are rating rows with text whose user and business both have more
    than ten rating rows; one metrics row per model on a 70/30 split.
    """
    return _topic_group_eval(
        spark, base_dir, ["user_id", "business_id"], True, True, k, max_iter, min_rows, reg, mix, seed
    )


def per_user_topic_regression(
    spark: SparkSession, base_dir: str, k: int = 5, max_iter: int = 10, min_rows: int = 10,
    reg: float = 0.3, mix: float = 0.8, seed: int = 42,
) -> DataFrame:
    """One elastic net per user with more than ``min_rows`` rated texts; the rest get the training mean."""
    return _topic_group_eval(spark, base_dir, ["user_id"], False, False, k, max_iter, min_rows, reg, mix, seed)


def per_item_topic_regression(
    spark: SparkSession, base_dir: str, k: int = 5, max_iter: int = 10, min_rows: int = 10,
    reg: float = 0.3, mix: float = 0.8, seed: int = 42,
) -> DataFrame:
    """One elastic net per business with more than ``min_rows`` rated texts; the rest get the training mean."""
    return _topic_group_eval(spark, base_dir, ["business_id"], False, False, k, max_iter, min_rows, reg, mix, seed)


# --------------------------------------------------------------------------
# Ratings read from texts.


def missing_stars_from_text(spark: SparkSession, base_dir: str, buckets: int = 1 << 18, reg: float = 0.1, max_iter: int = 50) -> DataFrame:
    """Estimated stars of reviews without a valid rating: ``(review_id, user_id, business_id, predicted_stars)``.

    A ridge regression on the distinct words of all rated texts, hashed, so that
    a long text says no more than its words do.  Blank texts take no part.  The
    estimate is null only if no review is rated.
    """
    reviews = prepare.current_reviews(tables.reviews(spark, base_dir), ["review_id", "user_id", "business_id", "stars", "text"])
    words = reviews.withColumn("terms", tf.tokenize(tf.strip_punctuation("text"))).where(F.col("text").rlike(r"[^\t\n\x0B\f\r ]"))
    hashed = HashingTF(inputCol="terms", outputCol="features", numFeatures=buckets, binary=True).transform(words)
    rated = F.coalesce(F.col("stars").between(1.0, 5.0) & ~F.isnan("stars"), F.lit(False))
    kept = ["review_id", "user_id", "business_id"]
    open_ = hashed.where(~rated).select(*kept, "features")
    with reused(hashed.where(rated).select("stars", "features")) as known:
        if known.isEmpty():
            return open_.select(*kept, F.lit(None).cast("double").alias("predicted_stars"))
        model = LinearRegression(labelCol="stars", regParam=reg, maxIter=max_iter, solver="l-bfgs", standardization=False).fit(known)
    return model.transform(open_).select(*kept, numeric.clamp("prediction").alias("predicted_stars"))


# --------------------------------------------------------------------------
# Classifiers on parsed points.


def point_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed points with an ML vector column ``features``."""
    pts = ingest.parsed_points(spark, base_dir)
    return pts.select("point_id", "label", array_to_vector("features").alias("features"))


def _point_split(spark: SparkSession, base_dir: str, weights=(0.7, 0.3), seed: int = 42):
    return sampling.train_test_split(point_vectors(spark, base_dir), weights, "point_id", seed)


def _base_logistic() -> LogisticRegression:
    """The base logistic model: 10 iterations, reg 0.01."""
    return LogisticRegression(maxIter=10, regParam=0.01)


def _logistic_models(train: DataFrame):
    """The base model and its refit with 30 iterations, reg 0.1, threshold 0.55."""
    base = _base_logistic()
    first = base.fit(train)
    second = base.fit(train, {base.maxIter: 30, base.regParam: 0.1, base.threshold: 0.55})
    return first, second


def point_logistic_classify(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Held-out points scored by two logistic models: ``(model, point_id, label, p1, prediction)``."""
    train, test = _point_split(spark, base_dir, seed=seed)
    first, second = _logistic_models(train)
    out = None
    for name, model in (("reg0.01_iter10", first), ("reg0.1_iter30_t0.55", second)):
        scored = model.transform(test).select(
            F.lit(name).alias("model"), "point_id", "label",
            vector_to_array("probability").getItem(1).alias("p1"), "prediction",
        )
        out = scored if out is None else out.unionByName(scored)
    return out


def logistic_fit_summary(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """``(kind, idx, value)``: coefficients, intercept and the loss at each iteration."""
    train, _ = _point_split(spark, base_dir, seed=seed)
    model = _base_logistic().fit(train)
    rows = [("coefficient", j, float(v)) for j, v in enumerate(model.coefficients.toArray())]
    rows.append(("intercept", 0, float(model.intercept)))
    rows += [("loss", i, float(v)) for i, v in enumerate(model.summary.objectiveHistory)]
    return spark.createDataFrame(rows, "kind string, idx int, value double")


def point_roc_curve(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """ROC points ``(threshold, fpr, tpr)`` of the logistic scores on held-out points, with ``auc``.

    The curve stays a distributed table (one row per distinct score); only
    the single AUC number reaches the driver.
    """
    train, test = _point_split(spark, base_dir, seed=seed)
    model = _base_logistic().fit(train)
    scored = model.transform(test).select("label", vector_to_array("probability").getItem(1).alias("score"))
    with reused(scored) as scored:
        table = evaluation.roc_table(scored)
    auc = evaluation.roc_auc(scored, table=table).first().auc
    curve = materialize(evaluation.roc_curve(scored, table=table))
    return curve.select("threshold", "fpr", "tpr", F.lit(auc).cast("double").alias("auc"))


def _indexed_pipeline(classifier, train_and_test: DataFrame, max_categories: int = 4):
    label_idx = StringIndexer(inputCol="label", outputCol="label_idx").fit(train_and_test)
    feat_idx = VectorIndexer(inputCol="features", outputCol="feat_idx", maxCategories=max_categories).fit(train_and_test)
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=label_idx.labels)
    classifier = classifier.setLabelCol("label_idx").setFeaturesCol("feat_idx")
    return Pipeline(stages=[label_idx, feat_idx, classifier, to_label])


def _classify(spark: SparkSession, base_dir: str, classifier, weights, seed: int):
    points = point_vectors(spark, base_dir)
    with reused(points) as points:
        train, test = sampling.train_test_split(points, weights, "point_id", seed)
        model = _indexed_pipeline(classifier, points).fit(train)
        preds = model.transform(test).withColumn("predicted", F.col("predicted_label").cast("double"))
        err = evaluation.classification_error(preds, "label", "predicted").first()
        return model, train.count(), err


def point_tree_classify(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Decision tree on 70% of points (labels and categorical features indexed); test accuracy and error."""
    _, n_train, err = _classify(spark, base_dir, DecisionTreeClassifier(seed=seed), (0.7, 0.3), seed)
    return spark.createDataFrame(
        [("decision_tree", n_train, err.n_rows, err.accuracy, err.test_error)],
        "model string, n_train long, n_test long, accuracy double, test_error double",
    )


def point_forest_classify(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Five-tree random forest classifier on 70% of points; held-out accuracy and error."""
    _, n_train, err = _classify(spark, base_dir, RandomForestClassifier(numTrees=5, seed=seed), (0.7, 0.3), seed)
    return spark.createDataFrame(
        [("random_forest", n_train, err.n_rows, err.accuracy, err.test_error)],
        "model string, n_train long, n_test long, accuracy double, test_error double",
    )


def point_forest_regress(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Default random forest regressor, feature indexer fitted on training points only; test RMSE."""
    train, test = _point_split(spark, base_dir, seed=seed)
    indexer = VectorIndexer(inputCol="features", outputCol="feat_idx", maxCategories=4, handleInvalid="keep")
    forest = RandomForestRegressor(featuresCol="feat_idx", labelCol="label", seed=seed)
    model = Pipeline(stages=[indexer, forest]).fit(train)
    preds = model.transform(test)
    return _metrics_row(preds, "label", "prediction", model="random_forest_regressor")


def describe_point_trees(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """``(model, tree, depth, num_nodes, splits)`` for the fitted tree and forest classifiers."""
    rows = []
    for name, clf in (
        ("decision_tree", DecisionTreeClassifier(seed=seed)),
        ("random_forest", RandomForestClassifier(numTrees=5, seed=seed)),
    ):
        model, _, _ = _classify(spark, base_dir, clf, (0.7, 0.3), seed)
        fitted = model.stages[2]
        trees = fitted.trees if hasattr(fitted, "trees") else [fitted]
        for t, tree in enumerate(trees):
            rows.append((name, t, tree.depth, tree.numNodes, tree.toDebugString))
    return spark.createDataFrame(rows, "model string, tree int, depth int, num_nodes int, splits string")
