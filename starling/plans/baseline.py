"""Mean-baseline prediction, its residuals and errors, and the linear and
elastic-net trend fits built on them.

The default hold-out is every rating row whose date starts with a year of
2016 or later: a time split, so later reviews are predicted from earlier ones.
Callers may pass any test set of review ids instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.functions import numeric, time
from starling.operators import baseline, prepare, regression
from starling.plans.common import DEFAULT_RUN_TS, run_log_path
from starling.plans.rating_sql import RATING_ROWS_CTE
from starling.session import materialize
from starling.sources import sinks, tables

VOTE_TOTAL_SQL = "(coalesce(votes.funny, 0) + coalesce(votes.useful, 0) + coalesce(votes.cool, 0))"


def later_years(first_year: int = 2016) -> Column:
    """Hold-out rule: the date text starts with a year of ``first_year`` or later."""
    return F.coalesce(F.substring("date", 1, 4).try_cast("int") >= first_year, F.lit(False))


def split_by(rows: DataFrame, is_test: Column | DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(train, test)``: ``is_test`` is a row predicate or a DataFrame of test review ids."""
    if isinstance(is_test, DataFrame):
        ids = is_test.select(F.col("review_id").alias("_t"))
        test = rows.join(ids, rows["review_id"] == ids["_t"], "left_semi")
        train = rows.join(ids, rows["review_id"] == ids["_t"], "left_anti")
        return train, test
    return rows.where(~is_test), rows.where(is_test)


def _rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rating rows, chosen once and kept: the means, the predictions and the fits all read them."""
    return materialize(prepare.rating_rows(tables.reviews(spark, base_dir), ["date", "votes"]))


SPLIT_CTE = f"""{RATING_ROWS_CTE},
test AS (SELECT * FROM rating_rows WHERE coalesce(TRY_CAST(substr(date, 1, 4) AS INTEGER) >= 2016, false)),
train AS (SELECT * FROM rating_rows WHERE NOT coalesce(TRY_CAST(substr(date, 1, 4) AS INTEGER) >= 2016, false)),
g AS (SELECT avg(stars) AS g FROM train),
um AS (SELECT user_id, avg(stars) AS um FROM train GROUP BY user_id),
im AS (SELECT business_id, avg(stars) AS im FROM train GROUP BY business_id)"""

BASELINE_PREDICT_SQL = f"""
WITH {SPLIT_CTE}
SELECT t.review_id, t.user_id, t.business_id, t.stars,
       (coalesce(um.um, g.g) + coalesce(im.im, g.g) + g.g) / 3 AS prediction
FROM test t CROSS JOIN g LEFT JOIN um USING (user_id) LEFT JOIN im USING (business_id)
WHERE t.user_id IN (SELECT user_id FROM train)
"""


def baseline_predictions(spark: SparkSession, base_dir: str, is_test: Column | DataFrame | None = None) -> DataFrame:
    rows = _rows(spark, base_dir)
    train, test = split_by(rows, later_years() if is_test is None else is_test)
    return baseline.baseline_predict(train, test)


def baseline_predict(spark: SparkSession, base_dir: str, is_test: Column | DataFrame | None = None) -> DataFrame:
    """Held-out ratings of known users with the mean-baseline prediction."""
    return baseline_predictions(spark, base_dir, is_test).select(
        "review_id", "user_id", "business_id", "stars", "prediction"
    )


BASELINE_PREDICTION_RATIO_SQL = f"""
SELECT *, abs(stars / CASE WHEN prediction = 0 THEN 1e-7 ELSE prediction END) AS ratio
FROM ({BASELINE_PREDICT_SQL})
"""


def baseline_prediction_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out baseline predictions with ``ratio = |stars / prediction|`` (1e-7 stands in for a 0 prediction).

    A ratio far from 1 marks a rating the mean baseline misjudges in relative terms.
    """
    preds = baseline_predict(spark, base_dir)
    return preds.withColumn("ratio", numeric.residual_ratio("stars", "prediction"))


BASELINE_RESIDUALS_SQL = f"""
WITH {SPLIT_CTE}
SELECT t.review_id, t.user_id, t.business_id,
       (coalesce(um.um, g.g) + coalesce(im.im, g.g) + g.g) / 3 AS baseline,
       t.stars - (coalesce(um.um, g.g) + coalesce(im.im, g.g) + g.g) / 3 AS residual
FROM train t CROSS JOIN g LEFT JOIN um USING (user_id) LEFT JOIN im USING (business_id)
WHERE {VOTE_TOTAL_SQL.replace("votes.", "t.votes.")} >= 3
"""


def baseline_residuals(
    spark: SparkSession, base_dir: str, is_test: Column | DataFrame | None = None, min_votes: int = 3
) -> DataFrame:
    """Training rows with at least ``min_votes`` votes, their baseline and residual."""
    rows = _rows(spark, base_dir)
    train, _ = split_by(rows, later_years() if is_test is None else is_test)
    res = baseline.baseline_residuals(train, numeric.vote_total("votes") >= min_votes)
    return res.select("review_id", "user_id", "business_id", "baseline", "residual")


BASELINE_ERROR_METRICS_SQL = f"""
WITH p AS ({BASELINE_PREDICT_SQL})
SELECT count(*) AS n_rows, sqrt(avg(pow(stars - prediction, 2))) AS rmse,
       avg(pow(stars - prediction, 2)) AS mse, avg(abs(stars - prediction)) AS mae,
       CASE WHEN var_pop(stars) > 0
            THEN 1 - sum(pow(stars - prediction, 2)) / (var_pop(stars) * count(*)) END AS r2
FROM p
"""


def baseline_error_metrics(
    spark: SparkSession,
    base_dir: str,
    is_test: Column | DataFrame | None = None,
    run: str = "baseline_error_metrics",
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    log_path: str | None = None,
) -> DataFrame:
    """RMSE, MSE, MAE and R2 of the mean baseline on held-out ratings; logged as a run."""
    preds = baseline_predictions(spark, base_dir, is_test)
    figures = regression.regression_metrics(preds, "stars", "prediction")
    log = run_log_path(spark, log_path)
    sinks.log_figures(figures, log, run, run_ts)
    logged = sinks.read_run_log(spark, log).where(F.col("run") == run)

    def value(metric: str) -> Column:
        return F.max(F.when(F.col("metric") == metric, F.col("value")))

    return logged.agg(
        value("n_rows").cast("long").alias("n_rows"),
        value("rmse").alias("rmse"),
        value("mse").alias("mse"),
        value("mae").alias("mae"),
        value("r2").alias("r2"),
    )


# --------------------------------------------------------------------------
# Linear and elastic-net fits.

STARS_VOTES_LINEAR_FIT_SQL = f"""
WITH {RATING_ROWS_CTE},
xy AS (SELECT CAST({VOTE_TOTAL_SQL} AS DOUBLE) AS x, stars AS y FROM rating_rows),
f AS (SELECT CASE WHEN var_pop(x) > 0 THEN covar_pop(x, y) / var_pop(x) ELSE 0 END AS slope,
             avg(x) AS mx, avg(y) AS my, var_pop(y) AS vy, count(*) AS n FROM xy)
SELECT f.slope, f.my - f.slope * f.mx AS intercept,
       sqrt(avg(pow(y - (f.my - f.slope * f.mx) - f.slope * x, 2))) AS rmse,
       CASE WHEN f.vy > 0 THEN 1 - sum(pow(y - (f.my - f.slope * f.mx) - f.slope * x, 2)) / (f.vy * f.n) END AS r2,
       f.n AS n_rows
FROM xy CROSS JOIN f GROUP BY f.slope, f.mx, f.my, f.vy, f.n
"""


def _fit_report(df: DataFrame, x: str, y: str, intercept: float, slope: float, n: int, with_r2: bool) -> DataFrame:
    pred = regression.linear_prediction(intercept, [slope], [x])
    m = regression.regression_metrics(df, y, pred)
    cols = [F.lit(float(slope)).alias("slope"), F.lit(intercept).cast("double").alias("intercept"), "rmse"]
    cols += ["r2"] if with_r2 else ["mae"]
    return m.select(*cols, F.col("n_rows"))


def stars_votes_linear_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares line of stars on the review's vote total, with its RMSE and R2."""
    rows = _rows(spark, base_dir).select(
        numeric.vote_total("votes").cast("double").alias("x"), F.col("stars").alias("y")
    )
    intercept, (slope,), n = regression.fit_least_squares(rows, ["x"], "y")
    return _fit_report(rows, "x", "y", intercept, slope, n, with_r2=True)


def one_feature_enet_sql(source: str, reg: float, mix: float) -> str:
    """Closed-form one-feature elastic net over ``source(x, y)`` plus its RMSE and MAE."""
    return f"""
f AS (SELECT avg(x) AS mx, avg(y) AS my, stddev_pop(x) AS sx, stddev_pop(y) AS sy,
             corr(x, y) AS rho, count(*) AS n FROM {source}),
c AS (SELECT mx, my, n,
             CASE WHEN sx > 0 AND sy > 0
                  THEN sign(rho) * greatest(abs(rho) - {reg} * {mix} / sy, 0) / (1 + {reg} * (1 - {mix}) / sy) * sy / sx
                  ELSE 0 END AS slope FROM f)
SELECT c.slope, c.my - c.slope * c.mx AS intercept,
       sqrt(avg(pow(y - (c.my - c.slope * c.mx) - c.slope * x, 2))) AS rmse,
       avg(abs(y - (c.my - c.slope * c.mx) - c.slope * x)) AS mae, c.n AS n_rows
FROM {source} CROSS JOIN c GROUP BY c.slope, c.mx, c.my, c.n"""


RESIDUAL_VOTES_TREND_SQL = f"""
WITH {RATING_ROWS_CTE},
g AS (SELECT avg(stars) AS g FROM rating_rows),
um AS (SELECT user_id, avg(stars) AS um FROM rating_rows GROUP BY user_id),
im AS (SELECT business_id, avg(stars) AS im FROM rating_rows GROUP BY business_id),
xy AS (SELECT CAST({VOTE_TOTAL_SQL.replace("votes.", "r.votes.")} AS DOUBLE) AS x,
              abs(r.stars - (um.um + im.im + g.g) / 3) AS y
       FROM rating_rows r CROSS JOIN g JOIN um USING (user_id) JOIN im USING (business_id)),
{one_feature_enet_sql("xy", 0.3, 0.5)}
"""


def residual_votes_trend(spark: SparkSession, base_dir: str, reg: float = 0.3, mix: float = 0.5) -> DataFrame:
    """Elastic net of the absolute baseline error on the vote total (means over all rows)."""
    rows = _rows(spark, base_dir)
    based = baseline.attach_baseline(rows, rows)
    xy = based.select(
        numeric.vote_total("votes").cast("double").alias("x"),
        numeric.residual_absolute("stars", "baseline").alias("y"),
    )
    intercept, (slope,), n = regression.fit_elastic_net(xy, ["x"], "y", reg, mix)
    return _fit_report(xy, "x", "y", intercept, slope, n, with_r2=False)


BASELINE_RESIDUAL_TIME_TREND_SQL = f"""
WITH {RATING_ROWS_CTE},
g AS (SELECT avg(stars) AS g FROM rating_rows),
um AS (SELECT user_id, avg(stars) AS um FROM rating_rows GROUP BY user_id),
im AS (SELECT business_id, avg(stars) AS im FROM rating_rows GROUP BY business_id),
all_xy AS (SELECT CAST(date_diff('day', DATE '1970-01-01', CAST(try_strptime(substr(r.date, 1, 10), '%Y-%m-%d') AS DATE)) AS DOUBLE) AS x,
                  r.stars - (um.um + im.im + g.g) / 3 AS y
           FROM rating_rows r CROSS JOIN g JOIN um USING (user_id) JOIN im USING (business_id)),
xy AS (SELECT * FROM all_xy WHERE x IS NOT NULL),
{one_feature_enet_sql("xy", 0.3, 0.5)}
"""


def baseline_residual_time_trend(spark: SparkSession, base_dir: str, reg: float = 0.3, mix: float = 0.5) -> DataFrame:
    """Elastic net of the signed baseline residual on the review date (days since 1970)."""
    rows = _rows(spark, base_dir)
    based = baseline.attach_baseline(rows, rows)
    xy = based.select(
        time.days_since_epoch("date").alias("x"),
        numeric.residual_signed("stars", "baseline").alias("y"),
    ).where(F.col("x").isNotNull())
    intercept, (slope,), n = regression.fit_elastic_net(xy, ["x"], "y", reg, mix)
    return _fit_report(xy, "x", "y", intercept, slope, n, with_r2=False)


VOTE_FEATURES = ["funny", "useful", "cool"]


def stars_votes_elastic_net(spark: SparkSession, base_dir: str, reg: float = 0.3, mix: float = 0.8) -> DataFrame:
    """Elastic net of stars on the three vote counters; one row per term with RMSE and R2."""
    rows = _rows(spark, base_dir).select(
        F.col("stars"),
        *[F.coalesce(F.col("votes").getField(f), F.lit(0)).cast("double").alias(f) for f in VOTE_FEATURES],
    )
    intercept, coefs, n = regression.fit_elastic_net(rows, VOTE_FEATURES, "stars", reg, mix)
    pred = regression.linear_prediction(intercept, coefs, VOTE_FEATURES)
    m = regression.regression_metrics(rows, "stars", pred)
    terms = F.array(
        *[
            F.struct(F.lit(t).alias("term"), F.lit(float(v)).alias("value"))
            for t, v in zip(["intercept", *VOTE_FEATURES], [intercept, *coefs])
        ]
    )
    return m.select(F.explode(terms).alias("t"), "rmse", "r2").select("t.term", "t.value", "rmse", "r2")
