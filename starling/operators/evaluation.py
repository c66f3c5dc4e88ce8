"""Model evaluation over distributed scores: running sums, ROC curve and AUC,
classification error.

A running sum over a global order is usually written as a window without a
partition, which moves every row into one task.  :func:`running_totals`
instead range-partitions by the order, checkpoints that layout, sums each
partition, and adds the totals of the partitions before it -- the same
scheme the dense-id dictionaries use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starling.session import materialize


def running_totals(df: DataFrame, order_by: Sequence[Column], cols: Sequence[str], prefix: str = "cum_") -> DataFrame:
    """Append ``prefix + c``: the sum of ``c`` over all rows up to and including this one."""
    tagged = materialize(
        df.orderBy(*order_by).select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_row_id"))
    )
    within = Window.partitionBy("_part").orderBy("_row_id").rowsBetween(Window.unboundedPreceding, 0)
    sums = tagged.groupBy("_part").agg(*[F.sum(c).alias(f"_tot_{c}") for c in cols])
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        "_part", *[F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in cols]
    )
    joined = tagged.join(F.broadcast(offsets), "_part")
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[(F.col(f"_off_{c}") + F.sum(c).over(within)).alias(prefix + c) for c in cols],
    )


def _score_counts(scored: DataFrame, label: str, score: str) -> DataFrame:
    return scored.groupBy(F.col(score).alias("threshold")).agg(
        F.sum(F.when(F.col(label) > 0.5, 1).otherwise(0)).alias("pos"),
        F.sum(F.when(F.col(label) > 0.5, 0).otherwise(1)).alias("neg"),
    )


def roc_table(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Per distinct score, highest first: ``threshold, pos, neg, cum_pos, cum_neg`` (checkpointed)."""
    return running_totals(_score_counts(scored, label, score), [F.col("threshold").desc()], ["pos", "neg"])


def roc_curve(scored: DataFrame, label: str = "label", score: str = "score", table: DataFrame | None = None) -> DataFrame:
    """``(threshold, fpr, tpr)`` per distinct score, highest threshold first, plus ``(inf, 0, 0)``.

    A row at threshold t counts predictions with ``score >= t`` as positive.
    """
    cum = table if table is not None else roc_table(scored, label, score)
    totals = cum.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    p_total = totals.select("P").scalar()
    n_total = totals.select("N").scalar()
    points = cum.select(
        "threshold",
        F.try_divide(F.col("cum_neg").cast("double"), n_total).alias("fpr"),
        F.try_divide(F.col("cum_pos").cast("double"), p_total).alias("tpr"),
    )
    start = scored.sparkSession.range(1).select(
        F.lit(float("inf")).alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")
    )
    return start.unionByName(points)


def roc_auc(scored: DataFrame, label: str = "label", score: str = "score", table: DataFrame | None = None) -> DataFrame:
    """One row ``auc``: area under the ROC curve, ties counted as half (trapezoid rule).

    For every negative, the positives scored above it count 1 and those tied
    with it count 1/2; one aggregate over the per-score running counts.
    """
    cum = table if table is not None else roc_table(scored, label, score)
    stats = cum.agg(
        F.sum(F.col("neg") * (F.col("cum_pos") - F.col("pos") / F.lit(2.0))).alias("wins"),
        F.sum("pos").cast("double").alias("P"),
        F.sum("neg").cast("double").alias("N"),
    )
    return stats.select(F.try_divide(F.col("wins"), F.col("P") * F.col("N")).alias("auc"))


def classification_error(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: ``n_rows, accuracy, test_error``."""
    hit = (F.col(label) == F.col(prediction)).cast("double")
    return df.agg(F.count(F.lit(1)).alias("n_rows"), F.avg(hit).alias("accuracy")).select(
        "n_rows", "accuracy", (F.lit(1.0) - F.col("accuracy")).alias("test_error")
    )
