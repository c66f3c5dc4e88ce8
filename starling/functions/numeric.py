"""Numeric column expressions: clamps, residuals, vote totals, distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def clamp(col: Column | str, lo: float | None = 1.0, hi: float | None = 5.0) -> Column:
    """Clamp to ``[lo, hi]``; either bound may be ``None``.  NULL and NaN pass through.

    ``least``/``greatest`` would turn NaN or NULL into a bound, so they are
    guarded first.
    """
    c = _c(col)
    out = c
    if lo is not None:
        out = F.when(c < F.lit(lo), F.lit(lo)).otherwise(out)
    if hi is not None:
        out = F.when(c > F.lit(hi), F.lit(hi)).otherwise(out)
    return F.when(c.isNull() | F.isnan(c), c).otherwise(out)


def fill_unscored(col: Column | str, value: float = 0.0) -> Column:
    """Replace a NaN prediction by ``value`` (NULL stays NULL)."""
    return F.nanvl(_c(col), F.lit(value))


def residual_signed(rating: Column | str, prediction: Column | str) -> Column:
    return _c(rating) - _c(prediction)


def residual_absolute(rating: Column | str, prediction: Column | str) -> Column:
    return F.abs(_c(rating) - _c(prediction))


def residual_ratio(rating: Column | str, prediction: Column | str, eps: float = 1e-7) -> Column:
    """``|rating / prediction|``, using ``eps`` when the prediction is exactly 0."""
    p = _c(prediction)
    return F.abs(_c(rating) / F.when(p == 0, F.lit(eps)).otherwise(p))


def vote_total(votes: Column | str = "votes") -> Column:
    """funny + useful + cool of a votes struct; NULL fields count as 0."""
    v = _c(votes)
    return (
        F.coalesce(v.getField("funny"), F.lit(0))
        + F.coalesce(v.getField("useful"), F.lit(0))
        + F.coalesce(v.getField("cool"), F.lit(0))
    )


def degree_distance(lat1: Column | str, lon1: Column | str, lat2: Column | str, lon2: Column | str) -> Column:
    """Plain Euclidean distance in degrees (not great-circle)."""
    return F.sqrt(F.pow(_c(lat1) - _c(lat2), 2) + F.pow(_c(lon1) - _c(lon2), 2))


def distance_trust(distance: Column | str, scale: float = 20.0, steep: float = 10.0, places: int = 3) -> Column:
    """``round(scale / (1 + exp(steep * d)), places)``, half up: 10 at d = 0, 0 beyond ~1.06 degrees."""
    return F.round(F.lit(scale) / (F.lit(1.0) + F.exp(F.lit(steep) * _c(distance))), places)
