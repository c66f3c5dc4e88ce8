"""Time features of visit dates, as column expressions (UTC throughout)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A bucket is 10^7 milliseconds, about 2.8 hours.
BUCKET_MS = 10_000_000
# The sigmoid's argument is bucket / 10^5; its default midpoint 1.35 is near 2012-10-12.
SIGMOID_SCALE = 100_000.0


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_date_prefix(col: Column | str) -> Column:
    """The first ten characters read as ``yyyy-MM-dd``; NULL when unreadable."""
    return F.try_to_timestamp(F.substring(_c(col), 1, 10), F.lit("yyyy-MM-dd")).cast("date")


def date_to_epoch_ms(col: Column | str) -> Column:
    """Milliseconds since 1970-01-01 UTC of midnight UTC of the date in ``col``."""
    return F.unix_date(parse_date_prefix(col)).cast("long") * F.lit(86_400_000)


def time_bucket(epoch_ms: Column | str) -> Column:
    """``epoch_ms`` divided by 10^7, rounded down."""
    return F.floor(_c(epoch_ms) / F.lit(BUCKET_MS)).cast("long")


def time_sigmoid(bucket: Column | str, midpoint: float = 1.35, slope: float = 20.0) -> Column:
    """``1 / (1 + exp(-slope * (bucket / 10^5 - midpoint)))``."""
    z = F.lit(-slope) * (_c(bucket).cast("double") / F.lit(SIGMOID_SCALE) - F.lit(midpoint))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(z))


def days_since_epoch(col: Column | str) -> Column:
    """Days since 1970-01-01 of the date prefix of ``col``; NULL when unreadable."""
    return F.unix_date(parse_date_prefix(col)).cast("double")


def utc_date(ts: Column | str) -> Column:
    """Calendar date in UTC of a timestamp, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(micros_per_day)).cast("int"))
