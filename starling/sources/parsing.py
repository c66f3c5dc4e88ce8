"""Parsers for raw text lines: ``user::movie::rating::time`` rating exports and
LIBSVM-style labelled sparse points.

Both parse with built-in expressions (regular expressions, ``split``,
higher-order array functions), so lines never leave the JVM.  Each returns
``(good, bad)``: typed rows, and the malformed lines with the first reason
they failed, for a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER_RE = r"^[+-]?[0-9]+$"
NUMBER_RE = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
ASCII_EDGES_RE = r"^[\t\n\x0B\f\r ]+|[\t\n\x0B\f\r ]+$"


def strip_ascii(col: Column | str) -> Column:
    """Remove surrounding ASCII white space."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, ASCII_EDGES_RE, "")


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    reason = None
    for failed, text in checks:
        reason = F.when(failed, F.lit(text)) if reason is None else reason.when(failed, F.lit(text))
    return reason


def parse_rating_lines(lines: DataFrame, key: str = "line_no", line: str = "line") -> tuple[DataFrame, DataFrame]:
    """Parse ``user::movie::rating::epoch_seconds`` lines.

    Lines are stripped; empty lines and ``#`` comments are skipped (neither
    good nor bad).  A good line has exactly four ``::`` fields: two integers,
    a number from 0.5 to 5 and an integer time.  Returns
    ``(good(key, user_id, movie_id, rating, rated_at), bad(key, line, reason))``.
    """
    s = strip_ascii(line)
    staged = lines.select(F.col(key), F.col(line), s.alias("_s")).where(
        (F.col("_s") != "") & ~F.col("_s").startswith("#")
    )
    parts = F.split(F.col("_s"), "::")

    def field(i: int) -> Column:
        return F.try_element_at(parts, F.lit(i))

    rating = F.when(field(3).rlike(NUMBER_RE), field(3).try_cast("double"))
    checks = [
        (F.size(parts) != 4, "expected 4 fields"),
        (~field(1).rlike(INTEGER_RE) | field(1).try_cast("long").isNull(), "user is not an integer"),
        (~field(2).rlike(INTEGER_RE) | field(2).try_cast("long").isNull(), "movie is not an integer"),
        (rating.isNull(), "rating is not a number"),
        (~rating.between(0.5, 5.0), "rating outside 0.5 to 5"),
        (~field(4).rlike(INTEGER_RE) | field(4).try_cast("long").isNull(), "time is not an integer"),
    ]
    tagged = staged.select(
        key, line,
        _first_failure(checks).alias("reason"),
        field(1).try_cast("long").alias("user_id"),
        field(2).try_cast("long").alias("movie_id"),
        rating.alias("rating"),
        field(4).try_cast("long").alias("_secs"),
    )
    # Seconds outside the years 1 to 9999 are integers but no usable time.
    rated_at = F.when(F.col("_secs").between(-62135596800, 253402300799), F.timestamp_seconds("_secs"))
    good = tagged.where(F.col("reason").isNull()).select(
        key, "user_id", "movie_id", "rating", rated_at.alias("rated_at")
    )
    bad = tagged.where(F.col("reason").isNotNull()).select(key, line, "reason")
    return good, bad


def parse_sparse_points(
    lines: DataFrame, key: str = "point_id", line: str = "line", num_features: int = 20
) -> tuple[DataFrame, DataFrame]:
    """Parse ``label index:value ...`` lines into ``features`` of ``num_features`` doubles.

    The label must be a number; each further piece ``index:value`` needs an
    integer index from 1 to ``num_features``, a numeric value and indices
    strictly increasing along the line.  Absent slots hold 0.  Returns
    ``(good(key, label, features), bad(key, line, reason))``.
    """
    s = strip_ascii(line)
    pieces = F.split(s, " +")
    pairs = F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0)))
    entries = F.transform(
        pairs,
        lambda p: F.struct(
            F.when(F.regexp_extract(p, r"^([^:]*):", 1).rlike(INTEGER_RE), F.regexp_extract(p, r"^([^:]*):", 1).try_cast("int")).alias("idx"),
            F.when(F.regexp_extract(p, r"^[^:]*:(.*)$", 1).rlike(NUMBER_RE), F.regexp_extract(p, r"^[^:]*:(.*)$", 1).try_cast("double")).alias("val"),
            p.contains(":").alias("has_colon"),
        ),
    )
    staged = lines.select(
        F.col(key), F.col(line), s.alias("_s"), F.element_at(pieces, 1).alias("_label"), entries.alias("_e")
    )
    idx = F.transform(F.col("_e"), lambda e: e["idx"])
    label = F.when(F.col("_label").rlike(NUMBER_RE), F.col("_label").try_cast("double"))
    checks = [
        (F.col("_s") == "", "empty line"),
        (label.isNull(), "label is not a number"),
        (~F.forall(F.col("_e"), lambda e: e["has_colon"]), "piece is not index:value"),
        (~F.forall(F.col("_e"), lambda e: e["idx"].isNotNull()), "index is not an integer"),
        (~F.forall(F.col("_e"), lambda e: e["idx"].between(1, num_features)), f"index outside 1 to {num_features}"),
        (~F.forall(F.col("_e"), lambda e: e["val"].isNotNull()), "value is not a number"),
        (F.array_sort(F.array_distinct(idx)) != idx, "indices not strictly increasing"),
    ]
    features = F.transform(
        F.sequence(F.lit(1), F.lit(num_features)),
        lambda slot: F.coalesce(
            F.try_element_at(F.filter(F.col("_e"), lambda e: e["idx"] == slot), F.lit(1))["val"],
            F.lit(0.0),
        ),
    )
    tagged = staged.select(key, line, _first_failure(checks).alias("reason"), label.alias("label"), "_e")
    good = tagged.where(F.col("reason").isNull()).select(key, "label", features.alias("features"))
    bad = tagged.where(F.col("reason").isNotNull()).select(key, line, "reason")
    return good, bad
