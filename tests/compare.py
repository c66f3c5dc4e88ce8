"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import math


def _norm(value, places: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, places) + 0.0
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, places) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "asDict"):
        return tuple(_norm(v, places) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def normalise(rows, places: int = 6):
    return sorted((tuple(_norm(v, places) for v in row) for row in rows), key=_key)


def _scalar_only(df) -> bool:
    from pyspark.sql import types as T

    return all(not isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)) for f in df.schema.fields)


def _same_in_duckdb(spark_df, duck, sql: str, places: int) -> None:
    """Multiset comparison inside DuckDB, for results too large to sort in Python."""
    import tempfile

    from pyspark.sql import types as T

    path = tempfile.mkdtemp(prefix="compare-") + "/got"
    spark_df.write.parquet(path)
    cols = [f.name for f in spark_df.schema.fields]
    doubles = {f.name for f in spark_df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    proj = ", ".join(f"round({c}, {places}) AS {c}" if c in doubles else c for c in cols)
    got = f"SELECT {proj} FROM read_parquet('{path}/*.parquet')"
    want = f"SELECT {proj} FROM ({sql})"
    (n_got,), (n_want,) = duck.execute(f"SELECT count(*) FROM ({got})").fetchall()[0], duck.execute(
        f"SELECT count(*) FROM ({want})"
    ).fetchall()[0]
    assert n_got == n_want, f"row count {n_got} != {n_want}"
    diff = duck.execute(f"SELECT count(*) FROM (({got}) EXCEPT ALL ({want}))").fetchall()[0][0]
    assert diff == 0, f"{diff} rows differ"


def assert_same(spark_df, duck, sql: str, places: int = 6, large: int = 200_000):
    if _scalar_only(spark_df) and spark_df.count() > large:
        _same_in_duckdb(spark_df, duck, sql, places)
        return
    got = normalise([tuple(r) for r in spark_df.collect()], places)
    want = normalise(duck.execute(sql).fetchall(), places)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference: {g} != {w}"
