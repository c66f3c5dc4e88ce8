"""Readers and sinks: format dispatch, exact round trips through each file format,
and SQL over files and over DataFrames."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Row
from pyspark.sql import types as T

from starling.operators import relational
from starling.sources import files, sinks, tables

SCHEMA = T.StructType(
    [T.StructField("user_idx", T.IntegerType()), T.StructField("item_idx", T.IntegerType()), T.StructField("rating", T.DoubleType())]
)
ROWS = [Row(user_idx=0, item_idx=1, rating=3.5), Row(user_idx=2, item_idx=0, rating=1.0), Row(user_idx=1, item_idx=1, rating=0.1 + 0.2)]


def test_unknown_format_is_an_error(spark, tmp_out):
    with pytest.raises(ValueError):
        files.read_table(spark, tmp_out, "xml")


def test_unknown_table_is_an_error(spark, base_dir):
    with pytest.raises(ValueError):
        tables.read_raw(spark, base_dir, "nope")


@pytest.mark.parametrize("fmt", ["csv", "json", "parquet"])
def test_round_trip(spark, tmp_out, fmt):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = os.path.join(tmp_out, fmt)
    {"csv": sinks.write_csv, "json": sinks.write_json, "parquet": sinks.write_parquet}[fmt](df, path)
    back = files.read_table(spark, path, fmt, SCHEMA)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, ROWS))
    # A second write replaces the first.
    {"csv": sinks.write_csv, "json": sinks.write_json, "parquet": sinks.write_parquet}[fmt](df.limit(1), path)
    assert files.read_table(spark, path, fmt, SCHEMA).count() == 1


def test_tab_separated_and_single_file(spark, tmp_out):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = os.path.join(tmp_out, "tsv")
    sinks.write_csv(df, path, sep="\t", num_files=1)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 1
    assert files.read_csv(spark, path, SCHEMA, "\t").count() == 3


def test_text_lines_and_edge_list(spark, tmp_out):
    edges = spark.createDataFrame([Row(src=1, dst=2), Row(src=3, dst=4)])
    path = os.path.join(tmp_out, "edges")
    sinks.write_text(edges, path, "%d %d", "src", "dst")
    with open(os.path.join(path, "extra.txt"), "w") as fh:
        fh.write("# a comment\n\n  5\t6  \n")
    got = sorted((r.src, r.dst) for r in files.read_edge_list(spark, path).collect())
    assert got == [(1, 2), (3, 4), (5, 6)]
    assert files.read_text(spark, path).count() == 5


def test_libsvm(spark, tmp_out):
    path = os.path.join(tmp_out, "points.txt")
    with open(path, "w") as fh:
        fh.write("1 1:0.5 3:2\n0 2:1\n")
    pts = files.read_libsvm(spark, path, num_features=4).collect()
    assert [p.label for p in pts] == [1.0, 0.0]
    assert list(pts[0].features.toArray()) == [0.5, 0.0, 2.0, 0.0]


def test_sql_on_file_and_view(spark, base_dir):
    n = relational.sql_on_file(spark, "SELECT count(*) AS n FROM {table}", tables.table_path(base_dir, "follows")).first().n
    assert n == tables.follows(spark, base_dir).count()
    df = tables.follows(spark, base_dir)
    m = relational.sql_on_view(spark, "SELECT count(DISTINCT src) AS n FROM {f}", f=df).first().n
    assert m == df.select("src").distinct().count()


def test_run_log_round_trip(spark, tmp_out):
    figures = spark.createDataFrame([Row(n_users=3, density_pct=50.0)])
    log = os.path.join(tmp_out, "log")
    sinks.log_figures(figures, log, "r1", "2020-01-01 00:00:00")
    rows = {r.metric: r.value for r in sinks.read_run_log(spark, log).collect()}
    assert rows == {"n_users": 3.0, "density_pct": 50.0}
