"""File interchange jobs: tables written in each export format and read back.

Other teams receive the review data as CSV, JSON lines, formatted text lines,
whitespace edge lists, LIBSVM points or Parquet queried by path.  Each job
here writes a whole table through one of those formats with the library's
sinks and reads it back with the matching reader, so the read-back result must
equal the table it came from: a format that loses rows, precision or a
column fails its check.  Output goes to the job's folder below the session's
output root (or ``out_dir``) and is replaced on every run.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.operators import prepare, relational
from starling.plans.common import job_dir
from starling.plans.ingest import SVM_POINT_PARSE_SQL, parsed_points
from starling.plans.rating_sql import RATING_ROWS_CTE
from starling.sources import files, sinks, tables

RATING_ROW_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("stars", T.DoubleType()),
    ]
)

RATING_ROWS_SQL = f"""
WITH {RATING_ROWS_CTE}
SELECT review_id, user_id, business_id, stars FROM rating_rows
"""


def _rating_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare.rating_rows(tables.reviews(spark, base_dir))


def rating_rows_json(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current rating rows as JSON lines, read back with their schema (no inference pass)."""
    out = sinks.write_json(_rating_rows(spark, base_dir), job_dir(spark, "rating_rows_json", out_dir, base_dir))
    return files.read_json(spark, out, RATING_ROW_SCHEMA).select(*RATING_ROW_SCHEMA.fieldNames())


def rating_rows_tsv(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current rating rows as headerless tab-separated text, read back typed."""
    out = sinks.write_csv(_rating_rows(spark, base_dir), job_dir(spark, "rating_rows_tsv", out_dir, base_dir), sep="\t")
    return files.read_csv(spark, out, RATING_ROW_SCHEMA, sep="\t")


def rating_rows_text(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current rating rows as ``review::user::business::stars`` lines, split back into columns.

    Ids are url-safe codes, so ``::`` never occurs inside a field.
    """
    out = sinks.write_text(
        _rating_rows(spark, base_dir),
        job_dir(spark, "rating_rows_text", out_dir, base_dir),
        "%s::%s::%s::%s",
        "review_id", "user_id", "business_id", "stars",
    )
    parts = F.split(F.col("value"), "::")
    return files.read_text(spark, out).select(
        parts.getItem(0).alias("review_id"),
        parts.getItem(1).alias("user_id"),
        parts.getItem(2).alias("business_id"),
        parts.getItem(3).cast("double").alias("stars"),
    )


FOLLOW_EDGE_LIST_SQL = "SELECT src, dst FROM follows"


def follow_edge_list(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every follow edge as a ``src dst`` line, read back with the edge-list reader (repeats kept)."""
    out = sinks.write_text(
        tables.follows(spark, base_dir), job_dir(spark, "follow_edge_list", out_dir, base_dir), "%d %d", "src", "dst"
    )
    return files.read_edge_list(spark, out)


SVM_POINTS_LIBSVM_SQL = f"SELECT label, features FROM ({SVM_POINT_PARSE_SQL})"


def svm_points_libsvm(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, num_features: int = 20
) -> DataFrame:
    """Good sparse points written as LIBSVM lines (zeros left out, indices from 1),
    read back with Spark's LIBSVM source: ``(label, features)`` as a dense array."""
    pts = parsed_points(spark, base_dir)
    entries = F.transform(
        "features", lambda x, i: F.when(x != 0, F.format_string("%d:%s", i + 1, x))
    )
    lines = pts.select(F.concat_ws(" ", F.col("label").cast("string"), F.array_join(entries, " ")).alias("line"))
    out = sinks.write_text(lines, job_dir(spark, "svm_points_libsvm", out_dir, base_dir), "%s", "line")
    back = files.read_libsvm(spark, out, num_features)
    return back.select("label", vector_to_array("features").alias("features"))


BUSINESS_RATING_SUMMARY_SQL = f"""
WITH {RATING_ROWS_CTE}
SELECT business_id, count(*) AS n_rows, avg(stars) AS mean_stars FROM rating_rows GROUP BY business_id
"""

# Per-business summary shared by the two SQL routes; {table} names the input.
BUSINESS_SUMMARY_QUERY = (
    "SELECT business_id, count(*) AS n_rows, avg(stars) AS mean_stars FROM {table} GROUP BY business_id"
)


def business_summary_on_file(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rating rows written as Parquet, then summarised by SQL that names the files by path."""
    out = sinks.write_parquet(_rating_rows(spark, base_dir), job_dir(spark, "business_summary_on_file", out_dir, base_dir))
    return relational.sql_on_file(spark, BUSINESS_SUMMARY_QUERY, out)


def business_summary_on_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same summary by SQL over the rating-row DataFrame passed as a query argument."""
    return relational.sql_on_view(spark, BUSINESS_SUMMARY_QUERY, table=_rating_rows(spark, base_dir))
