"""Small relational helpers: columns by role, and SQL over files or DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def project_roles(df: DataFrame, **roles: str) -> DataFrame:
    """Select and rename: ``project_roles(df, user='user_id', item='business_id')``."""
    return df.select(*[F.col(src).alias(role) for role, src in roles.items()])


def sql_on_view(spark: SparkSession, query: str, **views: DataFrame) -> DataFrame:
    """Run SQL whose ``{name}`` placeholders refer to the given DataFrames (no shared views)."""
    return spark.sql(query, **views)


def sql_on_file(spark: SparkSession, query: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Run SQL with ``{table}`` standing for the files at ``path``."""
    escaped = path.replace("`", "``")
    return spark.sql(query.format(table=f"{fmt}.`{escaped}`"))
