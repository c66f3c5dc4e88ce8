"""Common table expressions for the SQL statements of the rating jobs.

Each job that SQL can state exactly carries a ``*_SQL`` constant: a DuckDB
query over the raw tables, registered as views under their table names.
The tests run those statements and compare them with the Spark jobs.
"""

# Each review's latest delivered version.
CURRENT_REVIEWS_CTE = """
current_reviews AS (
  SELECT * EXCLUDE (version_rank) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY received_at DESC) AS version_rank
    FROM reviews)
  WHERE version_rank = 1
)"""

# Current reviews that are valid ratings.
RATING_ROWS_CTE = (
    CURRENT_REVIEWS_CTE
    + """,
rating_rows AS (
  SELECT * FROM current_reviews
  WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL
    AND NOT isnan(stars) AND stars BETWEEN 1 AND 5
)"""
)

# Friend-list edges, one per non-null entry.
FRIEND_EDGES_CTE = """
friend_edges AS (
  SELECT src, dst FROM (
    SELECT user_id AS src, unnest(friends) AS dst FROM members WHERE friends IS NOT NULL)
  WHERE dst IS NOT NULL
)"""

# Check-in rows: a spot present, identical rows once.
CHECKIN_ROWS_CTE = """
checkin_rows AS (
  SELECT DISTINCT * FROM checkins WHERE location_id IS NOT NULL
)"""


def dictionary_cte(name: str, source: str, key: str, idx: str) -> str:
    """Dense ids by row count descending, key ascending."""
    return f"""
{name} AS (
  SELECT {key}, CAST(row_number() OVER (ORDER BY n_rows DESC, {key}) - 1 AS INTEGER) AS {idx}, n_rows
  FROM (SELECT {key}, count(*) AS n_rows FROM {source} WHERE {key} IS NOT NULL GROUP BY {key})
)"""
