"""Sharding: exact shard sizes, gapless slots, and draws that follow the true distribution."""

from __future__ import annotations

from pyspark.sql import functions as F

from starling.llm import sharding
from starling.llm.draws import communication_matrix, hypergeometric, permuted_index, uniform
from starling.llm.sharding import shuffle_to_shards


def test_shards_are_exact_and_gapless(spark):
    docs = spark.range(1003).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).alias("doc_id"), F.lit("x").alias("text"), F.lit("old").alias("shard")
    )
    rows = shuffle_to_shards(docs, 7, part_rows=50)
    assert rows.columns == ["doc_id", "text", "shard", "slot"]
    sizes = {}
    for r in rows.collect():
        sizes.setdefault(r["shard"], []).append(r["slot"])
    assert sorted(sizes) == list(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in sizes.values())
    assert {len(s) for s in sizes.values()} == {143, 144}
    assert sorted(map(str, rows.collect())) == sorted(map(str, shuffle_to_shards(docs, 7, part_rows=50).collect()))


def test_rows_under_one_key_are_spread(spark, monkeypatch):
    """Neither the input parts nor the shards gather the rows of a null key."""
    seen = []
    monkeypatch.setattr(sharding, "communication_matrix", lambda root, *a: seen.append(root.first()["parts"]) or communication_matrix(root, *a))
    docs = spark.range(4000).select(F.when(F.col("id") % 2 > 0, F.col("id")).alias("doc_id"), F.col("id").cast("string").alias("text"))
    rows = shuffle_to_shards(docs, 4, part_rows=200).where("doc_id IS NULL").groupBy("shard").count().collect()
    assert max(p["n"] for p in seen[0]) < 300
    assert all(400 < r["count"] < 600 for r in rows) and len(rows) == 4


def test_equal_rows_part_ways(spark):
    """Two copies of a row share one of 16 shards by chance only, and a text repeated very often fills many parts."""
    docs = spark.range(4000).select(F.floor(F.col("id") / 2).alias("doc_id"), F.lit("x").alias("text"))
    pairs = shuffle_to_shards(docs, 16, part_rows=500).groupBy("doc_id").agg(F.countDistinct("shard").alias("n"), F.count("*").alias("rows")).collect()
    assert all(r["rows"] == 2 for r in pairs) and len(pairs) == 2000
    assert 0.04 < sum(r["n"] == 1 for r in pairs) / 2000 < 0.09
    same = spark.range(20_000).select(F.lit("x").alias("text"))
    assert {r["count"] for r in shuffle_to_shards(same, 16, part_rows=500).groupBy("shard").count().collect()} == {1250}
    numbered = sharding._numbered(same, 500).collect()
    assert sorted(r[sharding.COPY] for r in numbered) == list(range(1, 20_001))


def test_neighbours_part_ways(spark):
    """Rows next to each other in the input share a shard no more often than chance has it."""
    docs = spark.range(4000).select(F.col("id").alias("doc_id"))
    shard = {r["doc_id"]: r["shard"] for r in shuffle_to_shards(docs, 4, part_rows=300).collect()}
    together = sum(shard[i] == shard[i + 1] for i in range(3999)) / 3999
    assert 0.21 < together < 0.29


def test_empty_table_and_fewer_rows_than_shards(spark):
    docs = spark.range(3).select(F.col("id").alias("doc_id"))
    assert shuffle_to_shards(docs.where("doc_id < 0"), 5).count() == 0
    assert sorted(r["slot"] for r in shuffle_to_shards(docs, 5).collect()) == [0, 0, 0]


def test_matrix_has_exact_row_and_column_sums(spark):
    sizes, room = [5, 0, 17, 30, 8], [20, 0, 39, 1]
    parts = F.array(*[F.struct(F.lit(i).alias("part"), F.lit(n).cast("long").alias("n")) for i, n in enumerate(sizes)])
    root = spark.range(1).select(parts.alias("parts"), F.array(*[F.lit(x).cast("long") for x in room]).alias("room"))
    rows = {r["part"]: r for r in communication_matrix(root, len(sizes), 3).collect()}
    assert [sum(rows[i]["counts"]) for i in range(5)] == sizes
    assert [sum(rows[i]["counts"][s] for i in range(5)) for s in range(4)] == room
    assert all(rows[i]["starts"][s] == sum(rows[k]["counts"][s] for k in range(i)) for i in range(5) for s in range(4))


def test_hypergeometric_moments(spark):
    draw = hypergeometric(uniform(F.col("id")), F.lit(30), F.lit(70), F.lit(20))
    mean, var = spark.range(60000).select(draw.alias("h")).agg(F.avg("h"), F.var_pop("h")).first()
    assert abs(mean - 6) < 0.05 and abs(var - 20 * 0.3 * 0.7 * 80 / 99) < 0.1


def test_permuted_index_is_a_permutation(spark):
    for n in (1, 2, 7, 1000):
        got = spark.range(n).select(permuted_index(F.col("id"), F.lit(n), F.lit(9)).alias("p")).collect()
        assert sorted(r["p"] for r in got) == list(range(n))


def test_plan_of_the_matrix_does_not_grow_with_the_parts(spark):
    def plan(n_parts):
        root = spark.createDataFrame([([(p, 3) for p in range(n_parts)], [3 * n_parts])], "parts array<struct<part: bigint, n: bigint>>, room array<bigint>")
        return len(communication_matrix(root, n_parts, 3)._jdf.queryExecution().toString())

    assert plan(16) < 1.2 * plan(2)
