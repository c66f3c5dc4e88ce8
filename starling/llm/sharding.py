"""Deal documents to shards in uniformly random order, with exact shard sizes.

A communication matrix says how many rows each input part sends to each shard.
It is drawn without replacement, as a true shuffle would have it, from the row
counts alone.  Each part then orders its rows at random and cuts that order by
its matrix row, and every shard permutes what arrives once more.  Rows move
once for the local order and once for the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.llm.draws import communication_matrix, permuted_index
from starling.llm.tables import read_documents


#: Column with the number of a row among equal ones.
COPY = "_copy"


def _numbered(docs: DataFrame, most: int) -> DataFrame:
    """``docs`` with equal rows numbered; a task lists at most ``most`` copies of one row."""
    counted = docs.groupBy(*[F.col(f"`{c}`") for c in docs.columns]).agg(F.count(F.lit(1)).alias("_copies"))
    up_to = lambda first, last: F.explode(F.sequence(first, last)).alias(COPY)
    few = counted.where(F.col("_copies") <= most).select("*", up_to(F.lit(1).cast("long"), F.col("_copies")))
    blocks = counted.where(F.col("_copies") > most).select("*", F.explode(F.sequence(F.lit(1).cast("long"), "_copies", F.lit(most).cast("long"))).alias("_first"))
    last = F.least(F.col("_first") + most - 1, "_copies")
    many = blocks.repartition("_first").select("*", up_to(F.col("_first"), last)).drop("_first")
    return few.unionByName(many).drop("_copies")


def shuffle_to_shards(
    docs: DataFrame, n_shards: int = 16, key: str = "doc_id", seed: int = 17, part_rows: int = 4096
) -> DataFrame:
    """``docs`` with ``shard`` (0 up) and ``slot`` (the place in the shard, gapless from 0).

    Shard sizes differ by one row at most.  Rows with a null or repeated key
    are rows like any other.  Equal rows are counted and then numbered, so that each
    goes its own way; in a table with map columns they stay together.  Columns named
    ``shard`` or ``slot`` in the input are replaced.  An empty table stays
    empty.  ``part_rows`` is the mean number of rows in an input part.
    """
    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    n = docs.count()
    n_parts = max(1, -(-n // part_rows))
    hashable = [F.col(f"`{c}`") for c, kind in docs.dtypes if c in kept and "map<" not in kind and "variant" not in kind]
    docs = _numbered(docs.select(*[F.col(f"`{c}`") for c in kept]), part_rows) if len(hashable) == len(kept) else docs.withColumn(COPY, F.lit(0))
    hashable.append(F.col(COPY))
    part = F.pmod(F.xxhash64(F.lit(seed), *hashable), F.lit(n_parts)).alias("part")
    base, more = divmod(n, n_shards)
    room = F.array(*[F.lit(base + (s < more)).cast("long") for s in range(n_shards)])
    root = (
        docs.select(part)
        .groupBy("part")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.sort_array(F.collect_list(F.struct("part", "n"))).alias("parts"))
        .withColumn("room", room)
    )
    matrix = communication_matrix(root, n_parts, seed).select(
        F.col("part").alias("from_part"),
        "starts",
        F.transform(
            F.sequence(F.lit(1), F.lit(n_shards)),
            lambda k: F.aggregate(F.slice("counts", F.lit(1), k), F.lit(0).cast("long"), lambda a, x: a + x),
        ).alias("ends"),
    )
    local = Window.partitionBy("part").orderBy("draw", "tie")
    ranked = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"),
        part,
        F.xxhash64(F.lit(seed + 1), *hashable).alias("draw"),
        F.xxhash64(*hashable).alias("tie"),
    ).select("row", "part", (F.row_number().over(local) - 1).cast("long").alias("rank"))
    shard = F.size(F.filter("ends", lambda e: e <= F.col("rank")))
    dealt = ranked.join(matrix, ranked["part"] == matrix["from_part"]).withColumn("shard", shard)
    before = F.when(F.col("shard") > 0, F.get("ends", F.col("shard") - 1)).otherwise(0)
    arrival = F.get("starts", F.col("shard")) + F.col("rank") - before
    size = F.lit(base) + (F.col("shard") < more).cast("long")
    placed = dealt.select("row", "shard", permuted_index(arrival, size, F.lit(seed + 2), F.col("shard")).alias("slot"))
    run = F.floor(F.col("slot") / part_rows)
    return placed.repartition("shard", run).sortWithinPartitions("shard", "slot").select("row.*", "shard", "slot")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deal all documents to 16 shards by row count.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1),
    ``text_crc32``, ``law`` (``rows``: shard counts differ by one at most),
    ``shard``, ``slot`` and ``grown_shard`` (null; this law keeps no place when
    a shard is added).
    """
    docs = read_documents(spark, base_dir).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
    )
    return shuffle_to_shards(docs, 16).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
