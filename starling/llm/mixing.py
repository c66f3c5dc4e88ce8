"""Mix sources to target weights in fixed-length blocks of words.

Each source's texts form one long stream of words, cut into blocks of equal
length.  The mix consists of output shards with a fixed number of slots.  The
number of slots that a source gets in each shard is drawn from the source
shares, multinomially but without replacement, so the totals over all shards
come out exactly.  A source's slots take its blocks in pseudorandom order: one
permutation for the first pass over the source, another for the second.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.llm.draws import communication_matrix, let, permuted_index
from starling.llm.tables import read_documents
from starling.session import materialize

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
EPOCHS = 1.5
MOST = 2
SLOTS_PER_TASK = 1 << 16


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, epochs: float = EPOCHS, most: int = MOST
) -> DataFrame:
    """Words to take from each source: ``(source, source_size, place, target)``.

    ``sizes`` has ``source`` and ``source_size``.  Sources in code-point order,
    null last, weigh ``weights`` in turn and share ``epochs`` times all words.
    No target exceeds ``most`` times its source; the others share the excess by
    weight.  That is a common level per unit of weight, found from the running
    sums of the sources in the order in which they fill up.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    place = (F.row_number().over(by_name) - 1).cast("int")
    ranked = sizes.select("source", "source_size", place.alias("place"))
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod("place", F.lit(len(weights))))
    capped = ranked.withColumn("weight", weight).withColumn("cap", (F.col("source_size") * most).cast("double"))
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "place")
    whole = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    full = F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(whole) * epochs - F.coalesce(full, F.lit(0.0))) / open_weight
    levels = capped.withColumn("level", level).withColumn("fills", F.col("level") * F.col("weight") >= F.col("cap"))
    common = F.first(F.when(~F.col("fills"), F.col("level")), ignorenulls=True).over(whole)
    target = F.least("cap", F.coalesce(common * F.col("weight"), F.col("cap")))
    return levels.select("source", "source_size", "place", target.alias("target"))


def _sized(docs: DataFrame, columns: list[Column], key: str, n_buckets: int) -> DataFrame:
    """``columns`` with each text's source, size in words and hash bucket."""
    return docs.select(
        *columns,
        F.col("source").alias("_source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("_size"),
        F.pmod(F.xxhash64(F.lit(5), F.col(key), F.col("text")), F.lit(n_buckets)).alias("_bucket"),
        F.xxhash64(F.col(key), F.col("text")).alias("_tie"),
    )


def _placed(sized: DataFrame) -> DataFrame:
    """Add ``_start``, the text's place in its source's stream, to the rows of :func:`_sized`.

    The stream runs through hash buckets of documents, so even a source that
    holds most rows is summed in many tasks.
    """
    totals = sized.groupBy("_source", "_bucket").agg(F.sum("_size").alias("_sum"))
    before = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col("_source").alias("_s"), F.col("_bucket").alias("_b"), F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_base")
    )
    inside = Window.partitionBy("_source", "_bucket").orderBy("_tie", "_size").rowsBetween(Window.unboundedPreceding, -1)
    within = sized.withColumn("_inside", F.coalesce(F.sum("_size").over(inside), F.lit(0)))
    same = within["_source"].eqNullSafe(offsets["_s"]) & (within["_bucket"] == offsets["_b"])
    return within.join(offsets, same).withColumn("_start", F.col("_base") + F.col("_inside")).drop(
        "_s", "_b", "_base", "_inside", "_bucket", "_tie"
    )


def taken_blocks(sources: DataFrame, block_words: int, shard_slots: int, seed: int) -> DataFrame:
    """Fill the output shards: ``(place, block, shard, slot)``, one row per slot.

    ``sources`` is the table of :func:`source_targets`.  A source of ``n``
    blocks gets its target divided by the mean block length, at most ``MOST * n``.
    """
    blocks = F.ceil(F.col("source_size") / block_words).cast("long")
    slots = F.least(blocks * MOST, F.round(F.col("target") * blocks / F.col("source_size")).cast("long"))
    quota = materialize(
        sources.where("source_size > 0").select("place", blocks.alias("n_blocks"), slots.alias("slots"))
    )
    total = quota.agg(F.sum("slots")).first()[0] or 0
    n_shards = -(-total // shard_slots)
    by_place = F.sort_array(F.collect_list(F.struct("place", "slots", "n_blocks")))
    shard_sizes = F.transform(
        F.sequence(F.lit(0), F.lit(max(0, n_shards - 1))),
        lambda j: F.struct(
            j.cast("long").alias("part"),
            F.least(F.lit(shard_slots).cast("long"), F.lit(total) - j.cast("long") * shard_slots).alias("n"),
        ),
    )
    root = quota.agg(by_place.alias("q")).select(
        shard_sizes.alias("parts"), F.transform("q", lambda q: q["slots"]).alias("room")
    )
    matrix = communication_matrix(root.where(F.size("room") > 0), n_shards, seed)
    order = Window.orderBy("place")
    numbered = quota.select((F.row_number().over(order) - 1).alias("nth"), "place", "n_blocks")
    ahead = F.aggregate(F.slice("counts", F.lit(1), F.col("pos")), F.lit(0).cast("long"), lambda a, x: a + x)
    runs = matrix.select("part", "counts", "starts", F.posexplode("counts").alias("pos", "n")).where("n > 0").select(
        F.col("part").alias("shard"), "pos", "n", F.get("starts", F.col("pos")).alias("first"), ahead.alias("ahead")
    )
    # A few short rows become all the slots: a fixed task count, which adaptive execution does not merge, spreads them.
    spread = runs.repartition(total // SLOTS_PER_TASK + 1, "shard", "pos")
    each = spread.join(numbered, spread["pos"] == numbered["nth"]).select(
        "shard", "place", "n_blocks", "first", "ahead", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)).alias("i")
    )
    nth = F.col("first") + F.col("i")
    turn = F.floor(nth / F.col("n_blocks"))
    block = permuted_index(nth % F.col("n_blocks"), F.col("n_blocks"), F.lit(seed), F.col("place"), turn)
    return each.select("place", block.alias("block"), "shard", (F.col("ahead") + F.col("i")).alias("slot"))


def _plan(docs: DataFrame, columns: list[Column], key: str, block_words: int, shard_slots: int, seed: int, bucket_rows: int):
    """Documents placed in their streams, and for each the runs of its words with the times they are taken."""
    n_buckets = max(1, -(-docs.count() // bucket_rows))
    light = materialize(_sized(docs, [F.col(key).alias("_key")], key, n_buckets))
    sizes = light.groupBy(F.col("_source").alias("source")).agg(F.sum("_size").alias("source_size"))
    sources = materialize(source_targets(sizes))
    slots = taken_blocks(sources, block_words, shard_slots, seed)
    times = slots.groupBy(F.col("place").alias("_p"), F.col("block").alias("_b")).agg(F.count(F.lit(1)).alias("times"))
    targets = sources.select(F.col("source").alias("_of"), "source_size", "place", "target")
    own = columns and _sized(docs, columns, key, n_buckets) or light
    placed = _placed(own)
    placed = placed.join(targets, placed["_source"].eqNullSafe(targets["_of"])).drop("_of")
    spans = _placed(light).join(targets, F.col("_source").eqNullSafe(F.col("_of"))).where("_size > 0")
    end = F.col("_start") + F.col("_size")
    pieces = spans.select(
        "place",
        "_start",
        end.alias("_end"),
        F.explode(
            F.sequence(F.floor(F.col("_start") / block_words), F.floor((end - 1) / block_words))
        ).alias("block"),
    )
    low = F.greatest("_start", F.col("block") * block_words)
    high = F.least("_end", (F.col("block") + 1) * block_words)
    got = pieces.join(times, (pieces["place"] == times["_p"]) & (pieces["block"] == times["_b"])).select(
        "place", "_start", (low - F.col("_start")).alias("at"), (high - low).alias("n"), "times"
    )
    return placed, got


def mix_report(
    docs: DataFrame, key: str = "doc_id", block_words: int = 128, shard_slots: int = 4096, seed: int = 29, bucket_rows: int = 4096
) -> DataFrame:
    """What the mix takes of each document.

    Returns ``key``, ``size`` (words), ``source_size``, ``target`` (of the
    source) and ``taken`` (words, repeats counted; at most twice ``size``).
    Null and blank texts have size 0 and nothing is taken.  Rows with a null
    source form a source of their own.  Repeated rows are taken separately.
    """
    placed, got = _plan(docs, [], key, block_words, shard_slots, seed, bucket_rows)
    taken = got.groupBy(F.col("place").alias("_p"), F.col("_start").alias("_s")).agg(
        F.sum(F.col("n") * F.col("times")).alias("taken")
    )
    # Documents without words share their start with the next one but take nothing.
    same = (placed["place"] == taken["_p"]) & (placed["_start"] == taken["_s"]) & (placed["_size"] > 0)
    return placed.join(taken, same, "left").select(
        F.col("_key").alias(key),
        F.col("_size").alias("size"),
        "source_size",
        "target",
        F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
    )


def mix_documents(
    docs: DataFrame, key: str = "doc_id", block_words: int = 128, shard_slots: int = 4096, seed: int = 29, bucket_rows: int = 4096
) -> DataFrame:
    """The mixed corpus, with the columns of ``docs``.

    Each document comes once with the words taken at least once, and again with
    the words taken twice.  A text taken whole is unchanged; otherwise its
    taken words keep their order and the white space that follows them.
    ``n_chars``, where present, is the new length.  Documents of which nothing
    is taken are left out.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    placed, got = _plan(docs, [row], key, block_words, shard_slots, seed, bucket_rows)
    spans = got.groupBy(F.col("place").alias("_p"), F.col("_start").alias("_s")).agg(
        F.sort_array(F.collect_list(F.struct("at", "n", "times"))).alias("_spans")
    )
    same = (placed["place"] == spans["_p"]) & (placed["_start"] == spans["_s"]) & (placed["_size"] > 0)
    copies = (
        placed.join(spans, same)
        .select("_row", "_size", "_spans", F.explode(F.array(*[F.lit(i) for i in range(1, MOST + 1)])).alias("_copy"))
        .withColumn("_spans", F.filter("_spans", lambda s: s["times"] >= F.col("_copy")))
        .where(F.size("_spans") > 0)
        .withColumn("_n", F.aggregate("_spans", F.lit(0).cast("long"), lambda a, s: a + s["n"]))
    )
    words = F.regexp_extract_all(F.col("_row.text"), F.lit(r"([^\x20\x09-\x0D]+[\x20\x09-\x0D]*)"), F.lit(1))

    def cut(w: Column) -> Column:
        runs = F.transform("_spans", lambda s: F.array_join(F.slice(w, (s["at"] + 1).cast("int"), s["n"].cast("int")), ""))
        return F.array_join(runs, "")

    text = F.when(F.col("_n") == F.col("_size"), F.col("_row.text")).otherwise(let(words, cut))
    mixed = copies.select("_row", text.alias("_text"))
    types = dict(docs.dtypes)

    def column(c: str) -> Column:
        if c == "text":
            return F.col("_text").alias(c)
        if c == "n_chars":
            return F.length("_text").cast(types[c]).alias(c)
        return F.col("_row")[c].alias(c)

    return mixed.select(*[column(c) for c in docs.columns])


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mix all documents by source weight; see :func:`mix_report` for the columns."""
    return mix_report(read_documents(spark, base_dir))
