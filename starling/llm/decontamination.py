"""Find benchmark passages in documents by winnowed fingerprints.

Of the hashes of ``GRAM`` consecutive words, the least in every window of 13
words is a fingerprint.  Two texts that share 13 consecutive words share that
window's fingerprint, so joining the fingerprints of both sides misses nothing.
Windows under a shared fingerprint are then compared in full, and neighbouring
hits extend into runs of contaminated words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.draws import let
from starling.llm.tables import read_documents, read_table
from starling.session import materialize

WINDOW = 13
GRAM = 5
#: Suspects up to this size are sent to every task; beyond it they are joined by shuffle.
BROADCAST_BYTES = 32 << 20
#: A word is a run of ASCII digits, ASCII letters in lower case and anything beyond ASCII.
WORD = r"([^\x00-\x2F\x3A-\x60\x7B-\x7F]+)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """The words of a text; none for null."""
    ascii_only = F.octet_length(text) == F.length(text)
    low = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.coalesce(F.regexp_extract_all(low, F.lit(WORD), F.lit(1)), F.array().cast("array<string>"))


def _window_prints(words: Column, width: int) -> Column:
    """For each window of ``width`` words, the least hash of the grams in it."""
    gram = min(GRAM, width)
    none = F.array().cast("array<long>")

    def grams(w: Column) -> Column:
        at = F.sequence(F.lit(0), F.size(w) - gram)
        return F.transform(at, lambda i: F.xxhash64(F.lit(width), *[F.get(w, i + j) for j in range(gram)]))

    def least(h: Column) -> Column:
        reach = width - gram + 1
        if reach == 1:
            return h
        at = F.sequence(F.lit(0), F.size(h) - reach)
        return F.transform(at, lambda i: F.least(*[F.get(h, i + j) for j in range(reach)]))

    return let(words, lambda w: F.when(F.size(w) >= width, let(grams(w), least)).otherwise(none))


def _text_of(words: Column, at: Column, width: int) -> Column:
    return F.array_join(F.slice(words, at + 1, F.lit(width)), " ")


def benchmark_hits(docs: DataFrame, items: DataFrame, key: str = "doc_id", item_key: str = "item_id") -> DataFrame:
    """Every document with its benchmark contamination, as ``(key, text_hash, n_words, n_hit, items)``.

    A window is 13 consecutive words of an item, or a whole item of fewer words.
    ``n_hit`` counts the document's words inside any occurrence of a window and
    ``items`` lists the items whose windows occur, as sorted strings.  Null and
    wordless texts have no windows on either side.  Rows that repeat a key with
    another text are judged by their own text, which ``text_hash`` tells apart;
    an item without id counts as hit words but is not listed.  Texts count whole,
    however long; other columns of either table are ignored.
    """
    bench = materialize(items.select(F.col(item_key).cast("string").alias("item"), words_of(F.col("text")).alias("w")))
    size = F.least(F.size("w"), F.lit(WINDOW))
    widths = sorted(r[0] for r in bench.where(F.size("w") > 0).select(size).distinct().collect())
    raw = docs.select(F.col(key).alias("id"), F.xxhash64("text").alias("text_hash"), "text")
    texts = raw.withColumn("w", words_of(F.col("text")))
    prints = F.array_distinct(F.concat(F.array().cast("array<long>"), *[_window_prints(F.col("w"), n) for n in widths]))
    marked = materialize(texts.select("id", "text_hash", F.size("w").cast("long").alias("n_words"), prints.alias("prints")))

    def windows(frame: DataFrame, keep: list[str], n: int, wanted: Column | None = None) -> DataFrame:
        """The windows of ``n`` words: where they start and their text, of all or under ``wanted`` prints only."""
        every = F.sequence(F.lit(0), F.size("w") - n)
        at = every if wanted is None else let(
            _window_prints(F.col("w"), n),
            lambda p: F.filter(every, lambda i: F.array_contains(wanted, F.get(p, i))),
        )
        found = F.transform(at, lambda i: F.struct(i.alias("at"), F.lit(n).alias("n"), _text_of(F.col("w"), i, n).alias("window")))
        return frame.where(F.size("w") >= n).select(*keep, F.explode(found).alias("x")).select(*keep, "x.*")

    def union(frames: list[DataFrame]) -> DataFrame:
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    if not widths:
        return marked.select(F.col("id").alias(key), "text_hash", "n_words", F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items"))
    sized = {n: bench.where(size == n) for n in widths}
    item_prints = union([b.select(F.explode(_window_prints(F.col("w"), n)).alias("p")) for n, b in sized.items()]).distinct()
    item_windows = union([windows(b, ["item"], n).select("item", "window") for n, b in sized.items()]).distinct()
    exploded = marked.select("id", "text_hash", F.explode("prints").alias("print"))
    suspects = (
        exploded.join(item_prints, exploded["print"] == item_prints["p"])
        .groupBy("id", "text_hash")
        .agg(F.collect_set("print").alias("shared"))
    )
    suspects = materialize(suspects.select(F.col("id").alias("sid"), F.col("text_hash").alias("stext"), "shared"))
    held = suspects.agg(F.sum(8 * F.size("shared") + 64)).first()[0] or 0
    if held <= BROADCAST_BYTES:
        suspects = F.broadcast(suspects)
    again = raw.join(suspects, raw["id"].eqNullSafe(F.col("sid")) & raw["text_hash"].eqNullSafe(F.col("stext")))
    again = again.select("id", "text_hash", "shared", words_of(F.col("text")).alias("w"))
    occurring = union([windows(again, ["id", "text_hash"], n, F.col("shared")) for n in widths])
    known = item_windows.select("window").distinct()
    hits = materialize(occurring.distinct().join(known, "window", "left_semi"))

    def cover(acc: Column, s: Column) -> Column:
        end = s["at"] + s["n"]
        return F.struct(
            (acc["hit"] + F.greatest(F.lit(0), end - F.greatest(acc["end"], s["at"]))).alias("hit"),
            F.greatest(acc["end"], end).alias("end"),
        )

    spans = F.sort_array(F.collect_list(F.struct("at", "n")))
    nothing = F.struct(F.lit(0).alias("hit"), F.lit(0).alias("end"))
    covered = hits.groupBy("id", "text_hash").agg(spans.alias("spans")).select(
        F.col("id").alias("cid"),
        F.col("text_hash").alias("ctext"),
        F.aggregate("spans", nothing, cover, lambda a: a["hit"].cast("long")).alias("n_hit"),
    )
    # Many items share common windows, such as an instruction.  Documents meet each set of items once, not each item per window.
    sets = item_windows.where("item IS NOT NULL").groupBy("window").agg(F.sort_array(F.collect_set("item")).alias("items"))
    names = materialize(sets.groupBy("items").agg(F.min("window").alias("set")))
    met = hits.select("id", "text_hash", "window").distinct().join(sets.join(names, "items").select("window", "set"), "window")
    named = (
        met.select("id", "text_hash", "set")
        .distinct()
        .join(names, "set")
        .groupBy("id", "text_hash")
        .agg(F.sort_array(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
        .select(F.col("id").alias("nid"), F.col("text_hash").alias("ntext"), "items")
    )
    found = covered.join(named, covered["cid"].eqNullSafe(named["nid"]) & covered["ctext"].eqNullSafe(named["ntext"]), "left")
    return marked.join(
        found, marked["id"].eqNullSafe(found["cid"]) & marked["text_hash"].eqNullSafe(found["ctext"]), "left"
    ).select(
        F.col("id").alias(key),
        "text_hash",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


#: At least one word in twenty lies in a benchmark passage.
CONTAMINATED = "n_hit > 0 AND 20 * n_hit >= n_words"


def clean_documents(docs: DataFrame, items: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` without the contaminated ones, columns unchanged."""
    bad = benchmark_hits(docs, items, key).where(CONTAMINATED).select(F.col(key).alias("_id"), F.col("text_hash").alias("_text")).distinct()
    same = docs[key].eqNullSafe(bad["_id"]) & F.xxhash64(docs["text"]).eqNullSafe(bad["_text"])
    return docs.join(bad, same, "left_anti")


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark contamination of every document.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``n_items``, ``items_sha256``
    (of the comma-joined sorted item ids) and ``contaminated``.
    """
    hits = benchmark_hits(read_documents(spark, base_dir), read_table(spark, base_dir, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        F.expr(CONTAMINATED).alias("contaminated"),
    )
