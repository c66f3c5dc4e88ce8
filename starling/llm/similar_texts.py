"""Documents with similar word n-grams, by an exact prefix-tree join.

Each text is the sorted set of its n-gram hashes.  Sets that may reach the
threshold must first meet in one task: the hash range is cut into more parts
than two similar sets can have differences, so they agree in at least one part
that is not empty.  Common n-grams have parts of their own, which only texts
with little else need, so a licence line does not bring all its texts together.

In a task the sets form a prefix tree.  A probe walks it with the overlap of
the shared beginning, counted once for all sets below, and leaves a branch when
even a full match of what remains would not do, or when all its sets are
already in the probe's group.  Results are groups, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.bytewise import LOWER, SPACE, chunks, distinct_by_text, mix, shingles, word_hashes
from starling.llm.tables import read_documents
from starling.operators.graph import connected_components
from starling.session import materialize

#: Most texts that one task compares at a time.
BLOCK = 1000
#: An n-gram is common if it is in this share of the texts of some chunk, and in three of them at least.
COMMON_SHARE = 0.004
#: Ratio of the largest to the smallest set size that share a cut of the hash range.
SPREAD = 1.5
#: Tables up to this many rows are sent to every task; beyond it they are joined by shuffle.
BROADCAST_ROWS = 500_000
#: Bits for each row of a larger table, and most in all, by which other rows see that they have no match there.
MARK_BITS, MOST_BITS = 16, 1 << 30


def text_sets(data: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text, in ascending order: ``(hash, text)``."""
    words, text, _ = word_hashes(LOWER[data], bounds, SPACE)
    return distinct_by_text(*shingles(words, text, n))


def _differences(size: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Most elements that a set of ``size`` and a similar one can have in just one of them."""
    return size * (threshold.denominator - threshold.numerator) // threshold.numerator


def part_signatures(grams: np.ndarray, text: np.ndarray, n_texts: int, common: np.ndarray, threshold: Fraction) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the parts of each set, such that similar but different sets share one: ``(signature, text)``."""
    size = np.bincount(text, minlength=n_texts)
    level = np.floor(np.log(np.maximum(size, 1)) / np.log(SPREAD) + 1e-9).astype(np.int64)
    rare = ~np.isin(grams, common, assume_unique=False)
    out, owner = [], []
    for below in (0, 1):
        label = level - below
        top = np.ceil(SPREAD ** (label + 1.0)).astype(np.int64)
        # A smaller partner one level below is possible only near the level's lower end.
        active = (size > 0) & (label >= 0)
        if below:
            active &= size * threshold.numerator <= top * threshold.denominator
        most = _differences(np.minimum(size, top), threshold)
        active &= most > 0
        parts = _differences(top, threshold) * 5 // 4 + 3
        filled, found = np.zeros(n_texts, np.int64), []
        for family, mine in enumerate((rare, ~rare)):
            mine = mine & active[text]
            g, t = grams[mine], text[mine]
            part = ((g >> np.uint64(32)) * parts[t].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
            new = np.flatnonzero(np.r_[True, (t[1:] != t[:-1]) | (part[1:] != part[:-1])][: len(t)])
            sums = np.add.reduceat(mix(g), new) if len(new) else g
            t, part = t[new], part[new]
            # Of two similar sets' filled parts, the first one they share comes after at most ``most`` others.
            needed = filled[t] + np.arange(len(t)) - np.searchsorted(t, t) <= most[t]
            found.append((t[needed], part[needed] + family * parts[t[needed]], sums[needed]))
            filled += np.bincount(t, minlength=n_texts)
        for k in np.flatnonzero(active & (filled <= most)):
            have = np.concatenate([p[t == k] for t, p, _ in found])
            empty = np.setdiff1d(np.arange(2 * parts[k]), have)
            found.append((np.full(len(empty), k), empty, np.zeros(len(empty), np.uint64)))
        for t, part, sums in found:
            place = (label[t] * (1 << 40) + part).astype(np.uint64)
            out.append(mix(sums + mix(place + np.uint64(1))))
            owner.append(t)
    return np.concatenate(out), np.concatenate(owner)


class PrefixTree:
    """Sets in a path-compressed trie that groups similar ones as they are added."""

    class Node:
        __slots__ = ("run", "end", "children", "ids", "least", "most", "one", "uniform")

        def __init__(self, run, end):
            self.run, self.end = run, end
            self.children, self.ids = {}, []
            self.least, self.most, self.one, self.uniform = 1 << 62, 0, None, True

    def __init__(self, threshold: Fraction):
        self.threshold = threshold
        self.root = self.Node(np.empty(0, np.uint64), 0)
        self.parent: list[int] = []
        self.sizes: list[int] = []

    def find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def add(self, grams: np.ndarray) -> None:
        """Link the set to every group with a similar set, then store it."""
        me, size = len(self.parent), len(grams)
        self.parent.append(me)
        self.sizes.append(size)
        num, den = self.threshold.numerator, self.threshold.denominator
        stack = [(c, 0) for c in self.root.children.values()]
        while stack:
            node, overlap = stack.pop()
            if node.uniform and self.find(node.one) == self.find(me):
                continue
            if node.least * num > size * den or size * num > node.most * den:
                continue
            at = np.searchsorted(grams, node.run)
            overlap += int((grams[np.minimum(at, size - 1)] == node.run).sum())
            left = min(size - int(np.searchsorted(grams, node.run[-1], "right")), node.most - node.end)
            if (overlap + left) * (num + den) < num * (size + node.least):
                continue
            for other in node.ids:
                if overlap * (num + den) >= num * (size + self.sizes[other]):
                    self.parent[self.find(other)] = self.find(me)
            stack.extend((c, overlap) for c in node.children.values())
        self._store(grams, me)

    def _store(self, grams: np.ndarray, me: int) -> None:
        node, at = self.root, 0
        while at < len(grams):
            child = node.children.get(int(grams[at]))
            if child is None:
                child = node.children[int(grams[at])] = self.Node(grams[at:], len(grams))
            n = min(len(child.run), len(grams) - at)
            same = child.run[:n] == grams[at : at + n]
            n = n if same.all() else int(same.argmin())
            if n < len(child.run):
                upper = self.Node(child.run[:n], at + n)
                upper.least, upper.most, upper.one, upper.uniform = child.least, child.most, child.one, child.uniform
                upper.children[int(child.run[n])] = child
                child.run = child.run[n:]
                node.children[int(upper.run[0])] = child = upper
            child.least, child.most = min(child.least, len(grams)), max(child.most, len(grams))
            child.uniform = child.one is None or child.uniform and self.find(child.one) == self.find(me)
            child.one = me
            node, at = child, at + n
        node.ids.append(me)


def _common_grams(docs: DataFrame, n: int) -> np.ndarray:
    """N-grams that many texts have.  They steer the meeting of sets; no result depends on them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, bounds in chunks(batch):
                grams, times = np.unique(text_sets(data, bounds, n)[0], return_counts=True)
                many = times >= max(3, COMMON_SHARE * part.num_rows)
                yield pa.RecordBatch.from_arrays([pa.array(grams[many].view(np.int64)), pa.array(times[many])], ["gram", "n"])

    counted = docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    top = counted.orderBy(F.desc("n"), "gram").limit(BROADCAST_ROWS).select("gram").toArrow()
    return np.sort(np.asarray(top["gram"].to_numpy(), np.int64).view(np.uint64))


def _sets(docs: DataFrame, key: str, n: int, threshold: Fraction) -> DataFrame:
    """``(id, hash, n_grams, node, parts)`` of every row; ``hash`` is that of the text, and equal sets have equal ``node`` hashes."""
    sent = docs.sparkSession.sparkContext.broadcast(_common_grams(docs, n))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, bounds in chunks(batch):
                grams, text = text_sets(data, bounds, n)
                rows = part.num_rows
                size = np.bincount(text, minlength=rows)
                signature, owner = part_signatures(grams, text, rows, sent.value, threshold)
                order = np.argsort(owner, kind="stable")
                ends = np.searchsorted(owner[order], np.arange(rows + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(signature[order].view(np.int64)))
                columns = [part.column("id"), part.column("hash"), pa.array(size), pa.array(_node(grams, text, rows)), lists]
                yield pa.RecordBatch.from_arrays(columns, ["id", "hash", "n_grams", "node", "parts"])

    rows = docs.select(F.col(key).alias("id"), F.xxhash64("text").alias("hash"), "text")
    return materialize(rows.mapInArrow(run, f"id {dict(docs.dtypes)[key]}, hash long, n_grams long, node long, parts array<long>"))


def _small(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcast if its row count allows it."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _same_text(key: Column, text: Column) -> Column:
    """Whether a row has the key ``_id``, null or not, and a text of hash ``_hash``."""
    return key.eqNullSafe(F.col("_id")) & (F.xxhash64(text) == F.col("_hash"))


def _by_match(docs: DataFrame, key: str, rows: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """``docs`` in two parts: all rows that have a match in ``rows``, with few others, and rows that have none.

    ``rows`` are known by ``_id`` and ``_hash``.  If they are too many to be sent to
    every task, their hashes are sent as bits, so only the first part has to be
    shuffled for a join.  Otherwise it is the whole table.
    """
    n = rows.count()
    if n <= BROADCAST_ROWS:
        return docs, None
    bits = min(MARK_BITS * n, MOST_BITS)
    place = lambda row, text: F.pmod(F.xxhash64(row, text), F.lit(bits)) + 1
    marked = rows.select(place(F.col("_id"), F.col("_hash")).alias("at"))
    maps = marked.groupBy(F.bitmap_bucket_number("at").alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("_bits"))
    at = place(docs[key], F.xxhash64(docs["text"]))
    bit = F.bitmap_bit_position(at)
    byte = F.conv(F.hex(F.substring("_bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    seen = docs.join(F.broadcast(materialize(maps)), F.bitmap_bucket_number(at) == F.col("_bucket"), "left")
    seen = seen.withColumn("_match", F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False)))
    return seen.where("_match").select(*docs.columns), seen.where("NOT _match").select(*docs.columns)


def _node(grams: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
    """One hash for each whole set; 0 for an empty one."""
    node = np.zeros(n_texts, np.uint64)
    if len(grams):
        first = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
        size = np.diff(np.r_[first, len(text)]).astype(np.uint64)
        node[text[first]] = mix(np.add.reduceat(mix(grams ^ np.uint64(0x5DEECE66D)), first) + size)
    return node.view(np.int64)


def _linked(docs: DataFrame, members: DataFrame, n: int, threshold: Fraction) -> DataFrame:
    """Run the prefix-tree join in every task; ``members`` has ``(id, hash, node, tasks)``.

    Returns ``(a, b)``: each linked node with one of its group.
    """

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, bounds in chunks(batch):
                found, text = text_sets(data, bounds, n)
                ends = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(found.view(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column("node"), part.column("tasks"), lists], ["node", "tasks", "grams"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def close() -> pa.RecordBatch:
            roots = [nodes[tree.find(i)] for i in range(len(nodes))] if tree else []
            pairs = [(a, b) for a, b in zip(nodes, roots) if a != b]
            return pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], ["a", "b"])

        task, tree, nodes = None, None, []
        for batch in batches:
            values = batch.column("grams").flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            ends = np.r_[0, np.cumsum(batch.column("grams").value_lengths().to_numpy(zero_copy_only=False))]
            for k, (node, where) in enumerate(zip(batch.column("node").to_pylist(), batch.column("task").to_pylist())):
                if where != task:
                    yield close()
                    task, tree, nodes = where, PrefixTree(threshold), []
                if not nodes or node != nodes[-1]:
                    nodes.append(node)
                    tree.add(values[ends[k] : ends[k + 1]].copy())
        yield close()

    members = materialize(members.select(F.col("id").alias("_id"), F.col("hash").alias("_hash"), "node", "tasks"))
    near, _ = _by_match(docs, "id", members)
    texts = near.join(_small(members), _same_text(near["id"], near["text"])).select("node", "tasks", "text")
    sets = texts.mapInArrow(grams, "node long, tasks array<string>, grams array<long>")
    spread = sets.select("node", F.explode("tasks").alias("task"), "grams")
    return spread.repartition("task").sortWithinPartitions("task", "node").mapInArrow(join, "a long, b long")


def _across_blocks(docs: DataFrame, members: DataFrame, links: DataFrame, n: int, threshold: Fraction) -> DataFrame:
    """Complete ``links`` for meetings of several blocks.

    Most of such a meeting is usually one group by now.  The texts outside its
    largest group are compared with all others, block by block.
    """
    if members.isEmpty():
        return links
    groups = connected_components(links, "a", "b", "n", "group")
    now = materialize(members.join(groups, F.col("node") == F.col("n"), "left").withColumn("group", F.coalesce("group", "node")).drop("n"))
    sizes = now.groupBy("meeting", "group").count().groupBy(F.col("meeting").alias("m"))
    largest = sizes.agg(F.max_by("group", F.struct("count", "group")).alias("main"), (F.sum("count") - F.max("count")).alias("others"))
    rest = now.join(largest.where("others > 0"), F.col("meeting") == F.col("m"))
    columns = F.ceil(F.col("others") / BLOCK)
    column = F.pmod(F.xxhash64("node", F.lit(1)), columns)
    rows, all_columns = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), F.sequence(F.lit(0).cast("long"), columns - 1)
    across = F.transform(all_columns, lambda c: F.concat_ws(":", "meeting", "block", c))
    down = F.transform(rows, lambda r: F.concat_ws(":", F.col("meeting"), r, column))
    tasks = F.when(F.col("group") == F.col("main"), across).otherwise(F.array_union(across, down))
    return materialize(links.unionByName(_linked(docs, rest.withColumn("tasks", tasks), n, threshold)))


def _meetings(sets: DataFrame) -> DataFrame:
    """``(a, b)``: nodes that share a part, tied to one of them.

    The parts are sorted over all tasks, so one that very many sets have spans
    several.  Each task ties its nodes of a part to the first of them, and reports
    the parts at its ends, where the next task may go on.
    """

    def tie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def ends(part: int, node: int) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([x], pa.int64()) for x in (node, node, part)], ["a", "b", "end"])

        before, lead = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            part, node = (batch.column(c).to_numpy() for c in ("part", "node"))
            first = np.r_[part[0] != before, part[1:] != part[:-1]]
            start = np.maximum.accumulate(np.where(first, np.arange(len(part)), -1))
            leads = np.where(start < 0, lead if lead is not None else 0, node[start])
            if before is None:
                yield ends(int(part[0]), int(node[0]))
            before, lead = int(part[-1]), int(leads[-1])
            tied = leads != node
            yield pa.RecordBatch.from_arrays([pa.array(node[tied]), pa.array(leads[tied]), pa.nulls(int(tied.sum()), pa.int64())], ["a", "b", "end"])
        if before is not None:
            yield ends(before, lead)

    rows = sets.where("n_grams > 0").select("node", F.explode("parts").alias("part"))
    tied = materialize(rows.orderBy("part", "node").mapInArrow(tie, "a long, b long, end long").distinct())
    ends = tied.where("end IS NOT NULL")
    least = ends.groupBy(F.col("end").alias("e")).agg(F.min("a").alias("low"))
    across = ends.join(least, F.col("end") == F.col("e")).select("a", F.col("low").alias("b"))
    return tied.where("end IS NULL").select("a", "b").unionByName(across)


def _grouped(docs: DataFrame, n: int, threshold: float, key: str) -> DataFrame:
    """``(id, hash, n_grams, least, first)`` for every row of ``docs``.

    ``least`` is the smallest key of the row's group, and ``first`` tells whether
    the row, or one of equal key and text, stands for it.  Both are null for a
    row that is alone.
    """
    limit = Fraction(threshold).limit_denominator(1000)
    sets = _sets(docs, key, n, limit)
    meeting = materialize(connected_components(_meetings(sets).where("a != b"), "a", "b", "node", "meeting"))
    texts = docs.select(F.col(key).alias("id"), "text")
    # One text stands for all with the same set.
    named = sets.groupBy(F.col("node").alias("n")).agg(F.min(F.struct("id", "hash")).alias("row"))
    sizes = meeting.groupBy(F.col("meeting").alias("m")).agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    members = meeting.join(sizes, meeting["meeting"] == sizes["m"]).join(named, F.col("node") == F.col("n"))
    members = materialize(members.select("row.*", "node", "meeting", "blocks", F.pmod(F.xxhash64("node"), "blocks").alias("block")))
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    # The node that names a meeting joins each of its blocks and so ties them together.
    own = F.when(F.col("node") == F.col("meeting"), every).otherwise(F.array("block"))
    first = members.withColumn("tasks", F.transform(own, lambda b: F.concat_ws(":", "meeting", b)))
    links = materialize(_linked(texts, first, n, limit))
    links = _across_blocks(texts, members.where("blocks > 1"), links, n, limit)
    groups = connected_components(links, "a", "b", "member", "group")
    joined = sets.join(groups, sets["node"] == groups["member"], "left").select(
        "id", "hash", "n_grams", F.when(F.col("n_grams") > 0, F.coalesce("group", "node")).alias("group")
    )
    rank = F.struct(F.col("id").isNull(), "id", "hash")
    grouped = joined.where("group IS NOT NULL").groupBy(F.col("group").alias("g"))
    least = grouped.agg(F.min(rank).alias("lead"), F.count(F.lit(1)).alias("size")).where("size > 1")
    return joined.join(least, joined["group"] == least["g"], "left").select(
        "id", "hash", "n_grams", F.col("lead.id").alias("least"), (rank == F.col("lead")).alias("first")
    )


def similar_groups(docs: DataFrame, n: int = 5, threshold: float = 0.8, key: str = "doc_id") -> DataFrame:
    """``(key, n_grams, component)`` for every row of ``docs``.

    ``n_grams`` is the size of the text's set of ``n``-word shingles; a text of
    fewer words is one shingle.  Two texts link from a Jaccard similarity of
    ``threshold`` on; ``component`` is the smallest key reachable by links.
    Null and blank texts have empty sets and stay alone.  Rows that repeat a key
    count as separate texts; a null key is never the name of a group that has
    another.
    """
    return _grouped(docs, n, threshold, key).select(F.col("id").alias(key), "n_grams", F.coalesce("least", "id").alias("component"))


def one_of_each_group(docs: DataFrame, n: int = 5, threshold: float = 0.8, key: str = "doc_id") -> DataFrame:
    """``docs`` with one row of each group of similar texts, and every row that is alone.

    The row with the smallest key stays, a null key last.  Keys may be null or
    repeated: only the texts decide what is similar.
    """
    rows = _grouped(docs, n, threshold, key).where("first IS NOT NULL").groupBy(F.col("id").alias("_id"), F.col("hash").alias("_hash"))
    found = rows.agg(F.first("first").alias("_first"), F.count(F.lit(1)).alias("_n")).where("NOT _first OR _n > 1")
    found = materialize(found)
    near, far = _by_match(docs, key, found)
    same = _same_text(near[key], near["text"])
    # Rows of equal key and text that stand for their group are merged into one.
    merged = near.join(_small(found.where("_first")), same, "left_semi").dropDuplicates([key, "text"])
    kept = near.join(_small(found), same, "left_anti").unionByName(merged)
    return kept if far is None else kept.unionByName(far)


def document_similarity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose 3-word shingles have a Jaccard similarity of 0.9 or more.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the group's smallest id.
    """
    found = similar_groups(read_documents(spark, base_dir), 3, 0.9)
    return found.select("doc_id", F.col("n_grams").alias("n_shingles"), F.col("component").alias("component_id"))
