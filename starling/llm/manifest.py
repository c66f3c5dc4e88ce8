"""Merkle manifest of a dataset, and proofs for many rows at once.

Every group of rows (a source) has a hash tree over its rows, and one tree on
top joins the groups' roots.  A node is the SHA-256 of up to three neighbours
below it.  Whoever holds the root can check any row against it.

A proof lists the neighbours on a row's way to the root.  Rows that are checked
together share most of them.  So a task first works out which nodes its rows
cannot derive from each other, fetches just those, once, derives the shared
nodes between them itself, and only then spells out each row's own proof (an
octopus multiproof).
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.operators.ids import ordered_index
from starling.session import materialize

#: Neighbours that one node joins.
ARITY = 3
#: Levels that a task hashes at a time: it holds at most ``ARITY ** LEVELS`` rows.
LEVELS = 7
#: Number of the tree over the groups' roots; the groups' own trees count from 0.
TOP = -1


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row's values: each is ``-`` if null, else its length in bytes, ``:`` and its text."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]), 256)


def digest(nodes: list[str]) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def missing_nodes(places: np.ndarray, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """``(level, places)`` of the fewest nodes that lead from the leaves at ``places`` to the root of ``width`` leaves."""
    level, known = 0, np.unique(places)
    while width > 1:
        parents = np.unique(known // ARITY)
        family = (parents[:, None] * ARITY + np.arange(ARITY)).ravel()
        yield level, np.setdiff1d(family[family < width], known)
        level, known, width = level + 1, parents, -(-width // ARITY)


def _tree_nodes(leaves: DataFrame) -> DataFrame:
    """``(tree, width, level, place, digest)`` of all nodes above ``leaves``, which have ``(tree, width, place, digest)``.

    ``width`` is the number of leaves of the tree, and the leaves count as level 0.
    """

    def up(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        width, level, place = table["width"][0].as_py(), table["level"][0].as_py(), table["place"][0].as_py()
        nodes, out = table["digest"].to_pylist(), []
        for step in range(1, LEVELS + 1):
            if -(-width // ARITY ** (level + step - 1)) == 1:
                break
            nodes = [digest(nodes[i : i + ARITY]) for i in range(0, len(nodes), ARITY)]
            out += [(level + step, place // ARITY**step + i, node) for i, node in enumerate(nodes)]
        levels, places, digests = zip(*out) if out else ((), (), ())
        same = [pa.array([table[c][0].as_py()] * len(out), pa.int64()) for c in ("tree", "width")]
        return pa.table([*same, pa.array(levels, pa.int32()), pa.array(places, pa.int64()), pa.array(digests, pa.string())], names)

    names = ["tree", "width", "level", "place", "digest"]
    rows = leaves.select("tree", "width", F.lit(0).alias("level"), "place", "digest")
    nodes, reached = rows, 0
    while not rows.isEmpty():
        block = F.floor(F.col("place") / ARITY**LEVELS)
        above = rows.groupBy("tree", block.alias("block")).applyInArrow(up, "tree long, width long, level int, place long, digest string")
        above = materialize(above)
        nodes, reached = nodes.unionByName(above), reached + LEVELS
        rows = above.where(F.col("level") == reached)
    return nodes


def _is_root(level: Column, width: Column) -> Column:
    """Whether the level has a single node: ``ARITY ** level >= width``, and no lower level does."""
    below = F.pow(F.lit(float(ARITY)), level - 1)
    return (F.pow(F.lit(float(ARITY)), level) >= width) & ((level == 0) | (below < width))


def prove_rows(rows: DataFrame, group: str = "source", key: str = "doc_id") -> DataFrame:
    """Check rows against the manifest: ``(key, leaf, subroot, root, proof, folded_root)`` for every row.

    ``rows`` have ``key``, ``group``, ``leaf`` (the row's digest when the manifest
    was made, see :func:`row_digest`) and ``claim`` (its digest now).  Leaves of a
    group are ordered by key, null first, and equal keys by digest; groups are ordered
    likewise.  ``proof`` joins the neighbours on the way from the leaf to the root, and
    ``folded_root`` is where the claim leads with them: to ``root`` only if the
    row is unchanged.  A group may hold any share of the rows, as no task sees
    more than a block of leaves.  An empty table gives an empty result.
    """
    # Sorting reads its input twice; the texts are hashed once.
    named = materialize(rows.select(F.col(key).alias("key"), F.col(group).alias("name"), "leaf", "claim"))
    order = [F.asc_nulls_first("name"), F.asc_nulls_first("key"), F.asc("leaf"), F.asc("claim")]
    ordered = materialize(ordered_index(named, order, "position", "long"))
    spans = ordered.groupBy("name").agg(F.min("position").alias("start"), F.count(F.lit(1)).alias("width"))
    groups = materialize(ordered_index(spans, [F.asc("start")], "tree", "long")).withColumnRenamed("name", "group")
    leaves = ordered.join(groups, F.col("name").eqNullSafe(F.col("group"))).select(
        "key", "tree", "width", (F.col("position") - F.col("start")).alias("place"), "leaf", "claim"
    )
    leaves = materialize(leaves)
    nodes = _tree_nodes(leaves.withColumnRenamed("leaf", "digest"))
    subroots = materialize(nodes.where(_is_root(F.col("level"), F.col("width"))).select("tree", "digest"))
    n_groups = subroots.count()
    top = _tree_nodes(subroots.select(F.lit(TOP).cast("long").alias("tree"), F.lit(n_groups).cast("long").alias("width"), F.col("tree").alias("place"), "digest"))
    return _expanded(leaves, nodes.unionByName(top), n_groups).withColumnRenamed("key", key)


def _expanded(leaves: DataFrame, nodes: DataFrame, n_groups: int) -> DataFrame:
    """Fetch each block's missing nodes once, and fold every row's claim with its own proof."""

    def missing(table: pa.Table) -> pa.Table:
        tree, block = table["tree"][0].as_py(), table["block"][0].as_py()
        own = missing_nodes(table["place"].to_numpy(), table["width"][0].as_py())
        wanted = [(tree, level, place) for level, places in own for place in places.tolist()]
        wanted += [(TOP, level, place) for level, places in missing_nodes(np.array([tree]), n_groups) for place in places.tolist()]
        columns = [pa.array([w[k] for w in wanted], kind) for k, kind in enumerate((pa.int64(), pa.int32(), pa.int64()))]
        return pa.table([pa.array([x] * len(wanted), pa.int64()) for x in (tree, block)] + columns, ["tree", "block", "of", "level", "place"])

    def expand(table: pa.Table, fetched: pa.Table) -> pa.Table:
        tree, width = table["tree"][0].as_py(), table["width"][0].as_py()
        found = dict(zip(zip(*(fetched[c].to_pylist() for c in ("of", "level", "place"))), fetched["digest"].to_pylist()))
        places, claims = table["place"].to_pylist(), table["claim"].to_pylist()
        known = dict(zip(places, table["leaf"].to_pylist()))
        proofs, steps, subroot = [[] for _ in places], [(tree, width, places), (TOP, n_groups, [tree] * len(places))], ""
        for of, wide, at in steps:
            level = 0
            while wide > 1:
                known |= {place: node for (t, l, place), node in found.items() if t == of and l == level}
                for i, place in enumerate(at):
                    first = place - place % ARITY
                    before, after = [known[p] for p in range(first, place)], [known[p] for p in range(place + 1, min(first + ARITY, wide))]
                    proofs[i] += before + after
                    claims[i] = digest([*before, claims[i], *after])
                at = [place // ARITY for place in at]
                # Nodes that several rows share are derived once.
                known = {p: digest([known[c] for c in range(p * ARITY, min(p * ARITY + ARITY, wide))]) for p in set(at)}
                level, wide = level + 1, -(-wide // ARITY)
            if of == tree:
                (subroot,) = set(known.values())
                known = {tree: subroot}
        (root,) = known.values()
        n = len(places)
        columns = [table["key"], table["leaf"], pa.array([subroot] * n), pa.array([root] * n), pa.array(map("".join, proofs)), pa.array(claims)]
        return pa.table(columns, ["key", "leaf", "subroot", "root", "proof", "folded_root"])

    blocks = leaves.withColumn("block", F.floor(F.col("place") / ARITY**LEVELS))
    wanted = blocks.groupBy("tree", "block").applyInArrow(missing, "tree long, block long, of long, level int, place long")
    stored = nodes.select(F.col("tree").alias("of"), "level", "place", "digest")
    fetched = wanted.join(stored, ["of", "level", "place"]).select("tree", "block", "of", "level", "place", "digest")
    types = f"key {dict(leaves.dtypes)['key']}, leaf string, subroot string, root string, proof string, folded_root string"
    return blocks.groupBy("tree", "block").cogroup(fetched.groupBy("tree", "block")).applyInArrow(expand, types)


def audit_documents(docs: DataFrame) -> DataFrame:
    """Check delivered copies of documents against the manifest of the originals.

    ``docs`` have the columns of ``documents`` and ``delivered``, the text as it
    arrived.  Returns ``doc_id``, ``leaf``, ``subroot`` (of the document's source), ``root``,
    ``proof_sha256`` (digest of the proof), ``folded_root`` and ``verified``, which
    is true if the delivered document leads to the root.
    """
    rest = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    rows = docs.select("doc_id", "source", row_digest(*rest, F.col("text")).alias("leaf"), row_digest(*rest, F.col("delivered")).alias("claim"))
    proved = prove_rows(rows)
    return proved.select(
        "doc_id", "leaf", "subroot", "root", F.sha2("proof", 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )
