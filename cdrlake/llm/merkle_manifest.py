"""A manifest that proves for each document that it belongs to a dataset.

The documents of each source are the leaves of a hash tree with three branches,
and the tops of these trees are the leaves of one more.  Leaves are handled in
parts of neighbours.  A part works out which nodes it lacks for the proofs of
all its leaves, fetches each of them once, derives what lies between, and then
writes the proofs out without looking anywhere else.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdrlake.sources.staging import stored

BRANCHES = 3

#: Levels of a tree that one part covers; it has BRANCHES ** PART_LEVELS leaves at most.
PART_LEVELS = 7
PART_LEAVES = BRANCHES ** PART_LEVELS

#: Columns of a document that its leaf covers.
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

_PROOF = "array<struct<before:string,after:string>>"


def leaf_hash(*values: Column) -> Column:
    """Digest of a row: each value with its length in bytes before it, or ``-`` if it is missing."""
    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(framed, values)), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to with this proof: the manifest's root if the leaf is genuine."""
    return F.aggregate(proof, leaf, lambda node, beside: F.sha2(F.concat(beside["before"], node, beside["after"]), 256))


def depth_of(leaves: int) -> int:
    """Levels above the leaves of a tree."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // BRANCHES), levels + 1
    return levels


def parent_hash(children: Sequence[str]) -> str:
    return hashlib.sha256("".join(children).encode()).hexdigest()


def missing_nodes(first: int, last: int, leaves: int) -> list[tuple[int, int]]:
    """Level and index of the fewest nodes that prove the leaves from ``first`` to ``last`` of a tree."""
    found, level = [], 0
    while leaves > 1:
        begin, end = first - first % BRANCHES, min(last - last % BRANCHES + BRANCHES, leaves)
        found += [(level, i) for i in (*range(begin, first), *range(last + 1, end))]
        first, last, leaves, level = first // BRANCHES, last // BRANCHES, -(-leaves // BRANCHES), level + 1
    return found


def expand_proofs(first: int, hashes: list[str], leaves: int,
                  fetched: dict[tuple[int, int], str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Top of the tree, and for each of the neighbouring leaves what stands before and after it on each level."""
    known = fetched | {(0, first + i): node for i, node in enumerate(hashes)}
    low, high, width, level, beside = first, first + len(hashes) - 1, leaves, 0, []
    while width > 1:
        own = []
        for run in range(low // BRANCHES, high // BRANCHES + 1):
            begin = run * BRANCHES
            children = [known[level, i] for i in range(begin, min(begin + BRANCHES, width))]
            known[level + 1, run] = parent_hash(children)
            own += [("".join(children[:i - begin]), "".join(children[i - begin + 1:]))
                    for i in range(max(begin, low), min(begin + len(children) - 1, high) + 1)]
        beside.append((low, own))
        low, high, width, level = low // BRANCHES, high // BRANCHES, -(-width // BRANCHES), level + 1
    proofs = [[own[(first + i) // BRANCHES ** up - start] for up, (start, own) in enumerate(beside)]
              for i in range(len(hashes))]
    return known[level, 0], proofs


def _placed(rows: DataFrame) -> DataFrame:
    """Rows (tree, key, leaf, row) with ``place``, counted from 0 by key in each tree, ``leaves`` of the tree, and ``part``.

    A sorted table of all trees is cut into ranges; only the numbers of rows by
    tree and range are added up, so a tree may hold most of the rows.
    """
    ordered = stored(rows.orderBy("tree", "key", "leaf").select(
        "tree", "leaf", "row", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("at")), "leaves")
    ranges = Window.partitionBy("tree").orderBy("range")
    shifts = (ordered.groupBy("tree", "range").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
              .select("tree", "range", (F.sum("n").over(ranges) - F.col("n") - F.col("first")).alias("shift"),
                      F.sum("n").over(Window.partitionBy("tree")).alias("leaves")))
    placed = ordered.join(shifts, ["tree", "range"]).withColumn("place", F.col("at") + F.col("shift"))
    return placed.select("tree", "leaf", "row", "leaves", "place", F.expr(f"place div {PART_LEAVES}").alias("part"))


def _top_of_part(table: pa.Table) -> pa.Table:
    """The node above a part, and the nodes that its proofs need from elsewhere."""
    table = table.sort_by("place")
    hashes, leaves = table.column("leaf").to_pylist(), table.column("leaves")[0].as_py()
    first, levels = table.column("place")[0].as_py(), min(PART_LEVELS, depth_of(leaves))
    missing = missing_nodes(first, first + len(hashes) - 1, leaves)
    for _ in range(levels):
        hashes = [parent_hash(hashes[i:i + BRANCHES]) for i in range(0, len(hashes), BRANCHES)]
    return pa.table({
        "tree": table.column("tree")[:1], "part": table.column("part")[:1], "leaves": table.column("leaves")[:1],
        "level": pa.array([levels], pa.int32()), "node": hashes,
        "missing": pa.array([[{"level": a, "index": b} for a, b in missing]],
                            pa.list_(pa.struct([("level", pa.int32()), ("index", pa.int64())])))})


def _nodes_above(table: pa.Table) -> pa.Table:
    """All nodes of the next PART_LEVELS levels over neighbouring nodes of one level."""
    table = table.sort_by("index")
    tree, leaves, level = (table.column(name)[0].as_py() for name in ("tree", "leaves", "level"))
    nodes, index, made = table.column("node").to_pylist(), table.column("index")[0].as_py(), []
    for up in range(level + 1, min(level + PART_LEVELS, depth_of(leaves)) + 1):
        nodes, index = [parent_hash(nodes[i:i + BRANCHES]) for i in range(0, len(nodes), BRANCHES)], index // BRANCHES
        made += [(tree, leaves, up, index + i, node) for i, node in enumerate(nodes)]
    return pa.table(list(map(pa.array, zip(*made))), names=["tree", "leaves", "level", "index", "node"]).cast(
        pa.schema([("tree", pa.string()), ("leaves", pa.int64()), ("level", pa.int32()), ("index", pa.int64()),
                   ("node", pa.string())]))


def _build(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The parts with the nodes that they miss, and all nodes from the tops of the parts upwards."""
    parts = stored(leaves.select("tree", "leaf", "leaves", "place", "part").groupBy("tree", "part").applyInArrow(
        _top_of_part, "tree string, part long, leaves long, level int, node string, missing array<struct<level:int,index:long>>"),
        "parts")
    nodes = layer = parts.select("tree", "leaves", "level", F.col("part").alias("index"), "node")
    levels = depth_of(parts.agg(F.max("leaves")).first()[0] or 0)
    for level in range(PART_LEVELS, levels, PART_LEVELS):
        made = stored(layer.where((F.col("level") == level) & (F.col("leaves") > BRANCHES ** level))
                      .groupBy("tree", F.expr(f"index div {PART_LEAVES}")).applyInArrow(
                          _nodes_above, "tree string, leaves long, level int, index long, node string"), "nodes")
        nodes, layer = nodes.union(made), made
    return parts, nodes


def _fetched(parts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Each part with the nodes that it misses.

    A node near the top is missed by a great many parts; there are copies of it,
    so that no copy serves more than PART_LEAVES of them.
    """
    copies = F.greatest(F.lit(1), F.pow(F.lit(float(BRANCHES)), F.col("level") + 1 - 2 * PART_LEVELS).cast("long"))
    wanted = (parts.select("tree", "part", F.explode("missing").alias("m"))
              .select("tree", "part", F.col("m.level").alias("level"), F.col("m.index").alias("index"))
              .withColumn("copy", F.col("part") % copies))
    offered = nodes.select("tree", "level", "index", "node", F.explode(F.sequence(F.lit(0), copies - 1)).alias("copy"))
    found = wanted.join(offered, ["tree", "level", "index", "copy"]).groupBy("tree", "part").agg(
        F.collect_list(F.struct("level", "index", "node")).alias("nodes"))
    return parts.select("tree", "part").join(found, ["tree", "part"], "left")


def _prove(leaves: DataFrame, parts: DataFrame) -> DataFrame:
    """``row`` and leaf with top, root and proof; ``parts`` brings nodes, and proof and root above the tree's top."""
    schema = leaves.select("row", "leaf", F.lit("").alias("top"), F.lit("").alias("root"),
                           F.lit(None).cast(_PROOF).alias("proof")).schema

    def expand(own: pa.Table, part: pa.Table) -> pa.Table:
        own = own.sort_by("place").combine_chunks()
        part = part.to_pylist()[0]
        fetched = {(n["level"], n["index"]): n["node"] for n in part["nodes"] or []}
        top, proofs = expand_proofs(own.column("place")[0].as_py(), own.column("leaf").to_pylist(),
                                    own.column("leaves")[0].as_py(), fetched)
        above = [(n["before"], n["after"]) for n in part["above"]]
        depth, n = len(proofs[0]) + len(above), len(proofs)
        steps = [step for proof in proofs for step in (*proof, *above)]
        sides = pa.StructArray.from_arrays(
            [pa.array([step[side] for step in steps], pa.string()) for side in (0, 1)], ["before", "after"])
        return pa.table({
            "row": own.column("row"), "leaf": own.column("leaf"), "top": [top] * n, "root": [part["root"] or top] * n,
            "proof": pa.ListArray.from_arrays(pa.array(range(0, depth * n + 1, depth or 1), pa.int32()) if depth
                                              else pa.array([0] * (n + 1), pa.int32()), sides)})

    return (leaves.groupBy("tree", "part").cogroup(parts.groupBy("tree", "part"))
            .applyInArrow(expand, schema))


def merkle_manifest(documents: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Leaf, subroot, root and proof of each document, with its doc_id and the ``carried`` columns.

    ``documents`` has LEAF_COLUMNS.  The leaves of a source stand in order of
    doc_id, missing ones first; rows with equal doc_id are ordered by their
    digest.  Sources stand in bytewise order, the missing one first.  The last
    node of a level may have fewer children, even one.  ``proof`` lists, from the
    leaf to the root, the digests before and after the own one.
    """
    leaves = stored(_placed(documents.select(
        # A missing source sorts before all others and is still a name of its own.
        F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("tree"), F.col("doc_id").alias("key"),
        leaf_hash(*map(F.col, LEAF_COLUMNS)).alias("leaf"), F.struct("doc_id", *carried).alias("row"))), "placed-leaves")
    parts, nodes = _build(leaves)
    subroots = nodes.where((F.col("index") == 0) & ((F.col("leaves") == 1) | (
        F.pow(F.lit(float(BRANCHES)), F.col("level")) >= F.col("leaves"))))
    sources = stored(_placed(subroots.select(
        F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("node").alias("leaf"), F.struct("tree").alias("row"))), "sources")
    source_parts, source_nodes = _build(sources)
    top = _prove(sources, _fetched(source_parts, source_nodes).select(
        "*", F.array().cast(_PROOF).alias("above"), F.lit(None).cast("string").alias("root")))
    above = top.select("row.tree", F.col("proof").alias("above"), "root")
    return _prove(leaves, _fetched(parts, nodes).join(above, "tree")).select(
        "row.*", "leaf", F.col("top").alias("subroot"), "root", "proof")
