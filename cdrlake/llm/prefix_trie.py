"""The trie of all beginnings that conversations share, with totals for each of its nodes.

A node stands for a sequence of first turns and is named by a digest of them.
Totals over subtrees are sums over conversations, so they can be taken in
shards: each batch of conversations becomes a table of its own nodes, found by
a minimal perfect hash, in flat arrays.  Totals climb from the deepest nodes to
the root through an array of parents.  What the shards found for a node is then
added up.  No shard grows with the number of conversations that share a turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdrlake.llm.text import map_batches, mixed
from cdrlake.sources.staging import stored

#: Bytes of a node's name; the root's are all zero.
NAME_BYTES = 16
ROOT = bytes(NAME_BYTES)

#: Neighbouring conv_ids, as a power of two, that are listed together for the digest of those ending at a node.
LIST_BITS = 10


def assign_slots(names: np.ndarray) -> tuple[np.ndarray, int]:
    """A slot for each row of ``names`` (two numbers each), equal for equal names only, and the number of slots.

    Slots have no gaps.  Names that meet at a place are compared whole; where
    different ones meet, all of them try again on the next level.
    """
    slots, rest, taken, level = np.zeros(len(names), np.int64), np.arange(len(names)), 0, 0
    while len(rest):
        level += 1
        own = names[rest]
        place = (mixed(own[:, 0] ^ mixed(own[:, 1] + np.uint64(level))) % np.uint64(len(rest))).astype(np.int64)
        holder = np.zeros(len(rest), np.int64)
        holder[place] = rest
        clash = np.zeros(len(rest), bool)
        clash[place[(names[holder[place]] != own).any(axis=1)]] = True
        settled = ~clash[place]
        used = np.zeros(len(rest), bool)
        used[place[settled]] = True
        slots[rest[settled]] = taken + np.cumsum(used)[place[settled]] - 1
        taken, rest = taken + int(used.sum()), rest[~settled]
    return slots, taken


def _flat(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Names and words of all turns of a batch, the conversation of each, and its depth."""
    paths = batch.column("path").to_pylist()
    turns = np.fromiter((len(path) // NAME_BYTES for path in paths), np.int64, len(paths))
    names = np.frombuffer(b"".join(paths), np.uint64).reshape(-1, 2)
    words = np.frombuffer(b"".join(batch.column("words").to_pylist()), np.int64)
    row = np.repeat(np.arange(len(paths)), turns)
    return names, words, row, np.arange(len(row)) - (np.cumsum(turns) - turns)[row] + 1


def _named(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The names of a conversation's nodes from the root on, and the words of its turns, end to end."""
    paths, words = [], []
    for turns in batch.column("turns").to_pylist():
        name, path = ROOT, bytearray()
        for turn in turns:
            name = hashlib.blake2b(name + turn["key"], digest_size=NAME_BYTES).digest()
            path += name
        paths.append(bytes(path))
        words.append(np.array([turn["words"] for turn in turns], np.int64).tobytes())
    return pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(paths, pa.binary()), pa.array(words, pa.binary())],
                                      ["conv_id", "path", "words"])


def _visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each conversation and node on its way, the root included."""
    for batch in batches:
        names, words, row, depth = _flat(batch)
        turns, n = np.bincount(row, minlength=batch.num_rows), batch.num_rows
        own = [name.tobytes() for name in names]
        before = [own[i - 1] if depth[i] > 1 else ROOT for i in range(len(own))]
        yield pa.RecordBatch.from_arrays(
            [pa.array([ROOT] * n + own), pa.array([None] * n + before, pa.binary()), pa.array(np.append(np.zeros(n, np.int64), depth)),
             pa.array(np.append(np.zeros(n, np.int64), words)), batch.column("conv_id").take(pa.array(np.append(np.arange(n), row))),
             pa.array(np.append(turns == 0, depth == turns[row]))],
            ["node", "parent", "depth", "words", "conv_id", "ends"])


def _shard_totals(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Repeated words and leaves below each node, as far as this batch's conversations bring them."""
    names, words, row, depth = _flat(batch)
    slots, count = assign_slots(names)
    slots += 1  # the root has slot 0
    parent, level = np.zeros(count + 1, np.int64), np.zeros(count + 1, np.int64)
    parent[slots] = np.where(depth > 1, np.append(0, slots[:-1])[:len(slots)], 0)
    level[slots] = depth
    tokens, leaves = np.zeros(count + 1, np.int64), np.zeros(count + 1, np.int64)
    # A conversation repeats the turns before the first node that is its own.
    own_from = batch.column("own_from").to_numpy(zero_copy_only=False)
    repeated = depth < own_from[row]
    np.add.at(tokens, slots[repeated], words[repeated])
    last = np.zeros(batch.num_rows, np.int64)
    last[row] = slots  # the deepest one is written last
    np.add.at(leaves, last, batch.column("leaf").to_numpy(zero_copy_only=False).astype(np.int64))
    order = np.argsort(level, kind="stable")
    edges = np.searchsorted(level[order], np.arange(1, level.max() + 2))
    for begin, end in zip(edges[-2::-1], edges[:0:-1]):
        deepest = order[begin:end]
        np.add.at(tokens, parent[deepest], tokens[deepest])
        np.add.at(leaves, parent[deepest], leaves[deepest])
    name = np.zeros((count + 1, 2), np.uint64)
    name[slots] = names
    return pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in name]), pa.array(tokens), pa.array(leaves)],
                                      ["node", "saved_tokens", "n_leaves"])


def _list_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each node over its lists, which arrive in order; only one digest is open at a time."""
    node, digest = None, None
    for batch in batches:
        done = []
        for own, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if own != node:
                if digest:
                    done.append((node, digest.hexdigest()))
                node, digest = own, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*done))), ["node", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each distinct beginning of a conversation, with the conversations that share it.

    ``turns`` has conv_id, turn, role and text; turns are ordered by ``turn``,
    missing ones first, and equal ones by a digest of role and text.  A missing
    role or text is empty.  Rows without conv_id are left out.  With
    ``conversations`` (a column conv_id), those without turns count too; they
    only belong to the root, which has no text and depth 0.

    Returns conv_id (the least one that begins so), depth (turns),
    parent_conv_id, n_convs, n_children, n_leaves (nodes below or here without
    children), saved_tokens (words in the subtree that conversations repeat)
    and ends_sha256 (digest of the conv_ids that end here, in order).
    """
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    key = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    turn = F.struct(F.col("turn").isNotNull().alias("known"), "turn", key.alias("key"),
                    F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    rows = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")).distinct(),
                                allowMissingColumns=True)
    paths = stored(rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")).select(
        "conv_id", F.transform("turns", lambda t: F.struct(t["key"].alias("key"), t["words"].alias("words"))).alias("turns"))
        .mapInArrow(map_batches(_named), "conv_id long, path binary, words binary"), "paths")

    visits = paths.mapInArrow(_visits, "node binary, parent binary, depth long, words long, conv_id long, ends boolean")
    nodes = stored(visits.groupBy("node", "parent", "depth").agg(
        F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("first_conv"), F.count_if("ends").alias("n_ends")), "nodes")
    # The first conversation of a node is also the first of all deeper nodes on its way that it owns.
    owners = nodes.groupBy(F.col("first_conv").alias("conv_id")).agg(
        F.min("depth").alias("own_from"), F.max(F.col("n_convs") == F.col("n_ends")).alias("leaf"))
    totals = (paths.join(owners, "conv_id", "left")
              .select("path", "words", F.coalesce("own_from", F.lit(1 << 62)).alias("own_from"),
                      F.coalesce("leaf", F.lit(False)).alias("leaf"))
              .mapInArrow(map_batches(_shard_totals), "node binary, saved_tokens long, n_leaves long")
              .groupBy("node").agg(F.sum("saved_tokens").alias("saved_tokens"), F.sum("n_leaves").alias("n_leaves")))

    last = F.when(F.length("path") > 0, F.substring(F.col("path"), -NAME_BYTES, NAME_BYTES)).otherwise(F.lit(ROOT))
    lists = paths.groupBy(last.alias("node"), F.shiftright("conv_id", LIST_BITS).alias("part")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ends = (lists.repartition("node").sortWithinPartitions("node", "part").select("node", "ids")
            .mapInArrow(_list_digests, "node binary, ends_sha256 string"))
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("first_conv").alias("parent_conv_id"))
    return (nodes.join(totals, "node").join(children, "node", "left").join(ends, "node", "left").join(parents, "parent", "left")
            .select(F.col("first_conv").alias("conv_id"), "depth", "parent_conv_id", "n_convs",
                    F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256")))
