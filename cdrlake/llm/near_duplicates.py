"""Link documents whose word shingles largely agree, and keep one of each group.

Each document's set of shingles gets a signature of 32 short minhash symbols.
Two sets with a Jaccard similarity of 0.85 differ in about 5 symbols, and in
more than 15 about three times in a million; for other similarities the distance
with that chance is computed.  The signature is cut into eight chunks of four
symbols, and every chunk is looked up under each choice of one symbol to ignore.
That finds all pairs that differ in at most one symbol of some chunk: all those
with at most 15 differing symbols, and all but about one in a million of the
pairs with a similarity of 0.8.  Links are then confirmed on the full sets.

Groups of copies never become all their pairs.  Documents with equal sets are
one node.  In each bucket all nodes are first compared with two of them.  After
the groups are known, only nodes outside their bucket's main group are compared
with the others.  Before any two sets are fetched, short checksums of their
parts give a number of shingles in which they differ at least, which rules out
most pairs that are no links.
"""

from __future__ import annotations

from functools import reduce
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdrlake.llm.text import WordHashes, map_batches, mixed, shingles, utf8
from cdrlake.operators.components import connected_components
from cdrlake.sources.staging import stored

SHINGLE_WORDS = 5

#: A link: 100 * shared shingles >= least_percent * all shingles of the two.  For groups, and for what stays in a corpus.
GROUP_PERCENT, CORPUS_PERCENT = 85, 80

#: Signature: CHUNKS numbers of four 14-bit symbols, each in 16 bits.
CHUNKS = 8

#: Chance that the signatures of a link differ in more symbols than are looked for.
MISSED = 4e-6

#: Parts of a set by hash, and bits in the checksum of each part.
PARTS, PART_BITS = 512, 3

_CHUNK_NAMES = [f"c{i}" for i in range(CHUNKS)]
_SUM_NAMES = [f"s{bit}_{i}" for bit in range(PART_BITS) for i in range(PARTS // 64)]
_ONES, _CARRY = 0x3FFF3FFF3FFF3FFF, 0x4000400040004000


def shingle_set(text: bytes, words: WordHashes) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles, letters A to Z lower-cased.

    A text of fewer words has its whole sequence as one shingle; one without
    words has none.
    """
    hashes = words.of(text.lower().split())
    found = shingles(hashes, min(SHINGLE_WORDS, len(hashes))) if len(hashes) else hashes
    return np.unique(found)


def signature(found: np.ndarray) -> np.ndarray:
    """Minhash symbols of a set, packed into ``CHUNKS`` numbers."""
    lanes = np.empty(4 * CHUNKS, np.uint16)
    for k in range(len(lanes)):
        seed = np.uint64(0x9E3779B97F4A7C15 * (k + 1) & 0xFFFFFFFFFFFFFFFF)
        lanes[k] = mixed(found + seed).min() & np.uint64(0x3FFF)
    return lanes.view(np.int64)


def part_sums(found: np.ndarray) -> np.ndarray:
    """Checksums of the parts of a sorted set, bit by bit, packed into numbers."""
    part = (found >> np.uint64(64 - PARTS.bit_length() + 1)).astype(np.int64)
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    sums = np.zeros(PARTS, np.uint8)
    sums[part[starts]] = np.bitwise_xor.reduceat(found, starts) & np.uint64(2 ** PART_BITS - 1)
    return np.packbits((sums >> np.arange(PART_BITS, dtype=np.uint8)[:, None]) & 1, axis=1).reshape(-1).view(np.int64)


def most_different(least_percent: int) -> int:
    """The least number of symbols in which a link's signatures differ more with a chance of at most ``MISSED``."""
    lanes, apart = 4 * CHUNKS, 1 - least_percent / 100
    beyond = lambda most: sum(comb(lanes, k) * apart ** k * (1 - apart) ** (lanes - k) for k in range(most + 1, lanes + 1))
    return next(most for most in range(lanes + 1) if beyond(most) <= MISSED)


def document_signatures(documents: DataFrame) -> DataFrame:
    """doc_id, text_key, n_shingles, node (a digest of the set; missing if empty) the signature's chunks and the checksums."""
    names = [*_CHUNK_NAMES, *_SUM_NAMES]

    def sign(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, sizes, nodes, signs = WordHashes(), [], [], []
        for text in batch.column("text").to_pylist():
            found = shingle_set(text, words)
            sizes.append(len(found))
            nodes.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
            signs.append(np.concatenate([signature(found), part_sums(found)]) if len(found) else np.zeros(len(names), np.int64))
        table = np.array(signs, np.int64).reshape(-1, len(names))
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()),
             pa.array(nodes, pa.binary()), *(pa.array(x) for x in table.T)],
            ["doc_id", "text_key", "n_shingles", "node", *names])

    return (documents.select(F.col("doc_id").cast("long"), F.unhex(F.md5(utf8())).alias("text_key"), utf8().alias("text"))
            .mapInArrow(map_batches(sign), f"doc_id long, text_key binary, n_shingles long, node binary, "
                         + ", ".join(f"{name} long" for name in names)))


def _bucket_keys() -> Column:
    """Each chunk with one of its symbols replaced by the number of the choice."""
    keys = []
    for c, name in enumerate(_CHUNK_NAMES):
        for lane in range(4):
            mask = (0xFFFF << 16 * lane) ^ 0xFFFFFFFFFFFFFFFF
            mark = (4 * c + lane) << 16 * lane
            keys.append(F.col(name).bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask)).bitwiseOR(
                F.lit(mark).cast("long")))
    return F.posexplode(F.array(*keys)).alias("choice", "key")


def _meets_here_first(a: str, b: str) -> Column:
    """Whether this bucket's choice of chunk and symbol is the first under which a pair meets."""
    first = F.lit(True)
    for c, name in enumerate(_CHUNK_NAMES):
        apart = _lanes_apart(a, b, name)
        choice = F.col(f"{a}.choice")
        first &= (choice < 4 * c + 4) | (apart > 1)
        first &= ~choice.between(4 * c + 1, 4 * c + 3) | (apart > 0)
    return first


def _lanes_apart(a: str, b: str, name: str) -> Column:
    """In how many symbols one chunk differs: adding ones carries out of a symbol's 14 bits unless all are zero."""
    x = F.col(f"{a}.{name}").bitwiseXOR(F.col(f"{b}.{name}"))
    return F.bit_count((x + F.lit(_ONES)).bitwiseAND(F.lit(_CARRY)))


def _differing(a: str, b: str) -> Column:
    """In how many symbols two signatures differ."""
    return reduce(Column.__add__, (_lanes_apart(a, b, name) for name in _CHUNK_NAMES))


def _can_link(a: str, b: str, least_percent: int) -> Column:
    """False for pairs beyond the signature distance, and for pairs that differ in too many shingles.

    Each part whose checksums differ holds at least one shingle of only one set.
    """
    apart = F.lit(0)
    for i in range(PARTS // 64):
        apart += F.bit_count(reduce(Column.bitwiseOR, (
            F.col(f"{a}.s{bit}_{i}").bitwiseXOR(F.col(f"{b}.s{bit}_{i}")) for bit in range(PART_BITS))))
    return (_differing(a, b) <= most_different(least_percent)) & (
        (100 + least_percent) * apart <= (100 - least_percent) * (F.col(f"{a}.size") + F.col(f"{b}.size")))


def _links(pairs: DataFrame, documents: DataFrame, nodes: DataFrame, least_percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) that are links by their full sets."""
    def sets(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = WordHashes()
        found = [shingle_set(text, words).view(np.int64) for text in batch.column("text").to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column("node"), pa.array(found, pa.list_(pa.int64()))], ["node", "found"])

    needed = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    texts = nodes.join(needed, "node").select("node", F.col("text_key").alias("key"))
    full = (documents.select(F.unhex(F.md5(utf8())).alias("key"), utf8().alias("text")).join(texts, "key")
            .dropDuplicates(["node"]).select("node", "text").mapInArrow(map_batches(sets), "node binary, found array<long>"))
    full = stored(full, "shingle-sets")
    side = lambda name: full.select(F.col("node").alias(name), F.col("found").alias(f"set_{name}"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return stored(pairs.join(side("a"), "a").join(side("b"), "b").where(
        100 * shared >= least_percent * (F.size("set_a") + F.size("set_b") - shared)).select("a", "b"), "confirmed")


def near_duplicate_groups(documents: DataFrame, least_percent: int = GROUP_PERCENT) -> DataFrame:
    """doc_id, n_shingles, component_id, kept and text_key (a digest of the text) for each document.

    Documents are linked from a similarity of ``least_percent``; component_id is the least doc_id
    that a document reaches over links, itself included, and ``kept`` tells
    whether it is the document's own.  A document without words is linked with
    nothing.  Documents with a missing doc_id take part; a group of only such
    documents has no component_id, and they are kept.
    """
    signed = stored(document_signatures(documents), "signatures")
    nodes = stored(signed.where(F.col("node").isNotNull()).groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.min("text_key").alias("text_key"),
        F.min("n_shingles").alias("size"), *(F.min(name).alias(name) for name in (*_CHUNK_NAMES, *_SUM_NAMES))), "nodes")
    signs = nodes.select("node", "size", *_CHUNK_NAMES, *_SUM_NAMES)
    keys = nodes.select("node", _bucket_keys())
    heads = keys.groupBy("key").agg(F.min("node").alias("head"), F.max("node").alias("tail")).where("head != tail")
    buckets = stored(keys.join(heads, "key"), "buckets")

    pairs = buckets.select("node", F.explode(F.array("head", "tail")).alias("end")).where("node != end").select(
        F.least("node", "end").alias("a"), F.greatest("node", "end").alias("b")).distinct()
    near = (pairs.join(signs.alias("x"), F.col("a") == F.col("x.node")).join(signs.alias("y"), F.col("b") == F.col("y.node"))
            .where(_can_link("x", "y", least_percent)).select("a", "b"))
    tried = stored(near, "pairs")
    links = _links(tried, documents, nodes, least_percent)
    groups = stored(connected_components(links.select(F.col("a").alias("src"), F.col("b").alias("dst"))), "groups")

    # What is left: pairs of nodes in one bucket but not in one group, of which one is outside the head's group.
    own = groups.withColumnRenamed("label", "own")
    main = groups.select(F.col("node").alias("head"), F.col("label").alias("main"))
    placed = (buckets.join(own, "node", "left").join(main, "head", "left")
              .select("key", "choice", "node", F.coalesce("own", "node").alias("own"), F.coalesce("main", "head").alias("main")))
    open_keys = placed.where("own != main").select("key").distinct()
    others = stored(placed.join(open_keys, "key", "left_semi").join(signs, "node"), "others")
    rest = (others.where("own != main").alias("x").join(
                others.alias("y"), (F.col("x.key") == F.col("y.key")) & (F.col("x.own") != F.col("y.own")) & _can_link("x", "y", least_percent)
                & _meets_here_first("x", "y") & ((F.col("x.node") < F.col("y.node")) | (F.col("y.own") == F.col("y.main"))))
            .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()
            .join(tried, ["a", "b"], "left_anti"))
    more = _links(stored(rest, "pairs"), documents, nodes, least_percent)
    joined = connected_components(groups.select(F.col("node").alias("src"), F.col("label").alias("dst")).union(more))

    labelled = nodes.join(joined, "node", "left").select("node", "first_id", F.coalesce("label", "node").alias("label"))
    first = labelled.groupBy("label").agg(F.min("first_id").alias("component_id"))
    ids = labelled.join(first, "label").select("node", "component_id")
    linked = signed.where(F.col("node").isNotNull()).join(ids, "node").select("doc_id", "n_shingles", "component_id", "text_key")
    alone = signed.where(F.col("node").isNull()).select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"), "text_key")
    return linked.union(alone).select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "text_key")


def one_of_each_group(documents: DataFrame, least_percent: int = CORPUS_PERCENT) -> DataFrame:
    """The document of least doc_id of each group, and those that are linked with nothing.

    Of rows with the same doc_id and text one stays.
    """
    kept = near_duplicate_groups(documents, least_percent).where("kept").select(
        F.col("doc_id").alias("__id"), F.col("text_key").alias("__kept")).distinct()
    keyed = documents.withColumn("__key", F.unhex(F.md5(utf8())))
    return (keyed.join(kept, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__key") == F.col("__kept")), "left_semi")
            .dropDuplicates(["doc_id", "__key"]).select(*documents.columns))
