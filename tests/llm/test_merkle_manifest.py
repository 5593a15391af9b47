"""Dataset manifest against a plain hash tree."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from cdrlake.llm import merkle_manifest as m


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Top of the tree and the proof of each leaf, from the definition."""
    proofs, where = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for proof, at in zip(proofs, where):
            run = at // 3 * 3
            proof.append(("".join(leaves[run:at]), "".join(leaves[at + 1:run + 3])))
        where = [at // 3 for at in where]
        leaves = [digest(*leaves[i:i + 3]) for i in range(0, len(leaves), 3)]
    return leaves[0], proofs


def check(spark, rows):
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, tree int, leaf int")
    leaves: dict = {}
    for i, text, lang, source, n_chars, *_ in rows:
        values = [None if v is None else str(v) for v in (i, source, lang, n_chars, text)]
        leaf = digest(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))
        leaves.setdefault(source, []).append((i is not None, i or 0, leaf))
    order = sorted(leaves, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([leaf for *_, leaf in sorted(leaves[s])]) for s in order}
    root, upper = plain_tree([trees[s][0] for s in order])
    want = sorted((leaf, trees[s][0], root, tuple(proof + upper[k])) for k, s in enumerate(order)
                  for (*_, leaf), proof in zip(sorted(leaves[s]), trees[s][1]))
    made = m.merkle_manifest(documents, ["lang"]).withColumn("folded", m.folded(F.col("leaf"), F.col("proof"))).collect()
    assert sorted((r.leaf, r.subroot, r.root, tuple((p.before, p.after) for p in r.proof)) for r in made) == want
    assert {r.folded for r in made} == {root}


def test_proofs_equal_a_plain_tree(spark, monkeypatch):
    rng = random.Random(5)
    rows = [(i, rng.choice(["a\nb", "é", "", None]), "en", rng.choice(["x", "x", "x", "y", "é", "Z", None, ""]), i, 0, 0) for i in range(700)]
    rows += [(None, None, None, None, None, None, None), (3, "twice", "en", "x", 5, 0, 0), (3, "twice", "en", "x", 5, 0, 0)]
    check(spark, rows)
    # Small parts, so that a tree has several layers of them.
    monkeypatch.setattr(m, "PART_LEVELS", 2)
    monkeypatch.setattr(m, "PART_LEAVES", 9)
    check(spark, rows)


def test_single_document(spark):
    check(spark, [(1, "a", "en", "x", 1, 0, 0)])


def test_missing_nodes_are_enough_and_needed():
    leaves = [digest(str(i)) for i in range(47)]
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i:i + 3]) for i in range(0, len(levels[-1]), 3)])
    top, proofs = plain_tree(leaves)
    for first, last in ((0, 46), (5, 5), (7, 31), (46, 46), (27, 44)):
        fetched = {(level, i): levels[level][i] for level, i in m.missing_nodes(first, last, len(leaves))}
        assert m.expand_proofs(first, leaves[first:last + 1], len(leaves), fetched) == (top, proofs[first:last + 1])
        own = {(level, i // 3 ** level) for i in range(first, last + 1) for level in range(5)}
        assert not own & set(fetched)


def test_changed_row_does_not_lead_to_the_root(spark):
    """The alteration is made up for the test."""
    documents = spark.createDataFrame([(i, f"text {i}\n", "en", "x", 1) for i in range(20)],
                                      "doc_id long, text string, lang string, source string, n_chars long")
    altered = documents.withColumn("claim", m.leaf_hash(*(F.lit("other") if c == "text" else F.col(c) for c in m.LEAF_COLUMNS)))
    made = m.merkle_manifest(altered, ["claim"]).withColumn("folded", m.folded(F.col("claim"), F.col("proof")))
    assert made.where("folded = root").count() == 0


def test_empty_table(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    assert m.merkle_manifest(nothing).count() == 0
