"""Text operations against plain versions, on small made-up texts with odd rows among them."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cdrlake.llm import bpe, decontamination, near_duplicates, quality_classifier, quality_rules
from cdrlake.llm import licence_scan, secret_scan, sharding, substring_dedup, suffix_dedup
from cdrlake.llm.queries import tokenizer_definition
from cdrlake.operators.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts(spark):
    """Invented texts that share passages, with copies, repeated rows, and missing or empty ones."""
    rng = random.Random(3)
    base = [[rng.choice(["ab", "The", "x", "lorem", "ipsum", "dolor", "sit"]) for _ in range(160)] for _ in range(6)]
    rows = []
    for i in range(200):
        words = list(rng.choice(base))[:rng.randint(0, 160)]
        for _ in range(rng.randint(0, 4)):
            if words:
                words[rng.randrange(len(words))] = str(rng.randint(0, 99))
        rows.append((i, " ".join(words)))
    rows += [(300, "a" * 3000), (301, "ab " * 500), (302, None), (303, ""), (304, "é" * 60), (304, "é" * 60), (305, "two words")]
    return rows, spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("clash"))


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], "doc_id long, text string, source string, quality int, item_id long")


def test_near_duplicate_groups(texts):
    rows, documents = texts
    sets = {}
    for i, text in rows:
        words = WORD.findall((text or "").lower())
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, min(len(words), 1)))}
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and label[i] < label[j] and 100 * len(a & b) >= 85 * len(a | b):
                    label[j], changed = label[i], True
    got = near_duplicates.near_duplicate_groups(documents).collect()
    assert len(got) == len(rows)
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got} == {
        (i, len(sets[i]), label[i], label[i] == i) for i in sets}


def test_corpus_keeps_one_of_looser_copies(spark):
    """The two made-up texts share 92 of 111 shingles, a similarity of 0.83."""
    words = [f"w{i}" for i in range(105)]
    changed = [*words[:30], "x", *words[31:70], "y", *words[71:]]
    documents = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed))], "doc_id long, text string")
    assert [r.doc_id for r in near_duplicates.one_of_each_group(documents).collect()] == [1]
    assert near_duplicates.near_duplicate_groups(documents).where("kept").count() == 2
    assert (near_duplicates.most_different(85), near_duplicates.most_different(80) > 15) == (15, True)


def test_earlier_bytes_go(texts):
    rows, documents = texts
    seen, want = set(), {}
    for i, text in sorted(set(rows)):
        text = (text or "").encode()
        gone = bytearray(len(text))
        for k in range(len(text) - 99):
            if text[k:k + 100] in seen:
                gone[k:k + 100] = b"\1" * 100
            seen.add(text[k:k + 100])
        want[i] = (sum(gone), len(re.findall(b"\1+", gone)), bytes(x for x, y in zip(text, gone) if not y))
    got = suffix_dedup.remove_earlier_bytes(documents).collect()
    assert len(got) == len(rows)
    assert all((r.n_removed, r.n_spans, bytes(r.kept)) == want[r.doc_id] for r in got)


def test_repeated_passages_go(texts):
    rows, documents = texts
    words = {i: WORD.findall(text or "") for i, text in rows}
    count = Counter(tuple(w[k:k + 35]) for w in words.values() for k in range(len(w) - 34))
    want = {}
    for i, w in words.items():
        gone = {j for k in range(len(w) - 34) if count[tuple(w[k:k + 35])] > 1 for j in range(k, k + 35)}
        want[i] = (len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    got = substring_dedup.remove_repeated_passages(documents).collect()
    assert len(got) == len(rows)
    assert all((r.n_removed, bytes(r.kept).decode()) == want[r.doc_id] for r in got)


def test_tokens_equal_the_tokenizers_library(spark):
    rng = random.Random(1)
    parts = ["the", "ing", "Straße", "é", "ΑΣ", "İ", " ", "\n", " ", "'s", "12", "!!", "(Word),", "<|endoftext|>", "<|", "it's", "漢字", "😀", "x"]
    rows = [(i, "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))) for i in range(400)] + [(400, None)]
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS __text", "2 AS decoded", "3 AS row")
    got = {r.doc_id: r for r in bpe.encode_documents(documents, tokenizer_definition()).collect()}
    digests = {r.doc_id: tuple(r)[1:] for r in bpe.token_digests(documents, tokenizer_definition()).collect()}
    sha = lambda data: hashlib.sha256(data).hexdigest()
    for i, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert (got[i].token_ids, got[i].decoded, got[i].row) == (ids, decoded, 3)
        assert digests[i] == (len(ids), sha(np.array(ids, "<u4").tobytes()), sha(decoded.encode()))


def test_secret_spans(spark):
    """The credentials here are made up for the test."""
    rng = random.Random(2)
    parts = ["password", "Token", "api_key", "=", ":", " ", '"', "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "x", "😀", "a."]
    rows = [(i, "".join(rng.choice(parts) for _ in range(rng.randint(0, 25))), f"s{i % 9}") for i in range(600)]
    rows += [(601, None, None), (None, "password=abcdef1", None)]
    patterns = {"assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
                "access": ("AKIA[A-Z0-9]+", 0, 20), "hex": ("[0-9a-f]+", 0, 24)}
    want = {}
    for i, text, _ in rows:
        spans = sorted((m.start(), k, name, m.end()) for k, (name, (pattern, group, least)) in enumerate(patterns.items())
                       for m in re.finditer(pattern, text or "") if len(m[group]) >= least)
        listed = ",".join(f"{name}:{a}:{b}" for a, _, name, b in spans)
        want[i] = hashlib.sha256(listed.encode()).hexdigest(), set(filter(None, listed.split(",")))
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = secret_scan.secret_spans(documents).collect()
    assert len(got) == len(rows)
    assert all(r.base_sha256 == want[r.doc_id][0] and want[r.doc_id][1] <= set(r.spans.split(",")) for r in got)


def test_copied_examples_stay_and_live_secrets_are_masked(spark):
    """The credentials here are made up for the test."""
    rows = [(i, "use password=example99 here", f"s{i}") for i in range(6)] + [(9, "my password=hunter2hunter2 ok", "s1")]
    masked = secret_scan.mask_live_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.doc_id: r.text for r in masked.collect()} == {i: t for i, t, _ in rows[:6]} | {9: "my [REDACTED] ok"}


def test_clashing_columns_pass_through(spark):
    """Columns named like those that the operators use inside; the credential is made up for the test."""
    names = ["text_key", "live", "score", "document", "base", "label", "n_chars"]
    rows = [(1, "my password=hunter2hunter2 ok", "s1", *range(7)), (2, None, None, *range(7))]
    documents = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    masked = secret_scan.mask_live_secrets(documents)
    assert masked.columns == documents.columns
    assert sorted(map(tuple, masked.collect())) == [(1, "my [REDACTED] ok", "s1", *range(6), 16), rows[1]]
    labels = spark.createDataFrame([], "doc_id long, quality int")
    kept = quality_classifier.good_documents(documents, labels, accept=0.0)
    assert sorted(map(tuple, kept.collect())) == rows and kept.columns == documents.columns


def test_workers_get_each_text_once(spark, monkeypatch):
    documents = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    sent, send = [], type(documents).mapInArrow
    monkeypatch.setattr(type(documents), "mapInArrow", lambda self, *a: sent.append(self.schema.simpleString()) or send(self, *a))
    kept = quality_classifier.good_documents(documents, spark.createDataFrame([], "doc_id long, quality int"), accept=0.0)
    assert sorted(map(tuple, kept.collect())) == [(1, "some words"), (2, None)]
    assert sent[-1].count("text:") == 1


def test_bare_places_count_as_owners(spark):
    """The credentials here are made up for the test."""
    rows = [(i, "see example99example here", f"s{i}") for i in range(6)] + [(9, "password=example99example", "s1")]
    rows += [(20, "password=hunter2hunter2", "s1"), (21, "or hunter2hunter2 alone", "s2")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {r.doc_id: r.n_live for r in secret_scan.secret_spans(documents).collect()} == {
        i: int(i >= 20) for i, _, _ in rows}


def test_shards(spark, texts):
    rows, documents = texts
    many = documents.union(spark.createDataFrame([(7, "same", "x")] * 50 + [(None, None, "x")] * 2, documents.schema))
    got = sharding.shard_documents(many).toPandas()
    assert len(got) == len(rows) + 52
    for _, part in got.groupby("shard"):
        assert sorted(part["slot"]) == list(range(len(part)))
    moved = got[got["shard"] != got["grown_shard"]]
    assert set(moved["grown_shard"]) == {8}
    keys = spark.range(20_000).select(sharding.shard_of(F.col("id"), [1, 3]).alias("s"))
    assert abs(keys.where("s = 1").count() / 20_000 - 0.75) < 0.02


def test_licences(spark):
    rows = [(1, "Some text.\nReleased under the MIT License."), (2, "The license of this is unclear"), (3, None), (4, ""),
            (5, "this work is LICENSED under the gnu general public license version 3")]
    got = licence_scan.scan_licences(spark.createDataFrame(rows, "doc_id long, text string"), licence_scan.licence_templates(spark))
    assert {(r.doc_id, r.licence_id, r.dice) for r in got.collect()} == {(1, "MIT", 1.0), (5, "GPL-3.0", 1.0)}


def test_licence_files_and_notices_inside_sentences(spark):
    """The notice of a licence file is found wherever its lines break."""
    passage = licence_scan.PASSAGES["MIT"].split()
    wrapped = "\n".join(" ".join(passage[i:i + 11]) for i in range(0, len(passage), 11))
    file = f"Copyright (c) 2020 Nobody\n\n{wrapped}\n\nThe above copyright notice and this permission notice shall be included."
    rows = [(1, "MIT License\n\n" + file), (2, file), (4, "word " * 5000 + wrapped + " word" * 300),
            (3, "This project is released under the MIT License, see the LICENSE file for details."),
            (5, "Released under the MIT License. Licensed under the Apache License, Version 2.0. Released under the MIT License."),
            (6, "Permission was granted by the city to use the hall, free of charge, to any person with a license.")]
    got = licence_scan.scan_licences(spark.createDataFrame(rows, "doc_id long, text string"), licence_scan.licence_templates(spark))
    assert {(r.doc_id, r.licence_id, r.places) for r in got.collect()} == {
        (1, "MIT", 1), (2, "MIT", 1), (3, "MIT", 1), (4, "MIT", 1), (5, "MIT", 2), (5, "Apache-2.0", 1)}


def test_benchmark_questions_with_other_values(spark):
    """Made-up questions; the third document mixes up two names and is no copy."""
    question = "A train leaves Boston at 5 pm and goes 60 miles toward Chicago while Alice waits 3 hours there."
    other = question.replace("Boston", "Denver").replace("60", "45").replace("Alice", "Bob")
    mixed = question.replace("Boston", "Denver").replace("Chicago", "Denver")
    rows = [(1, question), (2, "Well. " + other), (3, " ".join(mixed.split()[2:15])), (4, "An ordinary text."), (5, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(1, question), (2, None)], "item_id long, text string")
    keys = {r.text_key for r in decontamination.find_leaks(documents, items).collect()}
    assert {hashlib.md5(t.encode()).hexdigest() for _, t in rows[:2]} <= keys
    assert hashlib.md5(rows[3][1].encode()).hexdigest() not in keys
    assert 4 in {r.doc_id for r in decontamination.without_leaks(documents, items).collect()}


def test_exact_copies_match_whatever_surrounds_them(spark):
    """Made-up questions; a title makes 'How' look like a name, and the second question is short."""
    questions = ["How many apples are left in the old basket?", "What is 17 times 23?"]
    rows = [(1, "We read the book How Things Work. " + questions[0]), (2, "Now: " + questions[1] + " Tell me."),
            (3, "What is 18 times 23?")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame(list(enumerate(questions, 1)), "item_id long, text string")
    got = {(r.text_key, r.item_id, r.windows) for r in decontamination.find_leaks(documents, items).collect()}
    assert got == {(hashlib.md5(t.encode()).hexdigest(), i, 1) for i, t in rows[:2]}


def test_items_of_a_few_words_are_not_looked_for(spark):
    """Made-up items; ordinary documents hold the short ones by chance."""
    documents = spark.createDataFrame([(1, "Yes, we went there on Monday."), (2, "Is the old mill still open?")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "Yes"), (2, "on Monday"), (3, "Is the old mill still open?")], "item_id long, text string")
    assert [r.doc_id for r in decontamination.without_leaks(documents, items).collect()] == [1]


def test_marks_find_every_window(spark):
    """Hashes over the whole range, the least and the greatest included."""
    rng = random.Random(5)
    hashes = [0, -1, 2**63 - 1, -2**63] + [rng.randrange(-2**63, 2**63) for _ in range(500)]
    marks = decontamination.window_marks(spark.createDataFrame([(h,) for h in hashes], "window long"))
    places = {(h % 2**64) >> (64 - decontamination.FILTER_BITS) for h in hashes}
    assert set(np.flatnonzero(np.unpackbits(marks, bitorder="little")).tolist()) == places


def test_every_item_of_a_document_is_named(spark):
    """Made-up questions, two of them equal."""
    questions = ["Which river runs past the old mill?", "Who painted the red door?", "Who painted the red door?"]
    documents = spark.createDataFrame([(1, "\n".join(questions[:2])), (2, questions[1])], "doc_id long, text string")
    items = spark.createDataFrame(list(enumerate(questions, 1)), "item_id long, text string")
    got = decontamination.leaked_documents(documents, items).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(1, 1), (1, 2), (1, 3), (2, 2), (2, 3)]


def test_quality_on_held_out_labels(spark, sf01):
    documents, labels = (spark.read.parquet(f"{sf01}/{name}.parquet") for name in ("documents", "labels"))
    scored = quality_classifier.quality_scores(documents, labels).where("held_out").join(labels, "doc_id").toPandas()
    assert (scored["predicted"] == scored["quality"]).mean() > 0.95
    judged = quality_rules.judge_documents(documents, labels).join(labels, "doc_id").toPandas()
    passed = judged[~judged["base_failed"]]
    assert (passed["kept"] == (passed["quality"] == 1)).mean() > 0.95


def test_rule_counts(texts, nothing):
    """The four counts and the base rules, from their definitions."""
    rows, documents = texts
    more = [(400, "one two three\none two three\n \n" * 4), (401, "a#b $1 100% | <x>\n\x0b\n"), (402, "é ü\u00a0ö " * 12), (403, "word " * 9)]
    rows = rows + more
    documents = documents.select("doc_id", "text").union(documents.sparkSession.createDataFrame(more, "doc_id long, text string"))
    want = set()
    for i, text in rows:
        words, text = WORD.findall(text or ""), text or ""
        lines = [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        often = Counter(windows)
        repeats = len({j for k, w in enumerate(windows) if often[w] > 1 for j in range(k, k + 5)})
        want.add((i, len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)), repeats,
                  len(words) < 10 or 100 * repeats > 20 * len(words)))
    got = quality_rules.judge_documents(documents, nothing).collect()
    assert len(got) == len(rows)
    assert {(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in got} == want
    assert all(r.kept != r.base_failed for r in got)  # without labels, no anomaly is rejected


def test_menus_and_overlong_words_are_anomalies(spark):
    """Made-up pages: ordinary ones, ones of repeated short lines between changing ones, and ones of very long words."""
    rng = random.Random(4)
    word = lambda low, high: "".join(rng.choice("abcdefghij") for _ in range(rng.randint(low, high)))
    lines = lambda low, high: "\n".join(" ".join(word(low, high) for _ in range(8)) for _ in range(12))
    menu = lambda: "\n".join(f"{word(3, 8)} {word(3, 8)}\nreply\nshare" for _ in range(30))
    texts = [lines(3, 8) for _ in range(300)] + [menu() for _ in range(4)] + [lines(25, 40) for _ in range(4)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 300)) for i in [*range(100), 300, 301, 304, 305]], "doc_id long, quality int")
    judged = quality_rules.judge_documents(documents, labels).toPandas()
    assert not judged["base_failed"].any()
    assert not judged[judged["doc_id"] >= 300]["kept"].any()
    assert judged[judged["doc_id"] < 300]["kept"].mean() > 0.95


def test_empty_tables(spark, nothing):
    definition = tokenizer_definition()
    for result in (near_duplicates.near_duplicate_groups(nothing), suffix_dedup.remove_earlier_bytes(nothing),
                   substring_dedup.remove_repeated_passages(nothing), quality_classifier.quality_scores(nothing, nothing),
                   quality_rules.judge_documents(nothing, nothing),
                   secret_scan.secret_spans(nothing), sharding.shard_documents(nothing), bpe.token_digests(nothing, definition),
                   decontamination.leaked_documents(nothing, nothing),
                   licence_scan.scan_licences(nothing, licence_scan.licence_templates(spark))):
        assert result.count() == 0


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 400)]
    labels = connected_components(spark.createDataFrame(chain + star + [(500, 500), (None, 3)], "src long, dst long"))
    assert {(r.node, r.label) for r in labels.collect()} == (
        {(i, 0) for i in range(41)} | {(i, 100) for i in range(100, 400)} | {(500, 500)})
