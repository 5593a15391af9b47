"""Sentence pieces against the sentencepiece library, on made-up texts."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece

from cdrlake.llm.sentence_pieces import PieceEncoder, encode_pieces, piece_digests


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def made_up_texts(count: int) -> list[str]:
    rng = random.Random(8)
    parts = ["the", "ing", "Straße", "é", "é", "İ", " ", "  ", "\n", "\t", "'s", "12", "!!", "<s>", "</s>", "<0x41>", "漢字", "😀",
             "▁", "　", "ﬁ", "½", "»,", "².", "(", "\x00", "​", "a" * 9, " " * 17, "가", "�", "का"]
    return ["", " ", "   ", "\n"] + ["".join(rng.choice(parts) for _ in range(rng.randint(1, 14))) for _ in range(count)]


@pytest.mark.parametrize("rule", [None, "nmt_nfkc", "nfkc_cf"])
def test_ids_and_text_equal_the_library(model, rule):
    """With a rule, the model gets that character map and drops surplus spaces."""
    if rule:
        normaliser = sentencepiece.SentencePieceNormalizer(rule_name=rule, remove_extra_whitespaces=True, add_dummy_prefix=True)
        model += normaliser.serialized_model_proto()
    library, own = sentencepiece.SentencePieceProcessor(model_proto=model), PieceEncoder(model)
    for text in made_up_texts(3000):
        ids, starts = own.encode(text)
        assert ids.tolist() == library.encode(text), text
        assert own.decode(ids) == library.decode(ids.tolist()), text
        assert len(starts) == len(ids) + 1 and (np.diff(starts) >= 0).all()


def test_pieces_lead_back_to_the_source(model):
    own = PieceEncoder(model)
    for text in made_up_texts(500):
        ids, starts = own.encode(text)
        data = text.encode()
        pieces = [data[a:b] for a, b in zip(starts, starts[1:])]
        assert b"".join(pieces) == data
        if "▁" not in text:
            assert [own.spelled[i] for i in ids][1:] == pieces[1:]
    library = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    mapped = PieceEncoder(model + library.serialized_model_proto())
    text = "ﬁne 　 ½ cup"
    ids, starts = mapped.encode(text)
    assert (starts[0], starts[-1]) == (0, len(text.encode()))
    assert text.encode()[starts[-2]:].decode().strip() == "cup"


def test_long_runs(model):
    library, own = sentencepiece.SentencePieceProcessor(model_proto=model), PieceEncoder(model)
    rng = random.Random(9)
    words = "".join(rng.choice("abcdeinrst") for _ in range(20_000))
    for text in ("a" * 50_000, " " * 50_000, "ab" * 30_000, words):
        assert own.encode(text)[0].tolist() == library.encode(text)


def test_columns(spark, model):
    rows = [(i, text, "clash") for i, text in enumerate(made_up_texts(50))] + [(None, None, None), (3, "twice", "x"), (3, "twice", "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, decoded string").selectExpr("*", "1 AS row", "2 AS n_tokens")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    made = encode_pieces(documents, model)
    assert made.columns == ["doc_id", "text", "row", "n_tokens", "piece_ids", "piece_starts", "decoded"]
    encoded = made.collect()
    assert all(r.piece_ids == library.encode(r.text or "") for r in encoded) and len(encoded) == len(rows)
    want = sorted((str(i), len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids)))
                  for i, text, _ in rows for ids in [library.encode(text or "")])
    assert sorted((str(r[0]), *r[1:]) for r in piece_digests(documents, model).collect()) == want
    assert piece_digests(documents.limit(0), model).count() == 0
