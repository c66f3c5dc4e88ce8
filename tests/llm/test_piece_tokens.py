"""SentencePiece encoding against the library's own, on texts invented to be awkward."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from starling.llm.piece_tokens import PieceEncoder, decode_ids, encode_texts, read_model

PARTS = [" ", "  ", "\n", "\t", "a", "b", "the", "ing", "ß", "İ", "中", "😀", "\x00", "▁", "=====", "....", "<s>", "<0x0A>", "́", "2024"]


@pytest.fixture(scope="module")
def model():
    return read_model()


def test_any_text_has_the_ids_of_the_library(model):
    ours, rng = PieceEncoder(model), random.Random(7)
    for _ in range(5000):
        text = "".join(rng.choices(PARTS, k=rng.randrange(30)))
        assert ours.encode(text).tolist() == ours.library.encode(text)


@pytest.mark.parametrize("text", ["a" * 30_000, " " * 30_000, "中文字" * 9_000, "=-" * 9_000 + "\n" * 9_000])
def test_very_long_words(model, text):
    ours = PieceEncoder(model)
    assert ours.encode(text).tolist() == ours.library.encode(text)


def test_a_bad_start_is_left_again(model):
    # The longest first piece is often not the one that merging gives.
    ours = PieceEncoder(model)
    longest = [max((p for p in ours.ids if ("▁" + w).startswith(p)), key=len) for w in WORDS]
    assert any(ours.tokens("▁" + w)[0] != first for w, first in zip(WORDS, longest))


WORDS = ["superbly", "thereupon", "intermediates", "unbelievably", "whereabouts", "notwithstanding", "outermost", "forecastle"]


def test_rows_keep_their_keys_and_texts(spark, model):
    rows = [(1, "Hello world"), (None, "two  spaces "), (2, None), (3, ""), (1, "Hello world"), (4, "x\ny" * 50_000)]
    docs = spark.createDataFrame([(k, t, "other") for k, t in rows], "doc_id long, text string, ids string")
    found = decode_ids(encode_texts(docs, model), model).collect()
    library = PieceEncoder(model).library
    want = [(k, library.encode(t or ""), t or "") for k, t in rows]
    def order(row):
        return str(row[0]), sha256(row[2].encode()).hexdigest()

    assert sorted((tuple(r) for r in found), key=order) == sorted(want, key=order)


def test_empty_table(spark, model):
    docs = spark.createDataFrame([], "doc_id string, text string")
    assert decode_ids(encode_texts(docs, model), model).collect() == []
