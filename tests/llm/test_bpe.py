"""Texts encoded in joined parts have the ids that the tokenizers library gives to the whole text."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from bankspark.llm.bpe import decode_ids, encode_texts, worker_encoder

ATOMS = ["a", "b", "the", "'", "s", "'s", "'ll", "re", " ", "  ", "\n", "!", "''", "é", "漢字", "ไทย", "😀", "é", "1", "234",
         "　", "<|endoftext|>", "<|", "\x1c", "aaaa", "    ", "....", "000"]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(vocabulary):
    return Tokenizer.from_file(vocabulary)


def joined(encoder, text, part_chars):
    sections = {}
    for section, part in encoder.parts(text, part_chars):
        sections.setdefault(section, []).append(encoder.encode(part))
    return [i for parts in sections.values() for i in encoder.join_all(parts).tolist()]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(ATOMS), max_size=50).map("".join) | st.text(max_size=60), st.integers(1, 30))
def test_joined_parts_equal_the_whole(vocabulary, library, text, part_chars):
    assert joined(worker_encoder(vocabulary), text, part_chars) == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("text", ["a" * 50_001, "ab" * 20_000, " " * 70_001 + "x", "漢字仮名" * 9_000, "-" * 33_333 + "'s",
                                  "the quick brown " * 5_000])
def test_long_runs(vocabulary, library, text):
    assert joined(worker_encoder(vocabulary), text, 4_000) == library.encode(text, add_special_tokens=False).ids


def test_rows_keep_their_ids_and_come_back_as_text(spark, vocabulary, library):
    texts = [None, "", "Tea at five", "Tea at five", "word " * 300 + "<|endoftext|>" + "ä" * 2_000, "x" * 5_000]
    df = spark.createDataFrame([(i // 2 or None, t, "kept out", 1) for i, t in enumerate(texts)],
                               "doc_id long, text string, ids string, row int")
    encoded = encode_texts(df, vocabulary, part_chars=500)
    rows = decode_ids(encoded, vocabulary).collect()
    want = sorted(((i // 2, tuple(library.encode(t or "", add_special_tokens=False).ids), t or "") for i, t in enumerate(texts)))
    assert sorted((r["doc_id"] or 0, tuple(np.frombuffer(r["ids"], "<u4").tolist()), r["text"]) for r in rows) == want


def test_decoding_null_and_broken_ids(spark, vocabulary, library):
    cut = library.encode("漢", add_special_tokens=False).ids[:1]
    df = spark.createDataFrame([(1, None), (2, np.array(cut, "<u4").tobytes())], "text int, ids binary")
    assert [r["text"] for r in decode_ids(df, vocabulary).collect()] == [None, library.decode(cut)]


def test_empty_table(spark, vocabulary):
    assert encode_texts(spark.createDataFrame([], "doc_id long, text string"), vocabulary).count() == 0
