"""Encoding along a trie, compared with the library that the tokenizer file is made for."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from storepulse.llm.queries import TOKENIZER
from storepulse.llm.trie_bpe import TrieBpe, decode_to_text, encode_by_trie, read_tokenizer

PATH = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
#: Texts made up to meet every rule: contractions, runs of white space, marks, the added token, long words.
ODD = [
    "", " ", "  ", "a  b", "it's 'sooo' isn'T", "x \n\n y\t", "1a2b٣", "café  Été×÷", "日本語 テキスト　です", "é ​﻿",
    "<|endoftext|>", "a  <|endoftext|>  b", "<|endoftext|><|endoftext|>", "<|endof", "text|> '<|endoftext|>s", "\x00\x1c\x1f\x85\xa0", "ab" * 40_000, "🙂🙃" * 3,
]


@pytest.fixture(scope="module")
def bpe() -> TrieBpe:
    return read_tokenizer(PATH)


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(PATH)


def test_odd_texts_match_the_library(bpe, library):
    ids = bpe.encode(pa.array(ODD))
    assert ids.to_pylist() == [e.ids for e in library.encode_batch(ODD, add_special_tokens=False)]
    assert bpe.decode(ids).to_pylist() == ODD


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.text(st.sampled_from("ab e'stdlrvm.,!1 \n\t\xa0éßñ中あ한२²<|endoftext|>"), max_size=30), max_size=5))
def test_random_texts_match_the_library(bpe, library, texts):
    assert bpe.encode(pa.array(texts, pa.string())).to_pylist() == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


@settings(max_examples=100, deadline=None)
@given(ids=st.lists(st.lists(st.integers(0, 50_256), max_size=6), max_size=4))
def test_any_ids_decode_as_in_the_library(bpe, library, ids):
    assert bpe.decode(pa.array(ids, pa.list_(pa.int32()))).to_pylist() == [library.decode(i, skip_special_tokens=False) for i in ids]


def test_table_with_nulls_repeats_and_a_clashing_column(spark, bpe):
    rows = spark.createDataFrame([(1, None, "x"), (2, "", "y"), (3, "so it's", None), (3, "so it's", None)], "id int, text string, ids string")
    back = decode_to_text(encode_by_trie(rows, bpe, ids_col="tokens"), bpe, ids_col="tokens")
    found = [(r["id"], r["ids"], len(r["tokens"]), r["decoded"]) for r in back.orderBy("id").collect()]
    assert found == [(1, "x", 0, ""), (2, "y", 0, ""), (3, None, 3, "so it's"), (3, None, 3, "so it's")]
    assert encode_by_trie(rows.filter(F.lit(False)), bpe, ids_col="tokens").count() == 0


def test_other_kinds_of_tokenizers_are_refused():
    with pytest.raises(ValueError, match="plain byte-level BPE"):
        read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
