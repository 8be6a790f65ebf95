"""Byte-pair encoding and token counts against the tokenizers library."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from logweave.llm.bpe import BytePairCodec, decode_ids, encode_texts
from logweave.llm.jobs import tokenizer_text
from logweave.llm.runtime import prepare
from logweave.llm.token_counts import TokenCounter, count_tokens, read_cache

VOCABULARY = tokenizer_text()
CODEC, COUNTER = BytePairCodec(VOCABULARY), TokenCounter(VOCABULARY)
LIBRARY = Tokenizer.from_str(VOCABULARY)

# Made up for the tests.
ODD_TEXTS = [
    None,
    "",
    " ",
    "  \n \t x  y\n\n  z ",
    "it's we'll 'S ''ve",
    "a\x1c\x1d b\x85c\xa0 d　e",
    "x <|endoftext|>  <|endoftext|>y<|endoftext",
    "a" * 3000 + "bab" * 500,
    "naïve 数据 ½ⅷ 12٣ 😀👩‍👩‍👧 é",
    "The same text.",
    "The same text.",
]


def library_ids(text):
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("text", ODD_TEXTS)
def test_ids_and_text_equal_the_library(text):
    ids = list(CODEC.encode(text or ""))
    assert ids == library_ids(text)
    assert CODEC.decode(ids) == LIBRARY.decode(ids, skip_special_tokens=False) == (text or "")


@settings(max_examples=400, deadline=None)
@given(st.text(st.characters(exclude_categories=["Cs", "Cn"]) | st.sampled_from(" \n\t'ste"), max_size=60))
def test_any_text(text):
    assert list(CODEC.encode(text)) == library_ids(text)
    assert COUNTER.count([text]) == [len(library_ids(text))]


def test_partial_characters_decode_like_the_library():
    ids = library_ids("😀é")[:-1] + library_ids("x") + library_ids("数")[:1]
    assert CODEC.decode(ids) == LIBRARY.decode(ids, skip_special_tokens=False)


def test_documents_round_trip(spark):
    prepare(spark)
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id bigint, text string").withColumnRenamed("doc_id", "decoded_from")
    rows = decode_ids(encode_texts(docs, VOCABULARY), VOCABULARY).collect()
    assert len(rows) == len(ODD_TEXTS)
    for row in rows:
        assert row.token_ids == library_ids(row.text) and row.decoded == (row.text or "")
    assert encode_texts(docs.limit(0), VOCABULARY).count() == 0


def test_only_new_contents_are_counted(spark, tmp_path):
    prepare(spark)
    cache = str(tmp_path / "cache")
    # Extra columns carry names that the operator uses itself.
    rows = [(i, text, "x", 1) for i, text in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, digest string, n_tokens int")
    expected = {i: (len((text or "").encode()), len(library_ids(text))) for i, text in enumerate(ODD_TEXTS)}
    for _ in range(2):
        counted = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, VOCABULARY, cache).collect()}
        assert counted == expected
        assert read_cache(spark, cache).count() == len({text or "" for text in ODD_TEXTS})
    assert count_tokens(docs.limit(0), VOCABULARY, str(tmp_path / "none")).count() == 0


def test_another_tokenizer_has_its_own_counts(spark, tmp_path):
    prepare(spark)
    docs = spark.createDataFrame([(1, "some words")], "doc_id bigint, text string")
    count_tokens(docs, VOCABULARY, str(tmp_path / "cache"))
    changed = VOCABULARY + "\n"
    assert [r.n_tokens for r in count_tokens(docs, changed, str(tmp_path / "cache")).collect()] == [2]
    assert read_cache(spark, str(tmp_path / "cache")).select("tokenizer").distinct().count() == 2
