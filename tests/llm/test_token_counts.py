"""Token counts against the tokenizer library."""

import os
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kinodex.llm import token_counts
from tests.llm.rows import DOCS, odd_documents, sentence, texts_of

#: Pieces of made-up texts: contractions, letters of many kinds, marks, digits, white space and special tokens.
PIECES = [
    *"'strevlmd 1aé́ÉİΣñ中😂!\n\t\x1f\xa0_", "'re", "'ll", "RE", "the", "ing", "straß", "का", "Ⅷ²", "ﬁ", "​", "aaaa",
    "<|endoftext|>", "<|startoftext|>", "<|", "ǅ", "﻿", "한국", "Å",
]


@pytest.fixture(scope="module")
def machine():
    return token_counts.transducer(None)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_counts_equal_the_library(machine, library):
    @settings(max_examples=500, deadline=None)
    @given(st.lists(st.sampled_from(PIECES), max_size=14).map("".join) | st.text(max_size=12))
    def check(text):
        assert machine.count(text) == len(library.encode(text, add_special_tokens=False).ids), text

    check()


def test_long_words_equal_the_library(machine, library):
    for text in ("a" * 5001, "ha" * 3000, "_" * 999, "😂" * 501, "aaab" * 300, sentence(1, 3000).replace(" ", "")):
        assert machine.count(text) == len(library.encode(text, add_special_tokens=False).ids)


def test_chunks_compose_in_any_grouping(machine):
    @settings(max_examples=200, deadline=None)
    @given(st.lists(st.lists(st.sampled_from(PIECES), max_size=6).map("".join), min_size=1, max_size=9))
    def check(chunks):
        maps = [machine.state_map(c) for c in chunks]
        whole = machine.count("".join(chunks))
        assert machine.total(maps) == whole
        assert machine.total([reduce(machine.compose, maps)]) == whole
        assert machine.total([reduce(lambda b, a: machine.compose(a, b), reversed(maps))]) == whole

    check()


def test_forgotten_transitions_come_back(machine, monkeypatch):
    text = sentence(3, 400)
    before = machine.count(text)
    monkeypatch.setattr(token_counts, "STATES", 10)
    assert machine.count(text) == machine.count(text) == before


@pytest.mark.parametrize("chunk", [50, 1 << 16])
def test_every_row_is_counted_whole(spark, library, chunk):
    docs = odd_documents(spark).where("n_chars < 5000 or n_chars > 65536" if chunk > 50 else "n_chars < 5000").unionByName(spark.createDataFrame([(None, "no id", None, None, 5)], DOCS), allowMissingColumns=True)
    expected = [(i, len(t.encode()), len(library.encode(t, add_special_tokens=False).ids)) for i, t in texts_of(docs)]
    found = token_counts.token_counts(docs, limit=300, chunk=chunk).collect()
    order = lambda rows: sorted(rows, key=str)
    assert order((r["doc_id"], r["n_bytes"], r["n_tokens"]) for r in found) == order(expected)
    assert all(r["over_limit"] == (r["n_tokens"] > 300) for r in found)
    assert token_counts.token_counts(docs.limit(0)).count() == 0


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError):
        token_counts.Transducer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
