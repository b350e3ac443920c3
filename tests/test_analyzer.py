"""Analyzer stages: tokenizer, stop words, Porter and Russian stemmers, UUIDs, edit distance."""

import itertools
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kinodex.functions.analyzer import analyze_token, english_stem, osa_distance
from kinodex.functions.ids import canonical_uuid
from kinodex.functions.porter import porter_stem
from kinodex.functions.russian import russian_stem
from kinodex.functions.text import ENGLISH_STOP_WORDS, TOKEN_PATTERN, token_array
from kinodex.operators import index


@pytest.mark.parametrize(
    "text,tokens",
    [
        ("Wi-Fi", ["Wi", "Fi"]),
        ("N/A", ["N", "A"]),
        ("don't stop", ["don't", "stop"]),
        ("pi is 3.14, or 3,5", ["pi", "is", "3.14", "or", "3,5"]),
        ("foo_bar", ["foo_bar"]),
        ("rock'n'roll U.S.A.", ["rock'n'roll", "U.S.A"]),
        ("a.1 1'a", ["a", "1", "1", "a"]),
        ("Звёздные войны: Part II", ["Звёздные", "войны", "Part", "II"]),
        ("", []),
    ],
)
def test_tokenizer(spark, text, tokens):
    got = spark.createDataFrame([(text,)], "t string").select(token_array(F.col("t")).alias("a")).first()["a"]
    assert got == tokens


@pytest.mark.parametrize(
    "word,stem",
    [
        ("camps", "camp"), ("camping", "camp"), ("running", "run"), ("organization", "organ"),
        ("relational", "relat"), ("caresses", "caress"), ("ponies", "poni"), ("agreed", "agre"),
        ("hopping", "hop"), ("filing", "file"), ("happy", "happi"), ("generalizations", "gener"),
        ("sky", "sky"), ("is", "is"), ("войны", "войны"), ("3.14", "3.14"),
    ],
)
def test_porter(word, stem):
    assert porter_stem(word) == stem


def test_possessive_after_porter():
    assert english_stem("luke's") == "luke'"
    assert english_stem("luke") == "luke"


@pytest.mark.parametrize(
    "word,stem",
    [
        ("война", "войн"), ("войны", "войн"), ("войне", "войн"), ("книгами", "книг"),
        ("красивая", "красив"), ("бегавшими", "бега"), ("сказочность", "сказочн"), ("camp", "camp"),
    ],
)
def test_russian(word, stem):
    assert russian_stem(word) == stem


def test_russian_stop_words_drop():
    assert analyze_token("и") is None
    assert analyze_token("между") is None
    assert analyze_token("войны") == "войн"


def test_english_stop_list_is_the_analyzer_list():
    assert sorted(ENGLISH_STOP_WORDS) == [
        "a", "an", "and", "are", "as", "at", "be", "but", "by", "for", "if", "in", "into", "is", "it", "no", "not",
        "of", "on", "or", "such", "that", "the", "their", "then", "there", "these", "they", "this", "to", "was", "will", "with",
    ]


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("6764dd98-6546-4ccf-95c5-74a63e980768", "6764dd98-6546-4ccf-95c5-74a63e980768"),
        ("6764DD98-6546-4CCF-95C5-74A63E980768", "6764dd98-6546-4ccf-95c5-74a63e980768"),
        ("{6764dd98-6546-4ccf-95c5-74a63e980768}", "6764dd98-6546-4ccf-95c5-74a63e980768"),
        ("urn:uuid:6764dd98-6546-4ccf-95c5-74a63e980768", "6764dd98-6546-4ccf-95c5-74a63e980768"),
        ("6764dd9865464ccf95c574a63e980768", "6764dd98-6546-4ccf-95c5-74a63e980768"),
        (" 6764dd98-6546-4ccf-95c5-74a63e980768", None),
        ("6764dd98-6546-4ccf-95c5", None),
        (None, None),
    ],
)
def test_canonical_uuid(spark, raw, expected):
    got = spark.createDataFrame([(raw,)], "r string").select(canonical_uuid(F.col("r")).alias("c")).first()["c"]
    assert got == expected


def _brute_osa(a, b):
    # reference recursion of the restricted (optimal string alignment) distance
    from functools import lru_cache

    @lru_cache(maxsize=None)
    def d(i, j):
        if i == 0:
            return j
        if j == 0:
            return i
        best = min(d(i - 1, j) + 1, d(i, j - 1) + 1, d(i - 1, j - 1) + (a[i - 1] != b[j - 1]))
        if i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
            best = min(best, d(i - 2, j - 2) + 1)
        return best

    return d(len(a), len(b))


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="abcé", max_size=6), st.text(alphabet="abcé", max_size=6))
def test_osa_distance(a, b):
    assert osa_distance(a, b) == _brute_osa(a, b)


def test_swap_is_one_edit():
    assert osa_distance("camp", "cmap") == 1
    assert osa_distance("ca", "abc") == 3


def test_postings_are_counted_without_a_shuffle(spark, capsys):
    docs = spark.createDataFrame(
        [("a", "Rivers and the river", ["Ann Lee", None, "Lee"], [("Ann Lee",), (None,), ("Lee",)]), ("b", None, [], None), ("c", "the", None, [])],
        "id string, title string, names array<string>, people array<struct<name: string>>",
    )
    fields = (
        index.TextField("title", index.SCALAR, "title"), index.TextField("names", index.LIST, "names"), index.TextField("people.name", index.NESTED, "people", ("name",)),
    )
    found = index.postings(docs, fields)
    found.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert set(map(tuple, found.collect())) == {
        ("a", "title", None, "river", 2, 2), ("a", "names", None, "ann", 1, 3), ("a", "names", None, "lee", 2, 3),
        ("a", "people.name", 0, "ann", 1, 2), ("a", "people.name", 0, "lee", 1, 2), ("a", "people.name", 2, "lee", 1, 1),
    }
    sizes = {r["field"]: (r["n"], r["total_dl"], r["distinct_terms"]) for r in index.field_statistics(found).collect()}
    assert sizes == {"title": (1, 2, 1), "names": (1, 3, 2), "people.name": (2, 3, 2)}
