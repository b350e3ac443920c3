"""Mixing, packing and repeated passages."""

import os
import re
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from kinodex.llm import mixing, packing, repeats
from tests.llm.rows import DOCS, odd_documents, sentence, texts_of


def test_targets_share_words_by_weight(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 10), (None, 400), ("a", 50), ("z", 0)], "source string, size long")
    found = {r["source"]: (r["source_size"], r["target"]) for r in mixing.source_targets(sizes, (3, 1, 2), 1.5, 2.0).collect()}
    # 2340 words: a, c and null (weights 3, 2, 1 for z: 3) stop at twice their size; b takes the rest
    assert found["a"] == (150, 300.0) and found["c"] == (10, 20.0) and found["z"] == (0, 0.0)
    assert abs(sum(t for _, t in found.values()) - 1.5 * 1560) < 1e-6
    assert all(t <= 2 * s + 1e-9 for s, t in found.values())


def test_mix_comes_near_its_targets_and_repeats(spark):
    rows = [(i, sentence(i, 5 + i % 40), "en", ["a", "b", None][i % 3] if i % 4 else "hot", 0) for i in range(600)]
    docs = spark.createDataFrame(rows, DOCS)
    sizes = mixing.document_sizes(docs)
    plan = mixing.mixing_plan(sizes)
    mixed = mixing.with_copies(sizes, plan).collect()
    assert len(mixed) == 600 and all(0 <= r["copies"] <= 2 for r in mixed)
    taken = Counter()
    for r in mixed:
        taken[r["source"]] += r["size"] * r["copies"]
    assert all(abs(taken[r["source"]] - r["target"]) <= 22 for r in mixed)  # half the longest document
    again = mixing.repeated(docs.selectExpr("*", "1 as point", "2 as copies"), mixing.mixing_plan(mixing.document_sizes(docs)))
    assert Counter(r["doc_id"] for r in again.collect()) == Counter({r["doc_id"]: r["copies"] for r in mixed if r["copies"]})
    assert again.columns == [*docs.columns, "point", "copies"]


def test_no_document_is_taken_three_times(spark):
    # both sources are taken twice in full, documents without words too
    rows = [(i, "one two" if i % 3 else "", "en", "ab"[i % 2], 0) for i in range(80)]
    sizes = mixing.document_sizes(spark.createDataFrame(rows, DOCS))
    taken = mixing.with_copies(sizes, mixing.mixing_plan(sizes, share=2.0)).collect()
    assert len(taken) == 80 and {r["copies"] for r in taken} == {2}


def test_mix_of_odd_and_empty_tables(spark):
    docs = odd_documents(spark)
    sizes = mixing.document_sizes(docs)
    words = Counter(len(re.findall(r"[^\x20\x09-\x0D]+", t)) for _, t in texts_of(docs))
    assert Counter(r["size"] for r in mixing.with_copies(sizes, mixing.mixing_plan(sizes)).collect()) == words
    none = mixing.document_sizes(spark.createDataFrame([], DOCS))
    assert mixing.with_copies(none, mixing.mixing_plan(none)).count() == 0


def test_pieces_hold_the_tokenizer_ids(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = odd_documents(spark)
    ids = {i: tokenizer.encode(t, add_special_tokens=False).ids + [1] for i, t in texts_of(docs)}
    for r in packing.token_pieces(docs, sequence=1000).collect():
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids[r["doc_id"]][r["start"] : r["start"] + 1000]
        assert r["start"] == 1000 * r["piece"] and r["length"] == len(r["ids"]) // 4


def test_words_get_the_ids_of_the_whole_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    words = packing.WordTokens(path)
    for text in ("H\u0331amza and J\u030cx, H\u0331.", "\u039f\u0394\u039f\u03a3. \u03a3\u0391\u03a3, \u03a3", "\u0130stanbul A\u030a \u0301e"):
        assert np.frombuffer(words.text_ids(text), "<u4").tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_packing_has_no_gaps_and_few_sequences(spark):
    lengths = [int(x) for x in np.random.default_rng(1).integers(1, 60, 700)] + [100] * 5 + [33] * 300
    pieces = spark.createDataFrame([(i, 0, n, "x") for i, n in enumerate(lengths)], "doc_id long, piece int, length long, offset string")
    placed = packing.pack(pieces, sequence=100).collect()
    assert sorted(r["length"] for r in placed) == sorted(lengths)
    ends = {}
    for r in sorted(placed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 100 and len(ends) <= -(-sum(lengths) // 100) + 1
    assert packing.pack(pieces.limit(0), sequence=100).count() == 0


def test_repeated_passages_match_brute_force(spark):
    docs = odd_documents(spark)
    texts = [(i, t.encode()) for i, t in texts_of(docs)]
    starts = Counter(t[i : i + 200] for _, t in texts for i in range(len(t) - 199))
    expected = []
    for i, text in texts:
        gone = np.zeros(len(text) + 2, bool)
        for at in range(len(text) - 199):
            if starts[text[at : at + 200]] > 1:
                gone[at + 1 : at + 201] = True
        expected.append((i, len(text), int(gone.sum()), int((np.diff(gone.astype(int)) == 1).sum())))
    found = repeats.without_repeats(docs).collect()
    assert sorted((r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"]) for r in found) == sorted(expected)
    assert repeats.without_repeats(docs.limit(0)).count() == 0


def test_prefix_intervals():
    words = sorted(["banana", "band", "bandana", "can", "candy", "dog"])
    lcp = [repeats.common(a.encode(), b.encode()) for a, b in zip(words, words[1:])]
    assert set(repeats.prefix_intervals(lcp)) == {(4, 1, 2), (3, 0, 2), (3, 3, 4), (0, 0, 5)}
