"""Collocations against a plain count of all phrases, and the summaries' guarantee."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from kinodex.llm import collocations
from tests.llm.rows import DOCS, odd_documents, sentence


def expected(rows, longest=3, threshold=10, top=2000, cover=50):
    counts, sizes = defaultdict(Counter), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for n in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        found = []
        for phrase, a in f.items():
            if len(phrase) < 2 or a < threshold:
                continue
            score, _, l, r = min((10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), l, r))
        longer = {tuple(p.decode().split(" ")): -a for _, a, p, _, _ in found}
        inside = lambda p, q: len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))
        kept = [x for x in found if not any(inside(tuple(x[2].decode().split(" ")), q) and 100 * b >= cover * -x[1] for q, b in longer.items())]
        for rank, (score, a, phrase, l, r) in enumerate(sorted(kept)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, sizes[lang], -score))
    return sorted(out)


def made_up_rows(count: int):
    rng = random.Random(5)
    words = ["The", "the", "new", "york", "times", "é", "a\xa0b", "x\x1fy", "naïve", "of", *sentence(8, 30).split()]
    for i in range(count):
        text = " ".join(rng.choices(words, k=40)) + rng.choice([" new york times", ". New York,\ttimes", " new  york\nnew york", ""])
        yield rng.choice(["en", "en", "de", None, "und"]), text


def test_equal_to_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(collocations, "SLICE", 3000)
    docs = odd_documents(spark).selectExpr("*", "1 as phrase", "2 as words", "3 as f")
    made = spark.createDataFrame([(i, t, lang, "s", 0) for i, (lang, t) in enumerate(made_up_rows(600))], DOCS)
    docs = docs.unionByName(made, allowMissingColumns=True)
    rows = [(r["lang"], r["text"]) for r in docs.select("lang", "text").collect()]
    options = {"longest": 4, "threshold": 5, "top": 40, "cover": 30}
    found = collocations.collocations(docs, **options, filter_bits=16, mass=3000)
    assert sorted(tuple(r) for r in found.collect()) == expected(rows, **options)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_no_frequent_key_is_lost():
    rng = np.random.default_rng(2)
    for threshold in (3, 10, 40):
        stream = (rng.zipf(1.3, 20_000) % 5000).astype(np.uint32)
        truth = Counter(stream.tolist())
        parts = []
        for chunk in np.array_split(stream, 7):
            part = collocations.Summary(len(stream) // threshold + 1)
            for some in np.array_split(chunk, 5):
                part.merge(*np.unique(some, return_counts=True))
            parts.append(part)
        whole = parts[0]
        for part in parts[1:]:
            whole.merge(part.keys, part.counts, part.lost)
        assert len(whole.keys) <= whole.capacity and whole.lost < threshold
        assert {k for k, n in truth.items() if n >= threshold} <= set(whole.at_least(threshold).tolist())
        assert all(0 <= truth[k] - c <= whole.lost for k, c in zip(whole.keys.tolist(), whole.counts.tolist()))


def test_sorted_keys_are_packed_whole():
    keys = np.array([0, 5, 6, 70_000, 2**32 - 1], np.uint32)
    assert collocations.unpacked(collocations.packed(keys)).tolist() == keys.tolist()
