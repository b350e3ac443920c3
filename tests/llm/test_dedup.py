import re
from hashlib import sha256

import numpy as np
from xxhash import xxh64_intdigest

from pyspark.sql import functions as F

from kinodex.llm import components, exact_dedup, simhash
from tests.llm.rows import DOCS, odd_documents, sentence, texts_of


def test_falling_chains_take_few_passes(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(components, "staged", lambda df, label, keep=components.staged: stored.append(label) or keep(df, label))
    links = spark.range(1, 401).selectExpr("id as a", "id - 1 as b")
    found = components.connected_components(links.orderBy(F.desc("a")))
    assert found.agg(F.sum("root"), F.count("*")).first()[:] == (0, 401)
    assert len(stored) < 2 * 12


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(50, i) for i in range(51, 70)] + [(80, 80), (None, 3), (50, 51)]
    found = {r["node"]: r["root"] for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 31)} | {i: 50 for i in range(50, 70)} | {80: 80}


def plain_fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    hashes = [xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    docs = odd_documents(spark)
    texts = texts_of(docs)
    found = sorted((r["doc_id"], r["fingerprint"] % 2**64, r["component_id"]) for r in simhash.near_duplicates(docs).collect())
    prints = {i: plain_fingerprint(t) for i, t in texts}
    root = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    root[a] = min(root[a], root[b])
    assert found == sorted((i, prints[i], root[i]) for i, _ in texts)


def test_links_connect_a_large_group_of_near_copies(spark):
    rng = np.random.default_rng(3)
    near = {int(x) for x in (1 << rng.integers(0, 62, 300)) ^ (1 << rng.integers(0, 62, 300))}
    far = {int(x) for x in rng.integers(0, 2**62, 200)}
    values = sorted(near | far)
    distinct = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = simhash.fingerprint_links(distinct, radius=4, tile_rows=50).collect()
    assert all((r["a"] ^ r["b"]).bit_count() <= 63 for r in links) and len(links) < 20 * len(values)
    found = {r["node"]: r["root"] for r in components.connected_components(spark.createDataFrame(links)).collect()}
    assert {found[v] for v in near} == {min(near)}
    assert not far & found.keys()


def test_exact_duplicates(spark):
    docs = odd_documents(spark)
    texts = [(i, re.sub(r"[\x20\x09-\x0D]+", " ", t)) for i, t in texts_of(docs)]
    same = {t: [i for i, u in texts if u == t] for _, t in texts}
    found = sorted(tuple(r) for r in exact_dedup.exact_duplicates(docs).collect())
    assert found == sorted((i, sha256(t.encode()).hexdigest(), min(same[t]), len(same[t])) for i, t in texts)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    assert exact_dedup.exact_duplicates(empty).count() == 0
    assert simhash.near_duplicates(empty).count() == 0


def test_filter_holds_what_was_added_and_forgets_what_was_removed():
    names = [sha256(str(i).encode()).hexdigest() for i in range(2000)]
    shard = exact_dedup.Shard()
    for i, name in enumerate(names):
        shard.insert(name, i, 1)
    assert shard.filter.buckets > 64  # it had to grow
    assert all(name in shard.filter for name in names)
    for name in names[:1000]:
        shard.delete(name, 1)
    assert all(name in shard.filter for name in names[1000:])
    assert sum(name in shard.filter for name in names[:1000]) < 20
    assert len(shard.content) == 1000


def test_index_inserts_and_deletes(spark):
    docs = spark.createDataFrame([(i, sentence(i // 2, 5)) for i in range(20)], "doc_id long, text string")
    digests = exact_dedup.text_digests(docs)
    index = exact_dedup.empty_index(spark, 20).insert(digests.where("doc_id < 10")).insert(digests.where("doc_id >= 9"))
    assert sorted((r["keep_id"], r["copies"]) for r in index.content.collect()) == [(i, 3 if i == 8 else 2) for i in range(0, 20, 2)]
    left = index.delete(digests.where("doc_id < 9")).delete(digests.where("doc_id = 0")).content.collect()
    assert sorted((r["keep_id"], r["copies"]) for r in left) == [(8, 2)] + [(i, 2) for i in range(10, 20, 2)]
