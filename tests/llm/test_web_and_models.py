"""URL rules, quotations, WARC records, toxicity and nearest neighbours."""

import gzip
import itertools
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from kinodex.llm import neighbours, quotations, toxicity, url_filter, warc
from tests.llm.rows import sentence


def test_url_rules_and_mined_verdicts(spark):
    urls = {
        1: ("http://a.EXAMPLE.net/en/1?x=http://b", "a.example.net", "/en/1", "example.net/en/", "allow"),
        2: ("https://example.net/de/", "example.net", "/de/", "net/", "block"),
        3: ("https://myexample.com/de/x", "myexample.com", "/de/x", None, "block"),
        4: ("ftp://x.example.com/de/x#/fr/", "x.example.com", "/de/x", "example.com/de/", "block"),
        5: ("http://b.org/fr/", "b.org", "/fr/", "org/fr/", "allow"),
        6: ("http://b.org?/fr/", "b.org", "", None, "allow"),
        7: (None, "", "", None, "allow"),
        8: ("no scheme", "", "", None, "allow"),
        9: ("", "", "", None, "allow"),
    }
    rows = [(i, u[0], "x") for i, u in urls.items()] + [(4, urls[4][0], "x")] * 2
    found = url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string, tokens string")).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == urls[r["page_id"]][1:]


def test_urls_learn_from_given_labels(spark):
    known = [(f"http://h{i}.com/{'win' if i % 3 else 'news'}/{'now' if i % 2 else 'old'}", "block" if i % 3 and i % 2 else "allow") for i in range(60)]
    pages = spark.createDataFrame([(1, "http://new.com/win/now"), (2, "http://new.com/win/old"), (3, "http://new.com/news/now")], "page_id long, url string")
    found = url_filter.judge_urls(pages, rules=(), labelled=spark.createDataFrame(known, "url string, verdict string")).collect()
    assert {r["page_id"]: r["verdict"] for r in found} == {1: "block", 2: "allow", 3: "allow"}
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def plain_verdicts(known, urls, support, confidence):
    """Every combination of tokens of every labelled URL as a rule, and the surest that fits each URL."""
    holds = Counter(c for tokens, _ in known for c in combinations_of(tokens))
    right = Counter((c, verdict) for tokens, verdict in known for c in combinations_of(tokens))
    rules = [(n / holds[c], n / len(known), len(c), list(c), v) for (c, v), n in right.items() if n >= support * len(known) and n / holds[c] >= confidence]
    return {u: max((r for r in rules if set(r[3]) <= set(u)), default=[None])[-1] for u in urls}


def combinations_of(tokens):
    return [c for n in range(1, len(tokens) + 1) for c in itertools.combinations(sorted(tokens), n)]


def test_mined_verdicts_equal_all_combinations(spark):
    rng = np.random.default_rng(4)
    known = []
    for _ in range(200):
        tokens = {f"t{x}" for x in rng.integers(0, 6, 3)} | ({"a", "b", "c"} if rng.random() < 0.4 else {"z"})
        known.append((sorted(tokens), "block" if "a" in tokens or {"t1", "t2"} <= tokens or rng.random() < 0.05 else "allow"))
    urls = sorted({tuple(sorted(rng.choice(["a", "b", "c", "t0", "t1", "t2", "t3", "z", "x"], n, replace=False).tolist())) for n in (1, 2, 3, 4, 5) for _ in range(12)})
    rules = url_filter.mine_rules(spark.createDataFrame(known, "tokens array<string>, verdict string"), 0.05, 0.8)
    found = url_filter.mined_verdicts(spark.createDataFrame([(list(u),) for u in urls], "tokens array<string>"), rules)
    got = dict.fromkeys(urls) | {tuple(r["tokens"]): r["mined"] for r in found.collect()}
    assert got == plain_verdicts(known, urls, 0.05, 0.8) and set(got.values()) == {None, "allow", "block"}


def test_long_shared_paths_are_mined_at_once(spark):
    path = "/".join(f"part{'x' * i}" for i in range(40))
    known = [(f"http://h{i}.com/{path}/{'win' if i % 2 else 'news'}", "block" if i % 2 else "allow") for i in range(100)]
    pages = spark.createDataFrame([(1, f"http://new.com/{path}/win"), (2, f"http://new.com/{path}/news"), (3, "http://new.com/win")], "page_id long, url string")
    found = url_filter.judge_urls(pages, rules=(), labelled=spark.createDataFrame(known, "url string, verdict string")).collect()
    assert {r["page_id"]: r["verdict"] for r in found} == {1: "block", 2: "allow", 3: "block"}


def test_quotations_link_messages(spark):
    # made-up turns
    rows = [
        (1, 0, "user", "How far is it?"),
        (1, 1, "assistant", "> how  far is it?\nTwo miles."),
        (1, 2, "user", "On Monday, B wrote:\n>> How far is it?\n> Two miles.\n\nThanks"),
        (1, 3, "user", "> Two\n>miles.\nBy road?"),
        (1, 4, "user", "> never said\nWhat?"),
        (2, 0, "user", None),
        (2, 1, "user", "> How far is it?"),
        (1, 4, "user", "> never said\nWhat?"),
        (None, None, None, "> x"),
    ]
    found = quotations.unquoted_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    got = sorted(((r["conv_id"], r["turn"], r["text"], r["reply_to"], r["root"], r["depth"]) for r in found), key=str)
    expected = [
        (1, 0, "How far is it?", None, 0, 0),
        (1, 1, "Two miles.", 0, 0, 1),
        (1, 2, "Thanks", 1, 0, 2),
        (1, 3, "By road?", 1, 0, 2),
        (1, 4, "What?", None, 4, 0),
        (1, 4, "What?", None, 4, 0),
        (2, 0, "", None, 0, 0),
        (2, 1, "", None, 1, 0),
        (None, None, "", None, None, None),
    ]
    assert got == sorted(expected, key=str)


def test_nested_replies_with_announced_quotations(spark):
    # made-up turns
    rows = [
        (1, 0, "user", "Lunch?"),
        (1, 1, "user", "On Mon, A wrote:\n> Lunch?\nWhere?"),
        (1, 2, "user", "On Tue, B wrote:\n> On Mon, A wrote:\n> > Lunch?\n> Where?\nAt the port."),
        (1, 3, "user", "On Wed, A wrote:\n> On Tue, B wrote:\n> > On Mon, A wrote:\n> > > Lunch?\n> > Where?\n> At the port.\nFine."),
    ]
    found = quotations.unquoted_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    got = sorted((r["turn"], r["text"], r["reply_to"], r["depth"]) for r in found if r["turn"])
    assert got == [(1, "Where?", 0, 1), (2, "At the port.", 1, 2), (3, "Fine.", 2, 3)]


def test_long_lines_and_wrapped_announcements(spark):
    # made-up turns
    rows = [
        (1, 0, "user", "Lunch?"),
        (1, 1, "user", "On Mon, 1 Jan, A\n<a@b.example> wrote:\n> Lunch?\n\nWhere?"),
        (1, 2, "user", "On Tue, B <b@b.example>\r\nwrote:\n> On Mon, 1 Jan, A\n> <a@b.example> wrote:\n> > Lunch?\n>\n> Where?\n\n  At the port.\n"),
        (1, 3, "user", ">" * 100_000 + " deep\n> At the port.\n" + " >" * 100_000 + "\nFine."),
    ]
    schema = "conv_id long, turn long, role string, text string"
    found = quotations.unquoted_conversations(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r["turn"], r["text"], r["reply_to"]) for r in found if r["turn"]) == [(1, "Where?", 0), (2, "At the port.", 1), (3, "Fine.", 2)]
    assert quotations.unquoted_conversations(spark.createDataFrame([], schema)).count() == 0


def test_replies_to_repeated_texts_find_the_latest(spark):
    # made-up turns
    texts = ["Tea?", "> Tea?\nYes.", "> Yes.\nMilk?", "> Milk?\nYes.", "> Yes.\nHere.", "> Here.\nYes."]
    found = quotations.unquoted_conversations(spark.createDataFrame([(1, i, "user", t) for i, t in enumerate(texts)], "conv_id long, turn long, role string, text string"))
    assert sorted((r["turn"], r["root"], r["depth"]) for r in found.collect()) == [(i, 0, i) for i in range(6)]


def test_quoted_parts_link_messages(spark):
    # made-up turns
    rows = [
        (0, "Yes. The boat leaves at noon. Bring a coat.\n\nTickets:\n1. adults\n2. children", None),
        (1, "Yes. Who brings the\nbread?", None),
        (2, "> The boat leaves\n> at noon.\nFrom where?", 0),
        (3, "> 2. children\nTwo of them.", 0),
        (4, "> Yes. The boat leaves at noon.\nGood.", 0),
        (5, "> Who brings the bread?\nI do.\n> Bring a coat.\nOf course.", 1),
        (6, "On Mon, A wrote:\n> From where?\nOn Tue, B wrote:\n> Two of them.\nPier 4, and fine.", 3),
        (7, "> Of course.\nGreat.", 5),
        (8, "> 1. never said\nWhat?", None),
    ]
    found = quotations.linked_replies(spark.createDataFrame([(1, i, "user", t) for i, t, _ in rows], "conv_id long, turn long, role string, text string"))
    assert sorted((r["turn"], r["reply_to"]) for r in found.collect()) == [(i, source) for i, _, source in rows]


def test_long_reply_chains_keep_their_order(spark):
    rows = [(7, i, "user", (f"> line {i - 1}\n" if i else "") + f"line {i}") for i in range(40)]
    found = quotations.unquoted_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert sorted((r["turn"], r["root"], r["depth"]) for r in found.collect()) == [(i, 0, i) for i in range(40)]


def test_warc_records_come_back(spark):
    page = "<html><head><title>A &amp; B</title><style>p{}</style></head><body><p>One<b>two</b></p><script>no</script><p>x &lt; y</body>"
    rows = [("<urn:uuid:1>", "http://a/", "2024-01-01T00:00:00Z", "HTTP/1.1 200 OK\r\nX-A: b", page.encode()), (None, None, None, None, None), ("<urn:uuid:2>", "http://b/", None, "", b"\xff<p")]
    found = warc.derived_records(spark.createDataFrame(rows, "record_id string, target_uri string, date string, http_headers string, body binary")).collect()
    assert len(found) == 2 * len(rows)
    for r in found:
        ((fields, block),) = warc.read_records(bytes(r["record"]))
        assert block.decode() == r["block"] and fields["WARC-Record-ID"] == r["record_id"]
        assert fields.get("WARC-Refers-To") == r["refers_to"] and fields["WARC-Block-Digest"] == warc.digest(block)
    assert warc.derived_records(spark.createDataFrame([], "record_id string, target_uri string, date string, http_headers string, body binary")).count() == 0
    first = {r["warc_type"]: r["block"] for r in found if r["refers_to"] == "<urn:uuid:1>"}
    assert first["conversion"] == "A & B\nOnetwo\nx < y"
    assert "source-header: X-A: b\r\n" in first["metadata"] and f"source-payload-digest: {warc.digest(page.encode())}" in first["metadata"]


def chunked(body: bytes) -> bytes:
    return b"".join(b"%x;note\r\n%b\r\n" % (len(body[i : i + 7]), body[i : i + 7]) for i in range(0, len(body), 7)) + b"0\r\n\r\n"


@pytest.mark.parametrize(
    "headers, pack",
    [
        ("Content-Encoding: gzip", gzip.compress),
        ("content-encoding: deflate\r\nTransfer-Encoding: chunked", lambda b: chunked(zlib.compress(b))),
        ("Content-Encoding: deflate", lambda b: zlib.compress(b, wbits=-15)),
        ("Content-Encoding: gzip\r\nTransfer-Encoding: chunked", lambda b: b),  # stored unpacked
        ("Content-Encoding: deflate, gzip", lambda b: gzip.compress(zlib.compress(b))),
    ],
)
def test_packed_bodies_are_read(headers, pack):
    body = pack("<title>é</title><p>Été".encode())
    metadata, conversion = warc.derive("<urn:uuid:1>", None, None, f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n{headers}", body)
    assert conversion[7] == "é\nÉté" and "title: é\r\n" in metadata[7] and f"digest: {warc.digest(body)}" in metadata[7]


def test_bodies_without_text_get_metadata_only():
    for headers in ("Content-Type: image/jpeg", "Content-Type: text/html\r\nContent-Encoding: br"):
        (metadata,) = warc.derive("<urn:uuid:1>", None, None, f"HTTP/1.1 200 OK\r\n{headers}", b"\xff\xd8<p>x", "sha1:KEPT")
        assert metadata[2] == "metadata" and "source-payload-digest: sha1:KEPT" in metadata[7]
    plain = warc.derive(None, None, None, "HTTP/1.1 200 OK\r\nContent-Type: text/plain", b"a < b\n\n<p>")
    assert plain[1][7] == "a < b\n\n<p>"


@pytest.mark.parametrize("tag", ["<script ", "<p ", "<title ", "<!-- ", "<meta ", "<x ", "<title>", "</div "])
def test_unclosed_tags_are_read_once(tag):
    start = time.process_time()
    warc.derive("<urn:uuid:1>", None, None, None, (tag * (5_000_000 // len(tag))).encode())
    assert time.process_time() - start < 20


@pytest.mark.parametrize(
    "charset, header, tag, text",
    [
        ("cp1251", "Content-Type: text/html; charset=windows-1251", "<meta charset=utf-8>", "Привет"),
        ("cp932", 'content-type: text/html;charset="Shift_JIS"', "", "日本語①"),
        ("cp1252", "Content-Type: text/html; charset=ISO-8859-1", "", "café – 5 €"),
        ("koi8-r", "Content-Type: text/html", '<!-- <meta charset="utf-8"> --><meta http-equiv="Content-Type" content="text/html; charset=koi8-r">', "Привет"),
        ("gb18030", "Content-Type: text/html; charset=none", "<META CHARSET='gb2312'/>", "镕基"),
        ("utf-8", "Content-Type: text/html; charset=hex", "<meta charset=utf-16>", "Привет"),
        ("utf-16", "Content-Type: text/html", "", "Привет"),
        ("utf-8", "X-Note: charset=koi8-r", "", "Привет"),
    ],
)
def test_pages_are_read_in_their_charset(charset, header, tag, text):
    page = f"<html><head>{tag}<title>{text}</title></head><body>{text}</body></html>".encode(charset)
    metadata, conversion = warc.derive("<urn:uuid:1>", "http://a/", None, f"HTTP/1.1 200 OK\r\n{header}\r\nX-A: b", page)
    assert f"title: {text}\r\n" in metadata[7] and conversion[7] == f"{text}\n{text}"


def test_pairs_of_terms_decide_toxicity():
    rng = np.random.default_rng(5)
    texts, toxic = [], []
    for _ in range(1500):
        held = {w for w in ("fool", "group") if rng.random() < 0.5} | {f"w{x}" for x in rng.integers(0, 300, 20)}
        texts.append(np.array(sorted({b for w in held for b in toxicity.term_buckets(w)})))
        toxic.append({"fool", "group"} <= held)
    model = toxicity.fit(texts, np.array(toxic))
    place = {int(b): i for i, b in enumerate(model.buckets)}
    score = lambda *words: model.score([place[b] for w in words for b in toxicity.term_buckets(w) if b in place])
    assert score("fool", "group") > 0.7 and max(score("fool"), score("group"), score()) < 0.3


def test_every_telling_term_counts():
    # 700 telling terms, each in 4 of the toxic texts and in no other
    texts = [np.array([i % 700 + 1]) for i in range(2800)] + [np.array([0])] * 11_200 + [np.array([], int)] * 100
    model = toxicity.fit(texts, np.arange(14_100) < 2800)
    place = {int(b): i for i, b in enumerate(model.buckets)}
    rare = [b for b in range(1, 701) if b not in place or model.score([place[b]]) < 0.7]
    assert not rare and model.score([place[0]]) < 0.3


def test_toxicity_on_odd_rows(spark):
    # made-up texts
    rows = [(i, sentence(i, 30) + (" awfulword" if i % 3 == 0 else "")) for i in range(300)] + [(900, None), (901, ""), (902, "awfulword " * 5000), (902, "awfulword")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0) if i % 7 else None) for i in range(300)], "doc_id long, toxic int")
    found = [(r["doc_id"], r["score"]) for r in toxicity.with_toxicity(docs, labels).collect()]
    assert len(found) == len(rows) and all((s >= 0.7) == (i == 902 or i < 300 and i % 3 == 0) for i, s in found)
    blank = toxicity.with_toxicity(docs, labels.limit(0)).agg(F.max("score")).first()[0]
    assert blank < 0.01 and toxicity.with_toxicity(docs.limit(0), labels).count() == 0


def test_hilbert_curve_visits_neighbouring_cells():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    keys = neighbours.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("clustered", [True, False])
def test_neighbours_reach_the_recall(spark, clustered):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1500, 16)) + (rng.normal(size=(30, 16)) * 4)[rng.integers(0, 30, 1500)] * clustered
    vectors[100:130] = vectors[100]  # ties
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [float("inf")] * 16), (2004, [None] * 16), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=10, tile_rows=64).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        assert abs(r["score"] - vectors[r["query_id"]] @ vectors[r["vec_id"]]) < 1e-9
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    hits = 0
    for q, ids in got.items():
        scores = (vectors[q] * vectors).sum(axis=1)
        scores[q] = -np.inf
        best = np.lexsort((np.arange(1500), -scores))[:10]
        hits += len(set(best) & set(ids))
        assert len(ids) == 10
    assert len(got) == 75 and hits >= 0.9 * 750
    assert neighbours.nearest_neighbours(table.where("vec_id >= 2000"), F.lit(True)).count() == 0
