"""Search jobs against a plain-Python recomputation over the loaded documents."""

import math
from collections import Counter, defaultdict

import pytest
import regex

from kinodex.functions.analyzer import analyze_token
from kinodex.functions.text import ENGLISH_STOP_WORDS, TOKEN_PATTERN
from kinodex.operators.index import MOVIE_FIELDS, NESTED
from kinodex.plans import indexing, search, targets

STOP = set(ENGLISH_STOP_WORDS)
TOKEN = regex.compile(TOKEN_PATTERN)


def analyze(text):
    out = []
    for tok in TOKEN.findall(text or ""):
        tok = tok.lower()
        if tok in STOP:
            continue
        term = analyze_token(tok)
        if term is not None:
            out.append(term)
    return out


@pytest.fixture(scope="module")
def world(spark, sf0001):
    movies = [r.asDict(recursive=True) for r in targets.loaded_targets(spark, sf0001)["movies"].collect()]
    values = defaultdict(list)  # field -> list of (id, elem, terms)
    for doc in movies:
        for f in MOVIE_FIELDS:
            if f.kind == "scalar":
                values[f.name].append((doc["id"], None, analyze(doc[f.column])))
            elif f.kind == "list":
                values[f.name].append((doc["id"], None, [t for v in doc[f.column] for t in analyze(v)]))
            else:
                for i, el in enumerate(doc[f.column]):
                    values[f.name].append((doc["id"], i, analyze(el[f.member[0]])))
    values = {k: [v for v in vs if v[2]] for k, vs in values.items()}
    stats, df = {}, {}
    for field, vs in values.items():
        stats[field] = (len(vs), sum(len(v[2]) for v in vs) / len(vs))
        df[field] = Counter(t for v in vs for t in set(v[2]))
    requests = {r["request_id"]: r.asDict() for r in search.SearchContext(spark, sf0001).valid_requests.collect()}
    qterms = defaultdict(list)
    for r in indexing.query_terms(spark, sf0001).collect():
        qterms[r["request_id"]].append((r["position"], r["term"]))
    qterms = {k: [t for _, t in sorted(v)] for k, v in qterms.items()}
    return dict(values=values, stats=stats, df=df, requests=requests, qterms=qterms)


def bm25(tf, dl, avgdl, dfv, n):
    idf = math.log(1 + (n - dfv + 0.5) / (dfv + 0.5))
    return idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl))


def expected_hits(world, kind, target, operator, field_of, nested):
    out = set()
    for rid, req in world["requests"].items():
        if req["kind"] != kind or req["target"] != target or (operator and req["operator"] != operator):
            continue
        field = field_of(req)
        terms = world["qterms"].get(rid, [])
        if not terms or field not in world["values"]:
            scored = {}
        else:
            n, avgdl = world["stats"][field]
            qtf = Counter(terms)
            per_doc = defaultdict(list)
            for doc_id, elem, vterms in world["values"][field]:
                tf = Counter(vterms)
                hit = [t for t in qtf if t in tf]
                if not hit or (req["operator"] == "and" and len(hit) < len(qtf)):
                    continue
                s = sum(qtf[t] * bm25(tf[t], len(vterms), avgdl, world["df"][field][t], n) for t in hit)
                per_doc[doc_id].append(s)
            scored = {d: (sum(v) / len(v) if nested else sum(v)) for d, v in per_doc.items()}
        size = 10 if req["page_size"] is None else req["page_size"]
        ranked = sorted(scored.items(), key=lambda kv: (-kv[1], kv[0]))
        if size == 0:
            out.add((rid, 0, None, None, len(scored)))
        for i, (d, s) in enumerate(ranked[:size]):
            out.add((rid, i + 1, d, round(s, 6), len(scored)))
    return out


def got_hits(df):
    return {(r["request_id"], r["rank"], r["id"], None if r["score"] is None else round(r["score"], 6), r["total"]) for r in df.collect()}


def movie_field(req):
    f = req["fields"][0] if req["fields"] else None
    return f if f in ("title", "description") else None


def test_match_bm25(spark, sf0001, world):
    assert got_hits(search.match_bm25(spark, sf0001)) == expected_hits(world, "match", "movies", "or", movie_field, False)


def test_bool_must(spark, sf0001, world):
    assert got_hits(search.bool_must(spark, sf0001)) == expected_hits(world, "match", "movies", "and", movie_field, False)


def test_nested_match(spark, sf0001, world):
    def field(req):
        return f"{req['path']}.full_name" if req["path"] in ("actors", "writers", "directors") else None

    assert got_hits(search.nested_match(spark, sf0001)) == expected_hits(world, "nested", "movies", None, field, True)


def _osa(a, b):
    from kinodex.functions.analyzer import osa_distance

    return osa_distance(a, b)


def test_multi_match_fuzzy(spark, sf0001, world):
    expected = set()
    vocab = {f: set(c) for f, c in world["df"].items()}
    for rid, req in world["requests"].items():
        if req["kind"] != "multi_match" or req["target"] != "movies":
            continue
        terms = world["qterms"].get(rid, [])
        fuzz = req["fuzziness"]
        fields = sorted({f for f in req["fields"] if "." not in f})
        per_doc = defaultdict(dict)
        for field in fields:
            if field not in world["values"] or not terms:
                continue
            n, avgdl = world["stats"][field]
            field_scores = defaultdict(float)
            for term, qtf in Counter(terms).items():
                k = (0 if len(term) <= 2 else 1 if len(term) <= 5 else 2) if fuzz == "AUTO" else (int(fuzz) if fuzz in ("0", "1", "2") else 0)
                cands = []
                for v in vocab[field]:
                    d = _osa(term, v)
                    if d <= k:
                        cands.append((1 - d / min(len(term), len(v)), v))
                cands = sorted(cands, key=lambda x: (-x[0], x[1]))[:50]
                if not cands:
                    continue
                df_max = max(world["df"][field][v] for _, v in cands)
                weights = dict((v, w) for w, v in cands)
                for doc_id, _, vterms in world["values"][field]:
                    tf = Counter(vterms)
                    s = sum(weights[v] * bm25(tf[v], len(vterms), avgdl, df_max, n) for v in weights if v in tf)
                    if any(v in tf for v in weights):
                        field_scores[doc_id] += qtf * s
            for doc_id, s in field_scores.items():
                per_doc[doc_id][field] = s
        scored = {d: max(v.values()) for d, v in per_doc.items()}
        size = 10 if req["page_size"] is None else req["page_size"]
        ranked = sorted(scored.items(), key=lambda kv: (-kv[1], kv[0]))
        if size == 0:
            expected.add((rid, 0, None, None, len(scored)))
        for i, (d, sc) in enumerate(ranked[:size]):
            expected.add((rid, i + 1, d, round(sc, 6), len(scored)))
    assert got_hits(search.multi_match_fuzzy(spark, sf0001)) == expected


def test_search_all(spark, sf0001, world):
    fields = ("title", "description", "actors_names", "writers_names", "directors_names")
    movies = targets.loaded_targets(spark, sf0001)["movies"].select("id", "title").collect()
    by_id = {r["id"] for r in movies}
    by_title = defaultdict(list)
    for r in movies:
        by_title[r["title"]].append(r["id"])
    per_field_tf = {f: {(d, e): (Counter(v), len(v)) for d, e, v in world["values"].get(f, [])} for f in fields}
    expected = set()
    for rid, req in world["requests"].items():
        if req["kind"] != "query_string" or req["target"] != "movies":
            continue
        scores = defaultdict(float)
        for term in world["qterms"].get(rid, []):
            best = {}
            for f in fields:
                if f not in world["stats"] or term not in world["df"][f]:
                    continue
                n, avgdl = world["stats"][f]
                for (doc_id, _), (tf, dl) in per_field_tf[f].items():
                    if term in tf:
                        c = bm25(tf[term], dl, avgdl, world["df"][f][term], n)
                        best[doc_id] = max(best.get(doc_id, 0.0), c)
            for doc_id, c in best.items():
                scores[doc_id] += c
        for word in (req["query"] or "").split():
            hits = ([word] if word in by_id else []) + by_title.get(word, [])
            for doc_id in hits:
                scores[doc_id] += 1.0
        size = 10 if req["page_size"] is None else req["page_size"]
        ranked = sorted(scores.items(), key=lambda kv: (-kv[1], kv[0]))
        if size == 0:
            expected.add((rid, 0, None, None, len(scores)))
        for i, (d, sc) in enumerate(ranked[:size]):
            expected.add((rid, i + 1, d, round(sc, 6), len(scores)))
    assert got_hits(search.search_all(spark, sf0001)) == expected


def test_tokens_match_python(spark, sf0001):
    movies = [r.asDict(recursive=True) for r in targets.loaded_targets(spark, sf0001)["movies"].collect()]
    expected = set()
    for doc in movies:
        for f in MOVIE_FIELDS:
            if f.kind == "scalar":
                items = [(None, doc[f.column])]
            elif f.kind == "list":
                items = list(enumerate(doc[f.column]))
            else:
                items = [(i, el[f.member[0]]) for i, el in enumerate(doc[f.column])]
            for entry, text in items:
                for pos, tok in enumerate(TOKEN.findall(text or "")):
                    if tok.lower() not in STOP:
                        expected.add((doc["id"], f.name, entry, pos, tok.lower()))
    got = {tuple(r) for r in indexing.tokens(spark, sf0001).collect()}
    assert got == expected


def test_nested_field_kinds_are_declared():
    assert {f.name for f in MOVIE_FIELDS if f.kind == NESTED} == {
        "genres.name", "actors.full_name", "writers.full_name", "directors.full_name"
    }


def test_person_nested_search(spark, sf0001, world):
    persons = [r.asDict(recursive=True) for r in targets.loaded_targets(spark, sf0001)["persons"].collect()]
    values = defaultdict(list)
    for doc in persons:
        for role in ("actor", "writer", "director"):
            for i, film in enumerate(doc["films"][role]):
                terms = analyze(film["title"])
                if terms:
                    values[f"films.{role}.title"].append((doc["id"], i, terms))
    stats = {f: (len(v), sum(len(x[2]) for x in v) / len(v)) for f, v in values.items()}
    dfs = {f: Counter(t for x in v for t in set(x[2])) for f, v in values.items()}
    person_world = dict(world, values=values, stats=stats, df=dfs)

    def field(req):
        return f"{req['path']}.title" if req["path"] in ("films.actor", "films.writer", "films.director") else None

    expected = expected_hits(person_world, "nested", "persons", None, field, True)
    assert got_hits(search.person_nested_search(spark, sf0001)) == expected
