"""Small operator laws on rows built in the tests."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kinodex.functions.analyzer import osa_distance
from kinodex.operators.contracts import with_defaults
from kinodex.plans.search import suggestion_rows
from kinodex.operators.search import allowed_edits, best_hits, close_pairs, deletion_variants, fuzzy_expansions, rank_hits
from kinodex.operators.upsert import latest_per_key, merge_first_wins, upsert


def test_defaults_fill_only_absent_fields(spark):
    df = spark.createDataFrame([("a", None), ("b", 12)], "id string, age_limit int")
    filled = with_defaults(df, {"age_limit": (18, "int"), "description": (None, "string")})
    rows = {r["id"]: (r["age_limit"], r["description"]) for r in filled.collect()}
    assert rows == {"a": (None, None), "b": (12, None)}
    fresh = with_defaults(df.select("id"), {"age_limit": (18, "int")})
    assert {r["age_limit"] for r in fresh.collect()} == {18}


def test_upsert_replaces_whole_rows_and_never_deletes(spark):
    current = spark.createDataFrame([("a", "x", 1), ("b", "y", 2)], "id string, v string, n int")
    changes = spark.createDataFrame([("b", None, 3), ("c", "z", 4)], "id string, v string, n int")
    rows = {r["id"]: (r["v"], r["n"]) for r in upsert(current, changes).collect()}
    assert rows == {"a": ("x", 1), "b": (None, 3), "c": ("z", 4)}


def test_first_error_wins(spark):
    old = spark.createDataFrame([("rejects", "movies", "a", ["title"])], "ledger string, target string, id string, errors array<string>")
    new = spark.createDataFrame(
        [("rejects", "movies", "a", ["imdb_rating"]), ("rejects", "movies", "b", ["id"]), ("rejects", "movies", "b", ["id"])],
        "ledger string, target string, id string, errors array<string>",
    )
    rows = {r["id"]: r["errors"] for r in merge_first_wins(old, new, ["ledger", "target", "id"]).collect()}
    assert rows == {"a": ["title"], "b": ["id"]}


def test_latest_per_key(spark):
    df = spark.createDataFrame(
        [("a", 1, 10, "old"), ("a", 3, 11, "new"), ("a", 3, 9, "tie-lower-seq"), ("b", 2, 1, "only")],
        "id string, modified int, seq int, v string",
    )
    rows = {r["id"]: r["v"] for r in latest_per_key(df, ["id"], ["modified", "seq"]).collect()}
    assert rows == {"a": "new", "b": "only"}


def _variants(spark, words):
    df = spark.createDataFrame([(w,) for w in words], "t string")
    out = {}
    for r in df.select("t", deletion_variants("t").alias("v")).collect():
        out[r["t"]] = {(x["variant"], x["d"]) for x in r["v"]}
    return out


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet="abcd", min_size=1, max_size=6), min_size=2, max_size=6, unique=True))
def test_deletion_variants_find_every_close_pair(spark, words):
    variants = _variants(spark, words)
    for a in words:
        for b in words:
            d = osa_distance(a, b)
            if d <= 2:
                shared = {v for v, da in variants[a] if da <= d} & {v for v, db in variants[b] if db <= d}
                assert shared, (a, b, d)


def test_allowed_edits(spark):
    df = spark.createDataFrame(
        [("ab", "AUTO"), ("abc", "AUTO"), ("abcdef", "AUTO"), ("abcdef", "1"), ("abcdef", None)], "t string, f string"
    )
    got = [r["k"] for r in df.select(allowed_edits(F.col("t"), F.col("f")).alias("k")).collect()]
    assert got == [0, 1, 2, 1, 0]


def test_fuzzy_expansions_against_all_pairs(spark):
    vocab_terms = ["camp", "cmap", "camps", "clamp", "champ", "damp", "cap", "caps", "campaign", "c", "ca"]
    vocab = spark.createDataFrame([("title", t, 1) for t in vocab_terms], "field string, term string, df int")
    queries = spark.createDataFrame([("title", q, f) for q in ("camp", "ca", "campain") for f in ("AUTO", "1", "2", None)],
                                    "field string, term string, fuzziness string")
    got = {(r["term"], r["fuzziness"], r["expansion"], r["edits"]) for r in fuzzy_expansions(queries, vocab).collect()}

    def allowed(term, fuzziness):
        if fuzziness == "AUTO":
            return 0 if len(term) <= 2 else (1 if len(term) <= 5 else 2)
        return int(fuzziness) if fuzziness in ("0", "1", "2") else 0

    expected = {
        (q, f, t, osa_distance(q, t))
        for q in ("camp", "ca", "campain") for f in ("AUTO", "1", "2", None) for t in vocab_terms
        if osa_distance(q, t) <= allowed(q, f)
    }
    assert got == expected


def _edited(draw, text, most):
    """``text`` with up to ``most`` random insertions, deletions, substitutions or swaps."""
    for _ in range(draw(st.integers(0, most))):
        i = draw(st.integers(0, len(text) - 1))
        kind, c = draw(st.integers(0, 3)), draw(st.sampled_from("abё "))
        text = [text[:i] + c + text[i:], text[:i] + text[i + 1:], text[:i] + c + text[i + 1:], text[:i] + text[i:i + 2][::-1] + text[i + 2:]][kind]
    return text


@settings(max_examples=25, deadline=None)
@given(st.data())
def test_close_pairs_of_short_and_long_terms(spark, data):
    queries, terms = [], set()
    for n in range(9, 19):
        text = data.draw(st.text(alphabet="abё ", min_size=n, max_size=n))
        queries += [("f", text, k) for k in (0, 1, 2)]
        terms |= {_edited(data.draw, text, 3) for _ in range(4)}
        cut = n // 2  # swaps around the cut, alone and with one more edit
        swapped = text[:cut - 1] + text[cut] + text[cut - 1] + text[cut + 1:]
        terms |= {swapped, _edited(data.draw, swapped, 1)}
    found = close_pairs(
        spark.createDataFrame(queries, "field string, term string, k int"),
        spark.createDataFrame([("f", t) for t in terms], "field string, expansion string"),
    )
    expected = {(q, k, t, osa_distance(q, t)) for _, q, k in queries for t in terms if osa_distance(q, t) <= k}
    assert {(r["term"], r["k"], r["expansion"], r["edits"]) for r in found.collect()} == expected


def test_suggestions(spark):
    # made-up searches
    texts = [
        ("movies", "star wrs", 2, False), ("movies", "star wars", 5, True), ("movies", "star was", 9, True), ("movies", "star wr", 9, True),
        ("persons", "star wars", 1, False), ("movies", "xy", 1, False), ("movies", "xz", 3, True), ("movies", "", 4, False), (None, "abc", 1, False),
    ]
    table = spark.createDataFrame(texts, "target string, text string, requests long, found boolean")
    assert {tuple(r) for r in suggestion_rows(table).collect()} == {
        ("movies", "star wrs", 2, "star was", 1), ("persons", "star wars", 1, None, None), ("movies", "xy", 1, None, None),
        ("movies", "", 4, None, None), (None, "abc", 1, None, None),
    }


def test_hot_key_join_equals_plain_join(spark):
    from kinodex.operators.skew import hot_keys, join_splitting_hot_keys

    # one made-up key holds a third of the rows
    big_rows = [(i, "hot" if i % 3 == 0 else f"k{i % 50}") for i in range(600)] + [(1000, None), (1001, "missing")]
    big = spark.createDataFrame(big_rows, "n int, k string")
    small = spark.createDataFrame([("hot", "H")] + [(f"k{i}", f"V{i}") for i in range(50)], "sk string, v string")
    assert hot_keys(big, "k") == ["hot"]
    for how in ("inner", "left", "left_semi", "left_anti"):
        split = join_splitting_hot_keys(big, small, "k", "sk", how)
        plain = big.join(small, big["k"] == small["sk"], how)
        assert sorted(map(tuple, split.collect())) == sorted(map(tuple, plain.collect())), how


def test_checked_read_names_table_and_column(spark, tmp_path):
    import pytest

    from kinodex.sources.tables import SchemaMismatch, read_table

    # a made-up genre table that lacks the description column
    spark.createDataFrame([("g", "Drama")], "id string, name string").write.parquet(str(tmp_path / "genre.parquet"))
    with pytest.raises(SchemaMismatch, match="genre.description"):
        read_table(spark, str(tmp_path), "genre")
    # a made-up person table whose modified column holds text
    spark.createDataFrame([("p", "A", "x", "y")], "id string, full_name string, created string, modified string").write.parquet(
        str(tmp_path / "person.parquet")
    )
    with pytest.raises(SchemaMismatch, match="person.created"):
        read_table(spark, str(tmp_path), "person")


def test_tasks_drop_all_but_their_best_hits_before_the_shuffle(spark):
    hits = spark.range(1000).selectExpr("id % 3 as qkey", "cast(id as string) as id", "cast(id % 7 as double) as score")
    best = best_hits(hits, 4)
    plan = best._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan[plan.index("Exchange"):]
    keys = spark.createDataFrame([(1, 0), (2, 0), (3, 1), (4, 9)], "request_id long, qkey long")
    pages = spark.createDataFrame([(1, 2), (2, None), (3, 0), (4, 5)], "request_id long, page_size int")
    found = {(r["request_id"], r["rank"]): (r["id"], r["score"], r["total"]) for r in rank_hits(hits, keys, pages).collect()}
    of_first = sorted(((-float(i % 7), str(i)) for i in range(0, 1000, 3)))[:10]
    expected = {(2, n): (i, -s, 334) for n, (s, i) in enumerate(of_first, 1)} | {(3, 0): (None, None, 333)}
    assert found == expected | {(1, n): (i, -s, 334) for n, (s, i) in enumerate(of_first[:2], 1)}


def test_id_keys_are_short_and_give_the_id_back(spark):
    from kinodex.functions.ids import id_key, id_text

    ids = ["8c36e202-2c95-4084-a45b-0be36a991ce5", "8C36E202-2c95-4084-a45b-0be36a991ce5", "8c36e2022c954084a45b0be36a991ce5", "", "film ё", None]
    rows = spark.createDataFrame([(i,) for i in ids], "id string").withColumn("key", id_key("id")).select("id", "key", id_text("key").alias("back")).collect()
    assert all(r["back"] == r["id"] for r in rows)
    keys = {r["id"]: r["key"] for r in rows}
    assert len(set(keys.values())) == len(ids) and len(keys[ids[0]]) == 16


def test_replaced_documents_are_not_shuffled(spark):
    from kinodex.operators.upsert import untouched_rows
    from kinodex.session import staged

    stored = staged(spark.range(2000).selectExpr("if(id = 7, null, cast(id as string)) id", "repeat(uuid(), 500) text"), "stored")
    for first, stay in ((10, 10), (1990, 1990)):  # most go, most stay
        changes = staged(stored.where(f"cast(id as int) >= {first}"), "changes")
        kept = untouched_rows(stored, changes)
        assert kept.count() == stay and kept.where("id is null").count() == 1
        assert "hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()
