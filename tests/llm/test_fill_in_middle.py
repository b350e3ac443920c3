"""Rearranged texts against plain string slicing, and exact round trips."""

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from kinodex.llm import fill_in_middle as fim
from tests.llm.rows import DOCS, odd_documents


def expected(doc_id, text: str, percent: int = 100, spm: int = 50) -> tuple:
    """The same by slices of the list of lines."""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < spm:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@settings(max_examples=1000, deadline=None)
@given(st.text(alphabet="a<é😂PSM>\n\r", max_size=20), st.data())
def test_rotations_give_the_text_back(text, data):
    raw = text.encode()
    if re.search("<[PSM]>", text):
        return
    n = fim.lines(raw)
    first, second = sorted(fim.line_end(raw, data.draw(st.integers(0, n))) for _ in range(2))
    for form in ("psm", "spm"):
        out = fim.transform(raw, first, second, form)
        assert out.endswith(b"<M>" + raw[first:second]) and len(out) == len(raw) + 9
        assert fim.restore(out, form) == raw


def test_rows_equal_slices(spark):
    made = [(100 + i, "one\ntwo é\n\nthree 😂\r\nlast" * (i % 4 + 1) + "\n" * (i % 2), "en", "s", 1) for i in range(40)]
    made += [(200, "with <S> inside\n", "en", "s", 1), (None, "a\nb\n", "en", "s", 1)]
    docs = odd_documents(spark).selectExpr("*", "'x' as form", "1 as output").unionByName(
        spark.createDataFrame(made, DOCS), allowMissingColumns=True
    )
    for percent, spm in ((100, 50), (40, 10)):
        rows = fim.fill_in_middle(docs, percent=percent, spm_percent=spm)
        rows = rows.select("*", fim.restored(rows["output"], rows["form"]).alias("again")).collect()
        assert len(rows) == docs.count()
        for r in rows:
            assert tuple(r[f] for f in fim.FIELDS) == expected(r["doc_id"], r["text"] or "", percent, spm)
            assert r["again"] == (r["text"] or "")
    assert {r["form"] for r in rows} == {"plain", "psm", "spm"}
    assert fim.fill_in_middle(docs.limit(0)).count() == 0
