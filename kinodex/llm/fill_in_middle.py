"""Fill-in-the-middle training texts, made and undone by rotating blocks in place.

A text is cut at two line ends into prefix, middle and suffix, and a sentinel is put
before each part. The model is to write the middle last, so the middle changes places
with the suffix: the blocks between are rotated in a byte array by three reversals,
without a copy of the text for each part. The same rotations with swapped lengths
give the text back.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinodex.session import ship_package

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"
FIELDS = ("n", "form", "prefix_chars", "middle_chars", "output")


def rotate(text: bytearray, start: int, cut: int, end: int) -> None:
    """Exchange the neighbouring blocks from ``start`` to ``cut`` and from there to ``end``: reverse each, then both."""
    for a, b in ((start, cut), (cut, end), (start, end)):
        text[a:b] = text[a:b][::-1]


def lines(text: bytes) -> int:
    """Number of lines; what follows the last line end counts unless it is empty."""
    return text.count(b"\n") + (text[-1:] not in (b"", b"\n"))


def line_end(text: bytes, n: int) -> int:
    """Where the first ``n`` lines end."""
    at = 0
    for _ in range(n):
        at = text.find(b"\n", at) + 1 or len(text)
    return at


def characters(text: bytes, start: int, end: int) -> int:
    return len(text[start:end].decode())


def transform(text: bytes, first: int, second: int, form: str) -> bytearray:
    """``text`` with its middle, between two places, moved to the end in the given form."""
    out = bytearray(text)
    out[second:second] = SUFFIX
    out[first:first] = MIDDLE
    out[0:0] = PREFIX
    middle, suffix = first + len(PREFIX), second + len(PREFIX + MIDDLE)
    rotate(out, middle, suffix, len(out))
    if form == SPM:  # the suffix now stands where the middle did
        rotate(out, 0, middle, middle + len(out) - suffix)
    return out


def restore(output: bytes, form: str) -> bytearray:
    """The text that ``transform`` got, from its output and form alone."""
    out = bytearray(output)
    if form == PLAIN:
        return out
    middle = out.rindex(MIDDLE)
    if form == SPM:
        rotate(out, 0, out.index(PREFIX), middle)
    suffix = out.index(SUFFIX)
    rotate(out, suffix, middle, len(out))
    for sentinel in (SUFFIX, MIDDLE, PREFIX):
        at = out.index(sentinel)
        del out[at : at + len(sentinel)]
    return out


def rearranged(text: bytes, draws: tuple[int, int, int, int], percent: int, spm_percent: int) -> tuple:
    """``FIELDS`` of one text. The first two draws choose the cuts, the others the form."""
    n = lines(text)
    if not text or any(s in text for s in (PREFIX, SUFFIX, MIDDLE)) or draws[2] % 100 >= percent:
        return n, PLAIN, None, None, text
    first, second = sorted(line_end(text, d % (n + 1)) for d in draws[:2])
    form = SPM if draws[3] % 100 < spm_percent else PSM
    return n, form, characters(text, 0, first), characters(text, first, second), bytes(transform(text, first, second, form))


def draws(doc_id: Column, seed: int) -> Column:
    """Four unsigned 32-bit numbers that depend on the seed and the document's id alone; a null id counts as empty text."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)])


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, spm_percent: int = 50) -> DataFrame:
    """``docs`` with ``n`` lines, ``form``, ``prefix_chars``, ``middle_chars`` and the ``output`` text.

    ``percent`` of the texts are rearranged, ``spm_percent`` of these with the suffix
    first. Empty and null texts and those that hold a sentinel stay ``plain``: their
    output is the text, and no characters are counted. Lengths count code points.
    Columns of ``docs`` with these names are replaced; rows with the same id and text give the same output.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("n long, form string, prefix_chars long, middle_chars long, output string")
    def rearrange(texts: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        rows = [rearranged((text or "").encode(), d, percent, spm_percent) for text, d in zip(texts, numbers)]
        found = pd.DataFrame(rows, columns=FIELDS).astype({"n": "int64", "prefix_chars": "Int64", "middle_chars": "Int64"})
        return found.assign(output=found.output.map(bytes.decode))

    made = rearrange("text", draws(F.col("doc_id"), seed))
    return docs.select(*[c for c in docs.columns if c not in FIELDS], made.alias(FIELDS[0])).select(
        *[c for c in docs.columns if c not in FIELDS], f"{FIELDS[0]}.*"
    )


def restored(output: Column, form: Column) -> Column:
    """The original texts, from outputs and their forms."""

    @F.pandas_udf("string")
    def undo(outputs: pd.Series, forms: pd.Series) -> pd.Series:
        return pd.Series([restore(o.encode(), f).decode() for o, f in zip(outputs, forms)], dtype=object)

    return undo(output, form)


def rearranged_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents rearranged; digests of the outputs and of the texts restored from them."""
    made = fill_in_middle(spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text"))
    digest = lambda text: F.sha2(F.encode(text, "UTF-8"), 256)
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"),
        digest(restored(F.col("output"), F.col("form"))).alias("restored_sha256"),
    )
