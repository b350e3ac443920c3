"""Best-fit packing of tokenised documents into training sequences.

Documents are range-sorted by length. Packing then goes by supersteps, one per
length from the longest down: all documents of that length take the smallest
gaps that hold them, the n-th document the n-th place, and the gaps shrink. Gaps
are kept as runs of equal size, so a superstep sweeps over a few runs and not
over sequences; their number depends on the sequence length, not on the data.
Every task then finds its documents' places by a successor search for their rank.
"""

from __future__ import annotations

import os
import string
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinodex.llm.ranking import with_position
from kinodex.session import ship_package, staged

SEQUENCE = 4096
END_ID = 1
LONG = 64  # words from this length on aren't kept
PUNCTUATION = string.punctuation.replace("'", "")  # apostrophes can belong to a token with the letters after them


class WordTokens:
    """Token ids of texts (little-endian bytes), with a cache of words.

    The tokenizer never joins text across a space, so a text's ids are those of its
    words in a row. It also parts letters from punctuation, apostrophes aside, and
    ignores case, so a new word is looked up without its outer punctuation and, in
    ASCII, without capitals. Other words are kept as written: the tokenizer composes
    letters and marks before it lower-cases them, and some exist composed in lower case
    only. A full cache becomes the older half, from which words still in use come back.
    """

    LIMIT = 150_000

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # each task has one core
        self.tokenizer = Tokenizer.from_file(path)
        self.words: dict[str, bytes] = {"": b""}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(found.ids, "<u4").tobytes() for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def parts(self, word: str) -> tuple[str, str, str]:
        core = word.strip(PUNCTUATION)
        if len(word) >= LONG or not (core[:1].isalpha() and core[-1:].lower().isalpha()):
            return "", word, ""
        at = word.index(core)
        return word[:at], core.lower() if core.isascii() else core, word[at + len(core) :]

    def learn(self, words: set[str]) -> None:
        """Add words to the cache; those that are new altogether are tokenised together."""
        known = self.words
        parted = {}
        for word in words:
            if (ids := self.older.get(word)) is not None:
                known[word] = ids
            else:
                parted[word] = self.parts(word)
        new = []
        for part in {part for parts in parted.values() for part in parts}.difference(known):
            if (ids := self.older.get(part)) is not None:
                known[part] = ids
            else:
                new.append(part)
        known.update(zip(new, self.encode(new)))
        for word, parts in parted.items():
            known[word] = b"".join([known[part] for part in parts])

    def text_ids(self, text: str) -> bytes:
        if "<|" in text:  # special tokens
            return self.encode([text])[0]
        if len(self.words) > self.LIMIT:
            self.older, self.words = self.words, {"": b""}
        words = text.replace("\n", " ").split(" ")
        if new := set(words).difference(self.words):
            self.learn(new)
        ids = b"".join(map(self.words.__getitem__, words))
        for word in new:
            if len(word) >= LONG:
                del self.words[word]
        return ids


_TOKENS: dict[str, WordTokens] = {}


def word_tokens(path: str) -> WordTokens:
    """One tokenizer per Python process."""
    if path not in _TOKENS:
        _TOKENS[path] = WordTokens(path)
    return _TOKENS[path]


def token_pieces(docs: DataFrame, tokenizer: str | None = None, sequence: int = SEQUENCE) -> DataFrame:
    """``(doc_id, piece, start, length, ids)``: each document's token ids, then the end id.

    ``ids`` are little-endian unsigned 32-bit numbers. Only documents longer than
    ``sequence`` are cut, into pieces of that length and a last shorter one. A null
    text is empty and gives the end id alone. ``tokenizer`` is the path of a
    tokenizer file that every executor can read; by default the word-level file in
    the folder that TOKENIZER_DIR names there.
    """
    ship_package(docs.sparkSession)
    step = 4 * sequence
    end = np.array([END_ID], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = word_tokens(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        table = lambda rows: pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"]).astype({"doc_id": "Int64"})
        for batch in batches:
            out = []
            for doc_id, text in zip(batch.doc_id, batch.text):
                ids = tokens.text_ids(text or "") + end
                for piece, at in enumerate(range(0, len(ids), step)):
                    part = ids[at : at + step]
                    out.append((doc_id, piece, at // 4, len(part) // 4, part))
                    if len(out) == 1000:  # ids take more room than texts
                        yield table(out)
                        out = []
            yield table(out)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(cut, "doc_id long, piece int, start long, length long, ids binary")


def best_fit(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Places for ``counts[length]`` items of each length, by best fit from the longest down.

    Rows ``(length, rank, per, sequence, offset)``: from this rank on, ``per``
    items of the length go into each sequence from this number on, the first at
    this offset.
    """
    sizes: list[int] = []
    runs: dict[int, list[tuple[int, int]]] = {}
    plan, opened = [], 0

    def keep(free: int, first: int, count: int) -> None:
        if free and count:
            if free not in runs:
                runs[free] = []
                insort(sizes, free)
            runs[free].append((first, count))

    for length in sorted(counts, reverse=True):
        rank, total = 0, counts[length]
        while rank < total:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                free = sizes[at]
                first, count = runs[free].pop()
                if not runs[free]:
                    del runs[free], sizes[at]
            else:
                free, first = capacity, opened
                count = -(-(total - rank) // (capacity // length))
                opened += count
            per = free // length
            full, rest = divmod(min(total - rank, count * per), per)
            plan.append((length, rank, per, first, capacity - free))
            keep(free - per * length, first, full)
            if rest:
                keep(free - rest * length, first + full, 1)
            keep(free, first + full + bool(rest), count - full - bool(rest))
            rank += full * per + rest
    return np.array(plan, np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, sequence: int = SEQUENCE) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; each has a ``length`` from 1 to ``sequence``.

    Other columns pass through, but for earlier columns of these two names. Repeated rows each get a place of their own. An
    empty table gives an empty result.
    """
    ship_package(pieces.sparkSession)
    pieces = staged(pieces.drop("sequence_id", "offset"), "pieces")
    ranked = with_position(pieces, F.desc("length"), F.xxhash64("doc_id", "piece"))
    lengths = ranked.groupBy("row.length").agg(F.min("position").alias("first"), F.count("*").alias("n")).collect()  # at most one row per length
    first = np.zeros(sequence + 1, np.int64)
    for row in lengths:
        first[row["length"]] = row["first"]
    plan = best_fit({row["length"]: row["n"] for row in lengths}, sequence)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    keys = (plan[:, 0] << 48) + plan[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, position: pd.Series) -> pd.DataFrame:
        size = length.to_numpy()
        rank = position.to_numpy() - first[size]
        _, start, per, run, offset = plan[np.searchsorted(keys, (size << 48) + rank, "right") - 1].T
        return pd.DataFrame({"sequence_id": run + (rank - start) // per, "offset": offset + (rank - start) % per * size})

    return ranked.select("row", place("row.length", "position").alias("at")).select("row.*", "at.*")


def packed_pieces(docs: DataFrame, tokenizer: str | None = None, sequence: int = SEQUENCE) -> DataFrame:
    """Places of all documents' pieces, with a CRC-32 of each piece's ids instead of the ids."""
    pieces = token_pieces(docs, tokenizer, sequence)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), sequence)


def packed_documents(spark, source_dir: str) -> DataFrame:
    """All documents, packed into sequences of at most 4096 tokens."""
    return packed_pieces(spark.read.parquet(f"{source_dir}/documents.parquet"))
