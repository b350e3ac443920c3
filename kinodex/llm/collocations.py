"""Collocations: phrases whose words stand together more often than chance has it.

Two passes over the texts. The first finds every phrase that may be frequent: tasks
count hashes of all runs of one to three words, and one Misra-Gries summary per hash
range merges their counts. A summary that holds more counters than its range's mass
divided by the threshold loses less than the threshold of any count, so every
frequent phrase survives, and its bit is set in a filter of fixed size. The second
pass counts the phrases that pass the filter exactly, by their words.

Phrases that pass without being frequent cost time, not accuracy. The filter has
2^28 bits by default; where more phrases than that are frequent it lets most through,
and the second pass shuffles more.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinodex.session import ship_package, staged

FILTER_BITS = 28
#: Phrase occurrences that one summary takes, about; their number grows with the texts.
MASS = 1 << 24
#: Counters of a summary, as a multiple of its mass divided by the threshold.
SPARE = 4
#: Bytes of text that a task looks at together, unless a single text is longer.
SLICE = 1 << 23
#: Bits of a hash that tell phrases of one range apart in the first pass. Those that share them count together.
KEY_BITS = 27
LOWER = bytes(range(256)).lower()
GAP = np.isin(np.arange(256), list(b" \t.,;:!?\n\v\f\r"))
STOP = GAP & ~np.isin(np.arange(256), list(b" \t"))


class Words:
    """The words of some texts in one language, each with its number in ``vocabulary`` and the piece it stands in."""

    def __init__(self, texts: list[bytes]):
        text = b"\n".join(texts).translate(LOWER) + b"\n"
        signs = np.frombuffer(text, np.uint8)
        gap = GAP[signs]
        edges = np.concatenate([[0], np.flatnonzero(gap[1:] != gap[:-1]) + 1, [len(signs)]])
        # words and the gaps between them take turns
        turns = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(text)])
        coded = turns.dictionary_encode()
        first = int(gap[0])
        self.vocabulary = coded.dictionary
        self.ids = coded.indices.to_numpy()[first::2].astype(np.int64)
        self.piece = np.searchsorted(np.flatnonzero(STOP[signs]), edges[:-1][first::2])

    def phrases(self, length: int) -> np.ndarray:
        """Where phrases of so many words start."""
        last = length - 1
        return np.flatnonzero(self.piece[last:] == self.piece[: len(self.piece) - last])

    def hashes(self, longest: int, lang: str) -> tuple[np.ndarray, list[np.ndarray]]:
        """64-bit hashes: of each word in ``vocabulary``, and for each length from 2 of the
        phrase that starts at each word, whether or not it fits its piece."""
        from xxhash import xxh64_intdigest

        def with_next(so_far: np.ndarray, word: np.ndarray) -> np.ndarray:
            mixed = (so_far ^ word) * np.uint64(0x9E3779B97F4A7C15)
            return mixed ^ (mixed >> np.uint64(32))

        last = np.uint64(0xBF58476D1CE4E5B9)
        codes = np.array(list(map(xxh64_intdigest, self.vocabulary.to_pylist())), np.uint64)
        alone = with_next(np.full(len(codes), xxh64_intdigest(lang), np.uint64), codes)
        words, so_far, longer = codes[self.ids], alone[self.ids], []
        for length in range(2, longest + 1):
            so_far = with_next(so_far[: max(len(words) - length + 1, 0)], words[length - 1 :])
            longer.append(so_far * last)
        return alone * last, longer

    def times(self) -> np.ndarray:
        """How often each entry of ``vocabulary`` occurs as a word."""
        return np.bincount(self.ids, minlength=len(self.vocabulary))

    def counted(self, starts: np.ndarray, length: int) -> tuple[pa.Array, np.ndarray]:
        """The distinct phrases at some places, their words joined by spaces, and how often each occurs."""
        key = self.ids[starts]
        for at in range(1, length):
            if len(key) and (int(key.max()) + 1) * len(self.vocabulary) >= 1 << 63:
                key = np.unique(key, return_inverse=True)[1]
            key = key * len(self.vocabulary) + self.ids[starts + at]
        _, where, count = np.unique(key, return_index=True, return_counts=True)
        words = [self.vocabulary.take(pa.array(self.ids[starts[where] + at])) for at in range(length)]
        return pc.binary_join_element_wise(*words, pa.scalar(b" ", pa.large_binary())), count


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words]]:
    """The words of ``(lang, text)`` rows, by language and in slices of bounded size."""
    for batch in batches:
        part = np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64) // SLICE
        for start, end in pairwise([*np.unique(part, return_index=True)[1].tolist(), len(part)]):
            rows = batch.slice(start, end - start)
            by_lang: dict[str, list[bytes]] = {}
            for lang, text in zip(rows["lang"].to_pylist(), rows["text"].cast(pa.binary()).to_pylist()):
                by_lang.setdefault(lang, []).append(text)
            while by_lang:
                lang, texts = by_lang.popitem()
                yield lang, Words(texts)


def add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of each one's counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    return keys[starts], np.add.reduceat(counts[order], starts) if len(keys) else counts


class Summary:
    """A Misra-Gries summary: at most ``capacity`` counters, none more than ``lost`` below its true count."""

    def __init__(self, capacity: int):
        self.capacity, self.lost = capacity, 0
        self.keys, self.counts = np.empty(0, np.uint32), np.empty(0, np.int64)

    def merge(self, keys: np.ndarray, counts: np.ndarray, lost: int = 0) -> None:
        """Take in the counters of another summary, or plain counts. What overflows lowers all counters alike."""
        self.keys, self.counts = add_up(np.concatenate([self.keys, keys]), np.concatenate([self.counts, counts]))
        self.lost += lost
        if len(self.keys) > self.capacity:
            least = len(self.keys) - self.capacity - 1
            cut = int(np.partition(self.counts, least)[least])
            stay = self.counts > cut
            self.keys, self.counts = self.keys[stay], self.counts[stay] - cut
            self.lost += cut

    def at_least(self, threshold: int) -> np.ndarray:
        """Keys whose true count may reach the threshold: all that do are among them."""
        return self.keys[self.counts + self.lost >= threshold]


def packed(keys: np.ndarray) -> bytes:
    """Sorted keys as the steps between them, byte by byte, which compresses well."""
    return np.diff(keys, prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes()


def unpacked(steps: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(steps, np.uint8).reshape(4, -1).T.copy().view(np.uint32)[:, 0], dtype=np.uint32)


def frequent_filter(texts: DataFrame, longest: int, threshold: int, filter_bits: int, mass: int) -> np.ndarray:
    """Bits of the hashes of all phrases of up to ``longest`` words that occur ``threshold`` times or more, and of some others.

    Hash ranges own equal parts of the filter; only these parts come to the driver.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = min(max(size * longest // 2 // mass, 1).bit_length(), filter_bits - 3)
    flush = 1 << 22

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        short = lambda hashes: np.concatenate(hashes) >> np.uint64(64 - KEY_BITS - ranges)

        def by_owner(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
            owner = (keys >> np.uint64(KEY_BITS)).astype(np.int64)
            keys &= np.uint64((1 << KEY_BITS) - 1)
            owners = np.unique(owner)
            cuts = np.searchsorted(owner, [*owners, owners[-1] + 1])
            parts = [slice(a, b) for a, b in zip(cuts, cuts[1:])]
            return pa.record_batch({
                "owner": pa.array(owners, pa.int32()),
                "keys": pa.array([packed(keys[p].astype(np.uint32)) for p in parts], pa.binary()),
                "counts": pa.array([packed(counts[p].astype(np.uint32)) for p in parts], pa.binary()),
            })

        def summed() -> Iterator[pa.RecordBatch]:
            if words_seen:
                yield by_owner(*add_up(short([h for h, _ in words_seen]), np.concatenate([n for _, n in words_seen])))
            if sum(map(len, phrases_seen)):
                yield by_owner(*np.unique(short(phrases_seen), return_counts=True))
            words_seen.clear()
            phrases_seen.clear()

        words_seen: list[tuple[np.ndarray, np.ndarray]] = []
        phrases_seen: list[np.ndarray] = []
        for lang, words in slices(batches):
            alone, longer = words.hashes(longest, lang)
            times = words.times()
            if times.any():
                words_seen.append((alone[times > 0], times[times > 0]))
            phrases_seen += [hashes[words.phrases(length)] for length, hashes in enumerate(longer, 2)]
            if sum(map(len, phrases_seen)) > flush:
                yield from summed()
        yield from summed()

    def merge(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        parts = [(unpacked(k), unpacked(c).astype(np.int64)) for k, c in zip(group["keys"], group["counts"])]
        total = sum(int(c.sum()) for _, c in parts)
        summary = Summary(SPARE * total // threshold + 1)
        while parts:
            some = [parts.pop()]
            while parts and sum(len(k) for k, _ in some) < summary.capacity:
                some.append(parts.pop())
            summary.merge(np.concatenate([k for k, _ in some]), np.concatenate([c for _, c in some]))
        bits = np.zeros(1 << (filter_bits - ranges), bool)
        bits[summary.at_least(threshold) >> np.uint32(KEY_BITS - filter_bits + ranges)] = True
        return pd.DataFrame({"owner": [key[0]], "bits": [np.packbits(bits).tobytes()]})

    counted = texts.mapInArrow(count, "owner int, keys binary, counts binary")
    found = np.zeros((1 << ranges, 1 << (filter_bits - ranges - 3)), np.uint8)
    for row in counted.groupBy("owner").applyInPandas(merge, "owner int, bits binary").collect():
        found[row["owner"]] = np.frombuffer(row["bits"], np.uint8)
    return found.ravel()


def phrase_counts(docs: DataFrame, longest: int = 3, threshold: int = 10, filter_bits: int = FILTER_BITS, mass: int = MASS) -> DataFrame:
    """``(lang, phrase, words, f)``: all phrases of 1 to ``longest`` words that occur ``threshold`` times or more.

    One more row per language, with a null phrase and 0 words, counts all its words.
    A phrase never crosses a punctuation mark or a line end. A null language is ``und``,
    a null text empty.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    passes = spark.sparkContext.broadcast(frequent_filter(texts, longest, threshold, filter_bits, mass))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = passes.value

        def may_be_frequent(hashes: np.ndarray) -> np.ndarray:
            at = hashes >> np.uint64(64 - filter_bits)
            return bits[at >> np.uint64(3)] >> (7 - (at & np.uint64(7))).astype(np.uint8) & 1 == 1

        def rows(lang: str, phrases: pa.Array, length: int, count: np.ndarray) -> pa.RecordBatch:
            n = len(count)
            return pa.record_batch({
                "lang": pa.array([lang]).take(pa.array(np.zeros(n, np.int64))), "phrase": phrases.cast(pa.string()),
                "words": pa.array(np.full(n, length, np.int32)), "f": pa.array(count.astype(np.int64)),
            })

        for lang, words in slices(batches):
            yield rows(lang, pa.nulls(1, pa.string()), 0, np.array([len(words.ids)]))
            alone, longer = words.hashes(longest, lang)
            times = words.times()
            held = np.flatnonzero((times > 0) & may_be_frequent(alone))
            yield rows(lang, words.vocabulary.take(pa.array(held)), 1, times[held])
            for length, hashes in enumerate(longer, 2):
                starts = words.phrases(length)
                phrases, found = words.counted(starts[may_be_frequent(hashes[starts])], length)
                yield rows(lang, phrases, length, found)

    counted = texts.mapInArrow(count, "lang string, phrase string, words int, f long")
    return counted.groupBy("lang", "phrase", "words").agg(F.sum("f").alias("f")).where((F.col("f") >= threshold) | (F.col("words") == 0))


def collocations(
    docs: DataFrame, longest: int = 3, threshold: int = 10, top: int = 2000, cover: int = 50, filter_bits: int = FILTER_BITS, mass: int = MASS
) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language: ``(lang, rank, phrase, a, l, r, n, score)``.

    A phrase with ``a`` occurrences is cut in two where its parts, with ``l`` and ``r``
    occurrences, explain it best; its score is a * a / (l * r) in millionths, rounded
    down. Phrases inside a longer one that has at least ``cover`` percent of their
    occurrences are left out. Ties go to the more frequent phrase, then to the first by
    its bytes. ``n`` counts the language's words. Without frequent phrases, or
    documents, the result is empty.
    """
    counts = staged(phrase_counts(docs, longest, threshold, filter_bits, mass), "phrases")
    words = F.split("phrase", " ")
    part = lambda start, length: F.array_join(F.slice(words, start, length), " ")
    phrases = counts.where("words > 1")
    cuts = phrases.select("lang", "phrase", "words", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumns({"left": part(F.lit(1), F.col("k")), "right": part(F.col("k") + 1, F.col("words") - F.col("k"))})
    times = lambda side, name: counts.where("words > 0").select("lang", F.col("phrase").alias(side), F.col("f").alias(name))
    score = F.expr("cast(a as decimal(15,0)) * cast(a as decimal(15,0)) * cast(1000000 as decimal(7,0)) div (cast(l as decimal(15,0)) * cast(r as decimal(15,0)))")
    scored = (
        cuts.join(times("left", "l"), ["lang", "left"]).join(times("right", "r"), ["lang", "right"])
        .groupBy("lang", "phrase", "words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    )
    inside = F.explode(F.expr(
        "flatten(transform(sequence(2, words - 1), n -> transform(sequence(1, words - n + 1), i -> array_join(slice(split(phrase, ' '), i, n), ' '))))"
    ))
    covered = phrases.where("words > 2").select("lang", "f", inside.alias("phrase")).groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    kept = scored.join(covered, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < cover * F.col("a"), F.lit(True)))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    sizes = counts.where("words = 0").select("lang", F.col("f").alias("n"))  # one row per language
    return (
        kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).join(sizes, "lang")
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )


def document_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language in the documents."""
    return collocations(spark.read.parquet(f"{source_dir}/documents.parquet"))
