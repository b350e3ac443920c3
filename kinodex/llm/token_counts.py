"""Token counts of whole texts, from a tokenizer compiled into a finite-state transducer.

The transducer reads a text letter by letter. Each transition says by how many the
number of tokens of the text so far changes, so no token is ever built. It is
compiled from a tokenizer file as texts ask for its transitions; states are shared
by all words that leave the same choices open, so they stop growing long before
words do.

Byte-pair merges fit into such a machine because a row of tokens is what the merges
give if and only if no two neighbours would have been merged across their border.
The last token of every beginning of a word is then the one ending there that goes
with the token before it, and a state only has to remember beginnings of tokens.

Long texts are cut into chunks for many tasks. White space takes every state back to
the start, so a chunk's state map is constant but for what stands before its first
white space. Maps of neighbouring chunks compose, in any grouping, so a scan over a
text's chunks takes as many steps as the number of chunks has binary digits.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from math import inf
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinodex.session import ship_package, staged

TOKEN_LIMIT = 2048
CHUNK = 1 << 16

#: What the splitter takes as words: contractions, runs of letters, single digits, runs of other signs.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
LETTER, DIGIT, SIGN, SPACE = "letter", "digit", "sign", "space"
END = "</w>"
FEW = 16
STATES = 400_000
SPACES = re.compile("[ \n]")
#: Texts of these letters alone are composed already, and each letter has one lower-case form.
PLAIN = re.compile("[\\x00-\u012f\u0131-\u02ff\u0400-\u0482\u048a-\u052f\u2010-\u2027\u4e00-\u9fff]*").fullmatch


class Merges:
    """The merges of a byte-pair tokenizer: which two tokens can stand side by side."""

    def __init__(self, merges: list[tuple[str, str]]):
        self.made: dict[str, tuple[str, str]] = {}
        self.born: dict[str, int] = {}
        self.rank: dict[str, dict[str, int]] = {}
        for at, (a, b) in enumerate(merges):
            if a + b in self.made:
                raise ValueError(f"two merges make {a + b}")
            self.made[a + b] = a, b
            self.born[a + b] = at
            self.rank.setdefault(a, {})[b] = at
        if any(self.born.get(part, -1) >= self.born[token] for token, pair in self.made.items() for part in pair):
            raise ValueError("a merge uses a token that is made later")

    @lru_cache(maxsize=1 << 17)
    def edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """What stands at one edge of a token while merges go on, each with the rank that ends it."""
        edge = [(token, inf)]
        while token in self.made:
            ends, token = self.born[token], self.made[token][side]
            edge.append((token, ends))
        return edge

    def crossing(self, left: str, right: str) -> float:
        """Rank of the first merge across the border of two tokens; infinite if they stay apart.

        Of equal merges the leftmost goes first.
        """
        first = inf
        for a, a_ends in self.edge(left, 1):
            if ranks := self.rank.get(a):
                for b, b_ends in self.edge(right, 0):
                    rank = ranks.get(b, inf)
                    if rank < a_ends and rank <= b_ends and rank < first:
                        first = rank
        return first

    @lru_cache(maxsize=1 << 18)
    def apart(self, left: str | None, right: str) -> bool:
        """Whether ``right`` can follow ``left``; anything can begin a word."""
        return left is None or self.crossing(left, right) == inf

    def reached(self) -> list[str]:
        """Tokens that the merges really make of their own letters."""
        kept: set[str] = set()
        for token, pair in self.made.items():
            if all(part in kept or part not in self.made for part in pair) and self.crossing(*pair) == self.born[token]:
                kept.add(token)
        return list(kept)


class StateMap(NamedTuple):
    """What a stretch of text does to the state before it.

    Tokens up to the first white space, the ``lead``, depend on that state. From there to
    the last white space ``emitted`` tokens come (None without white space), and the
    ``tail`` leads from the start to the state after the stretch.
    """

    lead: str
    emitted: int | None
    tail: str


class State(dict):
    """Transitions by letter: the next state, and by how many the number of tokens changes."""

    __slots__ = ("machine", "kind", "open")

    def __missing__(self, letter: str) -> tuple[State, int]:
        found = self[letter] = self.machine.transition(self, letter)
        return found


class Transducer:
    """A tokenizer file as a transducer over normalised text.

    ``start`` is the state between words. In a word, a state's ``open`` holds the
    beginnings of tokens that end where the text so far ends: a node of the tree of
    tokens, the token before it, and how many tokens come before it, counted from the
    present number. ``kind`` says what would go on with the word.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        with open(path, encoding="utf-8") as file:
            plan = json.load(file)
        splits = [s["pattern"].get("Regex") for s in (plan["pre_tokenizer"] or {}).get("pretokenizers", []) if s["type"] == "Split"]
        if plan["model"]["type"] != "BPE" or plan["model"].get("end_of_word_suffix") != END or splits != [WORDS]:
            raise ValueError(f"{path}: not a byte-pair tokenizer of words")
        self.library = Tokenizer.from_file(path)
        self.special = re.compile("|".join(re.escape(t["content"]) for t in plan["added_tokens"]) or "(?!)")
        self.merges = Merges([tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in plan["model"]["merges"]])
        self.bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        single = [t for t in plan["model"]["vocab"] if len(t.removesuffix(END)) == 1]
        self.tree: dict = {}
        for token in [*single, *self.merges.reached()]:
            node = self.tree
            for sign in [*token.removesuffix(END), *([END] if token.endswith(END) else [])]:
                node = node.setdefault(sign, {})
            node["token"] = token
        self.restart()

    def restart(self) -> None:
        """Forget all transitions, which keeps memory bounded under texts of random letters."""
        self.states: dict[tuple, State] = {}
        self.start = self._state(None, ((self.tree, None, 0),))

    def _below(self, node: dict) -> list[str] | None:
        """Tokens that go on from a node, where they are few."""
        if "below" not in node:
            found: list[str] | None = []
            for sign, longer in list(node.items()):
                if sign not in ("token", "below"):
                    more = self._below(longer)
                    found = None if found is None or more is None else [*found, *([longer["token"]] if "token" in longer else []), *more]
            node["below"] = found if found is None or len(found) <= FEW else None
        return node["below"]

    def _state(self, kind: str | None, opened: tuple) -> State:
        """The state for what is open. Beginnings that can't become a token are left out, so that more words share states."""
        kept, key = [], [kind]
        for node, token, before in opened:
            goes_on = token
            if (below := self._below(node)) is not None:
                goes_on = tuple([t for t in below if self.merges.apart(token, t)])
                if not goes_on:
                    continue
            kept.append((node, token, before))
            key += id(node), goes_on, before
        found = self.states.get(key := tuple(key))
        if found is None:
            found = self.states[key] = State()
            found.machine, found.kind, found.open = self, kind, tuple(kept)
        return found

    @lru_cache(maxsize=1 << 16)
    def kind(self, letter: str) -> str:
        """The splitter's own view of a letter."""
        split = self.library.pre_tokenizer.pre_tokenize_str
        if not split(letter):
            return SPACE
        if len(split("a" + letter)) == 1:
            return LETTER
        return SIGN if len(split("!" + letter)) == 1 else DIGIT

    @lru_cache(maxsize=1 << 16)
    def signs(self, letter: str) -> str:
        """The signs that stand for a letter's bytes in tokens."""
        return self.bytes.pre_tokenize_str(letter)[0][0]

    def _follow(self, opened: tuple, sign: str) -> tuple[tuple, int]:
        """Open beginnings after one more byte or the word's end, and the change in tokens."""
        longer = [(node[sign], token, before) for node, token, before in opened if sign in node]
        last, count = next(
            (node["token"], before + 1)
            for node, token, before in longer
            if "token" in node and self.merges.apart(token, node["token"])
        )
        still = [(node, token, before - count) for node, token, before in longer]
        return (*still, (self.tree, last, 0)), count

    def _word(self, text: str) -> int:
        """Tokens of a word by itself."""
        opened, count = self.start.open, 0
        for sign in [*self.signs(text), END]:
            opened, change = self._follow(opened, sign)
            count += change
        return count

    def transition(self, state: State, letter: str) -> tuple[State, int]:
        """The next state, and the change in tokens; a word under way counts as if it went on."""
        kind, before = self.kind(letter), state.kind
        if before is not None and before + letter in CONTRACTIONS:
            # so far, an apostrophe counted as a word of its own once a letter followed it
            so_far = 1 if before == "'" else self._word("'") + 1
            return self.start, self._word(before + letter) - so_far
        goes_on = before is not None and kind == (SIGN if before in ("'", SIGN) else LETTER)
        ended = 0 if goes_on or state is self.start else self._follow(state.open, END)[1]
        if kind == SPACE:
            return self.start, ended
        if kind == DIGIT:
            return self.start, ended + self._word(letter)
        opened, count = state.open if goes_on else self.start.open, ended
        for sign in self.signs(letter):
            opened, change = self._follow(opened, sign)
            count += change
        if letter == "'" and not goes_on or before == "'" and letter in "rvl":
            kind = (before or "") + letter if before == "'" else letter
        return self._state(kind, opened), count

    def normalised(self, text: str) -> str:
        """The text as the splitter gets it; white space stays as it is."""
        return text.lower() if PLAIN(text) else self.library.normalizer.normalize_str(text)

    def run(self, text: str) -> int:
        """Tokens of normalised text."""
        state, count = self.start, 0
        for letter in text:
            state, change = state[letter]
            count += change
        return count + state[" "][1]

    def count(self, text: str) -> int:
        """Tokens of a whole text; special tokens' own texts count as one token."""
        if len(self.states) > STATES:
            self.restart()
        parts = self.special.split(text) if "<" in text else [text]
        return len(parts) - 1 + sum(self.run(self.normalised(part)) for part in parts)

    def state_map(self, chunk: str) -> StateMap:
        """What a chunk does to any state before it. The text since the last white space names the state after it."""
        spaces = [m.start() for m in (SPACES.search(chunk), SPACES.search(chunk[::-1])) if m]
        if not spaces:
            return StateMap(chunk, None, "")
        first, last = spaces[0], len(chunk) - spaces[1]
        return StateMap(chunk[:first], self.count(chunk[first:last]), chunk[last:])

    def compose(self, a: StateMap, b: StateMap) -> StateMap:
        """The map of two neighbouring stretches of text."""
        if a.emitted is None:
            return StateMap(a.lead + b.lead, b.emitted, b.tail)
        if b.emitted is None:
            return StateMap(a.lead, a.emitted, a.tail + b.lead)
        return StateMap(a.lead, a.emitted + self.count(a.tail + b.lead) + b.emitted, b.tail)

    def total(self, maps: list[StateMap]) -> int:
        """Tokens of a text, from the maps of its chunks in order. Neighbours are composed in rounds that halve them."""
        while len(maps) > 1:
            maps = [self.compose(*maps[i : i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        lead, emitted, tail = maps[0]
        return self.count(lead) + (emitted or 0) + self.count(tail)


@lru_cache(maxsize=1)
def transducer(path: str | None) -> Transducer:
    """One machine per Python process."""
    return Transducer(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def token_counts(docs: DataFrame, tokenizer: str | None = None, limit: int = TOKEN_LIMIT, chunk: int = CHUNK) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` for every row of ``docs``.

    Texts of more than ``chunk`` letters are cut into such pieces, which any task can
    take. A null text is empty and has no tokens; repeated rows and rows without an
    id each get a row; other columns of ``docs`` are not looked at. ``tokenizer`` is the
    path of a tokenizer file that every executor can read; by default the word-level
    file in the folder that TOKENIZER_DIR names there.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("long")
    def counted(texts: pd.Series) -> pd.Series:
        return texts.map(transducer(tokenizer).count)

    @F.pandas_udf("lead string, emitted long, tail string")
    def mapped(chunks: pd.Series) -> pd.DataFrame:
        maps = pd.DataFrame([transducer(tokenizer).state_map(c) for c in chunks], columns=StateMap._fields)
        return maps.astype({"emitted": "Int64"})

    @F.pandas_udf("long")
    def composed(texts: pd.Series) -> pd.Series:
        machine = transducer(tokenizer)
        return texts.map(lambda maps: machine.total([StateMap(m["lead"], m["emitted"], m["tail"]) for m in maps]))

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("n_bytes", F.octet_length("text").cast("long"))
    is_long = F.length("text") > chunk
    short = texts.where(~is_long).select("doc_id", "n_bytes", counted("text").alias("n_tokens"))
    cut = F.posexplode(F.regexp_extract_all("text", F.lit(f"(?s).{{1,{chunk}}}"), F.lit(0))).alias("at", "chunk")
    chunks = staged(texts.where(is_long).withColumn("row", F.monotonically_increasing_id()).select("doc_id", "n_bytes", "row", cut), "chunks")
    maps = chunks.repartition("row", "at").select("doc_id", "n_bytes", "row", "at", mapped("chunk").alias("map"))
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("at", "map"))), lambda x: x["map"])
    long = maps.groupBy("row", "doc_id", "n_bytes").agg(in_order.alias("maps")).select("doc_id", "n_bytes", composed("maps").alias("n_tokens"))
    return short.union(long).withColumn("over_limit", F.col("n_tokens") > limit)


def counted_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts of all documents."""
    return token_counts(spark.read.parquet(f"{source_dir}/documents.parquet"))
