"""Vocabulary stages of the search analyzer, also as Arrow-batched pandas UDFs.

They run once per distinct token of a batch, so the Python work grows with the
vocabulary more than with the text.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kinodex.functions.porter import porter_stem
from kinodex.functions.russian import russian_stem
from kinodex.functions.text import RUSSIAN_STOP_WORDS

_RUSSIAN_STOP = frozenset(RUSSIAN_STOP_WORDS)


def english_stem(token: str) -> str:
    """Porter stem, then a trailing possessive ('s or ’s) removed, in that order."""
    if token is None:
        return None
    s = porter_stem(token)
    if s.endswith("'s") or s.endswith("’s"):
        s = s[:-2]
    return s


def russian_term(stem: str):
    """NULL for a Russian stop word, else the Snowball Russian stem."""
    if stem is None or stem in _RUSSIAN_STOP:
        return None
    return russian_stem(stem)


def analyze_token(token: str):
    """Term of a lower-cased, non-stop-word token after all vocabulary stages."""
    return russian_term(english_stem(token))


def analyze_owner(token: str):
    """As ``analyze_token``, but a trailing possessive goes before stemming, so that luke's and luke give one term."""
    return russian_term(porter_stem(token[:-2] if token.endswith(("'s", "’s")) else token))


def _mapper(fn):
    def run(s: pd.Series) -> pd.Series:
        uniq = pd.unique(s.dropna())
        table = {u: fn(u) for u in uniq}
        return s.map(table)

    return run


def token_udf(fn):
    """A column function that applies ``fn`` once per distinct token of a batch."""
    return F.pandas_udf(_mapper(fn), T.StringType())


english_stem_udf = token_udf(english_stem)
russian_term_udf = token_udf(russian_term)


def osa_distance(a: str, b: str) -> int:
    """Optimal string alignment distance on code points (adjacent swap = 1)."""
    la, lb = len(a), len(b)
    prev2 = None
    prev = list(range(lb + 1))
    for i in range(1, la + 1):
        cur = [i] + [0] * lb
        for j in range(1, lb + 1):
            cost = 0 if a[i - 1] == b[j - 1] else 1
            v = min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + cost)
            if i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
                v = min(v, prev2[j - 2] + 1)
            cur[j] = v
        prev2, prev = prev, cur
    return prev[lb]


@F.pandas_udf(T.IntegerType())
def osa_distance_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([osa_distance(x, y) for x, y in zip(a, b)], dtype="int32")
