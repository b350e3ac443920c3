"""Snowball stemmer for Russian, from the published algorithm description.

Endings are removed inside RV (the part after the first vowel); derivational
endings also need R2. Words without Cyrillic vowels pass unchanged. Used once
per distinct vocabulary value, never per token occurrence.
"""

from __future__ import annotations

_VOWELS = frozenset("аеиоуыэюя")

# Ending groups of the algorithm. Group-1 endings must follow а or я.
_GERUND_1 = ("в", "вши", "вшись")
_GERUND_2 = ("ив", "ивши", "ившись", "ыв", "ывши", "ывшись")
_ADJECTIVE = (
    "ее", "ие", "ые", "ое", "ими", "ыми", "ей", "ий", "ый", "ой", "ем", "им", "ым",
    "ом", "его", "ого", "ему", "ому", "их", "ых", "ую", "юю", "ая", "яя", "ою", "ею",
)
_PARTICIPLE_1 = ("ем", "нн", "вш", "ющ", "щ")
_PARTICIPLE_2 = ("ивш", "ывш", "ующ")
_REFLEXIVE = ("ся", "сь")
_VERB_1 = (
    "ла", "на", "ете", "йте", "ли", "й", "л", "ем", "н", "ло", "но", "ет", "ют",
    "ны", "ть", "ешь", "нно",
)
_VERB_2 = (
    "ила", "ыла", "ена", "ейте", "уйте", "ите", "или", "ыли", "ей", "уй", "ил",
    "ыл", "им", "ым", "ен", "ило", "ыло", "ено", "ят", "ует", "уют", "ит", "ыт",
    "ены", "ить", "ыть", "ишь", "ую", "ю",
)
_NOUN = (
    "а", "ев", "ов", "ие", "ье", "е", "иями", "ями", "ами", "еи", "ии", "и", "ией",
    "ей", "ой", "ий", "й", "иям", "ям", "ием", "ем", "ам", "ом", "о", "у", "ах",
    "иях", "ях", "ы", "ь", "ию", "ью", "ю", "ия", "ья", "я",
)
_SUPERLATIVE = ("ейш", "ейше")
_DERIVATIONAL = ("ост", "ость")


def _gopast(w: str, i: int, want_vowel: bool):
    while i < len(w):
        if (w[i] in _VOWELS) == want_vowel:
            return i + 1
        i += 1
    return None


def _regions(w: str) -> tuple[int, int]:
    n = len(w)
    pv = _gopast(w, 0, True)
    if pv is None:
        return n, n
    p1 = _gopast(w, pv, False)
    p = _gopast(w, p1, True) if p1 is not None else None
    p2 = _gopast(w, p, False) if p is not None else None
    return pv, (p2 if p2 is not None else n)


def _longest(w: str, limit: int, *groups):
    """Longest ending of ``w`` lying at or after ``limit``, with its group index."""
    best, best_group = None, -1
    for g, endings in enumerate(groups):
        for e in endings:
            if len(e) <= len(w) - limit and w.endswith(e) and (best is None or len(e) > len(best)):
                best, best_group = e, g
    return best, best_group


def _after_a_ya(w: str, ending: str, limit: int) -> bool:
    i = len(w) - len(ending) - 1
    return i >= limit and w[i] in "ая"


def _grouped(w: str, limit: int, group1, group2):
    """Remove the longest ending of two groups; None when nothing may go."""
    e, g = _longest(w, limit, group1, group2)
    if e is None:
        return None
    if g == 0 and not _after_a_ya(w, e, limit):
        return None
    return w[: len(w) - len(e)]


def russian_stem(word: str) -> str:
    """Snowball Russian stem of a lower-case word."""
    if not word:
        return word
    w = word.replace("ё", "е")
    rv, r2 = _regions(w)

    # Step 1
    cut = _grouped(w, rv, _GERUND_1, _GERUND_2)
    if cut is not None:
        w = cut
    else:
        e, _ = _longest(w, rv, _REFLEXIVE)
        if e is not None:
            w = w[: len(w) - len(e)]
        e, _ = _longest(w, rv, _ADJECTIVE)
        if e is not None:
            w = w[: len(w) - len(e)]
            cut = _grouped(w, rv, _PARTICIPLE_1, _PARTICIPLE_2)
            if cut is not None:
                w = cut
        else:
            cut = _grouped(w, rv, _VERB_1, _VERB_2)
            if cut is not None:
                w = cut
            else:
                e, _ = _longest(w, rv, _NOUN)
                if e is not None:
                    w = w[: len(w) - len(e)]

    # Step 2
    if len(w) - 1 >= rv and w.endswith("и"):
        w = w[:-1]

    # Step 3
    e, _ = _longest(w, rv, _DERIVATIONAL)
    if e is not None and len(w) - len(e) >= r2:
        w = w[: len(w) - len(e)]

    # Step 4
    e, _ = _longest(w, rv, _SUPERLATIVE, ("н",), ("ь",))
    if e in _SUPERLATIVE:
        w = w[: len(w) - len(e)]
        if w.endswith("нн") and len(w) - 2 >= rv:
            w = w[:-1]
    elif e == "н":
        if w.endswith("нн") and len(w) - 2 >= rv:
            w = w[:-1]
    elif e == "ь":
        w = w[:-1]
    return w
