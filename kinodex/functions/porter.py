"""Porter (1980) suffix-stripping stemmer for English.

Follows the published reference implementation, including its two known
departures from the paper (``bli`` -> ``ble`` and ``logi`` -> ``log`` in step 2)
and leaving words of one or two letters alone. Used once per distinct token
of the corpus vocabulary, never per token occurrence.
"""

from __future__ import annotations


class _Word:
    __slots__ = ("b", "k", "j")

    def __init__(self, word: str):
        self.b = list(word)
        self.k = len(word) - 1
        self.j = 0

    def cons(self, i: int) -> bool:
        ch = self.b[i]
        if ch in "aeiou":
            return False
        if ch == "y":
            return True if i == 0 else not self.cons(i - 1)
        return True

    def m(self) -> int:
        n, i, j = 0, 0, self.j
        while True:
            if i > j:
                return n
            if not self.cons(i):
                break
            i += 1
        i += 1
        while True:
            while True:
                if i > j:
                    return n
                if self.cons(i):
                    break
                i += 1
            i += 1
            n += 1
            while True:
                if i > j:
                    return n
                if not self.cons(i):
                    break
                i += 1
            i += 1

    def vowel_in_stem(self) -> bool:
        return any(not self.cons(i) for i in range(0, self.j + 1))

    def doublec(self, j: int) -> bool:
        return j >= 1 and self.b[j] == self.b[j - 1] and self.cons(j)

    def cvc(self, i: int) -> bool:
        if i < 2 or not self.cons(i) or self.cons(i - 1) or not self.cons(i - 2):
            return False
        return self.b[i] not in "wxy"

    def ends(self, s: str) -> bool:
        n = len(s)
        if n > self.k + 1 or "".join(self.b[self.k - n + 1 : self.k + 1]) != s:
            return False
        self.j = self.k - n
        return True

    def setto(self, s: str) -> None:
        self.b[self.j + 1 :] = list(s)
        self.k = self.j + len(s)

    def r(self, s: str) -> None:
        if self.m() > 0:
            self.setto(s)

    def text(self) -> str:
        return "".join(self.b[: self.k + 1])


_STEP2 = {
    "a": (("ational", "ate"), ("tional", "tion")),
    "c": (("enci", "ence"), ("anci", "ance")),
    "e": (("izer", "ize"),),
    "l": (("bli", "ble"), ("alli", "al"), ("entli", "ent"), ("eli", "e"), ("ousli", "ous")),
    "o": (("ization", "ize"), ("ation", "ate"), ("ator", "ate")),
    "s": (("alism", "al"), ("iveness", "ive"), ("fulness", "ful"), ("ousness", "ous")),
    "t": (("aliti", "al"), ("iviti", "ive"), ("biliti", "ble")),
    "g": (("logi", "log"),),
}
_STEP3 = {
    "e": (("icate", "ic"), ("ative", ""), ("alize", "al")),
    "i": (("iciti", "ic"),),
    "l": (("ical", "ic"), ("ful", "")),
    "s": (("ness", ""),),
}
_STEP4 = {
    "a": ("al",),
    "c": ("ance", "ence"),
    "e": ("er",),
    "i": ("ic",),
    "l": ("able", "ible"),
    "n": ("ant", "ement", "ment", "ent"),
    "o": ("ion", "ou"),
    "s": ("ism",),
    "t": ("ate", "iti"),
    "u": ("ous",),
    "v": ("ive",),
    "z": ("ize",),
}


def _step1ab(z: _Word) -> None:
    b = z.b
    if b[z.k] == "s":
        if z.ends("sses"):
            z.k -= 2
        elif z.ends("ies"):
            z.setto("i")
        elif b[z.k - 1] != "s":
            z.k -= 1
    if z.ends("eed"):
        if z.m() > 0:
            z.k -= 1
    elif (z.ends("ed") or z.ends("ing")) and z.vowel_in_stem():
        z.k = z.j
        if z.ends("at"):
            z.setto("ate")
        elif z.ends("bl"):
            z.setto("ble")
        elif z.ends("iz"):
            z.setto("ize")
        elif z.doublec(z.k):
            z.k -= 1
            if z.b[z.k] in "lsz":
                z.k += 1
        elif z.m() == 1 and z.cvc(z.k):
            z.setto("e")


def _step1c(z: _Word) -> None:
    if z.ends("y") and z.vowel_in_stem():
        z.b[z.k] = "i"


def _replace_first(z: _Word, rules) -> None:
    for suffix, repl in rules:
        if z.ends(suffix):
            z.r(repl)
            return


def _step2(z: _Word) -> None:
    if z.k == 0:
        return
    _replace_first(z, _STEP2.get(z.b[z.k - 1], ()))


def _step3(z: _Word) -> None:
    _replace_first(z, _STEP3.get(z.b[z.k], ()))


def _step4(z: _Word) -> None:
    if z.k == 0:
        return
    key = z.b[z.k - 1]
    found = False
    for suffix in _STEP4.get(key, ()):
        if z.ends(suffix):
            if suffix == "ion" and not (z.j >= 0 and z.b[z.j] in "st"):
                continue
            found = True
            break
    if found and z.m() > 1:
        z.k = z.j


def _step5(z: _Word) -> None:
    z.j = z.k
    if z.b[z.k] == "e":
        a = z.m()
        if a > 1 or (a == 1 and not z.cvc(z.k - 1)):
            z.k -= 1
    if z.b[z.k] == "l" and z.doublec(z.k) and z.m() > 1:
        z.k -= 1


def porter_stem(word: str) -> str:
    """Porter stem of a lower-case word; words of 1-2 characters are unchanged."""
    if word is None or len(word) <= 2:
        return word
    z = _Word(word)
    _step1ab(z)
    if z.k > 0:
        _step1c(z)
        _step2(z)
        _step3(z)
        _step4(z)
        _step5(z)
    return z.text()
