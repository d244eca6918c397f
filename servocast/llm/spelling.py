"""Normalisation of obfuscated spellings used to evade abusive-word filters."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable
from itertools import groupby

# The soft hyphen and zero-width spaces, joiners and direction marks.
_INVISIBLE = re.compile("[\u00ad\u200b-\u200f\u2060\ufeff]")
# Map leetspeak digits and symbols to letters. "1" can mean "i" or "l", so both letters normalise to "i".
_LEET_TRANSLATION = str.maketrans("013457@$!l", "oieastasii", " ._-")
_OBFUSCATED_WORD = re.compile(
    r"""(?<![\w@$])(?=[\w@$])(?:
        [a-z]([ ._-])[a-z](?:\1[a-z](?![a-z])){2,}                                # i.d.i.o.t
        | (?=[a-z]*+(?:[\d@$]|[!*]++[a-z]) | [a-z]*?([a-z])\2\2)                  # id10t, id*ot, idiooot
          [\w@$]++(?:[!*]++[\w@$]++)*+
    )""",
    re.VERBOSE,
)


def _skeleton(word: str) -> str:
    return "".join(letter for letter, _ in groupby(word.translate(_LEET_TRANSLATION)))


class SpellingNormaliser:
    """Restores obfuscated forms of the given words. Normally spelled words are never replaced."""

    def __init__(self, words: Iterable[str]) -> None:
        self._words = sorted(words)
        self._by_skeleton = {_skeleton(word): word for word in self._words}

    def __call__(self, text: str) -> str:
        """Return the text Unicode-normalised and lowercased, with obfuscated words restored."""
        normalised = (
            unicodedata.normalize("NFKC", _INVISIBLE.sub("", text))
            .lower()
            .replace("’", "'")
        )
        return _OBFUSCATED_WORD.sub(lambda match: self._meant_by(match[0]), normalised)

    def _meant_by(self, token: str) -> str:
        if "*" not in token:
            return (
                token
                if token.isdigit()
                else self._by_skeleton.get(_skeleton(token), token)
            )
        candidates = (word for word in self._words if len(word) == len(token))
        matches = (
            word
            for word in candidates
            if all(char in ("*", letter) for char, letter in zip(token, word))
        )
        return next(matches, token)
