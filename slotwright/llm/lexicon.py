"""Weighted term matching with Aho-Corasick, on text normalized to undo obfuscation.

A term is a word or phrase matched on word boundaries. A trailing ``*`` makes it a prefix match.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import ahocorasick

# Maps each Latin letter to its leetspeak substitutes and its Cyrillic and Greek homoglyphs.
LOOKALIKES = {
    "a": "4@аАαΑ",
    "b": "8ВвΒβ",
    "c": "сСϲϹ",
    "d": "ԁ",
    "e": "3€еЕεΕ",
    "g": "9ɡ",
    "h": "һНнΗ",
    "i": "1ıіІιΙ",
    "j": "јЈ",
    "k": "кКκΚ",
    "l": "ӏ",
    "m": "мМΜ",
    "n": "Νη",
    "o": "0оОοΟ",
    "p": "рРρΡ",
    "s": "5$ѕЅ",
    "t": "7тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}
# Common abusive English terms by weight: insults and obscenities, then words that are often harmless.
ABUSE = {
    2.0: "asshole* bastard* bitch* bullshit cunt* dickhead* dumbass* fuck* motherfuck* shithead* slut* twat* whore",
    1.5: "cretin* halfwit* idiot* imbecile* jackass* moron* nitwit* scum scumbag*",
    1.0: "clown clowns disgusting dumb filthy freak jerk loser losers pathetic shit stupid trash ugly vermin worthless",
}
ENGLISH_TERMS = {
    term: weight for weight, terms in ABUSE.items() for term in terms.split()
}
# Allowlist of phrases in which those terms are harmless.
ENGLISH_EXCEPTIONS = (
    "bastard sword*",
    "circus clown*",
    "clean and jerk",
    "clown fish",
    "dumb waiter*",
    "freak accident*",
    "idiot proof",
    "jerk chicken",
    "keep it simple stupid",
    "knee jerk",
    "loser pays",
    "take out the trash",
    "trash bag*",
    "trash bin*",
    "trash can",
    "trash cans",
    "trash collect*",
    "ugly duckling*",
    "vermin control",
)

_LATIN = {
    char: letter
    for letter, chars in LOOKALIKES.items()
    for char in unicodedata.normalize("NFKC", chars)
}
_SYMBOL_RUN = re.compile("[$@€]{3,}")


class _NormalizationTable(dict):
    """Translation table that computes and caches each character's mapping on first lookup."""

    def __missing__(self, code_point: int) -> str:
        character = chr(code_point)
        category = unicodedata.category(character)
        normalized = (
            character.lower()
            if category[0] in "LMN"
            else "" if category == "Cf" else " "
        )
        return self.setdefault(code_point, _LATIN.get(character, normalized))


_NORMALIZATION_TABLE = _NormalizationTable()


def normalize_words(text: str) -> list[str]:
    """Split text into lowercase words, mapping lookalikes to Latin letters and removing invisible characters.

    Accents are preserved because they distinguish harmless words from abusive ones in many languages.
    """
    if "$" in text or "@" in text or "€" in text:
        text = _SYMBOL_RUN.sub(" ", text)
    return unicodedata.normalize("NFKC", text).translate(_NORMALIZATION_TABLE).split()


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms to match. Matches contained in one of the ``exceptions`` phrases are ignored."""

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()

    def match(self, text: str) -> tuple[Counter[str], int]:
        """Return the match count per term and the total word count."""
        words = normalize_words(text)
        if not len(self._automaton):
            return Counter(), len(words)
        matches = sorted(
            (end - size, end, terms)
            for end, (size, terms) in self._automaton.iter(f" {' '.join(words)} ")
        )
        exception_spans = [
            (start, end) for start, end, terms in matches if None in terms
        ]
        starts = [start for start, _ in exception_spans]
        max_ends = [-1, *accumulate((end for _, end in exception_spans), max)]
        valid_matches = (
            terms
            for start, end, terms in matches
            if max_ends[bisect_right(starts, start)] < end
        )
        return Counter(term for terms in valid_matches for term in terms), len(words)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """Automaton mapping each spelling to its length and terms. A term of None marks an exception phrase."""
        terms_by_spelling: dict[str, list[str | None]] = {}
        for phrase, term in [
            *zip(self.weights, self.weights),
            *((phrase, None) for phrase in self.exceptions),
        ]:
            if words := normalize_words(phrase):
                pattern = f" {' '.join(words)}{'' if phrase.endswith('*') else ' '}"
                # The digit 1 normalizes to "i" but can also stand for "l".
                for spelling in {pattern, pattern.replace("l", "i")}:
                    terms_by_spelling.setdefault(spelling, []).append(term)
        automaton = ahocorasick.Automaton()
        for spelling, terms in terms_by_spelling.items():
            automaton.add_word(spelling, (len(spelling), terms))
        automaton.make_automaton()
        return automaton

    def __reduce__(self):
        return Lexicon, (self.weights, self.exceptions)


ENGLISH = Lexicon(ENGLISH_TERMS, ENGLISH_EXCEPTIONS)
