"""Weighted lexicon matching with Aho-Corasick, robust to obfuscated spellings."""

import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import ahocorasick

# A term ending in this wildcard is matched as a word prefix.
STEM_WILDCARD = "*"
# Added to the word count so that a single match does not dominate the score of a very short text.
LENGTH_PRIOR = 50

# Harmless English phrases that contain a word which is otherwise abusive.
EXCEPTIONS = (
    "circus clown",
    "clown fish",
    "dumb waiter",
    "garbage collect*",
    "idiot proof",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "trash bag*",
    "trash can",
    "trash cans",
)

# Map Cyrillic and Greek homoglyphs to their Latin equivalents.
_HOMOGLYPHS = str.maketrans(
    "АВЕКМНОРСТУХЅІЈавекмнорстухѕіјԁΑΒΕΖΗΙΚΜΝΟΡΤΥΧαβεικνορτυχı",
    "ABEKMHOPCTYXSIJabekmhopctyxsijdABEZHIKMNOPTYXabeikvoptuxi",
    # Remove soft hyphens and zero-width characters, which can split words invisibly.
    "\u00ad\u200b\u200c\u200d\u2060\ufeff",
)
_HOMOGLYPH_RUN = re.compile(f"[{''.join(map(chr, _HOMOGLYPHS))}]+")
# Leetspeak substitutions. "1" is left unmapped because it can mean either "i" or "l".
_LEETSPEAK_MAP = str.maketrans("0345789@$", "oeastbgas")
_LEETSPEAK_RUN = re.compile(r"[0-9@$]+")
_WORD = re.compile(r"[^\W_]+")


def normalize_words(text: str) -> list[str]:
    """Split a text into lowercase words, replacing homoglyphs and leetspeak with plain letters."""
    text = unicodedata.normalize("NFKC", text)
    text = _HOMOGLYPH_RUN.sub(lambda run: run[0].translate(_HOMOGLYPHS), text).lower()
    return _WORD.findall(_LEETSPEAK_RUN.sub(_decode_leetspeak, text))


def _decode_leetspeak(run: re.Match) -> str:
    """Decode a run of digits and symbols adjacent to a letter, unless it contains ``$$$``."""
    start, end = run.span()
    in_word = (
        run.string[max(start - 1, 0) : start].isalpha()
        or run.string[end : end + 1].isalpha()
    )
    return (
        run[0].translate(_LEETSPEAK_MAP) if in_word and "$$$" not in run[0] else run[0]
    )


def _skeleton(normalized: str) -> str:
    return normalized.replace("1", "i").replace("l", "i")


@dataclass(frozen=True)
class Lexicon:
    """Weighted words, phrases and stems, with exception phrases in which matches are ignored.

    A weight of 1 means that one match per hundred words gives a score of 0.5.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = EXCEPTIONS

    def __post_init__(self):
        if not all(weight >= 0 for weight in self.weights.values()):
            raise ValueError("Lexicon weights must not be negative.")

    def rates(self, text: str) -> dict[str, float]:
        """Return each term's matches per hundred words, excluding those in exception phrases."""
        if not len(self._automaton):
            return {}
        words = normalize_words(text)
        normalized = f" {' '.join(words)} "
        matches, excluded_offsets = [], set()
        for end_index, entries in self._automaton.iter(_skeleton(normalized)):
            for spelling, term in entries:
                span = range(end_index + 1 - len(spelling), end_index + 1)
                candidate = normalized[span.start : span.stop]
                if candidate == spelling or all(
                    a in (b, "1") for a, b in zip(candidate, spelling)
                ):
                    if term is None:
                        excluded_offsets.update(span)
                    else:
                        matches.append((term, span))
        counts = Counter(
            term for term, span in matches if not excluded_offsets.issuperset(span)
        )
        return {
            term: 100 * count / (len(words) + LENGTH_PRIOR)
            for term, count in counts.items()
        }

    def score(self, rates: Mapping[str, float]) -> float:
        """Return a score from 0 (no matches) to 1; each unit of weighted rate halves the gap to 1."""
        return 1 - 0.5 ** sum(self.weights[term] * rate for term, rate in rates.items())

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """Map each phrase's skeleton to ``(spelling, term)`` pairs; exceptions have no term."""
        entries = defaultdict(list)
        phrases = [(term, term) for term in self.weights] + [
            (e, None) for e in self.exceptions
        ]
        for phrase, term in phrases:
            if words := normalize_words(phrase):
                spelling = (
                    f" {' '.join(words)}{'' if phrase.endswith(STEM_WILDCARD) else ' '}"
                )
                entries[_skeleton(spelling)].append((spelling, term))
        automaton = ahocorasick.Automaton()
        for skeleton, spellings in entries.items():
            automaton.add_word(skeleton, spellings)
        automaton.make_automaton()
        return automaton
