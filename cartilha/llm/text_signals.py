"""Quality signals that distinguish prose from noise in any whitespace-delimited script."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cartilha.llm.shingles import Ragged, split_words
from cartilha.llm.tasks import Columns, with_computed_columns

# Each signal is in the range [0, 1].
SIGNALS = {
    "length": "the word count on a log scale, which reaches 1 at a thousand words",
    "alphabetic": "share of words made of letters, apart from punctuation around them",
    "capitals": "share of words of several characters that are all in capitals",
    "symbols": "share of words with a sign that is no letter, digit or sentence punctuation",
    "running": "share of lower-case words that go on to a different alphabetic word",
    "echoes": "share of words that equal one of the two before them",
    "variety": "the logarithm of the number of distinct words over that of all words",
    "repeated_lines": "share of non-empty lines that equal an earlier one",
}

_PUNCTUATION = ".,;:!?'\"()¿¡«»‘’“”–—…、。，-"
_ALPHABETIC = rf"^[{_PUNCTUATION}]*\pL[\pL\pM{_PUNCTUATION}]*$"
_SYMBOL = rf"[^\pL\pM\pN{_PUNCTUATION}]"


def with_signals(df: DataFrame) -> DataFrame:
    """Add a ``signals`` struct with the ``SIGNALS`` of each ``text``, all 0 if it has no words."""

    def compute_structs(texts: pa.Array) -> Columns:
        signals = compute_signals(texts, *split_words(texts))
        return [pa.StructArray.from_arrays(list(signals), list(SIGNALS))]

    fields = ", ".join(f"{name}: double" for name in SIGNALS)
    return with_computed_columns(
        df, "text", compute_structs, f"signals struct<{fields}>"
    )


def compute_signals(texts: pa.Array, vocabulary: pa.Array, words: Ragged) -> np.ndarray:
    """Return a matrix of shape (signals, texts), given the output of ``split_words(texts)``."""
    text_idx, word_counts = words.owners, words.sizes

    def expand_to_words(vocab_mask: pa.Array) -> np.ndarray:
        return vocab_mask.to_numpy(zero_copy_only=False)[words.values]

    def fraction_per_text(mask: np.ndarray) -> np.ndarray:
        match_counts = np.bincount(
            text_idx[: len(mask)][mask], minlength=len(word_counts)
        )
        return match_counts / np.maximum(word_counts, 1)

    is_alpha = expand_to_words(pc.match_substring_regex(vocabulary, _ALPHABETIC))
    vocab_is_upper = pc.and_(
        pc.utf8_is_upper(vocabulary), pc.greater(pc.utf8_length(vocabulary), 1)
    )
    is_lower = is_alpha & expand_to_words(
        pc.equal(vocabulary, pc.utf8_lower(vocabulary))
    )
    # Composite key of (text index, word index): equal keys are the same word in the same text.
    keys = text_idx << 32 | words.values
    same_as_next = keys[:-1] == keys[1:]
    is_repeated = same_as_next.copy()
    is_repeated[:-1] |= keys[:-2] == keys[2:]
    sorted_keys = np.sort(keys)
    distinct_counts = np.bincount(
        sorted_keys[np.diff(sorted_keys, prepend=-1) > 0] >> 32,
        minlength=len(word_counts),
    )
    signals = {
        "length": np.minimum(np.log2(word_counts + 1) / 10, 1),
        "alphabetic": fraction_per_text(is_alpha),
        "capitals": fraction_per_text(expand_to_words(vocab_is_upper)),
        "symbols": fraction_per_text(
            expand_to_words(pc.match_substring_regex(vocabulary, _SYMBOL))
        ),
        "running": fraction_per_text(
            is_lower[:-1] & is_alpha[1:] & ~same_as_next & (np.diff(text_idx) == 0)
        ),
        "echoes": fraction_per_text(is_repeated),
        "variety": np.log(distinct_counts + 1) / np.log(np.maximum(word_counts, 1) + 1),
        "repeated_lines": np.array(
            [_duplicate_line_fraction(text) for text in texts.to_pylist()]
        ),
    }
    return np.array([signals[name] for name in SIGNALS])


def _duplicate_line_fraction(text: str) -> float:
    lines = [line for line in map(str.strip, text.split("\n")) if line]
    return 1 - len(set(lines)) / len(lines) if lines else 0.0
