"""Text encoding with a ``tokenizers`` model, caching the token ids of each distinct word."""

import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, chain, product
from pathlib import Path
from string import ascii_letters, punctuation
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cartilha.llm.shingles import Ragged

# Recommended bytes of text per ``encode`` call, since each call scans the entire word cache.
BATCH_BYTES = 2**23
# Approximate size limit of each worker's word cache.
_MEMORY_BYTES = 2**27
_WORD_CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.large_binary()})
_WORDS_PER_CALL = 128
# A sentinel that is rare in real text, appended to each word in a batch to mark where its ids end.
_SEPARATOR = "\x01"
# Per-word encoding is used only if it gives the same ids as whole-text encoding on this text.
_PROBE = "It's  a Test,\n\tof 1234 words: ¿así\r\nes? "
# Punctuation is split from the preceding letter only if that leaves this text's ids unchanged.
_PUNCTUATED_PROBE = " ".join(map("".join, product(ascii_letters, punctuation, "s")))


@dataclass(frozen=True)
class TextEncoder:
    """Encodes text using a JSON tokenizer definition. Special tokens are not added or parsed."""

    definition: str

    @classmethod
    def from_file(cls, path: str | Path) -> Self:
        """Read the tokenizer definition once; tasks receive it in their closure."""
        return cls(Path(path).read_text(encoding="utf-8"))

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text, without truncation."""
        return _get_cached_encoder(self.definition).encode(texts)


class _LoadedEncoder:
    """A tokenizer with a cache of token ids per word.

    Many tokenizers discard whitespace and never merge across it. A text's ids are then the
    concatenation of its words' ids, so each word is encoded once. Other tokenizers fall back to
    whole-text encoding.
    """

    def __init__(self, definition: str):
        # A task has one core, so the library's thread pool would only add context switches.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: list[pa.RecordBatch] = []
        self._known_bytes = 0
        self._divider_ids = self._ids(_SEPARATOR)
        self._ends_word = _build_word_end_mask(self._tokenizer)
        by_text = self._whole_texts([_PROBE])
        by_word = self._whole_texts(_PROBE.split())
        self._is_word_wise = np.array_equal(by_text.values, by_word.values)
        self._splits_at_punctuation = self._punctuation_ends_words()

    def encode(self, texts: pa.Array) -> Ragged:
        if not self._is_word_wise:
            return self._whole_texts(texts.to_pylist())
        return _concat_word_ids(
            texts, self._part_ids if self._splits_at_punctuation else self._word_ids
        )

    def _punctuation_ends_words(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if self._ends_word is None or not all(token.special for token in added_tokens):
            return False
        spaced_probe = _separate_punctuation(pa.array([_PUNCTUATED_PROBE]))[0].as_py()
        return self._ids(spaced_probe) == self._ids(_PUNCTUATED_PROBE)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _whole_texts(self, texts: list[str]) -> Ragged:
        ids = list(map(self._ids, texts))
        return Ragged.of_sizes(
            np.fromiter(chain(*ids), np.int32), np.array(list(map(len, ids)))
        )

    def _part_ids(self, words: pa.Array) -> pa.Array:
        """Return packed ids per word, splitting at punctuation so "end," and "end." reuse "end"."""
        return _pack_ids(_concat_word_ids(_separate_punctuation(words), self._word_ids))

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Return the packed ids of the given distinct words, encoding only cache misses."""
        cache = pa.Table.from_batches(self._known, _WORD_CACHE_SCHEMA)
        # Build the hash table on the input words (the smaller side) and probe it with the cache.
        positions = pc.index_in(cache["word"], words)
        hits = positions.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        is_alpha = pc.utf8_is_alpha(words.take(misses)).to_numpy(zero_copy_only=False)
        alpha_misses = misses[is_alpha]
        other_misses = misses[~is_alpha]
        ids = pa.concat_arrays(
            [
                *cache["ids"].filter(positions.is_valid()).chunks,
                self._learn(words.take(alpha_misses), self._cut_at_word_ends),
                self._learn(words.take(other_misses), self._cut_at_dividers),
            ]
        )
        self._forget_latest()
        return ids.take(np.argsort(np.concatenate([hits, alpha_misses, other_misses])))

    def _learn(
        self, words: pa.Array, encode: Callable[[Sequence[str]], Ragged]
    ) -> pa.Array:
        if len(words) == 0:
            return pa.array([], pa.large_binary())
        batches = list(
            map(encode, batched(words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL))
        )
        values = np.concatenate([batch.values for batch in batches])
        ids = _pack_ids(
            Ragged.of_sizes(values, np.concatenate([batch.sizes for batch in batches]))
        )
        self._known.append(pa.record_batch([words, ids], schema=_WORD_CACHE_SCHEMA))
        self._known_bytes += self._known[-1].nbytes
        return ids

    def _cut_at_word_ends(self, words: Sequence[str]) -> Ragged:
        """Encode alphabetic words in one call and split on end-of-word tokens, if available.

        Each such word has at least one end-of-word token, so equal counts mean none was split.
        """
        if self._ends_word is not None:
            ids = np.array(self._ids(" ".join(words)), np.int32)
            if len(ends := np.flatnonzero(self._ends_word[ids])) == len(words):
                return Ragged(ids, np.append(0, ends + 1))
        return self._cut_at_dividers(words)

    def _cut_at_dividers(self, words: Sequence[str]) -> Ragged:
        """Encode words joined by separators, falling back to pretokenized input if ambiguous."""
        if len(self._divider_ids) == 1:
            ids = np.array(self._ids(f" {_SEPARATOR} ".join([*words, ""])), np.int32)
            is_separator = ids == self._divider_ids[0]
            if len(ends := np.flatnonzero(is_separator)) == len(words):
                return Ragged(
                    ids[~is_separator], np.append(0, ends - np.arange(len(words)))
                )
        return self._word_by_word(words)

    def _word_by_word(self, words: Sequence[str]) -> Ragged:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return Ragged(np.array(encoding.ids, np.int32), offsets)

    def _forget_latest(self) -> None:
        """Shrink a full cache to 75% of its limit by evicting the newest (and so rarest) words."""
        if self._known_bytes > _MEMORY_BYTES:
            while self._known_bytes > 0.75 * _MEMORY_BYTES:
                self._known_bytes -= self._known.pop().nbytes


def _concat_word_ids(
    texts: pa.Array, encode_words: Callable[[pa.Array], pa.Array]
) -> Ragged:
    """Encode each distinct word once and concatenate the packed ids for each text."""
    words = pc.ascii_split_whitespace(texts)
    dict_encoded = words.flatten().dictionary_encode()
    packed_ids = encode_words(dict_encoded.dictionary.cast(pa.string())).take(
        dict_encoded.indices
    )
    _, offsets_buffer, ids_buffer = packed_ids.buffers()
    offsets = (
        np.frombuffer(offsets_buffer, np.int64, len(packed_ids) + 1)[
            words.offsets.to_numpy()
        ]
        // 4
    )
    return Ragged(np.frombuffer(ids_buffer, np.int32, offsets[-1]), offsets)


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space wherever ASCII punctuation follows an ASCII letter.

    Non-ASCII letters are skipped: they may be normalised to end in a combining mark, which is
    tokenized together with the punctuation.
    """
    return pc.replace_substring_regex(texts, "([A-Za-z])([[:punct:]])", r"\1 \2")


def _build_word_end_mask(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return a mask of end-of-word token ids, or None if any byte lacks an end-of-word token."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    vocabulary = tokenizer.get_vocab()
    if not suffix or any(
        symbol + suffix not in vocabulary for symbol in ByteLevel.alphabet()
    ):
        return None
    word_end_ids = [
        token_id for token, token_id in vocabulary.items() if token.endswith(suffix)
    ]
    return np.isin(np.arange(max(vocabulary.values()) + 1), word_end_ids)


def _pack_ids(ids: Ragged) -> pa.Array:
    """Pack each row of 32-bit ids into a binary value, which Arrow copies faster than a list."""
    buffers = [None, pa.py_buffer(4 * ids.offsets), pa.py_buffer(ids.values)]
    return pa.Array.from_buffers(pa.large_binary(), len(ids.offsets) - 1, buffers)


_get_cached_encoder = lru_cache(maxsize=1)(_LoadedEncoder)
