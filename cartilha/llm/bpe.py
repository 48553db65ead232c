"""Byte-level byte-pair encoding (BPE) using native Spark expressions, without Python UDFs.

Each word starts as a sequence of single-byte tokens. It is packed into a string with one symbol per
token, whose code point encodes the rank, so a single ``replace`` merges every occurrence of a pair.
"""

import base64
import json
import zlib
from collections.abc import Callable, Mapping
from itertools import pairwise
from pathlib import Path
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartilha.llm.tasks import materialize, clean_text, unique_column_name
from cartilha.operators.reshape import create_literal_df

# GPT-2-style pre-tokenization pattern: splits text into words that are encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
WORD_BUCKETS = 2**15

# Code points from here on all have the same UTF-8 width.
_FIRST_SYMBOL = 0x10000
_SYMBOL_BYTES = 4
# Spark map lookups are linear scans, so large maps are split into small hash buckets.
_MERGES_PER_BUCKET = 2
_WORDS_PER_BUCKET = 8
_MAX_LISTED_WORD_BYTES = 32


class BytePairCodec:
    """BPE encoder and decoder for a tiktoken vocabulary, without special tokens.

    The ranks must come from BPE training: every byte is a token, and every longer token is the
    merge of two earlier ones. This makes merging all occurrences of a pair at once equivalent to
    merging them one at a time.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte.")
        self._ranks, self._pattern = ranks, pattern

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Self:
        """Load a ``.tiktoken`` file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(
        self,
        docs: DataFrame,
        text_column: str = "text",
        word_buckets: int = WORD_BUCKETS,
    ) -> DataFrame:
        """Add an ``ids`` column with the token ids of each full text, without shuffling documents.

        The most frequent words in each of ``word_buckets`` hash buckets are encoded once into a
        lookup table shared by all tasks. Words missing from the table are encoded inline, so the
        table size does not affect the result.

        Null and empty texts produce no ids. Duplicate rows and other columns are preserved. An
        existing ``ids`` column is overwritten.
        """
        words = F.regexp_extract_all(
            clean_text(text_column), F.lit(f"(?U){self._pattern}"), 0
        )
        rank_map = self._rank_map(docs.sparkSession)
        occurrences = docs.select(F.explode(words).alias("word"))
        table = self._word_table(occurrences, rank_map, word_buckets)

        def encode_text(word_lookup: Column, merges: Column) -> Column:
            def encode_word(word: Column) -> Column:
                cached_ids = F.get(word_lookup, _word_bucket(word, word_buckets))[word]
                return F.coalesce(cached_ids, self._fold(word, merges))

            return F.flatten(F.transform(words, encode_word))

        # Each constant is used once, so the optimiser inlines it instead of copying it into rows.
        prefix = unique_column_name(docs)
        constants = {
            f"{prefix}listed": table.scalar(),
            f"{prefix}merges": rank_map.scalar(),
        }
        ids = F.zip_with(*map(F.array, constants), encode_text)[0]
        return docs.withColumns(constants).withColumn("ids", ids).drop(*constants)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Null input returns null; an unknown id raises an error."""
        by_rank = {
            rank: base64.b64encode(token).decode()
            for token, rank in self._ranks.items()
        }
        vocab_json = json.dumps([by_rank.get(rank) for rank in range(max(by_rank) + 1)])
        # Casts between binary and string preserve the bytes, even if they are not valid UTF-8.
        vocab = F.from_json(F.lit(vocab_json), "array<binary>").cast("array<string>")

        def decode_token(rank: Column) -> Column:
            error_message = F.concat_ws(" ", F.lit("Unknown token id"), rank)
            return F.coalesce(F.get(vocab, rank), F.raise_error(error_message))

        return F.array_join(F.transform(ids, decode_token), "").cast("binary")

    def _word_table(
        self, words: DataFrame, rank_map: DataFrame, num_buckets: int
    ) -> DataFrame:
        """Build a single-cell lookup table mapping each bucket's most frequent words to ids."""
        by_frequency = Window.partitionBy("bucket").orderBy(F.desc("count"), "word")
        ids = _let(F.col("merges"), lambda merges: self._fold(F.col("word"), merges))
        bucket_entries = (
            words.filter(F.octet_length("word") <= _MAX_LISTED_WORD_BYTES)
            .groupBy("word")
            .count()
            .withColumn("bucket", _word_bucket(F.col("word"), num_buckets))
            .withColumn("place", F.row_number().over(by_frequency))
            .filter(F.col("place") <= _WORDS_PER_BUCKET)
            .withColumn("merges", rank_map.scalar())
            .select(
                "bucket", "place", F.struct("word", ids.alias("ids")).alias("entry")
            )
            .groupBy("bucket")
            .agg(
                F.sort_array(F.collect_list(F.struct("place", "entry")))["entry"].alias(
                    "entries"
                )
            )
        )
        bucket_ids = words.sparkSession.range(num_buckets).select(
            F.col("id").cast("int")
        )
        buckets = bucket_ids.toDF("bucket").join(bucket_entries, "bucket", "left")
        entries = F.sort_array(F.collect_list(F.struct("bucket", "entries")))["entries"]
        return materialize(
            buckets.agg(F.transform(entries, F.map_from_entries).alias("buckets"))
        )

    def _fold(self, word: Column, merges: Column) -> Column:
        """Encode a word's bytes by applying the lowest-rank merge until none applies."""

        def with_best_merge(symbols: Column) -> Column:
            def lookup_merge(position: Column) -> Column:
                pair = F.substring(symbols, position, 2 * _SYMBOL_BYTES)
                bucket = F.crc32(pair) % self._merge_buckets
                return F.get(merges, bucket.cast("int"))[pair.cast("string")]

            last_position = F.greatest(
                F.octet_length(symbols) - _SYMBOL_BYTES, F.lit(1)
            )
            positions = F.sequence(F.lit(1), last_position, F.lit(_SYMBOL_BYTES))
            best_merge = F.array_min(F.transform(positions, lookup_merge))
            return F.struct(
                symbols.cast("string").alias("symbols"), best_merge.alias("merge")
            )

        def apply_merge(state: Column, _: Column) -> Column:
            merged = F.substring(state["merge"], 1, 1)
            pair = F.substring(state["merge"], 2, 2)
            symbols = F.replace(state["symbols"], pair, merged).cast("binary")
            return F.when(F.isnull(state["merge"]), state).otherwise(
                _let(symbols, with_best_merge)
            )

        def to_token_ids(state: Column) -> Column:
            return F.transform(
                F.split(state["symbols"], ""), lambda s: F.ascii(s) - _FIRST_SYMBOL
            )

        byte_symbols = F.translate(
            F.decode(word.cast("binary"), "ISO-8859-1"),
            bytes(range(256)).decode("latin-1"),
            "".join(self._symbol(bytes([byte])) for byte in range(256)),
        ).cast("binary")
        rounds = F.array_repeat(F.lit(0), F.octet_length(word) - 1)
        return F.aggregate(
            rounds, _let(byte_symbols, with_best_merge), apply_merge, to_token_ids
        )

    @property
    def _merge_buckets(self) -> int:
        return len(self._ranks) // _MERGES_PER_BUCKET

    def _rank_map(self, spark: SparkSession) -> DataFrame:
        """Map each mergeable pair to its merged symbol plus the pair; lower values merge first.

        The map is stored in a single-cell table and used as a scalar subquery. As an inline
        literal, it would add megabytes to every query plan description.
        """
        buckets = [{} for _ in range(self._merge_buckets)]
        for token in self._ranks:
            if len(token) > 1:
                pair = "".join(map(self._symbol, self._halves(token)))
                buckets[zlib.crc32(pair.encode()) % len(buckets)][pair] = (
                    self._symbol(token) + pair
                )
        return materialize(
            create_literal_df(spark, [(buckets,)], "merges array<map<string, string>>")
        )

    def _halves(self, token: bytes) -> list[bytes]:
        """Return the pair that forms ``token`` by replaying lower-rank merges on its bytes."""
        token_rank = self._ranks[token]
        parts = [bytes([byte]) for byte in token]
        while len(parts) > 2:
            ranks = [
                self._ranks.get(left + right, token_rank)
                for left, right in pairwise(parts)
            ]
            if min(ranks) >= token_rank:
                raise ValueError(
                    f"The token {token!r} is not a merge of two earlier tokens."
                )
            position = ranks.index(min(ranks))
            parts[position : position + 2] = [parts[position] + parts[position + 1]]
        return parts

    def _symbol(self, token: bytes) -> str:
        return chr(_FIRST_SYMBOL + self._ranks[token])


def _word_bucket(word: Column, num_buckets: int) -> Column:
    return F.pmod(F.hash(word), F.lit(num_buckets))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how many times ``body`` references it."""
    return F.transform(F.array(value), body)[0]
