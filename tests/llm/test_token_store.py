from itertools import accumulate, pairwise
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from tokenizers import Tokenizer, pre_tokenizers

from cartilha.llm import token_store, tokenizing
from cartilha.llm.queries import WORD_TOKENIZER_FILE, get_tokenizer_path
from cartilha.llm.token_store import TokenStore
from cartilha.llm.tokenizing import TextEncoder
from tests import support
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    create_documents_df,
    create_edge_case_documents,
    make_text,
)
from tests.support import assert_rows_equal, collect_rows, table

EOS_TOKEN_ID = 2
EDGE_CASE_CHARS = "aΣé's1. \n\t\x0b\x1c\x85\xa0\N{COMBINING ACUTE ACCENT}"


def load_reference_encoder(filename: str):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(filename)))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


ENCODER = TextEncoder.from_file(get_tokenizer_path(WORD_TOKENIZER_FILE))
reference_encode = load_reference_encoder(WORD_TOKENIZER_FILE)


def encode_texts(encoder: TextEncoder, texts: list[str]) -> list[list[int]]:
    token_ids = encoder.encode(pa.array(texts, pa.string()))
    return [token_ids.row(index).tolist() for index in range(len(texts))]


@settings(deadline=None)
@given(st.lists(st.text() | st.text(EDGE_CASE_CHARS), min_size=1))
def test_per_word_encoding_matches_full_text_reference(texts):
    assert encode_texts(ENCODER, texts) == [reference_encode(text) for text in texts]


def test_full_word_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMORY_BYTES", 2000)
    for seed in (1, 2, 1):
        assert encode_texts(ENCODER, [make_text(500, seed)]) == [
            reference_encode(make_text(500, seed))
        ]


def test_uncached_words_are_batch_encoded_without_offsets():
    encoder = tokenizing._LoadedEncoder(ENCODER.definition)
    text = make_text(100, seed=7)
    encoder._tokenizer = tokenizer_spy = Mock(wraps=encoder._tokenizer)
    assert encode_texts(encoder, [text]) == [reference_encode(text)]
    assert [name for name, _, _ in tokenizer_spy.method_calls] == ["encode_batch_fast"]


def test_words_containing_separator_match_reference():
    texts = [
        f"one {tokenizing._SEPARATOR} two{tokenizing._SEPARATOR}three",
        "\xa0 four",
    ]
    assert encode_texts(ENCODER, texts) == [reference_encode(text) for text in texts]


def capture_tokenized_words(encoder, text: str) -> list[str]:
    """Encode ``text`` and return the words passed to the underlying tokenizer, sorted."""
    encoder._tokenizer = tokenizer_spy = Mock(wraps=encoder._tokenizer)
    assert encode_texts(encoder, [text]) == [reference_encode(text)]
    return sorted(
        word
        for call in tokenizer_spy.method_calls
        for word in " ".join(call.args[0]).split()
    )


def test_word_is_encoded_once_without_separator_regardless_of_trailing_punctuation():
    encoder = tokenizing._LoadedEncoder(ENCODER.definition)
    encode_texts(encoder, [". , ?! 's"])
    assert capture_tokenized_words(encoder, "cat cat. cat, dog?! dog's") == [
        "cat",
        "dog",
    ]


def test_cached_word_uses_under_fifty_bytes(monkeypatch):
    encoder = tokenizing._LoadedEncoder(ENCODER.definition)
    text = make_text(2000, seed=8)
    distinct_words = sorted(set(text.split()))
    monkeypatch.setattr(tokenizing, "_MEMORY_BYTES", 50 * len(distinct_words))
    assert set(capture_tokenized_words(encoder, text)) >= set(distinct_words)
    assert capture_tokenized_words(encoder, " ".join(distinct_words)) == []


@settings(deadline=None)
@given(st.lists(st.text("asZİẞ\u0958\u0301\u0338日'.=<>/w1 \x01"), min_size=1))
def test_letters_that_normalise_to_multiple_code_points_match_reference(texts):
    assert encode_texts(ENCODER, texts) == [reference_encode(text) for text in texts]


@pytest.mark.parametrize("kept_by", ["pre-tokenizer", "added token"])
def test_punctuation_stays_attached_when_tokenizer_does_not_split_it(kept_by):
    tokenizer = Tokenizer.from_str(ENCODER.definition)
    text = "It's c++, not c. Más"
    if kept_by == "added token":
        tokenizer.add_tokens(["c++"])
    else:
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        steps = [pre_tokenizers.WhitespaceSplit(), byte_level]
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(steps)
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    assert encode_texts(TextEncoder(tokenizer.to_str()), [text]) == [expected]


def test_offsets_stay_contiguous_when_small_batches_are_coalesced(monkeypatch):
    monkeypatch.setattr(token_store, "BATCH_BYTES", 1000)
    monkeypatch.setattr(
        token_store.TaskContext, "get", lambda: Mock(partitionId=lambda: 0)
    )
    texts = [make_text(10, seed) for seed in range(40)]
    batches = (
        pa.record_batch({"doc_id": [n], "text": [text]}) for n, text in enumerate(texts)
    )
    doc_ids, _, offsets, _, token_ids = zip(
        *token_store._encode_shard(batches, ENCODER, EOS_TOKEN_ID), strict=True
    )
    expected = [[*reference_encode(text), EOS_TOKEN_ID] for text in texts]
    assert 1 < len(token_ids) <= 4
    assert pa.chunked_array(doc_ids).to_pylist() == list(range(40))
    assert pa.chunked_array(offsets).to_pylist() == [
        0,
        *accumulate(map(len, expected[:-1])),
    ]
    assert pa.chunked_array(token_ids).to_pylist() == expected


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    texts = ["two  spaces\n\nand <|endoftext|> lines ", ""]
    encoder = TextEncoder.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    assert encode_texts(encoder, texts) == list(
        map(load_reference_encoder("byte_bpe_50k.json"), texts)
    )


def test_edge_case_rows_round_trip_in_id_order_with_contiguous_offsets(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    store.write(
        create_edge_case_documents(spark, "ids", "shard", "offset", "start"),
        ENCODER,
        EOS_TOKEN_ID,
    )
    rows = collect_rows(store.read().orderBy("start"))
    assert [row[0] for row in rows] == [None, 1, 2, 3, 5, 5, 6, 6, 7]
    assert [row[1] for row in rows] == [0, *accumulate(row[2] for row in rows[:-1])]
    expected = [
        (doc_id, [*reference_encode(text), EOS_TOKEN_ID])
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows_equal([(row[0], row[3]) for row in rows], expected)


def test_empty_store_returns_no_rows_and_is_not_overwritten(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    store.write(table(spark, DOCS_SCHEMA), ENCODER, EOS_TOKEN_ID)
    assert store.read().collect() == []
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        store.write(table(spark, DOCS_SCHEMA), ENCODER, EOS_TOKEN_ID)


@pytest.fixture(scope="module")
def striped(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("store"))
    store = TokenStore(spark, folder, stripe_bytes=2**14, rows_per_index_entry=1000)
    docs_df = create_documents_df(spark, [make_text(8, seed) for seed in range(40_000)])
    store.write(
        docs_df.selectExpr("2 * doc_id AS doc_id", "text"), ENCODER, EOS_TOKEN_ID
    )
    return store


def count_scanned_rows(spark, folder: str, condition: str) -> int:
    filtered_df = spark.read.orc(f"{folder}/shards").filter(condition)
    filtered_df.collect()
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_shards_are_range_partitioned_and_splittable_by_stripe(spark, striped):
    shards = [
        orc.ORCFile(path) for path in sorted(Path(striped.folder).glob("shards/*.orc"))
    ]
    doc_ids = [
        doc_id
        for shard in shards
        for doc_id in shard.read(["doc_id"])["doc_id"].to_pylist()
    ]
    assert len(doc_ids) == 40_000 and all(a < b for a, b in pairwise(doc_ids))
    assert sum(shard.nstripes for shard in shards) > len(shards)
    with support.settings(spark, {"spark.sql.files.maxPartitionBytes": 2**15}):
        num_partitions = (
            striped.read().selectExpr("spark_partition_id()").distinct().count()
        )
    assert num_partitions > len(shards)


def test_indexes_prune_row_groups_and_bloom_filters_skip_absent_ids(spark, striped):
    assert "EqualTo(doc_id,5000)" in support.get_physical_plan(
        striped.read().filter("doc_id = 5000")
    )
    assert 0 < count_scanned_rows(spark, striped.folder, "doc_id = 5000") <= 1000
    scanned_counts = [
        count_scanned_rows(spark, striped.folder, f"doc_id = {absent_id}")
        for absent_id in (5001, 5003, 5005)
    ]
    assert 0 in scanned_counts
