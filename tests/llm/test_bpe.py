import base64
import random
import re

import pytest
import tiktoken

from cartilha.llm.bpe import SPLIT_PATTERN, BytePairCodec
from cartilha.llm.queries import BYTE_RANKS_FILE, get_tokenizer_path
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    create_documents_df,
    with_conflicting_columns,
    make_words,
)
from tests.support import assert_rows_equal, get_physical_plan, collect_rows, table

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
TOY_CODEC = BytePairCodec(
    BYTE_RANKS | {b"aa": 256, b"bc": 257, b"ab": 258, b"aaa": 259}
)

EDGE_CASE_CHARS = (
    "aAzé ß'sltd09٣½ \n\r\t\x0b\x1c\x85\xa0.!-_\0日本"
    "\N{EM SPACE}\N{GRINNING FACE}\N{COMBINING TILDE}"
)
EDGE_CASE_TEXTS = [
    "It's they'll I'M don't  double   spaces \n\n trailing  ",
    "<|endoftext|> is ordinary text",
    "a" * 20_001,
    " " * 5_000 + "x",
    "".join(make_words(300, seed=1)),
    *[
        "".join(random.Random(seed).choices(EDGE_CASE_CHARS, k=80))
        for seed in range(60)
    ],
]


@pytest.mark.parametrize(
    ("name", "word_buckets"),
    [(BYTE_RANKS_FILE, 4096), ("byte_bpe_multi_50k.tiktoken", 64)],
)
def test_encode_matches_tiktoken_and_round_trips(spark, name, word_buckets):
    lines = map(bytes.split, get_tokenizer_path(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    rows = [*EDGE_CASE_ROWS, *enumerate(EDGE_CASE_TEXTS, start=100)]
    docs_df = with_conflicting_columns(
        table(spark, DOCS_SCHEMA, *rows), "ids", "word", "bucket"
    )

    codec = BytePairCodec.from_file(get_tokenizer_path(name))
    encoded_df = codec.encode(docs_df, word_buckets=word_buckets)
    assert_rows_equal(
        encoded_df.select(
            "doc_id", "word", "ids", codec.decode("ids").alias("decoded")
        ),
        [
            (
                doc_id,
                "clash",
                reference.encode_ordinary(text or ""),
                (text or "").encode(),
            )
            for doc_id, text in rows
        ],
    )


def test_merges_lowest_rank_first_and_breaks_ties_from_the_left(spark):
    encoded_df = TOY_CODEC.encode(
        create_documents_df(spark, ["abc", "aaaaa", "aab"]), word_buckets=1
    )
    expected = [[ord("a"), 257], [256, 259], [256, ord("b")]]
    assert [
        ids for (ids,) in collect_rows(encoded_df.orderBy("doc_id"), "ids")
    ] == expected


def test_encode_plan_is_single_projection_without_python_udfs_shuffles_or_joins(
    spark, tmp_path
):
    create_documents_df(spark, ["abc"]).write.parquet(str(tmp_path / "docs"))
    plan = get_physical_plan(
        TOY_CODEC.encode(spark.read.parquet(str(tmp_path / "docs")), word_buckets=1)
    )
    assert not re.search("Python|Arrow|Exchange|Join", plan)
    assert plan.count("Project") == 1


def test_empty_input_returns_no_rows(spark):
    assert TOY_CODEC.encode(table(spark, DOCS_SCHEMA), word_buckets=1).collect() == []


def test_decode_propagates_null_and_raises_on_unknown_ids(spark):
    assert collect_rows(
        table(spark, "ids array<int>", (None,)).select(TOY_CODEC.decode("ids"))
    ) == [(None,)]
    with pytest.raises(Exception, match="Unknown token id 260"):
        table(spark, "ids array<int>", ([97, 260],)).select(
            TOY_CODEC.decode("ids")
        ).collect()


def test_rejects_invalid_merge_ranks(spark):
    with pytest.raises(ValueError, match="every byte"):
        BytePairCodec({b"a": 0})
    with pytest.raises(ValueError, match="two earlier tokens"):
        BytePairCodec(BYTE_RANKS | {b"abc": 256}).encode(table(spark, DOCS_SCHEMA))
